"""Shared building blocks of the film jobs: cleaned views of the raw tables."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import (
    DETAIL_DATE,
    LEDGER_DATE,
    clean_list,
    known_money,
    null_if_missing,
    parse_date,
    strip_blanks,
    whole_money,
)
from marquee.operators.ranking import keep_last
from marquee.session import new_output_dir
from marquee.sources.tables import read_table

log = logging.getLogger("marquee")

# Genres that mark a detail record as a wrong match to a television title.
TV_GENRES = ("Talk-Show", "Reality-TV", "News", "Game-Show")
# Placeholder id that ends a cast list when the page links to the full cast.
FULL_CAST_ID = "fullcredits"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def report(spark: SparkSession, job: str, **metrics) -> dict:
    """Log a job's counters and write them as one JSON line next to its outputs."""
    line = json.dumps({"job": job, **metrics}, default=str)
    log.info(line)
    try:
        path = new_output_dir(spark, f"{job}-report")
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(path)
    except RuntimeError:
        pass
    return metrics


def ledger_parsed(ledger: DataFrame) -> DataFrame:
    """Ledger rows with release date, genre, budget and gross parsed (gross may be null)."""
    return ledger.select(
        "movie",
        parse_date("release_date", LEDGER_DATE).alias("release"),
        F.when(strip_blanks("genre") != "", F.col("genre")).alias("genre"),
        whole_money("production_budget").alias("budget"),
        known_money("domestic_box_office").alias("gross"),
        "fetched_at",
        "row_no",
    )


def clean_ledger_rows(ledger: DataFrame) -> DataFrame:
    """One row per (movie, release) with a known gross, the latest fetch winning."""
    rows = ledger_parsed(ledger).filter(F.col("gross").isNotNull())
    best = keep_last(rows, ["movie", "release"], ["fetched_at", "row_no"])
    return best.select(
        "movie",
        "release",
        F.year("release").cast("int").alias("year"),
        "genre",
        "budget",
        "gross",
    )


def details_keyed(details: DataFrame) -> DataFrame:
    """Detail records with a trimmed title and the year of the release date."""
    return details.select(
        strip_blanks("movie").alias("movie"),
        F.year(parse_date("released_date", DETAIL_DATE)).cast("int").alias("year"),
        "movie_id",
        "record_id",
        "fetched_at",
    )


def latest_details(details: DataFrame) -> DataFrame:
    """The latest record per movie_id (greatest fetched_at, then record_id)."""
    return keep_last(details, ["movie_id"], ["fetched_at", "record_id"])


def normalized_details(details: DataFrame) -> DataFrame:
    """Missing spellings to null, dates and numbers parsed; one row per record."""
    from marquee.functions import leading_int, plain_int, remove_elements

    released = parse_date(null_if_missing("released_date"), DETAIL_DATE)
    return details.select(
        "record_id",
        strip_blanks(null_if_missing("movie")).alias("movie"),
        null_if_missing("movie_id").alias("movie_id"),
        released.alias("released"),
        F.year(released).cast("int").alias("year"),
        clean_list("country").alias("country"),
        clean_list("genre").alias("genre"),
        clean_list("directors").alias("directors"),
        clean_list("directors_ids").alias("directors_ids"),
        clean_list(remove_elements("leading_actors_ids", [FULL_CAST_ID])).alias("leading_actors_ids"),
        clean_list("production_studios_ids").alias("studio_ids"),
        null_if_missing("duration").alias("duration"),
        leading_int(null_if_missing("duration")).alias("runtime"),
        plain_int("num_trailers").alias("trailers"),
        null_if_missing("age_restrictions").alias("rating"),
        F.coalesce(F.exists("genre", lambda x: x.isin(list(TV_GENRES))), F.lit(False)).alias("tv_genre"),
        "fetched_at",
    )
