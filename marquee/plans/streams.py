"""Streaming jobs over the raw tables, each run to completion in a fresh output folder.

The folder lies under the session's shared checkpoint folder; running the
library functions in :mod:`marquee.streaming.upserts` again on the same folder
resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_output_dir
from marquee.streaming.upserts import dedupe_ledger, keyword_day_counts, upsert_details


def dedupe_ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger row once (earliest fetch per page letter and row), with the number of copies seen."""
    return dedupe_ledger(spark, f"{root}/ledger_entries.parquet", new_output_dir(spark, "dedupe_ledger_stream"))


def keyword_hot_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keyword rows and distinct titles per keyword and fetch day, counted from a stream of keyword rows."""
    return keyword_day_counts(spark, f"{root}/plot_keywords.parquet", new_output_dir(spark, "keyword_hot_counts_stream"))


def upsert_details_stream(spark: SparkSession, root: str) -> DataFrame:
    """The latest detail record per title id from a stream of detail fetches."""
    return upsert_details(spark, f"{root}/film_details.parquet", new_output_dir(spark, "upsert_details_stream"))


DEDUPE_LEDGER_STREAM_SQL = """
SELECT page_letter, row_no, movie, domestic_box_office, fetched_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY page_letter, row_no ORDER BY fetched_at, movie, domestic_box_office) AS rn,
         count(*) OVER (PARTITION BY page_letter, row_no) AS copies
  FROM ledger_entries) WHERE rn = 1
"""

KEYWORD_HOT_COUNTS_STREAM_SQL = """
SELECT keyword, CAST(fetched_at AS DATE) AS day, count(*) AS rows, count(DISTINCT movie_id) AS titles
FROM plot_keywords GROUP BY keyword, CAST(fetched_at AS DATE)
"""

UPSERT_DETAILS_STREAM_SQL = """
SELECT movie_id, record_id, movie, fetched_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, record_id DESC) AS rn,
         count(*) OVER (PARTITION BY movie_id) AS versions
  FROM film_details) WHERE rn = 1
"""
