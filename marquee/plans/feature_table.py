"""The modelling table: one row per linked film with numeric features and flags, imputed and exported.

Built from the linked catalog (ledger gross linked to a detail record and
deduplicated by title, then by id) and, per film:

* money and dates: budget in US dollars at the yearly rate, release year,
  weekend release, gross restated in 2017 ticket prices;
* runtime in minutes with right-closed short and medium flags;
* the folded age rating as indicators (G is the dropped level);
* genre and country counts, multi-valued flags, and one indicator per genre
  of a vocabulary fitted on the linked films (bounded in size);
* keyword count and whether the list holds the most frequent keyword;
* award figures (first record per title) and cast experience figures;
* what the actors and directors had done and earned before the release, and
  whether the genres or countries are a best or worst earning combination.

Missing ratings, budgets and studio averages are predicted from the other
features where the film's own record tells its gross. Missing runtimes and trailer counts take the rounded mean, other numeric
features the mean of the known values; runtime flags are recomputed from the
imputed runtime. Rows still lacking a value after that are dropped. The
table is written as Parquet and CSV to a fresh folder under the shared work
folder, and the Parquet copy is returned.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import (
    DETAIL_DATE,
    RUNTIME_EDGES,
    bin_right_closed,
    clean_list,
    flag,
    leading_int,
    parse_date,
    plain_int,
    strip_blanks,
    weekday_flag,
)
from marquee.operators.ranking import keep_first
from marquee.plans.cast import cast_track_record
from marquee.plans.catalog import HOT_KEYWORD, keyword_lists, link_catalog_frames
from marquee.plans.combinations import combination_flags
from marquee.plans.common import table
from marquee.plans.features import vocabulary
from marquee.plans.imputation import fill_features_by_model
from marquee.plans.reference import RATING_INDICATORS, adjust_by_index, budgets_usd, fold_rating, price_series
from marquee.session import new_output_dir
from marquee.sources.tables import write_csv

AWARD_COLUMNS = [
    "avg_studios_box_office", "n_oscar_wins", "n_oscar_nominations", "n_golden_wins", "n_golden_nominations",
    "n_wins", "n_places", "n_nominations", "director_n_oscar_wins", "director_n_oscar_nominations",
    "director_n_golden_wins", "director_n_golden_nominations", "director_n_wins", "director_n_places",
    "director_n_nominations",
]
EXPERIENCE_COLUMNS = [
    "actors_avg_experience", "actors_avg_momentum", "directors_avg_experience", "directors_avg_momentum",
    "actors_experience_entropy", "actors_momentum_entropy",
]
COMBINATION_FLAGS = ["genre_best", "genre_worst", "country_best", "country_worst"]
ROUNDED_MEAN = ["runtime", "trailers"]


def _column_name(prefix: str, value: str) -> str:
    return prefix + re.sub(r"[^0-9a-z]+", "_", value.lower()).strip("_")


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per film, the mean number of earlier films of its actors and of its directors, and what those earned."""
    record = cast_track_record(spark, root).groupBy("movie_id").pivot("role", ["actor", "director"])
    return record.agg(F.first("avg_experience").alias("past_films"), F.first("avg_past_gross").alias("past_gross"))


def feature_rows(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Unimputed feature rows of the linked films, written once under ``out`` and read back.

    Fitting the genre vocabulary and the means then reads this table instead
    of recomputing the linkage.
    """
    linked = link_catalog_frames(spark, root)["by_id"].select("movie", "movie_id", "record_id", "gross")
    details = table(spark, root, "film_details")
    rec = linked.join(details.drop("movie", "movie_id"), ["record_id"], "inner")
    released = parse_date("released_date", DETAIL_DATE)
    genres, countries = clean_list("genre"), clean_list("country")
    base = rec.select(
        "movie_id", "movie", "record_id", "gross", "genre", "age_restrictions",
        F.year(released).cast("int").alias("year"),
        weekday_flag(released).cast("int").alias("weekend"),
        leading_int("duration").alias("runtime"),
        plain_int("num_trailers").alias("trailers"),
        F.coalesce(F.size(genres), F.lit(0)).cast("int").alias("n_genres"),
        F.coalesce(F.size(countries), F.lit(0)).cast("int").alias("n_countries"),
        flag(F.coalesce(F.size(genres), F.lit(0)) > 1).alias("multi_genre"),
        flag(F.coalesce(F.size(countries), F.lit(0)) > 1).alias("multi_country"),
        flag(F.coalesce(F.array_contains(countries, "USA"), F.lit(False))).alias("usa"),
    )
    usd = budgets_usd(details, table(spark, root, "exchange_rates")).select("record_id", F.col("usd").alias("budget_usd"))
    prices = price_series(table(spark, root, "ticket_prices"))
    films = base.join(usd, ["record_id"], "left")
    films = adjust_by_index(films, prices, "gross", "year").withColumnRenamed("adjusted", "gross_2017")
    kw = keyword_lists(table(spark, root, "plot_keywords")).select(
        "movie_id", F.size("keywords").cast("int").alias("n_keywords"), flag(F.array_contains("keywords", HOT_KEYWORD)).alias("hot_keyword")
    )
    awards = table(spark, root, "cast_awards").withColumn("movie", strip_blanks("movie"))
    awards_one = keep_first(awards, ["movie"], AWARD_COLUMNS).select("movie", *AWARD_COLUMNS)
    exp = table(spark, root, "cast_experience").select("movie_id", *EXPERIENCE_COLUMNS)
    films = films.join(kw, ["movie_id"], "left").join(awards_one, ["movie"], "left").join(exp, ["movie_id"], "left")
    films = films.join(cast_columns(spark, root), ["movie_id"], "left").join(
        combination_flags(spark, root).select("movie_id", *COMBINATION_FLAGS), ["movie_id"], "left"
    ).fillna(0, COMBINATION_FLAGS)
    predicted = fill_features_by_model(spark, root).select("movie_id", "rating", "budget", "studio_avg")
    films = films.join(predicted, ["movie_id"], "left").withColumns({
        "rating": F.coalesce(fold_rating("age_restrictions"), "rating"),
        "budget_usd": F.coalesce("budget_usd", "budget"),
        "avg_studios_box_office": F.coalesce("avg_studios_box_office", "studio_avg"),
    }).drop("budget", "studio_avg")
    films = films.withColumn("n_keywords", F.coalesce("n_keywords", F.lit(0))).withColumn(
        "hot_keyword", F.coalesce("hot_keyword", F.lit(0))
    )
    films.write.parquet(f"{out}/rows")
    films = spark.read.parquet(f"{out}/rows")
    genres = clean_list("genre")
    ratings = [flag(F.col("rating") == v).alias(k) for k, v in RATING_INDICATORS.items()]
    # Genres whose names differ only in punctuation or case share a column.
    columns: dict[str, list[str]] = {}
    for row in vocabulary(films, "genre").sort("value").collect():
        columns.setdefault(_column_name("genre_", row["value"]), []).append(row["value"])
    genre_flags = [
        flag(F.coalesce(F.arrays_overlap(genres, F.array(*map(F.lit, same))), F.lit(False))).alias(name) for name, same in columns.items()
    ]
    return films.select("*", *ratings, *genre_flags).drop("genre", "age_restrictions", "rating")


def impute(films: DataFrame, exclude: list[str]) -> DataFrame:
    """Mean-fill every numeric column not in ``exclude`` (runtime and trailers rounded), then runtime flags."""
    numeric = [c for c, t in films.dtypes if c not in exclude and t in ("int", "bigint", "double")]
    aggs = [(F.bround(F.avg(c), 0) if c in ROUNDED_MEAN else F.avg(c)).alias(c) for c in numeric]
    means = films.agg(*aggs).first()
    out = films.select(
        *[c for c in films.columns if c not in numeric],
        *[
            (F.coalesce(F.col(c), F.lit(means[c]).cast(dict(films.dtypes)[c])) if means[c] is not None else F.col(c)).alias(c)
            for c in numeric
        ],
    )
    b = bin_right_closed("runtime", RUNTIME_EDGES)
    return out.withColumn("short_flag", flag(b == 0)).withColumn("medium_flag", flag(b == 1))


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The imputed modelling table, written as Parquet and CSV; returns the Parquet copy read back."""
    out = new_output_dir(spark, "build_feature_table")
    films = feature_rows(spark, root, out)
    keys = ["movie_id", "movie", "record_id", "gross", "gross_2017"]
    imputed = impute(films, keys)
    complete = imputed.dropna(subset=[c for c in imputed.columns if c not in ("gross_2017",)])
    complete.write.parquet(f"{out}/parquet")
    result = spark.read.parquet(f"{out}/parquet")
    write_csv(result, f"{out}/csv")
    return result
