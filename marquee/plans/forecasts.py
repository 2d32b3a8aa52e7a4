"""Forecasts by models that are stored with their feature preparation and loaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.boosting import filled_array, fit_boosted, load_with_fill, save_with_fill
from marquee.operators.descent import predict_column
from marquee.plans.features import FEATURE_COLUMNS, FEATURE_SOURCES, film_features, latest_films, split_column, with_known_gross
from marquee.session import cut_lineage, new_output_dir
from marquee.streaming.upserts import current_state, run_update_stream

#: What a gross is forecast from; all of it is known before a film is released.
PREDICTORS = [c for c in FEATURE_COLUMNS if c not in ("movie_id", "gross")]


def train_gross_forecast(films: DataFrame, path: str) -> None:
    """Fit a forecast of the logged gross on feature rows with a known gross, and store it.

    Missing features are filled with their means over these rows, which are
    stored as well.
    """
    means = films.agg(*[F.avg(c).alias(c) for c in PREDICTORS]).first()
    fill = {c: means[c] for c in PREDICTORS}
    rows = films.select("movie_id", filled_array(fill).alias("x"), F.log1p("gross").alias("y"))
    save_with_fill(fit_boosted(rows, "movie_id", "x", "y", rounds=150, rate=0.05, min_rows=20), fill, path)


def forecast_gross(films: DataFrame, path: str) -> DataFrame:
    """Add ``predicted``, a gross in dollars, to feature rows, by a stored forecast."""
    forecasts, features = load_with_fill(films.sparkSession, path)
    rows = films.withColumn("_x", features)
    dollars = F.greatest(F.expm1(predict_column(rows, "_x", forecasts[0])), F.lit(0.0))
    return rows.withColumn("predicted", dollars).drop("_x")


def forecast_films_without_gross(spark: SparkSession, root: str) -> DataFrame:
    """The gross that films without a known one may expect, and that of the test films for comparison.

    The model is fitted on the training films, stored, and loaded for the forecast.
    """
    films = cut_lineage(film_features(spark, root, latest_films(spark, root, *FEATURE_SOURCES)))
    role = F.when(F.col("gross").isNull(), "new").otherwise(split_column("movie_id"))
    films = films.withColumn("role", role)
    path = f"{new_output_dir(spark, 'gross-forecast')}/model"
    train_gross_forecast(films.where("role = 'train'"), path)
    return forecast_gross(films.where("role <> 'train'"), path).select("movie_id", "role", F.col("gross").alias("actual"), "predicted")


def latest_record(details: DataFrame) -> DataFrame:
    """Per movie_id, what a forecast needs of the record with the latest fetch (ties to the larger record_id)."""
    record = F.struct("record_id", "box_office_usd_2", *FEATURE_SOURCES)
    return details.groupBy("movie_id").agg(F.max_by(record, F.struct("fetched_at", "record_id")).alias("latest"))


def forecast_arriving_details(
    spark: SparkSession, root: str, source: str, model: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Forecast films by a stored model as their detail records arrive in ``source``; returns the forecasts in force.

    The state holds the latest record of every film. A batch forecasts the
    films whose records arrived in it; a newer record replaces a film's
    forecast, or ends it if it brings a gross, and an older one changes nothing.
    ``root`` holds the tables of exchange rates and of cast experience. Called
    again on the same ``out_dir``, the stream goes on where it stopped.
    """

    def forecast(changed: DataFrame) -> DataFrame:
        films = with_known_gross(changed.select("movie_id", "latest.*"))
        rows = forecast_gross(film_features(changed.sparkSession, root, films, "record_id"), model)
        return rows.select("movie_id", "record_id", F.when(F.col("gross").isNull(), F.col("predicted")).alias("predicted"))

    run_update_stream(spark, source, out_dir, latest_record, max_files_per_trigger, forecast)
    return current_state(spark, out_dir, ["movie_id"]).where(F.col("predicted").isNotNull())


def forecast_details_stream(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for all films without a known gross, from a stream of detail records and a model stored beforehand."""
    out = new_output_dir(spark, "forecast-details")
    films = cut_lineage(film_features(spark, root, latest_films(spark, root, *FEATURE_SOURCES)))
    train_gross_forecast(films.where(F.col("gross").isNotNull() & (split_column("movie_id") == "train")), f"{out}/model")
    return forecast_arriving_details(spark, root, f"{root}/film_details.parquet", f"{out}/model", f"{out}/stream")
