"""Forecasts from a stream of detail records equal those from the whole table, in any order and after a restart."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from marquee.plans.features import FEATURE_SOURCES, film_features, latest_films
from marquee.plans.forecasts import forecast_arriving_details, forecast_gross, train_gross_forecast


@pytest.fixture(scope="module")
def tables(spark, small_root, tmp_path_factory):
    """Small tables in which some films lose or gain their gross with a later record."""
    root = tmp_path_factory.mktemp("forecasts")
    for name in ("exchange_rates", "cast_experience"):
        shutil.copy(f"{small_root}/{name}.parquet", root)
    details = spark.read.parquet(f"{small_root}/film_details.parquet")
    later = details.where("record_id % 5 = 0").select(
        *[c for c in details.columns if c not in ("record_id", "fetched_at", "box_office_usd_2")],
        (F.col("record_id") + 10**9).alias("record_id"),
        (F.col("fetched_at") + F.expr("interval 900 days")).alias("fetched_at"),
        F.when(F.col("box_office_usd_2").rlike("[1-9]"), "N/A").otherwise("$1,000").alias("box_office_usd_2"),
    )
    details.unionByName(later).write.parquet(f"{root}/film_details.parquet")
    return str(root)


def test_stream_and_table_give_the_same_forecasts(spark, tables, tmp_path):
    films = film_features(spark, tables, latest_films(spark, tables, *FEATURE_SOURCES))
    model = f"{tmp_path}/model"
    train_gross_forecast(films.where("gross is not null"), model)
    want = {r.movie_id: r.predicted for r in forecast_gross(films.where("gross is null"), model).collect()}
    assert want and min(want.values()) >= 0

    details = spark.read.parquet(f"{tables}/film_details.parquet")
    arrived = f"{tmp_path}/arrived"
    run = lambda: forecast_arriving_details(spark, tables, arrived, model, f"{tmp_path}/out", max_files_per_trigger=2)
    # the latest records arrive first, then the stream stops, and the older ones find it started again
    details.where("record_id % 2 = 0 or record_id > 1000000000").repartition(3).write.mode("append").parquet(arrived)
    run()
    details.where("record_id % 2 = 1 and record_id <= 1000000000").repartition(2).write.mode("append").parquet(arrived)
    found = run().collect()
    assert {r.movie_id: r.predicted for r in found} == pytest.approx(want) and len(found) == len(want)
    latest = {r.movie_id: r.record_id for r in latest_films(spark, tables).collect()}
    assert all(latest[r.movie_id] == r.record_id for r in found)
