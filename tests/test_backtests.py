"""Back-tests know nothing of the year that they forecast, nor of later ones."""

from __future__ import annotations

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.plans.backtests import backtest_by_release_year


def test_later_grosses_change_no_forecast(spark, small_root, tmp_path):
    found = {r.movie_id: r for r in backtest_by_release_year(spark, small_root).collect()}
    years = sorted(r.year for r in found.values())
    changed = years[len(years) // 2]
    for name in ("exchange_rates", "cast_experience"):
        shutil.copy(f"{small_root}/{name}.parquet", tmp_path)
    details = spark.read.parquet(f"{small_root}/film_details.parquet")
    later = (F.substring("released_date", -4, 4).try_cast("int") >= changed) & F.col("box_office_usd_2").rlike("[1-9]")
    details.withColumn("box_office_usd_2", F.when(later, "$777").otherwise(F.col("box_office_usd_2"))).write.parquet(f"{tmp_path}/film_details.parquet")
    after = {r.movie_id: r for r in backtest_by_release_year(spark, str(tmp_path)).collect()}
    assert set(after) == set(found) and min(r.train_films for r in found.values()) >= 30
    early = [i for i, r in found.items() if r.year <= changed]
    assert [after[i].predicted for i in early] == pytest.approx([found[i].predicted for i in early])
    assert any(after[i].actual != r.actual for i, r in found.items())


def test_forecasts_rank_films(spark, small_root):
    found = backtest_by_release_year(spark, small_root.replace("sf0.001", "sf0.01")).toPandas()
    ranks = found[["actual", "predicted"]].rank()
    assert len(found) > 100 and found.predicted.notna().all() and ranks.actual.corr(ranks.predicted) > 0.3
