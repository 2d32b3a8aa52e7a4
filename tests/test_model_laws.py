"""Laws the fitted models must obey on the sf0.01 tables.

Classifiers beat (or nearly match) always predicting the most frequent
training band; imputers leave known values alone and fill every gap with an
allowed value.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import features, forecasts, regression


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _accuracy_and_baseline(df):
    pdf = df.toPandas()
    train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
    majority = train["band"].value_counts().idxmax()
    acc = float((test["band"] == test["predicted"]).mean())
    base = float((test["band"] == majority).mean())
    return acc, base, train, test


def test_boosted_regressor_beats_the_mean(spark, root):
    pdf = regression.boosted_regressor(spark, root).toPandas()
    train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
    assert (pdf["predicted"] >= 0).all()
    assert ((test["predicted"] - test["actual"]) ** 2).mean() < ((train["actual"].mean() - test["actual"]) ** 2).mean()


def test_tree_regressor_laws(spark, root):
    pdf = regression.tree_regressor(spark, root).toPandas()
    assert pdf["predicted"].nunique() <= 4
    train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
    rmse = float((((test["predicted"] - test["actual"]) ** 2).mean()) ** 0.5)
    base = float((((train["actual"].mean() - test["actual"]) ** 2).mean()) ** 0.5)
    assert rmse <= base


def _with_other_gross(spark, root, path):
    """The tables with the gross of every test film changed to another positive amount."""
    details = spark.read.parquet(f"{root}/film_details.parquet")
    known = (F.regexp_extract("box_office_usd_2", "[1-9]", 0) != "") & (features.split_column("movie_id") == "test")
    details.withColumn("box_office_usd_2", F.when(known, "777").otherwise(F.col("box_office_usd_2"))).write.parquet(f"{path}/film_details.parquet")
    for name in ("exchange_rates", "cast_experience", "cast_awards"):
        os.symlink(f"{root}/{name}.parquet", f"{path}/{name}.parquet")
    return str(path)


def test_forecasts_do_not_see_the_gross(spark, root, tmp_path):
    one = forecasts.forecast_films_without_gross(spark, root).toPandas().set_index("movie_id").sort_index()
    test = one[one["role"] == "test"]
    assert test[["actual", "predicted"]].corr("spearman").iloc[0, 1] >= 0.3
    assert set(one["role"]) == {"test", "new"} and (one["predicted"] >= 0).all() and one[one["role"] == "new"]["actual"].isna().all()
    other = forecasts.forecast_films_without_gross(spark, _with_other_gross(spark, root, tmp_path)).toPandas().set_index("movie_id").sort_index()
    assert (other[other["role"] == "test"]["actual"] == 777).all() and (one["predicted"] == other["predicted"]).all()
