"""Features that must not know the future or the test films; models against NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.plans import combinations, neighbours, regression
from marquee.plans.cast import track_record
from marquee.plans.features import DESIGN_FEATURES, split_column


def test_track_record_counts_only_earlier_days(spark):
    day = lambda n: dt.date(2000, 1, n)
    rows = [
        ("first", "actor", "ann", day(1), 100),
        ("unknown", "actor", "ann", day(2), None),
        ("same day", "actor", "ann", day(2), 900),
        ("last", "actor", "ann", day(3), 5),
        ("last", "actor", "bob", day(3), 5),
        ("last", "director", "ann", day(3), 5),
    ]
    people = spark.createDataFrame(rows, "movie_id string, role string, person string, day date, gross bigint")
    found = {(r["movie_id"], r["role"]): tuple(r)[2:] for r in track_record(people).collect()}
    assert found == {
        ("first", "actor"): (1, 0.0, None),
        ("unknown", "actor"): (1, 1.0, 100.0),
        ("same day", "actor"): (1, 1.0, 100.0),
        ("last", "actor"): (2, 1.5, 500.0),
        ("last", "director"): (1, 0.0, None),
    }


def test_values_of_partly_missing_lists_count(spark):
    rows = [(1, ["USA", "Peru"]), (2, ["USA", None])]
    df = spark.createDataFrame(rows, "id int, country array<string>")
    assert [tuple(r) for r in combinations.collapse_rare(df, "id", "country", max_rare=1).collect()] == [(1, ["Other", "USA"], 1)]


def test_test_films_do_not_change_combination_flags(spark, small_root, tmp_path):
    details = spark.read.parquet(f"{small_root}/film_details.parquet")
    raised = F.when((split_column("movie_id") == "test") & F.col("box_office_usd_2").rlike("[1-9]"), "$999,999,999")
    details.withColumn("box_office_usd_2", F.coalesce(raised, "box_office_usd_2")).write.parquet(f"{tmp_path}/film_details.parquet")
    before, after = (combinations.combination_flags(spark, root) for root in (small_root, str(tmp_path)))
    assert sorted(map(str, before.collect())) == sorted(map(str, after.collect()))


@pytest.fixture(scope="module")
def train(spark, small_root):
    d = regression.design(spark, small_root).toPandas()
    return d[d["split"] == "train"]


def test_least_squares_agrees_with_numpy(spark, small_root, train):
    x = np.c_[np.ones(len(train)), train[DESIGN_FEATURES].to_numpy(float)]
    coef = {r["term"]: r["coef"] for r in regression.linear_gross_regression(spark, small_root).collect()}
    got = x @ np.array([coef[c] for c in ["intercept", *DESIGN_FEATURES]])
    want = x @ np.linalg.lstsq(x, train["gross"].to_numpy(float), rcond=None)[0]
    assert np.allclose(got, want, rtol=1e-4, atol=1e-3 * train["gross"].std())


def test_oversampled_bands_are_equal_and_lie_between_films(spark, small_root, train):
    rows = neighbours.smote_oversample(spark, small_root).toPandas()
    assert rows.groupby("band").size().nunique() == 1
    real = rows[~rows["synthetic"]]
    assert sorted(real["row_id"]) == sorted(train["movie_id"])
    for band, made in rows[rows["synthetic"]].groupby("band"):
        own = np.stack(real[real["band"] == band]["features"])
        for v in made["features"]:
            ways = own[None] - own[:, None]
            length = np.maximum((ways**2).sum(-1), 1e-18)
            at = np.clip(((v - own)[:, None] * ways).sum(-1) / length, 0, 1)
            assert np.abs(own[:, None] + at[..., None] * ways - v).max(-1).min() < 1e-6


def test_hashed_neighbours_find_most_exact_ones(spark, small_root):
    exact, hashed = (
        {(r["query_id"], r["neighbour_id"]) for r in job(spark, small_root).collect()}
        for job in (neighbours.exact_neighbours, neighbours.approximate_neighbours)
    )
    assert len(exact & hashed) >= 0.8 * len(exact) > 0
    assert {q for q, _ in exact} == {q for q, _ in hashed}
