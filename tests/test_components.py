"""Principal components of wide tables agree with NumPy on the whole matrix."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from oracle import duckdb_result
from pyspark.sql import functions as F

from marquee.operators.wide import project, scaled_components, wide_moments
from marquee.plans import components
from marquee.plans.combinations import COLLAPSE_RARE_COUNTRIES_SQL, COMBINATION_FLAGS_SQL
from marquee.plans.features import GENRE_MULTI_HOT_SQL, IMPUTE_MEAN_FEATURES_SQL, RANDOM_SPLIT_SQL, split_column
from marquee.plans.reference import RATING_INDICATORS_SQL


def _expected(x: np.ndarray, train: np.ndarray, most: int) -> np.ndarray:
    """Places of all rows by a singular value decomposition of the scaled training rows."""
    x = np.unique(x, axis=1)  # equal columns count once
    span = x[train].max(axis=0) - x[train].min(axis=0)
    x = np.where(span > 0, (x - x[train].min(axis=0)) / np.where(span > 0, span, 1), 0)
    x = x - x[train].mean(axis=0)
    _, s, axes = np.linalg.svd(x[train], full_matrices=False)
    return x @ axes[(s**2 / (s**2).sum()) >= 1e-9][:most].T


def _frame(sql: str, root: str) -> pd.DataFrame:
    names, rows = duckdb_result(sql, root)
    return pd.DataFrame(rows, columns=names)


def test_components_of_a_small_table(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 2, (60, 5)), rng.normal(20, 3, (60, 3)), np.full(60, 7.0)])
    x = np.column_stack([x, x[:, 1], x[:, 6]])
    columns = [f"c{j}" for j in range(x.shape[1])]
    rows = [(f"f{i}", i % 4 > 0, *map(float, r)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "id string, fitted boolean, " + ", ".join(f"{c} double" for c in columns)).repartition(5)
    m = wide_moments(df, "id", columns, F.col("fitted"))
    assert m.n == 45 and np.allclose(m.total, x[np.arange(60) % 4 > 0].sum(axis=0))
    found = scaled_components(m, columns, 4)
    assert found.columns == columns[:8]
    got = {r["id"]: r for r in project(df, found, "id").collect()}
    want = _expected(x, np.arange(60) % 4 > 0, 4)
    for i in range(60):
        assert np.allclose(np.abs(got[f"f{i}"]["components"]), np.abs(want[i]), atol=1e-9)
        assert np.isclose(got[f"f{i}"]["length"], np.linalg.norm(want[i]))


def test_components_without_rows_or_variance(spark):
    schema = "id string, a double, b int"
    for rows in ([], [("x", 1.0, None)], [("x", 1.0, None), ("y", 1.0, None)]):
        df = spark.createDataFrame(rows, schema)
        found = scaled_components(wide_moments(df, "id", ["a", "b"], F.lit(True)), ["a", "b"], 3)
        assert [(r["components"], r["length"]) for r in project(df, found, "id").collect()] == [([], 0.0)] * len(rows)
