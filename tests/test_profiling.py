"""Exact quantiles when one value fills most rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.profiling import exact_quantiles


def test_quantiles_with_a_hot_value(spark):
    rng = np.random.default_rng(1)
    values = {"a": np.where(rng.random(3000) < 0.9, 7.0, rng.normal(size=3000) * 20), None: np.array([3.0]), "b": rng.normal(size=40)}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"low": 0.005, "median": 0.5, "high": 0.97}
    found = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert found.keys() == values.keys()
    for g, vs in values.items():
        assert found[g]["n"] == len(vs)
        assert np.allclose([found[g][k] for k in probs], np.quantile(vs, list(probs.values())))
    whole = exact_quantiles(df, [], "v", probs).first()
    assert np.allclose([whole[k] for k in probs], np.quantile(np.concatenate(list(values.values())), list(probs.values())))
    assert exact_quantiles(df.where(F.lit(False)), [], "v", probs).count() == 0
