"""Skew-safe numbering: a hot key with many tied order values still gets the numbers 1..n exactly once."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.profiling import exact_quantiles
from marquee.operators.ranking import row_number_by


def test_numbers_form_a_permutation_per_key_with_ties(spark):
    rows = [("hot", float(i % 3)) for i in range(3000)] + [("cold", float(i)) for i in range(50)] + [(None, 1.0)] * 4
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    out = row_number_by(df, ["k"], ["v"], "r", slices=6)
    stats = {r["k"]: (r["n"], r["lo"], r["hi"], r["d"]) for r in out.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.min("r").alias("lo"), F.max("r").alias("hi"), F.countDistinct("r").alias("d")
    ).collect()}
    assert stats == {"hot": (3000, 1, 3000, 3000), "cold": (50, 1, 50, 50), None: (4, 1, 4, 4)}
    # order is respected: a smaller value never gets a larger number
    bad = out.filter(F.col("k") == "hot").groupBy("v").agg(F.min("r").alias("lo"), F.max("r").alias("hi")).orderBy("v").collect()
    assert [(r["lo"], r["hi"]) for r in bad] == [(1, 1000), (1001, 2000), (2001, 3000)]


def test_exact_median_of_a_mostly_constant_column(spark):
    rows = [("a", 2.0)] * 900 + [("a", 5.0)] * 50 + [("b", 1.0), ("b", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r["k"]: r["m"] for r in exact_quantiles(df, ["k"], "v", {"m": 0.5}).collect()}
    assert got == {"a": 2.0, "b": 2.5}
