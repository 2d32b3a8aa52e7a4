"""Profiling aggregates: exact quantiles, moments, histograms, densities, outliers.

Exact quantiles are computed from counts per distinct value, which are combined
before the shuffle, so a value that fills most rows costs no more than any
other. Running totals of the counts give each value its ranks; a group of many
values is range-split over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_null_safe
from marquee.operators.ranking import running_total


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (position ``p * (n - 1)``).

    Returns one row per group (null is a group of its own) with ``n`` and one
    column per entry of ``probs``. Null values are ignored.
    """
    keys = list(group) or ["_all"]
    vals = df if group else df.withColumn("_all", F.lit(0))
    vals = vals.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    distinct = running_total(vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")), keys, ["_v"], "_c", "_upto")
    counts = distinct.groupBy(*keys).agg(F.sum("_c").alias("n"))

    def at(rank: Column) -> Column:
        """The value whose rows, in order, include the 0-based ``rank``."""
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_c")), F.col("_v")))

    ends = []
    for i, p in enumerate(probs.values()):
        pos = F.lit(p) * (F.col("n") - 1)
        ends += [at(F.floor(pos)).alias(f"_lo{i}"), at(F.ceil(pos)).alias(f"_hi{i}")]
    found = join_null_safe(distinct, counts, keys).groupBy(*keys).agg(F.first("n").alias("n"), *ends)
    quantiles = []
    for i, (name, p) in enumerate(probs.items()):
        pos = F.lit(p) * (F.col("n") - 1)
        quantiles.append((F.col(f"_lo{i}") + (pos - F.floor(pos)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name))
    return found.select(*group, "n", *quantiles)


def moments(df: DataFrame, value: str) -> DataFrame:
    """n, mean, population skewness and excess kurtosis of one column, in one pass."""
    v = F.col(value).cast("double")
    return df.agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.skewness(v).alias("skewness"),
        F.kurtosis(v).alias("kurtosis"),
    )


def histogram(df: DataFrame, value: str, edges: Sequence[float], close_last: bool = True) -> DataFrame:
    """Counts in left-closed bins ``edges[i] <= x < edges[i + 1]``, all bins listed.

    With ``close_last`` the last bin includes its upper edge. Values outside
    all bins are counted in bin -1 (listed only when there are any).
    """
    x = F.col(value)
    expr = F.lit(-1)
    last = len(edges) - 2
    for i in range(last, -1, -1):
        upper_ok = (x <= edges[i + 1]) if (close_last and i == last) else (x < edges[i + 1])
        expr = F.when((x >= edges[i]) & upper_ok, F.lit(i)).otherwise(expr)
    counted = df.filter(x.isNotNull()).groupBy(expr.alias("b")).agg(F.count(F.lit(1)).alias("films"))
    spark = df.sparkSession
    spine = spark.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)], "b int, lower double, upper double"
    )
    inside = spine.join(counted, ["b"], "left").select("b", "lower", "upper", F.coalesce("films", F.lit(0)).alias("films"))
    outside = counted.filter(F.col("b") == -1).select(
        "b", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), "films"
    )
    return inside.unionByName(outside).select(F.col("b").cast("int"), "lower", "upper", F.col("films").cast("long"))


def density_curve(df: DataFrame, value: str, grid: Sequence[float], bandwidth: float) -> DataFrame:
    """Gaussian kernel density of ``value`` at each grid point.

    Each row contributes to every grid point through one array expression;
    contributions are summed per grid point with map-side partial sums, so
    only ``len(grid)`` partial rows per task are shuffled.
    """
    h = float(bandwidth)
    norm = 1.0 / (h * math.sqrt(2 * math.pi))
    g = F.array(*[F.lit(float(x)) for x in grid])
    v = F.col(value).cast("double")
    contrib = F.transform(g, lambda x: F.exp(-F.pow((x - v) / h, 2) / 2) * norm)
    exploded = df.filter(v.isNotNull()).select(F.posexplode(contrib).alias("i", "k"))
    n = F.lit(df.filter(v.isNotNull()).count())
    sums = exploded.groupBy("i").agg(F.sum("k").alias("s"))
    grid_df = df.sparkSession.createDataFrame([(i, float(x)) for i, x in enumerate(grid)], "i int, x double")
    return grid_df.join(sums, ["i"], "left").select("x", (F.coalesce("s", F.lit(0.0)) / n).alias("density"))


def box_summary(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Quartiles, IQR whiskers (1.5 IQR) and outlier counts per group (null is a group)."""
    group = list(group)
    q = exact_quantiles(df, group, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("_lo_lim", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi_lim", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    x = df.select(*group, F.col(value).alias("_x")).filter(F.col("_x").isNotNull())
    j = join_null_safe(x, q.select(*group, "_lo_lim", "_hi_lim"), group)
    w = j.groupBy(*group).agg(
        F.min(F.when(F.col("_x") >= F.col("_lo_lim"), F.col("_x"))).alias("low_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_hi_lim"), F.col("_x"))).alias("high_whisker"),
        F.count_if((F.col("_x") < F.col("_lo_lim")) | (F.col("_x") > F.col("_hi_lim"))).alias("outliers"),
    )
    out = join_null_safe(q, w, group)
    return out.select(
        *group, F.col("n").alias("films"), "q1", "median", "q3", "low_whisker", "high_whisker",
        F.col("outliers").cast("long"),
    )


def percentile_flags(df: DataFrame, value: str, low: float = 0.005, high: float = 0.995) -> DataFrame:
    """Add ``flag``: the value lies strictly outside the ``low`` to ``high`` percentiles."""
    q = exact_quantiles(df, [], value, {"lo": low, "hi": high}).first()
    x = F.col(value)
    return df.withColumn("flag", (x < F.lit(q["lo"])) | (x > F.lit(q["hi"])))
