"""Completing sparse series over a fixed spine of time points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_series_gaps(
    df: DataFrame,
    t: str,
    value: str,
    lo: int,
    hi: int,
    by: list[str] | None = None,
) -> DataFrame:
    """Complete ``value`` over every ``t`` from ``lo`` to ``hi``; adds ``filled`` (0/1).

    A missing point takes the midpoint of the nearest recorded values before
    and after it; before the first or after the last recorded point it takes
    the one neighbour there is. Recorded values are kept. With ``by``, each
    group is completed separately (the spine is per group).
    """
    by = by or []
    if by:
        spine = df.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(t))
    else:
        spine = df.sparkSession.range(lo, hi + 1).select(F.col("id").cast("int").alias(t))
    recorded = df.filter(F.col(t).between(lo, hi)).select(*by, t, F.col(value).alias("_v"))
    full = spine.join(recorded, [*by, t], "left")
    w = Window.partitionBy(*by).orderBy(t) if by else Window.orderBy(t)
    prev = F.last("_v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.first("_v", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    full = full.withColumn("_p", prev).withColumn("_n", nxt)
    filled = F.when(F.col("_p").isNull(), F.col("_n")).when(F.col("_n").isNull(), F.col("_p")).otherwise(
        (F.col("_p") + F.col("_n")) / 2
    )
    return full.select(
        *by,
        t,
        F.coalesce(F.col("_v"), filled).alias(value),
        F.when(F.col("_v").isNull(), 1).otherwise(0).alias("filled"),
    )
