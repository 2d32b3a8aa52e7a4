"""Row numbering and keep-last that stay balanced when one key holds most rows.

A plain ``row_number`` over ``Window.partitionBy(key)`` sends every row of a
key to one task. Here rows are range-partitioned on ``(keys, order)``, so a
hot key is split over several tasks by its order values; each task numbers
its rows locally and a small table of per-(task, key) counts supplies the
offset of every slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_null_safe
from marquee.session import cut_lineage


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def row_number_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str = "row_no",
    slices: int | None = None,
) -> DataFrame:
    """Add ``name``: 1-based position of each row within its key in ``order``.

    ``order`` must make rows unique within a key (add a unique column last).
    ``slices`` is the number of range partitions (default: the session's
    shuffle partition count).
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    order_cols = _cols(order)
    sort_cols = [F.col(k) for k in keys] + order_cols
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_slice", F.spark_partition_id())
    local_w = Window.partitionBy("_slice", *keys).orderBy(*order_cols)
    # The slice of a row depends on sampled range bounds and the local number on the order of ties, so the
    # numbered rows are materialised once: the per-slice counts and the join below must see the same rows.
    local = cut_lineage(ranged.withColumn("_local", F.row_number().over(local_w)))
    counts = local.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_n"))
    # Rows of the same key in earlier slices come first in the order.
    base_w = Window.partitionBy(*keys).orderBy("_slice") if keys else Window.orderBy("_slice")
    offs_w = base_w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(offs_w), F.lit(0))).drop("_n")
    joined = join_null_safe(local, offsets, ["_slice", *keys], "inner")
    return joined.withColumn(name, (F.col("_local") + F.col("_off")).cast("long")).drop("_slice", "_local", "_off")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the key up to this one in ``order``.

    ``order`` must make rows unique within a key. Rows are range-split as in
    ``row_number_by``, so a key of many rows is spread over many tasks.
    """
    ranged = df.repartitionByRange(*[F.col(c) for c in [*keys, *order]]).withColumn("_slice", F.spark_partition_id())
    upto = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = cut_lineage(ranged.withColumn("_local", F.sum(amount).over(upto)))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = local.groupBy("_slice", *keys).agg(F.sum(amount).alias("_n"))
    offsets = slices.select("_slice", *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    joined = join_null_safe(local, offsets, ["_slice", *keys])
    return joined.withColumn(name, F.col("_local") + F.col("_off")).drop("_slice", "_local", "_off")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared left to right).

    Done as a max over a struct, which Spark aggregates partially on the map
    side, so a key holding most of the rows costs no more than any other.
    Null order values rank lowest.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in order + rest]).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row least in ``order``; partial aggregation as in ``keep_last``."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in order + rest]).select(*df.columns)
