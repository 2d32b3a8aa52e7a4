"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``), the smallest node it is linked to, directly or not.

    Each round links every node's larger neighbours, and then its smaller ones,
    to the least of its neighbourhood, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain. The links of a round
    are written to the shared work folder, so lost executors do not undo
    earlier rounds. Returns ``node`` and ``component``, which is never larger;
    nodes that are linked to themselves only are left out.
    """
    spark = links.sparkSession

    def saved(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = spark.read.parquet(write_table(df, "components", "links"))
        return df, tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def to_least(edges: DataFrame) -> DataFrame:
        """Rows (a, b, least): for each node ``a``, its neighbours ``b`` and the least of them and ``a``."""
        least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        return edges.join(least, "a")

    edges, state = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = to_least(large.where("a <> b"))
        edges, new = saved(
            small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        )
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
