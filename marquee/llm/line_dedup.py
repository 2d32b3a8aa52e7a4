"""Removal of boilerplate lines, found by the number of distinct sites that carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of the registers of a sketch; the standard error is about 1.04 / sqrt(2 ** it).
SKETCH_BITS = 12


def _line_key(line: Column) -> Column:
    """Hash of a line without its outer blanks."""
    return F.xxhash64(F.trim(line))


def line_spread(docs: DataFrame, text_col: str = "text", site_col: str = "source", min_sites: int = 10, margin: float = 0.2) -> DataFrame:
    """Lines carried by at least ``min_sites`` distinct sites and as many distinct texts: ``line_hash``, ``sites``, ``exact``.

    Copies of a whole text count as one text, so they alone never turn its lines
    into boilerplate, on however many sites they stand. Near copies count as
    texts of their own: what ``min_sites`` of them share counts as boilerplate.

    HyperLogLog sketches of the sites and of the texts are kept per line and
    merged by aggregation. Lines with an estimate within ``margin`` of the
    threshold are counted exactly, so an estimate never decides a close case.
    Rows without a site, and blank lines, do not count.
    """
    lines = docs.where(F.col(site_col).isNotNull()).select(
        F.xxhash64(F.col(site_col).cast("string")).alias("site"), F.xxhash64(text_col).alias("body"), F.explode(F.split(F.col(text_col), "\n")).alias("line")
    )
    lines = lines.where(F.trim("line") != "").select(_line_key(F.col("line")).alias("line_hash"), "body", "site")
    # A line on one site or in one text only has equal extremes; this drops most lines before any sketch is made.
    extremes = [f(c).alias(f"{f.__name__}_{c}") for c in ("site", "body") for f in (F.min, F.max)]
    shared = lines.groupBy("line_hash").agg(*extremes).where("min_site <> max_site AND min_body <> max_body")
    lines = lines.join(shared.select("line_hash"), "line_hash", "left_semi")

    estimates = lines.groupBy("line_hash").agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)).alias(name) for c, name in (("site", "sites"), ("body", "texts"))])
    fewer = F.least("sites", "texts")
    clear = estimates.where(fewer > min_sites * (1 + margin)).select("line_hash", "sites", F.lit(False).alias("exact"))
    close = lines.join(estimates.where(fewer.between(min_sites * (1 - margin), min_sites * (1 + margin))).select("line_hash"), "line_hash", "left_semi")

    def counted(column: str, name: str) -> DataFrame:
        found = close.select("line_hash", column).distinct().groupBy("line_hash").agg(F.count(F.lit(1)).alias(name))
        return found.where(F.col(name) >= min_sites)

    exact = counted("site", "sites").join(counted("body", "texts").select("line_hash"), "line_hash", "left_semi")
    return clear.unionByName(exact.withColumn("exact", F.lit(True)))


def remove_boilerplate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 10,
    margin: float = 0.2,
) -> DataFrame:
    """Texts without the lines that ``line_spread`` finds on many sites.

    Returns the id, the remaining ``text``, ``n_lines`` of the input text and
    ``n_removed``. Blank lines stay. Null text stays null with zero lines. Rows
    that repeat an id are cleaned alike; rows without an id are cleaned too.
    Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(site_col).alias("site"))
    boilerplate = line_spread(rows, "text", "site", min_sites, margin).select("line_hash")
    # Each distinct text is looked up once by its hash, whatever number of rows carries it.
    per_text = (
        rows.where(F.col("text").isNotNull())
        .select(F.md5("text").alias("body_hash"), F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _line_key))).alias("line_hash"))
        .join(boilerplate, "line_hash")
        .groupBy("body_hash")
        .agg(F.collect_set("line_hash").alias("drop"))
    )
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("drop"), _line_key(x)))
    return (
        rows.withColumn("body_hash", F.md5("text"))
        .join(per_text, "body_hash", "left")
        .select(
            "id",
            F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
            F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
            F.when(F.col("drop").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(left)).alias("n_removed"),
        )
        .withColumnRenamed("id", id_col)
    )
