"""Distribution profiles of ledger grosses and keyword frequencies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.profiling import box_summary, density_curve, histogram, percentile_flags
from marquee.plans.common import clean_ledger_rows, table

# Gross band edges for the ledger histogram (the last band includes 320M).
GROSS_HISTOGRAM_EDGES = (0.0, 1e6, 1e7, 5e7, 1e8, 3.2e8)
# Grid of log-gross points at which the density is evaluated: 0, 0.1, ..., 25.
DENSITY_GRID = tuple(round(i * 0.1, 10) for i in range(251))


def ledger_gross(spark: SparkSession, root: str) -> DataFrame:
    return clean_ledger_rows(table(spark, root, "ledger_entries"))


def gross_moments(spark: SparkSession, root: str) -> DataFrame:
    """n, mean, population skewness and excess kurtosis of clean ledger gross, raw and logged."""
    g = ledger_gross(spark, root).select(F.col("gross").cast("double").alias("raw"), F.ln("gross").alias("log"))
    scales = ("raw", "log")
    aggs = []
    for c in scales:
        aggs += [F.count(c).alias(f"{c}_n"), F.avg(c).alias(f"{c}_mean"), F.skewness(c).alias(f"{c}_skewness"),
                 F.kurtosis(c).alias(f"{c}_kurtosis")]
    # One pass over the ledger for both scales, then one output row per scale.
    per_scale = F.array(*[
        F.struct(F.lit(c).alias("scale"), F.col(f"{c}_n").cast("long").alias("n"), F.col(f"{c}_mean").alias("mean"),
                 F.col(f"{c}_skewness").alias("skewness"), F.col(f"{c}_kurtosis").alias("kurtosis"))
        for c in scales
    ])
    return g.agg(*aggs).select(F.explode(per_scale).alias("m")).select("m.*")


_CLEAN_LEDGER = None


def _ledger_sql() -> str:
    from marquee.plans.catalog import CLEAN_LEDGER_SQL

    return CLEAN_LEDGER_SQL


def _moments_sql(expr: str, scale: str) -> str:
    return f"""SELECT '{scale}' AS scale, n, mean, m3 / pow(m2, 1.5) AS skewness, m4 / (m2 * m2) - 3 AS kurtosis FROM (
  SELECT count(*) AS n, avg(x) AS mean, avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3, avg(pow(x - mu, 4)) AS m4
  FROM (SELECT {expr} AS x, avg({expr}) OVER () AS mu FROM cl))"""


GROSS_MOMENTS_SQL = (
    "WITH cl AS (" + _ledger_sql() + ")\n" + _moments_sql("CAST(gross AS DOUBLE)", "raw") + "\nUNION ALL\n" + _moments_sql("ln(gross)", "log")
)


def gross_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Clean ledger grosses counted in left-closed bands (the last includes its upper edge)."""
    return histogram(ledger_gross(spark, root), "gross", GROSS_HISTOGRAM_EDGES)


GROSS_HISTOGRAM_SQL = (
    "WITH cl AS (" + _ledger_sql() + r"""),
b AS (SELECT CASE WHEN gross >= 0 AND gross < 1e6 THEN 0 WHEN gross >= 1e6 AND gross < 1e7 THEN 1
                  WHEN gross >= 1e7 AND gross < 5e7 THEN 2 WHEN gross >= 5e7 AND gross < 1e8 THEN 3
                  WHEN gross >= 1e8 AND gross <= 3.2e8 THEN 4 ELSE -1 END AS b FROM cl),
c AS (SELECT b, count(*) AS films FROM b GROUP BY b),
s AS (SELECT * FROM (VALUES (0, 0.0, 1e6), (1, 1e6, 1e7), (2, 1e7, 5e7), (3, 5e7, 1e8), (4, 1e8, 3.2e8)) t(b, lower, upper))
SELECT CAST(s.b AS INTEGER) AS b, CAST(s.lower AS DOUBLE) AS lower, CAST(s.upper AS DOUBLE) AS upper,
       CAST(coalesce(c.films, 0) AS BIGINT) AS films FROM s LEFT JOIN c ON s.b = c.b
UNION ALL SELECT -1, NULL, NULL, films FROM c WHERE b = -1
"""
)


def silverman_bandwidth(df: DataFrame, value: str) -> float:
    """1.06 * sample sd * n^(-1/5)."""
    r = df.agg(F.stddev_samp(value).alias("sd"), F.count(value).alias("n")).first()
    return 1.06 * r["sd"] * r["n"] ** (-0.2)


def gross_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of log gross on the grid 0, 0.1, ..., 25."""
    v = ledger_gross(spark, root).select(F.ln("gross").alias("v"))
    h = silverman_bandwidth(v, "v")
    return density_curve(v, "v", DENSITY_GRID, h)


GROSS_DENSITY_SQL = (
    "WITH cl AS (" + _ledger_sql() + """),
v AS (SELECT ln(gross) AS v FROM cl),
p AS (SELECT 1.06 * stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT range / 10.0 AS x FROM range(0, 251))
SELECT g.x, avg(exp(-pow((g.x - v.v) / p.h, 2) / 2) / (p.h * sqrt(2 * pi()))) AS density
FROM g, v, p GROUP BY g.x
"""
)


def gross_box_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of clean ledger gross per ledger genre."""
    return box_summary(ledger_gross(spark, root), ["genre"], "gross").select(
        "genre", F.col("films").cast("long"), "q1", "median", "q3",
        F.col("low_whisker").cast("long"), F.col("high_whisker").cast("long"), "outliers",
    )


GROSS_BOX_BY_GENRE_SQL = (
    "WITH cl AS (" + _ledger_sql() + """),
q AS (SELECT genre, count(*) AS films, quantile_cont(gross, 0.25) AS q1, quantile_cont(gross, 0.5) AS median,
             quantile_cont(gross, 0.75) AS q3 FROM cl GROUP BY genre),
j AS (SELECT cl.gross, q.* FROM cl JOIN q ON cl.genre IS NOT DISTINCT FROM q.genre)
SELECT genre, films, q1, median, q3,
  CAST(min(CASE WHEN gross >= q1 - 1.5 * (q3 - q1) THEN gross END) AS BIGINT) AS low_whisker,
  CAST(max(CASE WHEN gross <= q3 + 1.5 * (q3 - q1) THEN gross END) AS BIGINT) AS high_whisker,
  CAST(count(*) FILTER (WHERE gross < q1 - 1.5 * (q3 - q1) OR gross > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM j GROUP BY genre, films, q1, median, q3
"""
)


def percentile_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Clean ledger rows flagged when the gross lies strictly outside the 0.5th to 99.5th percentiles."""
    return percentile_flags(ledger_gross(spark, root), "gross").select("movie", "release", "gross", "flag")


PERCENTILE_OUTLIERS_SQL = (
    "WITH cl AS (" + _ledger_sql() + """),
p AS (SELECT quantile_cont(gross, 0.005) AS lo, quantile_cont(gross, 0.995) AS hi FROM cl)
SELECT movie, release, gross, gross < lo OR gross > hi AS flag FROM cl, p
"""
)


def hot_keyword_share(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Share of keyword rows and of titles carried by each of the ``k`` most frequent keywords."""
    kw = table(spark, root, "plot_keywords").distinct()
    per = kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("movie_id").alias("titles"))
    tot = kw.agg(F.count(F.lit(1)).alias("all_rows"), F.count_distinct("movie_id").alias("all_titles")).first()
    top = per.orderBy(F.col("rows").desc(), F.col("keyword").asc()).limit(k)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("keyword").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "keyword",
        "rows",
        (F.col("rows") / F.lit(tot["all_rows"])).alias("share_rows"),
        "titles",
        (F.col("titles") / F.lit(tot["all_titles"])).alias("share_titles"),
    )


HOT_KEYWORD_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_keywords),
t AS (SELECT count(*) AS all_rows, count(DISTINCT movie_id) AS all_titles FROM d),
per AS (SELECT keyword, count(*) AS rows, count(DISTINCT movie_id) AS titles FROM d GROUP BY keyword),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, keyword ASC) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, keyword, rows, rows / all_rows AS share_rows, titles,
       titles / all_titles AS share_titles FROM r, t WHERE rank <= 20
"""
