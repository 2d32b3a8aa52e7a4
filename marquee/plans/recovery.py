"""Detail records of ledger titles that are spelled a little differently there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.spelling import digits, edits_within, fold_title, with_lookups, with_segments
from marquee.plans.catalog import CLEAN_DETAILS_SQL, UNMATCHED_LEDGER_TITLES_SQL, clean_details_split, unmatched_ledger_titles
from marquee.plans.common import table
from marquee.session import cut_lineage

YEARS_APART = 1
# Years under which records are looked up: that of undated ones, and that of every record.
UNDATED, ANY_YEAR = -1, -2


def recover_unmatched_titles(spark: SparkSession, root: str) -> DataFrame:
    """For each ledger title without an exact match, the record whose title is most alike, or nulls.

    Titles may differ in case, accents and punctuation, and by one character in
    ten, but not in their digits. Years may be one apart; an unknown year fits
    any. Of equally similar records the one nearest in time wins, then the latest.
    """
    titles = cut_lineage(unmatched_ledger_titles(spark, root).withColumn("title", fold_title("movie")))
    asked = titles.filter("title != ''").select("title", "year").distinct().withColumn("digits", digits("title"))
    near = F.array(F.lit(UNDATED), *[F.col("year") + d for d in range(-YEARS_APART, YEARS_APART + 1)])
    asked = asked.withColumn("at", F.explode(F.when(F.col("year").isNull(), F.array(F.lit(ANY_YEAR))).otherwise(near)))

    records, _ = clean_details_split(table(spark, root, "film_details"))
    records = records.filter("movie_id IS NOT NULL").withColumn("found", fold_title("movie")).filter("found != ''")
    newest = F.max(F.struct("fetched_at", "record_id", "movie_id", "movie")).alias("record")
    records = records.groupBy("found", F.col("year").alias("found_year")).agg(newest).withColumn("digits", digits("found"))
    records = records.withColumn("at", F.explode(F.array(F.lit(ANY_YEAR), F.coalesce("found_year", F.lit(UNDATED)))))

    # A title has hundreds of lookups, which Spark's size estimate leaves out, so they must not be broadcast.
    pairs = with_lookups(asked, "title", "digits", "at").drop("at").hint("merge").join(
        with_segments(records, "found", "digits", "at").drop("at").withColumnRenamed("digits", "found_digits"), "segment_key"
    )
    apart = F.abs(F.col("year") - F.col("found_year"))
    pairs = pairs.withColumn("edits", edits_within("title", "found")).filter(
        F.col("edits").isNotNull() & (F.col("digits") == F.col("found_digits")) & (F.coalesce(apart, F.lit(0)) <= YEARS_APART)
    )
    similarity = 1 - F.col("edits") / F.greatest(F.length("title"), F.length("found"))
    order = F.struct(similarity.alias("similarity"), (-F.coalesce(apart, F.lit(YEARS_APART + 1))).alias("nearness"), "record")
    best = pairs.groupBy("title", "year").agg(F.max(order).alias("best"))
    return titles.alias("t").join(best.alias("b"), F.expr("t.title = b.title AND t.year <=> b.year"), "left").select(
        "t.movie", "t.year", "best.record.movie_id", "best.record.record_id", F.col("best.record.movie").alias("matched_title"), "best.similarity"
    )


_FOLDED_SQL = r"trim(regexp_replace(strip_accents(replace(lower({}), 'ß', 'ss')), '[^\p{{L}}\p{{N}}]+', ' ', 'g'))"

# Compares every title with every record.
RECOVER_UNMATCHED_TITLES_SQL = f"""
WITH u AS ({UNMATCHED_LEDGER_TITLES_SQL}), c AS ({CLEAN_DETAILS_SQL}),
l AS (SELECT *, {_FOLDED_SQL.format('movie')} AS title FROM u),
r AS (SELECT *, {_FOLDED_SQL.format('movie')} AS found FROM c WHERE movie_id IS NOT NULL),
p AS (SELECT l.movie, l.year, r.movie_id, r.record_id, r.movie AS matched_title, r.fetched_at, abs(l.year - r.year) AS apart,
        levenshtein(title, found) AS d, greatest(length(title), length(found)) AS n
      FROM l JOIN r ON title <> '' AND found <> '' AND coalesce(abs(l.year - r.year), 0) <= 1
        AND regexp_replace(title, '[^0-9]', '', 'g') = regexp_replace(found, '[^0-9]', '', 'g')),
b AS (SELECT *, 1 - d / n AS similarity FROM p WHERE 10 * d <= n
      QUALIFY row_number() OVER (PARTITION BY movie, year
        ORDER BY 1 - d / n DESC, apart NULLS LAST, fetched_at DESC, record_id DESC, movie_id DESC, matched_title DESC) = 1)
SELECT l.movie, l.year, movie_id, record_id, matched_title, similarity
FROM l LEFT JOIN b ON l.movie = b.movie AND l.year IS NOT DISTINCT FROM b.year
"""
