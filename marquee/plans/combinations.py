"""Category frequencies and combinations: which genre and country mixes earn most.

Films are the latest detail record of each title id with a known gross. A
combination is the whole list of a film's genres (stored order) or countries
(sorted), joined by a spaced bar. Statistics are plain aggregations; the
ranking works on at most ``popular`` combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import clean_elements, clean_list, combination_key, parse_amount
from marquee.plans.common import latest_details, table
from marquee.plans.features import film_set, split_column
from marquee.session import cut_lineage
from marquee.sources.tables import write_table

# Categories on this many records or fewer are merged into one 'Other' value.
RARE_MAX_RECORDS = 40
OTHER = "Other"


def films_with_gross(details: DataFrame) -> DataFrame:
    """Latest record per movie_id, kept when the second gross reading is above 0; adds ``gross``."""
    latest = latest_details(details)
    return latest.withColumn("gross", parse_amount("box_office_usd_2")).filter(F.col("gross") > 0)


def category_frequencies(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """Records holding each clean value of each list column: (attribute, value, records)."""
    parts = None
    for c in cols:
        p = df.select(id_col, F.lit(c).alias("attribute"), F.explode(clean_elements(c)).alias("value"))
        parts = p if parts is None else parts.unionByName(p)
    return parts.groupBy("attribute", "value").agg(F.count_distinct(id_col).alias("records"))


def genre_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Detail records per genre value and per country value."""
    return category_frequencies(table(spark, root, "film_details"), "record_id", ["genre", "country"])


GENRE_FREQUENCIES_SQL = r"""
WITH e AS (
  SELECT DISTINCT record_id, 'genre' AS attribute, unnest(genre) AS value FROM film_details
  UNION ALL
  SELECT DISTINCT record_id, 'country', unnest(country) FROM film_details)
SELECT attribute, value, count(DISTINCT record_id) AS records FROM e
WHERE value IS NOT NULL AND regexp_replace(value, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> '' AND value <> 'N/A'
GROUP BY attribute, value
"""


def combination_stats(films: DataFrame, col: str, sort: bool, target: str = "gross") -> DataFrame:
    """Films and truncated mean target per whole combination of a clean, non-empty list."""
    lst = clean_list(col)
    keyed = films.filter(lst.isNotNull() & (F.size(lst) > 0)).select(
        combination_key(col, sort).alias("combo"), F.size(col).alias("n_tags"), target
    )
    return keyed.groupBy("combo").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg(target).cast("bigint").alias("mean_gross"),
        F.max("n_tags").alias("n_tags"),
    )


def genre_combination_stats(spark: SparkSession, root: str) -> DataFrame:
    """Films and truncated mean gross per exact genre combination (stored order)."""
    films = films_with_gross(table(spark, root, "film_details"))
    return combination_stats(films, "genre", sort=False).select("combo", "films", "mean_gross")


_FILMS_SQL = r"""
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, record_id DESC) AS rn
           FROM film_details) WHERE rn = 1),
films AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(replace(box_office_usd_2, ',', ''), '(\d+)', 1), '') AS BIGINT) AS gross
          FROM latest)
"""


def _clean_list_sql(x: str) -> str:
    return (
        f"({x} IS NOT NULL AND len({x}) > 0 AND len(list_filter({x}, lambda e: e IS NULL OR "
        r"regexp_replace(e, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '' OR e = 'N/A')) = 0)"
    )


def _combo_stats_sql(col: str, sort: bool) -> str:
    lst = f"list_sort({col})" if sort else col
    return (
        "WITH " + _FILMS_SQL + f""",
stats AS (SELECT array_to_string({lst}, ' | ') AS combo, count(*) AS films,
                 CAST(trunc(avg(gross)) AS BIGINT) AS mean_gross, max(len({col})) AS n_tags
          FROM films WHERE gross > 0 AND {_clean_list_sql(col)} GROUP BY 1)
"""
    )


GENRE_COMBINATION_STATS_SQL = _combo_stats_sql("genre", False) + "SELECT combo, films, mean_gross FROM stats"


def rank_combinations(stats: DataFrame, popular: int = 100, k: int = 30) -> DataFrame:
    """Among the ``popular`` most common combinations, drop single-tag ones, rank best and worst ``k``.

    Ties in frequency and in mean are broken by the combination ascending.
    """
    top = stats.orderBy(F.col("films").desc(), F.col("combo").asc()).limit(popular)
    multi = top.filter(F.col("n_tags") > 1)
    best = F.row_number().over(Window.orderBy(F.col("mean_gross").desc(), F.col("combo").asc()))
    worst = F.row_number().over(Window.orderBy(F.col("mean_gross").asc(), F.col("combo").asc()))
    ranked = multi.withColumn("b", best).withColumn("w", worst)
    return ranked.filter((F.col("b") <= k) | (F.col("w") <= k)).select(
        "combo",
        "films",
        "mean_gross",
        F.when(F.col("b") <= k, F.col("b")).cast("int").alias("best_rank"),
        F.when(F.col("w") <= k, F.col("w")).cast("int").alias("worst_rank"),
    )


def rank_genre_combinations(spark: SparkSession, root: str) -> DataFrame:
    """The 30 best and 30 worst earning of the 100 most common multi-genre combinations."""
    films = films_with_gross(table(spark, root, "film_details"))
    return rank_combinations(combination_stats(films, "genre", sort=False))


def rank_country_combinations(spark: SparkSession, root: str) -> DataFrame:
    """The 30 best and 30 worst earning of the 100 most common multi-country combinations."""
    films = films_with_gross(table(spark, root, "film_details"))
    return rank_combinations(combination_stats(films, "country", sort=True))


_RANK_SQL = """,
top AS (SELECT * FROM stats ORDER BY films DESC, combo ASC LIMIT 100),
m AS (SELECT * FROM top WHERE n_tags > 1),
r AS (SELECT *, row_number() OVER (ORDER BY mean_gross DESC, combo ASC) AS b,
             row_number() OVER (ORDER BY mean_gross ASC, combo ASC) AS w FROM m)
SELECT combo, films, mean_gross, CAST(CASE WHEN b <= 30 THEN b END AS INTEGER) AS best_rank,
       CAST(CASE WHEN w <= 30 THEN w END AS INTEGER) AS worst_rank
FROM r WHERE b <= 30 OR w <= 30
"""

RANK_GENRE_COMBINATIONS_SQL = _combo_stats_sql("genre", False).rstrip() + _RANK_SQL
RANK_COUNTRY_COMBINATIONS_SQL = _combo_stats_sql("country", True).rstrip() + _RANK_SQL


def collapse_rare(df: DataFrame, id_col: str, col: str, max_rare: int = RARE_MAX_RECORDS, other: str = OTHER) -> DataFrame:
    """Each record's clean, non-empty list with values on ``max_rare`` records or fewer as ``other``.

    Returns (id, values sorted and distinct, multi) where multi is 1 when the
    original list has more than one element. Partly missing lists are left out
    of the result, but their values count.
    """
    lst = clean_list(col)
    recs = df.filter(lst.isNotNull() & (F.size(lst) > 0)).select(id_col, col)
    counts = category_frequencies(df, id_col, [col]).select(F.col("value").alias("v"), F.col("records").alias("_n"))
    exploded = recs.select(id_col, F.explode(col).alias("v"))
    mapped = exploded.join(counts, ["v"], "inner").select(
        id_col, F.when(F.col("_n") <= max_rare, F.lit(other)).otherwise(F.col("v")).alias("v")
    )
    reduced = mapped.groupBy(id_col).agg(F.array_sort(F.collect_set("v")).alias("values"))
    multi = recs.select(id_col, F.when(F.size(col) > 1, 1).otherwise(0).alias("multi"))
    return reduced.join(multi, [id_col], "inner")


def collapse_rare_countries(spark: SparkSession, root: str) -> DataFrame:
    """Each record's country set with countries on 40 or fewer records replaced by 'Other'."""
    out = collapse_rare(table(spark, root, "film_details"), "record_id", "country")
    return out.select("record_id", F.col("values").alias("countries"), "multi")


COLLAPSE_RARE_COUNTRIES_SQL = (
    "WITH recs AS (SELECT record_id, country FROM film_details WHERE "
    + _clean_list_sql("country")
    + r"""),
cnt AS (SELECT v, count(*) AS n FROM (SELECT DISTINCT record_id, unnest(country) AS v FROM film_details) GROUP BY v),
ex AS (SELECT record_id, unnest(country) AS v FROM recs),
m AS (SELECT ex.record_id, CASE WHEN cnt.n <= 40 THEN 'Other' ELSE ex.v END AS v FROM ex JOIN cnt ON ex.v = cnt.v)
SELECT m.record_id, list_sort(list_distinct(list(m.v))) AS countries,
       CASE WHEN len(any_value(r.country)) > 1 THEN 1 ELSE 0 END AS multi
FROM m JOIN recs r ON m.record_id = r.record_id GROUP BY m.record_id
"""
)


# --------------------------------------------------------------------------
# combination_flags

# Per attribute: whether its elements are sorted before they are joined.
COMBINED = {"genre": False, "country": True}


def combination_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag films whose whole genre or country combination is among the best or worst earning ones.

    The ranks are learned from training films only, so a test film's gross
    changes no flag. Also writes a table with one indicator column per ranked
    combination, and the combination behind each column.
    """
    films = film_set(spark, root, *COMBINED).withColumn("split", split_column("movie_id"))
    train = films.filter(F.col("split") == "train")
    keys = [F.when(F.size(clean_list(c)) > 0, combination_key(c, s)).alias(f"{c}_combo") for c, s in COMBINED.items()]
    out, indicators, named = films.select("movie_id", *keys), [], []
    for attribute, in_order in COMBINED.items():
        ranked = cut_lineage(rank_combinations(combination_stats(train, attribute, in_order)))
        flags = ranked.select(
            F.col("combo").alias(f"{attribute}_combo"),
            F.col("best_rank").isNotNull().cast("int").alias(f"{attribute}_best"),
            F.col("worst_rank").isNotNull().cast("int").alias(f"{attribute}_worst"),
        )
        out = out.join(flags, f"{attribute}_combo", "left")
        for i, row in enumerate(ranked.orderBy("combo").collect()):  # twice the number of ranks at most
            named.append((f"{attribute}_{i}", row["combo"]))
            indicators.append(F.coalesce(F.col(f"{attribute}_combo") == row["combo"], F.lit(False)).cast("int").alias(f"{attribute}_{i}"))
    out = out.fillna(0, [f"{c}_{end}" for c in COMBINED for end in ("best", "worst")])
    write_table(out.select("movie_id", *indicators), "combination_flags", "indicators")
    write_table(spark.createDataFrame(named, "indicator string, combo string"), "combination_flags", "names")
    return out.select("movie_id", "genre_combo", "country_combo", "genre_best", "genre_worst", "country_best", "country_worst")


def _ranked_sql(col: str) -> str:
    return f"""
s_{col} AS (SELECT {col}_combo AS combo, count(*) AS films, trunc(avg(gross)) AS mean_gross, max(len({col})) AS n_tags
        FROM f WHERE is_train AND {col}_combo IS NOT NULL GROUP BY 1 ORDER BY films DESC, combo LIMIT 100),
r_{col} AS (SELECT combo, row_number() OVER (ORDER BY mean_gross DESC, combo) AS b, row_number() OVER (ORDER BY mean_gross, combo) AS w
        FROM s_{col} WHERE n_tags > 1)"""


COMBINATION_FLAGS_SQL = (
    "WITH " + _FILMS_SQL + f""",
f AS (SELECT movie_id, gross, genre, country, CAST(('0x' || substr(md5('1991' || movie_id), 1, 8)) AS BIGINT) / 4294967296.0 >= 0.2 AS is_train,
        CASE WHEN {_clean_list_sql('genre')} THEN array_to_string(genre, ' | ') END AS genre_combo,
        CASE WHEN {_clean_list_sql('country')} THEN array_to_string(list_sort(country), ' | ') END AS country_combo
      FROM films WHERE gross > 0),""" + _ranked_sql("genre") + "," + _ranked_sql("country") + """
SELECT movie_id, genre_combo, country_combo,
  CAST(coalesce(g.b <= 30, false) AS INTEGER) AS genre_best, CAST(coalesce(g.w <= 30, false) AS INTEGER) AS genre_worst,
  CAST(coalesce(c.b <= 30, false) AS INTEGER) AS country_best, CAST(coalesce(c.w <= 30, false) AS INTEGER) AS country_worst
FROM f LEFT JOIN r_genre g ON genre_combo = g.combo LEFT JOIN r_country c ON country_combo = c.combo
"""
)
