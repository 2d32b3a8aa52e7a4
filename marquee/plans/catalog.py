"""Catalog jobs: clean the ledger and detail records, link them, export, audit.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
raw Parquet tables, and returns a DataFrame. Jobs that must leave a table
behind write it under the shared work folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import (
    DETAIL_DATE,
    asset_key,
    clean_elements,
    is_missing_list,
    is_missing_text,
    leading_int,
    null_if_missing,
    parse_date,
    strip_blanks,
)
from marquee.operators.detections import count_detections
from marquee.operators.faces import face_detector
from marquee.operators.linkage import link_records
from marquee.operators.ranking import keep_first, keep_last, row_number_by
from marquee.plans.common import (
    TV_GENRES,
    clean_ledger_rows,
    details_keyed,
    ledger_parsed,
    normalized_details,
    report,
    table,
)
from marquee.session import new_output_dir
from marquee.sources.tables import read_keyed_json, shard_count, write_keyed_json, write_table

# --------------------------------------------------------------------------
# clean_ledger


def clean_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per (movie, release) with a known domestic gross.

    Writes the clean ledger as a table and reports how many raw rows were
    dropped because their gross is unknown ('$0', '0' or blank).
    """
    ledger = table(spark, root, "ledger_entries")
    clean = clean_ledger_rows(ledger)
    path = write_table(clean, "clean_ledger", "ledger")
    stats = ledger_parsed(ledger).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("gross").isNull()).alias("unknown_gross")
    ).first()
    report(spark, "clean_ledger", path=path, raw_rows=stats["raw_rows"], dropped_unknown_gross=stats["unknown_gross"])
    return spark.read.parquet(path)


CLEAN_LEDGER_SQL = r"""
WITH r AS (
  SELECT movie,
         CAST(try_strptime(release_date, '%b %-d, %Y') AS DATE) AS release,
         CASE WHEN regexp_replace(genre, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> '' THEN genre END AS genre,
         TRY_CAST(regexp_replace(production_budget, '[$,\s\x{00A0}]', '', 'g') AS BIGINT) AS budget,
         TRY_CAST(regexp_replace(domestic_box_office, '[$,\s\x{00A0}]', '', 'g') AS BIGINT) AS gross,
         fetched_at, row_no
  FROM ledger_entries
), k AS (SELECT * FROM r WHERE gross IS NOT NULL AND gross <> 0),
b AS (
  SELECT *, row_number() OVER (PARTITION BY movie, release
            ORDER BY fetched_at DESC, row_no DESC, genre DESC NULLS LAST, budget DESC NULLS LAST, gross DESC) AS rn
  FROM k)
SELECT movie, release, CAST(year(release) AS INTEGER) AS year, genre, budget, gross FROM b WHERE rn = 1
"""

# --------------------------------------------------------------------------
# clean_details


def clean_details_split(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantined records with a reason)."""
    norm = normalized_details(details)
    present = sum(
        F.when(F.col(c).isNotNull(), 1).otherwise(0)
        for c in ["movie", "movie_id", "released", "country", "genre", "directors", "duration"]
    )
    reason = F.when(F.col("tv_genre"), F.lit("tv_genre")).when(present < 4, F.lit("near_empty"))
    tagged = norm.withColumn("reason", reason)
    cols = [
        "record_id", "movie", "movie_id", "released", "year", "country", "genre", "directors_ids",
        "leading_actors_ids", "studio_ids", "runtime", "trailers", "rating", "fetched_at",
    ]
    clean = tagged.filter(F.col("reason").isNull()).select(*cols)
    quarantined = tagged.filter(F.col("reason").isNotNull()).select("record_id", "movie_id", "reason")
    return clean, quarantined


def clean_details(spark: SparkSession, root: str) -> DataFrame:
    """Normalised detail records; wrong matches and near-empty records set aside.

    Writes the clean records as a table and the quarantined ones, each with
    its reason, as a second table.
    """
    clean, quarantined = clean_details_split(table(spark, root, "film_details"))
    out = new_output_dir(spark, "clean_details")
    clean.write.parquet(f"{out}/details")
    quarantined.write.parquet(f"{out}/quarantine")
    report(spark, "clean_details", path=out)
    return spark.read.parquet(f"{out}/details")


_SQL_STRIP = r"regexp_replace({x}, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g')"


def _sql_strip(x: str) -> str:
    return _SQL_STRIP.format(x=x)


def _sql_null_if_missing(x: str) -> str:
    s = _sql_strip(x)
    return f"CASE WHEN {x} IS NULL OR {s} = '' OR {s} = 'N/A' THEN NULL ELSE {x} END"


def _sql_clean_list(x: str) -> str:
    s = _sql_strip("e")
    return f"CASE WHEN {x} IS NOT NULL AND len(list_filter({x}, lambda e: e IS NULL OR {s} = '' OR {s} = 'N/A')) = 0 THEN {x} END"


CLEAN_DETAILS_SQL = f"""
WITH n AS (
  SELECT record_id,
    {_sql_strip(_sql_null_if_missing('movie'))} AS movie,
    {_sql_null_if_missing('movie_id')} AS movie_id,
    CAST(try_strptime({_sql_null_if_missing('released_date')}, '%d %b %Y') AS DATE) AS released,
    {_sql_clean_list('country')} AS country,
    {_sql_clean_list('genre')} AS genre,
    {_sql_clean_list('directors')} AS directors,
    {_sql_clean_list('directors_ids')} AS directors_ids,
    {_sql_clean_list("list_filter(leading_actors_ids, lambda e: e IS NULL OR e <> 'fullcredits')")} AS leading_actors_ids,
    {_sql_clean_list('production_studios_ids')} AS studio_ids,
    {_sql_null_if_missing('duration')} AS duration,
    TRY_CAST(NULLIF(regexp_extract({_sql_null_if_missing('duration')}, '^[\\s\\x{{00A0}}]*(\\d+)', 1), '') AS INTEGER) AS runtime,
    CASE WHEN regexp_matches({_sql_strip('num_trailers')}, '^\\d+$') THEN TRY_CAST({_sql_strip('num_trailers')} AS INTEGER) END AS trailers,
    {_sql_null_if_missing('age_restrictions')} AS rating,
    coalesce(list_has_any(genre, ['Talk-Show', 'Reality-TV', 'News', 'Game-Show']), false) AS tv_genre,
    fetched_at
  FROM film_details)
SELECT record_id, movie, movie_id, released, CAST(year(released) AS INTEGER) AS year, country, genre,
       directors_ids, leading_actors_ids, studio_ids, runtime, trailers, rating, fetched_at
FROM n
WHERE NOT tv_genre
  AND (CASE WHEN movie IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN movie_id IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN released IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN country IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN genre IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN directors IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN duration IS NOT NULL THEN 1 ELSE 0 END) >= 4
"""

# --------------------------------------------------------------------------
# link_catalog

CATALOG_COLUMNS = ["movie_id", "movie", "year", "tier", "gross", "record_id", "n_oscar_wins", "actors_avg_experience"]


def link_catalog_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The linkage stages: linked rows, after title dedupe, after id dedupe, enriched catalog."""
    ledger = clean_ledger_rows(table(spark, root, "ledger_entries"))
    left = ledger.select(strip_blanks("movie").alias("movie"), "year", "gross")
    right = details_keyed(table(spark, root, "film_details"))
    linked = link_records(left, right, "movie", "year").select(
        "movie", "year", "gross", "movie_id", "record_id", "fetched_at", "tier"
    )
    order = ["tier", "fetched_at", "record_id"]
    by_title = keep_last(linked, ["movie"], order)
    by_id = keep_last(by_title, ["movie_id"], order)
    awards = table(spark, root, "cast_awards").withColumn("movie", strip_blanks("movie"))
    award_cols = [c for c in awards.columns if c != "movie"]
    awards_one = keep_first(awards, ["movie"], award_cols).select("movie", "n_oscar_wins")
    exp = table(spark, root, "cast_experience").select("movie_id", "actors_avg_experience")
    catalog = by_id.join(awards_one, ["movie"], "inner").join(exp, ["movie_id"], "inner").select(*CATALOG_COLUMNS)
    return {"linked": linked, "by_title": by_title, "by_id": by_id, "catalog": catalog}


def link_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Ledger grosses linked to detail records in three tiers, deduplicated, with cast statistics.

    Writes the catalog as a table and reports how many linked rows the title
    and id deduplications removed.
    """
    frames = link_catalog_frames(spark, root)
    out = new_output_dir(spark, "link_catalog")
    frames["linked"].write.parquet(f"{out}/linked")
    linked = spark.read.parquet(f"{out}/linked")
    order = ["tier", "fetched_at", "record_id"]
    by_title = keep_last(linked, ["movie"], order)
    by_id = keep_last(by_title, ["movie_id"], order)
    by_id.write.parquet(f"{out}/deduplicated")
    dedup = spark.read.parquet(f"{out}/deduplicated")
    n_linked = linked.count()
    n_title = by_title.count()
    n_id = dedup.count()
    awards = table(spark, root, "cast_awards").withColumn("movie", strip_blanks("movie"))
    award_cols = [c for c in awards.columns if c != "movie"]
    awards_one = keep_first(awards, ["movie"], award_cols).select("movie", "n_oscar_wins")
    exp = table(spark, root, "cast_experience").select("movie_id", "actors_avg_experience")
    catalog = dedup.join(awards_one, ["movie"], "inner").join(exp, ["movie_id"], "inner").select(*CATALOG_COLUMNS)
    catalog.write.parquet(f"{out}/catalog")
    report(
        spark, "link_catalog", path=out, linked_rows=n_linked,
        duplicate_titles_removed=n_linked - n_title, duplicate_ids_removed=n_title - n_id,
    )
    return spark.read.parquet(f"{out}/catalog")


LINK_CATALOG_SQL = CLEAN_LEDGER_SQL.replace(
    "SELECT movie, release, CAST(year(release) AS INTEGER) AS year, genre, budget, gross FROM b WHERE rn = 1",
    "SELECT movie, release, CAST(year(release) AS INTEGER) AS year, genre, budget, gross FROM b WHERE rn = 1",
)
LINK_CATALOG_SQL = (
    "WITH cl AS (" + CLEAN_LEDGER_SQL + "),\n"
    + r"""
lft AS (SELECT regexp_replace(movie, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS movie, year, gross FROM cl),
rgt AS (SELECT regexp_replace(movie, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS movie,
               CAST(year(CAST(try_strptime(released_date, '%d %b %Y') AS DATE)) AS INTEGER) AS year,
               movie_id, record_id, fetched_at FROM film_details),
t1 AS (SELECT l.movie, r.year, l.gross, r.movie_id, r.record_id, r.fetched_at, 1 AS tier
       FROM lft l JOIN rgt r ON l.movie = r.movie AND l.year = r.year),
t2 AS (SELECT l.movie, r.year, l.gross, r.movie_id, r.record_id, r.fetched_at, 2 AS tier
       FROM lft l JOIN rgt r ON l.movie = r.movie AND abs(l.year - r.year) <= 1
       WHERE l.year IS NOT NULL AND l.movie NOT IN (SELECT movie FROM t1)),
t3 AS (SELECT l.movie, r.year, l.gross, r.movie_id, r.record_id, r.fetched_at, 3 AS tier
       FROM lft l JOIN rgt r ON l.movie = r.movie WHERE l.year IS NULL),
lk AS (SELECT * FROM t1 UNION ALL SELECT * FROM t2 UNION ALL SELECT * FROM t3),
bt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie ORDER BY tier DESC, fetched_at DESC,
         record_id DESC, year DESC NULLS LAST, gross DESC, movie_id DESC) AS rn FROM lk) WHERE rn = 1),
bi AS (SELECT * FROM (SELECT movie, year, gross, movie_id, record_id, fetched_at, tier,
         row_number() OVER (PARTITION BY movie_id ORDER BY tier DESC, fetched_at DESC, record_id DESC,
         movie DESC, year DESC NULLS LAST, gross DESC) AS rn2 FROM bt) WHERE rn2 = 1),
aw AS (SELECT * FROM (SELECT regexp_replace(movie, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS movie, n_oscar_wins,
         row_number() OVER (PARTITION BY regexp_replace(movie, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
           ORDER BY avg_studios_box_office ASC NULLS FIRST, n_oscar_wins ASC NULLS FIRST,
           n_oscar_nominations ASC NULLS FIRST, n_golden_wins ASC NULLS FIRST, n_golden_nominations ASC NULLS FIRST,
           n_wins ASC NULLS FIRST, n_places ASC NULLS FIRST, n_nominations ASC NULLS FIRST,
           director_n_oscar_wins ASC NULLS FIRST, director_n_oscar_nominations ASC NULLS FIRST,
           director_n_golden_wins ASC NULLS FIRST, director_n_golden_nominations ASC NULLS FIRST,
           director_n_wins ASC NULLS FIRST, director_n_places ASC NULLS FIRST, director_n_nominations ASC NULLS FIRST
         ) AS rn3 FROM cast_awards) WHERE rn3 = 1)
SELECT bi.movie_id, bi.movie, bi.year, bi.tier, bi.gross, bi.record_id, aw.n_oscar_wins, ce.actors_avg_experience
FROM bi JOIN aw ON bi.movie = aw.movie JOIN cast_experience ce ON bi.movie_id = ce.movie_id
"""
)

# --------------------------------------------------------------------------
# export_catalog_json


def export_catalog_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the linked catalog as keyed JSON shards and return the records read back.

    Each shard file holds one object mapping title to record. The read-back
    rows are parsed and compared with the catalog; a mismatch fails the job.
    """
    catalog = link_catalog_frames(spark, root)["catalog"]
    out = new_output_dir(spark, "export_catalog_json")
    cat_path = f"{out}/catalog"
    catalog.write.parquet(cat_path)
    catalog = spark.read.parquet(cat_path)
    rows = catalog.count()
    shards = shard_count(rows)
    keyed = catalog.select("movie", *[c for c in CATALOG_COLUMNS if c != "movie"])
    json_path = write_keyed_json(keyed, "movie", f"{out}/json", shards)
    back = read_keyed_json(spark, json_path)
    rec_schema = T.StructType([f for f in catalog.schema.fields if f.name != "movie"])
    parsed = back.select(F.col("key").alias("movie"), F.from_json("record", rec_schema).alias("r")).select(
        "movie", "r.*"
    ).select(*CATALOG_COLUMNS)
    diff = parsed.exceptAll(catalog).count() + catalog.exceptAll(parsed).count()
    if diff:
        raise RuntimeError(f"keyed JSON round trip differs from the catalog in {diff} rows")
    report(spark, "export_catalog_json", path=json_path, records=rows, shards=shards)
    return back.select("key", "record")


# --------------------------------------------------------------------------
# unmatched_ledger_titles


def unmatched_ledger_titles(spark: SparkSession, root: str) -> DataFrame:
    """Ledger titles with a known gross that no detail record matches on title and year.

    Undated ledger titles are listed (with a null year) when no record has
    the title at all.
    """
    left = clean_ledger_rows(table(spark, root, "ledger_entries")).select(
        strip_blanks("movie").alias("movie"), "year"
    ).distinct()
    right = details_keyed(table(spark, root, "film_details")).select("movie", "year")
    dated = left.filter(F.col("year").isNotNull()).join(right.filter(F.col("year").isNotNull()).distinct(), ["movie", "year"], "left_anti")
    undated = left.filter(F.col("year").isNull()).join(right.select("movie").distinct(), ["movie"], "left_anti")
    return dated.unionByName(undated)


UNMATCHED_LEDGER_TITLES_SQL = (
    "WITH cl AS (" + CLEAN_LEDGER_SQL + "),\n"
    + r"""
l AS (SELECT DISTINCT regexp_replace(movie, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS movie, year FROM cl),
r AS (SELECT regexp_replace(movie, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS movie,
             CAST(year(CAST(try_strptime(released_date, '%d %b %Y') AS DATE)) AS INTEGER) AS year FROM film_details)
SELECT movie, year FROM l WHERE year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.movie = l.movie AND r.year = l.year)
UNION ALL
SELECT movie, year FROM l WHERE year IS NULL AND NOT EXISTS (SELECT 1 FROM r WHERE r.movie = l.movie)
"""
)

# --------------------------------------------------------------------------
# search_urls

SEARCH_URL_PREFIX = "https://titles.example.org/find?q="
SEARCH_URL_SUFFIX = "&s=tt"


def build_urls(df: DataFrame, col: str, prefix: str, suffix: str) -> DataFrame:
    """One URL per value: prefix, the value with spaces as '+', suffix (nothing else escaped)."""
    return df.select(col, F.concat(F.lit(prefix), F.replace(F.col(col), F.lit(" "), F.lit("+")), F.lit(suffix)).alias("url"))


def search_urls(spark: SparkSession, root: str, prefix: str = SEARCH_URL_PREFIX, suffix: str = SEARCH_URL_SUFFIX) -> DataFrame:
    """One title-search URL per distinct trimmed ledger title."""
    titles = table(spark, root, "ledger_entries").select(strip_blanks("movie").alias("movie")).distinct()
    return build_urls(titles, "movie", prefix, suffix)


SEARCH_URLS_SQL = r"""
SELECT movie, 'https://titles.example.org/find?q=' || replace(movie, ' ', '+') || '&s=tt' AS url
FROM (SELECT DISTINCT regexp_replace(movie, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS movie FROM ledger_entries)
"""

# --------------------------------------------------------------------------
# duplicate_report


def duplicate_occurrences(df: DataFrame, key_col, kind: str, order: list[str], id_col: str = "record_id") -> DataFrame:
    """Every occurrence of a key value after its first, numbered from 2."""
    keyed = df.select(key_col.alias("key_value"), id_col, *order).filter(F.col("key_value").isNotNull())
    numbered = row_number_by(keyed, ["key_value"], order + ([id_col] if id_col not in order else []), "occurrence")
    return numbered.filter(F.col("occurrence") > 1).select(
        F.lit(kind).alias("key_kind"), "key_value", id_col, F.col("occurrence").cast("int").alias("occurrence")
    )


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeat occurrences of a trimmed title and of a title id in detail records."""
    d = table(spark, root, "film_details")
    order = ["fetched_at", "record_id"]
    by_title = duplicate_occurrences(d, strip_blanks("movie"), "title", order)
    by_id = duplicate_occurrences(d, F.col("movie_id"), "id", order)
    return by_title.unionByName(by_id)


DUPLICATE_REPORT_SQL = r"""
WITH t AS (SELECT 'title' AS key_kind, regexp_replace(movie, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS key_value,
                  record_id, fetched_at FROM film_details
           UNION ALL SELECT 'id', movie_id, record_id, fetched_at FROM film_details),
n AS (SELECT key_kind, key_value, record_id,
             CAST(row_number() OVER (PARTITION BY key_kind, key_value ORDER BY fetched_at, record_id) AS INTEGER) AS occurrence
      FROM t WHERE key_value IS NOT NULL)
SELECT key_kind, key_value, record_id, occurrence FROM n WHERE occurrence > 1
"""

# --------------------------------------------------------------------------
# exclude_unwanted_records

SHORT_FILM_MINUTES = 45


def exclude_unwanted_records(spark: SparkSession, root: str, min_present: int = 4) -> DataFrame:
    """Detail records kept after dropping TV genres, unknown cast, short films and near-empty records."""
    d = table(spark, root, "film_details")
    tv = F.coalesce(F.exists("genre", lambda x: x.isin(list(TV_GENRES))), F.lit(False))
    no_cast = F.coalesce(F.forall("leading_actors", lambda x: x.isNull() | (x == "N/A")), F.lit(True))
    runtime = leading_int(null_if_missing("duration"))
    short = F.coalesce(runtime < SHORT_FILM_MINUTES, F.lit(False))
    text_cols = ["released_date", "duration", "budget", "box_office_usd"]
    list_cols = ["country", "genre", "directors"]
    present = sum(F.when(~is_missing_text(c), 1).otherwise(0) for c in text_cols) + sum(
        F.when(~is_missing_list(c), 1).otherwise(0) for c in list_cols
    )
    return d.filter(~tv & ~no_cast & ~short & (present >= min_present)).select("record_id", "movie_id")


def _sql_missing_text(x: str) -> str:
    s = _sql_strip(x)
    return f"({x} IS NULL OR {s} = '' OR {s} = 'N/A')"


def _sql_missing_list(x: str) -> str:
    return f"({_sql_clean_list(x)} IS NULL OR len({x}) = 0)"


EXCLUDE_UNWANTED_RECORDS_SQL = f"""
SELECT record_id, movie_id FROM film_details
WHERE NOT coalesce(list_has_any(genre, ['Talk-Show', 'Reality-TV', 'News', 'Game-Show']), false)
  AND NOT coalesce(len(list_filter(leading_actors, lambda e: e IS NOT NULL AND e <> 'N/A')) = 0, true)
  AND NOT coalesce(TRY_CAST(NULLIF(regexp_extract({_sql_null_if_missing('duration')}, '^[\\s\\x{{00A0}}]*(\\d+)', 1), '') AS INTEGER) < 45, false)
  AND (CASE WHEN {_sql_missing_text('released_date')} THEN 0 ELSE 1 END
     + CASE WHEN {_sql_missing_text('duration')} THEN 0 ELSE 1 END
     + CASE WHEN {_sql_missing_text('budget')} THEN 0 ELSE 1 END
     + CASE WHEN {_sql_missing_text('box_office_usd')} THEN 0 ELSE 1 END
     + CASE WHEN {_sql_missing_list('country')} THEN 0 ELSE 1 END
     + CASE WHEN {_sql_missing_list('genre')} THEN 0 ELSE 1 END
     + CASE WHEN {_sql_missing_list('directors')} THEN 0 ELSE 1 END) >= 4
"""

# --------------------------------------------------------------------------
# keywords_per_title

HOT_KEYWORD = "independent-film"


def keyword_lists(keywords: DataFrame) -> DataFrame:
    """Per movie_id, its distinct (pos, keyword) rows as a keyword list in page order."""
    distinct = keywords.select("movie_id", "pos", "keyword").distinct()
    return distinct.groupBy("movie_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "keyword"))), lambda s: s["keyword"]).alias("keywords")
    )


def keywords_per_title(spark: SparkSession, root: str, hot: str = HOT_KEYWORD) -> DataFrame:
    """Each title's keyword list in page order, without repeated rows, and whether it holds ``hot``."""
    lists = keyword_lists(table(spark, root, "plot_keywords"))
    return lists.select(
        "movie_id",
        "keywords",
        F.size("keywords").cast("int").alias("n_keywords"),
        F.array_contains("keywords", hot).alias("has_hot"),
    )


KEYWORDS_PER_TITLE_SQL = """
WITH d AS (SELECT DISTINCT movie_id, pos, keyword FROM plot_keywords)
SELECT movie_id, list(keyword ORDER BY pos, keyword) AS keywords, CAST(count(*) AS INTEGER) AS n_keywords,
       bool_or(keyword = 'independent-film') AS has_hot
FROM d GROUP BY movie_id
"""

# --------------------------------------------------------------------------
# distinct_genres_both_sources


def distinct_genres_both_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every genre label of the ledger and the detail records, with where it occurs."""
    led = table(spark, root, "ledger_entries").select(F.col("genre").alias("label")).filter(strip_blanks("label") != "")
    det = table(spark, root, "film_details").select(F.explode(clean_elements("genre")).alias("label"))
    both = led.select("label", F.lit(True).alias("l"), F.lit(False).alias("d")).unionByName(
        det.select("label", F.lit(False).alias("l"), F.lit(True).alias("d"))
    )
    return both.groupBy("label").agg(F.bool_or("l").alias("in_ledger"), F.bool_or("d").alias("in_details"))


DISTINCT_GENRES_BOTH_SOURCES_SQL = r"""
WITH l AS (SELECT genre AS label FROM ledger_entries
           WHERE regexp_replace(genre, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''),
d AS (SELECT unnest(genre) AS label FROM film_details),
d2 AS (SELECT label FROM d WHERE label IS NOT NULL
       AND regexp_replace(label, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> '' AND label <> 'N/A'),
u AS (SELECT label, true AS l, false AS dd FROM l UNION ALL SELECT label, false, true FROM d2)
SELECT label, bool_or(l) AS in_ledger, bool_or(dd) AS in_details FROM u GROUP BY label
"""

# --------------------------------------------------------------------------
# title_asset_key / poster_asset_keys


def title_asset_key(spark: SparkSession, root: str) -> DataFrame:
    """ASCII file key of every distinct detail title: '/' to '-', Latin accents folded."""
    titles = table(spark, root, "film_details").select("movie").distinct()
    return titles.select("movie", asset_key("movie").alias("key"))


def poster_asset_keys(spark: SparkSession, root: str) -> DataFrame:
    """Poster files with the title key of their file name, joined to detail records."""
    from marquee.sources.tables import asset_file_key

    posters = table(spark, root, "poster_files").filter(F.col("path").endswith(".jpg"))
    assets = posters.select("path", asset_file_key("path").alias("asset_key"), (F.col("length") > 0).alias("readable"))
    d = table(spark, root, "film_details").select(
        F.translate(strip_blanks("movie"), "/", "-").alias("asset_key"), "fetched_at", "record_id"
    )
    best = keep_last(d, ["asset_key"], ["fetched_at", "record_id"]).select("asset_key", "record_id")
    return assets.join(best, ["asset_key"], "left").select("path", "asset_key", "readable", "record_id")


def poster_face_counts(spark: SparkSession, root: str, detector_factory=face_detector, scales=(1, 3)) -> DataFrame:
    """Faces per poster picture (largest count over two scales), joined back to the latest detail record of its title.

    ``detector_factory`` builds a detector once per task (see
    :func:`marquee.operators.detections.count_detections`). Pictures that it
    cannot read, such as empty or cut files, get a null count.
    """
    from marquee.sources.tables import asset_file_key

    counted = count_detections(table(spark, root, "poster_images"), "path", "content", detector_factory, scales, "faces")
    faces = counted.select("path", asset_file_key("path", ".png").alias("asset_key"), F.col("faces").isNotNull().alias("readable"), "faces")
    titles = table(spark, root, "film_details").select(asset_key(strip_blanks("movie")).alias("asset_key"), "fetched_at", "record_id", "movie_id")
    latest = keep_last(titles, ["asset_key"], ["fetched_at", "record_id"])
    return faces.join(latest, ["asset_key"], "left").select("path", "asset_key", "record_id", "movie_id", "readable", "faces")


POSTER_ASSET_KEYS_SQL = r"""
WITH a AS (SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.jpg$', '') AS asset_key,
                  length > 0 AS readable FROM poster_files WHERE path LIKE '%.jpg'),
d AS (SELECT * FROM (SELECT replace(regexp_replace(movie, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '/', '-') AS asset_key,
        record_id, row_number() OVER (PARTITION BY replace(regexp_replace(movie, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '/', '-')
        ORDER BY fetched_at DESC, record_id DESC) AS rn FROM film_details) WHERE rn = 1)
SELECT a.path, a.asset_key, a.readable, d.record_id FROM a LEFT JOIN d ON a.asset_key = d.asset_key
"""

# --------------------------------------------------------------------------
# null_profile


def null_profile_of(df: DataFrame, skip: list[str]) -> DataFrame:
    """Missing values per column in one aggregation, then total and complete rows."""
    cols = [f for f in df.schema.fields if f.name not in skip]

    def missing(f: T.StructField):
        if isinstance(f.dataType, T.StringType):
            return is_missing_text(f.name)
        if isinstance(f.dataType, T.ArrayType):
            return is_missing_list(f.name)
        return F.col(f.name).isNull()

    flags = df.select(*[missing(f).alias(f.name) for f in cols])
    aggs = [F.count_if(F.col(f.name)).alias(f.name) for f in cols]
    any_missing = F.lit(False)
    for f in cols:
        any_missing = any_missing | F.col(f.name)
    aggs.append(F.count_if(~any_missing).alias("__complete_rows__"))
    wide = flags.agg(*aggs)
    stack = ", ".join(f"'{f.name}', `{f.name}`" for f in cols)
    per_col = wide.selectExpr(f"stack({len(cols)}, {stack}) as (column, missing)")
    total = wide.select(F.lit("__total__").alias("column"), sum(F.col(f.name) for f in cols).alias("missing"))
    complete = wide.select(F.lit("__complete_rows__").alias("column"), F.col("__complete_rows__").alias("missing"))
    return per_col.unionByName(total).unionByName(complete).select("column", F.col("missing").cast("long"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per detail-record column, their total, and the number of complete records."""
    return null_profile_of(table(spark, root, "film_details"), ["record_id"])


_NP_TEXT = ["movie", "movie_id", "released_date", "duration", "budget", "box_office_usd", "box_office_usd_2",
            "age_restrictions", "num_trailers", "poster_link", "plot_summary"]
_NP_LIST = ["country", "genre", "directors", "directors_ids", "leading_actors", "leading_actors_ids",
            "production_studios", "production_studios_ids"]
_NP_ORDER = ["movie", "movie_id", "released_date", "country", "genre", "directors", "directors_ids", "leading_actors",
             "leading_actors_ids", "production_studios", "production_studios_ids", "duration", "budget",
             "box_office_usd", "box_office_usd_2", "age_restrictions", "num_trailers", "poster_link", "plot_summary",
             "fetched_at"]


def _np_flag(c: str) -> str:
    if c in _NP_TEXT:
        return _sql_missing_text(c)
    if c in _NP_LIST:
        return _sql_missing_list(c)
    return f"({c} IS NULL)"


NULL_PROFILE_SQL = (
    "WITH f AS (SELECT "
    + ", ".join(f"{_np_flag(c)} AS {c}" for c in _NP_ORDER)
    + " FROM film_details),\nw AS (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c}) AS {c}" for c in _NP_ORDER)
    + ", count(*) FILTER (WHERE NOT (" + " OR ".join(_NP_ORDER) + ")) AS complete_rows FROM f)\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS \"column\", CAST({c} AS BIGINT) AS missing FROM w" for c in _NP_ORDER)
    + "\nUNION ALL\nSELECT '__total__', CAST(" + " + ".join(_NP_ORDER) + " AS BIGINT) FROM w"
    + "\nUNION ALL\nSELECT '__complete_rows__', CAST(complete_rows AS BIGINT) FROM w"
)
