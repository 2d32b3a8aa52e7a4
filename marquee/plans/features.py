"""The film feature matrix and the transforms every modelling job starts from.

The film set F holds the latest detail record of each title id whose second
gross reading is above 0. Fitted statistics (means, minima and maxima,
vocabularies, medians) are computed by one aggregation and applied as
column expressions, so applying them never shuffles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import (
    DETAIL_DATE,
    GROSS_BAND_EDGES,
    bin_right_closed,
    clean_elements,
    clean_list,
    leading_int,
    null_if_missing,
    parse_amount,
    parse_currency,
    parse_date,
    plain_int,
    weekday_flag,
)
from marquee.operators.ranking import row_number_by
from marquee.plans.common import latest_details, table
from marquee.plans.reference import convert_currency
from marquee.session import cut_lineage

# Seed of the repeatable train/test split and the share of films held out.
SPLIT_SEED = "1991"
TEST_SHARE = 0.2
FOLDS = 10
# The scaled features used by neighbour, PCA and oversampling jobs.
SCALED_FEATURES = ["budget_usd", "runtime", "trailers", "year", "actors_exp"]
# The regression design: log budget and the numeric film features.
DESIGN_FEATURES = ["lb", "runtime", "trailers", "year", "actors_exp", "n_genres", "usa", "drama"]

FEATURE_COLUMNS = [
    "movie_id", "gross", "budget_usd", "runtime", "trailers", "n_genres", "n_countries", "usa", "drama",
    "year", "weekend", "actors_exp",
]


FEATURE_SOURCES = ("budget", "released_date", "duration", "num_trailers", "genre", "country")


def latest_films(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Latest record per movie_id, with the named detail columns and ``gross``, null where it is not known.

    Only these columns are read and shuffled.
    """
    details = table(spark, root, "film_details").select("movie_id", "fetched_at", "record_id", "box_office_usd_2", *columns)
    return with_known_gross(latest_details(details))


def with_known_gross(details: DataFrame) -> DataFrame:
    """Detail records with ``gross`` in dollars, null where it is not known."""
    gross = parse_amount("box_office_usd_2")
    return details.withColumn("gross", F.when(gross > 0, gross))


def film_set(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The films of ``latest_films`` with a known gross."""
    return latest_films(spark, root, *columns).filter(F.col("gross").isNotNull())


def film_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One numeric feature row per film with a known gross."""
    return film_features(spark, root, film_set(spark, root, *FEATURE_SOURCES))


def film_features(spark: SparkSession, root: str, films: DataFrame, *kept: str) -> DataFrame:
    """One numeric feature row per given film, which has the columns named in ``FEATURE_SOURCES``; ``kept`` columns stay as they are."""
    released = parse_date("released_date", DETAIL_DATE)
    base = films.select(
        "movie_id",
        "gross",
        parse_amount("budget").alias("amount"),
        parse_currency("budget").alias("currency"),
        F.year(released).cast("int").alias("year"),
        leading_int(null_if_missing("duration")).alias("runtime"),
        plain_int("num_trailers").alias("trailers"),
        F.coalesce(F.size(clean_list("genre")), F.lit(0)).cast("int").alias("n_genres"),
        F.coalesce(F.size(clean_list("country")), F.lit(0)).cast("int").alias("n_countries"),
        F.when(F.array_contains("country", "USA"), 1).otherwise(0).alias("usa"),
        F.when(F.array_contains("genre", "Drama"), 1).otherwise(0).alias("drama"),
        weekday_flag(released).cast("int").alias("weekend"),
        *kept,
    )
    usd = convert_currency(base, table(spark, root, "exchange_rates"), "amount", "currency", "year")
    exp = table(spark, root, "cast_experience").select("movie_id", F.col("actors_avg_experience").alias("actors_exp"))
    return usd.withColumnRenamed("usd", "budget_usd").join(exp, ["movie_id"], "left").select(*FEATURE_COLUMNS, *kept)


FILM_FEATURES_CTE = r"""
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, record_id DESC) AS rn
           FROM film_details) WHERE rn = 1),
fs AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(replace(box_office_usd_2, ',', ''), '(\d+)', 1), '') AS BIGINT) AS gross
       FROM latest),
f0 AS (SELECT movie_id, gross,
    TRY_CAST(NULLIF(regexp_extract(replace(budget, ',', ''), '(\d+)', 1), '') AS BIGINT) AS amount,
    CASE WHEN regexp_matches(budget, '[0-9]') THEN
      CASE regexp_replace(regexp_extract(budget, '^([^0-9]*)[0-9]', 1), '[\s\x{00A0}]+', '', 'g')
        WHEN '€' THEN 'EUR' WHEN '£' THEN 'GBP' WHEN '$' THEN 'USD' WHEN '' THEN 'USD'
        ELSE regexp_replace(regexp_extract(budget, '^([^0-9]*)[0-9]', 1), '[\s\x{00A0}]+', '', 'g') END END AS currency,
    CAST(try_strptime(released_date, '%d %b %Y') AS DATE) AS released,
    CASE WHEN duration IS NULL OR regexp_replace(duration, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') IN ('', 'N/A') THEN NULL
         ELSE TRY_CAST(NULLIF(regexp_extract(duration, '^[\s\x{00A0}]*(\d+)', 1), '') AS INTEGER) END AS runtime,
    CASE WHEN regexp_matches(regexp_replace(num_trailers, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '^\d+$')
         THEN TRY_CAST(regexp_replace(num_trailers, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS INTEGER) END AS trailers,
    CAST(CASE WHEN genre IS NOT NULL AND len(list_filter(genre, lambda e: e IS NULL OR
         regexp_replace(e, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '' OR e = 'N/A')) = 0 THEN len(genre) ELSE 0 END AS INTEGER) AS n_genres,
    CAST(CASE WHEN country IS NOT NULL AND len(list_filter(country, lambda e: e IS NULL OR
         regexp_replace(e, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '' OR e = 'N/A')) = 0 THEN len(country) ELSE 0 END AS INTEGER) AS n_countries,
    CASE WHEN list_contains(country, 'USA') THEN 1 ELSE 0 END AS usa,
    CASE WHEN list_contains(genre, 'Drama') THEN 1 ELSE 0 END AS drama
  FROM fs WHERE gross > 0),
ffm AS (SELECT f0.movie_id, f0.gross,
    CAST(CASE WHEN f0.amount = 0 THEN NULL WHEN f0.currency = 'USD' THEN f0.amount
         WHEN year(f0.released) >= 1960 THEN trunc(f0.amount / r.rate) END AS BIGINT) AS budget_usd,
    f0.runtime, f0.trailers, f0.n_genres, f0.n_countries, f0.usa, f0.drama,
    CAST(year(f0.released) AS INTEGER) AS year,
    CAST(CASE WHEN f0.released IS NULL THEN NULL WHEN isodow(f0.released) IN (5, 6, 7) THEN 1 ELSE 0 END AS INTEGER) AS weekend,
    ce.actors_avg_experience AS actors_exp
  FROM f0 LEFT JOIN exchange_rates r ON f0.currency = r.currency AND year(f0.released) = r.year
  LEFT JOIN cast_experience ce ON f0.movie_id = ce.movie_id)
"""

FILM_FEATURE_MATRIX_SQL = "WITH " + FILM_FEATURES_CTE + "SELECT * FROM ffm"

# --------------------------------------------------------------------------
# genre_multi_hot

def vocabulary(df: DataFrame, col: str) -> DataFrame:
    """Distinct clean elements of a list column, as a table with column ``value``."""
    return df.select(F.explode(clean_elements(col)).alias("value")).distinct()


def multi_hot_long(df: DataFrame, id_col: str, col: str, vocab: DataFrame, name: str) -> DataFrame:
    """One row per (id, vocabulary value) with flag 1 when the clean list holds the value.

    The vocabulary reaches the rows as one sorted list, so each row is expanded where it lies.
    """
    listed = vocab.agg(F.array_sort(F.collect_list("value")).alias("_vocabulary"))
    rows = df.select(id_col, clean_list(col).alias("_l")).join(listed).select(id_col, "_l", F.explode("_vocabulary").alias(name))
    return rows.select(id_col, name, F.when(F.array_contains("_l", F.col(name)), 1).otherwise(0).alias("flag"))


def genre_multi_hot(spark: SparkSession, root: str) -> DataFrame:
    """One indicator per (film, genre) over the genre vocabulary fitted on all films."""
    films = film_set(spark, root, "genre")
    return multi_hot_long(films, "movie_id", "genre", vocabulary(films, "genre"), "genre")


GENRE_MULTI_HOT_SQL = r"""
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, record_id DESC) AS rn
           FROM film_details) WHERE rn = 1),
fs AS (SELECT *, CASE WHEN genre IS NOT NULL AND len(list_filter(genre, lambda e: e IS NULL OR
         regexp_replace(e, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '' OR e = 'N/A')) = 0 THEN genre END AS cg
       FROM latest WHERE TRY_CAST(NULLIF(regexp_extract(replace(box_office_usd_2, ',', ''), '(\d+)', 1), '') AS BIGINT) > 0),
v AS (SELECT DISTINCT g FROM (SELECT unnest(genre) AS g FROM fs)
      WHERE g IS NOT NULL AND regexp_replace(g, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> '' AND g <> 'N/A')
SELECT fs.movie_id, v.g AS genre, CASE WHEN coalesce(list_contains(fs.cg, v.g), false) THEN 1 ELSE 0 END AS flag
FROM fs, v
"""

# --------------------------------------------------------------------------
# impute_mean_features

IMPUTED_COLUMNS = ["movie_id", "gross", "budget_usd", "runtime", "trailers", "year", "weekend", "actors_exp"]


def impute_means(ffm: DataFrame, *kept: str) -> DataFrame:
    """Fill nulls: runtime and trailers by the rounded mean, budget (truncated) and experience by the mean.

    Year and weekend nulls become 0. The means come from one aggregation of
    the known values; known values are never changed. ``kept`` columns stay as they are.
    """
    m = ffm.agg(
        F.bround(F.avg("runtime"), 0).alias("runtime"),
        F.bround(F.avg("trailers"), 0).alias("trailers"),
        F.avg("budget_usd").alias("budget_usd"),
        F.avg("actors_exp").alias("actors_exp"),
    ).first()
    return ffm.select(
        "movie_id",
        "gross",
        F.coalesce("budget_usd", F.lit(m["budget_usd"]).cast("bigint")).alias("budget_usd"),
        F.coalesce("runtime", F.lit(m["runtime"]).cast("int")).alias("runtime"),
        F.coalesce("trailers", F.lit(m["trailers"]).cast("int")).alias("trailers"),
        F.coalesce("year", F.lit(0)).cast("int").alias("year"),
        F.coalesce("weekend", F.lit(0)).cast("int").alias("weekend"),
        F.coalesce("actors_exp", F.lit(m["actors_exp"]).cast("double")).alias("actors_exp"),
        "n_genres",
        "usa",
        "drama",
        *kept,
    )


def imputed_features(spark: SparkSession, root: str) -> DataFrame:
    """Imputed feature rows (with n_genres, usa and drama kept for the regression design).

    The feature matrix (one row per film) is cached: fitting the means and
    every later statistic reads it instead of re-parsing the raw records.
    """
    return cut_lineage(impute_means(cut_lineage(film_feature_matrix(spark, root))))


def impute_mean_features(spark: SparkSession, root: str) -> DataFrame:
    """Film features with missing runtime, trailers, budget and experience filled by means."""
    return imputed_features(spark, root).select(*IMPUTED_COLUMNS)


IMPUTED_CTE = """,
mv AS (SELECT round_even(avg(runtime), 0) AS runtime, round_even(avg(trailers), 0) AS trailers,
              avg(budget_usd) AS budget_usd, avg(actors_exp) AS actors_exp FROM ffm),
imp AS (SELECT ffm.movie_id, ffm.gross, coalesce(ffm.budget_usd, CAST(trunc(mv.budget_usd) AS BIGINT)) AS budget_usd,
    CAST(coalesce(ffm.runtime, mv.runtime) AS INTEGER) AS runtime, CAST(coalesce(ffm.trailers, mv.trailers) AS INTEGER) AS trailers,
    CAST(coalesce(ffm.year, 0) AS INTEGER) AS year, CAST(coalesce(ffm.weekend, 0) AS INTEGER) AS weekend,
    coalesce(ffm.actors_exp, mv.actors_exp) AS actors_exp, ffm.n_genres, ffm.usa, ffm.drama FROM ffm, mv)
"""

IMPUTE_MEAN_FEATURES_SQL = (
    "WITH " + FILM_FEATURES_CTE + IMPUTED_CTE
    + "SELECT movie_id, gross, budget_usd, runtime, trailers, year, weekend, actors_exp FROM imp"
)

# --------------------------------------------------------------------------
# random_split / ordered_split / gross_band_labels / assign_folds


def split_column(id_col: str, seed: str = SPLIT_SEED, test_share: float = TEST_SHARE) -> F.Column:
    """'test' when the first 8 hex digits of md5(seed || id) fall below ``test_share`` of 16^8."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(seed), F.col(id_col))), 1, 8), 16, 10).cast("long")
    return F.when(h < F.lit(math.ceil(test_share * 16**8)), F.lit("test")).otherwise(F.lit("train"))


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of films, fixed by each film's id alone."""
    return film_set(spark, root).select("movie_id", split_column("movie_id").alias("split"))


_SPLIT_SQL = "CASE WHEN CAST(('0x' || substr(md5('1991' || movie_id), 1, 8)) AS BIGINT) < 858993460 THEN 'test' ELSE 'train' END"

RANDOM_SPLIT_SQL = "WITH " + FILM_FEATURES_CTE + f"SELECT movie_id, {_SPLIT_SQL} AS split FROM ffm"


def ordered_split(spark: SparkSession, root: str, train_share: float = 0.8) -> DataFrame:
    """Films in release order (undated last, then by id): the first floor(0.8 n) train."""
    films = film_set(spark, root, "released_date").select("movie_id", parse_date("released_date", DETAIL_DATE).alias("released"))
    n = films.count()
    cut = int(train_share * n)
    numbered = row_number_by(films, [], [F.col("released").asc_nulls_last(), F.col("movie_id").asc()], "pos")
    return numbered.select(
        "movie_id", "pos", F.when(F.col("pos") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


ORDERED_SPLIT_SQL = "WITH " + FILM_FEATURES_CTE + """,
o AS (SELECT movie_id, row_number() OVER (ORDER BY released ASC NULLS LAST, movie_id ASC) AS pos, count(*) OVER () AS n FROM f0)
SELECT movie_id, CAST(pos AS BIGINT) AS pos, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM o
"""


def band_column(col: str = "gross") -> F.Column:
    return bin_right_closed(col, GROSS_BAND_EDGES)


def gross_band_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each film's gross band (right-closed at 1M, 10M, 100M) and the size of its band."""
    films = film_set(spark, root).select("movie_id", "gross", band_column().alias("band"))
    sizes = films.groupBy("band").agg(F.count(F.lit(1)).alias("class_films"))
    return films.join(sizes, ["band"], "inner").select("movie_id", "gross", "band", "class_films")


_BAND_SQL = "CAST(CASE WHEN gross <= 1000000 THEN 0 WHEN gross <= 10000000 THEN 1 WHEN gross <= 100000000 THEN 2 ELSE 3 END AS INTEGER)"

GROSS_BAND_LABELS_SQL = "WITH " + FILM_FEATURES_CTE + f""",
b AS (SELECT movie_id, gross, {_BAND_SQL} AS band FROM ffm)
SELECT movie_id, gross, band, count(*) OVER (PARTITION BY band) AS class_films FROM b
"""


def fold_assignment(films: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(movie_id, band, fold): within each band, films in md5 order take folds 0, 1, ... in turn.

    Numbering is skew-safe, so a band holding most films is still spread
    over many tasks.
    """
    keyed = films.select("movie_id", "band", F.md5(F.col("movie_id")).alias("_h"))
    numbered = row_number_by(keyed, ["band"], ["_h", "movie_id"], "_pos")
    return numbered.select("movie_id", "band", F.pmod(F.col("_pos") - 1, F.lit(folds)).cast("int").alias("fold"))


def train_bands(spark: SparkSession, root: str) -> DataFrame:
    films = film_set(spark, root)
    return films.filter(split_column("movie_id") == "train").select("movie_id", band_column().alias("band"))


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Training films assigned to 10 folds, balanced within each gross band."""
    return fold_assignment(train_bands(spark, root))


ASSIGN_FOLDS_SQL = "WITH " + FILM_FEATURES_CTE + f""",
t AS (SELECT movie_id, {_BAND_SQL} AS band FROM ffm WHERE {_SPLIT_SQL} = 'train')
SELECT movie_id, band, CAST((row_number() OVER (PARTITION BY band ORDER BY md5(movie_id), movie_id) - 1) % 10 AS INTEGER) AS fold
FROM t
"""

# --------------------------------------------------------------------------
# min_max_scaled


def fit_min_max(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    aggs = [F.min(c).alias(f"{c}__min") for c in cols] + [F.max(c).alias(f"{c}__max") for c in cols]
    r = train.agg(*aggs).first()
    return {c: (r[f"{c}__min"], r[f"{c}__max"]) for c in cols}


def apply_min_max(df: DataFrame, stats: dict[str, tuple[float, float]]) -> list[F.Column]:
    """Scaled columns ``(x - min) / (max - min)``, unclipped; a constant training column gives 0."""
    out = []
    for c, (lo, hi) in stats.items():
        if lo is None or hi is None or hi == lo:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))).alias(c))
    return out


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Imputed films with split, band and the five features scaled to the training range."""
    imp = imputed_features(spark, root).withColumn("split", split_column("movie_id")).withColumn("band", band_column())
    stats = fit_min_max(imp.filter(F.col("split") == "train"), SCALED_FEATURES)
    return imp.select("movie_id", "split", "band", "gross", *apply_min_max(imp, stats))


def min_max_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Five features scaled to their training-row range, applied unclipped to every film."""
    return scaled_features(spark, root).select("movie_id", "split", *SCALED_FEATURES)


def _scaled_sql() -> str:
    cols = SCALED_FEATURES
    mm = ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in cols)
    sc = ", ".join(
        f"CASE WHEN mm.{c}_hi = mm.{c}_lo THEN 0.0 ELSE (s.{c} - mm.{c}_lo) / (mm.{c}_hi - mm.{c}_lo) END AS {c}" for c in cols
    )
    return f""",
s AS (SELECT imp.*, {_SPLIT_SQL} AS split, {_BAND_SQL} AS band FROM imp),
mm AS (SELECT {mm} FROM s WHERE split = 'train'),
sc AS (SELECT s.movie_id, s.split, s.band, s.gross, {sc} FROM s, mm)
"""


SCALED_CTE = _scaled_sql()
MIN_MAX_SCALED_SQL = "WITH " + FILM_FEATURES_CTE + IMPUTED_CTE + SCALED_CTE + "SELECT movie_id, split, " + ", ".join(SCALED_FEATURES) + " FROM sc"

# --------------------------------------------------------------------------
# duplicate_award_columns


def equal_column_groups(df: DataFrame, cols: list[str]) -> list[tuple[str, bool, str]]:
    """(column, kept, same_as) with columns equal on every row (nulls equal) grouped.

    One aggregation counts, for every pair of columns, the rows where they
    differ; the pair matrix is columns-squared in size, not rows.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    aggs = [F.count_if(~F.col(a).eqNullSafe(F.col(b))).alias(f"{i}") for i, (a, b) in enumerate(pairs)]
    r = df.agg(*aggs).first() if aggs else None
    parent = {c: c for c in cols}

    def find(c: str) -> str:
        while parent[c] != c:
            c = parent[c]
        return c

    for i, (a, b) in enumerate(pairs):
        if r[f"{i}"] == 0:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    groups: dict[str, list[str]] = {}
    for c in cols:
        groups.setdefault(find(c), []).append(c)
    last = {c: members[-1] for members in groups.values() for c in members}
    return [(c, last[c] == c, last[c]) for c in cols]


def duplicate_award_columns(spark: SparkSession, root: str) -> DataFrame:
    """Award columns equal on every row; only the last of each equal group is kept."""
    from pyspark.sql import types as T

    aw = table(spark, root, "cast_awards")
    numeric = [f.name for f in aw.schema.fields if isinstance(f.dataType, T.NumericType)]
    rows = equal_column_groups(aw, numeric)
    return spark.createDataFrame(rows, "column string, kept boolean, same_as string")

# --------------------------------------------------------------------------
# studio_average_gross


def studio_average_gross(spark: SparkSession, root: str) -> DataFrame:
    """Average gross of each studio's films, with the studio's most frequent name."""
    films = film_set(spark, root, "production_studios_ids", "production_studios")
    pairs = films.select(
        "movie_id", "gross", F.explode(F.arrays_zip("production_studios_ids", "production_studios")).alias("p")
    ).select("movie_id", "gross", F.col("p.production_studios_ids").alias("studio_id"), F.col("p.production_studios").alias("name"))
    pairs = pairs.filter(null_if_missing("studio_id").isNotNull())
    per_film = pairs.select("studio_id", "movie_id", "gross").distinct()
    stats = per_film.groupBy("studio_id").agg(F.count(F.lit(1)).alias("films"), F.avg("gross").alias("mean_gross"))
    names = pairs.filter(F.col("name").isNotNull()).groupBy("studio_id", "name").agg(F.count(F.lit(1)).alias("_n"))
    best = names.groupBy("studio_id").agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("name"))).alias("b"))
    return stats.join(best.select("studio_id", F.col("b.name").alias("name")), ["studio_id"], "left").select(
        "studio_id", "name", "films", "mean_gross"
    )


STUDIO_AVERAGE_GROSS_SQL = r"""
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, record_id DESC) AS rn
           FROM film_details) WHERE rn = 1),
fs AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(replace(box_office_usd_2, ',', ''), '(\d+)', 1), '') AS BIGINT) AS gross FROM latest),
f AS (SELECT * FROM fs WHERE gross > 0 AND production_studios_ids IS NOT NULL),
p0 AS (SELECT movie_id, gross, production_studios_ids[i] AS studio_id, production_studios[i] AS name
      FROM f, range(1, CAST(greatest(len(production_studios_ids), len(coalesce(production_studios, []))) + 1 AS BIGINT)) t(i)),
p AS (SELECT * FROM p0 WHERE regexp_replace(studio_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') NOT IN ('', 'N/A')),
pf AS (SELECT DISTINCT studio_id, movie_id, gross FROM p),
st AS (SELECT studio_id, count(*) AS films, avg(gross) AS mean_gross FROM pf GROUP BY studio_id),
nm AS (SELECT studio_id, name, count(*) AS n FROM p WHERE name IS NOT NULL GROUP BY studio_id, name),
bn AS (SELECT studio_id, name FROM (SELECT *, row_number() OVER (PARTITION BY studio_id ORDER BY n DESC, name ASC) AS r FROM nm) WHERE r = 1)
SELECT st.studio_id, bn.name, st.films, st.mean_gross FROM st LEFT JOIN bn ON st.studio_id = bn.studio_id
"""
