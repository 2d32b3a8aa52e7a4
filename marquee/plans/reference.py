"""Money, calendar and yearly reference jobs.

Exchange rates and ticket prices are yearly reference tables (a few hundred
rows whatever the catalog size); they are broadcast after a row-count check
so the large side is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import (
    DETAIL_DATE,
    LEDGER_DATE,
    RUNTIME_EDGES,
    bin_right_closed,
    flag,
    iso_text,
    leading_int,
    parse_amount,
    parse_currency,
    parse_date,
    parse_decimal,
    recode,
    weekday_flag,
)
from marquee.operators.series import fill_series_gaps
from marquee.plans.common import clean_ledger_rows, table

# Foreign amounts dated before this year are not converted (no reliable rate).
FIRST_RATE_YEAR = 1960

# --------------------------------------------------------------------------
# budget_in_usd


def convert_currency(df: DataFrame, rates: DataFrame, amount: str, currency: str, year: str, min_year: int = FIRST_RATE_YEAR) -> DataFrame:
    """Add ``usd``: whole US dollars of ``amount`` in ``currency`` at the rate of ``year``.

    Rates are units per USD. USD amounts pass through; other currencies use
    ``trunc(amount / rate)``; null when no rate exists for that year, when the
    year is before ``min_year``, or when the amount is 0.
    """
    r = rates.select(F.col("currency").alias("_cur"), F.col("year").alias("_yr"), "rate")
    joined = df.join(r, (F.col(currency) == F.col("_cur")) & (F.col(year) == F.col("_yr")), "left")
    foreign = F.when(F.col(year) >= min_year, F.try_divide(F.col(amount), F.col("rate")).cast("bigint"))
    usd = F.when(F.col(amount) == 0, F.lit(None)).when(F.col(currency) == "USD", F.col(amount)).otherwise(foreign)
    return joined.withColumn("usd", usd.cast("bigint")).drop("_cur", "_yr", "rate")


def budgets_usd(details: DataFrame, rates: DataFrame) -> DataFrame:
    """Per detail record: parsed budget amount, currency, release year and US dollars."""
    parsed = details.select(
        "record_id",
        parse_amount("budget").alias("amount"),
        parse_currency("budget").alias("currency"),
        F.year(parse_date("released_date", DETAIL_DATE)).cast("int").alias("year"),
    )
    return convert_currency(parsed, rates, "amount", "currency", "year")


def budget_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Detail-record budgets in any currency converted to whole US dollars with the yearly rate."""
    return budgets_usd(table(spark, root, "film_details"), table(spark, root, "exchange_rates")).select(
        "record_id", "amount", "currency", "year", "usd"
    )


BUDGET_IN_USD_SQL = r"""
WITH p AS (
  SELECT record_id,
    TRY_CAST(NULLIF(regexp_extract(replace(budget, ',', ''), '(\d+)', 1), '') AS BIGINT) AS amount,
    CASE WHEN regexp_matches(budget, '[0-9]') THEN
      CASE regexp_replace(regexp_extract(budget, '^([^0-9]*)[0-9]', 1), '[\s\x{00A0}]+', '', 'g')
        WHEN '€' THEN 'EUR' WHEN '£' THEN 'GBP' WHEN '$' THEN 'USD' WHEN '' THEN 'USD'
        ELSE regexp_replace(regexp_extract(budget, '^([^0-9]*)[0-9]', 1), '[\s\x{00A0}]+', '', 'g') END
    END AS currency,
    CAST(year(CAST(try_strptime(released_date, '%d %b %Y') AS DATE)) AS INTEGER) AS year
  FROM film_details)
SELECT p.record_id, p.amount, p.currency, p.year,
  CAST(CASE WHEN p.amount = 0 THEN NULL WHEN p.currency = 'USD' THEN p.amount
       WHEN p.year >= 1960 THEN trunc(p.amount / r.rate) END AS BIGINT) AS usd
FROM p LEFT JOIN exchange_rates r ON p.currency = r.currency AND p.year = r.year
"""

# --------------------------------------------------------------------------
# release_calendar


def calendar_columns(date_col) -> list:
    return [
        date_col.alias("released"),
        F.year(date_col).cast("int").alias("year"),
        iso_text(date_col).alias("iso"),
        weekday_flag(date_col).cast("int").alias("weekend"),
    ]


def release_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Release dates of both sources as ISO dates, years and a weekend-release flag."""
    d = table(spark, root, "film_details").select(
        F.lit("details").alias("source"),
        F.col("record_id").cast("string").alias("source_key"),
        *calendar_columns(parse_date("released_date", DETAIL_DATE)),
    )
    l = table(spark, root, "ledger_entries").select(
        F.lit("ledger").alias("source"),
        F.concat_ws(":", "page_letter", F.col("row_no").cast("string"), F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss")).alias("source_key"),
        *calendar_columns(parse_date("release_date", LEDGER_DATE)),
    )
    return d.unionByName(l)


RELEASE_CALENDAR_SQL = r"""
WITH d AS (SELECT 'details' AS source, CAST(record_id AS VARCHAR) AS source_key,
                  CAST(try_strptime(released_date, '%d %b %Y') AS DATE) AS released FROM film_details),
l AS (SELECT 'ledger' AS source, page_letter || ':' || CAST(row_no AS VARCHAR) || ':' || strftime(fetched_at, '%Y-%m-%dT%H:%M:%S') AS source_key,
             CAST(try_strptime(release_date, '%b %-d, %Y') AS DATE) AS released FROM ledger_entries),
u AS (SELECT * FROM d UNION ALL SELECT * FROM l)
SELECT source, source_key, released, CAST(year(released) AS INTEGER) AS year, strftime(released, '%Y-%m-%d') AS iso,
       CAST(CASE WHEN released IS NULL THEN NULL WHEN isodow(released) IN (5, 6, 7) THEN 1 ELSE 0 END AS INTEGER) AS weekend
FROM u
"""

# --------------------------------------------------------------------------
# runtime_bins


def runtime_bins(spark: SparkSession, root: str) -> DataFrame:
    """Runtimes in minutes with right-closed bins and short / medium flags."""
    d = table(spark, root, "film_details").select("record_id", leading_int("duration").alias("runtime"))
    b = bin_right_closed("runtime", RUNTIME_EDGES)
    return d.select(
        "record_id", "runtime", b.alias("bin"), flag(b == 0).alias("short_flag"), flag(b == 1).alias("medium_flag")
    )


RUNTIME_BINS_SQL = r"""
WITH r AS (SELECT record_id, TRY_CAST(NULLIF(regexp_extract(duration, '^[\s\x{00A0}]*(\d+)', 1), '') AS INTEGER) AS runtime
           FROM film_details),
b AS (SELECT record_id, runtime, CAST(CASE WHEN runtime IS NULL THEN NULL WHEN runtime <= 80 THEN 0
          WHEN runtime <= 130 THEN 1 ELSE 2 END AS INTEGER) AS bin FROM r)
SELECT record_id, runtime, bin, CASE WHEN bin = 0 THEN 1 ELSE 0 END AS short_flag,
       CASE WHEN bin = 1 THEN 1 ELSE 0 END AS medium_flag FROM b
"""

# --------------------------------------------------------------------------
# rating_indicators

# Raw age-rating labels folded into the five classes G, PG, PG-13, R and NC-17.
RATING_FOLDS = {
    "A": "G", "AA": "G", "E": "G", "U": "G", "NOT RATED": "G",
    "GP": "PG",
    "12": "PG-13", "12A": "PG-13",
    "15": "R",
    "18": "NC-17", "X": "NC-17", "REJECTED": "NC-17", "(BANNED)": "NC-17",
}
# Indicator columns of the folded classes; G, first alphabetically, is the dropped level.
RATING_INDICATORS = {"is_pg": "PG", "is_pg13": "PG-13", "is_r": "R", "is_nc17": "NC-17"}


def fold_rating(c) -> F.Column:
    return recode(c, RATING_FOLDS)


def rating_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Age ratings folded into five classes and encoded as indicators (G is the dropped level)."""
    d = table(spark, root, "film_details").select("record_id", fold_rating("age_restrictions").alias("rating"))
    return d.select("record_id", "rating", *[flag(F.col("rating") == v).alias(k) for k, v in RATING_INDICATORS.items()])


RATING_INDICATORS_SQL = """
WITH r AS (SELECT record_id, CASE
    WHEN age_restrictions IN ('A', 'AA', 'E', 'U', 'NOT RATED') THEN 'G'
    WHEN age_restrictions = 'GP' THEN 'PG'
    WHEN age_restrictions IN ('12', '12A') THEN 'PG-13'
    WHEN age_restrictions = '15' THEN 'R'
    WHEN age_restrictions IN ('18', 'X', 'REJECTED', '(BANNED)') THEN 'NC-17'
    ELSE age_restrictions END AS rating FROM film_details)
SELECT record_id, rating,
  CASE WHEN rating = 'PG' THEN 1 ELSE 0 END AS is_pg, CASE WHEN rating = 'PG-13' THEN 1 ELSE 0 END AS is_pg13,
  CASE WHEN rating = 'R' THEN 1 ELSE 0 END AS is_r, CASE WHEN rating = 'NC-17' THEN 1 ELSE 0 END AS is_nc17
FROM r
"""

# --------------------------------------------------------------------------
# ticket_price_series

SERIES_FIRST_YEAR = 1910
SERIES_LAST_YEAR = 2017


def price_series(prices: DataFrame, lo: int = SERIES_FIRST_YEAR, hi: int = SERIES_LAST_YEAR) -> DataFrame:
    """Yearly average ticket price completed from ``lo`` to ``hi`` (midpoint of neighbours)."""
    p = prices.select(F.col("year").cast("int").alias("year"), parse_decimal("avg_ticket_price").alias("price"))
    return fill_series_gaps(p, "year", "price", lo, hi)


def ticket_price_series(spark: SparkSession, root: str) -> DataFrame:
    """The yearly average ticket price series from 1910 to 2017 with gaps filled."""
    return price_series(table(spark, root, "ticket_prices"))


TICKET_PRICE_SERIES_SQL = """
WITH p AS (SELECT year, TRY_CAST(replace(replace(avg_ticket_price, '$', ''), ',', '') AS DOUBLE) AS price
           FROM ticket_prices WHERE year BETWEEN 1910 AND 2017),
s AS (SELECT CAST(range AS INTEGER) AS year FROM range(1910, 2018)),
j AS (SELECT s.year, p.price FROM s LEFT JOIN p ON s.year = p.year),
w AS (SELECT year, price,
        (SELECT price FROM p WHERE p.year < j.year ORDER BY p.year DESC LIMIT 1) AS prv,
        (SELECT price FROM p WHERE p.year > j.year ORDER BY p.year ASC LIMIT 1) AS nxt FROM j)
SELECT year, CASE WHEN price IS NOT NULL THEN price WHEN prv IS NULL THEN nxt WHEN nxt IS NULL THEN prv
                  ELSE (prv + nxt) / 2 END AS price,
       CASE WHEN price IS NULL THEN 1 ELSE 0 END AS filled
FROM w
"""

# --------------------------------------------------------------------------
# gross_in_2017_prices

BASE_PRICE_YEAR = 2017


def adjust_by_index(df: DataFrame, series: DataFrame, value: str, year: str, base: int = BASE_PRICE_YEAR) -> DataFrame:
    """Add ``adjusted``: ``trunc(value / price[year] * price[base])``; null outside the series."""
    s = series.select(F.col("year").alias("_y"), F.col("price").alias("_p"))
    row = series.filter(F.col("year") == base).select("price").first()
    base_price = F.lit(row["price"] if row else None).cast("double")
    joined = df.join(s, F.col(year) == F.col("_y"), "left")
    adjusted = (F.try_divide(F.col(value), F.col("_p")) * base_price).cast("bigint")
    return joined.withColumn("adjusted", adjusted).drop("_y", "_p")


def gross_in_2017_prices(spark: SparkSession, root: str) -> DataFrame:
    """Dated clean-ledger grosses restated in 2017 ticket prices."""
    ledger = clean_ledger_rows(table(spark, root, "ledger_entries")).filter(F.col("year").isNotNull())
    series = price_series(table(spark, root, "ticket_prices"))
    return adjust_by_index(ledger, series, "gross", "year").select("movie", "release", "year", "gross", "adjusted")


def _gross_2017_sql() -> str:
    from marquee.plans.catalog import CLEAN_LEDGER_SQL

    return (
        "WITH cl AS (" + CLEAN_LEDGER_SQL + "),\nts AS (" + TICKET_PRICE_SERIES_SQL + ")\n"
        + """SELECT cl.movie, cl.release, cl.year, cl.gross,
  CAST(trunc(cl.gross / ts.price * (SELECT price FROM ts WHERE year = 2017)) AS BIGINT) AS adjusted
FROM cl LEFT JOIN ts ON cl.year = ts.year WHERE cl.year IS NOT NULL"""
    )


GROSS_IN_2017_PRICES_SQL = _gross_2017_sql()
