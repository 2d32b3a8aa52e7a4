"""Date parsing and calendar flags as column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts found in collected records (Spark datetime patterns, English months).
DETAIL_DATE = "dd MMM yyyy"  # '07 Jul 2017'
LEDGER_DATE = "MMM d, yyyy"  # 'Jul 7, 2017'

# Weekday numbers as Spark's ``weekday`` counts them (Monday is 0): Friday to Sunday.
WEEKEND_DAYS = (4, 5, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str) -> Column:
    """Text to a date with one layout; anything unparseable gives null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("date")


def iso_text(c: Column | str) -> Column:
    """A date as 'yyyy-mm-dd' text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def weekday_flag(c: Column | str, days: Iterable[int] = WEEKEND_DAYS) -> Column:
    """1 when the date falls on one of ``days`` (Monday is 0), 0 otherwise, null for null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.when(F.weekday(c).isin(list(days)), 1).otherwise(0))
