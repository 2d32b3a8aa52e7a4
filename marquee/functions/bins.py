"""Binning of numbers into bands as column expressions.

Two conventions occur: right-closed bands (a value on an edge belongs to the
lower band) for targets and budgets, and left-closed bands for histograms and
error axes. Both cover every non-null value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gross bands used as the class target: up to 1M, 10M, 100M, and above.
GROSS_BAND_EDGES = (1_000_000, 10_000_000, 100_000_000)
# Finer gross bands for error reports: up to 1M, 10M, 50M, 100M, and above.
REPORT_BAND_EDGES = (1e6, 1e7, 5e7, 1e8)
# Budget bands used to impute missing budgets, numbered from 1.
BUDGET_BAND_EDGES = (5e6, 15e6, 35e6, 80e6, 1e8)
# Runtime bands in minutes: short, medium, long.
RUNTIME_EDGES = (80, 130)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bin_right_closed(c: Column | str, edges: Sequence[float], base: int = 0) -> Column:
    """Band number with right-closed bands: ``x <= edges[0]`` is ``base``, and so on."""
    c = _col(c)
    expr = F.lit(base + len(edges))
    for i in range(len(edges) - 1, -1, -1):
        expr = F.when(c <= F.lit(edges[i]), F.lit(base + i)).otherwise(expr)
    return F.when(c.isNotNull(), expr).cast("int")


def bin_left_closed(c: Column | str, edges: Sequence[float], base: int = 0) -> Column:
    """Band number with left-closed bands: ``x < edges[0]`` is ``base``, and so on."""
    c = _col(c)
    expr = F.lit(base + len(edges))
    for i in range(len(edges) - 1, -1, -1):
        expr = F.when(c < F.lit(edges[i]), F.lit(base + i)).otherwise(expr)
    return F.when(c.isNotNull(), expr).cast("int")


def flag(cond: Column) -> Column:
    """A predicate as a 0/1 integer, with null counted as 0."""
    return F.when(cond, 1).otherwise(0)
