"""Principal components of wide tables: hundreds of numeric columns, any number of rows.

Every task multiplies its rows in NumPy blocks and hands on one matrix of sums,
so what is shuffled grows with tasks and columns and never with rows. Only the
summed matrix reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components with a smaller share of the total variance are rounding errors.
LEAST_SHARE = 1e-9


@dataclass
class WideMoments:
    """Of the fitted rows: their number, and per column sum, products, least and greatest value.

    ``mark`` is a fingerprint of each column over all rows: equal columns have equal marks.
    """

    n: int
    total: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mark: np.ndarray


@dataclass
class Components:
    """``(row[columns] - centre) @ axes`` projects a row; ``share`` is each axis' part of the variance."""

    columns: list[str]
    centre: np.ndarray
    axes: np.ndarray
    share: np.ndarray


def _block(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """The named columns as a matrix of doubles, nulls as 0."""
    x = np.empty((batch.num_rows, len(columns)))
    for j, c in enumerate(columns):
        x[:, j] = batch.column(c).cast(pa.float64()).fill_null(0.0).to_numpy(zero_copy_only=False)
    return x + 0.0  # one spelling of zero


def _marks(row_hash: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exclusive or, down each column, of a mixture of the row's hash and its value."""
    z = x.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ row_hash.view(np.uint64)[:, None]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return np.bitwise_xor.reduce(z ^ (z >> np.uint64(31)), axis=0).view(np.int64)


def wide_moments(df: DataFrame, key: str, columns: list[str], fitted: Column) -> WideMoments:
    """Sums of the rows where ``fitted`` holds, in one pass; ``key`` names the rows and is unique. Nulls count as 0."""
    d = len(columns)
    upper = np.triu_indices(d + 1)  # the last row and column stand for a column of ones

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((d + 1, d + 1))
        low, high, mark = np.full(d + 1, np.inf), np.full(d + 1, -np.inf), np.zeros(d + 1, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _block(batch, columns)
            mark[:d] ^= _marks(batch.column("_hash").to_numpy(), x)
            x = x[batch.column("_fitted").to_numpy(zero_copy_only=False)]
            x = np.column_stack([x, np.ones(len(x))])
            products += x.T @ x
            low, high = np.minimum(low, x.min(axis=0, initial=np.inf)), np.maximum(high, x.max(axis=0, initial=-np.inf))
        i, j = upper
        once = i == j
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(products[upper]),
             pa.array(low[i], mask=~once), pa.array(high[i], mask=~once), pa.array(mark[i], mask=~once)],
            ["i", "j", "product", "low", "high", "mark"],
        )

    rows = df.select(*columns, F.xxhash64(key).alias("_hash"), F.coalesce(fitted, F.lit(False)).alias("_fitted"))
    parts = rows.mapInArrow(sums, "i int, j int, product double, low double, high double, mark long")
    cells = parts.groupBy("i", "j").agg(F.sum("product").alias("product"), F.min("low").alias("low"), F.max("high").alias("high"),
                                        F.bit_xor("mark").alias("mark")).toPandas()
    products = np.zeros((d + 1, d + 1))
    products[cells["i"], cells["j"]] = products[cells["j"], cells["i"]] = cells["product"]
    own = cells[(cells["i"] == cells["j"]) & (cells["i"] < d)].sort_values("i")
    if own.empty:
        own = own.reindex(range(d)).fillna({"low": np.inf, "high": -np.inf, "mark": 0})
    return WideMoments(int(products[d, d]), products[:d, d], products[:d, :d], own["low"].to_numpy(), own["high"].to_numpy(), own["mark"].to_numpy())


def scaled_components(m: WideMoments, columns: list[str], most: int) -> Components:
    """The first ``most`` principal components of columns scaled to the range of the fitted rows.

    Of equal columns the first counts, and constant ones don't. The sign of an axis makes its greatest weight positive.
    """
    first = np.zeros(len(columns), bool)
    first[np.unique(m.mark, return_index=True)[1]] = True
    used = np.flatnonzero(first & (m.high > m.low))
    names = [columns[j] for j in used]
    if not len(used):
        return Components(names, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    mean, span = m.total[used] / m.n, (m.high - m.low)[used]
    covariance = (m.products[np.ix_(used, used)] - m.n * np.outer(mean, mean)) / (m.n - 1) / np.outer(span, span)
    variances, axes = np.linalg.eigh(covariance)
    share = np.clip(variances[::-1], 0.0, None) / np.trace(covariance)
    kept = np.flatnonzero(share >= LEAST_SHARE)[:most]
    axes = axes[:, ::-1][:, kept]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(kept))])
    return Components(names, mean, axes / span[:, None], share[kept])


def project(df: DataFrame, found: Components, *kept: str) -> DataFrame:
    """The ``kept`` columns of every row with ``components``, its place on the axes, and ``length``, their Euclidean length."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = (_block(batch, found.columns) - found.centre) @ found.axes
            ends = np.arange(len(p) + 1, dtype=np.int32) * p.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(p.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), lists, pa.array(np.sqrt((p * p).sum(axis=1)))], [*kept, "components", "length"]
            )

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in df.select(*kept).schema]
    return df.select(*kept, *found.columns).mapInArrow(places, ", ".join([*fields, "components array<double>", "length double"]))
