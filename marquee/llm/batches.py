"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_CHARS = 500_000


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text, one row at least."""
    ends = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start, size = 0, 0
    for i, n in enumerate(ends):
        if i > start and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def map_columns(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str | StructType) -> DataFrame:
    """Apply a function of a batch that returns the output columns by name.

    ``make`` runs once in every task and returns that function, so that it can
    load tokenizers or keep a cache for the rows of the task.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            if batch.num_rows:
                cols = apply(batch)
                yield pa.RecordBatch.from_arrays([pa.array(cols[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def text_column(text: Column, make: Callable[[], Callable[[list[str]], dict]], schema: str) -> Column:
    """A struct column computed from a text column by a function of a list of texts, null as empty, that returns the fields by name.

    Only the texts go to Python, about ``SLICE_CHARS`` bytes at a time; the
    other columns of a row wait in Spark. ``make`` runs once in every task.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for texts in arrays:
            found = [apply([t or "" for t in part.column(0).to_pylist()]) for part in text_slices(pa.record_batch([texts], ["text"]), "text")]
            yield pa.StructArray.from_arrays([pa.concat_arrays([pa.array([], f.type), *(pa.array(x[f.name], f.type) for x in found)]) for f in arrow], fields=list(arrow))

    return F.arrow_udf(run, schema)(text)


class BoundedCache(dict):
    """A dict that computes missing values, and starts afresh once it holds ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        """Call between rows: drops everything when the limit is passed."""
        if len(self) > self.limit:
            self.clear()
