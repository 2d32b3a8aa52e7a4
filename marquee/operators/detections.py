"""Batch inference over binary assets with a caller-supplied detector.

The detector is built once per task by ``detector_factory()`` and called as
``detector(content_bytes, scale) -> count``; it raises on content it cannot
read. Each asset gets the largest count over ``scales``, or null when it is
unreadable. Work runs per Arrow batch inside the tasks that hold the assets,
so no asset bytes pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three bytes that open every JPEG stream (start-of-image marker, then a marker prefix).
JPEG_MAGIC_HEX = "FFD8FF"


def looks_like_jpeg(content: str | Column) -> Column:
    """True when the bytes are non-empty and open with the JPEG start-of-image marker."""
    c = F.col(content) if isinstance(content, str) else content
    return F.coalesce((F.length(c) > 0) & (F.hex(F.substring(c, 1, 3)) == F.lit(JPEG_MAGIC_HEX)), F.lit(False))


def count_detections(
    assets: DataFrame,
    id_col: str,
    content_col: str,
    detector_factory: Callable[[], Callable[[bytes, int], int]],
    scales: Sequence[int] = (1, 3),
    out: str = "detections",
) -> DataFrame:
    """(id, detections): the largest detector count over ``scales``; null when the detector cannot read the asset."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = detector_factory()
        for b in batches:
            counts = []
            for content in b[content_col]:
                try:
                    data = bytes(content) if content is not None else b""
                    if not data:
                        raise ValueError("empty asset")
                    counts.append(max(int(detector(data, s)) for s in scales))
                except Exception:
                    counts.append(None)
            yield pd.DataFrame({id_col: b[id_col], out: pd.array(counts, dtype="Int32")})

    return assets.select(id_col, content_col).mapInPandas(run, f"{id_col} string, {out} int")
