"""Texts that are spelled almost alike, joined without comparing all pairs.

A text in which at most ``k`` characters were changed still holds one of its
``k + 1`` segments unchanged, at nearly the same place. So one side is cut into
segments, the other looks them up, and only pairs that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import fold_accents

# A pair may differ by one character in so many of the longer text.
LETTERS_PER_EDIT = 10


def fold_title(c: Column | str) -> Column:
    """Lower case without accents; everything but letters and digits becomes single blanks, with none outside."""
    plain = F.regexp_replace(F.lower(fold_accents(c)), r"\p{M}+", "")
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def digits(c: Column | str) -> Column:
    """The digits of a text, in order."""
    return F.regexp_replace(c, r"[^\p{Nd}]+", "")


def _most_edits(length: Column) -> Column:
    """Edits allowed between a text of this length and the longest one that it can still match."""
    return F.floor(length / F.lit(LETTERS_PER_EDIT - 1)).cast("int")


def _segment(length: Column, edits: Column, i: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a text cut into ``edits + 1`` nearly equal ones."""
    start = F.floor(i * length / (edits + 1)).cast("int")
    return start, F.floor((i + 1) * length / (edits + 1)).cast("int") - start


def with_segments(df: DataFrame, text: str, *same: str) -> DataFrame:
    """One row per segment of ``text``, with ``segment_key``: a hash of the segment, its place and the ``same`` columns."""
    n = F.length(text)
    cut = df.withColumn("_i", F.explode(F.sequence(F.lit(0), _most_edits(n))))
    start, size = _segment(n, _most_edits(n), F.col("_i"))
    return cut.withColumn("segment_key", F.xxhash64(n, "_i", F.substring(F.col(text), start + 1, size), *same)).drop("_i")


def with_lookups(df: DataFrame, text: str, *same: str) -> DataFrame:
    """One row per ``segment_key`` under which an almost equal text may be found.

    For each length that the other text can have, a segment is looked for only
    where the edits before it and those after it can have moved it.
    """
    n = F.length(text)
    shortest, longest = n - F.floor(n / LETTERS_PER_EDIT).cast("int"), F.floor(n * LETTERS_PER_EDIT / F.lit(LETTERS_PER_EDIT - 1)).cast("int")
    rows = df.withColumn("_n", F.explode(F.sequence(shortest, longest)))
    rows = rows.withColumn("_k", _most_edits(F.col("_n"))).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_k"))))
    start, size = _segment(F.col("_n"), F.col("_k"), F.col("_i"))
    before, after, longer = F.col("_i"), F.col("_k") - F.col("_i"), n - F.col("_n")
    rows = rows.withColumn("_size", size).withColumn("_from", F.greatest(F.lit(0), start - before, start + longer - after))
    rows = rows.withColumn("_to", F.least(n - F.col("_size"), start + before, start + longer + after)).filter("_from <= _to")
    rows = rows.withColumn("_at", F.explode(F.sequence("_from", "_to")))
    key = F.xxhash64("_n", "_i", F.substring(F.col(text), F.col("_at") + 1, F.col("_size")), *same)
    return rows.withColumn("segment_key", key).drop("_n", "_k", "_i", "_size", "_from", "_to", "_at")


def edits_within(a: str, b: str) -> Column:
    """Characters to insert, delete or replace to turn one text into the other; null if too many for their length."""
    allowed = F.floor(F.greatest(F.length(a), F.length(b)) / LETTERS_PER_EDIT).cast("int")
    edits = F.call_function("levenshtein", F.col(a), F.col(b), allowed)
    return F.when(edits >= 0, edits)
