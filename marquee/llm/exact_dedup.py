"""Exact deduplication of whole texts by content hash, confirmed by comparing the texts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Group equal texts and name the row of each group that stays.

    Rows are grouped by the 128-bit hash of the folded text together with the
    text itself, so a group never joins different texts whose hashes collide.
    Copies are combined before the shuffle, so a text that makes up a large part
    of the table reaches the grouping task as one row per input task.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` of the folded text. ``keep`` is ``smallest`` or
    ``largest`` and chooses by id. Null and empty texts form one group. A null
    id never stays unless all ids of its group are null; rows that repeat the id
    that stays are all marked kept. Other columns of ``docs`` are ignored.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), folded(F.col(text_col)).alias("body"))
    groups = (
        rows.groupBy(F.md5("body").alias("hash"), "body")
        .agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("id", F.md5("body").alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The groups are those of ``exact_duplicates``, and so is the choice by id,
    but of rows that repeat the id that stays only one is returned. A row
    without an id stays if all ids of its group are null. The row is picked
    while grouping, so copies are combined before the shuffle and nothing is
    joined back.
    """
    known = F.col(id_col).isNotNull()
    pick, known_first = {"smallest": (F.min_by, ~known), "largest": (F.max_by, known)}[keep]
    body = folded(F.col(text_col))
    rows = docs.select(
        F.md5(body).alias("hash"), body.alias("body"), F.struct(known_first, F.col(id_col), F.xxhash64(text_col)).alias("order"), F.struct("*").alias("row")
    )
    return rows.groupBy("hash", "body").agg(pick("row", "order").alias("row")).select("row.*")
