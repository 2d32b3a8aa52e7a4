"""Removal of passages that occur more than once in a corpus, whatever surrounds them.

Every string of the minimum length has an anchor: of the positions at which a
shorter string can begin inside it, the one with the least hash. Equal strings
have equal anchors, so texts are cut into segments, one for each anchor, and only
segments whose anchors have equal surroundings can hold equal strings. Those are
brought together and searched by a Burrows-Wheeler transform.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import map_columns
from marquee.llm.slots import in_slots, slot_map
from marquee.llm.suffixes import repeated_starts
from marquee.sources.tables import write_table

#: Text that is cut into segments at a time; the places in it must fit into 24 bits.
STRETCH = 1 << 18

#: Text that one transform holds, on average; small blocks stay in a processor's cache.
BLOCK_BYTES = 1 << 19

#: Text that a transform holds of a single anchor, at most.
ANCHOR_BYTES = 1 << 22

#: Slots, as a power of two, of the maps of anchors that recur. A map takes 16 MB at most.
SLOT_BITS = 27

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0x9E3779B97F4A7C15))
_PLACE = np.uint64((1 << 24) - 1)


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings of each anchor, and a hash of what follows the anchor.

    ``ends`` holds, for every byte, where its text ends. An anchor is followed by
    about half the length of a string, rounded down to eights, that lies inside the string.
    """
    context = max(8, length // 2 // 8 * 8)
    starts = np.flatnonzero(ends - np.arange(len(data)) >= length)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] << np.uint64(8 * width) | grams[width:]
    mixed = grams * _MIX[0]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX[1]
    least = mixed & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    window, reach = length - context + 1, 1
    while reach < window:
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least[starts] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    at = anchor[new]
    key = np.zeros(len(at), np.uint64)
    for i in range(0, context, 8):
        key = (key ^ mixed[at + i]) * _MIX[0]
        key ^= key >> np.uint64(31)
    return starts[new], starts[np.append(new[1:], len(starts)) - 1], key


def _stretches(texts: pa.Array, length: int) -> Iterator[tuple[list[tuple[int, int]], bytes, np.ndarray, np.ndarray]]:
    """Texts joined up to ``STRETCH`` bytes: their rows and first places, the bytes, where each begins, and each byte's end.

    Longer texts come in several parts, which overlap so that every string lies in one of them.
    """
    parts, found, size = [], [], 0

    def joined():
        sizes = np.array([len(p) for p in parts])
        ends = np.cumsum(sizes)
        return found, b"".join(parts), ends - sizes, np.repeat(ends, sizes)

    for row, text in enumerate(texts):
        data = text.as_py() or b""
        for at in range(0, max(1, len(data) - length + 1), STRETCH):
            part = data[at : at + STRETCH + length - 1]
            if parts and size + len(part) > STRETCH:
                yield joined()
                parts, found, size = [], [], 0
            parts.append(part)
            found.append((row, at))
            size += len(part)
    if parts:
        yield joined()


def _anchor_counts(texts: DataFrame, length: int) -> DataFrame:
    def make():
        def apply(batch):
            keys = [segments(np.frombuffer(data, np.uint8), ends, length)[2] for _, data, _, ends in _stretches(batch.column("text"), length)]
            key, n = np.unique(np.concatenate(keys), return_counts=True)
            return {"key": key.view(np.int64), "n": n}

        return apply

    return map_columns(texts.select("text"), make, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _segments_in(texts: DataFrame, keys: np.ndarray, length: int, with_text: bool) -> DataFrame:
    """The segments whose anchor is in a map: ``text_id``, ``start``, number of ``starts``, ``key`` and ``segment``, a hash of its bytes.

    With texts, each task gives the bytes of a segment once instead of its places.
    """
    shared = texts.sparkSession.sparkContext.broadcast(zlib.compress(keys.tobytes(), 1))
    places, own = "text_id binary, start bigint, starts int", "bytes binary"

    def make():
        keys, seen = np.frombuffer(zlib.decompress(shared.value), np.uint8), set()

        def apply(batch):
            out: dict = {c: [] for c in ("text_id", "start", "starts", "key", "segment", "bytes")}
            for rows, data, begins, ends in _stretches(batch.column("text"), length):
                first, last, key = segments(np.frombuffer(data, np.uint8), ends, length)
                kept = in_slots(keys, key)
                first, last, key = first[kept], last[kept], key[kept]
                hashes = [xxhash.xxh3_128_digest(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
                if with_text:
                    if len(seen) > 500_000:
                        seen.clear()
                    new = [i for i, h in enumerate(hashes) if h not in seen and not seen.add(h)]
                    out["bytes"] += [data[first[i] : last[i] + length] for i in new]
                    out["key"] += key[new].view(np.int64).tolist()
                    out["segment"] += [hashes[i] for i in new]
                else:
                    of = np.searchsorted(begins, first, side="right") - 1
                    ids = batch.column("text_id")
                    out["text_id"] += [ids[rows[i][0]].as_py() for i in of]
                    out["start"] += (first - begins[of] + np.array([at for _, at in rows])[of]).tolist()
                    out["starts"] += (last - first + 1).tolist()
                    out["key"] += key.view(np.int64).tolist()
                    out["segment"] += hashes
            return out

        return apply

    return map_columns(texts, make, f"{own if with_text else places}, key bigint, segment binary")


def _search(segments: DataFrame, length: int) -> DataFrame:
    """Ranges of starts in each segment whose strings begin in another one too: ``segment``, ``first``, ``last``.

    Anchors are dealt into blocks of bounded size. Where one anchor alone has
    more segments than a block holds, all their strings are counted by hash.
    """
    sizes = segments.groupBy("key").agg(F.sum(F.octet_length("bytes")).alias("size"))
    large = sizes.where(F.col("size") > ANCHOR_BYTES).select("key")
    blocks = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES
    ranges = "segment binary, first int, last int"

    def search(group: pa.Table) -> pa.Table:
        texts = group.column("bytes").to_pylist()
        begins = np.cumsum([0, *map(len, texts)])[:-1]
        starts = repeated_starts(texts, length)
        new = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(starts) else starts
        of = np.searchsorted(begins, first, side="right") - 1
        ids = group.column("segment").combine_chunks().take(pa.array(of))
        return pa.table({"segment": ids.cast(pa.binary()), "first": pa.array(first - begins[of], pa.int32()), "last": pa.array(last - begins[of], pa.int32())})

    def strings():
        def apply(batch):
            found = [(s, i, xxhash.xxh3_128_digest(t[i : i + length])) for s, t in zip(batch.column("segment").to_pylist(), batch.column("bytes").to_pylist()) for i in range(len(t) - length + 1)]
            return dict(zip(("segment", "first", "string"), zip(*found)))

        return apply

    small = segments.join(large, "key", "left_anti").withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    found = small.select("block", "segment", "bytes").groupBy("block").applyInArrow(search, ranges)
    hashed = map_columns(segments.join(large, "key", "left_semi").select("segment", "bytes"), strings, "segment binary, first int, string binary")
    repeated = hashed.groupBy("string").count().where("count > 1").select("string")
    return found.unionByName(hashed.join(repeated, "string", "left_semi").select("segment", "first", F.col("first").alias("last")))


def remove_repeated_spans(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes covered by a string of ``length`` bytes that begins anywhere else too, in the same text or another.

    All occurrences go, the first included, and overlaps count. Strings lie
    within one text. Returns the id, ``n_bytes`` of the text, ``n_removed``,
    ``n_spans`` (unbroken removed runs) and ``kept``, the bytes left over, which
    need not be whole characters at the cuts.

    A null text counts as empty. Repeated rows stay and are copies of each
    other; ids are only handed on; other columns are ignored. Texts of any
    length are searched whole. At least 16 bytes are needed for ``length``.
    """
    spark = docs.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, "repeated_spans", name))

    own = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")).withColumn("text_id", F.unhex(F.md5("text")))
    texts = own.where(F.octet_length("text") >= length).select("text_id", "text")
    recurring = slot_map(_anchor_counts(texts, length).where("n > 1"), "key", SLOT_BITS)
    placed = saved(_segments_in(texts, recurring, length, with_text=False), "places")

    # Equal segments are repeated from end to end. The others are compared if their anchors have more than one.
    distinct = saved(placed.groupBy("key", "segment").agg(F.count(F.lit(1)).alias("n")), "segments")
    mixed = slot_map(distinct.groupBy("key").count().where("count > 1"), "key", SLOT_BITS)
    compared = saved(_segments_in(texts, mixed, length, with_text=True).groupBy("segment").agg(F.min("key").alias("key"), F.min("bytes").alias("bytes")), "compared")
    whole = distinct.where("n > 1").select("segment", F.lit(0).alias("first"), F.lit(None).cast("int").alias("last"))
    ranges = placed.join(whole.unionByName(_search(compared, length)), "segment")
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.coalesce("last", F.col("starts") - 1) + length).alias("end"))
    spans = ranges.groupBy("text_id").agg(F.collect_set(span).alias("spans"))

    def make():
        def apply(batch):
            out: dict = {c: [] for c in ("id", "n_bytes", "n_removed", "n_spans", "kept")}
            for text, own in zip(batch.column("text"), batch.column("spans")):
                text, kept, end, runs = text.as_py(), [], 0, 0
                for first, last in sorted((s["first"], s["end"]) for s in own.as_py() or ()):
                    if first > end or not runs:
                        kept.append(text[end:first])
                        runs += 1
                    end = max(end, last)
                kept = b"".join([*kept, text[end:]])
                for column, value in zip(("n_bytes", "n_removed", "n_spans", "kept"), (len(text), len(text) - len(kept), runs, kept)):
                    out[column].append(value)
            return out | {"id": batch.column("id")}

        return apply

    kind = docs.schema[id_col].dataType.simpleString()
    found = map_columns(own.join(spans, "text_id", "left").select("id", "text", "spans"), make, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return found.withColumnRenamed("id", id_col)
