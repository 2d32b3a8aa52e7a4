"""Packing of tokenised documents into sequences of fixed length.

Bin packing depends only on how many pieces there are of each length, and that
histogram has no more entries than the capacity, whatever the size of the
corpus. The configuration linear program over it (choose how often to use each
way of filling a sequence, so that all pieces are covered) is solved
approximately by multiplicative weights: lengths that lag behind gain price, a
knapsack over the prices finds the best fillings, and each is used for a small
share of its pieces before prices change. The fractional multiplicities are
rounded down, and what is left is placed by whole fillings, priced in the same
way, until nothing remains.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.llm.batches import text_slices
from marquee.llm.byte_bpe import SPLIT_PATTERN
from marquee.llm.chat import read_whole
from marquee.llm.pretokens import PartEncoder
from marquee.sources.tables import write_table

#: How strongly a length's price follows the share of its pieces that is not yet placed.
PRICE_RATE = 1.0

#: A filling is used if its price is within this share of the best one.
TOLERANCE = 0.002

#: So many fillings are used before lengths are priced anew.
FILLINGS_PER_ROUND = 64

#: Share of a length's pieces that the linear program places at most before lengths are priced anew.
STEP = 0.05

#: The linear program ends when this share of all tokens is left, or after so many rounds of pricing.
LEAST_LEFT, MOST_ROUNDS = 0.002, 1000


class Knapsack:
    """Fillings of highest total price for every room up to the capacity; ``prices[l]`` is -inf where ``l`` can't be used."""

    def __init__(self, prices: np.ndarray, capacity: int):
        value = np.zeros(capacity + 1)  # value[capacity - c]: best price within c
        self.choice = np.zeros(capacity + 1, dtype=np.int64)
        options = np.empty(capacity)
        for c in range(1, capacity + 1):
            best = int(np.add(prices[1 : c + 1], value[capacity - c + 1 :], out=options[:c]).argmax())
            if options[best] > value[capacity - c + 1]:
                value[capacity - c], self.choice[c] = options[best], best + 1
            else:
                value[capacity - c] = value[capacity - c + 1]
        self.value = value[::-1]

    def filling(self, room: int) -> list[int]:
        """The lengths of the best filling of ``room``."""
        lengths = []
        while room > 0:
            if self.choice[room]:
                lengths.append(int(self.choice[room]))
            room -= int(self.choice[room]) or 1
        return lengths


def _fit(lengths: list[int], left: np.ndarray, capacity: int) -> list[int]:
    """The filling without pieces that are not there, topped up with the longest that are."""
    used: dict[int, int] = {}
    for n in lengths:
        used[n] = min(used.get(n, 0) + 1, int(left[n]))
    room = capacity - sum(n * k for n, k in used.items())
    while fits := [n for n in np.flatnonzero(left[: room + 1]).tolist() if used.get(n, 0) < left[n]]:
        used[fits[-1]] = used.get(fits[-1], 0) + 1
        room -= fits[-1]
    return [n for n, k in sorted(used.items(), reverse=True) for _ in range(k)]


def _priced(left: np.ndarray, total: np.ndarray, capacity: int) -> tuple[Knapsack, list[int]]:
    """The knapsack over the present prices, and the lengths that start a filling within ``TOLERANCE`` of the best."""
    size = np.arange(capacity + 1) / capacity
    prices = np.where(left > 0, size * np.exp(PRICE_RATE * (left / total + size)), -np.inf)
    sack = Knapsack(prices, capacity)
    firsts = np.flatnonzero(prices + sack.value[::-1] >= sack.value[capacity] * (1 - TOLERANCE))[::-1]
    return sack, firsts[:FILLINGS_PER_ROUND].tolist()


def fractional_fillings(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Fillings with fractional multiplicities that together use nearly all pieces, and none twice."""
    left, total, found = counts.astype(float), np.maximum(counts, 1), Counter()
    tokens = np.arange(capacity + 1)
    for _ in range(MOST_ROUNDS):
        if left @ tokens <= LEAST_LEFT * (counts @ tokens):
            break
        sack, firsts = _priced(left, total, capacity)
        before, least = left.copy(), np.maximum(0, left - STEP * total)
        for n in firsts:
            lengths = (n, *sack.filling(capacity - n))
            used = Counter(lengths)
            if (times := min((left[n] - least[n]) / k for n, k in used.items())) > 0:
                for n, k in used.items():
                    left[n] -= k * times
                found[tuple(sorted(lengths, reverse=True))] += times
        left[left < 1e-9 * total] = 0
        if (left == before).all():
            break
    return found


def _whole_fillings(left: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Fillings that use every piece, each as often as its pieces allow.

    Each filling uses up a length but for fewer pieces than it holds of it, so
    the rounds are bounded by the capacity and not by the counts.
    """
    left, total, plan = left.copy(), np.maximum(left, 1), []
    while left.any():
        sack, firsts = _priced(left, total, capacity)
        best = _fit(sack.filling(capacity), left, capacity)
        for lengths in [best, *([n, *sack.filling(capacity - n)] for n in firsts)]:
            used = Counter(lengths)
            if times := int(min(left[n] // k for n, k in used.items())):
                for n, k in used.items():
                    left[n] -= k * times
                plan.append((times, lengths))
    return plan


def plan_fillings(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Fillings that use every piece exactly once, each with its number of sequences.

    ``counts[l]`` is the number of pieces of length ``l``, 1 to ``capacity``.
    The linear program is solved only if plain whole fillings need more
    sequences than the tokens fill. With few pieces, rounding can cost more than
    it gains; the plan of fewer sequences is taken.
    """
    left = counts.astype(np.int64).copy()
    full = [(int(left[capacity]), [capacity])] if left[capacity] else []
    left[capacity] = left[0] = 0
    plan = _whole_fillings(left, capacity)
    if sum(times for times, _ in plan) > -(-int(left @ np.arange(capacity + 1)) // capacity):
        rounded = [(int(times), list(lengths)) for lengths, times in fractional_fillings(left, capacity).items() if times >= 1]
        rest = left.copy()
        for times, lengths in rounded:
            np.subtract.at(rest, lengths, times)
        plan = min(plan, rounded + _whole_fillings(rest, capacity), key=lambda p: sum(times for times, _ in p))
    return full + plan


def _places(plan: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """For runs of pieces of one length in order of rank: length, first rank, end rank, first sequence, offset."""
    seen: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in plan:
        offset = 0
        for n in lengths:
            first = seen.get(n, 0)
            rows.append((n, first, first + times, sequence, offset))
            seen[n] = first + times
            offset += n
        sequence += times
    return rows


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def load_encoder(definition: str) -> PartEncoder:
    """From the JSON text of a byte-level BPE tokenizer, an encoder to little-endian unsigned 32-bit ids.

    The vocabulary is handed to tiktoken, which gives the same ids and is faster.
    As in the tokenizers library, the spelling of an added token in a text
    becomes that token.
    """
    import tiktoken

    vocabulary = json.loads(definition)
    added = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].split() != [t["content"]] for t in vocabulary["added_tokens"]):
        raise ValueError("added tokens that depend on the white space around them or hold some are not supported")
    letters = byte_letters()
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary["model"]["vocab"].items() if t not in added}
    cut, cut_id = "<|cut|>", max([*ranks.values(), *added.values()]) + 1
    bpe = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added | {cut: cut_id})

    def encode(parts: list[str]) -> list[bytes]:
        if any(cut in p for p in parts):
            return [np.array(bpe.encode(p, allowed_special=set(added), disallowed_special=()), dtype="<u4").tobytes() for p in parts]
        ids = np.array(bpe.encode(cut.join(parts), allowed_special={cut, *added}), dtype="<u4")
        ends = [*np.flatnonzero(ids == cut_id).tolist(), len(ids)]
        raw = ids.tobytes()
        return [raw[4 * a : 4 * b] for a, b in zip([0, *(e + 1 for e in ends)], ends)]

    return PartEncoder(encode)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, numbered per length within each task."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_whole(spark, tokenizer_file))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint" + ", ids array<int>" * with_ids
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(definition.value)
        end = np.zeros(1, dtype="<u4").tobytes()
        task = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            out: list[list] = [[] for _ in arrow]
            for i, parts in zip(batch.column("id").to_pylist(), encoder([t or "" for t in batch.column("text").to_pylist()])):
                ids = b"".join(parts) + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[4 * a : 4 * b]
                    row = [i, piece, a, b - a, zlib.crc32(own), task, seen[b - a], *([np.frombuffer(own, "<u4")] if with_ids else [])]
                    seen[b - a] += 1
                    for column, value in zip(out, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Tokenise documents and place them in as few sequences of ``capacity`` tokens as can be found.

    A document is its ids followed by id 0. Only documents longer than the
    capacity are cut, into full pieces behind a first one that may be shorter.
    Null and empty texts are the single id 0. Rows that repeat are packed each
    time. Other columns of ``docs`` are ignored.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` of the little-endian ids,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` if ``with_ids``.
    The pieces are written to the session's shared work folder once, so that
    their numbering holds when a task is repeated.
    """
    spark = docs.sparkSession
    path = write_table(token_pieces(docs, tokenizer_file, capacity, id_col, text_col, with_ids), "packing", "pieces")
    pieces = spark.read.parquet(path)
    per_task = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = spark.createDataFrame(
        _places(plan_fillings(counts, capacity)), "length bigint, first bigint, last bigint, first_sequence bigint, offset bigint"
    )
    before = per_task.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    # The plan's size is bounded by the capacity, not by the corpus.
    placed = ranked.join(F.broadcast(places), (ranked["length"] == places["length"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", ranked["length"], "ids_crc32", (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset", *(["ids"] if with_ids else [])
    )
