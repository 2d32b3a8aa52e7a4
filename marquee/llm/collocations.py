"""Phrases that occur together more often than their parts do, by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, over and over. All
words are counted from the start. A longer phrase joins in as soon as its two
subphrases, without its last and without its first word, have been seen often
enough, and is counted for one full cycle, so that every length is counted in
the same scans and every count is exact.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.llm.slots import in_slots, slot_map
from marquee.session import new_output_dir
from marquee.sources.tables import write_table

#: Words of the longest phrase.
LONGEST = 4

#: Language of texts that name none.
UNDETERMINED = "und"

#: Slots, as a power of two, of the map that tells which phrases were often seen. It takes 16 MB.
SLOT_BITS = 24

#: Never reached: a scan that no run comes to.
_NEVER = 255

#: Phrases that a task gathers before it adds up their numbers.
_GATHERED = 2_000_000

#: Words that are hashed together.
_TOGETHER = 300_000

#: Phrases that a task remembers having named.
_NAMED = 500_000

#: Characters of a text that are split into words together.
_STRETCH = 1 << 20

_ENDS = b".,;:!?\n\v\f\r"
_TO_STOP = bytes.maketrans(_ENDS, b"." * len(_ENDS))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(0).integers(1 << 63, size=256, dtype=np.uint64)


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text in stretches, A-Z folded, with ``.`` between the pieces that phrases stay in."""
    data = text.encode("utf-8", "surrogatepass").lower().translate(_TO_STOP)
    at = 0
    while at < len(data):
        end = min(at + _STRETCH, len(data))
        if end < len(data):  # cut behind the last blank or mark, or behind the word if it is longer than a stretch
            last = max(data.rfind(b" ", at, end), data.rfind(b".", at, end))
            end = last + 1 if last >= 0 else min(i if i >= 0 else len(data) for i in (data.find(b" ", end), data.find(b".", end)))
        yield data[at:end].replace(b".", b" . ").split()
        at = end


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A polynomial in 64 bits over the bytes of each word, 0 for ``.``."""
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    ends = np.flatnonzero(data == ord(" "))
    begins = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - begins + 1
    powers = np.cumprod(np.full(sizes.max(), _MIX))
    codes = np.add.reduceat(_BYTES[data] * powers[np.arange(len(data)) - np.repeat(begins, sizes)], begins)
    codes[(sizes == 2) & (data[begins] == ord("."))] = 0
    return codes


@dataclass
class Phrases:
    """The phrases of some texts: those of ``size`` words begin at the places where ``hashes[size - 1]`` is not 0.

    A hash holds the length less one in its lowest two bits. ``lengths`` has the
    language and the number of words of each stretch of text, and ``repeated``
    marks words that stand there only to complete phrases from the stretch before.
    """

    words: list[bytes]
    lengths: list[tuple[str, int]]
    hashes: list[np.ndarray]
    repeated: np.ndarray


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    """All phrases of the texts, some hundred thousand words at a time."""
    words, lengths, befores = [], [], []

    def hashed() -> Phrases:
        codes = word_hashes(words)
        sizes = np.array([n for _, n in lengths])
        seeds = {lang: xxhash.xxh3_64_intdigest(lang.encode()) for lang in {lang for lang, _ in lengths}}
        mixed, found = np.repeat(np.array([seeds[lang] for lang, _ in lengths], np.uint64), sizes), []
        for size in range(min(LONGEST, len(words))):
            last = codes[size:]
            mixed = (mixed[: len(last)] ^ last) * _MIX
            mixed ^= mixed >> np.uint64(29)
            whole = (last != 0) & (found[-1][:-1] != 0) if size else last != 0
            found.append(np.where(whole, mixed << np.uint64(2) | np.uint64(size), np.uint64(0)))
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return Phrases(words, lengths, found, place <= np.repeat(befores, sizes))

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            before: list[bytes] = []
            for own in words_of(text):
                words += [b".", *before, *own]
                lengths.append((lang, len(before) + len(own) + 1))
                befores.append(len(before))
                before = (before + own)[-LONGEST + 1 :]
                if len(words) > _TOGETHER:
                    yield hashed()
                    words, lengths, befores = [], [], []
    if words:
        yield hashed()


def _scan(shard: DataFrame, since: np.ndarray, scan: int, cycle: int) -> DataFrame:
    """How often each phrase that is being counted in this scan occurs in the shard.

    ``since`` tells for each slot from which scan on its phrases are often seen.
    A phrase starts when both subphrases are, and goes on for ``cycle`` scans.
    Phrases that start because of another one in the slot are counted in vain.
    """
    shared = shard.sparkSession.sparkContext.broadcast(zlib.compress(since.tobytes(), 1))
    schema = "phrase bigint, n bigint"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    mask = np.uint64(len(since) - 1)

    def added(gathered: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since, gathered, waiting = np.frombuffer(zlib.decompress(shared.value), np.uint8), [], 0
        for phrases in _phrases(batches):
            reached = None
            for size, found in enumerate(phrases.hashes):
                start = np.maximum(reached[:-1], reached[1:]) if size else np.zeros(len(found), np.uint8)
                counted = (found != 0) & ~phrases.repeated[size:] & (start <= scan) & (scan < start.astype(int) + cycle)
                gathered.append(found[counted])
                waiting += len(gathered[-1])
                reached = np.where(found != 0, since[found & mask], _NEVER).astype(np.uint8)
            if waiting >= _GATHERED:
                yield added(gathered)
                gathered, waiting = [], 0
        if waiting:
            yield added(gathered)

    return shard.mapInArrow(run, schema)


def _name(texts: DataFrame, often: np.ndarray) -> DataFrame:
    """Hash, language and words of the phrases in the map, and rows without a hash that hold numbers of words."""
    shared = texts.sparkSession.sparkContext.broadcast(zlib.compress(often.tobytes(), 1))
    schema = "phrase bigint, lang string, words string, n bigint"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, named = np.frombuffer(zlib.decompress(shared.value), np.uint8), np.zeros(0, np.uint64)
        for phrases in _phrases(batches):
            ends = np.cumsum([n for _, n in phrases.lengths])
            totals: Counter = Counter()
            for (lang, n), end in zip(phrases.lengths, ends):
                totals[lang] += int(np.count_nonzero(phrases.hashes[0][end - n : end] * ~phrases.repeated[end - n : end]))
            out = [(None, lang, None, n) for lang, n in totals.items()]
            for size, found in enumerate(phrases.hashes, 1):
                kept = np.flatnonzero((found != 0) & in_slots(often, found))
                distinct, first = np.unique(found[kept], return_index=True)
                fresh = ~np.isin(distinct, named, assume_unique=True)
                at = kept[first[fresh]]
                named = np.concatenate([named, distinct[fresh]])
                for name, i, own in zip(distinct[fresh].view(np.int64).tolist(), at.tolist(), np.searchsorted(ends, at, side="right")):
                    out.append((name, phrases.lengths[own][0], b" ".join(phrases.words[i : i + size]).decode(), 0))
            if len(named) > _NAMED:
                named = named[:0]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return texts.mapInArrow(run, schema)


def frequent_phrases(docs: DataFrame, min_count: int = 30, shards: int = 3, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that occur at least ``min_count`` times in a language, and the number of words per language.

    Returns (lang, phrase, size, n) and (lang, n). A-Z are folded. Phrases lie
    between the marks ``. , ; : ! ?`` and line ends, words between blanks and
    tabs; overlapping occurrences count. A null text counts as empty, a null
    language as ``und``; repeated rows count each time; other columns are
    ignored. Texts of any length are read whole.

    Phrases are counted by 64-bit hashes, of which 62 tell phrases of one length
    apart: of 10**8 phrases, two share one with a probability of 0.001.
    """
    spark = docs.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, "collocations", name))

    texts = docs.select(F.coalesce(lang_col, F.lit(UNDETERMINED)).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    path = f"{new_output_dir(spark, 'collocations')}/texts"
    texts.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int")).write.partitionBy("shard").option("compression", "zstd").parquet(path)
    texts = spark.read.schema("lang string, text string, shard int").parquet(path)

    since = np.full(1 << SLOT_BITS, _NEVER, dtype=np.uint8)
    counts, scan, latest = None, 0, 0
    while scan < latest + shards:
        shard = texts.where(F.col("shard") == scan % shards).select("lang", "text")
        found = _scan(shard, since, scan, shards).withColumn("first", F.lit(scan))
        both = found if counts is None else counts.where(F.col("first") + shards > scan).unionByName(found)
        summed = both.groupBy("phrase").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
        if counts is not None:
            summed = summed.unionByName(counts.where(F.col("first") + shards <= scan))
        scan += 1
        counts = saved(summed.where((F.col("n") >= min_count) | (F.col("first") + shards > scan)), f"scan{scan}")
        often = counts.where((F.col("n") >= min_count) & (F.col("phrase").bitwiseAND(F.lit(3)) < LONGEST - 1))
        new = np.unpackbits(slot_map(often, "phrase", SLOT_BITS), bitorder="little").astype(bool) & (since == _NEVER)
        if new.any():
            since[new], latest = scan, scan
    # Phrases that began in the last cycle, but were first met behind its first shard, are still there with any number.
    counts = counts.where(F.col("n") >= min_count)

    # A small share of the texts names most phrases; only what it leaves over is looked for in the next.
    part, unnamed, names = F.pmod(F.xxhash64("text", F.lit("name")), F.lit(32)), counts.select("phrase"), []
    for first, last in ((0, 0), (1, 5), (6, 31)):
        found = _name(texts.where(part.between(first, last)).select("lang", "text"), slot_map(unnamed, "phrase", SLOT_BITS))
        names.append(saved(found.groupBy("phrase", "lang", "words").agg(F.sum("n").alias("n")), f"names{first}"))
        unnamed = unnamed.join(names[-1], "phrase", "left_anti")
    named = reduce(DataFrame.unionByName, names).groupBy("phrase", "lang", "words").agg(F.sum("n").alias("n"))
    phrases = named.where("phrase is not null").select("phrase", "lang", "words").join(counts.select("phrase", "n"), "phrase")
    size = (F.col("phrase").bitwiseAND(F.lit(3)) + 1).cast("int").alias("size")
    return phrases.select("lang", F.col("words").alias("phrase"), size, "n"), named.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words per language whose words belong together most.

    A phrase that occurs ``a`` times is cut where it scores lowest: its parts
    occur ``l`` and ``r`` times, and ``score`` is 2,000,000 a / (l + r), rounded
    down. Phrases that mostly occur (80 %) inside one longer phrase are left
    out. Ties go to the more frequent phrase, then to the first in byte order.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    Nulls, repeats and long texts are treated as in ``frequent_phrases``.
    """
    phrases, totals = frequent_phrases(docs, min_count, text_col=text_col, lang_col=lang_col)
    phrases = docs.sparkSession.read.parquet(write_table(phrases, "collocations", "phrases"))
    words = F.split("phrase", " ")

    def big(column: str) -> Column:
        return F.col(column).cast("decimal(20,0)")

    def part(first: Column | int, size: Column) -> Column:
        return F.array_join(F.slice(words, first, size), " ")

    cut = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cut = cut.withColumn("first", part(1, F.col("cut"))).withColumn("rest", part(F.col("cut") + 1, F.col("size") - F.col("cut")))
    known = phrases.select("lang", "phrase", "n")
    scored = cut.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
    scored = scored.withColumn("twice", big("a") * F.lit(2_000_000)).withColumn("parts", big("l") + big("r")).withColumn("score", F.expr("twice div parts"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("x")).select("lang", "phrase", "x.*")

    # Each longer phrase names the phrases inside it; of those longer ones, the most frequent decides.
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: part(i, n))))
    longer = phrases.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.col("inside").isNull() | (big("inside") * 100 < big("a") * 80))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
