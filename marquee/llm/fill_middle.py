"""Texts rearranged for fill-in-the-middle training.

A text is cut into a prefix, a middle and a suffix, and the middle moves to the
end, behind markers. Texts travel as pieces of bounded length, keyed by text and
by place in the output; sorted within partitions, they stream into digests or
texts, so no task holds more than the pieces that it sorts, which may spill.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import xxhash
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREFIX, MIDDLE, SUFFIX = MARKERS = ("<P>", "<M>", "<S>")

#: Units of text, words or single other characters, in one piece.
PIECE_UNITS = 16_384

#: Code points that are looked at together while units are counted.
SLICE_CHARS = 1 << 20

#: Text that one task sorts, on average.
PARTITION_BYTES = 24 << 20

FACTS = "n long, form string, prefix_chars long, middle_chars long"


def _unit_starts(text: str) -> Iterator[np.ndarray]:
    """Offsets at which units begin, slice by slice: a unit is a run of A-Z and a-z, or any other character."""
    after_letter = False
    for at in range(0, len(text), SLICE_CHARS):
        codes = np.frombuffer(text[at : at + SLICE_CHARS].encode("utf-32-le", "surrogatepass"), "<u4")
        letter = (codes | 32) - 97 < 26
        starts = ~letter
        starts[1:] |= ~letter[:-1]
        starts[0] |= not after_letter
        after_letter = bool(letter[-1])
        yield np.flatnonzero(starts) + at


def _offsets(text: str, units: list[int]) -> list[int]:
    """Where the units of the given ascending numbers begin; the number after the last gives the end."""
    found, before = [], 0
    for starts in _unit_starts(text):
        while len(found) < len(units) and units[len(found)] < before + len(starts):
            found.append(int(starts[units[len(found)] - before]))
        before += len(starts)
    return found + [len(text)] * (len(units) - len(found))


def _cut(doc_id: int | None, text: str, seed: int, plain: int, suffix_first: int) -> tuple[tuple, list[str]]:
    """The facts of a text and the pieces of its output, markers included, in order."""
    n = sum(map(len, _unit_starts(text)))
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(d % (n + 1) for d in draws[:2])
    units = sorted({low, high, n, *range(0, n, PIECE_UNITS)})
    ends = dict(zip(units, _offsets(text, units)))

    def pieces(first: int, last: int) -> list[str]:
        inside = [u for u in units if first <= u <= last]
        return [text[ends[a] : ends[b]] for a, b in zip(inside, inside[1:])]

    if not text or draws[2] % 100 >= 100 - plain or any(m in text for m in MARKERS):
        return (n, "plain", None, None), pieces(0, n)
    before, after = [PREFIX, *pieces(0, low)], [SUFFIX, *pieces(high, n)]
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    order = after + before if form == "spm" else before + after
    return (n, form, ends[low], ends[high] - ends[low]), [*order, MIDDLE, *pieces(low, high)]


def _home(key: tuple) -> int:
    """The partition of a text's pieces, before the modulus."""
    return int.from_bytes(key[0][:7], "little")


def _sorted_pieces(docs: DataFrame, id_col: str, text_col: str, **options) -> RDD:
    """Pairs ((text, place), piece), all of a text together and in output order; place -1 holds its id and facts."""

    def cut(part: int, rows: Iterable[Row]) -> Iterator[tuple]:
        for doc_id, text in rows:
            text = text or ""
            key = xxhash.xxh3_128_digest(f"{part}:{doc_id}:{text}".encode("utf-8", "surrogatepass"))
            facts, pieces = _cut(doc_id, text, **options)
            yield (key, -1), (doc_id, *facts)
            for place, piece in enumerate(pieces):
                yield (key, place), piece

    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return docs.select(id_col, text_col).rdd.mapPartitionsWithIndex(cut).repartitionAndSortWithinPartitions(1 + size // PARTITION_BYTES, _home)


def _texts(rows: Iterable[tuple]) -> Iterator[tuple[bytes, tuple, int, Iterator[tuple[int, str]]]]:
    """For each text its key, facts, number of equal rows, and its pieces by place, each once."""
    for key, own in groupby(rows, lambda row: row[0][0]):
        places = ((place, [value for _, value in same]) for place, same in groupby(own, lambda row: row[0][1]))
        _, facts = next(places)
        yield key, facts[0], len(facts), ((place, values[0]) for place, values in places)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain: int = 10, suffix_first: int = 20
) -> DataFrame:
    """The rearranged text of every row, in column ``output``.

    Cuts fall between words and single other characters, at places drawn from
    the id and ``seed``. Of 100 texts about ``plain`` stay as they are (form
    ``plain``), as do empty ones and those that spell a marker; of the others,
    ``suffix_first`` % begin with the suffix (``spm``) instead of the prefix
    (``psm``). ``n`` is the number of units; ``prefix_chars`` and
    ``middle_chars`` are null for plain texts.

    A null text counts as empty, a null id as an empty one. Repeated rows stay;
    other columns are ignored. Texts of any length are handled whole.
    """

    def joined(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, facts, copies, pieces in _texts(rows):
            row = (*facts, "".join(piece for _, piece in pieces))
            yield from (row for _ in range(copies))

    pieces = _sorted_pieces(docs, id_col, text_col, seed=seed, plain=plain, suffix_first=suffix_first)
    return docs.sparkSession.createDataFrame(pieces.mapPartitions(joined), _schema(docs, id_col, "output string"))


def fill_in_middle_digests(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain: int = 10, suffix_first: int = 20
) -> DataFrame:
    """As ``fill_in_middle``, with digests in place of texts: of the output, and of the text restored from it.

    To restore a text, the pieces of its output are sorted again, by the part
    that the last marker before them names. They stay in their partition.
    """

    def digest_output(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, facts, copies, pieces in _texts(rows):
            digest, part, marked = hashlib.sha256(), 0, facts[2] != "plain"
            for place, piece in pieces:
                digest.update(piece.encode("utf-8", "surrogatepass"))
                if marked and piece in MARKERS:
                    part = MARKERS.index(piece)
                else:
                    yield (key, part, place), piece
            yield (key, len(MARKERS), 0), (*facts, digest.hexdigest(), copies)

    def digest_restored(rows: Iterable[tuple]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for (_, part, _), value in rows:
            if part < len(MARKERS):
                digest.update(value.encode("utf-8", "surrogatepass"))
            else:
                *facts, copies = value
                yield from ((*facts, digest.hexdigest()) for _ in range(copies))
                digest = hashlib.sha256()

    pieces = _sorted_pieces(docs, id_col, text_col, seed=seed, plain=plain, suffix_first=suffix_first)
    output = pieces.mapPartitions(digest_output, preservesPartitioning=True)
    restored = output.repartitionAndSortWithinPartitions(pieces.getNumPartitions(), _home)
    return docs.sparkSession.createDataFrame(restored.mapPartitions(digest_restored), _schema(docs, id_col, "output_sha256 string, restored_sha256 string"))


def _schema(docs: DataFrame, id_col: str, last: str) -> StructType:
    facts = StructType.fromDDL(f"{FACTS}, {last}")
    return StructType([docs.schema[id_col], *facts])
