"""Repeated passages against a comparison of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from marquee.llm import repeated_spans as module
from marquee.llm.suffixes import repeated_starts


def without_repeats(texts, length):
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=int)
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i : i + length] = 1
        kept = bytes(c for c, g in zip(t, gone) if not g)
        found.append((len(t), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), kept))
    return found


def made_up(rng, n, alphabet="abé \0"):
    """Random texts that share passages, made up for the test."""
    passages = ["".join(rng.choices(alphabet, k=rng.randrange(5, 90))) for _ in range(8)]
    return ["".join(rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices(alphabet + "xyzuvw", k=rng.randrange(40))) for _ in range(rng.randrange(9))) for _ in range(n)]


@pytest.mark.parametrize("length", [3, 16, 40])
def test_transform_finds_all_repeats(length):
    rng = random.Random(length)
    for n in (1, 5, 30):
        texts = [t.encode() for t in made_up(rng, n)] + [b"", b"ab" * 60]
        starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        begins = np.cumsum([0, *map(len, texts)])
        expected = [begins[k] + i for k, t in enumerate(texts) for i in range(len(t) - length + 1) if starts[t[i : i + length]] > 1]
        assert repeated_starts(texts, length).tolist() == expected


@pytest.mark.parametrize("block, anchor", [(1 << 19, 1 << 22), (3000, 500)])
def test_same_bytes_go_as_by_comparing_all(spark, monkeypatch, block, anchor):
    monkeypatch.setattr(module, "BLOCK_BYTES", block)
    monkeypatch.setattr(module, "ANCHOR_BYTES", anchor)
    rng = random.Random(5)
    texts = made_up(rng, 120) + [None, "", "short", "z" * 900, "one text, twice over: " * 6, *["a copied text of some length, é, in full"] * 3]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash"), (None, "no id " * 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(4)
    expected = without_repeats([(t or "").encode() for _, t, _ in rows], 32)
    assert any(0 < gone < n for n, gone, *_ in expected)
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in module.remove_repeated_spans(docs, 32).collect()]
    assert sorted(found, key=str) == sorted(((r[0], *e) for r, e in zip(rows, expected)), key=str)


def test_empty_table(spark):
    assert module.remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_in_parts(monkeypatch):
    import pyarrow as pa

    text = "".join(random.Random(1).choices("abcd ", k=1000)).encode()

    def starts():
        found = []
        for rows, data, begins, ends in module._stretches(pa.array([b"", text, b"ab"]), 32):
            for first, last, _ in zip(*module.segments(np.frombuffer(data, np.uint8), ends, 32)):
                part = np.searchsorted(begins, first, side="right") - 1
                row, at = rows[part]
                found += [(row, int(at + i - begins[part])) for i in range(first, last + 1)]
        return found

    assert starts() == [(1, i) for i in range(1000 - 31)]
    monkeypatch.setattr(module, "STRETCH", 70)
    assert starts() == [(1, i) for i in range(1000 - 31)]
