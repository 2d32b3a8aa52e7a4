"""Near duplicates against a comparison of all pairs, on small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marquee.llm.components import connected_components
from marquee.llm.near_duplicates import CountTree, Shingler, Similarity, group_counts, near_duplicates


def _groups(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of every text, from all pairs."""

    def grams(text):
        words = (text or "").split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: grams(t) for i, t in texts.items()}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if least[b] < least[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i]) for i in sets}


def _texts(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \t ", "one", "one", "one two", "w1 " * 50]
    for size in (6, 20, 60, 200, 700):
        base = [rng.choice(words) for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 8, 12):  # chains of ever more distant copies, some at the threshold
            base = list(base)
            for _ in range(changes * size // 200 + (changes > 0)):
                base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
            texts.append(" ".join(base[: int(size * rng.uniform(0.8, 1))]))
    return dict(enumerate(texts))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, width, percent):
    texts = _texts(width)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, set_id string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width=width, percent=percent).collect()}
    assert got == _groups(texts, width, percent)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (7, "a b c")], "doc_id long, text string")
    assert near_duplicates(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (3, 3), (7, 3)]


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(1)
    for percent in (80, 85, 95):
        similar = Similarity(percent)
        for size in (7, 30, 100, 999, 5000):
            a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            fewer = a[: -(-len(a) * percent // 100)]  # as far apart as similar sets can be
            assert similar.holds(len(fewer), len(a), len(fewer))
            assert set(similar.content_keys(a)) & set(similar.content_keys(fewer)) or len(fewer) == len(a)


def test_tree_finds_all_similar_points():
    rng = np.random.default_rng(2)
    similar = Similarity(85)
    sets = [np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64)) for _ in range(200)]
    sets += [np.unique(np.concatenate([s[:280], rng.integers(0, 2**63, 15, dtype=np.uint64)])) for s in sets]
    points = np.stack([group_counts(s) for s in sets]).astype(np.int64)
    tree = CountTree(points, similar)
    for i, s in enumerate(sets):
        found = set(tree.search(points[i]).tolist())
        assert {j for j, t in enumerate(sets) if similar.holds(len(np.intersect1d(s, t)), len(s), len(t))} <= found
        assert len(found) < len(sets)


def test_words_fold_ascii_only():
    shingle = Shingler(2)
    assert (shingle("A B\tC") == shingle("a b c")).all() and (shingle("É b") != shingle("é b")).all()
    assert len(shingle("a b c")) == 1  # a no-break space belongs to its word


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 7), (5, 3), (3, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {5: 3} | {i: 100 for i in range(101, 141)}
