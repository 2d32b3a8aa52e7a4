"""Exact and line deduplication on small invented tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from marquee.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from marquee.llm.line_dedup import line_spread, remove_boilerplate_lines

TEXTS = [(1, "Abc"), (2, "aBC"), (3, "Ábc"), (4, "ábc"), (5, None), (6, ""), (7, " "), (8, "x" * 300_000), (9, "X" * 300_000)]


def test_exact_groups(spark):
    docs = spark.createDataFrame([(*r, "clash") for r in TEXTS], "doc_id long, text string, kept string").repartition(4)
    rows = {r.doc_id: r for r in exact_duplicates(docs, keep="largest").collect()}
    assert {i: r.keep_id for i, r in rows.items()} == {1: 2, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6, 7: 7, 8: 9, 9: 9}
    assert all(r.kept == (i == r.keep_id) and r.group_size == (2 if i in (1, 2, 5, 6, 8, 9) else 1) for i, r in rows.items())
    assert rows[1].text_sha256 == hashlib.sha256(b"abc").hexdigest() and rows[3].text_sha256 == hashlib.sha256("Ábc".encode()).hexdigest()
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 5, 7, 8]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_rows(spark):
    rows = [(1, "Same", "a"), (1, "Same", "a"), (1, "other", "b"), (None, "same", "c"), (None, "alone", "d"), (None, "alone", "d"), (2, None, "e"), (3, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `row` string").repartition(3)
    smallest = sorted(map(tuple, drop_exact_duplicates(docs).collect()), key=str)
    assert smallest == [(1, "Same", "a"), (1, "other", "b"), (2, None, "e"), (None, "alone", "d")]
    assert {r["row"] for r in drop_exact_duplicates(docs, keep="largest").collect()} == {"a", "b", "d", "f"}


def _pages(spark):
    rows = [(i, f"own {i}\n All rights reserved \n\nmore {i}", f"site{i}") for i in range(12)]
    rows += [(100 + i, "on four sites\nown", f"site{i % 4}") for i in range(40)]
    rows += [(200 + i, f"on nine {i % 2}", f"site{i}") for i in range(9)]
    return spark.createDataFrame([*rows, (300, None, "site1"), (301, "All rights reserved", None), (302, "", "site1")], "doc_id long, text string, source string")


def test_boilerplate_lines_go(spark):
    rows = {r.doc_id: r for r in remove_boilerplate_lines(_pages(spark)).collect()}
    assert len(rows) == 64
    assert rows[3].text == "own 3\n\nmore 3" and (rows[3].n_lines, rows[3].n_removed) == (4, 1)
    assert rows[100].text == "on four sites\nown" and rows[301].text == "" and rows[302].text == ""
    assert rows[300].text is None and rows[300].n_lines == 0


def test_close_lines_are_counted_exactly(spark):
    spread = {(r.sites, r.exact) for r in line_spread(_pages(spark), min_sites=12).collect()}
    assert spread == {(12, True)}


def test_copied_texts_keep_their_lines(spark):
    rows = [(i, "a story\ntold in full", f"site{i}") for i in range(20)]
    rows += [(100 + 20 * t + i, f"tale {t}\nsubscribe now", f"site{i}") for t in range(60) for i in range(20)]  # all texts on all sites
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    texts = {r.doc_id: r.text for r in remove_boilerplate_lines(docs).collect()}
    assert len(texts) == len(rows) and {texts[i] for i in range(20)} == {"a story\ntold in full"}
    assert all(texts[100 + 20 * t + i] == f"tale {t}" for t in range(60) for i in range(20))


def test_lines_of_texts_that_share_their_sites(spark):
    """Ten texts and more, each on the same ten sites and more, show a shared line; nine do not."""
    for n, found in ((9, 0), (10, 1), (12, 1), (14, 1)):
        rows = [(t, f"tale {t}\nsubscribe", f"site{i}") for t in range(n) for i in range(n)]
        assert line_spread(spark.createDataFrame(rows, "doc_id long, text string, source string")).count() == found


def test_same_lines_go_as_by_plain_counting(spark):
    rng = random.Random(4)
    lines = [f"line {i}" for i in range(25)] + ["", "  line 3 "]
    texts = ["\n".join(rng.choices(lines, weights=range(1, 28), k=rng.randrange(5))) for _ in range(120)] + [None]
    rows = [(i, rng.choice(texts), rng.choice([None, *(f"s{k}" for k in range(14))])) for i in range(400)]
    sites, bodies = defaultdict(set), defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n") if site else ():
            sites[line.strip(" ")].add(site)
            bodies[line.strip(" ")].add(text)
    gone = {line for line in sites if line and len(sites[line]) >= 10 and len(bodies[line]) >= 10}
    assert 0 < len(gone) < 25
    expected = {i: text and "\n".join(x for x in text.split("\n") if x.strip(" ") not in gone) for i, text, _ in rows}
    found = remove_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3))
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert remove_boilerplate_lines(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
