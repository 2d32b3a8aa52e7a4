"""Rearranged texts against a plain statement of the rules, and back again."""

from __future__ import annotations

import hashlib
import re

from marquee.llm import fill_middle


def rearranged(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PMS]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_outputs_and_restored_texts(spark, monkeypatch):
    rows = [(i, f"Été {i}, it's 20 °C;\n ok <P\t{'ab cd! ' * (i % 7)}😀") for i in range(150)]
    rows += [(200, None), (201, ""), (202, "x"), (203, "a <M> b"), (204, "<<P"), (None, "no id"), (None, "no id"), (5, "id again"), (206, "w" * 3_000_000 + " é" * 40_000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, form string").repartition(3)
    expected = sorted(((i, *rearranged(i, t or "")) for i, t in rows), key=str)
    assert {r[2] for r in expected} == {"plain", "spm", "psm"}
    assert sorted(map(tuple, fill_middle.fill_in_middle(docs).collect()), key=str) == expected
    digests = sorted(map(tuple, fill_middle.fill_in_middle_digests(docs).collect()), key=str)
    texts = {(i, sha(rearranged(i, t or "")[4])): sha(t or "") for i, t in rows}
    assert digests == sorted(((*r[:5], sha(r[5]), texts[r[0], sha(r[5])]) for r in expected), key=str)


def test_empty_table(spark):
    assert fill_middle.fill_in_middle_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_restoring_needs_no_second_shuffle(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    plan = fill_middle._sorted_pieces(docs, "doc_id", "text", seed=1, plain=10, suffix_first=20)
    kept = plan.mapPartitions(lambda rows: rows, preservesPartitioning=True)
    assert kept.partitionBy(plan.getNumPartitions(), fill_middle._home) is kept


def test_units_across_slices(monkeypatch):
    monkeypatch.setattr(fill_middle, "SLICE_CHARS", 3)
    text = "abcd ef,,ghijklm é"
    starts = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
    assert [int(i) for part in fill_middle._unit_starts(text) for i in part] == starts
    assert fill_middle._offsets(text, [0, 2, 4, len(starts)]) == [0, starts[2], starts[4], len(text)]
