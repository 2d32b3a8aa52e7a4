"""Almost equal texts are found exactly as by comparing all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.operators.spelling import edits_within, fold_title, with_lookups, with_segments
from marquee.plans.recovery import recover_unmatched_titles


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _changed(text: str, times: int, rng: random.Random) -> str:
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "b"]) + text[at + rng.randrange(2):]
    return text


def test_pairs_equal_those_of_all_comparisons(spark):
    rng = random.Random(5)
    left = ["".join(rng.choices("ab ", k=n)) for n in [*range(1, 62), 9, 10, 19, 20, 30]]
    right = [_changed(t, e, rng) for t in left for e in range(len(t) // 10 + 2)]
    left, right = sorted(set(left)), sorted(set(right) - {""})
    want = {(a, b): _edits(a, b) for a in left for b in right if 10 * _edits(a, b) <= max(len(a), len(b))}
    assert len({e for e in want.values()}) > 4
    asked = with_lookups(spark.createDataFrame([(t,) for t in left], "a string"), "a")
    found = asked.join(with_segments(spark.createDataFrame([(t,) for t in right], "b string"), "b"), "segment_key")
    pairs = found.select("a", "b", edits_within("a", "b").alias("edits")).filter("edits IS NOT NULL").distinct()
    assert {(r["a"], r["b"]): r["edits"] for r in pairs.collect()} == want


def test_fold_title(spark):
    given = ["  L'Été à  Straße!", "Été", "№ 7: Łódź", "...", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(given)], "i int, t string")
    assert [r["f"] for r in df.orderBy("i").select(fold_title(F.col("t")).alias("f")).collect()] == ["l ete a strasse", "ete", "7 lodz", "", "", None]


def test_lookups_of_titles_are_not_broadcast(spark, small_root):
    plan = recover_unmatched_titles(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "segment_key" in line]
    assert joins and not any("Broadcast" in line for line in joins)
