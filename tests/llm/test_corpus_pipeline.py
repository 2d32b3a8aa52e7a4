"""The stages of the corpus pipeline on small invented tables: what goes, what stays, and odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, `row` string, key string, score double"


def _text(rng: random.Random, words: int = 60) -> str:
    return " ".join("".join(rng.choice(["ka", "to", "mi", "re", "na"]) for _ in range(rng.randint(2, 4))) for _ in range(words))


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "site", "r", "k", 0.0) for i, text, lang in rows], SCHEMA).repartition(3)


def test_filters_decide_row_by_row(spark, tmp_path):
    rng = random.Random(1)
    clean = [(i, _text(rng), "aa") for i in range(200)]
    # "zworg" is an insult made up for the test
    toxic = [(i, f"{_text(rng)} zworg {_text(rng, 5)}", "aa") for i in range(200, 260)]
    odd = [(0, "12 34", "aa"), (None, clean[3][1] + " kato", "aa"), (900, None, None), (1, toxic[0][1] + " kato", "aa")]
    docs = _docs(spark, clean + toxic + odd)
    labels = [(i, int(i >= 200)) for i in range(260) if i > 1]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    known = corpus_pipeline.language_stage(spark, docs, str(tmp_path))
    assert known.columns == docs.columns and known.count() == 262  # the rows without letters go
    kept = corpus_pipeline.toxicity_stage(spark, known, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted([*map(str, range(200)), "None"])


def test_one_of_each_near_group_stays(spark):
    rng = random.Random(2)
    base = [_text(rng, 200) for _ in range(4)]
    rows = [(5, base[0], "aa"), (7, base[0] + " kato", "aa"), (7, base[1], "aa"), (None, base[2], "aa"), (None, base[3], "aa"), (9, base[3] + " mire", "aa"), (10, "", None)]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.near_stage(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted(r.text for r in kept.collect())
    assert texts == sorted([*base, ""])  # a row that shares its id with a dropped one stays
    assert corpus_pipeline.near_stage(spark, docs.limit(0), "").count() == 0
