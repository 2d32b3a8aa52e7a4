"""Phrase mining against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marquee.llm import collocations as module
from marquee.llm.collocations import collocations, frequent_phrases


def counted(rows):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return counts, totals


def best(rows, least, top):
    counts, totals = counted(rows)
    often = {(lang, p): a for (lang, p), a in counts.items() if a >= least and len(p) > 1}
    inside = {}
    for (lang, p), a in often.items():
        for size in range(2, len(p)):
            for i in range(len(p) - size + 1):
                inside[lang, p[i : i + size]] = max(a, inside.get((lang, p[i : i + size]), 0))
    found = {}
    for (lang, p), a in often.items():
        cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        if 100 * inside.get((lang, p), 0) < 80 * a:
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return sorted(
        (lang, rank, p.decode(), -a, x, y, totals[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, p, x, y) in enumerate(sorted(own)[:top], 1)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["the", "New", "york", "Times", "é", "É", "of", "a", "b", "x y", "été"]
    rows = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None])) for _ in range(300)]
    return rows + [("machine learning is fun! " * 40, "en"), (None, "en"), ("", "en"), (" . ", "de"), ("a b a b a b", "und"), ("z " * 50, "fr"), ("\0 \0 " * 20, "fr")] + [("repeated row here", "en")] * 35


@pytest.mark.parametrize("least, top, shards", [(30, 2000, 3), (5, 40, 2)])
def test_same_phrases_as_plain_counting(spark, rows, least, top, shards, monkeypatch):
    docs = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(rows)], "doc_id long, text string, lang string, phrase string").repartition(5)
    phrases, totals = frequent_phrases(docs, least, shards)
    counts, words = counted(rows)
    assert {(r.lang, tuple(r.phrase.split(" "))): r.n for r in phrases.collect()} == {p: n for p, n in counts.items() if n >= least}
    assert {r.lang: r.n for r in totals.collect() if r.n} == {lang: n for lang, n in words.items() if n}
    assert sorted(map(tuple, collocations(docs, least, top).collect())) == best(rows, least, top)


def test_rare_phrases_of_frequent_words_are_left_out(spark):
    names = [f"w{i}" for i in range(12)]
    rows = [(". ".join([*names, str(i)]), "en") for i in range(30)] + [(f"{a} {b}", "en") for a, b in zip(names[::2], names[1::2])]
    phrases, _ = frequent_phrases(spark.createDataFrame(rows, "text string, lang string"))
    assert {r.phrase: r.n for r in phrases.collect()} == dict.fromkeys(names, 31)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_long_texts_in_stretches(monkeypatch):
    import pyarrow as pa

    text = "aa bb, cc dd ee ff " * 50 + "w" * 300 + " gg hh ii"
    whole = [[*p.words] for p in module._phrases([pa.record_batch({"lang": ["en"], "text": [text]})])]

    def numbers():
        found = Counter()
        for p in module._phrases([pa.record_batch({"lang": ["en"], "text": [text]})]):
            for size, h in enumerate(p.hashes):
                found.update(h[(h != 0) & ~p.repeated[size:]].tolist())
        return found

    assert len(whole) == 1
    at_once = numbers()
    monkeypatch.setattr(module, "_STRETCH", 37)
    monkeypatch.setattr(module, "_TOGETHER", 20)
    assert numbers() == at_once
