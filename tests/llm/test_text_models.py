"""Language identification and toxicity on invented texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from marquee.llm.language import fold, identify_language, train_language_model
from marquee.llm.toxicity import sample_labelled, score_toxicity, train_toxicity_model, words_of

SYLLABLES = {"aa": ["ka", "to", "mi", "re", "na"], "bb": ["schu", "erz", "üng", "pf", "ker"]}


def _text(rng: random.Random, lang: str, words: int = 40) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) + rng.choice(["", "", ".", ","]) for _ in range(words))


def test_languages(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, lang := rng.choice(["aa", "bb"])), lang) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    model = train_language_model(docs.where(fold("doc_id", 3) != 0))
    odd = [(900, None, None), (901, "", None), (902, "12 :-) \U0001f600", None), (903, "KATO MI", None), (903, "KATO MI", None), (904, "erzpf " * 40_000, None)]
    got = [(r.doc_id, r.lang_pred, r.score) for r in identify_language(docs.unionByName(spark.createDataFrame(odd, docs.schema)), model).collect()]
    truth = {i: lang for i, _, lang in rows} | {900: "und", 901: "und", 902: "und", 903: "aa", 904: "bb"}
    assert len(got) == 306 and all(truth[i] == lang and (score > 0.9 or lang == "und" and score == 0) for i, lang, score in got)
    nothing = identify_language(docs, train_language_model(docs.limit(0)))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}


def test_toxicity(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words, toxic = _text(rng, "aa", 60).split(), i % 4 == 0
        for _ in range(3 * toxic):  # "zworg" and "blikk" are insults made up for the test
            words[rng.randrange(60)] = rng.choice(["zworg", "Zworg!", "blikk", "blikkser"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = sample_labelled(docs, docs.where("doc_id < 400"), per_class=150)
    assert len(known) == 250 and sum(label for _, label in known) == 100
    model = train_toxicity_model(known)
    odd = [(900, None, 0), (901, "", 0), (902, "kato mire z w o r g nato", 1), (903, "kato miblikk" * 3 + " blixkk", 1), (904, "kato " * 50_000, 0)]
    scores = {r.doc_id: r.score for r in score_toxicity(docs.unionByName(spark.createDataFrame(odd, docs.schema)), model).collect()}
    wrong = [i for i, _, toxic in rows + [odd[0], odd[1], odd[2], odd[4]] if (scores[i] >= 0.5) != bool(toxic)]
    assert not wrong and scores[900] == scores[901] == 0.0
    assert scores[903] > scores[904]  # an insult with a character put in stands out


def test_toxicity_without_examples():
    assert train_toxicity_model([]).probability(train_toxicity_model([]).margins(["a"]))[0] < 0.01
    assert train_toxicity_model([("b", True)]).probability(train_toxicity_model([("b", True)]).margins(["a"]))[0] > 0.99


def test_spelled_out_words():
    assert "zworg" in words_of("a\nz w o r g\nb") and "zworg" in words_of("ka z-w-o-r-g")
