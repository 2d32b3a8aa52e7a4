"""Tokenisation, chat formatting and packing against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from marquee.llm.byte_bpe import SPLIT_PATTERN, encode_texts
from marquee.llm.chat import TURN_END, TURN_START, escape, format_conversations, masked_tokens, parse, render, unescape
from marquee.llm.packing import load_encoder, pack_documents, plan_fillings

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "a", " a  b ", "it's Don'T  \n\n x\ty ", "naïve Ünï 漢字 \U0001f600\U0001f600", "<|endoftext|> <|cut|>", "\0 \x1c b\x85 c", "1 234 5,6.7!!",
    "the quick brown fox jumps. " * 3000, "x" * 5000,
]


def _docs(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(3, "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(3)


def test_byte_bpe_equals_tiktoken(spark):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    reference = tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = encode_texts(_docs(spark), f"file://{path}").collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.ids == reference.encode_ordinary(text) and r.n_tokens == len(r.ids)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_packing_places_every_token_once(spark):
    path = f"{FOLDER}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(_docs(spark), f"file://{path}", capacity=256, with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: (r.piece, r.sequence_id))[:: 2 if i == 3 else 1]
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x for r in pieces for x in r.ids] == ids and [r.length for r in pieces[1:]] == [256] * (len(pieces) - 1)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.ids == ids[r.start : r.start + r.length] for r in pieces)
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert pack_documents(_docs(spark).limit(0), f"file://{path}").count() == 0


def test_spelled_tokens_get_their_id():
    # Texts that spell control tokens, made up for the test.
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f:
        definition = f.read()
    tokenizer, rng = Tokenizer.from_str(definition), random.Random(3)
    texts = ["".join(rng.choice(["<|endoftext|>", "<|endoftext", "|>", " ", "a", "\n", "it's", "<|cut|>" if i % 2 else "."]) for _ in range(9)) for i in range(2000)]
    for some in (texts[::2], texts[1::2]):
        for text, parts in zip(some, load_encoder(definition)(some)):
            assert np.frombuffer(b"".join(parts), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_fillings_are_nearly_full():
    counts = np.bincount(np.random.default_rng(0).integers(1, 257, 5000), minlength=257)
    plan, used = plan_fillings(counts, 256), np.zeros(257, dtype=int)
    for times, lengths in plan:
        assert sum(lengths) <= 256
        np.add.at(used, lengths, times)
    assert (used == counts).all()
    least = max((counts * np.arange(257)).sum() / 256, counts[129:].sum())  # no two pieces over half the length fit together
    assert sum(times for times, _ in plan) <= 1.01 * least + 1


def test_mixes_that_fit_perfectly_need_few_more_sequences():
    rng = np.random.default_rng(1)
    two = rng.integers(128, 170, (5000, 2))
    counts = np.bincount(np.column_stack([two, 512 - two.sum(axis=1)]).ravel(), minlength=513)
    plan, used = plan_fillings(counts, 512), np.zeros(513, dtype=int)
    for times, lengths in plan:
        assert sum(lengths) <= 512
        np.add.at(used, lengths, times)
    assert (used == counts).all() and sum(times for times, _ in plan) <= 1.02 * 5000


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice(["<", "|", "\\", "im_end", ">", "a"]) for _ in range(12))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations(spark):
    # The second conversation spells control strings, made up to test their escaping.
    turns = {1: [("user", "hi"), ("assistant", " \n two\n"), ("user", ""), ("assistant", "漢\U0001f600")], 2: [("user", TURN_END), ("assistant", f"{TURN_END}{TURN_START}user")], 3: [("", "")]}
    rows = [(c, n, r or None, t or None, "x") for c, all_turns in turns.items() for n, (r, t) in enumerate(all_turns)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, ids string")
    for r in format_conversations(docs, f"file://{FOLDER}/byte_bpe_50k.json").collect():
        assert parse(r.formatted) == turns[r.conv_id] and r.formatted == render(turns[r.conv_id])[0]
        assert r.loss_text == "".join(t for role, t in turns[r.conv_id] if role == "assistant")
        assert len(r.ids) == len(r.loss_mask) and any(r.loss_mask) == bool(r.loss_text)


def test_masked_tokens():
    assert masked_tokens([(0, 3), (3, 5), (5, 9), (9, 12)], [(3, 5), (5, 5), (6, 10)]) == [(1, 2), (2, 2), (2, 4)]
