"""Chat formatting with a loss mask that is aligned to token offsets.

A conversation is rendered as one string, encoded once, and the spans of the
assistant's texts are intersected with the spans of the tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_columns

#: Control strings of the template. No text can hold one, since ``escape`` breaks them up.
TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the span of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN_START}{escape(role)}{TEXT_START}", escape(text)
        parts += [head, body, TURN_END]
        spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(TURN_END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def masked_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """For each span, the range of tokens that overlap it; both lists are sorted.

    An empty span has an empty range.
    """
    starts, ends = [a for a, _ in offsets], [b for _, b in offsets]
    return [(first := bisect_right(ends, a), max(first, bisect_left(starts, b)) if b > a else first) for a, b in spans]


def load_tokenizer(definition: str):
    """A tokenizer from its JSON text that keeps the control strings whole and reports full offsets."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (TURN_START, TEXT_START, TURN_END)])
    return tokenizer


def read_whole(spark: SparkSession, path: str) -> str:
    """One text file from any path that Spark reads."""
    return spark.read.text(path, wholetext=True).first().value


def format_conversations(
    rows: DataFrame,
    tokenizer_file: str,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    train_on: str = "assistant",
) -> DataFrame:
    """One formatted, encoded and masked example per conversation.

    ``rows`` holds one turn each. Turns are ordered by number, a null number
    first, ties by role and text; repeated rows stay repeated turns. Null roles
    and texts count as empty. Rows with a null conversation form one
    conversation. Other columns are ignored.

    Returns the conversation, ``formatted``, ``ids``, ``loss_mask`` (one boolean
    per token, true for the texts of role ``train_on``) and ``loss_text``: what
    the masked tokens cover of those texts, joined, in the original spelling.
    """
    spark = rows.sparkSession
    definition = spark.sparkContext.broadcast(read_whole(spark, tokenizer_file))
    turns = F.array_sort(F.collect_list(F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))))
    whole = rows.groupBy(F.col(conv_col).alias("conv")).agg(turns.alias("turns"))

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(definition.value)

        def apply(batch):
            out = {"conv": batch.column("conv"), "formatted": [], "ids": [], "loss_mask": [], "loss_text": []}
            for turns in batch.column("turns"):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                formatted, spans = render(turns)
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                learned = [s for s, (role, _) in zip(spans, turns) if role == train_on]
                mask, covered = [False] * len(encoded.ids), []
                for (a, b), (i, j) in zip(learned, masked_tokens(encoded.offsets, learned)):
                    if i < j:
                        mask[i:j] = [True] * (j - i)
                        covered.append(unescape(formatted[max(a, encoded.offsets[i][0]) : min(b, encoded.offsets[j - 1][1])]))
                for name, value in (("formatted", formatted), ("ids", encoded.ids), ("loss_mask", mask), ("loss_text", "".join(covered))):
                    out[name].append(value)
            return out

        return apply

    kind = whole.schema["conv"].dataType.simpleString()
    schema = f"conv {kind}, formatted string, ids array<int>, loss_mask array<boolean>, loss_text string"
    return map_columns(whole, make, schema).withColumnRenamed("conv", conv_col)


def conversation_digests(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Figures and digests read back from the output of ``format_conversations``.

    ``turns_sha256`` covers role, newline, text and newline of every turn, as
    parsed from the formatted string; ``loss_sha256`` covers the loss text.
    """

    def make():
        def apply(batch):
            turns = [parse(t.as_py()) for t in batch.column("formatted")]
            loss = batch.column("loss_text").to_pylist()
            return {
                "conv": batch.column("conv"),
                "n_turns": [len(t) for t in turns],
                "turns_sha256": [hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in t).encode()).hexdigest() for t in turns],
                "loss_chars": [len(x) for x in loss],
                "loss_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in loss],
                "formatted_chars": [len(t.as_py()) for t in batch.column("formatted")],
                "n_tokens": [len(x) for x in batch.column("ids")],
            }

        return apply

    rows = examples.select(F.col(conv_col).alias("conv"), "formatted", "loss_text", "ids")
    kind = rows.schema["conv"].dataType.simpleString()
    schema = f"conv {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, n_tokens bigint"
    return map_columns(rows, make, schema).withColumnRenamed("conv", conv_col)
