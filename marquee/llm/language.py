"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import map_columns, text_column, text_slices

#: Predicted where a text has no letters, or where no language was learned.
UNDETERMINED = "und"

#: Base-2 logarithm of the number of hash buckets for n-grams.
BUCKET_BITS = 15

#: Added to every count of an n-gram in a language.
SMOOTHING = 0.5


def letter_table() -> np.ndarray:
    """For every code point: its lower-case letter, or 0 if it is no letter."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in chars), np.uint32, sys.maxunicode + 1)


class NGrams:
    """Hashed n-grams of one to three characters that lie within words, word ends included."""

    def __init__(self):
        self.letters = letter_table()

    def __call__(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each order, the buckets of all n-grams and where each text's n-grams end."""
        raw = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), dtype=np.uint32)
        text_ends = np.cumsum([len(t) + 2 for t in texts])
        folded = self.letters[raw]
        keep = folded > 0
        keep[1:] |= keep[:-1]  # of several characters between words, the first stays
        keep[:-1] |= folded[1:] > 0  # and the last, so that each word has ends of its own text
        ends = np.cumsum(keep)[text_ends - 1]
        a = folded[keep].astype(np.uint64)
        found = []
        for middle, order in ((a, 1), (a[1:], 2), (a[1:-1], 3)):
            if order == 1:
                at, code = np.flatnonzero(a), a
            elif order == 2:
                at, code = np.flatnonzero((a[:-1] > 0) & (middle > 0)), a[:-1] << np.uint64(21) | middle
            else:
                at, code = np.flatnonzero(middle > 0), (a[:-2] << np.uint64(21) | middle) << np.uint64(21) | a[2:]
            code = (code[at] + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
            found.append(((code >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.searchsorted(at, ends)))
        return found


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows of ``values`` up to each end; a text without rows has 0."""
    starts = np.concatenate([[0], ends[:-1]])
    out = np.zeros((len(ends), values.shape[1]))
    filled = ends > starts
    if filled.any():
        out[filled] = np.add.reduceat(values, starts[filled], axis=0)
    return out


@dataclass
class LanguageModel:
    """Languages, the log-probability of each bucket (rows) in each (columns), and the log-priors."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count n-grams of all given texts per language.

    The counts are summed on the cluster; only languages times buckets numbers
    reach the caller. Rows without a text or language do not count. Without any
    row the model has no languages.
    """

    def make():
        ngrams = NGrams()

        def apply(batch):
            names = sorted(set(batch.column("lang").to_pylist()))
            counts = np.zeros((len(names), 1 << BUCKET_BITS), dtype=np.int64)
            docs_per = np.zeros(len(names), dtype=np.int64)
            for rows in text_slices(batch, "text"):
                owner = np.searchsorted(names, rows.column("lang").to_pylist())
                docs_per += np.bincount(owner, minlength=len(names))
                for buckets, ends in ngrams(rows.column("text").to_pylist()):
                    of = np.repeat(owner, np.diff(ends, prepend=0))
                    counts += np.bincount((of << BUCKET_BITS) + buckets[: len(of)], minlength=counts.size).reshape(counts.shape)
            lang, bucket = np.nonzero(counts)
            return {
                "lang": [*(names[i] for i in lang), *names],
                "bucket": np.concatenate([bucket, np.full(len(names), -1)]),
                "n": np.concatenate([counts[lang, bucket], docs_per]),
            }

        return apply

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counted = map_columns(rows, make, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.full((1 << BUCKET_BITS, len(languages)), SMOOTHING)
    priors = np.zeros(len(languages))
    column = np.searchsorted(languages, counted["lang"]) if languages else np.zeros(0, dtype=int)
    bucket, n = counted["bucket"].to_numpy(), counted["n"].to_numpy()
    counts[bucket[bucket >= 0], column[bucket >= 0]] += n[bucket >= 0]
    priors[column[bucket < 0]] = n[bucket < 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(priors / priors.sum()))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most probable language of every text.

    Returns the id, ``lang_pred`` and ``score``, its posterior probability. A
    null text and one without letters are ``und`` with score 0; ties go to the
    language that comes first in the alphabet. Repeated rows stay; other
    columns of ``docs`` are ignored. The id may be of any type, also a struct
    of a whole row, which is then handed on with the result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        ngrams, model = NGrams(), shared.value

        def apply(texts):
            found = ngrams(texts)
            letters = np.diff(found[0][1], prepend=0)
            if not model.languages:
                return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
            logs = model.log_prior + sum(_sums(model.log_prob[buckets], ends) for buckets, ends in found)
            posterior = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            pred = [model.languages[b] if n else UNDETERMINED for b, n in zip(logs.argmax(axis=1), letters)]
            return {"lang_pred": pred, "score": np.where(letters > 0, posterior, 0.0)}

        return apply

    found = text_column(F.col(text_col), make, "lang_pred string, score double")
    return docs.select(id_col, found.alias("found")).select(id_col, "found.*")


def fold(id_col: str | Column, folds: int) -> Column:
    """A repeatable fold, 0 to ``folds`` - 1, from the CRC-32 of the id written as text."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")
