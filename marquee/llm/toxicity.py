"""Toxicity by a support vector machine with a subsequence string kernel.

Two words are similar if they share subsequences of three characters, which
may have gaps; each gap lowers the weight. So an insult is still close to
itself with characters inserted. The kernel is approximated from landmark
words (Nystroem), and the machine is trained on labelled sentences: every word
of a clean sentence is harmless, and a toxic text holds at least one word that
is not. A text scores as its worst word, so length does not dilute an insult.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import text_column

#: Weight of one more character between the first and the last of a subsequence.
DECAY = 0.6

#: A subsequence spans this many characters at most.
SPAN = 6

#: Base-2 logarithm of the number of hash buckets for subsequences.
BUCKET_BITS = 18

#: Words whose kernel values are computed at a time; a word takes about 0.2 MB.
KERNEL_ROWS = 200

_SPELLED_OUT = re.compile(r"(?:(?<!\w)\w[^\w\n]+){3,}\w(?!\w)")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def words_of(text: str) -> set[str]:
    """Distinct lower-case words without marks inside; letters spelled out one by one count as a word too."""
    text = text.lower()
    words = set(text.split())
    if spelled := _SPELLED_OUT.findall(text):
        words.update(re.sub(r"\W", "", m) for m in spelled)
    return words


def _letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalnum, word))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words: bucket, weight and word number of each subsequence; a word's weights have norm 1."""
    marked = [f"^{_letters(w)}$" for w in words]
    sizes = np.array([len(w) for w in marked], dtype=np.int64)
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    found = []
    for last in range(2, SPAN):
        same = np.flatnonzero(owner[:-last] == owner[last:]) if len(owner) > last else np.zeros(0, dtype=np.int64)
        for middle in range(1, last):
            mixed = ((codes[same] << np.uint64(21) | codes[same + middle]) << np.uint64(21) | codes[same + last]) * np.uint64(0x9E3779B97F4A7C15)
            found.append(((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.full(len(same), DECAY ** (last - 2)), owner[same]))
    bucket, weight, owner = (np.concatenate(x) for x in zip(*found))
    norm = np.sqrt(np.bincount(owner, weight**2, minlength=len(words)))
    return bucket, weight / np.maximum(norm[owner], 1e-12), owner


def landmark_similarity(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of every word (rows) and landmark (columns)."""
    bucket, weight, owner = subsequences(landmarks)
    used, place = np.unique(bucket, return_inverse=True)
    table = np.zeros((len(used) + 1, len(landmarks)), dtype=np.float32)  # the last row is for all other buckets
    np.add.at(table, (place, owner), weight)
    out = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), KERNEL_ROWS):
        bucket, weight, owner = subsequences(words[start : start + KERNEL_ROWS])
        at = np.searchsorted(used, bucket)
        at[at == len(used)] = 0
        hit = np.flatnonzero(used[at] == bucket)
        hit = hit[np.argsort(owner[hit], kind="stable")]
        if len(hit):
            rows, first = np.unique(owner[hit], return_index=True)
            out[rows + start] = np.add.reduceat(table[at[hit]] * weight[hit, None], first, axis=0)
    return out


def train_svm(positive: np.ndarray, negative: np.ndarray, positive_weight: np.ndarray, negative_weight: np.ndarray, penalty: float = 1000.0, steps: int = 30) -> np.ndarray:
    """Weights, the last one for the constant, of a linear SVM with squared hinge loss.

    Both classes weigh the same; within each, rows have the given weights.
    """
    x = np.hstack([np.vstack([positive, negative]), np.ones((len(positive) + len(negative), 1))])
    sign = np.where(np.arange(len(x)) < len(positive), 1.0, -1.0)
    cost = penalty * np.concatenate([w / w.sum() for w in (positive_weight, negative_weight)])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        active = sign * (x @ w) < 1
        xa = x[active] * cost[active, None]
        new = np.linalg.solve(ridge + xa.T @ x[active], xa.T @ sign[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """Weight of each subsequence bucket, a constant, and slope and shift of the probability."""

    weights: np.ndarray
    constant: float
    slope: float = 4.0
    shift: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        bucket, weight, owner = subsequences(words)
        return np.bincount(owner, self.weights[bucket] * weight, minlength=len(words)) + self.constant

    def margin_table(self, words: list[str]) -> dict[str, float]:
        """The margin of each word, computed in blocks."""
        blocks = (words[i : i + 10_000] for i in range(0, len(words), 10_000))
        return {w: m for block in blocks for w, m in zip(block, self.margins(block).tolist())}

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margin - self.shift), -30, 30)))


@lru_cache(maxsize=1_000_000)
def _word_parts(word: str, length: int = 4) -> tuple[str, ...]:
    """All runs of ``length`` characters of a word, the sign of its start included."""
    marked = f"^{word}"
    return tuple(sys.intern(marked[i : i + length]) for i in range(max(1, len(marked) - length + 1)))


def _parts(words: set[str]) -> set[str]:
    """The parts of all words."""
    return {p for w in words for p in _word_parts(w)}


def _cover(suspect: list[set[str]], harmless: Counter, clean_share: float, evidence: float) -> set[str]:
    """Word parts that explain sets of words, each chosen as the best for the sets that none explains yet.

    The evidence for a part is the log-likelihood of how much more often it
    occurs than in clean sentences, of which there are 1 / ``clean_share`` for
    each set.
    """
    chosen: set[str] = set()
    counts = Counter(p for words in suspect for p in _parts(words) if harmless[p] <= 2)
    counts = Counter({p: n for p, n in counts.items() if n > 2})
    found = [_parts(words) & counts.keys() for words in suspect]
    while counts:
        gain = {p: n * float(np.log(n / (clean_share * (harmless[p] + 0.5)))) for p, n in counts.items() if n > 0}
        best = max(gain, key=lambda p: (gain[p], p), default="")
        if not best or gain[best] < evidence:
            break
        chosen.add(best)
        for parts in found:
            if best in parts:
                counts.subtract(parts)
        found = [parts for parts in found if best not in parts]
    return chosen


def _telling_parts(toxic: list[list[set[str]]], clean: list[list[set[str]]], evidence: float = 16.0, rest_evidence: float = 12.0) -> set[str]:
    """Word parts that mark toxic texts, each given as the words of its sentences.

    A sentence counts once, so copies of a text do not make all its words
    suspect. Toxic texts that this leaves unexplained are then explained as
    wholes, which takes less evidence since few are left.
    """
    suspect = [set(s) for s in {frozenset(s) for text in toxic for s in text}]
    safe = {frozenset(s) for text in clean for s in text}
    harmless = Counter(p for s in safe for p in _parts(s))
    chosen = _cover(suspect, harmless, len(suspect) / (len(safe) + 1), evidence)
    rest = [words for text in toxic if chosen.isdisjoint(_parts(words := set().union(*text)))]
    size = len(suspect) / len(toxic)
    return chosen | _cover(rest, harmless, len(rest) * size / (len(safe) + 1), rest_evidence)


def _misspelled(words: list[str], rng: np.random.Generator) -> list[str]:
    """Each word with one foreign character inside, as written to get past filters."""
    at = [int(rng.integers(1, len(w))) for w in words]
    return [w[:i] + str(rng.choice(list("0123456789xz"))) + w[i:] for w, i in zip(words, at)]


def train_toxicity_model(labelled: list[tuple[str, bool]], landmarks: int = 300, seed: int = 5) -> ToxicityModel:
    """Fit the machine on texts and whether they are toxic.

    Repeated texts count once. If there is no toxic or no clean text, or if
    nothing tells them apart, every text gets the probability of the only or
    the more harmless label.
    """
    texts: dict[bool, list[list[set[str]]]] = {True: [], False: []}
    for text, label in dict(labelled).items():
        sentences = [{_letters(w) for w in words_of(s)} - {""} for s in _SENTENCE_END.split(text)]
        if any(sentences):
            texts[label].append([s for s in sentences if s])
    toxic, clean = texts[True], texts[False]
    if not toxic or not clean:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 10.0 if toxic else -10.0)
    telling = _telling_parts(toxic, clean)
    _word_parts.cache_clear()
    known = Counter(w for text in clean for w in set().union(*text))
    harmless = sorted(known)
    counted = Counter(w for text in toxic for w in set().union(*text) if w not in known and not telling.isdisjoint(_parts({w})))
    insults = [w for w, _ in counted.most_common(1500)]
    if not insults:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), -10.0)
    rng = np.random.default_rng(seed)
    spaced = _misspelled([w for w in insults if len(w) > 3], rng)
    often = np.array([float(counted[w]) for w in insults] + [counted[w] / 2 for w in insults if len(w) > 3])
    sample = sorted({*(w for w, _ in known.most_common(2000)), *(harmless[i] for i in rng.permutation(len(harmless))[:6000])})
    marks = insults[: landmarks // 3] + spaced[: landmarks // 3] + [w for w, _ in known.most_common(landmarks // 3)]
    values, vectors = np.linalg.eigh(landmark_similarity(marks, marks))
    whiten = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    bucket, weight, owner = subsequences(marks)
    positive = landmark_similarity(insults + spaced, marks) @ whiten
    for _ in range(2):  # the second time with the harmless words that look worst
        w = train_svm(positive, landmark_similarity(sample, marks) @ whiten, often, np.array([float(known[w]) for w in sample]))
        per_mark = whiten @ w[:-1]
        model = ToxicityModel(np.bincount(bucket, weight * per_mark[owner], minlength=1 << BUCKET_BITS), float(w[-1]))
        margin = model.margin_table(harmless)
        sample = sorted({*sample, *sorted(harmless, key=margin.__getitem__)[-2000:]})
    # The threshold goes where it parts whole texts best, in the middle of the gap between them.
    margin |= model.margin_table(sorted(set().union(*(s for text in toxic for s in text)) - known.keys()))
    bad, good = (np.sort([max(margin[w] for s in text for w in s) for text in group]) for group in (toxic, clean))
    places = np.unique(np.concatenate([bad, good]))
    right = np.searchsorted(good, places) / len(good) - np.searchsorted(bad, places) / len(bad)
    best = int(right.argmax())
    model.shift = float((places[best] + places[max(best - 1, 0)]) / 2)
    return model


def sample_labelled(docs: DataFrame, labels: DataFrame, per_class: int = 1000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> list[tuple[str, bool]]:
    """Texts and labels of at most ``per_class`` rows of each label, chosen by a hash of the id."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("label"))
    known = known.dropna().distinct().withColumn("order", F.xxhash64("id"))
    chosen = known.where("label").orderBy("order", "id").limit(per_class).unionByName(known.where("not label").orderBy("order", "id").limit(per_class))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(F.broadcast(chosen), "id")
    return [(r.text, r.label) for r in rows.select("text", "label").sort("order", "id").collect()]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` of every text, 0 to 1: the probability that it is toxic.

    Null texts and texts without words score 0. Repeated rows stay; other
    columns of ``docs`` are ignored. The id may be of any type, also a struct
    of a whole row, which is then handed on with the result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model, kept = shared.value, {}

        def apply(texts):
            words = [words_of(t) for t in texts]
            if len(kept) > 500_000:
                kept.clear()
            kept.update(model.margin_table(list(set().union(*words).difference(kept))))
            worst = np.array([max(map(kept.__getitem__, w), default=-np.inf) for w in words])
            return {"score": np.where(np.isinf(worst), 0.0, model.probability(worst))}

        return apply

    found = text_column(F.col(text_col), make, "score double")
    return docs.select(id_col, found["score"].alias("score"))
