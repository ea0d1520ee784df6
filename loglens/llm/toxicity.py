"""Toxicity of texts, from the character n-grams of their words.

Each n-gram has a short vector, and a linear softmax over the average vector of some
words tells toxic ones from others. Vectors and softmax are trained together on a
sample of labelled texts. A word never seen, such as a misspelt insult, shares most of
its n-grams with words that were.

A few insults would vanish in the average of a long text. So words are averaged in
windows, and a text is as toxic as its worst window; training learns from that one too.
An n-gram counts once in a window, however often it's repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.functions import arrow_udf

from loglens.llm.hashing import mix, running_sums, window_hashes

#: Bytes of an n-gram; the blanks around a word belong to it.
NGRAM_BYTES = (4, 6)
#: N-grams are hashed to this many vectors, of so many numbers.
VECTOR_BITS = 18
DIMENSIONS = 8
#: Words that are averaged together, and the fewest n-grams to divide by, so that a single word isn't judged on its own.
WINDOW_WORDS = 32
LEAST_NGRAMS = 160
#: Most texts of each label to learn from.
SAMPLE_ROWS = 2_000
EPOCHS = 100
LEARNING_RATE = 0.3
#: So many first rounds learn from random windows, or words of toxic texts that happen to be rare would pass for insults.
RANDOM_EPOCHS = 50
_WORDS_AT_ONCE = 128 * WINDOW_WORDS


def window_ngrams(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the distinct n-grams of each window, all in a row, and where each window begins."""
    words = (text or "").lower().encode().split()
    for first in range(0, len(words), _WORDS_AT_ONCE):
        data = np.frombuffer(b" %b " % b" ".join(words[first : first + _WORDS_AT_ONCE]), np.uint8)
        sums, blanks = running_sums(data), np.cumsum(data == 32)
        found = []
        for size in NGRAM_BYTES:
            hashes = window_hashes(sums, size)
            # Blanks after the first byte and before the last would join two words.
            whole = np.flatnonzero(blanks[size - 2 : size - 2 + len(hashes)] == blanks[: len(hashes)])
            window = (blanks[whole] - 1) // WINDOW_WORDS
            number = (mix(hashes[whole], size) >> np.uint64(64 - VECTOR_BITS)).astype(np.int64)
            found.append(window << VECTOR_BITS | number)
        keys = np.sort(np.concatenate(found))
        keys = keys[np.flatnonzero(np.diff(keys, prepend=-1))]
        if len(keys):
            starts = np.flatnonzero(np.diff(keys >> VECTOR_BITS, prepend=-1))
            yield (keys & ((1 << VECTOR_BITS) - 1)).astype(np.int32), starts


def _sizes(starts: np.ndarray, end: int) -> np.ndarray:
    return np.diff(np.append(starts, end))


@dataclass
class ToxicityModel:
    """What each n-gram adds to the log-odds of a window, and the log-odds of one without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        worst = [0.0]  # a window without n-grams
        for ngrams, starts in window_ngrams(text):
            sums = np.add.reduceat(self.weights[ngrams], starts)
            worst.append(float((sums / np.maximum(_sizes(starts, len(ngrams)), LEAST_NGRAMS)).max()))
        return float(1 / (1 + np.exp(-self.bias - max(worst[1:], default=0.0))))


class _Embeddings:
    """Vectors and softmax, with the squared gradients that scale their steps."""

    def __init__(self, seed: int = 1):
        pick = np.random.default_rng(seed)
        self.vectors = pick.normal(0, 0.1, (1 << VECTOR_BITS, DIMENSIONS)).astype(np.float32)
        self.softmax = pick.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, dtype=np.float32)
        self._seen = [np.full(len(self.vectors), 1e-6), np.full(self.softmax.shape, 1e-6), np.full(2, 1e-6)]

    def weights(self) -> np.ndarray:
        return self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])

    def learn(self, ngrams: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> None:
        """One step down the gradient for windows with their labels."""
        sizes = _sizes(starts, len(ngrams))
        share = 1 / np.maximum(sizes, LEAST_NGRAMS)[:, None]
        average = np.add.reduceat(self.vectors[ngrams], starts, axis=0) * share
        odds = average @ self.softmax + self.bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True) - np.eye(2)[labels]
        # Both labels weigh the same, whatever their number.
        error /= 2 * np.bincount(labels, minlength=2)[labels][:, None]
        back = np.repeat((error @ self.softmax.T * share).T, sizes, axis=1)
        slopes = [
            np.stack([np.bincount(ngrams, b, len(self.vectors)) for b in back], axis=1),
            average.T @ error, error.sum(axis=0),
        ]
        for values, slope, seen in zip((self.vectors, self.softmax, self.bias), slopes, self._seen):
            seen += (slope**2).mean(axis=1) if seen.ndim < slope.ndim else slope**2
            scale = np.sqrt(seen)
            values -= (LEARNING_RATE * slope / (scale[:, None] if scale.ndim < slope.ndim else scale)).astype(np.float32)


def train(texts: list[str | None], labels: list[int], epochs: int = EPOCHS) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0; those without words teach nothing.

    Without texts of both labels, every score is 0.
    """
    found = [(i, *part) for i, text in enumerate(texts) for part in window_ngrams(text)]
    if len({labels[i] for i, _, _ in found}) < 2:
        return ToxicityModel(np.zeros(1 << VECTOR_BITS, dtype=np.float32), -np.inf)
    ngrams = np.concatenate([n for _, n, _ in found])
    before = np.cumsum([0] + [len(n) for _, n, _ in found])
    starts = np.concatenate([s + b for (_, _, s), b in zip(found, before)])
    owner = np.repeat([i for i, _, _ in found], [len(s) for _, _, s in found])
    sizes = _sizes(starts, len(ngrams))
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    label = np.asarray(labels)[owner[firsts]]
    model = _Embeddings()
    pick = np.random.default_rng(2)
    for epoch in range(epochs):
        if epoch < RANDOM_EPOCHS:
            odds = pick.random(len(starts))
        else:
            odds = np.add.reduceat(model.weights()[ngrams], starts) / np.maximum(sizes, LEAST_NGRAMS)
        worst = np.lexsort((-odds, owner))[firsts]  # sorted by text, each one's first is its worst
        ends = np.cumsum(sizes[worst])
        begins = ends - sizes[worst]
        chosen = np.arange(ends[-1]) + np.repeat(starts[worst] - begins, sizes[worst])
        model.learn(ngrams[chosen], begins, label)
    return ToxicityModel(model.weights(), float(model.bias[1] - model.bias[0]))


def sample_labels(labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most `rows` ids of each label of `labels` (doc_id, toxic), chosen by a hash of the id."""
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    kinds = [labels.filter(F.col("toxic") == kind).orderBy(order, "doc_id").limit(rows) for kind in (0, 1)]
    return kinds[0].union(kinds[1]).select("doc_id", F.col("toxic").cast("int").alias("toxic"))


def train_on(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most `rows` texts of each label.

    `docs` has doc_id and text, `labels` doc_id and toxic (1, 0 or null for unknown).
    Labels are chosen first, so only the chosen texts are moved. Repeated ids count each.
    """
    chosen = F.broadcast(sample_labels(labels, rows))  # 2 * rows at most
    found = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toArrow()
    return train(found["text"].to_pylist(), found["toxic"].to_pylist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic; null texts count as empty."""
    shared = model.weights, model.bias

    def score(texts: pa.Array) -> pa.Array:
        trained = ToxicityModel(*shared)
        return pa.array([trained.score(t) for t in texts.to_pylist()], pa.float64())

    return arrow_udf(score, "double")(text)
