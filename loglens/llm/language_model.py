"""Scoring texts with a bigram model: frequent pairs in a broadcast filter, all others looked up exactly.

The model counts all words and word pairs of the training texts. Pairs of two of
the most frequent words go into a log-frequency Bloom filter that every worker
gets. It stores a count as a level, a whole number that grows with its logarithm:
it holds one item for each level up to the pair's own. Asking for level 1, 2, 3
and so on until one is missing gives the count back, to within a step. There are
at most TOP_WORDS squared such pairs, so the filter stays small for any corpus.

All other pairs are dealt by their hash to as many parts as the corpus needs, and
each part counts its own exactly.

A text's score is the sum of what its words and its pairs give. Words come first:
counts of frequent ones go to every worker, and those of others are looked up in
the table of all words, by an ordinary join. Then each pair that isn't in the
filter goes to its part together with the counts of its words. The part returns
one row of sums for each block of texts that sent it pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from loglens.llm.bloom import filter_of
from loglens.llm.hashing import mix, word_hashes
from loglens.llm.store import Scratch

#: At most so many words are frequent: those that make up at least this part of the training tokens.
MAX_FREQUENT = 1 << 22
#: Pairs of two of so many most frequent words are counted in the broadcast filter.
TOP_WORDS = 1 << 10
#: Size of the filter for each level of each pair; about one probe in a thousand errs.
BYTES_PER_ITEM = 2
#: Tokens whose other pairs make up a part of the model.
PART_TOKENS = 1 << 22
#: Each level stands for so many times the count of the one before.
STEP = 1.5
#: Share of the pair's probability in the mixture with the word's own.
PAIR_WEIGHT = 0.1
#: The token that ends every text; it also stands before the first word.
END = np.uint64(0x0E0D)
#: A pair is sent as 48 bits of its hash and 16 for the logarithm of its words' counts, in such steps.
_LOG_BITS = np.uint64(0xFFFF)
_LOG_STEPS = 3000

#: Texts handled at once, which bounds a worker's memory.
TEXTS_AT_ONCE = 2_000


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches; empty ones are left out."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and where each text begins."""
    found = []
    for text in texts.to_pylist():
        found += (word_hashes((text or b"").lower()), [END])
    if not found:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    sizes = np.array([len(words) + 1 for words in found[::2]])
    return np.concatenate(found, dtype=np.uint64, casting="unsafe"), np.cumsum(sizes) - sizes


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before; texts are in a row, so END precedes each."""
    return mix(mix(np.append(END, tokens[:-1]), 21) * np.uint64(3) + tokens)


def _counted(keys: np.ndarray) -> pa.RecordBatch:
    values, counts = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["key", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        yield _counted(_tokens(batch[0])[0])


@dataclass
class WordCounts:
    """Exact counts of some words, by ascending hash."""

    keys: np.ndarray
    counts: np.ndarray

    def least_of_top(self, n: int) -> int:
        """The least count that at most `n` of the words reach."""
        if len(self.keys) <= n:
            return int(self.counts.min()) if len(self.keys) else 1
        return int(np.partition(self.counts, -n - 1)[-n - 1]) + 1

    def from_count(self, least: int) -> WordCounts:
        """The words that occur at least so often."""
        some = self.counts >= least
        return WordCounts(self.keys[some], self.counts[some])

    def of(self, words: np.ndarray) -> np.ndarray:
        """Count of each word, 0 for those not among them."""
        if not len(self.keys):
            return np.zeros(len(words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        return np.where(self.keys[at] == words, self.counts[at], 0)


class PairCounts:
    """Counts of word pairs in a log-frequency Bloom filter."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """Store distinct pairs with their counts, all at least 1."""
        items, self.means = [], [0.0]
        while len(keys):
            level = len(self.means)
            items.append(mix(keys, level))
            more = counts >= STEP**level
            # A level stands for the mean count of its pairs; one without pairs is only passed through.
            self.means.append(float(counts[~more].mean()) if not more.all() else STEP ** (level - 1))
            keys, counts = keys[more], counts[more]
        stored = np.concatenate(items) if items else keys
        self.ngrams = filter_of(stored, BYTES_PER_ITEM * len(stored))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Approximate count of each pair, 0 for those never seen."""
        level, open_ones = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        for turn in range(1, len(self.means)):
            open_ones = open_ones[self.ngrams.contains(mix(keys[open_ones], turn))]
            level[open_ones] = turn
        return np.array(self.means)[level]


def _count_top_pairs(top: WordCounts):
    """Counts of the pairs of two top words, by batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            tokens = _tokens(batch[0])[0]
            is_top = top.of(tokens) > 0
            yield _counted(_pairs(tokens)[is_top & np.roll(is_top, 1)])  # the last token is END, which precedes the first

    return count


_SENT = (
    "part bigint, block bigint, pairs array<bigint>, rows array<bigint>, sizes array<bigint>, "
    "training array<boolean>"
)


def _send_pairs(frequent, least_of_top: int, n_parts: int):
    """Every pair of two known words that aren't both top words, dealt to the parts of the model.

    A row has what a batch of texts sends to one part: its pairs text by text,
    and each text's row, number of pairs and whether it is a training text.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(_few(batches), first):
            tokens, starts = _tokens(batch["text"])
            keys, at = np.unique(batch["keys"].flatten().to_numpy().view(np.uint64), return_index=True)
            rare = WordCounts(keys, batch["counts"].flatten().to_numpy()[at])
            word = frequent.value.of(tokens)
            word = np.where(word > 0, word, rare.of(tokens))
            before = np.roll(word, 1)  # the last token is END, which precedes the first
            in_filter = np.minimum(word, before) >= least_of_top
            known = np.flatnonzero((word > 0) & (before > 0) & ~in_filter)
            if not len(known):
                continue
            pairs = _pairs(tokens)[known]
            logs = np.log10(before[known]) + np.log10(word[known] + 1.0)
            part = (mix(pairs, 5) % np.uint64(n_parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            part, text = part[order], (np.searchsorted(starts, known, side="right") - 1)[order]
            packed = (pairs & ~_LOG_BITS | np.rint(logs * _LOG_STEPS).astype(np.uint64))[order]
            opens = np.flatnonzero(np.diff(part, prepend=-1))
            runs = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            by_pair = pa.array(np.append(opens, len(part)), pa.int32())
            by_text = pa.array(np.append(np.searchsorted(runs, opens), len(runs)), pa.int32())
            of_text = pa.array(text[runs])
            columns = [
                pa.array(part[opens]),
                pa.array(np.full(len(opens), block)),
                pa.ListArray.from_arrays(by_pair, pa.array(packed.view(np.int64))),
                pa.ListArray.from_arrays(by_text, batch["row"].take(of_text)),
                pa.ListArray.from_arrays(by_text, pa.array(np.diff(np.append(runs, len(part))))),
                pa.ListArray.from_arrays(by_text, pc.invert(batch["held_out"]).take(of_text)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _SENT.split(", ")])

    return send


def _gain(scale: float, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What pairs of the given counts add to the score; `words` is n(first) * (n(second) + 1)."""
    return np.log10(1 + scale * pairs / words)


_SUMS = "block bigint, rows array<bigint>, gains array<double>"


def _part_gains(scale: float):
    """What the pairs of one part add to the score of each text, in one row for each block of texts."""

    def gains(sent: pa.Table) -> pa.Table:
        pairs, sizes, training = (pc.list_flatten(sent[c]).to_numpy() for c in ("pairs", "sizes", "training"))
        pairs = pairs.view(np.uint64)
        keys, back = np.unique(pairs & ~_LOG_BITS, return_inverse=True)
        counts = np.bincount(back[np.repeat(training.astype(bool), sizes)], minlength=len(keys))
        gain = _gain(scale, counts[back], 10 ** ((pairs & _LOG_BITS) / _LOG_STEPS))
        sums = np.add.reduceat(gain, np.cumsum(sizes) - sizes)
        ends = np.cumsum(pc.list_value_length(sent["rows"]).to_numpy())
        by_block = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(sums))
        return pa.table({"block": sent["block"], "rows": sent["rows"], "gains": by_block})

    return gains


def _add_up(sums: pa.Table) -> pa.Table:
    """One row for each text of a block, from what all parts returned for it."""
    rows, at = np.unique(pc.list_flatten(sums["rows"]).to_numpy(), return_inverse=True)
    return pa.table({"row": rows, "gain": np.bincount(at, pc.list_flatten(sums["gains"]).to_numpy(), len(rows))})


def train_and_score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows of `docs` (doc_id, text) that aren't held out, and score all rows.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (an add-one model of single words)
    and score (this model), both log10 probabilities of the whole text. Null
    texts count as empty, and rows with null `held_out` as training rows.
    Repeated rows are counted and scored each; no rows give no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language-model")
    rows = docs.select(
        F.col("text").cast("binary").alias("text"), "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text", "held_out"))
    training = rows.filter(~F.col("held_out")).select("text")
    words = scratch.keep(
        training.mapInArrow(_count_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")),
        "words",
    )
    n_tokens, n_types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unit = max(1, -(-n_tokens // MAX_FREQUENT))

    # No more than MAX_FREQUENT words can occur that often.
    often = words.filter(F.col("n") >= unit).toArrow()
    keys, counts = (often[c].to_numpy() for c in ("key", "n"))
    order = np.argsort(keys.view(np.uint64))
    frequent = WordCounts(keys.view(np.uint64)[order], counts[order])
    shared = spark.sparkContext.broadcast(frequent)
    least_of_top = frequent.least_of_top(TOP_WORDS)
    top = frequent.from_count(least_of_top)
    pairs = (
        training.mapInArrow(_count_top_pairs(top), "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    ).toArrow()
    top_pairs = spark.sparkContext.broadcast(
        PairCounts(pairs["key"].to_numpy().view(np.uint64), pairs["n"].to_numpy())
    )
    # The mixture's logarithm is that of its single-word part, plus a gain for pairs seen in training.
    everything = n_tokens + n_types + 1
    scale = PAIR_WEIGHT / (1 - PAIR_WEIGHT) * everything
    scored = scratch.keep(
        rows.select("text", "row", "doc_id", "held_out")
        .mapInArrow(_score_frequent(shared, top, top_pairs, scale), _SCORED),
        "scored",
    )
    # Exact counts of the words below the unit are looked up in the table of all words.
    rare = scratch.keep(
        scored.select("row", F.explode("rare").alias("key")).join(words, "key").groupBy("row").agg(
            F.collect_list("key").alias("keys"), F.collect_list("n").alias("counts"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count("*").alias("rare_known"),
        ),
        "rare",
    )
    n_parts = max(1, -(-(scored.agg(F.sum("n_tokens")).first()[0] or 0) // PART_TOKENS))
    gains = (
        rows.select("row", "text", "held_out").join(rare.select("row", "keys", "counts"), "row", "left")
        .mapInArrow(_send_pairs(shared, least_of_top, n_parts), _SENT)
        .groupBy("part").applyInArrow(_part_gains(scale), _SUMS)
        .groupBy("block").applyInArrow(_add_up, "row bigint, gain double")
    )
    # Equal rows share a number, so each gets its part of what they have together.
    none = F.lit(0)
    together = (
        scored.select("row", F.lit(1).alias("copies"), none.alias("known"), F.lit(0.0).alias("log"), F.lit(0.0).alias("gain"))
        .union(rare.select("row", none, "rare_known", "rare_log", F.lit(0.0)))
        .union(gains.select("row", none, none, F.lit(0.0), "gain"))
        .groupBy("row").agg(
            (F.sum("known") / F.sum("copies")).cast("bigint").alias("rare_known"),
            (F.sum("log") / F.sum("copies")).alias("rare_log"), (F.sum("gain") / F.sum("copies")).alias("gain"),
        )
    )
    n_known = F.col("known") + F.col("rare_known")
    base = F.col("log_sum") + F.col("rare_log") - F.col("n_tokens") * F.lit(float(np.log10(everything)))
    return scored.join(together, "row").select(
        "doc_id", "held_out", "n_tokens", n_known.alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        # Tokens after a known one are as many as known tokens: the end stands before the first.
        (base + n_known * F.lit(float(np.log10(1 - PAIR_WEIGHT))) + F.col("top_gain") + F.col("gain")).alias("score"),
    )


_SCORED = (
    "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint, log_sum double, "
    "top_gain double, rare array<bigint>"
)


def _score_frequent(frequent, top: WordCounts, top_pairs, scale: float):
    """What the frequent words and the pairs in the filter give to each text's columns, and the other words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            tokens, starts = _tokens(batch[0])
            counts = frequent.value.of(tokens)
            known = counts > 0
            word = top.of(tokens)
            before = np.roll(word, 1)
            at = np.flatnonzero((word > 0) & (before > 0))
            gain = np.zeros(len(tokens))
            gain[at] = _gain(scale, top_pairs.value.of(_pairs(tokens)[at]), before[at] * (word[at] + 1.0))
            rare_before = np.append(0, np.cumsum(~known))
            offsets = rare_before[np.append(starts, len(tokens))]
            rare = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(tokens[~known].view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"], batch["doc_id"].cast(pa.int64()), batch["held_out"],
                    pa.array(np.diff(np.append(starts, len(tokens)))),
                    pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                    pa.array(np.add.reduceat(np.log10(counts + 1.0), starts)),
                    pa.array(np.add.reduceat(gain, starts)), rare,
                ],
                names=[c.split()[0] for c in _SCORED.split(", ")],
            )

    return score
