"""Mixing documents of soft domains so that each domain gets a wanted share of the tokens.

A classifier learned from a labelled table gives each document a probability
for every domain. Each document then gets a rate, how often it should appear:
0 leaves it out, 2 repeats it. The rates are fitted by least squares, so that
the expected tokens of each domain (rate times tokens times probability, summed
over all documents) match the targets. Each domain's error is divided by the
tokens that can still move, so small domains settle as fast as large ones. Every
step of the projected gradient is one distributed pass that returns a few sums.
A document's rate follows from its probabilities and the gradients so far, so
nothing per document is kept between passes, and a lost task simply runs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.functions import arrow_udf

from loglens.llm.hashing import mix, word_hashes
from loglens.llm.store import Scratch

#: Words are hashed to this many features.
FEATURES = 1 << 18
#: Only words whose uneven spread over the domains is this unlikely to be chance tell domains apart:
#: the least log-likelihood ratio (G) of texts with and without the word, inside and outside the domain.
#: Weaker differences would add up over a long text.
LEAST_SUPPORT = 15.0
#: Weight of the share of all texts that have a word in each domain's own share, in texts.
SMOOTHING = 2.0
#: Odds between domains are raised to this power. Otherwise the small doubt that every text leaves
#: would add up over the corpus, and good texts would be dropped to be rid of an unwanted domain.
SHARPNESS = 4.0
#: No document is repeated more often than this.
MAX_RATE = 4.0
#: The fit ends when no domain is further off than this share of all tokens.
TOLERANCE = 1e-4
MAX_PASSES = 120


def _features(text: bytes) -> tuple[int, np.ndarray]:
    """Words of a text, and the distinct features among them (letter case of A-Z ignored)."""
    words = word_hashes(text.lower())
    return len(words), np.unique(mix(words, 7) % np.uint64(FEATURES)).astype(np.int64)


@dataclass
class DomainClassifier:
    """Naive Bayes over the distinct words of a text."""

    domains: list[str]
    log_prior: np.ndarray
    log_ratio: np.ndarray  # of the share of texts with a feature in the domain to that overall
    signs: np.ndarray  # for each domain, the feature whose absence speaks most against it
    log_absent: np.ndarray  # the same ratio for texts without each of these

    def posteriors(self, text: bytes) -> tuple[int, np.ndarray]:
        """Words of a text, and its probability for each domain."""
        n, present = _features(text)
        if not self.domains:
            return n, np.empty(0)
        score = self.log_prior + self.log_ratio[:, present].sum(axis=1)
        # One absent word a domain: more would count the same evidence again and again.
        score += self.log_absent[:, ~np.isin(self.signs, present)].sum(axis=1)
        weight = np.exp(SHARPNESS * (score - score.max()))
        return n, weight / weight.sum()


def _support(inside: np.ndarray, n_inside: np.ndarray, everywhere: np.ndarray, n: float) -> np.ndarray:
    """Log-likelihood ratio of texts with a feature being spread unevenly between a domain and the rest."""
    total = np.zeros(inside.shape)
    for found, size in ((inside, n_inside), (everywhere - inside, n - n_inside)):
        for seen, share in ((found, everywhere / n), (size - found, 1 - everywhere / n)):
            expected = size * share
            some = seen > 0
            total[some] += 2 * seen[some] * np.log(seen[some] / expected[some])
    return total


def train_domain_classifier(labelled: DataFrame) -> DomainClassifier:
    """Learn from all distinct rows of `labelled` (text, domain); rows without a domain don't count.

    Tasks add up their texts per domain first. What reaches the driver is a
    count for each domain and feature, whatever the number of rows. Without labelled
    rows there are no domains.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for domain, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                total = sums.setdefault(domain, np.zeros(FEATURES + 1, dtype=np.int64))
                total[_features(text or b"")[1]] += 1
                total[FEATURES] += 1
        for domain, total in sums.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([domain] * len(some)), pa.array(some), pa.array(total[some])],
                names=["domain", "feature", "n"],
            )

    # Copies of a text count once, or their words would stand for their whole domain.
    distinct = labelled.filter("domain is not null").groupBy("domain", F.xxhash64("text").alias("copy")).agg(
        F.first("text").alias("text")
    )
    rows = distinct.select("domain", F.col("text").cast("binary"))
    found = (
        rows.mapInArrow(count, "domain string, feature bigint, n bigint")
        .groupBy("domain", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    if not found.num_rows:
        none = np.empty((0, FEATURES), dtype=np.float32)
        return DomainClassifier([], none[:, 0], none, np.empty(0, dtype=np.int64), none[:, :0])
    domains = sorted(pc.unique(found["domain"]).to_pylist())
    counts = np.zeros((len(domains), FEATURES + 1))
    row = pc.index_in(found["domain"], pa.array(domains, found["domain"].type)).to_numpy()
    counts[row, found["feature"].to_numpy()] = found["n"].to_numpy()
    texts, having = counts[:, FEATURES:], counts[:, :FEATURES]
    everywhere, n_texts = having.sum(axis=0), texts.sum()
    overall = (everywhere + 0.5) / (n_texts + 1)
    share = (having + SMOOTHING * overall) / (texts + SMOOTHING)
    ratio, absent = np.log(share / overall), np.log((1 - share) / (1 - overall))
    chance = _support(having, texts, everywhere, n_texts) < LEAST_SUPPORT
    ratio[chance] = absent[chance] = 0
    signs = np.unique(absent.argmin(axis=1))
    return DomainClassifier(
        domains, np.log(texts[:, 0] / n_texts), ratio.astype(np.float32), signs, absent[:, signs]
    )


@dataclass
class Rates:
    """How rates follow from probabilities: the gradients of all passes."""

    gradients: list[np.ndarray] = field(default_factory=list)
    max_rate: float = MAX_RATE

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        """Rates of documents (rows)."""
        rate = np.ones(len(posteriors))
        for gradient in self.gradients:
            rate = np.clip(rate - posteriors @ gradient, 0.0, self.max_rate)
        return rate


def _totals(members: DataFrame, rates: Rates, n_domains: int) -> np.ndarray:
    """Sums by domain over all documents: expected tokens at the rates, then tokens of documents
    whose rate can still fall, and of those whose rate can still rise."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, n_domains))
        for batch in batches:
            if not batch.num_rows:
                continue
            p = np.asarray(batch[1].flatten()).reshape(-1, n_domains)
            weighted = p * np.asarray(batch[0])[:, None]
            rate = rates.of(p)
            total[0] += rate @ weighted
            total[1] += (rate > 0) @ weighted
            total[2] += (rate < rates.max_rate) @ weighted
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["total"])

    parts = members.select("n_tokens", "posteriors").mapInArrow(add_up, "total array<double>")
    sums = parts.select(F.posexplode("total").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"))
    flat = np.zeros(3 * n_domains)
    for row in sums.collect():
        flat[row["i"]] = row["x"]
    return flat.reshape(3, n_domains)


def fit_rates(members: DataFrame, domains: list[str], weights: dict[str, float]) -> Rates:
    """Fit rates for documents given as (n_tokens, posteriors).

    `weights` gives each domain's wanted share of the tokens; a domain it leaves
    out gets none. The total is set so that the domain of the largest weight
    keeps all its tokens and 5% more, and no domain gets more than the highest rate
    gives. When rates can't reach the targets, the result comes as near as they allow.
    """
    rates = Rates()
    if not domains:
        return rates
    share = np.array([weights.get(d, 0.0) for d in domains])
    share = share / share.sum()
    sums = _totals(members, rates, len(domains))
    tokens = sums[0]
    everything = tokens.sum()
    if not everything:
        return rates
    main = int(np.argmax(share))
    target = np.minimum(1.05 * tokens[main] / share[main] * share, rates.max_rate * tokens)
    for _ in range(MAX_PASSES):
        error = sums[0] - target
        if np.abs(error).max() <= TOLERANCE * everything:
            break
        rates.gradients.append(error / np.maximum(np.where(error > 0, sums[1], sums[2]), 1e-9))
        before, sums = sums, _totals(members, rates, len(domains))
        if np.abs(sums[0] - before[0]).max() <= 1e-7 * everything:
            break  # the limits on rates keep it from coming nearer
    return rates


def membership(text: Column, classifier: DomainClassifier) -> Column:
    """Words and domain probabilities of each text; a null text counts as empty."""
    kind = pa.struct([("n_tokens", pa.int64()), ("posteriors", pa.list_(pa.float64()))])

    def classify(texts: pa.Array) -> pa.Array:
        found = [classifier.posteriors(t or b"") for t in texts.to_pylist()]
        return pa.array([{"n_tokens": n, "posteriors": p.tolist()} for n, p in found], kind)

    result = "n_tokens bigint, posteriors array<double>"
    return arrow_udf(classify, result).asNondeterministic()(text.cast("binary"))


def rate(posteriors: Column, rates: Rates) -> Column:
    """The fitted rate of each document."""

    def compute(lists: pa.Array) -> pa.Array:
        p = np.array(lists.to_pylist(), dtype=np.float64)
        return pa.array(rates.of(p)) if len(p) else pa.array([], pa.float64())

    return arrow_udf(compute, "double")(posteriors)


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """`doc_id`, `n_tokens`, `posteriors` by domain, and `rate` for every row of `docs`.

    Null texts count as empty. An empty `docs` gives no rows; without labelled rows there
    are no domains to balance, and every rate is 1.
    """
    classifier = train_domain_classifier(labelled)
    member = docs.select("doc_id", membership(docs["text"], classifier).alias("m"))
    members = Scratch(docs.sparkSession, "mixing").keep(member.select("doc_id", "m.*"), "members")
    rates = fit_rates(members, classifier.domains, weights)
    by_domain = F.map_from_arrays(F.array(*map(F.lit, classifier.domains)).cast("array<string>"), "posteriors")
    return members.select(
        "doc_id", "n_tokens", by_domain.alias("posteriors"), rate(F.col("posteriors"), rates).alias("rate")
    )


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The rows of `docs`, each as often as its rate says, with their columns unchanged.

    A rate between two whole numbers is rounded up for that fraction of the
    documents, chosen by a hash of the text.
    """
    classifier = train_domain_classifier(labelled)
    member = docs.select(membership(docs["text"], classifier).alias("m")).select("m.*")
    members = Scratch(docs.sparkSession, "mixing").keep(member, "members")
    rates = fit_rates(members, classifier.domains, weights)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    dice = F.pmod(F.xxhash64(docs["text"], F.lit("copies")), F.lit(1 << 20)) / F.lit(1 << 20)
    rated = docs.select(row, dice.alias("dice"), membership(docs["text"], classifier).alias("m"))
    copies = F.floor(rate(F.col("m.posteriors"), rates) + F.col("dice")).cast("int")
    return (
        rated.select("row", copies.alias("copies"))
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("row.*")
    )
