"""Quality rules: drop texts whose make-up is unlike that of ordinary writing.

Two histograms describe a text: the share of each character class, and the
share of each common word of a language. Both are compared with references
built from the whole corpus, one per language, by Jensen-Shannon distance (0:
alike, 1: nothing in common). A text is kept when it is close enough to the
nearest language in both. How far a text without any common word lies depends on
how many of them a language has in the corpus, so the limit for words is a share
of that distance. Texts in a language without a reference are compared by
characters only, letters of all scripts taken together. Texts under a minimum length have too few words to compare
and aren't judged this way; plain rules on length and repetition cover them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.functions import arrow_udf

from loglens.llm.hashing import mix, running_sums, slice_hashes, word_bounds, word_hashes
from loglens.llm.store import limit_text_batches

#: The most frequent words of each language, as they stand in running text.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was be with as this by at are an from or have not",
    "fr": "de la le les et des un est que en une du dans qui pour au sur par avec il ne pas se sont",
    "de": "der die und den das von zu mit sich des auf für ist im dem nicht ein eine als auch es an er in",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más es o",
}

# Character classes; continuation bytes of UTF-8 belong to the character they continue.
LOWER, UPPER, BEYOND_ASCII, DIGIT, BLANK, PUNCTUATION, SYMBOL, CONTINUATION = range(8)
_CLASS = np.full(256, SYMBOL, dtype=np.uint8)
_CLASS[ord("a") : ord("z") + 1] = LOWER
_CLASS[ord("A") : ord("Z") + 1] = UPPER
_CLASS[ord("0") : ord("9") + 1] = DIGIT
_CLASS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = BLANK
_CLASS[list(b".,;:!?'\"()-")] = PUNCTUATION
_CLASS[0x80:0xC0] = CONTINUATION
_CLASS[0xC0:] = BEYOND_ASCII

_LISTED_SYMBOLS = list(b"#*$%&|<>")

_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
_VARIANTS = sorted(
    (int(word_hashes(form.encode())[0]), i)
    for i, word in enumerate(_WORDS)
    for form in {word, word.capitalize()}
)
_VARIANT_HASH = np.array([h for h, _ in _VARIANTS], dtype=np.uint64)
_VARIANT_WORD = np.array([i for _, i in _VARIANTS])
_OF_LANGUAGE = {
    lang: np.array([_WORDS.index(w) for w in words.split()]) for lang, words in COMMON_WORDS.items()
}
_N_FEATURES = CONTINUATION + len(_WORDS) + 1


@dataclass(frozen=True)
class QualityRules:
    """Limits of the quality rules.

    min_words: texts with fewer words fail. max_repeat_percent: texts fail when
    more than this share of their words stands in repeated three-word runs.
    min_compared_words: shorter texts aren't compared with the references.
    max_char_distance: largest distance to the nearest language. max_word_share: the
    same for words, as a share of the distance of a text without common words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_compared_words: int = 50
    max_char_distance: float = 0.3
    max_word_share: float = 0.8


@dataclass
class TextMeasures:
    """What the rules look at, for one text."""

    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0
    features: np.ndarray = field(default_factory=lambda: np.zeros(_N_FEATURES))

    def fails(self, rules: QualityRules) -> bool:
        """Whether the text is too short or repeats itself too much."""
        return (
            self.n_words < rules.min_words
            or 100 * self.n_repeat_words > rules.max_repeat_percent * self.n_words
        )


def _repeated_words(words: np.ndarray) -> int:
    """Words inside three-word runs that occur at least twice, first ones included."""
    if len(words) < 4:
        return 0
    runs = mix(words[:-2], 1) + mix(words[1:-1], 2) + mix(words[2:], 3)
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(len(words) + 2, dtype=bool)
    repeated[order[1:][same] + 2] = True  # a run's place is that of its first word, plus two
    repeated[order[:-1][same] + 2] = True
    covered = repeated[2:] | repeated[1:-1] | repeated[:-2]
    return int(np.count_nonzero(covered))


def measure(text: bytes) -> TextMeasures:
    """Measure one text given in UTF-8."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        symbols = sum(text.count(bytes([s])) for s in _LISTED_SYMBOLS)
        return TextMeasures(n_symbols=symbols)
    words = slice_hashes(running_sums(data), starts, ends)
    per_byte = np.bincount(data, minlength=256)
    chars = np.bincount(_CLASS, weights=per_byte, minlength=8)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    at = np.minimum(np.searchsorted(_VARIANT_HASH, words), len(_VARIANT_HASH) - 1)
    found = _VARIANT_WORD[at[_VARIANT_HASH[at] == words]]
    common = np.bincount(found, minlength=len(_WORDS))
    return TextMeasures(
        n_words=len(words),
        word_chars=int(chars[:CONTINUATION].sum() - chars[BLANK]),
        n_symbols=int(per_byte[_LISTED_SYMBOLS].sum()),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_repeated_words(words),
        features=np.concatenate([chars[:CONTINUATION], common, [len(words)]]),
    )


def _shares(features: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Character-class shares, and shares of a language's common words and all others."""
    chars, words = features[:CONTINUATION], features[CONTINUATION:-1][_OF_LANGUAGE[lang]]
    n_words = features[-1]
    return chars / max(chars.sum(), 1), np.append(words, n_words - words.sum()) / max(n_words, 1)


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two distributions, base 2: from 0 to 1."""
    middle = (p + q) / 2
    total = 0.0
    for x in (p, q):
        some = x > 0
        total += float(np.sum(x[some] * np.log2(x[some] / middle[some])))
    return float(np.sqrt(max(total / 2, 0.0)))


def _without_common_words(reference: np.ndarray) -> float:
    """Word distance of a text that has none of the language's common words."""
    return js_distance(np.append(np.zeros(len(reference) - 1), 1.0), reference)


def _any_script(chars: np.ndarray) -> np.ndarray:
    """Character-class shares with all letters in one class."""
    return np.append(chars[[LOWER, UPPER, BEYOND_ASCII]].sum(), chars[DIGIT:])


def language_references(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text", lang: str = "lang"
) -> dict[str, list[float]]:
    """Summed histograms of each listed language, over every text that passes the plain rules.

    Each task adds its texts up first, so a few rows per task are shuffled and
    one row per listed language reaches the driver. Rows with another or no
    language don't count; a language without texts has no reference.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, raw in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                m = measure(raw or b"")
                if not m.fails(rules):
                    # Every text counts alike, whatever its length.
                    scaled = m.features / max(m.n_words, 1)
                    sums[language] = sums.get(language, 0) + scaled
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([list(map(float, x)) for x in sums.values()])],
                names=["language", "sums"],
            )

    limit_text_batches(docs.sparkSession)
    chosen = docs.filter(F.col(lang).isin(list(COMMON_WORDS))).select(
        F.col(lang).alias("language"), F.col(text).cast("binary").alias("raw")
    )
    rows = (
        chosen.mapInArrow(add_up, "language string, sums array<double>")
        .select("language", F.posexplode("sums").alias("i", "x"))
        .groupBy("language", "i").agg(F.sum("x").alias("x"))
        .groupBy("language").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("sums"))
        .collect()
    )
    return {r["language"]: [x["x"] for x in r["sums"]] for r in rows}


_RESULT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, char_distance double, word_distance double, "
    "kept boolean"
)


def quality(
    text: Column, lang: Column, references: dict[str, list[float]], rules: QualityRules = QualityRules()
) -> Column:
    """Measures and verdict of each text, as a struct.

    `lang` is the text's language; a text of unknown (null) language is compared
    with all references. The word distance is null for a language without one.

    A null text counts as empty: it has no words and fails. Distances are null
    for texts too short to compare, or when there is no reference; such texts
    are kept if they pass the plain rules.
    """
    known = {lang: _shares(np.array(sums), lang) for lang, sums in references.items()}
    farthest = {lang: rules.max_word_share * _without_common_words(words) for lang, (_, words) in known.items()}

    def judge(texts: pa.Array, languages: pa.Array) -> pa.Array:
        rows = []
        for raw, language in zip(texts.to_pylist(), languages.to_pylist()):
            m = measure(raw or b"")
            failed = m.fails(rules)
            near, alike = (None, None), True
            if known and m.n_words >= rules.min_compared_words:
                if language is None or language in known:
                    distances = []
                    for lang, (ref_chars, ref_words) in known.items():
                        chars, words = _shares(m.features, lang)
                        distances.append((js_distance(words, ref_words), js_distance(chars, ref_chars), lang))
                    *near, nearest = min(distances)
                    alike = near[0] <= farthest[nearest]
                else:
                    chars = _any_script(m.features[:CONTINUATION] / m.features[:CONTINUATION].sum())
                    near = (None, min(js_distance(chars, _any_script(ref)) for ref, _ in known.values()))
                alike = alike and near[1] <= rules.max_char_distance
            rows.append({
                "n_words": m.n_words, "word_chars": m.word_chars, "n_symbols": m.n_symbols,
                "n_dup_lines": m.n_dup_lines, "n_repeat_words": m.n_repeat_words,
                "base_failed": failed, "char_distance": near[1], "word_distance": near[0],
                "kept": alike and not failed,
            })
        return pa.array(rows, type=_RESULT_TYPE)

    # Marked so that a later filter on the verdict doesn't measure every text twice.
    return arrow_udf(judge, _RESULT).asNondeterministic()(text.cast("binary"), lang.cast("string"))


_LONGS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_RESULT_TYPE = pa.struct(
    [(name, pa.int64()) for name in _LONGS]
    + [("base_failed", pa.bool_()), ("char_distance", pa.float64())]
    + [("word_distance", pa.float64()), ("kept", pa.bool_())]
)


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """`doc_id` with the measures and verdict of every row of `docs` (doc_id, text, lang).

    Repeated rows are judged each; an empty table gives an empty result.
    """
    references = language_references(docs, rules)
    judged = docs.select("doc_id", quality(F.col("text"), F.col("lang"), references, rules).alias("q"))
    measures = [*_LONGS, "base_failed", "kept", "char_distance", "word_distance"]
    return judged.select("doc_id", *[f"q.{name}" for name in measures])


def keep_good_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of `docs` that pass the rules, with all their columns unchanged."""
    references = language_references(docs, rules)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    judged = docs.select(row, quality(docs["text"], docs["lang"], references, rules).alias("q"))
    return judged.filter("q.kept").select("row.*")
