"""The toxicity model on texts made up for the tests; its insults are invented words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loglens.llm import toxicity

INSULTS = ("grubnash", "vorkling", "snizzard")
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sol") for b in ("n", "lat", "ri", "dem", "pu", "sto")]


def text(pick, n, insults=()):
    words = [pick.choice(WORDS) for _ in range(n)]
    for insult in insults:
        words.insert(pick.randint(0, n), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    return [
        (i, text(pick, pick.randint(20, 300), [pick.choice(INSULTS)] * 2 if i % 3 == 0 else ()), int(i % 3 == 0))
        for i in range(600)
    ]


@pytest.fixture(scope="module")
def model(rows):
    return toxicity.train([r[1] for r in rows], [r[2] for r in rows])


def test_held_out_texts_are_told_apart(model):
    pick = random.Random(9)
    toxic = [text(pick, n, [pick.choice(INSULTS)]) for n in range(20, 320, 3)]
    clean = [text(pick, n) for n in range(20, 320, 3)]
    assert sum(model.score(t) >= 0.3 for t in toxic) >= 95
    assert sum(model.score(t) >= 0.3 for t in clean) <= 5


def test_misspelt_insults_score_higher(model):
    pick = random.Random(10)
    plain = text(pick, 40)
    for misspelt in ("grubnashh", "vorrkling", "snizzards"):
        assert model.score(f"{plain} {misspelt}") > model.score(plain)


def test_repeated_words_count_once_in_a_window(model):
    assert model.score("balat " * 30) == pytest.approx(model.score("balat"))


def test_windows_cover_whole_texts(model):
    long = " ".join(["kolat"] * 50_000)
    assert model.score(f"{long} {INSULTS[0]} {INSULTS[1]}") > model.score(long) + 0.2


def test_odd_rows(spark, rows):
    documents = spark.createDataFrame(
        [(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (None, "x" * 300_000), (0, rows[0][1])],
        "doc_id long, text string",
    ).withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(900, 1), (902, None)], "doc_id long, toxic int")
    assert toxicity.sample_labels(labels, 50).count() == 100
    trained = toxicity.train_on(documents, labels)
    scores = documents.select("doc_id", toxicity.toxicity(documents["text"], trained).alias("s")).collect()
    assert len(scores) == 604 and all(0 <= r.s <= 1 for r in scores)
    assert len({r.s for r in scores if r.doc_id in (900, 901)}) == 1
    unknown = toxicity.train_on(documents, labels.limit(0))
    assert {r[0] for r in documents.select(toxicity.toxicity(documents["text"], unknown)).collect()} == {0.0}
    assert documents.limit(0).select(toxicity.toxicity(F.col("text"), trained)).count() == 0
