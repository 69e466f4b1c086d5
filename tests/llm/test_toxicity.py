"""Toxicity scores on made-up insults: held-out accuracy and defined results for odd rows."""

import random

import pytest

from pyspark.sql import functions as F

from playledger.llm import toxicity

LABELS = "doc_id long, toxic int, score double"


@pytest.fixture(scope="module")
def insults():
    """Made up for the test: neutral words, with invented insults in every fourth text."""
    draw = random.Random(8)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 9))) for _ in range(800)]
    rows, labels = [], []
    for i in range(100, 900):
        text, toxic = draw.choices(words, k=draw.randint(20, 200)), int(i % 4 == 0)
        for _ in range(3 * toxic):
            text[draw.randrange(len(text))] = draw.choice(["gronkhead", "gronkling", "zwibbler"])
        rows.append((i, " ".join(text), "en", "a"))
        labels.append((i, toxic, None))
    return rows, labels


def test_held_out_accuracy(spark, make_docs, odd_rows, insults):
    rows, labels = insults
    got = toxicity.score_toxicity(make_docs([*rows, *odd_rows]), spark.createDataFrame([*labels, (None, 1, None), (5, None, None)], LABELS)).collect()
    assert len(got) == len(rows) + len(odd_rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.held_out is not None for r in got)
    truth = {doc_id: toxic for doc_id, toxic, _ in labels}
    tested = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(tested) > 100
    assert sum(r.predicted == truth[r.doc_id] for r in tested) >= 0.97 * len(tested)


def test_one_kind_of_label_or_none(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    no_labels = spark.createDataFrame([], LABELS)
    assert {r.score for r in toxicity.score_toxicity(docs, no_labels).collect()} == {0.0}
    assert toxicity.remove_toxic(docs, no_labels).count() == len(odd_rows)
    assert toxicity.score_toxicity(make_docs([]), no_labels).count() == 0


@pytest.mark.parametrize("n", [1, 3, 8, 10])
def test_few_labels(spark, make_docs, insults, n):
    rows, labels = insults
    got = toxicity.score_toxicity(make_docs(rows[:40]), spark.createDataFrame(labels[:n], LABELS)).collect()
    assert len(got) == 40 and all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize(("left_out", "kind"), [("part < 4", None), ("part between 4 and 7", None), ("part >= 8", None), ("part between 4 and 7", 1), ("part >= 8", 0)])
def test_labels_missing_from_one_step(spark, make_docs, insults, left_out, kind):
    """A training step without any label, or with one kind only."""
    rows, labels = insults
    table = spark.createDataFrame(labels, LABELS).withColumn("part", F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(10)))
    gone = F.expr(left_out) & (F.lit(True) if kind is None else F.col("toxic") == kind)
    got = toxicity.score_toxicity(make_docs(rows), table.where(~gone).drop("part"), trees=3).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    truth = {doc_id: toxic for doc_id, toxic, _ in labels}
    right = sum(r.predicted == truth[r.doc_id] for r in got) / len(got)
    # Without the trees all texts get one score; without the lexicon they can't know the insults.
    assert right >= (0.95 if left_out == "part >= 8" else 0.7)


def test_features_by_hand():
    weights = toxicity.WordWeights({"idiot": 2.0, "foo~": 1.0})
    text = "You are an IDIOT, 1d1ot! Fools, the food is good?"
    measured = dict(zip(toxicity.FEATURES, toxicity.features(text, weights)))
    words = 10
    assert measured == pytest.approx({
        "hit_share": 1 / words, "hit_weight": 2 / words, "distinct_hits": 1, "strongest": 2, "near_second_person": 1 / words,
        "hidden_hits": 1 / words, "second_person": 1 / words, "capitals": 1 / words, "punctuation": 2 / len(text),
        "exclamations": 2 / len(text), "obfuscated": 1 / words, "log_words": 2.397895,
    })
    weights = toxicity.WordWeights({"fool~": 1.5})
    assert toxicity.features("Fools and foolish foo", weights)[:4] == [0.5, 0.75, 2, 1.5]
