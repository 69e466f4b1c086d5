"""Toxicity scores from gradient-boosted trees over dense text features.

Three separate parts of the labelled documents are learned from: one gives the
lexicon, one the trees and one the isotonic calibration, so that no step sees
texts that an earlier one has fitted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.session import materialise, materialise_counted

FEATURES = [
    "hit_share", "hit_weight", "distinct_hits", "strongest", "near_second_person", "hidden_hits",
    "second_person", "capitals", "punctuation", "exclamations", "obfuscated", "log_words",
]
#: Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = {
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer",
    "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes",
}
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
WORDS = re.compile(r"[^\W_]+(?:[-.*_@$!|'’]+[^\W_]+)*")
INNER_SIGNS = re.compile(r"[-.*_'’]")
#: Words before and after a lexicon hit that count as near it.
NEAR = 5
#: Letters of the word beginnings that are learned beside whole words: inflected forms share them.
STEMS = (4, 5, 6)


def terms(word: str) -> list[str]:
    """A word and its beginnings, marked as such."""
    return [word, *[word[:n] + "~" for n in STEMS if len(word) >= n]]


def learn_lexicon(labelled: DataFrame, min_documents: int, max_terms: int) -> dict[str, float]:
    """Terms of toxic texts with their log odds, strongest evidence first up to ``max_terms``.

    ``labelled`` has text and toxic.  Each document counts a term once.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(WORDS.findall((text or "").lower()))
                seen[int(toxic)].update({term for word in words for term in terms(word)})
        found = list(seen[0] | seen[1])
        bad, good = ([seen[kind][term] for term in found] for kind in (1, 0))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(bad, pa.int64()), pa.array(good, pa.int64())], names=["term", "bad", "good"])

    sums = labelled.groupBy().agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).first()
    bad, good = sums["bad"] or 0, sums["n"] - (sums["bad"] or 0)
    if not bad or not good:
        return {}
    counts = labelled.mapInArrow(counted, "term string, bad long, good long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    # Two standard errors below the estimate, so that rare terms need to be clear-cut.
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    strong = counts.where(F.col("bad") >= min_documents).withColumn("weight", odds - 1.2 * error)
    best = strong.where("weight > 0.7").orderBy(F.desc("weight"), "term").limit(max_terms)
    return {row["term"]: row["weight"] for row in best.select("term", "weight").collect()}


class WordWeights(dict):
    """Lexicon weight of each word, looked up once: of the word itself or else its longest known beginning."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        weight = max((self.lexicon.get(term, 0.0) for term in terms(word)), default=0.0)
        if len(self) < 500_000:
            self[word] = weight
        return weight


def features(text: str, weights: WordWeights) -> list[float]:
    """The values of FEATURES for one text."""
    words = WORDS.findall(text)
    lower = [word.lower() for word in words]
    n = max(len(words), 1)
    hits = np.fromiter(map(weights.__getitem__, lower), np.float64, len(lower))
    hidden = odd = 0
    for word in lower:
        if not word.isalpha() and not word.isdigit():
            plain = INNER_SIGNS.sub("", word).translate(DISGUISES)
            odd += 1
            hidden += weights[plain] > 0
    found = np.flatnonzero(hits)
    second = np.array([i for i, word in enumerate(lower) if word in SECOND_PERSON], np.int64)
    near = 0
    if len(found) and len(second):
        at = np.searchsorted(second, found)
        after = np.abs(second[np.minimum(at, len(second) - 1)] - found)
        before = np.abs(found - second[np.maximum(at - 1, 0)])
        near = int((np.minimum(after, before) <= NEAR).sum())
    length = max(len(text), 1)
    return [
        len(found) / n, float(hits.sum()) / n, len({lower[i] for i in found}), float(hits.max(initial=0)), near / n, hidden / n,
        len(second) / n, sum(map(str.isupper, words)) / n, sum(map(text.count, ",.;:")) / length,
        (text.count("!") + text.count("?")) / length, odd / n, float(np.log1p(len(words))),
    ]


def add_features(docs: DataFrame, lexicon: dict[str, float], with_documents: bool) -> DataFrame:
    """doc_id and the FEATURES of every whole text, on request with the row itself as ``document``."""
    passed = ["doc_id", *["document"] * with_documents]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = WordWeights(lexicon)
        for batch in batches:
            values = [features(text or "", weights) for text in batch.column("text").to_pylist()]
            table = np.array(values, np.float64).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*map(batch.column, passed), *map(pa.array, table.T.copy())], names=[*passed, *FEATURES])

    rows = docs.select("doc_id", F.struct(*docs.columns).alias("document")).select(*passed, F.col("document.text").alias("text"))
    types = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in passed)
    return rows.mapInArrow(measured, f"{types}, " + ", ".join(f"{name} double" for name in FEATURES))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 5,
    held_out_fold: int = 0,
    max_labelled: int = 16_000,
    max_terms: int = 3_000,
    trees: int = 20,
    with_documents: bool = False,
) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5).

    With ``with_documents`` the row itself comes along as the struct document,
    stored beside its features so that texts never move.

    ``labels`` has doc_id and toxic.  Labels whose id falls into
    ``held_out_fold`` (crc32 of the id as text, modulo ``folds``) are never
    learned from; neither are null ids, which count as held out.  Of the rest,
    about ``max_labelled`` are used, chosen by hash.  Features come from the
    text alone.

    Null and empty texts are scored like a text without words.  Repeated rows
    are scored alike, each once.  If the texts that the trees learn from are not
    of both kinds, every score is the share of toxic ones among all labelled
    texts (0 without any); if those for the calibration are not, the trees' own
    probability is the score.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & (fold != held_out_fold))
    known = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known, n_known = materialise_counted(known, "known_labels")
    used = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < 1_000_000 * max_labelled / max(n_known, 1)
    drawn = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(10))
    chosen = known.where(used).withColumn("part", drawn)  # about max_labelled rows, so it can be sent to every task
    labelled = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic", "part")

    # Parts 0 to 3 give the lexicon, 4 to 7 the trees, 8 and 9 the calibration.
    lexicon = learn_lexicon(labelled.where("part < 4"), min_documents=8, max_terms=max_terms)
    rows = materialise(add_features(docs, lexicon, with_documents), "toxicity_features")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    training = assembled.join(F.broadcast(chosen), "doc_id").select("features", F.col("toxic").cast("double").alias("label"), "part")
    purpose = F.when(F.col("part") < 4, "lexicon").when(F.col("part") < 8, "trees").otherwise("calibration")
    counts = training.groupBy(purpose.alias("purpose")).agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    has_both = {row["purpose"] for row in counts if 0 < row["toxic"] < row["n"]}
    passed = ["doc_id", *["document"] * with_documents]
    held_out = F.coalesce(fold == held_out_fold, F.lit(True)).alias("held_out")
    if "trees" not in has_both:
        score = F.lit(sum(row["toxic"] for row in counts) / max(sum(row["n"] for row in counts), 1))
        return rows.select(*passed, held_out, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))

    fit = materialise(training.where("part between 4 and 7").coalesce(4), "tree_training")
    model = GBTClassifier(maxIter=trees, maxDepth=3, maxBins=32, stepSize=0.3, seed=11).fit(fit)
    raw = lambda frame: model.transform(frame).withColumn("raw", vector_to_array("probability")[1])
    if "calibration" in has_both:
        steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(raw(training.where("part >= 8")))
        scored = steps.transform(raw(assembled))
    else:
        scored = raw(assembled).withColumn("calibrated", F.col("raw"))
    # The trees still rank documents that share a calibrated step.
    score = F.least(F.greatest(0.999 * F.col("calibrated") + 0.001 * F.col("raw"), F.lit(0.0)), F.lit(1.0))
    return scored.select(*passed, held_out, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted toxic."""
    return score_toxicity(docs, labels, with_documents=True).where("predicted = 0").select("document.*")
