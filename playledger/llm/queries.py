"""The corpus operators applied to the tables of a folder, each as f(spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import filter_audit, graph_search, katz, license_scan, packing, passage_index, quality_outliers, simhash, source_mixing, toxicity, url_templates
from playledger.llm.url_templates import Rule

#: Hosts and paths whose verdict is known.
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
#: File of the word-end BPE vocabulary within the folder of tokenizers.
VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which 20 vectors are nearest to every twentieth one?"""
    vectors = _table(spark, tables_dir, "embeddings")
    return graph_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry a license notice, where, and how far does its wording differ?"""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic?"""
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are repetitive or unlike the others of their language and source?"""
    return quality_outliers.judge_quality(_table(spark, tables_dir, "documents"))


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each piece of each document lie in the training windows?"""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable is each text under a model of six sevenths of the corpus?"""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    scored = katz.score_documents(_table(spark, tables_dir, "documents"), learn)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document does a mix of the sources by weight take?"""
    mixed = source_mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near duplicates of each other?"""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be kept, judging by their urls?"""
    return url_templates.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat ten words or more of a benchmark item, how many words, and of which items?"""
    found = passage_index.find_test_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    items = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans",
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What does each of five filters remove, alone and after others, in every order?"""
    # A stream takes a single file only as a pattern.
    return filter_audit.audit_filters(spark, f"{tables_dir}/documents.parque[t]", _table(spark, tables_dir, "labels"))
