"""From raw documents to packed training windows, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  All but
the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playledger.llm import packing, quality_outliers, simhash, source_mixing, toxicity
from playledger.llm.queries import VOCABULARY
from playledger.session import materialise


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not repetitive and resemble the others of their language and source."""
    return quality_outliers.keep_good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not predicted toxic."""
    return toxicity.remove_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    return source_mixing.repeat_documents(source_mixing.mix_sources(docs), docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training windows."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_weight),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialise(stage(spark, docs, tables_dir), f"stage_{number}")
    return docs
