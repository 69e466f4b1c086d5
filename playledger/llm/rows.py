"""Small helpers shared by the corpus operators: words, row keys and row removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.session import materialise

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def row_hash() -> Column:
    """Hash of a document row's id and text: rows that share it are copies of one row."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def remove_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows listed in ``rejected`` (doc_id, row_hash).

    The list grows with the documents, so the two are always merged by key.
    """
    listed = materialise(rejected.select(F.col("doc_id").alias("__id"), F.col("row_hash").alias("__hash")), "rejected")
    keyed = docs.withColumn("__row", row_hash())
    same = (F.col("__row") == F.col("__hash")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    return keyed.join(listed.hint("merge"), same, "left_anti").drop("__row")
