"""Suggest dictionary entries for labels that a store's dictionary lacks.

Labels are compared with every entry of their dictionary table.  Dictionaries are
of fixed size, so the work grows with the number of different labels only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.dictionaries import ACTIVE, EXACT, DictionaryBinding, normalise
from playledger.session import materialise

LABEL = ["TABLE_NAME", "LABEL"]


def exact_labels(stage: DataFrame, bindings: Iterable[DictionaryBinding]) -> DataFrame:
    """The different labels of a stage that are looked up by their exact value: FKID_DSP, FIELD, TABLE_NAME, LABEL."""
    looked_up = [
        F.struct(
            F.lit(binding.label.removesuffix("_DSP")).alias("FIELD"),
            F.lit(binding.table_name).alias("TABLE_NAME"),
            F.when(~F.coalesce(F.col("FKID_DSP").isin(*binding.fallback_stores), F.lit(False)), normalise(F.col(binding.label))).alias("LABEL"),
        )
        for binding in bindings
        if binding.mode == EXACT
    ]
    return stage.select("FKID_DSP", F.inline(F.array(*looked_up))).where(F.col("LABEL") != "").distinct()


def suggest_entries(labels: DataFrame, entries: DataFrame) -> DataFrame:
    """For each label that its store's active entries lack, the entry of any store and status spelled most like it.

    ``labels`` is as from ``exact_labels``.  Adds SUGGESTION, REF_ID and DISTANCE,
    the characters to insert, delete or replace.  Of equally near values the first
    in code-point order wins, with its lowest key.  A table without entries gives
    nulls.
    """
    values = entries.select("dsp_code", "audit_status", F.col("table_name").alias("TABLE_NAME"), normalise(F.col("value")).alias("__value"), "ref_id")
    values = values.where(F.col("__value") != "")
    active = values.where(F.col("audit_status") == ACTIVE).select(F.col("dsp_code").alias("FKID_DSP"), "TABLE_NAME", F.col("__value").alias("LABEL"))
    missing = materialise(labels.join(active, ["FKID_DSP", *LABEL], "left_anti"), "missing_labels")
    candidates = values.groupBy("TABLE_NAME", "__value").agg(F.min("ref_id").alias("ref_id"))
    # Stores and fields that share a table ask only once.
    compared = missing.select(*LABEL).distinct().join(candidates, "TABLE_NAME")
    nearest = F.min(F.struct(F.levenshtein("LABEL", "__value").alias("distance"), "__value", "ref_id")).alias("__best")
    found = missing.join(compared.groupBy(*LABEL).agg(nearest), LABEL, "left")
    return found.select(
        "FKID_DSP", "FIELD", "LABEL", F.col("__best.__value").alias("SUGGESTION"), F.col("__best.ref_id").alias("REF_ID"), F.col("__best.distance").alias("DISTANCE")
    )
