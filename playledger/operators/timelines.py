"""Timelines: which of several overlapping versions holds on which days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def timeline(versions: DataFrame, keys: Sequence[str], start: str, end: str, priority: Sequence[Column], version: str) -> DataFrame:
    """Unbroken stretches of days: keys, VALID_FROM, VALID_TO and ``version``, null where no version is valid.

    Versions hold from ``start`` to ``end``, both included.  Of several valid on
    a day the highest by ``priority`` counts, nulls last.  A key's stretches run
    from its earliest start to its latest end; neighbouring ones differ.
    Versions without a start or end, or that end before they start, are left out.

    Who holds can only change where a version starts or has ended, so only the
    stretches between such days meet the versions.
    """
    spans = versions.where(F.col(start) <= F.col(end)).select(
        *keys, F.col(start).alias("__start"), F.col(end).alias("__end"), F.struct(*priority).alias("__priority"), F.col(version).alias("__version")
    )
    changes = spans.select(*keys, F.explode(F.array("__start", F.date_add("__end", 1))).alias("VALID_FROM")).distinct()
    in_time = Window.partitionBy(*keys).orderBy("VALID_FROM")
    pieces = changes.withColumn("VALID_TO", F.date_sub(F.lead("VALID_FROM").over(in_time), 1)).where(F.col("VALID_TO").isNotNull())

    renamed = spans.withColumnsRenamed({key: f"__{key}" for key in keys})
    same = [F.col(key) == F.col(f"__{key}") for key in keys]
    valid = F.col("VALID_FROM").between(F.col("__start"), F.col("__end"))
    held = pieces.join(renamed, [*same, valid], "left").groupBy(*keys, "VALID_FROM", "VALID_TO").agg(F.max_by("__version", "__priority").alias(version))

    before = F.lag(version).over(in_time)
    changed = F.row_number().over(in_time).eqNullSafe(1) | ~F.col(version).eqNullSafe(before)
    numbered = held.withColumn("__changed", changed.cast("int")).withColumn("__stretch", F.sum("__changed").over(in_time))
    stretches = numbered.groupBy(*keys, "__stretch", version).agg(F.min("VALID_FROM").alias("VALID_FROM"), F.max("VALID_TO").alias("VALID_TO"))
    return stretches.select(*keys, "VALID_FROM", "VALID_TO", version)
