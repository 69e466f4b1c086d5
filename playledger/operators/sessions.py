"""Sessions: stretches of time without a long pause."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_up(stretches: DataFrame, keys: Sequence[str], minutes: int, totals: Mapping[str, Column]) -> DataFrame:
    """Join stretches (SESSION_START, SESSION_END) of equal keys that begin less than ``minutes`` after an earlier one ends."""
    in_time = Window.partitionBy(*keys).orderBy("SESSION_START")
    last_end = F.max("SESSION_END").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.coalesce(F.col("SESSION_START") < last_end + F.make_interval(mins=F.lit(minutes)), F.lit(False))
    marked = stretches.withColumn("__opens", (~joins).cast("int"))
    numbered = marked.withColumn("__session", F.sum("__opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = numbered.groupBy(*keys, "__session").agg(
        F.min("SESSION_START").alias("SESSION_START"), F.max("SESSION_END").alias("SESSION_END"), *[total.alias(name) for name, total in totals.items()]
    )
    return grouped.drop("__session")


def sessions(events: DataFrame, keys: Sequence[str], time: str, totals: Mapping[str, Column], minutes: int = 30) -> DataFrame:
    """One row per session: keys, SESSION_START, SESSION_END and the sums of ``totals``.

    An event belongs to the session of the previous event with equal keys if it
    comes less than ``minutes`` later.  ``totals`` gives each event's share of
    the sums.  Null keys are equal to each other; events need a time.

    Events are summed per moment, then joined up within each day, then across
    days, so that one very active key is spread over many tasks.
    """
    sums = {name: F.sum(name) for name in totals}
    moments = events.select(*keys, F.col(time).alias("SESSION_START"), F.col(time).alias("SESSION_END"), *[share.alias(name) for name, share in totals.items()])
    moments = moments.groupBy(*keys, "SESSION_START", "SESSION_END").agg(*[total.alias(name) for name, total in sums.items()])
    daily = _join_up(moments.withColumn("__day", F.to_date("SESSION_START")), [*keys, "__day"], minutes, sums)
    return _join_up(daily.drop("__day"), keys, minutes, sums)
