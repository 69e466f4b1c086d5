"""Ordering operators: dense row ids over a total order, and the best row per key.

Dense ids without a single partition
------------------------------------
A window ``row_number()`` over a whole file would gather the file in one task.
Instead rows are range-partitioned on (group, order...) and sorted within each
range, then materialised once (Parquet in the shared checkpoint folder) with their
position (``monotonically_increasing_id`` carries the partition index in its
upper bits).  A small table of (group, partition) counts gives every range its
offset, and the id is position plus offset.  That table has at most
``groups + partitions`` rows and is stored, so Spark sends it to the rows only
if it is measured to be small.  Because ids only depend on the total order, they are the same under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.session import materialise

POSITION = "__pos"
PARTITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _ascending(columns: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in columns]


def sort_into_ranges(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Range-partition on ``keys`` and sort each range; hot key prefixes are split by later keys."""
    order = _ascending(keys)
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def add_positions(sorted_ranges: DataFrame) -> DataFrame:
    """Tag each row with its position: partition index in the high bits, rank in the low bits."""
    return sorted_ranges.withColumn(POSITION, F.monotonically_increasing_id())


def ids_from_positions(positioned: DataFrame, group: str, id_column: str) -> DataFrame:
    """Dense 1..N ids per ``group`` from materialised, range-sorted positions."""
    part = F.shiftright(F.col(POSITION), PARTITION_BITS)
    ranges = positioned.groupBy(group, part.alias("__part")).agg(
        F.min(POSITION).alias("__first"), F.count(F.lit(1)).alias("__rows")
    )
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        group,
        "__part",
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first") + F.lit(1)).alias("__base"),
    )
    # At most groups + partitions rows; stored, so that Spark plans the join by its measured size.
    offsets = materialise(offsets, "row_offsets")
    return (
        positioned.withColumn("__part", part)
        .join(offsets, [group, "__part"])
        .withColumn(id_column, F.col(POSITION) + F.col("__base"))
        .drop("__part", "__base", POSITION)
    )


def number_rows(df: DataFrame, group: str, order: Sequence[str], id_column: str) -> DataFrame:
    """Number rows 1..N within each ``group`` value, ascending by ``order`` with nulls first.

    The order must be total within a group for the ids to be reproducible.
    """
    positioned = materialise(add_positions(sort_into_ranges(df, [group, *order])), "positions")
    return ids_from_positions(positioned, group, id_column)


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order`` (ties must be broken by ``order``).

    Planned as a window with a group limit, so each group keeps one row before
    the window is evaluated.
    """
    ranked = df.withColumn("__rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("__rank") == 1).drop("__rank")


def best_row_per_key(catalogue: DataFrame, key: str = "store_id_apple") -> DataFrame:
    """The top catalogue row of each non-null key: highest track id (null last), then highest product key."""
    rows = catalogue.where(F.col(key).isNotNull())
    best = top_per_group(rows, [key], [F.col("id_track").desc_nulls_last(), F.col("pkid_dp_product").desc()])
    return best.select(
        F.col(key).alias(key.upper()),
        F.col("pkid_dp_product").alias("PKID_DP_PRODUCT"),
        F.col("id_track").alias("ID_TRACK"),
        F.col("ref_type").alias("REF_TYPE"),
    )


def collapse_and_number(df: DataFrame, group: str, order: Sequence[str], id_column: str) -> DataFrame:
    """Collapse exact repeats and number the distinct rows 1..N per ``group`` in one range shuffle.

    ``order`` must list every other column so that the order is total.  The
    duplicate collapse reuses the range partitioning (its clustering is
    satisfied), so repeats never cost a second exchange.
    """
    keys = [group, *order]
    ascending = _ascending(keys)
    collapsed = df.repartitionByRange(*ascending).groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies"))
    positioned = materialise(add_positions(collapsed.sortWithinPartitions(*ascending)), "positions")
    return ids_from_positions(positioned, group, id_column).drop("__copies")
