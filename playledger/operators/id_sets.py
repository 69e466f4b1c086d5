"""Sets of rows, each named by a group and an integer id, kept as bitmaps.

A set takes one bit per id of a group that is numbered without gaps.  So it is
sent to the rows that are compared with it, and those wide rows don't move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.session import materialise_counted

#: A set of up to so many bitmaps (4 KiB for 32,768 ids each) is sent to the rows; Spark plans the join of a larger one.
SENT_BITMAPS = 16_384


def id_set(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The set of the ``keys`` (group, integer id) that ``rows`` hold, stored once."""
    group, number = keys
    placed = rows.select(
        F.col(group).alias("__group"),
        F.bitmap_bucket_number(number).alias("__bucket"),
        F.bitmap_bit_position(number).alias("__bit"),
    )
    # Ids move rather than half-empty bitmaps; no bucket has more than 32,768 different ones.
    bitmaps = placed.repartition("__group", "__bucket").groupBy("__group", "__bucket").agg(F.bitmap_construct_agg("__bit").alias("__ids"))
    stored, count = materialise_counted(bitmaps, "id_set")
    return F.broadcast(stored) if count <= SENT_BITMAPS else stored


def _in_set(keys: Sequence[str]) -> Column:
    group, number = keys
    bit = F.bitmap_bit_position(number)
    byte = F.substring("__ids", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    return (F.col(group) == F.col("__group")) & (F.bitmap_bucket_number(number) == F.col("__bucket")) & is_set


def rows_in(rows: DataFrame, ids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` are in the set."""
    return rows.join(ids, _in_set(keys), "left_semi")


def rows_not_in(rows: DataFrame, ids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` are not in the set; a null key is in no set."""
    return rows.join(ids, _in_set(keys), "left_anti")
