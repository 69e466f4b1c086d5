"""Catalogue gaps: why the store ids of some rows found no product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The catalogue columns that hold each store's product ids.
STORE_ID_COLUMNS: Mapping[str, Sequence[str]] = {
    "apple-music": ("store_id_apple",),
    "apple-music-demo": ("store_id_apple",),
    "deezer": ("store_id_deezer", "store_id_deezer_direct"),
    "spotify": ("store_id_spotify", "store_id_spotify_direct"),
    "youtube": ("store_id_youtube",),
}


def missing_products(
    unmatched: DataFrame, versions: DataFrame, columns: Mapping[str, Sequence[str]] = STORE_ID_COLUMNS
) -> DataFrame:
    """Per distributor, store, store id and reason: the unmatched rows, their plays and their first and last date.

    The reason is the first that applies to the catalogue rows holding the id:
    ``NO_STORE_ID`` (the id is null), ``UNKNOWN`` (no such row), ``NOT_A_TRACK``,
    ``DELETED``, ``NOT_VALID`` (no live track version covers the date), else
    ``NOT_ROUTED``.  Rows are counted per id and date before they meet the
    catalogue, so a frequent id costs no more than a rare one.
    """
    owner = ["FKID_DISTRIBUTOR", "FKID_DSP", "TRACK_STORE_ID_DSP"]
    counted = unmatched.groupBy(*owner, "STREAM_DATE_DSP").agg(
        F.count(F.lit(1)).alias("ROWS"), F.coalesce(F.sum("QUANTITY"), F.lit(0)).alias("PLAYS")
    )
    none = F.array().cast("array<struct<store:string,id:string>>")
    ids = F.concat(*[
        F.when(F.col(column).isNotNull(), F.array(F.struct(F.lit(store).alias("store"), F.col(column).alias("id")))).otherwise(none)
        for store, names in columns.items() for column in names
    ])
    is_track = F.coalesce(F.col("ref_type") == "TRACK", F.lit(False))
    listed = versions.select(
        F.explode(ids).alias("__held"),
        is_track.alias("__track"),
        (is_track & F.coalesce(~F.col("is_deleted"), F.lit(False))).alias("__live"),
        F.col("start_date_validity").alias("__start"),
        F.col("end_date_validity").alias("__end"),
    )
    same_id = (F.col("FKID_DSP") == F.col("__held.store")) & (F.col("TRACK_STORE_ID_DSP") == F.col("__held.id"))
    covers = F.col("__live") & F.coalesce(F.col("STREAM_DATE_DSP").between(F.col("__start"), F.col("__end")), F.lit(False))
    judged = counted.join(listed, same_id, "left").groupBy(*owner, "STREAM_DATE_DSP", "ROWS", "PLAYS").agg(
        F.count("__held").alias("__known"),
        F.max("__track").alias("__track"),
        F.max("__live").alias("__live"),
        F.max(covers).alias("__valid"),
    )
    reason = (
        F.when(F.col("TRACK_STORE_ID_DSP").isNull(), "NO_STORE_ID")
        .when(F.col("__known") == 0, "UNKNOWN")
        .when(~F.col("__track"), "NOT_A_TRACK")
        .when(~F.col("__live"), "DELETED")
        .when(~F.col("__valid"), "NOT_VALID")
        .otherwise("NOT_ROUTED")
    )
    return judged.groupBy(*owner, reason.alias("REASON")).agg(
        F.sum("ROWS").alias("ROWS"),
        F.sum("PLAYS").alias("PLAYS"),
        F.min("STREAM_DATE_DSP").alias("FIRST_DATE"),
        F.max("STREAM_DATE_DSP").alias("LAST_DATE"),
    )
