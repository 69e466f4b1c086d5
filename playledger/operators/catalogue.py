"""Catalogue preparation: the versioned product catalogue shaped for each matcher.

The catalogue is a type-2 dimension: one row per version of a track or album,
valid from ``start_date_validity`` to ``end_date_validity`` (both inclusive).
"Live" rows have ``is_deleted`` false (a null flag is not live).

Every reduction keeps one row per key and validity interval with a window that
ranks on its own tie-breakers and always ends with the product key, so the
winner is deterministic.  The catalogue grows with the data and is never
broadcast; it is joined by key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.identifiers import grid_track_id, strip_asset_prefix
from playledger.operators.ranking import top_per_group

TRACK = "TRACK"
ALBUM = "ALBUM"
VALIDITY = ("START_DATE_VALIDITY", "END_DATE_VALIDITY")

#: Which catalogue column holds each store's product id, per (distributor, store).
#: Pairs not listed are not routed and find no product.
STORE_ID_ROUTING: Mapping[tuple[str, str], str] = {
    ("label-main", "apple-music-demo"): "store_id_apple",
    ("label-main", "apple-music"): "store_id_apple",
    ("label-main", "deezer"): "store_id_deezer",
    ("label-main", "spotify"): "store_id_spotify",
    ("label-main", "youtube"): "store_id_youtube",
}


def is_live(column: str = "is_deleted") -> Column:
    """True only for rows explicitly not deleted."""
    return F.col(column) == F.lit(False)


def _upper(*names: str) -> list[Column]:
    return [F.col(n).alias(n.upper()) for n in names]


def live_catalogue(versions: DataFrame) -> DataFrame:
    """Live versions with upper-case column names, for code matchers that rank all candidates."""
    return versions.where(is_live()).select(
        *_upper(
            "pkid_dp_product",
            "id_track",
            "id_album",
            "isrc",
            "upc",
            "start_date_validity",
            "end_date_validity",
            "ref_type",
            "duration",
            "content_type",
        )
    )


def catalogue_for_store(
    versions: DataFrame,
    distributor: str,
    dsp: str,
    routing: Mapping[tuple[str, str], str] = STORE_ID_ROUTING,
) -> DataFrame:
    """Live rows of one distributor and store, with that store's id column as ``ALIAS_STORE_ID``."""
    column = routing.get((distributor, dsp))
    rows = versions.where(is_live())
    if column is None:
        rows = rows.where(F.lit(False))
    alias = (F.col(column) if column else F.lit(None).cast("string")).alias("ALIAS_STORE_ID")
    return rows.select(
        F.col("pkid_dp_product").alias("PKID_DP_PRODUCT"),
        alias,
        *_upper("id_track", "id_album", "isrc", "upc", "start_date_validity", "end_date_validity"),
        *_upper("ref_type", "duration", "content_type"),
    )


def routed_catalogue(versions: DataFrame, routing: Mapping[object, str] = STORE_ID_ROUTING) -> DataFrame:
    """Live rows once per routed store-id column, tagged with the column name as ``ROUTE``.

    Lets one join serve reports of several stores.  One scan of the catalogue:
    each live row is exploded into its non-null routed ids.
    """
    routes = sorted(set(routing.values()))
    none = F.array().cast("array<struct<route:string,id:string>>")
    routed_ids = F.concat(
        *[
            F.when(F.col(r).isNotNull(), F.array(F.struct(F.lit(r).alias("route"), F.col(r).alias("id")))).otherwise(none)
            for r in routes
        ]
    )
    return (
        versions.where(is_live())
        .select(
            F.explode(routed_ids).alias("__routed"),
            *_upper("pkid_dp_product", "id_track", "id_album", "start_date_validity", "end_date_validity"),
            *_upper("ref_type", "duration"),
        )
        .select(
            F.col("__routed.route").alias("ROUTE"),
            F.col("__routed.id").alias("ALIAS_STORE_ID"),
            "PKID_DP_PRODUCT",
            "ID_TRACK",
            "ID_ALBUM",
            "START_DATE_VALIDITY",
            "END_DATE_VALIDITY",
            "REF_TYPE",
            "DURATION",
        )
    )


def route_of(distributor: Column, dsp: Column, routing: Mapping[tuple[str, str], str] = STORE_ID_ROUTING) -> Column:
    """The store-id column name routed for a row's distributor and store, or null."""
    route = F.lit(None).cast("string")
    for (dist, store), column in sorted(routing.items()):
        route = F.when((distributor == F.lit(dist)) & (dsp == F.lit(store)), F.lit(column)).otherwise(route)
    return route


def _reduce(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], output: Sequence[str]) -> DataFrame:
    return top_per_group(rows, keys, order).select(*output)


def catalogue_by_isrc_upc(versions: DataFrame, direct: bool = False, isrc_column: str = "isrc") -> DataFrame:
    """One track version per (ISRC, UPC, validity) among live rows with both codes and a track id.

    Codes are compared as stored.  ``direct`` keeps only products of the
    direct-upload label; ``isrc_column`` selects the alternate ISRC column.
    """
    rows = versions.where(
        is_live() & F.col(isrc_column).isNotNull() & F.col("upc").isNotNull() & F.col("id_track").isNotNull()
    )
    if direct:
        rows = rows.where(F.col("is_direct") == F.lit(True))
    rows = rows.select(
        F.col(isrc_column).alias("ISRC"),
        *_upper("upc", "start_date_validity", "end_date_validity", "id_track", "ref_type", "duration"),
        F.col("pkid_dp_product").alias("PKID_DP_PRODUCT"),
    )
    return _reduce(
        rows,
        ["ISRC", "UPC", *VALIDITY],
        [F.col("ID_TRACK").desc_nulls_last(), F.col("PKID_DP_PRODUCT").desc()],
        ["ISRC", "UPC", *VALIDITY, "ID_TRACK", "REF_TYPE", "DURATION", "PKID_DP_PRODUCT"],
    )


def _album_rows(versions: DataFrame, code: str) -> DataFrame:
    return versions.where(
        is_live()
        & (F.col("ref_type") == F.lit(ALBUM))
        & F.col(code).isNotNull()
        & F.col("id_album").isNotNull()
    )


def catalogue_by_upc(versions: DataFrame) -> DataFrame:
    """One album version per (UPC, validity) among live album rows."""
    rows = _album_rows(versions, "upc").select(
        *_upper("upc", "start_date_validity", "end_date_validity", "id_album", "ref_type", "duration"),
        F.col("pkid_dp_product").alias("PKID_DP_PRODUCT"),
    )
    return _reduce(
        rows,
        ["UPC", *VALIDITY],
        [F.col("ID_ALBUM").desc_nulls_last(), F.col("PKID_DP_PRODUCT").desc()],
        ["UPC", *VALIDITY, "ID_ALBUM", "REF_TYPE", "DURATION", "PKID_DP_PRODUCT"],
    )


def catalogue_by_isrc(versions: DataFrame) -> DataFrame:
    """One album version per (ISRC, validity) among live album rows, the ISRC returned as ``UPC``."""
    rows = _album_rows(versions, "isrc").select(
        F.col("isrc").alias("UPC"),
        *_upper("start_date_validity", "end_date_validity", "id_album", "ref_type", "duration"),
        F.col("pkid_dp_product").alias("PKID_DP_PRODUCT"),
    )
    return _reduce(
        rows,
        ["UPC", *VALIDITY],
        [F.col("ID_ALBUM").desc_nulls_last(), F.col("PKID_DP_PRODUCT").desc()],
        ["UPC", *VALIDITY, "ID_ALBUM", "REF_TYPE", "DURATION", "PKID_DP_PRODUCT"],
    )


def _by_id(versions: DataFrame, id_column: str, preferred_type: str) -> DataFrame:
    rows = versions.where(F.col(id_column).isNotNull()).select(
        *_upper(id_column, "start_date_validity", "end_date_validity", "ref_type", "duration"),
        F.col("pkid_dp_product").alias("PKID_DP_PRODUCT"),
    )
    key = id_column.upper()
    return _reduce(
        rows,
        [key, *VALIDITY],
        [(F.col("REF_TYPE") == F.lit(preferred_type)).desc_nulls_last(), F.col("PKID_DP_PRODUCT").desc()],
        [key, *VALIDITY, "REF_TYPE", "DURATION", "PKID_DP_PRODUCT"],
    )


def catalogue_by_track_id(versions: DataFrame) -> DataFrame:
    """One row per (track id, validity), deleted rows included, preferring track rows."""
    return _by_id(versions, "id_track", TRACK)


def catalogue_by_album_id(versions: DataFrame) -> DataFrame:
    """One row per (album id, validity), deleted rows included, preferring album rows."""
    return _by_id(versions, "id_album", ALBUM)


def _single_value_links(rows: DataFrame, keys: Sequence[str], value: str, output: str) -> DataFrame:
    """Keys holding exactly one distinct value (a null counts as a value), in one aggregation."""
    grouped = rows.groupBy(*keys).agg(
        F.min(value).alias("__low"),
        F.max(value).alias("__high"),
        F.max(F.col(value).isNull()).alias("__has_null"),
    )
    only_null = F.col("__has_null") & F.col("__low").isNull()
    one_value = ~F.col("__has_null") & (F.col("__low") == F.col("__high"))
    return grouped.where(only_null | one_value).select(*keys, F.col("__low").alias(output))


def links_from_deliveries(deliveries: DataFrame, types: Sequence[str] = ("video", "asset")) -> DataFrame:
    """Unambiguous (type, external id) -> track links; an id delivered with two tracks is dropped."""
    rows = deliveries.where(F.col("type").isin(*types)).select(
        F.col("type").alias("TYPE"), F.col("id_youtube").alias("ID_YOUTUBE"), "id_song"
    )
    return _single_value_links(rows, ["TYPE", "ID_YOUTUBE"], "id_song", "ID_TRACK")


def _grid_tracks(rows: DataFrame) -> DataFrame:
    return rows.withColumn("__track", grid_track_id(strip_asset_prefix(F.col("custom_id")))).where(
        F.col("__track").isNotNull()
    )


def links_from_asset_grid(assets: DataFrame) -> DataFrame:
    """Unambiguous (asset id, account) -> track links read from the registry's GRids."""
    rows = _grid_tracks(assets).select(
        F.col("asset_id").alias("ASSET_ID"), F.col("cms_technical_name").alias("CMS_TECHNICAL_NAME"), "__track"
    )
    return _single_value_links(rows, ["ASSET_ID", "CMS_TECHNICAL_NAME"], "__track", "ID_TRACK")


def links_from_video_grid(videos: DataFrame) -> DataFrame:
    """Unambiguous video id -> track links read from the registry's GRids."""
    rows = _grid_tracks(videos).select(F.col("video_id").alias("VIDEO_ID"), "__track")
    return _single_value_links(rows, ["VIDEO_ID"], "__track", "ID_TRACK")


def overlapping_versions(versions: DataFrame, key: str = "store_id_apple") -> DataFrame:
    """Pairs of live track versions of one store id whose inclusive validity intervals share a day.

    An interval join bucketed by year: each version is listed under every
    year it covers (open ends are cut at the latest start in the catalogue),
    and meets the versions of its store id that start in one of those years
    and within its interval.  Candidates are thus the versions alive when
    another one starts, not every pair of a store id, and each overlapping
    pair is found once, from its earlier-starting side.
    """
    rows = versions.where(
        is_live()
        & (F.col("ref_type") == F.lit(TRACK))
        & F.col(key).isNotNull()
        & F.col("start_date_validity").isNotNull()
        & (F.col("start_date_validity") <= F.col("end_date_validity"))
    ).select(
        F.col(key).alias("__key"),
        F.col("pkid_dp_product").alias("__pkid"),
        F.col("start_date_validity").alias("__start"),
        F.col("end_date_validity").alias("__end"),
    )
    latest_start = rows.agg(F.max("__start")).first()[0]
    if latest_start is None:
        latest_start = F.lit(None).cast("date")
    covered_until = F.least(F.col("__end"), F.lit(latest_start))
    years = F.when(
        covered_until >= F.col("__start"), F.sequence(F.year("__start"), F.year(covered_until))
    ).otherwise(F.array().cast("array<int>"))
    covering = rows.select(
        F.col("__key").alias("__key_a"),
        F.col("__pkid").alias("__pkid_a"),
        F.col("__start").alias("__start_a"),
        F.col("__end").alias("__end_a"),
        F.explode(years).alias("__year"),
    )
    starting = rows.select(
        F.col("__key").alias("__key_b"),
        F.col("__pkid").alias("__pkid_b"),
        F.col("__start").alias("__start_b"),
        F.col("__end").alias("__end_b"),
        F.year("__start").alias("__year_b"),
    )
    earlier = (F.col("__start_a") < F.col("__start_b")) | (
        (F.col("__start_a") == F.col("__start_b")) & (F.col("__pkid_a") < F.col("__pkid_b"))
    )
    pairs = covering.join(
        starting,
        (F.col("__key_a") == F.col("__key_b"))
        & (F.col("__year") == F.col("__year_b"))
        & F.col("__start_b").between(F.col("__start_a"), F.col("__end_a"))
        & earlier,
    )
    overlap = F.datediff(F.least("__end_a", "__end_b"), F.col("__start_b")) + F.lit(1)
    return pairs.select(
        F.col("__key_a").alias(key.upper()),
        F.least("__pkid_a", "__pkid_b").alias("PKID_A"),
        F.greatest("__pkid_a", "__pkid_b").alias("PKID_B"),
        overlap.cast("int").alias("OVERLAP_DAYS"),
    )
