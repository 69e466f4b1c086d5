"""Catalogue queries: prepared catalogues, link tables and catalogue quality checks.

Each query takes a session and a tables folder.  The independent SQL beside each
(DuckDB, over views named after the tables) states the same rule directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import catalogue, ranking, timelines
from playledger.sources import tables

DISTRIBUTOR = "label-main"
STORE = "apple-music-demo"
TIMELINE_STORES = ["apple-music-demo", "spotify", "deezer", "youtube"]


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "product_versions")


def catalogue_for_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live catalogue rows of the main label's demo Apple store, its id column as ALIAS_STORE_ID."""
    return catalogue.catalogue_for_store(_versions(spark, tables_dir), DISTRIBUTOR, STORE)


def product_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which track version holds for each store id on which days, and when does none?"""
    routing = {store: catalogue.STORE_ID_ROUTING[DISTRIBUTOR, store] for store in TIMELINE_STORES}
    rows = catalogue.routed_catalogue(_versions(spark, tables_dir), routing).where(F.col("REF_TYPE") == catalogue.TRACK)
    store = F.create_map(*[F.lit(x) for store, column in routing.items() for x in (column, store)])[F.col("ROUTE")]
    rows = rows.select("*", store.alias("FKID_DSP"), F.col("ALIAS_STORE_ID").alias("STORE_ID"), F.col("PKID_DP_PRODUCT").alias("FKID_DP_PRODUCT"))
    order = [F.col("ID_TRACK"), F.col("FKID_DP_PRODUCT")]
    return timelines.timeline(rows, ["FKID_DSP", "STORE_ID"], *catalogue.VALIDITY, order, "FKID_DP_PRODUCT")


def catalogue_by_isrc_upc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One live track version per (ISRC, UPC, validity), for matching plays by their code pair."""
    return catalogue.catalogue_by_isrc_upc(_versions(spark, tables_dir))


def catalogue_by_upc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One live album version per (UPC, validity), for matching plays by product code."""
    return catalogue.catalogue_by_upc(_versions(spark, tables_dir))


def catalogue_by_isrc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One live album version per (ISRC, validity), the ISRC returned in the ``UPC`` column."""
    return catalogue.catalogue_by_isrc(_versions(spark, tables_dir))


def catalogue_by_track_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One version per (track id, validity), deleted ones included, for track ids read from GRids."""
    return catalogue.catalogue_by_track_id(_versions(spark, tables_dir))


def catalogue_by_album_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One version per (album id, validity), deleted ones included, album rows preferred."""
    return catalogue.catalogue_by_album_id(_versions(spark, tables_dir))


def best_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top catalogue row of each Apple store id: highest track id, then highest product key."""
    return ranking.best_row_per_key(_versions(spark, tables_dir))


def overlapping_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of live track versions of one store id whose validity intervals overlap."""
    return catalogue.overlapping_versions(_versions(spark, tables_dir))


def links_from_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unambiguous links from delivered video and asset ids to track ids."""
    return catalogue.links_from_deliveries(tables.read_table(spark, tables_dir, "video_deliveries"))


def links_from_asset_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unambiguous (asset id, account) to track links read from the asset registry's GRids."""
    return catalogue.links_from_asset_grid(tables.read_table(spark, tables_dir, "cms_assets"))


def links_from_video_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unambiguous video id to track links read from the video registry's GRids."""
    return catalogue.links_from_video_grid(tables.read_table(spark, tables_dir, "cms_videos"))


# Independent SQL (DuckDB).

CATALOGUE_FOR_STORE_SQL = """
SELECT pkid_dp_product AS PKID_DP_PRODUCT, store_id_apple AS ALIAS_STORE_ID, id_track AS ID_TRACK,
       id_album AS ID_ALBUM, isrc AS ISRC, upc AS UPC, start_date_validity AS START_DATE_VALIDITY,
       end_date_validity AS END_DATE_VALIDITY, ref_type AS REF_TYPE, duration AS DURATION,
       content_type AS CONTENT_TYPE
FROM product_versions WHERE is_deleted = false
"""

CATALOGUE_BY_ISRC_UPC_SQL = """
SELECT isrc AS ISRC, upc AS UPC, start_date_validity AS START_DATE_VALIDITY, end_date_validity AS END_DATE_VALIDITY,
       id_track AS ID_TRACK, ref_type AS REF_TYPE, duration AS DURATION, pkid_dp_product AS PKID_DP_PRODUCT
FROM product_versions
WHERE is_deleted = false AND isrc IS NOT NULL AND upc IS NOT NULL AND id_track IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY isrc, upc, start_date_validity, end_date_validity
                           ORDER BY id_track DESC NULLS LAST, pkid_dp_product DESC) = 1
"""

CATALOGUE_BY_UPC_SQL = """
SELECT upc AS UPC, start_date_validity AS START_DATE_VALIDITY, end_date_validity AS END_DATE_VALIDITY,
       id_album AS ID_ALBUM, ref_type AS REF_TYPE, duration AS DURATION, pkid_dp_product AS PKID_DP_PRODUCT
FROM product_versions
WHERE is_deleted = false AND ref_type = 'ALBUM' AND upc IS NOT NULL AND id_album IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upc, start_date_validity, end_date_validity
                           ORDER BY id_album DESC NULLS LAST, pkid_dp_product DESC) = 1
"""

CATALOGUE_BY_ISRC_SQL = """
SELECT isrc AS UPC, start_date_validity AS START_DATE_VALIDITY, end_date_validity AS END_DATE_VALIDITY,
       id_album AS ID_ALBUM, ref_type AS REF_TYPE, duration AS DURATION, pkid_dp_product AS PKID_DP_PRODUCT
FROM product_versions
WHERE is_deleted = false AND ref_type = 'ALBUM' AND isrc IS NOT NULL AND id_album IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY isrc, start_date_validity, end_date_validity
                           ORDER BY id_album DESC NULLS LAST, pkid_dp_product DESC) = 1
"""

CATALOGUE_BY_TRACK_ID_SQL = """
SELECT id_track AS ID_TRACK, start_date_validity AS START_DATE_VALIDITY, end_date_validity AS END_DATE_VALIDITY,
       ref_type AS REF_TYPE, duration AS DURATION, pkid_dp_product AS PKID_DP_PRODUCT
FROM product_versions WHERE id_track IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_track, start_date_validity, end_date_validity
                           ORDER BY (ref_type = 'TRACK') DESC NULLS LAST, pkid_dp_product DESC) = 1
"""

CATALOGUE_BY_ALBUM_ID_SQL = """
SELECT id_album AS ID_ALBUM, start_date_validity AS START_DATE_VALIDITY, end_date_validity AS END_DATE_VALIDITY,
       ref_type AS REF_TYPE, duration AS DURATION, pkid_dp_product AS PKID_DP_PRODUCT
FROM product_versions WHERE id_album IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_album, start_date_validity, end_date_validity
                           ORDER BY (ref_type = 'ALBUM') DESC NULLS LAST, pkid_dp_product DESC) = 1
"""

BEST_ROW_PER_KEY_SQL = """
SELECT store_id_apple AS STORE_ID_APPLE, pkid_dp_product AS PKID_DP_PRODUCT, id_track AS ID_TRACK,
       ref_type AS REF_TYPE
FROM product_versions WHERE store_id_apple IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id_apple ORDER BY id_track DESC NULLS LAST, pkid_dp_product DESC) = 1
"""

OVERLAPPING_VERSIONS_SQL = """
WITH v AS (
    SELECT store_id_apple, pkid_dp_product, start_date_validity AS s, end_date_validity AS e
    FROM product_versions
    WHERE is_deleted = false AND ref_type = 'TRACK' AND store_id_apple IS NOT NULL
      AND start_date_validity IS NOT NULL AND end_date_validity IS NOT NULL
)
SELECT a.store_id_apple AS STORE_ID_APPLE, a.pkid_dp_product AS PKID_A, b.pkid_dp_product AS PKID_B,
       CAST(date_diff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS INTEGER) AS OVERLAP_DAYS
FROM v a JOIN v b ON a.store_id_apple = b.store_id_apple AND a.pkid_dp_product < b.pkid_dp_product
                 AND a.s <= b.e AND b.s <= a.e
"""

LINKS_FROM_DELIVERIES_SQL = """
WITH pairs AS (
    SELECT DISTINCT type, id_youtube, id_song FROM video_deliveries WHERE type IN ('video', 'asset')
)
SELECT type AS TYPE, id_youtube AS ID_YOUTUBE, max(id_song) AS ID_TRACK
FROM pairs GROUP BY type, id_youtube HAVING count(*) = 1
"""

#: Track id of a GRid of the fixed issuer after removing one leading 'AT_'.
_GRID_TRACK = """CASE WHEN regexp_full_match(g, 'A1-?0320W-?T[0-9]{9}-?[0-9A-Z]')
        THEN TRY_CAST(regexp_extract(g, 'A1-?0320W-?T([0-9]{9})-?[0-9A-Z]', 1) AS INTEGER) END"""

LINKS_FROM_ASSET_GRID_SQL = f"""
WITH g AS (
    SELECT asset_id, cms_technical_name,
           CASE WHEN starts_with(custom_id, 'AT_') THEN substr(custom_id, 4) ELSE custom_id END AS g
    FROM cms_assets
), t AS (
    SELECT DISTINCT asset_id, cms_technical_name, {_GRID_TRACK} AS id_track FROM g
)
SELECT asset_id AS ASSET_ID, cms_technical_name AS CMS_TECHNICAL_NAME, max(id_track) AS ID_TRACK
FROM t WHERE id_track IS NOT NULL
GROUP BY asset_id, cms_technical_name HAVING count(*) = 1
"""

LINKS_FROM_VIDEO_GRID_SQL = f"""
WITH g AS (
    SELECT video_id, CASE WHEN starts_with(custom_id, 'AT_') THEN substr(custom_id, 4) ELSE custom_id END AS g
    FROM cms_videos
), t AS (
    SELECT DISTINCT video_id, {_GRID_TRACK} AS id_track FROM g
)
SELECT video_id AS VIDEO_ID, max(id_track) AS ID_TRACK
FROM t WHERE id_track IS NOT NULL
GROUP BY video_id HAVING count(*) = 1
"""

_TIMELINE_ROWS = " UNION ALL ".join(
    f"SELECT '{store}' AS FKID_DSP, {catalogue.STORE_ID_ROUTING[DISTRIBUTOR, store]} AS STORE_ID, * FROM product_versions"
    for store in TIMELINE_STORES
)
PRODUCT_TIMELINES_SQL = f"""
WITH usable AS (
    SELECT FKID_DSP, STORE_ID, start_date_validity AS s, end_date_validity AS e, id_track, pkid_dp_product AS p FROM ({_TIMELINE_ROWS})
    WHERE is_deleted = false AND ref_type = 'TRACK' AND STORE_ID IS NOT NULL AND start_date_validity <= end_date_validity
), bounds AS (
    SELECT FKID_DSP, STORE_ID, s AS d FROM usable UNION SELECT FKID_DSP, STORE_ID, CAST(e + 1 AS DATE) FROM usable
), pieces AS (
    SELECT *, lead(d) OVER (PARTITION BY FKID_DSP, STORE_ID ORDER BY d) AS next FROM bounds
), held AS (
    SELECT b.FKID_DSP, b.STORE_ID, b.d, b.next, u.p FROM pieces b
    LEFT JOIN usable u ON u.FKID_DSP = b.FKID_DSP AND u.STORE_ID = b.STORE_ID AND b.d BETWEEN u.s AND u.e
    WHERE b.next IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY b.FKID_DSP, b.STORE_ID, b.d ORDER BY u.id_track DESC NULLS LAST, u.p DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY FKID_DSP, STORE_ID ORDER BY d)
              - row_number() OVER (PARTITION BY FKID_DSP, STORE_ID, p ORDER BY d) AS run FROM held
)
SELECT FKID_DSP, STORE_ID, min(d) AS VALID_FROM, CAST(max(next) - 1 AS DATE) AS VALID_TO, p AS FKID_DP_PRODUCT
FROM runs GROUP BY FKID_DSP, STORE_ID, p, run
"""
