"""Play-log queries: the store-neutral stage and fact of other stores' play logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.plans import enriching, matching_queries, play_logs
from playledger.schemas import GENERIC_STAGE
from playledger.sources import tables


def structure_play_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play logs structured into the store-neutral stage with ids and structuring reject flags."""
    return play_stage(spark, tables_dir).select(*GENERIC_STAGE.fieldNames())


def play_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage as enrichment takes it, with the identifiers that link videos to tracks."""
    return play_logs.structure_play_logs(tables.read_table(spark, tables_dir, "play_logs"))


def play_run_timestamp(spark: SparkSession, tables_dir: str):
    """The newest play-action time, so re-runs over the same logs stamp the same time."""
    return tables.read_table(spark, tables_dir, "play_logs").agg(F.max("client_action_timestamp")).first()[0]


def play_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage with each play's product, its duration and the matcher that found it."""
    return play_logs.attach_play_products(
        play_stage(spark, tables_dir),
        tables.read_table(spark, tables_dir, "product_versions"),
        matching_queries.video_link_steps(spark, tables_dir),
    )


def attach_play_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product, duration and winning matcher of every structured play."""
    found = play_products(spark, tables_dir)
    return found.select(*play_logs.PLAY_KEYS, "FKID_DP_PRODUCT", "TRACK_DURATION", "MATCHING_ALGORITHM")


def enrich_play_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured play logs enriched into the store-neutral fact.

    The test tables hold a repeated value in two stores' dictionaries, so this
    run resolves a value held twice to its lowest key rather than stopping.
    """
    lookups = enriching.lookup_tables(spark, tables_dir)
    stage = play_stage(spark, tables_dir)
    return play_logs.enrich_play_logs(
        stage,
        lookups["versions"],
        lookups["entries"],
        lookups["dates"],
        matching_queries.video_link_steps(spark, tables_dir),
        play_run_timestamp(spark, tables_dir),
        resolve_repeats=True,
    )


# Independent SQL (DuckDB).


def _isrc(column: str) -> str:
    parts = ", ".join(f"substr({column}, {start}, {length})" for start, length in ((1, 2), (3, 3), (6, 2), (8, 5)))
    return f"CASE WHEN length({column}) = 12 THEN concat_ws('-', {parts}) ELSE {column} END"


def _upc(column: str) -> str:
    return f"CASE WHEN length({column}) > 13 THEN left({column}, 13) ELSE lpad({column}, 13, '0') END"


def _grid_id(kind: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract(p.custom_id, '^A1-?0320W-?{kind}([0-9]{{9}})-?[0-9A-Z]$', 1), '') AS INTEGER)"


def _hits(step: int, name: str, where: str, rank: str, catalogue: str = "codes") -> str:
    return f"""
    SELECT c.report_id, c.play_no, {step} AS step, '{name}' AS name, {rank} AS r, v.pkid_dp_product, v.duration
    FROM coded c JOIN {catalogue} v ON {where}
     AND c.stream_date BETWEEN v.start_date_validity AND v.end_date_validity"""


_STORE_IDS = " UNION ALL ".join(
    f"SELECT '{store}' AS store, {direct} AS direct, {column} AS store_id, * FROM product_versions"
    for store, direct, column in (
        ("apple-music", "false", "store_id_apple"),
        ("apple-music-demo", "false", "store_id_apple"),
        ("deezer", "false", "store_id_deezer"),
        ("deezer", "true", "store_id_deezer_direct"),
        ("spotify", "false", "store_id_spotify"),
        ("spotify", "true", "store_id_spotify_direct"),
        ("youtube", "false", "store_id_youtube"),
    )
)
_PLAY_ORDER = ", ".join(f"{raw} NULLS FIRST" for raw in [*play_logs.STAGE_NAMES, *play_logs.LINK_NAMES])
_LIVE_TRACK = "v.is_deleted = false AND v.ref_type = 'TRACK'"
_LIVE_CODES = "v.is_deleted = false AND v.id_track IS NOT NULL AND v.u = c.upc"

PLAY_PRODUCTS_CTE = f"""{matching_queries.LINKS_CTE},
plays AS (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY {_PLAY_ORDER}) AS play_no
    FROM (SELECT DISTINCT * FROM play_logs)
), coded AS (
    SELECT p.report_id, p.play_no, p.distributor_code, p.dsp_code, p.track_store_id, p.stream_date, p.quantity,
           {_isrc('p.isrc')} AS isrc, {_upc('p.upc')} AS upc, {_grid_id('T')} AS track, {_grid_id('A')} AS album,
           coalesce(a.id_track, d.id_track, g.ID_TRACK, w.ID_TRACK) AS linked
    FROM plays p
    LEFT JOIN links a ON p.dsp_code = 'youtube' AND a.type = 'asset' AND a.id_youtube = p.asset_id
    LEFT JOIN links d ON p.dsp_code = 'youtube' AND d.type = 'video' AND d.id_youtube = p.video_id
    LEFT JOIN asset_grid g ON p.dsp_code = 'youtube' AND g.ASSET_ID = p.asset_id AND g.CMS_TECHNICAL_NAME = p.cms_name
    LEFT JOIN video_grid w ON p.dsp_code = 'youtube' AND w.VIDEO_ID = p.video_id
), store_ids AS ({_STORE_IDS}),
codes AS (SELECT *, {_isrc('isrc')} AS i, {_isrc('isrc_optional')} AS o, {_upc('upc')} AS u FROM product_versions),
hits AS ({" UNION ALL ".join([
    _hits(1, "track_store_id", f"v.store_id = c.track_store_id AND v.store = c.dsp_code AND NOT v.direct AND {_LIVE_TRACK} "
          "AND (c.distributor_code = 'label-main' OR (c.distributor_code = 'label-services' AND c.dsp_code = 'spotify'))",
          "v.id_track", "store_ids"),
    _hits(2, "direct_store_id", f"v.store_id = c.track_store_id AND v.store = c.dsp_code AND v.direct AND {_LIVE_TRACK}",
          "v.id_track", "store_ids"),
    _hits(3, "isrc_upc", f"v.i = c.isrc AND {_LIVE_CODES}", "v.id_track"),
    _hits(4, "alternate_isrc_upc", f"v.o = c.isrc AND {_LIVE_CODES}", "v.id_track"),
    _hits(5, "isrc", f"v.i = c.isrc AND {_LIVE_TRACK}", "v.id_track"),
    _hits(6, "track_id", "v.id_track = c.track AND v.ref_type = 'TRACK'", "0"),
    _hits(7, "video_track", "v.id_track = c.linked AND v.ref_type = 'TRACK'", "0"),
    _hits(8, "upc", "v.u = c.upc AND v.is_deleted = false AND v.ref_type = 'ALBUM' AND v.id_album IS NOT NULL", "v.id_album"),
    _hits(9, "album_id", "v.id_album = c.album AND v.ref_type = 'ALBUM'", "0"),
])}
), winners AS (
    SELECT * FROM hits
    QUALIFY row_number() OVER (PARTITION BY report_id, play_no ORDER BY step, r DESC NULLS LAST, pkid_dp_product DESC) = 1
)"""

ATTACH_PLAY_PRODUCTS_SQL = f"""
WITH {PLAY_PRODUCTS_CTE}
SELECT c.report_id AS ID_REPORT, c.play_no AS ID_STRUCTURING, w.pkid_dp_product AS FKID_DP_PRODUCT,
       w.duration AS TRACK_DURATION, w.name AS MATCHING_ALGORITHM
FROM coded c LEFT JOIN winners w USING (report_id, play_no)
"""
