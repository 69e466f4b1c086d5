"""Matching queries: point-in-time product matchers, link matchers and cascades.

Report matchers probe the structured stage; play-level matchers probe the
play logs of other stores.  Every matcher works on distinct probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.identifiers import grid_album_id, grid_track_id
from playledger.operators import catalogue, matching
from playledger.plans import catalogue_queries, structuring
from playledger.plans.report_sql import STRUCTURED_CTE
from playledger.session import scratch_path
from playledger.sources import stages, tables

DATE = matching.DATE_MATCHING


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "product_versions")


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "play_logs")


def _report_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    stage = structuring.structure_tables(spark, tables_dir).stage
    return stage.select(F.col("TRACK_STORE_ID_DSP").alias("TRACK_STORE_ID"), F.col("STREAM_DATE_DSP").alias(DATE))


def match_track_store_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report store ids to the track version valid on the play date (demo Apple store routing)."""
    reference = catalogue.catalogue_for_store(_versions(spark, tables_dir), "label-main", "apple-music-demo")
    return matching.match(_report_probes(spark, tables_dir), reference, matching.TRACK_BY_STORE_ID,
                          ["TRACK_STORE_ID", DATE])


def match_album_store_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report store ids to the album version valid on the play date."""
    reference = catalogue.catalogue_for_store(_versions(spark, tables_dir), "label-main", "apple-music-demo")
    return matching.match(_report_probes(spark, tables_dir), reference, matching.ALBUM_BY_STORE_ID,
                          ["TRACK_STORE_ID", DATE])


def _play_probes(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    plays = _plays(spark, tables_dir)
    return plays.select(*[F.col(c).alias(c.upper()) for c in columns], F.col("stream_date").alias(DATE))


def match_isrc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-level ISRCs to the live track version valid on the play date (codes as stored)."""
    reference = catalogue.live_catalogue(_versions(spark, tables_dir))
    return matching.match(_play_probes(spark, tables_dir, "isrc"), reference, matching.TRACK_BY_ISRC, ["ISRC", DATE])


def match_isrc_upc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-level (ISRC, UPC) pairs to a track version."""
    reference = catalogue.catalogue_by_isrc_upc(_versions(spark, tables_dir))
    probes = _play_probes(spark, tables_dir, "isrc", "upc")
    return matching.match(probes, reference, matching.TRACK_BY_ISRC_UPC, ["ISRC", "UPC", DATE])


def match_alternate_isrc_upc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-level (ISRC, UPC) pairs against the catalogue's alternate ISRC; the UPC is required."""
    reference = catalogue.catalogue_by_isrc_upc(_versions(spark, tables_dir), isrc_column="isrc_optional")
    probes = _play_probes(spark, tables_dir, "isrc", "upc")
    return matching.match(probes, reference, matching.TRACK_BY_ALTERNATE_ISRC_UPC, ["ISRC", "UPC", DATE])


def match_upc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-level UPCs to the album version valid on the play date."""
    reference = catalogue.catalogue_by_upc(_versions(spark, tables_dir))
    return matching.match(_play_probes(spark, tables_dir, "upc"), reference, matching.ALBUM_BY_UPC, ["UPC", DATE])


def match_track_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids from play-level GRids to a track version, deleted versions included."""
    plays = _plays(spark, tables_dir)
    probes = plays.select(grid_track_id(F.col("custom_id")).alias("ID_TRACK"), F.col("stream_date").alias(DATE))
    probes = probes.where(F.col("ID_TRACK").isNotNull())
    reference = catalogue.catalogue_by_track_id(_versions(spark, tables_dir))
    return matching.match(probes, reference, matching.TRACK_BY_GRID, ["ID_TRACK", DATE])


def match_album_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album ids from play-level GRids to an album version, deleted versions included."""
    plays = _plays(spark, tables_dir)
    probes = plays.select(grid_album_id(F.col("custom_id")).alias("ID_ALBUM"), F.col("stream_date").alias(DATE))
    probes = probes.where(F.col("ID_ALBUM").isNotNull())
    reference = catalogue.catalogue_by_album_id(_versions(spark, tables_dir))
    return matching.match(probes, reference, matching.ALBUM_BY_GRID, ["ID_ALBUM", DATE])


#: Cascade of play-level matchers for the main label's Spotify plays, in priority order.
def spotify_cascade_steps(versions: DataFrame) -> list[tuple[matching.MatchRule, DataFrame]]:
    """Store id, (ISRC, UPC), ISRC, then GRid track id, each with its prepared catalogue."""
    return [
        (matching.TRACK_BY_STORE_ID, catalogue.catalogue_for_store(versions, "label-main", "spotify")),
        (matching.TRACK_BY_ISRC_UPC, catalogue.catalogue_by_isrc_upc(versions)),
        (matching.TRACK_BY_ISRC, catalogue.live_catalogue(versions)),
        (matching.TRACK_BY_GRID, catalogue.catalogue_by_track_id(versions)),
    ]


CASCADE_PROBE_COLUMNS = ["TRACK_STORE_ID", "ISRC", "UPC", "CUSTOM_ID", DATE]


def match_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spotify play probes resolved by the first matcher that finds a product, with its name."""
    plays = _plays(spark, tables_dir).where(F.col("dsp_code") == F.lit("spotify"))
    probes = plays.select(
        F.col("track_store_id").alias("TRACK_STORE_ID"),
        F.col("isrc").alias("ISRC"),
        F.col("upc").alias("UPC"),
        F.col("custom_id").alias("CUSTOM_ID"),
        F.col("stream_date").alias(DATE),
    )
    probes = probes.withColumn("ID_TRACK", grid_track_id(F.col("CUSTOM_ID")))
    matched = matching.cascade(probes, spotify_cascade_steps(_versions(spark, tables_dir)),
                               [*CASCADE_PROBE_COLUMNS, "ID_TRACK"])
    return matched.drop("ID_TRACK")


def match_snapshot(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the cascade's match table, replacing data and columns, and read it back."""
    output_dir = output_dir or scratch_path(spark, "match_snapshot")
    matches = match_cascade(spark, tables_dir)
    stages.write_snapshot(matches, output_dir)
    return stages.read_snapshot(spark, output_dir, schema=matches.schema).select(*matches.columns)


def attach_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every structured row with the product matched for its store id and date."""
    stage = structuring.structure_tables(spark, tables_dir).stage
    attached = matching.attach_products(stage, _versions(spark, tables_dir))
    return attached.select("FILE_NAME", "ID_STRUCTURING", "TRACK_STORE_ID_DSP", "STREAM_DATE_DSP", "FKID_DP_PRODUCT")


def _asset_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.links_from_deliveries(tables.read_table(spark, tables_dir, "video_deliveries"))


def _distinct_non_null(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    plays = _plays(spark, tables_dir)
    condition = None
    for c in columns:
        condition = F.col(c).isNotNull() if condition is None else condition & F.col(c).isNotNull()
    return plays.where(condition).select(*[F.col(c).alias(c.upper()) for c in columns]).distinct()


def _delivery_match(spark: SparkSession, tables_dir: str, column: str, kind: str) -> DataFrame:
    probes = _distinct_non_null(spark, tables_dir, column)
    links = _asset_links(spark, tables_dir).where(F.col("TYPE") == F.lit(kind))
    return matching.link_tracks(probes, [(kind, links, [(column.upper(), "ID_YOUTUBE")])]).drop(matching.ALGORITHM)


def match_asset_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track id of each played asset id through unambiguous asset deliveries."""
    return _delivery_match(spark, tables_dir, "asset_id", "asset")


def match_video_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track id of each played video id through unambiguous video deliveries."""
    return _delivery_match(spark, tables_dir, "video_id", "video")


def match_asset_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track id of each played (asset id, account) pair through the asset registry's GRids."""
    probes = _distinct_non_null(spark, tables_dir, "asset_id", "cms_name")
    links = catalogue.links_from_asset_grid(tables.read_table(spark, tables_dir, "cms_assets"))
    keys = [("ASSET_ID", "ASSET_ID"), ("CMS_NAME", "CMS_TECHNICAL_NAME")]
    return matching.link_tracks(probes, [("asset_grid", links, keys)]).drop(matching.ALGORITHM)


def match_video_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track id of each played video id through the video registry's GRids."""
    probes = _distinct_non_null(spark, tables_dir, "video_id")
    links = catalogue.links_from_video_grid(tables.read_table(spark, tables_dir, "cms_videos"))
    return matching.link_tracks(probes, [("video_grid", links, [("VIDEO_ID", "VIDEO_ID")])]).drop(matching.ALGORITHM)


def video_link_steps(spark: SparkSession, tables_dir: str) -> list:
    """Asset deliveries, video deliveries, asset registry GRids, then video registry GRids, in priority order."""
    deliveries = _asset_links(spark, tables_dir)
    return [
        ("asset_delivery", deliveries.where(F.col("TYPE") == F.lit("asset")), [("ASSET_ID", "ID_YOUTUBE")]),
        ("video_delivery", deliveries.where(F.col("TYPE") == F.lit("video")), [("VIDEO_ID", "ID_YOUTUBE")]),
        (
            "asset_grid",
            catalogue.links_from_asset_grid(tables.read_table(spark, tables_dir, "cms_assets")),
            [("ASSET_ID", "ASSET_ID"), ("CMS_NAME", "CMS_TECHNICAL_NAME")],
        ),
        (
            "video_grid",
            catalogue.links_from_video_grid(tables.read_table(spark, tables_dir, "cms_videos")),
            [("VIDEO_ID", "VIDEO_ID")],
        ),
    ]


def video_track_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """YouTube plays to a track through deliveries then registry GRids, then to the version valid that day."""
    plays = _plays(spark, tables_dir).where(F.col("dsp_code") == F.lit("youtube"))
    probes = plays.select(
        F.col("asset_id").alias("ASSET_ID"),
        F.col("video_id").alias("VIDEO_ID"),
        F.col("cms_name").alias("CMS_NAME"),
        F.col("stream_date").alias(DATE),
    ).distinct()
    linked = matching.link_tracks(probes, video_link_steps(spark, tables_dir))
    reference = catalogue.catalogue_by_track_id(_versions(spark, tables_dir))
    rule = matching.MatchRule("track_id", ("ID_TRACK",), ("ID_TRACK",), "TRACK", extras={})
    columns = ["ASSET_ID", "VIDEO_ID", "CMS_NAME", DATE, "ID_TRACK", matching.ALGORITHM]
    return matching.match(linked.select(*columns), reference, rule, columns)


# Independent SQL (DuckDB).


def _best_match_sql(probes: str, keys: list[str], candidates: str, order: str, outputs: str) -> str:
    """Probes left-joined to their best candidate (``rn = 1``) on null-safe keys."""
    on = " AND ".join(f"b.{k} IS NOT DISTINCT FROM p.{k}" for k in keys)
    return f"""
WITH {probes},
cand AS ({candidates}),
best AS (
    SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) = 1
)
SELECT {', '.join('p.' + k for k in keys)}, {outputs}
FROM probes p LEFT JOIN best b ON {on}
"""


_REPORT_PROBES = f"""{STRUCTURED_CTE},
probes AS (SELECT DISTINCT TRACK_STORE_ID_DSP AS TRACK_STORE_ID, STREAM_DATE_DSP AS DATE_MATCHING FROM structured)"""

MATCH_TRACK_STORE_ID_SQL = _best_match_sql(
    _REPORT_PROBES,
    ["TRACK_STORE_ID", "DATE_MATCHING"],
    """SELECT p.TRACK_STORE_ID, p.DATE_MATCHING, v.id_track AS r1, v.pkid_dp_product, v.duration
       FROM probes p JOIN product_versions v ON v.is_deleted = false AND v.ref_type = 'TRACK'
        AND v.store_id_apple = p.TRACK_STORE_ID
        AND p.DATE_MATCHING BETWEEN v.start_date_validity AND v.end_date_validity""",
    "r1 DESC NULLS LAST, pkid_dp_product DESC",
    "b.pkid_dp_product AS FKID_DP_PRODUCT, b.duration AS TRACK_DURATION",
)

MATCH_ALBUM_STORE_ID_SQL = _best_match_sql(
    _REPORT_PROBES,
    ["TRACK_STORE_ID", "DATE_MATCHING"],
    """SELECT p.TRACK_STORE_ID, p.DATE_MATCHING, v.id_album AS r1, v.pkid_dp_product, v.duration
       FROM probes p JOIN product_versions v ON v.is_deleted = false AND v.ref_type = 'ALBUM'
        AND v.store_id_apple = p.TRACK_STORE_ID
        AND p.DATE_MATCHING BETWEEN v.start_date_validity AND v.end_date_validity""",
    "r1 DESC NULLS LAST, pkid_dp_product DESC",
    "b.pkid_dp_product AS FKID_DP_PRODUCT, b.duration AS TRACK_DURATION",
)

MATCH_ISRC_SQL = _best_match_sql(
    "probes AS (SELECT DISTINCT isrc AS ISRC, stream_date AS DATE_MATCHING FROM play_logs)",
    ["ISRC", "DATE_MATCHING"],
    """SELECT p.ISRC, p.DATE_MATCHING, v.id_track AS r1, v.pkid_dp_product, v.duration
       FROM probes p JOIN product_versions v ON v.is_deleted = false AND v.ref_type = 'TRACK' AND v.isrc = p.ISRC
        AND p.DATE_MATCHING BETWEEN v.start_date_validity AND v.end_date_validity""",
    "r1 DESC NULLS LAST, pkid_dp_product DESC",
    "b.pkid_dp_product AS FKID_DP_PRODUCT, b.duration AS TRACK_DURATION",
)


def _isrc_upc_reference(isrc_column: str) -> str:
    return f"""
    SELECT {isrc_column} AS isrc, upc, start_date_validity, end_date_validity, id_track, duration, pkid_dp_product
    FROM product_versions
    WHERE is_deleted = false AND {isrc_column} IS NOT NULL AND upc IS NOT NULL AND id_track IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {isrc_column}, upc, start_date_validity, end_date_validity
                               ORDER BY id_track DESC NULLS LAST, pkid_dp_product DESC) = 1"""


def _isrc_upc_sql(isrc_column: str) -> str:
    return _best_match_sql(
        f"""probes AS (SELECT DISTINCT isrc AS ISRC, upc AS UPC, stream_date AS DATE_MATCHING FROM play_logs),
        ref AS ({_isrc_upc_reference(isrc_column)})""",
        ["ISRC", "UPC", "DATE_MATCHING"],
        """SELECT p.ISRC, p.UPC, p.DATE_MATCHING, r.id_track AS r1, r.pkid_dp_product, r.duration
           FROM probes p JOIN ref r ON r.isrc = p.ISRC AND r.upc = p.UPC
            AND p.DATE_MATCHING BETWEEN r.start_date_validity AND r.end_date_validity""",
        "r1 DESC NULLS LAST, pkid_dp_product DESC",
        "b.pkid_dp_product AS FKID_DP_PRODUCT, b.duration AS TRACK_DURATION",
    )


MATCH_ISRC_UPC_SQL = _isrc_upc_sql("isrc")
MATCH_ALTERNATE_ISRC_UPC_SQL = _isrc_upc_sql("isrc_optional")

MATCH_UPC_SQL = _best_match_sql(
    """probes AS (SELECT DISTINCT upc AS UPC, stream_date AS DATE_MATCHING FROM play_logs),
    ref AS (
        SELECT upc, start_date_validity, end_date_validity, id_album, duration, pkid_dp_product FROM product_versions
        WHERE is_deleted = false AND ref_type = 'ALBUM' AND upc IS NOT NULL AND id_album IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY upc, start_date_validity, end_date_validity
                                   ORDER BY id_album DESC NULLS LAST, pkid_dp_product DESC) = 1)""",
    ["UPC", "DATE_MATCHING"],
    """SELECT p.UPC, p.DATE_MATCHING, r.id_album AS r1, r.pkid_dp_product, r.duration
       FROM probes p JOIN ref r ON r.upc = p.UPC
        AND p.DATE_MATCHING BETWEEN r.start_date_validity AND r.end_date_validity""",
    "r1 DESC NULLS LAST, pkid_dp_product DESC",
    "b.pkid_dp_product AS FKID_DP_PRODUCT, b.duration AS TRACK_DURATION",
)

_GRID = """CASE WHEN regexp_full_match(custom_id, 'A1-?0320W-?{kind}[0-9]{{9}}-?[0-9A-Z]')
    THEN TRY_CAST(regexp_extract(custom_id, 'A1-?0320W-?{kind}([0-9]{{9}})-?[0-9A-Z]', 1) AS INTEGER) END"""


def _by_id_reference(id_column: str, preferred: str) -> str:
    return f"""
    SELECT {id_column}, start_date_validity, end_date_validity, ref_type, duration, pkid_dp_product
    FROM product_versions WHERE {id_column} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {id_column}, start_date_validity, end_date_validity
                               ORDER BY (ref_type = '{preferred}') DESC NULLS LAST, pkid_dp_product DESC) = 1"""


MATCH_TRACK_ID_SQL = _best_match_sql(
    f"""probes AS (
        SELECT DISTINCT * FROM (SELECT {_GRID.format(kind='T')} AS ID_TRACK, stream_date AS DATE_MATCHING
                                FROM play_logs) WHERE ID_TRACK IS NOT NULL),
    ref AS ({_by_id_reference('id_track', 'TRACK')})""",
    ["ID_TRACK", "DATE_MATCHING"],
    """SELECT p.ID_TRACK, p.DATE_MATCHING, r.pkid_dp_product, r.duration
       FROM probes p JOIN ref r ON r.ref_type = 'TRACK' AND r.id_track = p.ID_TRACK
        AND p.DATE_MATCHING BETWEEN r.start_date_validity AND r.end_date_validity""",
    "pkid_dp_product DESC",
    "b.pkid_dp_product AS FKID_DP_PRODUCT, b.duration AS TRACK_DURATION",
)

MATCH_ALBUM_ID_SQL = _best_match_sql(
    f"""probes AS (
        SELECT DISTINCT * FROM (SELECT {_GRID.format(kind='A')} AS ID_ALBUM, stream_date AS DATE_MATCHING
                                FROM play_logs) WHERE ID_ALBUM IS NOT NULL),
    ref AS ({_by_id_reference('id_album', 'ALBUM')})""",
    ["ID_ALBUM", "DATE_MATCHING"],
    """SELECT p.ID_ALBUM, p.DATE_MATCHING, r.pkid_dp_product, r.duration
       FROM probes p JOIN ref r ON r.ref_type = 'ALBUM' AND r.id_album = p.ID_ALBUM
        AND p.DATE_MATCHING BETWEEN r.start_date_validity AND r.end_date_validity""",
    "pkid_dp_product DESC",
    "b.pkid_dp_product AS FKID_DP_PRODUCT, b.duration AS TRACK_DURATION",
)

MATCH_CASCADE_SQL = f"""
WITH probes AS (
    SELECT DISTINCT track_store_id AS TRACK_STORE_ID, isrc AS ISRC, upc AS UPC, custom_id AS CUSTOM_ID,
           stream_date AS DATE_MATCHING
    FROM play_logs WHERE dsp_code = 'spotify'
), pairs AS ({_isrc_upc_reference('isrc')}),
by_id AS ({_by_id_reference('id_track', 'TRACK')}),
cand AS (
    SELECT p.*, 0 AS prio, v.id_track AS r1, v.pkid_dp_product AS r2, v.pkid_dp_product AS product,
           v.duration AS dur, 'track_store_id' AS name
    FROM probes p JOIN product_versions v ON v.is_deleted = false AND v.ref_type = 'TRACK'
     AND v.store_id_spotify = p.TRACK_STORE_ID
     AND p.DATE_MATCHING BETWEEN v.start_date_validity AND v.end_date_validity
    UNION ALL
    SELECT p.*, 1, r.id_track, r.pkid_dp_product, r.pkid_dp_product, r.duration, 'isrc_upc'
    FROM probes p JOIN pairs r ON r.isrc = p.ISRC AND r.upc = p.UPC
     AND p.DATE_MATCHING BETWEEN r.start_date_validity AND r.end_date_validity
    UNION ALL
    SELECT p.*, 2, v.id_track, v.pkid_dp_product, v.pkid_dp_product, v.duration, 'isrc'
    FROM probes p JOIN product_versions v ON v.is_deleted = false AND v.ref_type = 'TRACK' AND v.isrc = p.ISRC
     AND p.DATE_MATCHING BETWEEN v.start_date_validity AND v.end_date_validity
    UNION ALL
    SELECT p.*, 3, r.pkid_dp_product, NULL, r.pkid_dp_product, r.duration, 'track_id'
    FROM probes p JOIN by_id r ON r.ref_type = 'TRACK'
     AND r.id_track = ({_GRID.format(kind='T').replace('custom_id', 'p.CUSTOM_ID')})
     AND p.DATE_MATCHING BETWEEN r.start_date_validity AND r.end_date_validity
), best AS (
    SELECT * FROM cand QUALIFY row_number() OVER (
        PARTITION BY TRACK_STORE_ID, ISRC, UPC, CUSTOM_ID, DATE_MATCHING
        ORDER BY prio, r1 DESC NULLS LAST, r2 DESC NULLS LAST) = 1
)
SELECT p.TRACK_STORE_ID, p.ISRC, p.UPC, p.CUSTOM_ID, p.DATE_MATCHING, b.product AS FKID_DP_PRODUCT,
       b.dur AS TRACK_DURATION, b.name AS MATCHING_ALGORITHM
FROM probes p LEFT JOIN best b
  ON b.TRACK_STORE_ID IS NOT DISTINCT FROM p.TRACK_STORE_ID AND b.ISRC IS NOT DISTINCT FROM p.ISRC
 AND b.UPC IS NOT DISTINCT FROM p.UPC AND b.CUSTOM_ID IS NOT DISTINCT FROM p.CUSTOM_ID
 AND b.DATE_MATCHING IS NOT DISTINCT FROM p.DATE_MATCHING
"""

MATCH_SNAPSHOT_SQL = MATCH_CASCADE_SQL

ATTACH_PRODUCTS_SQL = f"""
WITH {STRUCTURED_CTE},
routed AS (
    SELECT *, CASE WHEN FKID_DISTRIBUTOR = 'label-main' AND FKID_DSP IN ('apple-music-demo', 'apple-music')
                   THEN 'store_id_apple' END AS route
    FROM structured
), cand AS (
    SELECT r.FILE_NAME, r.ID_STRUCTURING, v.pkid_dp_product,
           row_number() OVER (PARTITION BY r.FILE_NAME, r.ID_STRUCTURING
                              ORDER BY v.id_track DESC NULLS LAST, v.pkid_dp_product DESC) AS rn
    FROM routed r JOIN product_versions v ON r.route = 'store_id_apple' AND v.is_deleted = false
     AND v.ref_type = 'TRACK' AND v.store_id_apple = r.TRACK_STORE_ID_DSP
     AND r.STREAM_DATE_DSP BETWEEN v.start_date_validity AND v.end_date_validity
)
SELECT r.FILE_NAME, r.ID_STRUCTURING, r.TRACK_STORE_ID_DSP, r.STREAM_DATE_DSP, c.pkid_dp_product AS FKID_DP_PRODUCT
FROM routed r LEFT JOIN cand c ON c.rn = 1 AND c.FILE_NAME = r.FILE_NAME AND c.ID_STRUCTURING = r.ID_STRUCTURING
"""

_LINKS = """links AS (
    SELECT type, id_youtube, max(id_song) AS id_track
    FROM (SELECT DISTINCT type, id_youtube, id_song FROM video_deliveries WHERE type IN ('video', 'asset'))
    GROUP BY type, id_youtube HAVING count(*) = 1
)"""

MATCH_ASSET_DELIVERY_SQL = f"""
WITH {_LINKS}
SELECT p.ASSET_ID, l.id_track AS ID_TRACK
FROM (SELECT DISTINCT asset_id AS ASSET_ID FROM play_logs WHERE asset_id IS NOT NULL) p
LEFT JOIN links l ON l.type = 'asset' AND l.id_youtube = p.ASSET_ID
"""

MATCH_VIDEO_DELIVERY_SQL = f"""
WITH {_LINKS}
SELECT p.VIDEO_ID, l.id_track AS ID_TRACK
FROM (SELECT DISTINCT video_id AS VIDEO_ID FROM play_logs WHERE video_id IS NOT NULL) p
LEFT JOIN links l ON l.type = 'video' AND l.id_youtube = p.VIDEO_ID
"""

_ASSET_GRID_LINKS = f"asset_grid AS ({catalogue_queries.LINKS_FROM_ASSET_GRID_SQL})"
_VIDEO_GRID_LINKS = f"video_grid AS ({catalogue_queries.LINKS_FROM_VIDEO_GRID_SQL})"
LINKS_CTE = f"{_LINKS}, {_ASSET_GRID_LINKS}, {_VIDEO_GRID_LINKS}"

MATCH_ASSET_GRID_SQL = f"""
WITH {_ASSET_GRID_LINKS}
SELECT p.ASSET_ID, p.CMS_NAME, l.ID_TRACK
FROM (SELECT DISTINCT asset_id AS ASSET_ID, cms_name AS CMS_NAME FROM play_logs
      WHERE asset_id IS NOT NULL AND cms_name IS NOT NULL) p
LEFT JOIN asset_grid l ON l.ASSET_ID = p.ASSET_ID AND l.CMS_TECHNICAL_NAME = p.CMS_NAME
"""

MATCH_VIDEO_GRID_SQL = f"""
WITH {_VIDEO_GRID_LINKS}
SELECT p.VIDEO_ID, l.ID_TRACK
FROM (SELECT DISTINCT video_id AS VIDEO_ID FROM play_logs WHERE video_id IS NOT NULL) p
LEFT JOIN video_grid l ON l.VIDEO_ID = p.VIDEO_ID
"""

VIDEO_TRACK_CASCADE_SQL = f"""
WITH probes AS (
    SELECT DISTINCT asset_id AS ASSET_ID, video_id AS VIDEO_ID, cms_name AS CMS_NAME, stream_date AS DATE_MATCHING
    FROM play_logs WHERE dsp_code = 'youtube'
), {_LINKS}, {_ASSET_GRID_LINKS}, {_VIDEO_GRID_LINKS},
linked AS (
    SELECT p.*, a.id_track AS t1, v.id_track AS t2, g.ID_TRACK AS t3, w.ID_TRACK AS t4
    FROM probes p
    LEFT JOIN links a ON a.type = 'asset' AND a.id_youtube = p.ASSET_ID
    LEFT JOIN links v ON v.type = 'video' AND v.id_youtube = p.VIDEO_ID
    LEFT JOIN asset_grid g ON g.ASSET_ID = p.ASSET_ID AND g.CMS_TECHNICAL_NAME = p.CMS_NAME
    LEFT JOIN video_grid w ON w.VIDEO_ID = p.VIDEO_ID
), tracks AS (
    SELECT ASSET_ID, VIDEO_ID, CMS_NAME, DATE_MATCHING, coalesce(t1, t2, t3, t4) AS ID_TRACK,
           CASE WHEN t1 IS NOT NULL THEN 'asset_delivery' WHEN t2 IS NOT NULL THEN 'video_delivery'
                WHEN t3 IS NOT NULL THEN 'asset_grid' WHEN t4 IS NOT NULL THEN 'video_grid' END AS MATCHING_ALGORITHM
    FROM linked
), ref AS ({_by_id_reference('id_track', 'TRACK')}),
best AS (
    SELECT t.ASSET_ID, t.VIDEO_ID, t.CMS_NAME, t.DATE_MATCHING, r.pkid_dp_product
    FROM tracks t JOIN ref r ON r.ref_type = 'TRACK' AND r.id_track = t.ID_TRACK
     AND t.DATE_MATCHING BETWEEN r.start_date_validity AND r.end_date_validity
    QUALIFY row_number() OVER (PARTITION BY t.ASSET_ID, t.VIDEO_ID, t.CMS_NAME, t.DATE_MATCHING
                               ORDER BY r.pkid_dp_product DESC) = 1
)
SELECT t.ASSET_ID, t.VIDEO_ID, t.CMS_NAME, t.DATE_MATCHING, t.ID_TRACK, t.MATCHING_ALGORITHM,
       b.pkid_dp_product AS FKID_DP_PRODUCT
FROM tracks t LEFT JOIN best b
  ON b.ASSET_ID IS NOT DISTINCT FROM t.ASSET_ID AND b.VIDEO_ID IS NOT DISTINCT FROM t.VIDEO_ID
 AND b.CMS_NAME IS NOT DISTINCT FROM t.CMS_NAME AND b.DATE_MATCHING IS NOT DISTINCT FROM t.DATE_MATCHING
"""
