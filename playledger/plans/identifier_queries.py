"""Identifier queries: normalise, parse, hash and recode the codes found in the tables.

Each query works on the distinct values of its columns, so the work is one
map-side-combined aggregation however often a value repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions import identifiers
from playledger.operators import cleanse
from playledger.sources import tables

#: Content-management account renames in force (old name to current name).
ACCOUNT_RENAMES = {
    "old_cms_alpha": "cms_north_main",
    "old_cms_beta": "cms_south_a",
    "cms_north_legacy": "cms_north_main",
    "cms_south_b": "cms_partner_one",
    "cms_partner_one": "cms_partner_two",
}


def _distinct_values(spark: SparkSession, tables_dir: str, column: str, sources: tuple[str, ...]) -> DataFrame:
    parts = [tables.read_table(spark, tables_dir, t).select(F.col(column).alias("__value")) for t in sources]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.where(F.col("__value").isNotNull()).distinct()


def hash_client_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct play-level client id (null included) with its 32-bit Murmur3 pseudonym as text."""
    ids = tables.read_table(spark, tables_dir, "play_logs").select("id_client_identifier").distinct()
    return ids.select(
        F.col("id_client_identifier").alias("ID_CLIENT_IDENTIFIER_RAW"),
        identifiers.client_pseudonym("id_client_identifier").alias("ID_CLIENT_IDENTIFIER"),
    )


def normalise_isrc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ISRCs of catalogue and play logs, 12-character codes hyphenated 2-3-2-5."""
    values = _distinct_values(spark, tables_dir, "isrc", ("product_versions", "play_logs"))
    return values.select(F.col("__value").alias("ISRC_RAW"), identifiers.normalise_isrc(F.col("__value")).alias("ISRC"))


def normalise_upc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct UPCs of catalogue and play logs, left-padded (or cut) to 13 characters."""
    values = _distinct_values(spark, tables_dir, "upc", ("product_versions", "play_logs"))
    return values.select(F.col("__value").alias("UPC_RAW"), identifiers.normalise_upc(F.col("__value")).alias("UPC"))


def grid_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct GRids of both registries and the play logs with their track id (or null)."""
    values = _distinct_values(spark, tables_dir, "custom_id", ("cms_assets", "cms_videos", "play_logs"))
    return values.select(F.col("__value").alias("CUSTOM_ID"), identifiers.grid_track_id(F.col("__value")).alias("ID_TRACK"))


def grid_album_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct GRids of both registries and the play logs with their album id (or null)."""
    values = _distinct_values(spark, tables_dir, "custom_id", ("cms_assets", "cms_videos", "play_logs"))
    return values.select(F.col("__value").alias("CUSTOM_ID"), identifiers.grid_album_id(F.col("__value")).alias("ID_ALBUM"))


def recode_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct play-level client countries (null included) with their current code."""
    values = tables.read_table(spark, tables_dir, "play_logs").select("client_country").distinct()
    return values.select(
        F.col("client_country").alias("COUNTRY_RAW"),
        identifiers.recode_country(F.col("client_country")).alias("COUNTRY"),
    )


def recode_account_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct account names of the asset registry with their current name, in one lookup."""
    names = tables.read_table(spark, tables_dir, "cms_assets").select("cms_technical_name").distinct()
    return names.select(
        F.col("cms_technical_name").alias("NAME_RAW"),
        identifiers.recode(F.col("cms_technical_name"), ACCOUNT_RENAMES).alias("NAME"),
    )


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct play dates with their year, month and day."""
    dates = tables.read_table(spark, tables_dir, "play_logs").select(F.col("stream_date").alias("STREAM_DATE")).distinct()
    return cleanse.date_parts(dates, "STREAM_DATE").select("STREAM_DATE", "STREAM_YEAR", "STREAM_MONTH", "STREAM_DAY")


# Independent SQL (DuckDB).  DuckDB has no Murmur3, so the pseudonym is pinned in pytest.

_CODES = """SELECT DISTINCT v FROM (SELECT {column} AS v FROM product_versions UNION ALL
                                     SELECT {column} FROM play_logs) WHERE v IS NOT NULL"""

NORMALISE_ISRC_SQL = f"""
SELECT v AS ISRC_RAW,
       CASE WHEN length(v) = 12 THEN substr(v, 1, 2) || '-' || substr(v, 3, 3) || '-' || substr(v, 6, 2) || '-' ||
            substr(v, 8, 5) ELSE v END AS ISRC
FROM ({_CODES.format(column='isrc')})
"""

NORMALISE_UPC_SQL = f"""
SELECT v AS UPC_RAW, CASE WHEN length(v) >= 13 THEN substr(v, 1, 13) ELSE lpad(v, 13, '0') END AS UPC
FROM ({_CODES.format(column='upc')})
"""

_GRIDS = """SELECT DISTINCT custom_id FROM (SELECT custom_id FROM cms_assets UNION ALL SELECT custom_id FROM cms_videos
             UNION ALL SELECT custom_id FROM play_logs) WHERE custom_id IS NOT NULL"""

GRID_TRACK_IDS_SQL = f"""
SELECT custom_id AS CUSTOM_ID,
       CASE WHEN regexp_full_match(custom_id, 'A1-?0320W-?T[0-9]{{9}}-?[0-9A-Z]')
            THEN TRY_CAST(regexp_extract(custom_id, 'A1-?0320W-?T([0-9]{{9}})-?[0-9A-Z]', 1) AS INTEGER) END AS ID_TRACK
FROM ({_GRIDS})
"""

GRID_ALBUM_IDS_SQL = f"""
SELECT custom_id AS CUSTOM_ID,
       CASE WHEN regexp_full_match(custom_id, 'A1-?0320W-?A[0-9]{{9}}-?[0-9A-Z]')
            THEN TRY_CAST(regexp_extract(custom_id, 'A1-?0320W-?A([0-9]{{9}})-?[0-9A-Z]', 1) AS INTEGER) END AS ID_ALBUM
FROM ({_GRIDS})
"""

RECODE_COUNTRIES_SQL = """
SELECT client_country AS COUNTRY_RAW,
       CASE WHEN client_country IS NULL OR regexp_full_match(client_country, '[ \\t\\n\\r\\f\\x0B]*') THEN 'ZZ'
            WHEN client_country IN ('UK', 'EN', 'GG', 'IM', 'JE') THEN 'GB'
            WHEN client_country = 'SP' THEN 'ES'
            WHEN client_country = 'BL' THEN 'GP'
            WHEN client_country = 'FX' THEN 'FR'
            WHEN client_country IN ('ME', 'RS') THEN 'CS'
            WHEN client_country IN ('SX', 'BQ') THEN 'NL'
            WHEN client_country = 'SS' THEN 'SD'
            ELSE client_country END AS COUNTRY
FROM (SELECT DISTINCT client_country FROM play_logs)
"""

RECODE_ACCOUNT_NAMES_SQL = """
SELECT cms_technical_name AS NAME_RAW,
       CASE cms_technical_name WHEN 'old_cms_alpha' THEN 'cms_north_main' WHEN 'old_cms_beta' THEN 'cms_south_a'
            WHEN 'cms_north_legacy' THEN 'cms_north_main' WHEN 'cms_south_b' THEN 'cms_partner_one'
            WHEN 'cms_partner_one' THEN 'cms_partner_two' ELSE cms_technical_name END AS NAME
FROM (SELECT DISTINCT cms_technical_name FROM cms_assets)
"""

DATE_PARTS_SQL = """
SELECT stream_date AS STREAM_DATE, CAST(year(stream_date) AS INTEGER) AS STREAM_YEAR,
       CAST(month(stream_date) AS INTEGER) AS STREAM_MONTH, CAST(day(stream_date) AS INTEGER) AS STREAM_DAY
FROM (SELECT DISTINCT stream_date FROM play_logs)
"""
