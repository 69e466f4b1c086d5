"""Register the lookup tables under database and table names and scan them by name.

Registration is idempotent: a table that already exists is left as it is.  A
partitioned table has its partitions discovered at every registration, so
partition folders that other jobs have added since become visible by name.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.session import scratch_path
from playledger.sources.tables import LOOKUP_TABLES, table_path


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when it does not exist, keeping its files under ``location``."""
    if spark.catalog.databaseExists(database):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def register_table(spark: SparkSession, database: str, name: str, path: str, source: str = "parquet") -> bool:
    """Register an external table unless it exists, and discover its partitions; returns whether it was created."""
    qualified = f"{database}.{name}"
    created = not spark.catalog.tableExists(qualified)
    if created:
        spark.catalog.createTable(qualified, path=path, source=source)
    if any(column.isPartition for column in spark.catalog.listColumns(qualified)):
        spark.catalog.recoverPartitions(qualified)
    return created


def register_lookup_tables(
    spark: SparkSession, tables_dir: str, database: str, location: str | None = None
) -> list[str]:
    """Register every lookup table of a folder in ``database``; returns the qualified names."""
    ensure_database(spark, database, location)
    for name in LOOKUP_TABLES:
        register_table(spark, database, name, table_path(tables_dir, name))
    return [f"{database}.{name}" for name in LOOKUP_TABLES]


def database_for(tables_dir: str) -> str:
    """A stable database name for a tables folder, so two folders never share registrations."""
    return "lookups_" + hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def catalog_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the lookup tables by name, then count each one as scanned by name."""
    database = database_for(tables_dir)
    register_lookup_tables(spark, tables_dir, database, scratch_path(spark, database))
    counts = [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("ROWS")).select(
            F.lit(name).alias("TABLE_NAME"), "ROWS"
        )
        for name in LOOKUP_TABLES
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


CATALOG_TABLE_SCAN_SQL = """
SELECT 'product_versions' AS TABLE_NAME, count(*)::BIGINT AS ROWS FROM product_versions
UNION ALL SELECT 'mapping_entries', count(*)::BIGINT FROM mapping_entries
UNION ALL SELECT 'date_dimension', count(*)::BIGINT FROM date_dimension
UNION ALL SELECT 'video_deliveries', count(*)::BIGINT FROM video_deliveries
UNION ALL SELECT 'cms_assets', count(*)::BIGINT FROM cms_assets
UNION ALL SELECT 'cms_videos', count(*)::BIGINT FROM cms_videos
"""
