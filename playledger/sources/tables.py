"""Read the ingestion's input tables from a folder of Parquet datasets.

Every table is read lazily with ``spark.read.parquet``, so filters and column
selections of later steps reach the scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables that scale with the data volume.
GROWING_TABLES = (
    "report_files",
    "report_lines",
    "product_versions",
    "video_deliveries",
    "cms_assets",
    "cms_videos",
    "play_logs",
)
#: Tables of fixed size: dictionaries and the calendar.
FIXED_TABLES = ("mapping_entries", "date_dimension")
#: Lookup tables that the catalogue registers by name.
LOOKUP_TABLES = (
    "product_versions",
    "mapping_entries",
    "date_dimension",
    "video_deliveries",
    "cms_assets",
    "cms_videos",
)


def table_path(tables_dir: str, name: str) -> str:
    """Where a named table lives in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """Where a stream finds a named table, be it one file or a folder of files."""
    path = table_path(tables_dir, name)
    # A stream takes the path of a single file only as a pattern.
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, tables_dir: str, name: str, **options) -> DataFrame:
    """One input table as a stream of its files."""
    schema = read_table(spark, tables_dir, name).schema
    return spark.readStream.options(**options).schema(schema).parquet(stream_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a coarsely split input over the cluster before CPU-heavy per-row work.

    Large inputs already arrive in many splits and pass through unchanged; an
    input read as fewer splits than the cluster's parallelism (a single row
    group, say) is small by construction, so the extra exchange is cheap.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
