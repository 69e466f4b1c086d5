"""Report queries: each takes a session and a tables folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls for the structuring
side of the ingestion; every one reads ``report_files`` and ``report_lines``
from the folder.  Queries that store a stage write it to a fresh folder under
the shared checkpoint location (or ``output_dir``) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.checks import gather, null_check, positive_check
from playledger.operators import cleanse, conform, reconcile
from playledger.plans import structuring
from playledger.schemas import STRUCTURED_STAGE
from playledger.session import scratch_path
from playledger.sources import reports, stages, tables


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_table(spark, tables_dir, "report_files"), tables.read_table(spark, tables_dir, "report_lines")


def report_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line parsed with its file's layout; malformed lines kept as corrupt records."""
    return reports.report_scan(*_inputs(spark, tables_dir))


def report_scan_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of legacy-layout files under the legacy column names."""
    return reports.report_scan_legacy(*_inputs(spark, tables_dir))


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy and current-layout lines stacked by column name."""
    files, lines = _inputs(spark, tables_dir)
    stacked = reconcile.union_by_name(
        reports.report_scan_legacy(files, lines), reports.report_scan_current(files, lines)
    )
    return stacked.select(
        "file_name", "line_no", "report_date", "apple_identifier", "storefront_name",
        "membership_type", "membership_mode", "subscription_type", "subscription_mode",
        "action_type", "gender", "age_band", "audio_format", "listeners", "streams",
        "listeners_last_7_days", "streams_last_7_days", "corrupt_record",
    )


def drop_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanly parsed lines without the corrupt-record column."""
    return cleanse.drop_corrupt(report_scan(spark, tables_dir))


def keep_measured_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines that carry both a play count and a listener count."""
    return cleanse.keep_measured_rows(drop_corrupt(spark, tables_dir))


def deduplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (file, 13 raw columns) of the measured rows."""
    return cleanse.deduplicate_rows(keep_measured_rows(spark, tables_dir))


def canonical_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured rows stamped with report id, store and distributor, under canonical names."""
    files, lines = _inputs(spark, tables_dir)
    parsed = reports.parse_report_lines(files, lines)
    return cleanse.canonical_projection(cleanse.keep_measured_rows(cleanse.drop_corrupt(parsed)))


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows conformed to the structured-stage contract (row id and rejects absent, so null)."""
    return conform.enforce_schema(canonical_projection(spark, tables_dir), STRUCTURED_STAGE)


def check_mandatory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean line, one message per null mandatory raw field, in field order."""
    files, lines = _inputs(spark, tables_dir)
    clean = cleanse.drop_corrupt(reports.parse_report_lines(files, lines))
    mode_message = F.when(
        F.col("subscription_mode").isNull(),
        F.when(F.col("is_legacy"), F.lit("Column Membership Mode is null")).otherwise(
            F.lit("Column Subscription Mode is null")
        ),
    )
    checks = [
        null_check("report_date", "Report Date"),
        null_check("apple_identifier", "Apple Identifier"),
        mode_message,
        null_check("streams", "Streams"),
        null_check("listeners", "Listeners"),
    ]
    return clean.select("file_name", "line_no", gather(checks).alias("MESSAGES"))


def check_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measured line, a message when its play count is zero or negative."""
    measured = keep_measured_rows(spark, tables_dir)
    return measured.select("file_name", "line_no", positive_check("streams").alias("QUANTITY_MESSAGE"))


def sequential_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct measured rows numbered 1..N per file in the fixed total order."""
    rows = structuring.structure_tables(spark, tables_dir).numbered_rows
    return rows.select("file_name", *reports.RAW_COLUMNS, "ID_STRUCTURING")


def structure_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run structuring, store stage, corrupt lines and summary, and return the stored stage."""
    output_dir = output_dir or scratch_path(spark, "structuring")
    paths = structuring.write_structuring(structuring.structure_tables(spark, tables_dir), output_dir)
    return structuring.read_stage(spark, paths["stage"])


def stage_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the structured stage, read it back with its types and attempt number 0."""
    output_dir = output_dir or scratch_path(spark, "stage")
    stages.write_stage(structuring.structure_tables(spark, tables_dir).stage, output_dir)
    return stages.read_stage(spark, output_dir, attempt=0)


def corrupt_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantined corrupt lines, stored beside the structured stage and read back."""
    output_dir = output_dir or scratch_path(spark, "structuring")
    paths = structuring.write_structuring(structuring.structure_tables(spark, tables_dir), output_dir)
    return spark.read.schema("file_name string, line_no bigint, line string").parquet(paths["corrupt_lines"])


def classify_structuring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two structuring reject categories of every structured row."""
    stage = structuring.structure_tables(spark, tables_dir).stage
    return stage.select(
        "FILE_NAME",
        "ID_STRUCTURING",
        "BLV_ERROR_MISSING_RAW_DATA",
        "BLV_MESSAGES_MISSING_RAW_DATA",
        "BLV_ERROR_INGESTION_ERROR_RUNTIME",
        "BLV_MESSAGES_INGESTION_ERROR_RUNTIME",
    )


def raw_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: data lines read and corrupt lines, in one scan with map-side partial counts."""
    files, lines = _inputs(spark, tables_dir)
    parsed = reports.parse_tagged_lines(reports.tag_report_lines(files, lines))
    return parsed.groupBy(F.col("file_name").alias("FILE_NAME")).agg(
        F.count_if(F.col("is_data_line")).alias("RAW_DATA"),
        F.count_if(F.col("is_data_line") & F.col("corrupt_record").isNotNull()).alias("INVALID_RAW_DATA"),
    )


def useful_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows left after dropping corrupt lines, unmeasured rows and exact repeats."""
    summary = structuring.structure_tables(spark, tables_dir).summary
    return summary.select("FILE_NAME", "USEFUL_RAW_DATA")


def final_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: structured rows flagged in neither structuring category."""
    summary = structuring.structure_tables(spark, tables_dir).summary
    return summary.select("FILE_NAME", "FINAL_RAW_DATA")


def ingestion_summary(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per file: lines read, corrupt lines, useful rows and clean rows; saved as JSON and read back."""
    output_dir = output_dir or scratch_path(spark, "structuring")
    paths = structuring.write_structuring(structuring.structure_tables(spark, tables_dir), output_dir)
    schema = "FILE_NAME string, RAW_DATA bigint, INVALID_RAW_DATA bigint, USEFUL_RAW_DATA bigint, FINAL_RAW_DATA bigint"
    return spark.read.schema(schema).json(paths["summary"])
