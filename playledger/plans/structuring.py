"""Structuring: delivered report files to the structured stage.

Per file: parse every data line with its layout, drop corrupt and unmeasured
lines, collapse exact repeats, rename to canonical columns, number the rows
1..N in a fixed total order and flag missing raw data and ingestion errors.

Plan shape (one read of the raw lines, one shuffle of line-sized rows):

1. scan + parse, with a line class: useful, unmeasured, corrupt, or not a data
   line (header, blank);
2. range-partition on (file, class, numbering order..., line number of
   non-useful lines).  That partitioning already satisfies the clustering the
   duplicate collapse needs, so dedup, sort and numbering share the exchange.
   A hot store id is split across ranges by the later order keys;
3. collapse repeats inside each range (counting copies), sort, record positions
   and materialise once as Parquet in the shared checkpoint folder;
4. from that materialisation: dense ids (see ``operators.ranking``), the stage rows,
   the quarantined corrupt lines and the per-file ingestion counts.  None of
   these reads the raw lines again.

The range partitioner samples its input once before the shuffle; that sample
pass is the only other read of the raw lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import quality, ranking
from playledger.operators.cleanse import CANONICAL_NAMES, canonical_columns
from playledger.operators.conform import enforce_schema
from playledger.schemas import STRUCTURED_STAGE_WITH_FILE
from playledger.session import materialise
from playledger.sources import reports, tables

#: Numbering order within a file: store id, age band, gender, store offer, plays,
#: listeners, then the other raw columns in current-layout order.
ROW_ID_ORDER = (
    "apple_identifier",
    "age_band",
    "gender",
    "subscription_type",
    "streams",
    "listeners",
    "report_date",
    "storefront_name",
    "subscription_mode",
    "action_type",
    "audio_format",
    "listeners_last_7_days",
    "streams_last_7_days",
)

# Line classes, in the order they sort within a file.
USEFUL, UNMEASURED, CORRUPT, NOT_DATA = 0, 1, 2, 3

_KEYS = ("file_name", "__class", *ROW_ID_ORDER, "__line")


@dataclass(frozen=True)
class StructuringResult:
    """Outputs of one structuring run, all derived from one materialisation."""

    stage: DataFrame  # structured stage rows
    corrupt_lines: DataFrame  # file_name, line_no, line
    summary: DataFrame  # FILE_NAME, RAW_DATA, INVALID_RAW_DATA, USEFUL_RAW_DATA, FINAL_RAW_DATA
    numbered_rows: DataFrame  # distinct useful raw rows with their ID_STRUCTURING


def classify_lines(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Every line of every listed file, parsed and given a line class."""
    parsed = reports.parse_tagged_lines(reports.tag_report_lines(report_files, report_lines))
    line_class = (
        F.when(~F.col("is_data_line"), F.lit(NOT_DATA))
        .when(F.col("corrupt_record").isNotNull(), F.lit(CORRUPT))
        .when(F.col("streams").isNull() | F.col("listeners").isNull(), F.lit(UNMEASURED))
        .otherwise(F.lit(USEFUL))
    )
    useful = F.col("__class") == F.lit(USEFUL)
    return parsed.withColumn("__class", line_class).select(
        "file_name",
        "__class",
        # Only useful rows keep their values; the others sort by line number.
        *[F.when(useful, F.col(c)).alias(c) for c in ROW_ID_ORDER],
        F.when(~useful, F.col("line_no")).alias("__line"),
        F.when(F.col("__class") == F.lit(CORRUPT), F.col("corrupt_record")).alias("corrupt_record"),
    )


def collapse_and_position(classified: DataFrame) -> DataFrame:
    """Range-partition, collapse exact repeats within each range, sort and record positions."""
    order = [F.col(c).asc_nulls_first() for c in _KEYS]
    collapsed = (
        classified.repartitionByRange(*order)
        .groupBy(*_KEYS)
        .agg(F.count(F.lit(1)).alias("__copies"), F.max("corrupt_record").alias("corrupt_record"))
    )
    return ranking.add_positions(collapsed.sortWithinPartitions(*order))


def _file_attributes(report_files: DataFrame) -> DataFrame:
    return report_files.select(
        "file_name",
        "report_id",
        "dsp_code",
        "distributor_code",
        (F.col("report_date") < F.lit(reports.CURRENT_LAYOUT_SINCE)).alias("is_legacy"),
    )


def structure_reports(report_files: DataFrame, report_lines: DataFrame) -> StructuringResult:
    """Run structuring over every listed file; positions are materialised once under ``spark.checkpoint.dir``."""
    positioned = materialise(
        collapse_and_position(classify_lines(report_files, report_lines)), "positions"
    )
    files = _file_attributes(report_files)
    canonical = positioned.join(files, "file_name").select(
        F.col("file_name").alias("FILE_NAME"),
        "__class",
        "__line",
        "__copies",
        "corrupt_record",
        ranking.POSITION,
        *[F.col(c).alias(f"__raw_{c}") for c in reports.RAW_COLUMNS if c not in CANONICAL_NAMES],
        *canonical_columns(),
        *quality.structuring_category_columns(F.col("is_legacy")),
    )
    useful = canonical.where(F.col("__class") == F.lit(USEFUL))
    numbered = ranking.ids_from_positions(useful, "FILE_NAME", "ID_STRUCTURING")
    stage = enforce_schema(numbered, STRUCTURED_STAGE_WITH_FILE)
    numbered_rows = numbered.select(
        F.col("FILE_NAME").alias("file_name"),
        *[
            (F.col(f"__raw_{c}") if c not in CANONICAL_NAMES else F.col(CANONICAL_NAMES[c])).alias(c)
            for c in reports.RAW_COLUMNS
        ],
        "ID_STRUCTURING",
    )
    corrupt = positioned.where(F.col("__class") == F.lit(CORRUPT)).select(
        "file_name", F.col("__line").alias("line_no"), F.col("corrupt_record").alias("line")
    )
    is_useful = F.col("__class") == F.lit(USEFUL)
    clean = is_useful & ~F.col("BLV_ERROR_MISSING_RAW_DATA") & ~F.col("BLV_ERROR_INGESTION_ERROR_RUNTIME")
    summary = canonical.groupBy("FILE_NAME").agg(
        F.coalesce(F.sum(F.when(F.col("__class") != F.lit(NOT_DATA), F.col("__copies"))), F.lit(0)).alias("RAW_DATA"),
        F.coalesce(F.sum(F.when(F.col("__class") == F.lit(CORRUPT), F.col("__copies"))), F.lit(0)).alias(
            "INVALID_RAW_DATA"
        ),
        F.count_if(is_useful).alias("USEFUL_RAW_DATA"),
        F.count_if(clean).alias("FINAL_RAW_DATA"),
    )
    return StructuringResult(stage=stage, corrupt_lines=corrupt, summary=summary, numbered_rows=numbered_rows)


def write_structuring(result: StructuringResult, output_dir: str) -> dict[str, str]:
    """Store the stage, the corrupt lines beside it and the JSON ingestion summary, replacing earlier ones."""
    paths = {
        "stage": f"{output_dir}/structured",
        "corrupt_lines": f"{output_dir}/corrupt_lines",
        "summary": f"{output_dir}/ingestion_summary",
    }
    result.stage.write.mode("overwrite").parquet(paths["stage"])
    result.corrupt_lines.write.mode("overwrite").parquet(paths["corrupt_lines"])
    result.summary.write.mode("overwrite").json(paths["summary"])
    return paths


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """The stored structured stage, read with its contract schema."""
    return spark.read.schema(STRUCTURED_STAGE_WITH_FILE).parquet(path)


def structure_tables(spark: SparkSession, tables_dir: str) -> StructuringResult:
    """Structuring over the report tables of a folder."""
    return structure_reports(
        tables.read_table(spark, tables_dir, "report_files"), tables.read_table(spark, tables_dir, "report_lines")
    )
