"""Reports that a store sends again: their rows replace those of earlier iterations.

Parquet folders have no row deletes, so the stored outputs are copied into a new
generation, without the replaced rows and with the new ones, and published
together.  A stop before that changes nothing.  Keep one set of run folders per
period: the cost is that of one copy of its rows, while only the files sent again
are structured and enriched.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.operators.ranking import top_per_group
from playledger.plans import enriching, structuring
from playledger.plans.daily import RunFolders
from playledger.schemas import STRUCTURED_STAGE_WITH_FILE, VALIDATED_FACT, ddl
from playledger.session import materialise
from playledger.sources import generations, stages

#: The end of a file name that counts the deliveries of one report.
ITERATION = r"_v([0-9]+)\.csv$"


@dataclass(frozen=True)
class StoredTable:
    """One stored output of the daily run."""

    schema: StructType
    file_column: str = "FILE_NAME"
    format: str = "parquet"
    partitions: tuple[str, ...] = ()

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).format(self.format).load(path)

    def write(self, rows: DataFrame, path: str) -> None:
        rows.select(*self.schema.fieldNames()).write.format(self.format).partitionBy(*self.partitions).save(path)


#: The outputs of the daily run, by the name of their folder in ``RunFolders``.
STORED_TABLES = {
    "stage": StoredTable(STRUCTURED_STAGE_WITH_FILE),
    "corrupt_lines": StoredTable(ddl("file_name string, line_no bigint, line string"), "file_name"),
    "summary": StoredTable(
        ddl("FILE_NAME string, RAW_DATA bigint, INVALID_RAW_DATA bigint, USEFUL_RAW_DATA bigint, FINAL_RAW_DATA bigint"), format="json"
    ),
    "validated": StoredTable(VALIDATED_FACT, partitions=stages.PARTITION_COLUMNS),
}


def _report(file_name: Column) -> Column:
    return F.regexp_replace(file_name, ITERATION, "")


def _iteration(file_name: Column) -> Column:
    return F.regexp_extract(file_name, ITERATION, 1).try_cast("int")


def replace_resent_reports(
    spark: SparkSession,
    output_dir: str,
    report_files: DataFrame,
    report_lines: DataFrame,
    versions: DataFrame,
    entries: DataFrame,
    dates: DataFrame,
    run_timestamp: dt.datetime | None = None,
) -> DataFrame:
    """Process files that were sent again and let them replace the earlier iterations of their reports.

    ``output_dir`` is that of the daily run; ``report_files`` and
    ``report_lines`` hold the new files only.  Of several iterations of a report
    the highest counts; one below the stored iteration is ignored.  Rows of other
    reports stay as they are.  Running the job again changes nothing.  Returns the
    stored validated dataset.
    """
    before = generations.latest(spark, output_dir)
    if before.folder is None:
        raise ValueError(f"{output_dir} has no stored daily run")
    stored = RunFolders(before.folder)
    name = F.col("file_name")
    sent = report_files.withColumns({"__report": _report(name), "__iteration": _iteration(name)})
    sent = top_per_group(sent, ["__report"], [F.desc("__iteration"), F.desc("file_name")])
    # The summary also lists files without a useful row.
    known_files = STORED_TABLES["summary"].read(spark, stored.summary).select(F.col("FILE_NAME").alias("__stored"))
    newer = (_report(F.col("__stored")) == F.col("__report")) & (_iteration(F.col("__stored")) > F.col("__iteration"))
    files = materialise(sent.join(known_files, newer, "left_anti"), "resent_files")

    lines = report_lines.join(files.select("file_name"), "file_name", "left_semi")
    result = structuring.structure_reports(files.select(*report_files.columns), lines)
    pairs, newest_arrival = enriching.file_overview(files)
    stage = materialise(result.stage, "resent_stage")
    fact = enriching.enrich_report(stage, versions, entries, dates, run_timestamp or newest_arrival, pairs=pairs)
    new_rows = {"stage": stage, "corrupt_lines": result.corrupt_lines, "summary": result.summary, "validated": fact}

    new = RunFolders(generations.new_folder(output_dir))
    for key, table in STORED_TABLES.items():
        same_report = _report(F.col(table.file_column)) == F.col("__report")
        others = table.read(spark, getattr(stored, key)).join(files.select("__report"), same_report, "left_anti")
        table.write(others.unionByName(new_rows[key].select(*table.schema.fieldNames())), getattr(new, key))
    generations.publish(spark, output_dir, new.root, after=before)
    return stages.read_validated(spark, new.validated)
