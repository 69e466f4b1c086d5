"""Structure report files continuously as they arrive.

The file list (``report_files``) is the stream.  Each micro-batch structures the
listed files whose lines have all landed, with the same code as the batch job;
the others wait for a later batch or run.  A file that has got more lines since
it was structured is structured again, and its new rows replace the earlier
ones when the output is read.  A file's
rows and row ids depend only on that file's own lines, so the stream yields
the same structured stage as one batch run, whatever the arrival order.

Progress lives in the stream's checkpoint folder.  Each batch writes its stage
rows, corrupt lines and summary into a folder named by the batch id with
overwrite semantics, so a batch replayed after a failure replaces its own
output instead of appending a second copy: a restarted stream neither loses
nor repeats a file.

``start_delivered_file_stream`` does the same over a landing folder of
delivered text files: each new file is complete when it lands, and its file list
entry is derived from its name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playledger.plans import structuring
from playledger.schemas import STRUCTURED_STAGE_WITH_FILE, ddl
from playledger.session import materialise, scratch_path
from playledger.sources import reports, tables


#: The file list as delivered: one row per report file.
REPORT_FILES = ddl(
    """
    file_name string, report_id string, report_iteration int, dsp_code string, distributor_code string,
    report_date date, received_at timestamp
    """
)


#: A batch's file list as stored: the files and the number of the batch that listed them.
LISTED = ddl(
    """
    file_name string, report_id string, report_iteration int, dsp_code string, distributor_code string,
    report_date date, received_at timestamp, batch int
    """
)
#: The files that each batch has structured, with the number of lines that each had.
STRUCTURED_FILES = ddl("file_name string, lines long, batch int")


def _complete_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Names and line counts of the given files whose lines are numbered from 1 without a gap."""
    own = lines.join(files.select("file_name"), "file_name", "left_semi")
    counts = own.groupBy("file_name").agg(F.max("line_no").alias("last"), F.count_distinct("line_no").alias("lines"))
    return counts.where(F.col("last") == F.col("lines")).select("file_name", "lines")


def structure_waiting_files(spark: SparkSession, read_lines: Callable[[], DataFrame], output_dir: str, batch: int) -> None:
    """Structure every listed file that has no gap and more lines than any other batch has structured.

    The end of a file can land late, so files already structured are counted again.
    Files with a gap go on waiting.  The batch's output is always
    replaced, and its files are recorded last, so it can be stopped anywhere
    and run again.
    """
    listed = spark.read.schema(LISTED).parquet(f"{output_dir}/listed")
    done = spark.read.schema(STRUCTURED_FILES).parquet(f"{output_dir}/structured_files").where(F.col("batch") != batch)
    before = done.groupBy("file_name").agg(F.coalesce(F.max("lines"), F.lit(0)).alias("before"))
    files = listed.drop("batch").dropDuplicates(["file_name"])
    lines = read_lines()
    counted = files.join(_complete_files(lines, files), "file_name").join(before, "file_name", "left")
    ready = materialise(counted.where("before is null or lines > before").drop("before"), "ready_files")
    result = structuring.structure_reports(ready.drop("lines"), lines.join(ready.select("file_name"), "file_name", "left_semi"))
    folder = f"batch={batch}"
    result.stage.write.mode("overwrite").parquet(f"{output_dir}/structured/{folder}")
    result.corrupt_lines.write.mode("overwrite").parquet(f"{output_dir}/corrupt_lines/{folder}")
    result.summary.write.mode("overwrite").json(f"{output_dir}/ingestion_summary/{folder}")
    ready.select("file_name", "lines").write.mode("overwrite").parquet(f"{output_dir}/structured_files/{folder}")


def _batch_writer(read_lines: Callable[[], DataFrame], output_dir: str):
    def write_batch(files: DataFrame, batch_id: int) -> None:
        files.write.mode("overwrite").parquet(f"{output_dir}/listed/batch={batch_id}")
        structure_waiting_files(files.sparkSession, read_lines, output_dir, batch_id)

    return write_batch


def _catch_up(spark: SparkSession, read_lines: Callable[[], DataFrame], output_dir: str) -> None:
    """Before a stream starts: structure files that earlier runs listed and whose lines have come since.

    Such batches are numbered downwards from -2; -1 stands for the start.
    """
    for table, schema in (("listed", LISTED), ("structured_files", STRUCTURED_FILES)):
        empty = spark.createDataFrame([], schema).drop("batch")
        empty.write.mode("ignore").parquet(f"{output_dir}/{table}/batch=-1")
    if spark.read.schema(LISTED).parquet(f"{output_dir}/listed").isEmpty():
        return
    runs = spark.read.schema(STRUCTURED_FILES).parquet(f"{output_dir}/structured_files").agg(F.min("batch")).first()[0]
    structure_waiting_files(spark, read_lines, output_dir, min(runs or -1, -1) - 1)


def start_report_stream(
    spark: SparkSession,
    files_dir: str,
    read_lines: Callable[[], DataFrame],
    output_dir: str,
    files_pattern: str = "report_files*",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start structuring the report files listed under ``files_dir`` into ``output_dir``.

    ``read_lines`` opens the lines table.  It is called in every batch, so lines
    that land after the start are seen.

    ``available_now`` processes everything listed so far and stops; otherwise
    the stream polls for newly listed files every minute.
    """
    _catch_up(spark, read_lines, output_dir)
    reader = spark.readStream.schema(REPORT_FILES).option("pathGlobFilter", files_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(files_dir)
    writer = files.writeStream.foreachBatch(_batch_writer(read_lines, output_dir)).option(
        "checkpointLocation", f"{output_dir}/_progress"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def without_replaced(rows: DataFrame, output_dir: str) -> DataFrame:
    """Rows of one of the stream's outputs, without those of files that a later batch has structured again.

    ``rows`` has the file name and the batch, as read from the output's folder.
    """
    try:
        done = rows.sparkSession.read.schema(STRUCTURED_FILES).parquet(f"{output_dir}/structured_files")
    except AnalysisException as error:
        # Streams of delivered text files see each file once and keep no such list.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    latest = done.groupBy(F.col("file_name").alias("__file")).agg(F.max(F.struct("lines", "batch"))["batch"].alias("__batch"))
    joined = rows.join(latest, F.col("file_name") == F.col("__file"), "left")
    return joined.where("__batch is null or __batch = batch").drop("__file", "__batch")


def read_streamed_stage(spark: SparkSession, output_dir: str) -> DataFrame:
    """The structured stage written by the stream, in stage column order, with the latest rows of each file."""
    schema = StructType([*STRUCTURED_STAGE_WITH_FILE.fields, STRUCTURED_FILES["batch"]])
    stage = without_replaced(spark.read.schema(schema).parquet(f"{output_dir}/structured"), output_dir)
    return stage.select(*STRUCTURED_STAGE_WITH_FILE.fieldNames())


def report_file_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stream over every file listed in a tables folder until caught up; return the stage."""
    output_dir = output_dir or scratch_path(spark, "report_stream")
    read_lines = lambda: tables.read_table(spark, tables_dir, "report_lines")
    listing = tables.stream_path(tables_dir, "report_files")
    query = start_report_stream(spark, listing, read_lines, output_dir, files_pattern="*")
    query.awaitTermination()
    return read_streamed_stage(spark, output_dir)


def _delivered_batch_writer(output_dir: str, dsp_code: str, distributor_code: str | None):
    def write_batch(delivered: DataFrame, batch_id: int) -> None:
        lines = reports.number_delivered_lines(delivered)
        files = reports.files_from_names(lines, dsp_code, distributor_code)
        result = structuring.structure_reports(files, lines.drop("received_at"))
        folder = f"batch={batch_id}"
        result.stage.write.mode("overwrite").parquet(f"{output_dir}/structured/{folder}")
        result.corrupt_lines.write.mode("overwrite").parquet(f"{output_dir}/corrupt_lines/{folder}")
        result.summary.write.mode("overwrite").json(f"{output_dir}/ingestion_summary/{folder}")

    return write_batch


def start_delivered_file_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    dsp_code: str,
    distributor_code: str | None,
    pattern: str = "streams_*.csv",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Structure delivered report text files as they land in a folder.

    A file is landed whole (written elsewhere, then moved in), so each new
    file is complete when the stream sees it; its lines are read with it.
    Progress and per-batch output behave as in ``start_report_stream``.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reports.delivered_lines(reader, landing_dir, pattern).writeStream.foreachBatch(_delivered_batch_writer(output_dir, dsp_code, distributor_code)).option(
        "checkpointLocation", f"{output_dir}/_progress"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
