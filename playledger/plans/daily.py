"""The daily job: structure and enrich every listed report file, retry rejects, report outcomes.

Each run stores its outputs in a folder of its own and publishes them together
(see ``sources.generations``):

* ``structured``         the structured stage
* ``corrupt_lines``      quarantined malformed lines
* ``ingestion_summary``  one JSON record per file
* ``validated``          the validated fact, partitioned by ``BLV_ERROR`` then
                         ``RETRY_NUMBER``; attempt n is added to it later, and
                         replaces only attempt n

Restarts: a run that stops leaves the earlier outputs in force, and the default
run timestamp is derived from the inputs (the newest arrival time), so a run that
is started again with the same inputs ends with exactly the stages of one
uninterrupted run.  Executor loss inside a run is absorbed by Spark's task
retries; the row-id materialisation sits in the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.id_sets import id_set, rows_in, rows_not_in
from playledger.plans import enriching, structuring
from playledger.schemas import dictionary_fields, VALIDATED_FACT
from playledger.session import materialise
from playledger.sources import generations, stages, tables

KEYS = ("FILE_NAME", "ID_STRUCTURING")


@dataclass(frozen=True)
class RunFolders:
    """Where one run keeps its stages."""

    root: str

    @property
    def stage(self) -> str:
        return f"{self.root}/structured"

    @property
    def corrupt_lines(self) -> str:
        return f"{self.root}/corrupt_lines"

    @property
    def summary(self) -> str:
        return f"{self.root}/ingestion_summary"

    @property
    def validated(self) -> str:
        return f"{self.root}/validated"


def published_folders(spark: SparkSession, output_dir: str) -> RunFolders:
    """The stages in force under the output folder of the daily run."""
    folder = generations.latest(spark, output_dir).folder
    if folder is None:
        raise ValueError(f"{output_dir} has no stored daily run")
    return RunFolders(folder)


def run_daily_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    run_timestamp: dt.datetime | None = None,
) -> DataFrame:
    """Structure and enrich every listed file, store all stages, return the stored validated dataset."""
    before = generations.latest(spark, output_dir)
    folders = RunFolders(generations.new_folder(output_dir))
    files = tables.read_table(spark, tables_dir, "report_files")
    lines = tables.read_table(spark, tables_dir, "report_lines")
    lookups = enriching.lookup_tables(spark, tables_dir)
    pairs, newest_arrival = enriching.file_overview(files)
    # Fail before writing anything when a used dictionary repeats a value or the calendar repeats a day.
    enriching.check_lookups(lookups["entries"], lookups["dates"], pairs)
    run_timestamp = run_timestamp or newest_arrival
    structuring.write_structuring(structuring.structure_reports(files, lines), folders.root)
    stage = stages.read_stage(spark, folders.stage, attempt=0)
    fact = enriching.enrich_report(
        stage,
        lookups["versions"],
        lookups["entries"],
        lookups["dates"],
        run_timestamp,
        attempt=0,
        pairs=pairs,
        lookups_checked=True,
    )
    stages.write_validated(fact, folders.validated, attempt=0)
    generations.publish(spark, output_dir, folders.root, after=before)
    return stages.read_validated(spark, folders.validated)


def _keys_first(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*keys, *[c for c in rows.columns if c not in keys])


def retry_selection(stage: DataFrame, validated: DataFrame, attempt: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """Structured rows rejected in attempt ``attempt - 1``, stamped with ``attempt``.

    The filter on the two partition columns prunes the validated dataset to
    the rejected part of the previous attempt.  Its ids are sent to the stage,
    whose rows don't move.
    """
    previous = validated.where((F.col("RETRY_NUMBER") == F.lit(attempt - 1)) & F.col("BLV_ERROR"))
    selected = rows_in(stage.drop("RETRY_NUMBER"), id_set(previous, keys), keys)
    return _keys_first(selected, keys).withColumn("RETRY_NUMBER", F.lit(attempt).cast("bigint"))


def attempt_timestamp(validated: DataFrame, attempt: int) -> dt.datetime | None:
    """The run timestamp of a stored attempt."""
    return validated.where(F.col("RETRY_NUMBER") == F.lit(attempt)).agg(F.max("INSERT_TIMESTAMP")).first()[0]


def retry_rejects(
    spark: SparkSession,
    folders: RunFolders,
    versions: DataFrame,
    entries: DataFrame,
    dates: DataFrame,
    attempt: int,
    run_timestamp: dt.datetime | None = None,
    pairs: set[tuple[str | None, str | None]] | None = None,
) -> DataFrame:
    """Re-enrich the previous attempt's rejects against current lookups and store them as ``attempt``.

    The selection is materialised first, so the write of attempt n never
    reads the dataset it replaces.  Without a ``run_timestamp`` the rows get
    that of the previous attempt.  Returns attempt n as stored.
    """
    if attempt < 1:
        raise ValueError("retries start at attempt 1")
    stage = stages.read_stage(spark, folders.stage)
    validated = stages.read_validated(spark, folders.validated)
    run_timestamp = run_timestamp or attempt_timestamp(validated, attempt - 1)
    selected = retry_selection(stage, validated, attempt)
    selected = materialise(selected, "retry_selection")
    fact = enriching.enrich_report(
        selected, versions, entries, dates, run_timestamp, attempt=attempt, pairs=pairs
    )
    stages.write_validated(fact, folders.validated, attempt)
    return stages.read_validated(spark, folders.validated).where(F.col("RETRY_NUMBER") == F.lit(attempt))


def current_fact_rows(validated: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each structured row from its highest stored attempt.

    Every attempt holds a row once, so a row is current unless a later attempt
    has its key.  The ids of later attempts are sent to the rows, which don't move.
    """
    number = F.col("RETRY_NUMBER")
    attempts = sorted(r[0] for r in validated.select(number).distinct().collect())
    current = validated.where(number == F.lit(attempts[-1])) if attempts else validated
    for attempt in attempts[:-1]:
        later = id_set(validated.where(number > F.lit(attempt)), keys)
        current = current.unionByName(rows_not_in(validated.where(number == F.lit(attempt)), later, keys))
    return _keys_first(current, keys)


def acceptance_summary(fact: DataFrame) -> DataFrame:
    """Per file and outcome (ACCEPTED or the reject category): rows and plays (null plays as 0)."""
    outcome = F.when(~F.col("BLV_ERROR"), F.lit("ACCEPTED")).otherwise(F.col("BLV_ERROR_CATEGORY"))
    return fact.groupBy("FILE_NAME", outcome.alias("OUTCOME")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.coalesce(F.sum("QUANTITY"), F.lit(0)).cast("bigint").alias("PLAYS"),
    )


def unmapped_label_counts(fact: DataFrame) -> DataFrame:
    """Labels that found no key, with the rows and plays they block, per store and field.

    One pass: each row is exploded into its unmapped (field, label) pairs,
    then counted with map-side partial aggregation.
    """
    none = F.array().cast("array<struct<field:string,label:string>>")
    pairs = F.concat(
        *[
            F.when(
                F.col(f"FKID_{x}").isNull(),
                F.array(F.struct(F.lit(x).alias("field"), F.col(f"{x}_DSP").cast("string").alias("label"))),
            ).otherwise(none)
            for x in dictionary_fields(VALIDATED_FACT)
        ]
    )
    exploded = fact.select("FKID_DSP", "QUANTITY", F.explode(pairs).alias("__pair"))
    return exploded.groupBy(
        "FKID_DSP", F.col("__pair.field").alias("FIELD"), F.col("__pair.label").alias("LABEL")
    ).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.coalesce(F.sum("QUANTITY"), F.lit(0)).cast("bigint").alias("PLAYS"),
    )
