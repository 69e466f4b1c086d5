"""Stored stages: the structured stage, the validated fact and the match snapshot.

* The structured stage is replaced on every structuring run and read back with
  its contract schema, stamped with attempt 0.
* The validated fact is one dataset partitioned by ``BLV_ERROR`` then
  ``RETRY_NUMBER``.  Attempt 0 replaces the whole dataset; attempt n replaces
  exactly attempt n (both its accepted and its rejected part) and keeps every
  other attempt, so re-running an attempt never appends duplicates.
* The match snapshot is replaced in both data and columns.

Reads always pass the contract schema, so partition columns come back as
boolean and 64-bit integer rather than as inferred text or 32-bit values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.schemas import STRUCTURED_STAGE_WITH_FILE, VALIDATED_FACT

PARTITION_COLUMNS = ("BLV_ERROR", "RETRY_NUMBER")


def write_stage(stage: DataFrame, path: str) -> None:
    """Replace the stored structured stage."""
    stage.write.mode("overwrite").parquet(path)


def read_stage(spark: SparkSession, path: str, attempt: int = 0) -> DataFrame:
    """The stored structured stage with its contract types, stamped with an attempt number."""
    return spark.read.schema(STRUCTURED_STAGE_WITH_FILE).parquet(path).withColumn(
        "RETRY_NUMBER", F.lit(attempt).cast("bigint")
    )


def write_validated(fact: DataFrame, path: str, attempt: int) -> None:
    """Store one attempt of a validated fact; a row of another attempt stops the write.

    Attempt 0 overwrites the dataset.  A later attempt empties its own accepted
    and rejected part, then fills them.  If it stops in between, its rows are
    missing until it runs again, but rows of two runs never stand side by side.
    """
    number = F.col("RETRY_NUMBER")
    other = F.raise_error(F.lit(f"a row is not of attempt {attempt}")).cast("bigint")
    rows = fact.withColumn("RETRY_NUMBER", F.when(number == F.lit(attempt), number).otherwise(other))
    if attempt == 0:
        replace_partitioned(rows, path)
        return
    empty = fact.sparkSession.createDataFrame([], fact.drop(*PARTITION_COLUMNS).schema)
    for flag in ("true", "false"):
        empty.write.mode("overwrite").parquet(f"{path}/BLV_ERROR={flag}/RETRY_NUMBER={attempt}")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def replace_partitioned(fact: DataFrame, path: str) -> None:
    """Replace a whole validated dataset, with all its attempts."""
    fact.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(path)


def read_validated(spark: SparkSession, path: str, schema: StructType = VALIDATED_FACT) -> DataFrame:
    """A validated dataset with its contract types and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_snapshot(matches: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace the match snapshot, data and columns."""
    matches.write.mode("overwrite").option("overwriteSchema", "true").format(format).save(path)


def read_snapshot(spark: SparkSession, path: str, schema=None, format: str = "parquet") -> DataFrame:
    """The stored match snapshot, read with its schema when given."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
