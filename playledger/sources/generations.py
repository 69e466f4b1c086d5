"""Stored outputs that change as a whole.

Parquet folders can't be replaced in one step.  So every run fills a folder of its
own, a generation, and then publishes it by appending one file to the list of
published generations.  A stop before that leaves the earlier generation in force,
and what the stopped run wrote is never read.  Old generations stay for the storage's
retention policy.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from playledger.schemas import ddl

PUBLISHED = ddl("number bigint, folder string")


class Generation(NamedTuple):
    """A published generation; number 0 without a folder stands for none."""

    number: int
    folder: str | None


class StaleGenerationError(RuntimeError):
    """Another run has published since this one read the stored outputs."""


def latest(spark: SparkSession, root: str) -> Generation:
    """The generation in force under ``root``."""
    try:
        published = spark.read.schema(PUBLISHED).parquet(f"{root}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Generation(0, None)
    newest = published.orderBy(published.number.desc(), "folder").first()
    return Generation(*newest) if newest else Generation(0, None)


def new_folder(root: str) -> str:
    """A fresh folder for the outputs of one run."""
    return f"{root}/generations/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, folder: str, after: Generation) -> Generation:
    """Put the outputs in ``folder`` in force, unless another run has published since ``after``."""
    if latest(spark, root) != after:
        raise StaleGenerationError(f"{root} has changed since generation {after.number}; run the job again")
    generation = Generation(after.number + 1, folder)
    spark.createDataFrame([generation], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return generation
