"""Stored stages: attempt 0 replaces the validated dataset, attempt n replaces exactly attempt n."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from playledger.plans import daily
from playledger.schemas import VALIDATED_FACT
from playledger.session import scratch_path
from playledger.sources import stages


def _rows(spark, attempt, *flags):
    # Made-up fact rows: one per flag, keyed by position.
    base = {f.name: None for f in VALIDATED_FACT.fields}
    data = [
        {**base, "FILE_NAME": "f", "ID_STRUCTURING": i, "BLV_ERROR": flag, "RETRY_NUMBER": attempt,
         "INSERT_TIMESTAMP": dt.datetime(2024, 1, 1)}
        for i, flag in enumerate(flags)
    ]
    return spark.createDataFrame(data, VALIDATED_FACT)


def test_attempts_replace_only_themselves(spark):
    path = scratch_path(spark, "validated")
    stages.write_validated(_rows(spark, 0, True, True), path, 0)
    stages.write_validated(_rows(spark, 1, False, True), path, 1)
    stages.write_validated(_rows(spark, 1, False, True), path, 1)  # a rerun appends nothing
    assert stages.read_validated(spark, path).where("RETRY_NUMBER = 1").count() == 2
    stages.write_validated(_rows(spark, 1, False), path, 1)  # the rerun has no rejects left
    stored = stages.read_validated(spark, path)
    assert sorted((r.RETRY_NUMBER, r.BLV_ERROR) for r in stored.collect()) == [(0, True), (0, True), (1, False)]
    assert dict(stored.dtypes)["BLV_ERROR"] == "boolean" and dict(stored.dtypes)["RETRY_NUMBER"] == "bigint"
    current = daily.current_fact_rows(stored)
    assert sorted((r.ID_STRUCTURING, r.RETRY_NUMBER) for r in current.collect()) == [(0, 1), (1, 0)]
    stages.write_validated(_rows(spark, 0, False), path, 0)  # a new first attempt replaces everything
    assert [(r.RETRY_NUMBER, r.BLV_ERROR) for r in stages.read_validated(spark, path).collect()] == [(0, False)]


def test_stage_round_trip_keeps_types(spark):
    path = scratch_path(spark, "stage")
    row = {"FILE_NAME": "f", "ID_REPORT": 7, "BLV_ERROR_MISSING_RAW_DATA": False,
           "BLV_MESSAGES_MISSING_RAW_DATA": [], "ID_STRUCTURING": 1}
    from playledger.schemas import STRUCTURED_STAGE_WITH_FILE

    full = {f.name: row.get(f.name) for f in STRUCTURED_STAGE_WITH_FILE.fields}
    stages.write_stage(spark.createDataFrame([full], STRUCTURED_STAGE_WITH_FILE), path)
    back = stages.read_stage(spark, path, attempt=0)
    assert back.columns[-1] == "RETRY_NUMBER" and back.where(F.col("RETRY_NUMBER") == 0).count() == 1
    assert dict(back.dtypes)["ID_REPORT"] == "bigint"


def test_rows_of_another_attempt_stop_the_write(spark):
    with pytest.raises(Exception, match="not of attempt 1"):
        stages.write_validated(_rows(spark, 2, True), scratch_path(spark, "validated"), 1)


def test_daily_run_restarts_clean_after_a_stop_between_its_stages(spark, small_dir, monkeypatch):
    output = scratch_path(spark, "restarted")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    monkeypatch.setattr(daily.stages, "write_validated", stop)
    with pytest.raises(RuntimeError):
        daily.run_daily_reports(spark, small_dir, output)
    monkeypatch.undo()
    restarted = spark_rows(daily.run_daily_reports(spark, small_dir, output))
    whole = spark_rows(daily.run_daily_reports(spark, small_dir, scratch_path(spark, "whole")))
    assert sorted(restarted, key=repr) == sorted(whole, key=repr)


def test_partitions_added_after_registration_are_found(spark):
    from playledger.sources import catalog

    path = scratch_path(spark, "partitioned")
    rows = spark.range(5).withColumn("day", F.lit(1))
    rows.write.partitionBy("day").parquet(path)
    database = "partition_discovery"
    catalog.ensure_database(spark, database, scratch_path(spark, database))
    assert catalog.register_table(spark, database, "plays", path)
    spark.range(3).withColumn("day", F.lit(2)).write.mode("append").partitionBy("day").parquet(path)
    assert not catalog.register_table(spark, database, "plays", path)
    assert spark.table(f"{database}.plays").count() == 8
    spark.sql(f"DROP TABLE {database}.plays")
    spark.sql(f"DROP DATABASE {database}")
