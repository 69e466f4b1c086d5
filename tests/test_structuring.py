"""Structuring queries compared with their independent SQL, plus the id invariants."""

from __future__ import annotations

import pytest
from compare import duck_rows, multiset_diff, spark_rows
from pyspark.sql import functions as F

from playledger.plans import report_queries, report_sql, structuring
from playledger.sources import reports

CASES = [
    ("report_scan", report_queries.report_scan, report_sql.PARSED_LINES_SQL),
    ("report_scan_legacy", report_queries.report_scan_legacy, report_sql.REPORT_SCAN_LEGACY_SQL),
    ("union_by_name", report_queries.union_by_name, report_sql.UNION_BY_NAME_SQL),
    ("drop_corrupt", report_queries.drop_corrupt, report_sql.DROP_CORRUPT_SQL),
    ("keep_measured_rows", report_queries.keep_measured_rows, report_sql.KEEP_MEASURED_ROWS_SQL),
    ("deduplicate_rows", report_queries.deduplicate_rows, report_sql.DEDUPLICATE_ROWS_SQL),
    ("canonical_projection", report_queries.canonical_projection, report_sql.CANONICAL_PROJECTION_SQL),
    ("check_mandatory", report_queries.check_mandatory, report_sql.CHECK_MANDATORY_SQL),
    ("check_positive", report_queries.check_positive, report_sql.CHECK_POSITIVE_SQL),
    ("sequential_row_id", report_queries.sequential_row_id, report_sql.SEQUENTIAL_ROW_ID_SQL),
    ("structure_report", report_queries.structure_report, report_sql.STRUCTURE_REPORT_SQL),
    ("stage_roundtrip", report_queries.stage_roundtrip, report_sql.STAGE_ROUNDTRIP_SQL),
    ("classify_structuring", report_queries.classify_structuring, report_sql.CLASSIFY_STRUCTURING_SQL),
    ("corrupt_lines", report_queries.corrupt_lines, report_sql.CORRUPT_LINES_SQL),
    ("raw_metrics", report_queries.raw_metrics, report_sql.RAW_METRICS_SQL),
    ("useful_metrics", report_queries.useful_metrics, report_sql.USEFUL_METRICS_SQL),
    ("final_metrics", report_queries.final_metrics, report_sql.FINAL_METRICS_SQL),
    ("ingestion_summary", report_queries.ingestion_summary, report_sql.INGESTION_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, small_duck, name, query, sql):
    df = query(spark, small_dir)
    got = spark_rows(df)
    expected = duck_rows(small_duck, sql, df.columns)
    only_got, only_expected, sample_got, sample_expected = multiset_diff(got, expected)
    assert (only_got, only_expected) == (0, 0), (sample_got, sample_expected)


def test_ids_do_not_depend_on_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = spark_rows(structuring.structure_tables(spark, small_dir).stage)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    many = spark_rows(structuring.structure_tables(spark, small_dir).stage)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(one, key=repr) == sorted(many, key=repr)


def test_ids_are_dense_per_file(spark, small_dir):
    stage = structuring.structure_tables(spark, small_dir).stage
    per_file = stage.groupBy("FILE_NAME").agg(
        F.min("ID_STRUCTURING").alias("low"),
        F.max("ID_STRUCTURING").alias("high"),
        F.count("*").alias("rows"),
        F.countDistinct("ID_STRUCTURING").alias("ids"),
    )
    for row in per_file.collect():
        assert row.low == 1 and row.high == row.rows == row.ids


def test_no_file_is_gathered_in_one_partition(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/report_files.parquet")
    lines = spark.read.parquet(f"{small_dir}/report_lines.parquet")
    plan = structuring.collapse_and_position(structuring.classify_lines(files, lines))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in text
    # One range shuffle of line rows; a coarse input may first be spread round-robin.
    assert text.count("rangepartitioning") == 1 and "hashpartitioning" not in text


def test_corruption_does_not_depend_on_selected_columns(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/report_files.parquet")
    lines = spark.read.parquet(f"{small_dir}/report_lines.parquet")
    scan = reports.report_scan(files, lines)
    narrow = scan.where(F.col("corrupt_record").isNotNull()).select("line_no").count()
    wide = sum(1 for row in scan.collect() if row.corrupt_record is not None)
    assert narrow == wide > 0


def test_ids_when_offsets_are_joined_by_shuffle(spark, small_dir):
    # A large offsets table is joined by shuffle; the ids must not change.
    sent = sorted(spark_rows(structuring.structure_tables(spark, small_dir).stage), key=repr)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(spark_rows(structuring.structure_tables(spark, small_dir).stage), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sent == shuffled
