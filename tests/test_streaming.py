"""The report stream yields the batch structured stage, and a restart repeats nothing."""

from __future__ import annotations

from compare import spark_rows

from playledger.plans import report_queries
from playledger.session import scratch_path
from playledger.sources import tables
from playledger.streaming import report_stream


def test_stream_equals_batch(spark, small_dir):
    streamed = spark_rows(report_stream.report_file_stream(spark, small_dir))
    batch = spark_rows(report_queries.structure_report(spark, small_dir))
    assert sorted(streamed, key=repr) == sorted(batch, key=repr)


def test_restarted_stream_repeats_no_file(spark, small_dir):
    output = scratch_path(spark, "report_stream")
    lines = lambda: tables.read_table(spark, small_dir, "report_lines")
    for _ in range(2):
        query = report_stream.start_report_stream(spark, small_dir, lines, output, "report_files.parquet")
        query.awaitTermination()
    stage = report_stream.read_streamed_stage(spark, output)
    assert stage.count() == stage.select("FILE_NAME", "ID_STRUCTURING").distinct().count() > 0


def test_lines_that_land_late_are_not_lost(spark, small_dir, tmp_path):
    files = tables.read_table(spark, small_dir, "report_files").orderBy("file_name").limit(6)
    lines = tables.read_table(spark, small_dir, "report_lines").join(files.select("file_name"), "file_name", "left_semi")
    names = sorted(r.file_name for r in files.collect())
    listing, landed, output = str(tmp_path / "files"), str(tmp_path / "lines"), str(tmp_path / "out")
    read_lines = lambda: spark.read.parquet(landed)

    def run():
        report_stream.start_report_stream(spark, listing, read_lines, output, "*.parquet").awaitTermination()
        return {r.FILE_NAME for r in report_stream.read_streamed_stage(spark, output).select("FILE_NAME").distinct().collect()}

    # All files are listed at first, but two have no lines yet and one lacks its second line.
    late = lines["file_name"].isin(names[:2]) | ((lines["file_name"] == names[2]) & (lines["line_no"] == 2))
    files.write.parquet(listing)
    lines.where(~late).write.parquet(landed)
    assert not run() & set(names[:3])
    lines.where(late).write.mode("append").parquet(landed)
    run()
    run()
    streamed = spark_rows(report_stream.read_streamed_stage(spark, output))
    from playledger.plans import structuring

    batch = spark_rows(structuring.structure_reports(files, lines).stage)
    assert sorted(streamed, key=repr) == sorted(batch, key=repr) and streamed


def test_the_end_of_a_file_may_land_late(spark, small_dir, tmp_path):
    from playledger.plans import structuring

    files = tables.read_table(spark, small_dir, "report_files").orderBy("file_name").limit(2)
    lines = tables.read_table(spark, small_dir, "report_lines").join(files.select("file_name"), "file_name", "left_semi")
    name = min(r.file_name for r in files.collect())
    listing, landed, output = str(tmp_path / "files"), str(tmp_path / "lines"), str(tmp_path / "out")
    late = (lines["file_name"] == name) & (lines["line_no"] > 5)
    files.write.parquet(listing)
    for part in (lines.where(~late), lines.where(late)):
        part.write.mode("append").parquet(landed)
        report_stream.start_report_stream(spark, listing, lambda: spark.read.parquet(landed), output, "*.parquet").awaitTermination()
    batch = structuring.structure_reports(files, lines)
    streamed = spark_rows(report_stream.read_streamed_stage(spark, output))
    assert sorted(streamed, key=repr) == sorted(spark_rows(batch.stage), key=repr) and streamed
    summary = report_stream.without_replaced(spark.read.json(f"{output}/ingestion_summary"), output)
    assert sorted(spark_rows(summary.select(batch.summary.columns)), key=repr) == sorted(spark_rows(batch.summary), key=repr)


def test_delivered_files_read_like_the_lines_table(spark, small_dir, tmp_path):
    from playledger.plans import structuring
    from playledger.sources import reports

    files = spark.read.parquet(f"{small_dir}/report_files.parquet").where("dsp_code = 'apple-music-demo'")
    lines = spark.read.parquet(f"{small_dir}/report_lines.parquet").join(files.select("file_name"), "file_name")
    # Write the table's lines back out as delivered text files, one per report.
    for name in [r.file_name for r in files.select("file_name").collect()]:
        rows = lines.where(lines.file_name == name).orderBy("line_no").collect()
        (tmp_path / name).write_text("\n".join(r.line for r in rows) + "\n", encoding="utf-8")
    delivered = reports.read_delivered_lines(spark, str(tmp_path))
    listed = reports.files_from_names(delivered, "apple-music-demo", "label-main")
    got = {r.file_name: r for r in listed.collect()}
    for row in files.collect():
        assert got[row.file_name].report_date == row.report_date
        if row.report_id.isdigit():
            assert got[row.file_name].report_id == row.report_id
    from_text = structuring.structure_reports(listed, delivered.drop("received_at")).stage
    from_table = structuring.structure_reports(listed, lines).stage
    assert sorted(spark_rows(from_text), key=repr) == sorted(spark_rows(from_table), key=repr)


def test_landed_text_files_stream_like_a_batch(spark, small_dir, tmp_path):
    from playledger.plans import structuring
    from playledger.session import scratch_path
    from playledger.sources import reports

    landing = tmp_path / "landing"
    landing.mkdir()
    files = spark.read.parquet(f"{small_dir}/report_files.parquet").where("dsp_code = 'apple-music-demo'")
    lines = spark.read.parquet(f"{small_dir}/report_lines.parquet").join(files.select("file_name"), "file_name")
    for name in [r.file_name for r in files.select("file_name").collect()]:
        rows = lines.where(lines.file_name == name).orderBy("line_no").collect()
        (landing / name).write_text("\n".join(r.line for r in rows) + "\n", encoding="utf-8")
    output = scratch_path(spark, "landed")
    for _ in range(2):  # a restart over the same landing folder repeats nothing
        query = report_stream.start_delivered_file_stream(spark, str(landing), output, "apple-music-demo", "label-main")
        query.awaitTermination()
    streamed = spark_rows(report_stream.read_streamed_stage(spark, output))
    delivered = reports.read_delivered_lines(spark, str(landing))
    listed = reports.files_from_names(delivered, "apple-music-demo", "label-main")
    batch = spark_rows(structuring.structure_reports(listed, delivered.drop("received_at")).stage)
    assert sorted(streamed, key=repr) == sorted(batch, key=repr) and streamed


def test_large_delivered_files_are_read_in_splits(spark, tmp_path):
    from playledger.sources import reports

    # Made-up lines of two files, one with Windows line ends and an empty line.
    texts = {"streams_20240101_1_v1.csv": [f"line {n}" for n in range(1, 3001)], "streams_20240101_2_v1.csv": ["a", "", "b"]}
    (tmp_path / "streams_20240101_1_v1.csv").write_text("\n".join(texts["streams_20240101_1_v1.csv"]))
    (tmp_path / "streams_20240101_2_v1.csv").write_bytes(b"a\r\n\r\nb\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert reports.delivered_lines(spark.read, str(tmp_path)).select("__split").distinct().count() > 3
        got = reports.read_delivered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == [
        (name, n, line) for name, lines in sorted(texts.items()) for n, line in enumerate(lines, 1)
    ]


def test_tables_stored_as_folders_stream_like_a_batch(spark, small_dir, tmp_path):
    for name in ("report_files", "report_lines"):
        tables.read_table(spark, small_dir, name).repartition(3).write.parquet(tables.table_path(str(tmp_path), name))
    streamed = spark_rows(report_stream.report_file_stream(spark, str(tmp_path)))
    batch = spark_rows(report_queries.structure_report(spark, small_dir))
    assert sorted(streamed, key=repr) == sorted(batch, key=repr) and streamed
