"""Reports sent again replace their earlier iterations; a stop anywhere changes nothing, whatever runs next."""

from __future__ import annotations

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from playledger.plans import daily, enriching, resent_reports
from playledger.session import scratch_path
from playledger.sources import generations, stages, tables


@pytest.fixture(scope="module")
def sent_again(spark, small_dir):
    """The first report, sent again as iteration 7 with its first 50 lines: old name, new name, file list, lines."""
    files = tables.read_table(spark, small_dir, "report_files").orderBy("file_name").limit(1)
    old = files.first().file_name
    new = old.rsplit("_v", 1)[0] + "_v7.csv"
    lines = tables.read_table(spark, small_dir, "report_lines").where((F.col("file_name") == old) & (F.col("line_no") <= 50))
    return old, new, *(df.withColumn("file_name", F.lit(new)) for df in (files, lines))


def stored(spark, output):
    return sorted(spark_rows(stages.read_validated(spark, daily.published_folders(spark, output).validated)), key=repr)


def test_replacement_survives_a_stop(spark, small_dir, sent_again, monkeypatch):
    output = scratch_path(spark, "resent")
    daily.run_daily_reports(spark, small_dir, output)
    before = stored(spark, output)
    old, new, *sent = sent_again
    lookups = enriching.lookup_tables(spark, small_dir)
    run = lambda: resent_reports.replace_resent_reports(spark, output, *sent, **lookups)

    # The job stops after each of its four writes, and before it publishes them.
    write = resent_reports.StoredTable.write
    for last in range(1, 5):
        written = []

        def stopping(table, rows, path):
            write(table, rows, path)
            written.append(path)
            if len(written) == last:
                raise RuntimeError("stopped")

        monkeypatch.setattr(resent_reports.StoredTable, "write", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            run()
        assert stored(spark, output) == before
    monkeypatch.undo()

    # A daily run that comes next stays in force; its rows carry a time of their own.
    later = enriching.default_run_timestamp(tables.read_table(spark, small_dir, "report_files")).replace(year=2030)
    daily.run_daily_reports(spark, small_dir, output, later)
    after = sorted(spark_rows(run()), key=repr)
    assert stored(spark, output) == after
    fact = stages.read_validated(spark, daily.published_folders(spark, output).validated)
    assert fact.where((F.col("FILE_NAME") != new) & (F.year("INSERT_TIMESTAMP") != 2030)).isEmpty()
    assert len([row for row in after if row[0] != new]) == len([row for row in before if row[0] != old])
    assert not any(row[0] == old for row in after) and any(row[0] == new for row in after)
    stage = stages.read_stage(spark, daily.published_folders(spark, output).stage)
    assert {r[0] for r in stage.select("FILE_NAME").distinct().collect()} == {r[0] for r in after}
    assert sorted(spark_rows(run()), key=repr) == after


def test_an_older_iteration_is_ignored_even_if_the_newest_has_no_useful_row(spark, small_dir, sent_again):
    output = scratch_path(spark, "resent")
    daily.run_daily_reports(spark, small_dir, output)
    old, new, files, lines = sent_again
    lookups = enriching.lookup_tables(spark, small_dir)
    # Made up: iteration 7 holds its header and one broken line only.
    resent_reports.replace_resent_reports(spark, output, files, lines.where("line_no <= 2").withColumn("line", F.lit("broken")), **lookups)
    third = old.rsplit("_v", 1)[0] + "_v3.csv"
    sent = [df.withColumn("file_name", F.lit(third)) for df in (files, lines)]
    after = resent_reports.replace_resent_reports(spark, output, *sent, **lookups)
    assert after.where(F.col("FILE_NAME").isin(old, new, third)).isEmpty()


def test_two_runs_at_once_are_noticed(spark):
    root = scratch_path(spark, "generations")
    none = generations.latest(spark, root)
    first = generations.publish(spark, root, "a", after=none)
    with pytest.raises(generations.StaleGenerationError):
        generations.publish(spark, root, "b", after=none)
    assert generations.latest(spark, root) == first == (1, "a")
