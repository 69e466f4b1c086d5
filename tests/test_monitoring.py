"""Monitoring queries: the report-side one against independent SQL, the play-side ones by invariants."""

from __future__ import annotations

from compare import duck_rows, multiset_diff, spark_rows
from pyspark.sql import functions as F

from playledger.plans import monitoring_queries as mq
from playledger.plans import play_log_queries


def test_off_date_rows(spark, medium_dir, medium_duck):
    df = mq.off_date_rows(spark, medium_dir)
    got = spark_rows(df)
    expected = duck_rows(medium_duck, mq.OFF_DATE_ROWS_SQL, df.columns)
    assert multiset_diff(got, expected)[:2] == (0, 0)
    assert any(row[3] > 0 for row in got)


def test_play_summaries_add_up(spark, small_dir):
    plays = play_log_queries.structure_play_logs(spark, small_dir).count()
    rates = mq.matcher_hit_rates(spark, small_dir)
    assert rates.agg(F.sum("PLAYS")).first()[0] == plays
    for row in rates.groupBy("FKID_DSP").agg(F.sum("SHARE").alias("s")).collect():
        assert abs(row.s - 1) < 1e-4
    summary = mq.play_acceptance_summary(spark, small_dir)
    assert summary.agg(F.sum("ROWS")).first()[0] == plays


def test_missing_products(spark, small_dir, small_duck):
    df = mq.missing_products(spark, small_dir)
    got = spark_rows(df)
    expected = duck_rows(small_duck, mq.MISSING_PRODUCTS_SQL, df.columns)
    assert multiset_diff(got, expected)[:2] == (0, 0)
    assert {"NO_STORE_ID", "UNKNOWN", "NOT_VALID", "NOT_ROUTED"} <= {row[3] for row in got}
