"""Plan checks: no Python evaluation, no cartesian or nested-loop joins, and fact rows never in one partition."""

from __future__ import annotations

import pytest

from playledger.plans import (
    catalogue_queries,
    enriching,
    enrichment_queries,
    matching_queries,
    monitoring_queries,
    play_log_queries,
    report_queries,
    structuring,
)
from playledger.session import scratch_path
from playledger.sources import stages

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [
    report_queries.report_scan,
    report_queries.sequential_row_id,
    enrichment_queries.acceptance_summary,
    enrichment_queries.unmapped_label_counts,
    enrichment_queries.dictionary_contains,
    enrichment_queries.dictionary_fallback,
    matching_queries.match_cascade,
    matching_queries.video_track_cascade,
    catalogue_queries.overlapping_versions,
    play_log_queries.enrich_play_logs,
    monitoring_queries.matcher_hit_rates,
]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cartesian_nodes(spark, small_dir, query):
    plan = executed_plan(query(spark, small_dir))
    assert not [node for node in FORBIDDEN if node in plan]


def test_enrichment_shuffles_fact_rows_once(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/report_files.parquet")
    lines = spark.read.parquet(f"{small_dir}/report_lines.parquet")
    output = scratch_path(spark, "plan-check")
    structuring.write_structuring(structuring.structure_reports(files, lines), output)
    stage = stages.read_stage(spark, f"{output}/structured")
    lookups = enriching.lookup_tables(spark, small_dir)
    fact = enriching.enrich_report(stage, lookups["versions"], lookups["entries"], lookups["dates"],
                                   pairs=enriching.file_store_pairs(files))
    # Without size-based broadcasts every join shows as a shuffle, so the count below is exact.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SinglePartition" not in plan
    # One join moves fact rows: the product join-back, whose two sides (facts and hits) meet on the probe key.
    assert plan.count("hashpartitioning(__key") == 2


def test_small_match_tables_are_broadcast(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/report_files.parquet")
    lines = spark.read.parquet(f"{small_dir}/report_lines.parquet")
    output = scratch_path(spark, "plan-check")
    structuring.write_structuring(structuring.structure_reports(files, lines), output)
    stage = stages.read_stage(spark, f"{output}/structured")
    lookups = enriching.lookup_tables(spark, small_dir)
    fact = enriching.enrich_report(stage, lookups["versions"], lookups["entries"], lookups["dates"],
                                   pairs=enriching.file_store_pairs(files))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(__key" not in plan


def test_play_logs_are_scanned_once_for_all_matchers(spark, small_dir):
    # The distinct probes are stored, so the plan that matches them no longer reads the logs.
    files = matching_queries.match_cascade(spark, small_dir).inputFiles()
    assert files and not [f for f in files if "play_logs" in f]


def test_label_checks_need_no_catalogue(spark, small_dir, tmp_path):
    for name in ("report_files", "report_lines", "mapping_entries", "date_dimension"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    for query in (enrichment_queries.check_unmapped, enrichment_queries.fill_undefined, enrichment_queries.unmapped_label_counts):
        assert query(spark, str(tmp_path)).count()


FILTERED = [
    report_queries.keep_measured_rows,
    report_queries.check_positive,
    report_queries.deduplicate_rows,
    report_queries.enforce_schema,
    report_queries.canonical_projection,
    report_queries.drop_corrupt,
    report_queries.check_mandatory,
]


@pytest.mark.parametrize("query", FILTERED, ids=[q.__name__ for q in FILTERED])
def test_filters_on_parsed_lines_do_not_repeat_the_parse(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(line") == 1
