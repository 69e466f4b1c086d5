"""Monitoring queries: how each run went, to steer catalogue and dictionary fixes.

* ``off_date_rows``            per report file, structured rows dated away from the file's report date; such rows
                               need the catalogue version of their own date, and a wide spread flags a bad delivery.
* ``matcher_hit_rates``        per store and matcher, the plays each matcher resolved in the play-level fact, and
                               their share of the store's plays; a drop points at catalogue gaps.
* ``play_acceptance_summary``  per store, report and outcome, rows and plays of the play-level fact.
* ``missing_products``         per store id without a product, the reason and the rows and plays it blocks.
* ``label_suggestions``        per label that a store's dictionary lacks, the entry spelled most like it.

All are aggregations with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.operators import dictionaries, gaps, matching, suggestions
from playledger.plans import matching_queries, play_log_queries, play_logs, structuring
from playledger.plans.report_sql import STRUCTURED_CTE
from playledger.sources import tables


def off_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report file: structured rows, those dated away from the report date, and the date range."""
    stage = structuring.structure_tables(spark, tables_dir).stage
    files = tables.read_table(spark, tables_dir, "report_files").select(
        F.col("file_name").alias("FILE_NAME"), F.col("report_date").alias("REPORT_DATE")
    )
    dated = stage.select("FILE_NAME", "STREAM_DATE_DSP").join(files, "FILE_NAME")
    off = F.col("STREAM_DATE_DSP") != F.col("REPORT_DATE")
    return dated.groupBy("FILE_NAME", "REPORT_DATE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(off).alias("OFF_DATE_ROWS"),
        F.min("STREAM_DATE_DSP").alias("EARLIEST_DATE"),
        F.max("STREAM_DATE_DSP").alias("LATEST_DATE"),
    )


def matcher_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and winning matcher (null: no product): plays, quantity and share of the store's plays."""
    found = play_log_queries.play_products(spark, tables_dir)
    counts = found.groupBy("FKID_DSP", "MATCHING_ALGORITHM").agg(
        F.count(F.lit(1)).alias("PLAYS"), F.coalesce(F.sum("QUANTITY"), F.lit(0)).cast("bigint").alias("QUANTITY")
    )
    store_total = F.sum("PLAYS").over(Window.partitionBy("FKID_DSP"))
    return counts.withColumn("SHARE", F.round(F.col("PLAYS") / store_total, 6))


def play_acceptance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, report and outcome (ACCEPTED or the reject category): rows and quantity of plays."""
    fact = play_log_queries.enrich_play_logs(spark, tables_dir)
    outcome = F.when(~F.col("BLV_ERROR"), F.lit("ACCEPTED")).otherwise(F.col("BLV_ERROR_CATEGORY"))
    return fact.groupBy("FKID_DSP", "ID_REPORT", outcome.alias("OUTCOME")).agg(
        F.count(F.lit(1)).alias("ROWS"), F.coalesce(F.sum("QUANTITY"), F.lit(0)).cast("bigint").alias("PLAYS")
    )


def label_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of reports and play logs without a dictionary entry, with the nearest entry of any store."""
    reports = suggestions.exact_labels(structuring.structure_tables(spark, tables_dir).stage, dictionaries.REPORT_BINDINGS)
    plays = suggestions.exact_labels(play_log_queries.structure_play_logs(spark, tables_dir), play_logs.PLAY_BINDINGS)
    return suggestions.suggest_entries(reports.union(plays).distinct(), tables.read_table(spark, tables_dir, "mapping_entries"))


def missing_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ids of reports and play logs that found no product, with the reason and what they block."""
    versions = tables.read_table(spark, tables_dir, "product_versions")
    reports = matching.attach_products(structuring.structure_tables(spark, tables_dir).stage, versions)
    columns = ["FKID_DISTRIBUTOR", "FKID_DSP", "TRACK_STORE_ID_DSP", "STREAM_DATE_DSP", "QUANTITY"]
    unmatched = [
        rows.where(F.col("FKID_DP_PRODUCT").isNull()).select(*columns)
        for rows in (reports, play_log_queries.play_products(spark, tables_dir))
    ]
    return gaps.missing_products(unmatched[0].unionByName(unmatched[1]), versions)


# Independent SQL (DuckDB).

OFF_DATE_ROWS_SQL = f"""
WITH {STRUCTURED_CTE}
SELECT s.FILE_NAME, f.report_date AS REPORT_DATE, count(*)::BIGINT AS ROWS,
       count(CASE WHEN s.STREAM_DATE_DSP <> f.report_date THEN 1 END)::BIGINT AS OFF_DATE_ROWS,
       min(s.STREAM_DATE_DSP) AS EARLIEST_DATE, max(s.STREAM_DATE_DSP) AS LATEST_DATE
FROM structured s JOIN report_files f ON f.file_name = s.FILE_NAME
GROUP BY s.FILE_NAME, f.report_date
"""

MISSING_PRODUCTS_SQL = f"""
WITH attached AS ({matching_queries.ATTACH_PRODUCTS_SQL}), {STRUCTURED_CTE}, {play_log_queries.PLAY_PRODUCTS_CTE},
unmatched AS (
    SELECT s.FKID_DISTRIBUTOR AS distributor, s.FKID_DSP AS dsp, s.TRACK_STORE_ID_DSP AS id, s.STREAM_DATE_DSP AS day,
           s.QUANTITY AS quantity
    FROM structured s JOIN attached a USING (FILE_NAME, ID_STRUCTURING) WHERE a.FKID_DP_PRODUCT IS NULL
    UNION ALL
    SELECT distributor_code, dsp_code, track_store_id, stream_date, quantity
    FROM coded ANTI JOIN winners USING (report_id, play_no)
), probes AS (SELECT DISTINCT dsp, id, day FROM unmatched),
judged AS (
    SELECT p.dsp, p.id, p.day,
           CASE WHEN p.id IS NULL THEN 'NO_STORE_ID'
                WHEN count(v.store) = 0 THEN 'UNKNOWN'
                WHEN count_if(v.ref_type = 'TRACK') = 0 THEN 'NOT_A_TRACK'
                WHEN NOT bool_or(v.ref_type = 'TRACK' AND coalesce(v.is_deleted = false, false)) THEN 'DELETED'
                WHEN NOT bool_or(v.ref_type = 'TRACK' AND coalesce(v.is_deleted = false AND p.day BETWEEN
                                 v.start_date_validity AND v.end_date_validity, false)) THEN 'NOT_VALID'
                ELSE 'NOT_ROUTED' END AS reason
    FROM probes p LEFT JOIN store_ids v ON v.store = p.dsp AND v.store_id = p.id
    GROUP BY p.dsp, p.id, p.day
)
SELECT u.distributor AS FKID_DISTRIBUTOR, u.dsp AS FKID_DSP, u.id AS TRACK_STORE_ID_DSP, j.reason AS REASON,
       count(*)::BIGINT AS ROWS, coalesce(sum(u.quantity), 0)::BIGINT AS PLAYS, min(u.day) AS FIRST_DATE, max(u.day) AS LAST_DATE
FROM unmatched u JOIN judged j ON j.dsp IS NOT DISTINCT FROM u.dsp AND j.id IS NOT DISTINCT FROM u.id
 AND j.day IS NOT DISTINCT FROM u.day
GROUP BY ALL
"""
