"""Usage per track: what labels and artists look at once the facts are accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.plans import enrichment_queries, play_log_queries
from playledger.session import materialise
from playledger.sources import tables

CHART = ["STREAM_DATE_DSP", "FKID_DSP", "FKID_STREAM_COUNTRY", "REF_TYPE"]


def referenced_products(versions: DataFrame) -> DataFrame:
    """The track or album that each product version stands for."""
    is_album = F.col("ref_type") == "ALBUM"
    return versions.select(
        F.col("pkid_dp_product").alias("FKID_DP_PRODUCT"),
        F.col("ref_type").alias("REF_TYPE"),
        F.when(is_album, F.col("id_album")).otherwise(F.col("id_track")).alias("REF_ID"),
    )


def daily_usage(accepted: DataFrame, versions: DataFrame) -> DataFrame:
    """Plays per day, store, country and track or album, with those of the week before and the chart rank.

    Fact rows are summed per product version before they meet the catalogue.
    The versions of one track count together, and ties share a rank.
    """
    per_version = accepted.groupBy("STREAM_DATE_DSP", "FKID_DSP", "FKID_STREAM_COUNTRY", "FKID_DP_PRODUCT").agg(
        F.coalesce(F.sum("QUANTITY"), F.lit(0)).alias("__plays")
    )
    usage = per_version.join(referenced_products(versions), "FKID_DP_PRODUCT").groupBy(*CHART, "REF_ID").agg(F.sum("__plays").alias("PLAYS"))
    usage = materialise(usage, "daily_usage")
    week_before = (
        Window.partitionBy("FKID_DSP", "FKID_STREAM_COUNTRY", "REF_TYPE", "REF_ID")
        .orderBy(F.unix_date("STREAM_DATE_DSP"))
        .rangeBetween(-7, -1)
    )
    # A rank is one more than the rows with more plays.  Only the different numbers of plays of a chart are sorted.
    level = F.struct(*CHART, "PLAYS").alias("__level")
    above = Window.partitionBy(*[f"__level.{name}" for name in CHART]).orderBy(F.desc("__level.PLAYS")).rowsBetween(Window.unboundedPreceding, -1)
    levels = usage.groupBy(level).agg(F.count(F.lit(1)).alias("__rows"))
    ranks = levels.select("__level", (1 + F.coalesce(F.sum("__rows").over(above), F.lit(0))).alias("CHART_RANK"))
    recent = usage.select("*", level, F.coalesce(F.sum("PLAYS").over(week_before), F.lit(0)).cast("bigint").alias("PLAYS_PRIOR_7_DAYS"))
    return recent.join(ranks, "__level").select(*CHART, "REF_ID", "PLAYS", "PLAYS_PRIOR_7_DAYS", "CHART_RANK")


def track_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage over the accepted rows of the report fact and the play-level fact."""
    columns = ["STREAM_DATE_DSP", "FKID_DSP", "FKID_STREAM_COUNTRY", "FKID_DP_PRODUCT", "QUANTITY"]
    facts = [enrichment_queries.enriched_rows(spark, tables_dir), play_log_queries.enrich_play_logs(spark, tables_dir)]
    reports, plays = [fact.where(~F.col("BLV_ERROR")).select(*columns) for fact in facts]
    return daily_usage(reports.unionByName(plays), tables.read_table(spark, tables_dir, "product_versions"))
