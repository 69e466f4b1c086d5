"""Listener queries: how people listen, and how many of them a track reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.sessions import sessions
from playledger.plans import play_log_queries
from playledger.plans.usage_queries import referenced_products
from playledger.session import scratch_path
from playledger.sources import tables

#: The pseudonym that stands for a missing client id.
NO_CLIENT = "42"
PRODUCT = ["FKID_DSP", "REF_TYPE", "REF_ID"]
#: Size of a distinct-count summary as a power of two: a standard error of 0.8 %.
SUMMARY_SIZE = 14


def with_client(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("ID_CLIENT_IDENTIFIER") != NO_CLIENT)


def listening_sessions(plays: DataFrame) -> DataFrame:
    """Sessions of each listener of a store, over structured plays; a pause of 30 minutes ends one."""
    timed = with_client(plays).where(F.col("CLIENT_ACTION_TIMESTAMP_DSP").isNotNull())
    totals = {
        "ROWS": F.lit(1).cast("bigint"),
        "PLAYS": F.coalesce("QUANTITY", F.lit(0)).cast("bigint"),
        "SECONDS": F.coalesce("STREAM_PLAY_LENGTH", F.lit(0)).cast("decimal(22,8)"),
    }
    found = sessions(timed, ["FKID_DSP", "ID_CLIENT_IDENTIFIER"], "CLIENT_ACTION_TIMESTAMP_DSP", totals)
    return found.withColumn("SECONDS", F.col("SECONDS").cast("decimal(32,8)"))


def play_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long, and how much, do people play in one sitting?"""
    return listening_sessions(play_log_queries.structure_play_logs(spark, tables_dir))


def summarise_clients(accepted: DataFrame, versions: DataFrame, path: str) -> None:
    """Store one summary of the clients per day, store and track or album, replacing those under ``path``."""
    daily = with_client(accepted).groupBy("STREAM_DATE_DSP", "FKID_DSP", "FKID_DP_PRODUCT")
    per_version = daily.agg(F.hll_sketch_agg("ID_CLIENT_IDENTIFIER", SUMMARY_SIZE).alias("__clients"))
    per_product = per_version.join(referenced_products(versions), "FKID_DP_PRODUCT").groupBy("STREAM_DATE_DSP", *PRODUCT)
    per_product.agg(F.hll_union_agg("__clients").alias("CLIENTS")).write.mode("overwrite").parquet(path)


def clients_per_period(summaries: DataFrame) -> DataFrame:
    """Estimated different clients per day, week (from Monday) and month, from stored daily summaries alone."""
    day = F.col("STREAM_DATE_DSP")
    starts = {"day": day, "week": F.trunc(day, "week"), "month": F.trunc(day, "month")}
    periods = F.array(*[F.struct(F.lit(name).alias("PERIOD"), start.alias("PERIOD_START")) for name, start in starts.items()])
    dated = summaries.select("*", F.inline(periods))
    united = dated.groupBy("PERIOD", "PERIOD_START", *PRODUCT).agg(F.hll_union_agg("CLIENTS").alias("__clients"))
    return united.select("PERIOD", "PERIOD_START", *PRODUCT, F.hll_sketch_estimate("__clients").cast("double").alias("CLIENTS"))


def unique_clients(spark: SparkSession, tables_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """How many different listeners did each track or album reach per day, week and month?"""
    path = summaries_dir or scratch_path(spark, "daily_clients")
    fact = play_log_queries.enrich_play_logs(spark, tables_dir).where(~F.col("BLV_ERROR"))
    summarise_clients(fact, tables.read_table(spark, tables_dir, "product_versions"), path)
    return clients_per_period(spark.read.parquet(path))
