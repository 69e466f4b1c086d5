"""Hourly plays per store and recording, counted while play logs arrive.

The stream's state holds every play seen, so that a play delivered again, however
late, is not counted twice; no watermark ends that memory, since no play may be left
out for coming late.  The state is kept on the executors' disks and in the stream's
checkpoint.  Each micro-batch adds its counts in a folder of its own and replaces it
when it runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.identifiers import normalise_isrc
from playledger.schemas import ddl
from playledger.session import scratch_path
from playledger.sources import tables

HOURLY_PLAYS = ddl("HOUR timestamp, FKID_DSP string, ISRC string, ROWS bigint, PLAYS bigint")
KEYS = HOURLY_PLAYS.fieldNames()[:3]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def count_plays(plays: DataFrame) -> DataFrame:
    """Rows and plays per hour (UTC), store and recording code; missing ones form groups of their own."""
    return plays.groupBy(
        F.date_trunc("hour", "client_action_timestamp").alias("HOUR"),
        F.col("dsp_code").alias("FKID_DSP"),
        normalise_isrc(F.col("isrc")).alias("ISRC"),
    ).agg(F.count(F.lit(1)).alias("ROWS"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("PLAYS"))


def start_play_stream(plays: DataFrame, output_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start counting the plays of a streaming DataFrame into ``output_dir``.

    ``available_now`` processes what has arrived so far and stops; otherwise the
    stream looks for new logs every minute.
    """

    def add_counts(new_plays: DataFrame, batch: int) -> None:
        count_plays(new_plays).write.mode("overwrite").parquet(f"{output_dir}/hourly/batch={batch}")

    writer = plays.dropDuplicates().writeStream.foreachBatch(add_counts).option("checkpointLocation", f"{output_dir}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = plays.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def hourly_plays(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts up to now; they can be read while the stream runs."""
    added = spark.read.schema(HOURLY_PLAYS).parquet(f"{output_dir}/hourly")
    return added.groupBy(*KEYS).agg(F.sum("ROWS").alias("ROWS"), F.sum("PLAYS").alias("PLAYS"))


def play_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream all play logs of a tables folder and return the hourly counts."""
    output_dir = output_dir or scratch_path(spark, "play_stream")
    start_play_stream(tables.stream_table(spark, tables_dir, "play_logs"), output_dir).awaitTermination()
    return hourly_plays(spark, output_dir)


# Independent SQL (DuckDB).

PLAY_STREAM_SQL = """
SELECT date_trunc('hour', client_action_timestamp) AS HOUR, dsp_code AS FKID_DSP,
       CASE WHEN length(isrc) = 12
            THEN concat_ws('-', substr(isrc, 1, 2), substr(isrc, 3, 3), substr(isrc, 6, 2), substr(isrc, 8, 5)) ELSE isrc END AS ISRC,
       count(*) AS ROWS, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS PLAYS
FROM (SELECT DISTINCT * FROM play_logs)
GROUP BY ALL
"""
