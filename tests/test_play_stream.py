"""Hourly counts while plays arrive: in many batches, with repeats far apart, over a restart."""

from __future__ import annotations

from compare import duck_rows, multiset_diff, spark_rows

from playledger.session import scratch_path
from playledger.sources import tables
from playledger.streaming import play_counts


def test_counts_equal_those_over_the_whole_table(spark, small_dir, small_duck):
    landing, output = scratch_path(spark, "landing"), scratch_path(spark, "counts")
    plays = tables.read_table(spark, small_dir, "play_logs")
    first, second = plays.randomSplit([0.5, 0.5], seed=1)

    def run():
        stream = tables.stream_table(spark, landing, "play_logs", maxFilesPerTrigger=2)
        play_counts.start_play_stream(stream, output).awaitTermination()
        return spark_rows(play_counts.hourly_plays(spark, output))

    path = tables.table_path(landing, "play_logs")
    first.repartition(4).write.parquet(path)
    assert sum(row[3] for row in run()) == first.distinct().count()
    # A second run goes on where the first ended; a part of the plays is delivered again.
    second.repartition(2).write.mode("append").parquet(path)
    first.limit(200).write.mode("append").parquet(path)
    got = run()
    expected = duck_rows(small_duck, play_counts.PLAY_STREAM_SQL, play_counts.HOURLY_PLAYS.fieldNames())
    assert multiset_diff(got, expected)[:2] == (0, 0)
    # A run without new logs changes nothing, and a whole table can be streamed at once.
    assert sorted(run(), key=repr) == sorted(got, key=repr) == sorted(spark_rows(play_counts.play_stream(spark, small_dir)), key=repr)
