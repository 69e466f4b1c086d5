"""Sessions against a plain loop, distinct listeners against exact counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from playledger.operators.sessions import sessions
from playledger.plans import listener_queries, play_log_queries
from playledger.session import scratch_path

PAUSE = dt.timedelta(minutes=30)


def plain_sessions(rows):
    """(key, start, end, rows, weight) of rows (key, time, weight)."""
    events, found = defaultdict(list), []
    for key, time, weight in rows:
        events[key].append((time, weight))
    for key, own in events.items():
        last = None
        for time, weight in sorted(own, key=lambda event: event[0]):
            if last is None or time - last >= PAUSE:
                found.append([key, time, time, 0, 0])
            found[-1][2:] = [time, found[-1][3] + 1, found[-1][4] + weight]
            last = time
    return sorted(map(tuple, found), key=repr)


def test_sessions_of_made_up_events(spark):
    draw, start = random.Random(3), dt.datetime(2024, 1, 31, 22, 0)
    # Whole steps of ten minutes give equal times and pauses of exactly 30 minutes; one listener never stops.
    rows = [(draw.choice("abc"), start + dt.timedelta(minutes=10 * draw.randrange(400)), draw.randrange(5)) for _ in range(300)]
    rows += [("d", start + dt.timedelta(minutes=29 * i), 1) for i in range(200)]
    rows += [(None, start, 1), (None, start + PAUSE - dt.timedelta(microseconds=1), 2), (None, start + 2 * PAUSE, 3)]
    events = spark.createDataFrame(rows, "who string, at timestamp, weight long")
    got = sessions(events, ["who"], "at", {"n": F.lit(1), "weight": F.col("weight")})
    assert sorted((tuple(r) for r in got.select("who", "SESSION_START", "SESSION_END", "n", "weight").collect()), key=repr) == plain_sessions(rows)


def test_play_sessions(spark, small_dir):
    plays = play_log_queries.structure_play_logs(spark, small_dir)
    rows = [
        ((r.FKID_DSP, r.ID_CLIENT_IDENTIFIER), r.CLIENT_ACTION_TIMESTAMP_DSP, r.QUANTITY or 0)
        for r in plays.collect()
        if r.CLIENT_ACTION_TIMESTAMP_DSP and r.ID_CLIENT_IDENTIFIER not in (None, "42")
    ]
    got = listener_queries.play_sessions(spark, small_dir).collect()
    assert sorted((((r[0], r[1]), r[2], r[3], r[4], r[5]) for r in got), key=repr) == plain_sessions(rows)


def test_distinct_clients_from_stored_summaries(spark):
    # Made-up plays: versions 1 and 2 are one track; client 42 stands for none.
    versions = spark.createDataFrame([(1, "TRACK", 10, 90), (2, "TRACK", 10, 90), (3, "ALBUM", None, 90)], "pkid_dp_product long, ref_type string, id_track int, id_album int")
    plays = spark.range(120_000).select(
        F.expr("date_add(date'2024-01-29', cast(id % 10 as int))").alias("STREAM_DATE_DSP"),
        F.lit("spotify").alias("FKID_DSP"),
        F.expr("1 + id % 3").alias("FKID_DP_PRODUCT"),
        F.expr("if(id % 7 = 0, '42', string(id % 40009))").alias("ID_CLIENT_IDENTIFIER"),
    )
    path = scratch_path(spark, "clients")
    listener_queries.summarise_clients(plays, versions, path)
    assert spark.read.parquet(path).count() == 20
    got = listener_queries.clients_per_period(spark.read.parquet(path)).collect()
    exact = defaultdict(set)
    for r in plays.where("ID_CLIENT_IDENTIFIER <> '42'").collect():
        day, product = r.STREAM_DATE_DSP, ("ALBUM", 90) if r.FKID_DP_PRODUCT == 3 else ("TRACK", 10)
        for period, start in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            exact[(period, start, *product)].add(r.ID_CLIENT_IDENTIFIER)
    assert {(r.PERIOD, r.PERIOD_START, r.REF_TYPE, r.REF_ID) for r in got} == set(exact)
    for r in got:
        n = len(exact[r.PERIOD, r.PERIOD_START, r.REF_TYPE, r.REF_ID])
        assert abs(r.CLIENTS - n) <= 0.05 * n
