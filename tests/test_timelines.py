"""Timelines of versions, day by day and against SQL."""

from __future__ import annotations

import datetime as dt
import random

from compare import duck_rows, multiset_diff, spark_rows
from pyspark.sql import functions as F

from playledger.operators.timelines import timeline
from playledger.plans import catalogue_queries

DAY = dt.timedelta(days=1)


def test_every_day_has_its_version(spark):
    draw, first = random.Random(4), dt.date(2024, 2, 20)
    date = lambda: draw.choice([None, *[first + i * DAY for i in range(40)]])
    rows = [(draw.choice("abcdef"), i, draw.choice([None, 1, 2, 3]), date(), date()) for i in range(60)]
    versions = spark.createDataFrame(rows, "store_id string, version int, track int, s date, e date")
    got = timeline(versions, ["store_id"], "s", "e", [F.col("track"), F.col("version")], "version").collect()
    for key in "abcdef":
        usable = [row for row in rows if row[0] == key and row[3] and row[4] and row[3] <= row[4]]
        own = sorted((r for r in got if r.store_id == key), key=lambda r: r.VALID_FROM)
        days = [(r.VALID_FROM + i * DAY, r.version) for r in own for i in range((r.VALID_TO - r.VALID_FROM).days + 1)]
        day, expected = min(row[3] for row in usable), []
        while day <= max(row[4] for row in usable):
            valid = [(row[2] or 0, row[1]) for row in usable if row[3] <= day <= row[4]]
            expected.append((day, max(valid)[1] if valid else None))
            day += DAY
        assert days == expected
        assert all(a.version != b.version for a, b in zip(own, own[1:]))


def test_product_timelines(spark, medium_dir, medium_duck):
    df = catalogue_queries.product_timelines(spark, medium_dir)
    expected = duck_rows(medium_duck, catalogue_queries.PRODUCT_TIMELINES_SQL, df.columns)
    got = spark_rows(df)
    assert multiset_diff(got, expected)[:2] == (0, 0)
    assert any(row[4] is None for row in got)
