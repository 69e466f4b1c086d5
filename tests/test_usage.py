"""Daily usage: versions of a track count together, the week before is summed by calendar days, ties share a rank."""

from __future__ import annotations

import datetime as dt

from playledger.plans import usage_queries


def test_daily_usage(spark):
    # Made-up products and plays.
    versions = spark.createDataFrame(
        [(1, "TRACK", 10, 90), (2, "TRACK", 10, 90), (3, "TRACK", 11, 90), (4, "ALBUM", None, 90), (5, "TRACK", None, None)],
        "pkid_dp_product long, ref_type string, id_track int, id_album int",
    )
    day = lambda n: dt.date(2024, 1, n)
    plays = [(1, 1, 5), (1, 2, 3), (1, 3, 8), (1, 4, None), (1, 5, 1), (8, 2, 4), (9, 1, 2), (16, 1, 1)]
    accepted = spark.createDataFrame(
        [(day(d), "spotify", 1, product, quantity) for d, product, quantity in plays],
        "STREAM_DATE_DSP date, FKID_DSP string, FKID_STREAM_COUNTRY int, FKID_DP_PRODUCT long, QUANTITY long",
    )
    got = usage_queries.daily_usage(accepted, versions).collect()
    assert {(r.STREAM_DATE_DSP.day, r.REF_TYPE, r.REF_ID): (r.PLAYS, r.PLAYS_PRIOR_7_DAYS, r.CHART_RANK) for r in got} == {
        (1, "TRACK", 10): (8, 0, 1), (1, "TRACK", 11): (8, 0, 1), (1, "TRACK", None): (1, 0, 3), (1, "ALBUM", 90): (0, 0, 1),
        (8, "TRACK", 10): (4, 8, 1), (9, "TRACK", 10): (2, 4, 1), (16, "TRACK", 10): (1, 2, 1),
    }
