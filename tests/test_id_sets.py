"""Sets of ids: exact membership at the edges of a bitmap, and no shuffle of the rows compared."""

from __future__ import annotations

import pytest

from playledger.operators import id_sets
from playledger.plans import daily

KEYS = ("FILE_NAME", "ID_STRUCTURING")


@pytest.mark.parametrize("sent", [id_sets.SENT_BITMAPS, 0], ids=["sent", "planned"])
def test_membership_is_exact(spark, monkeypatch, sent):
    monkeypatch.setattr(id_sets, "SENT_BITMAPS", sent)
    ids = [-1, 0, 1, 2, 8, 9, 32768, 32769, 65536, 2**40, None]
    rows = spark.createDataFrame([(f, i) for f in ("a", "b", None) for i in ids], "FILE_NAME string, ID_STRUCTURING bigint")
    held = [("a", 1), ("a", 1), ("a", 9), ("a", 32768), ("b", 32769), ("b", 0), ("a", 2**40), ("b", None), (None, 2)]
    listed = id_sets.id_set(spark.createDataFrame(held, rows.schema), KEYS)
    known = {(f, i) for f, i in held if f is not None and i is not None}
    assert sorted(map(tuple, id_sets.rows_in(rows, listed, KEYS).collect())) == sorted(known)
    others = [tuple(r) for r in id_sets.rows_not_in(rows, listed, KEYS).collect()]
    assert len(others) == 33 - len(known) and not known & set(others)


def test_stored_rows_do_not_move_to_find_retries(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Made-up rows: even ids were rejected at first, then retried.
        first = spark.range(1, 1001).selectExpr("'f' FILE_NAME", "id ID_STRUCTURING", "id % 2 = 0 BLV_ERROR", "0L RETRY_NUMBER")
        stored = first.union(first.where("BLV_ERROR").selectExpr("FILE_NAME", "ID_STRUCTURING", "false", "1L"))
        frames = [daily.retry_selection(first, stored, 1), daily.current_fact_rows(stored)]
        plans = [frame._jdf.queryExecution().executedPlan().toString() for frame in frames]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [frame.count() for frame in frames] == [500, 1000]
    assert not [plan for plan in plans if "Exchange hashpartitioning" in plan]
