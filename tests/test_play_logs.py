"""Play-level stage and fact: exact repeats collapse, ids are dense, and no play multiplies or vanishes."""

from __future__ import annotations

import datetime as dt

from compare import duck_rows, multiset_diff, spark_rows
from pyspark.sql import functions as F

from playledger.plans import play_log_queries, play_logs
from playledger.schemas import GENERIC_STAGE


def test_stage_collapses_repeats_and_numbers_densely(spark, small_dir):
    stage = play_log_queries.structure_play_logs(spark, small_dir)
    plays = spark.read.parquet(f"{small_dir}/play_logs.parquet")
    assert stage.count() == plays.distinct().count()
    per_report = stage.groupBy("ID_REPORT").agg(
        F.min("ID_STRUCTURING").alias("low"), F.max("ID_STRUCTURING").alias("high"), F.count("*").alias("rows")
    )
    for row in per_report.collect():
        assert row.low == 1 and row.high == row.rows
    assert stage.columns == GENERIC_STAGE.fieldNames() and len(stage.columns) == 35


def test_fact_keeps_every_play_once(spark, small_dir):
    fact = play_log_queries.enrich_play_logs(spark, small_dir)
    stage = play_log_queries.structure_play_logs(spark, small_dir)
    keys = ["FKID_DSP", "ID_REPORT", "ID_STRUCTURING"]
    assert fact.count() == stage.count() == fact.select(*keys).distinct().count()
    assert fact.where(F.col("BLV_ERROR").isNull()).count() == 0
    assert fact.where(F.col("FKID_CLIENT_ACTION_TIME") != "-3").count() == 0
    accepted = fact.where(~F.col("BLV_ERROR"))
    assert accepted.where(F.col("FKID_DP_PRODUCT").isNull()).count() == 0


def test_absent_labels_do_not_reject_a_play(spark, small_dir):
    fact = play_log_queries.enrich_play_logs(spark, small_dir)
    partnerless = fact.where(F.col("CLIENT_PARTNER_DSP").isNull())
    assert {r[0] for r in partnerless.select("FKID_CLIENT_PARTNER").distinct().collect()} == {-1}
    assert fact.where("not BLV_ERROR").count() > fact.count() / 3


def test_only_probes_with_a_video_or_asset_enter_the_link_joins(spark):
    links = spark.createDataFrame([("v1", 7)], "VIDEO string, ID_TRACK int")
    probes = spark.createDataFrame([(None, "v1"), (None, None), ("a", None)], "ASSET_ID string, VIDEO_ID string")
    seen = []

    original = play_logs.matching.link_tracks
    play_logs.matching.link_tracks = lambda rows, *a, **k: (seen.extend(rows.collect()), original(rows, *a, **k))[1]
    try:
        got = play_logs.link_probes(probes, [("video", links, [("VIDEO_ID", "VIDEO")])]).collect()
    finally:
        play_logs.matching.link_tracks = original
    assert sorted(str(r.LINK_TRACK) for r in got) == ["7", "None", "None"]
    assert len(seen) == 2 and all(r.ASSET_ID or r.VIDEO_ID for r in seen)


def test_products_match_their_sql(spark, small_dir, small_duck):
    df = play_log_queries.attach_play_products(spark, small_dir)
    expected = duck_rows(small_duck, play_log_queries.ATTACH_PLAY_PRODUCTS_SQL, df.columns)
    assert multiset_diff(spark_rows(df), expected)[:2] == (0, 0)
    assert df.select("MATCHING_ALGORITHM").distinct().count() > 4


def test_each_matcher_finds_its_play(spark, small_dir):
    # Made-up plays and products: play n is meant for product n.
    versions = spark.read.parquet(f"{small_dir}/product_versions.parquet")
    base = {f.name: None for f in versions.schema.fields} | {
        "start_date_validity": dt.date(2024, 1, 1), "end_date_validity": dt.date(2024, 12, 31), "is_deleted": False, "ref_type": "TRACK",
    }
    products = [
        {"id_track": 1, "store_id_spotify": "s1"},
        {"id_track": 2, "store_id_deezer_direct": "d2"},
        {"id_track": 3, "isrc": "QZK7Q2200003", "upc": "33"},
        {"id_track": 4, "isrc_optional": "QZ-K7Q-22-00004", "upc": "44"},
        {"id_track": 5, "isrc": "QZK7Q2200005"},
        {"id_track": 6, "is_deleted": True},
        {"id_track": 7},
        {"id_album": 8, "upc": "88", "ref_type": "ALBUM"},
        {"id_album": 9, "ref_type": "ALBUM"},
    ]
    catalogue = spark.createDataFrame(
        [base | {"pkid_dp_product": n, "duration": 10 * n} | row for n, row in enumerate(products, 1)], versions.schema
    )
    plays = [
        {"FKID_DISTRIBUTOR": "label-services", "TRACK_STORE_ID_DSP": "s1", "ISRC_DSP": "QZK7Q2200005"},
        {"FKID_DSP": "deezer", "TRACK_STORE_ID_DSP": "d2"},
        {"ISRC_DSP": "QZ-K7Q-22-00003", "UPC_DSP": "0033"},
        {"ISRC_DSP": "QZK7Q2200004", "UPC_DSP": "44"},
        {"ISRC_DSP": "QZK7Q2200005"},
        {"CUSTOM_ID_DSP": "A10320WT000000006X"},
        {"FKID_DSP": "youtube", "VIDEO_ID_DSP": "v7"},
        {"UPC_DSP": "88"},
        {"CUSTOM_ID_DSP": "A10320WA000000009X"},
        {"VIDEO_ID_DSP": "v7", "ISRC_DSP": "qzk7q2200005"},  # no video store, and codes keep their case
    ]
    empty = {f.name: None for f in play_logs.PLAY_STAGE.fields} | {"FKID_DSP": "spotify", "STREAM_DATE_DSP": dt.date(2024, 5, 1)}
    stage = spark.createDataFrame([empty | {"ID_STRUCTURING": n} | row for n, row in enumerate(plays, 1)], play_logs.PLAY_STAGE)
    links = [("video_delivery", spark.createDataFrame([("v7", 7)], "VIDEO string, ID_TRACK int"), [("VIDEO_ID", "VIDEO")])]
    got = play_logs.attach_play_products(stage, catalogue, links).orderBy("ID_STRUCTURING").collect()
    names = ["track_store_id", "direct_store_id", "isrc_upc", "alternate_isrc_upc", "isrc", "track_id", "video_track", "upc", "album_id"]
    assert [(r.FKID_DP_PRODUCT, r.TRACK_DURATION, r.MATCHING_ALGORITHM) for r in got] == [
        *[(n, 10 * n, name) for n, name in enumerate(names, 1)], (None, None, None),
    ]


def test_the_catalogue_is_read_once(spark, small_dir):
    stage, versions = play_log_queries.play_stage(spark, small_dir), spark.read.parquet(f"{small_dir}/product_versions.parquet")
    keys = play_logs.catalogue_keys(versions, ["store_id_spotify"])
    probes = stage.select(*[F.lit(None).cast("string").alias(c) for c in (*play_logs.PROBE_COLUMNS, "LINK_TRACK") if c != "DATE_MATCHING"], F.col("STREAM_DATE_DSP").alias("DATE_MATCHING"), F.col("ID_STRUCTURING").alias("PROBE_ID"))
    plan = play_logs.find_products(probes, keys)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [pkid_dp_product") == 1
