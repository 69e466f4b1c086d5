"""Catalogue preparation and matchers compared with their independent SQL."""

from __future__ import annotations

import pytest
from compare import duck_rows, multiset_diff, spark_rows

from playledger.plans import catalogue_queries as cq
from playledger.plans import matching_queries as mq

CASES = [
    ("catalogue_for_store", cq.catalogue_for_store, cq.CATALOGUE_FOR_STORE_SQL),
    ("catalogue_by_isrc_upc", cq.catalogue_by_isrc_upc, cq.CATALOGUE_BY_ISRC_UPC_SQL),
    ("catalogue_by_upc", cq.catalogue_by_upc, cq.CATALOGUE_BY_UPC_SQL),
    ("catalogue_by_isrc", cq.catalogue_by_isrc, cq.CATALOGUE_BY_ISRC_SQL),
    ("catalogue_by_track_id", cq.catalogue_by_track_id, cq.CATALOGUE_BY_TRACK_ID_SQL),
    ("catalogue_by_album_id", cq.catalogue_by_album_id, cq.CATALOGUE_BY_ALBUM_ID_SQL),
    ("best_row_per_key", cq.best_row_per_key, cq.BEST_ROW_PER_KEY_SQL),
    ("overlapping_versions", cq.overlapping_versions, cq.OVERLAPPING_VERSIONS_SQL),
    ("links_from_deliveries", cq.links_from_deliveries, cq.LINKS_FROM_DELIVERIES_SQL),
    ("links_from_asset_grid", cq.links_from_asset_grid, cq.LINKS_FROM_ASSET_GRID_SQL),
    ("links_from_video_grid", cq.links_from_video_grid, cq.LINKS_FROM_VIDEO_GRID_SQL),
    ("match_track_store_id", mq.match_track_store_id, mq.MATCH_TRACK_STORE_ID_SQL),
    ("match_album_store_id", mq.match_album_store_id, mq.MATCH_ALBUM_STORE_ID_SQL),
    ("match_isrc", mq.match_isrc, mq.MATCH_ISRC_SQL),
    ("match_isrc_upc", mq.match_isrc_upc, mq.MATCH_ISRC_UPC_SQL),
    ("match_alternate_isrc_upc", mq.match_alternate_isrc_upc, mq.MATCH_ALTERNATE_ISRC_UPC_SQL),
    ("match_upc", mq.match_upc, mq.MATCH_UPC_SQL),
    ("match_track_id", mq.match_track_id, mq.MATCH_TRACK_ID_SQL),
    ("match_album_id", mq.match_album_id, mq.MATCH_ALBUM_ID_SQL),
    ("match_cascade", mq.match_cascade, mq.MATCH_CASCADE_SQL),
    ("match_snapshot", mq.match_snapshot, mq.MATCH_SNAPSHOT_SQL),
    ("attach_products", mq.attach_products, mq.ATTACH_PRODUCTS_SQL),
    ("match_asset_delivery", mq.match_asset_delivery, mq.MATCH_ASSET_DELIVERY_SQL),
    ("match_video_delivery", mq.match_video_delivery, mq.MATCH_VIDEO_DELIVERY_SQL),
    ("match_asset_grid", mq.match_asset_grid, mq.MATCH_ASSET_GRID_SQL),
    ("match_video_grid", mq.match_video_grid, mq.MATCH_VIDEO_GRID_SQL),
    ("video_track_cascade", mq.video_track_cascade, mq.VIDEO_TRACK_CASCADE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium_dir, medium_duck, name, query, sql):
    df = query(spark, medium_dir)
    got = spark_rows(df)
    expected = duck_rows(medium_duck, sql, df.columns)
    only_got, only_expected, sample_got, sample_expected = multiset_diff(got, expected)
    assert (only_got, only_expected) == (0, 0), (sample_got, sample_expected)
    assert len(got) > 0
