"""Identifier queries and the named-table catalog compared with independent SQL; hashes pinned."""

from __future__ import annotations

import pytest
from compare import duck_rows, multiset_diff, spark_rows
from pyspark.sql import functions as F

from playledger.functions import identifiers
from playledger.plans import identifier_queries as iq
from playledger.sources import catalog

CASES = [
    ("normalise_isrc", iq.normalise_isrc, iq.NORMALISE_ISRC_SQL),
    ("normalise_upc", iq.normalise_upc, iq.NORMALISE_UPC_SQL),
    ("grid_track_ids", iq.grid_track_ids, iq.GRID_TRACK_IDS_SQL),
    ("grid_album_ids", iq.grid_album_ids, iq.GRID_ALBUM_IDS_SQL),
    ("recode_countries", iq.recode_countries, iq.RECODE_COUNTRIES_SQL),
    ("recode_account_names", iq.recode_account_names, iq.RECODE_ACCOUNT_NAMES_SQL),
    ("date_parts", iq.date_parts, iq.DATE_PARTS_SQL),
    ("catalog_table_scan", catalog.catalog_table_scan, catalog.CATALOG_TABLE_SCAN_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium_dir, medium_duck, name, query, sql):
    df = query(spark, medium_dir)
    got = spark_rows(df)
    expected = duck_rows(medium_duck, sql, df.columns)
    only_got, only_expected, sample_got, sample_expected = multiset_diff(got, expected)
    assert (only_got, only_expected) == (0, 0), (sample_got, sample_expected)


def test_catalog_registration_is_idempotent(spark, small_dir):
    first = sorted(spark_rows(catalog.catalog_table_scan(spark, small_dir)))
    second = sorted(spark_rows(catalog.catalog_table_scan(spark, small_dir)))
    assert first == second


def _murmur3_x86_32_spark(data: bytes, seed: int = 42) -> int:
    """Brute-force Murmur3 x86 32-bit with each tail byte mixed as its own signed 4-byte block."""

    def mix_k(k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * 0x1B873593) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= mix_k(k)
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    h = seed & 0xFFFFFFFF
    full = len(data) - len(data) % 4
    for i in range(0, full, 4):
        h = mix_h(h, int.from_bytes(data[i : i + 4], "little"))
    for b in data[full:]:
        signed = b - 256 if b >= 128 else b
        h = mix_h(h, signed & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def test_client_pseudonym_equals_brute_force(spark, medium_dir):
    rows = iq.hash_client_ids(spark, medium_dir).collect()
    assert any(r.ID_CLIENT_IDENTIFIER_RAW is None for r in rows)
    for row in rows:
        raw = row.ID_CLIENT_IDENTIFIER_RAW
        expected = "42" if raw is None else str(_murmur3_x86_32_spark(raw.encode("utf-8")))
        assert row.ID_CLIENT_IDENTIFIER == expected


def test_identifier_edge_cases(spark):
    # Made-up codes for the test: a bare ISRC, short and long UPCs, GRids with and without hyphens.
    df = spark.createDataFrame(
        [("ZZABC2400001", "123", "A1-0320W-T000000042-X"), ("ZZ-ABC-24-00001", "12345678901234", "A10320WT000000042X"),
         (None, None, "A1-0320W-A000000042-X"), ("abc", "0000000000001", "AT_A1-0320W-T000000042-X")],
        "isrc string, upc string, grid string",
    )
    got = df.select(
        identifiers.normalise_isrc(F.col("isrc")).alias("isrc"),
        identifiers.normalise_upc(F.col("upc")).alias("upc"),
        identifiers.grid_track_id(F.col("grid")).alias("track"),
        identifiers.grid_album_id(F.col("grid")).alias("album"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("ZZ-ABC-24-00001", "0000000000123", 42, None),
        ("ZZ-ABC-24-00001", "1234567890123", 42, None),
        (None, None, None, 42),
        ("abc", "0000000000001", None, None),
    ]


def test_recoding_is_one_simultaneous_lookup(spark):
    # Made-up account names: b is both a new name and an old one.
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "name string")
    got = df.select(identifiers.recode(F.col("name"), {"a": "b", "b": "c"}).alias("n")).collect()
    assert [r.n for r in got] == ["b", "c", "c", None]
    countries = spark.createDataFrame([("UK",), ("uk",), ("",), ("  ",), (None,), ("SS",)], "c string")
    got = countries.select(identifiers.recode_country(F.col("c")).alias("c")).collect()
    assert [r.c for r in got] == ["GB", "uk", "ZZ", "ZZ", "ZZ", "SD"]
