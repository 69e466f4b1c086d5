"""Enrichment queries compared with their independent SQL, plus pinned hash keys and invariants."""

from __future__ import annotations

import pytest
import xxhash
from compare import duck_rows, multiset_diff, spark_rows
from pyspark.sql import functions as F

from playledger.plans import enrichment_queries as eq

CASES = [
    ("date_dimension_lookup", eq.date_dimension_lookup, eq.DATE_DIMENSION_LOOKUP_SQL),
    ("dictionary_exact", eq.dictionary_exact, eq.DICTIONARY_EXACT_SQL),
    ("map_dimensions", eq.map_dimensions, eq.MAP_DIMENSIONS_SQL),
    ("duplicate_keys", eq.duplicate_keys, eq.DUPLICATE_KEYS_SQL),
    ("dictionary_contains", eq.dictionary_contains, eq.DICTIONARY_CONTAINS_SQL),
    ("dictionary_fallback", eq.dictionary_fallback, eq.DICTIONARY_FALLBACK_SQL),
    ("check_unmapped", eq.check_unmapped, eq.CHECK_UNMAPPED_SQL),
    ("classify_category", eq.classify_category, eq.CLASSIFY_CATEGORY_SQL),
    ("classify_enriching", eq.classify_enriching, eq.CLASSIFY_ENRICHING_SQL),
    ("resolve_rejects", eq.resolve_rejects, eq.RESOLVE_REJECTS_SQL),
    ("fill_undefined", eq.fill_undefined, eq.FILL_UNDEFINED_SQL),
    ("fill_not_available", eq.fill_not_available, eq.FILL_NOT_AVAILABLE_SQL),
    ("audit_columns", eq.audit_columns, eq.AUDIT_COLUMNS_SQL),
    ("acceptance_summary", eq.acceptance_summary, eq.ACCEPTANCE_SUMMARY_SQL),
    ("unmapped_label_counts", eq.unmapped_label_counts, eq.UNMAPPED_LABEL_COUNTS_SQL),
    ("retry_selection", eq.retry_selection, eq.RETRY_SELECTION_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium_dir, medium_duck, name, query, sql):
    df = query(spark, medium_dir)
    got = spark_rows(df)
    expected = duck_rows(medium_duck, sql, df.columns)
    only_got, only_expected, sample_got, sample_expected = multiset_diff(got, expected)
    assert (only_got, only_expected) == (0, 0), (sample_got, sample_expected)


@pytest.mark.parametrize("query", [eq.enrich_report, eq.validated_sink, eq.run_daily_reports])
def test_validated_fact_matches_reference_sql(spark, small_dir, small_duck, query):
    df = query(spark, small_dir)
    columns = [c for c in df.columns if c != "PKID_DSP_DEMOGRAPHIC_RAW"]
    got = spark_rows(df, columns)
    expected = duck_rows(small_duck, eq.ENRICH_REPORT_WITHOUT_KEY_SQL, columns)
    only_got, only_expected, sample_got, sample_expected = multiset_diff(got, expected)
    assert (only_got, only_expected) == (0, 0), (sample_got, sample_expected)
    types = dict(df.dtypes)
    assert types["BLV_ERROR"] == "boolean" and types["RETRY_NUMBER"] == "bigint"


def _chained_xxh64(values) -> str:
    """Brute-force fact key: XXH64 chained from seed 42 over the non-null values."""
    import datetime as dt
    import struct

    seed = 42
    for value in values:
        if value is None:
            continue
        if isinstance(value, str):
            data = value.encode("utf-8")
        elif isinstance(value, dt.date):
            data = struct.pack("<i", (value - dt.date(1970, 1, 1)).days)
        else:
            data = struct.pack("<q", value)
        seed = xxhash.xxh64_intdigest(data, seed=seed)
    signed = seed - (1 << 64) if seed >= (1 << 63) else seed
    return str(signed)


def test_fact_key_equals_brute_force(spark, small_dir):
    from playledger.functions.identifiers import FACT_KEY_COLUMNS
    from playledger.operators import matching
    from playledger.plans import structuring

    stage = structuring.structure_tables(spark, small_dir).stage
    attached = matching.attach_products(stage, spark.read.parquet(f"{small_dir}/product_versions.parquet"))
    keyed = eq.fact_key(spark, small_dir)
    expected = {
        (r.FILE_NAME, r.ID_STRUCTURING): _chained_xxh64([r[c] for c in FACT_KEY_COLUMNS])
        for r in attached.select("FILE_NAME", "ID_STRUCTURING", *FACT_KEY_COLUMNS).collect()
    }
    got = {(r.FILE_NAME, r.ID_STRUCTURING): r.PKID_DSP_DEMOGRAPHIC_RAW for r in keyed.collect()}
    assert got == expected


def test_accepted_plus_rejected_equals_structured(spark, small_dir):
    fact = eq.enriched_rows(spark, small_dir)
    counts = {r.BLV_ERROR: r["count"] for r in fact.groupBy("BLV_ERROR").count().collect()}
    from playledger.plans import structuring

    assert sum(counts.values()) == structuring.structure_tables(spark, small_dir).stage.count()
    assert fact.where(F.col("BLV_ERROR").isNull()).count() == 0


def test_enrichment_stops_on_a_repeated_dictionary_value(spark):
    import os

    from playledger.operators.dictionaries import DuplicateDictionaryEntryError

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    with pytest.raises(DuplicateDictionaryEntryError):
        eq.enriched_rows(spark, odd)


def test_daily_run_writes_nothing_when_a_dictionary_repeats_a_value(spark):
    import os

    from playledger.operators.dictionaries import DuplicateDictionaryEntryError
    from playledger.session import scratch_path

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    output = scratch_path(spark, "daily")
    with pytest.raises(DuplicateDictionaryEntryError):
        eq.run_daily_reports(spark, odd, output)
    assert not os.path.exists(output.replace("file:", ""))
