"""Hand-written edge cases on small rows built by each test (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playledger.functions.checks import positive_check
from playledger.operators import catalogue, cleanse, dictionaries, matching, quality
from playledger.operators.conform import SchemaMismatchError, enforce_schema
from playledger.plans import structuring
from playledger.schemas import STRUCTURED_STAGE
from playledger.sources import reports

D = dt.date
FILES_SCHEMA = (
    "file_name string, report_id string, report_iteration int, dsp_code string, distributor_code string, "
    "report_date date, received_at timestamp"
)
HEADER = "\t".join(f.header for f in reports.CURRENT_LAYOUT.fields)


def _files(spark, report_id="7", report_date=D(2024, 5, 9)):
    return spark.createDataFrame(
        [("f.csv", report_id, 1, "apple-music-demo", "label-main", report_date, None)], FILES_SCHEMA
    )


def _lines(spark, *lines):
    rows = [("f.csv", 1, HEADER)] + [("f.csv", i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


GOOD = "2024-05-09\t100\tFR\tIndividual\tPaid\t1\tMale\t25-34\tstereo\t2\t5\t7\t20"


def test_corrupt_lines_whatever_is_selected(spark):
    lines = _lines(
        spark,
        GOOD,
        GOOD.replace("\t5\t", "\tfive\t"),  # non-numeric count
        GOOD.replace("2024-05-09", "2024/05/09"),  # bad date format
        GOOD.replace("2024-05-09", "2023-02-30"),  # impossible date
        "\t".join(GOOD.split("\t")[:12]),  # too few fields
        GOOD + "\textra",  # too many fields
        GOOD[:-2] + "20\n",  # a line break inside the last count
        "",  # blank line: skipped, not counted
        GOOD.replace("FR", '"'),  # a lone quote is a literal character
        GOOD.replace("\tMale\t", "\t\t"),  # an empty field is null, not corrupt
    )
    scan = reports.report_scan(_files(spark), lines)
    corrupt = sorted(r.line_no for r in scan.where(F.col("corrupt_record").isNotNull()).select("line_no").collect())
    assert corrupt == [3, 4, 5, 6, 7, 8]
    assert scan.count() == 9
    rows = {r.line_no: r for r in scan.collect()}
    assert rows[10].storefront_name == '"' and rows[11].gender is None and rows[11].corrupt_record is None
    assert rows[3].streams is None and rows[3].report_date is None


def test_identical_rows_collapse_and_ids_are_stable(spark):
    near = GOOD.replace("stereo", "spatial")  # differs only in audio format
    lines = _lines(spark, GOOD, GOOD, near)
    result = structuring.structure_reports(_files(spark), lines)
    stage = result.stage.collect()
    assert len(stage) == 2 and sorted(r.ID_STRUCTURING for r in stage) == [1, 2]
    summary = result.summary.collect()[0]
    assert (summary.RAW_DATA, summary.INVALID_RAW_DATA, summary.USEFUL_RAW_DATA) == (3, 0, 2)


def test_report_id_that_is_not_a_number_flags_every_row(spark):
    result = structuring.structure_reports(_files(spark, report_id="abc"), _lines(spark, GOOD))
    row = result.stage.collect()[0]
    assert row.ID_REPORT is None and row.BLV_ERROR_INGESTION_ERROR_RUNTIME
    assert row.BLV_MESSAGES_INGESTION_ERROR_RUNTIME == ["Column ID_REPORT is null"]


def test_legacy_mode_message_uses_the_legacy_name(spark):
    legacy = "2023-01-09\t100\tFR\tIndividual\t\t1\tMale\t25-34\t2\t5\t7\t20"
    result = structuring.structure_reports(_files(spark, report_date=D(2023, 1, 9)), _lines(spark, legacy))
    assert result.stage.collect()[0].BLV_MESSAGES_MISSING_RAW_DATA == ["Column Membership Mode is null"]


def test_positive_check(spark):
    df = spark.createDataFrame([(1,), (0,), (-1,), (None,)], "QUANTITY bigint")
    got = [r.m for r in df.select(positive_check("QUANTITY").alias("m")).collect()]
    assert got == [None, "QUANTITY shouldn't be less or equal to zero", "QUANTITY shouldn't be less or equal to zero", None]


def test_first_flagged_category_wins(spark):
    df = spark.createDataFrame(
        [(True, ["q"], False, [], True, ["p"], True, ["c"], False, [])],
        "BLV_ERROR_MISSING_RAW_DATA boolean, BLV_MESSAGES_MISSING_RAW_DATA array<string>, "
        "BLV_ERROR_INGESTION_ERROR_RUNTIME boolean, BLV_MESSAGES_INGESTION_ERROR_RUNTIME array<string>, "
        "BLV_ERROR_MISSING_REFERENTIAL boolean, BLV_MESSAGES_MISSING_REFERENTIAL array<string>, "
        "BLV_ERROR_MISSING_DICTIONARY boolean, BLV_MESSAGES_MISSING_DICTIONARY array<string>, "
        "BLV_ERROR_UNDEFINED_REJECTION_REASON boolean, BLV_MESSAGES_UNDEFINED_REJECTION_REASON array<string>",
    )
    row = quality.resolve_rejects(df).collect()[0]
    assert (row.BLV_ERROR, row.BLV_ERROR_CATEGORY, row.BLV_MESSAGES) == (True, "MISSING_RAW_DATA", ["q"])


VERSIONS_SCHEMA = (
    "pkid_dp_product bigint, start_date_validity date, end_date_validity date, is_deleted boolean, id_track int, "
    "id_album int, isrc string, upc string, duration int, ref_type string, content_type string, "
    "store_id_apple string, store_id_spotify string, store_id_deezer string, store_id_youtube string, "
    "is_direct boolean, isrc_optional string"
)


def _version(pkid, start, end, track=None, album=None, deleted=False, isrc=None, upc=None, duration=100,
             ref_type="TRACK", apple=None, spotify=None, optional=None):
    return (pkid, start, end, deleted, track, album, isrc, upc, duration, ref_type, "music", apple, spotify, None,
            None, False, optional)


def test_live_means_explicitly_not_deleted(spark):
    versions = spark.createDataFrame(
        [_version(1, D(2020, 1, 1), D(2030, 1, 1), 1, deleted=True, apple="a"),
         _version(2, D(2020, 1, 1), D(2030, 1, 1), 2, deleted=False, apple="a"),
         _version(3, D(2020, 1, 1), D(2030, 1, 1), 3, deleted=None, apple="a")],
        VERSIONS_SCHEMA,
    )
    live = catalogue.catalogue_for_store(versions, "label-main", "apple-music-demo")
    assert [r.PKID_DP_PRODUCT for r in live.collect()] == [2]
    assert catalogue.catalogue_by_track_id(versions).count() == 3
    assert catalogue.catalogue_for_store(versions, "label-services", "apple-music-demo").count() == 0


def test_code_pairs_of_direct_uploads_only(spark):
    versions = spark.createDataFrame(
        [_version(n, D(2020, 1, 1), D(2030, 1, 1), n, isrc="i", upc="u") for n in (1, 2)], VERSIONS_SCHEMA
    ).withColumn("is_direct", F.col("pkid_dp_product") == 1)
    assert [r.PKID_DP_PRODUCT for r in catalogue.catalogue_by_isrc_upc(versions, direct=True).collect()] == [1]
    assert [r.PKID_DP_PRODUCT for r in catalogue.catalogue_by_isrc_upc(versions).collect()] == [2]


def test_album_rows_are_preferred_for_album_ids(spark):
    versions = spark.createDataFrame(
        [_version(9, D(2020, 1, 1), D(2030, 1, 1), 5, album=40, ref_type="TRACK"),
         _version(3, D(2020, 1, 1), D(2030, 1, 1), None, album=40, ref_type="ALBUM")],
        VERSIONS_SCHEMA,
    )
    assert [r.PKID_DP_PRODUCT for r in catalogue.catalogue_by_album_id(versions).collect()] == [3]


def _store_match(spark, versions, probes):
    reference = catalogue.catalogue_for_store(versions, "label-main", "apple-music-demo")
    frame = spark.createDataFrame(probes, "TRACK_STORE_ID string, DATE_MATCHING date")
    result = matching.match(frame, reference, matching.TRACK_BY_STORE_ID, ["TRACK_STORE_ID", "DATE_MATCHING"])
    return {(r.TRACK_STORE_ID, r.DATE_MATCHING): r.FKID_DP_PRODUCT for r in result.collect()}


def test_validity_bounds_are_inclusive_and_null_never_matches(spark):
    versions = spark.createDataFrame(
        [_version(1, D(2024, 1, 1), D(2024, 1, 31), 1, apple="a"), _version(2, D(2024, 1, 1), None, 2, apple="b")],
        VERSIONS_SCHEMA,
    )
    got = _store_match(spark, versions, [("a", D(2024, 1, 1)), ("a", D(2024, 1, 31)), ("a", D(2024, 2, 1)),
                                         ("b", D(2024, 1, 5)), (None, D(2024, 1, 5)), ("a", None)])
    assert got == {("a", D(2024, 1, 1)): 1, ("a", D(2024, 1, 31)): 1, ("a", D(2024, 2, 1)): None,
                   ("b", D(2024, 1, 5)): None, (None, D(2024, 1, 5)): None, ("a", None): None}


def test_overlapping_versions_never_multiply_rows(spark):
    versions = spark.createDataFrame(
        [_version(1, D(2024, 1, 1), D(2024, 12, 31), 5, apple="a"),
         _version(2, D(2024, 6, 1), D(2024, 12, 31), 9, apple="a")],
        VERSIONS_SCHEMA,
    )
    assert _store_match(spark, versions, [("a", D(2024, 7, 1)), ("a", D(2024, 2, 1))]) == {
        ("a", D(2024, 7, 1)): 2, ("a", D(2024, 2, 1)): 1
    }
    pairs = catalogue.overlapping_versions(versions).collect()
    assert [(r.PKID_A, r.PKID_B, r.OVERLAP_DAYS) for r in pairs] == [(1, 2, 214)]


def test_alternate_isrc_needs_the_upc(spark):
    versions = spark.createDataFrame(
        [_version(1, D(2024, 1, 1), D(2024, 12, 31), 5, isrc="X", upc="U", optional="ALT")], VERSIONS_SCHEMA
    )
    reference = catalogue.catalogue_by_isrc_upc(versions, isrc_column="isrc_optional")
    probes = spark.createDataFrame([("ALT", None, D(2024, 2, 1)), ("ALT", "U", D(2024, 2, 1))],
                                   "ISRC string, UPC string, DATE_MATCHING date")
    result = matching.match(probes, reference, matching.TRACK_BY_ALTERNATE_ISRC_UPC, ["ISRC", "UPC", "DATE_MATCHING"])
    assert {(r.UPC, r.FKID_DP_PRODUCT) for r in result.collect()} == {(None, None), ("U", 1)}


def test_cascade_takes_the_first_hit_even_with_a_null_duration(spark):
    versions = spark.createDataFrame(
        [_version(1, D(2024, 1, 1), D(2024, 12, 31), 5, isrc="I", duration=None, spotify="s"),
         _version(2, D(2024, 1, 1), D(2024, 12, 31), 6, isrc="I", duration=200)],
        VERSIONS_SCHEMA,
    )
    steps = [
        (matching.TRACK_BY_STORE_ID, catalogue.catalogue_for_store(versions, "label-main", "spotify")),
        (matching.TRACK_BY_ISRC, catalogue.live_catalogue(versions)),
    ]
    probes = spark.createDataFrame([("s", "I", D(2024, 3, 1)), (None, "I", D(2024, 3, 1)), (None, None, D(2024, 3, 1))],
                                   "TRACK_STORE_ID string, ISRC string, DATE_MATCHING date")
    result = matching.cascade(probes, steps, ["TRACK_STORE_ID", "ISRC", "DATE_MATCHING"])
    got = {(r.TRACK_STORE_ID, r.ISRC): (r.FKID_DP_PRODUCT, r.TRACK_DURATION, r.MATCHING_ALGORITHM) for r in result.collect()}
    assert got == {("s", "I"): (1, None, "track_store_id"), (None, "I"): (2, 200, "isrc"), (None, None): (None, None, None)}


def test_ambiguous_links_are_dropped(spark):
    deliveries = spark.createDataFrame(
        [("a", 1, "video"), ("a", 1, "video"), ("b", 1, "video"), ("b", 2, "video"), ("c", None, "video"),
         ("d", 1, "video"), ("d", None, "video")],
        "id_youtube string, id_song int, type string",
    )
    links = {r.ID_YOUTUBE: r.ID_TRACK for r in catalogue.links_from_deliveries(deliveries).collect()}
    assert links == {"a": 1, "c": None}


ENTRIES_SCHEMA = "table_name string, dsp_code string, audit_status string, value string, family_value string, ref_id int"


def test_a_value_held_twice_stops_the_job(spark):
    entries = spark.createDataFrame(
        [("t", "s", "set", "FR", None, 1), ("t", "s", "set", " fr ", None, 2)], ENTRIES_SCHEMA
    )
    with pytest.raises(dictionaries.DuplicateDictionaryEntryError):
        dictionaries.assert_unique_dictionaries(entries, ["t"])
    deleted = entries.withColumn("audit_status", F.when(F.col("ref_id") == 2, "deleted").otherwise("set"))
    dictionaries.assert_unique_dictionaries(deleted, ["t"])


def test_longest_contained_value_wins(spark):
    entries = spark.createDataFrame(
        [("dev", "s", "set", "tv", None, 1), ("dev", "s", "set", "Smart TV", None, 2), ("dev", "s", "set", "", None, 9)],
        ENTRIES_SCHEMA,
    )
    labels = spark.createDataFrame([("smart tv box",), ("radio",), (None,)], "DEVICE_DSP string")
    binding = dictionaries.DictionaryBinding("dev", "DEVICE_DSP", "FKID_DEVICE", dictionaries.CONTAINS)
    got = {r.DEVICE_DSP: r.FKID_DEVICE for r in dictionaries.map_contains(labels, entries, binding, F.lit("s")).collect()}
    assert got == {"smart tv box": 2, "radio": 9, None: None}


def test_fallback_prefers_exact_and_ignores_empty_families(spark):
    entries = spark.createDataFrame(
        [("o", "amz", "set", "family plan", "family", 1), ("o", "amz", "set", "student", "", 2),
         ("o", "amz", "set", "unlimited family", "unlimited", 3)],
        ENTRIES_SCHEMA,
    )
    labels = spark.createDataFrame([("Family Plan",), ("my unlimited offer",), ("nothing",)], "DSP_OFFER_DSP string")
    binding = dictionaries.DictionaryBinding("o", "DSP_OFFER_DSP", "FKID_DSP_OFFER", dictionaries.FALLBACK)
    got = {r.DSP_OFFER_DSP: r.FKID_DSP_OFFER for r in dictionaries.map_fallback(labels, entries, binding, F.lit("amz")).collect()}
    assert got == {"Family Plan": 1, "my unlimited offer": 3, "nothing": None}


def test_schema_conformance(spark):
    df = spark.createDataFrame([(1, "x", "extra")], "id_report bigint, FKID_DSP string, EXTRA string")
    conformed = enforce_schema(df, STRUCTURED_STAGE)
    assert conformed.columns == STRUCTURED_STAGE.fieldNames()
    row = conformed.collect()[0]
    assert row.ID_REPORT == 1 and row.FKID_DSP == "x" and row.ID_STRUCTURING is None
    wrong = spark.createDataFrame([(1,)], "QUANTITY int")
    with pytest.raises(SchemaMismatchError) as failure:
        enforce_schema(wrong, STRUCTURED_STAGE)
    assert failure.value.columns == ["QUANTITY"]


def test_undefined_and_not_available_keys(spark):
    df = spark.createDataFrame([(None, None, None), (4, 5, "x")], "FKID_A int, FKID_B bigint, FKID_C string")
    filled = cleanse.fill_undefined(df, ["FKID_A", "FKID_B", "FKID_C"]).collect()
    assert [tuple(r) for r in filled] == [(-1, -1, "-1"), (4, 5, "x")]
    present = spark.createDataFrame([(None,)], "FKID_CLIENT_DEVICE int")
    added = cleanse.fill_not_available(present).collect()[0].asDict()
    assert added["FKID_CLIENT_DEVICE"] is None and added["FKID_CLIENT_OS"] == -3 and added["FKID_CURRENCY"] == "-3"
    with pytest.raises(TypeError):
        cleanse.fill_undefined(spark.createDataFrame([(1.5,)], "FKID_X double"), ["FKID_X"])


def test_product_key_breaks_ties_after_three_ranks(spark):
    from playledger.operators import matching

    rule = matching.MatchRule("r", ("K",), ("K",), None, ("A", "B", "C"), dated=False, extras={})
    rows = [("x", 1, 1, 1, 10), ("x", 1, 1, 1, 99), ("x", 1, 1, 0, 100)]
    reference = spark.createDataFrame(rows, "K string, A int, B int, C int, PKID_DP_PRODUCT bigint")
    probes = spark.createDataFrame([("x",), ("y",)], "K string")
    got = {r.K: r.FKID_DP_PRODUCT for r in matching.match(probes, reference, rule, ["K"]).collect()}
    assert got == {"x": 99, "y": None}


def test_inverted_validity_overlaps_nothing(spark):
    import datetime as dt

    from playledger.operators import catalogue

    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, "s", day(1), day(20)), (2, "s", day(10), day(5)), (3, "s", day(20), day(25))]
    versions = spark.createDataFrame(
        [(*row, False, "TRACK") for row in rows],
        "pkid_dp_product bigint, store_id_apple string, start_date_validity date, end_date_validity date, is_deleted boolean, ref_type string",
    )
    assert [tuple(r) for r in catalogue.overlapping_versions(versions).collect()] == [("s", 1, 3, 1)]


def test_any_unicode_white_space_is_an_unknown_country(spark):
    from playledger.functions.identifiers import recode_country

    frame = spark.createDataFrame([("\u00a0",), ("\u2003 ",), ("FR",)], "c string")
    assert [r[0] for r in frame.select(recode_country(F.col("c"))).collect()] == ["ZZ", "ZZ", "FR"]
