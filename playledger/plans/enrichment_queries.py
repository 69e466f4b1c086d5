"""Enrichment queries: each takes a session and a tables folder and returns a DataFrame.

The run timestamp of these queries is the newest arrival time of the listed
report files, so repeated runs over the same tables return the same rows.
Queries that store the validated dataset write it to a fresh folder under the
shared checkpoint location (or ``output_dir``) and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.checks import category_columns, gather
from playledger.operators import cleanse, dictionaries, matching, quality
from playledger.plans import daily, enriching, structuring
from playledger.plans.report_sql import STRUCTURED_CTE
from playledger.schemas import MISSING_DICTIONARY
from playledger.session import scratch_path
from playledger.sources import stages, tables

KEYS = ["FILE_NAME", "ID_STRUCTURING"]


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "report_files")


def _stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structuring.structure_tables(spark, tables_dir).stage


def _keyed(spark: SparkSession, tables_dir: str, run_timestamp: dt.datetime | None = None) -> DataFrame:
    pairs, newest_arrival = enriching.file_overview(_files(spark, tables_dir))
    lookups = enriching.lookup_tables(spark, tables_dir)
    return enriching.attach_keys(
        _stage(spark, tables_dir),
        lookups["versions"],
        lookups["entries"],
        lookups["dates"],
        run_timestamp or newest_arrival,
        pairs=pairs,
    )


def _mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured rows with their date and dictionary keys, without products."""
    pairs, _ = enriching.file_overview(_files(spark, tables_dir))
    entries = tables.read_table(spark, tables_dir, "mapping_entries")
    dates = tables.read_table(spark, tables_dir, "date_dimension")
    enriching.check_lookups(entries, dates, pairs)
    stores = sorted({dsp for _, dsp in pairs if dsp is not None})
    return enriching.attach_dimension_keys(_stage(spark, tables_dir), entries, dates, stores)


def enriched_rows(spark: SparkSession, tables_dir: str, run_timestamp: dt.datetime | None = None) -> DataFrame:
    """Attempt 0 of the validated fact, computed without storing it."""
    pairs, newest_arrival = enriching.file_overview(_files(spark, tables_dir))
    lookups = enriching.lookup_tables(spark, tables_dir)
    return enriching.enrich_report(
        _stage(spark, tables_dir),
        lookups["versions"],
        lookups["entries"],
        lookups["dates"],
        run_timestamp or newest_arrival,
        pairs=pairs,
    )


def run_daily_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Structure and enrich every listed file, store every stage, return the stored validated dataset."""
    return daily.run_daily_reports(spark, tables_dir, output_dir or scratch_path(spark, "daily"))


def enrich_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The validated fact of attempt 0, stored partitioned by outcome and attempt, read back."""
    return run_daily_reports(spark, tables_dir, output_dir)


def validated_sink(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Attempt 0 written to the partitioned validated dataset and read back with its types."""
    return run_daily_reports(spark, tables_dir, output_dir)


def retry_selection(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Structured rows rejected in attempt 0 of a stored run, stamped as attempt 1."""
    output_dir = output_dir or scratch_path(spark, "daily")
    daily.run_daily_reports(spark, tables_dir, output_dir)
    folders = daily.published_folders(spark, output_dir)
    stage = stages.read_stage(spark, folders.stage)
    return daily.retry_selection(stage, stages.read_validated(spark, folders.validated), attempt=1)


def acceptance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and outcome: rows and plays of attempt 0."""
    return daily.acceptance_summary(enriched_rows(spark, tables_dir))


def unmapped_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels without a dictionary or date key, with the rows and plays they block."""
    return daily.unmapped_label_counts(_mapped(spark, tables_dir))


def fact_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64-bit demographic key of every structured row with its matched product."""
    attached = matching.attach_products(_stage(spark, tables_dir), tables.read_table(spark, tables_dir, "product_versions"))
    from playledger.functions.identifiers import fact_key as key

    return attached.select(*KEYS, key().alias("PKID_DSP_DEMOGRAPHIC_RAW"))


def date_dimension_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer date key of every structured row's play date."""
    dates = tables.read_table(spark, tables_dir, "date_dimension")
    looked_up = dictionaries.date_dimension_lookup(_stage(spark, tables_dir), dates)
    return looked_up.select(*KEYS, "STREAM_DATE_DSP", "FKID_STREAM_DATE")


def _store_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _files(spark, tables_dir).select("dsp_code")


def dictionary_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country key of every structured row's storefront label (case and outer spaces ignored)."""
    entries = tables.read_table(spark, tables_dir, "mapping_entries")
    binding = dictionaries.REPORT_BINDINGS[0]
    dictionaries.assert_unique_dictionaries(entries, [binding.table_name], _store_codes(spark, tables_dir))
    mapped = dictionaries.map_exact(_stage(spark, tables_dir), entries, binding)
    return mapped.select(*KEYS, "STREAM_COUNTRY_DSP", "FKID_STREAM_COUNTRY")


def map_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five dictionary keys of every structured row, after one duplicate check of all five."""
    entries = tables.read_table(spark, tables_dir, "mapping_entries")
    mapped = dictionaries.map_dimensions(
        _stage(spark, tables_dir), entries, dictionaries.REPORT_BINDINGS, dsp_codes=_store_codes(spark, tables_dir)
    )
    return mapped.select(*KEYS, *[b.key for b in dictionaries.REPORT_BINDINGS])


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised values held more than once per dictionary table and store among active entries."""
    return dictionaries.duplicate_keys(tables.read_table(spark, tables_dir, "mapping_entries"))


def dictionary_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deezer device labels mapped by the longest contained dictionary value."""
    plays = tables.read_table(spark, tables_dir, "play_logs").where(F.col("dsp_code") == F.lit("deezer"))
    labels = plays.select(F.col("client_device").alias("CLIENT_DEVICE_DSP")).distinct()
    binding = dictionaries.DictionaryBinding(
        "t_client_device_mapping", "CLIENT_DEVICE_DSP", "FKID_CLIENT_DEVICE", dictionaries.CONTAINS
    )
    entries = tables.read_table(spark, tables_dir, "mapping_entries")
    return dictionaries.map_contains(labels, entries, binding, F.lit("deezer"))


def dictionary_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-offer labels mapped for amazon-stream: exact value first, then contained family value."""
    plays = tables.read_table(spark, tables_dir, "play_logs")
    labels = plays.select(F.col("dsp_offer").alias("DSP_OFFER_DSP")).distinct()
    entries = tables.read_table(spark, tables_dir, "mapping_entries")
    normalised = labels.select(
        F.lit("amazon-stream").alias("__dsp"), dictionaries.normalise(F.col("DSP_OFFER_DSP")).alias("__label")
    ).where(F.col("__label").isNotNull()).distinct()
    resolved = dictionaries.resolve_fallback(normalised, entries, "t_retailer_offer_mapping")
    joined = labels.join(
        resolved,
        (F.lit("amazon-stream") == F.col("__dsp"))
        & (dictionaries.normalise(F.col("DSP_OFFER_DSP")) == F.col("__label")),
        "left",
    )
    return joined.select("DSP_OFFER_DSP", F.col("__key").alias("FKID_DSP_OFFER"), F.col("__mode").alias("MATCH_MODE"))


def check_unmapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages for every label, date included, that found no dimension key."""
    keyed = _mapped(spark, tables_dir)
    return keyed.select(*KEYS, gather(quality.unmapped_checks()).alias("MESSAGES"))


def classify_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The missing-dictionary category (flag and ordered messages) of every structured row."""
    keyed = _mapped(spark, tables_dir)
    return keyed.select(*KEYS, *category_columns(MISSING_DICTIONARY, quality.unmapped_checks()))


def classify_enriching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three enrichment categories of every fact row, before reject resolution."""
    classified = quality.classify_enriching(_keyed(spark, tables_dir))
    names = [f"BLV_{kind}_{c}" for c in ("MISSING_REFERENTIAL", "MISSING_DICTIONARY", "UNDEFINED_REJECTION_REASON")
             for kind in ("ERROR", "MESSAGES")]
    return classified.select(*KEYS, *names)


def resolve_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per fact row: accepted, or the first flagged category with its messages."""
    return enriched_rows(spark, tables_dir).select(*KEYS, "BLV_ERROR", "BLV_ERROR_CATEGORY", "BLV_MESSAGES")


def fill_undefined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six dimension keys of every structured row, null keys replaced by -1."""
    keys = ["FKID_STREAM_DATE", *[b.key for b in dictionaries.REPORT_BINDINGS]]
    keyed = _mapped(spark, tables_dir).select(*KEYS, *keys)
    return cleanse.fill_undefined(keyed, keys)


def fill_not_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with -3 for each generic dimension key the report does not carry."""
    present = [b.key for b in dictionaries.REPORT_BINDINGS]
    return cleanse.fill_not_available(_mapped(spark, tables_dir).select(*KEYS, *present))


def audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert time (the run timestamp), empty update time and false soft-delete flag per row."""
    run_timestamp = enriching.default_run_timestamp(_files(spark, tables_dir))
    audited = cleanse.audit_columns(_stage(spark, tables_dir), run_timestamp)
    return audited.select(*KEYS, "INSERT_TIMESTAMP", "UPDATE_TIMESTAMP", "IS_DELETED")


# Independent SQL (DuckDB).  The xxHash fact key has no DuckDB equivalent, so the
# enriched CTE carries every other column; pytest pins the key separately.

_DICT_JOIN = """LEFT JOIN dict {alias} ON {alias}.table_name = '{table}' AND {alias}.dsp_code = s.FKID_DSP
      AND {alias}.v = lower(trim(s.{label}, ' '))"""

_UNMAPPED = [
    ("STREAM_DATE_DSP", "FKID_STREAM_DATE"),
    ("STREAM_COUNTRY_DSP", "FKID_STREAM_COUNTRY"),
    ("CLIENT_AGE_BAND_DSP", "FKID_CLIENT_AGE_BAND"),
    ("CLIENT_GENDER_DSP", "FKID_CLIENT_GENDER"),
    ("CLIENT_OFFER_DSP", "FKID_CLIENT_OFFER"),
    ("DSP_OFFER_DSP", "FKID_DSP_OFFER"),
]
_UNMAPPED_LIST = ",\n".join(
    f"""CASE WHEN {key} IS NULL THEN 'No mapping found for ({label}, {key}), unknown value : ''' ||
        coalesce(CAST({label} AS VARCHAR), 'null') || '''' END"""
    for label, key in _UNMAPPED
)
_MANDATORY = [
    "PKID_DSP_DEMOGRAPHIC_RAW", "FKID_DP_PRODUCT", "ID_REPORT", "FKID_DISTRIBUTOR", "FKID_DSP", "STREAM_DATE_DSP",
    "FKID_STREAM_DATE", "STREAM_DAY", "STREAM_MONTH", "STREAM_YEAR", "QUANTITY", "UNIQUE_LISTENER",
    "ID_STRUCTURING", "RETRY_NUMBER",
]
_MANDATORY_LIST = ",\n".join(f"CASE WHEN {c} IS NULL THEN 'Column {c} is null' END" for c in _MANDATORY)

ENRICHED_CTE = f"""{STRUCTURED_CTE},
matched AS (
    SELECT s.FILE_NAME, s.ID_STRUCTURING, v.pkid_dp_product
    FROM structured s JOIN product_versions v
      ON s.FKID_DISTRIBUTOR = 'label-main' AND s.FKID_DSP IN ('apple-music-demo', 'apple-music')
     AND v.is_deleted = false AND v.ref_type = 'TRACK' AND v.store_id_apple = s.TRACK_STORE_ID_DSP
     AND s.STREAM_DATE_DSP BETWEEN v.start_date_validity AND v.end_date_validity
    QUALIFY row_number() OVER (PARTITION BY s.FILE_NAME, s.ID_STRUCTURING
                               ORDER BY v.id_track DESC NULLS LAST, v.pkid_dp_product DESC) = 1
), dict AS (
    SELECT table_name, dsp_code, lower(trim(value, ' ')) AS v, ref_id FROM mapping_entries WHERE audit_status = 'set'
), keyed AS (
    SELECT s.*, m.pkid_dp_product AS FKID_DP_PRODUCT, 'fact key' AS PKID_DSP_DEMOGRAPHIC_RAW,
           d.pkid_date AS FKID_STREAM_DATE,
           c.ref_id AS FKID_STREAM_COUNTRY, a.ref_id AS FKID_CLIENT_AGE_BAND, g.ref_id AS FKID_CLIENT_GENDER,
           o.ref_id AS FKID_CLIENT_OFFER, r.ref_id AS FKID_DSP_OFFER,
           CAST(day(s.STREAM_DATE_DSP) AS INTEGER) AS STREAM_DAY,
           CAST(month(s.STREAM_DATE_DSP) AS INTEGER) AS STREAM_MONTH,
           CAST(year(s.STREAM_DATE_DSP) AS INTEGER) AS STREAM_YEAR,
           (SELECT max(received_at) FROM report_files) AS INSERT_TIMESTAMP,
           CAST(0 AS BIGINT) AS RETRY_NUMBER
    FROM structured s
    LEFT JOIN matched m ON m.FILE_NAME = s.FILE_NAME AND m.ID_STRUCTURING = s.ID_STRUCTURING
    LEFT JOIN date_dimension d ON d.date = s.STREAM_DATE_DSP
    {_DICT_JOIN.format(alias='c', table='t_iso_country_mapping', label='STREAM_COUNTRY_DSP')}
    {_DICT_JOIN.format(alias='a', table='t_client_age_band_mapping', label='CLIENT_AGE_BAND_DSP')}
    {_DICT_JOIN.format(alias='g', table='t_client_gender_mapping', label='CLIENT_GENDER_DSP')}
    {_DICT_JOIN.format(alias='o', table='t_client_offer_mapping', label='CLIENT_OFFER_DSP')}
    {_DICT_JOIN.format(alias='r', table='t_retailer_offer_mapping', label='DSP_OFFER_DSP')}
), checked AS (
    SELECT *,
           list_filter([CASE WHEN FKID_DP_PRODUCT IS NULL THEN 'Column FKID_DP_PRODUCT is null' END],
                       lambda m: m IS NOT NULL) AS m_referential,
           list_filter([{_UNMAPPED_LIST}], lambda m: m IS NOT NULL) AS m_dictionary,
           list_filter([{_MANDATORY_LIST}], lambda m: m IS NOT NULL) AS m_undefined
    FROM keyed
), enriched AS (
    SELECT *,
           len(m_referential) > 0 AS BLV_ERROR_MISSING_REFERENTIAL, m_referential AS BLV_MESSAGES_MISSING_REFERENTIAL,
           len(m_dictionary) > 0 AS BLV_ERROR_MISSING_DICTIONARY, m_dictionary AS BLV_MESSAGES_MISSING_DICTIONARY,
           len(m_undefined) > 0 AS BLV_ERROR_UNDEFINED_REJECTION_REASON,
           m_undefined AS BLV_MESSAGES_UNDEFINED_REJECTION_REASON,
           BLV_ERROR_MISSING_RAW_DATA OR BLV_ERROR_INGESTION_ERROR_RUNTIME OR len(m_referential) > 0
               OR len(m_dictionary) > 0 OR len(m_undefined) > 0 AS BLV_ERROR,
           CASE WHEN BLV_ERROR_MISSING_RAW_DATA THEN 'MISSING_RAW_DATA'
                WHEN BLV_ERROR_INGESTION_ERROR_RUNTIME THEN 'INGESTION_ERROR_RUNTIME'
                WHEN len(m_referential) > 0 THEN 'MISSING_REFERENTIAL'
                WHEN len(m_dictionary) > 0 THEN 'MISSING_DICTIONARY'
                WHEN len(m_undefined) > 0 THEN 'UNDEFINED_REJECTION_REASON' END AS BLV_ERROR_CATEGORY,
           CASE WHEN BLV_ERROR_MISSING_RAW_DATA THEN BLV_MESSAGES_MISSING_RAW_DATA
                WHEN BLV_ERROR_INGESTION_ERROR_RUNTIME THEN BLV_MESSAGES_INGESTION_ERROR_RUNTIME
                WHEN len(m_referential) > 0 THEN m_referential
                WHEN len(m_dictionary) > 0 THEN m_dictionary
                WHEN len(m_undefined) > 0 THEN m_undefined END AS BLV_MESSAGES
    FROM checked
)"""

#: Validated fact columns except the hashed key, in contract order.
FACT_COLUMNS_WITHOUT_KEY = """FILE_NAME, FKID_DP_PRODUCT, ID_REPORT, FKID_DISTRIBUTOR, FKID_DSP, STREAM_DATE_DSP,
       FKID_STREAM_DATE, STREAM_DAY, STREAM_MONTH, STREAM_YEAR, STREAM_COUNTRY_DSP, FKID_STREAM_COUNTRY,
       TRACK_STORE_ID_DSP, CLIENT_AGE_BAND_DSP, FKID_CLIENT_AGE_BAND, CLIENT_GENDER_DSP, FKID_CLIENT_GENDER,
       CLIENT_OFFER_DSP, FKID_CLIENT_OFFER, DSP_OFFER_DSP, FKID_DSP_OFFER, QUANTITY, UNIQUE_LISTENER,
       INSERT_TIMESTAMP, BLV_ERROR_CATEGORY, BLV_MESSAGES, BLV_ERROR, ID_STRUCTURING, RETRY_NUMBER"""

ENRICH_REPORT_WITHOUT_KEY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT {FACT_COLUMNS_WITHOUT_KEY} FROM enriched
"""

DATE_DIMENSION_LOOKUP_SQL = f"""
WITH {STRUCTURED_CTE}
SELECT s.FILE_NAME, s.ID_STRUCTURING, s.STREAM_DATE_DSP, d.pkid_date AS FKID_STREAM_DATE
FROM structured s LEFT JOIN date_dimension d ON d.date = s.STREAM_DATE_DSP
"""

DICTIONARY_EXACT_SQL = f"""
WITH {ENRICHED_CTE}
SELECT FILE_NAME, ID_STRUCTURING, STREAM_COUNTRY_DSP, FKID_STREAM_COUNTRY FROM enriched
"""

MAP_DIMENSIONS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT FILE_NAME, ID_STRUCTURING, FKID_STREAM_COUNTRY, FKID_CLIENT_AGE_BAND, FKID_CLIENT_GENDER,
       FKID_CLIENT_OFFER, FKID_DSP_OFFER
FROM enriched
"""

CHECK_UNMAPPED_SQL = f"""
WITH {ENRICHED_CTE}
SELECT FILE_NAME, ID_STRUCTURING, m_dictionary AS MESSAGES FROM enriched
"""

CLASSIFY_CATEGORY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT FILE_NAME, ID_STRUCTURING, BLV_ERROR_MISSING_DICTIONARY, BLV_MESSAGES_MISSING_DICTIONARY FROM enriched
"""

CLASSIFY_ENRICHING_SQL = f"""
WITH {ENRICHED_CTE}
SELECT FILE_NAME, ID_STRUCTURING, BLV_ERROR_MISSING_REFERENTIAL, BLV_MESSAGES_MISSING_REFERENTIAL,
       BLV_ERROR_MISSING_DICTIONARY, BLV_MESSAGES_MISSING_DICTIONARY,
       BLV_ERROR_UNDEFINED_REJECTION_REASON, BLV_MESSAGES_UNDEFINED_REJECTION_REASON
FROM enriched
"""

RESOLVE_REJECTS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT FILE_NAME, ID_STRUCTURING, BLV_ERROR, BLV_ERROR_CATEGORY, BLV_MESSAGES FROM enriched
"""

FILL_UNDEFINED_SQL = f"""
WITH {ENRICHED_CTE}
SELECT FILE_NAME, ID_STRUCTURING, coalesce(FKID_STREAM_DATE, -1) AS FKID_STREAM_DATE,
       coalesce(FKID_STREAM_COUNTRY, -1) AS FKID_STREAM_COUNTRY, coalesce(FKID_CLIENT_AGE_BAND, -1) AS FKID_CLIENT_AGE_BAND,
       coalesce(FKID_CLIENT_GENDER, -1) AS FKID_CLIENT_GENDER, coalesce(FKID_CLIENT_OFFER, -1) AS FKID_CLIENT_OFFER,
       coalesce(FKID_DSP_OFFER, -1) AS FKID_DSP_OFFER
FROM enriched
"""

FILL_NOT_AVAILABLE_SQL = f"""
WITH {ENRICHED_CTE}
SELECT FILE_NAME, ID_STRUCTURING, FKID_STREAM_COUNTRY, FKID_CLIENT_AGE_BAND, FKID_CLIENT_GENDER,
       FKID_CLIENT_OFFER, FKID_DSP_OFFER, -3 AS FKID_CLIENT_ACTION_DATE, '-3' AS FKID_CLIENT_ACTION_TIME,
       -3 AS FKID_CLIENT_COUNTRY, '-3' AS FKID_CURRENCY, -3 AS FKID_CLIENT_CACHED_PLAY, -3 AS FKID_CLIENT_DEVICE,
       -3 AS FKID_CLIENT_OS, -3 AS FKID_CLIENT_PARTNER, -3 AS FKID_ORIGIN_SOURCE_STREAM,
       -3 AS FKID_MUSIC_CONTAINER_ID, -3 AS FKID_CONTENT_SUBTYPE, -3 AS FKID_AUDIO_FORMAT
FROM enriched
"""

AUDIT_COLUMNS_SQL = f"""
WITH {STRUCTURED_CTE}
SELECT FILE_NAME, ID_STRUCTURING, (SELECT max(received_at) FROM report_files) AS INSERT_TIMESTAMP,
       CAST(NULL AS TIMESTAMP) AS UPDATE_TIMESTAMP, false AS IS_DELETED
FROM structured
"""

ACCEPTANCE_SUMMARY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT FILE_NAME, CASE WHEN NOT BLV_ERROR THEN 'ACCEPTED' ELSE BLV_ERROR_CATEGORY END AS OUTCOME,
       count(*)::BIGINT AS ROWS, coalesce(sum(QUANTITY), 0)::BIGINT AS PLAYS
FROM enriched GROUP BY ALL
"""

UNMAPPED_LABEL_COUNTS_SQL = f"""
WITH {ENRICHED_CTE},
pairs AS (
    SELECT FKID_DSP, 'STREAM_DATE' AS FIELD, CAST(STREAM_DATE_DSP AS VARCHAR) AS LABEL, QUANTITY
    FROM enriched WHERE FKID_STREAM_DATE IS NULL
    UNION ALL SELECT FKID_DSP, 'STREAM_COUNTRY', STREAM_COUNTRY_DSP, QUANTITY FROM enriched
    WHERE FKID_STREAM_COUNTRY IS NULL
    UNION ALL SELECT FKID_DSP, 'CLIENT_AGE_BAND', CLIENT_AGE_BAND_DSP, QUANTITY FROM enriched
    WHERE FKID_CLIENT_AGE_BAND IS NULL
    UNION ALL SELECT FKID_DSP, 'CLIENT_GENDER', CLIENT_GENDER_DSP, QUANTITY FROM enriched
    WHERE FKID_CLIENT_GENDER IS NULL
    UNION ALL SELECT FKID_DSP, 'CLIENT_OFFER', CLIENT_OFFER_DSP, QUANTITY FROM enriched
    WHERE FKID_CLIENT_OFFER IS NULL
    UNION ALL SELECT FKID_DSP, 'DSP_OFFER', DSP_OFFER_DSP, QUANTITY FROM enriched WHERE FKID_DSP_OFFER IS NULL
)
SELECT FKID_DSP, FIELD, LABEL, count(*)::BIGINT AS ROWS, coalesce(sum(QUANTITY), 0)::BIGINT AS PLAYS
FROM pairs GROUP BY ALL
"""

RETRY_SELECTION_SQL = f"""
WITH {ENRICHED_CTE}
SELECT FILE_NAME, ID_REPORT, FKID_DISTRIBUTOR, FKID_DSP, STREAM_DATE_DSP, STREAM_COUNTRY_DSP, TRACK_STORE_ID_DSP,
       CLIENT_AGE_BAND_DSP, CLIENT_GENDER_DSP, CLIENT_OFFER_DSP, DSP_OFFER_DSP, QUANTITY, UNIQUE_LISTENER,
       BLV_ERROR_INGESTION_ERROR_RUNTIME, BLV_MESSAGES_INGESTION_ERROR_RUNTIME, BLV_ERROR_MISSING_RAW_DATA,
       BLV_MESSAGES_MISSING_RAW_DATA, ID_STRUCTURING, CAST(1 AS BIGINT) AS RETRY_NUMBER
FROM enriched WHERE BLV_ERROR
"""

DUPLICATE_KEYS_SQL = """
SELECT table_name AS TABLE_NAME, dsp_code AS DSP_CODE, lower(trim(value, ' ')) AS VALUE, count(*)::BIGINT AS ENTRIES
FROM mapping_entries WHERE audit_status = 'set'
GROUP BY ALL HAVING count(*) > 1
"""

_FAMILY = """
    families AS (
        SELECT DISTINCT lower(trim(family_value, ' ')) AS f, ref_id FROM mapping_entries
        WHERE table_name = '{table}' AND dsp_code = '{dsp}' AND audit_status = 'set'
          AND family_value IS NOT NULL AND lower(trim(family_value, ' ')) <> ''
    )"""

DICTIONARY_CONTAINS_SQL = """
WITH labels AS (SELECT DISTINCT client_device AS CLIENT_DEVICE_DSP FROM play_logs WHERE dsp_code = 'deezer'),
entries AS (
    SELECT lower(trim(value, ' ')) AS v, ref_id FROM mapping_entries
    WHERE table_name = 't_client_device_mapping' AND dsp_code = 'deezer' AND audit_status = 'set'
), hits AS (
    SELECT l.CLIENT_DEVICE_DSP, e.ref_id FROM labels l JOIN entries e
      ON contains(lower(trim(l.CLIENT_DEVICE_DSP, ' ')), e.v)
    QUALIFY row_number() OVER (PARTITION BY l.CLIENT_DEVICE_DSP ORDER BY length(e.v) DESC, e.ref_id) = 1
)
SELECT l.CLIENT_DEVICE_DSP, h.ref_id AS FKID_CLIENT_DEVICE
FROM labels l LEFT JOIN hits h ON h.CLIENT_DEVICE_DSP = l.CLIENT_DEVICE_DSP
"""

DICTIONARY_FALLBACK_SQL = f"""
WITH labels AS (SELECT DISTINCT dsp_offer AS DSP_OFFER_DSP FROM play_logs),
exact AS (
    SELECT lower(trim(value, ' ')) AS v, ref_id FROM mapping_entries
    WHERE table_name = 't_retailer_offer_mapping' AND dsp_code = 'amazon-stream' AND audit_status = 'set'
), {_FAMILY.format(table='t_retailer_offer_mapping', dsp='amazon-stream')},
exact_hits AS (
    SELECT l.DSP_OFFER_DSP, e.ref_id FROM labels l JOIN exact e ON e.v = lower(trim(l.DSP_OFFER_DSP, ' '))
    QUALIFY row_number() OVER (PARTITION BY l.DSP_OFFER_DSP ORDER BY e.ref_id) = 1
), family_hits AS (
    SELECT l.DSP_OFFER_DSP, f.ref_id FROM labels l JOIN families f
      ON contains(lower(trim(l.DSP_OFFER_DSP, ' ')), f.f)
    WHERE l.DSP_OFFER_DSP NOT IN (SELECT DSP_OFFER_DSP FROM exact_hits)
    QUALIFY row_number() OVER (PARTITION BY l.DSP_OFFER_DSP ORDER BY length(f.f) DESC, f.ref_id) = 1
)
SELECT l.DSP_OFFER_DSP, coalesce(e.ref_id, f.ref_id) AS FKID_DSP_OFFER,
       CASE WHEN e.ref_id IS NOT NULL THEN 'exact' WHEN f.ref_id IS NOT NULL THEN 'family' END AS MATCH_MODE
FROM labels l LEFT JOIN exact_hits e ON e.DSP_OFFER_DSP = l.DSP_OFFER_DSP
LEFT JOIN family_hits f ON f.DSP_OFFER_DSP = l.DSP_OFFER_DSP
"""
