"""Independent SQL (DuckDB) for the structuring queries; tests compare each query with it.

Each statement runs over views named after the input tables and states the
rule of one query directly, without the Spark-specific plan tricks.
"""

from playledger.sources.reports import REPORT_SCAN_SQL

_SCAN = f"scan AS ({REPORT_SCAN_SQL})"

DROP_CORRUPT_SQL = f"""
WITH {_SCAN}
SELECT * EXCLUDE (corrupt_record, is_legacy) FROM scan WHERE corrupt_record IS NULL
"""

KEEP_MEASURED_ROWS_SQL = f"""
WITH {_SCAN}
SELECT * EXCLUDE (corrupt_record, is_legacy) FROM scan
WHERE corrupt_record IS NULL AND streams IS NOT NULL AND listeners IS NOT NULL
"""

_RAW = """report_date, apple_identifier, storefront_name, subscription_type, subscription_mode, action_type,
       gender, age_band, audio_format, listeners, streams, listeners_last_7_days, streams_last_7_days"""

_ORDER = """apple_identifier ASC NULLS FIRST, age_band ASC NULLS FIRST, gender ASC NULLS FIRST,
       subscription_type ASC NULLS FIRST, streams ASC NULLS FIRST, listeners ASC NULLS FIRST,
       report_date ASC NULLS FIRST, storefront_name ASC NULLS FIRST, subscription_mode ASC NULLS FIRST,
       action_type ASC NULLS FIRST, audio_format ASC NULLS FIRST, listeners_last_7_days ASC NULLS FIRST,
       streams_last_7_days ASC NULLS FIRST"""

_DEDUP = f"""{_SCAN},
measured AS (
    SELECT * FROM scan WHERE corrupt_record IS NULL AND streams IS NOT NULL AND listeners IS NOT NULL
), dedup AS (
    SELECT DISTINCT file_name, is_legacy, {_RAW} FROM measured
)"""

DEDUPLICATE_ROWS_SQL = f"""
WITH {_DEDUP}
SELECT file_name, {_RAW} FROM dedup
"""

SEQUENTIAL_ROW_ID_SQL = f"""
WITH {_DEDUP}
SELECT file_name, {_RAW},
       row_number() OVER (PARTITION BY file_name ORDER BY {_ORDER}) AS ID_STRUCTURING
FROM dedup
"""

CANONICAL_PROJECTION_SQL = f"""
WITH {_SCAN}
SELECT s.file_name AS FILE_NAME, s.line_no AS LINE_NO,
       CASE WHEN regexp_full_match(f.report_id, '[+-]?[0-9]+') THEN TRY_CAST(f.report_id AS BIGINT) END AS ID_REPORT,
       f.dsp_code AS FKID_DSP, f.distributor_code AS FKID_DISTRIBUTOR,
       s.report_date AS STREAM_DATE_DSP, s.storefront_name AS STREAM_COUNTRY_DSP,
       s.apple_identifier AS TRACK_STORE_ID_DSP, s.age_band AS CLIENT_AGE_BAND_DSP, s.gender AS CLIENT_GENDER_DSP,
       s.subscription_mode AS CLIENT_OFFER_DSP, s.subscription_type AS DSP_OFFER_DSP,
       s.streams AS QUANTITY, s.listeners AS UNIQUE_LISTENER
FROM scan s JOIN report_files f USING (file_name)
WHERE s.corrupt_record IS NULL AND s.streams IS NOT NULL AND s.listeners IS NOT NULL
"""

CHECK_MANDATORY_SQL = f"""
WITH {_SCAN}
SELECT file_name, line_no,
       list_filter([
           CASE WHEN report_date IS NULL THEN 'Column Report Date is null' END,
           CASE WHEN apple_identifier IS NULL THEN 'Column Apple Identifier is null' END,
           CASE WHEN subscription_mode IS NULL THEN
               CASE WHEN is_legacy THEN 'Column Membership Mode is null' ELSE 'Column Subscription Mode is null' END
           END,
           CASE WHEN streams IS NULL THEN 'Column Streams is null' END,
           CASE WHEN listeners IS NULL THEN 'Column Listeners is null' END
       ], lambda m: m IS NOT NULL) AS MESSAGES
FROM scan WHERE corrupt_record IS NULL
"""

CHECK_POSITIVE_SQL = f"""
WITH {_SCAN}
SELECT file_name, line_no,
       CASE WHEN streams <= 0 THEN 'QUANTITY shouldn''t be less or equal to zero' END AS QUANTITY_MESSAGE
FROM scan WHERE corrupt_record IS NULL AND streams IS NOT NULL AND listeners IS NOT NULL
"""

_STRUCTURED = f"""{_DEDUP},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY {_ORDER}) AS ID_STRUCTURING FROM dedup
), canonical AS (
    SELECT n.file_name AS FILE_NAME,
           CASE WHEN regexp_full_match(f.report_id, '[+-]?[0-9]+') THEN TRY_CAST(f.report_id AS BIGINT) END
               AS ID_REPORT,
           f.distributor_code AS FKID_DISTRIBUTOR, f.dsp_code AS FKID_DSP,
           n.report_date AS STREAM_DATE_DSP, n.storefront_name AS STREAM_COUNTRY_DSP,
           n.apple_identifier AS TRACK_STORE_ID_DSP, n.age_band AS CLIENT_AGE_BAND_DSP,
           n.gender AS CLIENT_GENDER_DSP, n.subscription_mode AS CLIENT_OFFER_DSP,
           n.subscription_type AS DSP_OFFER_DSP, n.streams AS QUANTITY, n.listeners AS UNIQUE_LISTENER,
           n.is_legacy, n.ID_STRUCTURING
    FROM numbered n JOIN report_files f USING (file_name)
), messages AS (
    SELECT *,
           list_filter([
               CASE WHEN ID_REPORT IS NULL THEN 'Column ID_REPORT is null' END,
               CASE WHEN FKID_DSP IS NULL THEN 'Column FKID_DSP is null' END,
               CASE WHEN FKID_DISTRIBUTOR IS NULL THEN 'Column FKID_DISTRIBUTOR is null' END
           ], lambda m: m IS NOT NULL) AS ingestion,
           list_filter([
               CASE WHEN STREAM_DATE_DSP IS NULL THEN 'Column Report Date is null' END,
               CASE WHEN TRACK_STORE_ID_DSP IS NULL THEN 'Column Apple Identifier is null' END,
               CASE WHEN CLIENT_OFFER_DSP IS NULL THEN
                   CASE WHEN is_legacy THEN 'Column Membership Mode is null'
                        ELSE 'Column Subscription Mode is null' END
               END,
               CASE WHEN QUANTITY IS NULL THEN 'Column Streams is null' END,
               CASE WHEN UNIQUE_LISTENER IS NULL THEN 'Column Listeners is null' END,
               CASE WHEN QUANTITY <= 0 THEN 'QUANTITY shouldn''t be less or equal to zero' END
           ], lambda m: m IS NOT NULL) AS raw_data
    FROM canonical
), structured AS (
    SELECT FILE_NAME, ID_REPORT, FKID_DISTRIBUTOR, FKID_DSP, STREAM_DATE_DSP, STREAM_COUNTRY_DSP,
           TRACK_STORE_ID_DSP, CLIENT_AGE_BAND_DSP, CLIENT_GENDER_DSP, CLIENT_OFFER_DSP, DSP_OFFER_DSP,
           QUANTITY, UNIQUE_LISTENER,
           len(ingestion) > 0 AS BLV_ERROR_INGESTION_ERROR_RUNTIME, ingestion AS BLV_MESSAGES_INGESTION_ERROR_RUNTIME,
           len(raw_data) > 0 AS BLV_ERROR_MISSING_RAW_DATA, raw_data AS BLV_MESSAGES_MISSING_RAW_DATA,
           ID_STRUCTURING
    FROM messages
)"""

#: The structured stage as a CTE named ``structured``, for statements that build on it.
STRUCTURED_CTE = _STRUCTURED

STRUCTURE_REPORT_SQL = f"""
WITH {_STRUCTURED}
SELECT * FROM structured
"""

STAGE_ROUNDTRIP_SQL = f"""
WITH {_STRUCTURED}
SELECT *, CAST(0 AS BIGINT) AS RETRY_NUMBER FROM structured
"""

CLASSIFY_STRUCTURING_SQL = f"""
WITH {_STRUCTURED}
SELECT FILE_NAME, ID_STRUCTURING, BLV_ERROR_MISSING_RAW_DATA, BLV_MESSAGES_MISSING_RAW_DATA,
       BLV_ERROR_INGESTION_ERROR_RUNTIME, BLV_MESSAGES_INGESTION_ERROR_RUNTIME
FROM structured
"""

_LISTED_FILES = """listed AS (
    SELECT DISTINCT file_name FROM report_lines JOIN report_files USING (file_name)
)"""

RAW_METRICS_SQL = f"""
WITH {_SCAN}, {_LISTED_FILES}
SELECT l.file_name AS FILE_NAME, count(s.line_no)::BIGINT AS RAW_DATA,
       count(s.corrupt_record)::BIGINT AS INVALID_RAW_DATA
FROM listed l LEFT JOIN scan s USING (file_name)
GROUP BY l.file_name
"""

USEFUL_METRICS_SQL = f"""
WITH {_DEDUP}, {_LISTED_FILES}
SELECT l.file_name AS FILE_NAME, count(d.file_name)::BIGINT AS USEFUL_RAW_DATA
FROM listed l LEFT JOIN dedup d USING (file_name)
GROUP BY l.file_name
"""

FINAL_METRICS_SQL = f"""
WITH {_STRUCTURED}, {_LISTED_FILES}
SELECT l.file_name AS FILE_NAME,
       count(CASE WHEN NOT s.BLV_ERROR_MISSING_RAW_DATA AND NOT s.BLV_ERROR_INGESTION_ERROR_RUNTIME THEN 1 END)::BIGINT
           AS FINAL_RAW_DATA
FROM listed l LEFT JOIN structured s ON s.FILE_NAME = l.file_name
GROUP BY l.file_name
"""

INGESTION_SUMMARY_SQL = f"""
WITH raw AS ({RAW_METRICS_SQL}), useful AS ({USEFUL_METRICS_SQL}), final AS ({FINAL_METRICS_SQL})
SELECT FILE_NAME, RAW_DATA, INVALID_RAW_DATA, USEFUL_RAW_DATA, FINAL_RAW_DATA
FROM raw JOIN useful USING (FILE_NAME) JOIN final USING (FILE_NAME)
"""

CORRUPT_LINES_SQL = f"""
WITH {_SCAN}
SELECT file_name, line_no, corrupt_record AS line FROM scan WHERE corrupt_record IS NOT NULL
"""

REPORT_SCAN_LEGACY_SQL = f"""
WITH {_SCAN}
SELECT file_name, line_no, report_date, apple_identifier, storefront_name,
       subscription_type AS membership_type, subscription_mode AS membership_mode, action_type, gender, age_band,
       listeners, streams, listeners_last_7_days, streams_last_7_days, corrupt_record
FROM scan WHERE is_legacy
"""

UNION_BY_NAME_SQL = f"""
WITH {_SCAN}
SELECT file_name, line_no, report_date, apple_identifier, storefront_name,
       CASE WHEN is_legacy THEN subscription_type END AS membership_type,
       CASE WHEN is_legacy THEN subscription_mode END AS membership_mode,
       CASE WHEN NOT is_legacy THEN subscription_type END AS subscription_type,
       CASE WHEN NOT is_legacy THEN subscription_mode END AS subscription_mode,
       action_type, gender, age_band, audio_format, listeners, streams, listeners_last_7_days,
       streams_last_7_days, corrupt_record
FROM scan
"""

PARSED_LINES_SQL = f"""
WITH {_SCAN}
SELECT * EXCLUDE (is_legacy) FROM scan
"""
