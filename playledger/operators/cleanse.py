"""Cleansing steps on parsed report rows and fact rows.

Each step is a ``DataFrame -> DataFrame`` function made of one projection or
one filter, so Catalyst can collapse them and push filters to the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from playledger.schemas import GENERIC_FACT, NOT_AVAILABLE_KEY, UNDEFINED_KEY, dictionary_fields
from playledger.sources.reports import RAW_COLUMNS, whole_integer

#: Raw report columns and the canonical fact names they map to.
CANONICAL_NAMES = {
    "report_date": "STREAM_DATE_DSP",
    "storefront_name": "STREAM_COUNTRY_DSP",
    "apple_identifier": "TRACK_STORE_ID_DSP",
    "age_band": "CLIENT_AGE_BAND_DSP",
    "gender": "CLIENT_GENDER_DSP",
    "subscription_mode": "CLIENT_OFFER_DSP",
    "subscription_type": "DSP_OFFER_DSP",
    "streams": "QUANTITY",
    "listeners": "UNIQUE_LISTENER",
}

#: Measures that a useful report row must carry.
MEASURES = ("streams", "listeners")


def drop_corrupt(parsed: DataFrame, corrupt_column: str = "corrupt_record") -> DataFrame:
    """Keep the lines that parsed cleanly, without the corrupt-record column."""
    return parsed.where(F.col(corrupt_column).isNull()).drop(corrupt_column)


def keep_measured_rows(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Keep rows where every measure is present; zero and negative values stay."""
    return rows.dropna(how="any", subset=list(measures))


def deduplicate_rows(rows: DataFrame, keys: Sequence[str] = ("file_name", *RAW_COLUMNS)) -> DataFrame:
    """One row per distinct combination of the file and all raw columns (nulls equal)."""
    return rows.select(*keys).dropDuplicates()


def canonical_columns() -> list[Column]:
    """File stamps and raw-to-canonical renames, in structured-stage order."""
    return [
        whole_integer(F.col("report_id")).alias("ID_REPORT"),
        F.col("distributor_code").alias("FKID_DISTRIBUTOR"),
        F.col("dsp_code").alias("FKID_DSP"),
        *[F.col(raw).alias(name) for raw, name in CANONICAL_NAMES.items()],
    ]


def canonical_projection(rows: DataFrame) -> DataFrame:
    """Stamp report id, store and distributor and rename raw columns to canonical names.

    ``rows`` carries the file attributes ``report_id``, ``dsp_code`` and
    ``distributor_code``.  The report id becomes a 64-bit integer when it is an
    optionally signed whole number, else null.
    """
    return rows.select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("line_no").alias("LINE_NO"),
        whole_integer(F.col("report_id")).alias("ID_REPORT"),
        F.col("dsp_code").alias("FKID_DSP"),
        F.col("distributor_code").alias("FKID_DISTRIBUTOR"),
        *[F.col(raw).alias(name) for raw, name in CANONICAL_NAMES.items()],
    )


def audit_columns(df: DataFrame, run_timestamp: dt.datetime | None = None) -> DataFrame:
    """Insert time (the given run time, else now), an empty update time and a false soft-delete flag."""
    inserted = F.lit(run_timestamp).cast("timestamp") if run_timestamp else F.current_timestamp()
    return df.withColumns(
        {
            "INSERT_TIMESTAMP": inserted,
            "UPDATE_TIMESTAMP": F.lit(None).cast("timestamp"),
            "IS_DELETED": F.lit(False),
        }
    )


def date_parts(df: DataFrame, date_column: str = "STREAM_DATE_DSP", prefix: str = "STREAM") -> DataFrame:
    """``<prefix>_YEAR``, ``_MONTH`` and ``_DAY`` of a date column (null for a null date)."""
    day = F.col(date_column)
    return df.withColumns(
        {
            f"{prefix}_YEAR": F.year(day),
            f"{prefix}_MONTH": F.month(day),
            f"{prefix}_DAY": F.dayofmonth(day),
        }
    )


def social_event_date_parts(df: DataFrame, date_column: str = "SOCIAL_EVENT_DATE") -> DataFrame:
    """Date parts of a social event date: ``SOCIAL_EVENT_YEAR``, ``_MONTH``, ``_DAY``."""
    return date_parts(df, date_column, prefix="SOCIAL_EVENT")


def _sentinel(value: int, data_type) -> Column:
    if isinstance(data_type, (LongType, IntegerType)):
        return F.lit(value).cast(data_type)
    if isinstance(data_type, StringType):
        return F.lit(str(value))
    raise TypeError(f"a dimension key must be long, int or string, not {data_type.simpleString()}")


def fill_undefined(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null keys by the undefined sentinel -1 of each column's own type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), _sentinel(UNDEFINED_KEY, types[c])) for c in columns})


def not_available_candidates(schema: StructType = GENERIC_FACT) -> list[str]:
    """Dimension keys a fact can lack entirely: the action date and time keys, then dictionary keys."""
    names = ["FKID_CLIENT_ACTION_DATE", "FKID_CLIENT_ACTION_TIME"]
    names += [f"FKID_{x}" for x in dictionary_fields(schema, exclude=("STREAM_DATE",))]
    return [n for n in names if n in schema.fieldNames()]


def fill_not_available(df: DataFrame, schema: StructType = GENERIC_FACT) -> DataFrame:
    """Add each candidate key the data lacks as a column, with the not-available sentinel -3.

    Columns already present keep their values, nulls included.
    """
    present = {c.lower() for c in df.columns}
    missing = [c for c in not_available_candidates(schema) if c.lower() not in present]
    return df.withColumns({c: _sentinel(NOT_AVAILABLE_KEY, schema[c].dataType) for c in missing})
