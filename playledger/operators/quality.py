"""Reject classification: five categories, each a flag and an ordered message list.

Categories, in priority order:

1. ``MISSING_RAW_DATA``            a mandatory raw field is null, or plays <= 0
2. ``INGESTION_ERROR_RUNTIME``     report id, store or distributor is null
3. ``MISSING_REFERENTIAL``         no product matched
4. ``MISSING_DICTIONARY``          a label found no dimension key
5. ``UNDEFINED_REJECTION_REASON``  any other mandatory fact column is null

Validation flags rows and never removes them; ``resolve_rejects`` gives each
row one outcome from the first flagged category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.functions.checks import category_columns, null_check, positive_check, unmapped_check
from playledger.schemas import (
    CATEGORY_PRIORITY,
    INGESTION_ERROR_RUNTIME,
    MISSING_DICTIONARY,
    MISSING_RAW_DATA,
    MISSING_REFERENTIAL,
    UNDEFINED_REJECTION_REASON,
    VALIDATED_FACT,
    VALIDATED_FACT_MANDATORY,
    dictionary_fields,
)

#: Structured columns checked for missing raw data, with the raw field names of messages.
MANDATORY_RAW_FIELDS = (
    ("STREAM_DATE_DSP", "Report Date"),
    ("TRACK_STORE_ID_DSP", "Apple Identifier"),
    ("CLIENT_OFFER_DSP", None),  # Subscription Mode, or Membership Mode in legacy files
    ("QUANTITY", "Streams"),
    ("UNIQUE_LISTENER", "Listeners"),
)
#: Columns whose absence is an ingestion error.
INGESTION_FIELDS = ("ID_REPORT", "FKID_DSP", "FKID_DISTRIBUTOR")


def missing_raw_data_checks(is_legacy: Column) -> list[Column]:
    """Mandatory raw field checks in message order, then the positive-quantity check."""
    checks = []
    for column, label in MANDATORY_RAW_FIELDS:
        if label is None:
            checks.append(
                F.when(
                    F.col(column).isNull(),
                    F.when(is_legacy, F.lit("Column Membership Mode is null")).otherwise(
                        F.lit("Column Subscription Mode is null")
                    ),
                )
            )
        else:
            checks.append(null_check(column, label))
    checks.append(positive_check("QUANTITY"))
    return checks


def ingestion_checks(columns: Sequence[str] = INGESTION_FIELDS) -> list[Column]:
    """One null check per column whose absence is an ingestion error."""
    return [null_check(c) for c in columns]


def structuring_category_columns(is_legacy: Column) -> list[Column]:
    """The two structuring categories, in stage column order."""
    return [
        *category_columns(INGESTION_ERROR_RUNTIME, ingestion_checks()),
        *category_columns(MISSING_RAW_DATA, missing_raw_data_checks(is_legacy)),
    ]


def classify_structuring(df: DataFrame, is_legacy: Column | None = None) -> DataFrame:
    """Add the ingestion-error and missing-raw-data categories to canonical rows."""
    legacy = is_legacy if is_legacy is not None else F.lit(False)
    return df.select("*", *structuring_category_columns(legacy))


def unmapped_checks(schema: StructType = VALIDATED_FACT) -> list[Column]:
    """One check per ``X_DSP`` / ``FKID_X`` pair of the schema, in schema order."""
    return [unmapped_check(f"{x}_DSP", f"FKID_{x}") for x in dictionary_fields(schema)]


def enriching_category_columns(
    schema: StructType = VALIDATED_FACT,
    mandatory: Sequence[str] = VALIDATED_FACT_MANDATORY,
    product_column: str | None = "FKID_DP_PRODUCT",
) -> list[Column]:
    """Flag and message columns of the missing-product, missing-dictionary and undefined categories."""
    product_checks = [null_check(product_column)] if product_column in schema.fieldNames() else []
    return [
        *category_columns(MISSING_REFERENTIAL, product_checks),
        *category_columns(MISSING_DICTIONARY, unmapped_checks(schema)),
        *category_columns(UNDEFINED_REJECTION_REASON, [null_check(c) for c in mandatory]),
    ]


def classify_enriching(
    df: DataFrame,
    schema: StructType = VALIDATED_FACT,
    mandatory: Sequence[str] = VALIDATED_FACT_MANDATORY,
    product_column: str | None = "FKID_DP_PRODUCT",
) -> DataFrame:
    """Add the missing-product, missing-dictionary and undefined categories."""
    return df.select("*", *enriching_category_columns(schema, mandatory, product_column))


def resolve_rejects(df: DataFrame, categories: Sequence[str] = CATEGORY_PRIORITY) -> DataFrame:
    """``BLV_ERROR``, and the first flagged category with only its messages (null when accepted)."""
    flags = [F.col(f"BLV_ERROR_{c}") for c in categories]
    any_flag = flags[0]
    for flag in flags[1:]:
        any_flag = any_flag | flag
    category = F.coalesce(*[F.when(F.col(f"BLV_ERROR_{c}"), F.lit(c)) for c in categories])
    messages = F.coalesce(*[F.when(F.col(f"BLV_ERROR_{c}"), F.col(f"BLV_MESSAGES_{c}")) for c in categories])
    return df.withColumns({"BLV_ERROR": any_flag, "BLV_ERROR_CATEGORY": category, "BLV_MESSAGES": messages})
