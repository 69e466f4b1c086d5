"""Stage contracts: the columns and types each stored stage must carry.

Schemas are written as DDL strings so they read like the tables they describe.
Nullability is a data rule checked by the validation step, not by the schema,
so every field here is nullable.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Reject categories, in priority order.
MISSING_RAW_DATA = "MISSING_RAW_DATA"
INGESTION_ERROR_RUNTIME = "INGESTION_ERROR_RUNTIME"
MISSING_REFERENTIAL = "MISSING_REFERENTIAL"
MISSING_DICTIONARY = "MISSING_DICTIONARY"
UNDEFINED_REJECTION_REASON = "UNDEFINED_REJECTION_REASON"
CATEGORY_PRIORITY = (
    MISSING_RAW_DATA,
    INGESTION_ERROR_RUNTIME,
    MISSING_REFERENTIAL,
    MISSING_DICTIONARY,
    UNDEFINED_REJECTION_REASON,
)

# Sentinel dimension keys: undefined (null key) and not available (absent column).
UNDEFINED_KEY = -1
NOT_AVAILABLE_KEY = -3


_SIMPLE_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "long": LongType(),
    "int": IntegerType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def data_type(text: str) -> DataType:
    """A Spark type from its SQL name: simple types, ``decimal(p,s)`` and ``array<...>``."""
    text = text.strip()
    if text.startswith("array<") and text.endswith(">"):
        return ArrayType(data_type(text[len("array<"):-1]))
    if text.startswith("decimal(") and text.endswith(")"):
        precision, scale = text[len("decimal("):-1].split(",")
        return DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[text]


def ddl(text: str) -> StructType:
    """Parse a compact ``name type, ...`` list into a StructType (no session needed)."""
    fields = []
    for item in re.split(r",(?![^()<>]*[)>])", " ".join(text.split())):
        name, type_text = item.strip().split(" ", 1)
        fields.append(StructField(name, data_type(type_text)))
    return StructType(fields)


# One row per distinct useful raw row, numbered within its report file.
STRUCTURED_STAGE = ddl(
    """
    ID_REPORT bigint, FKID_DISTRIBUTOR string, FKID_DSP string, STREAM_DATE_DSP date,
    STREAM_COUNTRY_DSP string, TRACK_STORE_ID_DSP string, CLIENT_AGE_BAND_DSP string,
    CLIENT_GENDER_DSP string, CLIENT_OFFER_DSP string, DSP_OFFER_DSP string,
    QUANTITY bigint, UNIQUE_LISTENER bigint,
    BLV_ERROR_INGESTION_ERROR_RUNTIME boolean, BLV_MESSAGES_INGESTION_ERROR_RUNTIME array<string>,
    BLV_ERROR_MISSING_RAW_DATA boolean, BLV_MESSAGES_MISSING_RAW_DATA array<string>,
    ID_STRUCTURING bigint
    """
)

# The structured stage as stored: keyed by report file and row id.
STRUCTURED_STAGE_WITH_FILE = StructType([StructField("FILE_NAME", StringType())] + STRUCTURED_STAGE.fields)

# One row per structured row and attempt.
VALIDATED_FACT = ddl(
    """
    FILE_NAME string, PKID_DSP_DEMOGRAPHIC_RAW string, FKID_DP_PRODUCT bigint, ID_REPORT bigint,
    FKID_DISTRIBUTOR string, FKID_DSP string, STREAM_DATE_DSP date, FKID_STREAM_DATE int,
    STREAM_DAY int, STREAM_MONTH int, STREAM_YEAR int,
    STREAM_COUNTRY_DSP string, FKID_STREAM_COUNTRY int, TRACK_STORE_ID_DSP string,
    CLIENT_AGE_BAND_DSP string, FKID_CLIENT_AGE_BAND int, CLIENT_GENDER_DSP string, FKID_CLIENT_GENDER int,
    CLIENT_OFFER_DSP string, FKID_CLIENT_OFFER int, DSP_OFFER_DSP string, FKID_DSP_OFFER int,
    QUANTITY bigint, UNIQUE_LISTENER bigint, INSERT_TIMESTAMP timestamp,
    BLV_ERROR_CATEGORY string, BLV_MESSAGES array<string>, BLV_ERROR boolean,
    ID_STRUCTURING bigint, RETRY_NUMBER bigint
    """
)

# Columns of the validated fact that must never be null on an accepted row.
VALIDATED_FACT_MANDATORY = (
    "PKID_DSP_DEMOGRAPHIC_RAW", "FKID_DP_PRODUCT", "ID_REPORT", "FKID_DISTRIBUTOR", "FKID_DSP",
    "STREAM_DATE_DSP", "FKID_STREAM_DATE", "STREAM_DAY", "STREAM_MONTH", "STREAM_YEAR",
    "QUANTITY", "UNIQUE_LISTENER", "ID_STRUCTURING", "RETRY_NUMBER",
)

# Store-neutral play-level stage (35 columns).
GENERIC_STAGE = ddl(
    """
    ID_REPORT bigint, FKID_DISTRIBUTOR string, FKID_DSP string, STREAM_DATE_DSP date,
    CLIENT_ACTION_TIMESTAMP_DSP timestamp, UTC_TIMESTAMP_OFFSET_DSP string, CLIENT_COUNTRY_DSP string,
    STREAM_COUNTRY_DSP string, ISRC_DSP string, TRACK_STORE_ID_DSP string, UPC_DSP string, CURRENCY_DSP string,
    CLIENT_AGE_BAND_DSP string, CLIENT_CACHED_PLAY_DSP string, CLIENT_DEVICE_DSP string, CLIENT_GENDER_DSP string,
    ID_CLIENT_IDENTIFIER string, CLIENT_OFFER_DSP string, CLIENT_OS_DSP string, CLIENT_PARTNER_DSP string,
    ORIGIN_SOURCE_STREAM_DSP string, MUSIC_CONTAINER_NAME_DSP string, MUSIC_CONTAINER_TYPE_DSP string,
    MUSIC_CONTAINER_ID_DSP string, DSP_OFFER_DSP string, CONTENT_SUBTYPE_DSP string, QUANTITY bigint,
    STREAM_PLAY_LENGTH decimal(22,8),
    BLV_ERROR_INGESTION_ERROR_RUNTIME boolean, BLV_MESSAGES_INGESTION_ERROR_RUNTIME array<string>,
    BLV_ERROR_MISSING_RAW_DATA boolean, BLV_MESSAGES_MISSING_RAW_DATA array<string>, ID_STRUCTURING bigint,
    AUDIO_FORMAT_DSP string, FIRST_TRACK_LISTENED int
    """
)

# Store-neutral play-level fact (60 columns).
GENERIC_FACT = ddl(
    """
    PKID_DSP_RAW string, FKID_DP_PRODUCT bigint, ID_REPORT bigint, FKID_DISTRIBUTOR string, FKID_DSP string,
    STREAM_DATE_DSP date, FKID_STREAM_DATE int, STREAM_DAY int, STREAM_MONTH int, STREAM_YEAR int,
    FKID_CLIENT_ACTION_DATE int, FKID_CLIENT_ACTION_TIME string, UTC_TIMESTAMP_OFFSET_DSP string,
    CLIENT_ACTION_TIMESTAMP_DSP timestamp, CLIENT_COUNTRY_DSP string, FKID_CLIENT_COUNTRY int,
    STREAM_COUNTRY_DSP string, FKID_STREAM_COUNTRY int, ISRC_DSP string, TRACK_STORE_ID_DSP string, UPC_DSP string,
    CURRENCY_DSP string, FKID_CURRENCY string, CLIENT_AGE_BAND_DSP string, FKID_CLIENT_AGE_BAND int,
    CLIENT_CACHED_PLAY_DSP string, FKID_CLIENT_CACHED_PLAY int, CLIENT_DEVICE_DSP string, FKID_CLIENT_DEVICE int,
    CLIENT_GENDER_DSP string, FKID_CLIENT_GENDER int, ID_CLIENT_IDENTIFIER string,
    CLIENT_OFFER_DSP string, FKID_CLIENT_OFFER int, CLIENT_OS_DSP string, FKID_CLIENT_OS int,
    CLIENT_PARTNER_DSP string, FKID_CLIENT_PARTNER int, ORIGIN_SOURCE_STREAM_DSP string,
    FKID_ORIGIN_SOURCE_STREAM int, MUSIC_CONTAINER_NAME_DSP string, MUSIC_CONTAINER_TYPE_DSP string,
    MUSIC_CONTAINER_ID_DSP string, FKID_MUSIC_CONTAINER_ID int, DSP_OFFER_DSP string, FKID_DSP_OFFER int,
    CONTENT_SUBTYPE_DSP string, FKID_CONTENT_SUBTYPE int, FKID_SALE_PRODUCT_TYPE int,
    AUDIO_FORMAT_DSP string, FKID_AUDIO_FORMAT int, QUANTITY long, TOTAL_AMOUNT decimal(22,8),
    WHOLEPRICE decimal(22,8), STREAM_PLAY_LENGTH decimal(22,8), TRACK_DURATION decimal(22,8),
    INSERT_TIMESTAMP timestamp, UPDATE_TIMESTAMP timestamp, IS_DELETED boolean, FIRST_TRACK_LISTENED int
    """
)

# Columns of the generic fact that must never be null on an accepted row.
GENERIC_FACT_MANDATORY = (
    "PKID_DSP_RAW", "FKID_DP_PRODUCT", "ID_REPORT", "FKID_DISTRIBUTOR", "FKID_DSP", "STREAM_DATE_DSP",
    "FKID_STREAM_DATE", "STREAM_DAY", "STREAM_MONTH", "STREAM_YEAR", "INSERT_TIMESTAMP",
)


def dictionary_fields(schema: StructType, exclude: tuple[str, ...] = ("MUSIC_CONTAINER_ID",)) -> list[str]:
    """Attributes X for which the schema holds both ``X_DSP`` and ``FKID_X``, in schema order."""
    names = set(schema.fieldNames())
    fields = []
    for name in schema.fieldNames():
        if name.endswith("_DSP") and name not in ("FKID_DSP",):
            attribute = name[: -len("_DSP")]
            if f"FKID_{attribute}" in names and attribute not in exclude:
                fields.append(attribute)
    return fields
