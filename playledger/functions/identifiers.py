"""Industry identifiers and keys as native column expressions.

* ISRC (recording code) and UPC (product code) normalisers.
* GRid (release identifier) parsers that yield track and album ids.
* The fact key (64-bit xxHash chain) and the client pseudonym (32-bit Murmur3).
* Country and account-name recoding through one simultaneous map lookup.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Columns of the demographic fact key, in hashing order.
FACT_KEY_COLUMNS = (
    "FKID_DSP",
    "FKID_DISTRIBUTOR",
    "FKID_DP_PRODUCT",
    "STREAM_DATE_DSP",
    "STREAM_COUNTRY_DSP",
    "CLIENT_AGE_BAND_DSP",
    "CLIENT_GENDER_DSP",
    "DSP_OFFER_DSP",
)

#: GRids of the fixed issuer: 'A1', '0320W', a kind letter with 9 digits and a
#: check character, with optional hyphens between the four parts.
GRID_TRACK_PATTERN = r"^A1-?0320W-?T([0-9]{9})-?[0-9A-Z]\z"
GRID_ALBUM_PATTERN = r"^A1-?0320W-?A([0-9]{9})-?[0-9A-Z]\z"
#: Prefix that asset registries put before a GRid.
ASSET_GRID_PREFIX = "AT_"

#: Obsolete or non-standard country codes and their current code.
OBSOLETE_COUNTRIES = {
    "UK": "GB",
    "EN": "GB",
    "GG": "GB",
    "IM": "GB",
    "JE": "GB",
    "SP": "ES",
    "BL": "GP",
    "FX": "FR",
    "ME": "CS",
    "RS": "CS",
    "SX": "NL",
    "BQ": "NL",
    "SS": "SD",
}
#: Country code for a missing value.
UNKNOWN_COUNTRY = "ZZ"


def fact_key(columns: tuple[str, ...] = FACT_KEY_COLUMNS) -> Column:
    """Demographic fact key: chained XXH64 from seed 42, nulls skipped, as signed decimal text.

    Strings hash their UTF-8 bytes, longs 8 bytes and dates their 4-byte day
    number.  It is not unique: rows differing only in other columns share it.
    """
    return F.xxhash64(*[F.col(c) for c in columns]).cast("string")


def client_pseudonym(column: str = "ID_CLIENT_IDENTIFIER") -> Column:
    """32-bit Murmur3 (seed 42) of a client id, as text; a null id gives ``42``."""
    return F.hash(F.col(column)).cast("string")


def normalise_isrc(column: Column) -> Column:
    """Hyphenate a 12-character ISRC as 2-3-2-5; other values pass unchanged."""
    return F.when(
        F.length(column) == 12,
        F.concat_ws(
            "-",
            F.substring(column, 1, 2),
            F.substring(column, 3, 3),
            F.substring(column, 6, 2),
            F.substring(column, 8, 5),
        ),
    ).otherwise(column)


def normalise_upc(column: Column) -> Column:
    """Left-pad a UPC with zeros to 13 characters; a longer code is cut to its first 13."""
    return F.lpad(column, 13, "0")


def _grid_number(column: Column, pattern: str) -> Column:
    return F.when(column.rlike(pattern), F.regexp_extract(column, pattern, 1).try_cast("int"))


def grid_track_id(column: Column) -> Column:
    """Track id of a track GRid of the fixed issuer, else null (check character not verified)."""
    return _grid_number(column, GRID_TRACK_PATTERN)


def grid_album_id(column: Column) -> Column:
    """Album id of an album GRid of the fixed issuer, else null."""
    return _grid_number(column, GRID_ALBUM_PATTERN)


def strip_asset_prefix(column: Column) -> Column:
    """Remove one leading ``AT_`` from an asset registry's GRid."""
    return F.when(
        column.startswith(ASSET_GRID_PREFIX), F.substring(column, len(ASSET_GRID_PREFIX) + 1, 1 << 30)
    ).otherwise(column)


def lookup_map(mapping: Mapping[str, str]) -> Column:
    """A literal map column, for one simultaneous lookup (never chained replacements)."""
    return F.create_map(*[F.lit(v) for pair in sorted(mapping.items()) for v in pair])


def recode(column: Column, mapping: Mapping[str, str]) -> Column:
    """The mapped value when ``column`` is a key (exact, case-sensitive), else the value itself."""
    if not mapping:
        return column
    return F.coalesce(F.try_element_at(lookup_map(mapping), column), column)


def recode_country(column: Column, mapping: Mapping[str, str] = OBSOLETE_COUNTRIES) -> Column:
    """Current country code; null, empty or whitespace-only values become ``ZZ``."""
    blank = column.isNull() | column.rlike(r"(?U)^\s*\z")
    return F.when(blank, F.lit(UNKNOWN_COUNTRY)).otherwise(recode(column, mapping))
