"""Store usage reports: layouts and the line parser.

Report files arrive as tab-separated text, one row of ``report_lines`` per text
line, and ``report_files`` lists each delivered file with its report date,
store (DSP), distributor and report id.  The file's report date decides the
layout: the legacy layout (12 fields) was used until 2023-04-23, the current
one (13 fields) since 2023-04-24.

Parsing is done with native column expressions (``split``, anchored regular
expressions and ``try_cast``), never with a schema-inferring reader.  A line is
corrupt when its field count differs from its layout, a non-empty date field is
not a real ``yyyy-MM-dd`` date, or a non-empty integer field is not an
optionally signed base-10 integer that fits 64 bits.  Because every column is
derived from the whole line, the corruption verdict never depends on which
columns a later step selects.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playledger.schemas import ddl
from playledger.session import materialise
from playledger.sources.tables import spread

FIELD_SEPARATOR = "\t"
DATE_FORMAT = "yyyy-MM-dd"
#: Whole-value patterns (``\z`` so that a trailing line break never passes).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: First day of the current layout; earlier report dates use the legacy layout.
CURRENT_LAYOUT_SINCE = dt.date(2023, 4, 24)


@dataclass(frozen=True)
class ReportField:
    header: str  # name in the report header, used in reject messages
    name: str  # parsed column name
    type: str  # "string", "date" or "bigint"


@dataclass(frozen=True)
class ReportLayout:
    name: str
    fields: tuple[ReportField, ...]
    mandatory: tuple[str, ...]  # parsed names, in message order

    @property
    def schema(self) -> StructType:
        return ddl(", ".join(f"{f.name} {f.type}" for f in self.fields))

    def header_of(self, name: str) -> str:
        return next(f.header for f in self.fields if f.name == name)


CURRENT_LAYOUT = ReportLayout(
    "current",
    (
        ReportField("Report Date", "report_date", "date"),
        ReportField("Apple Identifier", "apple_identifier", "string"),
        ReportField("Storefront Name", "storefront_name", "string"),
        ReportField("Subscription Type", "subscription_type", "string"),
        ReportField("Subscription Mode", "subscription_mode", "string"),
        ReportField("Action Type", "action_type", "bigint"),
        ReportField("Gender", "gender", "string"),
        ReportField("Age Band", "age_band", "string"),
        ReportField("Audio Format", "audio_format", "string"),
        ReportField("Listeners", "listeners", "bigint"),
        ReportField("Streams", "streams", "bigint"),
        ReportField("Listeners Last 7 Days", "listeners_last_7_days", "bigint"),
        ReportField("Streams Last 7 Days", "streams_last_7_days", "bigint"),
    ),
    ("report_date", "apple_identifier", "subscription_mode", "streams", "listeners"),
)

LEGACY_LAYOUT = ReportLayout(
    "legacy",
    (
        ReportField("Report Date", "report_date", "date"),
        ReportField("Apple Identifier", "apple_identifier", "string"),
        ReportField("Storefront Name", "storefront_name", "string"),
        ReportField("Membership Type", "membership_type", "string"),
        ReportField("Membership Mode", "membership_mode", "string"),
        ReportField("Action Type", "action_type", "bigint"),
        ReportField("Gender", "gender", "string"),
        ReportField("Age Band", "age_band", "string"),
        ReportField("Listeners", "listeners", "bigint"),
        ReportField("Streams", "streams", "bigint"),
        ReportField("Listeners Last 7 Days", "listeners_last_7_days", "bigint"),
        ReportField("Streams Last 7 Days", "streams_last_7_days", "bigint"),
    ),
    ("report_date", "apple_identifier", "membership_mode", "streams", "listeners"),
)

#: Legacy columns that carry the same meaning as a current column.
LEGACY_TO_CURRENT = {"membership_type": "subscription_type", "membership_mode": "subscription_mode"}

#: The raw report columns under their current names, in layout order.
RAW_COLUMNS = tuple(f.name for f in CURRENT_LAYOUT.fields)

#: Columns of a parsed report line.
SCAN_COLUMNS = ("file_name", "line_no", *RAW_COLUMNS, "corrupt_record")
LEGACY_SCAN_COLUMNS = ("file_name", "line_no", *(f.name for f in LEGACY_LAYOUT.fields), "corrupt_record")

#: File attributes carried next to each parsed line.
FILE_COLUMNS = ("report_id", "dsp_code", "distributor_code", "is_legacy")


def whole_integer(text: Column) -> Column:
    """``text`` as a 64-bit integer when it is an optionally signed whole number that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def _typed(text: Column, type_name: str) -> tuple[Column, Column]:
    """(value, is_bad) for one field's text; empty text was already turned into null."""
    if type_name == "string":
        return text, F.lit(False)
    if type_name == "date":
        value = F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))
    elif type_name == "bigint":
        value = whole_integer(text)
    else:
        raise ValueError(f"unsupported report field type {type_name}")
    return value, text.isNotNull() & value.isNull()


def tag_report_lines(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Attach each line to its listed file and mark header and blank lines.

    Lines of files missing from ``report_files`` are dropped.  The file list is
    counted and broadcast within the row bound, so lines never move for this
    join; a longer list is joined by shuffle, where adaptive execution splits
    the partition of a file that holds a large share of the lines.
    """
    files = report_files.select(
        "file_name",
        "report_id",
        "dsp_code",
        "distributor_code",
        (F.col("report_date") < F.lit(CURRENT_LAYOUT_SINCE)).alias("is_legacy"),
    )
    lines = spread(report_lines.select("file_name", "line_no", "line"))
    return lines.join(files, "file_name").withColumn(
        "is_data_line", (F.col("line_no") != F.lit(1)) & (F.col("line") != F.lit(""))
    )


def parse_tagged_lines(tagged: DataFrame) -> DataFrame:
    """Parse tagged lines into the raw report columns plus ``corrupt_record``.

    Legacy files fill ``subscription_type`` and ``subscription_mode`` from their
    membership fields and leave ``audio_format`` null.  A corrupt line has every
    parsed column null and its text in ``corrupt_record``.
    """
    carried = [c for c in tagged.columns if c not in ("line",)]
    # Each (position, type) of either layout is parsed once, in its own projection.
    slots = sorted({(p, f.type) for layout in (CURRENT_LAYOUT, LEGACY_LAYOUT) for p, f in enumerate(layout.fields)})
    positions = sorted({p for p, _ in slots})
    split = tagged.select(*carried, "line", F.split(F.col("line"), FIELD_SEPARATOR, -1).alias("__parts"))
    texts = split.select(
        *carried,
        "line",
        F.size("__parts").alias("__fields"),
        *[F.nullif(F.get(F.col("__parts"), p), F.lit("")).alias(f"__t{p}") for p in positions],
    )
    typed = texts.select(
        "*", *[_typed(F.col(f"__t{p}"), t)[0].alias(f"__v{p}_{t}") for p, t in slots if t != "string"]
    )

    def slot(position: int, type_name: str) -> Column:
        return F.col(f"__t{position}") if type_name == "string" else F.col(f"__v{position}_{type_name}")

    def bad(layout: ReportLayout) -> Column:
        flags = [F.col("__fields") != F.lit(len(layout.fields))]
        for position, field in enumerate(layout.fields):
            if field.type != "string":
                flags.append(F.col(f"__t{position}").isNotNull() & slot(position, field.type).isNull())
        return reduce(lambda a, b: a | b, flags)

    def value(layout: ReportLayout, name: str) -> Column:
        for position, field in enumerate(layout.fields):
            if LEGACY_TO_CURRENT.get(field.name, field.name) == name:
                return slot(position, field.type)
        return F.lit(None)

    flagged = typed.select("*", F.when(F.col("is_legacy"), bad(LEGACY_LAYOUT)).otherwise(bad(CURRENT_LAYOUT)).alias("__corrupt"))
    parsed = []
    for name in RAW_COLUMNS:
        layout_value = F.when(F.col("is_legacy"), value(LEGACY_LAYOUT, name)).otherwise(value(CURRENT_LAYOUT, name))
        parsed.append(F.when(~F.col("__corrupt"), layout_value).cast(CURRENT_LAYOUT.schema[name].dataType).alias(name))
    parsed.append(F.when(F.col("__corrupt"), F.col("line")).alias("corrupt_record"))
    # One struct per line: a filter on a parsed column then reads its value.  Over plain columns the optimizer
    # moves the filter below the parse and repeats the split and the casts for every use of a column in it.
    return flagged.select(*carried, F.inline(F.array(F.struct(*parsed))))


def parse_report_lines(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Every data line (header and blank lines skipped), parsed, with its file attributes."""
    tagged = tag_report_lines(report_files, report_lines).where("is_data_line").drop("is_data_line")
    return parse_tagged_lines(tagged)


def report_scan(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Parse every report line with the layout of its file's date, keeping malformed lines as corrupt."""
    return parse_report_lines(report_files, report_lines).select(*SCAN_COLUMNS)


def report_scan_legacy(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Lines of legacy-layout files, under the legacy column names (no audio format)."""
    legacy_files = report_files.where(F.col("report_date") < F.lit(CURRENT_LAYOUT_SINCE))
    parsed = parse_report_lines(legacy_files, report_lines)
    renamed = [F.col(LEGACY_TO_CURRENT.get(c, c)).alias(c) for c in LEGACY_SCAN_COLUMNS]
    return parsed.select(*renamed)


def report_scan_current(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Lines of current-layout files only."""
    current_files = report_files.where(F.col("report_date") >= F.lit(CURRENT_LAYOUT_SINCE))
    return report_scan(current_files, report_lines)


def corrupt_lines(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Quarantine: every malformed data line with its file and position, text byte for byte."""
    return (
        parse_report_lines(report_files, report_lines)
        .where(F.col("corrupt_record").isNotNull())
        .select("file_name", "line_no", F.col("corrupt_record").alias("line"))
    )


# Independent SQL (DuckDB) for the parsed report lines; tests compare the scan with it.
REPORT_SCAN_SQL = """
WITH files AS (
    SELECT file_name, report_date < DATE '2023-04-24' AS is_legacy FROM report_files
), split_lines AS (
    SELECT l.file_name, l.line_no, l.line, f.is_legacy, string_split(l.line, chr(9)) AS p
    FROM report_lines l JOIN files f USING (file_name)
    WHERE l.line_no <> 1 AND l.line <> ''
), fields AS (
    SELECT file_name, line_no, line, is_legacy, len(p) AS n,
           nullif(p[1], '') AS f1, nullif(p[2], '') AS f2, nullif(p[3], '') AS f3, nullif(p[4], '') AS f4,
           nullif(p[5], '') AS f5, nullif(p[6], '') AS f6, nullif(p[7], '') AS f7, nullif(p[8], '') AS f8,
           nullif(p[9], '') AS f9, nullif(p[10], '') AS f10, nullif(p[11], '') AS f11,
           nullif(p[12], '') AS f12, nullif(p[13], '') AS f13
    FROM split_lines
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f1 AS DATE) END AS d1,
           CASE WHEN regexp_full_match(f6, '[+-]?[0-9]+') THEN TRY_CAST(f6 AS BIGINT) END AS i6,
           CASE WHEN regexp_full_match(f9, '[+-]?[0-9]+') THEN TRY_CAST(f9 AS BIGINT) END AS i9,
           CASE WHEN regexp_full_match(f10, '[+-]?[0-9]+') THEN TRY_CAST(f10 AS BIGINT) END AS i10,
           CASE WHEN regexp_full_match(f11, '[+-]?[0-9]+') THEN TRY_CAST(f11 AS BIGINT) END AS i11,
           CASE WHEN regexp_full_match(f12, '[+-]?[0-9]+') THEN TRY_CAST(f12 AS BIGINT) END AS i12,
           CASE WHEN regexp_full_match(f13, '[+-]?[0-9]+') THEN TRY_CAST(f13 AS BIGINT) END AS i13
    FROM fields
), judged AS (
    SELECT *,
           CASE WHEN is_legacy THEN
                n <> 12 OR (f1 IS NOT NULL AND d1 IS NULL) OR (f6 IS NOT NULL AND i6 IS NULL)
                OR (f9 IS NOT NULL AND i9 IS NULL) OR (f10 IS NOT NULL AND i10 IS NULL)
                OR (f11 IS NOT NULL AND i11 IS NULL) OR (f12 IS NOT NULL AND i12 IS NULL)
           ELSE
                n <> 13 OR (f1 IS NOT NULL AND d1 IS NULL) OR (f6 IS NOT NULL AND i6 IS NULL)
                OR (f10 IS NOT NULL AND i10 IS NULL) OR (f11 IS NOT NULL AND i11 IS NULL)
                OR (f12 IS NOT NULL AND i12 IS NULL) OR (f13 IS NOT NULL AND i13 IS NULL)
           END AS corrupt
    FROM typed
)
SELECT file_name, line_no,
       CASE WHEN NOT corrupt THEN d1 END AS report_date,
       CASE WHEN NOT corrupt THEN f2 END AS apple_identifier,
       CASE WHEN NOT corrupt THEN f3 END AS storefront_name,
       CASE WHEN NOT corrupt THEN f4 END AS subscription_type,
       CASE WHEN NOT corrupt THEN f5 END AS subscription_mode,
       CASE WHEN NOT corrupt THEN i6 END AS action_type,
       CASE WHEN NOT corrupt THEN f7 END AS gender,
       CASE WHEN NOT corrupt THEN f8 END AS age_band,
       CASE WHEN NOT corrupt AND NOT is_legacy THEN f9 END AS audio_format,
       CASE WHEN NOT corrupt THEN CASE WHEN is_legacy THEN i9 ELSE i10 END END AS listeners,
       CASE WHEN NOT corrupt THEN CASE WHEN is_legacy THEN i10 ELSE i11 END END AS streams,
       CASE WHEN NOT corrupt THEN CASE WHEN is_legacy THEN i11 ELSE i12 END END AS listeners_last_7_days,
       CASE WHEN NOT corrupt THEN CASE WHEN is_legacy THEN i12 ELSE i13 END END AS streams_last_7_days,
       CASE WHEN corrupt THEN line END AS corrupt_record,
       is_legacy
FROM judged
"""


#: Delivered report file names: ``streams_<yyyymmdd>_<report id>_v<iteration>.csv``.
FILE_NAME_PATTERN = r"^streams_([0-9]{8})_(.+)_v([0-9]+)\.csv$"


def delivered_lines(reader: DataFrameReader | DataStreamReader, folder: str, pattern: str = "streams_*.csv") -> DataFrame:
    """Lines of delivered text files, each with the start of the split that it was read in."""
    return reader.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.regexp_replace("value", "\r\\z", "").alias("line"),
    )


def read_delivered_lines(spark: SparkSession, folder: str, pattern: str = "streams_*.csv") -> DataFrame:
    """Report files delivered as text in a folder, as (file_name, line_no, line, received_at) rows.

    Large files are read in splits by many tasks.  A trailing line break does
    not create an extra line, and an empty file has no lines.
    """
    return number_delivered_lines(delivered_lines(spark.read, folder, pattern))


def number_delivered_lines(lines: DataFrame) -> DataFrame:
    """Number ``delivered_lines`` 1..N per file.

    Lines of a split lie in file order in one task, so their positions are
    stored once, and the counts of the earlier splits give each split its offset.
    """
    placed = materialise(lines.withColumn("__pos", F.monotonically_increasing_id()), "delivered_lines")
    splits = placed.groupBy("file_name", "__split").agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy("file_name").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__rows").over(earlier), F.lit(0))
    offsets = materialise(splits.select("file_name", "__split", (before - F.col("__first") + 1).alias("__base")), "split_offsets")
    numbered = placed.join(offsets, ["file_name", "__split"])
    return numbered.select("file_name", (F.col("__pos") + F.col("__base")).alias("line_no"), "line", "received_at")


def files_from_names(lines: DataFrame, dsp_code: str, distributor_code: str | None) -> DataFrame:
    """The file list of delivered lines, with report date, id and iteration read from each file name.

    The name carries the numeric report id; where the delivering store sends
    another form (such as ``R-2``) its own file list remains the source of truth.
    """
    named = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return named.select(
        "file_name",
        F.regexp_extract("file_name", FILE_NAME_PATTERN, 2).alias("report_id"),
        F.regexp_extract("file_name", FILE_NAME_PATTERN, 3).try_cast("int").alias("report_iteration"),
        F.lit(dsp_code).alias("dsp_code"),
        F.lit(distributor_code).cast("string").alias("distributor_code"),
        F.try_to_date(F.regexp_extract("file_name", FILE_NAME_PATTERN, 1), "yyyyMMdd").alias("report_date"),
        "received_at",
    )
