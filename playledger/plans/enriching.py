"""Enrichment: the structured stage to the validated fact.

For every structured row: the product version valid on its date, the
demographic fact key, the date key, the five dictionary keys, audit and date
part columns, and one outcome (accepted, or rejected with the first flagged
category).  Accepted plus rejected rows always equal the input rows.

Guards run before any row is mapped: the date dimension must not repeat a
date and no used dictionary may hold a value twice for a mapped store.

Plan shape: product matching works on distinct (route, store id, date) probes
and joins back once on those keys, the only exchange of fact rows; a match table
that is measured to be small needs none.  The date dimension and
dictionaries are small fixed tables that the planner broadcasts by their
measured size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.identifiers import fact_key
from playledger.operators import cleanse, dictionaries, matching, quality
from playledger.operators.catalogue import STORE_ID_ROUTING
from playledger.operators.conform import enforce_schema
from playledger.schemas import VALIDATED_FACT
from playledger.sources import tables


def file_store_pairs(report_files: DataFrame) -> set[tuple[str | None, str | None]]:
    """The (distributor, store) pairs of a report file list."""
    return {(r[0], r[1]) for r in report_files.select("distributor_code", "dsp_code").distinct().collect()}


def default_run_timestamp(report_files: DataFrame) -> dt.datetime | None:
    """The newest arrival time among the listed files.

    Stamping a run with it makes a re-run over the same inputs reproduce the
    same rows, which keeps restarts idempotent.
    """
    return report_files.agg(F.max("received_at")).first()[0]


def check_lookups(
    entries: DataFrame,
    dates: DataFrame,
    pairs: set[tuple[str | None, str | None]],
    bindings: Sequence[dictionaries.DictionaryBinding] = dictionaries.REPORT_BINDINGS,
) -> None:
    """Stop when a dictionary used for these stores repeats a value, or the calendar repeats a day.

    Both checks are aggregations over fixed-size tables and run as one job.
    """
    stores = sorted({dsp for _, dsp in pairs if dsp is not None})
    store_codes = entries.sparkSession.createDataFrame([(s,) for s in stores], "dsp_code string")
    repeated_values = dictionaries.duplicate_keys(entries, [b.table_name for b in bindings], store_codes).select(
        F.lit("dictionary").alias("kind"),
        F.col("TABLE_NAME").alias("table"),
        F.col("DSP_CODE").alias("store"),
        F.col("VALUE").alias("value"),
        F.col("ENTRIES").alias("entries"),
    )
    repeated_days = (
        dates.groupBy("date")
        .agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") > 1)
        .select(
            F.lit("date").alias("kind"),
            F.lit(None).cast("string").alias("table"),
            F.lit(None).cast("string").alias("store"),
            F.col("date").cast("string").alias("value"),
            "entries",
        )
    )
    found = repeated_values.unionByName(repeated_days).limit(40).collect()
    values = [(r.table, r.store, r.value, r.entries) for r in found if r.kind == "dictionary"]
    if values:
        raise dictionaries.DuplicateDictionaryEntryError(values[:20])
    days = [r.value for r in found if r.kind == "date"]
    if days:
        raise ValueError(f"date dimension repeats dates: {days[:5]}")


def file_overview(report_files: DataFrame) -> tuple[set[tuple[str | None, str | None]], dt.datetime | None]:
    """The (distributor, store) pairs of the listed files and their newest arrival time, in one pass."""
    rows = report_files.groupBy("distributor_code", "dsp_code").agg(F.max("received_at").alias("newest")).collect()
    newest = max((r.newest for r in rows if r.newest is not None), default=None)
    return {(r.distributor_code, r.dsp_code) for r in rows}, newest


def store_pairs(structured: DataFrame) -> set[tuple[str | None, str | None]]:
    """The (distributor, store) pairs present; few by nature, so collected to plan for them."""
    pairs = structured.select("FKID_DISTRIBUTOR", "FKID_DSP").distinct().collect()
    return {(r[0], r[1]) for r in pairs}


def enrich_report(
    structured: DataFrame,
    versions: DataFrame,
    entries: DataFrame,
    dates: DataFrame,
    run_timestamp: dt.datetime | None = None,
    attempt: int = 0,
    routing: Mapping[tuple[str, str], str] = STORE_ID_ROUTING,
    bindings: Sequence[dictionaries.DictionaryBinding] = dictionaries.REPORT_BINDINGS,
    pairs: set[tuple[str | None, str | None]] | None = None,
    lookups_checked: bool = False,
) -> DataFrame:
    """Validated fact rows for structured rows, as attempt ``attempt``.

    ``pairs`` are the (distributor, store) pairs of the input, e.g. from the
    report file list; they select the dictionaries to check, the catalogue
    routes to scan and whether a fallback dictionary branch is needed.  By
    default they are read from ``structured``.  ``lookups_checked`` skips the
    guards when the caller already ran ``check_lookups`` for these pairs.
    """
    keyed = attach_keys(
        structured, versions, entries, dates, run_timestamp, attempt, routing, bindings, pairs, lookups_checked
    )
    return enforce_schema(quality.resolve_rejects(quality.classify_enriching(keyed)), VALIDATED_FACT)


def attach_keys(
    structured: DataFrame,
    versions: DataFrame,
    entries: DataFrame,
    dates: DataFrame,
    run_timestamp: dt.datetime | None = None,
    attempt: int = 0,
    routing: Mapping[tuple[str, str], str] = STORE_ID_ROUTING,
    bindings: Sequence[dictionaries.DictionaryBinding] = dictionaries.REPORT_BINDINGS,
    pairs: set[tuple[str | None, str | None]] | None = None,
    lookups_checked: bool = False,
) -> DataFrame:
    """Structured rows with product, fact key, date and dictionary keys, date parts and audit time.

    Runs the date and dictionary guards first (unless already run); rejects are
    not yet classified.
    """
    pairs = store_pairs(structured) if pairs is None else pairs
    stores = sorted({dsp for _, dsp in pairs if dsp is not None})
    if not lookups_checked:
        check_lookups(entries, dates, pairs, bindings)
    used_routes = {pair: column for pair, column in routing.items() if pair in pairs}
    rows = structured.drop("RETRY_NUMBER").withColumn("RETRY_NUMBER", F.lit(attempt).cast("bigint"))
    if used_routes:
        rows = matching.attach_products(rows, versions, used_routes)
    else:
        rows = rows.withColumn("FKID_DP_PRODUCT", F.lit(None).cast("bigint"))
    rows = rows.withColumn("PKID_DSP_DEMOGRAPHIC_RAW", fact_key())
    rows = cleanse.date_parts(attach_dimension_keys(rows, entries, dates, stores, bindings))
    inserted = F.lit(run_timestamp).cast("timestamp") if run_timestamp else F.current_timestamp()
    return rows.withColumn("INSERT_TIMESTAMP", inserted)


def attach_dimension_keys(
    rows: DataFrame,
    entries: DataFrame,
    dates: DataFrame,
    stores: Sequence[str],
    bindings: Sequence[dictionaries.DictionaryBinding] = dictionaries.REPORT_BINDINGS,
) -> DataFrame:
    """Rows with their date key and dictionary keys; the caller has run ``check_lookups``."""
    rows = dictionaries.date_dimension_lookup(rows, dates, check=False)
    for binding in bindings:
        rows = dictionaries.map_dictionary(rows, entries, binding, stores=stores)
    return rows


def lookup_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The catalogue, dictionaries and calendar of a tables folder."""
    return {
        "versions": tables.read_table(spark, tables_dir, "product_versions"),
        "entries": tables.read_table(spark, tables_dir, "mapping_entries"),
        "dates": tables.read_table(spark, tables_dir, "date_dimension"),
    }
