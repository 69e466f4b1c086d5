"""Dictionary mapping: raw store labels to dimension keys.

Dictionaries live in one table of entries ``(table_name, dsp_code,
audit_status, value, family_value, ref_id)``.  Only entries of the row's store
with status ``set`` are used, and labels and values are compared after
Unicode lower-casing and removing leading and trailing U+0020 spaces (tabs and
no-break spaces stay).  A null label never maps.

Three modes:

* ``exact``     the value equals the label.  One left equi-join of the fact
                rows with the dictionary; the planner broadcasts the dictionary
                when its measured size allows (dictionaries are fixed-size).
* ``contains``  the longest value contained in the label wins, then the
                lowest key; an empty value hits every label and so acts as a
                default.  Resolved on *distinct* labels only, then joined back.
* ``fallback``  exact first; labels without an exact hit then use the
                contains rule on the distinct non-empty family values.

Substring resolution uses equi-joins only: each distinct label takes the value
lengths its store's dictionary uses (read once from the fixed-size dictionary),
is exploded into its substrings of those lengths, and is joined to the values.
Work is linear in label length and needs no nested-loop join.

Before mapping, a job checks every dictionary it uses for values held twice
(``duplicate_keys``), because such entries would multiply fact rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.ranking import top_per_group
from playledger.session import materialise

ACTIVE = "set"
EXACT, CONTAINS, FALLBACK = "exact", "contains", "fallback"


@dataclass(frozen=True)
class DictionaryBinding:
    """Which dictionary turns which label column into which key column, and how."""

    table_name: str
    label: str
    key: str
    mode: str = EXACT
    fallback_stores: tuple[str, ...] = ()  # stores that use the fallback rule instead of ``mode``


#: The five dictionaries of a store usage report.
REPORT_BINDINGS = (
    DictionaryBinding("t_iso_country_mapping", "STREAM_COUNTRY_DSP", "FKID_STREAM_COUNTRY"),
    DictionaryBinding("t_client_age_band_mapping", "CLIENT_AGE_BAND_DSP", "FKID_CLIENT_AGE_BAND"),
    DictionaryBinding("t_client_gender_mapping", "CLIENT_GENDER_DSP", "FKID_CLIENT_GENDER"),
    DictionaryBinding(
        "t_client_offer_mapping", "CLIENT_OFFER_DSP", "FKID_CLIENT_OFFER", fallback_stores=("amazon-stream",)
    ),
    DictionaryBinding(
        "t_retailer_offer_mapping", "DSP_OFFER_DSP", "FKID_DSP_OFFER", fallback_stores=("amazon-stream",)
    ),
)


class DuplicateDictionaryEntryError(ValueError):
    """Raised when an active dictionary holds one normalised value twice for a store."""

    def __init__(self, duplicates: list[tuple[str, str, str, int]]):
        self.duplicates = duplicates
        listed = "; ".join(f"{t} / {d} / '{v}' x{n}" for t, d, v, n in duplicates)
        super().__init__(f"dictionary values held more than once: {listed}")


def normalise(label: Column) -> Column:
    """Unicode lower case without leading and trailing U+0020 spaces."""
    return F.lower(F.btrim(label, F.lit(" ")))


def active_entries(entries: DataFrame, table_name: str) -> DataFrame:
    """Entries of one dictionary table with status ``set``."""
    return entries.where((F.col("table_name") == F.lit(table_name)) & (F.col("audit_status") == F.lit(ACTIVE)))


def duplicate_keys(
    entries: DataFrame, table_names: Iterable[str] | None = None, dsp_codes: DataFrame | None = None
) -> DataFrame:
    """Normalised values held by two or more active entries of one table and store.

    ``dsp_codes`` (a one-column DataFrame of store codes) limits the check to
    the stores a job maps.  Entries sharing a key but not a value are fine.
    """
    active = entries.where(F.col("audit_status") == F.lit(ACTIVE))
    if table_names is not None:
        active = active.where(F.col("table_name").isin(*sorted(set(table_names))))
    if dsp_codes is not None:
        stores = dsp_codes.select(F.col(dsp_codes.columns[0]).alias("dsp_code")).distinct()
        active = active.join(stores, "dsp_code", "left_semi")
    return (
        active.groupBy(
            F.col("table_name").alias("TABLE_NAME"),
            F.col("dsp_code").alias("DSP_CODE"),
            normalise(F.col("value")).alias("VALUE"),
        )
        .agg(F.count(F.lit(1)).alias("ENTRIES"))
        .where(F.col("ENTRIES") > 1)
    )


def assert_unique_dictionaries(
    entries: DataFrame, table_names: Iterable[str], dsp_codes: DataFrame | None = None, shown: int = 20
) -> None:
    """Fail before mapping if any used dictionary holds a value twice; one aggregation for all of them."""
    found = duplicate_keys(entries, table_names, dsp_codes).limit(shown).collect()
    if found:
        raise DuplicateDictionaryEntryError([(r.TABLE_NAME, r.DSP_CODE, r.VALUE, r.ENTRIES) for r in found])


def _dictionary(entries: DataFrame, table_name: str, value_column: str = "value") -> DataFrame:
    """(store, normalised value, key) of a table's active entries."""
    return active_entries(entries, table_name).select(
        F.col("dsp_code").alias("__d_dsp"),
        normalise(F.col(value_column)).alias("__d_value"),
        F.col("ref_id").alias("__d_key"),
    )


def _value_lengths(dictionary: DataFrame) -> Column:
    """Per row's store, the array of value lengths its dictionary uses (one small read of a fixed table)."""
    by_store: dict[str, list[int]] = {}
    for row in dictionary.select("__d_dsp", F.length("__d_value").alias("__len")).distinct().collect():
        by_store.setdefault(row["__d_dsp"], []).append(row["__len"])
    lengths = F.array().cast("array<int>")
    for store, values in sorted(by_store.items(), key=lambda item: str(item[0])):
        lengths = F.when(F.col("__dsp") == F.lit(store), F.array(*[F.lit(v) for v in sorted(values)])).otherwise(
            lengths
        )
    return lengths


def _resolve_contained(labels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Best containing entry per distinct (store, label): longest value, then lowest key.

    ``labels`` has ``__dsp`` and ``__label`` (already normalised, non-null).
    """
    per_length = labels.withColumn("__len", F.explode(_value_lengths(dictionary)))
    label_length = F.length("__label")
    starts = (
        F.when(F.col("__len") == 0, F.array(F.lit(1)))
        .when(label_length >= F.col("__len"), F.sequence(F.lit(1), label_length - F.col("__len") + F.lit(1)))
        .otherwise(F.array().cast("array<int>"))
    )
    pieces = per_length.select(
        "__dsp", "__label", "__len", F.explode(starts).alias("__start")
    ).select("__dsp", "__label", "__len", F.substring("__label", F.col("__start"), F.col("__len")).alias("__piece"))
    hits = pieces.join(
        dictionary, (F.col("__dsp") == F.col("__d_dsp")) & (F.col("__piece") == F.col("__d_value"))
    ).select("__dsp", "__label", "__len", "__d_key").distinct()
    best = top_per_group(hits, ["__dsp", "__label"], [F.col("__len").desc(), F.col("__d_key").asc()])
    return best.select("__dsp", "__label", F.col("__d_key").alias("__key"))


def _distinct_labels(df: DataFrame, dsp: Column, label: str) -> DataFrame:
    return (
        df.select(dsp.alias("__dsp"), normalise(F.col(label)).alias("__label"))
        .where(F.col("__label").isNotNull() & F.col("__dsp").isNotNull())
        .distinct()
    )


def _join_back(df: DataFrame, dsp: Column, label: str, resolved: DataFrame, key: str) -> DataFrame:
    """Join resolved distinct labels back to every row.

    The resolved labels are materialised once, so Spark plans the join by their measured size.
    """
    resolved = materialise(resolved, "resolved_labels")
    keyed = df.withColumns({"__row_dsp": dsp, "__row_label": normalise(F.col(label))})
    joined = keyed.join(
        resolved,
        (F.col("__row_dsp") == F.col("__dsp")) & (F.col("__row_label") == F.col("__label")),
        "left",
    )
    return joined.withColumn(key, F.col("__key")).drop("__row_dsp", "__row_label", "__dsp", "__label", "__key")


def lowest_key_per_value(dictionary: DataFrame) -> DataFrame:
    """One entry per (store, normalised value): the lowest key.  For jobs that resolve repeats."""
    return top_per_group(dictionary, ["__d_dsp", "__d_value"], [F.col("__d_key").asc()])


def map_exact(
    df: DataFrame,
    entries: DataFrame,
    binding: DictionaryBinding,
    dsp: Column | None = None,
    resolve_repeats: bool = False,
) -> DataFrame:
    """Add ``binding.key``: the key of the entry whose value equals the label, or null.

    With ``resolve_repeats`` a value held twice maps to its lowest key instead
    of multiplying rows; without it the caller must have run the duplicate guard.
    """
    dsp = F.col("FKID_DSP") if dsp is None else dsp
    dictionary = _dictionary(entries, binding.table_name)
    if resolve_repeats:
        dictionary = lowest_key_per_value(dictionary)
    joined = df.join(
        dictionary, (dsp == F.col("__d_dsp")) & (normalise(F.col(binding.label)) == F.col("__d_value")), "left"
    )
    return joined.withColumn(binding.key, F.col("__d_key")).drop("__d_dsp", "__d_value", "__d_key")


def map_contains(df: DataFrame, entries: DataFrame, binding: DictionaryBinding, dsp: Column | None = None) -> DataFrame:
    """Add ``binding.key``: the longest dictionary value contained in the label wins, then the lowest key."""
    dsp = F.col("FKID_DSP") if dsp is None else dsp
    resolved = _resolve_contained(_distinct_labels(df, dsp, binding.label), _dictionary(entries, binding.table_name))
    return _join_back(df, dsp, binding.label, resolved, binding.key)


def resolve_fallback(labels: DataFrame, entries: DataFrame, table_name: str) -> DataFrame:
    """Per distinct (store, label): exact key first, else the best contained family value."""
    exact = _dictionary(entries, table_name)
    exact_hits = labels.join(
        exact, (F.col("__dsp") == F.col("__d_dsp")) & (F.col("__label") == F.col("__d_value"))
    ).select("__dsp", "__label", F.col("__d_key").alias("__key"), F.lit("exact").alias("__mode"))
    # A value held twice keeps one row per label: the lowest key.
    exact_hits = top_per_group(exact_hits, ["__dsp", "__label"], [F.col("__key").asc()])
    families = (
        active_entries(entries, table_name)
        .where(F.col("family_value").isNotNull())
        .select(
            F.col("dsp_code").alias("__d_dsp"),
            normalise(F.col("family_value")).alias("__d_value"),
            F.col("ref_id").alias("__d_key"),
        )
        .where(F.col("__d_value") != F.lit(""))
        .distinct()
    )
    unmatched = labels.join(exact_hits.select("__dsp", "__label"), ["__dsp", "__label"], "left_anti")
    family_hits = _resolve_contained(unmatched, families).withColumn("__mode", F.lit("family"))
    return exact_hits.unionByName(family_hits)


def map_fallback(df: DataFrame, entries: DataFrame, binding: DictionaryBinding, dsp: Column | None = None) -> DataFrame:
    """Add ``binding.key`` by exact value first, then by contained family value."""
    dsp = F.col("FKID_DSP") if dsp is None else dsp
    resolved = resolve_fallback(_distinct_labels(df, dsp, binding.label), entries, binding.table_name)
    return _join_back(df, dsp, binding.label, resolved.drop("__mode"), binding.key)


def map_dictionary(
    df: DataFrame,
    entries: DataFrame,
    binding: DictionaryBinding,
    dsp: Column | None = None,
    stores: Iterable[str] | None = None,
    resolve_repeats: bool = False,
) -> DataFrame:
    """Apply one binding; stores listed in ``fallback_stores`` use the fallback rule.

    ``stores`` (the store codes present in ``df``, when known) lets the plan
    skip the fallback branch, and its extra shuffles, when no row needs it.
    """
    dsp = F.col("FKID_DSP") if dsp is None else dsp
    modes = {EXACT: map_exact, CONTAINS: map_contains, FALLBACK: map_fallback}
    needs_fallback = bool(binding.fallback_stores) and (
        stores is None or bool(set(stores) & set(binding.fallback_stores))
    )
    def apply(frame: DataFrame, store: Column) -> DataFrame:
        if binding.mode == EXACT:
            return map_exact(frame, entries, binding, store, resolve_repeats)
        return modes[binding.mode](frame, entries, binding, store)

    if not needs_fallback:
        return apply(df, dsp)
    uses_fallback = dsp.isin(*binding.fallback_stores)
    main = apply(df, F.when(~uses_fallback, dsp))
    fallback_key = f"__fallback_{binding.key}"
    fallback = DictionaryBinding(binding.table_name, binding.label, fallback_key, FALLBACK)
    both = map_fallback(main, entries, fallback, F.when(uses_fallback, dsp))
    return both.withColumn(binding.key, F.coalesce(F.col(binding.key), F.col(fallback_key))).drop(fallback_key)


def map_dimensions(
    df: DataFrame,
    entries: DataFrame,
    bindings: Sequence[DictionaryBinding] = REPORT_BINDINGS,
    dsp: Column | None = None,
    dsp_codes: DataFrame | None = None,
) -> DataFrame:
    """Check every used dictionary for duplicates in one pass, then resolve each binding."""
    assert_unique_dictionaries(entries, [b.table_name for b in bindings], dsp_codes)
    stores = None
    if dsp_codes is not None:
        stores = [r[0] for r in dsp_codes.distinct().collect()]
    for binding in bindings:
        df = map_dictionary(df, entries, binding, dsp, stores)
    return df


def assert_unique_dates(dates: DataFrame, date_column: str = "date") -> None:
    """Fail if the date dimension holds one date twice."""
    repeated = dates.groupBy(date_column).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise ValueError(f"date dimension repeats dates: {[r[date_column] for r in repeated]}")


def date_dimension_lookup(
    df: DataFrame,
    dates: DataFrame,
    date_column: str = "STREAM_DATE_DSP",
    key: str = "FKID_STREAM_DATE",
    check: bool = True,
) -> DataFrame:
    """Add the integer key of each row's date (null if the day is missing or the date null)."""
    if check:
        assert_unique_dates(dates)
    calendar = dates.select(F.col("date").alias("__calendar_date"), F.col("pkid_date").alias("__calendar_key"))
    joined = df.join(calendar, F.col(date_column) == F.col("__calendar_date"), "left")
    return joined.withColumn(key, F.col("__calendar_key")).drop("__calendar_date", "__calendar_key")
