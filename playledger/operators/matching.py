"""Product matching: find the catalogue version a report or play row refers to.

A ``MatchRule`` says how one matcher joins probes to a prepared catalogue:
equal keys, optionally the right ``REF_TYPE``, and (for point-in-time rules)
the probe date within the version's inclusive validity.  A null key, date or
bound never matches.

Matching runs on *distinct probes* only, never on every fact row, so a store
id that fills a tenth of a report becomes a handful of (id, date) probes.

A cascade tries several rules in priority order and the first hit wins.  It is
one plan, not a chain: every rule's candidates are tagged with the rule's
priority, the probes themselves join the union as a no-hit candidate of the
lowest priority, and one window keeps the best row per probe.  Probe rows thus
never multiply and never vanish.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.catalogue import STORE_ID_ROUTING, route_of, routed_catalogue
from playledger.operators.ranking import top_per_group
from playledger.session import materialise

DATE_MATCHING = "DATE_MATCHING"
PRODUCT = "FKID_DP_PRODUCT"
ALGORITHM = "MATCHING_ALGORITHM"
#: Parts that rows without a probe key are dealt to, so that no single task gets all of them.
KEYLESS_PARTS = 4096


@dataclass(frozen=True)
class MatchRule:
    """One matcher: how probes meet a prepared catalogue and which candidate wins."""

    name: str
    probe_keys: tuple[str, ...]
    reference_keys: tuple[str, ...]
    ref_type: str | None = None  # required REF_TYPE of the reference row
    rank: tuple[str, ...] = ()  # reference columns, highest first (nulls last), before the product key
    dated: bool = True  # probe date within the reference validity
    product: str = "PKID_DP_PRODUCT"
    extras: Mapping[str, str] = field(default_factory=lambda: {"DURATION": "TRACK_DURATION"})


def rank_slots(rule: MatchRule) -> int:
    """Ranking columns of a rule: its own and the product key that breaks their ties."""
    return len(rule.rank) + 1


def candidates(
    probes: DataFrame,
    reference: DataFrame,
    rule: MatchRule,
    probe_columns: Sequence[str],
    date_column: str = DATE_MATCHING,
    priority: int = 0,
    extras: Mapping[str, str] | None = None,
    slots: int | None = None,
) -> DataFrame:
    """Every (probe, reference row) pair that satisfies the rule, with ``slots`` ranking columns (as many as it needs)."""
    slots = rank_slots(rule) if slots is None else slots
    extras = rule.extras if extras is None else extras
    ref = reference
    if rule.ref_type is not None:
        ref = ref.where(F.col("REF_TYPE") == F.lit(rule.ref_type))
    ranks = [*rule.rank, rule.product]
    ref = ref.select(
        *[F.col(k).alias(f"__rk{i}") for i, k in enumerate(rule.reference_keys)],
        *([F.col("START_DATE_VALIDITY").alias("__start"), F.col("END_DATE_VALIDITY").alias("__end")] if rule.dated else []),
        *[F.col(r).cast("bigint").alias(f"__rank{i}") for i, r in enumerate(ranks)],
        *[F.lit(None).cast("bigint").alias(f"__rank{i}") for i in range(len(ranks), slots)],
        F.col(rule.product).alias("__product"),
        *[(F.col(src) if src in reference.columns else F.lit(None)).alias(f"__x_{out}") for src, out in extras.items()],
    )
    condition = None
    for i, key in enumerate(rule.probe_keys):
        equal = F.col(key) == F.col(f"__rk{i}")
        condition = equal if condition is None else condition & equal
    if rule.dated:
        condition = condition & F.col(date_column).between(F.col("__start"), F.col("__end"))
    joined = probes.select(*probe_columns).join(ref, condition, "inner")
    return joined.select(
        *probe_columns,
        F.lit(priority).alias("__priority"),
        F.lit(rule.name).alias("__name"),
        *[f"__rank{i}" for i in range(slots)],
        "__product",
        *[f"__x_{out}" for out in extras.values()],
    )


def cascade(
    probes: DataFrame,
    steps: Sequence[tuple[MatchRule, DataFrame]],
    probe_columns: Sequence[str],
    date_column: str = DATE_MATCHING,
    extras: Mapping[str, str] | None = None,
    product_column: str = PRODUCT,
    algorithm_column: str | None = ALGORITHM,
    probes_are_distinct: bool = False,
) -> DataFrame:
    """First-hit-wins matching of distinct probes over prioritised rules.

    Returns one row per distinct probe with the winner's product, its extras
    (even when null) and the winning rule's name; all null without a hit.
    Probes are stored once, since every rule reads them; ``probes_are_distinct``
    says that the caller has done so.
    """
    extras = dict(steps[0][0].extras if extras is None else extras)
    slots = max(rank_slots(rule) for rule, _ in steps)
    distinct_probes = probes.select(*probe_columns)
    if not probes_are_distinct:
        distinct_probes = materialise(distinct_probes.distinct(), "probes")
    union = distinct_probes.select(
        *probe_columns,
        F.lit(len(steps)).alias("__priority"),
        F.lit(None).cast("string").alias("__name"),
        *[F.lit(None).cast("bigint").alias(f"__rank{i}") for i in range(slots)],
        F.lit(None).cast("bigint").alias("__product"),
        *[F.lit(None).alias(f"__x_{out}") for out in extras.values()],
    )
    typed_extras: dict[str, object] = {}
    for priority, (rule, reference) in enumerate(steps):
        found = candidates(distinct_probes, reference, rule, probe_columns, date_column, priority, extras, slots)
        typed_extras.update({out: found.schema[f"__x_{out}"].dataType for out in extras.values()})
        union = _union(union, found)
    order = [F.col("__priority").asc()] + [F.col(f"__rank{i}").desc_nulls_last() for i in range(slots)]
    best = top_per_group(union, probe_columns, order)
    outputs = [
        *probe_columns,
        F.col("__product").alias(product_column),
        *[F.col(f"__x_{out}").cast(typed_extras.get(out, "string")).alias(out) for out in extras.values()],
    ]
    if algorithm_column:
        outputs.append(F.col("__name").alias(algorithm_column))
    return best.select(*outputs)


def _union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union by name, widening the no-hit placeholders to the candidates' types."""
    cast_left = [
        F.col(c).cast(right.schema[c].dataType).alias(c) if c in right.columns else F.col(c) for c in left.columns
    ]
    return left.select(*cast_left).unionByName(right)


def match(
    probes: DataFrame,
    reference: DataFrame,
    rule: MatchRule,
    probe_columns: Sequence[str],
    date_column: str = DATE_MATCHING,
    probes_are_distinct: bool = False,
) -> DataFrame:
    """One matcher on distinct probes: the best candidate per probe, or nulls."""
    return cascade(
        probes, [(rule, reference)], probe_columns, date_column, algorithm_column=None,
        probes_are_distinct=probes_are_distinct,
    )


# Rules of the report and play-log matchers.
TRACK_BY_STORE_ID = MatchRule("track_store_id", ("TRACK_STORE_ID",), ("ALIAS_STORE_ID",), "TRACK", ("ID_TRACK",))
ALBUM_BY_STORE_ID = MatchRule("album_store_id", ("TRACK_STORE_ID",), ("ALIAS_STORE_ID",), "ALBUM", ("ID_ALBUM",))
TRACK_BY_ISRC = MatchRule("isrc", ("ISRC",), ("ISRC",), "TRACK", ("ID_TRACK",))
TRACK_BY_ISRC_UPC = MatchRule("isrc_upc", ("ISRC", "UPC"), ("ISRC", "UPC"), None, ("ID_TRACK",))
TRACK_BY_ALTERNATE_ISRC_UPC = MatchRule("alternate_isrc_upc", ("ISRC", "UPC"), ("ISRC", "UPC"), None, ("ID_TRACK",))
ALBUM_BY_UPC = MatchRule("upc", ("UPC",), ("UPC",), None, ("ID_ALBUM",))
TRACK_BY_GRID = MatchRule("track_id", ("ID_TRACK",), ("ID_TRACK",), "TRACK")
ALBUM_BY_GRID = MatchRule("album_id", ("ID_ALBUM",), ("ID_ALBUM",), "ALBUM")


def probe_key(*columns: Column) -> Column:
    """One join key for several probe parts; nulls inside it compare equal, so it is null-safe."""
    return F.struct(*columns)


def attach_products(
    rows: DataFrame,
    versions: DataFrame,
    routing: Mapping[tuple[str, str], str] = STORE_ID_ROUTING,
    store_id_column: str = "TRACK_STORE_ID_DSP",
    date_column: str = "STREAM_DATE_DSP",
    extras: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``FKID_DP_PRODUCT`` (and extras) to every row, matching each distinct probe once.

    The store-id column is routed by the row's distributor and store; rows of
    unrouted files, or with a null id or date, get a null product.  Distinct
    probes are materialised once, and so are their hits, so that Spark plans
    the join back by their measured size: small hits are sent to the rows, and
    otherwise adaptive execution splits the partitions of hot keys.  Rows
    without a probe are dealt evenly, since they never match.
    """
    extras = {} if extras is None else extras
    route = route_of(F.col("FKID_DISTRIBUTOR"), F.col("FKID_DSP"), routing)
    keyed = rows.withColumn("__route", route)
    probe_parts = [F.col("__route").alias("ROUTE"), F.col(store_id_column).alias("TRACK_STORE_ID"),
                   F.col(date_column).alias(DATE_MATCHING)]
    complete = F.col("__route").isNotNull() & F.col(store_id_column).isNotNull() & F.col(date_column).isNotNull()
    probes = materialise(keyed.where(complete).select(*probe_parts).distinct(), "product_probes")
    key = probe_key(F.col("ROUTE"), F.col("TRACK_STORE_ID"), F.col(DATE_MATCHING)).alias("__key")
    rule = MatchRule(
        "track_store_id", ("ROUTE", "TRACK_STORE_ID"), ("ROUTE", "ALIAS_STORE_ID"), "TRACK", ("ID_TRACK",), extras=extras
    )
    matched = match(probes, routed_catalogue(versions, routing), rule,
                    ["ROUTE", "TRACK_STORE_ID", DATE_MATCHING], probes_are_distinct=True)
    hits = matched.where(F.col(PRODUCT).isNotNull()).select(key, F.lit(0).alias("__part"), PRODUCT, *extras.values())
    part = F.when(complete, 0).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(KEYLESS_PARTS)).cast("int"))
    keyed = keyed.withColumns({"__key": F.when(complete, probe_key(*probe_parts)), "__part": part})
    return keyed.join(materialise(hits, "product_hits"), ["__key", "__part"], "left").drop("__route", "__key", "__part")


def link_tracks(
    probes: DataFrame,
    links: Sequence[tuple[str, DataFrame, Sequence[tuple[str, str]]]],
    track_column: str = "ID_TRACK",
    algorithm_column: str = ALGORITHM,
    link_track_column: str = "ID_TRACK",
) -> DataFrame:
    """Track id from the first link table that yields a non-null track for the probe.

    ``links`` is a list of (name, link table, [(probe column, link column)...]);
    each link table carries its track in ``link_track_column``.
    Each link table holds at most one row per key, so the left joins never
    multiply probes.
    """
    result = probes
    tracks = []
    for i, (name, table, keys) in enumerate(links):
        renamed = table.select(*[F.col(lk).alias(f"__l{i}_{j}") for j, (_, lk) in enumerate(keys)],
                               F.col(link_track_column).alias(f"__t{i}"))
        condition = None
        for j, (pk, _) in enumerate(keys):
            equal = F.col(pk) == F.col(f"__l{i}_{j}")
            condition = equal if condition is None else condition & equal
        result = result.join(renamed, condition, "left").drop(*[f"__l{i}_{j}" for j in range(len(keys))])
        tracks.append((name, F.col(f"__t{i}")))
    track = F.coalesce(*[t for _, t in tracks])
    algorithm = F.coalesce(*[F.when(t.isNotNull(), F.lit(name)) for name, t in tracks])
    return result.withColumns({track_column: track, algorithm_column: algorithm}).drop(
        *[f"__t{i}" for i in range(len(links))]
    )
