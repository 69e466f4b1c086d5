"""Play-level logs of other stores: the store-neutral stage and fact.

Structuring collapses exact repeats, numbers the distinct plays 1..N per report
id in a total order (one range shuffle, as for
report files), pseudonymises client ids and flags missing raw data and
ingestion errors.  The stage carries the 35 store-neutral columns plus the
four video-link identifiers the matchers need.

Enrichment resolves a product for each distinct probe by the first matcher that
finds one: the store id (routed by distributor and store, then among products
uploaded directly), the (ISRC, UPC) pair, the alternate ISRC with the UPC, the ISRC, the
track id of the GRid, for video plays the track linked through deliveries and
registries, and at last albums by UPC or GRid.  Codes are normalised on both
sides first (ISRC hyphenated 2-3-2-5, UPC padded to 13).  Then come the
calendar keys, fourteen dictionaries, the not-available sentinel for keys no
store sends, audit columns and one reject outcome per play.

Both stages can be stored, and rejected plays retried, like those of reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playledger.functions.checks import category_columns, null_check, positive_check
from playledger.functions.identifiers import client_pseudonym, grid_album_id, grid_track_id, normalise_isrc, normalise_upc
from playledger.operators import catalogue, cleanse, dictionaries, matching, quality, ranking
from playledger.operators.conform import enforce_schema
from playledger.plans.daily import RunFolders, attempt_timestamp, retry_selection
from playledger.session import materialise
from playledger.sources import stages
from playledger.sources.tables import spread
from playledger.schemas import (
    GENERIC_FACT,
    GENERIC_FACT_MANDATORY,
    GENERIC_STAGE,
    INGESTION_ERROR_RUNTIME,
    MISSING_RAW_DATA,
    UNDEFINED_KEY,
    ddl,
)

#: Play-log columns and the store-neutral names they take, in stage order.
STAGE_NAMES = {
    "report_id": "ID_REPORT",
    "distributor_code": "FKID_DISTRIBUTOR",
    "dsp_code": "FKID_DSP",
    "stream_date": "STREAM_DATE_DSP",
    "client_action_timestamp": "CLIENT_ACTION_TIMESTAMP_DSP",
    "utc_timestamp_offset": "UTC_TIMESTAMP_OFFSET_DSP",
    "client_country": "CLIENT_COUNTRY_DSP",
    "stream_country": "STREAM_COUNTRY_DSP",
    "isrc": "ISRC_DSP",
    "track_store_id": "TRACK_STORE_ID_DSP",
    "upc": "UPC_DSP",
    "currency": "CURRENCY_DSP",
    "client_age_band": "CLIENT_AGE_BAND_DSP",
    "client_cached_play": "CLIENT_CACHED_PLAY_DSP",
    "client_device": "CLIENT_DEVICE_DSP",
    "client_gender": "CLIENT_GENDER_DSP",
    "id_client_identifier": "ID_CLIENT_IDENTIFIER",
    "client_offer": "CLIENT_OFFER_DSP",
    "client_os": "CLIENT_OS_DSP",
    "client_partner": "CLIENT_PARTNER_DSP",
    "origin_source_stream": "ORIGIN_SOURCE_STREAM_DSP",
    "music_container_name": "MUSIC_CONTAINER_NAME_DSP",
    "music_container_type": "MUSIC_CONTAINER_TYPE_DSP",
    "music_container_id": "MUSIC_CONTAINER_ID_DSP",
    "dsp_offer": "DSP_OFFER_DSP",
    "content_subtype": "CONTENT_SUBTYPE_DSP",
    "quantity": "QUANTITY",
    "stream_play_length": "STREAM_PLAY_LENGTH",
    "audio_format": "AUDIO_FORMAT_DSP",
    "first_track_listened": "FIRST_TRACK_LISTENED",
}
#: Identifiers kept beside the stage for video-link matching.
LINK_NAMES = {
    "asset_id": "ASSET_ID_DSP",
    "video_id": "VIDEO_ID_DSP",
    "cms_name": "CMS_NAME_DSP",
    "custom_id": "CUSTOM_ID_DSP",
}
#: Raw fields a play must carry, in message order.
MANDATORY_PLAY_FIELDS = ("STREAM_DATE_DSP", "CLIENT_ACTION_TIMESTAMP_DSP", "CLIENT_OFFER_DSP")

#: The stored play-level stage: the 35 store-neutral columns, then the link identifiers.
PLAY_STAGE = StructType(
    GENERIC_STAGE.fields + [StructField(name, GENERIC_STAGE["TRACK_STORE_ID_DSP"].dataType) for name in LINK_NAMES.values()]
)


def _binding(table: str, attribute: str, mode: str = dictionaries.EXACT, fallback: tuple[str, ...] = ()):
    return dictionaries.DictionaryBinding(table, f"{attribute}_DSP", f"FKID_{attribute}", mode, fallback)


#: The play-level dictionaries: every store-neutral label that has a dictionary table.
PLAY_BINDINGS = (
    _binding("t_iso_country_mapping", "CLIENT_COUNTRY"),
    _binding("t_iso_country_mapping", "STREAM_COUNTRY"),
    _binding("t_iso_currency_mapping", "CURRENCY"),
    _binding("t_client_age_band_mapping", "CLIENT_AGE_BAND"),
    _binding("t_client_cached_play_mapping", "CLIENT_CACHED_PLAY"),
    _binding("t_client_device_mapping", "CLIENT_DEVICE", dictionaries.CONTAINS),
    _binding("t_client_gender_mapping", "CLIENT_GENDER"),
    _binding("t_client_offer_mapping", "CLIENT_OFFER", fallback=("amazon-stream",)),
    _binding("t_client_os_mapping", "CLIENT_OS"),
    _binding("t_client_partner_mapping", "CLIENT_PARTNER"),
    _binding("t_origin_source_stream_mapping", "ORIGIN_SOURCE_STREAM"),
    _binding("t_retailer_offer_mapping", "DSP_OFFER", fallback=("amazon-stream",)),
    _binding("t_content_subtype_mapping", "CONTENT_SUBTYPE"),
    _binding("t_audio_format_mapping", "AUDIO_FORMAT"),
)

#: The play-level fact: the generic fact, then matching and reject columns.
PLAY_FACT = StructType(
    GENERIC_FACT.fields
    + ddl(
        """
        MATCHING_ALGORITHM string, BLV_ERROR_CATEGORY string, BLV_MESSAGES array<string>, BLV_ERROR boolean,
        ID_STRUCTURING bigint, RETRY_NUMBER bigint
        """
    ).fields
)
#: What tells the rows of the play-level stage and fact apart.
PLAY_KEYS = ("ID_REPORT", "ID_STRUCTURING")

#: Which catalogue column holds the store id that plays carry, per (distributor, store).
PLAY_STORE_ROUTING: Mapping[tuple[str, str], str] = {
    ("label-main", "deezer"): "store_id_deezer",
    ("label-main", "spotify"): "store_id_spotify",
    ("label-main", "youtube"): "store_id_youtube",
    ("label-services", "spotify"): "store_id_spotify",
}
#: The same for products uploaded directly, per store and for any distributor.
DIRECT_STORE_COLUMNS: Mapping[str, str] = {
    "deezer": "store_id_deezer_direct",
    "spotify": "store_id_spotify_direct",
}
#: Stores whose plays are linked to tracks through their asset or video.
LINKED_STORES = ("youtube",)


def structure_play_logs(plays: DataFrame) -> DataFrame:
    """Play logs to the store-neutral stage with per-report ids and structuring reject flags."""
    renamed = spread(plays).select(
        *[F.col(raw).alias(name) for raw, name in STAGE_NAMES.items()],
        *[F.col(raw).alias(name) for raw, name in LINK_NAMES.items()],
        F.coalesce(F.col("report_id").cast("string"), F.lit("")).alias("__report"),
    )
    order = [c for c in renamed.columns if c != "__report"]
    numbered = ranking.collapse_and_number(renamed, "__report", order, "ID_STRUCTURING")
    checks_raw = [null_check(c) for c in MANDATORY_PLAY_FIELDS] + [positive_check("QUANTITY")]
    checks_ingestion = [null_check(c) for c in ("ID_REPORT", "FKID_DSP", "FKID_DISTRIBUTOR")]
    staged = numbered.withColumn("ID_CLIENT_IDENTIFIER", client_pseudonym("ID_CLIENT_IDENTIFIER")).select(
        "*",
        *category_columns(INGESTION_ERROR_RUNTIME, checks_ingestion),
        *category_columns(MISSING_RAW_DATA, checks_raw),
    )
    return enforce_schema(staged, PLAY_STAGE)


#: The play-level matchers in priority order: kind of catalogue key, and the columns of a probe that hold it.
PLAY_MATCHERS: Mapping[str, tuple[str, str, str | None]] = {
    "track_store_id": ("ROUTE", "TRACK_STORE_ID", None),
    "direct_store_id": ("DIRECT_ROUTE", "TRACK_STORE_ID", None),
    "isrc_upc": ("isrc_upc", "ISRC", "UPC"),
    "alternate_isrc_upc": ("alternate_isrc_upc", "ISRC", "UPC"),
    "isrc": ("isrc", "ISRC", None),
    "track_id": ("id_track", "ID_TRACK", None),
    "video_track": ("id_track", "LINK_TRACK", None),
    "upc": ("upc", "UPC", None),
    "album_id": ("id_album", "ID_ALBUM", None),
}
#: Matchers whose kind of key differs from probe to probe: a column names it.
ROUTED = ("ROUTE", "DIRECT_ROUTE")


def _matcher_keys() -> Column:
    """What each matcher looks up for a probe, in order: kind of key and up to two parts; none if a part is missing."""
    looked_up = []
    for step, (kind, first, second) in enumerate(PLAY_MATCHERS.values()):
        kind = F.col(kind) if kind in ROUTED else F.lit(kind)
        parts = [F.col(first).cast("string"), F.col(second) if second else F.lit("")]
        key = F.struct(F.lit(step).alias("STEP"), kind.alias("KIND"), parts[0].alias("KEY"), parts[1].alias("KEY_2"))
        looked_up.append(F.when(kind.isNotNull() & parts[0].isNotNull() & parts[1].isNotNull(), key))
    return F.filter(F.array(*looked_up), lambda key: key.isNotNull())


def catalogue_keys(versions: DataFrame, store_columns: Sequence[str]) -> DataFrame:
    """Every key under which plays can find a version, with the version's rank among those of the same key.

    One read of the catalogue: KIND, KEY, KEY_2, RANK, START, END, PRODUCT, DURATION.
    """
    live, is_track, is_album = catalogue.is_live(), F.col("ref_type") == catalogue.TRACK, F.col("ref_type") == catalogue.ALBUM
    isrc, alternate, upc = normalise_isrc(F.col("isrc")), normalise_isrc(F.col("isrc_optional")), normalise_upc(F.col("upc"))
    track, album, none = F.col("id_track"), F.col("id_album"), F.lit("")
    keys = [(column, live & is_track, F.col(column), none, track) for column in store_columns]
    keys += [
        ("isrc_upc", live & track.isNotNull(), isrc, upc, track),
        ("alternate_isrc_upc", live & track.isNotNull(), alternate, upc, track),
        ("isrc", live & is_track, isrc, none, track),
        ("id_track", is_track, track.cast("string"), none, F.lit(0)),
        ("upc", live & is_album & album.isNotNull(), upc, none, album),
        ("id_album", is_album, album.cast("string"), none, F.lit(0)),
    ]
    found = [
        F.when(
            holds & first.isNotNull() & second.isNotNull(),
            F.struct(F.lit(kind).alias("KIND"), first.alias("KEY"), second.alias("KEY_2"), rank.cast("bigint").alias("RANK")),
        )
        for kind, holds, first, second, rank in keys
    ]
    return versions.select(
        F.inline(F.filter(F.array(*found), lambda key: key.isNotNull())),
        F.col("start_date_validity").alias("START"),
        F.col("end_date_validity").alias("END"),
        F.col("pkid_dp_product").alias("PRODUCT"),
        F.col("duration").alias("DURATION"),
    )


def find_products(probes: DataFrame, keys: DataFrame) -> DataFrame:
    """The product of each probe that has one: PROBE_ID, PRODUCT, DURATION and MATCHER.

    The first matcher with a version valid on the probe's date wins; of several
    versions the one with the highest rank (null last), then the highest product key.
    """
    asked = probes.select("PROBE_ID", "DATE_MATCHING", F.inline(_matcher_keys()))
    valid = F.col("DATE_MATCHING").between(F.col("START"), F.col("END"))
    hits = asked.join(keys, ["KIND", "KEY", "KEY_2"]).where(valid)
    order = F.struct("STEP", F.col("RANK").isNull().alias("unranked"), (-F.col("RANK")).alias("rank"), (-F.col("PRODUCT")).alias("product"))
    matcher = F.element_at(F.array(*map(F.lit, PLAY_MATCHERS)), F.col("STEP") + 1).alias("MATCHER")
    best = hits.groupBy("PROBE_ID").agg(F.min_by(F.struct("PRODUCT", "DURATION", matcher), order).alias("best"))
    return best.select("PROBE_ID", "best.*")


PROBE_COLUMNS = [
    "ROUTE", "DIRECT_ROUTE", "TRACK_STORE_ID", "ISRC", "UPC", "ID_TRACK", "ID_ALBUM",
    "ASSET_ID", "VIDEO_ID", "CMS_NAME", "DATE_MATCHING",
]


def link_probes(
    probes: DataFrame, video_links: Sequence[tuple[str, DataFrame, Sequence[tuple[str, str]]]]
) -> DataFrame:
    """Add ``LINK_TRACK``, the track linked to a probe's asset or video; only probes that have one are joined."""
    has_link_id = F.col("ASSET_ID").isNotNull() | F.col("VIDEO_ID").isNotNull()
    linked = matching.link_tracks(probes.where(has_link_id), video_links, track_column="LINK_TRACK", algorithm_column="__link")
    others = probes.where(~has_link_id).withColumn("LINK_TRACK", F.lit(None).cast(linked.schema["LINK_TRACK"].dataType))
    return linked.drop("__link").unionByName(others)


def attach_play_products(
    stage: DataFrame,
    versions: DataFrame,
    video_links: Sequence[tuple[str, DataFrame, Sequence[tuple[str, str]]]],
    routing: Mapping[tuple[str, str], str] = PLAY_STORE_ROUTING,
    direct_columns: Mapping[str, str] = DIRECT_STORE_COLUMNS,
) -> DataFrame:
    """Add product key, track duration and the winning matcher to every play (distinct probes only)."""
    store, linked = F.col("FKID_DSP"), F.col("FKID_DSP").isin(*LINKED_STORES)
    direct = F.coalesce(F.lit(None).cast("string"), *[F.when(store == dsp, F.lit(column)) for dsp, column in direct_columns.items()])
    keyed = stage.withColumns(
        {
            "ROUTE": catalogue.route_of(F.col("FKID_DISTRIBUTOR"), store, routing),
            "DIRECT_ROUTE": direct,
            "TRACK_STORE_ID": F.col("TRACK_STORE_ID_DSP"),
            "ISRC": normalise_isrc(F.col("ISRC_DSP")),
            "UPC": normalise_upc(F.col("UPC_DSP")),
            "ID_TRACK": grid_track_id(F.col("CUSTOM_ID_DSP")),
            "ID_ALBUM": grid_album_id(F.col("CUSTOM_ID_DSP")),
            "ASSET_ID": F.when(linked, F.col("ASSET_ID_DSP")),
            "VIDEO_ID": F.when(linked, F.col("VIDEO_ID_DSP")),
            "CMS_NAME": F.when(linked, F.col("CMS_NAME_DSP")),
            "DATE_MATCHING": F.col("STREAM_DATE_DSP"),
        }
    )
    probes = keyed.select(*PROBE_COLUMNS).distinct().withColumn("PROBE_ID", F.monotonically_increasing_id())
    probes = materialise(probes, "play_probes")
    keys = catalogue_keys(versions, sorted({*routing.values(), *direct_columns.values()}))
    key = matching.probe_key(*[F.col(c) for c in PROBE_COLUMNS]).alias("__key")
    hits = find_products(link_probes(probes, video_links), keys).join(probes, "PROBE_ID").select(
        key,
        F.col("PRODUCT").alias("FKID_DP_PRODUCT"),
        F.col("DURATION").alias("TRACK_DURATION"),
        F.col("MATCHER").alias("MATCHING_ALGORITHM"),
    )
    # The struct key compares nulls inside it as equal, so absent probe parts still join back.
    joined = keyed.withColumn("__key", key).join(materialise(hits, "play_hits"), "__key", "left")
    return joined.select(*stage.columns, "FKID_DP_PRODUCT", "TRACK_DURATION", "MATCHING_ALGORITHM")


def enrich_play_logs(
    stage: DataFrame,
    versions: DataFrame,
    entries: DataFrame,
    dates: DataFrame,
    video_links: Sequence[tuple[str, DataFrame, Sequence[tuple[str, str]]]],
    run_timestamp: dt.datetime | None = None,
    attempt: int = 0,
    stores: Sequence[str] | None = None,
    resolve_repeats: bool = False,
) -> DataFrame:
    """The play-level fact: products, keys, dictionaries, sentinels, audit columns and one outcome per play.

    Exact dictionaries are checked for values held twice first; with
    ``resolve_repeats`` such a value maps to its lowest key instead of
    stopping the job (substring modes always pick one key per label).
    """
    if stores is None:
        stores = [r[0] for r in stage.select("FKID_DSP").distinct().collect()]
    exact_tables = sorted({b.table_name for b in PLAY_BINDINGS if b.mode == dictionaries.EXACT})
    if not resolve_repeats:
        store_codes = stage.sparkSession.createDataFrame([(s,) for s in stores], "dsp_code string")
        dictionaries.assert_unique_dictionaries(entries, exact_tables, store_codes)
    dictionaries.assert_unique_dates(dates)
    rows = attach_play_products(stage, versions, video_links)
    rows = rows.withColumns(
        {
            "RETRY_NUMBER": F.lit(attempt).cast("bigint"),
            "TRACK_DURATION": F.col("TRACK_DURATION").cast("decimal(22,8)"),
            "PKID_DSP_RAW": F.xxhash64("FKID_DSP", "FKID_DISTRIBUTOR", "ID_REPORT", "ID_STRUCTURING").cast("string"),
        }
    )
    rows = dictionaries.date_dimension_lookup(rows, dates, check=False)
    rows = dictionaries.date_dimension_lookup(
        rows.withColumn("__action_date", F.to_date("CLIENT_ACTION_TIMESTAMP_DSP")),
        dates,
        "__action_date",
        "FKID_CLIENT_ACTION_DATE",
        check=False,
    ).drop("__action_date")
    for binding in PLAY_BINDINGS:
        rows = dictionaries.map_dictionary(rows, entries, binding, stores=stores, resolve_repeats=resolve_repeats)
        # A label that the store didn't send is undefined; only one that the dictionary lacks is an error.
        absent = F.col(binding.label).isNull() | (F.trim(F.col(binding.label)) == "")
        undefined = F.when(absent, F.lit(UNDEFINED_KEY)).cast(rows.schema[binding.key].dataType)
        rows = rows.withColumn(binding.key, F.coalesce(F.col(binding.key), undefined))
    rows = rows.withColumn("FKID_CURRENCY", F.col("FKID_CURRENCY").cast("string"))
    rows = cleanse.fill_not_available(cleanse.audit_columns(cleanse.date_parts(rows), run_timestamp))
    rows = quality.classify_enriching(rows, GENERIC_FACT, GENERIC_FACT_MANDATORY)
    rows = quality.resolve_rejects(rows)
    return enforce_schema(rows, PLAY_FACT)


def run_play_logs(
    spark: SparkSession,
    folders: RunFolders,
    plays: DataFrame,
    versions: DataFrame,
    entries: DataFrame,
    dates: DataFrame,
    video_links: Sequence[tuple[str, DataFrame, Sequence[tuple[str, str]]]],
    run_timestamp: dt.datetime | None = None,
    resolve_repeats: bool = False,
) -> DataFrame:
    """Structure and enrich play logs, replace both stored stages and return the stored fact.

    Without a ``run_timestamp`` the rows get the newest play-action time, so
    that a restart over the same logs stores the same rows.
    """
    if run_timestamp is None:
        run_timestamp = plays.agg(F.max("client_action_timestamp")).first()[0]
    stages.write_stage(structure_play_logs(plays), folders.stage)
    stage = spark.read.schema(PLAY_STAGE).parquet(folders.stage)
    fact = enrich_play_logs(stage, versions, entries, dates, video_links, run_timestamp, resolve_repeats=resolve_repeats)
    stages.write_validated(fact, folders.validated, attempt=0)
    return stages.read_validated(spark, folders.validated, PLAY_FACT)


def retry_play_rejects(
    spark: SparkSession,
    folders: RunFolders,
    versions: DataFrame,
    entries: DataFrame,
    dates: DataFrame,
    video_links: Sequence[tuple[str, DataFrame, Sequence[tuple[str, str]]]],
    attempt: int,
    run_timestamp: dt.datetime | None = None,
    resolve_repeats: bool = False,
) -> DataFrame:
    """Enrich the plays that the previous attempt rejected against current lookups and store them as ``attempt``.

    Running an attempt again replaces it.  Without a ``run_timestamp`` the rows
    get that of the previous attempt.  Returns the attempt as stored.
    """
    if attempt < 1:
        raise ValueError("retries start at attempt 1")
    validated = stages.read_validated(spark, folders.validated, PLAY_FACT)
    run_timestamp = run_timestamp or attempt_timestamp(validated, attempt - 1)
    stage = spark.read.schema(PLAY_STAGE).parquet(folders.stage)
    selected = materialise(retry_selection(stage, validated, attempt, PLAY_KEYS), "play_retry_selection")
    fact = enrich_play_logs(selected, versions, entries, dates, video_links, run_timestamp, attempt, resolve_repeats=resolve_repeats)
    stages.write_validated(fact, folders.validated, attempt)
    return stages.read_validated(spark, folders.validated, PLAY_FACT).where(F.col("RETRY_NUMBER") == F.lit(attempt))
