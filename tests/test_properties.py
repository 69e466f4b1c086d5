"""Property test: structuring ids equal a brute-force ranking for random small reports (made-up lines)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playledger.plans import structuring
from playledger.sources import reports

HEADER = "\t".join(f.header for f in reports.CURRENT_LAYOUT.fields)
FILES_SCHEMA = (
    "file_name string, report_id string, report_iteration int, dsp_code string, distributor_code string, "
    "report_date date, received_at timestamp"
)

labels = st.sampled_from(["", "a", "B", "a ", "é", "zz"])
counts = st.sampled_from(["", "0", "-1", "1", "2", "10"])
line = st.tuples(
    st.sampled_from(["2024-05-09", "2024-05-08", ""]),  # report date
    st.sampled_from(["", "100", "101", "7"]),  # store id
    labels, labels, labels,  # storefront, subscription type, subscription mode
    counts,  # action type
    labels, labels, labels,  # gender, age band, audio format
    counts, counts, counts, counts,  # listeners, streams, last-7-day counts
).map(lambda fields: "\t".join(fields))
report = st.lists(st.tuples(st.sampled_from(["f1.csv", "f2.csv"]), line), min_size=1, max_size=40)


def _typed(name: str, text: str):
    if text == "":
        return None
    kind = reports.CURRENT_LAYOUT.schema[name].dataType.simpleString()
    if kind == "date":
        return dt.date.fromisoformat(text)
    if kind == "bigint":
        return int(text)
    return text


def brute_force(rows):
    """Dedup measured lines per file and rank them in the numbering order, nulls first."""
    names = [f.name for f in reports.CURRENT_LAYOUT.fields]
    distinct = set()
    for file_name, text in rows:
        values = dict(zip(names, (_typed(n, t) for n, t in zip(names, text.split("\t")))))
        if values["streams"] is None or values["listeners"] is None:
            continue
        distinct.add((file_name, tuple(values[n] for n in names)))
    ranked = {}
    for file_name in {f for f, _ in distinct}:
        in_file = [v for f, v in distinct if f == file_name]
        order = [names.index(c) for c in structuring.ROW_ID_ORDER]
        in_file.sort(key=lambda v: [(v[i] is not None, v[i]) for i in order])
        for position, values in enumerate(in_file, start=1):
            ranked[(file_name, values)] = position
    return ranked


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=report, partitions=st.sampled_from([1, 3, 7]))
def test_ids_match_brute_force(spark, rows, partitions):
    files = spark.createDataFrame(
        [(f, "1", 1, "apple-music-demo", "label-main", dt.date(2024, 5, 9), None) for f in ("f1.csv", "f2.csv")],
        FILES_SCHEMA,
    )
    numbered_lines = [(f, 1, HEADER) for f in ("f1.csv", "f2.csv")]
    numbered_lines += [(f, i + 2, text) for i, (f, text) in enumerate(rows)]
    lines = spark.createDataFrame(numbered_lines, "file_name string, line_no bigint, line string")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        result = structuring.structure_reports(files, lines).numbered_rows.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    names = [f.name for f in reports.CURRENT_LAYOUT.fields]
    got = {(r.file_name, tuple(r[n] for n in names)): r.ID_STRUCTURING for r in result}
    assert got == brute_force(rows)


words = st.sampled_from(["", "tv", "smart tv", "TV box", " box", "phone", "smart", "é"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(words, st.integers(1, 9)), min_size=1, max_size=8),
       labels=st.lists(st.one_of(st.none(), st.sampled_from(["Smart TV box", "tv", "old phone", "x", " é "])),
                       min_size=1, max_size=6))
def test_contains_matches_brute_force(spark, values, labels):
    from pyspark.sql import functions as F

    from playledger.operators import dictionaries

    # Made-up dictionary entries and device labels.
    entries = spark.createDataFrame(
        [("dev", "s", "set", v, None, k) for v, k in values],
        "table_name string, dsp_code string, audit_status string, value string, family_value string, ref_id int",
    )
    frame = spark.createDataFrame([(label,) for label in labels], "DEVICE_DSP string")
    binding = dictionaries.DictionaryBinding("dev", "DEVICE_DSP", "FKID_DEVICE", dictionaries.CONTAINS)
    got = sorted(
        (r.DEVICE_DSP or "", r.FKID_DEVICE or 0)
        for r in dictionaries.map_contains(frame, entries, binding, F.lit("s")).collect()
    )

    def best(label):
        if label is None:
            return 0
        text = label.strip(" ").lower()
        hits = [(len(v.strip(" ").lower()), -k, k) for v, k in values if v.strip(" ").lower() in text]
        return max(hits)[2] if hits else 0

    assert got == sorted((label or "", best(label)) for label in labels)
