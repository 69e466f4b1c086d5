"""Suggested dictionary entries against a plain comparison of every label with every entry."""

from __future__ import annotations

from playledger.operators.dictionaries import REPORT_BINDINGS
from playledger.operators.suggestions import suggest_entries
from playledger.plans import monitoring_queries, play_log_queries, play_logs, structuring
from playledger.sources import tables


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_suggestions(labels, entries):
    """(store, field, table, label) and (store, table, status, value, key), all values normalised."""
    for store, field, table, label in labels:
        own = [entry for entry in entries if entry[1] == table and entry[3]]
        if (store, label) not in {(entry[0], entry[3]) for entry in own if entry[2] == "set"}:
            best = min(((edit_distance(label, value), value, key) for *_, value, key in own), default=(None, None, None))
            yield store, field, label, best[1], best[2], best[0]


def normal(label):
    return None if label is None else label.strip(" ").lower()


def test_label_suggestions(spark, small_dir):
    entries = tables.read_table(spark, small_dir, "mapping_entries")
    known = [(r.dsp_code, r.table_name, r.audit_status, normal(r.value), r.ref_id) for r in entries.collect()]
    stages = [(structuring.structure_tables(spark, small_dir).stage, REPORT_BINDINGS), (play_log_queries.structure_play_logs(spark, small_dir), play_logs.PLAY_BINDINGS)]
    labels = set()
    for stage, bindings in stages:
        rows = stage.collect()
        for binding in bindings:
            if binding.mode == "exact":
                labels |= {(r.FKID_DSP, binding.label[:-4], binding.table_name, normal(r[binding.label])) for r in rows}
    labels = {label for label in labels if label[3]}
    got = [tuple(row) for row in monitoring_queries.label_suggestions(spark, small_dir).collect()]
    assert got and sorted(got, key=repr) == sorted(plain_suggestions(labels, known), key=repr)


def test_made_up_labels(spark):
    entries = [("x", "t", "set", "café", 5), ("y", "t", "deleted", "cafe", 7), ("y", "t", "set", "cafe", 6), ("y", "t", "set", "", 1), ("y", "t", "set", None, 1)]
    labels = [("x", "F", "t", "cafe"), ("x", "F", "t", "café"), ("x", "F", "t", "cafè"), ("x", "F", "t", "𝄞"), ("x", "G", "other", "cafe"), ("z", "F", "t", "cafe")]
    table = spark.createDataFrame(entries, "dsp_code string, table_name string, audit_status string, value string, ref_id int")
    got = suggest_entries(spark.createDataFrame(labels, "FKID_DSP string, FIELD string, TABLE_NAME string, LABEL string"), table).collect()
    assert sorted(map(tuple, got)) == sorted(plain_suggestions(labels, [(d, t, s, v, k) for d, t, s, v, k in entries]), key=lambda row: row[:3])
