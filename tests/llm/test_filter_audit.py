"""The audit of filters against a plain count, with files in any order and batches of one."""

import itertools
import random

import pytest

from playledger.llm import filter_audit

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
SPACE = " \t\n\x0b\x0c\r"


def failing(row, rows):
    text = row[1] or ""
    words = "".join(" " if c in SPACE else c for c in text).split(" ")
    words = [word for word in words if word]
    yield "A", len(words) < 200
    yield "B", 100 * len(set(words)) < 50 * len(words)
    yield "C", 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)
    yield "D", any(c in "#$%&*|" for c in text)
    yield "E", any((other[1] or "") == text and other[0] < row[0] for other in rows)


def plain_audit(rows, labels):
    fails = [{letter for letter, fail in failing(row, rows) if fail} for row in rows]
    result = {}
    for part in {row[2] or "" for row in rows}:
        own = [(fail, labels.get(row[0], (0, 0))) for row, fail in zip(rows, fails) if (row[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                shapley[letter] += len(removed)
                result[part, order, step] = [
                    len(left), len(removed), sum(letter in x[0] for x in own) - len(removed), sum({letter} == x[0] for x in own),
                    sum(x[1][0] for x in removed), sum(x[1][1] for x in removed),
                ]
        for (which, order, step), counts in result.items():
            if which == part:
                counts.append(shapley[order[step - 1]])
    return result


@pytest.fixture
def made_up_rows():
    """Made-up texts: every mix of failures, null and empty ones, and copies under ids in random order."""
    draw = random.Random(5)
    texts = [None, "", "a b", " ".join(f"w{i}é" for i in range(300)), "same words " * 150, "Ab # c", "É" * 100 + "A" * 3]
    texts += [" ".join(f"W{i}" for i in range(250)), " ".join(f"w{i % 99}|" for i in range(250))]
    ids = draw.sample(range(1000), 60)
    return [(doc_id, draw.choice(texts), draw.choice(["en", "fr", None, ""]), "a") for doc_id in ids]


def as_counts(report):
    return {(row.part, row.filter_order, row.step): [row[name] for name in COUNTS] for row in report.collect()}


def test_later_files_change_earlier_verdicts(spark, make_docs, made_up_rows, tmp_path):
    labels = {doc_id: (doc_id % 2, doc_id % 3 == 0) for doc_id, *_ in made_up_rows[::2]}
    labelled = spark.createDataFrame([(doc_id, int(good), int(toxic)) for doc_id, (good, toxic) in labels.items()], "doc_id long, quality int, toxic int")
    docs, output = str(tmp_path / "docs"), str(tmp_path / "audit")
    make_docs(made_up_rows[:40]).repartition(4).write.parquet(docs)
    first = filter_audit.audit_filters(spark, docs, labelled, output)
    assert as_counts(first) == plain_audit(made_up_rows[:40], labels)
    retracted = spark.read.parquet(f"{output}/firsts").where("replaced is not null")
    assert retracted.count() > 0
    # Later files are added to what is stored; a batch that runs again replaces itself.
    make_docs(made_up_rows[40:]).coalesce(1).write.mode("append").parquet(docs)
    later = filter_audit.audit_filters(spark, docs, labelled, output)
    assert as_counts(later) == plain_audit(made_up_rows, labels)


def test_a_batch_can_run_again(spark, make_docs, made_up_rows, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    for batch, rows in ((0, made_up_rows[:30]), (1, made_up_rows[30:]), (1, made_up_rows[30:])):
        filter_audit.add_batch(make_docs(rows), batch, labels, str(tmp_path))
    assert as_counts(filter_audit.report(spark, str(tmp_path))) == plain_audit(made_up_rows, {})


def test_odd_rows(spark, make_docs, odd_rows, tmp_path):
    labels = spark.createDataFrame([(4, 1, None), (4, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    make_docs(odd_rows).write.parquet(str(tmp_path / "docs"))
    rows = filter_audit.audit_filters(spark, str(tmp_path / "docs"), labels).where("filter_order = 'EABCD' and step = 1").collect()
    # The empty text repeats the missing one; of two equal rows one is a copy.
    assert {row.part: row.removed for row in rows} == {"": 1, "en": 0, "fr": 1}
    make_docs([]).write.parquet(str(tmp_path / "none"))
    assert filter_audit.audit_filters(spark, str(tmp_path / "none"), labels).count() == 0
