"""Targets against repeated sharing, and mixes that come near them."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playledger.llm import source_mixing


def slow_targets(sizes, weights=(5, 2, 1), most=3):
    """Share out all sizes by weight, round by round, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        open_ = [s for s in names if s not in capped]
        target = {s: most * sizes[s] if s in capped else left * weight[s] / sum(weight[o] for o in open_) for s in names}
        above = {s for s in open_ if target[s] > most * sizes[s] + 1e-9}
        if not above:
            return target
        capped |= above


def test_targets(spark):
    draw = random.Random(1)
    for n in (1, 2, 7, 30):
        sizes = {(None if i == 3 else f"s{i}"): draw.choice([0, 1, 10, 500, draw.randrange(10**6)]) for i in range(n)}
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_mixing.source_targets(frame, (5, 2, 1), 3).collect()}
        assert got == pytest.approx(slow_targets(sizes))


def test_mix_comes_near_targets(make_docs, odd_rows):
    draw = random.Random(2)
    rows = [(i, "w " * int(draw.paretovariate(0.9) * 5), "en", draw.choice("aaaaaabcdefgh")) for i in range(100, 1500)]
    docs = make_docs([*rows, *odd_rows])
    first, again = (source_mixing.mix_sources(docs).collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(first) == len(rows) + len(odd_rows)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in first:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    for source, words in taken.items():
        assert abs(words - target[source]) <= max(0.01 * target[source], largest[source] / 2 if source in (None, "b") else 5), source
    mix = source_mixing.repeat_documents(source_mixing.mix_sources(docs), docs.columns)
    assert mix.columns == docs.columns
    assert mix.count() == sum(r.copies for r in first)


def test_draw_follows_the_pareto_order(make_docs):
    """The draw of one source against a plain one from the same random numbers."""
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(1, 90), "en", "a") for i in range(400)] + [(1000 + i, "w " * 30, "en", "b") for i in range(400)]
    docs = make_docs(rows)
    got = {r.doc_id: r for r in source_mixing.mix_sources(docs, weights=(1, 5)).collect()}
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(7), source_mixing.row_hash()), 11) + F.lit(0.5)) / float(1 << 53)
    random_numbers = {r.doc_id: r.u for r in docs.where("source = 'a'").select("doc_id", uniform.alias("u")).collect()}
    target, source_size = got[0].target, got[0].source_size
    share = target / source_size
    assert 0 < share < 1

    def order(doc_id):
        u, odds = random_numbers[doc_id], share / (1 - share) * got[doc_id].size ** 0.5
        return u / (1 - u) / odds

    left, taken = target, set()
    ranked = sorted(random_numbers, key=order)
    for place, doc_id in enumerate(ranked):
        if got[doc_id].size > left:
            closing = min(ranked[place:], key=lambda other: (abs(got[other].size - left), order(other)))
            taken |= {closing} if abs(got[closing].size - left) < left else set()
            break
        taken.add(doc_id)
        left -= got[doc_id].size
    assert {doc_id for doc_id in random_numbers if got[doc_id].copies} == taken
    mean = lambda ids: sum(got[i].size for i in ids) / len(ids)
    assert mean(taken) > 1.05 * mean(random_numbers)


def test_preference_tilts_the_draw(make_docs):
    rows = [(i, "w " * 10, "en", "a" if i % 4 else "b") for i in range(4000)]
    liked = F.when(F.col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    got = source_mixing.mix_sources(make_docs(rows), weights=(1, 5), preference=liked).where("source = 'a'").collect()
    even, odd = (sum(r.taken for r in got if r.doc_id % 2 == p) / sum(r.size for r in got if r.doc_id % 2 == p) for p in (0, 1))
    assert even > odd


def test_empty_table(make_docs):
    assert source_mixing.mix_sources(make_docs([])).count() == 0
    assert source_mixing.mix_sources(make_docs([(1, None, "en", "a")])).first().taken == 0
