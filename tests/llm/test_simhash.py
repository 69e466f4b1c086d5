"""SimHash fingerprints and their components against brute force."""

import random

import pytest
import xxhash

from playledger.llm import simhash


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return "0" * 16
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = [2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64)]
    return f"{sum(bit << b for b, bit in enumerate(bits)):016x}"


def slow_components(prints, bits):
    found = {p: p for p in prints}

    def root(p):
        while found[p] != p:
            p = found[p]
        return p

    ordered = sorted(prints)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if (a ^ b).bit_count() <= bits:
                x, y = root(a), root(b)
                found[max(x, y)] = min(x, y)
    return {p: root(p) for p in prints}


def test_fingerprints_and_components(make_docs, odd_rows):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [*odd_rows, (20, base, "en", "a"), (21, base.replace("w200 ", ""), "en", "a"), (22, base.upper(), "en", "a")]
    got = simhash.near_duplicates(make_docs(rows)).collect()
    assert len(got) == len(rows)
    assert sorted((str(r.doc_id), r.fingerprint) for r in got) == sorted((str(i), slow_fingerprint(t)) for i, t, *_ in rows)
    groups = slow_components({int(r.fingerprint, 16) for r in got}, 2)
    for row in got:
        own = [r.doc_id for r in got if groups[int(r.fingerprint, 16)] == groups[int(row.fingerprint, 16)] and r.doc_id is not None]
        assert row.component_id == min(own, default=None)


@pytest.mark.parametrize("paired_group", [0, 3, 1000])
def test_near_pairs_link_what_brute_force_links(spark, monkeypatch, paired_group):
    monkeypatch.setattr(simhash, "PAIRED_GROUP", paired_group)
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:40]:
        for _ in range(6):
            for bit in draw.sample(range(64), draw.randint(1, 3)):
                p ^= 1 << bit
            prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    edges = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    found = {r.node % (1 << 64): r.component for r in simhash.connected_components(edges).collect()}
    expected = slow_components(prints, 2)
    groups = {}
    for p in prints:
        groups.setdefault(expected[p], set()).add(p)
    for members in groups.values():
        assert len({found.get(p, p) for p in members}) == 1
    assert len({found.get(p, p - (1 << 64) if p >> 63 else p) for p in prints}) == len(groups)


def test_one_document_of_each_group_stays(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    # Null, empty and blank texts are one group, and of the repeated row one copy stays.
    assert sorted(str(r.doc_id) for r in rows if r.doc_id in (1, 2, 3, 5)) == ["1", "5"]
    assert {4, 7, 8} <= {r.doc_id for r in rows}


def test_unrelated_texts_stay_whatever_their_ids(make_docs, odd_rows):
    unrelated = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [*odd_rows, *[(None, text, "en", "a") for text in [*unrelated, unrelated[0]]]]
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_per_group(make_docs(rows)).collect()]
    assert sorted(text for i, text in kept if i is None) == sorted([*unrelated, "no id at all"])
    assert sorted(text for i, text in kept if i == 6) == sorted(row[1] for row in odd_rows if row[0] == 6)


def test_empty_table(make_docs):
    assert simhash.near_duplicates(make_docs([])).count() == 0
    assert simhash.keep_one_per_group(make_docs([])).count() == 0
