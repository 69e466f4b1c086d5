"""Periodic runs against a plain search for every period."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import periodic_runs


def slow_runs(words, exponent=4, least_words=6):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least_words, exponent * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


PASSAGE = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=12), st.integers(1, 7)).map(lambda x: x[0] * x[1])


@settings(max_examples=400, deadline=None)
@given(st.lists(PASSAGE, max_size=8))
def test_runs_of_random_words(passages):
    words = [word for passage in passages for word in passage]
    assert periodic_runs.find_runs(np.array(words, np.int64)) == slow_runs(words)


@pytest.mark.parametrize("exponent", [4, 5, 7])
def test_higher_exponents(exponent):
    words = [1, 2, 3] * 5 + [4] + [1, 2] * 7 + [2] * 9
    assert periodic_runs.find_runs(np.array(words), exponent, 8) == slow_runs(words, exponent, 8)


def test_one_word_a_million_times():
    assert periodic_runs.find_runs(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]


def test_rules_stand_for_their_words():
    words = np.array([5, 6, 7, 5, 6, 7, 5, 6, 1, 5, 6, 7] * 3)
    boundaries, shifts = periodic_runs.compress(words)
    assert any(len(places) > 2 for places in shifts)
    for start, end, places in zip(boundaries.start, boundaries.end, shifts):
        for shift in places:
            assert (words[start:end] == words[start + shift : end + shift]).all()


@pytest.mark.parametrize("block_words", [1, 40, 30_000])
def test_documents(make_docs, odd_rows, block_words):
    rows = [*odd_rows, (20, "a b\tc\na b c " * 5 + "end", "en", "a"), (21, "a b c", "en", "a"), (21, "Ah ah ah ah ah ah ah", "en", "a")]
    got = periodic_runs.collapse_repetitions(make_docs(rows), block_words=block_words).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = slow_runs(words) if doc_id != 7 else []  # all words of the long text differ
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in got), key=repr) == sorted(expected, key=repr)
    assert next(r.text for r in got if r.doc_id == 20) == "a b c end"


def test_no_documents(make_docs):
    assert periodic_runs.collapse_repetitions(make_docs([])).count() == 0
