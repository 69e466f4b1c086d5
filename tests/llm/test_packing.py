"""Packing restores every document's ids and leaves next to no padding."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from playledger.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def restored(rows):
    """Ids per (doc_id, tokens of the document), from the pieces of one packing run."""
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append(row)
    for pieces in sequences.values():
        pieces.sort(key=lambda row: row.offset)
        assert [row.offset for row in pieces] == [0, *np.cumsum([row.length for row in pieces])[:-1]]
        assert sum(row.length for row in pieces) <= pieces[0].window
    return sequences


def test_round_trip(make_docs, odd_rows):
    rows = packing.pack_documents(make_docs(odd_rows).coalesce(1), PATH, block_tokens=3000).collect()
    restored(rows)
    tokenizer = Tokenizer.from_file(PATH)
    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected[doc_id, len(ids)] += 1
        own = [row for row in rows if row.doc_id == doc_id and row.doc_tokens == len(ids)]
        for row in own:
            assert len(row.ids) == 4 * row.length
        if sum(1 for other in odd_rows if other[0] == doc_id) == 1:
            own.sort(key=lambda row: row.start)
            assert b"".join(row.ids for row in own) == ids.tobytes()
    lengths = Counter()
    for row in rows:
        lengths[row.doc_id, row.doc_tokens] += row.length
    assert lengths == {key: key[1] * n for key, n in expected.items()}


def test_only_one_short_window_per_partition(spark, make_docs):
    docs = make_docs([(i, f"some words of text {i} " * (i % 97), "en", "a") for i in range(600)]).coalesce(1)
    rows = packing.pack_documents(docs, PATH, block_tokens=20_000).collect()
    sequences = restored(rows)
    short = [s for s in sequences.values() if sum(row.length for row in s) < s[0].window]
    assert len(short) <= 1
    steps = Counter()
    for s in sequences.values():
        steps[s[0].step_id] += s[0].window
    assert max(steps.values()) <= 16_384


def test_cached_tokenizer_equals_tokenizer():
    tokenizer, cached = Tokenizer.from_file(PATH), packing.CachedTokenizer(PATH, most_words=50)
    every = "".join(map(chr, range(1, 256)))
    texts = [every, *every, " ".join(every), "It's THE 1²3 don't'll 'Sx a'sb  ÀÉî«ß»µ", "ſ İ Σς ﬁ é", "<|startoftext|> <| a", "a\x1cb\x85c\xa0d"]
    for text in texts:
        assert cached.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_empty_table(make_docs):
    assert packing.pack_documents(make_docs([]), PATH).count() == 0
