"""Passages of test items against a plain search of every window in every text."""

import random
import re

import numpy as np
import pytest

from playledger.llm import passage_index


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, size):
    windows = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - size + 1, min(len(words), 1))):
            windows.setdefault(tuple(words[start : start + size]), set()).add(item_id)
    for doc_id, text, *_ in docs:
        words, hit, found = plain_words(text), set(), set()
        for length in {len(window) for window in windows}:
            for start in range(len(words) - length + 1):
                ids = windows.get(tuple(words[start : start + length]))
                if ids:
                    hit.update(range(start, start + length))
                    found |= ids
        yield doc_id, len(words), sorted(hit), sorted(found, key=repr)


@pytest.mark.parametrize("alphabet", [1, 3, 60])
def test_phrases_are_found_where_they_stand(alphabet):
    draw = random.Random(alphabet)
    for _ in range(200):
        pieces = [[b"%d" % draw.randrange(alphabet) for _ in range(draw.randrange(70))] for _ in range(draw.randint(1, 5))]
        index = passage_index.WordIndex(**passage_index.index_words(pieces))
        places = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        phrase = [b"%d" % draw.randrange(alphabet) for _ in range(draw.randint(1, 4))]
        row = np.array([[*(index.numbers.get(word, 0) for word in reversed(phrase)), -1]])
        low, high = index.find(row)
        expected = [
            place + start
            for place, piece in zip(places.tolist(), pieces)
            for start in range(len(piece) - len(phrase) + 1)
            if piece[start : start + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == expected


@pytest.mark.parametrize(("shard_words", "block_phrases"), [(400_000, 500_000), (25, 7)])
def test_documents(spark, make_docs, odd_rows, shard_words, block_phrases):
    # Made-up items: long and short ones, one without words, a repeated id and a missing one.
    items = [
        (1, "The day is long, AND the day is long! Été à la plage"),
        (2, "same id, other text same id"),
        (2, "one"),
        (3, " ... "),
        (4, None),
        (5, "word5x5 word6x6"),
        (None, "no id at all"),
        (6, "b a b a b a b a"),
    ]
    docs = [row for row in odd_rows if row[0] != 7 or shard_words > 25]
    docs += [(20, "a b " * 40 + "the day is long and the day is it", "en", "a"), (21, "word5x5-word6x6 word5x5", "en", "a")]
    indexes = passage_index.build_index(make_docs(docs), 6, shard_words)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = [
        (row.doc_id, row.n_words, [at for span in row.spans for at in range(span.start, span.end)], sorted(row["items"], key=repr))
        for row in passage_index.find_passages(indexes, table, 6, block_phrases).collect()
    ]
    assert sorted(got, key=repr) == sorted(plain_search(docs, items, 6), key=repr)


def test_no_documents_or_no_items(spark, make_docs, odd_rows):
    items = spark.createDataFrame([], "item_id long, text string")
    assert passage_index.find_test_passages(make_docs([]), items).count() == 0
    found = passage_index.find_test_passages(make_docs(odd_rows), items).collect()
    assert len(found) == len(odd_rows) and not any(row.spans or row["items"] for row in found)
