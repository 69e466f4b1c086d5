"""The backoff model against a plain dictionary version of the same formulas."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm import katz


def slow_scores(rows):
    """Scores per row, from (learns, text)."""
    texts = [([*(t or "").encode().lower().split(), b""], learns) for learns, t in rows]
    single = Counter(w for words, learns in texts if learns for w in words)
    pairs = Counter(p for words, learns in texts if learns for p in zip([None, *words], words))
    contexts = Counter(h for (h, _), n in pairs.items() for _ in range(n))
    table = lambda counts: [sum(n == r for n in counts.values()) for r in range(7)]
    one, two, total = katz.discounts(table(single)), katz.discounts(table(pairs)), sum(single.values())
    cut = lambda n, d: n * (d[n] if n <= katz.RELIABLE else 1)
    unknown = 1 - sum(cut(n, one) for n in single.values()) / (total + 1)

    def p(word):
        return cut(single[word], one) / (total + 1) if word in single else unknown

    def conditional(context, word):
        if not contexts[context]:
            return p(word)
        if (context, word) in pairs:
            return cut(pairs[context, word], two) / (contexts[context] + 1)
        after = {w: n for (h, w), n in pairs.items() if h == context}
        left = 1 - sum(cut(n, two) for n in after.values()) / (contexts[context] + 1)
        return left / (1 - sum(map(p, after))) * p(word)

    for context in list(contexts)[:20]:
        assert sum(conditional(context, w) for w in [*single, b"never seen"]) == pytest.approx(1)
    return [sum(log10(conditional(h, w)) for h, w in zip([None, *words], words)) for words, _ in texts]


@pytest.mark.parametrize(("batch_tokens", "part_tokens", "hot_share"), [(10**6, 10**6, 1 / 2048), (300, 40, 1 / 2048), (200, 100, 0.05)])
def test_scores(make_docs, odd_rows, monkeypatch, batch_tokens, part_tokens, hot_share):
    monkeypatch.setattr(katz, "HOT_SHARE", hot_share)
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(f"W{int(x)}" for x in draw.zipf(1.5, 60) % 50), "en", "a") for i in range(100, 160)]
    rows += [row for row in odd_rows if row[0] != 7]
    learns = lambda doc_id: doc_id is not None and doc_id % 4 != 0
    got = katz.score_documents(make_docs(rows), F.col("doc_id") % 4 != 0, batch_tokens, part_tokens).collect()
    expected = slow_scores([(learns(doc_id), text) for doc_id, text, *_ in rows])
    key = lambda x: (str(x[0]), x[1])
    assert [x[0] for x in sorted(((r.doc_id, r.score) for r in got), key=key)] == [x[0] for x in sorted(zip([r[0] for r in rows], expected), key=key)]
    assert [x[1] for x in sorted(((r.doc_id, r.score) for r in got), key=key)] == pytest.approx([x[1] for x in sorted(zip([r[0] for r in rows], expected), key=key)])
    known = Counter(w for i, t, *_ in rows if learns(i) for w in [*(t or "").encode().lower().split(), b""])
    for r in got:
        assert r.train_tokens == sum(known.values())
    first = next(r for r in got if r.doc_id == 100)
    words = [*rows[0][1].lower().encode().split(), b""]
    assert first.n_tokens == len(words) and first.n_known == sum(w in known for w in words)
    assert first.base_score == pytest.approx(sum(log10((known[w] + 1) / (sum(known.values()) + len(known) + 1)) for w in words))


def test_no_training_and_no_rows(make_docs):
    got = katz.score_documents(make_docs([(1, "a b", "en", "a")]), F.lit(False)).collect()
    assert [(r.n_tokens, r.n_known, r.score) for r in got] == [(3, 0, 0.0)]
    assert katz.score_documents(make_docs([]), F.lit(True)).count() == 0
