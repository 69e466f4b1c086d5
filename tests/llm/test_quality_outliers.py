"""Document statistics against a plain version, and outliers planted in a uniform group."""

import random

from playledger.llm import quality_outliers


def slow_statistics(text):
    words = (text or "").replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, repeated = {}, set()
    for i, w in enumerate(windows):
        if w in seen:
            repeated |= {*range(i, i + 8), *range(seen[w], seen[w] + 8)}
        seen.setdefault(w, i)
    lines = [line for line in (text or "").split("\n") if line.strip("\t\n\x0b\x0c\r ")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_statistics(make_docs, odd_rows):
    draw = random.Random(4)
    rows = [row for row in odd_rows if row[0] != 6]
    for i in range(20, 60):
        part = [draw.choice("ab#c|déf𝄞") for _ in range(draw.randint(0, 60))]
        rows.append((i, draw.choice([" ", "\n", "  \x0b"]).join(part * draw.randint(1, 3)), "en", "a"))
    got = quality_outliers.judge_quality(make_docs(rows)).collect()
    assert len(got) == len(rows)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = {row[0]: slow_statistics(row[1]) for row in rows}
    for r in got:
        assert tuple(r[c] for c in columns) == expected[r.doc_id], r.doc_id
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept is not None and not (r.base_failed and r.kept)


def test_outliers(make_docs):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(500)]
    clean = [(i, " ".join(draw.choices(words, k=draw.randint(30, 900))), "en", "a") for i in range(300)]
    shouting = [(1000 + i, " ".join(w.upper() + "!!" for w in draw.choices(words, k=200)), "en", "a") for i in range(40)]
    marked = [(2000 + i, " ".join(draw.choices(["#$%", "|*|", *words[:4]], k=200)), "en", "a") for i in range(40)]
    docs = make_docs([*clean, *shouting, *marked])
    kept = {r.doc_id for r in quality_outliers.keep_good_documents(docs).collect()}
    assert kept == {row[0] for row in clean}


def test_a_large_minority_of_equal_outliers_is_rejected(make_docs):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(500)]
    plain = lambda: " ".join(draw.choices(words, k=draw.randint(100, 900)))
    faulty = " ".join(w.upper() + "!!" for w in draw.choices(words, k=200))
    clean = [(i, plain(), "en", "a") for i in range(200)] + [(i, plain(), "en", "small") for i in (500, 501)]
    copies = [(1000 + i, faulty, "en", "a") for i in range(100)] + [(1500, faulty, "en", "small")]
    # Of two unlike documents, neither is the odd one out.
    pair = [(2000, plain(), "en", "pair"), (2001, faulty, "en", "pair")]
    kept = {r.doc_id for r in quality_outliers.keep_good_documents(make_docs([*clean, *copies, *pair])).collect()}
    assert kept == {row[0] for row in [*clean, *pair]}


def test_empty_table(make_docs):
    assert quality_outliers.judge_quality(make_docs([])).count() == 0
    assert quality_outliers.keep_good_documents(make_docs([(1, None, None, None)])).count() == 0
