"""Small document tables with the odd rows that every corpus operator must handle."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, template string, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source), with further columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(*row, None, "own", "own", "own") for row in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts for the tests: nulls, empty and long ones, repeated rows and repeated ids."""
    long_text = " ".join(f"word{i % 977}x{i}" for i in range(60_000))
    return [
        (1, None, "en", "a"),
        (2, "", None, None),
        (3, " \n\t ", "en", "a"),
        (4, "one", "en", "a"),
        (5, "You are here, my friend, and the day is long\nand the day is long\nÉté à la plage — ça va? <|endoftext|>", "fr", None),
        (5, "You are here, my friend, and the day is long\nand the day is long\nÉté à la plage — ça va? <|endoftext|>", "fr", None),
        (6, "same id, first text " * 30, "en", "b"),
        (6, "same id, other text " * 30, "en", "b"),
        (None, "no id at all", "en", "b"),
        (7, long_text, "en", "a"),
        (8, "x" * 200_000, "en", "b"),
    ]
