"""Small tables for the corpus operators; all rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(seed: int, words: int) -> str:
    """Made-up prose: the same for the same seed."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, ties, repeated rows, near copies, one very long text, a null id."""
    base = sentence(1, 120)
    rows = [
        (0, base, "en", "a", 1),
        (1, base, "en", "a", 1),
        (1, base, "en", "a", 1),
        (2, base + " one more word", "en", None, 1),
        (3, None, None, "b", None),
        (4, "", "de", "b", 0),
        (5, " \n\t ", "de", "b", 4),
        (6, "12 34 -- !", "de", "c", 9),
        (7, sentence(2, 20_000), "de", "c", 9),
        (8, "Short one", "fr", "", 9),
        (9, f"{sentence(3, 40)}\n{base}\n{sentence(4, 60)}", "fr", "c", 9),
        (None, sentence(5, 50), "fr", "d", 9),
        (11, "é" * 700 + " ü" * 30, "fr", "d", 9),
    ]
    return spark.createDataFrame(rows, DOCUMENTS)
