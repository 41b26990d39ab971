"""Rows for the corpus operators: odd texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, line int"
LONG = " ".join(f"w{i} of the" for i in range(20_000))
# All texts are made up for the tests.
TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "one two three four five",
    "one two three four five",
    "the cat sat on the mat and looked at the dog that was in the garden with a red ball today\n" * 3,
    "the cat sat on the mat and looked at the dog that was in the garden with a blue ball today",
    "éü 日本語 🎉 <|endoftext|> ß İ  x\r\ny",
    "a" * 3_000,
    LONG,
    LONG + " end",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, "en" if i % 2 else None, "s", None if text is None else len(text), 0.5, "no", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id at all here", "en", "s", 17, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def labels(spark):
    rows = [(i, i % 2, (i // 2) % 2) for i in range(3, 12)]
    return spark.createDataFrame([*rows, (2, None, None)], "doc_id long, quality long, toxic long")
