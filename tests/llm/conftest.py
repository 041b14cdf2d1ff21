"""Made-up documents for the tests: odd rows and a column that clashes with inner names."""

from __future__ import annotations

import pytest

ROWS = [
    (1, "Alpha beta, gamma. delta\n", "s1", 5),
    (2, "Alphabeta,gamma.delta", "s1", 5),
    (3, None, None, None),
    (4, "", "s2", 0),
    (5, "one two three four five " * 4000, "s2", 1),
    (5, "one two three four five " * 4000, "s2", 1),
    (None, "no id here", "s3", 2),
    (7, "end <|endoftext|>mark<|ENDOFTEXT|> <|EndOfText|>", "s3", 4),
    (6, "Über  naïve\tx1 2.5 “quoted”. it's, ok...", "s3", 3),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string, row int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
