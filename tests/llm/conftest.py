"""Small document tables, made up for these tests."""

import random

import pytest

WORDS = "the of and stone river house green walks under light paper cloud seven north bread market".split()


@pytest.fixture(scope="session")
def prose():
    """A function of (seed, number of words) that gives invented prose."""

    def write(seed: int, words: int) -> str:
        pick = random.Random(seed)
        return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))

    return write


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and blank texts, repeated rows, a row without an id, and columns with names that results use."""
    rows = [(1, "a b c d e f", "s", 1), (1, "a b c d e f", "s", 1), (2, None, None, 2), (3, "", "s", 3), (4, " \n ", "t", 4),
            (5, "token = abcdefgh12345", "t", 5), (6, "long " * 30_000, "t", 6), (None, "no id", None, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copy int").selectExpr(
        "*", "'x' AS secrets", "true AS kept", "0.5D AS score", "'en' AS lang")
