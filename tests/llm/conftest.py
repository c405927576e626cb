"""Small made-up documents, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score double, kept boolean"


def passage(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ta", "re", "mi", "so", "lu", "én"], k=rng.randint(1, 4))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, repeated rows and ids; the last two columns clash with names of results."""
    long = passage(1, 30_000)
    near = passage(2, 200)
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "Ärger"), (5, passage(3)), (5, passage(3)), (5, passage(4)), (None, passage(3)), (None, None),
        (6, long), (7, near), (8, near + " more"), (9, "x" * 1_200_000), (10, "12 !! 34"), (11, passage(5, 4)), (12, passage(5, 4)), (13, near.upper().replace("É", "é")),
    ]
    return [(i, text, "xx" if text else None, 1.0, False) for i, text in rows]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
