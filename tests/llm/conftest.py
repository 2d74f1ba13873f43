"""Rows that the corpus tests share.  All texts and credentials in them are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, size string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Plain texts, copies, near copies, NULL, empty, blank, very short and very long ones."""
    rng = random.Random(3)
    found: dict[int, str | None] = {i: sentence(rng, rng.randint(12, 120)) for i in range(60)}
    found |= {100 + i: found[i] for i in range(10)}
    found |= {200 + i: found[20] + f" end{i}" for i in range(12)}
    found |= {300: None, 301: "", 302: " \n\t ", 303: "Zyk", 304: "zyk", 305: "a b c d e f", 306: "A B C D E F"}
    found |= {400: sentence(rng, 20_000), 401: "spam eggs " * 3000, 402: "x" * 50_000}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with repeated rows, NULL columns and extra columns whose names the jobs use too."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "k", "r", "9")
            for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3], rows[3]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
