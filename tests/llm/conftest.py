"""Small tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, key string, row string, score string, block string"


def prose(seed: int, count: int, vocabulary: int = 3000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary):x}" for _ in range(count))


@pytest.fixture(scope="session")
def docs(spark):
    """Copies, edited copies, shared passages, and rows that are odd in some
    way; the last columns have names that the operators use themselves."""
    base, passage = prose(1, 300), prose(2, 80)
    edited = base.split()
    edited[150] = "changed"
    texts = [
        base, base, "  " + base.replace(" ", "\n"), " ".join(edited), prose(3, 200) + " " + passage,
        passage + " " + prose(4, 150), "ab" * 300, "é" * 250, "short text", "Short  text", "", None, " \t\n", prose(5, 20_000), "…", "one",
    ]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "row without id", None, None), (None, None, None, None)]
    return spark.createDataFrame([r + ("k", "r", "s", "b") for r in rows], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def texts(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]
