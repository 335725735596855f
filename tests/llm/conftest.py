"""Small made-up corpora, with the odd rows that real ones hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, kept int, size string, n int, row string"


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "to", "sha", "ul", "pe"]
    return " ".join("".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    base, passage = prose(1, 120), prose(2, 70)
    near = base.split()
    near[60] = "changed"
    return [
        base,
        base,
        base.replace(" ", "\n", 5) + "  ",
        " ".join(near),
        prose(3, 40) + " " + passage + " " + prose(4, 30),
        passage + " " + prose(5, 90),
        None,
        "",
        " \t\n",
        "one two",
        "ONE two",
        "naïve café – 中文 😀 <|endoftext|> it's  fine\x85 ",
        "a" * 450,
        "line one\nline one\n\nline two " + "again and " * 30,
        prose(6, 6000),
    ]


@pytest.fixture(scope="session")
def rows(texts) -> list[tuple]:
    """The texts with clashing extra columns, null languages and sources, and one repeated row."""
    out = [(i, t, ["en", "de", None][i % 3], ["b", None, "a"][i % 3], len(t or ""), "x", 7, "s", 1, "r") for i, t in enumerate(texts)]
    return [*out, out[4]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
