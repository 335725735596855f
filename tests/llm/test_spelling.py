"""Spelling variants, against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from textlinks.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((v for v in words if one_apart(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= 5 * words[w] else None for w, v in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def found(spark, texts: list[str | None]) -> dict[str, tuple]:
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(3)
    rows = spelling.spelling_variants(docs).collect()
    out = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(out) == len(rows)
    return out


def corpus() -> list[str | None]:
    """Words over few letters, many of them near, some far more common than others."""
    chance = random.Random(5)
    texts: list[str | None] = [None, "", "  ", "short Ünïcode ÀÉÎÕÜß " * 6]
    for _ in range(400):
        word = "".join(chance.choices("abé", k=chance.randint(5, 8)))
        texts.append(" ".join([word.upper().replace("É", "é"), *[word] * chance.choice([3, 5, 30, 200, 1500])]))
    return texts


def test_variants_equal_all_pairs(spark):
    texts = corpus()
    want = expected(texts)
    assert sum(v[0] is not None for v in want.values()) > 50 and any(v[0] and v[1] != v[0] for v in want.values())
    assert found(spark, texts) == want


def test_common_halves_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 8)
    monkeypatch.setattr(spelling, "QUERIES", 3)
    texts = corpus()
    assert found(spark, texts) == expected(texts)


def test_long_texts_are_cut_between_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TEXT_BYTES", 10)
    monkeypatch.setattr(spelling, "MOST_COUNTED", 2)
    texts = ["alphabet alphabets zebra-crossing " * 7, "x" * 50]
    assert found(spark, texts) == expected(texts)


def test_no_words(spark):
    assert found(spark, []) == {} and found(spark, ["one two"]) == {}
