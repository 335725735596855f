"""Exact and near duplicates and repeated passages against plain computations."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd

from tests.llm.conftest import prose
from textlinks.llm import exact, near
from textlinks.llm.exact import drop_exact_duplicates, exact_duplicates
from textlinks.llm.near import SIZE, drop_near_duplicates, links_in_block, near_duplicates, sketch
from textlinks.llm.passages import drop_repeated_passages
from textlinks.llm.rules import drop_low_quality
from textlinks.llm.suffixes import drop_repeated_strings, equal_strings


def test_exact_duplicates(docs, rows):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    want = sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, group in groups.items()
        for _, doc_id in group
    )
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == want
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets, label = {i: shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates(docs, rows):
    texts = {r[0]: r[1] for r in rows}
    got = {r["doc_id"]: r for r in near_duplicates(docs, shingle_words=4).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == components(texts, 4)
    assert all(r["n_shingles"] == len(shingles(texts[i], 4)) and r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_near_duplicates_in_chains(spark):
    """A group whose ends are unlike each other is still one component."""
    words, texts = prose(7, 150).split(), {}
    for i in range(40):
        words[(i * 37) % 150] = f"new{i}"
        texts[i] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame).collect()}
    assert got == components(texts, 5)
    assert drop_near_duplicates(frame).count() == len(set(got.values()))


def test_missing_and_shared_ids(spark):
    """Texts are not lost where ids are null or collide; repeats still go."""
    clean = [(None, prose(20, 60)), (None, prose(21, 60)), (7, prose(22, 60)), (7, prose(23, 60))]
    rejected = [(None, "too short"), (7, "too short")]
    near = [(None, clean[0][1] + " more"), (9, clean[2][1] + " more")]
    frame = spark.createDataFrame([(*r, "xx", "a") for r in clean + rejected + near + clean[1:3]], "doc_id long, text string, lang string, source string")
    texts = lambda df: sorted((r["text"], r["doc_id"]) for r in df.collect())
    swap = lambda rows: sorted((t, i) for i, t in rows)
    assert texts(drop_low_quality(frame)) == swap(clean + near + clean[1:3])
    assert {t for t, _ in texts(drop_exact_duplicates(frame))} == {t for _, t in clean + rejected + near}
    assert drop_exact_duplicates(frame).count() == 7
    left = texts(drop_near_duplicates(frame.where("text <> 'too short'")))
    assert len(left) == 4 and left[0][0] != left[1][0]
    assert {t.removesuffix(" more") for t, _ in left} == {t for _, t in clean}
    assert (clean[2][1], 7) in left


def test_equal_halves_hide_no_link():
    """9 of 11 hashes are common, two of them with the same upper half."""
    common = [1, 1, 2, 3, 4, 5, 6, 7, 8]
    sets = [np.array([*common, last], np.int32) for last in (50, 60)] + [np.arange(70, 80, dtype=np.int32)]
    rows = pd.DataFrame({"id": [1, 2, 3], "component": [1, 2, 3], "size": [10, 10, 10], "shingles": sets})
    assert links_in_block(rows).to_numpy().tolist() == [[1, 2]]


def test_sketch_fills_and_estimates():
    chance = np.random.default_rng(0)
    shared, own = chance.integers(0, 2**63, 600, dtype=np.uint64), chance.integers(0, 2**63, 200, dtype=np.uint64)
    sets = [np.concatenate([shared, own[:100]]), np.concatenate([shared, own[100:]]), shared[:1]]
    out = sketch(np.concatenate(sets), np.repeat([0, 1, 2], [len(s) for s in sets]), 3)
    assert out.shape == (3, SIZE) and (out != np.uint64(2**64 - 1)).all()
    assert abs((out[0] == out[1]).mean() - 600 / 800) < 0.15


def removed(texts: dict[int, str | None], words: bool, length: int) -> dict[int, tuple]:
    seen, out = {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        units = data.split() if words else data
        gone = np.zeros(len(units), bool)
        for k in range(len(units) - length + 1):
            first = seen.setdefault(tuple(units[k : k + length]), (i, k))
            if first[0] < i or not words and first < (i, k):
                gone[k : k + length] = True
        left = [u for u, g in zip(units, gone) if not g]
        kept = b" ".join(left) if words else bytes(left)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[i] = (len(units), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def figures(frame) -> dict[int, tuple]:
    return {r["doc_id"]: (r["n_units"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in frame.collect()}


def test_repeated_passages(docs, rows):
    want = removed({r[0]: r[1] for r in rows}, True, 50)
    assert figures(drop_repeated_passages(docs)) == want
    assert want[5][1] >= 70


def test_repeated_strings(docs, rows):
    want = removed({r[0]: r[1] for r in rows}, False, 100)
    assert figures(drop_repeated_strings(docs)) == want
    assert want[12][1] > 0
    # Runs of very common anchors are compared by hash, with the same result.
    assert figures(drop_repeated_strings(docs, most_runs=1)) == want


def test_equal_strings():
    data = np.frombuffer(b"abcabcabd\xffabcabx\xff", np.uint8)
    order, interval = equal_strings(data, 5)
    groups: dict[int, set] = {}
    for place, i in zip(order, interval):
        groups.setdefault(int(i), set()).add(int(place))
    want: dict[bytes, set] = {}
    for i in range(len(data) - 4):
        want.setdefault(data[i : i + 5].tobytes(), set()).add(i)
    assert all(same in groups.values() for text, same in want.items() if b"\xff" not in text)


def test_empty_tables(no_docs):
    for operator in (exact_duplicates, near_duplicates, drop_repeated_passages, drop_repeated_strings, drop_exact_duplicates):
        assert operator(no_docs).count() == 0


def test_runs_are_merged_until_one_is_left(spark, monkeypatch):
    monkeypatch.setattr(exact, "FAN_IN_BITS", 1)
    docs = spark.createDataFrame([(i, f"text {i % 7}" + " " * (i == 30)) for i in range(60)], "doc_id long, text string").repartition(20)
    got = exact.exact_duplicates(docs).collect()
    assert len(got) == 60 and all(r["keep_id"] == (30 if r["doc_id"] % 7 == 2 else r["doc_id"] % 7) for r in got)
    assert all(r["group_size"] == len(range(r["doc_id"] % 7, 60, 7)) for r in got)
    assert [exact.merge_rounds(n) for n in (1, 2, 3, 20, 1000)] == [1, 1, 2, 5, 10]


def test_bands_of_a_few_sets_start_no_group(spark, monkeypatch):
    def refuse(rows):
        raise AssertionError("a band of two sets was compared as a block")

    monkeypatch.setattr(near, "links_in_block", refuse)
    members = spark.createDataFrame([(7, 1, 10), (7, 2, 10), (8, 1, 10), (8, 3, 10)], "band long, id long, size long")
    sets = spark.createDataFrame([(1, [*range(10)]), (2, [*range(1, 11)]), (3, [*range(50, 60)])], "id long, shingles array<long>")
    none = spark.createDataFrame([], "vertex long, component long")
    assert [tuple(r) for r in near.remaining_links(members, none, sets).collect()] == [(1, 2)]
