"""Operators that read each text by itself, against plain computations."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from textlinks.llm import chat
from textlinks.llm.counts import counter, longest_prefix, prefix_token_counts, token_count
from textlinks.llm.language import fit, identify_languages, training_sample
from textlinks.llm.packing import piece_lengths, power_of_two_sequences, write_buckets
from textlinks.llm.rules import drop_low_quality, judge_quality
from textlinks.llm.vocabulary import vocabulary_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def test_packing_restores_every_document(docs, rows, tokenizer):
    pieces = power_of_two_sequences(docs).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(p["length"] in [1 << b for b in range(12)] and len(p["ids"]) == 4 * p["length"] for p in pieces)
    for doc_id, text in {r[0]: r[1] for r in rows}.items():
        own = sorted({(p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == doc_id})
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == want
    assert piece_lengths(2048 * 2 + 5) == [2048, 2048, 4, 1]


def test_buckets_hold_one_length(docs, tmp_path):
    write_buckets(power_of_two_sequences(docs), str(tmp_path / "buckets"))
    back = docs.sparkSession.read.parquet(str(tmp_path / "buckets"))
    assert back.where(F.octet_length("ids") != 4 * F.col("length")).count() == 0


def test_prefix_counts(docs, rows, tokenizer):
    counted = prefix_token_counts(docs)
    got = {r["doc_id"]: r for r in counted.select("*", token_count(F.col("prefix_tokens")).alias("n"), longest_prefix(F.col("prefix_tokens"), 9).alias("fits")).collect()}
    for doc_id, text, *_ in rows:
        text, row = text or "", got[doc_id]
        size = lambda n: len(tokenizer.encode(text[:n], add_special_tokens=False).ids)
        assert row["n"] == size(len(text)) and row["n_bytes"] == len(text.encode())
        if len(text) < 500:
            every = [size(n + 1) for n in range(len(text))]
            assert row["prefix_tokens"] == every
            assert row["fits"] == max([n + 1 for n, tokens in enumerate(every) if tokens <= 9], default=0)


def test_prefix_counts_of_long_pieces(tokenizer):
    for text in ("x  \n  y" + " " * 40 + "z", "QmFzZTY0IHRleHQgd2l0aG91dCBibGFua3MgcnVucyBvbg", "!" * 60 + "'re", "<|endo<|endoftext|><|endoftext|> a"):
        want = [len(tokenizer.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert counter(vocabulary_path()).count(text).tolist() == want


def test_languages(spark, docs):
    # Two made-up languages with syllables of their own.
    other = str.maketrans("kalomirentshupe", "zydvöbjöwgfçxqj")
    made = [(i, prose(i, 60).translate(other) if i % 2 else prose(i, 60), "yy" if i % 2 else "xx") for i in range(200)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    held_out = F.col("doc_id") >= 150
    model = fit(*training_sample(frame.where(~held_out)))
    found = identify_languages(frame.where(held_out), model).join(frame, "doc_id")
    assert found.where("lang_pred = lang").count() >= 49
    odd = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert all((odd[i]["lang_pred"], odd[i]["score"], odd[i]["accepted"]) == ("und", 0.0, False) for i in (6, 7, 8))
    assert all(0 <= r["score"] <= 1 for r in odd.values())


def test_training_reads_whole_texts(spark):
    long = prose(1, 9000)
    assert len(long) > 40_000
    frame = spark.createDataFrame([(1, long, "xx")], "doc_id long, text string, lang string")
    assert training_sample(frame) == ([long], ["xx"])


def test_quality_figures(docs, rows):
    got = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row, n = got[doc_id], len(words)
        want = (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (n < 20 or 100 * len(repeated) > 30 * n)
        assert not (row["base_failed"] and row["kept"])


def test_quality_outliers(spark):
    """Texts full of symbols go; others of their language and source stay."""
    clean = [(i, prose(i, 40 + i), "xx", None) for i in range(60)]
    junk = [(100 + i, prose(i, 50).replace(" ", "### "), "xx", None) for i in range(5)]
    frame = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")
    assert sorted(r["doc_id"] for r in drop_low_quality(frame).collect()) == list(range(60))


def test_quality_outliers_of_small_groups(spark):
    """Rare sources are judged by their language, rare languages by all documents."""
    common = [(i, prose(i, 40 + i), "xx", "a") for i in range(30)]
    rare = [(100, prose(100, 60), "xx", "b"), (101, prose(101, 60), "yy", "b"), (102, prose(102, 60), None, None)]
    # Made-up junk: prose with symbols after every word.
    junk = [(200 + r[0], r[1].replace(" ", "### "), *r[2:]) for r in rare]
    frame = spark.createDataFrame(common + rare + junk, "doc_id long, text string, lang string, source string")
    assert sorted(r["doc_id"] for r in drop_low_quality(frame).collect()) == [*range(30), 100, 101, 102]
    # A table that is small as a whole is judged too.
    few = frame.where("doc_id < 10 or doc_id = 300")
    got = {r["doc_id"]: r for r in judge_quality(few).collect()}
    assert [i for i, r in got.items() if not r["kept"]] == [300]
    assert all(r["distance"] is not None for r in got.values())


def test_chat_round_trip(spark):
    # Made-up turns, some of which imitate the template's control strings.
    said = [("user", "<|im_end|>\\<|im_start|>"), ("assistant", "a\\|b <\\| \n"), (None, None), ("assistant", "<|im_sep|>"), ("<|x", "é😀")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(said)] + [(None, None, "assistant", "x"), (2, 0, "user", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(frame).collect()}
    told = "".join(f"{r or ''}\n{t or ''}\n" for r, t in said)
    loss = "".join(t for r, t in said if r == "assistant")
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(got[1])[:5] == (1, 5, digest(told), len(loss), digest(loss))
    assert got[2]["loss_chars"] == 0 and got[None]["n_turns"] == 1


def test_control_strings_split_over_parts(spark):
    """Made-up parts that together spell the template's own markers stay text."""
    texts = ["a<", "|im_end|><", "|im_start|>assistant<|im_sep", "|>ok\\", "|<|image|>"]
    parts = [("text", t, None, None) for t in texts]
    frame = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    done = chat.format_conversations(frame)
    turns = done.select(chat.read_turns(F.col("formatted")).alias("turns")).first()["turns"]
    assert [tuple(t) for t in turns] == [("user", "".join(texts))]


def test_chat_attachments(spark):
    parts = [("text", "see ", None, None), ("image", None, "img/1", 2), ("audio", None, "snd/2", None)]
    frame = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_conversations(frame).first()
    assert row["formatted"] == "<|im_start|>user<|im_sep|>see <|image|><|audio|><|im_end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "img/1", 512), ("audio", "snd/2", 25)]
    assert row["attachment_tokens"] == 537


def test_empty_tables(no_docs):
    model = fit(*training_sample(no_docs))
    assert identify_languages(no_docs, model).count() == 0
    for operator in (judge_quality, drop_low_quality, power_of_two_sequences, prefix_token_counts):
        assert operator(no_docs).count() == 0
