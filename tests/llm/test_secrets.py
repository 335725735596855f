"""Secret scans. All keys and passwords here are made up for the tests."""

from __future__ import annotations

import re

import pytest

from textlinks.llm.secrets import find_secrets, find_spans

VALUE = "q7Rz0LmX2vKp"


def named(text: str) -> list[str]:
    return [text[s.start : s.end] for s in find_spans(text) if s.kind == "named"]


@pytest.mark.parametrize(
    "text",
    [
        f'db_pass = "{VALUE}"',
        f"authKey: '{VALUE}'",
        f'{{"private_key": "{VALUE}"}}',
        f"export DB_PWD={VALUE}",
        f"<passphrase>{VALUE}</passphrase>",
        f'first = "{VALUE}"\nsecond = first\nconnect(host, pwd=second)',
        f'String credential = "{VALUE}";',
        f'credential: str = "{VALUE}"',
        f"credentials => '{VALUE}'",
    ],
)
def test_literals_with_sensitive_names(text):
    assert named(text) == [VALUE]


def test_joined_literals():
    assert named('a = "q7Rz0LmX"\npwd = a + "2vKp9TbW"') == ["q7Rz0LmX", "2vKp9TbW"]


@pytest.mark.parametrize(
    "text",
    [
        f'title = "{VALUE}"',
        "The secret: nobody knows anything about it. Note on passwords: choose wisely.",
        'password = "changeme123"',
        'pwd = "${DB_PWD_2024}"',
        'token_count = "1234567890ab"[:3]',
        "pass: 12345678901",
        "if auth == other1234567: pass",
        "https://example.org/key:value",
    ],
)
def test_harmless_texts(text):
    assert named(text) == []


def test_base_spans_follow_the_patterns():
    text = f"TOKEN = '{VALUE}' password:token:{VALUE} AKIAIOSFODNN7ABCDE AKIA12 {'0af' * 6} ſecret={VALUE} api_key=short"
    patterns = {"assign": r"""((?i:(?:password|passwd|secret|token|api_?key))["']? *[:=] *["']?)([A-Za-z0-9+/_.=-]+)""", "access": r"(AKIA)[A-Z0-9]+", "hex": r"()[0-9a-f]+"}
    long_enough = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text, re.ASCII) if long_enough[k](m)]
    got = [(s.kind, s.start, s.end) for s in find_spans(text) if s.kind != "named"]
    assert sorted(got) == sorted(want) and len(got) == 3


def test_rows(spark, docs, rows, no_docs):
    assert find_secrets(docs).count() == len(rows) and find_secrets(no_docs).collect() == []
    odd = spark.createDataFrame([(None, None, "a"), (None, "", "b"), (1, f"é token={VALUE}", "c"), (1, f"é token={VALUE}", "c")], "doc_id long, text string, secrets string")
    got = find_secrets(odd).collect()
    assert sorted((r["doc_id"] or 0, [(s["start"], s["end"]) for s in r["secrets"]]) for r in got) == [(0, []), (0, []), (1, [(2, 20)]), (1, [(2, 20)])]


def test_long_texts_take_linear_time():
    for text in ("a" * 2_000_000, "token" + " " * 1_000_000, '"' * 300_000, "a.b" * 500_000 + " = 1"):
        find_spans(text)
