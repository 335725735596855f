"""Secrets in texts: fixed patterns, and literals assigned to names that ask for secrecy."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Spans are listed by start, then in this order.
KINDS = ("assign", "access", "hex", "named")

# A sensitive word with a value of 12 characters or more; such a match may
# fail by its length, but still hides what lies within it.
KEYWORD = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
LEAST_VALUE = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# A name with an assignment operator: source code, key-value files, JSON,
# YAML, or an XML element. A type may stand between name and operator.
ASSIGNMENT = re.compile(
    r"""(?<![\w$.-])["']?(?P<name>[A-Za-z_$][\w$.-]*)["']?\]?[ \t]*"""
    r"""(?::[ \t]*[A-Za-z][\w.\[\]]*[ \t]*=(?!=)|=>|:=|=(?![=~])|:(?!:|//))[ \t]*"""
    r"""|<(?P<element>[A-Za-z_][\w.-]*)>(?=[^<\s])"""
)
# One operand: a quoted literal, or a bare word (a constant's name, or the
# unquoted value of a configuration file).
OPERAND = re.compile(r""""(?P<double>(?:[^"\\\n]|\\.)*)"|'(?P<single>(?:[^'\\\n]|\\.)*)'|(?P<bare>[^\s"'`,;<>(){}\[\]]+)""")
JOINED = re.compile(r"[ \t]*\+[ \t]*\n?[ \t]*")

NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# How strongly a word of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 1.0, "credentials": 1.0,
    "apikey": 1.0, "token": 0.9, "pass": 0.8, "bearer": 0.8, "auth": 0.7, "authorization": 0.7, "private": 0.6, "key": 0.6, "signature": 0.5,
}
# Words that turn a sensitive name into a harmless one, such as token_count.
HARMLESS = {"count", "length", "len", "size", "limit", "name", "url", "uri", "path", "file", "id", "type", "field", "hint", "label", "public", "policy", "max", "min"}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+)$|change.?me|example|placeholder|your[_-]|dummy|redacted|^\$|%\(|\{\{")
LEAST_LITERAL, LEAST_SCORE = 8, 16.0


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float | None = None


class Literal(NamedTuple):
    start: int
    end: int
    quoted: bool


def base_spans(text: str) -> list[Span]:
    """Leftmost matches of the fixed patterns that are long enough."""
    found = [Span("assign", *m.span()) for m in KEYWORD.finditer(text) if len(m[1]) >= LEAST_VALUE]
    found += [Span("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def name_weight(name: str) -> float:
    """How much a name suggests a secret, from 0 to 1."""
    words = [w.lower() for w in NAME_WORD.findall(name)]
    return 0.0 if HARMLESS.intersection(words) else max((SENSITIVE.get(w, 0.0) for w in words), default=0.0)


def literal_bits(value: str, quoted: bool) -> float:
    """Information in a literal; 0 if it is short, prose or a placeholder.

    A value without a digit could be a word; it has to mix small letters with
    capitals or signs, and an unquoted one needs a digit.
    """
    if len(value) < LEAST_LITERAL or re.search(r"\s", value) or PLACEHOLDER.search(value):
        return 0.0
    digit = any(c.isdigit() for c in value)
    mixed = re.search(r"[a-z]", value) and re.search(r"[A-Z!-/:-@\[-`{-~]", value[1:])
    if not re.search(r"[A-Za-z]", value) or not (digit or (quoted and mixed)):
        return 0.0
    return -sum(n * math.log2(n / len(value)) for n in Counter(value).values())


def assigned_literals(text: str) -> Iterator[tuple[str, Literal]]:
    """Each name with the literals that reach it, also through other names.

    Names are followed in text order: a bare operand that was assigned before
    stands for the literals it held then. Literals joined by + all count.
    """
    held: dict[str, list[Literal]] = {}
    for match in ASSIGNMENT.finditer(text):
        name, at, found = match["name"] or match["element"], match.end(), []
        while operand := OPERAND.match(text, at):
            kind = operand.lastgroup
            if kind == "bare" and operand[0] in held:
                found += held[operand[0]]
            else:
                found.append(Literal(*operand.span(kind), kind != "bare"))
            joined = JOINED.match(text, operand.end())
            if not joined:
                break
            at = joined.end()
        held[name] = found
        yield from ((name, literal) for literal in found)


def named_spans(text: str) -> list[Span]:
    """Literals that are likely secrets by the name they are assigned to."""
    best: dict[tuple[int, int], Span] = {}
    for name, literal in assigned_literals(text):
        weight = name_weight(name)
        score = weight and weight * literal_bits(text[literal.start : literal.end], literal.quoted)
        place = (literal.start, literal.end)
        if score >= LEAST_SCORE and (place not in best or score > best[place].score):
            best[place] = Span("named", *place, name, score)
    return list(best.values())


def find_spans(text: str) -> list[Span]:
    """All secrets of a text in order; a named literal within another match is not listed again."""
    found = base_spans(text)
    ends = sorted((s.start, s.end) for s in found)
    covered = lambda s: any(a <= s.start and s.end <= b for a, b in ends)
    found += [s for s in named_spans(text) if not covered(s)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Where each text holds secrets.

    Returns one row per row of ``docs``: doc_id and secrets, an array of kind,
    start, end (characters from 0, end exclusive), name and score. Kinds are
    assign (a sensitive word with a value), access (an access key id), hex (a
    long hexadecimal run) and named: a literal whose name, or a name it is
    passed on to, asks for secrecy; only these have a name and a score.

    Null and empty texts have none, a null doc_id is kept, repeated rows each
    get their result, other columns are ignored, and an empty table gives an
    empty result.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_spans(text.as_py() or "")] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long, name: string, score: double>>")
