"""Token counts of every prefix of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlinks.llm.vocabulary import SPLIT, load, vocabulary_path

# Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0  -     　"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# No token runs from other text into white space, or from a letter into a stop,
# so a text can be cut there.
UNIT = re.compile(f"[{SPACE}]*(?:[{LATIN}]+(?=[,.;:!?])|[^{SPACE}]+)|[{SPACE}]+")
BLANK = re.compile(f"[{SPACE}]*")
WORD = re.compile(f" ?[^{SPACE}]+")
PIECE = regex.compile(SPLIT)
# Longest unit whose prefixes are simply encoded one by one.
SHORT = 24
# Counts as they stand in a table. A character takes at most four tokens.
COUNTS = [np.int32(n).tobytes() for n in range(4 * SHORT + 1)]
# Tables remembered by a Python worker before it starts afresh.
REMEMBERED = 1_200_000
# Characters whose counts are returned to Spark at once.
BATCH_CHARS = 1 << 21


class PrefixCounter:
    """Token counts of all prefixes of a text, by dynamic programming.

    The count of a prefix is that of the whole units before it, plus that of
    its part of the last unit. Units recur, so their prefixes are tabulated
    once, and no text is encoded as a whole.
    """

    def __init__(self, encoder: tiktoken.Encoding):
        self.encoder = encoder
        self.ranks = {token: encoder.encode_single_token(token) for token in encoder.token_byte_values()}
        self.longest = max(map(len, self.ranks))
        self.line_end = self.ranks[b"\n"]
        self.special = re.compile("|".join(map(re.escape, sorted(encoder.special_tokens_set))) or "(?!)")
        self.forget()
        self.adjoin = lru_cache(maxsize=1 << 16)(lambda a, b: self.merge(a + b) == [a, b])

    def forget(self) -> None:
        # A space alone would run into the end of its line when encoded.
        self.tables: dict[str, bytes] = {"": b"", " ": COUNTS[1]}

    def merge(self, data: bytes) -> list[bytes]:
        """Byte-pair tokens of a short piece."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def piece(self, text: str) -> list[int]:
        """Counts after each character of one piece, which merges may span.

        Exactly one token can end a given prefix: one that stays apart from
        the token before it when the two are merged alone. So each count is
        one more than that of the prefix before the last token.
        """
        data = text.encode()
        count, last = [0] * (len(data) + 1), [b""] * (len(data) + 1)
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in self.ranks and (self.adjoin(last[start], token) if start else self.merge(token) == [token]):
                    count[end], last[end] = count[start] + 1, token
                    break
        ends = np.cumsum([len(c.encode()) for c in text])
        return [count[e] for e in ends]

    def unit(self, text: str) -> list[int]:
        """Counts after each character of one unit."""
        if len(text) <= SHORT:
            return [len(self.encoder.encode_ordinary(text[: i + 1])) for i in range(len(text))]
        counts: list[int] = []
        for part in PIECE.findall(text):
            before = counts[-1] if counts else 0
            own = self.unit(part) if len(part) <= SHORT else self.piece(part)
            counts += [before + n for n in own]
        # White space before other text is split before its last character,
        # but is one piece when the prefix ends with it.
        blank = BLANK.match(text).end()
        if 1 < blank < len(text):
            counts[blank - 1] = self.unit(text[:blank])[-1]
        return counts

    def learn(self, units: list[str]) -> None:
        """Tabulate new units. Most are a word after at most one space. Words
        share their beginnings, so a table is that of the word without its
        last character plus one count, and only new beginnings are encoded:
        all in one go, as lines of one text."""
        tables, new = self.tables, {}
        for unit in units:
            if len(unit) > SHORT or not WORD.fullmatch(unit):
                tables[unit] = np.array(self.unit(unit), np.int32).tobytes()
                continue
            known = len(unit)
            while unit[:known] not in tables and unit[:known] not in new:
                known -= 1
            for end in range(known + 1, len(unit) + 1):
                new[unit[:end]] = None
        if new:
            ids = self.encoder.encode_to_numpy("\n".join(new) + "\n", disallowed_special=())
            sizes = np.diff(np.flatnonzero(ids == self.line_end), prepend=-1) - 1
            for start, size in zip(new, sizes.tolist()):
                tables[start] = tables[start[:-1]] + COUNTS[size]

    def ordinary(self, text: str) -> np.ndarray:
        units = UNIT.findall(text)
        if len(self.tables) > REMEMBERED:
            self.forget()
        self.learn([unit for unit in dict.fromkeys(units) if unit not in self.tables])
        counts = np.frombuffer(b"".join(map(self.tables.__getitem__, units)), np.int32)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        whole = counts[np.cumsum(lengths) - 1]
        return counts + np.repeat(np.cumsum(whole, dtype=np.int32) - whole, lengths)

    def count(self, text: str) -> np.ndarray:
        """Tokens of each non-empty prefix of ``text``, special strings included."""
        done, start, total = [], 0, 0
        for found in self.special.finditer(text):
            part = text[start : found.start()]
            counts = self.ordinary(part) if part else np.zeros(0, np.int32)
            # Until it is complete, a special string is ordinary text.
            unit = UNIT.findall(part)[-1] if part else ""
            before = int(counts[-len(unit) - 1]) if len(unit) < len(part) else 0
            partly = [before + self.unit(unit + found[0][: i + 1])[-1] for i in range(len(found[0]) - 1)]
            whole = int(counts[-1]) + 1 if part else 1
            done += [total + counts, np.array([total + n for n in [*partly, whole]], np.int32)]
            start, total = found.end(), total + whole
        if start < len(text):
            done.append(total + self.ordinary(text[start:]))
        return np.concatenate(done).astype(np.int32) if done else np.zeros(0, np.int32)


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(load(path))


def prefix_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The exact token count of every prefix of every text.

    Returns one row per row of ``docs``: doc_id, n_bytes (UTF-8) and
    prefix_tokens, whose n-th entry counts the tokens of the first n
    characters, as if these were encoded alone. See ``token_count`` and
    ``longest_prefix`` for questions it answers.

    A null or empty text has no prefixes. Repeated rows count each. Other
    columns are ignored; an empty table gives an empty result.
    """
    path = vocabulary or vocabulary_path()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = counter(path)
        ids, sizes, rows, held = [], [], [], 0

        def batch() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), lists], ["doc_id", "n_bytes", "prefix_tokens"])

        for doc_id, n_bytes, text in ((*row, t.as_py()) for b in batches for row, t in zip(zip(b["doc_id"].to_pylist(), b["n_bytes"].to_pylist()), b["text"])):
            ids.append(doc_id)
            sizes.append(n_bytes)
            rows.append(of.count(text or ""))
            held += len(rows[-1])
            if held >= BATCH_CHARS:
                yield batch()
                ids, sizes, rows, held = [], [], [], 0
        if rows:
            yield batch()

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, prefix_tokens array<int>")


def token_count(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.get(prefix_tokens, F.size(prefix_tokens) - 1), F.lit(0)).cast("long")


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(fits), F.lit(0))
