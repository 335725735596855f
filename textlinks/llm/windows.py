"""Fixed-length windows of a sequence, grouped into runs that share an anchor.

A window's anchor is the least gram hash inside it, so equal windows always
have equal anchors, wherever they lie. Neighbouring windows mostly share their
anchor; such a run is described by one row instead of one row per window. This
keeps searches for repeated windows (of bytes or of words) small enough to
shuffle: rows are compared by anchor, and windows only inside equal anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# Positions handled at once; longer sequences are read in overlapping blocks.
BLOCK = 1 << 20
PLACE = np.uint64((1 << 21) - 1)


class Runs(NamedTuple):
    """Runs of windows: first start, number of starts, anchor, content hash."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes of any stretch of a code sequence in constant time.

    Positions are weighted by powers of an odd base modulo 2**64; the inverse
    power takes the position out again.
    """

    def __init__(self, limit: int):
        self.up = powers(BASE, limit + 1)
        self.down = powers(BASE_INVERSE, limit + 1)

    def prefix(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.up[: len(codes)], out=out[1:])
        return out

    def stretch(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((prefix[end] - prefix[start]) * self.down[start])

    def grams(self, prefix: np.ndarray, size: int) -> np.ndarray:
        n = len(prefix) - size
        return mix((prefix[size:] - prefix[:n]) * self.down[:n])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by doubling."""
    have = 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (width - have)], x[width - have :]) if width > have else x


def anchored_runs(codes: np.ndarray, ends: np.ndarray, window: int, gram: int) -> Iterator[tuple[int, np.ndarray, Hasher, Runs]]:
    """Runs of windows of concatenated texts, block by block.

    ``ends`` holds where each text ends in ``codes``. Yields the block's
    offset, its prefix hashes with their hasher, and its runs, whose starts
    count from the offset. All windows of a run have their anchor at the same
    place, so no two of them are equal. A run stays in one text.
    """
    hasher = Hasher(min(len(codes), BLOCK + window))
    for a in range(0, len(codes), BLOCK):
        part = codes[a : a + BLOCK + window - 1]
        n = len(part) - window + 1
        if n <= 0:
            continue
        prefix = hasher.prefix(part)
        grams = hasher.grams(prefix, gram)
        # The low bits hold the place: the first of equal grams is the least.
        least = sliding_min((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
        # Windows that would cross the end of a text are left out.
        near = ends[(ends > a) & (ends < a + len(part))] - a
        crossing = np.zeros(n + 1, np.int64)
        np.add.at(crossing, np.clip(near - window + 1, 0, n), 1)
        np.add.at(crossing, np.minimum(near, n), -1)
        fits = np.cumsum(crossing)[:n] == 0
        new = np.ones(n, bool)
        new[1:] = (least[1:] != least[:-1]) | (fits[1:] != fits[:-1])
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, n))
        start, count = start[fits[start]], count[fits[start]]
        content = hasher.stretch(prefix, start, start + count + window - 1)
        yield a, prefix, hasher, Runs(start, count, least[start] & ~PLACE, content)


# ASCII white space, which parts words.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Words(NamedTuple):
    """Words of concatenated texts: first byte, end, code, and each text's end."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    text_ends: np.ndarray


def find_words(data: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> Words:
    """Words as runs of bytes other than ASCII white space, hashed byte by byte."""
    inside = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = True
    edge[ends] = True
    before, after = np.roll(~inside, 1), np.roll(~inside, -1)
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    hasher = Hasher(len(data))
    code = hasher.stretch(hasher.prefix(codes[data]), start, end)
    return Words(start, end, code, np.searchsorted(start, ends))


def slices(batches: Iterator, columns: tuple[str, ...], limit: int = BLOCK) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Texts of Arrow batches as bytes, some whole texts at a time.

    Yields the given columns, the concatenated UTF-8 bytes of column ``text``
    (null as empty) and where each text ends. A slice holds one text, or
    several of at most ``limit`` bytes together.
    """
    for batch in batches:
        text = batch["text"].cast(pa.large_string()).fill_null("")
        if not len(text):
            continue
        _, offsets, values = text.buffers()
        offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(values or b"", np.uint8)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
            rows = [batch[c].slice(first, last - first) for c in columns]
            yield rows, data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first]
            first = last
