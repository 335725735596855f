"""Byte-level BPE token ids, as the vocabulary's own library gives them.

The vocabulary is read from a ``tokenizers`` JSON file. Its ids are assigned in
merge order, so they can serve as ranks for ``tiktoken``, which returns the
same ids about four times faster.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level BPE vocabularies of this family cut a text before merging.
# Possessive repeats find the same pieces without keeping places to go back to.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in the file: printable Latin-1 bytes
    for themselves, the others for code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def load(path: str) -> tiktoken.Encoding:
    """The encoder of a vocabulary file, kept for the life of a Python worker."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = printable_bytes()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of the whole text; special strings in it become their own token."""
    return encoder.encode_to_numpy(text, allowed_special="all", disallowed_special=())
