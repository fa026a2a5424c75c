"""Token ids of whole texts, encoded by a public byte-level BPE tokenizer.

The vocabulary is read from the JSON file of the `tokenizers` library. The ids
are those that this library gives for the same text; `tiktoken` computes them
here, as it is several times faster on words that it has not met before.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

#: How a byte-level tokenizer splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[int, Callable] = {}


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer's JSON file as text; by default byte_bpe_50k.json in $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(vocabulary: str) -> Callable:
    """A function from a text to the array of its ids (unsigned 32-bit).

    Workers are reused between tasks, so the encoder is built once in each.
    """
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = _build(vocabulary)
    return _encoders[key]


def _ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by the bytes that its printable stand-ins mean.

    Byte-level vocabularies write printable Latin-1 bytes as themselves and all
    others, in order, as the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = (b for b in range(256) if b not in plain)
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()}


def _build(vocabulary: str) -> Callable:
    import numpy as np
    import tiktoken

    described = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ordinary = {t: i for t, i in described["model"]["vocab"].items() if t not in special}
    bpe = tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=_ranks(ordinary), special_tokens=special)
    mark = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def encode(text: str) -> np.ndarray:
        ids = bpe.encode(text, allowed_special="all") if mark.search(text) else bpe.encode_ordinary(text)
        return np.array(ids, dtype="<u4")

    return encode
