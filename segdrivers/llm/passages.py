"""Removing passages that an earlier document has already, with fixed-block anchors.

Every document is cut into blocks of half a passage that do not overlap: the
reference blocks. Whatever passage two documents share, it holds a whole block
of the earlier one. All rolling windows of that length probe the blocks, and
hits are extended to the passages around them, which are compared as a whole:
words of a passage that also starts in a document of smaller doc_id go.

Only windows that hold a shared seed (see `repeats`) take part, since others
cannot hit anything. Passages are compared by 64-bit hashes.

Null and empty texts have no words. Rows that share a doc_id are each judged by
their own text and never count as earlier than each other; rows without one are left whole, and none is compared
with them. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from segdrivers.llm import repeats

PASSAGE_WORDS = 50
SEED_WORDS = 20


def _runs(units: int, before: int, after: int, passage: int, block: int = 0):
    """Proposes every run of `units` words that starts near a mark; those on the block grid are reference blocks."""

    def propose(batch: pd.DataFrame) -> tuple[np.ndarray, ...]:
        marks = [repeats.unpack(m) for m in batch["marks"]]
        some = [i for i, m in enumerate(marks) if len(m)]
        marks = [marks[i] for i in some]
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        for part in repeats.parts(repeats.encoded(batch["text"].iloc[some]), True, passage - 1):
            h = part.hashes(units)
            at = np.flatnonzero(part.inside(units) & part.marked(marks, before, after)[: len(h)])
            found.append((h[at], *part.locate(at)))
        key, row, pos = map(np.concatenate, zip(*found))
        return key, np.array(some, np.int64)[row], pos, (pos % block == 0 if block else np.zeros(len(pos))).astype(np.uint8)

    return propose


def repeated_passages(texts: DataFrame, passage: int = PASSAGE_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """(_id, _tag, marks): words at which a passage starts that an earlier document has too."""
    block = passage // 2
    buckets = repeats.bucket_count(texts)
    near = repeats.ask(texts, repeats.propose_seeds(passage, seed, True), repeats.in_several, buckets)
    # a mark is the first of up to passage - seed + 1 windows, each with passage - block + 1 places for a block
    hits = repeats.ask(
        repeats.marked(texts, near), _runs(block, 0, 2 * passage - seed - block, passage, block), repeats.in_block, buckets)
    return repeats.ask(repeats.marked(texts, hits), _runs(passage, passage - block, 0, passage), repeats.in_earlier, buckets, exact=True)


def drop_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text): the words left of each document, joined by one space."""
    texts = repeats.tagged(docs.select("doc_id", "text"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, marks in zip(repeats.encoded(batch["text"]), batch["marks"]):
                words, starts = text.split(), repeats.unpack(marks)
                starts = np.unique(starts[starts + passage <= len(words)])
                gone = np.zeros(len(words) + 1, np.int64)
                gone[starts] += 1
                np.subtract.at(gone, starts + passage, 1)
                left = np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()
                rows.append((len(words), len(words) - len(left), b" ".join([words[i] for i in left]).decode("utf-8")))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out

    found = repeats.marked(texts, repeated_passages(texts, passage))
    return found.mapInPandas(keep, "doc_id long, n_words long, n_removed long, text string")
