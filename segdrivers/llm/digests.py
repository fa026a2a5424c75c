"""Document fingerprints from improbable features, in chained Bloom filters.

Every window of a text's bytes has an entropy. How often each entropy occurs in
the whole corpus gives windows a rank, rare ones first. Among any stretch of
neighbouring windows the rarest is picked, and windows picked often enough are
the text's features. They fill Bloom filters one after the other, a new one
whenever a filter has its number of features. Two fingerprints are as alike as
the bits that their filters share, beyond what chance would give.

Null texts count as empty. An empty text has no filter: it is like another
empty text (1) and unlike any other (0). Rows are ordered by doc_id, then text; null ids come first. An empty
table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segdrivers.llm.repeats import hashes, sliding
from segdrivers.session import small_batches

WINDOW = 32
#: Neighbouring windows among which the rarest is picked, and picks that make a feature.
NEIGHBOURS, PICKS = 32, 6
#: Texts under SHORT bytes have too few windows to choose among: all runs of SHORT_WINDOW bytes are features.
SHORT, SHORT_WINDOW = 160, 6
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 128, 5
ENTROPIES = 1000
#: Bytes handled at once; longer texts are handled in one go.
CHUNK = 1 << 20

_counts = np.arange(WINDOW + 1)
_weighted = np.round(_counts * np.log2(np.maximum(_counts, 1)) * 4096).astype(np.int64)
STEP = np.diff(_weighted).astype(np.int32)
GAP = bytes(WINDOW + NEIGHBOURS)


def entropies(data: np.ndarray) -> np.ndarray:
    """Entropy class (0 to ENTROPIES) of the window that starts at each byte."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):  # equal bytes among the neighbours on either side
        same = (data[k:] == data[:-k]).view(np.uint8)
        before[k:] += same
        after[:-k] += same
    change = STEP[before]
    change[WINDOW:] -= STEP[after[:-WINDOW]]
    total = np.cumsum(change, dtype=np.int64)[WINDOW - 1 :]
    return (ENTROPIES - total * ENTROPIES // _weighted[-1]).astype(np.int64)


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with gaps between them, where each starts, and where its windows end."""
    size = np.array([len(t) for t in texts], np.int64)
    start = np.cumsum(size + len(GAP)) - size
    data = np.frombuffer(GAP + GAP.join(texts) + GAP, np.uint8)
    return data, start, start + np.maximum(size - WINDOW + 1, 0)


def in_windows(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, start, 1)
    np.subtract.at(edge, end, 1)
    return np.cumsum(edge[:-1]) > 0


def fingerprints(texts: list[bytes], rank: np.ndarray) -> list[np.ndarray]:
    """The Bloom filters of each text, as rows of bytes."""
    data, start, end = laid_out(texts)
    place = entropies(data)
    n = len(place)
    size = np.array([len(t) for t in texts], np.int64)
    long = size >= SHORT
    valid = in_windows(start[long], end[long], n)
    order = (np.where(valid, rank[place], 1 << 20) << 32) | np.arange(n)
    picked = sliding(np.minimum, order, NEIGHBOURS) & 0xFFFFFFFF
    feature = np.flatnonzero((np.bincount(picked, minlength=n) >= PICKS) & valid)
    value = hashes(data, None, None, WINDOW)[feature]
    of = np.searchsorted(start, feature, side="right") - 1
    if not long.all():
        runs = np.where(size < SHORT, np.maximum(size - SHORT_WINDOW + 1, np.minimum(size, 1)), 0)
        short = np.repeat(np.arange(len(texts)), runs)
        at = start[short] + np.arange(len(short)) - np.repeat(np.cumsum(runs) - runs, runs)
        of, value = np.r_[of, short], np.r_[value, hashes(data, None, None, SHORT_WINDOW)[at]]
        by = np.argsort(of, kind="stable")
        of, value = of[by], value[by]
    count = np.bincount(of, minlength=len(texts))
    filters = -(-count // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    nth = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    into = first[of] + nth // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for k in range(BITS_PER_FEATURE):
        bits[into, (value >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a : a + n] for a, n in zip(first.tolist(), filters.tolist())]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: the mean over the shorter chain of each filter's best overlap with one of the other."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a.shape == b.shape and (a == b).all():
        return 1.0
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    ones_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = 0.0
    for row in a:
        ones = int(np.bitwise_count(row).sum(dtype=np.int64))
        shared = np.bitwise_count(b & row).sum(axis=1, dtype=np.int64)
        chance = ones * ones_b / FILTER_BITS
        least = np.minimum(ones, ones_b)
        total += float(np.max(np.clip((shared - chance) / np.maximum(least - chance, 1e-9), 0, 1)))
    return total / len(a)


def written(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode("ascii")


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy class by how often it occurs in all windows of all texts; one number per class."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ENTROPIES + 1, np.int64)
        for batch in batches:
            for texts in chunks([t.encode("utf-8", "replace") for t in batch["text"]]):
                data, start, end = laid_out(texts)
                place = entropies(data)
                total += np.bincount(place[in_windows(start, end, len(place))], minlength=ENTROPIES + 1)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"entropy": some, "n": total[some]})

    found = small_batches(docs).select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "entropy long, n long")
    n = np.zeros(ENTROPIES + 1, np.int64)
    for entropy, times in found.groupBy("entropy").agg(F.sum("n")).collect():  # at most ENTROPIES + 1 rows
        n[entropy] = times
    return np.argsort(np.argsort(n, kind="stable"), kind="stable")


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for t in texts:
        held.append(t)
        size += len(t) + len(GAP)
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def in_order(docs: DataFrame) -> DataFrame:
    """Documents dealt to ranges of doc_id and sorted in them; each range ends with the first document after it.

    Columns: stretch (the range), is_next (true for that extra row), doc_id, text.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.cast("double").alias("place"))
    shares = F.array(*[F.lit(k / ranges) for k in range(1, max(2, ranges))])
    cuts = docs.select(F.percentile_approx("doc_id", shares)).first()[0] or [0]
    cuts = sorted({float(c) for c in cuts})
    deal = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="place", outputCol="stretch")
    placed = deal.transform(placed).withColumn("stretch", F.col("stretch").cast("int"))
    first = sorted(deal.transform(docs.select(place.cast("double").alias("place"), place.alias("id"))).groupBy("stretch").agg(
        F.min("id")).collect())  # one row per range
    before = [(int(i), int(first[k - 1][0])) for k, (_, i) in enumerate(first)]
    ends = F.broadcast(spark.createDataFrame(before, "first_id long, ends int"))
    own = F.struct(F.col("stretch"), F.lit(False).alias("is_next"))
    end = F.struct(F.col("ends").alias("stretch"), F.lit(True).alias("is_next"))
    twice = placed.join(ends, F.coalesce("doc_id", F.lit(-(1 << 63))) == F.col("first_id"), "left").select(
        "doc_id", "text", F.explode(F.when(F.col("ends").isNull(), F.array(own)).otherwise(F.array(own, end))).alias("at"))
    return twice.select("at.stretch", "at.is_next", "doc_id", "text").repartition(ranges, "stretch").sortWithinPartitions(
        "stretch", "is_next", "doc_id", "text")


def compare_with_next(docs: DataFrame, share: int = 4) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edited text has its last 1 / `share` of characters replaced by the
    first ones of the next document. near_next compares with that document.
    """
    rank = entropy_ranks(docs)
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # waits for the document after it
        for batch in batches:
            rows = list(zip(batch["stretch"], batch["is_next"], batch["doc_id"].array, batch["text"]))
            rows = rows if last is None else [last, *rows]
            last = rows[-1] if rows else None
            for a in range(0, len(rows) - 1, 256):
                yield pd.DataFrame(pairs(rows[a : a + 257]), columns=[c.split()[0] for c in schema.split(", ")]).astype(
                    {"doc_id": "Int64"})

    def pairs(rows: list[tuple]) -> list[tuple]:
        texts = [t.encode("utf-8", "replace") for *_, t in rows]
        found = [f for some in chunks(texts) for f in fingerprints(some, rank)]
        mine = [i for i in range(len(rows) - 1) if not rows[i][1]]
        edited = []
        for i in mine:
            text, after = rows[i][3], rows[i + 1][3]
            n = len(text) // share
            edited.append((text[: len(text) - n] + after[:n]).encode("utf-8", "replace"))
        changed = [f for some in chunks(edited) for f in fingerprints(some, rank)]
        return [
            (None if pd.isna(rows[i][2]) else int(rows[i][2]), len(rows[i][3]), hashlib.sha256(e).hexdigest(), written(found[i]),
             written(c), likeness(found[i], c), likeness(found[i], found[i + 1]))
            for i, e, c in zip(mine, edited, changed)
        ]

    return in_order(docs).mapInPandas(compare, schema)
