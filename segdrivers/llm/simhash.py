"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

Two fingerprints within `distance` differing bits, cut into a ring of equal
segments, always have a segment from which on the differences of the next 1, 2,
3, ... segments stay within that share of the distance. The first segments of
such a chain must be equal, and those up to a budget of one difference are
equal in one half at least: these bits are the key by which fingerprints meet.
What meets is pruned by the whole chain, and only then by the full distance.

Equal fingerprints are one row from the start, so that any number of copies
costs no more than one. A key leaves 24 bits open, which bounds what can meet.
Within a key only links to the smallest reachable fingerprint are kept.

Null and empty texts have the fingerprint 0 and are linked like any other.
Repeated rows are copies. Rows without doc_id get the component of their
fingerprint, but never name one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segdrivers.llm.components import connected_components
from segdrivers.session import materialize, small_batches

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
SEGMENTS, SEGMENT_BITS = 8, 8
#: Larger groups look up their neighbours instead of comparing all members.
COMPARED = 512


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number."""
    import xxhash

    # bytes.lower() and bytes.split() know ASCII letters and white space only
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    line, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found]).tolist()
    starts, last = [0, *ends[:-1]], min(words, len(found)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a : b - 1], SEED) for a, b in zip(starts, ends[last:])], np.uint64)
    ones = sum(  # in blocks, as each hash takes 64 bytes here
        np.unpackbits(hashes[i : i + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every document."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return small_batches(docs).select("doc_id", simhash(F.coalesce("text", F.lit(""))).alias("fp"))


def budgets(distance: int) -> list[int]:
    """Differences allowed in the first 1, 2, ... segments of a chain."""
    return [(k + 1) * distance // SEGMENTS for k in range(SEGMENTS)]


def _keys(distance: int) -> list[tuple[int, int]]:
    """(segment a chain starts at, mask of the bits that must be equal once it is at the top)."""
    allowed = budgets(distance)
    equal = sum(b == 0 for b in allowed)
    nearly = range(equal, sum(b <= 1 for b in allowed))
    mask = lambda segments: sum(0xFF << (56 - 8 * s) for s in segments)
    half = len(nearly) // 2
    halves = [mask([*range(equal), *h]) for h in (nearly[:half], nearly[half : 2 * half])] if half else [mask(range(equal))]
    return [(start, m) for start in range(SEGMENTS) for m in halves]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _chained(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Pigeonring test of pairs whose chain starts at the top segment, then the full distance."""
    differ = a ^ b
    segments = np.bitwise_count(differ.astype(">u8").view(np.uint8)).reshape(-1, SEGMENTS)
    chain = (np.cumsum(segments, axis=1) <= np.array(budgets(distance))).all(axis=1)
    chain[chain] = np.bitwise_count(differ[chain]) <= distance
    return chain


def _links(values: np.ndarray, group: np.ndarray, mask: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of linked values among those of the same group; values are sorted within groups."""
    from itertools import combinations

    size = np.bincount(group)
    us, vs = [], []
    small = np.flatnonzero((size[group] > 1) & (size[group] <= COMPARED))
    step = 1
    while len(small) > step:
        a, b = small[:-step], small[step:]
        same = group[a] == group[b]
        if not same.any():
            break
        a, b = a[same], b[same]
        near = _chained(values[a], values[b], distance)
        us.append(a[near]), vs.append(b[near])
        step += 1
    for g in np.flatnonzero(size > COMPARED):
        at = np.searchsorted(group, [g, g + 1])
        own = values[at[0] : at[1]]
        free = [k for k in range(64) if not int(mask[at[0]]) >> k & 1]
        for n in range(1, distance + 1):
            for bits in combinations(free, n):
                other = own ^ np.uint64(sum(1 << k for k in bits))
                found = np.minimum(np.searchsorted(own, other), len(own) - 1)
                hit = np.flatnonzero((own[found] == other) & (own < other))
                near = hit[_chained(own[hit], own[found[hit]], distance)]
                us.append(at[0] + near), vs.append(at[0] + found[near])
    none = np.empty(0, np.int64)
    return np.concatenate([none, *us]), np.concatenate([none, *vs])


def _smallest_reachable(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    label = np.arange(n)
    while True:
        least = np.minimum(label[u], label[v])
        before = label.copy()
        np.minimum.at(label, u, least)
        np.minimum.at(label, v, least)
        label = label[label]
        if (label == before).all():
            return label


def linked(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (u, v) that connect all fingerprints `fp` within the distance; not every pair has its own."""
    keys = _keys(distance)
    turned = lambda s: F.col("fp") if s == 0 else F.shiftleft("fp", 8 * s).bitwiseOR(F.shiftrightunsigned("fp", 64 - 8 * s))
    meet = F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), turned(s).bitwiseAND(F.lit(_signed(m))).alias("key"), turned(s).alias("turned"))
        for i, (s, m) in enumerate(keys)
    ]))
    masks = np.array([m for _, m in keys], np.uint64)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: pd.DataFrame | None = None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            slot, key = batch["slot"].to_numpy(), batch["key"].to_numpy()
            if not len(batch):
                continue
            last = np.flatnonzero((slot != slot[-1]) | (key != key[-1]))
            whole = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            kept = batch.iloc[whole:]
            if whole:
                yield within(batch.iloc[:whole])
        if kept is not None and len(kept):
            yield within(kept)

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        slot, key, fp = (rows[c].to_numpy() for c in ("slot", "key", "fp"))
        values = rows["turned"].to_numpy().view(np.uint64)
        group = np.r_[0, np.cumsum((slot[1:] != slot[:-1]) | (key[1:] != key[:-1]))]
        order = np.lexsort((values, group))
        values, fp, slot = values[order], fp[order], slot[order]
        label = _smallest_reachable(len(fp), *_links(values, group, masks[slot], distance))
        moved = label != np.arange(len(fp))
        return pd.DataFrame({"u": fp[moved], "v": fp[label[moved]]})

    return (
        distinct.select("fp", meet.alias("m")).select("m.slot", "m.key", "m.turned", "fp")
        .repartition("slot", "key").sortWithinPartitions("slot", "key")
        .mapInPandas(link, "u long, v long").distinct()
    )


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest doc_id that links lead to from each document."""
    found = materialize(fingerprints(docs, words))
    distinct = found.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(linked(distinct.select("fp"), distance))
    named = distinct.join(components, F.col("fp") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fp"))
    first = named.groupBy(F.col("component").alias("of")).agg(F.min("first_id").alias("component_id"))
    classes = named.join(first, F.col("component") == F.col("of")).select(F.col("fp").alias("_fp"), "component_id")
    return found.join(classes, F.col("fp") == F.col("_fp")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The documents without those that have a near duplicate of smaller doc_id in their component.

    Rows that share a doc_id are one document; rows without one all stay.
    """
    extra = near_duplicates(docs, words, distance).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
