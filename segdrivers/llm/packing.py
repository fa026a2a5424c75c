"""Packing documents into training sequences of a fixed length, with as few sequences as can be.

Every document is encoded and ends with an end token. Only documents longer
than a sequence are cut, into full sequences and one shorter first piece.

Pieces are dealt to buckets, and each bucket is packed by best-fit decreasing.
Lower bounds from dual feasible functions then certify buckets: one that uses
no more sequences than its bound cannot be packed better. The others exchange
documents: what lies in their sequences with room left is dealt anew to fewer
buckets and packed again, for as long as that saves sequences.

Null texts count as empty, and take one end token. Pieces of rows that repeat a
doc_id are packed like any others. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segdrivers.llm.tokens import encoder, read_vocabulary
from segdrivers.session import materialize, small_batches

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Pieces that a bucket packs at once, about.
BUCKET_PIECES = 4000
#: Sequences are numbered by round, bucket and place.
PLACES, BUCKETS = 1 << 20, 1 << 36

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Each document's pieces: where they start in its ids, their length and a checksum of their ids."""
    import zlib

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary)
        for batch in batches:
            found: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = np.append(encode(text), np.uint32(end_token)).astype("<u4").tobytes()
                n = len(ids) // 4
                first = n % capacity or capacity
                bounds = [0, *range(first, n + 1, capacity)]
                found += [
                    (doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:]))
                ]
            out = pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECE)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length; lengths must be sorted from long to short.

    `room` has a bit for each amount of room that some open sequence has left,
    so the tightest fit is the lowest bit from a length on.
    """
    place, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    room, used = 0, 0
    for i, size in enumerate(lengths.tolist()):
        fits = room >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            at = open_with[left].pop()
            if not open_with[left]:
                room &= ~(1 << left)
        else:
            left, at, used = capacity, used, used + 1
        place[i], offset[i] = at, capacity - left
        if left > size:
            open_with[left - size].append(at)
            room |= 1 << (left - size)
    return place, offset


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed, by dual feasible functions.

    For a threshold e up to half a sequence, lengths over capacity - e count as
    a full sequence, those under e as nothing, and the rest as they are. No
    sequence can hold more than `capacity` of these counts.
    """
    n = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(n), np.cumsum(n * np.arange(capacity + 1))
    e = np.arange(0, capacity // 2 + 1)
    large = number[capacity] - number[capacity - e]
    middle = total[capacity - e] - np.where(e > 0, total[e - 1], 0)
    return int(np.max(large + -(-middle // capacity), initial=0))


def _packer(capacity: int, round_no: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one bucket, and marks what lies in sequences with room left if the bucket has a gap to its bound."""

    def pack_bucket(batch: pd.DataFrame) -> pd.DataFrame:
        order = ["length", "doc_id", "piece", "ids_crc32"]
        batch = batch.sort_values(order, ascending=[False, True, True, True], ignore_index=True)
        lengths = batch["length"].to_numpy()
        place, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(place, weights=lengths)
        gap = len(filled) - least_sequences(lengths, capacity)
        bucket = int(batch["bucket"].iloc[0])
        return batch.assign(
            sequence_id=(round_no * BUCKETS + bucket) * PLACES + place,
            offset=offset,
            is_open=(gap > 0) & (filled[place] < capacity),
        )

    return pack_bucket


def pack(found: DataFrame, capacity: int = SEQUENCE_TOKENS, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """Give each piece a sequence_id and an offset in it."""
    schema = f"{PIECE}, bucket long, sequence_id long, offset long, is_open boolean"
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    waiting, settled, round_no, before = found.select(columns), None, 0, None
    n = waiting.count()
    while True:
        buckets = max(1, math.ceil(n / bucket_pieces))
        deal = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(round_no)), F.lit(buckets))
        packed = materialize(
            waiting.withColumn("bucket", deal).groupBy("bucket").applyInPandas(_packer(capacity, round_no), schema)
        )
        used, still_open, n = packed.agg(
            F.count_distinct("sequence_id"),
            F.count_distinct(F.when(F.col("is_open"), F.col("sequence_id"))),
            F.count_if("is_open"),
        ).first()
        if before is not None and used >= before:
            break  # the exchange saved nothing: the earlier places stay
        settled = packed if settled is None else settled.filter(~F.col("is_open")).unionByName(packed)
        if still_open < 2:
            break
        waiting, before, round_no = packed.filter("is_open").select(columns), still_open, round_no + 1
    return settled.select(*columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """All pieces of all documents with their sequence and their place in it."""
    return pack(materialize(pieces(docs, vocabulary or read_vocabulary(), capacity)), capacity)
