"""Finding text that occurs in several documents, by questions that meet on a hash.

Every task turns its documents into entries (key, document, position). Entries
with the same key meet in one bucket, which answers those that found what they
look for, and the answers go back to their documents as `marks`: positions in
the text. The number of buckets grows with the text, so that none gets larger.

A key that very many documents share costs little: a task settles on its own
what its documents can tell each other, and asks once for all of them. So a
bucket gets at most a few entries per key from each batch of documents.

Entries travel in packed arrays, under 10 bytes each.

Documents are ordered by doc_id. Rows may share one and still have different
texts, so what is found goes back to the rows whose text has the same hash, too.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segdrivers.session import small_batches

#: Bytes hashed at once, or four times the words; a longer text is hashed in overlapping parts.
PART = 1 << 18
#: Characters of text that a task turns into entries at once.
SLICE = 6_000_000
BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(5)
BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + _rng.integers(0, 2, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

#: A row: its doc_id and the hash of its text.
ROW = np.dtype([("doc", "<i8"), ("tag", "<u4")])
#: Text per bucket, about, in bytes.
BUCKET = 32 << 20

Answer = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.ones(1 << max(n - 1, 1).bit_length(), np.uint64)
        done = 1
        while done < len(known):
            known[done : 2 * done] = known[:done] * np.uint64(pow(base, done, 1 << 64))
            done *= 2
        _powers[base] = known
    return known[:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of bytes times powers, from which `between` hashes any stretch of `data`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def between(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end, the same wherever they are."""
    h = (sums[end] - sums[start]) * powers(pow(BASE, -1, 1 << 64), len(sums))[start]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hashes(data: np.ndarray, start: np.ndarray | None, end: np.ndarray | None, units: int) -> np.ndarray:
    """Hash of every run of `units` units; a unit is a byte if no bounds are given."""
    n = max(0, len(data if start is None else start) - units + 1)
    if start is None:
        return between(running_sums(data), slice(0, n), slice(units, units + n))
    return between(running_sums(data), start[:n], end[units - 1 : units - 1 + n])


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every `width` neighbours."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values, span = best(values[:-span], values[span:]), 2 * span
    rest = width - span
    return best(values[: len(values) - rest], values[rest:]) if rest else values


class Part:
    """Texts, or overlapping parts of long ones, laid end to end to be hashed at once."""

    def __init__(self, pieces: list[tuple[int, int, bytes | list[bytes]]], words: bool):
        self.row = np.array([r for r, _, _ in pieces])
        self.base = np.array([b for _, b, _ in pieces])
        self.units = np.array([len(p) for _, _, p in pieces])
        self.first = np.cumsum(self.units) - self.units
        self.start = self.end = None
        if words:
            self.data = np.frombuffer(b"".join(b" ".join(p) + b" " for _, _, p in pieces), np.uint8)
            self.end = np.flatnonzero(self.data == 32)
            self.start = np.r_[0, self.end[:-1] + 1]
        else:
            self.data = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8)
        self.total = int(self.units.sum())

    def hashes(self, units: int) -> np.ndarray:
        return hashes(self.data, self.start, self.end, units)

    def inside(self, units: int) -> np.ndarray:
        """Whether the run of `units` units from each place on lies in one text."""
        n = max(0, self.total - units + 1)
        edge = np.zeros(self.total + 1, np.int32)
        long = self.units >= units
        edge[self.first[long]] += 1
        np.subtract.at(edge, self.first[long] + self.units[long] - units + 1, 1)
        return np.cumsum(edge[:n]).astype(bool)

    def locate(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and position in the text of places in this part."""
        piece = np.searchsorted(self.first, places, side="right") - 1
        while (empty := self.units[piece] == 0).any():
            piece[empty] -= 1
        return self.row[piece], places - self.first[piece] + self.base[piece]

    def marked(self, marks: list[np.ndarray], before: int, after: int) -> np.ndarray:
        """Places from `before` units ahead of a mark to `after` units behind it, within the mark's text."""
        edge = np.zeros(self.total + 1, np.int32)
        for row, base, first, units in zip(self.row, self.base, self.first, self.units):
            at = marks[row] - base
            at = at[(at > -after - 1) & (at < units + before)]
            np.add.at(edge, first + np.clip(at - before, 0, units), 1)
            np.subtract.at(edge, first + np.clip(at + after + 1, 0, units), 1)
        return np.cumsum(edge[:-1]) > 0


def parts(texts: list[bytes], words: bool, overlap: int) -> Iterator[Part]:
    """Texts in parts of bounded size; parts of one text overlap by `overlap` units."""
    held: list = []
    size, limit = 0, PART // 4 if words else PART
    for row, text in enumerate(texts):
        units = text.split() if words else text
        for base in range(0, max(1, len(units) - overlap), limit):
            piece = units[base : base + limit + overlap]
            if len(piece):
                held.append((row, base, piece))
                size += len(piece)
            if size >= limit:
                yield Part(held, words)
                held, size = [], 0
    if held:
        yield Part(held, words)


def encoded(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in texts]


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in smaller batches, so that what a task holds beside them stays small."""
    for batch in batches:
        size = batch["text"].str.len().fillna(0).cumsum().to_numpy()
        number = (size // SLICE).astype(np.int64)
        edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.iloc[a:b].reset_index(drop=True)


def unpack(marks) -> np.ndarray:
    """Positions from the `marks` of a document; none if it has none."""
    return np.frombuffer(marks, "<u4").astype(np.int64) if marks is not None else np.empty(0, np.int64)


def by_key(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Order of the entries by key, where each key starts, how many it has, and its first and last document."""
    order = np.argsort(key, kind="stable")
    k, d = key[order], doc[order]
    start = np.flatnonzero(np.r_[True, k[1:] != k[:-1]][: len(k)])
    size = np.diff(np.r_[start, len(k)])
    if not len(k):
        return order, start, size, d, d
    return order, start, size, np.minimum.reduceat(d, start), np.maximum.reduceat(d, start)


def in_several(key: np.ndarray, doc: np.ndarray, flag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Answers entries whose key occurs in two documents or more; one of them asks on for all."""
    order, start, size, low, high = by_key(key, doc)
    found, speaks = np.empty(len(key), bool), np.zeros(len(key), bool)
    found[order] = np.repeat(low < high, size)
    speaks[order[start]] = True
    return found, speaks


def in_block(key: np.ndarray, doc: np.ndarray, flag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As `in_several`, if one of the entries is a reference block (flag 1); a block asks on."""
    order, start, size, low, high = by_key(key, doc)
    found, speaks = np.empty(len(key), bool), np.zeros(len(key), bool)
    if len(key):
        blocks = flag[order].astype(np.int64)
        found[order] = np.repeat((low < high) & (np.maximum.reduceat(blocks, start) > 0), size)
        first = np.where(blocks > 0, np.arange(len(key)), len(key))
        speaks[order[np.minimum(np.minimum.reduceat(first, start), len(key) - 1)]] = True
    return found, speaks


def in_earlier(key: np.ndarray, doc: np.ndarray, flag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Answers entries whose key occurs in a document of smaller id; those of the smallest ask on."""
    order, _, size, low, _ = by_key(key, doc)
    found = np.empty(len(key), bool)
    found[order] = doc[order] > np.repeat(low, size)
    return found, ~found


def bucket_of(key: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the middle bits: seeds have the least hashes around, so their first bits are mostly 0."""
    return ((key >> np.uint64(20)) & np.uint64(0xFFFFFFFF)).astype(np.int64) % buckets


def packed_steps(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers as compressed differences; most are small, as entries are in the order of the text."""
    return zlib.compress(np.diff(values.astype(kind), prepend=np.zeros(1, kind)).tobytes(), 1)


def unpacked_steps(packed: bytes, kind: str = "<u4") -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), kind), dtype=kind)


def packed_rows(rows: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Rows in order, each once: ids, tags, and how many entries follow each other with it."""
    new = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]][: len(rows)])
    n = np.diff(np.r_[new, len(rows)]).astype("<u4")
    return packed_steps(rows["doc"][new], "<i8"), rows["tag"][new].tobytes(), zlib.compress(n.tobytes(), 1)


def unpacked_rows(doc: bytes, tag: bytes, n: bytes) -> np.ndarray:
    rows = np.empty(len(tag) // 4, ROW)
    rows["doc"], rows["tag"] = unpacked_steps(doc, "<i8"), np.frombuffer(tag, "<u4")
    return np.repeat(rows, np.frombuffer(zlib.decompress(n), "<u4"))


def rows_of(batch: pd.DataFrame) -> np.ndarray:
    """The ROW of each row of a batch; all have a doc_id."""
    rows = np.empty(len(batch), ROW)
    rows["doc"], rows["tag"] = batch["doc_id"].to_numpy(np.int64), batch["tag"].to_numpy(np.int64)
    return rows


def tagged(docs: DataFrame) -> DataFrame:
    """All columns of `docs` and the `tag` that tells rows of one doc_id apart."""
    return docs.withColumn("tag", F.coalesce(F.crc32("text"), F.lit(0)))


def bucket_count(texts: DataFrame) -> int:
    """Buckets for all text of a table, no fewer than the session's shuffle partitions."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET))


def ask(texts: DataFrame, propose: Callable, answer: Answer, buckets: int, exact: bool = False) -> DataFrame:
    """(_id, _tag, marks): the positions that `answer` finds among what `propose` makes of each batch.

    `propose` takes a batch (doc_id, text, tag and, if there, marks) and returns
    arrays: key, row in the batch, position and flag. Keys keep 32 bits within
    a bucket, enough for a first search; all 64 if `exact`.
    """
    kind = np.dtype("<u8" if exact else "<u4")
    packed = "bucket int, known boolean, key binary, flag binary, pos binary, doc binary, tag binary, n binary"

    def questions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            batch = batch[batch["doc_id"].notna()].reset_index(drop=True)
            ids = rows_of(batch)
            key, row, pos, flag = propose(batch)
            if not len(key):
                continue
            doc = ids["doc"][row]
            known, speaks = answer(key, doc, flag)
            out = []
            if known.any():
                at = np.flatnonzero(known)
                at = at[np.lexsort((row[at], doc[at]))]
                out.append((int(ids["doc"].sum() % buckets), True, b"", b"", packed_steps(pos[at]), *packed_rows(ids[row[at]])))
            asks = np.flatnonzero(~known | speaks)
            bucket = bucket_of(key[asks], buckets)
            asks = asks[np.lexsort((row[asks], doc[asks], bucket))]
            bucket = np.sort(bucket)
            edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                at = asks[a:b]
                out.append((int(bucket[a]), False, key[at].astype(kind).tobytes(), np.packbits(flag[at]).tobytes(),
                            packed_steps(pos[at]), *packed_rows(ids[row[at]])))
            yield pd.DataFrame(out, columns=["bucket", "known", "key", "flag", "pos", "doc", "tag", "n"])

    def answers(rows: pd.DataFrame) -> pd.DataFrame:
        places = [unpacked_steps(p) for p in rows["pos"]]
        pos = np.concatenate(places)
        who = np.concatenate([unpacked_rows(*r) for r in zip(rows["doc"], rows["tag"], rows["n"])])
        known = np.repeat(rows["known"].to_numpy(bool), [len(p) for p in places])
        found = known.copy()
        key = np.frombuffer(b"".join(rows["key"]), kind)
        flag = [np.unpackbits(np.frombuffer(f, np.uint8), count=len(k) // kind.itemsize) for f, k in zip(rows["flag"], rows["key"])]
        found[~known] = answer(key, who["doc"][~known], np.concatenate(flag))[0]
        return sent_home(who[found], pos[found], buckets)

    return gathered(met(small_batches(texts).mapInPandas(questions, packed), "bucket", buckets, answers), "marks", np.dtype("<u4"), buckets)


def met(entries: DataFrame, by: str, buckets: int, answers: Callable, schema: str = "home int, docs binary, data binary") -> DataFrame:
    """What `answers` makes of each bucket; every bucket is a task of its own."""
    return entries.repartitionById(buckets, by).groupBy(by).applyInPandas(answers, schema)


def sent_home(who: np.ndarray, data: np.ndarray, homes: int) -> pd.DataFrame:
    """What was found, packed in one row for each group of documents that it goes back to."""
    home = ((who["doc"].astype(np.uint64) * np.uint64(BASE)) >> np.uint64(32)).astype(np.int64) % homes
    order = np.lexsort((who["tag"], who["doc"], home))
    home, who, data = home[order], who[order], data[order]
    edges = np.flatnonzero(np.r_[True, home[1:] != home[:-1], True]) if len(home) else np.zeros(1, np.int64)
    found = [(int(home[a]), zlib.compress(who[a:b].tobytes(), 1), zlib.compress(data[a:b].tobytes(), 1)) for a, b in zip(edges.tolist(), edges[1:].tolist())]
    return pd.DataFrame(found, columns=["home", "docs", "data"])


def gathered(found: DataFrame, column: str, kind: np.dtype, homes: int, tidy: Callable | None = None) -> DataFrame:
    """(_id, _tag, `column`): all that was found for a document, packed in one value, first put in shape by `tidy`."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        who, data = (np.frombuffer(b"".join(map(zlib.decompress, rows[c])), k) for c, k in (("docs", ROW), ("data", kind)))
        if tidy:
            who, data = tidy(who, data)
        order = np.lexsort((who["tag"], who["doc"]))
        who, packed = who[order], data[order].tobytes()
        new = np.flatnonzero(np.r_[True, who[1:] != who[:-1]][: len(who)])
        bounds = (np.r_[new, len(who)] * kind.itemsize).tolist()
        return pd.DataFrame({
            "_id": who["doc"][new], "_tag": who["tag"][new].astype(np.int64), column: [packed[a:b] for a, b in zip(bounds, bounds[1:])]})

    return met(found, "home", homes, join, f"_id long, _tag long, {column} binary")


def marked(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Texts with their marks. All texts stay, so that Spark shuffles them once for all steps."""
    return texts.join(marks, (F.col("doc_id") == F.col("_id")) & (F.col("tag") == F.col("_tag")), "left").drop("_id", "_tag")


def stretches(part: Part, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows that have the same least seed: the first one, their number, and the seed's hash.

    A seed is a run of `seed` units. Equal windows have the same least one, so
    texts that share a window have stretches of the same hash. Text that repeats
    itself is cut into stretches no longer than others.
    """
    width = window - seed + 1
    h = sliding(np.minimum, part.hashes(seed), width)
    inside = part.inside(window)
    first = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (inside[1:] != inside[:-1])][: len(h)])
    size = np.diff(np.r_[first, len(h)])[inside[first]]
    first = first[inside[first]]
    pieces = -(-size // width)
    done = width * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    first = np.repeat(first, pieces) + done
    return first, np.minimum(np.repeat(size, pieces) - done, width), h[first]


def propose_seeds(window: int, seed: int, words: bool) -> Callable:
    """Proposes the seed of every stretch, at the stretch's first window."""

    def propose(batch: pd.DataFrame) -> tuple[np.ndarray, ...]:
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        for part in parts(encoded(batch["text"]), words, window - 1):
            at, _, h = stretches(part, window, seed)
            found.append((h, *part.locate(at)))
        key, row, pos = map(np.concatenate, zip(*found))
        return key, row, pos, np.zeros(len(key), np.uint8)

    return propose
