"""Removing byte strings that an earlier document has already, with enhanced suffix arrays.

Places that may repeat elsewhere are found by shared seeds (see `repeats`).
Windows of `length` bytes around a place form a run; equal windows of any two
documents have the same seed, so their runs meet in one bucket. Each bucket
sorts the suffixes of its runs, computes the common prefix of neighbours and
scans them with a stack for the intervals of the common-prefix tree. An
interval whose occurrences continue differently to the left is a maximal
repeat, and is reported with all of its occurrences, unless a longer one tells
of them already; the others are part of a longer one that starts further left.

Equal runs are one run with its first document from the start, in each task and
again in each bucket, so thousands of copies sort no more than one.

At the edge of a passage, each document that has it gives another run with the
same seed. Seeds of very many documents, found in a sample, are therefore too
coarse to meet by: their runs are taken apart into single windows, which meet by
their own hash, and each batch of documents sends an equal window once. How many
documents are that many grows with the corpus, so the list of these seeds does not.

Null and empty texts have no bytes. Rows that share a doc_id are each judged by
their own text and never count as earlier than each other; rows without one are left whole, and none is compared
with them. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segdrivers.llm import repeats
from segdrivers.session import small_batches

LENGTH = 50
SEED_BYTES = 20
DIVERSE = -1
#: How hard runs are compressed for the shuffle: they overlap, so it pays.
RUN_LEVEL = 4
#: Suffixes sorted at once, about.
SUFFIXES = 1 << 16
#: Documents that may share a seed, about, before its runs are taken apart: a number, or a share of a large corpus.
CROWD, CROWD_SHARE = 1000, 1e-5
#: The sample that finds such seeds: its documents in a small corpus, and those that it has of a seed at the limit.
SAMPLE, SAMPLE_LEAST = 20_000, 20

#: An occurrence of a repeat: where it is, how long, and where the repeat occurs first.
SPAN = np.dtype([("start", "<i4"), ("length", "<i4"), ("first_doc", "<i8"), ("first_start", "<i4")])


def maximal_intervals(common: np.ndarray, left: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Maximal repeats of a sorted suffix list: (length, first, last place) of each.

    common[i] is the common prefix of suffixes i - 1 and i; left[i] the byte
    before suffix i, or DIVERSE if it is not known.
    """
    found: list[tuple[int, int, int]] = []
    common, left = common.tolist(), left.tolist()
    merge = lambda a, b: a if a == b else DIVERSE
    stack: list[list[int]] = []  # common prefix, first place, byte to the left of all
    for i in range(1, len(left) + 1):
        now = common[i] if i < len(left) else 0
        first, before = i - 1, left[i - 1]
        while stack and stack[-1][0] > now:
            length, first, byte = stack.pop()
            before = merge(byte, before)
            if before == DIVERSE:
                found.append((length, first, i - 1))
        if stack and stack[-1][0] == now:
            stack[-1][2] = merge(stack[-1][2], before)
        elif now >= least:
            stack.append([now, first, before])
    return found


def _sorted_suffixes(text: np.ndarray, at: np.ndarray, left_in_run: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes and the common prefix of each with the one before it, within their runs."""
    width = -(-longest // 8) * 8
    padded = np.r_[text, np.zeros(width, np.uint8)]
    table = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
    table[np.arange(width) >= left_in_run[:, None]] = 0
    words = table.view(">u8").astype(np.uint64)
    order = np.lexsort((left_in_run, *words.T[::-1]))
    table, rest = table[order], left_in_run[order]
    differ = table[1:] != table[:-1]
    same = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.r_[0, np.minimum(same, np.minimum(rest[1:], rest[:-1]))]


def _equal_runs(run: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each different run, and for every run the index of its first occurrence."""
    order = np.lexsort((start, doc))
    first: dict[bytes, int] = {}
    of = np.empty(len(run), np.int64)
    for i in order.tolist():
        of[i] = first.setdefault(run[i], i)
    return np.unique(of), of


def _spans(at: np.ndarray, first: np.ndarray, length: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    out = np.empty(len(at), SPAN)
    out["start"], out["length"], out["first_doc"], out["first_start"] = start[at], length, doc[first], start[first]
    return out


def joined(who: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and spans, where pieces that touch and go on in the same first document are one span."""
    shift = spans["first_start"].astype(np.int64) - spans["start"]
    order = np.lexsort((spans["start"], shift, spans["first_doc"], who["tag"], who["doc"]))
    who, spans, shift = who[order], spans[order], shift[order]
    if not len(who):
        return who, spans
    other = np.r_[True, (who[1:] != who[:-1]) | (spans["first_doc"][1:] != spans["first_doc"][:-1]) | (shift[1:] != shift[:-1])]
    # each group lies behind the one before it, so that one running maximum serves all
    base = np.cumsum(other) << 32
    start = base + spans["start"]
    end = np.maximum.accumulate(start + spans["length"])
    new = np.flatnonzero(other | np.r_[True, start[1:] > end[:-1]])
    out = spans[new]
    out["length"] = end[np.r_[new[1:], len(who)] - 1] - start[new]
    return who[new], out


def _repeats_among(key: np.ndarray, run: list[bytes], doc: np.ndarray, start: np.ndarray, least: int) -> pd.DataFrame:
    """All occurrences of maximal repeats among different runs: the run, the offset in it, and the rest of a span."""
    order = np.argsort(key, kind="stable")
    k = key[order]
    new = np.flatnonzero(np.r_[True, k[1:] != k[:-1]][: len(k)])
    size = np.diff(np.r_[new, len(k)])
    some = order[np.repeat(size > 1, size)]  # a run alone with its seed has nothing to share
    found = [pd.DataFrame({c: np.empty(0, np.int64) for c in ("run", "offset", "length", "first_doc", "first_start")})]
    # runs of different seeds share no window, so each suffix array has all runs of some seeds
    ends = np.cumsum(size[size > 1])
    suffixes = np.cumsum([len(run[i]) - least + 1 for i in some.tolist()])
    done = 0
    while done < len(some):
        upto = np.searchsorted(suffixes, (suffixes[done - 1] if done else 0) + SUFFIXES)
        upto = int(ends[min(np.searchsorted(ends, max(upto, done + 1)), len(ends) - 1)])
        found.append(_scanned(some[done:upto], run, doc, start, least))
        done = upto
    return pd.concat(found, ignore_index=True)


def _scanned(some: np.ndarray, run: list[bytes], doc: np.ndarray, start: np.ndarray, least: int) -> pd.DataFrame:
    """Sorts the suffixes of some runs and reports their maximal repeats."""
    lengths = np.array([len(run[i]) for i in some.tolist()])
    text = np.frombuffer(b"".join([run[i] for i in some.tolist()]), np.uint8)
    begin = np.cumsum(lengths) - lengths
    n = lengths - least + 1  # suffixes long enough
    of = np.repeat(np.arange(len(some)), n)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at, rest = begin[of] + inside, lengths[of] - inside
    before = np.where(inside > 0, text[at - 1].astype(np.int64), DIVERSE)
    order, common = _sorted_suffixes(text, at, rest, int(lengths.max()))
    of, inside = some[of[order]], inside[order]
    d, s = doc[of], start[of] + inside
    intervals = np.array(maximal_intervals(common, before[order], least), np.int64).reshape(-1, 3)
    told, earlier, found = np.zeros(len(of), bool), np.zeros(len(of), bool), []
    # longest first: intervals of one length do not overlap, and what lies in a longer one is told there
    for length in np.unique(intervals[:, 0])[::-1]:
        level = intervals[intervals[:, 0] == length]
        count = level[:, 2] - level[:, 1] + 1
        edge = np.cumsum(count) - count
        group = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(group)) - edge[group] + level[group, 1]
        first = place[np.lexsort((s[place], d[place], group))][edge][group]
        again = d[first] < d[place]
        new = ~told[place] | (again & ~earlier[place])
        told[place], earlier[place] = True, earlier[place] | again
        place, first = place[new], first[new]
        found.append(pd.DataFrame({
            "run": of[place], "offset": inside[place], "length": length, "first_doc": d[first], "first_start": s[first]}))
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=["run", "offset", "length", "first_doc", "first_start"], dtype=np.int64)


def crowded_seeds(texts: DataFrame, least: int = LENGTH, seed: int = SEED_BYTES) -> np.ndarray:
    """Hashes of the seeds that very many documents have.

    The sample decides only how runs meet, never what is found. Each of these seeds
    has a document in 100,000 or more, so that their number has a bound: 100,000 times
    the seeds of an average document.
    """
    n = max(texts.count(), 1)
    crowd = max(CROWD, CROWD_SHARE * n)
    share = min(1.0, max(SAMPLE / n, SAMPLE_LEAST / crowd))
    propose = repeats.propose_seeds(least, seed, False)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in repeats.slices(batches):
            key, row, _, _ = propose(batch)
            own = pd.DataFrame({"key": key.view(np.int64), "row": row}).drop_duplicates()
            yield own.groupby("key", as_index=False).size().rename(columns={"size": "n"})

    some = texts.select("doc_id", "text").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counted = small_batches(some.filter("doc_id is not null")).mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    found = counted.filter(F.col("n") >= crowd * share).select("key").collect()
    return np.sort(np.array([r.key for r in found], np.int64).view(np.uint64))


def _windows_apart(run: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of some runs: its hash, its run and the offset in it."""
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for part in repeats.parts(run, False, 0):
        at = np.flatnonzero(part.inside(least))
        found.append((part.hashes(least)[at], *part.locate(at)))
    key, of, offset = map(np.concatenate, zip(*found))
    return key, of, offset


def meeting_runs(texts: DataFrame, crowded: np.ndarray, buckets: int, least: int = LENGTH, seed: int = SEED_BYTES) -> DataFrame:
    """Different runs of each batch of marked texts, packed by the bucket where they meet, and what the batch settles itself."""
    crowd = texts.sparkSession.sparkContext.broadcast(crowded)
    packed = "bucket int, key binary, doc binary, tag binary, n binary, start binary, size binary, runs binary, spans binary"

    def settle(run: list[bytes], who: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs to ask for, and the rows and spans of those that an earlier document of the batch has."""
        doc = who["doc"]
        _, first = _equal_runs(run, doc, start)
        again = np.flatnonzero(doc[first] != doc)
        length = np.array([len(run[i]) for i in again.tolist()], np.int64)
        return np.flatnonzero(doc[first] == doc), who[again], _spans(again, first[again], length, doc, start)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in repeats.slices(batches):
            batch = batch[batch["marks"].notna()]
            if not len(batch):
                continue
            marks, ids = [repeats.unpack(m) for m in batch["marks"]], repeats.rows_of(batch)
            keys, run, rows, starts = [], [], [], []
            for part in repeats.parts(repeats.encoded(batch["text"]), False, least - 1):
                place, n, key = repeats.stretches(part, least, seed)
                asked = part.marked(marks, 0, 0)[place]
                place, n, data = place[asked], n[asked], part.data.tobytes()
                run += [data[a:b] for a, b in zip(place.tolist(), (place + n + least - 1).tolist())]
                row, start = part.locate(place)
                keys.append(key[asked]), rows.append(row), starts.append(start)
            key, who, start = np.concatenate(keys), ids[np.concatenate(rows)], np.concatenate(starts)
            asks, later, found = settle(run, who, start)
            apart = np.isin(key[asks], crowd.value)
            if apart.any():
                whole, split = asks[~apart], asks[apart]
                own, of, offset = _windows_apart([run[i] for i in split.tolist()], least)
                of = split[of]
                windows = [run[i][a : a + least] for i, a in zip(of.tolist(), offset.tolist())]
                one, later_too, found_too = settle(windows, who[of], start[of] + offset)
                later, found = joined(np.concatenate([later, later_too]), np.concatenate([found, found_too]))
                run = [run[i] for i in whole.tolist()] + [windows[i] for i in one.tolist()]
                key, who = np.concatenate([key[whole], own[one]]), np.concatenate([who[whole], who[of[one]]])
                start = np.concatenate([start[whole], start[of[one]] + offset[one]])
                asks = np.arange(len(run))
            size = np.array([len(r) for r in run], np.uint8)
            out = [(int(ids["doc"].sum() % buckets), b"", zlib.compress(later.tobytes(), 1), b"", b"", b"", b"", b"", zlib.compress(found.tobytes(), 1))]
            bucket = repeats.bucket_of(key[asks], buckets)
            asks = asks[np.lexsort((start[asks], who["tag"][asks], who["doc"][asks], bucket))]
            bucket = np.sort(bucket)
            edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else np.zeros(1, np.int64)
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                at = asks[a:b]
                # runs meet by half of the hash: what else has it is told apart by its bytes
                out.append((int(bucket[a]), key[at].astype("<u4").tobytes(), *repeats.packed_rows(who[at]), repeats.packed_steps(start[at]),
                            size[at].tobytes(), zlib.compress(b"".join([run[i] for i in at.tolist()]), RUN_LEVEL), None))
            yield pd.DataFrame(out, columns=["bucket", "key", "doc", "tag", "n", "start", "size", "runs", "spans"])

    return texts.mapInPandas(spread, packed)


def repeated_strings(texts: DataFrame, crowded: np.ndarray, buckets: int, least: int = LENGTH, seed: int = SEED_BYTES) -> DataFrame:
    """(_id, _tag, spans): what each document shares with others, packed as SPAN.

    Pieces of a long repeat are one span as long as they have the same first document.
    """

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows[rows["spans"].notna()]
        rows = rows[rows["spans"].isna()]
        column = lambda name, of: np.frombuffer(b"".join(rows[name]), of)
        who = np.concatenate([np.empty(0, repeats.ROW), *[repeats.unpacked_rows(*r) for r in zip(rows["doc"], rows["tag"], rows["n"])]])
        start = np.concatenate([np.empty(0, np.int64), *[repeats.unpacked_steps(x).astype(np.int64) for x in rows["start"]]])
        key, doc, size = column("key", "<u4"), who["doc"], column("size", np.uint8)
        text, ends = b"".join(map(zlib.decompress, rows["runs"])), np.cumsum(size, dtype=np.int64).tolist()
        run = [text[a:b] for a, b in zip([0, *ends], ends)]
        different, first = _equal_runs(run, doc, start)
        again = np.flatnonzero(doc[first] != doc)
        found = _spans(again, first[again], size[again], doc, start)
        shared = _repeats_among(key[different], [run[i] for i in different.tolist()], doc[different], start[different], least)
        # what a run shares with others holds wherever its first document has it; later documents repeat all of it
        own = np.flatnonzero(doc[first] == doc)
        places = pd.DataFrame({"run": np.searchsorted(different, first[own]), "at": own, "start": start[own]})
        shared = places.merge(shared, on="run")
        spans = np.empty(len(shared), SPAN)
        spans["start"] = shared["start"] + shared["offset"]
        for name in ("length", "first_doc", "first_start"):
            spans[name] = shared[name]
        before = [np.frombuffer(b"".join(map(zlib.decompress, settled[c])), k) for c, k in (("doc", repeats.ROW), ("spans", SPAN))]
        whose = who[shared["at"].to_numpy(np.int64)]
        return repeats.sent_home(*joined(np.concatenate([before[0], who[again], whose]), np.concatenate([before[1], found, spans])), buckets)

    found = repeats.met(meeting_runs(texts, crowded, buckets, least, seed), "bucket", buckets, scan)
    return repeats.gathered(found, "spans", SPAN, buckets, joined)


def removed_spans(doc_id: int, spans: bytes | None) -> list[tuple[int, int]]:
    """Byte ranges of a document that an earlier one has, joined where they touch."""
    if spans is None:
        return []
    found = np.frombuffer(spans, SPAN)
    found = np.sort(found[found["first_doc"] < doc_id], order="start")
    out: list[list[int]] = []
    for a, n in zip(found["start"].tolist(), found["length"].tolist()):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], a + n)
        else:
            out.append([a, a + n])
    return [(a, b) for a, b in out]


def with_spans(texts: DataFrame, least: int = LENGTH) -> DataFrame:
    """Texts with the `spans` of their repeats (see SPAN), null if they have none."""
    buckets = repeats.bucket_count(texts)
    near = repeats.ask(texts, repeats.propose_seeds(least, SEED_BYTES, False), repeats.in_several, buckets)
    return repeats.marked(texts, repeated_strings(repeats.marked(texts, near), crowded_seeds(texts, least), buckets, least))


def cut_repeated_strings(docs: DataFrame, least: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): the ranges removed from each document and the bytes left."""
    texts = repeats.tagged(docs.select("doc_id", "text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], repeats.encoded(batch["text"]), batch["spans"]):
                gone = removed_spans(doc_id, spans)
                edges = [0, *[x for span in gone for x in span], len(text)]
                kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])
                rows.append((len(text), [{"start": a, "end": b} for a, b in gone], kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "removed", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out

    return with_spans(texts, least).mapInPandas(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def drop_repeated_strings(docs: DataFrame, least: int = LENGTH) -> DataFrame:
    """Documents without the strings that an earlier one has, with all columns of `docs`.

    A character stays if any of its bytes stays. Documents of which nothing is left go.
    """
    # other names, so that no column of `docs` can clash with those added here
    names = {c: c if c in ("doc_id", "text") else f"own_{i}" for i, c in enumerate(docs.columns)}
    texts = repeats.tagged(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]))

    @F.pandas_udf("string")
    def cut(ids: pd.Series, given: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for doc_id, text, found in zip(ids, given, spans):
            gone = removed_spans(doc_id, found)
            if gone:
                data, kept, at = text.encode("utf-8", "replace"), [], 0
                inner = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
                for a, b in gone:
                    while inner(a):  # the character before the span is kept whole
                        a += 1
                    while inner(b):
                        b -= 1
                    kept.append(data[at:a])
                    at = max(a, b)
                text = b"".join([*kept, data[at:]]).decode("utf-8", "replace") or None
            out.append(text)
        return pd.Series(out, dtype=object)

    # the filter below would otherwise have every text cut twice, by two Python workers per task
    cut = cut.asNondeterministic()
    left = F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut("doc_id", "text", "spans"))
    found = with_spans(texts, least).withColumn("left", left)
    return found.filter("left is not null or text is null").select(
        *[F.col("left" if c == "text" else n).alias(c) for c, n in names.items()])
