"""Grouping spelling variants: words one edit apart, found by scanning a sorted vocabulary.

Words one edit apart agree outside one third of the shorter one. So every word
goes to the groups of words that agree with it in all but one third, and each
near pair meets in the group of the third that holds its first difference.

A group is a sorted list, scanned with a banded edit matrix against all of its
words. Neighbours in the list share a prefix, and what they share of the matrix
is computed once: the scan takes the list letter by letter, so each row belongs
to a whole range of words with a common prefix. A range drops out for a word as
soon as their common prefix is more than one edit away.

A word's form is the near word that is most frequent, if it is so by far.
Forms have forms of their own; the last one is the word's root. A step makes a
word ten times as frequent at least, so chains are short.

Null texts have no words. A null doc_id is written as nothing in what decides
the dropped letters. Repeated rows count one by one. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segdrivers.session import materialize

#: Letters of a word, at least.
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: One in so many words of a document loses a letter.
DROP_EVERY = 31
#: How many times as frequent as a word its form is.
FORM_RATIO = 10
#: Letters scanned at once, about.
SCANNED = 1 << 20
LETTERS = r"[A-Za-zÀ-ÿ]"


def vocabulary(docs: DataFrame, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT, drop_every: int = DROP_EVERY) -> DataFrame:
    """(word, n): words with A-Z in lower case, and how often they occur.

    A seeded share of each document's words loses a letter: typing errors that are the same in every run.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{letters},}}"), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length("run") == F.length("run")
    lower = F.when(plain, F.lower("run")).otherwise(F.translate("run", upper, upper.lower()))
    chance = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
    at = (F.col("chance") % F.length("word") + 1).cast("int")
    word = F.when(F.col("chance") % drop_every == 0, F.overlay("word", F.lit(""), at, F.lit(1))).otherwise(F.col("word"))
    words = docs.select("doc_id", run.alias("run")).withColumn("word", lower).withColumn("chance", chance).select(word.alias("word"))
    return words.filter(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def _first_difference(table: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty(len(a), np.int64)
    for i in range(0, len(a), 1 << 16):
        some = slice(i, i + (1 << 16))
        out[some] = (table[a[some]] != table[b[some]]).argmax(axis=1)
    return out


def one_edit_apart(table: np.ndarray, length: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (word, other) of the same group that are one edit apart, each in both orders.

    table: the letters of each word, ended by zeros (two columns at least), sorted within groups of distinct words.
    """
    rows = np.arange(len(length))
    common = np.r_[-1, (table[1:] != table[:-1]).argmax(axis=1)]
    common[np.r_[True, group[1:] != group[:-1]]] = -1  # nothing is shared with another group
    # a range of words with a common prefix is named by its first word
    of_range = np.maximum.accumulate(np.where(common < 0, rows, 0))
    at, other = of_range, rows
    # the band: edits from the range's prefix to the first depth - 1, depth and depth + 1 letters of the other word
    band = np.repeat(np.array([[2], [0], [1]], np.uint8), len(rows), axis=1)
    found = [(rows[:0], rows[:0])]
    for depth in range(1, int(length.max(initial=0)) + 1):
        longer = np.flatnonzero((common < depth) & (length >= depth))
        count = np.bincount(of_range[longer], minlength=len(rows))
        begin = np.cumsum(count) - count
        n = count[at]
        pair = np.repeat(np.arange(len(at)), n)
        at = longer[begin[at][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)]
        other, band = other[pair], band[:, pair]
        letter = table[at, depth - 1]
        first = np.minimum(band[0] + (letter != table[other, depth - 2]), band[1] + 1)
        second = np.minimum(np.minimum(band[1] + (letter != table[other, depth - 1]), band[2] + 1), first + 1)
        third = np.minimum(band[2] + (letter != table[other, depth]), second + 1)
        band = np.minimum(np.stack([first, second, third]), 2).astype(np.uint8)

        ended = np.flatnonzero(length[at] == depth)
        column = length[other[ended]] - depth + 1
        ended, column = ended[(column >= 0) & (column <= 2)], column[(column >= 0) & (column <= 2)]
        near = ended[band[column, ended] == 1]
        found.append((at[near], other[near]))

        starts = np.flatnonzero(common < depth)
        of_range = np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
        alone = np.zeros(len(rows), bool)
        alone[starts[np.diff(np.r_[starts, len(rows)]) == 1]] = True
        stay = np.flatnonzero((band.min(axis=0) <= 1) & ~(alone[at] & (at == other)))
        at, other, band = at[stay], other[stay], band[:, stay]
    return tuple(map(np.concatenate, zip(*found)))


def _near_in_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of each word in whole groups: how many, and the most frequent of them."""
    group = rows["meet"].to_numpy()
    new = np.r_[True, (group[1:] != group[:-1]) | (np.diff(rows["least"].to_numpy()) != 0)]
    number = np.cumsum(new) - 1
    several = np.bincount(number)[number] > 1
    rows, number = rows[several].reset_index(drop=True), number[several]
    if not len(rows):
        return pd.DataFrame(columns=["word", "n_near", "form", "form_n"])
    words = [w.encode("latin-1") for w in rows["word"]]  # a byte for each letter
    length = np.array([len(w) for w in words])
    width = int(length.max()) + 2
    table = np.array(words, f"S{width}").view(np.uint8).reshape(-1, width)
    word, other = one_edit_apart(table, length, number)
    least, third = rows["least"].to_numpy(), rows["third"].to_numpy()
    # a pair counts once: where its shorter word and its first difference say
    here = np.minimum(length[word], length[other]) == least[word]
    word, other = word[here], other[here]
    end = np.where(third[word] == 2, width, least[word] * (third[word] + 1) // 3)
    here = _first_difference(table, word, other) < end
    word, other = word[here], other[here]
    n = rows["n"].to_numpy()
    order = np.lexsort((other, -n[other], word))
    word, other = word[order], other[order]
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][: len(word)])
    text = rows["word"].to_numpy()
    return pd.DataFrame({
        "word": text[word[first]], "n_near": np.diff(np.r_[first, len(word)]), "form": text[other[first]], "form_n": n[other[first]]})


def near_words(words: DataFrame, letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n, n_near, best): number of words one edit away, and the most frequent (best.form, best.n), null if there is none."""
    places = []
    for shorter_by in (0, 1):  # a word meets those as long as itself or longer, and those one letter shorter
        least = F.length("word") - shorter_by
        for third in range(3):
            start, end = F.floor(least * third / 3).cast("int"), F.floor(least * (third + 1) / 3).cast("int")
            rest = F.concat(F.left("word", start), F.lit(" "), F.right("word", least - end))
            places.append(F.when(least >= letters, F.struct(
                least.alias("least"), F.lit(third).alias("third"), F.xxhash64(F.lit(third), rest).alias("meet"))))
    placed = words.withColumn("place", F.explode(F.array_compact(F.array(*places)))).select("place.*", "word", "n")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            size += int((batch["least"] + 3).sum())
            if size < SCANNED:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = rows.iloc[-1]
            whole = int(((rows["meet"] != last["meet"]) | (rows["least"] != last["least"])).to_numpy().nonzero()[0].max(initial=-1)) + 1
            if whole:  # the last group may go on in the next batch
                yield _near_in_groups(rows.iloc[:whole])
            held = [rows.iloc[whole:]]
            size = int((held[0]["least"] + 3).sum())
        if held:
            yield _near_in_groups(pd.concat(held, ignore_index=True))

    found = (
        placed.repartition("least", "meet").sortWithinPartitions("least", "meet", "word")
        .mapInPandas(scan, "word string, n_near long, form string, form_n long")
    )
    # the most frequent first, then in the order of letters
    best = F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))
    every = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"), F.lit(None).cast("long").alias("form_n"))
    return (
        every.unionByName(found.withColumn("n", F.lit(None).cast("long")))
        .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
        .select("word", "n", "n_near", F.when(F.col("best").isNotNull(), F.struct("best.form", (-F.col("best.less")).alias("n"))).alias("best"))
    )


def last_forms(links: DataFrame) -> DataFrame:
    """(word, form): the end of the chain of forms that starts at each word of `links`.

    Each round doubles the steps taken.
    """
    while True:
        further = links.select(F.col("word").alias("_word"), F.col("form").alias("further"))
        links = materialize(links.select("word", "form").join(further, F.col("form") == F.col("_word"), "left").select(
            "word", F.coalesce("further", "form").alias("form"), F.col("further").isNotNull().alias("moved")))
        if links.filter("moved").isEmpty():
            return links.select("word", "form")


def spelling_groups(docs: DataFrame, ratio: int = FORM_RATIO, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word."""
    far = F.col("best.n") >= ratio * F.col("n")
    words = materialize(near_words(materialize(vocabulary(docs, letters, least)), letters).select(
        "word", "n", "n_near", F.when(far, F.col("best.form")).alias("form"), F.when(far, F.col("best.n")).alias("form_n")))
    roots = last_forms(words.filter("form is not null").select("word", "form"))
    roots = roots.select(F.col("word").alias("_word"), F.col("form").alias("root"))
    return words.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
