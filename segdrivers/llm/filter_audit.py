"""How filters of a corpus act together: what each removes alone, after others, and in any order.

Some filters read a document by itself. Another removes every text that a
document of smaller id has too: a left-semi join of the table with itself, on
hash, exact text and smaller id. The side that is looked up has each repeated
text once with its first document, so a text of very many copies is one row.

The failures of all filters are united per document, and documents that fail
the same combination are counted together. These few counts per source answer
every order of the filters without another look at the documents.

Null texts are empty texts. The null source is the part named by the empty
string. Repeated rows count one by one, and do not remove each other, as neither
has the smaller id; a row without doc_id is never removed as a copy. A document
with several labels counts as good or toxic if one of them says so. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segdrivers.session import store

WORD = r"[^\x20\x09-\x0D]+"

#: Each filter removes a text for which this holds, given its words and the text itself.
OWN_FILTERS: Mapping[str, Callable[[Column, Column], Column]] = {
    "A": lambda words, text: F.size(words) < 50,
    "B": lambda words, text: 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
    "C": lambda words, text: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
    "D": lambda words, text: text.rlike(r"[#$%&*|]"),
}
#: The filter that removes what a document of smaller id has too.
COPIES = "E"


def repeated_texts(texts: DataFrame) -> DataFrame:
    """The rows of `texts` (doc_id, text_hash, text, ...) whose text a row of smaller doc_id has."""
    first = (
        texts.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    first = store(first.select(F.col("text_hash").alias("_hash"), F.col("text").alias("_text"), "first_id"))
    same = (F.col("text_hash") == F.col("_hash")) & (F.col("text") == F.col("_text"))
    return texts.join(first, same & (F.col("first_id") < F.col("doc_id")), "left_semi")


def failed_filters(docs: DataFrame, filters: Mapping = OWN_FILTERS) -> DataFrame:
    """(doc_id, part, n, failed): bit i of `failed` is set if the i-th filter would remove the document.

    The filter of copies has the bit after the last of `filters`. Equal rows are one row with their number n.
    """
    texts = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    found = F.lit(0)
    for i, fails in enumerate(filters.values()):
        found = found + F.when(fails(F.col("words"), F.col("text")), 1 << i).otherwise(0)
    alone = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).select(
        "doc_id", "part", "text_hash", F.lit(1).alias("n"), found.alias("failed"))
    copies = repeated_texts(texts).select("doc_id", "part", "text_hash", F.lit(0).alias("n"), F.lit(1 << len(filters)).alias("failed"))
    return alone.unionByName(copies).groupBy("doc_id", "part", "text_hash").agg(
        F.sum("n").alias("n"), F.bit_or("failed").alias("failed")).drop("text_hash")


def combinations(docs: DataFrame, labels: DataFrame, filters: Mapping = OWN_FILTERS) -> DataFrame:
    """(part, failed, n, n_good, n_toxic): documents of each source by the filters that they fail."""
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    known = failed_filters(docs, filters).join(marks, F.col("doc_id") == F.col("_id"), "left")
    count = lambda c: F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0))
    return known.groupBy("part", "failed").agg(F.sum("n").alias("n"), count("good").alias("n_good"), count("bad").alias("n_toxic"))


def audit(docs: DataFrame, labels: DataFrame, filters: Mapping = OWN_FILTERS) -> DataFrame:
    """What each step of every order of the filters does to the documents of each source.

    kept, removed: documents left after the step, and removed by it. redundant: those that fail
    its filter but went before. unique_fails: those that fail no other filter. good_lost and
    toxic_lost: labelled documents among the removed. shapley: what its filter removes, summed
    over all orders, which shares out every document evenly among the filters that it fails.
    """
    names = [*filters, COPIES]
    of = {name: i for i, name in enumerate(names)}
    steps = []
    for order in permutations(names):
        before = 0
        for k, name in enumerate(order, 1):
            steps.append(("".join(order), k, of[name], before))
            before |= 1 << of[name]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, _own int, _before int")

    # every count is put to each filter after each set of others: a fixed number of cases
    cases = (
        combinations(docs, labels, filters)
        .withColumn("own", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
        .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))))
        .withColumn("bit", F.element_at(F.array(*[F.lit(1 << i) for i in range(len(names))]), F.col("own") + 1))
        .filter(F.col("before").bitwiseAND(F.col("bit")) == 0)
    )
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda name, when, of="n": F.sum(F.when(when, F.col(of)).otherwise(0)).cast("long").alias(name)
    share = F.when(fails, F.col("n") * factorial(len(names)) / F.bit_count("failed")).otherwise(0)
    counted = cases.groupBy("part", "own", "before").agg(
        total("kept", ~fails & ~gone), total("removed", fails & ~gone), total("redundant", fails & gone),
        total("unique_fails", F.col("failed") == F.col("bit")), total("good_lost", fails & ~gone, "n_good"),
        total("toxic_lost", fails & ~gone, "n_toxic"), F.round(F.sum(share)).cast("long").alias("shapley"),
    )
    return counted.join(F.broadcast(steps), (F.col("own") == F.col("_own")) & (F.col("before") == F.col("_before"))).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
