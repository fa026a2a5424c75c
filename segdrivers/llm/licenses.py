"""License notices in texts, found by an exact set-similarity join with templates.

Named licenses are found as phrases. Notices that are worded a little
differently are found as blocks of text that contain most words of a template.
Blocks overlap by half and are twice as long as the longest template, so every
passage as long as a template lies in one of them.

The join orders words by their frequency in the whole corpus, the rarest first.
A block that holds `containment` of a template must hold one of its few rarest
words (prefix filter), must have enough words of templates at all (length
filter), and enough of them after the first common one (positional filter).
What passes is counted in full, so no block is missed and none is guessed.

Null texts are empty texts. Repeated rows all get the same answer, and so do
rows without doc_id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segdrivers.session import store

#: Anything but digits, a-z and what lies beyond ASCII parts words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Names of licenses, by label.
PHRASES: Mapping[str, str] = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Notices of well-known licenses, by label.
TEMPLATES: Sequence[tuple[str, str]] = (
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc", "licensed under cc by"),
    ("cc", "this work is licensed under a creative commons attribution license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "licensed under the gnu general public license version"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
)
CONTAINMENT = 0.8


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("å"))  # lower() makes a k of the Kelvin sign
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0))


def rarest_first(docs: DataFrame, tokens: Sequence[str]) -> list[str]:
    """`tokens` by their frequency in all texts. Only their counts reach the driver."""
    every = docs.select(F.explode(words_of(F.col("text"))).alias("token")).filter(F.col("token").isin(*tokens))
    count = {r.token: r["count"] for r in every.groupBy("token").count().collect()}
    return sorted(tokens, key=lambda t: (count.get(t, 0), t))


def _phrase_starts(hits: Column, phrase: str) -> Column:
    """Places at which the words of a phrase stand one after the other; hits are sorted by place."""
    first, *rest = phrase.split()
    follows = lambda x, i: [
        F.coalesce((F.get(hits, i + k)["token"] == word) & (F.get(hits, i + k)["at"] == x["at"] + k), F.lit(False))
        for k, word in enumerate(rest, 1)]

    def starts(x: Column, i: Column) -> Column:
        whole = x["token"] == first
        for c in follows(x, i):
            whole &= c
        return whole

    return F.transform(F.filter(hits, starts), lambda x: x["at"])


def similar_blocks(found: DataFrame, templates: Sequence[tuple[str, str]], order: list[str], containment: float) -> DataFrame:
    """(doc_id, text_hash, label, share): blocks that hold `containment` of a template's words at least.

    found: (doc_id, text_hash, hits), where hits are the places of words in `order`, the rarest first.
    """
    rank = {t: i for i, t in enumerate(order)}
    prefixes = []
    for number, (label, notice) in enumerate(templates):
        tokens = sorted(set(notice.split()), key=rank.get)
        need = ceil(containment * len(tokens) - 1e-9)
        prefixes += [(t, number, label, tokens, need, i) for i, t in enumerate(tokens[: len(tokens) - need + 1])]
    prefixes = found.sparkSession.createDataFrame(
        prefixes, "_token string, template int, label string, template_tokens array<string>, need int, template_at int")

    half = max(len(notice.split()) for _, notice in templates)
    block = F.floor(F.col("hit.at") / half)
    ordered = F.array(*[F.lit(t) for t in order])
    blocks = (
        found.select("doc_id", "text_hash", F.explode("hits").alias("hit"))
        .select("doc_id", "text_hash", F.explode(F.array(block, F.greatest(block - 1, F.lit(0)))).alias("block"), "hit.token")
        .groupBy("doc_id", "text_hash", "block").agg(F.collect_set("token").alias("tokens"))
        .withColumn("tokens", F.filter(ordered, lambda t: F.array_contains("tokens", t)))
    )
    # the templates are an argument, a few rows for each
    n, size = F.size("tokens"), F.size("template_tokens")
    most = 1 + F.least(size - F.col("template_at") - 1, n - F.col("block_at") - 1)
    met = (
        blocks.select("*", F.posexplode("tokens").alias("block_at", "token"))
        .join(F.broadcast(prefixes), F.col("token") == F.col("_token"))
        .filter((n >= F.col("need")) & (most >= F.col("need")))
        .dropDuplicates(["doc_id", "text_hash", "block", "template"])
    )
    common = F.size(F.array_intersect("tokens", "template_tokens"))
    return met.filter(common >= F.col("need")).select("doc_id", "text_hash", "label", (common / size).alias("share"))


def license_notices(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Licenses that each text names or gives notice of.

    Returns doc_id, n_words, phrases (array of label and at: the word at which a named license starts),
    labels (of both kinds, sorted) and score: the greatest share of a template in a block, 1 for a named license.
    """
    tokens = sorted({t for notice in (*phrases.values(), *(n for _, n in templates)) for t in notice.split()})
    order = rarest_first(docs, tokens)
    rank = {t: i for i, t in enumerate(order)}
    # a text without one of these holds neither a phrase nor a similar block
    telling = {min(p.split(), key=rank.get) for p in phrases.values()}
    for _, notice in templates:
        own = sorted(set(notice.split()), key=rank.get)
        telling |= set(own[: len(own) - ceil(containment * len(own) - 1e-9) + 1])

    words = F.col("words")
    placed = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("token"))), lambda x: x["token"].isin(*tokens))
    told = F.arrays_overlap(words, F.array(*[F.lit(t) for t in sorted(telling)]))
    read = store(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words")).select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.when(told, placed).alias("hits")))

    def places(label: str, phrase: str) -> Column:
        return F.transform(_phrase_starts(F.col("hits"), phrase), lambda at: F.struct(F.lit(label).alias("label"), at.cast("long").alias("at")))

    named = F.flatten(F.array(*[places(label, p) for label, p in phrases.items()]))
    similar = similar_blocks(read.filter("hits is not null"), templates, order, containment).groupBy(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("label").alias("alike"), F.max("share").alias("share"))
    none = F.array().cast("array<struct<label:string,at:bigint>>")
    return (
        read.join(similar, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
        .withColumn("phrases", F.coalesce(named, none))
        .select(
            "doc_id", "n_words", "phrases",
            F.array_sort(F.array_union(F.transform("phrases", lambda x: x["label"]), F.coalesce("alike", F.array().cast("array<string>")))).alias("labels"),
            F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
    )
