"""Mixing sources to target weights by Sainte-Lague apportionment.

Words are handed out in equal blocks: each next block goes to the source with
the highest quotient target / (2 * blocks so far + 1). A source's blocks are
dealt to its shards by the same rule, which gives every shard an integer quota
that one task can serve alone. In a shard, documents lie in a seeded order, one
after the other, and the shard takes as many blocks as its quota says from the
start, and from the start again when it has given all it has.

A source is never repeated more than `max_repeats` times; what its target would
have above that goes to the other sources by weight.

Null sources form a source of their own, after all others. Null and empty texts
have size 0 and are never taken. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segdrivers.session import materialize

#: Weights of the sources in code point order, again and again.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Words in a block: the unit in which words are handed out.
BLOCK_WORDS = 8
#: Words in a shard, about.
SHARD_WORDS = 2_000_000
SEED = 17

ALL_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, by: list[str], votes: str, seats: Column, order: str) -> DataFrame:
    """Add `seats_won`: `seats` handed out within each group by highest quotient.

    The k-th seat of a party has the quotient votes / (2k - 1). With divisors
    half a seat per party below and above the plain share, rounding gives seats
    that are surely won, and seats that may be; only the few in between are
    ranked. Ties go to the first party by `order`.
    """
    group = Window.partitionBy(*by)
    n, total = F.count("*").over(group), F.sum(votes).over(group)
    share = lambda room: F.floor(F.col(votes) * F.greatest(F.col("_seats") + room, F.lit(0)) / total + 0.5)
    held = parties.withColumn("_seats", seats).select(
        "*", n.alias("_n"), total.alias("_total"),
    )
    n, total = F.col("_n"), F.col("_total")
    held = held.withColumn("_sure", F.when(total > 0, F.greatest(share(-n / 2 - 1), F.lit(0))).otherwise(0)).withColumn(
        "_maybe", F.when(total > 0, share(n / 2 + 1)).otherwise(0))
    rest = (
        held.filter("_maybe > _sure")
        .select(*by, order, votes, "_seats", F.explode(F.sequence(F.col("_sure") + 1, F.col("_maybe"))).alias("_seat"))
        .withColumn("_rank", F.row_number().over(
            Window.partitionBy(*by).orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") - 1)), order, "_seat")))
    )
    sure = held.groupBy(*by).agg(F.sum("_sure").alias("_given"))
    won = rest.join(sure, by).filter("_rank <= _seats - _given").groupBy(*by, order).agg(F.count("*").alias("_won"))
    return held.join(won, [*by, order], "left").withColumn(
        "seats_won", F.col("_sure") + F.coalesce("_won", F.lit(0))
    ).drop("_seats", "_n", "_total", "_sure", "_maybe", "_won")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source: (source_no, source, source_size, target).

    Targets add up to the size of all sources and follow the weights, except
    that none exceeds `max_repeats` times its source. Sources reach that limit
    in the order of size / weight, so sums in that order tell which do.
    """
    everywhere = Window.partitionBy(F.lit(0))
    listed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(everywhere.orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    cap = (F.col("source_size") * max_repeats).cast("double")
    ranked = listed.withColumn("source_no", place).withColumn(
        "weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int"))
    ).withColumn("cap", cap)
    rising = everywhere.orderBy(F.col("cap") / F.col("weight"), "source_no")
    from_here = rising.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(rising.rowsBetween(*ALL_BEFORE)), F.lit(0.0))) / F.sum(
        "weight").over(from_here)
    levelled = ranked.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") > F.col("cap"))
    # the first source that its level does not fill sets the level of all after it
    common = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "source_no", "level"))).over(everywhere)
    target = F.when(F.col("full"), F.col("cap")).otherwise(common["level"] * F.col("weight"))
    return levelled.select("source_no", "source", "source_size", target.alias("target"))


def _place(
    sized: DataFrame, weights: tuple, max_repeats: int, block_words: int, shard_words: int, seed: int,
) -> DataFrame:
    """Adds source_size, target and taken to rows of doc_id, source, size and text_hash."""
    targets = source_targets(sized, weights, max_repeats).withColumn("_all", F.lit(0))
    seats = F.round(F.sum("source_size").over(Window.partitionBy("_all")) / block_words)
    blocks = materialize(apportion(targets, ["_all"], "target", seats, "source_no").select(
        "source_no", F.col("source").alias("_source"), "source_size", "target", F.col("seats_won").alias("blocks")))

    shards = F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words)
    dealt = sized.join(blocks, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), shards))
    quotas = apportion(
        dealt.groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks")),
        ["source_no"], "shard_size", F.col("blocks"), "shard",
    ).select(
        F.col("source_no").alias("_no"), F.col("shard").alias("_shard"), "shard_size",
        F.least(F.col("seats_won") * block_words, F.col("shard_size") * max_repeats).cast("long").alias("quota"))

    order = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64("doc_id", "text_hash", F.lit(seed + 1)), "doc_id")
    start = F.coalesce(F.sum("size").over(order.rowsBetween(*ALL_BEFORE)), F.lit(0))
    laid = dealt.withColumn("start", start).join(
        quotas, (F.col("source_no") == F.col("_no")) & (F.col("shard") == F.col("_shard")))
    some = F.greatest(F.col("shard_size"), F.lit(1))
    part = F.greatest(F.least(F.col("quota") % some - F.col("start"), F.col("size")), F.lit(0))
    return laid.withColumn("taken", (F.floor(F.col("quota") / some) * F.col("size") + part).cast("long"))


def mix(
    docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS, seed: int = SEED,
) -> DataFrame:
    """Words that the mix takes of every document.

    Returns doc_id, source, size, source_size, target and taken (repeats counted).
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")))
    return _place(sized, weights, max_repeats, block_words, shard_words, seed).select(
        "doc_id", "source", "size", "source_size", "target", "taken")


def mixed_documents(
    docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS, seed: int = SEED,
) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all columns of `docs`.

    Documents stay whole. The last copy, of which the quota of a shard may take a part
    only, is there if that part is half of it or more. Rows that repeat are documents
    of their own; null and empty texts are never taken.
    """
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    placed = _place(sized, weights, max_repeats, block_words, shard_words, seed).filter("taken > 0")
    copies = F.expr("explode(array_repeat(row, cast(floor((2 * taken + size) / (2 * size)) as int)))")
    return placed.select(copies.alias("row")).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
