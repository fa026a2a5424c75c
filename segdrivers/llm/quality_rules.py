"""Quality rules with thresholds that adapt to each language and source.

Fixed rules first drop very short and very repetitive texts. For the others,
mergeable quantile sketches of each measure are built per language and source.
A text is an outlier if a measure lies far outside what is usual in its group:
further from the median than `reach` times the spread between the median and
the upper or lower quartile. A group's quartiles are blended with those of its
language, and these with those of the whole corpus: the more documents a group
has, the more its own count, so no verdict turns at a certain size.

Null texts have no words and fail. Null languages and sources form groups of
their own. An empty table gives an empty result; repeated rows are all judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segdrivers.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Measure, the least spread it is judged by, and whether small values are outliers as well.
MEASURES = (("symbol_share", 0.01, False), ("dup_line_share", 0.05, False), ("word_length", 0.2, True))
REACH = 8.0
#: Documents that the wider group's quartiles count for beside those of a group.
PRIOR = 20
SKETCH_K = 400


def _repeated_words(windows: Column) -> Column:
    """Words in windows that occur at least twice, from the array of the windows' hashes."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(ranked: Column) -> Column:
        same = lambda x, other: F.coalesce(F.get(ranked, other)["h"] == x["h"], F.lit(False))
        found = F.filter(ranked, lambda x, k: same(x, k + 1) | F.when(k > 0, same(x, k - 1)).otherwise(False))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        # a window adds what lies before the next one
        new = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

    # one-element arrays name a value that the next step reads many times
    starts = F.transform(F.array(placed), twice)
    return F.get(F.transform(starts, covered), F.lit(0))


def measures(docs: DataFrame) -> DataFrame:
    """Counts of each text: words and their characters, symbols, repeated lines and words in repeated windows."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", "source", text.alias("text")).withColumn(
        "words", F.filter(F.split("text", SPACES), lambda w: w != "")
    ).withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    n_words = F.size("words")
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    hashed = split.withColumn(
        "windows",
        F.when(n_words >= WINDOW, F.transform(F.sequence(F.lit(0), n_words - WINDOW), window))
        .otherwise(F.array().cast("array<bigint>")),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return hashed.select(
        "doc_id", "lang", "source",
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _repeated_words(F.col("windows"))).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def thresholds(measured: DataFrame, reach: float = REACH, prior: int = PRIOR) -> DataFrame:
    """Lowest and highest usual value of each measure per language and source."""
    names = [m for m, _, _ in MEASURES]
    groups = measured.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m, SKETCH_K).alias(m) for m in names])
    groups = materialize(groups)
    merged = [F.kll_merge_agg_double(m, SKETCH_K).alias(m) for m in names]
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(*merged)
    everything = groups.agg(*merged)

    def quartiles(of: str) -> list[Column]:
        size = F.kll_sketch_get_n_double(f"{of}.{names[0]}")
        return [size.alias(f"{of}_n")] + [
            F.kll_sketch_get_quantile_double(f"{of}.{m}", F.lit(q)).alias(f"{of}_{m}_{at}")
            for m in names for at, q in (("low", 0.25), ("mid", 0.5), ("high", 0.75))]

    def blended(value: str) -> Column:
        out = F.col(f"of_all_{value}")
        for of in ("of_lang", "own"):
            weight = F.col(f"{of}_n") / (F.col(f"{of}_n") + prior)
            out = weight * F.col(f"{of}_{value}") + (1 - weight) * out
        return out

    def usual(name: str, least: float, both: bool) -> Column:
        low, mid, high = (blended(f"{name}_{at}") for at in ("low", "mid", "high"))
        top = mid + reach * F.greatest(high - mid, F.lit(least))
        bottom = mid - reach * F.greatest(mid - low, F.lit(least)) if both else F.lit(float("-inf"))
        return F.struct(bottom.alias("low"), top.alias("high")).alias(f"usual_{name}")

    languages = languages.alias("of_lang").select("_lang", *quartiles("of_lang"))
    everything = everything.filter(F.col(names[0]).isNotNull()).alias("of_all").select(*quartiles("of_all"))
    found = (
        groups.alias("own").select("lang", "source", *quartiles("own"))
        .join(languages, F.col("lang").eqNullSafe(F.col("_lang")))
        .join(F.broadcast(everything))  # one row
    )
    return found.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[usual(*m) for m in MEASURES])


def judge(docs: DataFrame, reach: float = REACH, prior: int = PRIOR) -> DataFrame:
    """Each document's counts, whether it fails the fixed rules, and whether it is kept."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    some = lambda c: F.greatest(c, F.lit(1))
    measured = materialize(
        measures(docs).withColumn("base_failed", failed)
        .withColumn("symbol_share", F.col("n_symbols") / some(F.col("word_chars")))
        .withColumn("dup_line_share", F.col("n_dup_lines") / some(F.col("n_lines")))
        .withColumn("word_length", F.col("word_chars") / some(F.col("n_words")))
    )
    usual = thresholds(measured.filter("not base_failed"), reach, prior)
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    fits = F.lit(True)
    for name, _, _ in MEASURES:
        fits &= F.col(name).between(F.col(f"usual_{name}.low"), F.col(f"usual_{name}.high"))
    return measured.join(usual, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"),
    )
