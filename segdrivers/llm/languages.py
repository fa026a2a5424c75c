"""Language of texts that may switch language, by a linear-chain conditional random field over words.

A word's features are its own hash (the lexicon), its first and last one to
three bytes, and byte trigrams inside it. Together with learned transitions
they give every word a probability for each language, by the forward-backward
algorithm over chains of words. A document has the language that most of its
words have, and that share as its score.

The model is fitted on a bounded sample of the labelled documents of every language. Chains of two
spliced documents teach it how languages switch.

Null texts and texts without a letter are `und` with score 0, as are all texts
if no document has a language. Only `text` is read to predict. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segdrivers.llm import repeats
from segdrivers.session import small_batches

UNKNOWN = "und"
#: Documents that the model is fitted on, and words taken of each, from a seeded place on.
FIT_DOCUMENTS, FIT_WORDS = 3000, 96
#: Documents that every language has in the fit, however many languages there are.
FIT_LEAST = 50
CHAIN = 32
FEATURES = 1 << 17
EPOCHS, RATE, DECAY = 4, 0.3, 1e-5

Model = tuple[list[str], np.ndarray, np.ndarray]


def word_features(part: repeats.Part) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each different word, and which of them each word is."""
    sums = repeats.running_sums(part.data)
    whole = repeats.between(sums, part.start, part.end)
    _, first, of = np.unique(whole, return_index=True, return_inverse=True)
    a, b = part.start[first], part.end[first]
    spans = [(a, b)]
    spans += [(a, np.minimum(a + n, b)) for n in (1, 2, 3)]
    spans += [(np.maximum(b - n, a), b) for n in (1, 2, 3)]
    spans += [(np.minimum(a + n, b), np.minimum(a + n + 3, b)) for n in (1, 2, 3, 4)]
    kinds = np.arange(len(spans), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    kinds[8:] = kinds[7]  # trigrams count alike wherever they are
    found = np.stack([repeats.between(sums, *s) ^ k for s, k in zip(spans, kinds)], axis=1)
    return ((found * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(47)).astype(np.int64) % FEATURES, of


def forward_backward(scores: np.ndarray, moves: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place of each chain, and expected number of moves between labels.

    scores: chain, place, label. Places from a chain's length on are left out.
    """
    chains, places, labels = scores.shape
    seen = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    inside = np.arange(places)[None, :] < length[:, None]
    forward, backward = np.empty_like(seen), np.ones_like(seen)
    forward[:, 0] = seen[:, 0] / seen[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        f = forward[:, t - 1] @ step * seen[:, t]
        forward[:, t] = f / f.sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        b = (seen[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = np.where(inside[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1)
    share = forward * backward
    share = share / share.sum(axis=2, keepdims=True) * inside[:, :, None]
    # moves from place t - 1 to t
    after = seen[:, 1:] * backward[:, 1:]
    norm = np.einsum("cti,ij,ctj->ct", forward[:, :-1], step, after)
    weight = np.where(inside[:, 1:], 1 / np.maximum(norm, 1e-300), 0)
    return share, np.einsum("cti,ctj,ct->ij", forward[:, :-1], after, weight) * step


def _chains(total: int, first: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each chain's words (chain, place), and its length; no chain spans two texts."""
    n = -(-units // CHAIN)
    of = np.repeat(np.arange(len(units)), n)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    start = first[of] + nth * CHAIN
    length = np.minimum(units[of] - nth * CHAIN, CHAIN)
    return np.minimum(start[:, None] + np.arange(CHAIN), total - 1), length


def fit(texts: list[str], langs: list[str], seed: int = 3) -> Model:
    """Labels, feature weights and transitions that make the given languages of the words likely."""
    labels = sorted(set(langs))
    weights, moves = np.zeros((FEATURES, len(labels)), np.float32), np.zeros((len(labels), len(labels)))
    rng = np.random.default_rng(seed)
    pieces, label = [], []
    for text, lang in zip(repeats.encoded(pd.Series(texts, dtype=object)), langs):
        words = text.lower().split()
        at = int(rng.integers(0, max(1, len(words) - FIT_WORDS + 1)))
        words = words[at : at + FIT_WORDS]
        pieces += [words[i : i + CHAIN // 2] for i in range(0, len(words), CHAIN // 2)]
        label += [labels.index(lang)] * -(-len(words) // (CHAIN // 2))
    if len(labels) < 2 or not pieces:
        return labels, weights, moves
    squares, move_squares = np.full(weights.shape, 1e-8, np.float32), np.full(moves.shape, 1e-8)
    for _ in range(EPOCHS):
        # half of the chains go on in their language, half are spliced with any other piece
        order = rng.permutation(len(pieces))
        for a in range(0, len(order), 256):
            some = order[a : a + 256]
            other = np.where(rng.random(len(some)) < 0.5, some, rng.permutation(some))
            spliced = [pieces[i] + pieces[j] for i, j in zip(some, other)]
            part = repeats.Part([(i, 0, p) for i, p in enumerate(spliced)], True)
            features, of = word_features(part)
            truth = np.concatenate([[label[i]] * len(pieces[i]) + [label[j]] * len(pieces[j]) for i, j in zip(some, other)])
            places, length = _chains(part.total, part.first, part.units)
            inside = np.arange(CHAIN)[None, :] < length[:, None]
            share, moved = forward_backward(weights[features].sum(axis=1)[of][places].astype(np.float64), moves, length)
            is_label = np.eye(len(labels))[truth]
            error = np.zeros((part.total, len(labels)))
            error[places[inside]] = is_label[places[inside]] - share[inside]
            by_word = np.zeros((len(features), len(labels)))
            np.add.at(by_word, of, error)
            gradient = np.zeros_like(weights)
            np.add.at(gradient, features.ravel(), np.repeat(by_word, features.shape[1], axis=0).astype(np.float32))
            squares += gradient**2
            weights += RATE * gradient / np.sqrt(squares) - DECAY * weights
            follow = inside[:, 1:]
            real = np.zeros_like(moves)
            np.add.at(real, (truth[places[:, :-1][follow]], truth[places[:, 1:][follow]]), 1)
            change = real - moved - 0.1 * moves
            move_squares += change**2
            moves += RATE * change / np.sqrt(move_squares)
    return labels, weights, moves


def shares(texts: list[bytes], model: Model) -> np.ndarray:
    """Share of each text's words in each language."""
    labels, weights, moves = model
    total = np.zeros((len(texts), len(labels)))
    for part in repeats.parts([t.lower() for t in texts], True, 0):
        features, of = word_features(part)
        scores = weights[features].sum(axis=1)[of]
        places, length = _chains(part.total, part.first, part.units)
        for a in range(0, len(places), 4096):
            some = places[a : a + 4096]
            share, _ = forward_backward(scores[some].astype(np.float64), moves, length[a : a + 4096])
            np.add.at(total, part.locate(some[:, 0])[0], share.sum(axis=1))
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def _shared_out(sizes: dict[str, int], documents: int) -> dict[str, int]:
    """Documents to take of each language: even parts, where small languages leave the rest of theirs to larger ones."""
    taken, left = {}, documents
    for i, lang in enumerate(sorted(sizes, key=lambda x: (sizes[x], x))):
        taken[lang] = min(sizes[lang], max(left // (len(sizes) - i), FIT_LEAST))
        left = max(left - taken[lang], 0)
    return taken


def fit_on(docs: DataFrame, documents: int = FIT_DOCUMENTS) -> Model:
    """Fits on about `documents` rows, those of least hash of every language.

    Every language has an even part, and FIT_LEAST rows at least if it has so many.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30))
    known = docs.filter("lang is not null and text is not null").select("lang", "text", chance.alias("chance"))
    # rows of each language by the number of bits of their hash, so that a few counts tell how far to read
    bits = F.length(F.bin("chance"))
    sizes: dict[str, dict[int, int]] = {}
    for lang, n_bits, n in known.groupBy("lang", bits).count().collect():
        sizes.setdefault(lang, {})[n_bits] = n
    take = _shared_out({lang: sum(n.values()) for lang, n in sizes.items()}, documents)
    upto = []
    for lang, n in sizes.items():
        levels = sorted(n)
        upto.append((lang, next(b for i, b in enumerate(levels) if sum(n[x] for x in levels[: i + 1]) >= take[lang])))
    limits = docs.sparkSession.createDataFrame(upto, "_lang string, _bits int")
    picked = known.join(F.broadcast(limits), (F.col("lang") == F.col("_lang")) & (bits <= F.col("_bits")))
    by_lang: dict[str, list[tuple[int, str]]] = {}
    for lang, at, text in picked.select("lang", "chance", _stretch(F.col("text"))).collect():
        by_lang.setdefault(lang, []).append((at, text))
    rows = sorted((lang, text) for lang, found in by_lang.items() for _, text in sorted(found)[: take[lang]])
    return fit([text for _, text in rows], [lang for lang, _ in rows])


def _stretch(text: Column) -> Column:
    """A bounded stretch of a text from a place that its hash gives."""
    size = FIT_WORDS * 16
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - size, F.lit(1)).cast("long"))
    return F.substring(text, (start + 1).cast("int"), F.lit(size)).alias("text")


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of `docs`, with lang_pred and score."""
    found = "lang_pred string, score double"
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size: FEATURES weights per language

    @F.pandas_udf(found)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labels = shared.value[0]
        for texts in batches:
            lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
            if not labels or not len(texts):
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))})
                continue
            share = shares(repeats.encoded(texts), shared.value)
            best = np.array(labels, object)[share.argmax(axis=1)]
            yield pd.DataFrame({"lang_pred": np.where(lettered, best, UNKNOWN), "score": np.where(lettered, share.max(axis=1), 0.0)})

    return small_batches(docs).withColumn("_found", predict(F.coalesce("text", F.lit("")))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")], "_found.lang_pred", "_found.score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents that have a language, also those that switch between several."""
    found = identify(docs.withColumnsRenamed({c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}), fit_on(docs))
    kept = found.filter(F.col("lang_pred") != UNKNOWN).drop("lang_pred", "score")
    return kept.withColumnsRenamed({f"_own_{c}": c for c in ("lang_pred", "score")}).select(docs.columns)
