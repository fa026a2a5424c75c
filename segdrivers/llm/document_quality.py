"""Quality of documents by attention-based multiple-instance learning.

A document is a bag of passages of which only the whole has a label. Each
passage is encoded from measures of its words and characters; a gated attention
learns which passages decide, and the document's score comes from the weighted
passage representation. Every passage of a text counts, however long it is.

The model is fitted on a bounded sample of labelled documents. Only `text` is
read to score. Null and empty texts are a bag with one empty passage. An empty
table gives an empty result; without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segdrivers.llm import repeats
from segdrivers.session import small_batches

PASSAGE_WORDS = 64
FIT_DOCUMENTS = 4000
#: Words back to which a word is compared to see whether it repeats.
LOOK_BACK = 12
CODED, GATE = 16, 8
STEPS, BAGS, RATE = 1500, 128, 0.01

#: Kinds of characters whose share is a measure.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&", b"|<>{}[]=_~^", b"!?", b".,;:'\"-()", bytes(range(128, 256)))
KIND = np.zeros((256, len(KINDS)), np.float32)
for _i, _kind in enumerate(KINDS):
    KIND[list(_kind), _i] = 1
MEASURES = len(KINDS) + 5


def measure(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every passage, and the text it is from; texts without a word have one empty passage."""
    found, rows = [], []
    for part in repeats.parts(texts, True, 0):
        n = -(-part.units // PASSAGE_WORDS)
        of = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        first = part.first[of] + nth * PASSAGE_WORDS
        words = np.minimum(part.units[of] - nth * PASSAGE_WORDS, PASSAGE_WORDS).astype(np.float64)
        size = (part.end - part.start).astype(np.float64)
        chars = np.add.reduceat(size, first)
        word = part.hashes(1)
        again = np.zeros(len(word), bool)
        for back in range(1, LOOK_BACK + 1):
            again[back:] |= word[back:] == word[:-back]
        next_again = np.r_[False, word[1:] == word[:-1]]
        kinds = np.stack([np.add.reduceat(KIND[:, k][part.data], part.start[first]) for k in range(len(KINDS))], axis=1)
        found.append(np.column_stack([
            kinds / chars[:, None], np.add.reduceat(again, first, dtype=float) / words, np.add.reduceat(next_again, first, dtype=float) / words,
            chars / words / 10, np.add.reduceat(size**2, first) / words / 100, np.log1p(words) / 4,
        ]))
        rows.append(part.row[of])
    without = np.setdiff1d(np.arange(len(texts)), np.concatenate([np.empty(0, int), *rows]))
    found.append(np.zeros((len(without), MEASURES)))
    rows.append(without)
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return np.concatenate(found)[order], row[order]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(x: np.ndarray, row: np.ndarray, model: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Score of each bag, with what its gradient needs; `row` is sorted and has every bag."""
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    size = np.diff(np.r_[first, len(row)])
    x = (x - model["mean"]) / model["spread"]
    coded = np.tanh(x @ model["code"] + model["code0"])
    view, gate = np.tanh(coded @ model["view"]), _sigmoid(coded @ model["gate"])
    pull = (view * gate) @ model["pull"]
    pull = np.exp(pull - np.repeat(np.maximum.reduceat(pull, first), size))
    weight = pull / np.repeat(np.add.reduceat(pull, first), size)
    bag = np.add.reduceat(weight[:, None] * coded, first)
    score = _sigmoid(bag @ model["out"] + model["out0"])
    return {"x": x, "coded": coded, "view": view, "gate": gate, "weight": weight, "bag": bag, "score": score, "size": size, "first": first}


def _gradient(y: np.ndarray, f: dict[str, np.ndarray], model: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    error = (f["score"] - y) / len(y)
    to_bag = np.repeat(error, f["size"])[:, None] * model["out"]
    to_weight = (to_bag * f["coded"]).sum(axis=1)
    mean = np.repeat(np.add.reduceat(f["weight"] * to_weight, f["first"]), f["size"])
    to_pull = f["weight"] * (to_weight - mean)
    both = to_pull[:, None] * model["pull"]
    to_view = both * f["gate"] * (1 - f["view"] ** 2)
    to_gate = both * f["view"] * f["gate"] * (1 - f["gate"])
    to_coded = (to_bag * f["weight"][:, None] + to_view @ model["view"].T + to_gate @ model["gate"].T) * (1 - f["coded"] ** 2)
    return {
        "out": f["bag"].T @ error, "out0": error.sum(), "pull": (f["view"] * f["gate"]).T @ to_pull,
        "view": f["coded"].T @ to_view, "gate": f["coded"].T @ to_gate, "code": f["x"].T @ to_coded, "code0": to_coded.sum(axis=0),
    }


def fit(x: np.ndarray, row: np.ndarray, y: np.ndarray, seed: int = 11) -> dict[str, np.ndarray]:
    """Encoder, attention and classifier by Adam; y has the label (0 or 1) of each bag."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = {
        "mean": x.mean(axis=0) if len(x) else np.zeros(MEASURES), "spread": x.std(axis=0) + 1e-3 if len(x) else np.ones(MEASURES),
        "code": draw(MEASURES, CODED), "code0": np.zeros(CODED), "view": draw(CODED, GATE), "gate": draw(CODED, GATE),
        "pull": draw(GATE), "out": np.zeros(CODED), "out0": np.zeros(()),
    }
    if not len(y):
        return model
    start = np.searchsorted(row, np.arange(len(y) + 1))
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items() if k not in ("mean", "spread")}
    for step in range(1, STEPS + 1):
        bags = rng.integers(0, len(y), min(BAGS, len(y)))
        some = np.concatenate([np.arange(start[b], start[b + 1]) for b in bags])
        of = np.repeat(np.arange(len(bags)), start[bags + 1] - start[bags])
        for name, g in _gradient(y[bags], forward(x[some], of, model), model).items():
            g = g + 1e-4 * model[name]
            m, v = moment[name]
            m, v = moment[name] = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
            model[name] = model[name] - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit_on(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> dict[str, np.ndarray]:
    """Fits on the labelled documents of least hash, `documents` at most; labels: doc_id and quality (0 or 1)."""
    chosen = labels.filter("quality is not null and doc_id is not null").select(F.col("doc_id").alias("_id"), "quality").orderBy(
        F.xxhash64("_id"), "_id").limit(documents)
    bags = "doc_id long, quality double, passages array<double>"

    def bag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, row = measure(repeats.encoded(batch["text"]))
            edge = np.searchsorted(row, np.arange(len(batch) + 1))
            # all passages, as a few may decide the label of a long text
            own = [x[a:b].ravel() for a, b in zip(edge, edge[1:])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"].astype(float), "passages": own})

    rows = small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id").mapInPandas(bag, bags).collect()
    rows = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    passages = [np.array(r[2]).reshape(-1, MEASURES) for r in rows]
    row = np.repeat(np.arange(len(rows)), [len(p) for p in passages])
    return fit(np.concatenate([np.empty((0, MEASURES)), *passages]), row, np.array([r[1] for r in rows]))


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, score): how likely each text is of good quality."""

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(forward(*measure(repeats.encoded(texts)), model)["score"] if len(texts) else [], dtype=float)

    return small_batches(docs).select("doc_id", rate(F.coalesce("text", F.lit(""))).alias("score"))
