"""The numeric cores of the learned models and of apportionment, against plain versions."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F


def test_label_probabilities_are_sums_over_all_paths():
    from segdrivers.llm.languages import forward_backward

    rng = np.random.default_rng(4)
    scores, moves, length = rng.normal(size=(3, 5, 3)), rng.normal(size=(3, 3)), np.array([5, 3, 1])
    share, moved = forward_backward(scores, moves, length)
    expected, expected_moves = np.zeros_like(scores), np.zeros_like(moves)
    for chain, n in enumerate(length):
        paths = list(product(range(3), repeat=int(n)))
        weight = np.exp([sum(scores[chain, t, k] for t, k in enumerate(p)) + sum(moves[a, b] for a, b in pairwise(p)) for p in paths])
        for path, w in zip(paths, weight / weight.sum()):
            for t, k in enumerate(path):
                expected[chain, t, k] += w
            for a, b in pairwise(path):
                expected_moves[a, b] += w
    assert share == pytest.approx(expected) and moved == pytest.approx(expected_moves)


def test_gradient_of_the_attention_model_is_that_of_its_loss():
    from segdrivers.llm import document_quality as Q

    rng = np.random.default_rng(5)
    row, y = np.repeat(np.arange(4), [1, 3, 2, 5]), np.array([0.0, 1.0, 1.0, 0.0])
    x = rng.normal(size=(len(row), Q.MEASURES))
    shapes = {"code": (Q.MEASURES, Q.CODED), "code0": Q.CODED, "view": (Q.CODED, Q.GATE), "gate": (Q.CODED, Q.GATE), "pull": Q.GATE, "out": Q.CODED, "out0": ()}
    model = {"mean": np.zeros(Q.MEASURES), "spread": np.ones(Q.MEASURES)} | {k: 0.3 * np.array(rng.normal(size=s)) for k, s in shapes.items()}

    def loss(changed):
        score = Q.forward(x, row, changed)["score"]
        return -(y * np.log(score) + (1 - y) * np.log(1 - score)).mean()

    gradient = Q._gradient(y, Q.forward(x, row, model), model)
    for name, shape in shapes.items():
        way = np.array(rng.normal(size=shape))
        rise = (loss(model | {name: model[name] + 1e-5 * way}) - loss(model | {name: model[name] - 1e-5 * way})) / 2e-5
        assert (gradient[name] * way).sum() == pytest.approx(rise, rel=1e-4, abs=1e-9), name


def test_seats_go_to_the_highest_quotients(spark):
    from segdrivers.llm.mixing import apportion

    rng = np.random.default_rng(6)
    votes = {0: [50, 30, 20], 1: [7, 7, 7, 7], 2: [1000, 1, 1, 0], 3: [0, 0], 4: rng.integers(0, 900, 40).tolist(), 5: [3]}
    seats = {0: 10, 1: 6, 2: 5, 3: 0, 4: 333, 5: 8}
    rows = [(g, i, float(v), seats[g]) for g, held in votes.items() for i, v in enumerate(held)]
    parties = spark.createDataFrame(rows, "house int, party int, votes double, seats long")
    found = {(r.house, r.party): r.seats_won for r in apportion(parties, ["house"], "votes", F.col("seats"), "party").collect()}
    for house, held in votes.items():
        won = [0] * len(held)
        for _ in range(seats[house]):
            won[max(range(len(held)), key=lambda i: (held[i] / (2 * won[i] + 1), -i))] += 1
        assert [found[house, i] for i in range(len(held))] == won
