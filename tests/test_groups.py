"""Groups of like answers."""

import numpy as np
import pytest

from segdrivers.plans import groups as G
from segdrivers.sources.tables import read_table


def test_sheets_are_in_the_group_with_the_nearest_centre(spark, tiny):
    groups = {r.response_id: r.group_no for r in G.answer_groups(spark, tiny).collect()}
    sheets = G.rated_sheets(read_table(spark, tiny, "survey_responses")).toPandas()
    assert sorted(groups) == sorted(sheets["response_id"])
    x, group = sheets[G.X].to_numpy(), np.array([groups[i] for i in sheets["response_id"]])
    sizes = np.bincount(group)[1:]
    assert len(sizes) == 4 and list(sizes) == sorted(sizes, reverse=True)
    centres = np.array([x[group == g].mean(axis=0) for g in range(1, 5)])
    distances = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == group).mean() > 0.97
    cost, rng = distances[np.arange(len(x)), group - 1].sum(), np.random.default_rng(0)
    for _ in range(40):  # plain k-means from many starts finds nothing much better
        centres = x[rng.choice(len(x), 4, replace=False)]
        for _ in range(60):
            near = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[near == g].mean(axis=0) if (near == g).any() else centres[g] for g in range(4)])
        assert cost <= 1.01 * ((x - centres[near]) ** 2).sum()


@pytest.mark.parametrize("kinds", [0, 1, 3])
def test_fewer_kinds_of_answers_than_groups(spark, kinds):
    rows = [(i, i % 2, True, *[float(i % kinds)] * 14) for i in range(4 * kinds + (kinds > 0))]
    made_up = spark.createDataFrame(rows, "response_id long, label int, is_train boolean, " + ", ".join(f"{x} double" for x in G.X))
    found = {(r.x_0, r.group_no) for r in G.alike(made_up).collect()}
    assert len(found) == kinds == len({g for _, g in found}) and (not kinds or (0.0, 1) in found)
