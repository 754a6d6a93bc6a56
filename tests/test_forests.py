"""Trees against exhaustive searches on small made-up tables, and forests of groups small and large."""

import itertools

import numpy as np
import pytest

from ratiolab.operators import forests

ROWS = "dataset string, row_id long, features array<double>, label int, fold int"


def gini(labels):
    return sum((labels == c).sum() ** 2 for c in set(labels.tolist())) / len(labels) if len(labels) else -np.inf


def best_purity(x, y, rule):
    """The purest parts that any allowed cut of the rows makes."""
    parts = [x[:, j] <= v for j in range(x.shape[1]) for v in np.unique(x[:, j])[:-1]]
    return max((gini(y[p]) + gini(y[~p]) for p in parts if min(p.sum(), (~p).sum()) >= rule.min_samples_leaf), default=None)


@pytest.fixture(scope="module")
def folded(spark):
    """Made-up groups: one whose classes the first position tells apart, a constant one, one with a single class."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        x = rng.normal(size=3).round(2)
        rows.append(("clear", i, x.tolist(), int(x[0] > 0) + int(x[0] > 1), i % 3))
    rows += [("constant", 1000 + i, [7.0, 7.0], i % 2, i % 3) for i in range(90)]
    rows += [("single", 2000 + i, [float(i)], 0, i % 3) for i in range(9)]
    return spark.createDataFrame(rows, ROWS).repartition(5).cache()


def test_distinct_seeds_give_distinct_trees():
    draws = [forests.generator(s, "a").random() for s in (1, 2)] + [forests.generator(1, "b").random()]
    assert all(a != b for a, b in itertools.combinations(draws, 2))
