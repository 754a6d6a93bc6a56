"""Decompositions, encoders, kernel features and forest selectors against NumPy on small made-up tables."""

import numpy as np
import pytest
from ratiolab.operators import sampling as S
from ratiolab.operators import transforms as X

SCHEMA = "dataset string, row_id long, features array<double>, label int"


def _mixed_rows():
    """Made-up rows: a large group 'hot' and a small group 'cold' with correlated positions."""
    rng = np.random.default_rng(5)
    rows = []
    rid = 0
    for name, n in (("hot", 300), ("cold", 25)):
        for _ in range(n):
            a, b = rng.normal(), rng.normal()
            rows.append((name, rid, [a, 2 * a + 0.1 * b, b, rng.normal() * 3.0], rid % 2))
            rid += 1
    return rows


def _group(rows, name):
    return np.array([r[2] for r in rows if r[0] == name])


def _frame(spark, rows, parts=4):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def test_linkage_distance_from_gram_matches_direct():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(30, 5))
    g = x.T @ x
    sq = np.diag(g)[:, None] + np.diag(g)[None, :] - 2 * g
    direct = ((x.T[:, None, :] - x.T[None, :, :]) ** 2).sum(-1)
    assert np.allclose(sq, direct)


def _informative_rows():
    rng = np.random.default_rng(8)
    rows = []
    for i in range(200):
        lab = int(i % 2)
        rows.append(("g", i, [lab * 3.0 + rng.normal(0, 0.2), rng.normal(), rng.normal(), rng.normal()], lab))
    return rows


def test_sample_kmeans_quota_per_cluster(spark):
    rows = _mixed_rows()
    df = _frame(spark, rows)
    clustered = S.kmeans_clusters(df, k=3, seed=2).collect()
    sample = S.sample_kmeans(df, 0.2, k=3, seed=2).collect()
    for name in ("hot", "cold"):
        sizes = {}
        for r in clustered:
            if r["dataset"] == name:
                sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
        n = sum(sizes.values())
        m = max(int(np.floor(0.2 * n)), 1)
        exact = {c: m * s / n for c, s in sizes.items()}
        quota = {c: int(np.floor(v)) for c, v in exact.items()}
        left = m - sum(quota.values())
        for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
            quota[c] += 1
        got = {}
        for r in sample:
            if r["dataset"] == name:
                got[r["cluster"]] = got.get(r["cluster"], 0) + 1
        assert {c: q for c, q in quota.items() if q} == got
    assert len({r["row_id"] for r in sample}) == len(sample)


def test_combine_features_concatenates_branches(spark):
    rows = _mixed_rows()
    df = _frame(spark, rows)
    both = X.binarize(X.standard_scale(df, ["dataset"], out_col="left"), out_col="right")
    out = X.combine_features(both, "left", "right").collect()
    raw = {r[1]: r[2] for r in rows}
    for r in out:
        assert len(r["features"]) == 8
        assert r["features"][4:] == [1.0 if v > 0 else 0.0 for v in raw[r["row_id"]]]


def test_kmeans_reaches_a_lloyd_fixed_point(spark):
    rng = np.random.default_rng(6)
    rows = []
    for name, n in (("hot", 400), ("cold", 40)):
        for i in range(n):
            centre = [(0, 0), (6, 0), (0, 6)][i % 3]
            rows.append((name, len(rows), [centre[0] + rng.normal(), centre[1] + rng.normal()], 0))
    out = S.kmeans_clusters(_frame(spark, rows), k=3, seed=4, max_iter=50, tol=0.0).collect()
    assert len(out) == len(rows)
    for name in ("hot", "cold"):
        mine = [r for r in out if r["dataset"] == name]
        x = np.array([r["features"] for r in mine])
        lab = np.array([r["cluster"] for r in mine])
        means = {c: x[lab == c].mean(0) for c in set(lab)}
        for xi, li in zip(x, lab):
            d = {c: ((xi - m) ** 2).sum() for c, m in means.items()}
            assert d[li] <= min(d.values()) + 1e-9
        assert len(means) == 3
