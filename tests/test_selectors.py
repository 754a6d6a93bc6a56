"""Selectors and random features against NumPy on small made-up tables."""



import numpy as np
import pytest

from ratiolab.operators import transforms as X

SCHEMA = "dataset string, row_id long, features array<double>, label int"


def _rows():
    rng = np.random.default_rng(11)
    rows = []
    for i in range(90):
        lab = i % 3
        # position 0 follows the label, 1 is noise, 2 is constant, 3 weakly follows the label
        rows.append(("a", i, [lab * 2.0 + rng.normal(0, 0.3), rng.normal(), 1.0, lab * 0.2 + rng.normal()], lab))
    return rows


def _f_numpy(rows, pos):
    x = np.array([r[2][pos] for r in rows])
    y = np.array([r[3] for r in rows])
    groups = [x[y == c] for c in sorted(set(y))]
    n, k = len(x), len(groups)
    ssb = sum(len(g) * (g.mean() - x.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    return (ssb / (k - 1)) / (ssw / (n - k)) if ssw > 0 else None


def test_anova_f_matches_numpy(spark):
    rows = _rows()
    got = {r["pos"]: r["f"] for r in X.anova_f(spark.createDataFrame(rows, SCHEMA), ["dataset"]).collect()}
    for pos in (0, 1, 3):
        assert got[pos] == pytest.approx(_f_numpy(rows, pos), rel=1e-9)
    assert got[2] is None


def test_f_survival_known_values():
    # F(2, d2) has survival (1 + 2 f / d2) ** (-d2 / 2); F(d, d) at f = 1 has survival 0.5.
    f = np.array([0.5, 1.0, 3.0, 10.0])
    got = X._f_survival(f, np.full(4, 2.0), np.full(4, 7.0))
    assert got == pytest.approx((1 + 2 * f / 7.0) ** (-3.5), rel=1e-9)
    assert X._f_survival(np.array([1.0]), np.array([5.0]), np.array([5.0]))[0] == pytest.approx(0.5, rel=1e-9)


def test_select_percentile_and_fwe(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    top = X.select_percentile(df, ["dataset"], percentile=50.0).orderBy("row_id").collect()
    assert all(len(r["features"]) == 2 for r in top)
    assert top[0]["features"][0] == _rows()[0][2][0]
    fwe = X.select_fwe(df, ["dataset"], alpha=0.05).orderBy("row_id").collect()
    kept = len(fwe[0]["features"])
    assert 1 <= kept <= 2
    assert fwe[0]["features"][0] == _rows()[0][2][0]


def test_rbf_features_shape_and_kernel(spark):
    rows = _rows()
    out = X.rbf_features(spark.createDataFrame(rows, SCHEMA), ["dataset"], gamma=0.5, n_components=2000, seed=1).orderBy("row_id").collect()
    z = np.array([r["features"] for r in out])
    assert z.shape == (90, 2000)
    x = np.array([r[2] for r in rows])
    approx = z[:10] @ z[:10].T
    exact = np.exp(-0.5 * ((x[:10, None, :] - x[None, :10, :]) ** 2).sum(-1))
    assert np.abs(approx - exact).max() < 0.12
    again = X.rbf_features(spark.createDataFrame(rows, SCHEMA).repartition(3), ["dataset"], gamma=0.5, n_components=2000, seed=1).orderBy("row_id").collect()
    assert np.allclose(np.array([r["features"] for r in again]), z)

