"""Quantiles of feature positions against NumPy, also where chunks of rows are small."""

import numpy as np
import pytest

from ratiolab.operators.quantiles import position_quantiles


@pytest.mark.parametrize("held_values", [50, 1_000_000])
def test_quantiles_of_every_position(spark, held_values):
    rng = np.random.default_rng(5)
    rows = [(group, [None if rng.random() < 0.1 else float(v) for v in (rng.normal(), rng.integers(3), -1e300 * rng.random())] + [None]) for group in ["a"] * 900 + ["b"] * 2 + [None] * 31]
    df = spark.createDataFrame(rows, "g string, features array<double>").repartition(5)
    probs = [0.0, 0.25, 0.5, 1.0]
    found = {(r["g"], r["pos"]): r for r in position_quantiles(df, ["g"], probs, points=8, held_values=held_values).collect()}
    for group in ("a", "b", None):
        for pos in range(4):
            values = [x[pos] for g, x in rows if g == group and x[pos] is not None]
            assert ((group, pos) in found) == bool(values)
            if values:
                assert found[group, pos]["n"] == len(values)
                assert found[group, pos]["quantiles"] == pytest.approx(np.quantile(values, probs), rel=1e-12)
