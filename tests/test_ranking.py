"""Exact quantiles and seeded ranks against brute force on small, odd inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratiolab.operators.ranking import exact_quantiles, seeded_hash, seeded_rank


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(4):
        n = [1, 2, 7, 500][g]
        vals = rng.normal(size=n).round(2 if g == 3 else 6)
        rows += [(f"g{g}", float(x)) for x in vals]
    rows += [("g3", None), ("only_null", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75]
    out = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, levels=4).collect()}
    assert "only_null" not in out
    for g in ["g0", "g1", "g2", "g3"]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for i, p in enumerate(probs):
            assert out[g][f"q{i}"] == pytest.approx(np.quantile(vals, p), abs=1e-12)
        assert out[g]["n"] == len(vals)


def test_median_example(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("a", 4.0), ("a", 10.0)], "g string, v double")
    assert exact_quantiles(df, ["g"], "v", [0.5]).collect()[0]["q0"] == 3.0


def test_seeded_rank_is_a_permutation_and_stable(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "row_id").withColumn("g", (F.col("row_id") % 3).cast("int"))
    h = seeded_hash(42, "test", "row_id")
    a = seeded_rank(df, ["g"], h, buckets=64)
    b = seeded_rank(df.repartition(7), ["g"], h, buckets=64)
    ra = {r["row_id"]: r["rank"] for r in a.collect()}
    rb = {r["row_id"]: r["rank"] for r in b.collect()}
    assert ra == rb
    for g in range(3):
        ranks = sorted(ra[i] for i in ra if i % 3 == g)
        assert ranks == list(range(1, 1001))
