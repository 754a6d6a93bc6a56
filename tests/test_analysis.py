"""The stacked analysis table against the individual reports."""

import os

import pytest

from ratiolab.operators import reports as R
from ratiolab.plans import analysis as A
from ratiolab.sources import tables as T


def test_to_long_keeps_keys_and_numeric_columns(spark):
    df = spark.createDataFrame([("a", 5, 0.1, 0.7, 3, "x"), ("b", 60, 1.0, None, 4, "y")],
                               "dataset string, max_time_mins int, sampling_ratio double, score double, n long, note string")
    rows = sorted(A.to_long("demo", df).collect(), key=lambda r: (r["dataset"], r["measure"]))
    assert [(r["dataset"], r["measure"], r["value"]) for r in rows] == [("a", "n", 3.0), ("a", "score", 0.7), ("b", "n", 4.0), ("b", "score", None)]
    assert all(r["report"] == "demo" and r["operator"] is None and r["run_id"] is None for r in rows)
    assert A.to_long("demo", df).columns == A.LONG_COLUMNS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_analysis_matches_mean_by_ratio(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = A.analyse_results(spark, folder).filter("report = 'mean_by_ratio' AND measure = 'mean_score_refitted'").collect()
    want = R.mean_by_ratio(T.run_log(spark, folder)).collect()
    assert len(got) == len(want)
    key = lambda r: (r["dataset"], r["max_time_mins"], r["sampling_ratio"])
    g = {key(r): r["value"] for r in got}
    for r in want:
        assert g[key(r)] == pytest.approx(r["mean_score_refitted"], nan_ok=True) if r["mean_score_refitted"] is not None else g[key(r)] is None
    names = {r["report"] for r in A.analyse_results(spark, folder).select("report").distinct().collect()}
    assert {"score_matrix", "best_ratio", "pooled_frequencies"} <= names
