"""Folds by customer, and stretches of steady logging from streams in any order."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from ratiolab.plans import prepare
from ratiolab.streaming import experiments as X


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_folds_keep_customers_together_and_classes_even(spark, data_root, scale):
    rows = prepare.group_folds(spark, f"{data_root}/{scale}").collect()
    orders = spark.read.parquet(f"{data_root}/{scale}/orders.parquet").filter("o_orderstatus IS NOT NULL")
    assert len(rows) == orders.count()
    folds, classes, customers = defaultdict(set), Counter(), Counter()
    for r in rows:
        customers[r["o_custkey"] if r["o_custkey"] is not None else f"row {r['o_orderkey']}"] += 1
        folds[r["o_custkey"] if r["o_custkey"] is not None else f"row {r['o_orderkey']}"].add(r["fold"])
        classes[r["o_orderstatus"], r["fold"]] += 1
    assert all(len(f) == 1 for f in folds.values())
    most = max(customers.values())
    for label in {c for c, _ in classes}:
        n = sum(classes[label, f] for f in range(5))
        assert all(abs(classes[label, f] - n / 5) <= 2 * most for f in range(5))
    again = prepare.group_folds(spark, f"{data_root}/{scale}").collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))


def stretches(rows):
    out, runs = [], defaultdict(list)
    for r in rows:
        runs[r["run_id"], r["dataset"], r["max_time_mins"]].append(r)
    for key, mine in runs.items():
        parts = []
        for r in sorted(mine, key=lambda r: r["written_at"]):
            if not parts or r["written_at"] - parts[-1][-1]["written_at"] > dt.timedelta(minutes=20 * key[2]):
                parts.append([])
            parts[-1].append(r)
        for part in parts:
            cells = {(r["sampling_ratio"], r["cv_iter"]) for r in part}
            scored = {(r["sampling_ratio"], r["cv_iter"]) for r in part if r["score"] is not None and not math.isnan(r["score"])}
            out.append((*key, part[0]["written_at"], part[-1]["written_at"], len(cells), len(cells - scored)))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_the_stream_ends_with_the_stretches_of_the_whole_log(spark, data_root, scale):
    log = spark.read.parquet(f"{data_root}/{scale}/run_log.parquet")
    assert sorted(map(tuple, X.watch_experiments(spark, f"{data_root}/{scale}").collect())) == stretches(log.collect())


def test_late_rows_join_stretches_and_a_second_call_goes_on(spark, tmp_path):
    at = lambda *hm: dt.datetime(2024, 5, 1, *hm)
    schema = "run_id string, dataset string, max_time_mins int, sampling_ratio double, cv_iter int, score double, written_at timestamp"
    folder, output = tmp_path / "log", str(tmp_path / "out")

    def log(*rows):
        spark.createDataFrame([("r", "d", 5, 0.1, i, s, t) for i, s, t in rows], schema).coalesce(1).write.mode("append").parquet(str(folder / "run_log.parquet"))
        return sorted(tuple(r)[3:] for r in X.watch_experiments(spark, str(folder), output).collect())

    assert log((0, 0.5, at(10, 0)), (1, None, at(11, 40)), (2, 0.5, at(13, 21))) == [(at(10, 0), at(11, 40), 2, 1), (at(13, 21), at(13, 21), 1, 0)]
    assert log((1, 0.7, at(12, 30))) == [(at(10, 0), at(13, 21), 3, 0)]
