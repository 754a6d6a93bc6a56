"""Sampling jobs checked against their laws with pandas over the whole result."""

import math

import pytest
from ratiolab.operators import sampling as S
from ratiolab.plans import prepare as P
from tests._compare import scale_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return scale_dir(request.param)


@pytest.fixture(scope="module")
def clean(spark, folder):
    return P.clean_rows(spark, folder).select("row_id", "dataset", "label").toPandas()


def test_stratified_folds_laws(spark, folder, clean):
    folds = P.stratified_folds(spark, folder).toPandas()
    assert sorted(folds.row_id) == sorted(clean.row_id)
    assert folds.fold.between(0, 4).all()
    for _, g in folds.groupby(["dataset", "label"]):
        counts = g.fold.value_counts().reindex(range(5), fill_value=0)
        assert counts.max() - counts.min() <= 1
    again = spark.createDataFrame(folds).repartition(3)
    assert again.count() == len(folds)
    other = P.stratified_folds(spark, folder, seed=7).toPandas()
    assert sorted(other.row_id) == sorted(folds.row_id)


def test_stratified_folds_ignore_partitioning(spark, folder):
    a = P.stratified_folds(spark, folder).toPandas().sort_values("row_id").reset_index(drop=True)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = P.stratified_folds(spark, folder).toPandas().sort_values("row_id").reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert (a.fold.values == b.fold.values).all()


def test_sample_stratified_quotas(spark, folder, clean):
    got = P.sample_stratified(spark, folder, 0.1).toPandas()
    assert got.row_id.is_unique
    assert set(got.row_id) <= set(clean.row_id)
    for ds, g in clean.groupby("dataset"):
        n = len(g)
        m = max(1, math.floor(0.1 * n))
        c = g.label.value_counts().sort_index()
        exact = {lab: m * v / n for lab, v in c.items()}
        quota = {lab: math.floor(e) for lab, e in exact.items()}
        left = m - sum(quota.values())
        for lab in sorted(exact, key=lambda lab: (-(exact[lab] - quota[lab]), lab))[:left]:
            quota[lab] += 1
        want = {lab: q for lab, q in quota.items() if q > 0}
        assert got[got.dataset == ds].label.value_counts().to_dict() == want


def test_oversample_balances_classes(spark, folder, clean):
    got = P.oversample(spark, folder).toPandas()
    assert not got.duplicated(["row_id", "copy"]).any()
    for ds, g in clean.groupby("dataset"):
        top = g.label.value_counts().max()
        out = got[got.dataset == ds]
        assert (out.label.value_counts() == top).all()
        for lab, rows in g.groupby("label"):
            c = len(rows)
            extra = set(sorted(rows.row_id)[: top % c])
            copies = out[out.label == lab].groupby("row_id").copy.max()
            for rid, k in copies.items():
                assert k == top // c + (1 if rid in extra else 0)


def test_nested_samples_laws(spark, folder):
    sizes = P.translate_train_sizes(spark, folder).toPandas()
    samples = P.nested_samples(spark, folder).toPandas()
    if samples.empty:
        pytest.skip("no valid requests at this scale")
    assert not samples.duplicated().any()
    for (req, k), g in samples.groupby(["request_id", "cv_iter"]):
        s = sizes[sizes.request_id == req].sort_values("train_size")
        previous = set()
        for _, row in s.iterrows():
            rows = set(g[g.sampling_ratio == row.sampling_ratio].row_id)
            assert previous <= rows
            assert len(rows) <= row.train_size
            previous = rows


@pytest.fixture
def folded(spark):
    """Made-up rows of two requests, with three and two folds; the first position tells the classes apart."""
    rows = [(r, cv, 7, i, i % cv, i // 6 % 2, [i // 6 % 2 * 90.0 + i % 5, 1.0 * (i % 3)]) for r, cv, n in ((1, 3, 90), (2, 2, 40)) for i in range(n)]
    return spark.createDataFrame(rows, "request_id long, cv int, seed int, row_id long, fold int, label int, features array<double>")


def test_samples_are_the_first_rows_of_the_shuffle(spark, folded):
    sizes = [(1, 0.1, 6), (1, 0.5, 30), (1, 1.0, 60), (1, 2.0, 99), (2, 0.05, 1)]
    found = S.sample_rows(folded, spark.createDataFrame(sizes, "request_id long, sampling_ratio double, train_size long")).toPandas()
    ranks = S.rank_training(folded).toPandas()
    for request, ratio, size in sizes:
        for fold, expected in ranks[(ranks.request_id == request) & (ranks.sample_rank <= size)].groupby("cv_iter"):
            held = found[(found.request_id == request) & (found.cv_iter == fold) & (found.sampling_ratio == ratio)]
            assert sorted(held.row_id) == sorted(expected.row_id) and set(held.train_size) == {size}
    assert len(found) == 3 * (6 + 30 + 60 + 60) + 2
