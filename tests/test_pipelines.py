"""Pipeline specs: checks against the search space, step-by-step equality and the fit-and-score job."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratiolab.operators import pipelines as PL
from ratiolab.plans import experiment as EX

SCHEMA = "dataset string, row_id long, features array<double>, label int"
SPACE = "position int, component string, param string, value string"


def _space(spark):
    return spark.createDataFrame(
        [(0, "GaussianNB", None, None), (1, "StandardScaler", None, None), (2, "SelectPercentile", "percentile", "50"),
         (2, "SelectPercentile", "percentile", "10"), (2, "SelectPercentile", "percentile", "10"), (3, "KNeighborsClassifier", "n_neighbors", "5"),
         # made-up damaged rows: a setting without a value and a row without a component
         (1, "StandardScaler", "with_mean", None), (4, None, None, None)], SPACE)


def test_spec_text_nests_steps():
    spec = [("StandardScaler", {}), ("SelectPercentile", {"percentile": 50}), ("GaussianNB", {})]
    assert PL.spec_text(spec) == "GaussianNB(SelectPercentile(StandardScaler(input_matrix), SelectPercentile__percentile=50))"


def test_check_spec(spark):
    space = _space(spark)
    PL.check_spec([("StandardScaler", {}), ("SelectPercentile", {"percentile": 50}), ("GaussianNB", {})], space)
    with pytest.raises(PL.SpecError):
        PL.check_spec([("SelectPercentile", {"percentile": 33}), ("GaussianNB", {})], space)
    with pytest.raises(PL.SpecError):
        PL.check_spec([("PCA", {}), ("GaussianNB", {})], space)
    with pytest.raises(PL.SpecError):
        PL.check_spec([("StandardScaler", {})], space)
    PL.check_spec([("KNeighborsClassifier", {"n_neighbors": 5})], space)
    with pytest.raises(PL.SpecError):
        PL.check_spec([("KNeighborsClassifier", {"n_neighbors": 6})], space)


def _rows():
    rng = np.random.default_rng(12)
    rows = []
    for g, n in (("big", 200), ("small", 30)):
        for i in range(n):
            lab = i % 3
            rows.append((g, len(rows), [lab + rng.normal(0, 0.5), rng.normal(0, 4), lab * 2.0 + rng.normal()], lab))
    return rows


def test_fit_and_score_job(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = EX.fit_and_score(spark, folder).collect()
    assert out
    for r in out:
        assert r["error"] is None
        assert 0.0 <= r["test_score"] <= 1.0 and 0.0 <= r["train_score"] <= 1.0
        assert r["train_size"] >= 1 and r["fit_time"] >= 0
    with pytest.raises(PL.SpecError):
        EX.fit_and_score(spark, folder, spec=[("KNeighborsClassifier", {"n_neighbors": 6})])


def test_draw_specs_are_seeded_distinct_and_listed(spark):
    options = PL.space_options(_space(spark))
    a = PL.draw_specs(options, 4, max_depth=3, seed=3, transformers=("StandardScaler", "SelectPercentile"))
    assert a == PL.draw_specs(options, 4, max_depth=3, seed=3, transformers=("StandardScaler", "SelectPercentile"))
    assert len({PL.spec_text(s) for s in a}) == len(a)
    for spec in a:
        PL.check_spec(spec, _space(spark))
        assert spec[-1][0] in ("GaussianNB", "KNeighborsClassifier") and len(spec) <= 3


def test_parse_pipeline_reads_logged_chains():
    text = ("GaussianNB(SelectPercentile(StandardScaler(input_matrix), SelectPercentile__percentile=50))")
    assert PL.parse_pipeline(text) == [("StandardScaler", {}), ("SelectPercentile", {"percentile": 50}), ("GaussianNB", {})]
    assert PL.parse_pipeline(PL.spec_text([("Normalizer", {"norm": "l1"}), ("LogisticRegression", {"penalty": "l2", "C": 0.01})])) == [
        ("Normalizer", {"norm": "l1"}), ("LogisticRegression", {"penalty": "l2", "C": 0.01})]
    joined = "KNeighborsClassifier(CombineDFs(RobustScaler(input_matrix), input_matrix), KNeighborsClassifier__n_neighbors=1)"
    assert PL.parse_pipeline(joined) == [("CombineDFs", {"branches": ([("RobustScaler", {})], [])}), ("KNeighborsClassifier", {"n_neighbors": 1})]
    assert PL.spec_text(PL.parse_pipeline(joined)) == joined
    for bad in ("RobustScaler(input_matrix)", "input_matrix", "GaussianNB(other_matrix)", "GaussianNB(input_matrix"):
        with pytest.raises(PL.SpecError):
            PL.parse_pipeline(bad)


def test_winners_that_cannot_be_fitted_are_reported_on_their_cells(spark):
    rows = [(d, i, [float(i % 2) if d == "told" else 1.0, 1.0], i % 2, i // 2 % 5) for d in ("told", "alike") for i in range(40)]
    folded = spark.createDataFrame(rows, "dataset string, row_id long, features array<double>, label int, fold int")
    apart = "GaussianNB(FeatureAgglomeration(input_matrix, FeatureAgglomeration__linkage='ward', FeatureAgglomeration__affinity='cosine'))"
    empty = "GaussianNB(StandardScaler(VarianceThreshold(input_matrix, VarianceThreshold__threshold=0.1)))"
    cells = spark.createDataFrame([("told", 0, apart), ("told", 1, empty), ("alike", 1, empty)], "dataset string, cv_iter int, fitted_pipeline string")
    out = {(r["dataset"], r["cv_iter"]): r for r in PL.refit_cells(cells, folded, ["dataset", "cv_iter"]).collect()}
    assert "ward" in out["told", 0]["error"] and out["told", 1]["score_refitted"] == 1 and out["told", 1]["error"] is None
    assert out["alike", 1]["score_refitted"] is None and "nothing to fit" in out["alike", 1]["error"]


def test_branches_and_inner_classifiers_make_features(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    train, test = df.filter("row_id % 4 != 0"), df.filter("row_id % 4 = 0")
    for side in PL._apply_steps(PL.parse_pipeline("GaussianNB(CombineDFs(Binarizer(input_matrix, Binarizer__threshold=0.5), GaussianNB(input_matrix)))")[:-1], train, test, ["dataset"]):
        for r in side.join(df.select("row_id", F.col("features").alias("x")), "row_id").collect():
            cut, stacked = r["features"][:3], r["features"][3:]
            assert cut == [float(v > 0.5) for v in r["x"]] and stacked[4:] == r["x"]
            assert stacked[0] == float(np.argmax(stacked[1:4])) and sum(stacked[1:4]) == pytest.approx(1)


@pytest.mark.parametrize("interaction_only", [False, True])
@pytest.mark.parametrize("degree", [2, 3, 4])
def test_polynomial_features_of_every_degree(spark, degree, interaction_only):
    from itertools import combinations, combinations_with_replacement

    choose = combinations if interaction_only else combinations_with_replacement
    values = {0: [2.0, 3.0, 5.0, 7.0], 1: [1.5], 2: []}
    df = spark.createDataFrame([("a", i, v, 0) for i, v in values.items()], SCHEMA)
    train, test = PL._fit_apply("PolynomialFeatures", {"degree": degree, "interaction_only": interaction_only}, df, df, ["dataset"])
    want = {i: [float(np.prod(c)) for n in range(1, degree + 1) for c in choose(v, n)] for i, v in values.items()}
    for side in (train, test):
        assert {r["row_id"]: r["features"] for r in side.collect()} == want


def test_ica_gets_the_listed_tolerance(monkeypatch):
    seen = []

    def fit_ica(train, keys, tol):
        seen.append(tol)
        raise PL.SpecError("seen")

    monkeypatch.setattr(PL.D, "fit_ica", fit_ica)
    for tol in (0.0, 0.5):
        with pytest.raises(PL.SpecError, match="seen"):
            PL._fit_apply("FastICA", {"tol": tol}, None, None, ["dataset"])
    assert seen == [0.0, 0.5]


def test_random_search_reads_all_rows_and_draws_every_classifier(spark, monkeypatch):
    rows = spark.createDataFrame(_rows(), SCHEMA)
    seen = []

    def search(train, *args):
        seen.append(train.count())
        return train.selectExpr("dataset", "0 cand", "'' pipeline", "1D internal_cv_score").distinct()

    monkeypatch.setattr(EX, "imputed_rows", lambda spark, folder: rows)
    monkeypatch.setattr(EX.T, "read_table", lambda spark, folder, name: None)
    with monkeypatch.context() as m:
        m.setattr(PL, "random_search", search)
        EX.random_search(spark, "").collect()
    held_out = EX.S.stratified_folds(rows, k=5, seed=42).filter("fold = 0").count()
    assert seen == [rows.count() - held_out]
    assert {spec[-1][0] for spec in PL.draw_specs({name: {} for name in PL.CLASSIFIERS}, 50)} == {*PL.CLASSIFIERS}
