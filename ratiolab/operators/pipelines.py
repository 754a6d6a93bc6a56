"""Pipeline specs of the search space, fitted and scored as Spark jobs.

A spec is a list of ``(component, params)`` steps named as in the search
space: any steps that make features, then one classifier.  A step may join
branches, which are specs themselves, and a classifier within a spec puts
its predictions in front of the features.  Every step
is keyed by group (a dataset or a search cell), so one spec is fitted for
all groups in one plan: each transformer is fitted on the training rows
(one small model row per group) and applied to both the training and the
test rows; the classifier is fitted on the transformed training rows and
predicts both sides, so train and test scores come from one fit.

All classifiers but the neural network are fitted for all groups at once;
the network is an MLlib estimator fitted per group.
"""

from __future__ import annotations

import ast
import json

import numpy as np
from pyspark.errors import ArithmeticException, IllegalArgumentException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratiolab.operators import classifiers as C
from ratiolab.operators import decompose as D
from ratiolab.operators import encoders as E
from ratiolab.operators import forests, linear, neighbours
from ratiolab.operators import model_selection as M
from ratiolab.operators import transforms as X
from ratiolab.operators.guards import broadcast_if_small

# Classifiers of the search space by the method that fits them.
TREES = {
    "DecisionTreeClassifier": "decision_tree",
    "RandomForestClassifier": "random_forest",
    "ExtraTreesClassifier": "extra_trees",
    "GradientBoostingClassifier": "gradient_boosting",
    "XGBClassifier": "boosted_subsampled",
}
LINEAR = {"LogisticRegression": "logistic_regression", "LinearSVC": "linear_svc", "SGDClassifier": "elastic_net"}
FITTED_CLASSIFIERS = {**TREES, **LINEAR, "MLPClassifier": "mlp", "KNeighborsClassifier": "knn"}
NB_CLASSIFIERS = ("GaussianNB", "BernoulliNB", "MultinomialNB")
CLASSIFIERS = (*NB_CLASSIFIERS, *FITTED_CLASSIFIERS)


def _setting(text: str):
    """A listed setting: its JSON value, or the text itself when it is not JSON."""
    try:
        return json.loads(text)
    except ValueError:
        return text


class SpecError(ValueError):
    """A spec that names a component or setting the search space does not offer, or that cannot be run."""


# What a step raises when it can't be fitted on its input; a lost executor or a full disk is none of these.
FITTING_ERRORS = (SpecError, C.FitError, IllegalArgumentException, ArithmeticException, np.linalg.LinAlgError)


def _branches(specs: tuple, train: DataFrame, test: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides with the features of all branches, one after the other."""
    sides = []
    for i, spec in enumerate(specs):
        for side, df in enumerate(_apply_steps(spec, train, test, keys)):
            if i == 0:
                sides.append(df)
            else:
                more = df.select(*keys, "row_id", F.col("features").alias("__more")).dropDuplicates([*keys, "row_id"])
                joined = sides[side].join(more, [*keys, "row_id"])
                sides[side] = joined.select(*[F.concat("features", "__more").alias(c) if c == "features" else c for c in df.columns])
    return tuple(sides)


def _stack(name: str, p: dict, train: DataFrame, test: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides with the prediction and the class probabilities of a classifier in front of the features."""
    codes = broadcast_if_small(train.groupBy(*keys).agg((F.max("label") + 1).alias("n_classes")))
    out = []
    for side in (train, test):
        found = classify(name, p, train, side.join(codes, keys), keys)
        first = F.concat(F.array(F.col("prediction").cast("double")), F.coalesce("probability", F.array().cast("array<double>")), "features")
        out.append(found.select(*[first.alias(c) if c == "features" else c for c in side.columns]))
    return tuple(out)


def _with_positions(df: DataFrame) -> DataFrame:
    """The rows of groups that still have features: selectors may drop all of a group's positions."""
    return df.filter(F.size("features") > 0)


def _apply_steps(steps: list[tuple[str, dict]], train: DataFrame, test: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides after all steps, each fitted on what the one before made of the training rows.

    Groups without any position left can't be fitted further; their rows end there.
    """
    for i, (name, params) in enumerate(steps):
        if i:
            train, test = _with_positions(train), _with_positions(test)
        train, test = _fit_apply(name, params, train, test, keys)
        # Each step reads the training rows twice (fit and apply); checkpointing
        # to the session's checkpoint folder keeps the plan from doubling per step.
        train, test = train.checkpoint(), test.checkpoint()
    return train, test


def _fit_apply(name: str, p: dict, train: DataFrame, test: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Fit step ``name`` on ``train`` and apply it to both sides."""
    if name == "CombineDFs":
        return _branches(p["branches"], train, test, keys)
    if name in CLASSIFIERS:
        return _stack(name, p, train, test, keys)
    if name == "Binarizer":
        t = float(p.get("threshold", 0.0))
        return X.binarize(train, t), X.binarize(test, t)
    if name == "Normalizer":
        n = p.get("norm", "l2")
        return X.normalize(train, n), X.normalize(test, n)
    if name == "ZeroCount":
        return X.zero_count(train), X.zero_count(test)
    if name == "PolynomialFeatures":
        io, degree = bool(p.get("interaction_only", False)), int(p.get("degree", 2))
        return X.polynomial(train, interaction_only=io, degree=degree), X.polynomial(test, interaction_only=io, degree=degree)
    if name in ("MaxAbsScaler", "MinMaxScaler", "StandardScaler"):
        fn = {"MaxAbsScaler": X.max_abs_scale, "MinMaxScaler": X.min_max_scale, "StandardScaler": X.standard_scale}[name]
        stats = X.fit_moments(train, keys).persist()
        return fn(train, keys, stats), fn(test, keys, stats)
    if name == "RobustScaler":
        stats = X.fit_robust(train, keys).persist()
        return X.robust_scale(train, keys, stats), X.robust_scale(test, keys, stats)
    kept = None
    if name == "VarianceThreshold":
        kept = X.fit_variance_threshold(train, keys, float(p.get("threshold", 0.0)))
    elif name == "SelectPercentile":
        kept = X.fit_select_percentile(train, keys, float(p.get("percentile", 10)))
    elif name == "SelectFwe":
        kept = X.fit_select_fwe(train, keys, float(p.get("alpha", 0.05)))
    elif name == "SelectFromModel":
        kept = M.fit_select_from_model(train, keys, float(p.get("threshold", "mean")) if "threshold" in p else "mean")
    elif name == "RFE":
        kept = M.fit_rfe(train, keys, step=float(p.get("step", 0.2)))
    if kept is not None:
        kept = kept.persist()
        return X.select_positions(train, kept, keys), X.select_positions(test, kept, keys)
    if name == "RBFSampler":
        model = X.fit_rbf(train, keys, float(p.get("gamma", 1.0))).persist()
        return X.rbf_features(train, keys, stats=model), X.rbf_features(test, keys, stats=model)
    if name == "PCA":
        model = D.fit_pca(train, keys).persist()
        return D.pca(train, keys, model=model), D.pca(test, keys, model=model)
    if name == "FastICA":
        model = D.fit_ica(train, keys, tol=float(p.get("tol", 1e-4))).persist()
        return D.ica(train, keys, model=model), D.ica(test, keys, model=model)
    if name == "FeatureAgglomeration":
        try:
            model = D.fit_agglomerate(train, keys, linkage=p.get("linkage", "ward"), affinity=p.get("affinity", "euclidean")).persist()
        except ValueError as exc:  # settings that exclude each other
            raise SpecError(str(exc)) from None
        return D.agglomerate_features(train, keys, model=model), D.agglomerate_features(test, keys, model=model)
    if name == "Nystroem":
        gamma = p.get("gamma")
        model = E.fit_nystroem(train, keys, p.get("kernel", "rbf"), None if gamma is None else float(gamma), int(p.get("n_components", 100))).persist()
        return E.nystroem(train, keys, model=model), E.nystroem(test, keys, model=model)
    if name == "OneHotEncoder":
        model = E.fit_one_hot(train, keys, int(p.get("threshold", 10)), p.get("minimum_fraction")).persist()
        return E.one_hot(train, keys, model=model), E.one_hot(test, keys, model=model)
    raise SpecError(f"no transformer {name!r}")


def check_spec(spec: list[tuple[str, dict]], space: DataFrame) -> None:
    """Raise ``SpecError`` unless every step is a search-space component and every setting one of its listed values."""
    if not spec or spec[-1][0] not in (*NB_CLASSIFIERS, *FITTED_CLASSIFIERS):
        raise SpecError("a spec ends with a classifier")
    names = sorted({name for name, _ in spec})
    offered = space_options(space.filter(F.col("component").isin(*names)))
    for name, params in spec:
        if name not in offered:
            raise SpecError(f"{name} is not in the search space")
        for k, v in params.items():
            if k in offered[name] and v not in offered[name][k]:
                raise SpecError(f"{name}__{k}={v!r} is not in the search space")


def classify(name: str, p: dict, train: DataFrame, test: DataFrame, keys: list[str]) -> DataFrame:
    """``test`` with ``prediction``, ``probability`` and ``error``; settings that a classifier lacks raise ``SpecError``."""
    n_classes = F.col("n_classes") if "n_classes" in test.columns else None
    try:
        if name == "GaussianNB":
            found = C.predict_gaussian_nb(test, C.fit_gaussian_nb(train, keys), keys, n_classes)
        elif name == "BernoulliNB":
            found = C.predict_bernoulli_nb(test, C.fit_bernoulli_nb(train, keys, float(p.get("alpha", 1.0)), bool(p.get("fit_prior", True))), keys, n_classes=n_classes)
        elif name == "MultinomialNB":
            found = C.predict_multinomial_nb(test, C.fit_multinomial_nb(train, keys, float(p.get("alpha", 1.0)), bool(p.get("fit_prior", True))), keys, n_classes)
        elif name in TREES:
            found = forests.fit_predict(TREES[name], train, test, keys, p)
        elif name in LINEAR:
            found = linear.fit_predict(LINEAR[name], train, test, keys, p)
        elif name == "KNeighborsClassifier":
            found = neighbours.fit_predict(train, test, keys, p)
        else:
            found = C.fit_predict_mllib(FITTED_CLASSIFIERS[name], train, test, keys, p)
    except forests.SettingError as exc:
        raise SpecError(str(exc)) from None
    if "error" in found.columns:
        return found
    return found.withColumn("error", F.when(F.col("prediction").isNull(), "no training rows"))


def fit_predict(spec: list[tuple[str, dict]], train: DataFrame, test: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Fitted transformer chain on both sides, then the classifier's predictions for (train, test).

    Rows carry ``keys``, ``row_id``, ``features`` and ``label``; predictions
    carry ``keys``, ``row_id``, ``label``, ``prediction`` and ``error``.
    """
    def sides(train: DataFrame, test: DataFrame) -> DataFrame:
        return train.withColumn("__side", F.lit("train")).unionByName(test.withColumn("__side", F.lit("test")))

    given = sides(train, test)
    if spec[:-1]:
        train, test = (_with_positions(side) for side in _apply_steps(spec[:-1], train, test, keys))
    name, p = spec[-1]
    both = sides(train, test)
    out_cols = [*keys, "row_id", "label", "prediction", "error", "__side"]
    pred = classify(name, p, train, both, keys)
    pred = pred.select(*out_cols)
    if spec[:-1]:
        ended = given.join(both.select(*keys).distinct(), keys, "left_anti")
        ended = ended.withColumn("prediction", F.lit(None).cast("int")).withColumn("error", F.lit("the steps leave nothing to fit the classifier on"))
        pred = pred.unionByName(ended.select(*out_cols))
    return pred.filter(F.col("__side") == "train").drop("__side"), pred.filter(F.col("__side") == "test").drop("__side")


def spec_text(spec: list[tuple[str, dict]]) -> str:
    """The spec as a nested call expression, innermost step first, as the study logs pipelines."""
    expr = "input_matrix"
    for name, params in spec:
        if name == "CombineDFs":
            expr = f"CombineDFs({', '.join(spec_text(branch) for branch in params['branches'])})"
            continue
        args = "".join(f", {name}__{k}={v!r}" for k, v in params.items())
        expr = f"{name}({expr}{args})"
    return expr


# Random search.

# Everything that can be fitted is drawn by default.
TRANSFORMERS = (
    "Binarizer", "Normalizer", "ZeroCount", "PolynomialFeatures", "MaxAbsScaler", "MinMaxScaler", "StandardScaler", "RobustScaler",
    "VarianceThreshold", "SelectPercentile", "SelectFwe", "SelectFromModel", "RFE", "RBFSampler", "PCA", "FastICA", "FeatureAgglomeration",
    "Nystroem", "OneHotEncoder",
)


def space_options(space: DataFrame) -> dict[str, dict[str, list]]:
    """The search space as {component: {param: [values]}} (a fixed table of a few hundred rows).

    Rows without a component are skipped, and so are settings without a value.
    """
    out: dict[str, dict[str, list]] = {}
    for r in space.select("component", "param", "value").distinct().collect():
        if r["component"] is None:
            continue
        per = out.setdefault(r["component"], {})
        if r["param"] is not None and r["value"] is not None:
            values = per.setdefault(r["param"], [])
            v = _setting(r["value"])
            if v not in values:
                values.append(v)
    return out


def draw_specs(options: dict[str, dict[str, list]], n: int, max_depth: int = 3, seed: int = 42,
               classifiers: tuple = CLASSIFIERS, transformers: tuple = TRANSFORMERS) -> list[list[tuple[str, dict]]]:
    """``n`` distinct random specs: up to ``max_depth - 1`` transformers, then a classifier, each setting drawn from its listed values."""
    import random

    rng = random.Random(seed)
    clfs = sorted(c for c in classifiers if c in options)
    trs = sorted(t for t in transformers if t in options)
    if not clfs:
        return []
    specs, seen = [], set()
    for _ in range(n * 20):
        if len(specs) == n:
            break
        depth = rng.randint(1, max(1, max_depth))
        steps = [rng.choice(trs) for _ in range(depth - 1)] if trs else []
        steps.append(rng.choice(clfs))
        spec = [(name, {k: rng.choice(sorted(v, key=repr)) for k, v in sorted(options[name].items())}) for name in steps]
        text = spec_text(spec)
        if text not in seen:
            seen.add(text)
            specs.append(spec)
    return specs


def inner_split(train: DataFrame, keys: list[str], k: int = 5, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(inner training rows, inner test rows) of a seeded stratified k-fold split, with the fold added to the keys as ``inner``.

    Each row is copied into the k - 1 training sets it belongs to, so all
    folds of every group are fitted together in one plan.
    """
    from ratiolab.operators.sampling import stratified_folds

    folded = stratified_folds(train, k=k, seed=seed, group=keys)
    fit = folded.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("inner")).filter(F.col("inner") != F.col("fold")).drop("fold")
    held = folded.withColumn("inner", F.col("fold")).drop("fold")
    return fit, held


def cross_validate(spec: list[tuple[str, dict]], fit: DataFrame, held: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: the mean macro F1 of ``spec`` over the inner folds; groups whose fit failed score -inf.

    The result is checkpointed, so a spec that cannot be fitted at all is
    caught here and scores -inf in every group.
    """
    from ratiolab.operators.metrics import f1_macro

    fold_keys = [*keys, "inner"]
    try:
        _, pred = fit_predict(spec, fit, held, fold_keys)
        ok = pred.filter(F.col("error").isNull())
        per = f1_macro(ok, fold_keys)
        bad = pred.filter(F.col("error").isNotNull()).select(*keys).distinct()
        score = per.groupBy(*keys).agg(F.avg("f1_macro").alias("internal_cv_score")).join(bad, keys, "left_anti")
        failed = bad.select(*keys, F.lit(float("-inf")).alias("internal_cv_score"))
        return score.unionByName(failed).checkpoint()
    except FITTING_ERRORS:  # a spec that cannot be built or fitted is a failed candidate of every group
        return held.select(*keys).distinct().select(*keys, F.lit(float("-inf")).alias("internal_cv_score"))


def random_search(train: DataFrame, space: DataFrame, keys: list[str], n_candidates: int = 8, max_depth: int = 3, k: int = 5, seed: int = 42,
                  classifiers: tuple = CLASSIFIERS, transformers: tuple = TRANSFORMERS, parallelism: int = 4) -> DataFrame:
    """Every drawn candidate's inner cross-validated score per group: (keys, cand, pipeline, internal_cv_score).

    Candidates are evaluated concurrently (each a batched job over all
    groups and folds); the inner split is checkpointed once and shared.
    """
    from concurrent.futures import ThreadPoolExecutor

    specs = draw_specs(space_options(space), n_candidates, max_depth, seed, classifiers, transformers)
    fit, held = inner_split(train, keys, k, seed)
    fit, held = fit.checkpoint(), held.checkpoint()

    def one(i):
        return cross_validate(specs[i], fit, held, keys).select(*keys, F.lit(i).alias("cand"), F.lit(spec_text(specs[i])).alias("pipeline"), "internal_cv_score")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(one, range(len(specs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def best_candidates(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the candidate of highest inner score (ties to the earlier candidate) and the number evaluated."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.col("internal_cv_score").desc_nulls_last(), "cand")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return scored.withColumn("pipelines_explored", n).withColumn("__r", F.row_number().over(w)).filter("__r = 1").drop("__r")


# Refits of stored winners.


def _steps(node: ast.expr) -> list[tuple[str, dict]]:
    """The steps of an expression over ``input_matrix``; a step that joins branches holds their steps."""
    if isinstance(node, ast.Name) and node.id == "input_matrix":
        return []
    if not (isinstance(node, ast.Call) and isinstance(node.func, ast.Name)):
        raise SpecError("a pipeline is made of calls over input_matrix")
    name = node.func.id
    if name == "CombineDFs":
        return [(name, {"branches": tuple(_steps(arg) for arg in node.args)})]
    if len(node.args) != 1:
        raise SpecError(f"{name} takes one input")
    try:
        params = {kw.arg.split("__", 1)[-1]: ast.literal_eval(kw.value) for kw in node.keywords}
    except ValueError:
        raise SpecError(f"{name} has a setting that is not a literal") from None
    return [*_steps(node.args[0]), (name, params)]


def parse_pipeline(text: str) -> list[tuple[str, dict]]:
    """A logged call expression as a spec, innermost step first.

    Expressions are Python call syntax, so Python's own ``ast`` reads them.
    """
    try:
        spec = _steps(ast.parse(text, mode="eval").body)
    except SyntaxError as exc:
        raise SpecError(f"unreadable pipeline: {exc.msg}") from None
    if not spec or spec[-1][0] not in CLASSIFIERS:
        raise SpecError("a pipeline ends with a classifier")
    return spec


def refit_cells(cells: DataFrame, folded: DataFrame, keys: list[str], parallelism: int = 4) -> DataFrame:
    """Refit each cell's winner on its whole training fold and score it (macro F1) on its test fold.

    ``cells`` holds ``keys`` (including ``dataset`` and ``cv_iter``) and
    ``fitted_pipeline``; ``folded`` holds each dataset's rows with their
    ``fold``.  Cells sharing a winner are refitted together in one plan,
    one plan per distinct winner (concurrently); ``refit_time`` is that
    plan's wall time.  Winners that cannot be read or fitted get a null
    score and an ``error``.
    """
    import time
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    from ratiolab.operators.metrics import f1_macro

    cells = cells.select(*keys, "fitted_pipeline").filter(F.col("fitted_pipeline").isNotNull()).distinct().checkpoint()
    winners = [r["fitted_pipeline"] for r in cells.select("fitted_pipeline").distinct().collect()]

    def one(text):
        mine = cells.filter(F.col("fitted_pipeline") == F.lit(text)).drop("fitted_pipeline")
        t0 = time.perf_counter()
        try:
            spec = parse_pipeline(text)
            rows = folded.join(F.broadcast(mine), "dataset")
            train = rows.filter(F.col("fold") != F.col("cv_iter")).drop("fold")
            test = rows.filter(F.col("fold") == F.col("cv_iter")).drop("fold")
            _, pred = fit_predict(spec, train, test, keys)
            bad = pred.filter(F.col("error").isNotNull()).groupBy(*keys).agg(F.max("error").alias("error"))
            score = f1_macro(pred.filter(F.col("error").isNull()), keys).select(*keys, F.col("f1_macro").alias("score_refitted"))
            out = mine.join(score, keys, "left").join(bad, keys, "left").withColumn("fitted_pipeline", F.lit(text)).checkpoint()
            return out.withColumn("refit_time", F.lit(time.perf_counter() - t0))
        except FITTING_ERRORS as exc:  # an unreadable or unfittable winner is reported on its cells
            msg = f"{type(exc).__name__}: {str(exc).splitlines()[0][:300] if str(exc) else ''}"
            return mine.select(*keys, F.lit(None).cast("double").alias("score_refitted"), F.lit(msg).alias("error"),
                               F.lit(text).alias("fitted_pipeline"), F.lit(None).cast("double").alias("refit_time"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(one, winners))
    cols = [*keys, "fitted_pipeline", "score_refitted", "refit_time", "error"]
    if not parts:
        empty = StructType([*[cells.schema[k] for k in keys], StructField("fitted_pipeline", StringType()), StructField("score_refitted", DoubleType()),
                            StructField("refit_time", DoubleType()), StructField("error", StringType())])
        return cells.sparkSession.createDataFrame([], empty)
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out
