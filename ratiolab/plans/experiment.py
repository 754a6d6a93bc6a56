"""Experiment jobs: learning curves, the batched pipeline search, reruns and failure fallbacks.

All jobs fold and sample the clean, imputed rows of each valid request
exactly as ``stratified_folds``, ``translate_train_sizes`` and
``nested_samples`` do, so a request always sees the same folds and samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.operators import experiment as E
from ratiolab.operators import prepare as P
from ratiolab.operators import reports as R
from ratiolab.operators import requests as Q
from ratiolab.operators import sampling as S
from ratiolab.operators.guards import broadcast_if_small
from ratiolab.plans.components import imputed_rows
from ratiolab.sources import tables as T

ERRORS = "struct<phase:string,error:string,message:string>"


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return Q.valid_requests(T.read_table(spark, folder, "job_requests"), T.read_table(spark, folder, "dataset_catalog"))


SPLIT = ["dataset", "cv", "random_state", "metric"]


def _prepared(spark: SparkSession, folder: str, requests: DataFrame, sizes: DataFrame | None = None):
    """(folded rows, sizes, metrics, cells) with the work that requests share done once.

    Requests with equal dataset, folds, seed and metric see the same folds and shuffles, so the one with the smallest id stands
    for all of them.  Its cells are named by sample size; ``cells`` maps every request's cells to them
    (``split_id``, ``train_size``).
    """
    rows = imputed_rows(spark, folder)
    sizes = sizes if sizes is not None else Q.translate_train_sizes(requests, rows)
    reqs = requests.join(sizes.select("request_id").distinct(), "request_id", "left_semi")
    metrics = Q.choose_metric(reqs, T.read_table(spark, folder, "labelled_rows")).select("request_id", F.coalesce("metric", F.lit("f1_macro")).alias("metric"))
    known = reqs.join(metrics, "request_id").select("request_id", *SPLIT)
    shared = known.groupBy(*SPLIT).agg(F.min("request_id").alias("split_id"))
    same = [known[c].eqNullSafe(shared[c]) for c in SPLIT]
    splits = known.join(F.broadcast(shared), same).select("request_id", "split_id").checkpoint()
    cells = sizes.join(F.broadcast(splits), "request_id").select("request_id", "split_id", "sampling_ratio", F.col("train_size").cast("long").alias("train_size")).checkpoint()
    own = splits.where("request_id = split_id").select("request_id")
    folded = S.fold_request_rows(S.request_rows(reqs.join(F.broadcast(own), "request_id", "left_semi"), rows)).checkpoint()
    sizes = cells.select(F.col("split_id").alias("request_id"), F.col("train_size").cast("double").alias("sampling_ratio"), "train_size").distinct()
    return folded, sizes, metrics, cells


def _by_size(df: DataFrame) -> DataFrame:
    """Results of shared cells, named for the join with ``cells``."""
    return df.withColumnsRenamed({"request_id": "split_id", "sampling_ratio": "train_size"}).withColumn("train_size", F.col("train_size").cast("long"))


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes learning curve of every valid request: one scored row per cell."""
    reqs = _requests(spark, folder)
    folded, sizes, metrics, cells = _prepared(spark, folder, reqs)
    curve = _by_size(E.gaussian_nb_learning_curve(folded, sizes, metrics).drop("train_sizes"))
    ds = reqs.select("request_id", "dataset", "max_time_mins")
    return curve.join(F.broadcast(cells), ["split_id", "train_size"]).join(F.broadcast(ds), "request_id").select(
        "request_id", "dataset", "max_time_mins", "sampling_ratio", "cv_iter", F.col("train_size").alias("train_sizes"), "score", "score_refitted", "train_score"
    )


def failure_fallback(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Predictions of every failed run-log cell: the training sample's first label, probability 0.1.

    Folds and shuffles are rebuilt per dataset with ``k`` folds and ``seed``.
    """
    runs = T.run_log(spark, folder)
    failed = runs.filter(F.col("errors").isNotNull()).select("run_id", "dataset", "max_time_mins", "sampling_ratio", "cv_iter").distinct()
    rows = P.clean_rows(T.read_table(spark, folder, "labelled_rows"))[0].select("row_id", "dataset", "label")
    rows = rows.join(failed.select("dataset").distinct(), "dataset", "left_semi")
    rows = rows.withColumn("request_id", F.col("dataset")).withColumn("cv", F.lit(k)).withColumn("seed", F.lit(seed))
    folded = S.fold_request_rows(rows)
    ranked = S.rank_training(folded)
    out = E.failure_fallback(failed, ranked, folded, ["dataset"])
    return out.select("run_id", "dataset", "max_time_mins", "sampling_ratio", "cv_iter", "row_id", "label", "prediction", "probability")


def _space(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    return Q.scan_search_space(spark, requests, T.read_table(spark, folder, "search_space"))


def _search(spark: SparkSession, folder: str, reqs: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Batched search, winner refit and scoring for every cell of the given requests."""
    folded, sizes, metrics, cells = _prepared(spark, folder, reqs, sizes)
    ranked = S.rank_training(folded).checkpoint()
    space = _space(spark, folder, reqs)
    cand_table = E.nb_candidates(space.select("component", "param", "value"))
    cands = cand_table.collect()  # the closed-form part of the configured spaces: a short list of settings
    allowed = space.select("request_id", "component").distinct().join(F.broadcast(cand_table.select("component", "cand")), "component").select("request_id", "cand")

    shared, own = ["split_id", "cv_iter", "train_size"], ["request_id", "cv_iter", "sampling_ratio"]
    grid = ranked.select(F.col("request_id").alias("split_id"), "cv_iter").distinct().join(F.broadcast(cells), "split_id")
    if cands:
        samples = E.sample_rows(ranked, sizes)
        scored = _by_size(E.nb_search(samples, cands).checkpoint())
        won = E.best_allowed(scored.join(F.broadcast(cells), ["split_id", "train_size"]), allowed, [*own, "split_id", "train_size"]).checkpoint()
        chosen = won.select(F.col("split_id").alias("request_id"), "cv_iter", F.col("train_size").cast("double").alias("sampling_ratio"), "cand").distinct()
        fold = ["request_id", "cv_iter"]
        classes = folded.groupBy("request_id").agg((F.max("label") + 1).alias("n_classes"))
        on_sample = E.fit_candidates(samples, E.CELL, cands, chosen).checkpoint()
        on_fold = E.fit_candidates(ranked, fold, cands, chosen.select(*fold, "cand").distinct()).checkpoint()
        test = folded.withColumn("cv_iter", F.col("fold"))
        score = E.score_cells(_predict(test, on_sample, fold, classes).checkpoint(), [*E.CELL, "cand"], metrics)
        refit = E.score_cells(_predict(test, on_fold, fold, classes).checkpoint(), [*fold, "cand"], metrics)
        train = E.score_cells(_predict(samples, on_sample, E.CELL, classes).checkpoint(), [*E.CELL, "cand"], metrics)
        result = won.join(_by_size(score), [*shared, "cand"], "left").join(_by_size(train.withColumnRenamed("score", "train_score")), [*shared, "cand"], "left")
        refit = refit.withColumnsRenamed({"request_id": "split_id", "score": "score_refitted"})
        result = result.join(refit, ["split_id", "cv_iter", "cand"], "left").drop("split_id", "train_size")
    else:
        result = grid.limit(0).selectExpr(*own, "0 cand", "0L pipelines_explored", *[f"0D {c}" for c in ("score", "train_score", "score_refitted")])
    result = result.join(broadcast_if_small(cand_table.select("cand", "pipeline")), "cand", "left")
    out = grid.select(*own, F.col("train_size").alias("train_sizes")).join(result, own, "left")
    unfitted = F.col("cand").isNull()
    unscored = ~unfitted & F.col("score").isNull()
    failed = unfitted | unscored
    errors = F.when(unfitted, F.struct(F.lit("fitting").alias("phase"), F.lit("NoCandidate").alias("error"),
                                       F.lit("no closed-form classifier of the search space could be fitted on this sample").alias("message")))
    errors = errors.when(unscored, F.struct(F.lit("scoring").alias("phase"), F.lit("UndefinedMetric").alias("error"),
                                            F.lit("the request's metric has no value on this test fold").alias("message")))
    meta = reqs.select("request_id", "dataset", "max_time_mins", F.coalesce(F.trim("name"), F.lit("unk")).alias("name"))
    return out.join(F.broadcast(meta), "request_id").select(
        "request_id", "dataset", "max_time_mins", "sampling_ratio", "cv_iter", "train_sizes",
        F.when(~failed, F.col("score")).alias("score"), F.when(~failed, F.col("score_refitted")).alias("score_refitted"),
        F.when(~failed, F.col("train_score")).alias("train_score"), F.when(~failed, F.col("pipeline")).alias("fitted_pipeline"),
        F.coalesce(F.when(~failed, F.col("pipelines_explored")), F.lit(0)).cast("bigint").alias("pipelines_explored"),
        F.lit(None).cast("double").alias("train_fit_time"), F.lit(None).cast("double").alias("test_score_time"),
        errors.cast(ERRORS).alias("errors"), "name",
    )


def _predict(rows: DataFrame, models: DataFrame, keys: list[str], classes: DataFrame) -> DataFrame:
    """Rows scored by every model with the same ``keys``, with class probabilities for log-loss and AUC."""
    from ratiolab.operators.experiment import _loglik

    names = [c for c in (*E.CELL, "cand") if c in models.columns]
    m = models.select(*names, "kind", "classes")
    j = rows.join(broadcast_if_small(m), keys).join(F.broadcast(classes), "request_id")
    s = F.transform("classes", lambda c: F.struct(_loglik(F.col("kind"), c, F.col("features")).alias("ll"), (-c["label"]).alias("neg"), c["label"].alias("label")))
    j = j.withColumn("__s", s)
    top = F.array_max("__s")["ll"]
    norm = top + F.log(F.aggregate("__s", F.lit(0.0), lambda acc, x: acc + F.exp(x["ll"] - top)))
    probs = F.transform(F.sequence(F.lit(0), F.col("n_classes") - 1), lambda code: F.coalesce(
        F.aggregate("__s", F.lit(None).cast("double"), lambda acc, x: F.when(x["label"] == code, F.exp(x["ll"] - norm)).otherwise(acc)), F.lit(0.0)))
    return j.select(*names, "row_id", "label", F.array_max("__s")["label"].alias("prediction"), probs.alias("probability"))


def run_sampling_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Search, refit and score every cell of every valid request; one run-log row per cell."""
    return _search(spark, folder, _requests(spark, folder))


def rerun_best_ratio_long_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun requests with rerun_best 1 or 2 on ratios chosen from the short-budget history."""
    reqs = _requests(spark, folder).filter(F.col("rerun_best").isin(1, 2))
    runs = T.run_log(spark, folder)
    best = R.best_ratio(R.mean_by_ratio(runs))
    chosen = Q.rerun_ratios(reqs, best)
    picked = chosen.groupBy("request_id").agg(F.collect_list("sampling_ratio").alias("picked"))
    r2 = reqs.join(picked, "request_id").withColumn("sampling_ratios", F.col("picked")).drop("picked")
    sizes = Q.translate_train_sizes(r2, imputed_rows(spark, folder))
    res = _search(spark, folder, r2, sizes)
    return res.select("request_id", "dataset", "max_time_mins", "sampling_ratio", "cv_iter", "train_sizes", "score", "score_refitted", "pipelines_explored", "errors")


# One pipeline spec: standardise, keep the better half of the positions by ANOVA F, Gaussian naive Bayes.
DEFAULT_SPEC = [("StandardScaler", {}), ("SelectPercentile", {"percentile": 50}), ("GaussianNB", {})]


def fit_and_score(spark: SparkSession, folder: str, spec: list | None = None, ratio: float = 0.5, k: int = 5, seed: int = 42) -> DataFrame:
    """Fit one pipeline spec on a class-proportional training sample of every dataset and score it.

    Folds are the seeded stratified folds (fold 0 tests, the others train);
    the sample keeps ``ratio`` of the training rows per class.  The spec is
    checked against the search-space table first.  Scores are macro F1 on
    the sample (``train_score``) and on the test fold (``test_score``).
    Every dataset is fitted in the same plan, so ``fit_time`` and
    ``score_time`` are the wall times of the whole batched fit and scoring,
    repeated on each row.
    """
    import time

    from ratiolab.operators import metrics as MT
    from ratiolab.operators import pipelines as PL

    spec = spec or DEFAULT_SPEC
    PL.check_spec(spec, T.read_table(spark, folder, "search_space"))
    rows = S.stratified_folds(imputed_rows(spark, folder), k=k, seed=seed)
    train_all = rows.filter(F.col("fold") != 0).drop("fold")
    picked = S.sample_stratified(train_all, ratio, seed).select("row_id", "dataset")
    train = train_all.join(picked, ["row_id", "dataset"], "left_semi").checkpoint()
    test = rows.filter(F.col("fold") == 0).drop("fold").checkpoint()
    keys = ["dataset"]
    t0 = time.perf_counter()
    p_train, p_test = PL.fit_predict(spec, train, test, keys)
    p_train = p_train.persist()
    p_train.count()
    fit_time = time.perf_counter() - t0
    t1 = time.perf_counter()
    p_test = p_test.persist()
    errors = p_test.groupBy(*keys).agg(F.max("error").alias("error"))
    train_score = MT.f1_macro(p_train.filter(F.col("error").isNull()), keys).select(*keys, F.col("f1_macro").alias("train_score"))
    test_score = MT.f1_macro(p_test.filter(F.col("error").isNull()), keys).select(*keys, F.col("f1_macro").alias("test_score"))
    sizes = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("train_size"))
    out = sizes.join(errors, keys, "left").join(train_score, keys, "left").join(test_score, keys, "left").persist()
    out.count()
    score_time = time.perf_counter() - t1
    return out.select(
        *keys, F.lit(PL.spec_text(spec)).alias("pipeline"), F.lit(float(ratio)).alias("sampling_ratio"), "train_size",
        "train_score", "test_score", F.lit(fit_time).alias("fit_time"), F.lit(score_time).alias("score_time"), "error",
    )


def random_search(spark: SparkSession, folder: str, n_candidates: int = 8, max_depth: int = 3, ratio: float = 1.0, k: int = 5, seed: int = 42) -> DataFrame:
    """Random pipelines drawn from the search space, scored by inner 5-fold cross-validation on each dataset's training rows; the best per dataset.

    Training rows are those outside fold 0; a ``ratio`` below 1 takes the same
    class-proportional sample of them as ``fit_and_score``.  Each candidate is one batched
    job over all datasets and inner folds; failed candidates score -inf.
    """
    from ratiolab.operators import pipelines as PL

    rows = S.stratified_folds(imputed_rows(spark, folder), k=k, seed=seed)
    train = rows.filter(F.col("fold") != 0).select("row_id", "dataset", "features", "label")
    if ratio < 1:
        picked = S.sample_stratified(train, ratio, seed).select("row_id", "dataset")
        train = train.join(picked, ["row_id", "dataset"], "left_semi")
    scored = PL.random_search(train, T.read_table(spark, folder, "search_space"), ["dataset"], n_candidates, max_depth, k, seed)
    return PL.best_candidates(scored, ["dataset"]).select("dataset", "cand", "pipeline", "internal_cv_score", "pipelines_explored")


def _winner_folds(spark: SparkSession, folder: str, datasets: DataFrame, k: int, seed: int) -> DataFrame:
    """Imputed rows of the given datasets with their rebuilt seeded stratified fold."""
    rows = imputed_rows(spark, folder).join(datasets, "dataset", "left_semi")
    return S.stratified_folds(rows, k=k, seed=seed).select("dataset", "row_id", "features", "label", "fold")


def refit_full(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Every run-log cell's winner refitted on its whole training fold (no new search) and scored on the same test fold.

    Folds are rebuilt per dataset with ``k`` folds and ``seed``.  Winners
    that are not chains of components with a Spark counterpart here get a
    null score and an error text.
    """
    from ratiolab.operators import pipelines as PL

    keys = R.RUN_KEY
    cells = T.run_log(spark, folder).filter(F.col("fitted_pipeline").isNotNull()).select(*keys, "fitted_pipeline")
    folded = _winner_folds(spark, folder, cells.select("dataset").distinct(), k, seed).checkpoint()
    return PL.refit_cells(cells, folded, keys)


def refit_backfill(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Run-log cells with their refit score, refitting only winners that still lack one.

    A cell lacks a refit score when the run log has none and the refit log
    holds no successful refit for it.  Stored values are kept; new scores
    fill the gaps (``source`` tells which), and the new refit time is added.
    """
    from ratiolab.operators import pipelines as PL

    keys = R.RUN_KEY
    stored = R.backfill_refits(T.run_log(spark, folder, distinct=False), T.refit_log(spark, folder)).checkpoint()
    runs = T.run_log(spark, folder).select(*keys, "fitted_pipeline").distinct()
    lacking = stored.filter(F.col("score_refitted").isNull()).join(runs.filter(F.col("fitted_pipeline").isNotNull()), keys)
    folded = _winner_folds(spark, folder, lacking.select("dataset").distinct(), k, seed).checkpoint()
    new = PL.refit_cells(lacking.select(*keys, "fitted_pipeline"), folded, keys).select(
        *keys, F.col("score_refitted").alias("new_score"), F.col("refit_time").alias("new_time"), "error")
    j = stored.join(new, keys, "left")
    filled = F.col("score_refitted").isNull() & F.col("new_score").isNotNull()
    return j.select(
        *keys, "old_score_refitted",
        F.coalesce("score_refitted", "new_score").alias("score_refitted"),
        F.when(filled, F.col("new_time")).otherwise(F.col("refit_time")).alias("refit_time"),
        F.when(F.col("score_refitted").isNotNull(), F.lit("stored")).when(filled, F.lit("refit")).alias("source"),
        F.col("error"),
    )
