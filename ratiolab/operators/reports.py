"""Reports over the run log: means, ratio matrices, best ratios, budget comparisons.

Inputs are run-log DataFrames with NaN already stored as null (see
``sources.tables.run_log``).  All grouping happens on small keys
(dataset, budget, ratio), so every aggregate is a partial/final hash
aggregation; the windows here run over those small aggregated tables only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratiolab.functions.columns import RATIO_KEYS, STUDY_RATIOS, file_stamp, ratio_key, seconds_between

SHORT_BUDGET = 5
LONG_BUDGET = 60
CELL = ["dataset", "max_time_mins", "sampling_ratio"]
RUN_KEY = ["run_id", "dataset", "max_time_mins", "sampling_ratio", "cv_iter"]


def exclude(df: DataFrame, datasets=None, ratios=None) -> DataFrame:
    """Leave out listed datasets (exact ids) and ratios."""
    if datasets:
        df = df.filter(~F.col("dataset").isin(list(datasets)))
    if ratios:
        df = df.filter(~F.col("sampling_ratio").isin([float(r) for r in ratios]))
    return df


def mean_by_ratio(runs: DataFrame) -> DataFrame:
    """Means of the scores and fit time per dataset, budget and ratio; null and NaN are skipped."""
    return runs.groupBy(*CELL).agg(
        F.avg("score").alias("mean_score"),
        F.avg("score_refitted").alias("mean_score_refitted"),
        F.avg("train_score").alias("mean_train_score"),
        F.avg("train_fit_time").alias("mean_fit_time"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count("score").alias("n_scored"),
    )


def _wide(df: DataFrame, keys: list[str], value: Column, agg=F.max, fill=None) -> DataFrame:
    """One column per study ratio, aggregated with ``agg`` over rows of that ratio."""
    keyed = df.withColumn("__rk", ratio_key(F.col("sampling_ratio")))
    cols = []
    for k in RATIO_KEYS:
        c = agg(F.when(F.col("__rk") == F.lit(k), value))
        if fill is not None:
            c = F.coalesce(c, fill)
        cols.append(c.alias(k))
    return keyed.groupBy(*keys).agg(*cols)


def score_matrix(runs: DataFrame, measure: str = "score_refitted", datasets=None, ratios=None) -> DataFrame:
    """Mean of ``measure`` per dataset and budget, one column per study ratio, half-even at 3 decimals."""
    runs = exclude(runs, datasets=datasets)
    means = runs.groupBy(*CELL).agg(F.avg(measure).alias("m"))
    if ratios:
        means = means.withColumn("m", F.when(~F.col("sampling_ratio").isin([float(r) for r in ratios]), F.col("m")))
    return _wide(means, ["dataset", "max_time_mins"], F.bround(F.col("m"), 3))


def explored_matrix(runs: DataFrame, datasets=None) -> DataFrame:
    """Mean pipelines explored over successful cells, truncated; a ratio without success gives 0."""
    runs = exclude(runs, datasets=datasets)
    means = runs.groupBy(*CELL).agg(F.avg(F.when(F.col("score").isNotNull(), F.col("pipelines_explored"))).alias("m"))
    value = F.floor(F.col("m")).cast("bigint")
    return _wide(means, ["dataset", "max_time_mins"], value, fill=F.lit(0).cast("bigint"))


def fit_time_matrix(runs: DataFrame, datasets=None) -> DataFrame:
    """Mean search time in whole minutes over successful cells; 0 where there is none."""
    runs = exclude(runs, datasets=datasets)
    ok = F.col("score").isNotNull() & F.col("train_fit_time").isNotNull()
    means = runs.groupBy(*CELL).agg(F.avg(F.when(ok, F.col("train_fit_time"))).alias("m"))
    value = F.floor(F.col("m") / F.lit(60.0)).cast("bigint")
    return _wide(means, ["dataset", "max_time_mins"], value, fill=F.lit(0).cast("bigint"))


def unpivot_ratios(wide: DataFrame, value_name: str = "value") -> DataFrame:
    """Wide ratio columns back to one row per (dataset, budget, ratio) with a non-null value."""
    pairs = [F.struct(F.lit(r).alias("sampling_ratio"), F.col(k).cast("double").alias(value_name)) for r, k in zip(STUDY_RATIOS, RATIO_KEYS)]
    return (
        wide.select("dataset", "max_time_mins", F.explode(F.array(*pairs)).alias("p"))
        .select("dataset", "max_time_mins", "p.sampling_ratio", F.col("p." + value_name).alias(value_name))
        .filter(F.col(value_name).isNotNull())
    )


def best_ratio(means: DataFrame, measure: str = "mean_score_refitted", budget: int = SHORT_BUDGET) -> DataFrame:
    """Ratio with the best mean per dataset under one budget.

    The largest ratio present is left out unless it is the only one; ties go to
    the smallest ratio; datasets whose remaining means are all null give no row.
    """
    w = Window.partitionBy("dataset")
    m = means.filter(F.col("max_time_mins") == F.lit(budget)).select("dataset", "sampling_ratio", F.col(measure).alias("m"))
    m = m.withColumn("n_ratios", F.count(F.lit(1)).over(w)).withColumn("top", F.max("sampling_ratio").over(w))
    m = m.filter((F.col("n_ratios") == 1) | (F.col("sampling_ratio") != F.col("top"))).filter(F.col("m").isNotNull())
    pick = F.min_by(F.struct("sampling_ratio", "m"), F.struct(-F.col("m"), F.col("sampling_ratio")))
    return (
        m.groupBy("dataset")
        .agg(pick.alias("b"), F.first("n_ratios").alias("n_ratios"))
        .select("dataset", F.col("b.sampling_ratio").alias("best_ratio"), F.col("b.m").alias("best_mean"), F.col("n_ratios").cast("bigint"))
    )


def flag_best(means: DataFrame, measure: str = "mean_score_refitted") -> DataFrame:
    """Mark each dataset and budget's ratio with the highest mean (ratio 1.0 included, ties to the smallest ratio)."""
    w = Window.partitionBy("dataset", "max_time_mins").orderBy(F.col(measure).desc_nulls_last(), F.col("sampling_ratio"))
    return means.select(
        *CELL,
        F.col(measure),
        ((F.row_number().over(w) == 1) & F.col(measure).isNotNull()).alias("is_best"),
    )


def delta_vs_full(means: DataFrame, measure: str = "mean_score_refitted") -> DataFrame:
    """Difference from the full-data mean in percentage points; the full-data row keeps its raw mean."""
    w = Window.partitionBy("dataset", "max_time_mins")
    base = F.max(F.when(F.col("sampling_ratio") == F.lit(1.0), F.col(measure))).over(w)
    delta = F.bround(F.bround(F.lit(100.0) * (F.col(measure) - F.col("baseline")), 3), 1)
    return (
        means.withColumn("baseline", base)
        .select(*CELL, F.when(F.col("sampling_ratio") == F.lit(1.0), F.col(measure)).otherwise(delta).alias("value"))
    )


def best_vs_full(runs: DataFrame, best: DataFrame, measure: str = "score_refitted") -> DataFrame:
    """Mean measure and rounded mean pipeline count at the short-budget best ratio and at ratio 1.0, per dataset and budget."""
    per_cell = runs.groupBy(*CELL).agg(
        F.avg(measure).alias("score"),
        F.avg(F.when(F.col("score").isNotNull(), F.col("pipelines_explored"))).alias("pipes"),
    )
    groups = runs.select("dataset", "max_time_mins").distinct().join(best.select("dataset", "best_ratio"), "dataset")
    at_best = per_cell.select(
        "dataset", "max_time_mins", F.col("sampling_ratio").alias("best_ratio"), F.col("score").alias("score_best"), F.col("pipes").alias("pipes_best")
    )
    at_full = per_cell.filter(F.col("sampling_ratio") == F.lit(1.0)).select(
        "dataset", "max_time_mins", F.col("score").alias("score_full"), F.col("pipes").alias("pipes_full")
    )
    return (
        groups.join(at_best, ["dataset", "max_time_mins", "best_ratio"], "left")
        .join(at_full, ["dataset", "max_time_mins"], "left")
        .select(
            "dataset",
            "max_time_mins",
            "best_ratio",
            "score_best",
            "score_full",
            F.bround("pipes_best", 0).cast("bigint").alias("pipelines_best"),
            F.bround("pipes_full", 0).cast("bigint").alias("pipelines_full"),
        )
    )


def distinct_datasets(runs: DataFrame) -> DataFrame:
    """Datasets seen under the short budget, the long budget, and both."""
    d = runs.groupBy("dataset").agg(
        F.max(F.col("max_time_mins") == F.lit(SHORT_BUDGET)).alias("in_short"),
        F.max(F.col("max_time_mins") == F.lit(LONG_BUDGET)).alias("in_long"),
    )
    d = d.select("dataset", F.coalesce("in_short", F.lit(False)).alias("in_short"), F.coalesce("in_long", F.lit(False)).alias("in_long"))
    return d.withColumn("in_both", F.col("in_short") & F.col("in_long"))


def runs_in_both_budgets(runs: DataFrame) -> DataFrame:
    """Run-log rows of datasets that have results under both budgets (semi join)."""
    both = distinct_datasets(runs).filter("in_both").select("dataset")
    return runs.join(both, "dataset", "left_semi")


def compare_budgets(runs: DataFrame, catalog: DataFrame, measure: str = "score_refitted", datasets=None) -> DataFrame:
    """Short and long budget side by side at the short-budget best ratio and at full data."""
    runs = exclude(runs, datasets=datasets)
    best = best_ratio(mean_by_ratio(runs), measure="mean_" + measure)
    bvf = best_vs_full(runs, best, measure=measure)
    both = distinct_datasets(runs).filter("in_both").select("dataset")

    def side(budget: int, suffix: str) -> DataFrame:
        s = bvf.filter(F.col("max_time_mins") == F.lit(budget))
        return s.select(
            "dataset",
            *([F.col("best_ratio")] if suffix == "short" else []),
            F.bround("score_best", 3).alias(f"score_best_{suffix}"),
            F.bround("score_full", 3).alias(f"score_full_{suffix}"),
            F.col("pipelines_best").alias(f"pipelines_best_{suffix}"),
            F.col("pipelines_full").alias(f"pipelines_full_{suffix}"),
        )

    names = catalog.select("dataset", "name").dropDuplicates(["dataset"])
    out = side(SHORT_BUDGET, "short").join(both, "dataset", "left_semi").join(side(LONG_BUDGET, "long"), "dataset", "inner")
    out = out.join(names, "dataset", "left")
    return out.select(
        "dataset",
        "name",
        "best_ratio",
        "score_best_short",
        "score_full_short",
        "pipelines_best_short",
        "pipelines_full_short",
        "score_best_long",
        "score_full_long",
        "pipelines_best_long",
        "pipelines_full_long",
    )


def failed_cells(runs: DataFrame) -> DataFrame:
    """Failed cells per run, dataset, budget and ratio, with their error phases."""
    failed = F.col("score").isNull()
    g = runs.groupBy("run_id", "dataset", "max_time_mins", "sampling_ratio").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(failed, F.lit(1))).alias("n_failed"),
        F.array_sort(F.collect_set(F.when(failed, F.col("errors.phase")))).alias("phases"),
    )
    return g.select("run_id", "dataset", "max_time_mins", "sampling_ratio", "n_rows", "n_failed", (F.col("n_failed") == F.col("n_rows")).alias("all_failed"), "phases")


def run_stamp(runs: DataFrame) -> DataFrame:
    """Start stamp as file-name text and elapsed wall time per invocation."""
    g = runs.groupBy("run_id").agg(F.min("run_ts").alias("started"), F.max("written_at").alias("last"))
    return g.select("run_id", "started", file_stamp(F.col("started")).alias("stamp"), seconds_between(F.col("started"), F.col("last")).alias("elapsed_secs"))


def curve_summary(runs: DataFrame) -> DataFrame:
    """Per invocation and ratio: mean and population deviation of the three scores over folds (0 when none)."""

    def ms(c: str, prefix: str):
        return [
            F.coalesce(F.avg(c), F.lit(0.0)).alias(f"{prefix}_mean"),
            F.coalesce(F.stddev_pop(c), F.lit(0.0)).alias(f"{prefix}_std"),
        ]

    g = runs.groupBy("run_id", "sampling_ratio").agg(
        F.min("dataset").alias("dataset"),
        F.max("train_sizes").alias("train_size"),
        *ms("score", "score"),
        *ms("score_refitted", "refit"),
        *ms("train_score", "train"),
        F.count_distinct(F.when(F.col("score").isNotNull(), F.col("cv_iter"))).alias("n_folds"),
    )
    return g.select(
        "run_id",
        "dataset",
        "sampling_ratio",
        "train_size",
        "score_mean",
        "score_std",
        (F.col("score_mean") - F.col("score_std")).alias("score_low"),
        (F.col("score_mean") + F.col("score_std")).alias("score_high"),
        "refit_mean",
        "refit_std",
        "train_mean",
        "train_std",
        "n_folds",
    )


def complete_experiments(runs: DataFrame, budget: int = SHORT_BUDGET, min_rows: int = 25) -> DataFrame:
    """Invocations run only under the short budget that logged at least ``min_rows`` rows, failures included."""
    g = runs.groupBy("run_id").agg(
        F.min("dataset").alias("dataset"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("score").isNull(), F.lit(1))).alias("n_failed"),
        F.min(F.col("max_time_mins") == F.lit(budget)).alias("all_short"),
    )
    return g.filter(F.col("all_short") & (F.col("n_rows") >= F.lit(min_rows))).select("run_id", "dataset", "n_rows", "n_failed")


def candidates_explored(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct candidate texts per cell against the count the run log states."""
    cells = runs.groupBy(*RUN_KEY).agg(
        F.max("pipelines_explored").alias("stated"),
        F.max(F.col("fitted_pipeline").isNotNull()).alias("has_winner"),
    )
    n = candidates.groupBy(*RUN_KEY).agg(F.count_distinct("pipeline").alias("n"))
    out = cells.join(n, RUN_KEY, "left")
    return out.select(*RUN_KEY, F.when(F.col("has_winner"), F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_candidates"), "stated")


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key, the first by ``order``.  Keys hold a handful of rows each."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def merge_refits(runs: DataFrame, refits: DataFrame) -> DataFrame:
    """All runs with missing refit scores of cells with a winner filled from the refit log.

    Of differing rows that share a run key only the newest is filled; it has ``newest`` = true.  ``old_score_refitted``
    and ``refit_time`` say what was filled in.  Merging the same refits again changes nothing.
    """
    newest = Window.partitionBy(*RUN_KEY).orderBy(
        F.col("written_at").desc(), F.col("score_refitted").desc_nulls_last(), F.col("fitted_pipeline").asc_nulls_last()
    )
    run = runs.withColumns({"newest": F.row_number().over(newest) == 1, "old_score_refitted": F.col("score_refitted")})
    ref = latest_per_key(refits, RUN_KEY, [F.col("refit_ts").desc(), F.col("score_refitted").desc_nulls_last(), F.col("refit_time").desc_nulls_last()])
    ref = ref.select(*RUN_KEY, F.col("score_refitted").alias("new_score"), F.col("refit_time").alias("new_time"))
    pending = F.col("newest") & F.col("fitted_pipeline").isNotNull() & F.col("old_score_refitted").isNull()
    merged = run.join(ref, RUN_KEY, "left").withColumns(
        {"score_refitted": F.when(pending, F.col("new_score")).otherwise(F.col("old_score_refitted")), "refit_time": F.when(pending, F.col("new_time"))}
    )
    return merged.select(*runs.columns, "newest", "old_score_refitted", "refit_time")


def backfill_refits(runs: DataFrame, refits: DataFrame) -> DataFrame:
    """Refit scores before and after the merge, one row per run key."""
    return merge_refits(runs, refits).where("newest").select(*RUN_KEY, "old_score_refitted", "score_refitted", "refit_time")


def export_runs_flat(runs: DataFrame) -> DataFrame:
    """Run log with nested columns encoded as JSON text, ready for CSV."""
    opts = {"ignoreNullFields": "false"}
    return runs.select(
        "run_id",
        "dataset",
        "max_time_mins",
        "sampling_ratio",
        "cv_iter",
        "score",
        "score_refitted",
        "fitted_pipeline",
        "pipelines_explored",
        F.to_json(F.col("pareto_front_fitted_pipelines"), opts).alias("pareto_front_json"),
        F.when(F.col("errors").isNotNull(), F.to_json(F.col("errors"), opts)).alias("errors_json"),
    )


def union_runs(frames: list[DataFrame]) -> DataFrame:
    """Union of run logs by column name; repeated runs are kept and later averaged together."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def compare_ratios_with_full(means: DataFrame) -> DataFrame:
    """Per budget and ratio below full data: in how many datasets a sample did better, and the sign test's p-value.

    ``means`` is the result of ``mean_by_ratio``.  Half of all outcomes of n fair tosses, times two, is the p-value; its terms
    are binomial coefficients, each made from the one before.
    """
    known = means.filter(F.col("mean_score_refitted").isNotNull()).select(*CELL, F.col("mean_score_refitted").alias("score"))
    full = known.filter(F.col("sampling_ratio") == 1.0).select("dataset", "max_time_mins", F.col("score").alias("full_score"))
    gain = F.round(F.col("score") - F.col("full_score"), 9)
    pairs = known.filter(F.col("sampling_ratio") != 1.0).join(full, ["dataset", "max_time_mins"]).withColumn("gain", gain)
    found = pairs.groupBy("max_time_mins", "sampling_ratio").agg(
        F.count(F.lit(1)).alias("n_datasets"), F.count(F.when(F.col("gain") > 0, 1)).alias("n_better"), F.count(F.when(F.col("gain") == 0, 1)).alias("n_equal"),
        F.count(F.when(F.col("gain") < 0, 1)).alias("n_worse"), F.avg("gain").alias("mean_gain"),
    )
    n, most = F.col("n_better") + F.col("n_worse"), F.greatest("n_better", "n_worse")
    first = F.struct(F.pow(F.lit(0.5), n).alias("term"), F.pow(F.lit(0.5), n).alias("sum"))
    following = F.when(most < n, F.sequence(F.lit(1).cast("long"), n - most)).otherwise(F.array().cast("array<bigint>"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * (n - i + 1) / i
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    return found.withColumn("p_value", F.least(F.lit(1.0), 2 * F.aggregate(following, first, add)["sum"]))


def search_convergence(candidates: DataFrame) -> DataFrame:
    """Per cell and generation: distinct pipelines logged so far, the best score so far and the generation that had it first."""
    score = F.col("internal_cv_score")
    scored = (F.col("operator_count") != 5000) & (F.abs(score) < float("inf"))
    firsts = candidates.groupBy(*RUN_KEY, "pipeline").agg(F.min("generation").alias("generation"))
    new = firsts.groupBy(*RUN_KEY, "generation").agg(F.count(F.lit(1)).alias("new"))
    best = candidates.groupBy(*RUN_KEY, "generation").agg(F.max(F.when(scored, score)).alias("best"))
    upto = Window.partitionBy(*RUN_KEY).orderBy("generation")
    top = F.max(F.when(F.col("best").isNotNull(), F.struct("best", (-F.col("generation")).alias("since")))).over(upto)
    found = best.join(new, [*RUN_KEY, "generation"], "left").withColumn("top", top)
    return found.select(
        *RUN_KEY, "generation", F.sum(F.coalesce("new", F.lit(0))).over(upto).alias("n_pipelines"), F.col("top.best").alias("best_score"),
        (-F.col("top.since")).alias("best_generation"),
    )
