"""Pipeline-operator frequencies from candidate logs and saved frequency tables.

Tokens are read from each candidate's call expression with built-in array
functions, so the whole chain (filter, tokenise, count, share, pool, rank)
is one lazy plan of hash aggregations; windows run only over the small
per-(dataset, ratio) and per-ratio aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratiolab.functions.columns import (
    INVALID_OPERATOR_COUNT,
    TOTAL_OPERATORS,
    TOTAL_PIPELINES,
    is_finite,
    operator_pieces,
    ratio_from_column_name,
    token_count,
)
from ratiolab.operators.reports import RUN_KEY, complete_experiments

TOP_K = 5


def operator_tokens(candidates: DataFrame) -> DataFrame:
    """One row per candidate and counted operator token, with its position."""
    ok = candidates.filter((F.col("operator_count") != F.lit(INVALID_OPERATOR_COUNT)) & F.col("pipeline").isNotNull())
    return ok.select(
        "run_id", "dataset", "sampling_ratio", "cv_iter", "pipeline",
        F.explode(operator_pieces(F.col("pipeline"), F.col("operator_count"))).alias("t"),
    ).select("run_id", "dataset", "sampling_ratio", "cv_iter", "pipeline", F.col("t.position").cast("int").alias("position"), F.col("t.operator").alias("operator"))


def counted_candidates(runs: DataFrame, candidates: DataFrame, budget: int = 5, min_rows: int = 25) -> DataFrame:
    """Candidates of complete short-budget runs whose cell has a winner (semi joins on run and cell)."""
    complete = complete_experiments(runs, budget=budget, min_rows=min_rows).select("run_id")
    won = runs.filter(F.col("fitted_pipeline").isNotNull()).select(*RUN_KEY).distinct()
    return candidates.join(complete, "run_id", "left_semi").join(won, RUN_KEY, "left_semi")


def operator_counts(counted: DataFrame) -> DataFrame:
    return operator_tokens(counted).groupBy("dataset", "sampling_ratio", "operator").agg(F.count(F.lit(1)).alias("n"))


def operator_totals(counted: DataFrame) -> DataFrame:
    """Operators and pipelines per (dataset, ratio), per dataset and overall (a rollup).

    Pipeline totals include invalid candidates; their operators count 0.
    """
    per = counted.select("dataset", "sampling_ratio", token_count(F.col("pipeline"), F.col("operator_count")).alias("k"))
    return per.rollup("dataset", "sampling_ratio").agg(
        F.sum("k").cast("bigint").alias("total_operators"), F.count(F.lit(1)).alias("total_pipelines")
    ).select("dataset", "sampling_ratio", "total_operators", "total_pipelines")


def operator_shares(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("dataset", "sampling_ratio")
    return counts.select("dataset", "sampling_ratio", "operator", (F.col("n") / F.sum("n").over(w)).alias("share"))


def operators_per_candidate(totals: DataFrame) -> DataFrame:
    per = totals.filter(F.col("dataset").isNotNull() & F.col("sampling_ratio").isNotNull() & (F.col("total_pipelines") > 0))
    per = per.withColumn("length", F.col("total_operators") / F.col("total_pipelines"))
    return per.groupBy("sampling_ratio").agg(
        F.avg("length").alias("mean_length"), F.stddev_pop("length").alias("std_length"), F.count(F.lit(1)).alias("n_datasets")
    )


def pool_shares(shares: DataFrame) -> DataFrame:
    """Sum shares over datasets (absent as 0) and renormalise per ratio: each dataset weighs equally."""
    summed = shares.groupBy("sampling_ratio", "operator").agg(F.sum("share").alias("s"))
    w = Window.partitionBy("sampling_ratio")
    n = shares.groupBy("sampling_ratio").agg(F.count_distinct("dataset").alias("n_datasets"))
    return summed.select("sampling_ratio", "operator", (F.col("s") / F.sum("s").over(w)).alias("pooled")).join(n, "sampling_ratio")


def top_operators(pooled: DataFrame, k: int = TOP_K) -> DataFrame:
    w = Window.partitionBy("sampling_ratio").orderBy(F.col("pooled").desc(), F.col("operator"))
    return pooled.select("sampling_ratio", F.row_number().over(w).alias("rank"), "operator", "pooled").filter(F.col("rank") <= k)


def top_operator_series(pooled: DataFrame, top: DataFrame) -> DataFrame:
    """Whole pooled series of every operator in any top list, numbered in first-seen order.

    The operator-by-ratio grid comes from a pivot of the pooled table
    (absent as 0) and an unpivot back, not from a cross join.
    """
    first = top.groupBy("operator").agg(F.min(F.struct("sampling_ratio", "rank")).alias("f"))
    first = first.select("operator", F.dense_rank().over(Window.orderBy("f")).alias("first_seen"))
    wide = pooled.join(first.select("operator"), "operator", "left_semi").groupBy("operator").pivot("sampling_ratio").agg(F.first("pooled"))
    ratios = [float(c) for c in wide.columns[1:]]
    wide = wide.toDF("operator", *[f"v{i}" for i in range(len(ratios))])
    cells = F.array(*[F.struct(F.lit(r).alias("sampling_ratio"), F.coalesce(F.col(f"v{i}"), F.lit(0.0)).alias("pooled")) for i, r in enumerate(ratios)])
    long = wide.select("operator", F.explode(cells).alias("c")).select("operator", "c.sampling_ratio", "c.pooled")
    return long.join(first, "operator").select("operator", "first_seen", "sampling_ratio", "pooled")


def pareto_front(candidates: DataFrame) -> DataFrame:
    """Per cell, candidates not dominated on fewer operators and a higher internal score.

    Only the best candidate of each operator count can survive, so the cell
    collapses to one row per count (smallest text among equal best scores);
    a count survives when its score beats every smaller count's.
    """
    ok = candidates.filter((F.col("operator_count") != F.lit(INVALID_OPERATOR_COUNT)) & is_finite(F.col("internal_cv_score")))
    per_text = ok.groupBy(*RUN_KEY, "operator_count", "pipeline").agg(F.max("internal_cv_score").alias("s"))
    best = per_text.groupBy(*RUN_KEY, "operator_count").agg(
        F.min_by(F.struct("s", "pipeline"), F.struct(-F.col("s"), F.col("pipeline"))).alias("b")
    ).select(*RUN_KEY, "operator_count", F.col("b.s").alias("internal_cv_score"), F.col("b.pipeline").alias("pipeline"))
    w = Window.partitionBy(*RUN_KEY).orderBy("operator_count").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("internal_cv_score").over(w)
    return best.withColumn("prev", prev).filter(F.col("prev").isNull() | (F.col("internal_cv_score") > F.col("prev"))).drop("prev")


def scan_frequencies(cells: DataFrame) -> DataFrame:
    """Long table of operator shares from saved frequency cells (totals and empty cells left out)."""
    c = cells.distinct().filter(~F.col("operator").isin(TOTAL_OPERATORS, TOTAL_PIPELINES) & F.col("value").isNotNull())
    c = c.withColumn("sampling_ratio", ratio_from_column_name(F.col("ratio_column"))).filter(F.col("sampling_ratio").isNotNull())
    return c.select("dataset", "max_time_mins", "sampling_ratio", "operator", F.col("value").alias("share")).distinct()


def frequency_totals(cells: DataFrame) -> DataFrame:
    c = cells.distinct().filter(F.col("operator").isin(TOTAL_OPERATORS, TOTAL_PIPELINES) & F.col("value").isNotNull())
    c = c.withColumn("sampling_ratio", ratio_from_column_name(F.col("ratio_column"))).filter(F.col("sampling_ratio").isNotNull())
    whole = F.round(F.col("value")).cast("bigint")
    return c.groupBy("dataset", "max_time_mins", "sampling_ratio").agg(
        F.max(F.when(F.col("operator") == F.lit(TOTAL_OPERATORS), whole)).alias("total_operators"),
        F.max(F.when(F.col("operator") == F.lit(TOTAL_PIPELINES), whole)).alias("total_pipelines"),
    )


def pooled_saved_frequencies(shares: DataFrame) -> DataFrame:
    summed = shares.groupBy("sampling_ratio", "operator").agg(F.sum("share").alias("s"))
    w = Window.partitionBy("sampling_ratio")
    pooled = summed.select("sampling_ratio", "operator", (F.col("s") / F.sum("s").over(w)).alias("pooled")).filter(F.col("pooled") != 0)
    rw = Window.partitionBy("sampling_ratio").orderBy(F.col("pooled").desc(), F.col("operator"))
    return pooled.select("sampling_ratio", "operator", "pooled", F.row_number().over(rw).cast("int").alias("rank"))
