"""Report jobs over the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.operators import reports as R
from ratiolab.sources import outputs as O
from ratiolab.sources import tables as T

# Shared DuckDB building blocks: the run log with exact repeats once and NaN as null.
RUNS_CTE = """
runs AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
    CASE WHEN isnan(score_refitted) THEN NULL ELSE score_refitted END AS score_refitted,
    CASE WHEN isnan(train_score) THEN NULL ELSE train_score END AS train_score,
    CASE WHEN isnan(train_fit_time) THEN NULL ELSE train_fit_time END AS train_fit_time,
    CASE WHEN isnan(test_score_time) THEN NULL ELSE test_score_time END AS test_score_time)
  FROM run_log
)"""

MEANS_CTE = RUNS_CTE + """,
means AS (
  SELECT dataset, max_time_mins, sampling_ratio,
         avg(score) AS mean_score, avg(score_refitted) AS mean_score_refitted,
         avg(train_score) AS mean_train_score, avg(train_fit_time) AS mean_fit_time,
         count(*) AS n_cells, count(score) AS n_scored
  FROM runs GROUP BY ALL
)"""

BEST_CTE = MEANS_CTE + """,
short AS (
  SELECT dataset, sampling_ratio, mean_score_refitted AS m,
         count(*) OVER (PARTITION BY dataset) AS n_ratios,
         max(sampling_ratio) OVER (PARTITION BY dataset) AS top
  FROM means WHERE max_time_mins = 5
),
best AS (
  SELECT dataset, sampling_ratio AS best_ratio, m AS best_mean, n_ratios
  FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY m DESC, sampling_ratio) AS rn
        FROM short WHERE (n_ratios = 1 OR sampling_ratio <> top) AND m IS NOT NULL)
  WHERE rn = 1
)"""

MEAN_BY_RATIO_SQL = "WITH " + MEANS_CTE + "\nSELECT * FROM means"

BEST_RATIO_SQL = "WITH " + BEST_CTE + "\nSELECT dataset, best_ratio, best_mean, n_ratios::BIGINT AS n_ratios FROM best"

FLAG_BEST_SQL = "WITH " + MEANS_CTE + """
SELECT dataset, max_time_mins, sampling_ratio, mean_score_refitted,
       (row_number() OVER (PARTITION BY dataset, max_time_mins ORDER BY mean_score_refitted DESC NULLS LAST, sampling_ratio) = 1
        AND mean_score_refitted IS NOT NULL) AS is_best
FROM means"""

DELTA_VS_FULL_SQL = "WITH " + MEANS_CTE + """
SELECT dataset, max_time_mins, sampling_ratio,
       CASE WHEN sampling_ratio = 1.0 THEN mean_score_refitted
            ELSE round_even(round_even(100.0 * (mean_score_refitted - baseline), 3), 1) END AS value
FROM (SELECT *, max(CASE WHEN sampling_ratio = 1.0 THEN mean_score_refitted END)
                  OVER (PARTITION BY dataset, max_time_mins) AS baseline FROM means)"""


def _wide_sql(value: str, fill: str | None) -> str:
    from ratiolab.functions.columns import RATIO_KEYS, STUDY_RATIOS

    cols = []
    for r, k in zip(STUDY_RATIOS, RATIO_KEYS):
        c = f"max(CASE WHEN sampling_ratio = {r!r}::DOUBLE THEN {value} END)"
        if fill is not None:
            c = f"coalesce({c}, {fill})"
        cols.append(f"{c} AS {k}")
    return "SELECT dataset, max_time_mins, " + ", ".join(cols) + " FROM cells GROUP BY dataset, max_time_mins"


SCORE_MATRIX_SQL = "WITH " + MEANS_CTE + ", cells AS (SELECT * FROM means)\n" + _wide_sql("round_even(mean_score_refitted, 3)", None)

EXPLORED_MATRIX_SQL = "WITH " + RUNS_CTE + """,
cells AS (SELECT dataset, max_time_mins, sampling_ratio,
                 avg(CASE WHEN score IS NOT NULL THEN pipelines_explored END) AS m
          FROM runs GROUP BY ALL)
""" + _wide_sql("floor(m)::BIGINT", "0::BIGINT")

FIT_TIME_MATRIX_SQL = "WITH " + RUNS_CTE + """,
cells AS (SELECT dataset, max_time_mins, sampling_ratio,
                 avg(CASE WHEN score IS NOT NULL AND train_fit_time IS NOT NULL THEN train_fit_time END) AS m
          FROM runs GROUP BY ALL)
""" + _wide_sql("floor(m / 60.0)::BIGINT", "0::BIGINT")

UNPIVOT_RATIOS_SQL = "WITH " + MEANS_CTE + """
SELECT dataset, max_time_mins, sampling_ratio, round_even(mean_score_refitted, 3) AS value
FROM means
WHERE mean_score_refitted IS NOT NULL
  AND sampling_ratio IN (0.0001::DOUBLE, 0.001::DOUBLE, 0.01::DOUBLE, 0.05::DOUBLE, 0.1::DOUBLE,
                         0.15::DOUBLE, 0.2::DOUBLE, 0.3::DOUBLE, 0.5::DOUBLE, 1.0::DOUBLE)"""

DISTINCT_DATASETS_SQL = """
SELECT dataset, bool_or(max_time_mins = 5) AS in_short, bool_or(max_time_mins = 60) AS in_long,
       bool_or(max_time_mins = 5) AND bool_or(max_time_mins = 60) AS in_both
FROM run_log GROUP BY dataset"""

RUNS_IN_BOTH_BUDGETS_SQL = "WITH " + RUNS_CTE + """
SELECT run_id, dataset, max_time_mins, sampling_ratio, cv_iter, score, score_refitted, pipelines_explored
FROM runs
WHERE dataset IN (SELECT dataset FROM run_log GROUP BY dataset
                  HAVING bool_or(max_time_mins = 5) AND bool_or(max_time_mins = 60))"""

BVF_CTE = BEST_CTE + """,
per_cell AS (
  SELECT dataset, max_time_mins, sampling_ratio, avg(score_refitted) AS score,
         avg(CASE WHEN score IS NOT NULL THEN pipelines_explored END) AS pipes
  FROM runs GROUP BY ALL
),
bvf AS (
  SELECT g.dataset, g.max_time_mins, b.best_ratio,
         pb.score AS score_best, pf.score AS score_full,
         round_even(pb.pipes, 0)::BIGINT AS pipelines_best, round_even(pf.pipes, 0)::BIGINT AS pipelines_full
  FROM (SELECT DISTINCT dataset, max_time_mins FROM runs) g
  JOIN best b USING (dataset)
  LEFT JOIN per_cell pb ON pb.dataset = g.dataset AND pb.max_time_mins = g.max_time_mins AND pb.sampling_ratio = b.best_ratio
  LEFT JOIN per_cell pf ON pf.dataset = g.dataset AND pf.max_time_mins = g.max_time_mins AND pf.sampling_ratio = 1.0
)"""

BEST_VS_FULL_SQL = "WITH " + BVF_CTE + "\nSELECT * FROM bvf"

COMPARE_BUDGETS_SQL = "WITH " + BVF_CTE + """
SELECT s.dataset, c.name, s.best_ratio,
       round_even(s.score_best, 3) AS score_best_short, round_even(s.score_full, 3) AS score_full_short,
       s.pipelines_best AS pipelines_best_short, s.pipelines_full AS pipelines_full_short,
       round_even(l.score_best, 3) AS score_best_long, round_even(l.score_full, 3) AS score_full_long,
       l.pipelines_best AS pipelines_best_long, l.pipelines_full AS pipelines_full_long
FROM bvf s JOIN bvf l ON s.dataset = l.dataset AND s.max_time_mins = 5 AND l.max_time_mins = 60
LEFT JOIN dataset_catalog c ON c.dataset = s.dataset"""

FAILED_CELLS_SQL = "WITH " + RUNS_CTE + """
SELECT run_id, dataset, max_time_mins, sampling_ratio, count(*) AS n_rows,
       count(*) FILTER (WHERE score IS NULL) AS n_failed,
       count(*) FILTER (WHERE score IS NULL) = count(*) AS all_failed,
       coalesce(list_sort(list(DISTINCT errors.phase) FILTER (WHERE score IS NULL AND errors.phase IS NOT NULL)), []) AS phases
FROM runs GROUP BY ALL"""

RUN_STAMP_SQL = """
SELECT run_id, min(run_ts) AS started, strftime(min(run_ts), '%Y-%m-%dT%H_%M_%S') AS stamp,
       (epoch_us(max(written_at)) - epoch_us(min(run_ts))) / 1e6 AS elapsed_secs
FROM run_log GROUP BY run_id"""

CURVE_SUMMARY_SQL = "WITH " + RUNS_CTE + """
SELECT run_id, min(dataset) AS dataset, sampling_ratio, max(train_sizes) AS train_size,
       coalesce(avg(score), 0) AS score_mean, coalesce(stddev_pop(score), 0) AS score_std,
       coalesce(avg(score), 0) - coalesce(stddev_pop(score), 0) AS score_low,
       coalesce(avg(score), 0) + coalesce(stddev_pop(score), 0) AS score_high,
       coalesce(avg(score_refitted), 0) AS refit_mean, coalesce(stddev_pop(score_refitted), 0) AS refit_std,
       coalesce(avg(train_score), 0) AS train_mean, coalesce(stddev_pop(train_score), 0) AS train_std,
       count(DISTINCT cv_iter) FILTER (WHERE score IS NOT NULL) AS n_folds
FROM runs GROUP BY run_id, sampling_ratio"""

COMPLETE_EXPERIMENTS_SQL = "WITH " + RUNS_CTE + """
SELECT run_id, min(dataset) AS dataset, count(*) AS n_rows, count(*) FILTER (WHERE score IS NULL) AS n_failed
FROM runs GROUP BY run_id
HAVING bool_and(max_time_mins = 5) AND count(*) >= 25"""

CANDIDATES_EXPLORED_SQL = """
WITH cells AS (
  SELECT run_id, dataset, max_time_mins, sampling_ratio, cv_iter,
         max(pipelines_explored) AS stated, bool_or(fitted_pipeline IS NOT NULL) AS has_winner
  FROM run_log GROUP BY ALL
), n AS (
  SELECT run_id, dataset, max_time_mins, sampling_ratio, cv_iter, count(DISTINCT pipeline) AS n
  FROM candidate_log GROUP BY ALL
)
SELECT c.run_id, c.dataset, c.max_time_mins, c.sampling_ratio, c.cv_iter,
       CASE WHEN has_winner THEN coalesce(n.n, 0) ELSE 0 END::BIGINT AS n_candidates, stated
FROM cells c LEFT JOIN n USING (run_id, dataset, max_time_mins, sampling_ratio, cv_iter)"""

BACKFILL_REFITS_SQL = """
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, dataset, max_time_mins, sampling_ratio, cv_iter
                                 ORDER BY written_at DESC, CASE WHEN isnan(score_refitted) THEN NULL ELSE score_refitted END DESC NULLS LAST,
                                          fitted_pipeline ASC NULLS LAST) AS rn
    FROM run_log) WHERE rn = 1
), f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, dataset, max_time_mins, sampling_ratio, cv_iter
                                 ORDER BY refit_ts DESC, score_refitted DESC NULLS LAST, refit_time DESC NULLS LAST) AS rn
    FROM refit_log) WHERE rn = 1
)
SELECT r.run_id, r.dataset, r.max_time_mins, r.sampling_ratio, r.cv_iter,
       CASE WHEN isnan(r.score_refitted) THEN NULL ELSE r.score_refitted END AS old_score_refitted,
       CASE WHEN r.fitted_pipeline IS NOT NULL AND (r.score_refitted IS NULL OR isnan(r.score_refitted))
            THEN f.score_refitted ELSE CASE WHEN isnan(r.score_refitted) THEN NULL ELSE r.score_refitted END END AS score_refitted,
       CASE WHEN r.fitted_pipeline IS NOT NULL AND (r.score_refitted IS NULL OR isnan(r.score_refitted)) THEN f.refit_time END AS refit_time
FROM r LEFT JOIN f USING (run_id, dataset, max_time_mins, sampling_ratio, cv_iter)"""

EXPORT_RUNS_CSV_SQL = "WITH " + RUNS_CTE + """
SELECT run_id, dataset, max_time_mins, sampling_ratio, cv_iter, score, score_refitted, fitted_pipeline,
       pipelines_explored, to_json(pareto_front_fitted_pipelines)::VARCHAR AS pareto_front_json,
       CASE WHEN errors IS NULL THEN NULL ELSE to_json(errors)::VARCHAR END AS errors_json
FROM runs"""

INGEST_RUN_LOGS_SQL = "WITH " + RUNS_CTE + """
SELECT run_id, run_ts, dataset, max_time_mins, sampling_ratio, cv_iter, train_sizes, score, score_refitted,
       train_score, fitted_pipeline, pipelines_explored, train_fit_time, test_score_time, total_exec_time_secs,
       name, written_at
FROM runs"""


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return T.run_log(spark, folder)


def mean_by_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scores, fit time and cell counts per dataset, budget and ratio."""
    return R.mean_by_ratio(_runs(spark, folder))


def score_matrix(spark: SparkSession, folder: str, datasets=None, ratios=None) -> DataFrame:
    """Wide table of mean refitted score per dataset and budget, one column per study ratio."""
    return R.score_matrix(_runs(spark, folder), datasets=datasets, ratios=ratios)


def explored_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Wide table of mean pipelines explored over successful cells."""
    return R.explored_matrix(_runs(spark, folder))


def fit_time_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Wide table of mean search time in whole minutes over successful cells."""
    return R.fit_time_matrix(_runs(spark, folder))


def unpivot_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """The score matrix back in long form, one row per non-null cell."""
    return R.unpivot_ratios(R.score_matrix(_runs(spark, folder)))


def best_ratio(spark: SparkSession, folder: str, measure: str = "score_refitted") -> DataFrame:
    """Short-budget best ratio per dataset, leaving out the largest ratio unless it is alone."""
    return R.best_ratio(R.mean_by_ratio(_runs(spark, folder)), measure="mean_" + measure)


def flag_best(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each dataset and budget's best ratio, ratio 1.0 included."""
    return R.flag_best(R.mean_by_ratio(_runs(spark, folder)))


def delta_vs_full(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage-point difference of each ratio from the full-data score."""
    return R.delta_vs_full(R.mean_by_ratio(_runs(spark, folder)))


def best_vs_full(spark: SparkSession, folder: str, measure: str = "score_refitted") -> DataFrame:
    """Scores and pipeline counts at the short-budget best ratio and at 1.0, per dataset and budget."""
    runs = _runs(spark, folder)
    best = R.best_ratio(R.mean_by_ratio(runs), measure="mean_" + measure)
    return R.best_vs_full(runs, best, measure=measure)


def compare_budgets(spark: SparkSession, folder: str, excluded=None) -> DataFrame:
    """Short against long budget at the best ratio and at full data."""
    return R.compare_budgets(_runs(spark, folder), T.read_table(spark, folder, "dataset_catalog"), datasets=excluded)


def distinct_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets per budget and in both."""
    return R.distinct_datasets(T.read_table(spark, folder, "run_log"))


def runs_in_both_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log rows of datasets with results under both budgets."""
    return R.runs_in_both_budgets(_runs(spark, folder)).select(
        "run_id", "dataset", "max_time_mins", "sampling_ratio", "cv_iter", "score", "score_refitted", "pipelines_explored"
    )


def failed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Failed cells and their error phases per dataset and ratio."""
    return R.failed_cells(_runs(spark, folder))


def run_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Start stamp and elapsed time per invocation."""
    return R.run_stamp(T.read_table(spark, folder, "run_log"))


def curve_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per invocation and ratio: mean and deviation of the three scores."""
    return R.curve_summary(_runs(spark, folder))


def complete_experiments(spark: SparkSession, folder: str, min_rows: int = 25) -> DataFrame:
    """Short-budget invocations with at least ``min_rows`` logged rows."""
    return R.complete_experiments(_runs(spark, folder), min_rows=min_rows)


def candidates_explored(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct candidates per cell against the stated count."""
    return R.candidates_explored(T.read_table(spark, folder, "run_log"), T.read_table(spark, folder, "candidate_log"))


def backfill_refits(spark: SparkSession, folder: str, stored_log: str | None = None) -> DataFrame:
    """Refit scores merged into the run log by run key.

    With ``stored_log``, the folder that ``ingest_run_logs`` wrote, refits are merged into its newest version.  If
    they fill any score, the result is written as the next version.
    """
    refits = T.refit_log(spark, folder)
    if stored_log is None:
        return R.backfill_refits(T.run_log(spark, folder, distinct=False), refits)
    runs, version = O.latest_run_log(spark, stored_log, T.run_log(spark, folder).schema)
    merged = R.merge_refits(runs, refits)
    if not merged.where("old_score_refitted IS NULL AND score_refitted IS NOT NULL").isEmpty():
        O.write_run_log(merged.select(*runs.columns), stored_log, version + 1)
    return R.backfill_refits(runs, refits)


def export_runs_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The run log flattened for CSV: nested columns as JSON text.  Written to ``out`` and read back if given."""
    flat = R.export_runs_flat(_runs(spark, folder))
    if out is None:
        return flat
    O.write_csv(flat, out)
    return O.read_csv(spark, out, flat.schema)


INGESTED_COLUMNS = [
    "run_id", "run_ts", "dataset", "max_time_mins", "sampling_ratio", "cv_iter", "train_sizes", "score",
    "score_refitted", "train_score", "fitted_pipeline", "pipelines_explored", "train_fit_time",
    "test_score_time", "total_exec_time_secs", "name", "written_at",
]


def ingest_run_logs(spark: SparkSession, folder: str, stored_log: str | None = None) -> DataFrame:
    """All run-log rows, exact repeats once, NaN stored as null.

    With ``stored_log``, all columns, nested ones too, are written there, partitioned by budget and dataset.
    """
    runs = _runs(spark, folder)
    if stored_log is not None:
        O.write_run_log(runs, stored_log)
        runs, _ = O.latest_run_log(spark, stored_log, runs.schema)
    return runs.select(*INGESTED_COLUMNS)


COMPARE_RATIOS_WITH_FULL_SQL = "WITH " + MEANS_CTE + """,
pairs AS (
  SELECT m.max_time_mins, m.sampling_ratio, round(m.mean_score_refitted - f.mean_score_refitted, 9) AS gain
  FROM means m JOIN means f ON m.dataset = f.dataset AND m.max_time_mins = f.max_time_mins AND f.sampling_ratio = 1.0
  WHERE m.sampling_ratio <> 1.0 AND m.mean_score_refitted IS NOT NULL AND f.mean_score_refitted IS NOT NULL
),
counts AS (
  SELECT max_time_mins, sampling_ratio, count(*) AS n_datasets, count(*) FILTER (gain > 0) AS n_better, count(*) FILTER (gain = 0) AS n_equal,
         count(*) FILTER (gain < 0) AS n_worse, avg(gain) AS mean_gain
  FROM pairs GROUP BY ALL
)
SELECT *, CASE WHEN n_better + n_worse = 0 THEN 1.0 ELSE least(1.0, 2 * list_sum(list_transform(
         generate_series(greatest(n_better, n_worse), n_better + n_worse),
         lambda i: exp(lgamma(n_better + n_worse + 1) - lgamma(i + 1) - lgamma(n_better + n_worse - i + 1) - (n_better + n_worse) * ln(2))))) END AS p_value
FROM counts"""

SEARCH_CONVERGENCE_SQL = """
WITH c AS (SELECT *, operator_count <> 5000 AND isfinite(internal_cv_score) AS ok FROM candidate_log),
g AS (SELECT DISTINCT run_id, dataset, max_time_mins, sampling_ratio, cv_iter, generation FROM c),
upto AS (
  SELECT g.*, count(DISTINCT c.pipeline) AS n_pipelines, max(c.internal_cv_score) FILTER (c.ok) AS best_score
  FROM g JOIN c USING (run_id, dataset, max_time_mins, sampling_ratio, cv_iter) WHERE c.generation <= g.generation GROUP BY ALL
)
SELECT u.*, (SELECT min(c.generation) FROM c WHERE c.ok AND c.internal_cv_score = u.best_score AND (c.run_id, c.dataset, c.max_time_mins, c.sampling_ratio, c.cv_iter)
             = (u.run_id, u.dataset, u.max_time_mins, u.sampling_ratio, u.cv_iter)) AS best_generation
FROM upto u"""


def compare_ratios_with_full(spark: SparkSession, folder: str) -> DataFrame:
    """Does searching on a sample beat searching on all data?  One sign test per budget and ratio, over all datasets."""
    return R.compare_ratios_with_full(R.mean_by_ratio(T.run_log(spark, folder)))


def search_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """How every cell's best candidate improves over the generations."""
    return R.search_convergence(T.candidate_log(spark, folder, distinct=False))
