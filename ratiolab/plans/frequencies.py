"""Operator-frequency jobs over candidate logs and saved frequency cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratiolab.operators import frequencies as Q
from ratiolab.plans.reports import RUNS_CTE
from ratiolab.sources import tables as T

TOKENS_OF = """
SELECT run_id, dataset, max_time_mins, sampling_ratio, cv_iter, pipeline, operator_count, position::INT AS position,
       pieces[position] AS operator
FROM (SELECT *, unnest(range(1, len(pieces) + 1)) AS position
      FROM (SELECT *, list_slice(string_split(pipeline, '('), 1, greatest(operator_count, 0)) AS pieces FROM {src}))
WHERE NOT starts_with(pieces[position], 'input_matrix') AND operator_count <> 5000"""

COUNTED_CTE = RUNS_CTE + """,
complete AS (SELECT run_id FROM runs GROUP BY run_id HAVING bool_and(max_time_mins = 5) AND count(*) >= 25),
won AS (SELECT DISTINCT run_id, dataset, max_time_mins, sampling_ratio, cv_iter FROM runs WHERE fitted_pipeline IS NOT NULL),
counted AS (
  SELECT DISTINCT c.* FROM candidate_log c
  WHERE c.run_id IN (SELECT run_id FROM complete)
    AND EXISTS (SELECT 1 FROM won w WHERE w.run_id = c.run_id AND w.dataset = c.dataset AND w.max_time_mins = c.max_time_mins
                AND w.sampling_ratio = c.sampling_ratio AND w.cv_iter = c.cv_iter)
),
tokens AS (""" + TOKENS_OF.format(src="counted") + """),
counts AS (SELECT dataset, sampling_ratio, operator, count(*) AS n FROM tokens GROUP BY ALL),
shares AS (SELECT dataset, sampling_ratio, operator, n / sum(n) OVER (PARTITION BY dataset, sampling_ratio) AS share FROM counts),
pooled AS (
  SELECT s.sampling_ratio, operator, s.s / sum(s.s) OVER (PARTITION BY s.sampling_ratio) AS pooled, d.n_datasets
  FROM (SELECT sampling_ratio, operator, sum(share) AS s FROM shares GROUP BY ALL) s
  JOIN (SELECT sampling_ratio, count(DISTINCT dataset) AS n_datasets FROM shares GROUP BY ALL) d USING (sampling_ratio)
),
top AS (
  SELECT * FROM (SELECT sampling_ratio, row_number() OVER (PARTITION BY sampling_ratio ORDER BY pooled DESC, operator) AS rank,
                        operator, pooled FROM pooled) WHERE rank <= 5
)"""

OPERATOR_TOKENS_SQL = "WITH c AS (SELECT DISTINCT * FROM candidate_log)\n" + """
SELECT run_id, dataset, sampling_ratio, cv_iter, pipeline, position, operator FROM (""" + TOKENS_OF.format(src="c") + ")"

OPERATOR_COUNTS_SQL = "WITH " + COUNTED_CTE + "\nSELECT * FROM counts"

OPERATOR_SHARES_SQL = "WITH " + COUNTED_CTE + "\nSELECT * FROM shares"

OPERATOR_TOTALS_SQL = "WITH " + COUNTED_CTE + """,
per AS (
  SELECT c.dataset, c.sampling_ratio,
         CASE WHEN c.operator_count = 5000 THEN 0
              ELSE len(list_filter(list_slice(string_split(c.pipeline, '('), 1, greatest(c.operator_count, 0)),
                                   lambda x: NOT starts_with(x, 'input_matrix'))) END AS k
  FROM counted c
)
SELECT dataset, sampling_ratio, sum(k)::BIGINT AS total_operators, count(*) AS total_pipelines
FROM per GROUP BY ROLLUP (dataset, sampling_ratio)"""

OPERATORS_PER_CANDIDATE_SQL = "WITH " + COUNTED_CTE + """,
per AS (
  SELECT c.dataset, c.sampling_ratio,
         sum(CASE WHEN c.operator_count = 5000 THEN 0
              ELSE len(list_filter(list_slice(string_split(c.pipeline, '('), 1, greatest(c.operator_count, 0)),
                                   lambda x: NOT starts_with(x, 'input_matrix'))) END) AS ops, count(*) AS pipes
  FROM counted c GROUP BY ALL
)
SELECT sampling_ratio, avg(ops / pipes) AS mean_length, stddev_pop(ops / pipes) AS std_length, count(*) AS n_datasets
FROM per WHERE pipes > 0 GROUP BY sampling_ratio"""

POOLED_FREQUENCIES_SQL = "WITH " + COUNTED_CTE + "\nSELECT * FROM pooled"

TOP_OPERATORS_SQL = "WITH " + COUNTED_CTE + "\nSELECT * FROM top"

TOP_OPERATOR_SERIES_SQL = "WITH " + COUNTED_CTE + """,
first AS (
  SELECT operator, dense_rank() OVER (ORDER BY fr, fk) AS first_seen
  FROM (SELECT operator, arg_min(sampling_ratio, (sampling_ratio, rank)) AS fr, min((sampling_ratio, rank)) AS f,
               arg_min(rank, (sampling_ratio, rank)) AS fk FROM top GROUP BY operator)
),
ratios AS (SELECT DISTINCT sampling_ratio FROM pooled)
SELECT f.operator, f.first_seen, r.sampling_ratio, coalesce(p.pooled, 0.0) AS pooled
FROM first f CROSS JOIN ratios r
LEFT JOIN pooled p ON p.operator = f.operator AND p.sampling_ratio = r.sampling_ratio"""

PARETO_FRONT_SQL = """
WITH ok AS (
  SELECT run_id, dataset, max_time_mins, sampling_ratio, cv_iter, operator_count, pipeline, max(internal_cv_score) AS s
  FROM candidate_log
  WHERE operator_count <> 5000 AND internal_cv_score IS NOT NULL AND isfinite(internal_cv_score)
  GROUP BY ALL
)
SELECT a.run_id, a.dataset, a.max_time_mins, a.sampling_ratio, a.cv_iter, a.operator_count, a.s AS internal_cv_score,
       min(a.pipeline) AS pipeline
FROM ok a
WHERE NOT EXISTS (
  SELECT 1 FROM ok b
  WHERE b.run_id = a.run_id AND b.dataset = a.dataset AND b.max_time_mins = a.max_time_mins
    AND b.sampling_ratio = a.sampling_ratio AND b.cv_iter = a.cv_iter
    AND ((b.operator_count <= a.operator_count AND b.s > a.s) OR (b.operator_count < a.operator_count AND b.s >= a.s)))
GROUP BY ALL"""

SAVED_CTE = """
cells AS (
  SELECT DISTINCT * REPLACE (value AS value),
         CASE WHEN starts_with(ratio_column, 'sampling_ratio') THEN TRY_CAST(ratio_column[15:] AS DOUBLE) END AS sampling_ratio
  FROM frequency_cells
)"""

SCAN_FREQUENCIES_SQL = "WITH " + SAVED_CTE + """
SELECT DISTINCT dataset, max_time_mins, sampling_ratio, operator, value AS share
FROM cells
WHERE operator NOT IN ('total_operators', 'total_pipelines') AND value IS NOT NULL AND sampling_ratio IS NOT NULL"""

FREQUENCY_TOTALS_SQL = "WITH " + SAVED_CTE + """
SELECT dataset, max_time_mins, sampling_ratio,
       max(CASE WHEN operator = 'total_operators' THEN round(value)::BIGINT END) AS total_operators,
       max(CASE WHEN operator = 'total_pipelines' THEN round(value)::BIGINT END) AS total_pipelines
FROM cells
WHERE operator IN ('total_operators', 'total_pipelines') AND value IS NOT NULL AND sampling_ratio IS NOT NULL
GROUP BY ALL"""

POOLED_SAVED_FREQUENCIES_SQL = "WITH " + SAVED_CTE + """,
shares AS (SELECT DISTINCT dataset, max_time_mins, sampling_ratio, operator, value AS share FROM cells
           WHERE operator NOT IN ('total_operators', 'total_pipelines') AND value IS NOT NULL AND sampling_ratio IS NOT NULL),
pooled AS (
  SELECT sampling_ratio, operator, s / sum(s) OVER (PARTITION BY sampling_ratio) AS pooled
  FROM (SELECT sampling_ratio, operator, sum(share) AS s FROM shares GROUP BY ALL)
)
SELECT sampling_ratio, operator, pooled,
       row_number() OVER (PARTITION BY sampling_ratio ORDER BY pooled DESC, operator)::INT AS rank
FROM pooled WHERE pooled <> 0"""


def _counted(spark: SparkSession, folder: str) -> DataFrame:
    return Q.counted_candidates(T.run_log(spark, folder), T.candidate_log(spark, folder))


def operator_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Counted operator tokens of every candidate pipeline."""
    return Q.operator_tokens(T.candidate_log(spark, folder))


def operator_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Operator occurrences per dataset and ratio over complete short-budget runs."""
    return Q.operator_counts(_counted(spark, folder))


def operator_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Operator and pipeline totals per dataset and ratio, per dataset, and overall."""
    return Q.operator_totals(_counted(spark, folder))


def operator_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator's share of the occurrences within a dataset and ratio."""
    return Q.operator_shares(Q.operator_counts(_counted(spark, folder)))


def operators_per_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Operators per pipeline by ratio: mean and population deviation across datasets."""
    return Q.operators_per_candidate(Q.operator_totals(_counted(spark, folder)))


def _pooled(spark: SparkSession, folder: str) -> DataFrame:
    return Q.pool_shares(Q.operator_shares(Q.operator_counts(_counted(spark, folder))))


def pooled_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Operator shares pooled across datasets with equal weight."""
    return _pooled(spark, folder)


def top_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent pooled operators per ratio."""
    return Q.top_operators(_pooled(spark, folder))


def top_operator_series(spark: SparkSession, folder: str) -> DataFrame:
    """Whole pooled series of each operator that reaches a top five."""
    pooled = _pooled(spark, folder)
    return Q.top_operator_series(pooled, Q.top_operators(pooled))


def pareto_front(spark: SparkSession, folder: str) -> DataFrame:
    """Non-dominated candidates per cell on operator count and internal score."""
    return Q.pareto_front(T.read_table(spark, folder, "candidate_log"))


def scan_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Saved frequency cells as a long table of shares."""
    return Q.scan_frequencies(T.read_table(spark, folder, "frequency_cells"))


def frequency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Operator and pipeline totals from the saved frequency cells."""
    return Q.frequency_totals(T.read_table(spark, folder, "frequency_cells"))


def pooled_saved_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Saved shares pooled across datasets, ranked per ratio."""
    return Q.pooled_saved_frequencies(Q.scan_frequencies(T.read_table(spark, folder, "frequency_cells")))
