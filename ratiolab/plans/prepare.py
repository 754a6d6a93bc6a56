"""Preparation jobs: validate and code labelled rows, profile datasets, impute, check requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.operators import groups
from ratiolab.operators import prepare as P
from ratiolab.operators import reports as R
from ratiolab.operators import requests as Q
from ratiolab.operators import sampling as S
from ratiolab.operators.guards import broadcast_if_small
from ratiolab.sources import delimited
from ratiolab.sources import outputs as O
from ratiolab.sources import tables as T

CLEAN_CTE = """
lens AS (
  SELECT dataset, arg_max(l, (c, l)) AS usual_length
  FROM (SELECT dataset, len(features) AS l, count(*) AS c FROM labelled_rows WHERE features IS NOT NULL GROUP BY ALL)
  GROUP BY dataset
),
codes AS (
  SELECT dataset, target, (row_number() OVER (PARTITION BY dataset ORDER BY target) - 1)::INT AS code, n_rows
  FROM (SELECT dataset, target, count(*) AS n_rows FROM labelled_rows WHERE target IS NOT NULL GROUP BY ALL)
),
clean AS (
  SELECT r.row_id, r.dataset, list_transform(r.features, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS features,
         c.code AS label
  FROM labelled_rows r JOIN lens l USING (dataset) JOIN codes c USING (dataset, target)
  WHERE r.features IS NOT NULL AND r.target IS NOT NULL AND len(r.features) = l.usual_length
    AND len(list_filter(r.features, lambda x: x = 'inf'::DOUBLE OR x = '-inf'::DOUBLE)) = 0
),
longform AS (
  SELECT row_id, dataset, generate_subscripts(features, 1) - 1 AS pos, unnest(features) AS v FROM clean
),
medians AS (SELECT dataset, pos, median(v) AS median FROM longform WHERE v IS NOT NULL GROUP BY ALL),
imputed AS (
  SELECT l.row_id, l.dataset, list(coalesce(l.v, m.median) ORDER BY l.pos) AS features
  FROM longform l JOIN medians m USING (dataset, pos) GROUP BY l.row_id, l.dataset
)"""

INGEST_LABELLED_DATASET_SQL = "WITH " + CLEAN_CTE + "\nSELECT row_id, dataset, features, label FROM clean"

LABEL_DICTIONARY_SQL = "WITH " + CLEAN_CTE + "\nSELECT dataset, target, code, n_rows FROM codes"

IMPUTE_MEDIAN_SQL = "WITH " + CLEAN_CTE + "\nSELECT row_id, dataset, features FROM imputed"

VALIDATE_DATASET_SQL = "WITH " + CLEAN_CTE + """
SELECT dataset, count(*) AS n_rows,
       count(*) FILTER (WHERE features IS NULL) AS n_null_features,
       count(*) FILTER (WHERE target IS NULL) AS n_null_target,
       count(*) FILTER (WHERE len(list_filter(features, lambda x: x IS NULL OR isnan(x))) > 0) AS n_missing,
       count(*) FILTER (WHERE len(list_filter(features, lambda x: x = 'inf'::DOUBLE OR x = '-inf'::DOUBLE)) > 0) AS n_nonfinite,
       count(*) FILTER (WHERE features IS NOT NULL AND len(features) <> usual_length) AS n_ragged,
       count(DISTINCT target) AS n_classes,
       (count(*) FILTER (WHERE len(list_filter(features, lambda x: x = 'inf'::DOUBLE OR x = '-inf'::DOUBLE)) > 0) = 0
        AND count(*) FILTER (WHERE features IS NOT NULL AND len(features) <> usual_length) = 0
        AND count(*) FILTER (WHERE features IS NULL) = 0 AND count(DISTINCT target) >= 2
        AND count(*) - count(*) FILTER (WHERE target IS NULL) >= 2) AS valid
FROM labelled_rows LEFT JOIN lens USING (dataset) GROUP BY dataset"""

PROFILE_CTE = """
profile AS (
  SELECT p.dataset, c.name, p.n_instances, p.n_features, p.n_classes, c.n_instances AS stated_instances
  FROM (SELECT dataset, count(*) AS n_instances, max(len(features))::INT AS n_features, count(DISTINCT target)::INT AS n_classes
        FROM labelled_rows WHERE target IS NOT NULL AND features IS NOT NULL GROUP BY dataset) p
  LEFT JOIN dataset_catalog c USING (dataset)
)"""

DATASET_PROFILE_SQL = "WITH " + PROFILE_CTE + "\nSELECT * FROM profile"

DATASET_REPORT_SQL = "WITH " + PROFILE_CTE + """
SELECT d.dataset, regexp_replace(c.name, '^\\s+|\\s+$', '', 'g') AS name, p.n_instances, p.n_features, p.n_classes,
       row_number() OVER (ORDER BY p.n_instances ASC NULLS LAST, d.dataset)::INT AS size_rank
FROM (SELECT DISTINCT dataset FROM run_log) d
LEFT JOIN dataset_catalog c USING (dataset) LEFT JOIN profile p USING (dataset)"""

VALID_REQUESTS_CTE = """
checked AS (
  SELECT r.request_id,
         CASE WHEN r.dataset NOT IN (SELECT dataset FROM dataset_catalog) THEN 'unknown_dataset'
              WHEN r.sampling_ratios IS NULL OR len(r.sampling_ratios) = 0 THEN 'no_ratios'
              WHEN len(list_filter(r.sampling_ratios, lambda x: x IS NULL OR isnan(x) OR x <= 0 OR (x > 1 AND x <> floor(x)))) > 0 THEN 'bad_ratio'
              WHEN len(list_filter(r.sampling_ratios, lambda x: x > 1)) > 0 AND len(list_filter(r.sampling_ratios, lambda x: x <= 1)) > 0 THEN 'mixed_ratios'
              WHEN r.cv < 2 THEN 'bad_cv'
              WHEN r.search <> 'evolutionary' THEN 'bad_search'
              WHEN r.rerun_best NOT IN (0, 1, 2) THEN 'bad_rerun'
         END AS reason
  FROM job_requests r
),
valid_requests AS (SELECT * FROM job_requests WHERE request_id IN (SELECT request_id FROM checked WHERE reason IS NULL))"""

VALIDATE_JOB_REQUESTS_SQL = "WITH " + VALID_REQUESTS_CTE + "\nSELECT request_id, reason IS NULL AS valid, reason FROM checked"

CHOOSE_METRIC_SQL = """
WITH classes AS (SELECT dataset, count(DISTINCT target) AS n FROM labelled_rows WHERE target IS NOT NULL GROUP BY dataset),
m AS (SELECT r.request_id, coalesce(r.scoring, 'f1_macro') AS metric, coalesce(c.n, 0)::BIGINT AS n_classes
      FROM job_requests r LEFT JOIN classes c USING (dataset))
SELECT request_id, metric,
       array_to_string(list_transform(string_split(replace(metric, '_', ' '), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label,
       n_classes,
       NOT ((metric = 'roc_auc' AND n_classes <> 2) OR n_classes < 2
            OR metric NOT IN ('f1_macro', 'balanced_accuracy', 'roc_auc', 'neg_log_loss')) AS usable
FROM m"""

SIZES_CTE = CLEAN_CTE + "," + VALID_REQUESTS_CTE + """,
n AS (SELECT dataset, count(*) AS n_rows FROM clean GROUP BY dataset),
req AS (
  SELECT v.*, (coalesce(n.n_rows, 0) - ceil(coalesce(n.n_rows, 0) / v.cv))::BIGINT AS n_train,
         len(list_filter(v.sampling_ratios, lambda x: x <= 1)) = 0 AS sizes
  FROM valid_requests v LEFT JOIN n USING (dataset)
),
expl AS (
  SELECT request_id, n_train, sizes, unnest(sampling_ratios) AS sampling_ratio, unnest(range(len(sampling_ratios))) AS pos
  FROM req WHERE NOT sizes OR len(list_filter(sampling_ratios, lambda x: x > n_train)) = 0
),
sized AS (
  SELECT *, CASE WHEN sizes THEN sampling_ratio::BIGINT
                 ELSE least(greatest(floor(sampling_ratio * n_train), 1), n_train)::BIGINT END AS train_size FROM expl
),
train_sizes AS (
  SELECT request_id, sampling_ratio, train_size, n_train FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, train_size ORDER BY pos) AS rn FROM sized) WHERE rn = 1
)"""

TRANSLATE_TRAIN_SIZES_SQL = "WITH " + SIZES_CTE + "\nSELECT * FROM train_sizes"

PENDING_CELLS_SQL = "WITH " + VALID_REQUESTS_CTE + """,
grid AS (
  SELECT request_id, dataset, max_time_mins, sampling_ratio, unnest(range(cv)) AS cv_iter
  FROM (SELECT request_id, dataset, max_time_mins, cv, unnest(list_distinct(sampling_ratios)) AS sampling_ratio
        FROM valid_requests WHERE len(list_filter(sampling_ratios, lambda x: x <= 0 OR x > 1)) = 0)
)
SELECT request_id, dataset, max_time_mins, sampling_ratio, cv_iter::INT AS cv_iter FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM run_log r WHERE r.dataset = g.dataset AND r.max_time_mins = g.max_time_mins
                  AND r.sampling_ratio = g.sampling_ratio AND r.cv_iter = g.cv_iter
                  AND r.score IS NOT NULL AND NOT isnan(r.score))"""

COMPONENTS_ONLY_SQL = "SELECT component, min(position) AS position, count(param) AS n_values FROM search_space GROUP BY component"

LIMIT_POLY_DEGREE_SQL = "WITH " + CLEAN_CTE + """
SELECT l.dataset, s.position, s.component, s.param, s.value
FROM lens l CROSS JOIN search_space s
WHERE NOT coalesce(s.component = 'PolynomialFeatures' AND s.param = 'degree' AND TRY_CAST(s.value AS DOUBLE) > 2
                   AND l.usual_length >= 50, false)"""

OVERSAMPLE_SQL = "WITH " + CLEAN_CTE + """,
c AS (SELECT dataset, label, count(*) AS c FROM clean GROUP BY ALL),
m AS (SELECT *, max(c) OVER (PARTITION BY dataset) AS big FROM c),
r AS (SELECT k.row_id, k.dataset, k.label, m.big, m.c,
             row_number() OVER (PARTITION BY k.dataset, k.label ORDER BY k.row_id) AS rn FROM clean k JOIN m USING (dataset, label))
SELECT row_id, dataset, label, unnest(range(1, (big // c) + CASE WHEN rn <= big % c THEN 1 ELSE 0 END + 1))::INT AS copy FROM r"""


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, "labelled_rows")


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    return P.clean_rows(_rows(spark, folder))[0]


def ingest_labelled_dataset(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Valid labelled rows with NaN as null and integer labels.

    With ``out_folder``, these go to ``clean`` there, partitioned by dataset, the others with a reason to ``quarantine``
    and the codes of all labels to ``label_dictionary``.
    """
    clean, bad = P.clean_rows(_rows(spark, folder))
    if out_folder is None:
        return clean
    out_folder = out_folder.rstrip("/")
    O.write_partitioned(clean, f"{out_folder}/clean", "dataset")
    bad.write.parquet(f"{out_folder}/quarantine")
    label_dictionary(spark, folder).write.parquet(f"{out_folder}/label_dictionary")
    return spark.read.schema(clean.schema).parquet(f"{out_folder}/clean").select(*clean.columns)


def label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Class codes of each dataset's raw targets."""
    return P.label_dictionary(_rows(spark, folder))


def validate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dataset data-quality report and whether it may enter an experiment."""
    return P.validate_dataset(_rows(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Measured size of each dataset beside the catalogue's statement."""
    return P.dataset_profile(_rows(spark, folder), T.read_table(spark, folder, "dataset_catalog"))


def dataset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets with results, ordered by measured size."""
    catalog = T.read_table(spark, folder, "dataset_catalog")
    profile = P.dataset_profile(_rows(spark, folder), catalog)
    return P.dataset_report(T.read_table(spark, folder, "run_log"), profile, catalog)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with gaps filled by the exact per-position median."""
    return P.impute_median(clean_rows(spark, folder)).select("row_id", "dataset", "features")


def validate_job_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each request can run, with the first reason it cannot."""
    return Q.validate_job_requests(T.read_table(spark, folder, "job_requests"), T.read_table(spark, folder, "dataset_catalog"))


def _valid_requests(spark: SparkSession, folder: str) -> DataFrame:
    return Q.valid_requests(T.read_table(spark, folder, "job_requests"), T.read_table(spark, folder, "dataset_catalog"))


def choose_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring metric per request and whether the dataset supports it."""
    return Q.choose_metric(T.read_table(spark, folder, "job_requests"), _rows(spark, folder))


def translate_train_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Exact training-sample sizes per request and kept ratio."""
    return Q.translate_train_sizes(_valid_requests(spark, folder), clean_rows(spark, folder))


def pending_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of valid requests still without a successful run."""
    return Q.pending_cells(_valid_requests(spark, folder), T.run_log(spark, folder))


def rerun_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Ratios each valid request should run, from history where asked."""
    best = R.best_ratio(R.mean_by_ratio(T.run_log(spark, folder)))
    return Q.rerun_ratios(_valid_requests(spark, folder), best)


def scan_search_space(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's configuration resolved to search-space rows."""
    return Q.scan_search_space(spark, T.read_table(spark, folder, "job_requests"), T.read_table(spark, folder, "search_space"))


def components_only(spark: SparkSession, folder: str) -> DataFrame:
    """Search-space components without hyperparameters."""
    return Q.components_only(T.read_table(spark, folder, "search_space"))


def limit_poly_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dataset search space with the polynomial degree capped for wide datasets."""
    return Q.limit_poly_degree(T.read_table(spark, folder, "search_space"), P.usual_length(_rows(spark, folder)))


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded stratified fold of every clean row."""
    return S.stratified_folds(clean_rows(spark, folder), k=k, seed=seed).select("row_id", "dataset", "label", "fold")


def nested_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every (request, fold, ratio) training sample."""
    reqs = _valid_requests(spark, folder)
    clean = clean_rows(spark, folder)
    sizes = Q.translate_train_sizes(reqs, clean)
    # Requests with equal dataset, folds and seed see the same shuffles, so the smallest id stands for all of them.
    shuffle = ["dataset", "cv", "random_state"]
    known = reqs.join(sizes.select("request_id").distinct(), "request_id", "left_semi").select("request_id", "dataset", "cv", F.coalesce("random_state", F.lit(42)).alias("random_state"))
    first = known.groupBy(*shuffle).agg(F.min("request_id").alias("first"))
    cells = sizes.join(known.join(first, shuffle), "request_id").select("request_id", "first", "sampling_ratio", "train_size").checkpoint()
    rows = S.request_rows(first.withColumnRenamed("first", "request_id"), clean.select("row_id", "dataset", "label"))
    folded = S.fold_request_rows(rows).select("request_id", "cv", "seed", "fold", "row_id").checkpoint()
    shared = cells.select(F.col("first").alias("request_id"), F.col("train_size").alias("sampling_ratio"), "train_size").distinct()
    samples = S.sample_rows(folded, shared).select(F.col("request_id").alias("first"), "train_size", "cv_iter", "row_id")
    return samples.join(broadcast_if_small(cells), ["first", "train_size"]).select("request_id", "cv_iter", "sampling_ratio", "row_id")


def sample_stratified(spark: SparkSession, folder: str, ratio: float = 0.1, seed: int = 42) -> DataFrame:
    """Class-proportional sample of every dataset at ``ratio``."""
    return S.sample_stratified(clean_rows(spark, folder), ratio, seed)


def oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Minority classes repeated up to the largest class."""
    return S.oversample(clean_rows(spark, folder))


def sample_kmeans(spark: SparkSession, folder: str, ratio: float = 0.1, k: int = 8, seed: int = 42) -> DataFrame:
    """Cluster-proportional sample of every dataset at ``ratio``: k-means on the median-imputed features, quotas per cluster."""
    return S.sample_kmeans(P.impute_median(clean_rows(spark, folder)), ratio, k, seed).select("row_id", "dataset", "label", "cluster")


def load_delimited_datasets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One numeric feature table from the delivered text files of all datasets.

    Given an ``output`` folder, also writes the table by dataset, the rejected lines with their reasons, and the column
    names and value codes that explain the features.
    """
    found = delimited.load(T.read_table(spark, folder, "source_lines"), T.read_table(spark, folder, "dataset_catalog"))
    if output:
        O.write_partitioned(found.rows, f"{output}/rows", "dataset")
        for name in ("rejected", "columns", "codes"):
            getattr(found, name).write.parquet(f"{output}/{name}")
    return found.rows


def group_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Folds of all orders with a status, by customer, for a model that predicts the status."""
    orders = T.read_table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_orderstatus")
    return groups.group_folds(orders, "o_orderkey", "o_custkey", "o_orderstatus", k, seed)
