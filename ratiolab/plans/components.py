"""Pipeline components run over every dataset's imputed rows.

Each job reads the labelled rows, keeps the valid ones, imputes medians and
applies one component per dataset (statistics over all rows of the
dataset).  Transformer jobs return ``(row_id, dataset, features)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratiolab.operators import decompose as D
from ratiolab.operators import encoders as E
from ratiolab.operators import model_selection as M
from ratiolab.operators import prepare as P
from ratiolab.operators import transforms as X
from ratiolab.plans.prepare import CLEAN_CTE
from ratiolab.sources import tables as T

BY_DATASET = ["dataset"]

LONG_CTE = CLEAN_CTE + """,
lf AS (SELECT row_id, dataset, generate_subscripts(features, 1) AS pos, unnest(features) AS v FROM imputed),
st AS (
  SELECT dataset, pos, min(v) AS lo, max(v) AS hi, avg(v) AS mu, var_pop(v) AS vp, max(abs(v)) AS ma,
         quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM lf GROUP BY dataset, pos
),
lfs AS (SELECT * FROM lf JOIN st USING (dataset, pos))"""

BINARIZE_SQL = "WITH " + CLEAN_CTE + """
SELECT row_id, dataset, list_transform(features, lambda x: CASE WHEN x > 0 THEN 1.0 ELSE 0.0 END) AS features FROM imputed"""

NORMALIZE_SQL = "WITH " + CLEAN_CTE + """,
n AS (SELECT *, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS nrm FROM imputed)
SELECT row_id, dataset,
       CASE WHEN nrm = 0 OR nrm IS NULL THEN features ELSE list_transform(features, lambda x: x / nrm) END AS features
FROM n"""

ZERO_COUNT_SQL = "WITH " + CLEAN_CTE + """
SELECT row_id, dataset,
       list_concat([(len(features) - len(list_filter(features, lambda x: x = 0)))::DOUBLE,
                    len(list_filter(features, lambda x: x = 0))::DOUBLE], features) AS features
FROM imputed"""

POLYNOMIAL_SQL = "WITH " + CLEAN_CTE + """
SELECT row_id, dataset,
       list_concat(features, coalesce(flatten(list_transform(range(1, len(features) + 1),
           lambda i: list_transform(range(i, len(features) + 1), lambda j: features[i] * features[j]))), [])) AS features
FROM imputed"""

MAX_ABS_SCALE_SQL = "WITH " + LONG_CTE + """
SELECT row_id, dataset, list(CASE WHEN ma = 0 THEN v ELSE v / ma END ORDER BY pos) AS features FROM lfs GROUP BY row_id, dataset"""

MIN_MAX_SCALE_SQL = "WITH " + LONG_CTE + """
SELECT row_id, dataset, list(CASE WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo) END ORDER BY pos) AS features
FROM lfs GROUP BY row_id, dataset"""

STANDARD_SCALE_SQL = "WITH " + LONG_CTE + """
SELECT row_id, dataset, list(CASE WHEN vp = 0 THEN v - mu ELSE (v - mu) / sqrt(vp) END ORDER BY pos) AS features
FROM lfs GROUP BY row_id, dataset"""

ROBUST_SCALE_SQL = "WITH " + LONG_CTE + """
SELECT row_id, dataset, list((v - med) / CASE WHEN iqr = 0 THEN 1.0 ELSE iqr END ORDER BY pos) AS features
FROM lfs GROUP BY row_id, dataset"""

VARIANCE_THRESHOLD_SQL = "WITH " + LONG_CTE + """
SELECT row_id, dataset, coalesce(list(v ORDER BY pos) FILTER (WHERE vp > 0), []::DOUBLE[]) AS features
FROM lfs GROUP BY row_id, dataset"""


def imputed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows of every dataset with gaps filled by the dataset's position medians."""
    clean = P.clean_rows(T.read_table(spark, folder, "labelled_rows"))[0]
    return P.impute_median(clean).persist()


def _features(df: DataFrame) -> DataFrame:
    return df.select("row_id", "dataset", "features")


def binarize(spark: SparkSession, folder: str, threshold: float = 0.0) -> DataFrame:
    """Features as 1.0 above ``threshold``, else 0.0."""
    return _features(X.binarize(imputed_rows(spark, folder), threshold))


def normalize(spark: SparkSession, folder: str, norm: str = "l2") -> DataFrame:
    """Each row scaled to unit norm."""
    return _features(X.normalize(imputed_rows(spark, folder), norm))


def zero_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of non-zero and zero values prepended to each row."""
    return _features(X.zero_count(imputed_rows(spark, folder)))


def polynomial(spark: SparkSession, folder: str) -> DataFrame:
    """Values followed by all degree-2 products."""
    return _features(X.polynomial(imputed_rows(spark, folder)))


def max_abs_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Positions divided by their largest magnitude in the dataset."""
    return _features(X.max_abs_scale(imputed_rows(spark, folder), BY_DATASET))


def min_max_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Positions scaled to [0, 1] within the dataset."""
    return _features(X.min_max_scale(imputed_rows(spark, folder), BY_DATASET))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Positions centred and divided by their population deviation."""
    return _features(X.standard_scale(imputed_rows(spark, folder), BY_DATASET))


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Positions centred on the median and divided by the interquartile range."""
    return _features(X.robust_scale(imputed_rows(spark, folder), BY_DATASET))


def variance_threshold(spark: SparkSession, folder: str, threshold: float = 0.0) -> DataFrame:
    """Positions of population variance above ``threshold`` only."""
    return _features(X.variance_threshold(imputed_rows(spark, folder), BY_DATASET, threshold))


def select_percentile(spark: SparkSession, folder: str, percentile: float = 10.0) -> DataFrame:
    """The top ``percentile`` per cent of positions by ANOVA F against the label."""
    return _features(X.select_percentile(imputed_rows(spark, folder), BY_DATASET, percentile))


def select_fwe(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """Positions with ANOVA p-value below ``alpha`` / number of positions."""
    return _features(X.select_fwe(imputed_rows(spark, folder), BY_DATASET, alpha))


def rbf_features(spark: SparkSession, folder: str, gamma: float = 0.1, n_components: int = 100, seed: int = 42) -> DataFrame:
    """Random Fourier features approximating an RBF kernel of width ``gamma``."""
    return _features(X.rbf_features(imputed_rows(spark, folder), BY_DATASET, gamma, n_components, seed))


def one_hot(spark: SparkSession, folder: str, max_values: int = 10, minimum_fraction: float = 0.05) -> DataFrame:
    """Indicators for positions with at most ``max_values`` distinct values (rarer than ``minimum_fraction`` pooled), then the other positions."""
    return _features(E.one_hot(imputed_rows(spark, folder), BY_DATASET, max_values, minimum_fraction))


def pca(spark: SparkSession, folder: str, n_components: int | None = None) -> DataFrame:
    """Centred features projected on the dataset's principal axes, largest variance first."""
    return _features(D.pca(imputed_rows(spark, folder), BY_DATASET, n_components))


def ica(spark: SparkSession, folder: str, n_components: int | None = None, seed: int = 42) -> DataFrame:
    """Independent components (parallel FastICA, log-cosh contrast) of each dataset's features."""
    return _features(D.ica(imputed_rows(spark, folder), BY_DATASET, n_components, seed=seed))


def agglomerate_features(spark: SparkSession, folder: str, n_clusters: int = 2, linkage: str = "ward", affinity: str = "euclidean") -> DataFrame:
    """Means of clusters of similar positions (clusters ordered by their first position)."""
    return _features(D.agglomerate_features(imputed_rows(spark, folder), BY_DATASET, n_clusters, linkage, affinity))


def nystroem(spark: SparkSession, folder: str, kernel: str = "rbf", gamma: float | None = None, n_components: int = 100, seed: int = 42) -> DataFrame:
    """Kernel features against up to ``n_components`` seeded landmark rows of the dataset."""
    return _features(E.nystroem(imputed_rows(spark, folder), BY_DATASET, kernel, gamma, n_components, seed=seed))


def select_from_model(spark: SparkSession, folder: str, threshold: float | str = "mean", n_trees: int = 100) -> DataFrame:
    """Positions whose forest importance reaches ``threshold`` (the mean importance by default)."""
    return _features(M.select_from_model(imputed_rows(spark, folder), BY_DATASET, threshold, n_trees))


def rfe(spark: SparkSession, folder: str, step: float = 0.2, n_trees: int = 100) -> DataFrame:
    """Positions left after recursively dropping the weakest by forest importance, down to half of them."""
    return _features(M.rfe(imputed_rows(spark, folder), BY_DATASET, step=step, n_trees=n_trees))


def combine_features(spark: SparkSession, folder: str) -> DataFrame:
    """Two branches over the same input rows, concatenated: the standardised positions, then the binarised positions.

    Both branches are computed as columns of the same rows, so the
    concatenation needs no join.
    """
    rows = imputed_rows(spark, folder)
    left = X.standard_scale(rows, BY_DATASET, out_col="__left")
    both = X.binarize(left, out_col="__right")
    return _features(X.combine_features(both, "__left", "__right"))
