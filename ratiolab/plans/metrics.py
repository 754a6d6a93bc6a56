"""Metric jobs over stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratiolab.operators import metrics as M
from ratiolab.sources import tables as T

PREDS_CTE = "preds AS (SELECT DISTINCT * FROM predictions)"
CELL = "run_id, dataset, max_time_mins, sampling_ratio, cv_iter"

F1_CTE = PREDS_CTE + f""",
classes AS (SELECT DISTINCT {CELL}, label AS cls FROM preds UNION SELECT DISTINCT {CELL}, prediction FROM preds),
f1 AS (
  SELECT {CELL}, avg(2.0 * tp / (2 * tp + fp + fn)) AS f1_macro FROM (
    SELECT c.run_id, c.dataset, c.max_time_mins, c.sampling_ratio, c.cv_iter, c.cls,
           count(*) FILTER (WHERE p.label = c.cls AND p.prediction = c.cls) AS tp,
           count(*) FILTER (WHERE p.label <> c.cls AND p.prediction = c.cls) AS fp,
           count(*) FILTER (WHERE p.label = c.cls AND p.prediction <> c.cls) AS fn
    FROM classes c JOIN preds p USING ({CELL}) GROUP BY ALL)
  GROUP BY ALL
),
ba AS (
  SELECT {CELL}, avg(r) AS balanced_accuracy FROM (
    SELECT {CELL}, label, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS r FROM preds GROUP BY ALL)
  GROUP BY ALL
)"""

F1_MACRO_SQL = "WITH " + F1_CTE + f"""
SELECT f1.*, n.n_rows FROM f1 JOIN (SELECT {CELL}, count(*) AS n_rows FROM preds GROUP BY ALL) n USING ({CELL})"""

BALANCED_ACCURACY_SQL = "WITH " + F1_CTE + "\nSELECT * FROM ba"

ROC_AUC_SQL = "WITH " + PREDS_CTE + f""",
pairs AS (
  SELECT a.run_id, a.dataset, a.max_time_mins, a.sampling_ratio, a.cv_iter,
         sum(CASE WHEN a.probability[2] > b.probability[2] THEN 1.0
                  WHEN a.probability[2] = b.probability[2] THEN 0.5 ELSE 0 END) AS u
  FROM preds a JOIN preds b USING ({CELL})
  WHERE a.label = 1 AND b.label = 0 GROUP BY ALL
),
checks AS (
  SELECT {CELL}, bool_or(probability IS NULL OR len(probability) < 2 OR label NOT IN (0, 1)) AS bad,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM preds GROUP BY ALL
)
SELECT {CELL}, CASE WHEN bad OR pos = 0 OR neg = 0 THEN NULL ELSE u / (pos * neg) END AS roc_auc
FROM checks LEFT JOIN pairs USING ({CELL})"""

NEG_LOG_LOSS_SQL = "WITH " + PREDS_CTE + f""",
rows AS (
  SELECT {CELL}, probability IS NOT NULL AND label >= 0 AND label < len(probability) AS has,
         list_transform(probability, lambda x: least(greatest(x, 1e-15), 1 - 1e-15)) AS c, label FROM preds
)
SELECT {CELL}, CASE WHEN bool_and(has) THEN avg(CASE WHEN has THEN ln(c[label + 1] / list_sum(c)) END) END AS neg_log_loss
FROM rows GROUP BY ALL"""

SCORE_CELLS_FROM_PREDICTIONS_SQL = "WITH " + F1_CTE + f""",
logged AS (SELECT {CELL}, min(scoring) AS scoring, max(CASE WHEN isnan(score) THEN NULL ELSE score END) AS logged FROM run_log GROUP BY ALL)
SELECT {CELL}, coalesce(l.scoring, 'f1_macro') AS metric,
       CASE coalesce(l.scoring, 'f1_macro') WHEN 'f1_macro' THEN f1.f1_macro WHEN 'balanced_accuracy' THEN ba.balanced_accuracy END AS recomputed,
       l.logged
FROM (SELECT DISTINCT {CELL} FROM preds) c
LEFT JOIN logged l USING ({CELL}) LEFT JOIN f1 USING ({CELL}) LEFT JOIN ba USING ({CELL})"""


def _preds(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, "predictions").distinct()


def f1_macro(spark: SparkSession, folder: str) -> DataFrame:
    """Macro F1 of every scored cell."""
    return M.f1_macro(_preds(spark, folder))


def balanced_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced accuracy of every scored cell."""
    return M.balanced_accuracy(_preds(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Binary ROC AUC of every scored cell."""
    return M.roc_auc(_preds(spark, folder))


def neg_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Negative log loss of every scored cell."""
    return M.neg_log_loss(_preds(spark, folder))


def score_cells_from_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed against logged test scores."""
    return M.score_cells(_preds(spark, folder), T.run_log(spark, folder))
