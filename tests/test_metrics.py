"""Metrics against DuckDB on stored predictions, and against hand-worked examples."""

import pytest
from ratiolab.plans import metrics as P
from tests._compare import assert_same, duck, scale_dir

CASES = [
    (P.f1_macro, P.F1_MACRO_SQL),
    (P.balanced_accuracy, P.BALANCED_ACCURACY_SQL),
    (P.roc_auc, P.ROC_AUC_SQL),
    (P.neg_log_loss, P.NEG_LOG_LOSS_SQL),
    (P.score_cells_from_predictions, P.SCORE_CELLS_FROM_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_job_matches_sql(spark, job, sql, scale):
    folder = scale_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def _cell(spark, labels, preds, probs=None):
    rows = [("r", "d", 5, 0.1, 0, i, l, p, None if probs is None else probs[i]) for i, (l, p) in enumerate(zip(labels, preds))]
    schema = "run_id string, dataset string, max_time_mins int, sampling_ratio double, cv_iter int, row_id long, label int, prediction int, probability array<double>"
    return spark.createDataFrame(rows, schema)
