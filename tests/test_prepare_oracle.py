"""Preparation jobs against their DuckDB statements."""

import pytest

from ratiolab.plans import prepare as P
from tests._compare import assert_same, duck, scale_dir

CASES = [
    (P.ingest_labelled_dataset, P.INGEST_LABELLED_DATASET_SQL),
    (P.label_dictionary, P.LABEL_DICTIONARY_SQL),
    (P.validate_dataset, P.VALIDATE_DATASET_SQL),
    (P.dataset_profile, P.DATASET_PROFILE_SQL),
    (P.dataset_report, P.DATASET_REPORT_SQL),
    (P.impute_median, P.IMPUTE_MEDIAN_SQL),
    (P.validate_job_requests, P.VALIDATE_JOB_REQUESTS_SQL),
    (P.choose_metric, P.CHOOSE_METRIC_SQL),
    (P.translate_train_sizes, P.TRANSLATE_TRAIN_SIZES_SQL),
    (P.pending_cells, P.PENDING_CELLS_SQL),
    (P.components_only, P.COMPONENTS_ONLY_SQL),
    (P.limit_poly_degree, P.LIMIT_POLY_DEGREE_SQL),
    (P.oversample, P.OVERSAMPLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_prepare_job_matches_sql(spark, job, sql, scale):
    folder = scale_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)
