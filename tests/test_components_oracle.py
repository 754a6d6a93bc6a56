"""Transformer jobs against their DuckDB statements."""

import pytest

from ratiolab.plans import components as P
from tests._compare import assert_same, duck, scale_dir

CASES = [
    (P.binarize, P.BINARIZE_SQL),
    (P.normalize, P.NORMALIZE_SQL),
    (P.zero_count, P.ZERO_COUNT_SQL),
    (P.polynomial, P.POLYNOMIAL_SQL),
    (P.max_abs_scale, P.MAX_ABS_SCALE_SQL),
    (P.min_max_scale, P.MIN_MAX_SCALE_SQL),
    (P.standard_scale, P.STANDARD_SCALE_SQL),
    (P.robust_scale, P.ROBUST_SCALE_SQL),
    (P.variance_threshold, P.VARIANCE_THRESHOLD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_transformer_matches_sql(spark, job, sql, scale):
    folder = scale_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql, tol=1e-7)
