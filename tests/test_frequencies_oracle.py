"""Frequency jobs against their DuckDB statements."""

import pytest

from ratiolab.plans import frequencies as P
from tests._compare import assert_same, duck, scale_dir

CASES = [
    (P.operator_tokens, P.OPERATOR_TOKENS_SQL),
    (P.operator_counts, P.OPERATOR_COUNTS_SQL),
    (P.operator_totals, P.OPERATOR_TOTALS_SQL),
    (P.operator_shares, P.OPERATOR_SHARES_SQL),
    (P.operators_per_candidate, P.OPERATORS_PER_CANDIDATE_SQL),
    (P.pooled_frequencies, P.POOLED_FREQUENCIES_SQL),
    (P.top_operators, P.TOP_OPERATORS_SQL),
    (P.top_operator_series, P.TOP_OPERATOR_SERIES_SQL),
    (P.pareto_front, P.PARETO_FRONT_SQL),
    (P.scan_frequencies, P.SCAN_FREQUENCIES_SQL),
    (P.frequency_totals, P.FREQUENCY_TOTALS_SQL),
    (P.pooled_saved_frequencies, P.POOLED_SAVED_FREQUENCIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_frequency_job_matches_sql(spark, job, sql, scale):
    folder = scale_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)
