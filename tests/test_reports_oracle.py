"""Report jobs against their DuckDB statements, on the sf0.01 tables and the odd tables."""

import pytest

from ratiolab.plans import reports as P
from tests._compare import assert_same, duck, scale_dir

CASES = [
    (P.mean_by_ratio, P.MEAN_BY_RATIO_SQL),
    (P.score_matrix, P.SCORE_MATRIX_SQL),
    (P.explored_matrix, P.EXPLORED_MATRIX_SQL),
    (P.fit_time_matrix, P.FIT_TIME_MATRIX_SQL),
    (P.unpivot_ratios, P.UNPIVOT_RATIOS_SQL),
    (P.best_ratio, P.BEST_RATIO_SQL),
    (P.flag_best, P.FLAG_BEST_SQL),
    (P.delta_vs_full, P.DELTA_VS_FULL_SQL),
    (P.best_vs_full, P.BEST_VS_FULL_SQL),
    (P.compare_budgets, P.COMPARE_BUDGETS_SQL),
    (P.distinct_datasets, P.DISTINCT_DATASETS_SQL),
    (P.runs_in_both_budgets, P.RUNS_IN_BOTH_BUDGETS_SQL),
    (P.failed_cells, P.FAILED_CELLS_SQL),
    (P.run_stamp, P.RUN_STAMP_SQL),
    (P.curve_summary, P.CURVE_SUMMARY_SQL),
    (P.complete_experiments, P.COMPLETE_EXPERIMENTS_SQL),
    (P.candidates_explored, P.CANDIDATES_EXPLORED_SQL),
    (P.backfill_refits, P.BACKFILL_REFITS_SQL),
    (P.export_runs_csv, P.EXPORT_RUNS_CSV_SQL),
    (P.ingest_run_logs, P.INGEST_RUN_LOGS_SQL),
    (P.compare_ratios_with_full, P.COMPARE_RATIOS_WITH_FULL_SQL),
    (P.search_convergence, P.SEARCH_CONVERGENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, scale):
    folder = scale_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)
