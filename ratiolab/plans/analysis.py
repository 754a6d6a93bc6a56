"""The study's whole analysis in one job: every report table from the run and candidate logs.

``report_tables`` builds each report as its own DataFrame over one read of
the run log and the candidate log (both cached, since every report starts
from them).  ``analyse_results`` stacks all of them into one long table,
one row per report, key and measure, so the whole analysis can be stored,
compared or queried as a single dataset; ``write_reports`` writes each
report as its own Parquet dataset instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from ratiolab.operators import frequencies as Q
from ratiolab.operators import reports as R
from ratiolab.sources import tables as T

ID_TYPES = {"run_id": "string", "dataset": "string", "max_time_mins": "int", "sampling_ratio": "double", "cv_iter": "int", "operator": "string"}
LONG_COLUMNS = ["report", *ID_TYPES, "measure", "value"]


def report_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every report of the study, by name."""
    runs = T.run_log(spark, folder).persist()
    candidates = T.candidate_log(spark, folder).persist()
    catalog = T.read_table(spark, folder, "dataset_catalog")
    means = R.mean_by_ratio(runs)
    best = R.best_ratio(means)
    counted = Q.counted_candidates(runs, candidates)
    pooled = Q.pool_shares(Q.operator_shares(Q.operator_counts(counted)))
    totals = Q.operator_totals(counted)
    return {
        "mean_by_ratio": means,
        "score_matrix": R.score_matrix(runs),
        "explored_matrix": R.explored_matrix(runs),
        "fit_time_matrix": R.fit_time_matrix(runs),
        "best_ratio": best,
        "flag_best": R.flag_best(means),
        "delta_vs_full": R.delta_vs_full(means),
        "best_vs_full": R.best_vs_full(runs, best),
        "compare_budgets": R.compare_budgets(runs, catalog),
        "failed_cells": R.failed_cells(runs),
        "curve_summary": R.curve_summary(runs),
        "candidates_explored": R.candidates_explored(runs, candidates),
        "operator_totals": totals,
        "operators_per_candidate": Q.operators_per_candidate(totals),
        "pooled_frequencies": pooled,
        "top_operators": Q.top_operators(pooled),
    }


def to_long(name: str, df: DataFrame) -> DataFrame:
    """One row per report row and numeric column: the report's keys, the column name as ``measure`` and its value."""
    ids = [c for c in ID_TYPES if c in df.columns]
    values = [f.name for f in df.schema.fields if f.name not in ids and isinstance(f.dataType, (NumericType, BooleanType))]
    if not values:
        return df.sparkSession.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [("report", "string"), *ID_TYPES.items(), ("measure", "string"), ("value", "double")]))
    wide = df.select(*ids, *[F.col(f"`{v}`").cast("double").alias(v) for v in values])
    long = wide.unpivot(ids, values, "measure", "value")
    cols = [F.lit(name).alias("report")] + [
        (F.col(c) if c in ids else F.lit(None)).cast(t).alias(c) for c, t in ID_TYPES.items()
    ] + [F.col("measure"), F.col("value")]
    return long.select(*cols)


def analyse_results(spark: SparkSession, folder: str) -> DataFrame:
    """All report tables stacked as (report, run_id, dataset, max_time_mins, sampling_ratio, cv_iter, operator, measure, value)."""
    out = None
    for name, df in report_tables(spark, folder).items():
        part = to_long(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def write_reports(spark: SparkSession, folder: str, out_folder: str) -> list[str]:
    """Write each report as ``<out_folder>/<report>`` Parquet, which must not exist; returns the report names written."""
    names = []
    for name, df in report_tables(spark, folder).items():
        df.write.parquet(f"{out_folder.rstrip('/')}/{name}")
        names.append(name)
    return names
