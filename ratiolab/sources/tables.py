"""Readers of the study's input tables.

Each table is one Parquet dataset under a folder; readers take the folder as
an argument and never assume where it lives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_KEY = ["run_id", "dataset", "max_time_mins", "sampling_ratio", "cv_iter"]
CELL_KEY = RUN_KEY

TABLES = (
    "dataset_catalog",
    "labelled_rows",
    "run_log",
    "candidate_log",
    "predictions",
    "refit_log",
    "search_space",
    "frequency_cells",
    "job_requests",
)

_DOUBLE_COLUMNS = {
    "run_log": ["score", "score_refitted", "train_score", "train_fit_time", "test_score_time", "total_exec_time_secs"],
    "refit_log": ["score_refitted", "refit_time"],
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table as stored."""
    return spark.read.parquet(table_path(folder, name))


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """NaN is not a value in this study: store it as null so aggregates skip it."""
    present = set(df.columns)
    for c in columns:
        if c in present:
            df = df.withColumn(c, F.nanvl(F.col(c), F.lit(None).cast("double")))
    return df


def run_log(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    """The run log with NaN scores as null; exact repeats once when ``distinct``."""
    df = read_table(spark, folder, "run_log")
    df = nan_to_null(df, _DOUBLE_COLUMNS["run_log"])
    return df.distinct() if distinct else df


def candidate_log(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, folder, "candidate_log")
    return df.distinct() if distinct else df


def refit_log(spark: SparkSession, folder: str) -> DataFrame:
    return nan_to_null(read_table(spark, folder, "refit_log"), _DOUBLE_COLUMNS["refit_log"])
