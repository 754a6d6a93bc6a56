"""Writers of result tables, and readers that give back what was written.

No writer replaces anything: if its path exists, Spark reports an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

# Quotes are doubled; only an unquoted empty field is null, so empty texts survive.
CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; text may hold commas, quotes and line breaks."""
    df.write.options(**CSV).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What ``write_csv`` wrote.  The reader puts a name that no text has for a missing field, so it differs from an empty text."""
    return spark.read.options(multiLine=True, nullValue="\0missing", **CSV).schema(schema).csv(path)


def write_partitioned(df: DataFrame, path: str, *columns: str) -> None:
    """Parquet in one folder per value of ``columns``.

    Rebalancing keeps the number of files low, yet splits a value that holds most of the rows.
    An empty text in ``columns`` is read back as null.
    """
    df.hint("rebalance", *[F.col(c) for c in columns]).write.partitionBy(*columns).parquet(path)


def write_run_log(runs: DataFrame, path: str, version: int = 0) -> None:
    """One complete version of a stored run log, partitioned by budget and dataset."""
    write_partitioned(runs, f"{path.rstrip('/')}/version={version}", "max_time_mins", "dataset")


def latest_run_log(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, int]:
    """The newest version of a stored run log with the columns of ``schema``, and its number."""
    versions = spark.read.schema(StructType(schema.fields).add("version", IntegerType())).parquet(path)
    newest = versions.agg(F.max("version")).first()[0] or 0
    return versions.where(F.col("version") == newest).select(*schema.names), newest
