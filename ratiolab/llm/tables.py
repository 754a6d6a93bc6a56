"""Reading inputs, cutting lineage and asking for shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.session import ensure_checkpoint_dir
from ratiolab.sources.tables import read_table

BROADCAST_BYTES = 32 << 20


def checkpointed(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_or_shuffled(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a stored table as a broadcast side if its counted rows fit ``limit``; else joins shuffle it."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one input table."""
    return read_table(spark, folder, name).select(*columns)


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpointed`` for large tables: compressed Parquet in a new folder beside the checkpoints.

    The folder goes when the Spark application ends.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    hadoop_path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    files.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
