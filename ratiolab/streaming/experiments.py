"""Follow experiments while they log their cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.session import ensure_checkpoint_dir
from ratiolab.sources.tables import table_path

RUN = ["run_id", "dataset", "max_time_mins"]
PATIENCE = 20  # budgets without a logged cell after which an experiment counts as frozen


def steady_stretches(cells: DataFrame) -> DataFrame:
    """Stretches of each run in which no silence is longer than ``PATIENCE`` budgets, from a stream or a table of cells.

    A row that arrives late counts where its ``written_at`` puts it, and may join two stretches.
    """
    # Sessions end where a gap begins, so a silence of exactly the gap needs a microsecond more.
    gap = F.format_string("%d minutes 1 microseconds", F.col("max_time_mins") * PATIENCE)
    cell = F.struct("sampling_ratio", "cv_iter")
    scored = F.col("score").isNotNull() & ~F.isnan("score")
    found = cells.groupBy(*RUN, F.session_window("written_at", gap)).agg(
        F.min("written_at").alias("first_written"), F.max("written_at").alias("last_written"),
        F.size(F.collect_set(cell)).cast("long").alias("n_cells"), F.size(F.collect_set(F.when(scored, cell))).cast("long").alias("n_scored"),
    )
    return found.select(*RUN, "first_written", "last_written", "n_cells", (F.col("n_cells") - F.col("n_scored")).alias("n_failed"))


def watch_experiments(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Read the run log as a stream up to its present end and return the stretches of steady logging.

    The stream stores its progress beside ``output``, which holds the newest table of stretches by batch; a later call with
    the same ``output`` reads only what was logged since.
    """
    import uuid

    path = table_path(folder, "run_log")
    output = output or f"{ensure_checkpoint_dir(spark).rstrip('/')}/stretches-{uuid.uuid4().hex}"
    # A stream reads a folder or a pattern; this one matches the path itself, be it a folder or a single file.
    cells = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    stretches = steady_stretches(cells)

    def store(table: DataFrame, batch: int) -> None:
        table.write.mode("overwrite").parquet(f"{output}/table/batch={batch}")

    query = stretches.writeStream.outputMode("complete").option("checkpointLocation", f"{output}/progress").trigger(availableNow=True).foreachBatch(store).start()
    query.awaitTermination()
    batches = spark.read.schema(stretches.schema.add("batch", "long")).parquet(f"{output}/table")
    newest = batches.agg(F.max("batch")).first()[0]
    return batches.filter(F.col("batch") == F.lit(newest)).drop("batch")
