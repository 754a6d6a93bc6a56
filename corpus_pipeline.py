"""From raw documents to packed training sequences, one stage after the other.

Every stage is a function of (spark, docs, folder): ``docs`` are the documents that the stage before
left, ``folder`` holds the other tables.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.llm.decontamination import find_benchmark, is_contaminated
from ratiolab.llm.near_duplicates import near_duplicates
from ratiolab.llm.packing import pack_documents
from ratiolab.llm.repeated_passages import repeated_spans, without_spans
from ratiolab.llm.tables import small_or_shuffled, stored, table
from ratiolab.llm.toxicity import REJECT_FROM, toxicity, train_on_labels


BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers get few documents at a time.

    Batches are kept outside of the heap, where they add to what every stage before has left there.
    """
    if int(spark.conf.get(BATCH)) > rows:
        spark.conf.set(BATCH, rows)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the toxicity model is sure about."""
    _small_batches(spark)
    machine = train_on_labels(docs, table(spark, folder, "labels", "doc_id", "toxic"))
    return docs.where(toxicity(machine, spark) < REJECT_FROM)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near copies, that with the smallest id.

    Rows are told apart by a key of their own, as ids may repeat or be null.
    """
    _small_batches(spark)
    keyed = stored(docs.withColumn("row_key", F.monotonically_increasing_id()))
    found = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    copies = stored(found.where("doc_id != component_id").select(F.col("doc_id").alias("row_key"), "component_id"))
    firsts = copies.select(F.col("component_id").alias("row_key"), "component_id").distinct()
    groups = small_or_shuffled(stored(copies.unionByName(firsts)), 32)
    members = stored(keyed.select("row_key", "doc_id").join(groups, "row_key"))
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("row_key"))
    dropped = stored(members.select("row_key").join(kept.select("row_key"), "row_key", "left_anti"))
    return keyed.join(small_or_shuffled(dropped, 32), "row_key", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated passages out of the texts; documents stay, even if nothing of their text does."""
    _small_batches(spark)
    columns = docs.columns
    found = repeated_spans(docs, into="repeated_spans")
    found = found.withColumn("text", F.when(F.col("repeated_spans").isNull(), F.col("text")).otherwise(without_spans("text", "repeated_spans")))
    if "n_chars" in columns:
        found = found.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return found.select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents of which a twentieth or more comes from the benchmark."""
    _small_batches(spark)
    benchmark = table(spark, folder, "benchmark", "item_id", "text")
    return find_benchmark(docs, benchmark, into="benchmark_words").where(~is_contaminated("benchmark_words")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, one row per piece of a document."""
    _small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; every stage reads what the one before has written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
