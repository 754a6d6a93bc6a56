"""Exact histogram of encoded lengths, with the totals that any context limit needs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratiolab.llm.encoding import shared_encoder, tokenizer_file
from ratiolab.llm.tables import table


def n_tokens(text: str, tokenizer: str) -> F.Column:
    """Number of ids of each whole text; null and empty texts have none."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoder = shared_encoder(tokenizer)
        return pa.array([len(encoder.encode_batch([t.as_py()])[0]) // 4 for t in texts], pa.int64())

    return count(F.col(text))


def length_histogram(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row per encoded length, seen as a context limit.

    ``documents`` have exactly this length, ``documents_longer`` exceed it.  ``tokens_kept`` is the total
    when longer documents are cut at this limit, ``tokens_whole`` the total of the documents that fit.
    ``share`` is the part of documents that fit: the smallest length with at least that share is the quantile.  Repeated
    rows count each; an empty table has no lengths.
    """
    lengths = docs.select(n_tokens(text, tokenizer_file(tokenizer)).alias("length")).groupBy("length").agg(F.count("*").alias("documents"))
    # One row per distinct length: no more than the longest document has tokens.
    upto = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.orderBy("length").rowsBetween(1, Window.unboundedFollowing)
    sums = lengths.select(
        "length",
        "documents",
        F.coalesce(F.sum("documents").over(after), F.lit(0)).alias("documents_longer"),
        F.sum(F.col("length") * F.col("documents")).over(upto).alias("tokens_whole"),
        F.sum("documents").over(upto).alias("fitting"),
    )
    return sums.select(
        "length", "documents", "documents_longer", "tokens_whole",
        (F.col("tokens_whole") + F.col("length") * F.col("documents_longer")).alias("tokens_kept"),
        (F.col("fitting") / (F.col("fitting") + F.col("documents_longer"))).alias("share"),
    )


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Length histogram of all documents."""
    return length_histogram(table(spark, folder, "documents", "text"))
