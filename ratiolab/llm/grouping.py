"""Comparing the rows of many groups in tasks of bounded size, and joining links to components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratiolab.llm.tables import checkpointed, small_or_shuffled

COMPONENT = "node long, component long"


def deal_groups(rows: DataFrame, group: str, row_id: str, weight: F.Column, limit: int) -> DataFrame:
    """Bring each group's rows together, so that any two of them meet in some task of bounded weight.

    A group heavier than ``limit`` is cut into blocks by a hash of ``row_id``, and every two of its
    blocks get a task: column ``part`` holds the row's block, ``first`` and ``second`` the task's two.
    Rows come sorted by ``task``.  Lighter groups have one block and one task.
    """
    heavy = rows.groupBy(group).agg(F.sum(weight).alias("size")).where(F.col("size") > limit)
    heavy = heavy.select(group, F.ceil(F.col("size") / limit).cast("int").alias("blocks"))
    rows = rows.join(small_or_shuffled(checkpointed(heavy), 64), group, "left")
    rows = rows.withColumn("part", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64(row_id), "blocks").cast("int")).otherwise(0))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("part"))
    rows = rows.withColumn("other", F.explode(F.when(F.col("blocks") > 1, others).otherwise(F.array(F.lit(0)))))
    rows = rows.withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")}).drop("blocks", "other")
    return rows.withColumn("task", F.xxhash64(group, "first", "second")).repartition("task").sortWithinPartitions("task")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "task") -> Iterator[pa.Table]:
    """Rows sorted by ``key``, one group after the other."""
    kept: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if kept is not None:
            rows = pa.concat_tables([kept, rows])
        keys = rows[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for first, last in zip([0, *cuts[:-1]], cuts, strict=True) if len(cuts) else ():
            yield rows.slice(first, last - first)
        kept = rows.slice(cuts[-1]) if len(cuts) else rows
    if kept is not None and len(kept):
        yield kept


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from every node to the smallest it reaches in them."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    links = [(node, root(node)) for node in parent]
    links = [pair for pair in links if pair[0] != pair[1]]
    yield pa.record_batch([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["node", "least"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes of a two-column table of links.

    Every step links nodes to smaller neighbours of their neighbours, first larger ones, then smaller
    ones, until each component is a star around its smallest node.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least"))
    links = checkpointed(links.mapInArrow(_contract, "node long, least long").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("least").alias("component")).union(links.select("least", "least").distinct())
        before = state
        both = links.union(links.select("least", "node")).toDF("hub", "leaf")
        smallest = both.groupBy("hub").agg(F.min("leaf").alias("least"))
        larger = both.join(smallest, "hub").where(F.col("leaf") > F.col("hub")).select(F.col("leaf").alias("node"), F.least("hub", "least").alias("least")).distinct()
        smallest = larger.groupBy("node").agg(F.min("least").alias("root"))
        moved = F.when(F.col("least") == F.col("root"), F.col("node")).otherwise(F.col("least"))
        links = checkpointed(larger.join(smallest, "node").select(moved.alias("node"), F.col("root").alias("least")).distinct())
