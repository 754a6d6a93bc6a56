"""Near-duplicate embeddings by Euclidean locality-sensitive hashing with p-stable projections.

Normalised vectors are projected on random Gaussian directions and cut into cells of one width.  Vectors
that fall into the same cells of a table share a bucket, where exact cosines decide.  A pair may share
several buckets; it counts in the first table only, so links are counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.llm.grouping import connected_components, deal_groups, whole_groups
from ratiolab.llm.hashing import gram_hashes
from ratiolab.llm.tables import checkpointed, small_or_shuffled, table

# Unit vectors with a cosine of 0.93 are 0.374 apart and fall into one cell of a direction with a chance of
# 0.85, so they miss all tables once in a million pairs.
TABLES, DIRECTIONS, CELL = 30, 6, 2.0
BUCKET_ROWS = 2000
FOUND = "vec_id long, other long, links long"


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(units: np.ndarray) -> np.ndarray:
    """One bucket of each table for every unit vector."""
    rng = np.random.default_rng(units.shape[1])
    directions = rng.normal(size=(units.shape[1], TABLES * DIRECTIONS))
    cells = np.floor((units @ directions + rng.uniform(0, CELL, TABLES * DIRECTIONS)) / CELL).astype(np.int64).view(np.uint64)
    return gram_hashes(cells.reshape(-1), DIRECTIONS)[::DIRECTIONS].reshape(len(units), TABLES).view(np.int64)


def _add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.diff(batch.column("embedding").offsets.to_numpy())
        for length in np.unique(lengths):
            rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
            for first in range(0, rows.num_rows, 2048):
                part = rows.slice(first, 2048)
                keys = bucket_keys(_units(part.column("embedding")))
                offsets = np.arange(part.num_rows + 1, dtype=np.int32) * TABLES
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))], [*part.schema.names, "buckets"])


def _link(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            if len(rows) < 2:
                continue
            ids, copies, part = (rows[c].to_numpy() for c in ("vec_id", "copies", "part"))
            place, first, second = rows["place"][0].as_py(), rows["first"][0].as_py(), rows["second"][0].as_py()
            units = _units(rows["embedding"])
            keys = bucket_keys(units)[:, :place]
            links, neighbours = np.zeros(len(ids), dtype=np.int64), {}
            # Two rows of one block meet in several tasks; the first of those counts them.
            within = {first: first == 0 and second <= 1, second: first == 0}
            for begin in range(0, len(ids), 256):
                a, b = np.nonzero(units[begin : begin + 256] @ units.T >= cosine)
                a += begin
                new = (a != b) & ((part[a] != part[b]) | np.array([within[p] for p in part[a]], dtype=bool))
                a, b = a[new], b[new]
                for step in range(0, len(a), 1 << 16):
                    x, y = a[step : step + (1 << 16)], b[step : step + (1 << 16)]
                    unseen = ~(keys[x] == keys[y]).any(1)
                    np.add.at(links, x[unseen], copies[y[unseen]])
                cuts = np.flatnonzero(np.diff(a)) + 1
                neighbours.update((int(p[0]), q) for p, q in zip(np.split(a, cuts), np.split(b, cuts), strict=True) if len(p))
            found = np.flatnonzero(links)
            tree, seen = [], np.zeros(len(ids), dtype=bool)
            for start in neighbours:
                queue = [] if seen[start] else [start]
                seen[start] = True
                while queue:
                    node = queue.pop()
                    new = neighbours.get(node, found[:0])
                    new = new[~seen[new]]
                    seen[new] = True
                    tree += [(ids[node], i) for i in ids[new]]
                    queue += new.tolist()
            yield pa.record_batch(
                [
                    pa.array([*ids[found].tolist(), *(int(a) for a, _ in tree)], pa.int64()),
                    pa.array([*[None] * len(found), *(int(b) for _, b in tree)], pa.int64()),
                    pa.array([*links[found].tolist(), *[0] * len(tree)], pa.int64()),
                ],
                ["vec_id", "other", "links"],
            )

    return run


def embedding_links(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``n_links`` and ``component_id`` of every row of ``vec_id``, ``embedding`` and ``label``.

    Vectors link when their labels are equal and not null and their cosine is at least ``cosine``.  Vectors that are null, empty,
    zero or hold null or non-finite components link with nothing, nor do vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda n, x: n + F.abs(x.cast("double")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (size > 0) & (size < float("inf"))
    # Two hashes in a chain stand for the vector when its copies are looked up.
    first = F.xxhash64("label", "embedding")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label").withColumns(
        {"key": F.when(F.coalesce(usable, F.lit(False)), first), "key2": F.hash(first, "embedding")}
    )
    classes = vectors.where(F.col("key").isNotNull()).groupBy("key", "key2").agg(
        F.min(F.struct("vec_id", "label", "embedding")).alias("v"), F.count("*").alias("copies")
    )
    classes = checkpointed(classes.select("key", "key2", "copies", "v.*"))
    columns = "vec_id long, label string, copies long, embedding " + dict(classes.dtypes)["embedding"]
    buckets = classes.select("vec_id", F.col("label").cast("string").alias("label"), "copies", "embedding").mapInArrow(_add_buckets, columns + ", buckets array<long>")
    buckets = buckets.select("vec_id", "label", "copies", "embedding", F.posexplode("buckets").alias("place", "bucket"))
    buckets = buckets.withColumn("bucket", F.xxhash64("label", "place", "bucket")).drop("label")
    dealt = deal_groups(buckets, "bucket", "vec_id", F.lit(1), BUCKET_ROWS)
    found = checkpointed(dealt.select("task", "vec_id", "copies", "embedding", "place", "part", "first", "second").mapInArrow(_link(cosine), FOUND))
    components = connected_components(found.where(F.col("other").isNotNull()).select("vec_id", "other"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = classes.select("key", "key2", "copies", "vec_id").join(links, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    classes = checkpointed(
        classes.select("key", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    out = vectors.select("vec_id", "key", "key2").join(small_or_shuffled(classes, 100), ["key", "key2"], "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings; one vector of each group is kept."""
    found = embedding_links(table(spark, folder, "embeddings", "vec_id", "embedding", "label"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
