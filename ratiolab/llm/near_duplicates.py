"""Near-duplicate documents by fast similarity sketching, banding and exact comparison.

A sketch has a fixed number of coordinates.  Rounds of hashing throw all shingles of a document into
the coordinates, each of which keeps its smallest hash of the first round that reached it.  Rounds go on until
every coordinate is filled; late rounds fill one given coordinate each, so they end.  Two sketches agree
in a coordinate with a chance equal to the similarity of the sets, and the share of equal coordinates stays
as close to it as for independent hashes.

Documents that agree in a whole band of coordinates meet in a bucket.  Sketches there rule out
pairs far below the threshold.  What is left forms families, in which full shingle sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.llm.grouping import connected_components, deal_groups, whole_groups
from ratiolab.llm.hashing import BASE, NOT_SPACE, gram_hashes, mix, text_blocks, utf8, word_hashes
from ratiolab.llm.tables import checkpointed, small_or_shuffled, table

# At a similarity of 0.8, two documents share none of the bands once in a million pairs.
BANDS, ROWS = 34, 5
COORDINATES = BANDS * ROWS
# Sketches of such documents agree in fewer coordinates once in a billion pairs.
LEAST_AGREEMENT = 0.62
SKETCH_BLOCK = 1 << 21
BUCKET_ROWS = 2000
FAMILY_SHINGLES = 1 << 21
SIGNATURE = "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch binary"


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct ``n``-word shingles; a shorter text is one shingle."""
    (words,), counts = word_hashes(*utf8(texts), NOT_SPACE)
    grams = gram_hashes(words, n)
    out, begin = [], 0
    for count in counts.tolist():
        if count >= n:
            out.append(np.unique(grams[begin : begin + count - n + 1]))
        else:
            out.append(gram_hashes(words[begin : begin + count], count) if count else words[:0])
        begin += count
    return out


def sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` coordinates for each set; those of an empty set are all the same."""
    empty = np.uint64(2**64 - 1)
    out = np.full((len(sets), size), empty)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([*sets, np.zeros(0, dtype=np.uint64)])
    for step in range(2 * size):
        if not len(values):
            break
        h = mix(values + np.uint64((step + 1) * BASE % 2**64))
        place = ((h & np.uint64(0xFFFF)) * np.uint64(size) >> np.uint64(16)).astype(np.int64) if step < size else np.int64(step - size)
        np.minimum.at(out.reshape(-1), owner * size + place, np.uint64(step << 54) | (h >> np.uint64(10)))
        open_rows = (out == empty).any(1)
        still = open_rows[owner]
        if not still.all():
            owner, values = owner[still], values[still]
    return out


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text", SKETCH_BLOCK):
                sets = shingle_sets(block.column("text"), n)
                rows = sketches(sets)
                bands = np.stack([gram_hashes(rows[:, b * ROWS : b * ROWS + ROWS].reshape(-1), ROWS)[::ROWS] + np.uint64(b) for b in range(BANDS)], 1)
                offsets = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
                yield pa.record_batch(
                    [
                        block.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(offsets, pa.array(mix(bands).reshape(-1).view(np.int64))),
                        pa.array([r.tobytes() for r in rows.astype(np.uint8)], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "bands", "sketch"],
                )

    return run


def _link_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all documents of a bucket with similar sketches, at most one for each document."""
    links: list[tuple[int, int]] = []
    for rows in whole_groups(batches):
        if len(rows) < 2:
            continue
        ids = rows["doc_id"].to_numpy()
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        rest = np.arange(len(ids))
        while len(rest):
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                pivot = queue.pop()
                near = (sketch[rest] == sketch[pivot]).mean(1) >= LEAST_AGREEMENT
                links += [(ids[pivot], i) for i in ids[rest[near]]]
                queue += rest[near].tolist()
                rest = rest[~near]
    yield _pairs(links)


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([int(x[i]) for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                sets = pa.array([s.tobytes() for s in shingle_sets(block.column("text"), n)], pa.binary())
                yield pa.record_batch([block.column("doc_id"), block.column("component"), sets], ["doc_id", "component", "shingles"])

    return run


def _link_sets(percent: int):
    """Links that join all documents of a family whose full sets are similar enough, directly or in steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            ids = rows["doc_id"].to_numpy()
            sizes = np.array([len(s) // 8 for s in rows["shingles"].to_pylist()])
            flat = np.unique(np.frombuffer(b"".join(rows["shingles"].to_pylist()), dtype=np.uint64), return_inverse=True)[1]
            ends = np.cumsum(sizes)
            rest, held, owner = np.arange(len(ids)), flat, np.repeat(np.arange(len(ids)), sizes)
            marked = np.zeros(flat.max(initial=0) + 1, dtype=bool)
            links: list[tuple[int, int]] = []
            while len(rest):
                queue, rest = [rest[0]], rest[1:]
                while queue and len(rest):
                    pivot = queue.pop()
                    mine = flat[ends[pivot] - sizes[pivot] : ends[pivot]]
                    marked[mine] = True
                    both = np.bincount(owner[marked[held]], minlength=len(ids))[rest]
                    marked[mine] = False
                    linked = 100 * both >= percent * (sizes[rest] + sizes[pivot] - both)
                    links += [(ids[pivot], i) for i in ids[rest[linked]]]
                    queue += rest[linked].tolist()
                    rest = rest[~linked]
                    if len(rest) * 2 < len(np.unique(owner)) if linked.any() else False:
                        open_rows = np.zeros(len(ids), dtype=bool)
                        open_rows[rest] = True
                        held, owner = held[open_rows[owner]], owner[open_rows[owner]]
            yield _pairs(links)

    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs without ASCII white space, in lower case (A-Z).  ``docs`` has ``doc_id`` and ``text``;
    the result has, for every row, ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links reach from it.
    Null, empty and blank texts have no shingles and link with nothing.  Equal sets are compared once, so
    copies cost nothing more; rows that repeat a doc_id are documents with that id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = checkpointed(docs.mapInArrow(_signatures(shingle), SIGNATURE))
    found = signatures.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = found.groupBy("set_id").agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("least")).select("set_id", "least.*")
    classes = checkpointed(classes)
    members = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = members.join(shared, "bucket").join(classes.select("doc_id", "sketch"), "doc_id")
    buckets = deal_groups(checkpointed(members), "bucket", "doc_id", F.lit(1), BUCKET_ROWS)
    # Links are stored before they are joined to components, so that a task runs one Python worker at a time.
    families = connected_components(checkpointed(buckets.select("task", "doc_id", "sketch").mapInArrow(_link_sketches, "a long, b long")))
    texts = docs.join(small_or_shuffled(checkpointed(families.withColumnRenamed("node", "doc_id")), 64), "doc_id")
    sets = checkpointed(texts.mapInArrow(_sets(shingle), "doc_id long, component long, shingles binary"))
    families = deal_groups(sets, "component", "doc_id", F.length("shingles") / 8, FAMILY_SHINGLES)
    linked = connected_components(checkpointed(families.select("task", "doc_id", "shingles").mapInArrow(_link_sets(percent), "a long, b long")))
    classes = classes.select("set_id", F.col("doc_id").alias("node")).join(linked, "node", "left")
    classes = checkpointed(classes.select("set_id", F.coalesce("component", "node").alias("component_id")))
    out = signatures.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    out = out.join(small_or_shuffled(classes, 100), "set_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles; one document of each group is kept."""
    found = near_duplicates(table(spark, folder, "documents", "doc_id", "text"), shingle=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
