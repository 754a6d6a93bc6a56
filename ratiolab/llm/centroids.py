"""Group vectors around centroids in exact whole numbers, with column expressions alone.

Distances and sums are integers, so the result doesn't depend on how rows are partitioned.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.llm.tables import stored, table

LARGEST = float(1 << 20)  # squared distances of larger components would not fit a long


def whole_numbers(vector: str, size: int, scale: int) -> Column:
    """floor(scale * x) of every component, or null for vectors that can't be used."""
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _nearest(centroids: list[list[int]]) -> Column:
    """Squared distance to the nearest centroid and its number; ties go to the smaller number."""

    def squared(centroid: list[int]) -> Column:
        there = F.expr(f"array({', '.join(f'{c}L' for c in centroid)})")
        squares = F.zip_with("point", there, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*[F.struct(squared(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def _moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid's members' floored mean; centroids without members stay."""
    sums = [F.sum(F.col("point")[i]).alias(f"sum{i}") for i in range(len(centroids[0]))]
    found = points.groupBy(_nearest(centroids)["cluster"].alias("cluster")).agg(F.count("*").alias("members"), *sums).collect()
    out = list(centroids)
    for row in found:
        out[row["cluster"]] = [row[f"sum{i}"] // row["members"] for i in range(len(out[0]))]
    return out


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign every usable row of ``vec_id`` and ``embedding`` to one of ``k`` centroids.

    Centroids start at the vectors whose ids have the smallest seeded hashes, and move ``rounds`` times.  Vectors that are
    null, of another size than ``size`` or hold null, non-finite or huge components (from 2**20 on) have no row.  Repeated
    rows count each; with fewer than ``k`` vectors there are as many centroids as vectors, and an empty table gives none.
    Rows without an id never start a centroid.  ``inertia`` is null if it doesn't fit a long.
    """
    points = vectors.select("vec_id", whole_numbers("embedding", size, scale).alias("point")).where(F.col("point").isNotNull())
    points = stored(points)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = points.where(F.col("vec_id").isNotNull()).select(order.alias("order"), "point").orderBy("order", "point").limit(k)
    centroids = [row["point"] for row in first.collect()] or [[0] * size]
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    found = stored(points.select("vec_id", _nearest(centroids).alias("nearest")).select("vec_id", "nearest.cluster", "nearest.distance"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    totals = found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()
    inertia: list[int | None] = [0] * len(centroids)
    for row in totals:
        inertia[row["cluster"]] = row["inertia"]
    total = None if None in inertia or sum(inertia) >= 1 << 63 else sum(inertia)

    def of_cluster(values: list, kind: str) -> Column:
        return F.array(*[F.lit(v).cast(kind) for v in values])[F.col("cluster")]

    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster(inertia, "long").alias("cluster_inertia"),
        F.lit(total).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding."""
    return cluster(table(spark, folder, "embeddings", "vec_id", "embedding"))
