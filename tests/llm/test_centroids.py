"""Clusters of whole-number vectors against a plain version of the same steps."""

import hashlib
import math
import random

from ratiolab.llm import centroids as C

VECTORS = "vec_id long, embedding array<float>, cluster int, point int"


def plain(rows, k, rounds, size, scale):
    points = []
    for i, v, *_ in rows:
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 2**20 for x in v):
            points.append((i, [math.floor(scale * x) for x in v]))
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), p) for i, p in points if i is not None)
    centres = [p for _, p in order[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for _, p in points:
            members.setdefault(nearest(p)[1], []).append(p)
        centres = [[sum(x) // len(members[n]) for x in zip(*members[n], strict=True)] if n in members else c for n, c in enumerate(centres)]
    found = [(i, *nearest(p)) for i, p in points]
    total = sum(d for _, d, _ in found)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((-1 if i is None else i, n, d, sum(e for _, e, m in found if m == n), total, digest[n]) for i, d, n in found)


def test_clusters_match_the_plain_version(spark):
    rng = random.Random(4)
    vector = lambda: [float(rng.choice([-1.5, -0.25, 0.0, 0.5, 1.01])) for _ in range(3)]
    rows = [(i, vector(), 9, 9) for i in range(80)]
    odd = [None, [], [1.0, 2.0], [1.0, None, 2.0], [1.0, math.nan, 2.0], [1.0, math.inf, 2.0], [1e30, 0.0, 0.0], [1000.0, -1000.0, 3.0]]
    rows += [(100 + i, v, None, None) for i, v in enumerate(odd)] + [rows[3], rows[3], (None, vector(), 0, 0)]
    df = spark.createDataFrame(rows, VECTORS).repartition(5)
    # doubles, as Python reads them back from the column's floats
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    for k in (1, 4, 200):
        found = C.cluster(df, k=k, rounds=3, size=3, scale=64).collect()
        assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in found) == plain(rows, k, 3, 3, 64)


def test_empty_centroids_stay(spark):
    rows = [(i, [1.0], 0, 0) for i in range(5)]  # equal vectors: the first centroid takes all
    found = C.cluster(spark.createDataFrame(rows, VECTORS), k=3, rounds=2, size=1, scale=2).collect()
    assert {(r["cluster"], r["distance"], r["inertia"]) for r in found} == {(0, 0, 0)}


def test_no_vectors_give_no_clusters(spark):
    assert C.cluster(spark.createDataFrame([], VECTORS)).count() == 0
