"""Folds that keep groups of rows together and spread classes evenly."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratiolab.operators.guards import broadcast_if_small
from ratiolab.operators.ranking import seeded_hash, seeded_rank


def group_folds(rows: DataFrame, row_id: str, group: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """``rows`` with a class, and their ``fold`` in 0..k-1, the same for all rows of a group.  Rows without a group are one each.

    Groups with equally many rows of each class are shuffled and dealt in whole turns, which leaves all folds even.  Fewer
    than ``k`` groups of each such kind are left over; each of these goes to the fold where it disturbs the balance least.
    """
    rows = rows.filter(F.col(label).isNotNull())
    own = F.struct(F.col(group).alias("group"), F.when(F.col(group).isNull(), F.col(row_id)).alias("row"))
    keyed = rows.withColumn("__own", own)
    sizes = keyed.groupBy("__own", F.col(label).cast("string").alias("class")).agg(F.count(F.lit(1)).alias("n"))
    kinds = sizes.groupBy("__own").agg(F.to_json(F.array_sort(F.collect_list(F.struct("class", "n")))).alias("kind")).checkpoint()
    ranked = seeded_rank(kinds, ["kind"], seeded_hash(seed, "group", "__own"), tie="__own")
    turns = kinds.groupBy("kind").agg((F.count(F.lit(1)) - F.count(F.lit(1)) % k).alias("dealt"))
    ranked = ranked.join(broadcast_if_small(turns), "kind").checkpoint()
    even = ranked.filter(F.col("rank") <= F.col("dealt")).select("__own", F.pmod(F.col("rank"), F.lit(k)).cast("int").alias("fold"))
    left = ranked.filter(F.col("rank") > F.col("dealt")).select("__own", F.from_json("kind", "array<struct<class:string,n:long>>").alias("kind")).collect()
    folds = [Counter() for _ in range(k)]
    chosen = []
    for r in sorted(left, key=lambda r: (-sum(c["n"] for c in r["kind"]), repr(r))):
        best = min(range(k), key=lambda f: (sum((folds[f][c["class"]] + c["n"]) ** 2 - folds[f][c["class"]] ** 2 for c in r["kind"]), f))
        folds[best].update({c["class"]: c["n"] for c in r["kind"]})
        chosen.append((r["__own"], best))
    schema = StructType([ranked.schema["__own"], *StructType.fromDDL("fold int").fields])
    found = broadcast_if_small(even.unionByName(rows.sparkSession.createDataFrame(chosen, schema)))
    return keyed.join(found, "__own").drop("__own")
