"""Exact ranks and quantiles that never put a whole group into one task.

A window partitioned only by a group key sends all of a hot group's rows
to one task.  Both helpers here split each group into many buckets first,
count the buckets (a small table), turn the counts into running offsets,
and rank only within a bucket:

* ``seeded_rank`` orders rows by a seeded hash; buckets are hash residues,
  so they are even whatever the data.
* ``exact_quantiles`` orders values; a sketch narrows down where the target
  ranks lie, and only values close to them are ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratiolab.operators.guards import broadcast_if_small

# Fixed so that the same seed and input give the same order on any cluster.
HASH_BUCKETS = 1 << 14


def seeded_hash(seed: Column | int, purpose: str, *cols: Column | str) -> Column:
    """A reproducible 64-bit hash of the seed, a purpose tag and the row's key columns."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    return F.xxhash64(seed_col, F.lit(purpose), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_rank(df: DataFrame, group_cols: list[str], h: Column, tie: str = "row_id", out: str = "rank", buckets: int = HASH_BUCKETS) -> DataFrame:
    """1-based position of each row within its group in (hash bucket, hash, tie) order.

    The order is a seeded shuffle that depends only on the data, not on how
    it is partitioned.  Windows run per (group, bucket); group offsets come
    from a running sum over the small bucket-count table.
    """
    b = df.withColumn("__h", h).withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets)))
    counts = b.groupBy(*group_cols, "__b").agg(F.count(F.lit(1)).alias("__n"))
    w_off = Window.partitionBy(*group_cols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w_off), F.lit(0))).drop("__n")
    w_in = Window.partitionBy(*group_cols, "__b").orderBy("__h", tie)
    ranked = b.withColumn("__r", F.row_number().over(w_in)).join(offsets, [*group_cols, "__b"])
    return ranked.withColumn(out, (F.col("__off") + F.col("__r")).cast("long")).drop("__h", "__b", "__r", "__off")


def _bucket_of(bounds: Column, v: Column, levels: int) -> Column:
    """Number of bounds strictly below ``v`` by binary search over a sorted array of 2**levels - 1 bounds."""
    idx = F.lit(0)
    for k in range(levels - 1, -1, -1):
        step = 1 << k
        probe = F.element_at(bounds, idx + F.lit(step))
        idx = idx + F.when(probe < v, F.lit(step)).otherwise(F.lit(0))
    return idx


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], levels: int = 8, accuracy: int = 10000) -> DataFrame:
    """Exact quantiles of ``value`` per group with linear interpolation between order statistics.

    For n values sorted x_1..x_n and probability p, with h = (n - 1) p, the
    result is x_(floor h + 1) + (h - floor h) (x_(ceil h + 1) - x_(floor h + 1)):
    the median of an even count is the mean of the two middle values.
    Nulls are skipped; groups with no value give no row.  Returns ``keys``
    plus one column ``q<i>`` per probability, and ``n``.

    A mergeable sketch cuts every group into 2**levels ranges of about equal
    size.  Only values in the few ranges around a target rank are counted one
    by one; all others are counted as lying below or above.
    """
    ranges = 1 << levels
    v = df.select(*keys, F.col(value).alias("__v")).filter(F.col("__v").isNotNull())
    cuts = F.percentile_approx("__v", [i / ranges for i in range(1, ranges)], accuracy)
    stats = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), cuts.alias("__cuts"))
    targets = []
    for p in probs:
        h = (F.col("n") - 1) * F.lit(float(p))
        first, last = F.floor(h) + 1, F.ceil(h) + 1
        # One range more on either side than needed covers the sketch's error.
        below, above = F.floor((first - 1) * ranges / F.col("n")) - 1, F.ceil(last * ranges / F.col("n")) + 1
        targets.append(F.struct(
            first.alias("first"), last.alias("last"), (h - F.floor(h)).alias("part"),
            F.when(below >= 1, F.get("__cuts", (below - 1).cast("int"))).alias("lower"),
            F.when(above < ranges, F.get("__cuts", (above - 1).cast("int"))).alias("upper"),
        ))
    stats = broadcast_if_small(stats.select(*keys, "n", F.array(*targets).alias("__t")))
    under = F.transform("__t", lambda t: F.coalesce(F.col("__v") < t["lower"], F.lit(False)))
    near = F.exists("__t", lambda t: F.coalesce(F.col("__v") >= t["lower"], F.lit(True)) & F.coalesce(F.col("__v") <= t["upper"], F.lit(True)))
    placed = v.join(stats, keys).select(*keys, F.when(near, F.col("__v")).alias("__near"), under.alias("__under"))
    counts = placed.groupBy(*keys, F.col("__near").alias("__v"), "__under").agg(F.count(F.lit(1)).alias("__c"))
    counts = counts.select(*keys, "__v", "__c", F.posexplode("__under").alias("__i", "__under"))
    order = Window.partitionBy(*keys, "__i").orderBy(F.col("__under").desc(), F.col("__v").asc_nulls_last())
    counts = counts.withColumn("__upto", F.sum("__c").over(order)).filter(~F.col("__under")).join(stats, keys)
    target = F.get("__t", F.col("__i"))
    found = counts.groupBy(*keys, "n", "__i", target["part"].alias("__part")).agg(
        F.min(F.when(F.col("__upto") >= target["first"], F.col("__v"))).alias("__lo"), F.min(F.when(F.col("__upto") >= target["last"], F.col("__v"))).alias("__hi")
    )
    q = F.col("__lo") + F.col("__part") * (F.col("__hi") - F.col("__lo"))
    return found.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("__i") == i, q)).alias(f"q{i}") for i in range(len(probs))])


def kth_smallest(df: DataFrame, keys: list[str], value: str, ks: DataFrame, levels: int = 8, accuracy: int = 10000) -> DataFrame:
    """The k-th smallest ``value`` per group, for k given per group in ``ks`` (keys + ``k``).

    Same bucketing as ``exact_quantiles``: value-range buckets from
    approximate quantiles, offsets from bucket counts, and an exact running
    count only inside the bucket holding rank k.
    """
    n_buckets = 1 << levels
    v = df.select(*keys, F.col(value).cast("double").alias("__v"), F.col(value).alias("__orig")).filter(F.col("__v").isNotNull())
    distinct = v.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"), F.min("__orig").alias("__orig"))
    cuts = [i / n_buckets for i in range(1, n_buckets)]
    stats = distinct.groupBy(*keys).agg(F.percentile_approx("__v", cuts, accuracy).alias("__bounds"))
    dvb = distinct.join(stats, keys).withColumn("__b", _bucket_of(F.col("__bounds"), F.col("__v"), levels)).drop("__bounds")
    bc = dvb.groupBy(*keys, "__b").agg(F.sum("__c").alias("__bc"))
    w_off = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    bc = bc.withColumn("__start", F.coalesce(F.sum("__bc").over(w_off), F.lit(0)))
    need = ks.join(bc, keys).filter((F.col("__start") < F.col("k")) & (F.col("k") <= F.col("__start") + F.col("__bc")))
    cand = dvb.join(need.select(*keys, "__b"), [*keys, "__b"], "left_semi")
    cand = cand.withColumn("__cum", F.sum("__c").over(Window.partitionBy(*keys, "__b").orderBy("__v")))
    hit = need.join(cand, [*keys, "__b"]).filter(
        (F.col("__start") + F.col("__cum") - F.col("__c") < F.col("k")) & (F.col("k") <= F.col("__start") + F.col("__cum"))
    )
    return hit.select(*keys, F.col("__orig").alias("value"))


def running_below(df: DataFrame, keys: list[str], value: str, measures: list[str], levels: int = 8, accuracy: int = 10000) -> DataFrame:
    """Per group and distinct ``value``: the measures summed over the value and over all smaller values.

    Returns keys, value, ``<m>`` (sum at the value) and ``<m>_below`` (sum
    over strictly smaller values).  Values are cut into range buckets at
    approximate quantiles; running sums run per bucket, plus the bucket's
    offset, so no group is sorted in one task.
    """
    n_buckets = 1 << levels
    at = df.groupBy(*keys, value).agg(*[F.sum(m).alias(m) for m in measures])
    cuts = [i / n_buckets for i in range(1, n_buckets)]
    stats = at.groupBy(*keys).agg(F.percentile_approx(value, cuts, accuracy).alias("__bounds"))
    at = at.join(stats, keys).withColumn("__b", _bucket_of(F.col("__bounds"), F.col(value), levels)).drop("__bounds")
    per_b = at.groupBy(*keys, "__b").agg(*[F.sum(m).alias(f"__t_{m}") for m in measures])
    w_off = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.select(*keys, "__b", *[F.coalesce(F.sum(f"__t_{m}").over(w_off), F.lit(0)).alias(f"__o_{m}") for m in measures])
    w_in = Window.partitionBy(*keys, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = at.join(per_b, [*keys, "__b"])
    return out.select(
        *keys, value, *measures,
        *[(F.col(f"__o_{m}") + F.coalesce(F.sum(m).over(w_in), F.lit(0))).alias(f"{m}_below") for m in measures],
    )
