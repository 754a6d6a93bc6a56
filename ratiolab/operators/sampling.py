"""Stratified folds, nested samples, class-proportional samples and oversampling.

Randomness is a seeded hash of the row key, so the same seed and input give
the same rows on any partitioning.  Ranks use ``seeded_rank``, which splits
every group (even one holding most of the rows) into hash buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratiolab.operators.guards import broadcast_if_small
from ratiolab.operators.ranking import HASH_BUCKETS, seeded_hash, seeded_rank

# Copies made per exploded row when oversampling; larger repeat counts are split into chunks first.
COPY_CHUNK = 100_000


def stratified_folds(clean: DataFrame, k: int = 5, seed: int = 42, group: list[str] | None = None, seed_col=None, k_col=None) -> DataFrame:
    """Assign each row a fold in 0..k-1; within each dataset and class fold counts differ by at most 1.

    Rows are ranked within (dataset, label) by a seeded shuffle and dealt
    round-robin.  ``group``/``seed_col``/``k_col`` let one pass serve many
    requests, each with its own seed and fold count.
    """
    group = group or ["dataset"]
    s = seed_col if seed_col is not None else F.lit(seed)
    kk = k_col if k_col is not None else F.lit(k)
    ranked = seeded_rank(clean, [*group, "label"], seeded_hash(s, "fold", "row_id"), out="__fr")
    return ranked.withColumn("fold", F.pmod(F.col("__fr") - 1, kk).cast("int")).drop("__fr")


def request_rows(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean rows of each request's dataset with the request's fold count and seed (requests are broadcast after a size check)."""
    req = requests.select("request_id", "dataset", F.col("cv"), F.coalesce("random_state", F.lit(42)).alias("seed"))
    return clean.join(broadcast_if_small(req), "dataset")


def fold_request_rows(rows: DataFrame) -> DataFrame:
    """Stratified fold of every request row, with the request's fold count and seed."""
    return stratified_folds(rows, group=["request_id"], seed_col=F.col("seed"), k_col=F.col("cv"))


def training_rows(folded: DataFrame) -> DataFrame:
    """Every folded request row once for each fold that it trains in (``cv_iter``)."""
    return folded.select("*", F.explode(F.sequence(F.lit(0), F.col("cv") - 1)).alias("cv_iter")).filter(F.col("cv_iter") != F.col("fold"))


def _shuffle():
    """The hash that orders a fold's training rows."""
    return seeded_hash(F.col("seed"), "sample", "cv_iter", "row_id")


def rank_training(folded: DataFrame) -> DataFrame:
    """For every folded request row and every fold it trains in: its rank in a seeded shuffle of that training fold.

    Also ranks it within its label (``label_rank``) in the same order.  A
    nested sample is a prefix of the shuffle, so within each label its rows
    are that label's first rows too and ``(label_rank - 1) % 5`` gives
    stratified inner folds for every nested sample at once.
    """
    train, h = training_rows(folded), _shuffle()
    ranked = seeded_rank(train, ["request_id", "cv_iter"], h, out="sample_rank")
    return seeded_rank(ranked, ["request_id", "cv_iter", "label"], h, out="label_rank")


def sample_ends(folded: DataFrame, sizes: DataFrame) -> DataFrame:
    """Where the samples of every request, fold and ``train_size`` end: the ``end`` of the shuffle's last row in it.

    Only rows of the hash buckets in which samples end are sorted.  Samples that take the whole fold have no end.
    """
    fold = ["request_id", "cv_iter"]
    rows = training_rows(folded.select("request_id", "cv", "seed", "fold", "row_id")).withColumn("h", _shuffle())
    rows = rows.select(*fold, F.pmod("h", F.lit(HASH_BUCKETS)).alias("b"), "h", "row_id")
    upto = F.sum("n").over(Window.partitionBy(*fold).orderBy("b"))
    counts = rows.groupBy(*fold, "b").agg(F.count(F.lit(1)).alias("n")).withColumn("before", upto - F.col("n"))
    wanted = counts.join(broadcast_if_small(sizes.select("request_id", "train_size").distinct()), "request_id")
    wanted = wanted.filter((F.col("before") < F.col("train_size")) & (F.col("train_size") <= F.col("before") + F.col("n")))
    wanted = broadcast_if_small(wanted.select(*fold, "b", "train_size", (F.col("train_size") - F.col("before")).alias("nth")))
    order = Window.partitionBy(*fold, "b", "train_size").orderBy("h", "row_id")
    last = rows.join(wanted, [*fold, "b"]).withColumn("r", F.row_number().over(order)).filter("r = nth")
    return last.select(*fold, "train_size", F.struct("b", "h", "row_id").alias("end"))


def sample_rows(folded: DataFrame, sizes: DataFrame) -> DataFrame:
    """Folded request rows once for each (request, fold, ratio) whose sample holds them, with the sample's ``train_size``.

    A sample is the first ``train_size`` rows of a seeded shuffle of the training fold, so samples of a fold are nested.
    ``sizes`` has ``request_id``, ``sampling_ratio`` and ``train_size``, and the ``row_id`` of a request's rows don't repeat.
    Rows are compared with the samples' ends where they lie, so they aren't sorted or moved.
    """
    fold = ["request_id", "cv_iter"]
    folds = folded.select("request_id", "cv").distinct().select("request_id", F.explode(F.sequence(F.lit(0), F.col("cv") - 1)).alias("cv_iter"))
    ends = folds.join(broadcast_if_small(sizes), "request_id").join(sample_ends(folded, sizes), [*fold, "train_size"], "left")
    ends = ends.groupBy(*fold).agg(F.collect_list(F.struct("sampling_ratio", "train_size", "end")).alias("__ends")).checkpoint()
    rows = training_rows(folded).withColumn("__h", _shuffle()).join(broadcast_if_small(ends), fold)
    place = F.struct(F.pmod("__h", F.lit(HASH_BUCKETS)).alias("b"), F.col("__h").alias("h"), "row_id")
    held = F.filter("__ends", lambda s: s["end"].isNull() | (place <= s["end"]))
    return rows.select(*folded.columns, "cv_iter", F.explode(held).alias("__s")).select(*folded.columns, "cv_iter", "__s.sampling_ratio", "__s.train_size")


def sample_stratified(clean: DataFrame, ratio: float, seed: int = 42, stratum: str = "label") -> DataFrame:
    """Proportional sample per ``stratum`` (the class by default) with quotas by largest remainder (ties to the smaller stratum)."""
    counts = clean.groupBy("dataset", stratum).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("dataset")
    q = counts.withColumn("n", F.sum("c").over(w)).withColumn("m", F.greatest(F.floor(F.lit(float(ratio)) * F.col("n")), F.lit(1)))
    # Whole-number remainders, so that equal ones tie exactly.
    q = q.withColumn("rem", (F.col("m") * F.col("c")) % F.col("n")).withColumn("quota", F.expr("(m * c) div n"))
    q = q.withColumn("left", F.col("m") - F.sum("quota").over(w))
    order = Window.partitionBy("dataset").orderBy(F.col("rem").desc(), F.col(stratum))
    q = q.withColumn("quota", (F.col("quota") + F.when(F.row_number().over(order) <= F.col("left"), 1).otherwise(0)).cast("long"))
    ranked = seeded_rank(clean, ["dataset", stratum], seeded_hash(seed, "stratify", "row_id"), out="__pick")
    out = ["row_id", "dataset", "label"] + ([stratum] if stratum != "label" else [])
    return ranked.join(q.select("dataset", stratum, "quota"), ["dataset", stratum]).filter(F.col("__pick") <= F.col("quota")).select(*out)


def kmeans_clusters(clean: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 20, tol: float = 1e-4) -> DataFrame:
    """Each row's k-means cluster (``cluster``) within its dataset, for every dataset in the same jobs.

    Lloyd's iterations run for all datasets at once: each step assigns
    every row to the nearest centre of its dataset (a broadcast of k x d
    numbers per dataset, after a size check) and averages the rows per
    (dataset, cluster) in one map-side combined aggregation.  Centres start
    at the first k rows in seeded-hash order; a cluster left empty keeps
    its centre.  Steps stop when no centre moves by more than ``tol``
    (squared distance) or after ``max_iter`` steps.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

    spark = clean.sparkSession
    rows = clean.persist()
    ranked = seeded_rank(rows.select("dataset", "row_id", "features"), ["dataset"], seeded_hash(seed, "kmeans-init", "row_id"), out="__kr")
    centres: dict = {}
    for r in ranked.filter(F.col("__kr") <= k).select("dataset", "__kr", "features").collect():
        centres.setdefault(r["dataset"], {})[int(r["__kr"]) - 1] = list(r["features"])
    centres = {d: [c[i] for i in sorted(c)] for d, c in centres.items()}
    schema = StructType([rows.schema["dataset"], StructField("__centres", ArrayType(ArrayType(DoubleType())))])

    def assign(current: dict) -> DataFrame:
        table = spark.createDataFrame(list(current.items()), schema)
        j = rows.join(broadcast_if_small(table), "dataset")
        dist = F.transform("__centres", lambda c, i: F.struct(
            F.aggregate(F.zip_with("features", c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v).alias("d"), i.alias("i")))
        return j.withColumn("cluster", F.array_min(dist)["i"].cast("int")).drop("__centres")

    for _ in range(max_iter):
        means = assign(centres).groupBy("dataset", "cluster").agg(Summarizer.mean(array_to_vector("features")).alias("m"))
        moved = 0.0
        new = {d: list(c) for d, c in centres.items()}
        for r in means.select("dataset", "cluster", vector_to_array("m").alias("m")).collect():
            old = new[r["dataset"]][r["cluster"]]
            moved = max(moved, sum((a - b) ** 2 for a, b in zip(old, r["m"])))
            new[r["dataset"]][r["cluster"]] = list(r["m"])
        centres = new
        if moved <= tol:
            break
    return assign(centres)


def sample_kmeans(clean: DataFrame, ratio: float, k: int = 8, seed: int = 42) -> DataFrame:
    """A sample of ``ratio`` of each dataset whose share from every k-means cluster matches the cluster's share of the rows."""
    return sample_stratified(kmeans_clusters(clean, k, seed), ratio, seed, stratum="cluster")


def oversample(clean: DataFrame) -> DataFrame:
    """Repeat minority-class rows until every class has as many rows as the largest.

    A class of c rows gets floor(M / c) copies of each row and one more for
    its first (M mod c) rows by row_id.  The cut-off row_id is an exact
    order statistic, and large repeat counts are exploded in chunks so no
    single task emits a hot class's copies alone.
    """
    from ratiolab.operators.ranking import kth_smallest

    counts = clean.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("c"))
    counts = counts.withColumn("M", F.max("c").over(Window.partitionBy("dataset"))).withColumn("extra", F.col("M") % F.col("c"))
    cut = kth_smallest(clean.join(counts.filter(F.col("extra") > 0), ["dataset", "label"], "left_semi"), ["dataset", "label"], "row_id",
                       counts.filter(F.col("extra") > 0).select("dataset", "label", F.col("extra").alias("k")))
    info = counts.join(cut.withColumnRenamed("value", "cut"), ["dataset", "label"], "left")
    r = clean.join(info.select("dataset", "label", "M", "c", "cut"), ["dataset", "label"])
    copies = (F.floor(F.col("M") / F.col("c")) + F.when(F.col("cut").isNotNull() & (F.col("row_id") <= F.col("cut")), 1).otherwise(0)).cast("long")
    r = r.select("row_id", "dataset", "label", copies.alias("copies"))
    simple = r.filter(F.col("copies") <= COPY_CHUNK).select("row_id", "dataset", "label", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    heavy = r.filter(F.col("copies") > COPY_CHUNK)
    heavy = heavy.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / COPY_CHUNK))).alias("chunk")).repartition("row_id", "chunk")
    first = F.col("chunk") * COPY_CHUNK + 1
    last = F.least(F.col("copies"), (F.col("chunk") + 1) * COPY_CHUNK)
    heavy = heavy.select("row_id", "dataset", "label", F.explode(F.sequence(first, last)).alias("copy"))
    return simple.unionByName(heavy).withColumn("copy", F.col("copy").cast("int"))
