"""Naive Bayes learning curves, trained on every nested sample of every fold in one plan.

Samples of a fold are prefixes of one seeded shuffle, so each training row
belongs to exactly one *band* (between two consecutive sample sizes) and to
every sample from that band up.  Sufficient statistics are summed per band
with MLlib's ``Summarizer`` (vector aggregates with map-side combine), then
accumulated over bands with a running sum on the small per-band table: the
sample grid (folds x sizes, about 9 times the data) is never materialised.

Models are one row per (dataset, fold, size) holding every class's
parameters as arrays; they are broadcast after a size check, and test rows
are scored with array expressions, so prediction needs no shuffle.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratiolab.operators.guards import broadcast_if_small
from ratiolab.operators.metrics import f1_macro
from ratiolab.operators.ranking import seeded_hash, seeded_rank
from ratiolab.operators.sampling import stratified_folds

CURVE_RATIOS = [0.01, 0.05, 0.1, 0.5, 1.0]
VAR_SMOOTHING = 1e-9


def curve_sizes(rows: DataFrame, ratios: list[float], k: int) -> DataFrame:
    """Sample size per dataset and ratio, from fold 0's training size; equal sizes keep the first ratio."""
    n = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
    n = n.withColumn("n_train", (F.col("n") - F.ceil(F.col("n") / F.lit(k))).cast("long"))
    grid = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(float(r)).alias("sampling_ratio")) for i, r in enumerate(ratios)])
    e = n.select("dataset", "n_train", F.explode(grid).alias("g")).select("dataset", "n_train", "g.pos", "g.sampling_ratio")
    size = F.least(F.greatest(F.floor(F.col("sampling_ratio") * F.col("n_train")), F.lit(1)), F.col("n_train")).cast("long")
    e = e.withColumn("train_size", size)
    w = Window.partitionBy("dataset", "train_size").orderBy("pos")
    return e.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").select("dataset", "sampling_ratio", "train_size")


def banded_training_rows(folded: DataFrame, sizes: DataFrame, k: int, seed: int) -> DataFrame:
    """Training rows of every fold with their band: the smallest sample size that contains them."""
    train = folded.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cv_iter")).filter(F.col("cv_iter") != F.col("fold"))
    ranked = seeded_rank(train, ["dataset", "cv_iter"], seeded_hash(seed, "sample", "cv_iter", "row_id"), out="sample_rank")
    per_ds = sizes.groupBy("dataset").agg(F.array_sort(F.collect_list("train_size")).alias("sizes"))
    r = ranked.join(broadcast_if_small(per_ds), "dataset")
    band = F.array_min(F.filter("sizes", lambda s: s >= F.col("sample_rank")))
    return r.withColumn("band", band).filter(F.col("band").isNotNull()).drop("sizes")


def _stats(banded: DataFrame, keys: list[str]) -> DataFrame:
    s = Summarizer.metrics("count", "sum", "normL2")
    g = banded.withColumn("__x", array_to_vector("features")).groupBy(*keys).agg(s.summary(F.col("__x")).alias("s"))
    return g.select(
        *keys,
        F.col("s.count").alias("cnt"),
        vector_to_array("s.sum").alias("sx"),
        F.transform(vector_to_array("s.normL2"), lambda v: v * v).alias("sxx"),
    )


def _cumulate(stats: DataFrame, keys: list[str], sizes: DataFrame) -> DataFrame:
    """Per-band statistics summed over bands up to each sample size (running sums on the small table)."""
    long = stats.select(*keys, "band", "cnt", F.posexplode(F.arrays_zip("sx", "sxx")).alias("pos", "z"))
    long = long.select(*keys, "band", "cnt", "pos", F.col("z.sx").alias("sx"), F.col("z.sxx").alias("sxx"))
    grid = sizes.select("dataset", F.col("train_size").alias("size"), "sampling_ratio")
    j = long.join(grid, "dataset").filter(F.col("band") <= F.col("size"))
    agg = j.groupBy(*keys, "sampling_ratio", "size", "pos").agg(F.sum("cnt").alias("cnt"), F.sum("sx").alias("sx"), F.sum("sxx").alias("sxx"))
    return agg


def fit_gaussian_nb(banded: DataFrame, sizes: DataFrame, var_smoothing: float = VAR_SMOOTHING) -> DataFrame:
    """One model row per (dataset, cv_iter, sampling_ratio): class labels, log priors, means and variances as arrays."""
    keys = ["dataset", "cv_iter", "label"]
    stats = _stats(banded, ["dataset", "cv_iter", "band", "label"])
    cum = _cumulate(stats, keys, sizes)
    cum = cum.withColumn("mean", F.col("sx") / F.col("cnt")).withColumn("var", F.greatest(F.col("sxx") / F.col("cnt") - F.col("mean") ** 2, F.lit(0.0)))
    cell = ["dataset", "cv_iter", "sampling_ratio"]
    totals = cum.groupBy(*cell, "pos").agg(F.sum("cnt").alias("n"), F.sum("sx").alias("tx"), F.sum("sxx").alias("txx"))
    totals = totals.withColumn("v", F.greatest(F.col("txx") / F.col("n") - (F.col("tx") / F.col("n")) ** 2, F.lit(0.0)))
    eps = totals.groupBy(*cell).agg((F.lit(var_smoothing) * F.max("v")).alias("eps"))
    per_class = cum.join(eps, cell).groupBy(*cell, "label").agg(
        F.first("cnt").alias("cnt_any"),
        F.array_sort(F.collect_list(F.struct("pos", "mean", (F.col("var") + F.col("eps")).alias("var")))).alias("p"),
        F.max("cnt").alias("n_label"),
    )
    n_sample = Window.partitionBy(*cell)
    per_class = per_class.withColumn("log_prior", F.log(F.col("n_label") / F.sum("n_label").over(n_sample)))
    per_class = per_class.select(
        *cell, "label", "log_prior",
        F.transform("p", lambda s: s["mean"]).alias("mean"),
        F.transform("p", lambda s: s["var"]).alias("var"),
    )
    const = F.col("log_prior") - 0.5 * F.aggregate(F.col("var"), F.lit(0.0), lambda acc, v: acc + F.log(F.lit(2 * math.pi) * v))
    per_class = per_class.withColumn("const", const)
    return per_class.groupBy(*cell).agg(F.collect_list(F.struct("label", "const", "mean", "var")).alias("classes"))


def predict_gaussian_nb(test: DataFrame, models: DataFrame) -> DataFrame:
    """Most likely class of each test row under each model of its (dataset, fold); ties go to the smaller label."""
    m = broadcast_if_small(models)
    j = test.join(m, ["dataset", "cv_iter"])

    def loglik(c):
        z = F.arrays_zip(F.col("features").alias("x"), c["mean"].alias("m"), c["var"].alias("v"))
        quad = F.aggregate(z, F.lit(0.0), lambda acc, t: acc + F.try_divide((t["x"] - t["m"]) * (t["x"] - t["m"]), t["v"]))
        return F.struct((c["const"] - 0.5 * quad).alias("ll"), (-c["label"]).alias("neg"), c["label"].alias("label"))

    best = F.array_max(F.transform("classes", loglik))
    return j.select("dataset", "cv_iter", "sampling_ratio", "row_id", "label", best["label"].alias("prediction"))


def gaussian_nb_curve(rows: DataFrame, ratios: list[float] = CURVE_RATIOS, k: int = 5, seed: int = 42) -> DataFrame:
    """Per dataset and ratio: sample size and mean and population deviation over folds of the test macro F1."""
    # The model doesn't change when features move, and about their means no sum of squares cancels out.
    means = rows.groupBy("dataset").agg(Summarizer.mean(array_to_vector("features")).alias("m")).select("dataset", vector_to_array("m").alias("__m"))
    rows = rows.join(broadcast_if_small(means), "dataset").withColumn("features", F.zip_with("features", "__m", lambda x, m: x - m)).drop("__m")
    folded = stratified_folds(rows, k=k, seed=seed).persist()
    sizes = curve_sizes(folded, ratios, k)
    banded = banded_training_rows(folded, sizes, k, seed)
    models = fit_gaussian_nb(banded, sizes).checkpoint(eager=True)
    test = folded.withColumnRenamed("fold", "cv_iter")
    preds = predict_gaussian_nb(test, models)
    scores = f1_macro(preds, ["dataset", "cv_iter", "sampling_ratio"])
    summary = scores.groupBy("dataset", "sampling_ratio").agg(F.avg("f1_macro").alias("score_mean"), F.stddev_pop("f1_macro").alias("score_std"))
    return summary.join(sizes, ["dataset", "sampling_ratio"]).select("dataset", "sampling_ratio", "train_size", "score_mean", "score_std")
