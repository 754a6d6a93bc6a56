"""Validation, label coding, profiling and imputation of labelled rows.

Raw rows are ``(row_id, dataset, features array<double>, target string)``.
Per-dataset facts (usual feature length, label dictionary, medians) are
computed as small aggregates and joined back by broadcast after a size
check, so the rows themselves are not shuffled by dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratiolab.operators.guards import broadcast_if_small
from ratiolab.operators.quantiles import position_quantiles

INF = float("inf")


def usual_length(rows: DataFrame) -> DataFrame:
    """Most common feature length per dataset over non-null feature arrays; ties to the larger length."""
    lengths = rows.filter(F.col("features").isNotNull()).groupBy("dataset", F.size("features").alias("len")).agg(F.count(F.lit(1)).alias("c"))
    return lengths.groupBy("dataset").agg(F.max_by("len", F.struct("c", "len")).alias("usual_length"))


def label_dictionary(rows: DataFrame) -> DataFrame:
    """Distinct non-null targets per dataset with their code (rank in code-point order) and row count."""
    t = rows.filter(F.col("target").isNotNull()).groupBy("dataset", "target").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("dataset").orderBy("target")
    return t.select("dataset", "target", (F.row_number().over(w) - 1).cast("int").alias("code"), "n_rows")


def _has_nonfinite(features):
    return F.exists(features, lambda x: (x == F.lit(INF)) | (x == F.lit(-INF)))


def _has_missing(features):
    return F.exists(features, lambda x: x.isNull() | F.isnan(x))


def classify_rows(rows: DataFrame) -> DataFrame:
    """Raw rows with a ``reason`` column: null when valid, else why the row is quarantined."""
    r = rows.join(broadcast_if_small(usual_length(rows)), "dataset", "left")
    reason = (
        F.when(F.col("features").isNull(), F.lit("null_features"))
        .when(F.col("target").isNull(), F.lit("null_target"))
        .when(_has_nonfinite(F.col("features")), F.lit("non_finite"))
        .when(F.size("features") != F.col("usual_length"), F.lit("ragged"))
    )
    return r.withColumn("reason", reason)


def clean_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (clean, quarantine).

    Clean rows have NaN elements as null and an integer ``label`` coded from
    the dataset's label dictionary.  Quarantined rows keep their raw columns
    and a ``reason``.
    """
    classified = classify_rows(rows)
    bad = classified.filter(F.col("reason").isNotNull()).select("row_id", "dataset", "features", "target", "reason")
    good = classified.filter(F.col("reason").isNull())
    codes = label_dictionary(rows).select("dataset", "target", F.col("code").alias("label"))
    clean = good.join(broadcast_if_small(codes), ["dataset", "target"]).select(
        "row_id", "dataset", F.transform("features", lambda x: F.when(~F.isnan(x), x)).alias("features"), "label"
    )
    return clean, bad


def validate_dataset(rows: DataFrame) -> DataFrame:
    """Per dataset: missing values, ragged rows, non-finite values, class count, and whether it may run."""
    r = rows.join(broadcast_if_small(usual_length(rows)), "dataset", "left")
    g = r.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("features").isNull(), 1)).alias("n_null_features"),
        F.count(F.when(F.col("target").isNull(), 1)).alias("n_null_target"),
        F.count(F.when(_has_missing(F.col("features")), 1)).alias("n_missing"),
        F.count(F.when(_has_nonfinite(F.col("features")), 1)).alias("n_nonfinite"),
        F.count(F.when(F.col("features").isNotNull() & (F.size("features") != F.col("usual_length")), 1)).alias("n_ragged"),
        F.count_distinct("target").alias("n_classes"),
    )
    valid = (
        (F.col("n_nonfinite") == 0) & (F.col("n_ragged") == 0) & (F.col("n_null_features") == 0)
        & (F.col("n_classes") >= 2) & (F.col("n_rows") - F.col("n_null_target") >= 2)
    )
    return g.withColumn("valid", valid)


def dataset_profile(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Instances, features and classes measured from the data beside the catalogue's stated size."""
    ok = rows.filter(F.col("target").isNotNull() & F.col("features").isNotNull())
    g = ok.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_instances"),
        F.max(F.size("features")).cast("int").alias("n_features"),
        F.count_distinct("target").cast("int").alias("n_classes"),
    )
    cat = catalog.select("dataset", "name", F.col("n_instances").alias("stated_instances")).dropDuplicates(["dataset"])
    return g.join(cat, "dataset", "left").select("dataset", "name", "n_instances", "n_features", "n_classes", "stated_instances")


def dataset_report(runs: DataFrame, profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """Datasets with results, their trimmed catalogue name and measured size, ranked by instances."""
    names = catalog.select("dataset", F.regexp_replace("name", r"^\s+|\s+$", "").alias("name")).dropDuplicates(["dataset"])
    d = runs.select("dataset").distinct().join(names, "dataset", "left").join(
        profile.select("dataset", "n_instances", "n_features", "n_classes"), "dataset", "left"
    )
    w = Window.orderBy(F.col("n_instances").asc_nulls_last(), F.col("dataset"))
    return d.select("dataset", "name", "n_instances", "n_features", "n_classes", F.row_number().over(w).cast("int").alias("size_rank"))


def medians_of_gaps(clean: DataFrame) -> DataFrame:
    """Per dataset with gaps: ``medians`` of the positions that have some, and ``empty`` positions without any value.

    Only the values of positions with gaps are read.
    """
    missing = F.filter(F.transform("features", lambda x, i: F.when(x.isNull(), i)), lambda i: i.isNotNull())
    # One pass for both: position -1 counts the rows.
    gaps = clean.select("dataset", F.explode(F.concat(F.array(F.lit(-1)), missing)).alias("pos")).groupBy("dataset", "pos").agg(F.count(F.lit(1)).alias("missing"))
    gaps = gaps.groupBy("dataset").agg(F.max(F.when(F.col("pos") < 0, F.col("missing"))).alias("n"), F.array_sort(F.collect_list(F.when(F.col("pos") >= 0, F.struct("pos", "missing")))).alias("gaps"))
    some, empty = F.filter("gaps", lambda g: g["missing"] < F.col("n")), F.filter("gaps", lambda g: g["missing"] == F.col("n"))
    gaps = gaps.filter(F.size("gaps") > 0).select("dataset", some["pos"].alias("some"), empty["pos"].alias("empty"))
    gaps = broadcast_if_small(gaps)
    values = clean.join(gaps, "dataset").select("dataset", F.transform("some", lambda p: F.get("features", p)).alias("v"))
    medians = position_quantiles(values, ["dataset"], [0.5], "v").join(gaps, "dataset").select("dataset", F.get("some", F.col("pos")).alias("pos"), F.get("quantiles", F.lit(0)).alias("median"))
    medians = medians.groupBy("dataset").agg(F.map_from_entries(F.collect_list(F.struct("pos", "median"))).alias("medians"))
    return gaps.join(medians, "dataset", "left").select("dataset", F.coalesce("medians", F.create_map().cast("map<int,double>")).alias("medians"), "empty")


def impute_median(clean: DataFrame) -> DataFrame:
    """Fill gaps with the position's exact median within the dataset; drop positions missing everywhere."""
    joined = clean.join(broadcast_if_small(medians_of_gaps(clean)), "dataset", "left")
    filled = F.transform("features", lambda x, i: F.coalesce(x, F.col("medians")[i]))
    kept = F.when(F.size("empty") > 0, F.filter(filled, lambda x, i: ~F.array_contains("empty", i))).when(F.col("medians").isNotNull(), filled)
    return joined.select("row_id", "dataset", F.coalesce(kept, "features").alias("features"), *[c for c in clean.columns if c not in ("row_id", "dataset", "features")])
