"""Experiment requests: validation, metric choice, sample sizes, rerun ratios, restarts and search spaces.

Requests are a small table (one row per submitted experiment); their
per-row arrays are handled with array functions and ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratiolab.functions.columns import metric_label
from ratiolab.operators.guards import broadcast_if_small

DEFAULT_METRIC = "f1_macro"
METRICS = ["f1_macro", "balanced_accuracy", "roc_auc", "neg_log_loss"]
SEARCHES = ["evolutionary"]


def validate_job_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each request with ``valid`` and the first failed check as ``reason``."""
    known = catalog.select("dataset").distinct().withColumn("__known", F.lit(True))
    r = requests.join(known, "dataset", "left")
    ratios = F.col("sampling_ratios")
    bad = F.exists(ratios, lambda x: x.isNull() | F.isnan(x) | (x <= 0) | ((x > 1) & (x != F.floor(x))))
    sizes = F.exists(ratios, lambda x: x > 1)
    fractions = F.exists(ratios, lambda x: x <= 1)
    reason = (
        F.when(F.col("__known").isNull(), F.lit("unknown_dataset"))
        .when(ratios.isNull() | (F.size(ratios) == 0), F.lit("no_ratios"))
        .when(bad, F.lit("bad_ratio"))
        .when(sizes & fractions, F.lit("mixed_ratios"))
        .when(F.col("cv").isNull() | (F.col("cv") < 2), F.lit("bad_cv"))
        .when(F.col("search").isNull() | ~F.col("search").isin(SEARCHES), F.lit("bad_search"))
        .when(F.col("rerun_best").isNull() | ~F.col("rerun_best").isin(0, 1, 2), F.lit("bad_rerun"))
    )
    return r.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    ok = validate_job_requests(requests, catalog).filter("valid").select("request_id")
    return requests.join(ok, "request_id", "left_semi")


def choose_metric(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Metric, readable label, class count and whether the metric can be used."""
    classes = rows.filter(F.col("target").isNotNull()).groupBy("dataset").agg(F.count_distinct("target").alias("n_classes"))
    r = requests.join(classes, "dataset", "left").withColumn("metric", F.coalesce("scoring", F.lit(DEFAULT_METRIC)))
    n = F.coalesce(F.col("n_classes"), F.lit(0)).cast("bigint")
    usable = ~(((F.col("metric") == "roc_auc") & (n != 2)) | (n < 2) | ~F.col("metric").isin(METRICS))
    return r.select("request_id", "metric", metric_label(F.col("metric")).alias("label"), n.alias("n_classes"), usable.alias("usable"))


def translate_train_sizes(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Exact sample sizes per request and ratio, sized on fold 0's training rows; equal sizes collapse to the first ratio."""
    counts = clean.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"))
    r = requests.join(counts, "dataset", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    r = r.withColumn("n_train", (F.col("n_rows") - F.ceil(F.col("n_rows") / F.col("cv"))).cast("bigint"))
    all_sizes = F.forall("sampling_ratios", lambda x: x > 1)
    r = r.withColumn("__sizes", all_sizes)
    r = r.filter(~F.col("__sizes") | F.forall("sampling_ratios", lambda x: x <= F.col("n_train")))
    e = r.select("request_id", "n_train", "__sizes", F.posexplode("sampling_ratios").alias("pos", "sampling_ratio"))
    frac_size = F.least(F.greatest(F.floor(F.col("sampling_ratio") * F.col("n_train")), F.lit(1)), F.col("n_train"))
    e = e.withColumn("train_size", F.when(F.col("__sizes"), F.col("sampling_ratio").cast("bigint")).otherwise(frac_size).cast("bigint"))
    w = Window.partitionBy("request_id", "train_size").orderBy("pos")
    return e.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).select("request_id", "sampling_ratio", "train_size", "n_train")


def pending_cells(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Grid cells of each request (fraction ratios only) that have no successful run-log row yet."""
    r = requests.filter(F.forall("sampling_ratios", lambda x: (x > 0) & (x <= 1)))
    grid = r.select(
        "request_id", "dataset", "max_time_mins", "cv",
        F.explode(F.array_distinct("sampling_ratios")).alias("sampling_ratio"),
    ).select("request_id", "dataset", "max_time_mins", "sampling_ratio", F.explode(F.sequence(F.lit(0), F.col("cv") - 1)).alias("cv_iter"))
    done = runs.filter(F.col("score").isNotNull()).select("dataset", "max_time_mins", "sampling_ratio", "cv_iter").distinct()
    return grid.join(done, ["dataset", "max_time_mins", "sampling_ratio", "cv_iter"], "left_anti").select(
        "request_id", "dataset", "max_time_mins", "sampling_ratio", "cv_iter"
    )


def rerun_ratios(requests: DataFrame, best: DataFrame) -> DataFrame:
    """Ratios to run per request: given (mode 0), the short-budget best (1), or the best and 1.0 (2).

    Without a best ratio for the dataset, the request's own ratios are used.
    """
    r = requests.join(best.select("dataset", "best_ratio"), "dataset", "left")
    use_best = F.col("rerun_best").isin(1, 2) & F.col("best_ratio").isNotNull()
    chosen = (
        F.when(use_best & (F.col("rerun_best") == 1), F.array(F.col("best_ratio")))
        .when(use_best, F.array(F.col("best_ratio"), F.lit(1.0)))
        .otherwise(F.col("sampling_ratios"))
    )
    out = r.select("request_id", F.explode(F.array_distinct(chosen)).alias("sampling_ratio"), F.when(use_best, "best").otherwise("given").alias("source"))
    return out.distinct()


def scan_search_space(spark: SparkSession, requests: DataFrame, space: DataFrame) -> DataFrame:
    """Each request's configuration resolved into (component, param, value) rows.

    'default' (or null) takes the stored search space; an inline JSON object
    maps component to param to a list of values; a JSON list names
    components only; anything else (a file path) is unresolved.  JSON is
    parsed as VARIANT and walked with ``variant_explode`` in Spark.
    """
    default = F.col("config").isNull() | (F.col("config") == "default")
    r = requests.select("request_id", "config", default.alias("is_default"), F.try_parse_json(F.when(~default, F.col("config"))).alias("v"))
    r = r.withColumn("kind", F.when(F.col("is_default"), "default").otherwise(F.lower(F.schema_of_variant(F.col("v")))))
    parsed = spark.sql(
        """
        SELECT r.request_id, e.key AS component, p.key AS param, to_json(x.value) AS value
        FROM {r} r, LATERAL variant_explode(r.v) e, LATERAL variant_explode_outer(e.value) p,
             LATERAL variant_explode_outer(p.value) x
        WHERE startswith(r.kind, 'object')
        UNION ALL
        SELECT r.request_id, variant_get(e.value, '$', 'string') AS component, CAST(NULL AS STRING), CAST(NULL AS STRING)
        FROM {r} r, LATERAL variant_explode(r.v) e
        WHERE startswith(r.kind, 'array')
        """,
        r=r,
    ).withColumn("resolved", F.lit(True))
    defaults = r.filter("is_default").select("request_id").join(broadcast_if_small(space.select("component", "param", "value")), how="cross").withColumn("resolved", F.lit(True))
    unresolved = r.filter(~F.col("is_default") & ~(F.coalesce(F.col("kind"), F.lit("")).startswith("object") | F.coalesce(F.col("kind"), F.lit("")).startswith("array")))
    unresolved = unresolved.select("request_id", F.lit(None).cast("string").alias("component"), F.lit(None).cast("string").alias("param"), F.lit(None).cast("string").alias("value"), F.lit(False).alias("resolved"))
    return parsed.unionByName(defaults).unionByName(unresolved).distinct()


def components_only(space: DataFrame) -> DataFrame:
    """Components of a search space without their hyperparameters."""
    return space.groupBy("component").agg(F.min("position").alias("position"), F.count("param").alias("n_values"))


def limit_poly_degree(space: DataFrame, lengths: DataFrame, max_features: int = 50, max_degree: int = 2) -> DataFrame:
    """Per dataset, the search space without polynomial degrees above ``max_degree`` when it has ``max_features`` or more features."""
    pairs = lengths.select("dataset", F.col("usual_length").alias("n_features")).join(broadcast_if_small(space), how="cross")
    degree = F.col("value").try_cast("double")
    drop = (F.col("component") == "PolynomialFeatures") & (F.col("param") == "degree") & (degree > max_degree) & (F.col("n_features") >= max_features)
    return pairs.filter(~F.coalesce(drop, F.lit(False))).select("dataset", "position", "component", "param", "value")
