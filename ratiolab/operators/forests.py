"""Forests, single trees and boosted trees, fitted for every group of rows in one plan.

A group is a dataset, a fold or a search cell.  Trees that don't depend on each other are grown in blocks, one
task for each block and group, so a plan has as many tasks as there are blocks to grow.  Groups with more rows
than a task should hold are grown level by level in ``large_forests`` instead.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratiolab.operators import trees as T
from ratiolab.operators.guards import broadcast_if_small

LOCAL_ROWS = 100_000  # most rows of a group that one task holds
BLOCK_TREES = 10
MODEL = "unit long, classes int, roots int, position array<int>, limit array<double>, child array<int>, value array<double>"


class SettingError(ValueError):
    """A setting that a tree classifier doesn't have."""


@dataclass(frozen=True)
class Method:
    """How a classifier's trees are grown: with a ``TreeRule`` each by itself, with a ``BoostRule`` one after the other."""

    rule: T.TreeRule | T.BoostRule
    n_trees: int = 100
    bootstrap: bool = False

    @property
    def boosted(self) -> bool:
        return isinstance(self.rule, T.BoostRule)


# Settings that change nothing in the result here.
IGNORED = {"n_jobs", "nthread", "verbose", "random_state"}
TREE_SETTINGS = {"criterion", "max_depth", "max_features", "min_samples_split", "min_samples_leaf"}
BOOST_SETTINGS = {"max_depth": "max_depth", "learning_rate": "rate", "subsample": "subsample", "n_estimators": "rounds", "min_child_weight": "min_child_weight"}


def method(name: str, params: dict | None = None) -> Method:
    """The method of a classifier with its settings; other settings than those it has raise ``SettingError``."""
    p = {k: v for k, v in (params or {}).items() if k not in IGNORED}
    if name in ("gradient_boosting", "boosted_subsampled"):
        rule = {} if name == "gradient_boosting" else {"subsample": 0.8, "penalty": 1.0, "min_child_weight": 1.0}
        unknown = p.keys() - BOOST_SETTINGS.keys()
        rule |= {BOOST_SETTINGS[k]: v for k, v in p.items() if k not in unknown}
        out = Method(T.BoostRule(**rule))
    else:
        forest = {"random_forest": (True, "sqrt", False), "extra_trees": (False, "sqrt", True), "decision_tree": (False, None, False)}
        bootstrap, features, random = forest[name]
        settings = TREE_SETTINGS | (set() if name == "decision_tree" else {"n_estimators", "bootstrap"})
        unknown = p.keys() - settings
        rule = {"max_features": features, "random_thresholds": random} | {k: v for k, v in p.items() if k in TREE_SETTINGS}
        n_trees = 1 if name == "decision_tree" else int(p.get("n_estimators", 100))
        out = Method(T.TreeRule(**rule), n_trees, bool(p.get("bootstrap", bootstrap)))
    if unknown:
        raise SettingError(f"{name} has no setting {', '.join(sorted(unknown))}")
    return out


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long arrays as a matrix."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _lists(kind: pa.DataType, *values: np.ndarray) -> pa.Array:
    return pa.array([v.ravel() for v in values], pa.list_(kind))


def pack(trees: T.Trees, unit: int) -> dict[str, pa.Array]:
    """A block of trees as columns of ``MODEL``."""
    return {
        "unit": pa.array([unit], pa.int64()), "classes": pa.array([trees.value.shape[1]], pa.int32()), "roots": pa.array([trees.roots], pa.int32()),
        "position": _lists(pa.int32(), trees.position), "limit": _lists(pa.float64(), trees.limit),
        "child": _lists(pa.int32(), trees.child), "value": _lists(pa.float64(), trees.value),
    }


def unpack(models: pa.Table) -> list[T.Trees]:
    """The blocks of a group's models, in order."""
    out = []
    for row in models.sort_by("unit").to_batches():
        for i in range(row.num_rows):
            arrays = [row.column(c)[i].values.to_numpy() for c in ("position", "limit", "child", "value")]
            out.append(T.Trees(row.column("roots")[i].as_py(), *arrays[:3], arrays[3].reshape(len(arrays[0]), -1)))
    return out


def generator(seed: int, *parts: object) -> np.random.Generator:
    """Random numbers that depend on the seed and the parts' texts alone."""
    return np.random.default_rng([seed, zlib.crc32(repr(parts).encode())])


def _grow(key: tuple, rows: pa.Table, how: Method, seed: int) -> T.Trees:
    """One block of a group's trees; the last part of ``key`` is the block's number."""
    rows = rows.sort_by("row_id")
    x, label, n = matrix(rows["features"]), rows["label"].to_numpy(), len(rows)
    classes, rule = int(label.max()) + 1, how.rule
    if how.boosted:
        return T.boost(x, label, rows["row_id"].to_numpy(), classes, rule)
    rng = generator(seed, *[k.as_py() for k in key])
    n_trees = min(BLOCK_TREES, how.n_trees - key[-1].as_py() * BLOCK_TREES)
    weight = np.ones((n_trees, n), dtype=int)
    if "weight" in rows.column_names:
        weight = rows["weight"].to_numpy()[None]
    elif how.bootstrap:
        weight = np.stack([np.bincount(rng.integers(n, size=n), minlength=n) for _ in range(n_trees)])
    if "depth" in rows.column_names and rule.max_depth is not None:
        rule = replace(rule, max_depth=rule.max_depth - rows["depth"][0].as_py())
    return T.grow(x, label, weight, classes, rule, rng)


def _blocks(train: DataFrame, keys: list[str], how: Method) -> GroupedData:
    """The training rows of every block of trees."""
    blocks = 1 if how.boosted else -(-how.n_trees // BLOCK_TREES)
    given = [c for c in ("weight", "depth") if c in train.columns]
    units = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("unit")
    # So many partitions stay apart although they are small: growing takes far longer than moving rows.
    parts = 8 * train.sparkSession.sparkContext.defaultParallelism
    return train.select(*keys, "row_id", "features", "label", *given, units).repartition(parts, *keys, "unit").groupBy(*keys, "unit")


def fit(train: DataFrame, keys: list[str], how: Method, seed: int = 42) -> DataFrame:
    """Models of every group of ``train`` (``keys``, ``row_id``, ``features``, ``label``): one row per block of trees.

    The same seed and rows give the same models on any partitioning.  Rows of a group have equally many features.  A group
    can be a node of a tree that has been begun: columns ``weight`` and ``depth`` then say how often the tree uses each row
    and how deep the node lies.
    """

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({c: rows[c].slice(0, 1) for c in keys} | pack(_grow(key, rows, how, seed), key[-1].as_py()))

    return _blocks(train, keys, how).applyInArrow(run, StructType([train.schema[k] for k in keys] + StructType.fromDDL(MODEL).fields))


def decreases(train: DataFrame, keys: list[str], how: Method, seed: int = 42) -> DataFrame:
    """How much purer each position's splits make the training rows of every group, in forests like those of ``fit``.

    Returns ``keys``, ``position`` and ``decrease``, summed over all trees.
    """

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        width = len(rows["features"][0])
        found = T.decreases(_grow(key, rows, how, seed), width, how.rule.criterion)
        return pa.table({c: pa.concat_arrays([rows[c].slice(0, 1).combine_chunks()] * width) for c in keys} | {"position": pa.array(np.arange(width), pa.int32()), "decrease": found})

    schema = StructType([train.schema[k] for k in keys] + StructType.fromDDL("position int, decrease double").fields)
    return _blocks(train, keys, how).applyInArrow(run, schema).groupBy(*keys, "position").agg(F.sum("decrease").alias("decrease"))


def predict(models: DataFrame, test: DataFrame, keys: list[str], boosted: bool) -> DataFrame:
    """``test`` with ``prediction`` and ``probability``, both null in groups without a model.

    Probabilities are those of every class code up to the group's ``n_classes`` if ``test`` has that column, else up to the
    largest code seen in training.  Ties go to the smaller code.
    """
    # Large groups of rows are cut into chunks, and each chunk gets the group's models.
    chunks = test.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / LOCAL_ROWS).alias("__chunks"))
    chunks = broadcast_if_small(chunks)
    rows = test.join(chunks, keys).withColumn("__chunk", F.pmod(F.xxhash64("row_id"), F.col("__chunks"))).drop("__chunks")
    copies = models.join(chunks, keys).withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__chunks") - 1))).drop("__chunks")
    schema = StructType(test.schema.fields + StructType.fromDDL("prediction int, probability array<double>").fields)

    def score(rows: pa.Table, models: pa.Table) -> pa.Table:
        names = rows.column_names
        rows = rows.select([n for n in names if n != "__chunk"])
        if not len(rows) or not len(models):
            return rows.append_column("prediction", pa.nulls(len(rows), pa.int32())).append_column("probability", pa.nulls(len(rows), pa.list_(pa.float64())))
        parts, x = unpack(models), matrix(rows["features"])
        classes = max(max(models["classes"].to_pylist()), max(rows["n_classes"].to_pylist()) if "n_classes" in names else 0)
        sums = np.zeros((len(x), classes))
        for part in parts:
            sums[:, : part.value.shape[1]] += part.sums(x)
        if boosted:
            seen = parts[0].value.shape[1]
            sums[:, :seen] = np.exp(sums[:, :seen] - sums[:, :seen].max(1, keepdims=True))
        chance = sums / sums.sum(1, keepdims=True)
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * classes)
        rows = rows.append_column("prediction", pa.array(chance.argmax(1), pa.int32()))
        return rows.append_column("probability", pa.ListArray.from_arrays(offsets, pa.array(chance.ravel())))

    grouped = rows.groupBy(*keys, "__chunk").cogroup(copies.groupBy(*keys, "__chunk"))
    return grouped.applyInArrow(score, schema)


def split_by_size(train: DataFrame, keys: list[str], local_rows: int) -> tuple[DataFrame, list[list[int]]]:
    """Groups of more than ``local_rows`` rows, numbered by ``group``, and their rows by class code."""
    classes = train.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    sizes = classes.groupBy(*keys).agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts"))
    # Fewer than one for every ``local_rows`` rows.
    large = sizes.where(F.col("n") > local_rows).orderBy(*keys).collect()
    schema = StructType([train.schema[k] for k in keys] + StructType.fromDDL("group int").fields)
    groups = train.sparkSession.createDataFrame([(*[r[k] for k in keys], i) for i, r in enumerate(large)], schema)
    return F.broadcast(groups), [[r["counts"].get(code, 0) for code in range(max(r["counts"]) + 1)] for r in large]


def fit_predict(name: str, train: DataFrame, test: DataFrame, keys: list[str], params: dict | None = None, seed: int = 42, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """``test`` with the predictions of the named classifier, fitted on the rows of ``train`` with the same keys.

    Groups with more than ``local_rows`` training rows are spread over many tasks.
    """
    from ratiolab.operators import large_forests

    how = method(name, params)
    groups, counts = split_by_size(train, keys, local_rows)
    if not counts:
        return predict(fit(train, keys, how, seed), test, keys, how.boosted)
    small = predict(fit(train.join(groups, keys, "left_anti"), keys, how, seed), test.join(groups, keys, "left_anti"), keys, how.boosted)
    own, tests = train.join(groups, keys).select("group", "row_id", "features", "label"), test.join(groups, keys)
    if how.boosted:
        grown = large_forests.boost(own.checkpoint(), counts, how.rule)
        models = pa.concat_tables([pa.table({"group": pa.array([i], pa.int32())} | pack(t, 0)) for i, t in enumerate(grown)])
        return small.unionByName(predict(train.sparkSession.createDataFrame(models), tests, ["group"], True).drop("group"))
    scores = large_forests.forest_scores(own, tests, counts, how, seed, local_rows)
    found = tests.join(scores, ["group", "row_id"], "left").withColumn("best", F.array_max("probability"))
    found = found.withColumn("prediction", (F.array_position("probability", F.col("best")) - 1).cast("int"))
    return small.unionByName(found.select(*test.columns, "prediction", "probability"))


def importances(train: DataFrame, keys: list[str], how: Method, seed: int = 42, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """Every position's share, as ``importance``, in how much purer the splits of a group's forest make the training rows."""
    from ratiolab.operators import large_forests

    groups, counts = split_by_size(train, keys, local_rows)
    if counts:
        own = train.join(groups, keys).select("group", "row_id", "features", "label")
        large = large_forests.decreases(own, counts, how, seed, local_rows).join(groups, "group").drop("group")
        found = decreases(train.join(groups, keys, "left_anti"), keys, how, seed).unionByName(large)
    else:
        found = decreases(train, keys, how, seed)
    total = F.sum("decrease").over(Window.partitionBy(*keys))
    return found.select(*keys, "position", F.when(total > 0, F.col("decrease") / total).otherwise(0.0).alias("importance"))
