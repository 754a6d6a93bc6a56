"""Small made-up cases in which learners, selectors and samples once went wrong."""

import contextlib
import io

from pyspark.sql import functions as F
from ratiolab.operators import sampling as S
from ratiolab.operators import transforms as X
from ratiolab.operators.guards import broadcast_if_small

SCHEMA = "dataset string, row_id long, features array<double>, label int"


def _two_classes(spark, shift=0.0, n=400):
    return spark.createDataFrame([("a", i, [shift + (i % 2) * 4.0 + (i % 7) * 0.1, 0.1], i % 2) for i in range(n)], SCHEMA)


def _right(df):
    return df.where("label = prediction").count()


def test_constants_have_no_f_and_narrow_datasets_keep_a_position(spark):
    df = _two_classes(spark)
    assert {r["pos"]: r["f"] is None for r in X.anova_f(df, ["dataset"]).collect()} == {0: False, 1: True}
    assert {len(r["features"]) for r in X.select_percentile(df, ["dataset"], percentile=10.0).collect()} == {1}


def test_equal_remainders_go_to_the_smaller_class(spark):
    labels = [0] * 3 + [1] * 13 + [2] * 2 + [3] * 2
    df = spark.createDataFrame([("a", i, [0.0], label) for i, label in enumerate(labels)], SCHEMA)
    assert sorted(r["label"] for r in S.sample_stratified(df, 0.1).collect()) == [0, 1]


def test_plans_of_measured_frames_do_not_pile_up(spark):
    df, lengths = _two_classes(spark), []
    for _ in range(4):
        df = df.join(broadcast_if_small(df.groupBy("dataset").agg(F.max("label").alias("top"))), "dataset").drop("top")
        df = df.join(broadcast_if_small(df.groupBy("label").agg(F.count("row_id").alias("n"))), "label").drop("n")
        with contextlib.redirect_stdout(io.StringIO()) as text:
            df.explain("extended")
        lengths.append(len(text.getvalue()))
    assert lengths[3] < 8 * lengths[0] and df.count() == 400
