"""Learning-curve jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.operators import bayes as B
from ratiolab.operators import prepare as P
from ratiolab.sources import tables as T


def largest_dataset(clean: DataFrame) -> str:
    """Id of the dataset with the most clean rows (ties to the smaller id)."""
    row = clean.groupBy("dataset").count().orderBy(F.col("count").desc(), F.col("dataset")).first()
    return row["dataset"]


def gaussian_nb_curve(spark: SparkSession, folder: str, dataset: str | None = None, ratios=None, k: int = 5, seed: int = 42) -> DataFrame:
    """Gaussian naive Bayes learning curve of one dataset (default: the one with the most clean rows)."""
    clean = P.clean_rows(T.read_table(spark, folder, "labelled_rows"))[0]
    dataset = dataset or largest_dataset(clean)
    rows = P.impute_median(clean.filter(F.col("dataset") == dataset))
    curve = B.gaussian_nb_curve(rows, ratios or B.CURVE_RATIOS, k, seed)
    return curve.select("sampling_ratio", "train_size", "score_mean", "score_std")
