"""Scalar column expressions: ratio keys, labels, stamps, operator tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The study's grid of sampling ratios, smallest first.
STUDY_RATIOS = [0.0001, 0.001, 0.01, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 1.0]

# Marker the search writes as operator_count for an invalid candidate.
INVALID_OPERATOR_COUNT = 5000

# Row labels of the two totals in a saved frequency table.
TOTAL_OPERATORS = "total_operators"
TOTAL_PIPELINES = "total_pipelines"

# Prefix of a ratio column in a saved frequency table, as in "sampling_ratio0.1".
RATIO_COLUMN_PREFIX = "sampling_ratio"


def ratio_key_name(ratio: float) -> str:
    """Column name of a ratio in wide tables: 0.05 -> r_0_05."""
    return "r_" + repr(float(ratio)).replace(".", "_")


RATIO_KEYS = [ratio_key_name(r) for r in STUDY_RATIOS]


def ratio_key(ratio: Column) -> Column:
    """Wide-table key of a study ratio, null for ratios off the grid."""
    expr = None
    for r in STUDY_RATIOS:
        cond = ratio == F.lit(r)
        expr = F.when(cond, F.lit(ratio_key_name(r))) if expr is None else expr.when(cond, F.lit(ratio_key_name(r)))
    return expr


def not_nan(c: Column) -> Column:
    """The value, or null where it is NaN."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def metric_label(metric: Column) -> Column:
    """Readable metric name: underscores to spaces, each word capitalised ('neg_log_loss' -> 'Neg Log Loss')."""
    return F.initcap(F.translate(metric, "_", " "))


def file_stamp(ts: Column) -> Column:
    """Second-precision stamp usable in a file name: 2020-10-24T22_23_32."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH_mm_ss")


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds between two timestamps, to the microsecond (works with or without time zone)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def ratio_from_column_name(name: Column) -> Column:
    """Ratio encoded in a saved frequency column name ('sampling_ratio0.1' -> 0.1), null if not a number."""
    suffix = F.regexp_extract(name, r"^" + RATIO_COLUMN_PREFIX + r"(.*)$", 1)
    return F.when(name.startswith(RATIO_COLUMN_PREFIX), suffix.try_cast("double"))


def operator_pieces(pipeline: Column, operator_count: Column) -> Column:
    """Operator names of a pipeline expression, as the study counts them.

    The text is split on '(' and the first ``operator_count`` pieces are
    kept; pieces starting with 'input_matrix' are dropped.  The result is an
    array of (position, operator) with the 1-based position among the kept
    pieces.  A second branch's first operator shares its piece with
    'input_matrix' and so is not counted, which is how the study counted.
    """
    pieces = F.slice(F.split(pipeline, r"\(", -1), 1, F.greatest(operator_count, F.lit(0)))
    numbered = F.transform(pieces, lambda p, i: F.struct((i + 1).alias("position"), p.alias("operator")))
    return F.filter(numbered, lambda s: ~s["operator"].startswith("input_matrix"))


def token_count(pipeline: Column, operator_count: Column) -> Column:
    """Number of counted operators; 0 for an invalid candidate."""
    return F.when(operator_count == F.lit(INVALID_OPERATOR_COUNT), F.lit(0)).otherwise(
        F.size(operator_pieces(pipeline, operator_count))
    )
