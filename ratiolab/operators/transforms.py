"""Feature transformers of the pipeline search space, as DataFrame operators.

Rows carry ``features array<double>``.  Every transformer is split into a
*fit*, which aggregates the statistics it needs per group (``keys``, e.g.
the dataset, or a search cell) into one small row per group, and an
*apply*, which joins those rows back (broadcast after a size check) and
rewrites the feature array with array expressions inside whole-stage code
generation.  Fitting on a training sample and applying to a test fold is
therefore the same two calls with different inputs.

Per-position moments come from one MLlib ``Summarizer`` aggregation (map-side
combined, one pass for all groups); order statistics come from the exact
quantile operator, so a group holding most rows never lands in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratiolab.operators.guards import broadcast_if_small
from ratiolab.operators.quantiles import position_quantiles

FEATURES = "features"


def position_moments(df: DataFrame, keys: list[str], col: str = FEATURES) -> DataFrame:
    """Per group: row count and per-position mean, population variance, min, max (arrays)."""
    s = Summarizer.metrics("count", "mean", "variance", "min", "max")
    g = df.select(*keys, array_to_vector(col).alias("__x")).groupBy(*keys).agg(s.summary(F.col("__x")).alias("s"))
    n = F.col("s.count")
    sample_var = vector_to_array("s.variance")
    return g.select(
        *keys,
        n.alias("n"),
        vector_to_array("s.mean").alias("mean"),
        F.transform(sample_var, lambda v: F.when(n > 1, v * (n - 1) / n).otherwise(F.lit(0.0))).alias("var"),
        vector_to_array("s.min").alias("min"),
        vector_to_array("s.max").alias("max"),
    )


def _with_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(broadcast_if_small(stats), keys)


def _zip_map(col: str, arrays: list[str], fn) -> Column:
    """Element-wise expression over the feature array and per-position stat arrays."""
    z = F.arrays_zip(F.col(col).alias("x"), *[F.col(a).alias(a) for a in arrays])
    return F.transform(z, lambda t: fn(t["x"], *[t[a] for a in arrays]))


def _finish(out: DataFrame, df: DataFrame, new: Column, out_col: str) -> DataFrame:
    keep = [c for c in df.columns if c != out_col]
    return out.select(*keep, new.alias(out_col))


# Row-wise transformers (nothing to fit).


def binarize(df: DataFrame, threshold: float = 0.0, col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """1.0 where a value is above ``threshold``, else 0.0."""
    new = F.transform(col, lambda x: F.when(x > F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0)))
    return _finish(df, df, new, out_col)


def normalize(df: DataFrame, norm: str = "l2", col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """Scale each row to unit ``norm`` (l1, l2 or max); rows of zeros stay as they are."""
    x = F.col(col)
    if norm == "l1":
        size = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.abs(v))
    elif norm == "l2":
        size = F.sqrt(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v))
    elif norm == "max":
        size = F.array_max(F.transform(x, lambda v: F.abs(v)))
    else:
        raise ValueError(f"unknown norm {norm!r}")
    new = F.when(size == 0, x).otherwise(F.transform(x, lambda v: v / size))
    return _finish(df, df, new, out_col)


def zero_count(df: DataFrame, col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """Prepend the number of non-zero and of zero values to each row."""
    x = F.col(col)
    zeros = F.size(F.filter(x, lambda v: v == 0)).cast("double")
    new = F.concat(F.array(F.size(x).cast("double") - zeros, zeros), x)
    return _finish(df, df, new, out_col)


def polynomial(df: DataFrame, col: str = FEATURES, out_col: str = FEATURES, interaction_only: bool = False, degree: int = 2) -> DataFrame:
    """Expansion up to ``degree`` without bias: the values, then all products of two (x_i * x_j for i <= j, i outer, ascending), of three and so on.

    With ``interaction_only``, no value is multiplied by itself.
    """
    x = F.col(col)
    d = F.size(x)
    step = int(interaction_only)

    def longer(terms: Column) -> Column:
        """Every term times the values from its last factor on."""
        def products(t: Column) -> Column:
            places = F.when(t["last"] + step < d, F.sequence(t["last"] + step, d - 1)).otherwise(F.array().cast("array<int>"))
            return F.transform(places, lambda j: F.struct(j.alias("last"), (t["value"] * F.get(x, j)).alias("value")))

        return F.flatten(F.transform(terms, products))

    terms = F.transform(x, lambda v, i: F.struct(i.alias("last"), v.alias("value")))
    parts = [x]
    for _ in range(degree - 1):
        terms = longer(terms)
        parts.append(terms["value"])
    return _finish(df, df, F.concat(*parts), out_col)


# Transformers fitted per group.


def fit_moments(df: DataFrame, keys: list[str], col: str = FEATURES) -> DataFrame:
    return position_moments(df, keys, col)


def max_abs_scale(df: DataFrame, keys: list[str], stats: DataFrame | None = None, col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """Divide each position by its largest magnitude in the group; a position whose maximum is 0 is unchanged."""
    stats = stats if stats is not None else fit_moments(df, keys, col)
    s = stats.select(*keys, F.zip_with("min", "max", lambda lo, hi: F.greatest(F.abs(lo), F.abs(hi))).alias("__m"))
    j = _with_stats(df, s, keys)
    new = _zip_map(col, ["__m"], lambda x, m: F.when(m == 0, x).otherwise(x / m))
    return _finish(j, df, new, out_col)


def min_max_scale(df: DataFrame, keys: list[str], stats: DataFrame | None = None, col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """(x - min) / (max - min) per position; a constant position gives 0."""
    stats = stats if stats is not None else fit_moments(df, keys, col)
    s = stats.select(*keys, F.col("min").alias("__lo"), F.col("max").alias("__hi"))
    j = _with_stats(df, s, keys)
    new = _zip_map(col, ["__lo", "__hi"], lambda x, lo, hi: F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)))
    return _finish(j, df, new, out_col)


def standard_scale(df: DataFrame, keys: list[str], stats: DataFrame | None = None, col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """(x - mean) / population deviation per position; a deviation of 0 gives x - mean."""
    stats = stats if stats is not None else fit_moments(df, keys, col)
    s = stats.select(*keys, F.col("mean").alias("__mu"), F.transform("var", lambda v: F.sqrt(v)).alias("__sd"))
    j = _with_stats(df, s, keys)
    new = _zip_map(col, ["__mu", "__sd"], lambda x, mu, sd: F.when(sd == 0, x - mu).otherwise((x - mu) / sd))
    return _finish(j, df, new, out_col)


def fit_variance_threshold(df: DataFrame, keys: list[str], threshold: float = 0.0, stats: DataFrame | None = None, col: str = FEATURES) -> DataFrame:
    """Per group, the 0-based positions whose population variance is above ``threshold``."""
    stats = stats if stats is not None else fit_moments(df, keys, col)
    kept = F.filter(F.sequence(F.lit(0), F.size("var") - 1), lambda p: F.get(F.col("var"), p) > F.lit(float(threshold)))
    return stats.select(*keys, F.when(F.size("var") > 0, kept).otherwise(F.array().cast("array<int>")).alias("__keep"))


def select_positions(df: DataFrame, kept: DataFrame, keys: list[str], col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """Keep, in the given order, the positions listed in ``kept.__keep`` for each group."""
    j = _with_stats(df, kept, keys)
    new = F.transform("__keep", lambda p: F.get(F.col(col), p))
    return _finish(j, df, new, out_col)


def variance_threshold(df: DataFrame, keys: list[str], threshold: float = 0.0, col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """Drop positions whose population variance is not above ``threshold``."""
    return select_positions(df, fit_variance_threshold(df, keys, threshold, col=col), keys, col, out_col)


def fit_robust(df: DataFrame, keys: list[str], col: str = FEATURES, quantile_range=(25.0, 75.0)) -> DataFrame:
    """Per group, exact per-position median and interquartile range as arrays."""
    lo, hi = quantile_range
    q = position_quantiles(df, keys, [0.5, lo / 100.0, hi / 100.0], col)
    at = [F.get("quantiles", F.lit(i)) for i in range(3)]
    q = q.select(*keys, F.col("pos").alias("__pos"), at[0].alias("med"), (at[2] - at[1]).alias("iqr"))
    return q.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("__pos", "med", "iqr"))).alias("__q")).select(
        *keys, F.transform("__q", lambda s: s["med"]).alias("__med"), F.transform("__q", lambda s: s["iqr"]).alias("__iqr")
    )


def robust_scale(df: DataFrame, keys: list[str], stats: DataFrame | None = None, col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """(x - median) / (q75 - q25) per position; an IQR of 0 divides by 1."""
    stats = stats if stats is not None else fit_robust(df, keys, col)
    j = _with_stats(df, stats, keys)
    new = _zip_map(col, ["__med", "__iqr"], lambda x, m, r: (x - m) / F.when(r == 0, F.lit(1.0)).otherwise(r))
    return _finish(j, df, new, out_col)


def combine_features(df: DataFrame, left: str, right: str, out_col: str = FEATURES) -> DataFrame:
    """Concatenate two branch outputs held as columns of the same rows (no join needed)."""
    new = F.concat(F.col(left), F.col(right))
    return df.select(*[c for c in df.columns if c not in (left, right, out_col)], new.alias(out_col))


# Selectors scored against the label.


def anova_f(df: DataFrame, keys: list[str], col: str = FEATURES) -> DataFrame:
    """Per group and position: the one-way ANOVA F statistic of the values across labels, with its degrees of freedom.

    Built from per-(group, label, position) counts, means and population
    variances (one aggregation), so no group's values are gathered and
    values far from zero lose no precision.  Constant positions have no F.
    """
    long = df.select(*keys, "label", F.posexplode(col).alias("pos", "v"))
    per = long.groupBy(*keys, "pos", "label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.var_pop("v").alias("var"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    labels = Window.partitionBy(*keys, "pos")
    off = F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(labels) / F.sum("n").over(labels)
    tot = per.withColumn("off", off).groupBy(*keys, "pos").agg(
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"), F.sum(F.col("n") * F.col("var")).alias("within"),
        F.sum(F.col("n") * F.col("off") * F.col("off")).alias("between"), (F.min("lo") < F.max("hi")).alias("varies"),
    )
    ssb = F.when(F.col("varies"), F.col("between"))
    ssw = F.col("within")
    dfb = F.col("k") - 1
    dfw = F.col("N") - F.col("k")
    f = F.when((dfb > 0) & (dfw > 0) & (ssw > 0), (ssb / dfb) / (ssw / dfw)).when((dfb > 0) & (ssb > 0), F.lit(float("inf")))
    return tot.select(*keys, "pos", f.alias("f"), dfb.alias("df_between"), dfw.alias("df_within"))


def fit_select_percentile(df: DataFrame, keys: list[str], percentile: float = 10.0, col: str = FEATURES) -> DataFrame:
    """Per group, the floor(d * percentile / 100) positions of highest F, at least one (ties to the lower position), in position order."""
    f = anova_f(df, keys, col)
    d = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    r = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("f").desc_nulls_last(), "pos"))
    ranked = f.withColumn("__d", d).withColumn("__r", r)
    kept = ranked.filter(F.col("__r") <= F.greatest(F.floor(F.col("__d") * F.lit(float(percentile)) / 100.0), F.lit(1)))
    groups = f.select(*keys).distinct()
    per = kept.groupBy(*keys).agg(F.array_sort(F.collect_list("pos")).alias("__keep"))
    return groups.join(per, keys, "left").select(*keys, F.coalesce("__keep", F.array().cast("array<int>")).alias("__keep"))


def select_percentile(df: DataFrame, keys: list[str], percentile: float = 10.0, col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """Keep the top ``percentile`` per cent of positions by ANOVA F against the label."""
    return select_positions(df, fit_select_percentile(df, keys, percentile, col), keys, col, out_col)


def _f_survival(f, d1, d2):
    """P(F > f) for an F(d1, d2) variable: the regularised incomplete beta I_x(d2/2, d1/2), x = d2 / (d2 + d1 f)."""
    import numpy as np

    def betainc(a, b, x):
        # Continued fraction (modified Lentz) of the regularised incomplete beta function.
        out = np.zeros_like(x)
        for i in range(len(x)):
            xi, ai, bi = x[i], a[i], b[i]
            if not np.isfinite(xi) or xi <= 0:
                out[i] = 0.0
                continue
            if xi >= 1:
                out[i] = 1.0
                continue
            flip = xi > (ai + 1) / (ai + bi + 2)
            if flip:
                xi, ai, bi = 1 - xi, bi, ai
            lbeta = math.lgamma(ai + bi) - math.lgamma(ai) - math.lgamma(bi)
            front = math.exp(math.log(xi) * ai + math.log(1 - xi) * bi + lbeta) / ai
            tiny = 1e-300
            c, dd = 1.0, 1.0 - (ai + bi) * xi / (ai + 1)
            dd = 1.0 / (dd if abs(dd) > tiny else tiny)
            h = dd
            for m in range(1, 300):
                num = m * (bi - m) * xi / ((ai + 2 * m - 1) * (ai + 2 * m))
                dd = 1.0 + num * dd
                dd = 1.0 / (dd if abs(dd) > tiny else tiny)
                c = 1.0 + num / c if abs(c) > tiny else tiny
                h *= dd * c
                num = -(ai + m) * (ai + bi + m) * xi / ((ai + 2 * m) * (ai + 2 * m + 1))
                dd = 1.0 + num * dd
                dd = 1.0 / (dd if abs(dd) > tiny else tiny)
                c = 1.0 + num / c if abs(c) > tiny else tiny
                step = dd * c
                h *= step
                if abs(step - 1.0) < 1e-15:
                    break
            v = front * h
            out[i] = 1.0 - v if flip else v
        return out

    f = np.asarray(f, dtype=float)
    d1 = np.asarray(d1, dtype=float)
    d2 = np.asarray(d2, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        x = np.where(np.isinf(f), 0.0, d2 / (d2 + d1 * f))
    p = betainc(d2 / 2.0, d1 / 2.0, x)
    return np.where(np.isnan(f), np.nan, p)


def anova_p_values(df: DataFrame, keys: list[str], col: str = FEATURES) -> DataFrame:
    """ANOVA F and its p-value per group and position.

    The p-value is computed with NumPy over the small per-position table
    (one row per group and position), partitioned by group.
    """
    f = anova_f(df, keys, col)

    def pvals(it):
        for pdf in it:
            pdf = pdf.copy()
            pdf["p"] = _f_survival(pdf["f"].to_numpy(dtype=float, na_value=float("nan")), pdf["df_between"].to_numpy(dtype=float), pdf["df_within"].to_numpy(dtype=float))
            yield pdf

    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType([*f.schema.fields, StructField("p", DoubleType())])
    return f.mapInPandas(pvals, schema)


def fit_select_fwe(df: DataFrame, keys: list[str], alpha: float = 0.05, col: str = FEATURES) -> DataFrame:
    """Per group, the positions whose ANOVA p-value is below ``alpha`` / number of positions."""
    from pyspark.sql import Window

    p = anova_p_values(df, keys, col)
    d = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    kept = p.withColumn("__d", d).filter(F.col("p") < F.lit(float(alpha)) / F.col("__d"))
    groups = p.select(*keys).distinct()
    per = kept.groupBy(*keys).agg(F.array_sort(F.collect_list("pos")).alias("__keep"))
    return groups.join(per, keys, "left").select(*keys, F.coalesce("__keep", F.array().cast("array<int>")).alias("__keep"))


def select_fwe(df: DataFrame, keys: list[str], alpha: float = 0.05, col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """Keep positions whose ANOVA p-value is below ``alpha`` divided by the number of positions."""
    return select_positions(df, fit_select_fwe(df, keys, alpha, col), keys, col, out_col)


# Random Fourier features.


def _uniform(seed: int, tag: str, *cols) -> Column:
    """A reproducible uniform value in (0, 1) from a seeded hash."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def fit_rbf(df: DataFrame, keys: list[str], gamma: float = 1.0, n_components: int = 100, seed: int = 42, col: str = FEATURES) -> DataFrame:
    """Per group: ``n_components`` random directions drawn from N(0, 2 gamma) and offsets from U(0, 2 pi).

    The table has n_components x d entries per group, independent of the
    row count; draws are seeded hashes of (group, component, position).
    """
    dims = df.groupBy(*keys).agg(F.max(F.size(col)).alias("__d"))
    comp = dims.select(*keys, "__d", F.explode(F.sequence(F.lit(0), F.lit(n_components - 1))).alias("j"))
    key_cols = [F.col(k).cast("string") for k in keys]

    def normal(p):
        u1 = _uniform(seed, "w1", *key_cols, F.col("j"), p)
        u2 = _uniform(seed, "w2", *key_cols, F.col("j"), p)
        return F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)

    w = F.transform(F.sequence(F.lit(0), F.col("__d") - 1), lambda p: F.lit(math.sqrt(2.0 * gamma)) * normal(p))
    b = F.lit(2 * math.pi) * _uniform(seed, "b", *key_cols, F.col("j"))
    comp = comp.select(*keys, "j", w.alias("w"), b.alias("b"))
    return comp.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("j", "w", "b"))).alias("__rbf"))


def rbf_features(df: DataFrame, keys: list[str], gamma: float = 1.0, n_components: int = 100, seed: int = 42, stats: DataFrame | None = None,
                 col: str = FEATURES, out_col: str = FEATURES) -> DataFrame:
    """sqrt(2 / n) * cos(x . w_j + b_j) for each random component j."""
    stats = stats if stats is not None else fit_rbf(df, keys, gamma, n_components, seed, col)
    j = _with_stats(df, stats, keys)
    scale = math.sqrt(2.0 / n_components)

    def dot(c):
        return F.aggregate(F.zip_with(F.col(col), c["w"], lambda x, w: x * w), F.lit(0.0), lambda acc, v: acc + v)

    new = F.transform("__rbf", lambda c: F.lit(scale) * F.cos(dot(c) + c["b"]))
    return _finish(j, df, new, out_col)
