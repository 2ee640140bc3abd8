"""Grouped statistics: quantiles, bias-corrected moments, means, and the numbers behind charts.

All of these are ordinary ``groupBy().agg()`` plans: partial aggregates combine on the map
side, so a hot group costs one small row per task before the shuffle. Exact quantiles are
the exception: ``percentile`` keeps a count per distinct value of a group, which is why an
approximate form is offered for very large groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.operators.scan import blocked_running_sum, split_evenly


def _cols(names):
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


def exact_quantiles(df: DataFrame, by, value: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles (position p*(n-1)) per group, one row per (group, p)."""
    probs = [float(p) for p in probs]
    agg = df.groupBy(*_cols(by)).agg(
        F.percentile(F.col(value), F.array(*[F.lit(p) for p in probs])).alias("_q"),
        F.count(value).alias("n_values"),
    )
    idx = F.array(*[F.lit(i) for i in range(len(probs))])
    return (agg.select(*_cols(by), "n_values", F.explode(idx).alias("_i"), "_q")
               .select(*_cols(by), F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
                       F.element_at("_q", F.col("_i") + 1).alias("quantile"), "n_values"))


def table_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of whole columns: one row (column_name, p, quantile) for each.

    Distinct values and their counts are cut into ordered parts of similar size, and running
    counts find the two values around each position, so no task sees a whole column. Columns
    without a value have no rows.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v")) for c in columns]))
    counts = df.select(cells.alias("x")).select("x.*").where("v is not null").groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    parts = split_evenly(counts, ["column_name", "v"])
    upto = blocked_running_sum(parts, "column_name", "v", F.col("_part"), F.col("n"), "upto")
    at = F.col("p") * (F.col("n_values") - 1)
    wanted = (parts.groupBy("column_name").agg(F.sum("n").alias("n_values"))
                   .select("column_name", "n_values", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
                   .select("column_name", "p", at.alias("at")))

    def holds(position: Column) -> Column:
        return (position < F.col("upto")) & (position >= F.col("upto") - F.col("n"))

    low, high = F.floor("at"), F.ceil("at")
    found = upto.join(F.broadcast(wanted), "column_name").where(holds(low) | holds(high))  # one row per column and probability
    ends = found.groupBy("column_name", "p", "at").agg(F.max(F.when(holds(low), F.col("v"))).alias("lo"), F.max(F.when(holds(high), F.col("v"))).alias("hi"))
    return ends.select("column_name", "p", (F.col("lo") + F.when(low == high, 0.0).otherwise((F.col("hi") - F.col("lo")) * (F.col("at") - low))).alias("quantile"))


def approx_quantiles(df: DataFrame, by, value: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles within a rank error of 1/accuracy of the group size, in bounded memory per group."""
    probs = [float(p) for p in probs]
    agg = df.groupBy(*_cols(by)).agg(
        F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"),
        F.count(value).alias("n_values"),
    )
    idx = F.array(*[F.lit(i) for i in range(len(probs))])
    return (agg.select(*_cols(by), "n_values", F.explode(idx).alias("_i"), "_q")
               .select(*_cols(by), F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
                       F.element_at("_q", F.col("_i") + 1).cast("double").alias("quantile"), "n_values"))


def unbiased_skew(x: str | Column) -> Column:
    """Adjusted Fisher-Pearson skewness G1 = g1 * sqrt(n(n-1)) / (n-2); null below 3 values, 0 when constant."""
    c = F.col(x) if isinstance(x, str) else x
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    m2 = F.var_pop(c)
    return (F.when(n < 3, F.lit(None).cast("double"))
             .when(m2 == 0, F.lit(0.0))
             .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def unbiased_kurt(x: str | Column) -> Column:
    """Bias-corrected excess kurtosis ((n+1) g2 + 6)(n-1)/((n-2)(n-3)); null below 4 values, 0 when constant."""
    c = F.col(x) if isinstance(x, str) else x
    n = F.count(c).cast("double")
    g2 = F.kurtosis(c)
    m2 = F.var_pop(c)
    return (F.when(n < 4, F.lit(None).cast("double"))
             .when(m2 == 0, F.lit(0.0))
             .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))


def shape_moments(df: DataFrame, by, value: str) -> DataFrame:
    """Sample variance, standard error, skew and excess kurtosis per group."""
    x = F.col(value)
    return df.groupBy(*_cols(by)).agg(
        F.count(x).alias("n"),
        F.var_samp(x).alias("var"),
        F.sqrt(F.var_samp(x) / F.count(x)).alias("sem"),
        unbiased_skew(value).alias("skew"),
        unbiased_kurt(value).alias("kurt"),
    )


def weighted_means(df: DataFrame, by, value: str, weight: str) -> DataFrame:
    """Weighted, geometric and harmonic means per group in one aggregate."""
    x, w = F.col(value), F.col(weight)
    ok_w = x.isNotNull() & w.isNotNull() & (w > 0)
    pos = x.isNotNull() & (x > 0)
    return df.groupBy(*_cols(by)).agg(
        (F.sum(F.when(ok_w, w * x)) / F.sum(F.when(ok_w, w))).alias("weighted_mean"),
        F.exp(F.avg(F.when(pos, F.ln(x)))).alias("geometric_mean"),
        (F.count(F.when(pos, x)) / F.sum(F.when(pos, 1.0 / x))).alias("harmonic_mean"),
    )


def histogram_edges(lo: Column, hi: Column, bins: int) -> list[Column]:
    """``bins + 1`` equal-width edges between two scalar columns."""
    return [lo + (hi - lo) * F.lit(i / bins) for i in range(bins + 1)]


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based equal-width bin of x over [lo, hi]; bins are [a, b) except the last, which holds hi."""
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((x - lo) / width).cast("int")
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))


def gaussian_kde_on_grid(df: DataFrame, by, value: str, grid: DataFrame) -> DataFrame:
    """Gaussian kernel density per group on a grid, bandwidth by Scott's rule.

    Each group is first reduced to (value, count) pairs and its bandwidth; the grid is a
    fixed, small table (one row per point), so the pairing is a broadcast join whose size is
    the group's distinct values times the grid points, summed back per (group, point).
    """
    keys = _cols(by)
    bw = (df.groupBy(*keys).agg(F.count(value).alias("_n"), F.stddev_samp(value).alias("_sd"))
            .where((F.col("_n") >= 2) & (F.col("_sd") > 0))
            .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    pts = counts.join(bw, keys, "inner").crossJoin(F.broadcast(grid))
    z = (F.col("x") - F.col(value)) / F.col("_h")
    kern = F.exp(-z * z / 2.0) / (F.col("_h") * F.lit(math.sqrt(2.0 * math.pi)))
    return (pts.groupBy(*keys, "grid_no", "x")
               .agg((F.sum(F.col("_c") * kern) / F.first("_n")).alias("density")))


def regression_lines(df: DataFrame, by, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x per group, with r^2."""
    xs, ys = F.col(x), F.col(y)
    both = df.where(xs.isNotNull() & ys.isNotNull())
    var_x = F.var_pop(xs)
    return both.groupBy(*_cols(by)).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(var_x > 0, F.regr_slope(ys, xs)).alias("slope"),
        F.when(var_x > 0, F.regr_intercept(ys, xs)).alias("intercept"),
        F.when(var_x > 0, F.regr_r2(ys, xs)).alias("r2"),
    )
