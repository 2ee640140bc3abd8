"""Ordered, per-key window operators: shifts, running and rolling statistics, fills.

Every window here is partitioned by caller-given keys, so the work spreads over keys. A
series is sorted within its own task, and Spark's window operator spills a long series to
disk rather than holding it in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding
UNBOUNDED_AFTER = Window.unboundedFollowing


def _cols(names):
    if names is None:
        return []
    if isinstance(names, (str, Column)):
        return [names]
    return list(names)


def ordered(by, order_by, descending: bool = False):
    """Window spec over ``by`` ordered by ``order_by`` (nulls last, ascending unless told)."""
    keys = [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]
    if descending:
        keys = [k.desc_nulls_last() for k in keys]
    else:
        keys = [k.asc_nulls_last() for k in keys]
    return Window.partitionBy(*_cols(by)).orderBy(*keys)


def reversed_order(by, order_by):
    """Window spec over ``by`` in exactly the reverse of :func:`ordered`'s order.

    A frame "from this row to the end" is re-evaluated for every row by Spark, which is
    quadratic in the series length; over the reversed order the same rows form a running
    frame "from the start to this row", evaluated in one pass.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]
    return Window.partitionBy(*_cols(by)).orderBy(*[k.desc_nulls_first() for k in keys])


def as_missing(col: str | Column) -> Column:
    """Treat float NaN as missing: NaN becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def rows_frame(by, order_by, before: int, after: int = 0):
    """Row frame from ``before`` rows back to ``after`` rows ahead."""
    return ordered(by, order_by).rowsBetween(-before, after)


def rolling(value: str, by, order_by, n: int, stats: Sequence[str], min_periods: int | None = None,
            center: bool = False) -> dict[str, Column]:
    """Moving statistics over the last ``n`` rows (or ``n`` rows around the row when centred).

    A statistic is null when the frame holds fewer than ``min_periods`` non-null values
    (default ``n``). Centred frames put the extra row of an even window after the row.
    """
    min_periods = n if min_periods is None else min_periods
    if center:
        before = (n - 1) // 2
        after = n - 1 - before
    else:
        before, after = n - 1, 0
    w = rows_frame(by, order_by, before, after)
    x = F.col(value)
    enough = F.count(x).over(w) >= F.lit(min_periods)
    funcs = {
        "mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max,
        "std": F.stddev_samp, "var": F.var_samp, "count": F.count,
    }
    return {s: F.when(enough, funcs[s](x).over(w)) for s in stats}


def lagged(value: str, by, order_by, periods: int = 1) -> Column:
    """Value ``periods`` rows earlier (later when negative) within each series."""
    w = ordered(by, order_by)
    return F.lag(value, periods).over(w) if periods >= 0 else F.lead(value, -periods).over(w)


def fill_directional(value: str | Column, by, order_by, direction: str = "forward",
                     limit: int | None = None) -> Column:
    """Carry the nearest non-null value forward or backward within each series.

    With ``limit`` at most that many consecutive missing rows are filled after (or before)
    a valid value; later ones in the same run stay null.
    """
    x = F.col(value) if isinstance(value, str) else value
    w = ordered(by, order_by)
    if direction == "forward":
        frame = w.rowsBetween(UNBOUNDED if limit is None else -limit, 0)
        return F.last(x, ignorenulls=True).over(frame)
    if direction == "backward":
        frame = reversed_order(by, order_by).rowsBetween(UNBOUNDED if limit is None else -limit, 0)
        return F.last(x, ignorenulls=True).over(frame)
    raise ValueError(f"unknown direction {direction!r}")


def group_first_last(df: DataFrame, by, time_col: str, value_col: str, tiebreak: str) -> DataFrame:
    """First and last non-null value per group in time order, with their times.

    ``min_by`` / ``max_by`` over a (time, tie-break) struct is a plain aggregate, so it
    combines partially on the map side instead of sorting whole groups.
    """
    order_key = F.struct(F.col(time_col), F.col(tiebreak))
    valid = df.where(F.col(value_col).isNotNull())
    return valid.groupBy(*_cols(by)).agg(
        F.min_by(F.struct(F.col(value_col).alias("v"), F.col(time_col).alias("t")), order_key).alias("first"),
        F.max_by(F.struct(F.col(value_col).alias("v"), F.col(time_col).alias("t")), order_key).alias("last"),
    )


def ewm_alpha(span: float | None = None, com: float | None = None, halflife: float | None = None,
              alpha: float | None = None) -> float:
    """Smoothing factor from exactly one of span, centre of mass, half-life or alpha."""
    given = [v is not None for v in (span, com, halflife, alpha)]
    if sum(given) != 1:
        raise ValueError("give exactly one of span, com, halflife, alpha")
    if span is not None:
        return 2.0 / (span + 1.0)
    if com is not None:
        return 1.0 / (1.0 + com)
    if halflife is not None:
        return 1.0 - math.exp(-math.log(2.0) / halflife)
    return float(alpha)


def _ewm_block_rows(decay: float) -> int:
    """Rows per block so that decay**-rows stays below e**200 (no overflow, full precision)."""
    if decay <= 0.0:
        return 1
    return max(1, int(200.0 / -math.log(decay)))


def with_ewm_mean(df: DataFrame, value: str, by, order_by, alpha: float, out: str = "ewm") -> DataFrame:
    """Add ``out``, the exponentially weighted mean of ``value`` with adjusted weights.

    ewm_t = sum_i d^(t-i) x_i / sum_i d^(t-i) over earlier non-null values, d = 1 - alpha,
    where missing rows count in the distance and a missing row repeats the previous mean.

    The recurrence is evaluated exactly with running sums. Each series is cut into blocks of
    B rows (B from ``alpha``, so that d^-B cannot overflow). Inside a block the state is
    d^r * sum_{i<=t} d^-r_i x_i, a plain running sum. The state carried into a block is
    E_{b-1} + d^B E_{b-2} + d^2B E_{b-3}, from a small per-block table; earlier blocks weigh
    below d^3B < e^-600 and change no bit of a double. Every row is one pass of a running
    sum instead of a frame of hundreds of rows.
    """
    decay = 1.0 - alpha
    block = _ewm_block_rows(decay)
    keys = _cols(by)
    d = F.lit(decay)
    pos = F.row_number().over(ordered(by, order_by)) - 1
    staged = (df.withColumn("_ewm_p", pos)
                .withColumn("_ewm_b", F.floor(F.col("_ewm_p") / block))
                .withColumn("_ewm_r", F.col("_ewm_p") - F.col("_ewm_b") * block)
                .withColumn("_ewm_w", F.when(F.col(value).isNotNull(), F.pow(d, -F.col("_ewm_r")))))
    w_in = Window.partitionBy(*keys, "_ewm_b").orderBy("_ewm_p").rowsBetween(UNBOUNDED, 0)
    local = (staged.withColumn("_ewm_sn", F.sum(F.col("_ewm_w") * F.col(value)).over(w_in))
                   .withColumn("_ewm_sd", F.sum("_ewm_w").over(w_in)))
    ends = staged.groupBy(*keys, "_ewm_b").agg(
        (F.coalesce(F.sum(F.col("_ewm_w") * F.col(value)), F.lit(0.0)) * F.pow(d, block - 1)).alias("_en"),
        (F.coalesce(F.sum("_ewm_w"), F.lit(0.0)) * F.pow(d, block - 1)).alias("_ed"))
    w_blk = Window.partitionBy(*keys).orderBy("_ewm_b")

    def carried(c):
        return sum((F.coalesce(F.lag(c, k).over(w_blk), F.lit(0.0)) * F.lit(decay ** ((k - 1) * block))
                    for k in (1, 2, 3)), F.lit(0.0))

    carry = ends.select(*keys, "_ewm_b", carried("_en").alias("_cn"), carried("_ed").alias("_cd"))
    joined = local.join(carry, [*keys, "_ewm_b"], "left")
    scale = F.pow(d, F.col("_ewm_r") + 1)
    num = F.coalesce(F.col("_ewm_sn") * F.pow(d, F.col("_ewm_r")), F.lit(0.0)) + scale * F.col("_cn")
    den = F.coalesce(F.col("_ewm_sd") * F.pow(d, F.col("_ewm_r")), F.lit(0.0)) + scale * F.col("_cd")
    at_values = F.when(F.col(value).isNotNull() & (den > 0), num / den)
    return (joined.withColumn("_ewm_v", at_values)
                  .withColumn(out, F.last("_ewm_v", ignorenulls=True).over(ordered(by, "_ewm_p").rowsBetween(UNBOUNDED, 0)))
                  .drop("_ewm_p", "_ewm_b", "_ewm_r", "_ewm_w", "_ewm_sn", "_ewm_sd", "_cn", "_cd", "_ewm_v"))


def run_lengths(flag: str, by, order_by) -> tuple[Column, Column]:
    """Columns (run id, running streak) for consecutive true ``flag`` rows within each series.

    The run id counts the false rows so far, so each streak shares one id; the running
    streak is the row's position inside its run (0 on false rows).
    """
    w = ordered(by, order_by)
    run_id = F.sum(F.when(F.col(flag), 0).otherwise(1)).over(w.rowsBetween(UNBOUNDED, 0))
    return run_id, F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))


def weighted_window(kind: str, n: int) -> list[float]:
    """Weights of the named symmetric window of length ``n`` (standard definitions)."""
    if n == 1:
        return [1.0]
    m = n - 1
    if kind == "boxcar":
        return [1.0] * n
    if kind == "triang":
        # Triangle whose ends do not touch zero.
        half = (n + 1) // 2
        if n % 2:
            w = [2.0 * k / (n + 1) for k in range(1, half + 1)]
            return w + w[-2::-1]
        w = [(2.0 * k - 1.0) / n for k in range(1, half + 1)]
        return w + w[::-1]
    if kind == "bartlett":
        return [1.0 - abs(2.0 * k / m - 1.0) for k in range(n)]
    if kind == "hamming":
        return [0.54 - 0.46 * math.cos(2.0 * math.pi * k / m) for k in range(n)]
    if kind == "blackman":
        return [0.42 - 0.5 * math.cos(2.0 * math.pi * k / m) + 0.08 * math.cos(4.0 * math.pi * k / m) for k in range(n)]
    if kind == "bohman":
        out = []
        for k in range(n):
            x = abs(2.0 * k / m - 1.0)
            out.append(0.0 if k in (0, m) else (1.0 - x) * math.cos(math.pi * x) + math.sin(math.pi * x) / math.pi)
        return out
    raise ValueError(f"unknown window type {kind!r}")


def rolling_weighted_mean(value: str, by, order_by, kind: str, n: int) -> Column:
    """Window-shape weighted mean over the last ``n`` rows; null when short or holding a gap."""
    weights = weighted_window(kind, n)
    w = ordered(by, order_by)
    total = sum(weights)
    # weights[0] applies to the oldest row of the frame, weights[-1] to the current row.
    terms = [F.lag(value, n - 1 - j).over(w) * F.lit(weights[j]) for j in range(n)]
    full = F.count(value).over(w.rowsBetween(-(n - 1), 0)) == F.lit(n)
    acc = terms[0]
    for t in terms[1:]:
        acc = acc + t
    return F.when(full, acc / F.lit(total))
