"""As-of joins: match each left row to the latest, next or nearest right row of its key.

Spark has no as-of join, so both sides are unioned and scanned in time order. The rows are
range-partitioned on (key, time) into parts of similar row counts, so one hot key is spread
over many tasks however its rows lie in time. Within a part a running ``last`` finds the
match; a left row whose match lies in an earlier (later) part takes it from a small table
holding the edge right row of every (key, part), filled across parts. The right row
travels as one struct, so its own null fields are never filled from older rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.datetimes import to_micros
from framewise.operators.scan import split_evenly
from framewise.operators.windows import UNBOUNDED


def _micros(c):
    return to_micros(c)


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_time: str, right_time: str,
              right_cols: list[str], direction: str = "backward", tolerance_us: int | None = None,
              allow_exact_matches: bool = True, right_order: str | None = None,
              tie: str = "last", partitions: int | None = None) -> DataFrame:
    """Attach to every left row the matching right row's ``right_cols`` (null when none).

    direction 'backward' takes the latest right time at or before the left time, 'forward'
    the earliest at or after, 'nearest' the closer of the two, equal distances going
    backward. Among right rows sharing the chosen time, ``tie`` picks the 'last' or 'first'
    by the numeric column ``right_order``. ``tolerance_us`` caps the distance in
    microseconds. Keys match exactly, nulls match nothing, and every left row is kept once.
    Rows of one key at one instant stay in one part; ``partitions`` is the number of parts,
    the session's shuffle partitions by default.
    """
    if direction not in ("backward", "forward", "nearest"):
        raise ValueError(f"unknown direction {direction!r}")
    rcols = list(dict.fromkeys([*right_cols, right_time]))
    want_back = direction in ("backward", "nearest")
    want_fwd = direction in ("forward", "nearest")
    sign = 1 if tie == "last" else -1
    ro = (F.col(right_order) * F.lit(sign)) if right_order else F.lit(0)

    lt = "_t"
    rstruct = F.struct(*[F.col(c) for c in rcols])
    lstruct = F.struct(*[F.col(c) for c in left.columns])
    r = right.dropna(subset=[*by, right_time]).select(*by, F.col(right_time).alias(lt), rstruct.alias("_r"), ro.alias("_ro"))
    l = left.select(*by, F.col(left_time).alias(lt), lstruct.alias("_l"))
    u = (l.select(*by, lt, F.lit(None).cast(r.schema["_r"].dataType).alias("_r"),
                  F.lit(None).cast(r.schema["_ro"].dataType).alias("_ro"), "_l", F.lit(True).alias("_is_left"))
          .unionByName(r.select(*by, lt, "_r", "_ro", F.lit(None).cast(l.schema["_l"].dataType).alias("_l"),
                                F.lit(False).alias("_is_left"))))
    u = split_evenly(u, [*by, lt], "_blk", partitions)

    # On equal times the side order decides whether a left row sees right rows of its own time.
    left_key_b = F.when(F.col("_is_left"), F.lit(0 if not allow_exact_matches else 1)).otherwise(
        F.lit(1 if not allow_exact_matches else 0))
    left_key_f = F.when(F.col("_is_left"), F.lit(0 if allow_exact_matches else 1)).otherwise(
        F.lit(1 if allow_exact_matches else 0))
    part = Window.partitionBy(*by, "_blk")
    out_cols = []
    if want_back:
        wb = part.orderBy(F.col(lt), left_key_b, F.col("_ro")).rowsBetween(UNBOUNDED, 0)
        u = u.withColumn("_mb", F.last("_r", ignorenulls=True).over(wb))
        out_cols.append("_mb")
    if want_fwd:
        # The first right row at or after each row, as the last one over the reversed order: a
        # running frame in one pass instead of a frame to the end of the block for every row.
        wf = part.orderBy(F.col(lt).desc(), left_key_f.desc(), F.col("_ro").asc()).rowsBetween(UNBOUNDED, 0)
        u = u.withColumn("_mf", F.last("_r", ignorenulls=True).over(wf))
        out_cols.append("_mf")
    scanned = u.where(F.col("_is_left")).select(*by, "_blk", lt, "_l", *out_cols)

    # Edge right row of every (key, part), carried across parts for rows without a match in their own.
    aggs = []
    if want_back:
        aggs.append(F.max_by("_r", F.when(~F.col("_is_left"), F.struct(F.col(lt), F.col("_ro")))).alias("_eb"))
    if want_fwd:
        aggs.append(F.min_by("_r", F.when(~F.col("_is_left"), F.struct(F.col(lt), -F.col("_ro")))).alias("_ef"))
    grid = u.groupBy(*by, "_blk").agg(*aggs)
    wk = Window.partitionBy(*by).orderBy("_blk")
    carry_cols = []
    if want_back:
        grid = grid.withColumn("_cb", F.last("_eb", ignorenulls=True).over(wk.rowsBetween(UNBOUNDED, -1)))
        carry_cols.append("_cb")
    if want_fwd:
        wk_back = Window.partitionBy(*by).orderBy(F.col("_blk").desc())
        grid = grid.withColumn("_cf", F.last("_ef", ignorenulls=True).over(wk_back.rowsBetween(UNBOUNDED, -1)))
        carry_cols.append("_cf")
    grid = grid.select(*by, "_blk", *carry_cols)
    joined = scanned.join(grid, [*by, "_blk"], "left")

    t_us = _micros(F.col(lt))
    if want_back:
        joined = joined.withColumn("_mb", F.coalesce("_mb", "_cb"))
    if want_fwd:
        joined = joined.withColumn("_mf", F.coalesce("_mf", "_cf"))
    if direction == "backward":
        match = F.col("_mb")
        dist = t_us - _micros(match[right_time])
    elif direction == "forward":
        match = F.col("_mf")
        dist = _micros(match[right_time]) - t_us
    else:
        db = t_us - _micros(F.col("_mb")[right_time])
        df_ = _micros(F.col("_mf")[right_time]) - t_us
        match = (F.when(F.col("_mf").isNull(), F.col("_mb"))
                  .when(F.col("_mb").isNull(), F.col("_mf"))
                  .when(db <= df_, F.col("_mb")).otherwise(F.col("_mf")))
        dist = F.when(db <= df_, db).when(db.isNull(), df_).when(df_.isNull(), db).otherwise(df_)
    if tolerance_us is not None:
        match = F.when(dist <= F.lit(tolerance_us), match)
    res = joined.select("_l.*", F.when(F.col(lt).isNotNull(), match).alias("_match"))
    return res.select(*left.columns, *[F.col("_match")[c].alias(c) for c in rcols if c not in left.columns])
