"""Interval operators: matching points to intervals, and overlap checks within a series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.datetimes import US_PER_DAY, to_micros


def contains(left: Column, right: Column, closed: Column, x: Column) -> Column:
    """Whether x lies in the interval under its closedness ('left', 'right', 'both', 'neither')."""
    lo_ok = F.when(closed.isin("left", "both"), x >= left).otherwise(x > left)
    hi_ok = F.when(closed.isin("right", "both"), x <= right).otherwise(x < right)
    return lo_ok & hi_ok


def points_in_intervals(points: DataFrame, point_col: str, intervals: DataFrame,
                        bucket_us: int = US_PER_DAY) -> DataFrame:
    """Pair every point with each interval that contains it; points in none keep one null row.

    Intervals are exploded into the coarse buckets they cover and equi-joined to the
    point's bucket, then the exact containment test runs. A point lies in one bucket and an
    interval lists each bucket once, so every pair appears once and no pair is compared
    outside its bucket.
    """
    b = F.lit(bucket_us)
    iv = intervals.select(
        "interval_id", F.col("left").alias("_l"), F.col("right").alias("_r"), F.col("closed").alias("_c"),
        F.explode(F.sequence(F.floor(to_micros("left") / b).cast("long"),
                             F.floor(to_micros("right") / b).cast("long"))).alias("_bkt"))
    pts = points.withColumn("_bkt", F.floor(to_micros(point_col) / b).cast("long"))
    cond = (pts["_bkt"] == iv["_bkt"]) & contains(iv["_l"], iv["_r"], iv["_c"], pts[point_col])
    return pts.join(iv, cond, "left").drop("_bkt", "_l", "_r", "_c")


def interval_length_us(left: Column, right: Column) -> Column:
    """Length of a time interval in microseconds."""
    return to_micros(right) - to_micros(left)


def interval_mid_micros(left: Column, right: Column) -> Column:
    """Midpoint of a time interval, in microseconds since the epoch (half microseconds round down)."""
    lo, hi = to_micros(left), to_micros(right)
    return lo + F.floor((hi - lo) / 2).cast("long")


def is_empty(left: Column, right: Column, closed: Column) -> Column:
    """No point lies inside: right before left, or equal bounds unless both ends are closed."""
    return (right < left) | ((right == left) & (closed != F.lit("both")))


def overlaps(l1: Column, r1: Column, c1: Column, l2: Column, r2: Column, c2: Column) -> Column:
    """Whether two intervals share a point; a shared bound counts only when both sides include it."""
    def closed_left(c):
        return c.isin("left", "both")

    def closed_right(c):
        return c.isin("right", "both")
    touch_a = (r1 == l2) & closed_right(c1) & closed_left(c2)
    touch_b = (r2 == l1) & closed_right(c2) & closed_left(c1)
    return ((l1 < r2) & (l2 < r1)) | touch_a | touch_b
