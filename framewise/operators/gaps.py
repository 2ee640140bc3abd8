"""Regular grids from irregular series, with short gaps filled by interpolation.

Only known points are ever put in order. Each knows the next known point of its series, so it can
write out the whole gap between them: every empty place gets its distance from both known
neighbours, which decides whether and how it is filled. No window runs over the filled grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.datetimes import from_micros, to_micros
from framewise.operators.scan import blocked_neighbour, join_keys

#: Known points in a block of the scan for the next one, as places on the grid, and places written out at a time.
BLOCK_PLACES = 4096

DIRECTIONS = ("forward", "backward", "both")
AREAS = ("inside", "outside", None)


def gap_value(before: Column, after: Column, since: Column, until: Column, limit: int | None = None,
              direction: str = "forward", area: str | None = None) -> Column:
    """What an empty place gets from its known neighbours; null where it isn't filled.

    ``before`` and ``after`` are the values of the known places ``since`` places earlier and
    ``until`` places later, all null where there is none. Between two, the value lies on their
    line; beyond the first or last, it is the nearest one. A place is filled if it is among the
    first ``limit`` after a known one (forward), the last before one (backward) or either (both);
    ``area`` leaves only places between known ones (inside) or only those beyond (outside).
    """
    if direction not in DIRECTIONS or area not in AREAS:
        raise ValueError("direction is forward, backward or both, and area inside, outside or None")
    near = {"forward": since.isNotNull(), "backward": until.isNotNull()}
    if limit is not None:
        near = {"forward": since <= limit, "backward": until <= limit}
    reached = F.lit(False)
    for way in ("forward", "backward") if direction == "both" else (direction,):
        reached = reached | F.coalesce(near[way], F.lit(False))
    between = since.isNotNull() & until.isNotNull()
    if area is not None:
        reached = reached & (between if area == "inside" else ~between)
    line = before + (after - before) * since / (since + until)
    return F.when(reached, F.when(between, line).otherwise(F.coalesce(before, after)))


def places(first: Column, last: Column, out: str, df: DataFrame) -> DataFrame:
    """One row per whole number from ``first`` to ``last``; long stretches are written out in steps, never as one array."""
    begin, end = f"_{out}_begin", f"_{out}_end"
    step = F.lit(BLOCK_PLACES).cast("long")
    steps = df.withColumn(end, last).withColumn(begin, F.explode(F.when(first <= last, F.sequence(first, last, step))))
    return steps.withColumn(out, F.explode(F.sequence(F.col(begin), F.least(F.col(begin) + step - 1, F.col(end))))).drop(begin, end)


def regular_grid(df: DataFrame, by: str, time: str, value: str, step_us: int, limit: int | None = None,
                 direction: str = "forward", area: str | None = None) -> DataFrame:
    """(by, bin_start, value, source): one row per bin of ``step_us`` from each series' first row to its last.

    Bins are counted from 1970-01-01 00:00. A bin with values has their mean and source 'read'.
    Any other is filled from the nearest such bins as :func:`gap_value` says ('filled'), or is
    'empty' with a null value. A series without any value has empty bins alone.
    """
    bin_no = F.floor(to_micros(time) / F.lit(step_us)).cast("long")
    bins = df.groupBy(by, bin_no.alias("b")).agg(F.avg(value).alias("v"))
    known = F.when(F.col("v").isNotNull(), F.col("b"))
    spans = bins.groupBy(by).agg(F.min("b").alias("first"), F.max("b").alias("last"), F.min(known).alias("first_known"), F.max(known).alias("last_known"))
    point = F.struct(F.col("b").alias("b"), F.col("v").alias("v"))
    points = blocked_neighbour(bins.where("v is not null").select(by, point.alias("at")), by, ["at"], "at", F.floor(F.col("at.b") / BLOCK_PLACES), "next", "then")
    # Each known bin also writes out the gap after it; the last one up to the end of the series.
    closed = join_keys(points, spans.select(by, "last"), by)
    inner = places(F.col("at.b"), F.coalesce(F.col("then.b") - 1, F.col("last")), "b", closed)
    inner = inner.select(by, "b", F.col("at.v").alias("before"), F.col("then.v").alias("after"), (F.col("b") - F.col("at.b")).alias("since"), (F.col("then.b") - F.col("b")).alias("until"))
    opening = places(F.col("first"), F.coalesce(F.col("first_known") - 1, F.col("last")), "b", spans)
    first_values = join_keys(points, spans.select(by, F.col("first_known").alias("k")), by).where("at.b = k").select(by, F.col("at.v").alias("after"))
    none = F.lit(None)
    opening = join_keys(opening, first_values, by, "left").select(by, "b", none.cast("double").alias("before"), "after", none.cast("long").alias("since"), (F.col("first_known") - F.col("b")).alias("until"))
    filled = gap_value(F.col("before"), F.col("after"), F.col("since"), F.col("until"), limit, direction, area)
    grid = inner.unionByName(opening).withColumn("read", F.coalesce(F.col("since") == 0, F.lit(False)))
    out = grid.select(by, from_micros(F.col("b") * F.lit(step_us)).alias("bin_start"), "read", F.when(F.col("read"), F.col("before")).otherwise(filled).alias("value"))
    source = F.when(F.col("read"), "read").when(F.col("value").isNotNull(), "filled").otherwise("empty")
    return out.select(by, "bin_start", "value", source.alias("source"))
