"""Time-zone attachment for zone-free wall times, with explicit handling of daylight-saving gaps and overlaps.

Spark's zone conversions resolve a wall time in a gap or an overlap silently. Here each row
looks up its zone's offset a day before and a day after its wall time. If they agree, that is the
offset. If not, a transition is near: the wall time is read with both offsets, and each
reading counts if the zone has that offset at the instant it gives. Two readings that count make the time
ambiguous (fall back), none makes it nonexistent (spring forward). Rows are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.datetimes import US_PER_DAY, from_micros, to_micros

US_PER_SECOND = 1_000_000
# A gap lasts at most a day; halving it finds its first second.
SEARCH_STEPS = math.ceil(math.log2(US_PER_DAY // US_PER_SECOND + 1))


def _offset_at(utc_us, tz):
    """Offset of zone ``tz`` at the instant ``utc_us`` (microseconds, UTC), in microseconds."""
    return to_micros(F.convert_timezone(F.lit("UTC"), tz, from_micros(utc_us))) - utc_us


def _gap_end(low_us, high_us, tz, new_offset):
    """The first instant at ``new_offset``, which the zone doesn't have at ``low_us`` and has at ``high_us``.

    The search state carries the zone and the offset, so that the step function refers only
    to its own arguments and never to columns of the row.
    """
    seconds = F.ceil((high_us - low_us) / F.lit(US_PER_SECOND)).cast("long")
    init = F.struct(F.lit(0).cast("long").alias("lo"), seconds.alias("hi"), low_us.alias("s"), tz.alias("z"), new_offset.alias("o"))

    def halve(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"] + 1) / 2).cast("long")
        at_new = _offset_at(acc["s"] + mid * F.lit(US_PER_SECOND), acc["z"]) == acc["o"]
        open_ = acc["hi"] - acc["lo"] > 1
        return F.struct(F.when(open_ & ~at_new, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(open_ & at_new, mid).otherwise(acc["hi"]).alias("hi"),
                        acc["s"].alias("s"), acc["z"].alias("z"), acc["o"].alias("o"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(SEARCH_STEPS + 1)), init, halve,
                       lambda acc: acc["s"] + acc["hi"] * F.lit(US_PER_SECOND))


def localize_to_utc(df: DataFrame, wall: str, tz: str, ambiguous: str = "earliest",
                    nonexistent: str = "shift_forward", out: str = "utc") -> DataFrame:
    """Add ``out`` (UTC wall time), ``is_ambiguous`` and ``is_nonexistent`` for local wall times in zone ``tz``.

    ambiguous: 'earliest', 'latest' or 'null'; nonexistent: 'shift_forward' (to the first
    valid instant after the gap) or 'null'.
    """
    zone, w, o1, o2 = F.col(tz), F.col("_w"), F.col("_o1"), F.col("_o2")
    near = (df.withColumn("_w", to_micros(wall))
              .withColumn("_o1", _offset_at(w - F.lit(US_PER_DAY), zone))
              .withColumn("_o2", _offset_at(w + F.lit(US_PER_DAY), zone)))
    old, new, changes = w - o1, w - o2, o1 != o2
    j = (near.withColumn("_old", ~changes | (_offset_at(old, zone) == o1))
             .withColumn("_new", changes & (_offset_at(new, zone) == o2)))
    is_amb = changes & F.col("_old") & F.col("_new")
    is_non = changes & ~F.col("_old") & ~F.col("_new")
    amb = {"earliest": F.least(old, new), "latest": F.greatest(old, new)}.get(ambiguous, F.lit(None).cast("long"))
    second = F.lit(US_PER_SECOND)
    non = (_gap_end(F.floor(new / second).cast("long") * second, old, zone, o2) if nonexistent == "shift_forward"
           else F.lit(None).cast("long"))
    chosen = F.when(is_non, non).when(is_amb, amb).when(F.col("_old"), old).otherwise(new)
    return (j.withColumn(out, from_micros(chosen)).withColumn("is_ambiguous", is_amb)
             .withColumn("is_nonexistent", is_non).drop("_w", "_o1", "_o2", "_old", "_new"))
