"""Blocked scans: running sums and row positions without sorting a whole series in one task.

A running total over a long, ordered series is split into blocks (for instance one day of a
series). Each block is scanned on its own, partitioned by (key, block); a small table of
per-block totals is prefix-summed per key and joined back as each block's starting offset.
The result equals one scan over the whole series, but a hot key spreads over as many tasks
as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.operators.windows import UNBOUNDED
from framewise.session import shared_dir


def _cols(names):
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


def join_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, where a missing key equals a missing key; the key columns are those of ``left``."""
    names = {c: f"_key_{c}" for c in _cols(keys)}
    same = [left[c].eqNullSafe(F.col(name)) for c, name in names.items()]
    return left.join(right.withColumnsRenamed(names), same, how).drop(*names.values())


def split_evenly(df: DataFrame, order_by, out: str = "_part", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the number of a part of the rows; parts hold similar row counts and follow ``order_by``.

    With a key first in ``order_by``, a hot key covers several parts, and ``out`` serves as
    the block of a blocked scan. The rows are checkpointed to the session's shared folder,
    so that every later pass sees the same parts.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *_cols(order_by)).withColumn(out, F.spark_partition_id()).checkpoint()


def blocked_running_sum(df: DataFrame, by, order_by, block: Column, value: Column, out: str) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``by`` in ``order_by`` order, up to and including the row.

    ``block`` must be non-decreasing along ``order_by`` within a key (a day or hour of the
    ordering time, a file number, ...).
    """
    keys = _cols(by)
    order = [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]
    staged = df.withColumn("_blk", block).withColumn("_v", value)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(UNBOUNDED, 0)
    local = staged.withColumn("_local", F.sum("_v").over(w_in))
    totals = staged.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_tot"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(UNBOUNDED, -1)
    offsets = totals.select(*keys, "_blk", F.coalesce(F.sum("_tot").over(w_blk), F.lit(0)).alias("_off"))
    joined = join_keys(local, offsets, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.col("_local") + F.col("_off")).drop("_blk", "_v", "_local", "_off")


def blocked_row_number(df: DataFrame, by, order_by, block: Column, out: str) -> DataFrame:
    """Add ``out`` = 1-based position of the row within its key in ``order_by`` order."""
    return blocked_running_sum(df, by, order_by, block, F.lit(1).cast("long"), out)


def blocked_running_sums(df: DataFrame, by, order_by, block: Column, values: dict[str, Column]) -> DataFrame:
    """Several running sums at once (see :func:`blocked_running_sum`), one output column per entry."""
    keys = _cols(by)
    order = [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]
    staged = df.withColumn("_blk", block)
    for i, (_, v) in enumerate(values.items()):
        staged = staged.withColumn(f"_v{i}", v)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(UNBOUNDED, 0)
    local = staged
    for i in range(len(values)):
        local = local.withColumn(f"_l{i}", F.sum(f"_v{i}").over(w_in))
    totals = staged.groupBy(*keys, "_blk").agg(*[F.sum(f"_v{i}").alias(f"_t{i}") for i in range(len(values))])
    w_blk = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(UNBOUNDED, -1)
    offsets = totals.select(*keys, "_blk", *[F.coalesce(F.sum(f"_t{i}").over(w_blk), F.lit(0)).alias(f"_o{i}")
                                             for i in range(len(values))])
    joined = join_keys(local, offsets, [*keys, "_blk"], "left")
    for i, out in enumerate(values):
        joined = joined.withColumn(out, F.col(f"_l{i}") + F.col(f"_o{i}"))
    drop = ["_blk"] + [f"_{p}{i}" for p in "vlo" for i in range(len(values))]
    return joined.drop(*drop)


def blocked_ffill(df: DataFrame, by, order_by, block: Column, columns: list[str]) -> DataFrame:
    """Carry each column's last non-null value forward per ``by`` in ``order_by`` order.

    Each (key, block) fills on its own; a small table of every block's last non-null values
    is filled across blocks and supplies the value a block starts with.
    """
    keys = _cols(by)
    order = [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]
    staged = df.withColumn("_blk", block)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(UNBOUNDED, 0)
    local = staged
    for c in columns:
        local = local.withColumn(f"_f_{c}", F.last(c, ignorenulls=True).over(w_in))
    # Last non-null value of each column per block: the value with the largest order key.
    okey = F.struct(*order)
    lasts = staged.groupBy(*keys, "_blk").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), okey)).alias(f"_e_{c}") for c in columns])
    w_blk = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(UNBOUNDED, -1)
    carry = lasts.select(*keys, "_blk", *[F.last(f"_e_{c}", ignorenulls=True).over(w_blk).alias(f"_c_{c}")
                                          for c in columns])
    joined = join_keys(local, carry, [*keys, "_blk"], "left")
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_f_{c}"), F.col(f"_c_{c}")))
    return joined.drop("_blk", *[f"_f_{c}" for c in columns], *[f"_c_{c}" for c in columns])


def global_positions(df: DataFrame, order_by: list, out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in a total order, computed without one task.

    Rows are range-partitioned on the order keys and sorted within partitions; the result is
    checkpointed (into the session's shared checkpoint folder) so that later passes see the
    same partitions. Each row's position is its rank inside its partition plus the row counts
    of the partitions before it (one small row per partition).
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    staged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = staged.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(*keys)) - 1)
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(UNBOUNDED, -1)),
                                               F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
                 .withColumn(out, (F.col("_off") + F.col("_r")).cast("long")).drop("_pid", "_r", "_off"))


def blocked_neighbour(df: DataFrame, by, order_by, value: str, block: Column, direction: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row per ``by`` in ``order_by`` order.

    Rows are ordered within each (key, block); the first row of a block takes the last
    value of the nearest earlier block, and the last row the first value of the next one,
    from a table with one row per non-empty block. ``value`` must be non-decreasing along
    ``order_by`` (an ordering time), so a block's last row holds its largest value.
    """
    keys = _cols(by)
    order = [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]
    staged = df.withColumn("_blk", block)
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order)
    w_blk = Window.partitionBy(*keys).orderBy("_blk")
    ends = staged.groupBy(*keys, "_blk").agg(F.min(value).alias("_first"), F.max(value).alias("_last"))
    if direction == "previous":
        local = staged.withColumn("_nb", F.lag(value).over(w_in))
        edge = ends.select(*keys, "_blk", F.lag("_last").over(w_blk).alias("_edge"))
    elif direction == "next":
        local = staged.withColumn("_nb", F.lead(value).over(w_in))
        edge = ends.select(*keys, "_blk", F.lead("_first").over(w_blk).alias("_edge"))
    else:
        raise ValueError("direction is previous or next")
    joined = join_keys(local, edge, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.coalesce("_nb", "_edge")).drop("_blk", "_nb", "_edge")


def search_sorted(keys: DataFrame, probes: DataFrame, value: str, by=(), side: str = "left",
                  out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out`` to each probe row: how many key rows of its group sort before its value.

    With ``side='left'`` a key equal to the probe does not count (the first position the
    probe could take in the sorted keys); with ``side='right'`` it does. Keys with a null
    value are ignored and a probe with a null value gets a null position.

    Keys and probes are tagged, unioned and range-partitioned on (group, value, tag, row
    id), so a hot group or a run of equal values spreads over several partitions. Each
    partition counts keys with a running sum; a small table of key counts per (partition,
    group) gives every partition the count of its group's keys in earlier partitions. The
    union is checkpointed to the session's shared folder so both passes see the same rows.
    """
    if side not in ("left", "right"):
        raise ValueError("side is left or right")
    spark = probes.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = list(_cols(by))
    probe_tag = 0 if side == "left" else 2
    k = keys.where(F.col(value).isNotNull()).select(
        *by, F.col(value).alias("_v"), F.lit(1).alias("_tag"), F.lit(1).cast("long").alias("_w"))
    p = probes.withColumn("_v", F.col(value)).withColumn("_tag", F.lit(probe_tag)) \
        .withColumn("_w", F.lit(0).cast("long"))
    u = p.unionByName(k, allowMissingColumns=True).withColumn("_id", F.monotonically_increasing_id())
    order = [*by, "_v", "_tag", "_id"]
    staged = (u.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id()).checkpoint())
    w_local = Window.partitionBy("_pid", *by).orderBy("_v", "_tag", "_id").rowsBetween(UNBOUNDED, 0)
    local = staged.withColumn("_rs", F.sum("_w").over(w_local)).where(F.col("_tag") != 1)
    totals = staged.groupBy("_pid", *by).agg(F.sum("_w").alias("_t"))
    w_off = Window.partitionBy(*by).orderBy("_pid").rowsBetween(UNBOUNDED, -1)
    offsets = totals.select(F.col("_pid").alias("_opid"), *[F.col(c).alias(f"_o_{c}") for c in by],
                            F.coalesce(F.sum("_t").over(w_off), F.lit(0)).alias("_off"))
    cond = F.col("_pid") == F.col("_opid")
    for c in by:
        cond = cond & local[c].eqNullSafe(F.col(f"_o_{c}"))
    joined = local.join(offsets, cond, "left")
    pos = F.when(F.col("_v").isNotNull(), (F.col("_off") + F.col("_rs")).cast("long"))
    return joined.select(*probes.columns, pos.alias(out))
