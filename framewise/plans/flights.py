"""Jobs over the daily carrier feed of flight legs (and the airport dimension)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.functions.datetimes import between_clock, to_micros
from framewise.operators import stats
from framewise.operators.scan import blocked_running_sum, global_positions, join_keys, split_evenly
from framewise.session import new_work_dir
from framewise.sources.tables import read_distinct, read_table, read_with_position

# ---------------------------------------------------------------- daily carrier report

FLIGHT_DELAY_REPORT_SQL = """
SELECT airline, weekday, COUNT(*) AS n_flights, SUM(cancelled) AS cancelled_count,
       SUM(cancelled) / COUNT(*) AS cancelled_rate, AVG(air_time) AS air_time_mean,
       VAR_SAMP(air_time) AS air_time_var
FROM (SELECT DISTINCT * FROM flights) GROUP BY airline, weekday
"""


def flight_delay_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per airline and weekday: flights, cancellations and air-time mean and variance.

    Repeated feed rows are removed first. The report is written as a Parquet table (to
    ``out_dir``, or a new folder under the session's shared folder) and read back.
    """
    f = read_distinct(spark, base, "flights", ["airline", "weekday", "cancelled", "air_time"])
    report = f.groupBy("airline", "weekday").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum("cancelled").cast("long").alias("cancelled_count"),
        F.avg("air_time").alias("air_time_mean"),
        F.var_samp("air_time").alias("air_time_var"),
    ).select("airline", "weekday", "n_flights", "cancelled_count",
             (F.col("cancelled_count") / F.col("n_flights")).alias("cancelled_rate"),
             "air_time_mean", "air_time_var")
    path = out_dir or new_work_dir(spark, "flight_delay_report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- selection

def clock_window_select(spark: SparkSession, base: str, start_time: str = "22:00",
                        end_time: str = "06:00") -> DataFrame:
    """Flights whose scheduled clock time lies in [start, end], wrapping past midnight."""
    f = read_table(spark, base, "flights", ["flight_id", "sched_dep", "org_air"])
    return f.where(between_clock("sched_dep", start_time, end_time))


CLOCK_WINDOW_SELECT_SQL = """
SELECT flight_id, sched_dep, org_air FROM flights
WHERE CAST(sched_dep AS TIME) >= TIME '22:00:00' OR CAST(sched_dep AS TIME) <= TIME '06:00:00'
"""


EXPRESSION_FILTER_DERIVE_SQL = """
SELECT flight_id, airline, dist,
       CASE WHEN air_time IS NULL OR air_time = 0 THEN NULL ELSE dist / air_time * 60 END AS speed
FROM flights WHERE dist > 1000 AND airline IN ('QJ', 'ZR')
"""


def expression_filter_derive(spark: SparkSession, base: str,
                             condition: str = "dist > @min_dist and airline in @carriers",
                             params: dict | None = None,
                             derive: str = "speed = dist / air_time * 60") -> DataFrame:
    """Filter with expression text holding @parameters, then derive a column from text.

    Parameters bind as SQL literals (never pasted into the text); a list parameter after
    ``in`` expands to one literal per value. Comparisons with null are false, and a
    division by zero in the derived column gives null.
    """
    from framewise.functions.expressions import derive_columns, filter_text

    params = params if params is not None else {"min_dist": 1000, "carriers": ["QJ", "ZR"]}
    f = read_table(spark, base, "flights", ["flight_id", "airline", "dist", "air_time"])
    kept = filter_text(spark, f, condition, params)
    return derive_columns(spark, kept, [derive]).select("flight_id", "airline", "dist", "speed")


# ---------------------------------------------------------------- statistics

def delay_histogram(spark: SparkSession, base: str, bins: int = 30, cumulative: bool = False,
                    by: str | None = None) -> DataFrame:
    """Counts of arrival delay in equal-width bins over [min, max], empty bins included.

    Edges come from a one-row aggregate broadcast to every task; the counting is a
    map-side combined aggregate over (group, bin); the (group × bin) grid is small.
    """
    f = read_distinct(spark, base, "flights", ["arr_delay", "airline"]).where(F.col("arr_delay").isNotNull())
    rng = f.agg(F.min("arr_delay").alias("_lo"), F.max("arr_delay").alias("_hi"))
    g = F.col(by) if by else F.lit(None).cast("string")
    staged = f.crossJoin(F.broadcast(rng)).withColumn("_g", g)
    lo, hi = F.col("_lo"), F.col("_hi")
    step = (hi - lo) / F.lit(bins)
    raw = F.least(F.greatest(F.floor((F.col("arr_delay") - lo) / step).cast("int"), F.lit(0)), F.lit(bins - 1))
    # Nudge the index so that it agrees with the edges lo + i * step exactly.

    def edge(i):
        return lo + i.cast("double") * step

    idx = F.when(hi == lo, F.lit(0)).otherwise(
        F.when(F.col("arr_delay") < edge(raw), raw - 1)
         .when((F.col("arr_delay") >= edge(raw + 1)) & (raw < bins - 1), raw + 1)
         .otherwise(raw))
    counts = staged.groupBy("_g", idx.alias("bin_no")).agg(F.count(F.lit(1)).alias("n"))
    groups = staged.select("_g").distinct()
    grid = groups.crossJoin(spark.range(bins).select(F.col("id").cast("int").alias("bin_no"))).crossJoin(F.broadcast(rng))
    counts = counts.toDF("_counted", "_bin", "n")
    out = (grid.join(counts, F.col("_g").eqNullSafe(F.col("_counted")) & (F.col("bin_no") == F.col("_bin")), "left")
               .select(F.col("_g").alias("airline"), "bin_no",
                       (lo + F.col("bin_no").cast("double") * step).alias("lower"),
                       F.when(F.col("bin_no") == bins - 1, hi)
                        .otherwise(lo + (F.col("bin_no") + 1).cast("double") * step).alias("upper"),
                       F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    if cumulative:
        w = Window.partitionBy("airline").orderBy("bin_no").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn("n", F.sum("n").over(w).cast("long"))
    return out


TREND_LINES_SQL = """
SELECT airline, COUNT(*) AS n,
       CASE WHEN VAR_POP(dep_delay) > 0 THEN REGR_SLOPE(arr_delay, dep_delay) END AS slope,
       CASE WHEN VAR_POP(dep_delay) > 0 THEN REGR_INTERCEPT(arr_delay, dep_delay) END AS intercept,
       CASE WHEN VAR_POP(dep_delay) > 0 THEN REGR_R2(arr_delay, dep_delay) END AS r2
FROM (SELECT DISTINCT * FROM flights)
WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY airline
"""


def trend_lines(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of arrival delay on departure delay per airline, with r^2."""
    f = read_distinct(spark, base, "flights", ["airline", "dep_delay", "arr_delay"])
    return stats.regression_lines(f, "airline", "dep_delay", "arr_delay")


OUTLIER_ROWS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights WHERE air_time IS NOT NULL),
q AS (SELECT org_air, dest_air, QUANTILE_CONT(air_time, 0.25) AS q1, QUANTILE_CONT(air_time, 0.75) AS q3
      FROM f GROUP BY org_air, dest_air)
SELECT flight_id, f.org_air, f.dest_air, air_time, q1 - 1.5 * (q3 - q1) AS low_bound, q3 + 1.5 * (q3 - q1) AS high_bound
FROM f JOIN q ON f.org_air = q.org_air AND f.dest_air = q.dest_air
WHERE air_time < q1 - 1.5 * (q3 - q1) OR air_time > q3 + 1.5 * (q3 - q1)
"""


def outlier_rows(spark: SparkSession, base: str, rule: str = "iqr", z_limit: float = 3.0,
                 bin_miles: float = 250.0) -> DataFrame:
    """Flights beyond the IQR fences of their route's air time, or beyond a z-score in a distance bin.

    Thresholds are one aggregate per route (or bin), joined back to the rows; the threshold
    table is broadcast only when a count shows it small.
    """
    f = read_distinct(spark, base, "flights", ["flight_id", "org_air", "dest_air", "air_time", "dist"]) \
        .where(F.col("air_time").isNotNull())
    if rule == "iqr":
        keys = ["org_air", "dest_air"]
        q = f.groupBy(*keys).agg(F.percentile("air_time", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
        q1, q3 = F.col("_q")[0], F.col("_q")[1]
        th = q.select(*keys, (q1 - 1.5 * (q3 - q1)).alias("low_bound"), (q3 + 1.5 * (q3 - q1)).alias("high_bound"))
        joined = f.join(th, keys)
        out = joined.where((F.col("air_time") < F.col("low_bound")) | (F.col("air_time") > F.col("high_bound")))
    elif rule == "z":
        f = f.withColumn("_bin", F.floor(F.col("dist") / F.lit(bin_miles)).cast("long"))
        th = f.groupBy("_bin").agg(F.avg("air_time").alias("_m"), F.stddev_samp("air_time").alias("_sd"))
        th = th.select("_bin", (F.col("_m") - z_limit * F.col("_sd")).alias("low_bound"),
                       (F.col("_m") + z_limit * F.col("_sd")).alias("high_bound"), "_m", "_sd")
        joined = f.join(th, "_bin")
        out = joined.where((F.col("_sd") > 0) & (F.abs(F.col("air_time") - F.col("_m")) / F.col("_sd") > z_limit))
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return out.select("flight_id", "org_air", "dest_air", "air_time", "low_bound", "high_bound")


GROUP_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT airline, {p} AS p, QUANTILE_CONT(arr_delay, {p}) AS quantile, COUNT(arr_delay) AS n_values "
    "FROM (SELECT DISTINCT * FROM flights) GROUP BY airline" for p in (0.1, 0.5, 0.9))


def group_quantiles(spark: SparkSession, base: str, probabilities=(0.1, 0.5, 0.9)) -> DataFrame:
    """Exact, linearly interpolated quantiles of arrival delay per airline."""
    f = read_distinct(spark, base, "flights", ["airline", "arr_delay"])
    return stats.exact_quantiles(f, "airline", "arr_delay", probabilities)


def approx_group_quantiles(spark: SparkSession, base: str, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of arrival delay per origin, rank error at most 0.1% of the group.

    Each group keeps a bounded summary instead of all its values, so a hub holding a large
    share of the flights needs no more memory than a small airport.
    """
    f = read_distinct(spark, base, "flights", ["org_air", "arr_delay"])
    return stats.approx_quantiles(f, "org_air", "arr_delay", probabilities, accuracy=10_000)


GROUP_ZSCORE_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights),
g AS (SELECT airline, month, AVG(arr_delay) AS group_mean, STDDEV_SAMP(arr_delay) AS sd FROM f GROUP BY airline, month)
SELECT flight_id, f.airline, f.month, arr_delay, group_mean,
       CASE WHEN sd IS NULL OR sd = 0 OR arr_delay IS NULL THEN NULL ELSE (arr_delay - group_mean) / sd END AS z
FROM f JOIN g ON f.airline = g.airline AND f.month = g.month
"""


def group_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Each flight's arrival delay as a z-score within its airline and month.

    Group statistics are one aggregate (one row per airline and month) joined back,
    rather than an unordered window that would gather each group into one task.
    """
    f = read_distinct(spark, base, "flights", ["flight_id", "airline", "month", "arr_delay"])
    g = f.groupBy("airline", "month").agg(F.avg("arr_delay").alias("group_mean"),
                                          F.stddev_samp("arr_delay").alias("_sd"))
    j = f.join(g, ["airline", "month"])
    z = F.when((F.col("_sd") > 0) & F.col("arr_delay").isNotNull(),
               (F.col("arr_delay") - F.col("group_mean")) / F.col("_sd"))
    return j.select("flight_id", "airline", "month", "arr_delay", "group_mean", z.alias("z"))


def distinct_count_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tail numbers and routes per airline (HyperLogLog++), exact row count."""
    f = read_table(spark, base, "flights", ["airline", "tail_number", "org_air", "dest_air"])
    return f.groupBy("airline").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("tail_number", rsd).alias("n_tails"),
        F.approx_count_distinct(F.concat_ws("|", "org_air", "dest_air"), rsd).alias("n_routes"),
    )


# ---------------------------------------------------------------- duplicates and streaks

DEDUPE_FEED_SQL = """
SELECT DISTINCT flight_id, airline, org_air, dest_air, sched_dep, arr_delay, loaded_at FROM flights
"""

FEED_COLUMNS = ["flight_id", "airline", "org_air", "dest_air", "sched_dep", "arr_delay", "loaded_at"]


def dedupe_feed(spark: SparkSession, base: str, subset=("flight_id",), keep: str = "first") -> DataFrame:
    """Remove repeated feed rows by key, keeping the first, last or no row of each set.

    'first' and 'last' order a set by loaded_at, then the other columns, and keep its
    extreme with ``min_by`` / ``max_by``: a plain aggregate that combines map-side, so a
    key repeated many times never gathers in one task. 'none' keeps keys seen once.
    """
    f = read_table(spark, base, "flights")
    subset = list(subset)
    others = [c for c in f.columns if c not in subset and c != "loaded_at"]
    row = F.struct(*[F.col(c) for c in f.columns])
    order = F.struct(F.col("loaded_at"), *[F.col(c) for c in others])
    if keep == "first":
        kept = f.groupBy(*subset).agg(F.min_by(row, order).alias("_r")).select("_r.*")
    elif keep == "last":
        kept = f.groupBy(*subset).agg(F.max_by(row, order).alias("_r")).select("_r.*")
    elif keep == "none":
        kept = (f.groupBy(*subset).agg(F.count(F.lit(1)).alias("_n"), F.first(row).alias("_r"))
                 .where(F.col("_n") == 1).select("_r.*"))
    else:
        raise ValueError(f"unknown keep {keep!r}")
    return kept.select(*FEED_COLUMNS)


ON_TIME_STREAKS_SQL = """
WITH f AS (SELECT DISTINCT airline, org_air, flight_id, sched_dep, arr_delay FROM flights),
t AS (SELECT *, COALESCE(arr_delay < 15, FALSE) AS on_time FROM f),
r AS (SELECT *, SUM(CASE WHEN on_time THEN 0 ELSE 1 END)
         OVER (PARTITION BY airline, org_air ORDER BY sched_dep, flight_id ROWS UNBOUNDED PRECEDING) AS run_id FROM t),
runs AS (SELECT airline, org_air, run_id, SUM(CASE WHEN on_time THEN 1 ELSE 0 END) AS len FROM r GROUP BY ALL)
SELECT g.airline, g.org_air, g.n_flights, g.on_time_share, COALESCE(m.max_streak, 0) AS max_streak
FROM (SELECT airline, org_air, COUNT(*) AS n_flights, AVG(CASE WHEN on_time THEN 1.0 ELSE 0.0 END) AS on_time_share
      FROM t GROUP BY ALL) g
LEFT JOIN (SELECT airline, org_air, MAX(len) AS max_streak FROM runs GROUP BY ALL) m
  ON g.airline IS NOT DISTINCT FROM m.airline AND g.org_air IS NOT DISTINCT FROM m.org_air
"""


def on_time_streaks(spark: SparkSession, base: str, threshold: float = 15.0) -> DataFrame:
    """Longest run of consecutive on-time arrivals per airline and origin, with the on-time share.

    A run id is the running count of late (or cancelled) flights in schedule order; the
    running count is a blocked scan by day, so a hub's series never sorts in one task.
    Run lengths are then an ordinary aggregate over (group, run id).
    """
    f = read_distinct(spark, base, "flights", ["airline", "org_air", "flight_id", "sched_dep", "arr_delay"])
    f = f.withColumn("_on", F.coalesce(F.col("arr_delay") < F.lit(threshold), F.lit(False)))
    keys = ["airline", "org_air"]
    scanned = blocked_running_sum(f, keys, ["sched_dep", "flight_id"], F.to_date("sched_dep"),
                                  F.when(F.col("_on"), 0).otherwise(1).cast("long"), "_run")
    runs = (scanned.where(F.col("_on")).groupBy(*keys, "_run").agg(F.count(F.lit(1)).alias("_len"))
                   .groupBy(*keys).agg(F.max("_len").alias("max_streak")))
    totals = f.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_flights"),
                                  F.avg(F.col("_on").cast("double")).alias("on_time_share"))
    return (join_keys(totals, runs, keys, "left")
                  .select(*keys, "n_flights", "on_time_share",
                          F.coalesce("max_streak", F.lit(0)).cast("long").alias("max_streak")))


LONGEST_LATE_STREAKS_SQL = """
WITH f AS (SELECT DISTINCT airline, org_air, flight_id, sched_dep, COALESCE(arr_delay < 15, FALSE) AS on_time FROM flights),
r AS (SELECT *, SUM(CAST(on_time AS INT)) OVER (PARTITION BY airline, org_air ORDER BY sched_dep, flight_id ROWS UNBOUNDED PRECEDING) AS run FROM f),
s AS (SELECT airline, org_air, run, COUNT(*) AS streak, FIRST(flight_id ORDER BY sched_dep, flight_id) AS first_flight_id, MIN(sched_dep) AS first_dep,
             LAST(flight_id ORDER BY sched_dep, flight_id) AS last_flight_id, MAX(sched_dep) AS last_dep
      FROM r WHERE NOT on_time GROUP BY airline, org_air, run)
SELECT airline, org_air, streak, first_flight_id, first_dep, last_flight_id, last_dep FROM s
QUALIFY ROW_NUMBER() OVER (PARTITION BY airline, org_air ORDER BY streak DESC, run) = 1
"""


def longest_late_streaks(spark: SparkSession, base: str, threshold: float = 15.0) -> DataFrame:
    """Longest run of consecutive late flights per airline and origin, with the flights that begin and end it.

    A flight without an arrival delay counts as late; of equally long runs the earliest is
    taken. Late flights after the same number of on-time ones form a run.
    """
    keys, order = ["airline", "org_air"], ["sched_dep", "flight_id"]
    f = read_distinct(spark, base, "flights", [*keys, *order, "arr_delay"])
    f = f.select(*keys, *order, F.coalesce(F.col("arr_delay") < threshold, F.lit(False)).alias("_on"))
    runs = blocked_running_sum(split_evenly(f, [*keys, *order]), keys, order, F.col("_part"), F.col("_on").cast("long"), "_run")
    flight = F.struct(*order)
    longest = (runs.where(~F.col("_on")).groupBy(*keys, "_run")
                   .agg(F.count(F.lit(1)).alias("streak"), F.min(flight).alias("first"), F.max(flight).alias("last"))
                   .groupBy(*keys).agg(F.max(F.struct("streak", -F.col("_run"), "first", "last")).alias("r")))
    return longest.select(*keys, "r.streak", F.col("r.first.flight_id").alias("first_flight_id"), F.col("r.first.sched_dep").alias("first_dep"),
                          F.col("r.last.flight_id").alias("last_flight_id"), F.col("r.last.sched_dep").alias("last_dep"))


UNORDERED_ROUTE_COUNTS_SQL = """
SELECT LEAST(org_air, dest_air) AS air_a, GREATEST(org_air, dest_air) AS air_b, COUNT(*) AS n_flights,
       SUM(CASE WHEN org_air < dest_air THEN 1 ELSE 0 END) AS n_a_to_b,
       SUM(CASE WHEN org_air > dest_air THEN 1 ELSE 0 END) AS n_b_to_a
FROM (SELECT DISTINCT * FROM flights) GROUP BY 1, 2
"""


def unordered_route_counts(spark: SparkSession, base: str) -> DataFrame:
    """Flights between each pair of airports regardless of direction."""
    f = read_distinct(spark, base, "flights", ["org_air", "dest_air"])
    a = F.least("org_air", "dest_air")
    b = F.greatest("org_air", "dest_air")
    return f.groupBy(a.alias("air_a"), b.alias("air_b")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum(F.when(F.col("org_air") == a, 1).otherwise(0)).cast("long").alias("n_a_to_b"),
        F.sum(F.when(F.col("org_air") == b, 1).otherwise(0)).cast("long").alias("n_b_to_a"),
    )


GROUP_NTH_ROWS_SQL = """
WITH f AS (SELECT DISTINCT airline, org_air, flight_id, sched_dep FROM flights),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY airline, org_air ORDER BY sched_dep, flight_id) - 1 AS pos,
             COUNT(*) OVER (PARTITION BY airline, org_air) AS n FROM f)
SELECT airline, org_air, flight_id, sched_dep FROM r WHERE pos = 0 OR pos = n - 1
"""


def group_nth_rows(spark: SparkSession, base: str, positions=(0, -1)) -> DataFrame:
    """Rows at given positions per (airline, origin) in schedule order, counted from either end.

    First and last rows are ``min_by`` / ``max_by`` aggregates. Other positions use a
    blocked row number (by day) and the group size, so no group is sorted in one task.
    """
    f = read_distinct(spark, base, "flights", ["airline", "org_air", "flight_id", "sched_dep"])
    keys = ["airline", "org_air"]
    positions = sorted(set(positions))
    order = F.struct("sched_dep", "flight_id")
    row = F.struct("flight_id", "sched_dep")
    parts = []
    rest = [p for p in positions if p not in (0, -1)]
    if 0 in positions:
        parts.append(f.groupBy(*keys).agg(F.min_by(row, order).alias("_r")).select(*keys, "_r.*"))
    if -1 in positions:
        parts.append(f.groupBy(*keys).agg(F.max_by(row, order).alias("_r")).select(*keys, "_r.*"))
    if rest:
        numbered = blocked_running_sum(f, keys, ["sched_dep", "flight_id"], F.to_date("sched_dep"),
                                       F.lit(1).cast("long"), "_rn")
        sizes = f.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        numbered = numbered.join(sizes, keys)
        pos0 = F.col("_rn") - 1
        cond = F.lit(False)
        for p in rest:
            cond = cond | ((pos0 == p) if p >= 0 else (pos0 == F.col("_n") + p))
        parts.append(numbered.where(cond).select(*keys, "flight_id", "sched_dep"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(keys + ["flight_id"]) if len(parts) > 1 else out


# ---------------------------------------------------------------- reshaping

def pivot_table_agg(spark: SparkSession, base: str, margins: bool = False) -> DataFrame:
    """Aggregating pivot: one row per origin, mean arrival delay and cancellations per month.

    Months are a known domain (1-12), so the pivot is one conditional aggregate with no
    discovery pass. With ``margins`` an 'All' row and ``_All`` columns are added.
    """
    f = read_distinct(spark, base, "flights", ["org_air", "month", "arr_delay", "cancelled"])
    months = list(range(1, 13))

    def aggs(include_all):
        out = [F.avg(F.when(F.col("month") == m, F.col("arr_delay"))).alias(f"arr_delay_mean_{m}") for m in months]
        if include_all:
            out.append(F.avg("arr_delay").alias("arr_delay_mean_All"))
        out += [F.coalesce(F.sum(F.when(F.col("month") == m, F.col("cancelled"))), F.lit(0)).cast("long")
                .alias(f"cancelled_sum_{m}") for m in months]
        if include_all:
            out.append(F.coalesce(F.sum("cancelled"), F.lit(0)).cast("long").alias("cancelled_sum_All"))
        return out

    per_origin = f.groupBy("org_air").agg(*aggs(margins))
    if margins:
        total = f.agg(*aggs(True)).select(F.lit("All").alias("org_air"), "*")
        per_origin = per_origin.unionByName(total)
    return per_origin


PIVOT_TABLE_AGG_SQL = (
    "SELECT org_air, "
    + ", ".join(f"AVG(CASE WHEN month = {m} THEN arr_delay END) AS arr_delay_mean_{m}" for m in range(1, 13)) + ", "
    + ", ".join(f"COALESCE(SUM(CASE WHEN month = {m} THEN cancelled END), 0) AS cancelled_sum_{m}" for m in range(1, 13))
    + " FROM (SELECT DISTINCT * FROM flights) GROUP BY org_air"
)


def transpose_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-airline statistics with the axes swapped: statistics as rows, airlines as columns.

    The per-airline aggregate is small; only its airline codes are read on the
    driver to fix the column list, and the swap itself is an unpivot and a pivot.
    """
    f = read_distinct(spark, base, "flights", ["airline", "arr_delay", "cancelled"])
    per = f.groupBy("airline").agg(
        F.count(F.lit(1)).cast("double").alias("n_flights"),
        F.avg("arr_delay").alias("mean_arr_delay"),
        F.avg(F.col("cancelled").cast("double")).alias("cancel_rate"))
    codes = [r[0] for r in per.select("airline").orderBy("airline").collect()]
    names = ["n_flights", "mean_arr_delay", "cancel_rate"]
    long = per.unpivot("airline", names, "statistic", "value")
    wide = long.groupBy("statistic").pivot("airline", codes).agg(F.first("value"))
    pos = F.element_at(F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))]), F.col("statistic"))
    return wide.select("statistic", pos.cast("int").alias("position"), *[F.col(f"`{c}`") for c in codes])


DENSE_KEY_GRID_SQL = """
WITH c AS (SELECT org_air, month, COUNT(*) AS n FROM (SELECT DISTINCT * FROM flights) GROUP BY ALL)
SELECT a.airport_code, m.month, COALESCE(c.n, 0) AS n_flights
FROM airports a CROSS JOIN (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
LEFT JOIN c ON c.org_air = a.airport_code AND c.month = m.month
"""


def dense_key_grid(spark: SparkSession, base: str, fill_value: int = 0) -> DataFrame:
    """Per-origin monthly flight counts conformed to every airport × month 1-12."""
    f = read_distinct(spark, base, "flights", ["org_air", "month"])
    counts = f.groupBy("org_air", "month").agg(F.count(F.lit(1)).alias("_n"))
    airports = read_table(spark, base, "airports", ["airport_code"])
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    grid = airports.crossJoin(F.broadcast(months))
    j = grid.join(counts, (grid.airport_code == counts.org_air) & (grid.month == counts.month), "left")
    return j.select("airport_code", grid.month, F.coalesce("_n", F.lit(fill_value)).cast("long").alias("n_flights"))


ALIGNED_ARITHMETIC_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights),
l AS (SELECT org_air, month AS m, COUNT(*) AS v FROM f WHERE month BETWEEN 1 AND 6 GROUP BY ALL),
r AS (SELECT org_air, month - 6 AS m, COUNT(*) AS v FROM f WHERE month BETWEEN 7 AND 12 GROUP BY ALL)
SELECT COALESCE(l.org_air, r.org_air) AS org_air, CAST(COALESCE(l.m, r.m) AS INTEGER) AS m,
       l.v AS left_value, r.v AS right_value, CAST(l.v + r.v AS DOUBLE) AS result
FROM l FULL JOIN r ON l.org_air = r.org_air AND l.m = r.m
"""


def aligned_arithmetic(spark: SparkSession, base: str, op: str = "add", fill_value: float | None = None) -> DataFrame:
    """Arithmetic between two per-(origin, month) count tables aligned on their keys.

    left holds months 1-6, right months 7-12 shifted down by six. A key on one side only
    gives null, or uses ``fill_value`` for the missing side; division by 0 gives null.
    """
    f = read_distinct(spark, base, "flights", ["org_air", "month"])
    left = (f.where(F.col("month").between(1, 6)).groupBy("org_air", F.col("month").alias("m"))
             .agg(F.count(F.lit(1)).alias("left_value")))
    right = (f.where(F.col("month").between(7, 12)).groupBy("org_air", (F.col("month") - 6).alias("m"))
              .agg(F.count(F.lit(1)).alias("right_value")))
    from framewise.operators.align import aligned_binary
    return aligned_binary(left, right, ["org_air", "m"], "left_value", "right_value", op, fill_value) \
        .select("org_air", F.col("m").cast("int").alias("m"), "left_value", "right_value", "result")


# ---------------------------------------------------------------- joins

def flight_airport_outer(spark: SparkSession, base: str, how: str = "left") -> DataFrame:
    """Flights joined to their origin airport with a chosen join type; repeated rows stay."""
    f = read_table(spark, base, "flights", ["flight_id", "org_air"])
    a = read_table(spark, base, "airports", ["airport_code", "airport_name", "region_code"])
    j = f.join(a, f.org_air == a.airport_code, how)
    return j.select("flight_id", "org_air", "airport_code", "airport_name", "region_code")


FLIGHT_AIRPORT_OUTER_SQL = """
SELECT flight_id, org_air, airport_code, airport_name, region_code
FROM flights LEFT JOIN airports ON org_air = airport_code
"""

ROUTE_REPORT_TEXT = """
WITH f AS (SELECT DISTINCT flight_id, org_air, arr_delay FROM {flights}),
per_origin AS (SELECT org_air, COUNT(*) AS n FROM f GROUP BY org_air),
busy AS (SELECT org_air FROM per_origin WHERE n > (SELECT AVG(n) FROM per_origin)),
per_region AS (
  SELECT a.region_code, COUNT(*) AS n_flights, AVG(f.arr_delay) AS mean_arr_delay,
         COUNT(DISTINCT f.org_air) AS n_airports
  FROM f JOIN {airports} a ON f.org_air = a.airport_code
  WHERE f.org_air IN (SELECT org_air FROM busy)
  GROUP BY a.region_code)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_flights DESC, region_code) AS INT) AS ordinal,
       region_code, n_flights, mean_arr_delay, n_airports
FROM per_region
ORDER BY ordinal
"""

SQL_ROUTE_REPORT_SQL = ROUTE_REPORT_TEXT.format(flights="flights", airports="airports")


def sql_route_report(spark: SparkSession, base: str) -> DataFrame:
    """Regions of busier-than-average origins, by a SQL query with a subquery filter and ordering."""
    return spark.sql(ROUTE_REPORT_TEXT, flights=read_table(spark, base, "flights"),
                     airports=read_table(spark, base, "airports"))


def monthly_intervals_2015(spark: SparkSession) -> DataFrame:
    """The twelve calendar months of 2015 as left-closed intervals."""
    rows = [(m, f"2015-{m:02d}-01 00:00:00", f"{2015 + (m == 12)}-{m % 12 + 1:02d}-01 00:00:00", "left")
            for m in range(1, 13)]
    df = spark.createDataFrame(rows, "interval_id long, l string, r string, closed string")
    return df.select("interval_id", F.col("l").cast("timestamp_ntz").alias("left"),
                     F.col("r").cast("timestamp_ntz").alias("right"), "closed")


def point_in_interval(spark: SparkSession, base: str, intervals: DataFrame | None = None) -> DataFrame:
    """Pair each flight's departure with every interval containing it; flights in none keep one row."""
    from framewise.operators.intervals import points_in_intervals

    f = read_table(spark, base, "flights", ["flight_id", "sched_dep"])
    iv = intervals if intervals is not None else monthly_intervals_2015(spark)
    return points_in_intervals(f, "sched_dep", iv).select("flight_id", "sched_dep", "interval_id")


POINT_IN_INTERVAL_SQL = """
SELECT flight_id, sched_dep,
       CASE WHEN year(sched_dep) = 2015 THEN CAST(month(sched_dep) AS BIGINT) END AS interval_id
FROM flights
"""


# ---------------------------------------------------------------- sampling

def _uniform(seed: int, *cols) -> "F.Column":
    """A uniform draw in [0, 1) from a 64-bit hash of the columns and the seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))


def sample_rows(spark: SparkSession, base: str, frac: float | None = 0.01, n: int | None = None,
                replace: bool = False, seed: int = 42) -> DataFrame:
    """Reproducible uniform sample of rows by fraction or exact count, with or without replacement.

    Draws hash the row's stored position and the seed, so the same seed gives the same rows
    however the table is split. Fractions keep rows whose draw is below ``frac``
    (with replacement: a Poisson(frac) count of copies); an exact ``n`` takes the n smallest
    draws (with replacement: n positions drawn from the row count).
    """
    f = read_with_position(spark, base, "flights", ["flight_id", "org_air"])
    if n is None:
        if not replace:
            return f.where(_uniform(seed, F.col("_pos")) < F.lit(frac)).select("flight_id", "org_air")
        # Poisson(frac) copies per row: a sum of draws of a small mean, each by inverting the CDF.
        draws = max(1, math.ceil(frac / 4))
        terms = []
        p = cum = math.exp(-frac / draws)
        while p > 1e-17:
            terms.append(cum)
            p = p * (frac / draws) / len(terms)
            cum += p
        count = F.lit(0)
        for i in range(draws):
            u = _uniform(seed + i, F.col("_pos"))
            copies = F.when(u < terms[0], 0)
            for k, t in enumerate(terms[1:], 1):
                copies = copies.when(u < t, k)
            count = count + copies.otherwise(len(terms))
        return (f.withColumn("_k", count).where(F.col("_k") > 0)
                 .select("flight_id", "org_air", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_c"))
                 .drop("_c"))
    if not replace:
        return f.orderBy(_uniform(seed, F.col("_pos")), F.col("_pos")).limit(n).select("flight_id", "org_air")
    total = f.count()
    draws = spark.range(n).select((F.floor(_uniform(seed, F.col("id")) * F.lit(total))).cast("long").alias("_pos"))
    return f.join(F.broadcast(draws), "_pos").select("flight_id", "org_air")


def weighted_sample(spark: SparkSession, base: str, n: int = 100, seed: int = 42, weight: str = "dist") -> DataFrame:
    """Sample ``n`` distinct rows with probability proportional to a weight, without replacement.

    Each row with positive weight gets the key -ln(u)/w from a hashed uniform u; the n
    smallest keys are the sample (Efraimidis and Spirakis, 2006). Only the top n travel to
    the final sort.
    """
    f = read_with_position(spark, base, "flights", ["flight_id", weight])
    w = F.col(weight)
    u = _uniform(seed, F.col("_pos"))
    key = -F.ln(F.greatest(u, F.lit(1e-300))) / w
    return (f.where(w.isNotNull() & (w > 0)).orderBy(key, F.col("_pos")).limit(n)
             .select("flight_id", F.col(weight).alias("dist")))


def bootstrap_means(spark: SparkSession, base: str, size: int = 50, samples: int = 500, seed: int = 7) -> DataFrame:
    """Bootstrap distribution of the mean, median and midrange of arrival delay.

    Values get dense positions (stored position ranked within each file, plus per-file
    offsets); ``samples * size`` draws are positions from hashed uniforms. The draw table
    depends only on the parameters, so it is the broadcast side of the join to the values.
    """
    raw = spark.read.parquet(f"{base.rstrip('/')}/flights.parquet")
    vals = raw.select("arr_delay", F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.row_index").alias("_ri")).where(F.col("arr_delay").isNotNull())
    vals = blocked_running_sum(vals, [], ["_file", "_ri"], F.col("_file"), F.lit(1).cast("long"), "_pos1")
    total = vals.count()
    draws = spark.range(samples * size).select(
        (F.col("id") / F.lit(size)).cast("int").alias("replicate"),
        (F.floor(_uniform(seed, F.col("id")) * F.lit(total)).cast("long") + 1).alias("_pos1"))
    drawn = vals.join(F.broadcast(draws), "_pos1")
    return drawn.groupBy("replicate").agg(
        F.avg("arr_delay").alias("mean"),
        F.median("arr_delay").alias("median"),
        ((F.min("arr_delay") + F.max("arr_delay")) / 2.0).alias("midrange"))


# ---------------------------------------------------------------- documents

def json_documents(spark: SparkSession, base: str, orient: str = "records") -> DataFrame:
    """One JSON document per origin airport holding its monthly flight counts."""
    f = read_distinct(spark, base, "flights", ["org_air", "month"])
    counts = f.groupBy("org_air", "month").agg(F.count(F.lit(1)).alias("n"))
    items = F.array_sort(F.collect_list(F.struct(F.col("month"), F.col("n"))))
    per = counts.groupBy("org_air").agg(items.alias("_items"))
    if orient == "records":
        doc = F.to_json("_items")
    elif orient == "columns":
        doc = F.to_json(F.map_from_arrays(F.transform("_items", lambda s: s["month"].cast("string")),
                                          F.transform("_items", lambda s: s["n"])))
    elif orient == "split":
        doc = F.to_json(F.struct(F.array(F.lit("month"), F.lit("n")).alias("columns"),
                                 F.transform("_items", lambda s: F.array(s["month"].cast("long"), s["n"])).alias("data")))
    else:
        raise ValueError(f"unknown orient {orient!r}")
    return per.select("org_air", doc.alias("doc"))


# ---------------------------------------------------------------- zones, stored tables and round trips

def zone_localize(spark: SparkSession, base: str, ambiguous: str = "earliest",
                  nonexistent: str = "shift_forward") -> DataFrame:
    """Scheduled local departure times attached to the origin's time zone and converted to UTC.

    Wall times in a fall-back overlap are ambiguous and one in a spring-forward gap does not
    exist; both are flagged and resolved as asked. The airport table is a fixed dimension
    joined by broadcast after a size check.
    """
    from framewise.functions.zones import localize_to_utc

    f = read_table(spark, base, "flights", ["flight_id", "sched_dep", "org_air"])
    a = read_table(spark, base, "airports", ["airport_code", "time_zone"])
    j = f.join(a, f.org_air == a.airport_code)
    z = localize_to_utc(j, "sched_dep", "time_zone", ambiguous, nonexistent, "sched_dep_utc")
    return z.select("flight_id", "sched_dep", "time_zone", "sched_dep_utc", "is_ambiguous", "is_nonexistent")


PARQUET_ROUNDTRIP_SQL = "SELECT flight_id, airline, sched_dep, arr_delay, loaded_at FROM flights"


def parquet_roundtrip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write flights as Parquet partitioned by airline and read them back with every type and null intact."""
    f = read_table(spark, base, "flights", ["flight_id", "airline", "sched_dep", "arr_delay", "loaded_at"])
    path = out_dir or new_work_dir(spark, "parquet_roundtrip")
    f.write.mode("error").partitionBy("airline").parquet(path)
    back = spark.read.schema(f.schema).parquet(path)
    return back.select("flight_id", "airline", "sched_dep", "arr_delay", "loaded_at")


def append_batches(batches: DataFrame, path: str, batch_col: str) -> None:
    """Append batches to a stored table partitioned by ``batch_col``; a batch appended again replaces itself.

    Dynamic partition overwrite rewrites only the partitions present in ``batches``, so
    re-running a batch never duplicates its rows and other batches stay untouched.
    """
    (batches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(path))


def flights_append_select(spark: SparkSession, base: str, origin: str | None = None, months=(6, 7, 8),
                          out_dir: str | None = None) -> DataFrame:
    """Append daily feed batches (by load date) to a stored table, then read back by predicate and columns.

    The first load date is appended a second time to show that a repeated batch is skipped
    rather than doubled. The read prunes to four columns and pushes the origin and month
    filters into the scan. The default origin is the busiest one.
    """
    f = read_table(spark, base, "flights").withColumn("load_date", F.to_date("loaded_at"))
    path = out_dir or new_work_dir(spark, "flights_append_select")
    append_batches(f, path, "load_date")
    first_day = f.agg(F.min("load_date").alias("d"))
    append_batches(f.join(F.broadcast(first_day), f.load_date == first_day.d, "left_semi"), path, "load_date")
    if origin is None:
        origin = (read_table(spark, base, "flights", ["org_air"]).groupBy("org_air").count()
                  .orderBy(F.col("count").desc(), F.col("org_air")).first()["org_air"])
    stored = spark.read.parquet(path)
    return (stored.where((F.col("org_air") == origin) & F.col("month").isin(*months))
                  .select("flight_id", "sched_dep", "dest_air", "arr_delay"))


# ---------------------------------------------------------------- clock arithmetic on legs

def arrival_local_times(spark: SparkSession, base: str, step_minutes: int = 15) -> DataFrame:
    """Each leg's arrival instant and its wall time at the destination, rounded to a step.

    The scheduled departure (origin wall time) is attached to the origin's zone, moved by the
    departure delay and the air time, and the resulting UTC instant is shown on the
    destination's clock. That wall time is floored, ceiled and rounded (ties to even) to
    ``step_minutes`` and placed in its week (Monday to Sunday). Cancelled or diverted legs
    have no air time and so no arrival. Both airport lookups are broadcasts of the fixed
    airport dimension, checked for size, so the flights are never shuffled.
    """
    from framewise.functions.datetimes import US_PER_MINUTE, convert_zone, from_micros, period_bounds, snap_micros
    from framewise.functions.zones import localize_to_utc

    f = read_distinct(spark, base, "flights", ["flight_id", "sched_dep", "org_air", "dest_air", "dep_delay",
                                                  "air_time"])
    a = read_table(spark, base, "airports", ["airport_code", "time_zone"])
    j = (f.join(a.select(F.col("airport_code").alias("org_air"), F.col("time_zone").alias("org_tz")), "org_air")
          .join(a.select(F.col("airport_code").alias("dest_air"), F.col("time_zone").alias("dest_tz")), "dest_air"))
    z = localize_to_utc(j, "sched_dep", "org_tz", out="sched_dep_utc")
    minutes = F.round((F.col("dep_delay") + F.col("air_time")) * F.lit(US_PER_MINUTE)).cast("long")
    arr_utc = from_micros(to_micros("sched_dep_utc") + minutes)
    z = z.withColumn("arr_utc", arr_utc).withColumn("arr_local", convert_zone("arr_utc", "UTC", F.col("dest_tz")))
    step = step_minutes * US_PER_MINUTE
    week_start, week_end = period_bounds("arr_local", "W")
    return z.select("flight_id", "dest_air", "sched_dep_utc", "arr_utc", "arr_local",
                    snap_micros("arr_local", step, "floor").alias("arr_floor"),
                    snap_micros("arr_local", step, "ceil").alias("arr_ceil"),
                    snap_micros("arr_local", step, "round").alias("arr_round"),
                    week_start.alias("arr_week_start"), week_end.alias("arr_week_end"))


def delay_clock_parts(spark: SparkSession, base: str, lower: float = -15.0, upper: float = 180.0) -> DataFrame:
    """Delays split into whole hours and minutes by floor division, bounded delays, and air speed ratios.

    A departure 5 minutes early is -1 hour and 55 minutes (floor division, remainder with
    the divisor's sign). Delays are also clipped to [lower, upper] with missing delays kept
    missing; the time made up in the air is counted in whole 5-minute steps; minutes per 100
    miles divide by the distance with x / 0 as an infinity. One projection over the feed.
    """
    from framewise.functions.numbers import clip, floor_div, floor_mod, true_divide

    f = read_distinct(spark, base, "flights", ["flight_id", "dep_delay", "arr_delay", "air_time", "dist"])
    made_up = F.col("dep_delay") - F.col("arr_delay")
    return f.select("flight_id",
                    floor_div("dep_delay", 60).alias("dep_delay_hours"),
                    floor_mod("dep_delay", 60).alias("dep_delay_minutes"),
                    clip("dep_delay", lower, upper).alias("dep_delay_clipped"),
                    clip("arr_delay", lower, "dep_delay").alias("arr_delay_capped"),
                    floor_div(made_up, 5).alias("made_up_steps"),
                    true_divide(F.col("air_time") * 100, "dist").alias("minutes_per_100_miles"))


def delay_propagation(spark: SparkSession, base: str) -> DataFrame:
    """Per aircraft and day, how much of each leg's departure delay comes from the previous leg.

    Legs that flew (not cancelled) are ordered by their UTC
    departure within (tail number, local departure day). The previous leg's arrival is its
    UTC departure plus departure delay and air time; ``turn_minutes`` is the time from that
    arrival to this leg's scheduled departure (negative when the aircraft arrived late).
    The carried delay is the lateness of the aircraft, no more than this leg's own delay;
    the rest is ``own_delay``. A day's first leg carries nothing; a leg after a diverted
    one (no air time) has an unknown carry. A leg without a tail number can't be chained:
    it keeps its row, with its place, previous leg and carry unknown.

    Each (tail, day) holds a handful of legs, so the ordered window is small and even; the
    airport zones are a broadcast of the fixed dimension.
    """
    from framewise.functions.datetimes import US_PER_MINUTE
    from framewise.functions.zones import localize_to_utc

    f = (read_distinct(spark, base, "flights", ["flight_id", "tail_number", "sched_dep", "org_air", "dep_delay",
                                                  "air_time", "cancelled"])
         .where(F.col("cancelled") == 0))
    unchained = f.where(F.col("tail_number").isNull())
    f = f.where(F.col("tail_number").isNotNull())
    a = read_table(spark, base, "airports", ["airport_code", "time_zone"])
    j = f.join(a.select(F.col("airport_code").alias("org_air"), F.col("time_zone").alias("org_tz")), "org_air")
    z = localize_to_utc(j, "sched_dep", "org_tz", out="sched_dep_utc")
    dep_us = to_micros("sched_dep_utc")
    z = z.withColumn("_dep_us", dep_us).withColumn(
        "_arr_us", dep_us + F.round((F.col("dep_delay") + F.col("air_time")) * F.lit(US_PER_MINUTE)).cast("long"))
    w = Window.partitionBy("tail_number", F.to_date("sched_dep")).orderBy("_dep_us", "flight_id")
    z = (z.withColumn("leg_no", F.row_number().over(w).cast("int"))
          .withColumn("prev_flight_id", F.lag("flight_id").over(w))
          .withColumn("_prev_arr", F.lag("_arr_us").over(w)))
    turn = (F.col("_dep_us") - F.col("_prev_arr")) / F.lit(float(US_PER_MINUTE))
    lateness = F.greatest(-F.col("turn_minutes"), F.lit(0.0))
    carried = (F.when(F.col("prev_flight_id").isNull(), F.lit(0.0))
                .otherwise(F.least(lateness, F.greatest(F.col("dep_delay"), F.lit(0.0)))))
    z = z.withColumn("turn_minutes", turn).withColumn("carried_delay", carried)
    chained = z.select("flight_id", "tail_number", "leg_no", "prev_flight_id", "turn_minutes", "carried_delay",
                       (F.col("dep_delay") - F.col("carried_delay")).alias("own_delay"))
    return chained.unionByName(unchained.select("flight_id", "tail_number"), allowMissingColumns=True)


FEED_RESTATEMENT_SQL = """
WITH f AS (SELECT airline, CAST(DATE_TRUNC('month', sched_dep) AS DATE) AS month_start, cancelled, loaded_at,
                  CASE WHEN NOT ISNAN(arr_delay) THEN arr_delay END AS delay,
                  COALESCE(loaded_at < DATE_TRUNC('month', sched_dep) + INTERVAL 1 MONTH + INTERVAL 2 DAY, FALSE) AS early
           FROM (SELECT DISTINCT * FROM flights))
SELECT airline, month_start, COUNT(*) FILTER (early) AS n_first, COUNT(*) AS n_final,
       AVG(CAST(cancelled = 1 AS INTEGER)) FILTER (early) AS cancelled_first, AVG(CAST(cancelled = 1 AS INTEGER)) AS cancelled_final,
       AVG(delay) FILTER (early) AS delay_first, AVG(delay) AS delay_final, MAX(loaded_at) AS complete_at
FROM f GROUP BY ALL
"""


def feed_restatement(spark: SparkSession, base: str, grace_days: int = 2) -> DataFrame:
    """Per airline and month, its flight figures as first reported after the month's end and with all late rows."""
    f = read_distinct(spark, base, "flights", ["flight_id", "airline", "sched_dep", "cancelled", "arr_delay", "loaded_at"])
    month = F.trunc(F.to_date("sched_dep"), "month")
    early = F.col("loaded_at") < F.date_add(F.add_months(month, 1), grace_days).cast("timestamp_ntz")
    delay = F.when(~F.isnan("arr_delay"), F.col("arr_delay"))
    cancelled = F.when(F.col("cancelled") == 1, 1.0).when(F.col("cancelled").isNotNull(), 0.0)
    return f.groupBy("airline", month.alias("month_start")).agg(
        F.count(F.when(early, 1)).alias("n_first"), F.count(F.lit(1)).alias("n_final"),
        F.avg(F.when(early, cancelled)).alias("cancelled_first"), F.avg(cancelled).alias("cancelled_final"),
        F.avg(F.when(early, delay)).alias("delay_first"), F.avg(delay).alias("delay_final"), F.max("loaded_at").alias("complete_at"))


# ---------------------------------------------------------------- rows by position

POSITION_SLICE_SQL = """
SELECT position, flight_id, sched_dep FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY sched_dep, flight_id) - 1 AS position, flight_id, sched_dep FROM (SELECT DISTINCT * FROM flights))
WHERE position >= 4 AND (position - 4) % 10 = 0
"""


def position_slice(spark: SparkSession, base: str, start: int | None = 4, stop: int | None = None, step: int = 10) -> DataFrame:
    """Every ``step``-th flight in schedule order from ``start`` to before ``stop``, both also countable from the end.

    The bounds mean what they mean in a Python slice. Positions come from parts of the order and their
    row counts, so the table is never sorted in one task.
    """
    f = global_positions(read_distinct(spark, base, "flights", ["flight_id", "sched_dep"]), ["sched_dep", "flight_id"])
    taken = range(*slice(start, stop, step).indices(f.count()))
    if not taken:
        return f.where("false").select("position", "flight_id", "sched_dep")
    within = F.col("position").between(min(taken[0], taken[-1]), max(taken[0], taken[-1]))
    return f.where(within & ((F.col("position") - taken[0]) % abs(step) == 0)).select("position", "flight_id", "sched_dep")
