"""Jobs over irregular sensor readings: spacing, gap filling, interpolation, rolling and binned statistics.

A sensor's series is partitioned on its own (sensor_id), which spreads the work over
sensors; NaN readings count as missing throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.functions.datetimes import US_PER_HOUR, US_PER_SECOND, floor_micros, from_micros, to_micros
from framewise.operators.gaps import regular_grid
from framewise.operators.windows import (UNBOUNDED, as_missing, fill_directional, ordered,
                                         reversed_order,
                                         rolling_weighted_mean, weighted_window)
from framewise.operators.windows import group_first_last as first_last_per_group
from framewise.sources.tables import read_distinct

ORDER = ["reading_time", "reading_id"]
DEDUPED = "(SELECT DISTINCT * FROM readings)"
VALUE = "CASE WHEN isnan(reading_value) THEN NULL ELSE reading_value END"


def _readings(spark: SparkSession, base: str, columns=("reading_id", "sensor_id", "reading_time", "reading_value")):
    r = read_distinct(spark, base, "readings", list(columns))
    if "reading_value" in columns:
        r = r.withColumn("reading_value", as_missing("reading_value"))
    return r


# ---------------------------------------------------------------- spacing

SERIES_FREQUENCY_SQL = """
WITH t AS (SELECT DISTINCT sensor_id, reading_time FROM readings),
g AS (SELECT sensor_id, CAST(ROUND(epoch_us(reading_time - LAG(reading_time) OVER
        (PARTITION BY sensor_id ORDER BY reading_time)) / 1e6) AS BIGINT) AS gap FROM t),
c AS (SELECT sensor_id, gap, COUNT(*) AS k FROM g WHERE gap IS NOT NULL GROUP BY ALL),
m AS (SELECT sensor_id, arg_max(gap, (k, -gap)) AS modal, MAX(k) AS kmax, SUM(k) AS n,
             MIN(gap) AS lo, MAX(gap) AS hi FROM c GROUP BY sensor_id)
SELECT s.sensor_id, COALESCE(m.n, 0) AS n_gaps, CASE WHEN m.lo = m.hi THEN m.lo END AS inferred_freq_seconds,
       m.modal AS modal_gap_seconds, m.kmax / m.n AS share_modal
FROM (SELECT DISTINCT sensor_id FROM readings) s LEFT JOIN m ON s.sensor_id = m.sensor_id
"""


def series_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's regular spacing in seconds, or null when gaps differ; also the modal gap.

    Gaps are differences between consecutive distinct times, rounded to whole seconds.
    """
    from framewise.operators.scan import blocked_neighbour

    t = _readings(spark, base, ("sensor_id", "reading_time")).distinct()
    # The previous distinct time comes from a scan blocked by (sensor, day), so a long series
    # spreads over its days.
    p = blocked_neighbour(t, "sensor_id", ["reading_time"], "reading_time", F.to_date("reading_time"),
                          "previous", "_prev")
    gap = F.round((to_micros("reading_time") - to_micros("_prev")) / F.lit(US_PER_SECOND))
    g = p.select("sensor_id", gap.cast("long").alias("gap")).where(F.col("gap").isNotNull())
    c = g.groupBy("sensor_id", "gap").agg(F.count(F.lit(1)).alias("k"))
    m = c.groupBy("sensor_id").agg(
        F.max_by("gap", F.struct(F.col("k"), -F.col("gap"))).alias("modal_gap_seconds"),
        F.max("k").alias("_kmax"), F.sum("k").alias("n_gaps"), F.min("gap").alias("_lo"), F.max("gap").alias("_hi"))
    sensors = t.select("sensor_id").distinct()
    j = sensors.join(m, "sensor_id", "left")
    return j.select("sensor_id", F.coalesce("n_gaps", F.lit(0)).cast("long").alias("n_gaps"),
                    F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("inferred_freq_seconds"),
                    "modal_gap_seconds", (F.col("_kmax") / F.col("n_gaps")).alias("share_modal"))


SENSOR_OUTAGE_REPORT_SQL = """
WITH t AS (SELECT DISTINCT sensor_id, reading_time FROM readings),
g AS (SELECT sensor_id, LAG(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS outage_start,
             reading_time AS outage_end FROM t),
s AS (SELECT sensor_id, outage_start, outage_end,
             (epoch_us(outage_end) - epoch_us(outage_start)) / 1e6 AS length_seconds
      FROM g WHERE outage_start IS NOT NULL),
c AS (SELECT sensor_id, CAST(ROUND(length_seconds) AS BIGINT) AS gap, COUNT(*) AS k FROM s GROUP BY 1, 2),
m AS (SELECT sensor_id, gap AS modal_gap_seconds FROM c
      QUALIFY ROW_NUMBER() OVER (PARTITION BY sensor_id ORDER BY k DESC, gap) = 1)
SELECT s.sensor_id, outage_start, outage_end, length_seconds, modal_gap_seconds,
       CAST(ROUND(length_seconds / modal_gap_seconds) AS BIGINT) - 1 AS missed_readings
FROM s JOIN m ON s.sensor_id = m.sensor_id
WHERE length_seconds > 3 * modal_gap_seconds
"""


def sensor_outage_report(spark: SparkSession, base: str, factor: float = 3.0) -> DataFrame:
    """Per sensor, each gap between consecutive distinct reading times longer than ``factor`` modal gaps.

    The modal gap is the most frequent gap in whole seconds (the smaller one on ties). Each
    outage reports its start (last reading before), end (first reading after), length in
    seconds and the readings the modal cadence would have produced in between. Previous
    times come from a scan blocked by (sensor, day), so a long series is spread over its
    days; the per-sensor modal gaps form a small table joined after a size check.
    """
    from framewise.operators.scan import blocked_neighbour

    t = _readings(spark, base, ("sensor_id", "reading_time")).distinct()
    p = blocked_neighbour(t, "sensor_id", ["reading_time"], "reading_time", F.to_date("reading_time"),
                          "previous", "outage_start")
    gaps = (p.where(F.col("outage_start").isNotNull())
             .select("sensor_id", "outage_start", F.col("reading_time").alias("outage_end"),
                     ((to_micros("reading_time") - to_micros("outage_start")) / F.lit(float(US_PER_SECOND)))
                     .alias("length_seconds")))
    counts = gaps.groupBy("sensor_id", F.round("length_seconds").cast("long").alias("gap")).agg(
        F.count(F.lit(1)).alias("k"))
    modes = counts.groupBy("sensor_id").agg(
        F.max_by("gap", F.struct(F.col("k"), -F.col("gap"))).alias("modal_gap_seconds"))
    j = gaps.join(modes, "sensor_id")
    return (j.where(F.col("length_seconds") > F.lit(factor) * F.col("modal_gap_seconds"))
             .select("sensor_id", "outage_start", "outage_end", "length_seconds", "modal_gap_seconds",
                     (F.round(F.col("length_seconds") / F.col("modal_gap_seconds")).cast("long") - 1)
                     .alias("missed_readings")))


# ---------------------------------------------------------------- filling

CARRY_FORWARD_FILL_SQL = f"""
WITH r AS (SELECT reading_id, sensor_id, reading_time, reading_value, {VALUE} AS v FROM {DEDUPED})
SELECT reading_id, sensor_id, reading_time, reading_value,
  LAST_VALUE(v IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY reading_time, reading_id
    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS filled_value,
  v IS NULL AND LAST_VALUE(v IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY reading_time, reading_id
    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) IS NOT NULL AS was_filled
FROM r
"""


def carry_forward_fill(spark: SparkSession, base: str, direction: str = "forward", limit: int = 2) -> DataFrame:
    """Fill missing values from the previous (or next) value of the same sensor, at most ``limit`` rows on."""
    r = read_distinct(spark, base, "readings", ["reading_id", "sensor_id", "reading_time", "reading_value"])
    r = r.withColumn("_v", as_missing("reading_value"))
    filled = fill_directional("_v", "sensor_id", ORDER, direction, limit)
    r = r.withColumn("filled_value", filled)
    return r.select("reading_id", "sensor_id", "reading_time", "reading_value", "filled_value",
                    (F.col("_v").isNull() & F.col("filled_value").isNotNull()).alias("was_filled"))


def _neighbours(r: DataFrame) -> DataFrame:
    """Add the previous and next valid (time, value) of each row, inclusive of the row itself."""
    w = ordered("sensor_id", ORDER)
    valid = F.when(F.col("reading_value").isNotNull(),
                   F.struct(to_micros("reading_time").alias("t"), F.col("reading_value").alias("v"),
                            F.col("_i").alias("i")))
    return (r.withColumn("_i", F.row_number().over(w))
             .withColumn("_prev", F.last(valid, ignorenulls=True).over(w.rowsBetween(UNBOUNDED, 0)))
             .withColumn("_next", F.last(valid, ignorenulls=True).over(
                 reversed_order("sensor_id", ORDER).rowsBetween(UNBOUNDED, 0))))


TIME_INTERPOLATE_SQL = f"""
WITH r AS (SELECT reading_id, sensor_id, reading_time, {VALUE} AS v FROM {DEDUPED}),
n AS (SELECT *, epoch_us(reading_time) AS t,
  LAST_VALUE(CASE WHEN v IS NOT NULL THEN epoch_us(reading_time) END IGNORE NULLS) OVER wp AS t0,
  LAST_VALUE(v IGNORE NULLS) OVER wp AS v0,
  FIRST_VALUE(CASE WHEN v IS NOT NULL THEN epoch_us(reading_time) END IGNORE NULLS) OVER wn AS t1,
  FIRST_VALUE(v IGNORE NULLS) OVER wn AS v1
  FROM r WINDOW wp AS (PARTITION BY sensor_id ORDER BY reading_time, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                wn AS (PARTITION BY sensor_id ORDER BY reading_time, reading_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT reading_id, sensor_id, reading_time,
  CASE WHEN v IS NOT NULL THEN v
       WHEN v0 IS NULL OR v1 IS NULL THEN NULL
       WHEN t1 = t0 THEN v0
       ELSE v0 + (v1 - v0) * (t - t0) / (t1 - t0) END AS filled_value
FROM n
"""


def time_interpolate(spark: SparkSession, base: str, method: str = "time") -> DataFrame:
    """Fill missing values between valid neighbours of the same sensor.

    'time' interpolates linearly in elapsed time, 'index' in row position, 'pad' takes the
    previous value (also after the last valid one), 'nearest' the closer neighbour in time
    (ties to the earlier). Gaps before the first or after the last valid value stay null.
    """
    r = _neighbours(_readings(spark, base))
    p, n = F.col("_prev"), F.col("_next")
    t = to_micros("reading_time")
    both = p.isNotNull() & n.isNotNull()
    if method == "time":
        interp = F.when(n["t"] == p["t"], p["v"]).otherwise(
            p["v"] + (n["v"] - p["v"]) * (t - p["t"]).cast("double") / (n["t"] - p["t"]).cast("double"))
        fill = F.when(both, interp)
    elif method == "index":
        fill = F.when(both, p["v"] + (n["v"] - p["v"]) * (F.col("_i") - p["i"]).cast("double")
                      / (n["i"] - p["i"]).cast("double"))
    elif method == "pad":
        fill = p["v"]
    elif method == "nearest":
        fill = F.when(both, F.when(t - p["t"] <= n["t"] - t, p["v"]).otherwise(n["v"]))
    else:
        raise ValueError(f"unknown method {method!r}")
    return r.select("reading_id", "sensor_id", "reading_time",
                    F.coalesce(F.col("reading_value"), fill).alias("filled_value"))


def curve_interpolate(spark: SparkSession, base: str, method: str = "cubic", order: int | None = None) -> DataFrame:
    """Fill interior gaps with a local polynomial through neighbouring valid points.

    'quadratic' uses 3 knots, 'cubic' 4, 'polynomial' order + 1: valid points split around
    the gap (the extra one before), fewer near the ends of a series. Each missing row is
    joined to its knots by (sensor, valid-point index), an equi-join that needs no sort of a
    whole series, and the Lagrange form is evaluated JVM-side. Leading and trailing gaps
    stay null; a single knot on a side degrades to a lower degree.
    """
    degree = {"quadratic": 2, "cubic": 3, "linear": 1}.get(method, order)
    if degree is None:
        raise ValueError("polynomial needs an order")
    knots = degree + 1
    before, after = (knots + 1) // 2, knots // 2
    r = _readings(spark, base)
    w = ordered("sensor_id", ORDER)
    # j = number of valid points up to and including the row (1-based index of the last one).
    r = r.withColumn("_j", F.count("reading_value").over(w.rowsBetween(UNBOUNDED, 0)))
    points = (r.where(F.col("reading_value").isNotNull())
               .select("sensor_id", F.col("_j").alias("_k"), to_micros("reading_time").alias("_kt"),
                       F.col("reading_value").alias("_kv")))
    n_valid = points.groupBy("sensor_id").agg(F.max("_k").alias("_nv"))
    gaps = (r.where(F.col("reading_value").isNull()).join(n_valid, "sensor_id")
              .where((F.col("_j") >= 1) & (F.col("_j") < F.col("_nv"))))
    offsets = F.array(*[F.lit(o) for o in range(-before + 1, after + 1)])
    wanted = (gaps.select("reading_id", "sensor_id", "reading_time", "_j", to_micros("reading_time").alias("_t"),
                          F.explode(offsets).alias("_o"))
                  .withColumn("_k", F.col("_j") + F.col("_o")).drop("_j", "_o"))
    matched = wanted.join(points, ["sensor_id", "_k"])
    grouped = matched.groupBy("reading_id", "sensor_id", "reading_time", "_t").agg(
        F.collect_list(F.struct((F.col("_kt") - F.col("_t")).cast("double").alias("x"), F.col("_kv").alias("y")))
        .alias("_pts"))

    def lagrange(pts: Column) -> Column:
        def term(p):
            others = F.filter(pts, lambda q: q["x"] != p["x"])
            weight = F.aggregate(others, F.lit(1.0), lambda acc, q: acc * (F.lit(0.0) - q["x"]) / (p["x"] - q["x"]))
            return p["y"] * weight
        return F.aggregate(F.transform(pts, term), F.lit(0.0), lambda acc, v: acc + v)

    filled = grouped.select("reading_id", lagrange(F.col("_pts")).alias("_fill"))
    out = r.join(filled, "reading_id", "left")
    return out.select("reading_id", "sensor_id", "reading_time",
                      F.coalesce(F.col("reading_value"), F.col("_fill")).alias("filled_value"))


SENSOR_GRID_REPAIR_SQL = f"""
WITH m AS (SELECT sensor_id, epoch_us(reading_time) // 600000000 AS b, AVG({VALUE}) AS v FROM {DEDUPED} GROUP BY ALL),
s AS (SELECT sensor_id, UNNEST(range(MIN(b), MAX(b) + 1)) AS b FROM m GROUP BY sensor_id),
n AS (SELECT s.sensor_id, s.b, v,
  LAST_VALUE(CASE WHEN v IS NOT NULL THEN s.b END IGNORE NULLS) OVER before AS b0, LAST_VALUE(v IGNORE NULLS) OVER before AS v0,
  FIRST_VALUE(CASE WHEN v IS NOT NULL THEN s.b END IGNORE NULLS) OVER after AS b1, FIRST_VALUE(v IGNORE NULLS) OVER after AS v1
  FROM s LEFT JOIN m ON s.sensor_id = m.sensor_id AND s.b = m.b
  WINDOW before AS (PARTITION BY s.sensor_id ORDER BY s.b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY s.sensor_id ORDER BY s.b ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
f AS (SELECT *, CASE WHEN v IS NOT NULL THEN v WHEN b - b0 > 3 THEN NULL WHEN b1 IS NULL THEN v0 ELSE v0 + (v1 - v0) * (b - b0) / (b1 - b0) END AS value FROM n)
SELECT sensor_id, CAST(make_timestamp(b * 600000000) AS TIMESTAMP) AS bin_start, value,
  CASE WHEN v IS NOT NULL THEN 'read' WHEN value IS NOT NULL THEN 'filled' ELSE 'empty' END AS source FROM f
"""


def sensor_grid_repair(spark: SparkSession, base: str, step_minutes: int = 10, limit: int | None = 3,
                       direction: str = "forward", area: str | None = None) -> DataFrame:
    """Each sensor's readings as means on a regular time grid, with short outages interpolated.

    At most ``limit`` bins after a read bin are filled (or before one, or either, by
    ``direction``), and only between read bins or only beyond them if ``area`` says so.
    """
    return regular_grid(_readings(spark, base), "sensor_id", "reading_time", "reading_value",
                        step_minutes * 60 * US_PER_SECOND, limit, direction, area)


# ---------------------------------------------------------------- statistics

AUTOCORRELATION_K = 24

AUTOCORRELATION_SQL = f"""
WITH r AS (SELECT sensor_id, reading_time, reading_id, reading_value AS x FROM {DEDUPED}
           WHERE reading_value IS NOT NULL AND NOT isnan(reading_value)),
s AS (SELECT sensor_id, AVG(x) AS m, COUNT(*) AS n FROM r GROUP BY sensor_id),
c AS (SELECT r.sensor_id, r.x - s.m AS d, s.n,
        ROW_NUMBER() OVER (PARTITION BY r.sensor_id ORDER BY reading_time, reading_id) AS i
      FROM r JOIN s ON r.sensor_id = s.sensor_id),
c0 AS (SELECT sensor_id, SUM(d * d) AS c0, MAX(n) AS n FROM c GROUP BY sensor_id),
lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(1, {AUTOCORRELATION_K + 1})),
prods AS (SELECT a.sensor_id, l.lag, SUM(a.d * b.d) AS num
          FROM c a JOIN lags l ON TRUE JOIN c b ON a.sensor_id = b.sensor_id AND b.i = a.i + l.lag GROUP BY ALL)
SELECT c0.sensor_id, l.lag, CASE WHEN c0.c0 = 0 THEN NULL ELSE COALESCE(p.num, 0) / c0.c0 END AS r
FROM c0 JOIN lags l ON l.lag < c0.n LEFT JOIN prods p ON p.sensor_id = c0.sensor_id AND p.lag = l.lag
"""


def autocorrelation(spark: SparkSession, base: str, k: int = AUTOCORRELATION_K) -> DataFrame:
    """Autocorrelation of each sensor's readings at lags 1..k (centred products over the total sum of squares).

    One ordered pass per sensor computes the k lead values of each row; the products then
    sum in an ordinary aggregate.
    """
    r = _readings(spark, base).where(F.col("reading_value").isNotNull())
    s = r.groupBy("sensor_id").agg(F.avg("reading_value").alias("_m"), F.count(F.lit(1)).alias("_n"))
    c = r.join(s, "sensor_id").withColumn("_d", F.col("reading_value") - F.col("_m"))
    w = ordered("sensor_id", ORDER)
    leads = [F.lead("_d", lag).over(w) for lag in range(1, k + 1)]
    prods = c.select("sensor_id", "_n", "_d", *[(F.col("_d") * ld).alias(f"_p{i + 1}") for i, ld in enumerate(leads)])
    sums = prods.groupBy("sensor_id").agg(F.max("_n").alias("_n"), F.sum(F.col("_d") * F.col("_d")).alias("_c0"),
                                          *[F.coalesce(F.sum(f"_p{lag}"), F.lit(0.0)).alias(f"_p{lag}")
                                            for lag in range(1, k + 1)])
    long = sums.select("sensor_id", "_n", "_c0", F.posexplode(F.array(*[F.col(f"_p{lag}") for lag in range(1, k + 1)]))
                       .alias("_pos", "_num"))
    return long.select("sensor_id", (F.col("_pos") + 1).cast("int").alias("lag"),
                       F.when(F.col("_c0") != 0, F.col("_num") / F.col("_c0")).alias("r"), "_n") \
               .where(F.col("lag") < F.col("_n")).drop("_n")


BIN_STAT_ON_ROWS_SQL = f"""
WITH r AS (SELECT reading_id, sensor_id, date_trunc('hour', reading_time) AS bin_start, {VALUE} AS v FROM {DEDUPED}),
b AS (SELECT sensor_id, bin_start, AVG(v) AS bin_mean FROM r GROUP BY ALL)
SELECT reading_id, r.sensor_id, r.bin_start, bin_mean, v - bin_mean AS deviation
FROM r JOIN b ON r.sensor_id = b.sensor_id AND r.bin_start = b.bin_start
"""


def bin_stat_on_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with the mean of its sensor's hourly bin and its deviation from it."""
    r = _readings(spark, base).withColumn("bin_start", F.date_trunc("hour", "reading_time"))
    b = r.groupBy("sensor_id", "bin_start").agg(F.avg("reading_value").alias("bin_mean"))
    j = r.join(b, ["sensor_id", "bin_start"])
    return j.select("reading_id", "sensor_id", "bin_start", "bin_mean",
                    (F.col("reading_value") - F.col("bin_mean")).alias("deviation"))


EXPANDING_STATS_SQL = f"""
WITH r AS (SELECT reading_id, sensor_id, reading_time, {VALUE} AS v FROM {DEDUPED})
SELECT reading_id, sensor_id, reading_time, COUNT(v) OVER w AS n_so_far,
  CASE WHEN COUNT(v) OVER w >= 1 THEN AVG(v) OVER w END AS mean_so_far,
  CASE WHEN COUNT(v) OVER w >= 1 THEN STDDEV_SAMP(v) OVER w END AS std_so_far
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_time, reading_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def expanding_stats(spark: SparkSession, base: str, min_periods: int = 1) -> DataFrame:
    """Per sensor, count, mean and standard deviation of all readings so far."""
    r = _readings(spark, base)
    w = ordered("sensor_id", ORDER).rowsBetween(UNBOUNDED, 0)
    n = F.count("reading_value").over(w)
    ok = n >= min_periods
    return r.select("reading_id", "sensor_id", "reading_time", n.alias("n_so_far"),
                    F.when(ok, F.avg("reading_value").over(w)).alias("mean_so_far"),
                    F.when(ok, F.stddev_samp("reading_value").over(w)).alias("std_so_far"))


ROLLING_MEDIAN_SQL = f"""
WITH r AS (SELECT reading_id, sensor_id, reading_time, {VALUE} AS v FROM {DEDUPED})
SELECT reading_id, sensor_id, CASE WHEN COUNT(v) OVER w >= 9 THEN MEDIAN(v) OVER w END AS roll_median
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_time, reading_id ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)
"""


def rolling_median(spark: SparkSession, base: str, n: int = 9, min_periods: int | None = None) -> DataFrame:
    """Per sensor, moving median over the last ``n`` readings (mean of the middle two for even counts)."""
    min_periods = n if min_periods is None else min_periods
    r = _readings(spark, base)
    w = ordered("sensor_id", ORDER).rowsBetween(-(n - 1), 0)
    med = F.percentile("reading_value", F.lit(0.5)).over(w)
    return r.select("reading_id", "sensor_id",
                    F.when(F.count("reading_value").over(w) >= min_periods, med).alias("roll_median"))


def rolling_mean_abs_dev(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Per sensor, moving mean absolute deviation over the last ``n`` readings, a user-defined window function.

    The frame's values are gathered as a bounded list (n items) and reduced with
    higher-order functions, so the user function runs inside generated JVM code.
    """
    r = _readings(spark, base)
    w = ordered("sensor_id", ORDER).rowsBetween(-(n - 1), 0)
    vals = F.collect_list("reading_value").over(w)
    full = F.count("reading_value").over(w) == n
    staged = r.withColumn("_vals", vals).withColumn("_full", full)
    mean = F.aggregate("_vals", F.lit(0.0), lambda a, x: a + x) / F.size("_vals")
    staged = staged.withColumn("_m", mean)
    # The frame mean travels in the fold's state so the step reads only its arguments.
    dev = F.aggregate("_vals", F.struct(F.col("_m").alias("m"), F.lit(0.0).alias("s")),
                      lambda acc, x: F.struct(acc["m"].alias("m"), (acc["s"] + F.abs(x - acc["m"])).alias("s")))
    mad = dev["s"] / F.size("_vals")
    return staged.select("reading_id", "sensor_id", F.when(F.col("_full"), mad).alias("mad"))


def _weighted_sql(kind: str, n: int) -> str:
    ws = weighted_window(kind, n)
    terms = " + ".join(f"{w!r} * LAG(v, {n - 1 - j}) OVER w" for j, w in enumerate(ws))
    return f"""
WITH r AS (SELECT reading_id, sensor_id, reading_time, {VALUE} AS v FROM {DEDUPED})
SELECT reading_id, sensor_id,
  CASE WHEN COUNT(v) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) = {n} THEN ({terms}) / {sum(ws)!r} END
    AS weighted_mean
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_time, reading_id)
"""


ROLLING_WINDOW_WEIGHTS_SQL = _weighted_sql("triang", 5)


def rolling_window_weights(spark: SparkSession, base: str, win_type: str = "triang", n: int = 5) -> DataFrame:
    """Moving mean over the last ``n`` readings weighted by a named window shape."""
    r = _readings(spark, base)
    return r.select("reading_id", "sensor_id",
                    rolling_weighted_mean("reading_value", "sensor_id", ORDER, win_type, n).alias("weighted_mean"))


GROUP_FIRST_LAST_SQL = f"""
WITH r AS (SELECT sensor_id, reading_time, reading_id, {VALUE} AS v FROM {DEDUPED})
SELECT s.sensor_id, f.first_value, f.first_time, f.last_value, f.last_time
FROM (SELECT DISTINCT sensor_id FROM r) s LEFT JOIN (
  SELECT sensor_id, arg_min(v, (reading_time, reading_id)) AS first_value, MIN(reading_time) AS first_time,
         arg_max(v, (reading_time, reading_id)) AS last_value, MAX(reading_time) AS last_time
  FROM r WHERE v IS NOT NULL GROUP BY sensor_id) f ON s.sensor_id = f.sensor_id
"""


def group_first_last(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the first and last non-null reading in time order, with their times."""
    r = _readings(spark, base)
    fl = first_last_per_group(r, "sensor_id", "reading_time", "reading_value", "reading_id")
    sensors = r.select("sensor_id").distinct()
    j = sensors.join(fl, "sensor_id", "left")
    return j.select("sensor_id", F.col("first.v").alias("first_value"), F.col("first.t").alias("first_time"),
                    F.col("last.v").alias("last_value"), F.col("last.t").alias("last_time"))


# ---------------------------------------------------------------- binning and reshaping

RESAMPLE_FIXED_BINS_SQL = f"""
WITH r AS (SELECT sensor_id, date_trunc('hour', reading_time) AS b, {VALUE} AS v FROM {DEDUPED}),
span AS (SELECT sensor_id, MIN(b) AS lo, MAX(b) AS hi FROM r GROUP BY sensor_id),
grid AS (SELECT sensor_id, g AS bin_start FROM span, generate_series(lo, hi, INTERVAL 1 HOUR) t(g)),
agg AS (SELECT sensor_id, b, COUNT(v) AS n, AVG(v) AS m, MIN(v) AS lo, MAX(v) AS hi FROM r GROUP BY ALL)
SELECT g.sensor_id, g.bin_start, COALESCE(a.n, 0) AS n_readings, a.m AS mean_value, a.lo AS min_value, a.hi AS max_value
FROM grid g LEFT JOIN agg a ON a.sensor_id = g.sensor_id AND a.b = g.bin_start
"""

UNITS_US = {"s": US_PER_SECOND, "min": 60 * US_PER_SECOND, "h": US_PER_HOUR, "D": 24 * US_PER_HOUR}


def resample_fixed_bins(spark: SparkSession, base: str, every: int = 1, unit: str = "h") -> DataFrame:
    """Aggregate each sensor's readings in fixed, left-closed bins, empty bins included.

    Bins are ``every`` units wide, anchored at the sensor's first reading floored to the
    unit. Counts are one map-side combined aggregate; each sensor's bin spine (first to
    last bin) is generated per sensor and left-joined to it.
    """
    unit_us = UNITS_US[unit]
    step = every * unit_us
    r = _readings(spark, base, ("reading_id", "sensor_id", "reading_time", "reading_value"))
    us = to_micros("reading_time")
    first = r.groupBy("sensor_id").agg(F.min(us).alias("_first"))
    r = r.join(first, "sensor_id").withColumn(
        "_origin", F.floor(F.col("_first") / F.lit(unit_us)).cast("long") * F.lit(unit_us))
    r = r.withColumn("_bin", F.floor((us - F.col("_origin")) / F.lit(step)).cast("long"))
    agg = r.groupBy("sensor_id", "_origin", "_bin").agg(
        F.count("reading_value").alias("n_readings"), F.avg("reading_value").alias("mean_value"),
        F.min("reading_value").alias("min_value"), F.max("reading_value").alias("max_value"))
    span = agg.groupBy("sensor_id", "_origin").agg(F.min("_bin").alias("_lo"), F.max("_bin").alias("_hi"))
    grid = span.select("sensor_id", "_origin", F.explode(F.sequence("_lo", "_hi")).alias("_bin"))
    j = grid.join(agg, ["sensor_id", "_origin", "_bin"], "left")
    return j.select("sensor_id", from_micros(F.col("_origin") + F.col("_bin") * F.lit(step)).alias("bin_start"),
                    F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
                    "mean_value", "min_value", "max_value")


PROPERTIES = ["flow", "pressure", "temperature"]

TIDY_SENSOR_PROPERTIES_SQL = f"""
WITH r AS (SELECT site, date_trunc('hour', reading_time) AS hour, property, {VALUE} AS v FROM {DEDUPED})
SELECT site, hour, AVG(CASE WHEN property = 'flow' THEN v END) AS flow,
       AVG(CASE WHEN property = 'pressure' THEN v END) AS pressure,
       AVG(CASE WHEN property = 'temperature' THEN v END) AS temperature
FROM r GROUP BY site, hour
"""


def tidy_sensor_properties(spark: SparkSession, base: str) -> DataFrame:
    """One row per site and hour, one mean column per measured property (a known domain)."""
    r = _readings(spark, base, ("reading_id", "site", "property", "reading_time", "reading_value"))
    hour = F.date_trunc("hour", "reading_time").alias("hour")
    return r.groupBy("site", hour).agg(
        *[F.avg(F.when(F.col("property") == p, F.col("reading_value"))).alias(p) for p in PROPERTIES])


# ---------------------------------------------------------------- key checks

def _decreasing_steps(df: DataFrame, series: list[str], time_col: str) -> DataFrame:
    """Count steps where the time decreases from one row to the next of the same series, in stored order.

    Rows keep their file and row index; steps inside a file come from a window over
    (series, file), and steps across files compare each file's first row with the last
    row of the previous file holding that series (a small per-file table).
    """
    staged = df.select(*series, time_col, F.col("_metadata.file_path").alias("_f"),
                       F.col("_metadata.row_index").alias("_ri"))
    w = Window.partitionBy(*series, "_f").orderBy("_ri")
    inner = staged.select(*series, (F.col(time_col) < F.lag(time_col).over(w)).alias("_dec"))
    inner_count = inner.agg(F.count(F.when(F.col("_dec"), 1)).alias("n")).select("n")
    ends = staged.groupBy(*series, "_f").agg(F.min_by(time_col, "_ri").alias("_first"),
                                              F.max_by(time_col, "_ri").alias("_last"))
    wf = Window.partitionBy(*series).orderBy("_f")
    cross = ends.select((F.col("_first") < F.lag("_last").over(wf)).alias("_dec"))
    cross_count = cross.agg(F.count(F.when(F.col("_dec"), 1)).alias("n")).select("n")
    return inner_count.unionByName(cross_count).agg(F.sum("n").alias("n"))


def key_checks(spark: SparkSession, base: str) -> DataFrame:
    """Whether each table's first column is unique, rows are unique, and series times never decrease.

    n_violations counts extra occurrences of repeated keys, extra copies of repeated rows,
    or decreasing steps in stored order.
    """
    specs = [("flights", [], "sched_dep"), ("quotes", ["ticker"], "quote_time"), ("readings", ["sensor_id"], "reading_time")]
    parts = []
    for name, series, tcol in specs:
        df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
        key = df.columns[0]
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"),
                        F.count(F.when(F.col(key).isNull(), 1)).alias("nullkeys"))
        distinct_rows = df.dropDuplicates().agg(F.count(F.lit(1)).alias("drows"))
        dec = _decreasing_steps(df, series, tcol)
        row = counts.crossJoin(distinct_rows).crossJoin(dec)
        parts.append(row.select(F.lit(name).alias("table_name"), F.lit("key_unique").alias("check"),
                                (F.col("rows") - F.col("keys") - F.greatest(F.col("nullkeys") - 1, F.lit(0)))
                                .alias("n_violations")))
        parts.append(row.select(F.lit(name).alias("table_name"), F.lit("rows_unique").alias("check"),
                                (F.col("rows") - F.col("drows")).alias("n_violations")))
        parts.append(row.select(F.lit(name).alias("table_name"), F.lit("times_monotonic").alias("check"),
                                F.col("n").alias("n_violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check", (F.col("n_violations") == 0).alias("passed"),
                      F.col("n_violations").cast("long").alias("n_violations"))
