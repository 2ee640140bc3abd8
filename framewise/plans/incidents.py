"""Jobs over the city police incident log: calendar fields, durations, bins, shares and rates."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.functions.datetimes import (US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, US_PER_SECOND, day_name,
                                           from_micros, iso_duration, month_name, to_micros)
from framewise.functions.offsets import add_business_days, add_business_hours, anchor_pair, weekday_date
from framewise.operators.windows import UNBOUNDED
from framewise.session import new_work_dir
from framewise.sources.tables import read_distinct, read_table

DEDUPED = "(SELECT DISTINCT * FROM incidents)"


def _category():
    """Offense category trimmed and lower-cased, so case and spacing variants group together."""
    return F.lower(F.trim(F.col("offense_category_id")))


# ---------------------------------------------------------------- selection

def partial_date_range(text: str) -> tuple[dt.datetime, dt.datetime]:
    """The half-open range covered by a partial date: 'YYYY', 'YYYY-MM', 'YYYY-MM-DD' or 'YYYY-MM-DD HH'."""
    text = text.strip()
    if len(text) == 4:
        y = int(text)
        return dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)
    if len(text) == 7:
        y, m = int(text[:4]), int(text[5:7])
        return dt.datetime(y, m, 1), dt.datetime(y + (m == 12), m % 12 + 1, 1)
    if len(text) == 10:
        d = dt.datetime.strptime(text, "%Y-%m-%d")
        return d, d + dt.timedelta(days=1)
    if len(text) == 13:
        d = dt.datetime.strptime(text, "%Y-%m-%d %H")
        return d, d + dt.timedelta(hours=1)
    raise ValueError(f"unsupported partial date {text!r}")


def _ntz(d: dt.datetime):
    return F.lit(d.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


TIME_SLICE_SELECT_SQL = """
SELECT incident_id, reported_date, district_id FROM incidents
WHERE reported_date >= TIMESTAMP '2016-01-01' AND reported_date < TIMESTAMP '2017-01-01'
"""


def time_slice_select(spark: SparkSession, base: str, start: str = "2016", end: str = "2016",
                      first_days: float | None = None) -> DataFrame:
    """Incidents reported within whole partial-date periods, optionally only in each district's opening span.

    The period bounds are literals, so the range filter reaches the Parquet scan. With
    ``first_days`` only rows within that many days after their district's earliest report
    are kept (a per-district minimum joined back).
    """
    lo, _ = partial_date_range(start)
    _, hi = partial_date_range(end)
    inc = read_table(spark, base, "incidents", ["incident_id", "reported_date", "district_id"])
    if first_days is not None:
        firsts = inc.groupBy("district_id").agg(F.min("reported_date").alias("_first"))
        inc = inc.join(firsts, "district_id").where(
            to_micros("reported_date") - to_micros("_first") <= F.lit(int(first_days * US_PER_DAY)))
    return (inc.where((F.col("reported_date") >= _ntz(lo)) & (F.col("reported_date") < _ntz(hi)))
               .select("incident_id", "reported_date", "district_id"))


# ---------------------------------------------------------------- fields and durations

DATE_FIELDS_SQL = """
SELECT incident_id, reported_date, CAST(year(reported_date) AS INT) AS year, CAST(quarter(reported_date) AS INT) AS quarter,
  CAST(month(reported_date) AS INT) AS month, CAST(day(reported_date) AS INT) AS day, CAST(hour(reported_date) AS INT) AS hour,
  CAST(minute(reported_date) AS INT) AS minute, CAST(isodow(reported_date) - 1 AS INT) AS dayofweek,
  CAST(dayofyear(reported_date) AS INT) AS dayofyear, CAST(day(last_day(reported_date)) AS INT) AS days_in_month,
  CAST(isoyear(reported_date) AS INT) AS iso_year, CAST(week(reported_date) AS INT) AS iso_week,
  day(reported_date) = 1 AS is_month_start, CAST(reported_date AS DATE) = last_day(reported_date) AS is_month_end,
  CAST(reported_date AS DATE) = last_day(reported_date) AND month(reported_date) IN (3, 6, 9, 12) AS is_quarter_end,
  month(reported_date) = 1 AND day(reported_date) = 1 AS is_year_start,
  (year(reported_date) % 4 = 0 AND year(reported_date) % 100 <> 0) OR year(reported_date) % 400 = 0 AS is_leap_year,
  dayname(reported_date) AS day_name, monthname(reported_date) AS month_name,
  CAST(date_trunc('month', reported_date) AS DATE) AS period_month
FROM incidents
"""


def date_fields(spark: SparkSession, base: str) -> DataFrame:
    """Calendar and clock fields, period flags, names and ISO week of each report time."""
    inc = read_table(spark, base, "incidents", ["incident_id", "reported_date"])
    t = F.col("reported_date")
    d = F.to_date(t)
    y = F.year(t)
    month_end = d == F.last_day(d)
    return inc.select(
        "incident_id", "reported_date", y.alias("year"), F.quarter(t).alias("quarter"), F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"), F.hour(t).alias("hour"), F.minute(t).alias("minute"),
        F.weekday(t).alias("dayofweek"), F.dayofyear(t).alias("dayofyear"),
        F.dayofmonth(F.last_day(d)).alias("days_in_month"),
        F.date_part(F.lit("YEAROFWEEK"), t).cast("int").alias("iso_year"), F.weekofyear(t).alias("iso_week"),
        (F.dayofmonth(t) == 1).alias("is_month_start"), month_end.alias("is_month_end"),
        (month_end & F.month(t).isin(3, 6, 9, 12)).alias("is_quarter_end"),
        ((F.month(t) == 1) & (F.dayofmonth(t) == 1)).alias("is_year_start"),
        (((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)).alias("is_leap_year"),
        day_name(t).alias("day_name"), month_name(t).alias("month_name"),
        F.trunc(d, "month").alias("period_month"))


DURATION_FIELDS_SQL = """
WITH d AS (SELECT incident_id, epoch_us(reported_date) - epoch_us(first_occurrence_date) AS us FROM incidents)
SELECT incident_id, us // 86400000000 AS days, CAST((us % 86400000000) // 3600000000 AS INT) AS hours,
  CAST((us % 3600000000) // 60000000 AS INT) AS minutes, CAST((us % 60000000) // 1000000 AS INT) AS seconds,
  us / 1e6 AS total_seconds,
  'P' || (us // 86400000000) || 'DT' || ((us % 86400000000) // 3600000000) || 'H' || ((us % 3600000000) // 60000000)
      || 'M' || ((us % 60000000) // 1000000) || 'S' AS iso,
  CAST(FLOOR(us / 1e6 / 3600) * 3600 AS BIGINT) AS delay_floor_hour
FROM d
"""


def duration_fields(spark: SparkSession, base: str) -> DataFrame:
    """Time from occurrence to report: components, total seconds, ISO-8601 text and hour floor."""
    inc = read_table(spark, base, "incidents", ["incident_id", "first_occurrence_date", "reported_date"])
    us = to_micros("reported_date") - to_micros("first_occurrence_date")
    staged = inc.select("incident_id", us.alias("_us"))
    u = F.col("_us")
    days = F.floor(u / F.lit(US_PER_DAY)).cast("long")
    rest = u - days * F.lit(US_PER_DAY)
    return staged.select(
        "incident_id", days.alias("days"),
        F.floor(rest / F.lit(US_PER_HOUR)).cast("int").alias("hours"),
        F.floor(F.pmod(rest, F.lit(US_PER_HOUR)) / F.lit(US_PER_MINUTE)).cast("int").alias("minutes"),
        F.floor(F.pmod(rest, F.lit(US_PER_MINUTE)) / F.lit(US_PER_SECOND)).cast("int").alias("seconds"),
        (u / F.lit(float(US_PER_SECOND))).alias("total_seconds"),
        iso_duration(u).alias("iso"),
        (F.floor(u / F.lit(US_PER_HOUR)) * 3600).cast("long").alias("delay_floor_hour"))


def business_hour_offset(spark: SparkSession, base: str, n: float = 2, start: str = "09:00",
                         end: str = "17:00") -> DataFrame:
    """Each report time plus ``n`` working hours within a daily working window on weekdays."""
    inc = read_table(spark, base, "incidents", ["incident_id", "reported_date"])
    return inc.select("incident_id", "reported_date", add_business_hours("reported_date", n, start, end).alias("due"))


# ---------------------------------------------------------------- bins and spines

def _calendar_label(freq: str, t) -> "F.Column":
    """Label date of the calendar bin holding timestamp ``t``.

    End-anchored bins close on the right and carry their last day; start-anchored bins close
    on the left and carry their first day. Day granularity makes a right-closed bin hold its
    whole last day.
    """
    d = F.to_date(t)
    floor_index, anchor = anchor_pair(freq)
    k = floor_index(d)
    if freq.upper() in ("MS", "QS", "AS", "YS", "BMS", "QS-JAN", "AS-JAN"):
        return anchor(k)
    # End anchors: the first anchor on or after the date.
    return F.when(anchor(k) == d, d).otherwise(anchor(k + 1))


RESAMPLE_CALENDAR_BINS_SQL = """
WITH r AS (SELECT last_day(reported_date) AS bin_label, is_crime FROM (SELECT DISTINCT * FROM incidents)),
span AS (SELECT MIN(bin_label) AS lo, MAX(bin_label) AS hi FROM r),
g AS (SELECT last_day(CAST(m AS DATE)) AS bin_label
      FROM span, generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) t(m)),
c AS (SELECT bin_label, COUNT(*) AS n, SUM(is_crime) AS nc FROM r GROUP BY ALL)
SELECT g.bin_label, COALESCE(c.n, 0) AS n_incidents, COALESCE(c.nc, 0) AS n_crime
FROM g LEFT JOIN c ON c.bin_label = g.bin_label
"""


def resample_calendar_bins(spark: SparkSession, base: str, freq: str = "M") -> DataFrame:
    """Incidents per anchored calendar bin (week, month, quarter, year or business month), empty bins 0.

    Counting is a map-side combined aggregate on the bin label; the spine of labels between
    the first and last bin is generated from the anchor numbering, one row per bin.
    """
    inc = read_distinct(spark, base, "incidents", ["reported_date", "is_crime"])
    label = _calendar_label(freq, F.col("reported_date"))
    counts = inc.groupBy(label.alias("bin_label")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("is_crime").cast("long").alias("_c"))
    floor_index, anchor = anchor_pair(freq)
    span = counts.agg(F.min(floor_index(F.col("bin_label"))).alias("_lo"),
                      F.max(floor_index(F.col("bin_label"))).alias("_hi"))
    spine = span.select(F.explode(F.sequence("_lo", "_hi")).alias("_k")).select(anchor(F.col("_k")).alias("bin_label"))
    j = spine.join(counts, "bin_label", "left")
    return j.select("bin_label", F.coalesce("_n", F.lit(0)).cast("long").alias("n_incidents"),
                    F.coalesce("_c", F.lit(0)).cast("long").alias("n_crime"))


RESAMPLE_GROUPED_BINS_SQL = """
WITH r AS (SELECT last_day(reported_date) AS month_end, lower(trim(offense_category_id)) AS category
           FROM (SELECT DISTINCT * FROM incidents)),
span AS (SELECT MIN(month_end) AS lo, MAX(month_end) AS hi FROM r),
months AS (SELECT last_day(CAST(m AS DATE)) AS month_end
           FROM span, generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) t(m)),
cats AS (SELECT DISTINCT category FROM r),
c AS (SELECT month_end, category, COUNT(*) AS n FROM r GROUP BY ALL)
SELECT m.month_end, k.category, COALESCE(c.n, 0) AS n_incidents
FROM months m CROSS JOIN cats k LEFT JOIN c ON c.month_end = m.month_end AND c.category = k.category
"""


def resample_grouped_bins(spark: SparkSession, base: str, sparse: bool = False) -> DataFrame:
    """Monthly incident counts crossed with category: only non-empty cells, or the full month × category grid."""
    inc = read_distinct(spark, base, "incidents", ["reported_date", "offense_category_id"])
    counts = (inc.select(F.last_day(F.to_date("reported_date")).alias("month_end"), _category().alias("category"))
                 .groupBy("month_end", "category").agg(F.count(F.lit(1)).alias("n_incidents")))
    if sparse:
        return counts
    grid = _month_category_grid(counts, "month_end")
    j = grid.join(counts, ["month_end", "category"], "left")
    return j.select("month_end", "category", F.coalesce("n_incidents", F.lit(0)).cast("long").alias("n_incidents"))


def _month_category_grid(counts: DataFrame, month_col: str, end_label: bool = True) -> DataFrame:
    """Every month from the first to the last present, times every category present (both small)."""
    span = counts.agg(F.min(month_col).alias("_lo"), F.max(month_col).alias("_hi"))
    months = span.select(F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"),
                                              F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    months = months.select((F.last_day("_m") if end_label else F.col("_m")).alias(month_col))
    cats = counts.select("category").distinct()
    return months.crossJoin(cats)


CATEGORY_CUMULATIVE_SHARE_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', reported_date) AS DATE) AS month, lower(trim(offense_category_id)) AS category
           FROM (SELECT DISTINCT * FROM incidents)),
span AS (SELECT MIN(month) AS lo, MAX(month) AS hi FROM r),
months AS (SELECT CAST(m AS DATE) AS month FROM span, generate_series(lo, hi, INTERVAL 1 MONTH) t(m)),
cats AS (SELECT DISTINCT category FROM r),
c AS (SELECT month, category, COUNT(*) AS n FROM r GROUP BY ALL),
g AS (SELECT m.month, k.category, COALESCE(c.n, 0) AS n FROM months m CROSS JOIN cats k
      LEFT JOIN c ON c.month = m.month AND c.category = k.category),
cum AS (SELECT *, SUM(n) OVER (PARTITION BY category ORDER BY month) AS cum_n FROM g)
SELECT month, category, n, cum_n, cum_n / SUM(cum_n) OVER (PARTITION BY month) AS cum_share FROM cum
"""


def category_cumulative_share(spark: SparkSession, base: str) -> DataFrame:
    """Each category's share of the running total of incidents, month by month over the full grid.

    All windows run over the (month × category) count table, which is small.
    """
    inc = read_distinct(spark, base, "incidents", ["reported_date", "offense_category_id"])
    counts = (inc.select(F.trunc(F.to_date("reported_date"), "month").alias("month"), _category().alias("category"))
                 .groupBy("month", "category").agg(F.count(F.lit(1)).alias("_n")))
    grid = _month_category_grid(counts, "month", end_label=False)
    g = grid.join(counts, ["month", "category"], "left").withColumn("n", F.coalesce("_n", F.lit(0)).cast("long"))
    g = g.withColumn("cum_n", F.sum("n").over(Window.partitionBy("category").orderBy("month")
                                              .rowsBetween(UNBOUNDED, 0)).cast("long"))
    share = F.col("cum_n") / F.sum("cum_n").over(Window.partitionBy("month"))
    return g.select("month", "category", "n", "cum_n", share.alias("cum_share"))


LAST_TIME_LOWER_SQL = """
WITH c AS (SELECT lower(trim(offense_category_id)) AS category, CAST(date_trunc('month', reported_date) AS DATE) AS month,
                  COUNT(*) AS n FROM (SELECT DISTINCT * FROM incidents) GROUP BY ALL),
cur AS (SELECT category, month AS current_month, n AS current_total, CAST(FLOOR(0.8 * n) AS BIGINT) AS goal
        FROM c WHERE month = (SELECT MAX(month) FROM c)),
m AS (SELECT cur.category, arg_max(c.month, (c.n, c.month)) AS last_month, MAX(c.n) AS last_total
      FROM cur JOIN c ON c.category = cur.category AND c.n <= cur.goal GROUP BY cur.category)
SELECT cur.category, cur.current_month, cur.current_total, cur.goal, m.last_month, m.last_total
FROM cur LEFT JOIN m ON m.category = cur.category
"""


def last_time_lower(spark: SparkSession, base: str, share: float = 0.8) -> DataFrame:
    """For each category, the month whose count is the largest at or below a share of the latest month's.

    The match is an as-of on the count rather than on time: over the small (category,
    month) count table, keep months at or below the goal and take the largest count (ties
    to the latest month) with ``max_by``.
    """
    inc = read_distinct(spark, base, "incidents", ["reported_date", "offense_category_id"])
    c = (inc.select(_category().alias("category"), F.trunc(F.to_date("reported_date"), "month").alias("month"))
            .groupBy("category", "month").agg(F.count(F.lit(1)).alias("n")))
    last = c.agg(F.max("month").alias("_lm"))
    cur = (c.crossJoin(F.broadcast(last)).where(F.col("month") == F.col("_lm"))
            .select("category", F.col("month").alias("current_month"), F.col("n").alias("current_total"),
                    F.floor(F.lit(share) * F.col("n")).cast("long").alias("goal")))
    cand = c.join(cur, "category").where(F.col("n") <= F.col("goal"))
    best = cand.groupBy("category").agg(F.max_by(F.struct("month", "n"), F.struct("n", "month")).alias("_b"))
    j = cur.join(best, "category", "left")
    return j.select("category", "current_month", "current_total", "goal",
                    F.col("_b.month").alias("last_month"), F.col("_b.n").alias("last_total"))


def _last_year_coverage(r: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One-row tables of the last year (_ly) and the usual share of a year that its days make up (_factor), from rows (year, doy)."""
    per_year_day = r.groupBy("year", "doy").agg(F.count(F.lit(1)).alias("_c"))
    last = per_year_day.agg(F.max("year").alias("_ly"))
    d = per_year_day.join(F.broadcast(last), F.col("year") == F.col("_ly")).agg(F.max("doy").alias("_d"))
    shares = (per_year_day.crossJoin(F.broadcast(last)).crossJoin(F.broadcast(d)).where(F.col("year") < F.col("_ly"))
              .groupBy("year").agg((F.sum(F.when(F.col("doy") <= F.col("_d"), F.col("_c")).otherwise(0))
                                    / F.sum("_c")).alias("_s")))
    factor = shares.agg(F.round(F.median("_s"), 3).alias("_factor"))
    return last, factor


INCIDENT_YEAR_WEEKDAY_COUNTS_SQL = """
WITH r AS (SELECT year(reported_date) AS year, dayname(reported_date) AS weekday, dayofyear(reported_date) AS doy
           FROM (SELECT DISTINCT * FROM incidents)),
l AS (SELECT MAX(year) AS ly FROM r),
dd AS (SELECT MAX(doy) AS d FROM r, l WHERE year = ly),
shares AS (SELECT year, AVG(CASE WHEN doy <= d THEN 1.0 ELSE 0.0 END) AS s FROM r, l, dd WHERE year < ly GROUP BY year),
f AS (SELECT ROUND(MEDIAN(s), 3) AS factor FROM shares)
SELECT CAST(year AS INT) AS year, weekday, COUNT(*) AS n,
  CASE WHEN year = (SELECT ly FROM l) THEN CAST(FLOOR(COUNT(*) / (SELECT factor FROM f)) AS BIGINT) ELSE COUNT(*) END AS n_adjusted
FROM r GROUP BY year, weekday
"""


def incident_year_weekday_counts(spark: SparkSession, base: str, category: str | None = None) -> DataFrame:
    """Incidents per reported year and weekday, the final partial year scaled by a coverage factor.

    The factor is the median, over earlier years, of the share of each year's incidents that
    fall on or before the latest day of year reported in the last year. Everything after the
    first aggregate runs over a table with one row per year.
    """
    inc = read_distinct(spark, base, "incidents", ["reported_date", "offense_category_id"])
    if category is not None:
        inc = inc.where(_category() == F.lit(category))
    r = inc.select(F.year("reported_date").alias("year"), day_name("reported_date").alias("weekday"),
                   F.dayofyear("reported_date").alias("doy"))
    last, factor = _last_year_coverage(r)
    counts = r.groupBy("year", "weekday").agg(F.count(F.lit(1)).alias("n"))
    j = counts.crossJoin(F.broadcast(last)).crossJoin(F.broadcast(factor))
    adj = F.when(F.col("year") == F.col("_ly"), F.floor(F.col("n") / F.col("_factor")).cast("long")).otherwise(F.col("n"))
    return j.select("year", "weekday", "n", adj.alias("n_adjusted"))


# ---------------------------------------------------------------- reshaping and frequencies

def unstack_keys(spark: SparkSession, base: str, fill_value: int | None = None) -> DataFrame:
    """Counts per reported year with one column per category (sorted, '-' written as '_')."""
    inc = read_distinct(spark, base, "incidents", ["reported_date", "offense_category_id"])
    c = inc.select(F.year("reported_date").alias("year"), _category().alias("category"))
    cats = [r[0] for r in c.select("category").distinct().orderBy("category").collect()]
    aggs = []
    for cat in cats:
        n = F.count(F.when(F.col("category") == F.lit(cat), 1))
        cell = F.when(n > 0, n) if fill_value is None else F.when(n > 0, n).otherwise(F.lit(fill_value))
        aggs.append(cell.cast("long").alias(cat.replace("-", "_")))
    return c.groupBy("year").agg(*aggs)


VALUE_FREQUENCIES_SQL = """
WITH r AS (SELECT district_id, offense_type_id AS value FROM (SELECT DISTINCT * FROM incidents) WHERE offense_type_id IS NOT NULL),
c AS (SELECT district_id, value, COUNT(*) AS n FROM r GROUP BY ALL)
SELECT district_id, value, n, n / SUM(n) OVER (PARTITION BY district_id) AS share FROM c
"""


def value_frequencies(spark: SparkSession, base: str, dropna: bool = True) -> DataFrame:
    """Frequency and share of each offense type within each district."""
    inc = read_distinct(spark, base, "incidents", ["district_id", "offense_type_id"]) \
        .select("district_id", F.col("offense_type_id").alias("value"))
    if dropna:
        inc = inc.where(F.col("value").isNotNull())
    c = inc.groupBy("district_id", "value").agg(F.count(F.lit(1)).alias("n"))
    return c.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("district_id")))


# ---------------------------------------------------------------- geometry and intervals

HEXBIN_COUNTS_SQL = """
WITH p AS (SELECT geo_lon AS x, geo_lat AS y FROM (SELECT DISTINCT * FROM incidents)
           WHERE geo_lon IS NOT NULL AND geo_lat IS NOT NULL),
b AS (SELECT MIN(x) AS x0, MAX(x) AS x1, MIN(y) AS y0 FROM p),
s AS (SELECT x0, y0, (x1 - x0) / 30 AS sx, (x1 - x0) / 30 * sqrt(3) AS sy FROM b),
c AS (SELECT x0 + ROUND((x - x0) / sx) * sx AS ax, y0 + ROUND((y - y0) / sy) * sy AS ay,
             x0 + (FLOOR((x - x0) / sx) + 0.5) * sx AS bx, y0 + (FLOOR((y - y0) / sy) + 0.5) * sy AS by_, x, y FROM p, s)
SELECT CASE WHEN (x - ax) ^ 2 + (y - ay) ^ 2 <= (x - bx) ^ 2 + (y - by_) ^ 2 THEN ax ELSE bx END AS centre_x,
       CASE WHEN (x - ax) ^ 2 + (y - ay) ^ 2 <= (x - bx) ^ 2 + (y - by_) ^ 2 THEN ay ELSE by_ END AS centre_y,
       COUNT(*) AS n
FROM c GROUP BY ALL
"""


def hexbin_counts(spark: SparkSession, base: str, gridsize: int = 30) -> DataFrame:
    """Counts of incident locations per hexagon (nearer centre of two offset rectangular lattices).

    The lattice comes from a one-row extent aggregate broadcast to every task; points are
    assigned by arithmetic and counted in one map-side combined aggregate.
    """
    inc = read_distinct(spark, base, "incidents", ["geo_lon", "geo_lat"]) \
        .where(F.col("geo_lon").isNotNull() & F.col("geo_lat").isNotNull())
    ext = inc.agg(F.min("geo_lon").alias("_x0"), F.max("geo_lon").alias("_x1"), F.min("geo_lat").alias("_y0"))
    ext = ext.select("_x0", "_y0", ((F.col("_x1") - F.col("_x0")) / gridsize).alias("_sx"),
                     ((F.col("_x1") - F.col("_x0")) / gridsize * math.sqrt(3)).alias("_sy"))
    p = inc.crossJoin(F.broadcast(ext))
    x, y = F.col("geo_lon"), F.col("geo_lat")
    ax = F.col("_x0") + F.round((x - F.col("_x0")) / F.col("_sx"), 0) * F.col("_sx")
    ay = F.col("_y0") + F.round((y - F.col("_y0")) / F.col("_sy"), 0) * F.col("_sy")
    bx = F.col("_x0") + (F.floor((x - F.col("_x0")) / F.col("_sx")) + 0.5) * F.col("_sx")
    by = F.col("_y0") + (F.floor((y - F.col("_y0")) / F.col("_sy")) + 0.5) * F.col("_sy")
    first = (x - ax) * (x - ax) + (y - ay) * (y - ay) <= (x - bx) * (x - bx) + (y - by) * (y - by)
    return p.groupBy(F.when(first, ax).otherwise(bx).alias("centre_x"),
                     F.when(first, ay).otherwise(by).alias("centre_y")).agg(F.count(F.lit(1)).alias("n"))


INTERVAL_OVERLAPS_SQL = """
WITH r AS (SELECT DISTINCT neighborhood_id, incident_id, first_occurrence_date AS s, last_occurrence_date AS e
           FROM (SELECT DISTINCT * FROM incidents) WHERE last_occurrence_date IS NOT NULL),
o AS (SELECT neighborhood_id, s <= MAX(e) OVER (PARTITION BY neighborhood_id ORDER BY s, incident_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ov FROM r)
SELECT neighborhood_id, COUNT(*) AS n_intervals, SUM(CASE WHEN ov THEN 1 ELSE 0 END) AS n_overlapping,
       SUM(CASE WHEN ov THEN 1 ELSE 0 END) = 0 AS is_non_overlapping_monotonic
FROM o GROUP BY neighborhood_id
"""


def interval_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Per neighborhood, how many occurrence intervals overlap an earlier one (start order).

    The running maximum of earlier ends is a blocked scan: each (neighborhood, month of
    start) block takes its own running maximum, and a small table of block maxima supplies
    the maximum of all earlier blocks, so a busy neighborhood is not scanned in one task.
    """
    inc = read_distinct(spark, base, "incidents", ["neighborhood_id", "incident_id", "first_occurrence_date",
                                                   "last_occurrence_date"]) \
        .where(F.col("last_occurrence_date").isNotNull())
    s, e = F.col("first_occurrence_date"), F.col("last_occurrence_date")
    staged = inc.withColumn("_blk", F.trunc(F.to_date(s), "month"))
    w_in = Window.partitionBy("neighborhood_id", "_blk").orderBy(s, "incident_id").rowsBetween(UNBOUNDED, -1)
    local = staged.withColumn("_m", F.max(e).over(w_in))
    blk_max = staged.groupBy("neighborhood_id", "_blk").agg(F.max(e).alias("_bm"))
    carry = blk_max.select("neighborhood_id", "_blk", F.max("_bm").over(
        Window.partitionBy("neighborhood_id").orderBy("_blk").rowsBetween(UNBOUNDED, -1)).alias("_c"))
    j = local.join(carry, ["neighborhood_id", "_blk"], "left")
    prior = F.greatest(F.col("_m"), F.col("_c"))
    ov = F.coalesce(s <= prior, F.lit(False))
    return j.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("n_intervals"), F.count(F.when(ov, 1)).alias("n_overlapping")
    ).withColumn("is_non_overlapping_monotonic", F.col("n_overlapping") == 0)


# ---------------------------------------------------------------- spines

TIME_SPINE_FREQS = ("D", "B", "H", "W-SUN", "MS", "M", "QS")


def time_spine(spark: SparkSession, base: str, start: str | None = None, end: str | None = None,
               freq: str = "D", periods: int | None = None) -> DataFrame:
    """Timestamps of a frequency between two bounds (inclusive), numbered from 0.

    Missing bounds come from the earliest and latest occurrence times. Anchored frequencies
    start at the first anchor on or after ``start`` and keep its clock time. The number of
    points is worked out from the bounds, and the spine is ``spark.range`` mapped to
    timestamps, so it is generated in parallel however long it is.
    """
    inc = read_table(spark, base, "incidents", ["first_occurrence_date"])
    b = inc.agg(F.min("first_occurrence_date").alias("_lo"), F.max("first_occurrence_date").alias("_hi")).first()
    lo = dt.datetime.fromisoformat(start) if start else b["_lo"]
    hi = dt.datetime.fromisoformat(end) if end else b["_hi"]
    f = freq.upper()
    tod = lo - dt.datetime(lo.year, lo.month, lo.day)
    first_day = lo.date()

    # Upper bound on the number of points, trimmed by the filters below.
    span_days = (hi - lo).days + 2
    n = periods if periods is not None else max(0, {
        "D": span_days, "B": span_days, "H": span_days * 24 + 48, "W-SUN": span_days // 7 + 2,
        "MS": span_days // 28 + 2, "M": span_days // 28 + 2, "QS": span_days // 89 + 2}[f])
    k = F.col("id")
    lo_lit = _ntz(lo)
    tod_us = int(tod.total_seconds() * US_PER_SECOND)
    if f == "D":
        point = from_micros(to_micros(lo_lit) + k * F.lit(US_PER_DAY))
    elif f == "H":
        point = from_micros(to_micros(lo_lit) + k * F.lit(US_PER_HOUR))
    elif f == "B":
        d0 = F.lit(first_day.isoformat()).cast("date")
        first_b = add_business_days(d0, 0)
        days = F.datediff(first_b, F.lit("1970-01-05").cast("date"))
        k0 = F.floor(days / 7).cast("long") * 5 + F.pmod(days, F.lit(7))
        point = from_micros(to_micros(weekday_date(k0 + k)) + F.lit(tod_us))
    elif f in ("W-SUN", "MS", "M", "QS"):
        floor_index, anchor = anchor_pair(f)
        d0 = F.lit(first_day.isoformat()).cast("date")
        k0 = F.when(anchor(floor_index(d0)) == d0, floor_index(d0)).otherwise(floor_index(d0) + 1)
        point = from_micros(to_micros(anchor(k0 + k)) + F.lit(tod_us))
    else:
        raise ValueError(f"unsupported frequency {freq!r}")
    spine = spark.range(n).select(k.alias("ordinal"), point.alias("point")).where(F.col("point") >= lo_lit)
    if periods is None:
        spine = spine.where(F.col("point") <= _ntz(hi))
    # Points increase with the id, so the surviving ids are a contiguous run; renumber from 0.
    first_id = spine.agg(F.min("ordinal").alias("_f"))
    return spine.crossJoin(F.broadcast(first_id)).select((F.col("ordinal") - F.col("_f")).alias("ordinal"), "point")


# ---------------------------------------------------------------- JSON records

JSON_RECORDS_ROUNDTRIP_SQL = """
SELECT incident_id, offense_category_id, first_occurrence_date, last_occurrence_date, reported_date, geo_lon, geo_lat
FROM incidents
"""

INCIDENT_JSON_SCHEMA = ("incident_id bigint, offense_category_id string, first_occurrence_date timestamp_ntz, "
                        "last_occurrence_date timestamp_ntz, reported_date timestamp_ntz, geo_lon double, geo_lat double")


def json_records_roundtrip(spark: SparkSession, base: str, date_format: str = "iso",
                           out_dir: str | None = None) -> DataFrame:
    """Write incidents as JSON lines with ISO text or epoch-millisecond times, and read them back typed.

    Nulls are written as JSON null. Reading uses the declared schema, so types are never
    inferred from the text.
    """
    cols = ["incident_id", "offense_category_id", "first_occurrence_date", "last_occurrence_date", "reported_date",
            "geo_lon", "geo_lat"]
    ts_cols = ["first_occurrence_date", "last_occurrence_date", "reported_date"]
    inc = read_table(spark, base, "incidents", cols)
    path = out_dir or new_work_dir(spark, "json_records")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSS"
    if date_format == "iso":
        # The writer formats zone-free times as they are; no session time zone is involved.
        out = inc
    elif date_format == "epoch":
        out = inc.select(*[(F.floor(to_micros(c) / 1000)).alias(c) if c in ts_cols else F.col(c) for c in cols])
    else:
        raise ValueError(f"unknown date_format {date_format!r}")
    out.write.mode("error").option("ignoreNullFields", False).option("timestampNTZFormat", fmt).json(path)
    if date_format == "iso":
        return (spark.read.schema(INCIDENT_JSON_SCHEMA).option("timestampNTZFormat", fmt).json(path)
                .select(*cols))
    raw_schema = INCIDENT_JSON_SCHEMA.replace("timestamp_ntz", "bigint")
    raw = spark.read.schema(raw_schema).json(path)
    return raw.select(*[from_micros(F.col(c) * 1000).alias(c) if c in ts_cols else F.col(c) for c in cols])


# ---------------------------------------------------------------- statistics of durations and intervals

REPORT_LAG_STATS_SQL = f"""
WITH i AS (SELECT lower(trim(offense_category_id)) AS category, reported_date,
                  (epoch_us(reported_date) - epoch_us(first_occurrence_date)) / 1e6 AS lag_s FROM {DEDUPED})
SELECT category, COUNT(*) AS n_incidents, AVG(lag_s) AS lag_mean_seconds,
       QUANTILE_CONT(lag_s, 0.5) AS lag_median_seconds, QUANTILE_CONT(lag_s, 0.9) AS lag_p90_seconds,
       MAX(lag_s) AS lag_max_seconds, MIN(reported_date) AS first_reported, MAX(reported_date) AS last_reported
FROM i GROUP BY category
"""


def report_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per offense category, statistics of the time from occurrence to report, and the reporting span.

    Durations are reduced as microsecond counts (mean, exact interpolated median and 90th
    percentile, maximum) and shown in seconds; timestamps reduce to their first and last
    value. Categories are trimmed and lower-cased so spelling variants group together. The
    quantiles hold one count per distinct lag of a category, as exact quantiles must.
    """
    i = read_distinct(spark, base, "incidents", ["incident_id", "offense_category_id", "first_occurrence_date",
                                                  "reported_date"])
    lag = ((to_micros("reported_date") - to_micros("first_occurrence_date")) / F.lit(float(US_PER_SECOND)))
    i = i.select(_category().alias("category"), "reported_date", lag.alias("_lag"))
    return i.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.avg("_lag").alias("lag_mean_seconds"),
        F.percentile("_lag", 0.5).alias("lag_median_seconds"), F.percentile("_lag", 0.9).alias("lag_p90_seconds"),
        F.max("_lag").alias("lag_max_seconds"), F.min("reported_date").alias("first_reported"),
        F.max("reported_date").alias("last_reported"))


OCCURRENCE_INTERVAL_PROPS_SQL = f"""
WITH i AS (SELECT incident_id, first_occurrence_date AS lo, last_occurrence_date AS hi, reported_date FROM {DEDUPED}
           WHERE last_occurrence_date IS NOT NULL)
SELECT incident_id, (epoch_us(hi) - epoch_us(lo)) / 1e6 AS length_seconds,
       make_timestamp(epoch_us(lo) + CAST(floor((epoch_us(hi) - epoch_us(lo)) / 2) AS BIGINT)) AS midpoint,
       hi < lo AS is_empty,
       reported_date >= lo AND reported_date <= hi AS reported_inside,
       hi < lo OR hi - lo >= INTERVAL 1 DAY AS spans_a_day
FROM i
"""


def occurrence_interval_props(spark: SparkSession, base: str) -> DataFrame:
    """Properties of each incident's occurrence interval [first, last], both ends closed.

    Length in seconds, midpoint, whether it is empty (last before first, as a few records
    have), whether the report falls inside it, and whether it lasts a day or more (or is
    empty and so suspect). Incidents without a last occurrence have no interval and are
    left out. A single projection over the log.
    """
    from framewise.functions.datetimes import from_micros as _from_micros
    from framewise.operators.intervals import contains, interval_length_us, interval_mid_micros, is_empty

    i = (read_distinct(spark, base, "incidents", ["incident_id", "first_occurrence_date", "last_occurrence_date",
                                                   "reported_date"])
         .where(F.col("last_occurrence_date").isNotNull()))
    lo, hi, both = F.col("first_occurrence_date"), F.col("last_occurrence_date"), F.lit("both")
    length = interval_length_us(lo, hi)
    empty = is_empty(lo, hi, both)
    return i.select("incident_id", (length / F.lit(float(US_PER_SECOND))).alias("length_seconds"),
                    _from_micros(interval_mid_micros(lo, hi)).alias("midpoint"),
                    empty.alias("is_empty"),
                    contains(lo, hi, both, F.col("reported_date")).alias("reported_inside"),
                    (empty | (length >= F.lit(US_PER_DAY))).alias("spans_a_day"))


# ---------------------------------------------------------------- rates by population

#: People living in the city, by year.
POPULATION = {2012: 634_000, 2013: 647_000, 2014: 662_000, 2015: 680_000, 2016: 693_000, 2017: 705_000}

OFFENSE_RATES_PER_100K_SQL = """
WITH r AS (SELECT lower(trim(offense_category_id)) AS category, CAST(year(reported_date) AS INT) AS year, dayname(reported_date) AS weekday,
                  dayofyear(reported_date) AS doy FROM (SELECT DISTINCT * FROM incidents)),
l AS (SELECT MAX(year) AS ly, MAX_BY(doy, year * 1000 + doy) AS d FROM r),
c AS (SELECT COALESCE(ROUND(MEDIAN(s), 3), 1) AS coverage
      FROM (SELECT AVG(CASE WHEN doy <= d THEN 1.0 ELSE 0.0 END) AS s FROM r, l WHERE year < ly GROUP BY year)),
p AS (SELECT * FROM (VALUES (2012, 634000), (2013, 647000), (2014, 662000), (2015, 680000), (2016, 693000), (2017, 705000)) t(year, people)),
n AS (SELECT category, year, weekday, COUNT(*) AS n FROM r GROUP BY ALL),
x AS (SELECT n.*, n / people * 100000.0 / CASE WHEN n.year = ly THEN NULLIF(coverage, 0) ELSE 1 END AS rate
      FROM n LEFT JOIN p ON n.year = p.year CROSS JOIN l CROSS JOIN c)
SELECT x.category, x.year, x.weekday, x.n, x.rate, x.rate - b.rate AS rate_change
FROM x LEFT JOIN x b ON x.category IS NOT DISTINCT FROM b.category AND x.weekday = b.weekday AND x.year = b.year + 1
"""


def offense_rates_per_100k(spark: SparkSession, base: str, population: dict[int, int] | None = None) -> DataFrame:
    """Incidents per 100,000 people by category, year and weekday, and the change from the year before.

    The last year's counts are divided by the share of a year that it usually covers by its
    latest day. Years without a known population have no rate.
    """
    people = F.create_map(*[F.lit(x) for pair in (population or POPULATION).items() for x in pair])
    r = read_distinct(spark, base, "incidents", ["reported_date", "offense_category_id"]).select(
        _category().alias("category"), F.year("reported_date").alias("year"), day_name("reported_date").alias("weekday"),
        F.dayofyear("reported_date").alias("doy"))
    last, factor = _last_year_coverage(r)
    counts = r.groupBy("category", "year", "weekday").agg(F.count(F.lit(1)).alias("n"))
    coverage = F.when(F.col("year") == F.col("_ly"), F.nullif(F.coalesce("_factor", F.lit(1.0)), F.lit(0.0))).otherwise(1.0)
    rated = counts.crossJoin(F.broadcast(last)).crossJoin(F.broadcast(factor)).withColumn(
        "rate", F.col("n") / F.try_element_at(people, F.col("year")) * 100_000 / coverage)
    year_before = Window.partitionBy("category", "weekday").orderBy("year").rangeBetween(-1, -1)
    return rated.select("category", "year", "weekday", "n", "rate", (F.col("rate") - F.max("rate").over(year_before)).alias("rate_change"))
