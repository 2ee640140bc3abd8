"""Jobs over trades, top-of-book quotes and daily prices.

Daily series (one row per ticker and session) are bounded by the calendar, so per-ticker
windows over them stay small at any scale. Intraday tables are not: a few hot tickers hold
a large share of trades and quotes, so intraday jobs partition by (ticker, time block) and
carry state across blocks through small per-block tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.functions.datetimes import US_PER_HOUR, US_PER_MINUTE, floor_micros, to_micros
from framewise.operators import stats
from framewise.operators.align import reconcile
from framewise.operators.asof import asof_join
from framewise.operators.scan import blocked_ffill, blocked_row_number, split_evenly
from framewise.operators.windows import UNBOUNDED, as_missing, ordered, rolling, with_ewm_mean, ewm_alpha
from framewise.sources.tables import read_distinct, read_table

# ---------------------------------------------------------------- as-of matching

TRADE_QUOTE_ASOF_SQL = """
WITH q AS (SELECT DISTINCT * FROM quotes),
qt AS (SELECT ticker, quote_time, MAX(quote_id) AS mid FROM q GROUP BY ALL),
m AS (SELECT t.*, qt.mid FROM trades t ASOF LEFT JOIN qt ON t.ticker = qt.ticker AND t.trade_time >= qt.quote_time)
SELECT m.trade_id, m.trade_time, m.ticker, m.price, m.quantity, q.quote_id, q.quote_time, q.bid, q.ask
FROM m LEFT JOIN q ON q.quote_id = m.mid
"""


def trade_quote_asof(spark: SparkSession, base: str, tolerance_ms: int | None = None) -> DataFrame:
    """Attach to each trade the latest quote of its ticker at or before it, within a tolerance.

    Among quotes sharing the matched time the largest quote_id wins; a matched quote's null
    ask stays null. See :func:`framewise.operators.asof.asof_join` for the blocked scan.
    """
    trades = read_table(spark, base, "trades", ["trade_id", "trade_time", "ticker", "price", "quantity"])
    quotes = read_distinct(spark, base, "quotes", ["quote_id", "quote_time", "ticker", "bid", "ask"])
    tol = None if tolerance_ms is None else tolerance_ms * 1000
    return asof_join(trades, quotes, ["ticker"], "trade_time", "quote_time",
                     ["quote_id", "quote_time", "bid", "ask"], "backward", tol,
                     right_order="quote_id", tie="last")


QUOTE_ASOF_FORWARD_NEAREST_SQL = """
WITH q AS (SELECT DISTINCT * FROM quotes),
qt AS (SELECT ticker, quote_time, MIN(quote_id) AS mid FROM q GROUP BY ALL),
m AS (SELECT t.trade_id, qt.mid FROM trades t ASOF LEFT JOIN qt ON t.ticker = qt.ticker AND t.trade_time <= qt.quote_time)
SELECT m.trade_id, q.quote_id, q.quote_time, q.bid, q.ask FROM m LEFT JOIN q ON q.quote_id = m.mid
"""


def quote_asof_forward_nearest(spark: SparkSession, base: str, direction: str = "forward",
                               tolerance_ms: int | None = None, allow_exact_matches: bool = True) -> DataFrame:
    """Attach to each trade the next quote, or the nearest in time, of the same ticker.

    Equal distances go to the earlier quote; among quotes at the chosen time the smallest
    quote_id wins.
    """
    trades = read_table(spark, base, "trades", ["trade_id", "trade_time", "ticker"])
    quotes = read_distinct(spark, base, "quotes", ["quote_id", "quote_time", "ticker", "bid", "ask"])
    tol = None if tolerance_ms is None else tolerance_ms * 1000
    res = asof_join(trades, quotes, ["ticker"], "trade_time", "quote_time",
                    ["quote_id", "quote_time", "bid", "ask"], direction, tol,
                    allow_exact_matches=allow_exact_matches, right_order="quote_id", tie="first")
    return res.select("trade_id", "quote_id", "quote_time", "bid", "ask")


ORDERED_MERGE_FILL_SQL = """
WITH q AS (SELECT DISTINCT * FROM quotes),
tn AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, trade_time ORDER BY trade_id) AS k FROM trades),
qn AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, quote_time ORDER BY quote_id) AS k FROM q),
m AS (SELECT COALESCE(tn.ticker, qn.ticker) AS ticker, COALESCE(tn.trade_time, qn.quote_time) AS event_time,
             tn.trade_id, tn.price, qn.quote_id, qn.bid, qn.ask
      FROM tn FULL JOIN qn ON tn.ticker = qn.ticker AND tn.trade_time = qn.quote_time AND tn.k = qn.k)
SELECT ticker, event_time, trade_id, price, quote_id,
  LAST_VALUE(bid IGNORE NULLS) OVER w AS bid, LAST_VALUE(ask IGNORE NULLS) OVER w AS ask
FROM m WINDOW w AS (PARTITION BY ticker ORDER BY event_time, quote_id NULLS LAST, trade_id NULLS LAST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def ordered_merge_fill(spark: SparkSession, base: str, fill_method: str | None = "ffill") -> DataFrame:
    """Ordered outer merge of trades and quotes per ticker on time, quote fields carried forward.

    Rows at one (ticker, time) pair up in trade_id and quote_id order. The forward fill is
    a blocked scan over parts of similar row counts, so hot tickers are filled by many tasks.
    """
    trades = read_table(spark, base, "trades", ["trade_id", "trade_time", "ticker", "price"])
    quotes = read_distinct(spark, base, "quotes", ["quote_id", "quote_time", "ticker", "bid", "ask"])
    tn = trades.withColumn("_k", F.row_number().over(Window.partitionBy("ticker", "trade_time").orderBy("trade_id")))
    qn = quotes.withColumn("_k", F.row_number().over(Window.partitionBy("ticker", "quote_time").orderBy("quote_id")))
    t = tn.select(F.col("ticker").alias("_tt"), F.col("trade_time").alias("_ts"), F.col("_k").alias("_tk"),
                  "trade_id", "price")
    q = qn.select(F.col("ticker").alias("_qt"), F.col("quote_time").alias("_qs"), F.col("_k").alias("_qk"),
                  "quote_id", "bid", "ask")
    m = t.join(q, (t._tt == q._qt) & (t._ts == q._qs) & (t._tk == q._qk), "full").select(
        F.coalesce("_tt", "_qt").alias("ticker"), F.coalesce("_ts", "_qs").alias("event_time"),
        "trade_id", "price", "quote_id", "bid", "ask")
    if fill_method == "ffill":
        last = F.lit(2**63 - 1)
        order = [F.col("event_time"), F.coalesce("quote_id", last), F.coalesce("trade_id", last)]
        m = blocked_ffill(split_evenly(m, ["ticker", *order]), ["ticker"], order, F.col("_part"), ["bid", "ask"])
    return m.select("ticker", "event_time", "trade_id", "price", "quote_id", "bid", "ask")


SEMI_ANTI_FILTER_SQL = """
SELECT trade_id, ticker, price FROM trades
WHERE ticker IN (SELECT ticker FROM quotes WHERE ask IS NOT NULL AND ask < bid)
"""


def semi_anti_filter(spark: SparkSession, base: str, mode: str = "semi") -> DataFrame:
    """Trades whose ticker is (semi) or is not (anti) among tickers with a crossed quote."""
    trades = read_table(spark, base, "trades", ["trade_id", "ticker", "price"])
    crossed = (read_table(spark, base, "quotes", ["ticker", "bid", "ask"])
               .where(F.col("ask").isNotNull() & (F.col("ask") < F.col("bid")))
               .select("ticker").distinct())
    how = {"semi": "left_semi", "anti": "left_anti"}[mode]
    return trades.join(crossed, "ticker", how).select("trade_id", "ticker", "price")


# ---------------------------------------------------------------- stacking and key sets

STACK_TABLES_SQL = """
SELECT 'trades' AS source, ticker, trade_id, CAST(NULL AS BIGINT) AS quote_id, price, CAST(NULL AS DOUBLE) AS bid FROM trades
UNION ALL
SELECT 'quotes', ticker, NULL, quote_id, NULL, bid FROM quotes
"""


def stack_tables(spark: SparkSession, base: str, join: str = "outer") -> DataFrame:
    """Stack trades and quotes tagged by source, with all columns (outer) or shared ones (inner)."""
    trades = read_table(spark, base, "trades").withColumn("source", F.lit("trades"))
    quotes = read_table(spark, base, "quotes").withColumn("source", F.lit("quotes"))
    if join == "inner":
        shared = [c for c in trades.columns if c in quotes.columns]
        return trades.select(*shared).unionByName(quotes.select(*shared)).select("source", "ticker")
    stacked = trades.unionByName(quotes, allowMissingColumns=True)
    return stacked.select("source", "ticker", "trade_id", "quote_id", "price", "bid")


KEY_SET_OPS_SQL = """
SELECT ticker FROM trades WHERE ticker IS NOT NULL
UNION
SELECT ticker FROM daily_prices WHERE ticker IS NOT NULL
"""


def key_set_ops(spark: SparkSession, base: str, op: str = "union") -> DataFrame:
    """Tickers in either, both, only the first, or exactly one of trades and daily prices."""
    a = read_table(spark, base, "trades", ["ticker"]).where(F.col("ticker").isNotNull()).distinct()
    b = read_table(spark, base, "daily_prices", ["ticker"]).where(F.col("ticker").isNotNull()).distinct()
    if op == "union":
        return a.union(b).distinct()
    if op == "intersect":
        return a.intersect(b)
    if op == "difference":
        return a.subtract(b)
    if op == "symmetric_difference":
        tagged = a.withColumn("_s", F.lit(1)).union(b.withColumn("_s", F.lit(2)))
        return tagged.groupBy("ticker").agg(F.count_distinct("_s").alias("_n")).where(F.col("_n") == 1).select("ticker")
    raise ValueError(f"unknown op {op!r}")


# ---------------------------------------------------------------- daily series

HEAD_TAIL_ROWS_SQL = """
SELECT ticker, price_date, close FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY price_date) AS rn FROM daily_prices)
WHERE rn <= 5
"""


def head_tail_rows(spark: SparkSession, base: str, n: int = 5, end: str = "head") -> DataFrame:
    """First or last ``n`` rows of each ticker's daily series (a per-group limit, not a sort of all rows)."""
    d = read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"])
    w = ordered("ticker", "price_date", descending=(end == "tail"))
    return d.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def pivot_wide(spark: SparkSession, base: str, tickers: list[str] | None = None) -> DataFrame:
    """Daily closes long to wide: one row per date, one column per ticker; a duplicate cell fails.

    The sorted ticker list is either given or read from a small distinct pass. All rows of a
    date are brought together first, so only long rows are shuffled and each is visited once,
    however many tickers there are. A cell with two rows raises an error.
    """
    d = read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"])
    if tickers is None:
        tickers = [r[0] for r in d.select("ticker").distinct().orderBy("ticker").collect()]
    elif not tickers:
        return d.select("price_date").distinct()
    cells = d.repartition("price_date").groupBy("price_date", "ticker").agg(F.count("*").alias("n"), F.max("close").alias("close"))
    twice = F.raise_error(F.concat(F.lit("two rows for one date and ticker "), "ticker")).cast("double")
    close = F.when((F.col("n") > 1) & F.col("ticker").isin(tickers), twice).otherwise(F.col("close"))
    return cells.select("price_date", "ticker", close.alias("close")).groupBy("price_date").pivot("ticker", tickers).agg(F.first("close"))


PIVOT_WIDE_SQL = "PIVOT (SELECT price_date, ticker, close FROM daily_prices) ON ticker USING first(close) GROUP BY price_date"

def _with_returns(d: DataFrame) -> DataFrame:
    w = ordered("ticker", "price_date")
    prev = F.lag("close").over(w)
    return d.withColumn("ret", F.col("close") / prev - 1)


PRICE_CHANGES_SQL = """
SELECT ticker, price_date, close, LAG(close) OVER w AS prev_close, close - LAG(close) OVER w AS diff,
       close / LAG(close) OVER w - 1 AS pct_change
FROM daily_prices WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
"""


def price_changes(spark: SparkSession, base: str, periods: int = 1) -> DataFrame:
    """Close of the session ``periods`` rows earlier (later when negative), difference and relative change."""
    d = read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"])
    w = ordered("ticker", "price_date")
    prev = F.lag("close", periods).over(w) if periods >= 0 else F.lead("close", -periods).over(w)
    d = d.withColumn("prev_close", prev)
    return d.select("ticker", "price_date", "close", "prev_close",
                    (F.col("close") - F.col("prev_close")).alias("diff"),
                    F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1).alias("pct_change"))


RUNNING_TOTALS_SQL = """
WITH r AS (SELECT *, close / LAG(close) OVER (PARTITION BY ticker ORDER BY price_date) - 1 AS ret FROM daily_prices)
SELECT ticker, price_date, SUM(volume) OVER w AS cum_volume, MIN(low) OVER w AS cum_min_low,
       MAX(high) OVER w AS cum_max_high,
       CASE WHEN close IS NULL THEN NULL ELSE COALESCE(PRODUCT(1 + ret) OVER w, 1) - 1 END AS compounded
FROM r WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running volume, lowest low, highest high and compounded return since each ticker's first session."""
    d = _with_returns(read_table(spark, base, "daily_prices"))
    w = ordered("ticker", "price_date").rowsBetween(UNBOUNDED, 0)
    comp = F.when(F.col("close").isNotNull(), F.coalesce(F.product(F.col("ret") + 1).over(w), F.lit(1.0)) - 1)
    return d.select("ticker", "price_date", F.sum("volume").over(w).cast("long").alias("cum_volume"),
                    F.min("low").over(w).alias("cum_min_low"), F.max("high").over(w).alias("cum_max_high"),
                    comp.alias("compounded"))


RETURN_NORMALITY_SQL = """
WITH r AS (SELECT ticker, close / LAG(close) OVER (PARTITION BY ticker ORDER BY price_date) - 1 AS ret FROM daily_prices),
s AS (SELECT ticker, AVG(ret) AS m, STDDEV_SAMP(ret) AS sd, COUNT(ret) AS n FROM r GROUP BY ticker)
SELECT r.ticker, s.n AS n_returns,
  AVG(CASE WHEN ABS(ret - m) < sd THEN 1.0 ELSE 0.0 END) AS within_1,
  AVG(CASE WHEN ABS(ret - m) < 2 * sd THEN 1.0 ELSE 0.0 END) AS within_2,
  AVG(CASE WHEN ABS(ret - m) < 3 * sd THEN 1.0 ELSE 0.0 END) AS within_3
FROM r JOIN s ON r.ticker = s.ticker WHERE ret IS NOT NULL AND s.n >= 2 GROUP BY r.ticker, s.n
"""


def return_normality(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker, the share of daily returns within one, two and three standard deviations of the mean."""
    r = _with_returns(read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"])) \
        .where(F.col("ret").isNotNull())
    s = r.groupBy("ticker").agg(F.avg("ret").alias("_m"), F.stddev_samp("ret").alias("_sd"),
                                F.count("ret").alias("n_returns")).where(F.col("n_returns") >= 2)
    j = r.join(s, "ticker")
    dev = F.abs(F.col("ret") - F.col("_m"))
    return j.groupBy("ticker", "n_returns").agg(
        *[F.avg(F.when(dev < k * F.col("_sd"), 1.0).otherwise(0.0)).alias(f"within_{k}") for k in (1, 2, 3)])


SHAPE_MOMENTS_SQL = """
WITH r AS (SELECT ticker, close / LAG(close) OVER (PARTITION BY ticker ORDER BY price_date) - 1 AS ret FROM daily_prices)
SELECT ticker, COUNT(ret) AS n, VAR_SAMP(ret) AS var, SQRT(VAR_SAMP(ret) / COUNT(ret)) AS sem,
       CASE WHEN COUNT(ret) >= 3 THEN SKEWNESS(ret) END AS skew,
       CASE WHEN COUNT(ret) >= 4 THEN KURTOSIS(ret) END AS kurt
FROM r GROUP BY ticker
"""


def shape_moments(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker over daily returns: sample variance, standard error, bias-corrected skew and kurtosis."""
    r = _with_returns(read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"]))
    return stats.shape_moments(r, "ticker", "ret")


TRAILING_STOP_SQL = """
WITH d AS (SELECT ticker, price_date,
             LAST_VALUE(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY price_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
           FROM daily_prices WHERE price_date >= DATE '2017-01-03'),
p AS (SELECT *, MAX(close) OVER (PARTITION BY ticker ORDER BY price_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM d)
SELECT ticker, price_date, close, peak, peak * 0.9 AS stop, close < peak * 0.9 AS breached FROM p
"""


def trailing_stop(spark: SparkSession, base: str, purchase_date: str = "2017-01-03", perc: float = 0.9) -> DataFrame:
    """Per ticker, a stop price at a fraction of the running peak close since a purchase date."""
    d = read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"]) \
        .where(F.col("price_date") >= F.lit(purchase_date).cast("date"))
    w = ordered("ticker", "price_date").rowsBetween(UNBOUNDED, 0)
    d = d.withColumn("close", F.last("close", ignorenulls=True).over(w))
    d = d.withColumn("peak", F.max("close").over(w))
    stop = F.col("peak") * F.lit(perc)
    return d.select("ticker", "price_date", "close", "peak", stop.alias("stop"), (F.col("close") < stop).alias("breached"))


def ewm_mean(spark: SparkSession, base: str, span: float | None = 10, com: float | None = None,
             halflife: float | None = None) -> DataFrame:
    """Per ticker, exponentially weighted mean of closes (adjusted weights, gaps counted)."""
    if com is not None or halflife is not None:
        span = None
    alpha = ewm_alpha(span=span, com=com, halflife=halflife)
    d = read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"])
    return with_ewm_mean(d, "close", "ticker", "price_date", alpha, "ewm").select("ticker", "price_date", "ewm")


ROLLING_ROW_STATS_SQL = """
SELECT ticker, price_date,
  CASE WHEN COUNT(close) OVER w >= 20 THEN AVG(close) OVER w END AS roll_mean,
  CASE WHEN COUNT(close) OVER w >= 20 THEN SUM(close) OVER w END AS roll_sum,
  CASE WHEN COUNT(close) OVER w >= 20 THEN MIN(close) OVER w END AS roll_min,
  CASE WHEN COUNT(close) OVER w >= 20 THEN MAX(close) OVER w END AS roll_max,
  CASE WHEN COUNT(close) OVER w >= 20 THEN STDDEV_SAMP(close) OVER w END AS roll_std
FROM daily_prices WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def rolling_row_stats(spark: SparkSession, base: str, n: int = 20, min_periods: int | None = None,
                      center: bool = False) -> DataFrame:
    """Per ticker, moving mean, sum, min, max and standard deviation over the last ``n`` sessions."""
    d = read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"])
    r = rolling("close", "ticker", "price_date", n, ["mean", "sum", "min", "max", "std"], min_periods, center)
    return d.select("ticker", "price_date", *[r[k].alias(f"roll_{k}") for k in ("mean", "sum", "min", "max", "std")])


ROLLING_SHAPE_SQL = """
SELECT ticker, price_date,
  CASE WHEN COUNT(close) OVER w = 20 THEN COALESCE(SKEWNESS(close) OVER w, 0) END AS roll_skew,
  CASE WHEN COUNT(close) OVER w = 20 THEN COALESCE(KURTOSIS(close) OVER w, 0) END AS roll_kurt
FROM daily_prices WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def rolling_shape(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Per ticker, moving bias-corrected skew and excess kurtosis over full frames of ``n`` closes."""
    d = read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"])
    w = ordered("ticker", "price_date").rowsBetween(-(n - 1), 0)
    full = F.count("close").over(w) == n
    cnt = F.lit(float(n))
    m2 = F.var_pop("close").over(w)
    g1 = F.skewness("close").over(w)
    g2 = F.kurtosis("close").over(w)
    skew = F.when(m2 == 0, 0.0).otherwise(g1 * F.sqrt(cnt * (cnt - 1)) / (cnt - 2))
    kurt = F.when(m2 == 0, 0.0).otherwise(((cnt + 1) * g2 + 6) * (cnt - 1) / ((cnt - 2) * (cnt - 3)))
    return d.select("ticker", "price_date", F.when(full, skew).alias("roll_skew"), F.when(full, kurt).alias("roll_kurt"))


def rolling_correlation(spark: SparkSession, base: str, n: int = 60, reference: str = "QZX") -> DataFrame:
    """Moving covariance and correlation of every other ticker's daily returns with a reference ticker's.

    Series align on the dates both have; the frame is the last ``n`` aligned dates and
    needs ``n`` complete pairs. The reference series is one ticker's calendar-bounded
    history, joined by date.
    """
    r = _with_returns(read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"]))
    ref = r.where(F.col("ticker") == reference).select("price_date", F.col("ret").alias("_rb"))
    j = r.where(F.col("ticker") != reference).join(ref, "price_date")
    w = ordered("ticker", "price_date").rowsBetween(-(n - 1), 0)
    pairs = F.count(F.when(F.col("ret").isNotNull() & F.col("_rb").isNotNull(), 1)).over(w)
    ok = pairs >= n
    return j.select(F.col("ticker").alias("ticker_a"), F.lit(reference).alias("ticker_b"), "price_date",
                    F.when(ok, F.covar_samp("ret", "_rb").over(w)).alias("roll_cov"),
                    F.when(ok, F.corr("ret", "_rb").over(w)).alias("roll_corr"))


VARIABLE_WINDOW_STATS_SQL = """
SELECT ticker, price_date,
  SUM(volume) OVER w AS month_to_date_volume, CAST(COUNT(*) OVER w AS INTEGER) AS sessions_in_frame
FROM daily_prices WINDOW w AS (PARTITION BY ticker, date_trunc('month', price_date) ORDER BY price_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def variable_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker, volume and session count from the first session of the month to each row."""
    d = read_table(spark, base, "daily_prices", ["ticker", "price_date", "volume"])
    w = ordered(["ticker", F.trunc("price_date", "month")], "price_date").rowsBetween(UNBOUNDED, 0)
    return d.select("ticker", "price_date", F.sum("volume").over(w).cast("long").alias("month_to_date_volume"),
                    F.count(F.lit(1)).over(w).cast("int").alias("sessions_in_frame"))


UPSAMPLE_GRID_SQL = """
WITH b AS (SELECT ticker, MIN(price_date) AS lo, MAX(price_date) AS hi FROM daily_prices GROUP BY ticker),
g AS (SELECT ticker, CAST(d AS DATE) AS price_date FROM b, generate_series(lo, hi, INTERVAL 1 DAY) t(d)
      WHERE isodow(d) <= 5)
SELECT g.ticker, g.price_date, p.close, p.ticker IS NULL AS is_new
FROM g LEFT JOIN daily_prices p ON p.ticker = g.ticker AND p.price_date = g.price_date
"""


def upsample_grid(spark: SparkSession, base: str, fill: str | None = None) -> DataFrame:
    """Conform each ticker's closes to every weekday between its first and last session.

    The grid is generated per ticker (bounded by its calendar span) and left-joined to the
    stored rows; new dates take nothing, the last earlier stored close (ffill) or the next
    later one (bfill). A stored null close stays null.
    """
    d = read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"])
    span = d.groupBy("ticker").agg(F.min("price_date").alias("_lo"), F.max("price_date").alias("_hi"))
    grid = span.select("ticker", F.explode(F.sequence("_lo", "_hi")).alias("price_date")) \
        .where(F.weekday("price_date") < 5)
    stored = d.withColumn("_stored", F.lit(True))
    j = grid.join(stored, ["ticker", "price_date"], "left")
    j = j.withColumn("is_new", F.col("_stored").isNull())
    if fill in ("ffill", "bfill"):
        w = ordered("ticker", "price_date")
        if fill == "ffill":
            carried = F.last("close", ignorenulls=True).over(w.rowsBetween(UNBOUNDED, -1))
        else:
            # The next stored close: a running frame over the reversed order, not a frame to the end.
            back = Window.partitionBy("ticker").orderBy(F.col("price_date").desc())
            carried = F.last("close", ignorenulls=True).over(back.rowsBetween(UNBOUNDED, -1))
        j = j.withColumn("close", F.when(F.col("is_new"), carried).otherwise(F.col("close")))
    return j.select("ticker", "price_date", "close", "is_new")


# ---------------------------------------------------------------- intraday

RESAMPLE_OHLC_SQL = """
SELECT ticker, time_bucket(INTERVAL '5 minutes', trade_time) AS bar_start,
  FIRST(price ORDER BY trade_time, trade_id) AS open, MAX(price) AS high, MIN(price) AS low,
  LAST(price ORDER BY trade_time, trade_id) AS close, SUM(quantity) AS volume, COUNT(*) AS n_trades
FROM trades GROUP BY ALL
"""


def resample_ohlc(spark: SparkSession, base: str, bar_minutes: int = 5) -> DataFrame:
    """Open, high, low, close, volume and trade count per ticker and time bar anchored at midnight.

    Open and close are ``min_by`` / ``max_by`` on (time, trade_id): partial aggregates that
    combine map-side, so a hot ticker's bars cost no sort.
    """
    t = read_table(spark, base, "trades", ["ticker", "trade_time", "trade_id", "price", "quantity"])
    bar = floor_micros("trade_time", bar_minutes * US_PER_MINUTE).alias("bar_start")
    key = F.struct("trade_time", "trade_id")
    return t.groupBy("ticker", bar).agg(
        F.min_by("price", key).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", key).alias("close"), F.sum("quantity").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"))


ROLLING_DURATION_STATS_SQL = """
SELECT trade_id, ticker, trade_time, COUNT(*) OVER w AS n_trades, SUM(quantity) OVER w AS volume,
       AVG(price) OVER w AS mean_price
FROM trades WINDOW w AS (PARTITION BY ticker ORDER BY trade_time
                         RANGE BETWEEN INTERVAL '59.999999 seconds' PRECEDING AND CURRENT ROW)
"""


def rolling_duration_stats(spark: SparkSession, base: str, window_seconds: int = 60,
                           block_seconds: int | None = None) -> DataFrame:
    """Per ticker, trade count, volume and mean price over the trailing window (t - w, t].

    Trades are partitioned by (ticker, time block); a block is four windows long unless
    ``block_seconds`` says otherwise, so a task holds little more than the windows themselves. Each block also receives, as halo rows,
    the trades of earlier blocks that fall within one window of its start; the range
    frame then sees every trade it needs, and only the block's own rows are kept.
    """
    t = read_table(spark, base, "trades", ["trade_id", "ticker", "trade_time", "price", "quantity"])
    w_us, b_us = window_seconds * 1_000_000, (block_seconds or 4 * window_seconds) * 1_000_000
    us = to_micros("trade_time")
    home = F.floor(us / F.lit(b_us)).cast("long")
    last = F.floor((us + F.lit(w_us - 1)) / F.lit(b_us)).cast("long")
    staged = t.withColumn("_us", us).withColumn("_home", home).withColumn(
        "_blk", F.explode(F.sequence(home, last)))
    w = Window.partitionBy("ticker", "_blk").orderBy("_us").rangeBetween(-(w_us - 1), 0)
    out = staged.select("trade_id", "ticker", "trade_time", "_blk", "_home",
                        F.count(F.lit(1)).over(w).alias("n_trades"),
                        F.sum("quantity").over(w).cast("long").alias("volume"),
                        F.avg("price").over(w).alias("mean_price"))
    return out.where(F.col("_blk") == F.col("_home")).drop("_blk", "_home")


PREVIOUS_VWAP_SQL = """
SELECT trade_id, ticker, trade_time, price,
  SUM(price * quantity) OVER w / SUM(quantity) OVER w AS prev_vwap
FROM trades WINDOW w AS (PARTITION BY ticker ORDER BY trade_time, trade_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
"""


def previous_vwap(spark: SparkSession, base: str, n: int = 10, span_rows: int = 100_000) -> DataFrame:
    """Per ticker, volume-weighted price of the ``n`` trades before each trade (excluding it).

    Trades are numbered per ticker and cut into spans of ``span_rows`` (at least ``n``). Each span also receives the
    last ``n`` trades of the one before it, so every frame is summed from its own rows and a
    hot ticker spreads over as many tasks as it has spans.
    """
    t = read_table(spark, base, "trades", ["trade_id", "ticker", "trade_time", "price", "quantity"])
    order = ["trade_time", "trade_id"]
    t = blocked_row_number(split_evenly(t, ["ticker", *order]), ["ticker"], order, F.col("_part"), "_rn")
    size = F.lit(max(n, span_rows))
    home, last = F.floor(F.col("_rn") / size), F.floor((F.col("_rn") + n) / size)
    t = t.withColumn("_home", home).withColumn("_span", F.explode(F.sequence(home, last)))
    before = Window.partitionBy("ticker", "_span").orderBy("_rn").rowsBetween(-n, -1)
    vwap = F.sum(F.col("price") * F.col("quantity")).over(before) / F.sum("quantity").over(before)
    return (t.select("trade_id", "ticker", "trade_time", "price", vwap.alias("prev_vwap"), "_home", "_span")
             .where(F.col("_home") == F.col("_span")).drop("_home", "_span"))


# ---------------------------------------------------------------- quote spreads over time

QUOTE_SPREAD_STATS_SQL = """
WITH q AS (SELECT DISTINCT quote_id, quote_time, ticker, bid, ask FROM quotes),
n AS (SELECT *, LEAD(quote_time) OVER (PARTITION BY ticker ORDER BY quote_time, quote_id) AS nxt,
             date_trunc('minute', quote_time) AS m0 FROM q),
e AS (SELECT *, CASE WHEN nxt IS NOT NULL AND CAST(nxt AS DATE) = CAST(quote_time AS DATE) THEN nxt
                     ELSE m0 + INTERVAL 1 MINUTE END AS stop FROM n),
p AS (SELECT ticker, quote_time, ask - bid AS spread, stop, k, m0 + k * INTERVAL 1 MINUTE AS minute
      FROM e, LATERAL (SELECT UNNEST(range(0, GREATEST(CAST(floor((epoch_us(stop) - 1 - epoch_us(m0)) / 60000000.0)
                                                          AS BIGINT), 0) + 1)) AS k)),
o AS (SELECT *, LEAST(epoch_us(stop), epoch_us(minute) + 60000000)
                - GREATEST(epoch_us(quote_time), epoch_us(minute)) AS overlap FROM p)
SELECT ticker, minute, CAST(SUM(CASE WHEN k = 0 THEN 1 ELSE 0 END) AS INTEGER) AS n_quotes,
       COALESCE(SUM(CASE WHEN spread IS NOT NULL THEN overlap END), 0) / 1e6 AS covered_seconds,
       SUM(CASE WHEN spread IS NOT NULL THEN spread * overlap END)
         / NULLIF(SUM(CASE WHEN spread IS NOT NULL THEN overlap END), 0) AS twa_spread
FROM o GROUP BY ticker, minute
"""


def quote_spread_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker and minute, the time-weighted average bid-ask spread of the standing quote.

    Each quote stands from its time until the ticker's next quote on the same day (in time
    and quote id order), or to the end of its minute when it is the day's last. A quote that
    stands across minute boundaries counts in every minute it covers, so quiet minutes with
    no new quote still get the spread in force. Quotes without an ask cover time with an
    unknown spread, which counts in neither the weights nor ``covered_seconds``.
    ``n_quotes`` counts the quotes that start in the minute.

    The next quote time comes from a scan blocked by (ticker, minute), so a hot ticker is
    spread over its minutes; pieces are a generator over each quote's covered minutes, and
    the result is one map-side combined aggregate.
    """
    from framewise.functions.datetimes import from_micros
    from framewise.operators.scan import blocked_neighbour

    q = read_distinct(spark, base, "quotes", ["quote_id", "quote_time", "ticker", "bid", "ask"])
    minute_us = F.lit(US_PER_MINUTE)
    q = q.withColumn("_t", to_micros("quote_time"))
    q = q.withColumn("_m0", F.floor(F.col("_t") / minute_us).cast("long") * minute_us)
    nxt = blocked_neighbour(q, "ticker", ["quote_time", "quote_id"], "quote_time", F.col("_m0"), "next", "_next")
    same_day = F.col("_next").isNotNull() & (F.to_date("_next") == F.to_date("quote_time"))
    stop = F.when(same_day, to_micros("_next")).otherwise(F.col("_m0") + minute_us)
    e = nxt.select("ticker", "_t", "_m0", (F.col("ask") - F.col("bid")).alias("_spread"), stop.alias("_stop"))
    n_pieces = F.greatest(F.floor((F.col("_stop") - 1 - F.col("_m0")) / minute_us).cast("long"), F.lit(0)) + 1
    pieces = e.select("*", F.explode(F.sequence(F.lit(0).cast("long"), n_pieces - 1)).alias("_k"))
    pieces = pieces.withColumn("_ms", F.col("_m0") + F.col("_k") * minute_us)
    overlap = F.least(F.col("_stop"), F.col("_ms") + minute_us) - F.greatest(F.col("_t"), F.col("_ms"))
    known = F.col("_spread").isNotNull()
    pieces = pieces.withColumn("_w", F.when(known, overlap))
    agg = pieces.groupBy("ticker", "_ms").agg(
        F.sum(F.when(F.col("_k") == 0, 1).otherwise(0)).cast("int").alias("n_quotes"),
        F.sum("_w").alias("_cov"), F.sum(F.col("_spread") * F.col("_w")).alias("_num"))
    return agg.select("ticker", from_micros("_ms").alias("minute"), "n_quotes",
                      (F.coalesce(F.col("_cov"), F.lit(0)) / F.lit(1e6)).alias("covered_seconds"),
                      F.when(F.col("_cov") > 0, F.col("_num") / F.col("_cov")).alias("twa_spread"))


QUOTE_STALENESS_SQL = """
WITH q AS (SELECT DISTINCT * FROM quotes),
qt AS (SELECT ticker, CAST(quote_time AS DATE) AS d, quote_time, MAX(quote_id) AS mid FROM q GROUP BY ALL),
m AS (SELECT t.ticker, t.trade_time, qt.quote_time AS qtime
      FROM trades t ASOF LEFT JOIN qt ON t.ticker = qt.ticker AND CAST(t.trade_time AS DATE) = qt.d
                                      AND t.trade_time >= qt.quote_time),
s AS (SELECT ticker, date_trunc('hour', trade_time) AS hour,
             (epoch_us(trade_time) - epoch_us(qtime)) / 1000.0 AS age_ms FROM m)
SELECT ticker, hour, COUNT(*) AS n_trades, COUNT(age_ms) AS n_matched,
       QUANTILE_CONT(age_ms, 0.5) AS age_median_ms, QUANTILE_CONT(age_ms, 0.9) AS age_p90_ms,
       MAX(age_ms) AS age_max_ms
FROM s GROUP BY ticker, hour
"""


def quote_staleness(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker and hour, how old the standing quote was when each trade happened.

    Each trade is matched to the latest quote of its ticker at or before it on the same
    trading day (the blocked as-of join, keyed by ticker and day: a quote does not stand
    overnight), and the quote's age at the trade is summarised per hour: trades, trades
    with a quote, and the exact median, 90th percentile and maximum age in milliseconds.
    Trades before the day's first quote of their ticker count in ``n_trades`` only. The exact quantiles
    keep one count per distinct age within a (ticker, hour), bounded by the session's
    milliseconds rather than by trades.
    """
    from framewise.functions.datetimes import US_PER_HOUR

    trades = read_table(spark, base, "trades", ["trade_id", "trade_time", "ticker"]) \
        .withColumn("_day", F.to_date("trade_time"))
    quotes = read_distinct(spark, base, "quotes", ["quote_id", "quote_time", "ticker"]) \
        .withColumn("_day", F.to_date("quote_time"))
    m = asof_join(trades, quotes, ["ticker", "_day"], "trade_time", "quote_time", ["quote_time"], "backward",
                  right_order="quote_id", tie="last")
    age = (to_micros("trade_time") - to_micros("quote_time")) / F.lit(1000.0)
    s = m.select("ticker", floor_micros("trade_time", US_PER_HOUR).alias("hour"), age.alias("_age"))
    return s.groupBy("ticker", "hour").agg(
        F.count(F.lit(1)).alias("n_trades"), F.count("_age").alias("n_matched"),
        F.percentile("_age", 0.5).alias("age_median_ms"), F.percentile("_age", 0.9).alias("age_p90_ms"),
        F.max("_age").alias("age_max_ms"))


TRADE_CLOSE_POSITIONS_SQL = """
WITH c AS (SELECT ticker, close FROM daily_prices WHERE close IS NOT NULL),
n AS (SELECT ticker, COUNT(*) AS n_closes FROM c GROUP BY ticker)
SELECT t.trade_id, t.ticker, t.price,
       (SELECT COUNT(*) FROM c WHERE c.ticker = t.ticker AND c.close < t.price) AS closes_below,
       (SELECT COUNT(*) FROM c WHERE c.ticker = t.ticker AND c.close <= t.price) AS closes_at_or_below,
       COALESCE(n.n_closes, 0) AS n_closes
FROM trades t LEFT JOIN n ON n.ticker = t.ticker
"""


def trade_close_positions(spark: SparkSession, base: str) -> DataFrame:
    """Where each trade's price sits in its ticker's history of daily closes.

    ``closes_below`` is the number of the ticker's closes strictly below the price (the
    left insertion point in the sorted closes) and ``closes_at_or_below`` the number at or
    below it (the right one); ``n_closes`` is how many closes the ticker has. The left
    position comes from :func:`framewise.operators.scan.search_sorted`, which range-partitions
    the trades and closes together, so neither a hot ticker nor repeated prices land in one
    task; the right one adds the count of closes equal to the price.
    """
    from framewise.operators.scan import search_sorted

    trades = read_table(spark, base, "trades", ["trade_id", "ticker", "price"])
    closes = read_table(spark, base, "daily_prices", ["ticker", "close"]).withColumnRenamed("close", "price")
    left = search_sorted(closes, trades, "price", ["ticker"], "left", "closes_below")
    # The right insertion point adds the closes equal to the price: one aggregate and a join
    # instead of a second range pass.
    equal = closes.where(F.col("price").isNotNull()).groupBy("ticker", "price").agg(F.count(F.lit(1)).alias("_eq"))
    counts = closes.where(F.col("price").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("n_closes"))
    j = left.join(equal, ["ticker", "price"], "left").join(counts, "ticker", "left")
    return j.select("trade_id", "ticker", "price", "closes_below",
                    (F.col("closes_below") + F.coalesce(F.col("_eq"), F.lit(0))).alias("closes_at_or_below"),
                    F.coalesce(F.col("n_closes"), F.lit(0)).alias("n_closes"))


# ---------------------------------------------------------------- published against traded prices

PRICE_BAR_RECONCILE_SQL = """
WITH t AS (SELECT *, CASE WHEN isnan(price) THEN NULL ELSE price END AS p FROM trades),
b AS (SELECT ticker, CAST(trade_time AS DATE) AS price_date, arg_min(p, (trade_time, trade_id)) FILTER (p IS NOT NULL) AS open, MAX(p) AS high, MIN(p) AS low,
        arg_max(p, (trade_time, trade_id)) FILTER (p IS NOT NULL) AS close, CAST(SUM(quantity) AS BIGINT) AS volume, TRUE AS here FROM t GROUP BY ALL),
d AS (SELECT ticker, price_date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume, TRUE AS here FROM daily_prices)
SELECT COALESCE(b.ticker, d.ticker) AS ticker, COALESCE(b.price_date, d.price_date) AS price_date,
  CASE WHEN d.here IS NULL THEN 'trades' WHEN b.here IS NULL THEN 'published' ELSE 'both' END AS side,
  GREATEST(b.high, d.high) AS high, LEAST(b.low, d.low) AS low, COALESCE(d.close, b.close) AS close,
  COALESCE(d.volume, 0) - COALESCE(b.volume, 0) AS volume_gap,
  CASE WHEN b.here AND d.here THEN list_filter([CASE WHEN b.open IS DISTINCT FROM d.open THEN 'open' END, CASE WHEN b.high IS DISTINCT FROM d.high THEN 'high' END,
    CASE WHEN b.low IS DISTINCT FROM d.low THEN 'low' END, CASE WHEN b.close IS DISTINCT FROM d.close THEN 'close' END,
    CASE WHEN b.volume IS DISTINCT FROM d.volume THEN 'volume' END], lambda x: x IS NOT NULL) END AS differing
FROM b FULL JOIN d ON b.ticker IS NOT DISTINCT FROM d.ticker AND b.price_date = d.price_date
"""


def traded_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, close and volume per ticker and day; a trade without a price counts for volume only.

    First and last prices come from plain aggregates over (time, id), combined before the
    shuffle, so a hot ticker's day is never sorted.
    """
    price = as_missing("price")
    order = F.when(price.isNotNull(), F.struct("trade_time", "trade_id"))
    return trades.groupBy("ticker", F.to_date("trade_time").alias("price_date")).agg(
        F.min_by(price, order).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, order).alias("close"), F.sum("quantity").alias("volume"))


def price_bar_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Published daily bars matched with bars built from the trades: one combined bar per day, and the fields that disagree."""
    bars = traded_bars(read_table(spark, base, "trades", ["trade_id", "trade_time", "ticker", "price", "quantity"]))
    published = read_table(spark, base, "daily_prices", ["ticker", "price_date", "open", "high", "low", "close", "volume"])
    published = published.withColumns({c: as_missing(c) for c in ("open", "high", "low", "close")})
    none = F.lit(0).cast("long")
    merged = reconcile(bars, published, ["ticker", "price_date"], {
        "open": None, "high": F.greatest, "low": F.least, "close": lambda traded, known: F.coalesce(known, traded),
        "volume": lambda traded, known: F.coalesce(known, none) - F.coalesce(traded, none)}, names=("trades", "published"))
    return merged.withColumnRenamed("volume", "volume_gap")


# ---------------------------------------------------------------- falls below a peak, and execution against quotes

DRAWDOWN_EPISODES_SQL = """
WITH c AS (SELECT ticker, price_date, close, MAX(close) OVER (PARTITION BY ticker ORDER BY price_date) AS peak FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)),
r AS (SELECT *, SUM(CASE WHEN close < peak THEN 0 ELSE 1 END) OVER (PARTITION BY ticker ORDER BY price_date) AS run FROM c),
g AS (SELECT ticker, run, MIN(price_date) AS peak_date, MAX(peak) AS peak_close, arg_min(price_date, (close, price_date)) FILTER (close < peak) AS trough_date,
        MIN(close) FILTER (close < peak) AS trough_close, COUNT(*) FILTER (close < peak) AS n_sessions FROM r GROUP BY ALL),
e AS (SELECT *, LEAD(peak_date) OVER (PARTITION BY ticker ORDER BY run) AS recovery_date FROM g)
SELECT ticker, peak_date, peak_close, trough_date, trough_close, trough_close / NULLIF(peak_close, 0) - 1 AS depth, n_sessions, recovery_date FROM e WHERE n_sessions > 0
"""


def drawdown_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Every fall of a ticker's close below its earlier peak: its depth, lowest point, length and recovery.

    The closes at the peak so far number the runs: each starts a run that holds the lower
    closes after it, and the next one is the day of recovery.
    """
    d = read_table(spark, base, "daily_prices", ["ticker", "price_date", "close"]).withColumn("close", as_missing("close")).where("close is not null")
    so_far = ordered("ticker", "price_date").rowsBetween(UNBOUNDED, 0)
    d = d.withColumn("below", F.col("close") < F.max("close").over(so_far))
    runs = d.withColumn("run", F.sum(F.when(F.col("below"), 0).otherwise(1)).over(so_far))
    g = runs.groupBy("ticker", "run").agg(
        F.min("price_date").alias("peak_date"), F.min_by("close", "price_date").alias("peak_close"),
        F.min(F.when(F.col("below"), F.struct("close", "price_date"))).alias("trough"), F.count(F.when(F.col("below"), 1)).alias("n_sessions"))
    g = g.withColumn("recovery_date", F.lead("peak_date").over(ordered("ticker", "run"))).where("n_sessions > 0")
    depth = F.when(F.col("peak_close") != 0, F.col("trough.close") / F.col("peak_close") - 1)
    return g.select("ticker", "peak_date", "peak_close", F.col("trough.price_date").alias("trough_date"), F.col("trough.close").alias("trough_close"),
                    depth.alias("depth"), "n_sessions", "recovery_date")


EXECUTION_QUALITY_SQL = """
WITH q AS (SELECT DISTINCT quote_id, quote_time, ticker, bid, ask FROM quotes WHERE bid > 0 AND ask >= bid AND NOT isnan(bid) AND NOT isnan(ask)),
qt AS (SELECT ticker, quote_time, MAX(quote_id) AS quote_id FROM q GROUP BY ALL),
m AS (SELECT t.*, CASE WHEN CAST(qt.quote_time AS DATE) = CAST(trade_time AS DATE) AND NOT isnan(price) THEN qt.quote_id END AS quoted
      FROM trades t ASOF LEFT JOIN qt ON t.ticker = qt.ticker AND t.trade_time >= qt.quote_time),
p AS (SELECT m.ticker, venue, price, CASE WHEN quoted IS NOT NULL THEN quantity END AS n, bid, ask, (bid + ask) / 2 AS mid, quoted FROM m LEFT JOIN q ON q.quote_id = quoted)
SELECT ticker, venue, COUNT(*) AS n_trades, COUNT(quoted) AS n_quoted, SUM(n * 2 * ABS(price - mid) / mid * 10000) / NULLIF(SUM(n), 0) AS spread_bps,
  SUM(CASE WHEN price - mid > 0.000001 THEN n ELSE 0 END) / NULLIF(SUM(n), 0) AS buy_share, SUM(CASE WHEN price BETWEEN bid AND ask THEN n ELSE 0 END) / NULLIF(SUM(n), 0) AS inside_share
FROM p GROUP BY ticker, venue
"""


def execution_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker and venue, how trades executed against the standing quote: effective spread, share bought, share inside the quote.

    A quote stands for the rest of its day. Quotes with a missing side, no positive bid or an ask
    below the bid are left out. Figures are weighted by quantity.
    """
    trades = read_table(spark, base, "trades", ["trade_id", "trade_time", "ticker", "venue", "price", "quantity"])
    quotes = read_distinct(spark, base, "quotes", ["quote_id", "quote_time", "ticker", "bid", "ask"])
    quotes = quotes.withColumns({"bid": as_missing("bid"), "ask": as_missing("ask")}).where("bid > 0 and ask >= bid")
    m = asof_join(trades, quotes, ["ticker"], "trade_time", "quote_time", ["quote_id", "quote_time", "bid", "ask"], "backward", right_order="quote_id", tie="last")
    price, mid = as_missing("price"), (F.col("bid") + F.col("ask")) / 2
    quoted = (F.to_date("quote_time") == F.to_date("trade_time")) & price.isNotNull()
    m = m.select("ticker", "venue", F.when(quoted, F.col("quantity")).alias("n"), quoted.alias("quoted"), price.alias("price"), mid.alias("mid"), "bid", "ask")
    total, n = F.sum("n"), F.col("n")

    def weighted(x) -> Column:
        return F.when(total != 0, F.sum(n * x) / total)

    return m.groupBy("ticker", "venue").agg(
        F.count(F.lit(1)).alias("n_trades"), F.count(F.when(F.col("quoted"), 1)).alias("n_quoted"),
        weighted(2 * F.abs(F.col("price") - F.col("mid")) / F.col("mid") * 10000).alias("spread_bps"),
        weighted((F.col("price") - F.col("mid") > 0.000001).cast("int")).alias("buy_share"),
        weighted(F.col("price").between(F.col("bid"), F.col("ask")).cast("int")).alias("inside_share"))
