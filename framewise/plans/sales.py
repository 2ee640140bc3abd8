"""Order and customer jobs over the sales star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.sources.tables import read_table

CUSTOMER_SPEND_SQL = """
WITH per_customer AS (
  SELECT c_custkey, c_name,
         CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
                JOIN customer ON o_custkey = c_custkey
  GROUP BY c_custkey, c_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, c_custkey) AS INTEGER) AS rank_no,
       c_custkey, c_name, revenue
FROM per_customer
QUALIFY rank_no <= 10
"""


def customer_spend(spark: SparkSession, base: str, top_n: int = 10) -> DataFrame:
    """Revenue per customer over lineitem ⋈ orders ⋈ customer, and the top customers.

    Line revenue is summed as decimal cents. Line items are pre-aggregated per order before
    the join (the aggregate's hash partitioning on the order key is reused by the join),
    then per customer; only the top ``top_n`` rows reach the driver-side sort.
    """
    lineitem = read_table(spark, base, "lineitem", ["l_orderkey", "l_extendedprice"])
    orders = read_table(spark, base, "orders", ["o_orderkey", "o_custkey"])
    customer = read_table(spark, base, "customer", ["c_custkey", "c_name"])
    per_order = lineitem.groupBy("l_orderkey").agg(
        F.sum(F.col("l_extendedprice").cast("decimal(18,2)")).alias("order_rev"))
    per_cust = (per_order.join(orders, per_order.l_orderkey == orders.o_orderkey)
                .groupBy("o_custkey").agg(F.sum("order_rev").alias("revenue")))
    ranked = (per_cust.join(customer, per_cust.o_custkey == customer.c_custkey)
              .select("c_custkey", "c_name", F.col("revenue").cast("decimal(38,2)").alias("revenue"))
              .orderBy(F.col("revenue").desc(), F.col("c_custkey").asc())
              .limit(top_n))
    w = Window.orderBy(F.col("revenue").desc(), F.col("c_custkey").asc())
    # The window runs over at most top_n rows.
    return ranked.select(F.row_number().over(w).cast("int").alias("rank_no"), "c_custkey", "c_name", "revenue")


REPEAT_ROWS_SQL = """
SELECT o_orderkey, CAST(g.copy_no AS INTEGER) AS copy_no
FROM orders
JOIN (SELECT l_orderkey, COUNT(*) AS n FROM lineitem GROUP BY l_orderkey) c ON c.l_orderkey = o_orderkey
CROSS JOIN LATERAL (SELECT UNNEST(range(1, c.n + 1)) AS copy_no) g
"""


def repeat_rows(spark: SparkSession, base: str) -> DataFrame:
    """Repeat each order once per line item it has; orders without line items drop out.

    The per-order count is a map-side combined aggregate; the repetition is a generator
    (``explode`` of a sequence) applied in the same stage as the join.
    """
    orders = read_table(spark, base, "orders", ["o_orderkey"])
    counts = read_table(spark, base, "lineitem", ["l_orderkey"]).groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("n"))
    joined = orders.join(counts, orders.o_orderkey == counts.l_orderkey)
    return joined.select("o_orderkey", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy_no"))


# ---------------------------------------------------------------- calendar offsets on order dates

BUSINESS_DAY_OFFSET_SQL = """
WITH o AS (SELECT o_orderkey, CAST(o_orderdate AS DATE) AS d FROM orders),
k AS (SELECT o_orderkey, d, date_diff('day', DATE '1970-01-05', d) AS days FROM o),
r AS (SELECT o_orderkey, d, CASE WHEN days % 7 < 5 THEN (days // 7) * 5 + days % 7 ELSE (days // 7) * 5 + 4 END + 3 AS k2 FROM k)
SELECT o_orderkey, d AS order_day, CAST(DATE '1970-01-05' + CAST((k2 // 5) * 7 + k2 % 5 AS INTEGER) AS DATE) AS shifted_day FROM r
"""


def business_day_offset(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Each order date plus ``n`` weekdays, weekend dates rolled first (back for n > 0, on otherwise)."""
    from framewise.functions.offsets import add_business_days

    o = read_table(spark, base, "orders", ["o_orderkey", "o_orderdate"]).select(
        "o_orderkey", F.to_date("o_orderdate").alias("order_day"))
    return o.select("o_orderkey", "order_day", add_business_days("order_day", n).alias("shifted_day"))


def anchored_offsets(spark: SparkSession, base: str, anchor: str = "M", n: int = 1) -> DataFrame:
    """Order dates moved ``n`` anchors (week, semi-month, month, quarter or year, plain or business), with rolls."""
    from framewise.functions.offsets import anchored_columns

    o = read_table(spark, base, "orders", ["o_orderkey", "o_orderdate"]).select(
        "o_orderkey", F.to_date("o_orderdate").alias("order_day"))
    cols = anchored_columns("order_day", anchor, n)
    return o.select("o_orderkey", "order_day", *[c.alias(k) for k, c in cols.items()])


ANCHORED_OFFSETS_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS order_day,
  CASE WHEN CAST(o_orderdate AS DATE) = last_day(o_orderdate) THEN last_day(CAST(o_orderdate AS DATE) + INTERVAL 1 MONTH)
       ELSE last_day(o_orderdate) END AS shifted,
  last_day(o_orderdate) AS roll_forward,
  CASE WHEN CAST(o_orderdate AS DATE) = last_day(o_orderdate) THEN CAST(o_orderdate AS DATE)
       ELSE CAST(date_trunc('month', o_orderdate) - INTERVAL 1 DAY AS DATE) END AS roll_back,
  CAST(o_orderdate AS DATE) = last_day(o_orderdate) AS on_offset
FROM orders
"""


def fiscal_52_53(spark: SparkSession, base: str, weekday: int = 5, starting_month: int = 12,
                 variation: str = "nearest", qtr_with_extra_week: int = 4) -> DataFrame:
    """Each order's 52/53-week fiscal year and quarter, with the year's end date and length in weeks."""
    from framewise.functions.offsets import fiscal_columns

    o = read_table(spark, base, "orders", ["o_orderkey", "o_orderdate"]).select(
        "o_orderkey", F.to_date("o_orderdate").alias("order_day"))
    cols = fiscal_columns("order_day", weekday, starting_month, variation, qtr_with_extra_week)
    return o.select("o_orderkey", "order_day", *[c.alias(k) for k, c in cols.items()])
