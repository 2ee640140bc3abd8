"""Jobs over the city employee table: salary statistics, imputation, bins, wide reports and comparisons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.functions.strings import title as title_case
from framewise.operators.labels import common_spellings, with_spellings
from framewise.session import new_work_dir
from framewise.sources.tables import read_distinct, read_table


BOX_STATS_SQL = """
WITH e AS (SELECT department, base_salary AS x FROM employees WHERE base_salary IS NOT NULL),
q AS (SELECT department, QUANTILE_CONT(x, 0.25) AS q1, QUANTILE_CONT(x, 0.5) AS median, QUANTILE_CONT(x, 0.75) AS q3
      FROM e GROUP BY department)
SELECT q.department, q1, median, q3,
  MIN(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lower_whisker,
  MAX(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS upper_whisker,
  SUM(CASE WHEN x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1) THEN 1 ELSE 0 END) AS n_outliers
FROM e JOIN q ON e.department = q.department GROUP BY q.department, q1, median, q3
"""


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of salary per department.

    Exact quartiles are one aggregate per department; whiskers and outlier counts are a
    second aggregate over the rows joined to their department's fences.
    """
    e = read_table(spark, base, "employees", ["department", "base_salary"]).where(F.col("base_salary").isNotNull())
    q = e.groupBy("department").agg(
        F.percentile("base_salary", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select("department", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    j = e.join(q, "department")
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    x = F.col("base_salary")
    return j.groupBy("department", "q1", "median", "q3").agg(
        F.min(F.when(x >= lo, x)).alias("lower_whisker"), F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.count(F.when((x < lo) | (x > hi), 1)).alias("n_outliers"))


GROUP_MEAN_IMPUTE_SQL = """
WITH g AS (SELECT department, position_title, AVG(base_salary) AS gm FROM employees GROUP BY ALL),
d AS (SELECT department, AVG(base_salary) AS dm FROM employees GROUP BY ALL)
SELECT emp_id, e.department, e.position_title, base_salary, COALESCE(base_salary, gm, dm) AS salary_filled
FROM employees e JOIN g ON e.department = g.department AND e.position_title = g.position_title
JOIN d ON e.department = d.department
"""


def group_mean_impute(spark: SparkSession, base: str) -> DataFrame:
    """Fill missing salaries with the mean of the same department and position, else the department mean."""
    e = read_table(spark, base, "employees", ["emp_id", "department", "position_title", "base_salary"])
    g = e.groupBy("department", "position_title").agg(F.avg("base_salary").alias("_gm"))
    d = e.groupBy("department").agg(F.avg("base_salary").alias("_dm"))
    j = e.join(g, ["department", "position_title"]).join(d, "department")
    return j.select("emp_id", "department", "position_title", "base_salary",
                    F.coalesce("base_salary", "_gm", "_dm").alias("salary_filled"))


CLOSEST_ROWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ABS(base_salary - 60000), emp_id) AS INTEGER) AS position, emp_id, base_salary,
       ABS(base_salary - 60000) AS distance
FROM employees WHERE base_salary IS NOT NULL QUALIFY position <= 10
"""


def closest_rows(spark: SparkSession, base: str, target: float = 60000.0, n: int = 10,
                 column: str = "base_salary") -> DataFrame:
    """The ``n`` employees whose value is closest to a target, ordered by distance then id."""
    e = read_table(spark, base, "employees", ["emp_id", column]).where(F.col(column).isNotNull())
    dist = F.abs(F.col(column) - F.lit(target))
    top = e.select("emp_id", F.col(column).alias("base_salary"), dist.alias("distance")) \
        .orderBy("distance", "emp_id").limit(n)
    w = Window.orderBy("distance", "emp_id")
    # The window runs over at most n rows.
    return top.select(F.row_number().over(w).cast("int").alias("position"), "emp_id", "base_salary", "distance")


DEFAULT_SALARY_EDGES = (0.0, 40000.0, 60000.0, 80000.0, 100000.0, 1e9)

SALARY_BINS_SQL = """
WITH b AS (SELECT * FROM (VALUES (0, 0.0, 40000.0, '(0.0, 40000.0]'), (1, 40000.0, 60000.0, '(40000.0, 60000.0]'),
  (2, 60000.0, 80000.0, '(60000.0, 80000.0]'), (3, 80000.0, 100000.0, '(80000.0, 100000.0]'),
  (4, 100000.0, 1000000000.0, '(100000.0, 1000000000.0]')) t(bin_no, lower, upper, label))
SELECT CAST(b.bin_no AS INTEGER) AS bin_no, CAST(b.lower AS DOUBLE) AS lower, CAST(b.upper AS DOUBLE) AS upper, b.label,
       COUNT(e.base_salary) AS n_employees
FROM b LEFT JOIN employees e ON e.base_salary > b.lower AND e.base_salary <= b.upper
GROUP BY ALL
"""


def salary_bins(spark: SparkSession, base: str, edges=DEFAULT_SALARY_EDGES, bins: int | None = None) -> DataFrame:
    """Employees per right-closed salary bin, empty bins included.

    Given edges become literals; with ``bins`` equal-width edges come from a one-row
    extent aggregate and the first bin also holds the minimum. Counting is one aggregate
    on the bin number.
    """
    e = read_table(spark, base, "employees", ["base_salary"]).where(F.col("base_salary").isNotNull())
    x = F.col("base_salary")
    if bins is None:
        edges = [float(v) for v in edges]
        idx = F.lit(None).cast("int")
        for i in range(len(edges) - 2, -1, -1):
            idx = F.when((x > F.lit(edges[i])) & (x <= F.lit(edges[i + 1])), F.lit(i)).otherwise(idx)
        counts = e.select(idx.alias("bin_no")).where(F.col("bin_no").isNotNull()).groupBy("bin_no") \
            .agg(F.count(F.lit(1)).alias("_n"))
        rows = [(i, edges[i], edges[i + 1], f"({edges[i]!r}, {edges[i + 1]!r}]") for i in range(len(edges) - 1)]
        spine = spark.createDataFrame(rows, "bin_no int, lower double, upper double, label string")
    else:
        ext = e.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
        step = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
        raw = F.ceil((x - F.col("_lo")) / step).cast("int") - 1
        idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
        counts = e.crossJoin(F.broadcast(ext)).select(idx.alias("bin_no")).groupBy("bin_no") \
            .agg(F.count(F.lit(1)).alias("_n"))
        spine = spark.range(bins).select(F.col("id").cast("int").alias("bin_no")).crossJoin(F.broadcast(ext)).select(
            "bin_no", (F.col("_lo") + F.col("bin_no") * step).alias("lower"),
            F.when(F.col("bin_no") == bins - 1, F.col("_hi")).otherwise(
                F.col("_lo") + (F.col("bin_no") + 1) * step).alias("upper"))
        spine = spine.withColumn("label", F.format_string("(%s, %s]", F.col("lower").cast("string"),
                                                          F.col("upper").cast("string")))
    j = spine.join(counts, "bin_no", "left")
    return j.select("bin_no", "lower", "upper", "label", F.coalesce("_n", F.lit(0)).cast("long").alias("n_employees"))


def salary_by_department_gender(spark: SparkSession, base: str) -> DataFrame:
    """Mean salary per department (case variants merged under title case) with one column per gender."""
    e = read_table(spark, base, "employees", ["department", "gender", "base_salary"])
    dept = title_case(F.trim(F.col("department")))
    x = F.col("base_salary")
    return e.groupBy(dept.alias("department")).agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.avg(F.when(F.col("gender") == "Female", x)).alias("salary_female"),
        F.avg(F.when(F.col("gender") == "Male", x)).alias("salary_male"),
        F.avg(x).alias("salary_all"))


CHANGE_FROM_FIRST_SQL = """
WITH e AS (SELECT emp_id, department, CAST(year(hire_date) AS INTEGER) AS hire_year, hire_date, base_salary
           FROM employees WHERE base_salary IS NOT NULL),
f AS (SELECT department, hire_year, arg_min(base_salary, (hire_date, emp_id)) AS first_salary FROM e GROUP BY ALL)
SELECT emp_id, e.department, e.hire_year, first_salary, base_salary - first_salary AS abs_change,
       CASE WHEN first_salary = 0 THEN NULL ELSE base_salary / first_salary - 1 END AS rel_change
FROM e JOIN f ON e.department = f.department AND e.hire_year = f.hire_year
"""


def change_from_first(spark: SparkSession, base: str) -> DataFrame:
    """Salary change relative to the first hire of the same department and hire year."""
    e = read_table(spark, base, "employees", ["emp_id", "department", "hire_date", "base_salary"]) \
        .where(F.col("base_salary").isNotNull()).withColumn("hire_year", F.year("hire_date"))
    f = e.groupBy("department", "hire_year").agg(
        F.min_by("base_salary", F.struct("hire_date", "emp_id")).alias("first_salary"))
    j = e.join(f, ["department", "hire_year"])
    return j.select("emp_id", "department", "hire_year", "first_salary",
                    (F.col("base_salary") - F.col("first_salary")).alias("abs_change"),
                    F.when(F.col("first_salary") != 0, F.col("base_salary") / F.col("first_salary") - 1)
                    .alias("rel_change"))


CONTINGENCY_TABLE_SQL = """
WITH e AS (SELECT department, race FROM employees WHERE race IS NOT NULL),
c AS (SELECT department, race, COUNT(*) AS n FROM e GROUP BY ALL),
g AS (SELECT d.department, r.race FROM (SELECT DISTINCT department FROM e) d CROSS JOIN (SELECT DISTINCT race FROM e) r)
SELECT g.department, g.race, COALESCE(c.n, 0) AS n, CAST(COALESCE(c.n, 0) AS DOUBLE) AS share
FROM g LEFT JOIN c ON c.department = g.department AND c.race = g.race
"""


def contingency_table(spark: SparkSession, base: str, normalize: str | None = None) -> DataFrame:
    """Counts per (department, race) over the grid of observed values, with optional normalised shares."""
    e = read_table(spark, base, "employees", ["department", "race"]).where(F.col("race").isNotNull())
    c = e.groupBy("department", "race").agg(F.count(F.lit(1)).alias("_n"))
    grid = c.select("department").distinct().crossJoin(c.select("race").distinct())
    g = grid.join(c, ["department", "race"], "left").withColumn("n", F.coalesce("_n", F.lit(0)).cast("long"))
    if normalize is None:
        share = F.col("n").cast("double")
    elif normalize == "index":
        share = F.col("n") / F.sum("n").over(Window.partitionBy("department"))
    elif normalize == "columns":
        share = F.col("n") / F.sum("n").over(Window.partitionBy("race"))
    elif normalize == "all":
        share = F.col("n") / F.sum("n").over(Window.partitionBy())
    else:
        raise ValueError(f"unknown normalize {normalize!r}")
    return g.select("department", "race", "n", share.alias("share"))


# ---------------------------------------------------------------- catalog table round trip

DATABASE_ROUNDTRIP_SQL = """
SELECT emp_id, full_name, department, base_salary, hire_date FROM employees WHERE department = 'Library'
"""

CATALOG_DATABASE = "framewise_store"


def database_roundtrip(spark: SparkSession, base: str, department: str = "Library",
                       out_dir: str | None = None) -> DataFrame:
    """Write employees to a database table and read back one department through a pushed predicate.

    The database is the session's own catalog: a database whose files sit under the shared
    folder and a table registered in it, which only this Spark application's catalog knows.
    The table is partitioned by nothing and stored as Parquet, so the read-back filter on
    the department reaches the scan as a pushed filter and row groups are skipped by their
    statistics. Dates stay dates, as the table keeps the frame's schema.
    """
    import uuid

    from framewise.session import shared_dir

    cols = ["emp_id", "full_name", "department", "base_salary", "hire_date"]
    e = read_table(spark, base, "employees", cols)
    root = out_dir or shared_dir(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CATALOG_DATABASE} "
              f"LOCATION '{root.rstrip('/')}/{CATALOG_DATABASE}'")
    table = f"{CATALOG_DATABASE}.employees_{uuid.uuid4().hex[:12]}"
    e.write.mode("error").format("parquet").saveAsTable(table)
    return spark.table(table).where(F.col("department") == F.lit(department)).select(*cols)


# ---------------------------------------------------------------- label repair

def label_repair(spark: SparkSession, base: str, values: Mapping[str, str] | None = None) -> DataFrame:
    """Repair departments and offense categories, store both tables, and report every label's new form.

    ``values`` maps whole labels to their replacements.
    """
    values = {"HR": "Human Resources"} if values is None else values
    tables = {"employees": (read_table(spark, base, "employees"), "department"),
              "incidents": (read_distinct(spark, base, "incidents"), "offense_category_id")}
    reports = []
    for name, (rows, column) in tables.items():
        spellings = common_spellings(rows, column, values, {"dept.": "Department"})
        with_spellings(rows, column, spellings).write.parquet(new_work_dir(spark, f"repaired-{name}"))
        reports.append(spellings.select(F.lit(name).alias("source"), "label", "new_label", "n_rows", (F.col("label") != F.col("new_label")).alias("changed")))
    return reports[0].unionByName(reports[1])


# ---------------------------------------------------------------- length of service

SERVICE_ANNIVERSARIES_SQL = """
WITH e AS (SELECT emp_id, CAST(hire_date AS DATE) AS h, CAST(job_date AS DATE) AS j, DATE '2016-12-01' AS d FROM employees),
m AS (SELECT *, CASE WHEN h <= d THEN len(list_filter(range(1, 1500), lambda k: h + to_months(CAST(k AS INTEGER)) <= d)) END AS hm,
             CASE WHEN j <= d THEN len(list_filter(range(1, 1500), lambda k: j + to_months(CAST(k AS INTEGER)) <= d)) END AS jm FROM e)
SELECT emp_id, h AS hire_date, CAST(hm // 12 AS INT) AS years, CAST(hm % 12 AS INT) AS months,
  CAST(date_diff('day', CAST(h + to_months(CAST(hm AS INTEGER)) AS DATE), d) AS INT) AS days,
  CAST(h + to_months(CAST((hm // 12 + 1) * 12 AS INTEGER)) AS DATE) AS next_anniversary, CAST(jm AS INT) AS job_months
FROM m
"""


def _whole_months(start, end):
    """The most months that can be added to ``start`` without passing ``end``; null if it is later than ``end``."""
    apart = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.when(start <= end, apart - F.when(F.add_months(start, apart) > end, 1).otherwise(0)).cast("int")


def service_anniversaries(spark: SparkSession, base: str, as_of: str = "2016-12-01") -> DataFrame:
    """Each employee's completed service on ``as_of``, next work anniversary, and whole months in the current job.

    Months are always added to the original date, and end on a month's last day where the day doesn't exist.
    """
    hired, job, day = F.col("hire_date").cast("date"), F.col("job_date").cast("date"), F.lit(as_of).cast("date")
    e = read_table(spark, base, "employees", ["emp_id", "hire_date", "job_date"])
    e = e.select("emp_id", hired.alias("hire_date"), _whole_months(hired, day).alias("_m"), _whole_months(job, day).alias("job_months"))
    years = F.floor(F.col("_m") / 12).cast("int")
    return e.select("emp_id", "hire_date", years.alias("years"), (F.col("_m") % 12).alias("months"),
                    F.date_diff(day, F.add_months("hire_date", F.col("_m"))).alias("days"),
                    F.add_months("hire_date", (years + 1) * 12).alias("next_anniversary"), "job_months")
