"""Jobs over the wide college table (one column per student group)."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.operators import stats
from framewise.operators.features import scaled_features, usable_features
from framewise.operators.scan import global_positions
from framewise.operators.user_functions import Steps, aggregate_groups, apply_rows
from framewise.session import new_work_dir
from framewise.sources.tables import read_table

# The nine student-group share columns, in their listed order.
SHARE_GROUPS = ["white", "black", "hisp", "asian", "aian", "nhpi", "2mor", "nra", "unkn"]
SHARES = [f"ugds_{g}" for g in SHARE_GROUPS]


def _first_largest(cols: list[str], names: list[str]) -> Column:
    """Name of the column holding the row's largest non-null value; ties go to the earlier column."""
    top = F.greatest(*[F.col(c) for c in cols])
    out = F.lit(None).cast("string")
    for c, n in reversed(list(zip(cols, names))):
        out = F.when(F.col(c) == top, F.lit(n)).otherwise(out)
    return out


COLLEGE_DIVERSITY_SQL = (
    "WITH c AS (SELECT unitid, instnm, "
    + " + ".join(f"CASE WHEN {s} >= 0.15 THEN 1 ELSE 0 END" for s in SHARES) + " AS n_diverse, "
    + "CASE " + " ".join(f"WHEN {s} = GREATEST({', '.join(SHARES)}) THEN '{g}'" for s, g in zip(SHARES, SHARE_GROUPS))
    + " END AS dominant_group FROM colleges WHERE NOT (" + " AND ".join(f"{s} IS NULL" for s in SHARES) + ")) "
    + "SELECT unitid, instnm, CAST(n_diverse AS INTEGER) AS n_diverse, dominant_group, "
    + "COUNT(*) OVER (PARTITION BY n_diverse) AS n_colleges_same FROM c"
)


def college_diversity(spark: SparkSession, base: str, threshold: float = 0.15) -> DataFrame:
    """Per college, how many student-group shares reach a threshold, its dominant group, and how common its count is."""
    c = read_table(spark, base, "colleges", ["unitid", "instnm", *SHARES])
    c = c.where(~F.coalesce(*[F.col(s) for s in SHARES]).isNull())
    n_div = sum((F.when(F.col(s) >= threshold, 1).otherwise(0) for s in SHARES), F.lit(0))
    c = c.select("unitid", "instnm", n_div.cast("int").alias("n_diverse"),
                 _first_largest(SHARES, SHARE_GROUPS).alias("dominant_group"))
    same = c.groupBy("n_diverse").agg(F.count(F.lit(1)).alias("n_colleges_same"))
    return c.join(F.broadcast(same), "n_diverse").select("unitid", "instnm", "n_diverse", "dominant_group",
                                                         "n_colleges_same")


def _long_sat(c: DataFrame) -> DataFrame:
    return c.unpivot(["unitid", "stabbr"], ["satvrmid", "satmtmid"], "column_name", "x").where(F.col("x").isNotNull())


COLLEGE_MAX_DEVIATION_SQL = """
WITH l AS (SELECT unitid, stabbr, 'satvrmid' AS column_name, satvrmid AS x FROM colleges WHERE satvrmid IS NOT NULL
           UNION ALL SELECT unitid, stabbr, 'satmtmid', satmtmid FROM colleges WHERE satmtmid IS NOT NULL),
s AS (SELECT stabbr, column_name, AVG(x) AS m, STDDEV_SAMP(x) AS sd, COUNT(*) AS n FROM l GROUP BY ALL)
SELECT l.stabbr, l.column_name, s.n AS n_values, MAX(ABS(x - m) / sd) AS max_abs_z,
       arg_max(unitid, (ABS(x - m) / sd, -unitid)) AS unitid
FROM l JOIN s ON l.stabbr = s.stabbr AND l.column_name = s.column_name
WHERE s.n >= 2 AND s.sd > 0 GROUP BY l.stabbr, l.column_name, s.n
"""


def college_max_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Per region and SAT column, the largest absolute z-score of any college and which college holds it."""
    c = read_table(spark, base, "colleges", ["unitid", "stabbr", "satvrmid", "satmtmid"])
    long = _long_sat(c)
    s = long.groupBy("stabbr", "column_name").agg(F.avg("x").alias("_m"), F.stddev_samp("x").alias("_sd"),
                                                  F.count(F.lit(1)).alias("n_values")) \
        .where((F.col("n_values") >= 2) & (F.col("_sd") > 0))
    j = long.join(s, ["stabbr", "column_name"])
    z = F.abs(F.col("x") - F.col("_m")) / F.col("_sd")
    return j.groupBy("stabbr", "column_name", "n_values").agg(
        F.max(z).alias("max_abs_z"), F.max_by("unitid", F.struct(z, -F.col("unitid"))).alias("unitid"))


ARG_EXTREME_SQL = (
    "WITH c AS (SELECT *, CASE " + " ".join(f"WHEN {s} = GREATEST({', '.join(SHARES)}) THEN '{s}'" for s in SHARES)
    + " END AS top_col FROM colleges) "
    "SELECT stabbr, arg_max(unitid, (ugds, -unitid)) FILTER (WHERE ugds IS NOT NULL) AS unitid, "
    "arg_max(instnm, (ugds, -unitid)) FILTER (WHERE ugds IS NOT NULL) AS instnm, MAX(ugds) AS max_ugds, "
    "COUNT(*) FILTER (WHERE top_col = 'ugds_white') AS n_largest_white_share FROM c GROUP BY stabbr"
)


def arg_extreme(spark: SparkSession, base: str) -> DataFrame:
    """Per region, the college with the most undergraduates, and how many colleges have white as their largest share."""
    c = read_table(spark, base, "colleges", ["unitid", "instnm", "stabbr", "ugds", *SHARES])
    top = _first_largest(SHARES, SHARES)
    key = F.when(F.col("ugds").isNotNull(), F.struct(F.col("ugds"), -F.col("unitid")))
    return c.groupBy("stabbr").agg(
        F.max_by(F.struct("unitid", "instnm"), key).alias("_b"), F.max("ugds").alias("max_ugds"),
        F.count(F.when(top == "ugds_white", 1)).alias("n_largest_white_share")
    ).select("stabbr", F.col("_b.unitid").alias("unitid"), F.col("_b.instnm").alias("instnm"), "max_ugds",
             "n_largest_white_share")


EXTREME_COLUMNS = ["satvrmid", "satmtmid", "ugds", "pctpell"]

FLAG_EXTREMES_SQL = " UNION ALL ".join(
    f"SELECT unitid, '{c}' AS column_name, '{k}' AS kind, {c} AS value FROM colleges "
    f"WHERE {c} = (SELECT {k.upper()}({c}) FROM colleges)" for c in EXTREME_COLUMNS for k in ("max", "min"))


def flag_extremes(spark: SparkSession, base: str, columns=tuple(EXTREME_COLUMNS)) -> DataFrame:
    """Rows holding any column's maximum or minimum, one row per (college, column, kind)."""
    cols = list(columns)
    c = read_table(spark, base, "colleges", ["unitid", *cols])
    ext = c.agg(*[F.max(x).alias(f"_max_{x}") for x in cols], *[F.min(x).alias(f"_min_{x}") for x in cols])
    long = c.unpivot("unitid", cols, "column_name", "value").where(F.col("value").isNotNull())
    bounds = ext.select(F.explode(F.array(*[F.struct(F.lit(x).alias("column_name"), F.col(f"_max_{x}").alias("_mx"),
                                                     F.col(f"_min_{x}").alias("_mn")) for x in cols])).alias("_b")) \
        .select("_b.*")
    j = long.join(F.broadcast(bounds), "column_name")
    hits = j.select("unitid", "column_name", F.explode(F.array(
        F.when(F.col("value") == F.col("_mx"), F.lit("max")), F.when(F.col("value") == F.col("_mn"), F.lit("min"))
    )).alias("kind"), "value")
    return hits.where(F.col("kind").isNotNull()).select("unitid", "column_name", "kind", "value")


GROUP_FILTER_SQL = """
SELECT unitid, stabbr, ugds FROM colleges WHERE stabbr IN (
  SELECT stabbr FROM colleges GROUP BY stabbr
  HAVING AVG(CASE WHEN ugds >= 1000 THEN 1.0 ELSE 0.0 END) >= 0.5)
"""


def group_filter(spark: SparkSession, base: str, threshold: float = 0.5, min_ugds: float = 1000) -> DataFrame:
    """Every college of the regions where at least a share of colleges are large (aggregate, then semi-join)."""
    c = read_table(spark, base, "colleges", ["unitid", "stabbr", "ugds"])
    passing = c.groupBy("stabbr").agg(F.avg(F.when(F.col("ugds") >= min_ugds, 1.0).otherwise(0.0)).alias("_s")) \
        .where(F.col("_s") >= threshold).select("stabbr")
    return c.join(passing, "stabbr", "left_semi").select("unitid", "stabbr", "ugds")


MELT_LONG_SQL = " UNION ALL ".join(
    f"SELECT unitid, instnm, '{g}' AS \"group\", {s} AS share FROM colleges" for s, g in zip(SHARES, SHARE_GROUPS))


def melt_long(spark: SparkSession, base: str, dropna: bool = False) -> DataFrame:
    """The nine share columns unpivoted into one row per (college, group)."""
    c = read_table(spark, base, "colleges", ["unitid", "instnm", *SHARES])
    renamed = c.select("unitid", "instnm", *[F.col(s).alias(g) for s, g in zip(SHARES, SHARE_GROUPS)])
    long = renamed.unpivot(["unitid", "instnm"], SHARE_GROUPS, "group", "share")
    return long.where(F.col("share").isNotNull()) if dropna else long


COMPOUND_HEADER_TIDY_SQL = """
SELECT unitid, 'vr' AS section, satvrmid AS mid FROM colleges WHERE satvrmid IS NOT NULL
UNION ALL SELECT unitid, 'mt', satmtmid FROM colleges WHERE satmtmid IS NOT NULL
"""


def compound_header_tidy(spark: SparkSession, base: str) -> DataFrame:
    """Columns named sat + section + statistic unpivoted, the name split into section and statistic, statistic pivoted back."""
    c = read_table(spark, base, "colleges", ["unitid", "satvrmid", "satmtmid"])
    long = c.unpivot("unitid", ["satvrmid", "satmtmid"], "name", "value").where(F.col("value").isNotNull())
    parts = long.select("unitid", F.regexp_extract("name", "^sat(vr|mt)(mid)$", 1).alias("section"),
                        F.regexp_extract("name", "^sat(vr|mt)(mid)$", 2).alias("statistic"), "value")
    return parts.groupBy("unitid", "section").pivot("statistic", ["mid"]).agg(F.first("value"))


def null_profile(spark: SparkSession, base: str, table: str = "colleges") -> DataFrame:
    """Per column: rows, missing values (null, or NaN in float columns) and their share, in one aggregate."""
    df = read_table(spark, base, table)
    float_cols = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        miss = F.col(c).isNull() | F.isnan(F.col(c)) if c in float_cols else F.col(c).isNull()
        aggs.append(F.count(F.when(miss, 1)).alias(c))
    counts = df.agg(*aggs)
    long = counts.unpivot("_rows", df.columns, "column_name", "n_missing")
    return long.select("column_name", F.col("_rows").alias("n_rows"), "n_missing",
                       (F.col("n_missing") / F.col("_rows")).alias("missing_share"))


NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

NUMERIC_TEXT_CAST_SQL = """
SELECT unitid, TRY_CAST(CASE WHEN regexp_full_match(trim(md_earn_wne_p10), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trim(md_earn_wne_p10) END AS DOUBLE) AS earnings,
  TRY_CAST(CASE WHEN regexp_full_match(trim(grad_debt_mdn_supp), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trim(grad_debt_mdn_supp) END AS DOUBLE) AS debt,
  md_earn_wne_p10 IS NOT NULL AND NOT regexp_full_match(trim(md_earn_wne_p10), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS earnings_bad,
  grad_debt_mdn_supp IS NOT NULL AND NOT regexp_full_match(trim(grad_debt_mdn_supp), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS debt_bad
FROM colleges
"""


def to_number(col) -> tuple[Column, Column]:
    """(value, bad): the trimmed text as a double when it is wholly a decimal number, and whether it failed."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    ok = c.rlike(NUMBER_PATTERN)
    return F.when(ok, c.try_cast("double")), c.isNotNull() & ~ok


def numeric_text_cast(spark: SparkSession, base: str) -> DataFrame:
    """Earnings and debt stored as text turned into numbers, with unparsable values flagged."""
    c = read_table(spark, base, "colleges", ["unitid", "md_earn_wne_p10", "grad_debt_mdn_supp"])
    e, eb = to_number("md_earn_wne_p10")
    d, db = to_number("grad_debt_mdn_supp")
    return c.select("unitid", e.alias("earnings"), d.alias("debt"), eb.alias("earnings_bad"), db.alias("debt_bad"))


def quantile_bins(spark: SparkSession, base: str, q: int = 4) -> DataFrame:
    """Each college's quantile bin of undergraduate count (right-closed, equal edges merged).

    The q + 1 exact edges come from running counts over parts of the values, and reach every task as a small array.
    """
    c = read_table(spark, base, "colleges", ["unitid", "ugds"])
    edges = stats.table_quantiles(c, ["ugds"], [i / q for i in range(q + 1)]).agg(F.array_sort(F.collect_set("quantile")).alias("_e"))
    j = c.crossJoin(F.broadcast(edges))
    x = F.col("ugds")
    # Count the edges below x; x travels in the fold's state so the step reads only its arguments.
    below = F.aggregate("_e", F.struct(x.alias("x"), F.lit(0).alias("n")),
                        lambda acc, e: F.struct(acc["x"].alias("x"),
                                                (acc["n"] + F.when(e < acc["x"], 1).otherwise(0)).alias("n")))["n"]
    b = F.greatest(below - 1, F.lit(0))
    b = F.least(b, F.size("_e") - 2)
    return j.select("unitid", "ugds", F.when(x.isNotNull(), b).cast("int").alias("bin_no"),
                    F.when(x.isNotNull(), F.element_at("_e", b + 1)).alias("bin_lower"),
                    F.when(x.isNotNull(), F.element_at("_e", b + 2)).alias("bin_upper"))


QUANTILE_BINS_SQL = """
WITH e AS (SELECT list_sort(list_distinct([QUANTILE_CONT(ugds, 0.0), QUANTILE_CONT(ugds, 0.25), QUANTILE_CONT(ugds, 0.5),
             QUANTILE_CONT(ugds, 0.75), QUANTILE_CONT(ugds, 1.0)])) AS e FROM colleges),
b AS (SELECT unitid, ugds, e, LEAST(GREATEST(len(list_filter(e, lambda v: v < ugds)) - 1, 0), len(e) - 2) AS bin FROM colleges, e)
SELECT unitid, ugds, CASE WHEN ugds IS NOT NULL THEN CAST(bin AS INTEGER) END AS bin_no,
       CASE WHEN ugds IS NOT NULL THEN e[bin + 1] END AS bin_lower, CASE WHEN ugds IS NOT NULL THEN e[bin + 2] END AS bin_upper
FROM b
"""


ZSCORE_MINMAX_SQL = """
WITH s AS (SELECT AVG(satvrmid) AS mv, STDDEV_SAMP(satvrmid) AS sv, MIN(satvrmid) AS lv, MAX(satvrmid) AS hv,
                  AVG(satmtmid) AS mm, STDDEV_SAMP(satmtmid) AS sm, MIN(satmtmid) AS lm, MAX(satmtmid) AS hm FROM colleges)
SELECT unitid, CASE WHEN sv > 0 THEN (satvrmid - mv) / sv END AS satvrmid_z,
  CASE WHEN hv > lv THEN (satvrmid - lv) / (hv - lv) END AS satvrmid_minmax,
  CASE WHEN sm > 0 THEN (satmtmid - mm) / sm END AS satmtmid_z,
  CASE WHEN hm > lm THEN (satmtmid - lm) / (hm - lm) END AS satmtmid_minmax
FROM colleges, s
"""


def zscore_minmax(spark: SparkSession, base: str, by: str | None = None,
                  columns=("satvrmid", "satmtmid")) -> DataFrame:
    """Z-score and min-max scaling of columns, overall or within groups (statistics joined back)."""
    cols = list(columns)
    keys = [by] if by else []
    c = read_table(spark, base, "colleges", ["unitid", *keys, *cols])
    aggs = []
    for x in cols:
        aggs += [F.avg(x).alias(f"_m_{x}"), F.stddev_samp(x).alias(f"_s_{x}"), F.min(x).alias(f"_lo_{x}"),
                 F.max(x).alias(f"_hi_{x}")]
    s = c.groupBy(*keys).agg(*aggs)
    j = c.join(s, keys) if keys else c.crossJoin(F.broadcast(s))
    out = ["unitid"]
    for x in cols:
        out.append(F.when(F.col(f"_s_{x}") > 0, (F.col(x) - F.col(f"_m_{x}")) / F.col(f"_s_{x}")).alias(f"{x}_z"))
        rng = F.col(f"_hi_{x}") - F.col(f"_lo_{x}")
        out.append(F.when(rng > 0, (F.col(x) - F.col(f"_lo_{x}")) / rng).alias(f"{x}_minmax"))
    return j.select(*out)


WEIGHTED_MEANS_SQL = """
SELECT stabbr,
  SUM(CASE WHEN pctpell IS NOT NULL AND ugds > 0 THEN ugds * pctpell END) /
    SUM(CASE WHEN pctpell IS NOT NULL AND ugds > 0 THEN ugds END) AS weighted_mean,
  EXP(AVG(CASE WHEN pctpell > 0 THEN LN(pctpell) END)) AS geometric_mean,
  COUNT(CASE WHEN pctpell > 0 THEN 1 END) / SUM(CASE WHEN pctpell > 0 THEN 1 / pctpell END) AS harmonic_mean
FROM colleges GROUP BY stabbr
"""


def weighted_means(spark: SparkSession, base: str) -> DataFrame:
    """Per region, the enrollment-weighted, geometric and harmonic means of the Pell share."""
    c = read_table(spark, base, "colleges", ["stabbr", "pctpell", "ugds"])
    return stats.weighted_means(c, "stabbr", "pctpell", "ugds")


PROJECTION_SUMMARY_SQL = (
    "WITH c AS (SELECT * FROM colleges WHERE " + " AND ".join(f"{s} IS NOT NULL" for s in SHARES) + "), "
    "m AS (SELECT " + ", ".join(f"MIN({s}) AS lo_{i}, MAX({s}) AS hi_{i}" for i, s in enumerate(SHARES)) + " FROM c), "
    "s AS (SELECT stabbr, " + ", ".join(
        f"CASE WHEN hi_{i} > lo_{i} THEN ({s} - lo_{i}) / (hi_{i} - lo_{i}) ELSE 0 END AS s{i}" for i, s in enumerate(SHARES))
    + " FROM c, m), p AS (SELECT stabbr, " + " + ".join(f"s{i}" for i in range(9)) + " AS tot, "
    + " + ".join(f"s{i} * {math.cos(2 * math.pi * i / 9)!r}" for i in range(9)) + " AS nx, "
    + " + ".join(f"s{i} * {math.sin(2 * math.pi * i / 9)!r}" for i in range(9)) + " AS ny FROM s) "
    "SELECT stabbr, COUNT(*) AS n, AVG(nx / tot) AS mean_x, AVG(ny / tot) AS mean_y FROM p WHERE tot <> 0 GROUP BY stabbr"
)


def projection_summary(spark: SparkSession, base: str) -> DataFrame:
    """RadViz coordinates of colleges from min-max scaled shares, averaged per region."""
    c = read_table(spark, base, "colleges", ["stabbr", *SHARES])
    c = c.where(all_of([F.col(s).isNotNull() for s in SHARES]))
    ext = c.agg(*[F.min(s).alias(f"_lo{i}") for i, s in enumerate(SHARES)],
                *[F.max(s).alias(f"_hi{i}") for i, s in enumerate(SHARES)])
    j = c.crossJoin(F.broadcast(ext))
    scaled = [F.when(F.col(f"_hi{i}") > F.col(f"_lo{i}"), (F.col(s) - F.col(f"_lo{i}")) / (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
              .otherwise(F.lit(0.0)) for i, s in enumerate(SHARES)]
    tot = sum(scaled[1:], scaled[0])
    nx = sum((sv * F.lit(math.cos(2 * math.pi * i / 9)) for i, sv in enumerate(scaled)), F.lit(0.0))
    ny = sum((sv * F.lit(math.sin(2 * math.pi * i / 9)) for i, sv in enumerate(scaled)), F.lit(0.0))
    p = j.select("stabbr", tot.alias("_t"), nx.alias("_x"), ny.alias("_y")).where(F.col("_t") != 0)
    return p.groupBy("stabbr").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("_x") / F.col("_t")).alias("mean_x"),
                                   F.avg(F.col("_y") / F.col("_t")).alias("mean_y"))


def all_of(conds: list[Column]) -> Column:
    """Conjunction of several conditions."""
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


SORTED_ROWS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY stabbr ASC NULLS LAST, ugds DESC NULLS LAST, unitid ASC NULLS LAST) - 1 AS position,
       unitid, stabbr, ugds FROM colleges
"""


def sorted_rows(spark: SparkSession, base: str) -> DataFrame:
    """Colleges in (region ascending, enrollment descending, id) order, nulls last, with their positions."""
    c = read_table(spark, base, "colleges", ["unitid", "stabbr", "ugds"])
    order = [F.col("stabbr").asc_nulls_last(), F.col("ugds").desc_nulls_last(), F.col("unitid").asc_nulls_last()]
    return global_positions(c, order).select("position", "unitid", "stabbr", "ugds")


# ---------------------------------------------------------------- sinks

DELIMITED_COLUMNS = ["unitid", "instnm", "ugds", "ugds_white", "md_earn_wne_p10"]


def write_delimited(df: DataFrame, path: str, sep: str = "|", na_rep: str = "NA", float_decimals: int = 3,
                    header: bool = True, compression: str = "gzip") -> None:
    """Write delimited text: floats rounded half-even and printed with fixed decimals, nulls as ``na_rep``."""
    cols = []
    for f in df.schema.fields:
        name = f.name
        if f.dataType.typeName() in ("double", "float"):
            v = F.when(F.col(name).isNotNull(),
                       F.format_string(f"%.{float_decimals}f", F.bround(F.col(name), float_decimals)))
        else:
            v = F.col(name).cast("string")
        cols.append(F.coalesce(v, F.lit(na_rep)).alias(name))
    (df.select(*cols).write.mode("error").option("sep", sep).option("header", header)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("compression", compression).csv(path))


def delimited_write(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write colleges as gzip-compressed, '|'-separated text with a header, and read the files back as text."""
    c = read_table(spark, base, "colleges")
    path = out_dir or new_work_dir(spark, "delimited_write")
    write_delimited(c, path)
    schema = ", ".join(f"`{f}` string" for f in c.columns)
    back = (spark.read.option("sep", "|").option("header", True).option("nullValue", "\u0000").option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))
    return back.select(*DELIMITED_COLUMNS)


# ---------------------------------------------------------------- user functions

def group_apply_user(spark: SparkSession, base: str) -> DataFrame:
    """A user function run on each region's colleges that returns a small table of means (group in, table out).

    Spark shuffles the rows by region and hands each region to the function as one pandas
    frame (Arrow batches), so a region must fit in a worker's memory. The function is
    defined inside the job so that it travels to the workers by value.
    """
    c = read_table(spark, base, "colleges", ["stabbr", "pctpell", "ugds"])

    def means_of_group(pdf: pd.DataFrame) -> pd.DataFrame:
        """Arithmetic, enrollment-weighted, geometric and harmonic means of the Pell share of one region."""
        import numpy as np

        x = pdf["pctpell"].astype(float)
        w = pdf["ugds"].astype(float)
        ok = x.notna()
        okw = ok & w.notna() & (w > 0)
        pos = ok & (x > 0)
        arith = float(x[ok].mean()) if ok.any() else None
        wmean = float((x[okw] * w[okw]).sum() / w[okw].sum()) if okw.any() else None
        geo = float(np.exp(np.log(x[pos]).mean())) if pos.any() else None
        harm = float(pos.sum() / (1.0 / x[pos]).sum()) if pos.any() else None
        return pd.DataFrame([{"stabbr": pdf["stabbr"].iloc[0], "n": int(len(pdf)), "arithmetic_mean": arith,
                              "weighted_mean": wmean, "geometric_mean": geo, "harmonic_mean": harm}])

    schema = ("stabbr string, n long, arithmetic_mean double, weighted_mean double, geometric_mean double, "
              "harmonic_mean double")
    return c.groupBy("stabbr").applyInPandas(means_of_group, schema)


def share_between(low: float, high: float) -> Steps:
    """A user aggregate of one column: the share of values within [low, high] (nulls count as outside)."""
    return Steps(state="inside long, total long", start=lambda: (0, 0),
                 add=lambda state, rows: (state[0] + int(rows.iloc[:, 0].between(low, high).sum()), state[1] + len(rows)),
                 merge=lambda one, two: (one[0] + two[0], one[1] + two[1]), finish=lambda state: state[0] / state[1])


def user_aggregate(spark: SparkSession, base: str, low: float = 1000, high: float = 10000) -> DataFrame:
    """Per region and religious affiliation, a parameterised user aggregate: the share of colleges with enrollment in a range."""
    c = read_table(spark, base, "colleges", ["stabbr", "relaffil", "ugds"])
    return aggregate_groups(c, ["stabbr", "relaffil"], ["ugds"], share_between(float(low), float(high)), "share_between double")


def name_keys(names: pd.Series) -> pd.Series:
    """A key that stays the same if a name is written with other accents, case, marks or order of words."""
    import unicodedata

    def key(name: str | None) -> str | None:
        if name is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)).casefold()
        return " ".join(sorted("".join(c if c.isalnum() else " " for c in letters).split()))

    return names.map(key, na_action=None)


def college_name_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each college with a matching key for its name and city, for joins with lists that write names differently.

    Decomposing letters and sorting words needs Python's Unicode tables, so whole rows go
    through a user function in batches.
    """
    c = read_table(spark, base, "colleges", ["unitid", "instnm", "city"])

    def keyed(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"unitid": rows["unitid"], "instnm": rows["instnm"], "match_key": name_keys(rows["instnm"]) + " | " + name_keys(rows["city"])})

    return apply_rows(c, keyed, "unitid long, instnm string, match_key string")


# ---------------------------------------------------------------- row-wise statistics and types

def share_row_stats(spark: SparkSession, base: str, majority: float = 0.5) -> DataFrame:
    """Per college, statistics across its nine student-group shares, skipping missing shares.

    Sum, mean, smallest and largest share, how many shares are present, whether any group
    holds at least ``majority``, and whether every present share is below it. The sum of no
    shares is 0 and the other statistics of none are null, so colleges without enrolment
    data stay in the result. A single projection over the table.
    """
    from framewise.operators.frames import reduce_row

    c = read_table(spark, base, "colleges", ["unitid", "instnm", *SHARES])
    majority_flags = [f"_maj_{g}" for g in SHARE_GROUPS]
    c = c.select("unitid", "instnm", *SHARES,
                 *[F.when(F.col(s).isNotNull(), F.col(s) >= majority).alias(m) for s, m in zip(SHARES, majority_flags)])
    return c.select("unitid", "instnm",
                    reduce_row(SHARES, "sum").alias("share_sum"),
                    reduce_row(SHARES, "mean").alias("share_mean"),
                    reduce_row(SHARES, "min").alias("share_min"),
                    reduce_row(SHARES, "max").alias("share_max"),
                    reduce_row(SHARES, "count").alias("n_shares"),
                    reduce_row(majority_flags, "any").alias("any_majority"),
                    (~reduce_row(majority_flags, "any")).alias("all_below_majority"))


def column_type_narrowing(spark: SparkSession, base: str) -> DataFrame:
    """For each college column, its stored type and the tightest type all its values fit.

    Whole-number columns stored as doubles or text narrow to the smallest integer type that
    holds their range; numbers stored as text become double; text with any non-number
    (such as a suppression word) stays text. One aggregate pass over the table decides
    every column; the answer is a row per column.
    """
    from framewise.operators.frames import narrowest_types

    c = read_table(spark, base, "colleges")
    chosen = narrowest_types(c)
    rows = [(i, name, dtype, chosen[name]) for i, (name, dtype) in enumerate(c.dtypes)]
    return spark.createDataFrame(rows, "position int, column_name string, stored_type string, narrowest_type string")


def andrews_curves(spark: SparkSession, base: str, samples: int = 200, class_column: str = "stabbr") -> DataFrame:
    """Mean Andrews curve of the nine student-group shares per class, on ``samples`` points of [-pi, pi].

    A college's curve is f(t) = x1/sqrt(2) + x2 sin t + x3 cos t + x4 sin 2t + x5 cos 2t + ...
    Since f is linear in the shares, the mean of a class's curves is the curve of its mean
    shares: one grouped average (map-side combined), then each class's row is expanded into
    the sample points by a generator. Colleges missing any share are left out, as their
    curve is undefined.
    """
    c = read_table(spark, base, "colleges", [class_column, *SHARES])
    c = c.where(F.col(class_column).isNotNull())
    for s in SHARES:
        c = c.where(F.col(s).isNotNull())
    means = c.groupBy(class_column).agg(F.count(F.lit(1)).alias("n_colleges"),
                                        *[F.avg(s).alias(s) for s in SHARES])
    step = 2 * math.pi / (samples - 1)
    pts = means.select(class_column, "n_colleges", *SHARES,
                       F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("sample"))
    t = F.lit(-math.pi) + F.col("sample") * F.lit(step)
    curve = F.col(SHARES[0]) / F.lit(math.sqrt(2.0))
    for k, pair in enumerate(range(1, len(SHARES), 2), start=1):
        curve = curve + F.col(SHARES[pair]) * F.sin(t * k)
        if pair + 1 < len(SHARES):
            curve = curve + F.col(SHARES[pair + 1]) * F.cos(t * k)
    return pts.select(class_column, F.col("sample").cast("int").alias("sample"), t.alias("t"),
                      curve.alias("mean_curve"), "n_colleges")


# ---------------------------------------------------------------- a region's leading group

LEADING_GROUP_GAP_SQL = (
    "WITH l AS (SELECT stabbr, i, name, SUM(ugds * share) AS n, SUM(ugds) AS total FROM ("
    + " UNION ALL ".join(f"SELECT stabbr, {i} AS i, '{s}' AS name, ugds, {s} AS share FROM colleges" for i, s in enumerate(SHARES))
    + ") WHERE ugds IS NOT NULL AND NOT isnan(ugds) AND share IS NOT NULL AND NOT isnan(share) GROUP BY ALL), "
    "g AS (SELECT stabbr, name, n / NULLIF(total, 0) AS region_share FROM l QUALIFY ROW_NUMBER() OVER (PARTITION BY stabbr ORDER BY ROUND(n, 6) DESC, i) = 1), "
    "c AS (SELECT unitid, c.stabbr, name AS leading_group, region_share, CASE name "
    + " ".join(f"WHEN '{s}' THEN CASE WHEN isnan({s}) THEN NULL ELSE {s} END" for s in SHARES)
    + " END AS own_share FROM colleges c LEFT JOIN g ON c.stabbr IS NOT DISTINCT FROM g.stabbr) SELECT *, own_share - region_share AS gap FROM c"
)


def leading_group_gap(spark: SparkSession, base: str) -> DataFrame:
    """Per college, its share of the student group that leads in its region, compared with the region's share.

    A group's headcount sums enrolment times share over the region's colleges that state both, and
    the region's share divides it by those colleges' enrolment. Equal headcounts (to a millionth
    of a student) go to the first group in the table's order. The regional figures are one row per region.
    """
    from framewise.operators.frames import row_lookup
    from framewise.operators.windows import as_missing

    c = read_table(spark, base, "colleges", ["unitid", "stabbr", "ugds", *SHARES])
    c = c.withColumns({x: as_missing(x) for x in ("ugds", *SHARES)})
    stated = {s: F.when(F.col(s).isNotNull(), F.col("ugds")) for s in SHARES}
    sums = c.groupBy("stabbr").agg(*[F.sum(F.col("ugds") * F.col(s)).alias(s) for s in SHARES], *[F.sum(stated[s]).alias(f"{s}_of") for s in SHARES])
    rounded = sums.select("*", *[F.round(s, 6).alias(f"{s}_rounded") for s in SHARES])
    leading = rounded.withColumn("leading_group", _first_largest([f"{s}_rounded" for s in SHARES], SHARES))
    headcount, enrolled = row_lookup(F.col("leading_group"), SHARES), row_lookup(F.concat("leading_group", F.lit("_of")), [f"{s}_of" for s in SHARES])
    regions = leading.select(F.col("stabbr").alias("_region"), "leading_group", F.when(enrolled != 0, headcount / enrolled).alias("region_share"))
    own = row_lookup(F.col("leading_group"), SHARES)
    return c.join(regions, F.col("stabbr").eqNullSafe(F.col("_region")), "left").select(
        "unitid", "stabbr", "leading_group", "region_share", own.alias("own_share"), (own - F.col("region_share")).alias("gap"))


# ---------------------------------------------------------------- features for models

_NUMBERS = ["hbcu", "menonly", "womenonly", "distanceonly", "satvrmid", "satmtmid", "ugds", *SHARES, "pptug_ef", "curroper", "pctpell", "pctfloan", "ug25abv"]

COLLEGE_FEATURES_SQL = (
    "WITH l AS (" + " UNION ALL ".join(f"SELECT unitid, stabbr, '{c}' AS feature, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x FROM colleges" for c in _NUMBERS)
    + "), k AS (SELECT feature, MEDIAN(x) AS overall FROM l GROUP BY feature HAVING COUNT(*) - COUNT(x) <= 0.5 * COUNT(*) AND MIN(x) < MAX(x)), "
    "m AS (SELECT stabbr, feature, MEDIAN(x) AS local FROM l GROUP BY ALL), "
    "f AS (SELECT unitid, l.feature, COALESCE(x, local, overall) AS value, x IS NULL AS was_filled FROM l JOIN k ON l.feature = k.feature "
    "JOIN m ON l.feature = m.feature AND l.stabbr IS NOT DISTINCT FROM m.stabbr) "
    "SELECT *, (value - AVG(value) OVER w) / STDDEV_SAMP(value) OVER w AS scaled FROM f WINDOW w AS (PARTITION BY feature)"
)


def college_features(spark: SparkSession, base: str, max_missing: float = 0.5) -> DataFrame:
    """Each college's numbers as complete, scaled features: gaps take the region's median, sparse or constant columns are dropped.

    :func:`framewise.operators.features.usable_features` tells which columns were dropped and why.
    """
    c = read_table(spark, base, "colleges")
    kept, _ = usable_features(c, exclude=["unitid", "relaffil"], max_missing=max_missing)
    return scaled_features(c, "unitid", "stabbr", kept)
