"""Readers for text inputs: fixed-width records, delimited files with preambles and comments, per-key files.

All of them are Spark scans; parsing runs per line on the executors, with declared types rather than inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_fixed_width(spark: SparkSession, path: str, fields: Sequence[tuple[str, int, int, str]]) -> DataFrame:
    """Read fixed-width lines into typed columns.

    ``fields`` holds (name, first column, last column, type) with 1-based inclusive column
    positions. Values are trimmed; an empty or unparsable value becomes null. Blank lines
    produce nothing.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    cols = []
    for name, first, last, dtype in fields:
        raw = F.trim(F.substring("value", first, last - first + 1))
        cell = F.when(raw != "", raw)
        cols.append((cell if dtype == "string" else cell.try_cast(dtype)).alias(name))
    return lines.select(*cols)


def read_delimited_with_preamble(spark: SparkSession, path: str, schema: str, skip_rows: int = 0,
                                 comment: str | None = "#", sep: str = ",") -> DataFrame:
    """Read delimited text whose files start with preamble lines and a header, with blank and comment lines between rows.

    The first ``skip_rows`` lines of each file and the header after them are dropped, as are
    blank lines and lines starting with ``comment``. Each remaining line is parsed with the
    declared schema (quoted fields may hold the separator, but no line break).

    Large files are read by several tasks. The scan numbers the lines of a file's first part
    without gaps, so the smallest number in it tells which are the head lines; they must begin
    within that part (``spark.sql.files.maxPartitionBytes``).
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("number"))
    heads = lines.where("part = 0").groupBy("file").agg(F.min("number").alias("first"))
    body = lines.join(heads, "file").where((F.col("part") > 0) | (F.col("number") > F.col("first") + skip_rows)).where(F.trim("line") != "")
    if comment:
        body = body.where(~F.col("line").startswith(comment))
    parsed = body.select(F.from_csv("line", schema, {"sep": sep}).alias("r"))
    return parsed.select("r.*")


def read_keyed_files(spark: SparkSession, folder: str, schema: str, date_col: str, date_format: str,
                     value_col: str, keys: list[str] | None = None) -> DataFrame:
    """Read one delimited file per key (the key is the file name without extension) into a wide table.

    One row per date present in any file, one column per key in the order given (default:
    the file names, sorted), null where a file has no row for that date. The combine is one
    conditional aggregate per date.
    """
    df = (spark.read.option("header", True).schema(schema).csv(f"{folder.rstrip('/')}/*.csv")
          .withColumn("_key", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1)))
    df = df.withColumn(date_col, F.to_date(F.col(date_col), date_format))
    if keys is None:
        keys = [r[0] for r in df.select("_key").distinct().orderBy("_key").collect()]
    else:
        df = df.where(F.col("_key").isin(*keys))
    aggs = [F.max(F.when(F.col("_key") == k, F.col(value_col))).alias(k) for k in keys]
    return df.groupBy(date_col).agg(*aggs)
