"""Reading the raw Parquet tables and the clean-up every job shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Key column of each table whose rows are copies of each other when the key repeats.
COPY_KEYS = {
    "flights": "flight_id",
    "incidents": "incident_id",
    "movies": "movie_id",
    "quotes": "quote_id",
    "readings": "reading_id",
}


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan ``{base}/{name}.parquet``, pruned to ``columns`` when given."""
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def distinct_rows(df: DataFrame, name: str | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove exact repeated rows.

    When ``columns`` is given the rows are pruned first. For tables whose repeated key
    marks identical copies, the key is kept in the projection, so distinct pruned rows are
    exactly the pruned distinct rows while the shuffle carries only what the job needs.
    """
    if columns is None:
        return df.dropDuplicates()
    cols = list(columns)
    key = COPY_KEYS.get(name or "")
    if key and key not in cols:
        return df.select(key, *cols).dropDuplicates().drop(key)
    if key is None:
        # Without a copy key the projection could merge rows that differ elsewhere.
        return df.dropDuplicates().select(*cols)
    return df.select(*cols).dropDuplicates()


def read_distinct(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a table and remove exact repeated rows, pruned to ``columns``."""
    return distinct_rows(read_table(spark, base, name), name, columns)


def read_with_position(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a table with ``_pos``, the row's 0-based position in the table's stored order.

    The position comes from each file's row index plus the row counts of the files before
    it (a table with one row per file), so it is the same however the scan is split and
    needs no global sort.
    """
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    cols = list(columns) if columns else df.columns
    scanned = df.select(*cols, F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row_index"))
    sizes = scanned.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_file", F.coalesce(
        F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (scanned.join(F.broadcast(offsets), "_file")
                   .select(*cols, (F.col("_off") + F.col("_row_index")).alias("_pos")))
