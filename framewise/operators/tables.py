"""Whole-table operations: keyed upserts into stored tables and cell-by-cell comparison of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def latest_change_per_key(changes: DataFrame, key: str, seq: str) -> DataFrame:
    """The change with the largest sequence number for each key (a ``max_by`` aggregate, no sort)."""
    cols = [c for c in changes.columns if c != seq]
    return (changes.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("_r"))
                   .select("_r.*"))


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the completely written versions of a table, on any file system that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "version=*/_SUCCESS")) or []
    return sorted(int(f.getPath().getParent().getName().split("=", 1)[1]) for f in done)


def upsert(spark: SparkSession, table_dir: str, changes: DataFrame, key: str, seq: str) -> DataFrame:
    """Merge a batch of changes into a stored table: matching keys are replaced, new keys added.

    The stored table is a folder of versions; a merge reads the latest version, keeps rows
    whose key has no change (an anti join), adds the latest change per key, and writes the
    next version. Readers always see a complete version. The merge is idempotent: running
    the same batch again yields the same rows.
    """
    versions = _versions(spark, table_dir)
    current = spark.read.parquet(f"{table_dir}/version={versions[-1]}")
    latest = latest_change_per_key(changes, key, seq).select(*current.columns)
    kept = current.join(latest.select(key), key, "left_anti")
    merged = kept.unionByName(latest)
    nxt = f"{table_dir}/version={versions[-1] + 1}"
    merged.write.mode("error").parquet(nxt)
    return spark.read.parquet(nxt)


def create_versioned(df: DataFrame, table_dir: str) -> None:
    """Store ``df`` as the first version of a versioned table."""
    df.write.mode("error").parquet(f"{table_dir}/version=0")


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/version={_versions(spark, table_dir)[-1]}")


def compare_tables(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row per differing cell of two tables paired on ``key``; null equals null.

    Rows present on one side only give one row with column_name '*row*'. Values are compared
    with null-safe equality and reported as text.
    """
    cols = [c for c in left.columns if c != key]
    l = left.select(key, F.lit(True).alias("_inl"), *[F.col(c).alias(f"_l_{c}") for c in cols])
    r = right.select(key, F.lit(True).alias("_inr"), *[F.col(c).alias(f"_r_{c}") for c in cols])
    j = l.join(r, key, "full")
    both = F.col("_inl").isNotNull() & F.col("_inr").isNotNull()
    diffs = F.array(*[F.when(both & ~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")),
                             F.struct(F.lit(c).alias("column_name"), F.col(f"_l_{c}").cast("string").alias("left_value"),
                                      F.col(f"_r_{c}").cast("string").alias("right_value"))) for c in cols])
    one_side = F.when(~both, F.array(F.struct(F.lit("*row*").alias("column_name"),
                                              F.when(F.col("_inl").isNotNull(), F.lit("present")).alias("left_value"),
                                              F.when(F.col("_inr").isNotNull(), F.lit("present")).alias("right_value"))))
    cells = F.coalesce(one_side, F.filter(diffs, lambda x: x.isNotNull()))
    return j.select(key, F.explode(cells).alias("_c")).select(key, "_c.*")
