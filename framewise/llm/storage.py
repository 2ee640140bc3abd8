"""Intermediate tables in the cluster's shared folder, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    What follows reads the files, so a lost executor costs no recomputation of ``df``.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned and nothing reads any more."""
    spark = df.sparkSession
    for file in df.inputFiles():
        path = spark._jvm.org.apache.hadoop.fs.Path(file)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, False)


def bounded_sample(df: DataFrame, rows: int, key: Column) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by a hash of ``key``: the same rows on every run."""
    count = df.count()
    order = F.xxhash64(key)
    near = df.where(F.pmod(order, F.lit(1 << 30)) <= F.lit(int((1 << 30) * min(1.0, 1.3 * rows / max(count, 1)))))
    return near.orderBy(order).limit(rows)
