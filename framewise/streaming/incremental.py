"""Incremental aggregation of a file stream into a stored table of running totals.

Files are read as a Structured Streaming source with a declared schema, a few files per
micro-batch. The grouped aggregate keeps one state row per key in the checkpoint, so a
restarted query resumes where it stopped and never counts a file twice. Each micro-batch
publishes the complete current totals as a version of its own, named for the batch, so
readers always find whole totals, also while one is written or after a crash.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _published(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Folder of the completely written totals of each batch; an interrupted attempt has none."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(table_dir)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path(folder, "batch=*/attempt=*/_SUCCESS")) or []
    attempts = [f.getPath().getParent() for f in found]
    return {int(a.getParent().getName().split("=", 1)[1]): a.toString() for a in attempts}


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The totals after the last finished batch."""
    versions = _published(spark, table_dir)
    if not versions:
        raise ValueError(f"no batch has finished in {table_dir}")
    return spark.read.parquet(versions[max(versions)])


def start_running_totals(spark: SparkSession, source_dir: str, schema: str, aggregate: Callable[[DataFrame], DataFrame],
                         table_dir: str, checkpoint_dir: str, files_per_batch: int = 3,
                         file_format: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Start a query that aggregates new files of ``source_dir`` and stores the running totals in ``table_dir``.

    ``aggregate`` turns the stream into a grouped aggregate. With ``available_now`` the
    query processes every file present and stops; otherwise it keeps polling. A batch that is
    run again after a restart is published once; read the result with :func:`read_totals`.
    """
    stream = (spark.readStream.format(file_format).schema(schema)
              .option("maxFilesPerTrigger", files_per_batch).load(source_dir))
    totals = aggregate(stream)

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in _published(spark, table_dir):
            batch.write.parquet(f"{table_dir}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
