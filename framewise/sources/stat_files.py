"""Bulk ingestion of statistical-package files (Stata .dta) into one typed table.

Spark lists and reads the files as binary records (one per file, spread over tasks); each
task decodes its files with pandas' Stata reader and emits rows in the declared schema, with
value labels applied as categories and the file name kept for lineage.
"""

from __future__ import annotations

import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_stata_files(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Rows of every Stata file matching ``pattern`` in the declared ``schema`` plus ``source_file``."""
    names = [f.name for f in schema.fields if f.name != "source_file"]
    out_schema = StructType([f for f in schema.fields if f.name != "source_file"]).add("source_file", "string")
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")

    def decode(batches):
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                frame = pd.read_stata(io.BytesIO(content), convert_categoricals=True, convert_missing=False,
                                      preserve_dtypes=False)
                frame = frame.reindex(columns=names)
                for f in out_schema.fields:
                    if f.name in frame and f.dataType.typeName() == "string":
                        frame[f.name] = frame[f.name].astype("object").where(frame[f.name].notna(), None)
                        frame[f.name] = frame[f.name].map(lambda v: None if v is None or v == "" else str(v))
                    elif f.name in frame and f.dataType.typeName() == "date":
                        frame[f.name] = pd.to_datetime(frame[f.name]).dt.date
                frame["source_file"] = path
                yield frame

    return files.mapInPandas(decode, out_schema)
