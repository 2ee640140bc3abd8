"""Validated ingestion of delimited feeds: typed rows go to a partitioned table, bad lines to a quarantine.

Lines are read as text and parsed with the declared schema in the same pass, so every line
read ends up in exactly one place: as a valid row, or as a quarantined line with its
reason.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framewise.functions.datetimes import parse_mixed_timestamp, parse_signed_duration

def validate_delimited(spark: SparkSession, path: str, schema: StructType, header: str, sep: str = ",") -> DataFrame:
    """Parse delimited lines (header lines dropped) into typed columns plus a ``_reason`` for bad lines.

    A line is bad when its field count differs from the schema ('field_count') or a
    non-empty field does not parse as its type ('type:<column>'). Empty fields are nulls.
    """
    names = schema.fieldNames()
    text_schema = ", ".join(f"`{n}` string" for n in names)
    lines = spark.read.text(path).where(F.col("value") != header).withColumnRenamed("value", "_line")
    # The line is parsed into one more column than declared, so extra fields show up; for the
    # field count, quoted fields are blanked first, as they may hold the separator.
    probe_schema = text_schema + ", `_extra` string"
    parsed = lines.select("_line", F.from_csv("_line", probe_schema, {"sep": sep}).alias("_p"))
    n_fields = F.size(F.split(F.regexp_replace("_line", '"([^"]|"")*"', '"'), re.escape(sep), -1))
    typed = []
    reasons = [F.when((n_fields != len(names)) | F.col("_p._extra").isNotNull(), F.lit("field_count"))]
    for f in schema.fields:
        raw = F.col(f"_p.`{f.name}`")
        t = f.dataType.simpleString()
        if t == "string":
            val = raw
        elif t == "timestamp_ntz":
            # Text in the ISO form casts straight to a zone-free timestamp; no session zone is involved.
            val = F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"),
                         raw.try_cast("timestamp_ntz"))
        else:
            val = raw.try_cast(t)
        bad = raw.isNotNull() & (raw != "") & val.isNull()
        reasons.append(F.when(bad, F.lit(f"type:{f.name}")))
        typed.append(F.when(raw != "", val).alias(f.name))
    reason = F.coalesce(*reasons)
    return parsed.select("_line", *typed, reason.alias("_reason"))


def ingest_with_quarantine(spark: SparkSession, parsed: DataFrame, valid_codes: DataFrame, code_columns: list[str],
                           table_dir: str, quarantine_dir: str, partition_by: str) -> DataFrame:
    """Split parsed lines into valid rows and quarantined lines, write both, and return the stored valid rows.

    A parsed line is also bad when one of ``code_columns`` holds a value missing from
    ``valid_codes``. Valid rows are
    written as Parquet partitioned by ``partition_by``; bad lines as JSON with their reason.
    A compressed file is read by one task whatever its size, so its valid rows are
    first divided among several tasks, each of which sorts and writes only its share.
    """
    codes = valid_codes.select(F.col(valid_codes.columns[0]).alias("_code")).distinct()
    checked = parsed
    for i, c in enumerate(code_columns):
        known = codes.select(F.col("_code").alias(f"_k{i}"), F.lit(True).alias(f"_ok{i}"))
        checked = checked.join(known, checked[c] == known[f"_k{i}"], "left").drop(f"_k{i}")
        reason = F.when(F.col("_reason").isNull() & F.col(f"_ok{i}").isNull(), F.lit(f"unknown:{c}"))
        checked = checked.withColumn("_reason", F.coalesce("_reason", reason)).drop(f"_ok{i}")
    bad = checked.where(F.col("_reason").isNotNull()).select(F.col("_line").alias("line"), F.col("_reason").alias("reason"))
    bad.write.mode("error").json(quarantine_dir)
    good = checked.where(F.col("_reason").isNull()).drop("_line", "_reason").hint("rebalance", partition_by)
    good.write.mode("error").partitionBy(partition_by).parquet(table_dir)
    return spark.read.parquet(table_dir)


def ingest_mixed_times(spark: SparkSession, path: str, table_dir: str, quarantine_dir: str, id_name: str = "id", sep: str = "\t") -> DataFrame:
    """Load a log of lines 'id, time, duration' whose times and durations are written in several notations.

    Every line becomes a stored row (id, reported_at, took_seconds, readable), with null for
    what can't be read. Lines whose time can't be read also go to ``quarantine_dir`` as JSON,
    with their original text. Returns the stored rows.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    fields = F.from_csv("line", f"`{id_name}` long, happened string, took string", {"sep": sep})
    typed = lines.select("line", fields.alias("f")).select("line", f"f.`{id_name}`", "f.happened", "f.took")
    reported_at, _ = parse_mixed_timestamp("happened")
    rows = typed.select("line", id_name, reported_at.alias("reported_at"), parse_signed_duration("took").alias("took_seconds")).withColumn("readable", F.col("reported_at").isNotNull())
    rows.where("not readable").select("line").write.mode("error").json(quarantine_dir)
    rows.drop("line").write.mode("error").parquet(table_dir)
    return spark.read.parquet(table_dir)
