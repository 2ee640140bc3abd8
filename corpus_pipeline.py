"""Turn raw documents into packed training sequences, in stages that each read the table the one before wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import decontamination, jaccard_join, packing, secrets, toxicity
from framewise.llm.storage import stored

TOXIC_FROM = 0.7
#: Words and word parts that packing keeps in a worker, which also holds what earlier stages left.
PACKING_REMEMBERS = (200_000, 250_000)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't score as toxic."""
    score = "toxicity_score"
    while score in docs.columns:
        score += "_"
    machine = toxicity.fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.scored(docs, machine, into=score).where(F.col(score) < TOXIC_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-identical texts: the one with the smallest id. Rows without an id stay."""
    groups = stored(jaccard_join.near_duplicates(docs), "near-copies")
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced in the text and n_chars counted again."""
    found = "secret_spans"
    while found in docs.columns:
        found += "_"
    clean = docs.withColumn(found, secrets.secret_spans(F.col("text"))).withColumn("text", secrets.redacted(F.col("text"), F.col(found)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), remembered=PACKING_REMEMBERS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
