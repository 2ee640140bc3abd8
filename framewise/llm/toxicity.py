"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its pieces of 5, 7 and 9 bytes in lower case, with all white space
as blanks, so they cover short words, stems and the beginnings of longer words alike. Besides a weight per term the model learns a vector per term,
whose inner products score pairs of terms that occur together, such as an insult and a
mention of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from framewise.llm.shingles import text_chunks
from framewise.llm.storage import bounded_sample, stored

#: Labelled texts that the model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Buckets that terms are hashed to, terms that get weights, and the length of the pair vectors.
BUCKETS = 1 << 18
TERMS = 4096
FACTORS = 8
TERM_BYTES = (5, 7, 9)
#: Bytes of text whose terms are listed at a time; each byte takes about 200 bytes of memory.
CHUNK_BYTES = 1 << 17
#: Texts that must hold a term, and the chi-squared value its labels must reach (one in a thousand by chance).
LEAST_TEXTS, LEAST_LIFT = 4, 10.83

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += 32
_FOLDED[9:14] = 32


class Machine(NamedTuple):
    """bucket -> term number (TERMS: none), and the weights by term."""

    term_of: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def own_terms(data: np.ndarray, bounds: np.ndarray, term_of: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) for each distinct known term of each text; pieces across two texts don't count."""
    code, folded, pairs = np.zeros(len(data), dtype=np.uint64), _FOLDED[data], []
    for i in range(max(TERM_BYTES)):
        code = (code[:len(data) - i] << np.uint64(8)) | folded[i:]
        if i + 1 in TERM_BYTES:
            term = term_of[((code + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)]
            at = np.flatnonzero(term != none)
            text = np.searchsorted(bounds, at, side="right") - 1
            inside = at + i + 1 <= bounds[text + 1]
            pairs.append(text[inside].astype(np.int64) * (none + 1) + term[at[inside]])
        if len(data) <= i + 1:
            break
    return np.divmod(np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64), none + 1)


def score(machine: Machine, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
    """The machine's probability for each of n texts."""
    total = machine.bias + np.bincount(text, machine.weights[term], n)
    for f in range(machine.factors.shape[1]):
        v = machine.factors[term, f]
        total += 0.5 * (np.bincount(text, v, n) ** 2 - np.bincount(text, v * v, n))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(labelled: DataFrame) -> Machine:
    """Fit the machine on rows (text, label 0/1). Without both labels it scores the share of ones."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for first, _, data, bounds in text_chunks(batch.column(0), CHUNK_BYTES):
                text, bucket = own_terms(data, bounds, np.arange(BUCKETS), BUCKETS)
                for label in (0, 1):
                    seen[label] += np.bincount(bucket[labels[first + text] == label], minlength=BUCKETS)
        found = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[0, found]), pa.array(seen[1, found])], names=["bucket", "clean", "toxic"])

    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    term_of = np.full(BUCKETS, TERMS, dtype=np.int32)
    weights, factors = np.zeros(TERMS), np.random.default_rng(1).normal(0, 0.01, (TERMS, FACTORS))
    if not clean or not toxic:
        return Machine(term_of, 30.0 if toxic else -30.0, weights, factors)
    both = F.col("clean") + F.col("toxic")
    expected = both * toxic / (clean + toxic)
    lift = F.pow(F.col("toxic") - expected, 2) / (expected * (1 - both / (clean + toxic + 1)))
    best = (labelled.select("text", "label").mapInArrow(counts, "bucket long, clean long, toxic long")
            .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((both >= LEAST_TEXTS) & (lift >= LEAST_LIFT)).orderBy(lift.desc(), "bucket").limit(TERMS).collect())
    term_of[[r.bucket for r in best]] = np.arange(len(best))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_chunks(batch.column(0), CHUNK_BYTES):
                text, term = own_terms(data, bounds, term_of, TERMS)
                at = np.searchsorted(text, np.arange(end - first + 1))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(term, pa.int32())), batch.column(1)[first:end]], names=["terms", "label"])

    rows = labelled.select("text", F.col("label").cast("int")).mapInArrow(terms, "terms array<int>, label int").toArrow()
    lists = rows["terms"].combine_chunks()
    return descend(term_of, lists.flatten().to_numpy(), lists.offsets.to_numpy(), rows["label"].to_numpy())


def descend(term_of: np.ndarray, terms: np.ndarray, at: np.ndarray, labels: np.ndarray, epochs: int = 30, size: int = 256, rate: float = 0.1, shrink: float = 1e-4) -> Machine:
    """Minimise the logistic loss by adaptive gradient steps over small batches."""
    rng = np.random.default_rng(0)
    order = np.lexsort((terms[np.minimum(at[:-1], max(len(terms) - 1, 0))] if len(terms) else labels, np.diff(at), labels))  # the same start whatever order the rows came in
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    w, v = np.zeros(TERMS), rng.normal(0, 0.05, (TERMS, FACTORS))
    gw, gv, gb = np.full(TERMS, 1e-6), np.full((TERMS, FACTORS), 1e-6), 1e-6
    for _ in range(epochs):
        rng.shuffle(order)
        for k in range(0, len(order), size):
            rows = order[k:k + size]
            lengths = at[rows + 1] - at[rows]
            text = np.repeat(np.arange(len(rows)), lengths)
            term = terms[np.repeat(at[rows] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())]
            error = score(Machine(term_of, bias, w, v), text, term, len(rows)) - labels[rows]
            sums = np.stack([np.bincount(text, v[term, f], len(rows)) for f in range(FACTORS)], axis=1)
            present = np.unique(term)
            dw = np.bincount(term, error[text], TERMS)[present] / len(rows) + shrink * w[present]
            dv = np.stack([np.bincount(term, error[text] * (sums[text, f] - v[term, f]), TERMS)[present] for f in range(FACTORS)], axis=1) / len(rows) + shrink * v[present]
            gw[present] += dw ** 2
            gv[present] += dv ** 2
            gb += error.mean() ** 2
            w[present] -= rate * dw / np.sqrt(gw[present])
            v[present] -= rate * dv / np.sqrt(gv[present])
            bias -= rate * error.mean() / np.sqrt(gb)
    return Machine(term_of, bias, w, v)


def scored(docs: DataFrame, machine: Machine, text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a new column ``into``, the probability that the whole text is toxic; null text counts as empty."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, end, data, bounds in text_chunks(batch.column(at), CHUNK_BYTES):
                out[first:end] = score(machine, *own_terms(data, bounds, machine.term_of, TERMS), end - first)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], names=[*batch.schema.names, into])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(into, DoubleType())]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> Machine:
    """Fit on at most TRAINING_ROWS labelled texts; ``usable`` says of a doc_id whether it may be learned from.

    Labels of one id that contradict each other count as toxic; rows with a null are left out.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    chosen = bounded_sample(known if usable is None else known.where(usable), TRAINING_ROWS, F.col("doc_id"))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit(stored(texts.select("text", "label"), "labelled-texts"))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Each document's toxicity score, learned from the labels of two thirds of the ids; the rest is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    machine = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return scored(docs, machine).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
