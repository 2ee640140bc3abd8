"""The language of texts, by a small convolutional network over bytes, trained and run in numpy.

Bytes are folded to 64 symbols. Filters of several widths slide over windows of a fixed
length, each filter keeps its strongest response in the window, and a softmax layer turns
the responses into language probabilities. A text's probabilities are the mean over all of
its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.llm.shingles import text_chunks

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 16
#: Labelled texts that one window each is trained on, at most.
TRAINING_ROWS = 8000
UNDETERMINED = "und"


def _symbols() -> np.ndarray:
    """Symbols 1 to 26 for letters, 27 blank, 28 digit, 29 other ASCII, 30 and 31 lead bytes, 32 to 63 continuation bytes; cases fold."""
    out = np.full(256, 29, dtype=np.int32)
    out[65:91] = out[97:123] = np.arange(1, 27)
    out[[9, 10, 11, 12, 13, 32]] = 27
    out[48:58] = 28
    out[128:192] = 32 + np.arange(64) % 32
    out[192:] = 31
    out[[0xC2, 0xC3]] = 30
    return out


_SYMBOLS = _symbols()


class Network(NamedTuple):
    languages: list[str]
    filters: list[np.ndarray]  # of width w: (w, 64, FILTERS)
    weights: np.ndarray
    bias: np.ndarray


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def responses(windows: np.ndarray, filters: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each filter's strongest response in each window, and where it is."""
    best, places = [], []
    for f in filters:
        n = windows.shape[1] - len(f) + 1
        value = sum(f[k][windows[:, k:k + n]] for k in range(len(f)))
        place = value.argmax(axis=1)
        best.append(np.take_along_axis(value, place[:, None], axis=1)[:, 0])
        places.append(place)
    return np.concatenate(best, axis=1), places


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8, size: int = 64, rate: float = 0.01) -> Network:
    """Fit the network by Adam steps on batches of windows."""
    rng = np.random.default_rng(3)
    parts = [rng.normal(0, 0.3, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS]
    parts += [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for k in range(0, len(order), size):
            rows = order[k:k + size]
            x, places = responses(windows[rows], parts[:-2])
            error = softmax(np.maximum(x, 0) @ parts[-2] + parts[-1])
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ parts[-2].T) * (x > 0)
            gradients = [np.zeros_like(p) for p in parts[:-2]] + [np.maximum(x, 0).T @ error, error.sum(axis=0)]
            for i, place in enumerate(places):
                own = back[:, i * FILTERS:(i + 1) * FILTERS]
                for w in range(WIDTHS[i]):
                    np.add.at(gradients[i][w], (np.take_along_axis(windows[rows], place + w, axis=1), np.arange(FILTERS)[None]), own)
            step += 1
            for p, g, m, s in zip(parts, gradients, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return Network(languages, parts[:-2], parts[-2], parts[-1])


def in_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts as symbols (0 after a text's end), with their text and length."""
    sizes = np.diff(bounds)
    count = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    length = np.minimum(sizes[text] - start, WINDOW)
    at = (bounds[text] + start)[:, None] + np.arange(WINDOW)
    windows = _SYMBOLS[data][np.minimum(at, max(len(data) - 1, 0))] if len(data) else np.zeros((0, WINDOW), np.int32)
    windows[np.arange(WINDOW) >= length[:, None]] = 0
    return windows, text, length


class Reader:
    """Runs a trained network. Responses of two and of three neighbouring symbols are looked up in tables."""

    def __init__(self, network: Network):
        self.network = network
        two, three, four = network.filters
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
        self.two = np.concatenate([pair(two[0], two[1]), ], axis=1)
        self.front, self.back = pair(four[0], four[1]), pair(four[2], four[3])
        self.three = (pair(three[0], three[1])[:, None] + three[2][None]).reshape(-1, FILTERS)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for first in range(0, len(windows), 32):
            w = windows[first:first + 32]
            pairs = w[:, :-1] * 64 + w[:, 1:]
            four = self.front[pairs[:, :-2]]
            four += self.back[pairs[:, 2:]]
            out.append(np.concatenate([self.two[pairs].max(axis=1), self.three[pairs[:, :-1] * 64 + w[:, 2:]].max(axis=1), four.max(axis=1)], axis=1))
        x = np.maximum(np.concatenate(out), 0) if out else np.zeros((0, len(WIDTHS) * FILTERS))
        return softmax(x @ self.network.weights + self.network.bias)


def shares(counts: dict[str, int], rows: int) -> dict[str, int]:
    """``rows`` divided evenly among the languages; what a rare one can't fill goes to the others, and each gets one at least."""
    out = {}
    for i, name in enumerate(sorted(counts, key=lambda n: (counts[n], n))):
        out[name] = min(counts[name], max(1, rows // (len(counts) - i)))
        rows -= out[name]
    return out


def even_sample(texts: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the texts (doc_id, lang, text) at most, with every language among them: the same ones on every run."""
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    # a hash lets through somewhat more rows of each language than are taken, so that few are ranked
    taken = [(name, n, min(1.0, (n + 6 * n ** 0.5 + 30) / counts[name])) for name, n in shares(counts, rows).items()]
    order = F.xxhash64("doc_id", "text")
    near = (texts.join(F.broadcast(texts.sparkSession.createDataFrame(taken, "lang string, taken long, near double")), "lang")
            .where(F.pmod(order, F.lit(1 << 30)) < F.col("near") * (1 << 30)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order))
    return near.withColumn("rank", rank).where("rank <= taken").select(texts.columns)


def fit(docs: DataFrame, usable: Column) -> Network | None:
    """Train on one window of each of about TRAINING_ROWS usable texts at most, of every language; None if no text has one."""
    known = docs.where("lang is not null and text is not null and length(text) > 0").where(usable)
    begin = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW + 1, F.lit(1))).cast("int") + 1
    sample = even_sample(known.select("doc_id", "lang", F.substr("text", begin, F.lit(WINDOW)).alias("text")), TRAINING_ROWS).orderBy("doc_id", "text").toArrow()
    if not len(sample):
        return None
    languages = sorted(set(sample["lang"].to_pylist()))
    windows, labels, names = [], [], np.array(sample["lang"].to_pylist())
    for first, _, data, bounds in text_chunks(sample["text"].combine_chunks()):
        own, text, _ = in_windows(data, bounds)
        windows.append(own)
        labels.append(np.searchsorted(languages, names[first + text]))
    return train(np.concatenate(windows), np.concatenate(labels), languages)


def identified(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score; a text that is null or has no letter is UNDETERMINED with score 0."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(network) if network else None
        for batch in batches:
            names, scores = [], []
            for first, end, data, bounds in text_chunks(batch.column(at)):
                if not reader:
                    names += [UNDETERMINED] * (end - first)
                    scores.append(np.zeros(end - first))
                    continue
                windows, text, length = in_windows(data, bounds)
                p = reader.probabilities(windows) * length[:, None]
                total = np.stack([np.bincount(text, p[:, i], end - first) for i in range(p.shape[1])], axis=1).astype(np.float64)
                total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
                names += [network.languages[i] for i in total.argmax(axis=1)]
                scores.append(total.max(axis=1))
            yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != at), pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else np.zeros(0))],
                                             names=[*(n for i, n in enumerate(batch.schema.names) if i != at), "lang_pred", "score"])

    others = [c for c in docs.columns if c != text_col]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others] + ["lang_pred string, score double"])
    lettered = F.coalesce(F.col("lettered"), F.lit(False))
    named = docs.select(*others, F.col(text_col).rlike(r"\p{L}").alias("lettered"), text_col)
    at = len(others) + 1
    found = named.mapInArrow(run, schema.replace("lang_pred", "lettered boolean, lang_pred", 1))
    return found.select(*others, F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"), F.when(lettered, F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the ids; the rest is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = fit(docs, ~held_out)
    return identified(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
