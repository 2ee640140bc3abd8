"""Benchmark items that occur in documents, found by SimHash fingerprints of item-sized windows.

Every run of words as long as an item gets a 64-bit fingerprint whose bits are the majority
bits of its words' hashes. Items are fingerprinted over their first and their last words, so a
change near one end leaves the other intact, and over both halves, as a changed word in the
middle leaves one of them as it was. The fingerprints are split into blocks: any
two within RADIUS bits agree in some block up to RADIUS // BLOCKS bits, and each block has
an index of all values that near to an item's, so looking up the blocks finds every
fingerprint within the radius. What is found is then compared exactly, by word shingles, unless
it lacks so many of the item's words that it can't be similar enough.

Words are runs of letters and digits, so punctuation makes no difference. In items of at least
two shingles' length, shingles are the same if all their words but one are: one changed word
alters every shingle around it, which in a short item would be most of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.shingles import PLAIN, joined, mix, text_chunks, word_hashes

RADIUS, BLOCKS, BLOCK_BITS = 7, 4, 16
#: Longest window; each of its 64 bit counts must fit a byte.
WINDOW_WORDS = 128
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000

_HIGH = np.uint64(0x8080808080808080)
#: For each byte, its 8 bits in 8 byte-wide counters.
_SPREAD = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], dtype=np.uint64)
_NEARBY = np.array([0] + [sum(1 << i for i in c) for n in range(1, RADIUS // BLOCKS + 1) for c in combinations(range(BLOCK_BITS), n)], dtype=np.int64)


def window_length(n: int) -> int:
    """The length of the windows that find an item of n words: just under n, one of a few lengths."""
    length = min(n, 8)
    while n > 8 and (longer := length * 5 // 4) < min(n, WINDOW_WORDS):
        length = longer
    return length


def bit_counts(words: np.ndarray) -> np.ndarray:
    """Running counts of each hash bit over the words, eight to a 64-bit number.

    The counters run over, but differences of two places up to 255 words apart are exact.
    """
    counts = np.zeros((8, len(words) + 1), dtype=np.uint64)
    octets = words.view(np.uint8).reshape(-1, 8)
    for j in range(8):
        np.cumsum(_SPREAD[octets[:, j]], out=counts[j, 1:])
    return counts


def fingerprints(counts: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of each window of ``length`` words."""
    up = np.uint64((127 - length // 2) * 0x0101010101010101)
    n = counts.shape[1] - length
    out = np.zeros(max(n, 0), dtype=np.uint64)
    for j in range(8 if n > 0 else 0):
        out |= ((counts[j, length:] - counts[j, :n] + up) & _HIGH) >> np.uint64(j)
    return out


class Item(NamedTuple):
    id: int
    words: np.ndarray
    forms: np.ndarray
    weight: np.ndarray


class Index(NamedTuple):
    """The items' windows of one length: fingerprints, items, offsets in them, and an index by block value."""

    length: int
    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    entry: np.ndarray
    known: np.ndarray

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, entry) of all windows within RADIUS of an entry."""
        found = []
        for b in range(BLOCKS):
            value = (prints >> np.uint64(b * BLOCK_BITS)).astype(np.uint16)
            at = np.flatnonzero(self.known[b][value])
            key = value[at].astype(np.int64) + (b << BLOCK_BITS)
            first, n = self.start[key], self.start[key + 1] - self.start[key]
            position = np.repeat(at, n)
            entry = self.entry[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            near = np.bitwise_count(prints[position] ^ self.prints[entry]) <= RADIUS
            found.append(np.stack([position[near], entry[near]]))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    return joined(words, min(k, len(words)))


def shingle_forms(words: np.ndarray, k: int, open_word: bool) -> np.ndarray:
    """A row of hashes for each shingle: one with each of its words left out in turn, or just its own."""
    if not open_word or len(words) < k:
        return shingles(words, k)[:, None]
    n = len(words) - k + 1
    forms = np.zeros((n, k), dtype=np.uint64)
    for i in range(k):
        forms = mix(forms)
        forms[:, np.arange(k) != i] += words[i:n + i, None]
    return forms


def build_indexes(items: list[Item]) -> list[Index]:
    by_length: dict[int, list[tuple[int, int, int]]] = {}
    for i, item in enumerate(items):
        length = window_length(len(item.words))
        counts = bit_counts(item.words)
        prints = fingerprints(counts, length)
        windows = [(length, prints)]
        if item.forms.shape[1] > 1:
            half = window_length(len(item.words) // 2)
            windows.append((half, fingerprints(counts, half)))
        for size, found in windows:
            for offset in {0, len(item.words) - size}:
                by_length.setdefault(size, []).append((int(found[offset]), i, offset))
    out = []
    for length, rows in sorted(by_length.items()):
        prints = np.array([r[0] for r in rows], dtype=np.uint64)
        keys = np.concatenate([((prints >> np.uint64(b * BLOCK_BITS)).astype(np.uint16).astype(np.int64)[:, None] ^ _NEARBY).ravel() + (b << BLOCK_BITS) for b in range(BLOCKS)])
        entry = np.tile(np.repeat(np.arange(len(rows)), len(_NEARBY)), BLOCKS)
        order = np.argsort(keys, kind="stable")
        start = np.searchsorted(keys[order], np.arange((BLOCKS << BLOCK_BITS) + 1))
        out.append(Index(length, prints, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), start, entry[order], (np.diff(start) > 0).reshape(BLOCKS, -1)))
    return out


def may_reach(item: Item, words: np.ndarray, k: int, least: float) -> bool:
    """Whether the words can have a similarity of ``least`` to the item, as far as their order doesn't matter.

    A shingle can only be the same if all its words, or all but the open one, are there.
    """
    own = np.sort(words)
    missing = own.take(np.searchsorted(own, item.words), mode="clip") != item.words
    upto = np.concatenate(([0], np.cumsum(missing)))
    possible = upto[min(k, len(missing)):] - upto[:len(item.weight)] <= (item.forms.shape[1] > 1)
    return bool(item.weight[possible].sum() / item.weight.sum() >= least)


def similarity(item: Item, words: np.ndarray, weight: dict[int, float], k: int) -> float:
    """The weight of the item's shingles that are among the words, as a share of all of both; a shingle that few items have weighs more."""
    forms = shingle_forms(words, k, item.forms.shape[1] > 1)
    if forms.shape[1] != item.forms.shape[1]:
        return 0.0
    both = item.weight[np.isin(item.forms, forms).any(axis=1)].sum()
    other = shingles(words, k)[~np.isin(forms, item.forms).any(axis=1)]
    return float(both / (item.weight.sum() + sum(weight.get(s, 1.0) for s in other.tolist())))


def find_items(docs: DataFrame, items: list[Item], weight: dict[int, float], id_col: str, text_col: str, words: int, least: float) -> DataFrame:
    indexes = build_indexes(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for first, _, data, bounds in text_chunks(batch.column(1)):
                hashes, at = word_hashes(PLAIN[data], bounds)
                counts, seen = bit_counts(hashes), set()
                for index in indexes:
                    position, entry = index.find(fingerprints(counts, index.length))
                    doc = np.searchsorted(at, position, side="right") - 1
                    inside = position + index.length <= at[doc + 1]
                    for p, e, d in zip(position[inside].tolist(), entry[inside].tolist(), doc[inside].tolist(), strict=True):
                        item = items[index.item[e]]
                        begin = max(p - int(index.offset[e]), int(at[d]))
                        end = min(begin + len(item.words), int(at[d + 1]))
                        if (item.id, begin) in seen:
                            continue
                        seen.add((item.id, begin))
                        if not may_reach(item, hashes[begin:end], words, least):
                            continue
                        value = similarity(item, hashes[begin:end], weight, words)
                        key = (first + d, item.id)
                        if value >= least and value > best.get(key, (0.0,))[0]:
                            best[key] = value, begin - int(at[d]), end - begin
            rows = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.int64()), pa.array([best[r][0] for r in rows], pa.float64()),
                 pa.array([best[r][1] for r in rows], pa.int64()), pa.array([best[r][2] for r in rows], pa.int64())], names=names)

    names = [id_col, "item_id", "similarity", "first_word", "n_words"]
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, item_id long, similarity double, first_word long, n_words long")


def contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, least: float = 0.8) -> DataFrame:
    """(id, item_id, similarity, first_word, n_words): the best place of each benchmark item that a document holds.

    An item is found where as many words of the document have a weighted similarity of
    ``least`` or more to it, by shingles of ``words`` words. Items without words or id and
    null or empty documents match nothing; no rows on either side give none; repeated rows each give their own result, and
    columns other than the id and text are ignored. The benchmark is searched for in passes
    of about ITEMS_PER_PASS items, so its size bounds no task's memory.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = []
    for i in range(passes):
        table = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).orderBy("item_id", "text").toArrow()
        known: list[tuple[int, np.ndarray]] = []
        for first, end, data, bounds in text_chunks(table["text"].combine_chunks()):
            hashes, at = word_hashes(PLAIN[data], bounds)
            known += [(table["item_id"][r].as_py(), hashes[at[r - first]:at[r - first + 1]]) for r in range(first, end) if at[r - first + 1] > at[r - first]]
        holders = Counter(s for _, w in known for s in set(shingles(w, words).tolist()))
        weight = {s: 1.0 + float(np.log(len(known) / n)) / max(1.0, float(np.log(len(known)))) for s, n in holders.items()}
        own = [Item(i, w, shingle_forms(w, words, len(w) >= 2 * words), np.array([weight[s] for s in shingles(w, words).tolist()])) for i, w in known]
        found.append(find_items(docs, own, weight, id_col, text_col, words, least))
    if not found:
        found = [find_items(docs.limit(0), [], {}, id_col, text_col, words, least)]
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the documents, with its best place."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
