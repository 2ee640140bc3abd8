"""Stretches of text that repeat with a period, found by suffix trees, and texts without the repetition.

A run is a stretch of words that keeps a smallest period over several repetitions and can't be
longer. In one of two opposite orders of the words, each run holds a root that is the longest
Lyndon word from its first word on, so the longest Lyndon words from every place, under both
orders, are all the candidates. Each is extended in both directions by the longest common
extension: the depth at which two suffixes part in a suffix tree of the text (to the right) or
of its reversal (to the left), read in constant time from the tree's Euler tour.

Most texts repeat nothing, so trees are built only for stretches in which every word lies in a
short word sequence that occurs there again; every run lies in such a stretch whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.shingles import mix

#: Bytes of text whose words are compared at a time; a longer text is taken whole.
CHUNK_BYTES = 4 << 20
#: Passes that narrow down where runs can be; more would only save time.
PASSES = 12


def suffix_tree(s: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's tree of ``s``, whose last symbol occurs once: where each node's edge begins and ends, and inner nodes' children."""
    n = len(s)
    start, end, link, below = [0], [0], [0], [{}]
    node, edge, length, waiting = 0, 0, 0, 0  # the active place: so many symbols from s[edge] on, below node
    for i, symbol in enumerate(s):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            child = below[node].get(s[edge])
            if child is None:
                below[node][s[edge]] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                below.append(None)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[child]
                size = min(end[child], i + 1) - first
                if length >= size:
                    edge += size
                    length -= size
                    node = child
                    continue
                if s[first + length] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                inner = len(start)
                below[node][s[edge]] = inner
                start += first, i
                end += first + length, n
                link += 0, 0
                below += {s[first + length]: child, symbol: inner + 1}, None
                start[child] = first + length
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, end, below


def leaf_tour(tree: tuple, n: int, flipped: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in alphabetical order, and the depth of the highest node on the tour from each to the next.

    ``flipped`` turns the order of symbols around, but for the last symbol, which stays the smallest.
    """
    start, end, below = tree
    suffixes, gaps, highest = [], [], None
    waiting = [(0, 0)]
    while waiting:
        node, depth = waiting.pop()
        if highest is None:
            highest = depth
        depth += end[node] - start[node]
        if below[node] is None:
            suffixes.append(n - depth)
            gaps.append(highest)
            highest = None
        else:
            symbols = sorted(below[node], reverse=not flipped)
            if flipped and symbols[0] == 0:
                symbols.append(symbols.pop(0))
            waiting += [(below[node][c], depth) for c in symbols]
    return np.array(suffixes), np.array(gaps[1:], dtype=np.int32)


class Extensions:
    """How long the suffixes from any two places stay the same."""

    def __init__(self, suffixes: np.ndarray, gaps: np.ndarray):
        self.place = np.empty(len(suffixes), dtype=np.int64)
        self.place[suffixes] = np.arange(len(suffixes))
        self.least = [gaps]  # level k: the smallest of 2**k neighbours
        while len(self.least[-1]) > (step := 1 << (len(self.least) - 1)):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Symbols that the suffixes i and j (never equal) share."""
        one, two = self.place[i], self.place[j]
        one, two = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp((two - one).astype(np.float64))[1] - 1
        out = np.empty(len(one), dtype=np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.least[k][one[at]], self.least[k][two[at] - (1 << k)])
        return out


def next_smaller(rank: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank, or the end."""
    out, open_places = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            out[open_places.pop()] = i
        open_places.append(i)
    return np.array(out, dtype=np.int64)


def runs(symbols: np.ndarray, least: int, repetitions: int) -> np.ndarray:
    """Rows (start, length, period) of all runs with ``least`` symbols and ``repetitions`` (2 or more) periods, by start and period."""
    n = len(symbols)
    s = (np.unique(symbols, return_inverse=True)[1] + 1).tolist()
    forward = suffix_tree([*s, 0])
    tour = leaf_tour(forward, n + 1)
    right = Extensions(*tour)
    ranks = [right.place[:n]]
    other = np.empty(n + 1, dtype=np.int64)
    other[leaf_tour(forward, n + 1, flipped=True)[0]] = np.arange(n + 1)
    ranks.append(other[:n])
    del forward
    left = Extensions(*leaf_tour(suffix_tree([*s[::-1], 0]), n + 1))
    found = []
    for rank in ranks:
        i = np.arange(n)
        after = next_smaller(rank.tolist())
        i, after = i[after < n + 1], after[after < n + 1]
        period = after - i
        # Suffix n is the end mark alone, which shares nothing, and suffix n - i of the reversal begins just before i.
        start = i - left.common(n - i, n - after) * (i > 0)
        end = after + right.common(i, after)
        found.append(np.stack([start, end - start, period], axis=1))
    found = np.unique(np.concatenate(found), axis=0)
    found = found[(found[:, 1] >= least) & (found[:, 1] >= repetitions * found[:, 2])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeating_stretches(words: np.ndarray, text: np.ndarray, least: int, repetitions: int) -> list[tuple[int, int]]:
    """Bounds of stretches of words that hold every run whole; ``text`` numbers the text of each word.

    In a run of L words with period q, each sequence of up to L - 2q + 1 words occurs again in the
    run, q words before or after. So every word of a run lies in a sequence that occurs twice.
    """
    width = least * (repetitions - 2) // repetitions + 1
    values, at, owner = mix(words.astype(np.uint64)), np.arange(len(words)), text
    for _ in range(PASSES):
        if len(at) < max(least, width):
            return []
        places = len(at) - width + 1
        sequence = mix(owner[:places].astype(np.uint64), 1)
        for k in range(width):
            sequence = sequence * np.uint64(0x9E3779B97F4A7C15) + values[at[k:k + places]]
        sequence[owner[:places] != owner[width - 1:]] = mix(np.flatnonzero(owner[:places] != owner[width - 1:]).astype(np.uint64), 2)
        order = np.argsort(sequence)
        same = sequence[order[1:]] == sequence[order[:-1]]
        again = np.zeros(len(at) + 1, dtype=np.int64)
        repeated = np.union1d(order[1:][same], order[:-1][same])
        again[repeated] += 1
        np.subtract.at(again, repeated + width, 1)
        kept = np.cumsum(again[:-1]) > 0
        before = len(at)
        at, owner = at[kept], owner[kept]
        owner = np.cumsum(np.concatenate(([0], (np.diff(at) > 1) | (np.diff(owner) != 0)))) if len(at) else owner
        long_enough = np.bincount(owner)[owner] >= least if len(at) else np.zeros(0, dtype=bool)
        at, owner = at[long_enough], owner[long_enough]
        if len(at) == before:
            break
    if not len(at):
        return []
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    return list(zip(at[begins].tolist(), (at[np.append(begins[1:], len(at)) - 1] + 1).tolist(), strict=True))


class Numbers(dict):
    """A number for each distinct word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def periodic(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: int = 24, repetitions: int = 3) -> DataFrame:
    """(id, runs, densest, collapsed) for each row.

    ``runs`` lists every run of ``least`` words or more and at least ``repetitions`` (2 or more)
    periods as (start, length, period), counted in words, by start and then period. ``densest`` is the run with
    the most repetitions (of equal ones the first, then the shortest period; null without runs).
    ``collapsed`` is the text's words, joined by one space, without those that some run
    only repeats: all of a run but its first period.

    Words are separated by ASCII white space and compared byte by byte. A null or blank text
    has no words and no runs. A null id or a repeated row is treated like any other, further
    columns are ignored, and no rows give none.
    """

    def collapsed(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(text or b"").split() for text in batch.column(1).cast(pa.large_binary()).to_pylist()]
        numbers, bounds = Numbers(), np.concatenate(([0], np.cumsum([len(own) for own in texts])))
        words = np.fromiter((numbers[word] for own in texts for word in own), np.int64, bounds[-1])
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        found: list[list[dict]] = [[] for _ in texts]
        for begin, end in repeating_stretches(words, owner, least, repetitions):
            i = int(owner[begin])
            offset = begin - int(bounds[i])
            found[i] += [{"start": offset + s, "length": n, "period": p} for s, n, p in runs(words[begin:end], least, repetitions).tolist()]
        densest, out = [], []
        for own, of_text in zip(texts, found, strict=True):
            densest.append(min(of_text, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default=None))
            if of_text:
                change = np.zeros(len(own) + 1, dtype=np.int64)
                for r in of_text:
                    change[r["start"] + r["period"]] += 1
                    change[r["start"] + r["length"]] -= 1
                own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            out.append(b" ".join(own))
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(run)), pa.array(densest, run), pa.array(out, pa.binary()).cast(pa.string())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            begin = 0
            for end in (np.flatnonzero(np.diff(upto // CHUNK_BYTES, append=-1)) + 1).tolist():
                yield collapsed(batch.slice(begin, end - begin))
                begin = end

    names = [id_col, "runs", "densest", "collapsed"]
    one = "struct<start: long, length: long, period: long>"
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, runs array<{one}>, densest {one}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the densest one, and checksums of the list of runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    milli = F.expr("1000 * densest.length div densest.period")
    return periodic(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), "densest.start", "densest.length", "densest.period", milli.alias("exponent_milli"),
                                 F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
