"""Training sequences of bounded length from whole documents, in reading order.

Documents are tokenized and laid end to end. Cuts may fall at the end of a document or of a
sentence or clause, and elsewhere only where a clause is longer than a sequence. Of all ways to cut
the stream, dynamic programming takes the one with the least padding plus penalties for cut
documents. The best previous cut is the minimum of a sliding window, kept in a monotone
queue, so the work grows with the number of possible cuts alone.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
#: What a cut costs, in tokens of padding.
SENTENCE_CUT, CLAUSE_CUT, FORCED_CUT = 2.0, 6.0, 64.0
#: Tokens that are planned together, and distinct words and word parts whose ids a worker remembers.
PLANNED_TOKENS = 1 << 18
REMEMBERED = 400_000, 600_000

_UNUSUAL_SPACE = regex.compile(r"[\x1c-\x1f]")
_ASCII_SPACE = regex.compile(r"[\t\n\v\f\r ]+")
_PLAIN = regex.compile(r"[!-~¡-ÿ]*")
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordIds(dict):
    """Word -> number of its entry in a store of token ids.

    The tokenizer never joins characters across white space, so a text's ids are its words'
    ids one after another. Words of plain Latin characters are split here and go straight to
    the tokenizer's merge table; any other goes through the whole tokenizer.
    """

    def __init__(self, path: str, remembered: tuple[int, int] = REMEMBERED):
        super().__init__()
        self.most_words, self.most_parts = remembered
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in set(shown)]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}  # the byte alphabet of byte-level vocabularies
        self.parts: dict[str, bytes] = {}
        self.clear()

    def clear(self) -> None:
        super().clear()
        if len(self.parts) > self.most_parts:
            self.parts.clear()
        self.ids, self.begin, self.cut_after = array("I"), array("q", [0]), array("d")

    def __missing__(self, word: str) -> int:
        if _PLAIN.fullmatch(word) and "<|" not in word:
            lower = word.lower()
            if lower.isalpha():
                parts = (lower,)
            elif lower[-1] in ",.:;!?" and lower[:-1].isalpha():
                parts = (lower[:-1], lower[-1])
            else:
                parts = _PARTS.findall(lower)
            for part in parts:
                ids = self.parts.get(part)
                if ids is None:
                    tokens = self.model.tokenize(part if part.isascii() else part.encode().decode("latin-1").translate(self.letters))
                    ids = self.parts[part] = array("I", [t.id for t in tokens]).tobytes()
                self.ids.frombytes(ids)
        else:
            self.ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self.begin.append(len(self.ids))
        bare = word if word[-1].isalpha() else word.rstrip("\"')]»”")
        self.cut_after.append(SENTENCE_CUT if bare.endswith((".", "!", "?", "…", "。")) else CLAUSE_CUT if bare.endswith((",", ";", ":", "|", "–")) else 0)
        self[word] = n = len(self)
        return n

    def encode_batch(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's ids, and rows (ids before it, penalty) for its possible cuts."""
        if len(self) > self.most_words:
            self.clear()
        entries = []
        for text in texts:
            words = (list(filter(None, _ASCII_SPACE.split(text))) if _UNUSUAL_SPACE.search(text) else text.split()) if text else []
            entries.append(np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words)))
        begin, ids = np.array(self.begin), np.array(self.ids, dtype=np.uint32)
        penalty = np.array(self.cut_after)
        for own in entries:
            first, lengths = begin[own], begin[own + 1] - begin[own]
            upto = np.cumsum(lengths)
            total = int(upto[-1]) if len(upto) else 0
            cuts = np.stack([upto, penalty[own]], axis=1)
            yield ids[np.repeat(first - (upto - lengths), lengths) + np.arange(total)], cuts[cuts[:, 1] > 0]


@lru_cache(maxsize=1)
def word_ids(path: str, remembered: tuple[int, int]) -> WordIds:
    """One store per worker process and tokenizer file."""
    return WordIds(path, remembered)


def best_cuts(cuts: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """The chosen of the possible cuts; cuts[0] is the start, and the last cut is always taken.

    Neighbouring cuts are at most ``size`` apart. A sequence costs its padding, unless its
    length is ``size``, and each cut its penalty.
    """
    at, extra = cuts.tolist(), penalties.tolist()
    value, previous = [0.0] * len(at), [0] * len(at)
    window: deque[tuple[float, int]] = deque([(float(at[0]), 0)])  # value + position, ascending
    for j in range(1, len(at)):
        here = at[j]
        while here - at[window[0][1]] > size:
            window.popleft()
        least, previous[j] = window[0]
        value[j] = least + size - here + extra[j]
        ahead = value[j] + here
        while window and window[-1][0] >= ahead:
            window.pop()
        window.append((ahead, j))
    chosen, j = [], len(at) - 1
    while j > 0:
        chosen.append(at[j])
        j = previous[j]
    return chosen[::-1]


class Packer:
    """Takes documents in order and gives back the pieces of finished sequences."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence, self.waiting, self.tokens = size, first_sequence, [], 0

    def add(self, doc_id, ids: np.ndarray, cuts: np.ndarray) -> None:
        self.waiting.append((doc_id, 0, len(ids), ids, cuts))
        self.tokens += len(ids)

    def pieces(self, last: bool) -> Iterator[tuple]:
        """Pieces (doc_id, start, length, checksum, doc_tokens, sequence, offset); unless last, the final sequence waits for more."""
        if not self.waiting:
            return
        ends = np.cumsum([len(ids) for _, _, _, ids, _ in self.waiting])
        begins = np.concatenate(([0], ends[:-1]))
        inner = np.concatenate([c + (b, 0) for (_, _, _, _, c), b in zip(self.waiting, begins, strict=True)])
        cuts = np.concatenate([inner[:, 0].astype(np.int64), ends, [0]])
        penalties = np.concatenate([inner[:, 1], np.zeros(len(ends) + 1)])
        order = np.lexsort((penalties, cuts))
        cuts, penalties = cuts[order], penalties[order]
        kept = np.concatenate(([True], np.diff(cuts) > 0))
        cuts, penalties = cuts[kept], penalties[kept]
        gaps = np.diff(cuts)
        if (gaps > self.size).any():
            forced = np.concatenate([np.arange(cuts[i] + self.size, cuts[i + 1], self.size) for i in np.flatnonzero(gaps > self.size)])
            place = np.searchsorted(cuts, forced)
            cuts, penalties = np.insert(cuts, place, forced), np.insert(penalties, place, FORCED_CUT)
        chosen = best_cuts(cuts, penalties, self.size)
        if not last:
            chosen.pop()
        begin, i = 0, 0
        for end in chosen:
            at = begin
            while at < end:
                doc_id, done, total, ids, _ = self.waiting[i]
                own = at - int(begins[i])
                upto = min(end, int(ends[i]))
                yield doc_id, done + own, upto - at, zlib.crc32(ids[own:own + upto - at].astype("<u4").tobytes()), total, self.sequence, at - begin
                if upto == ends[i]:
                    i += 1
                at = upto
            begin = end
            self.sequence += 1
        rest = self.waiting[i:]
        if rest and begin > begins[i]:
            doc_id, done, total, ids, own_cuts = rest[0]
            cut = begin - int(begins[i])
            rest[0] = (doc_id, done + cut, total, ids[cut:], own_cuts[own_cuts[:, 0] > cut] - (cut, 0))
        self.waiting, self.tokens = rest, int(ends[-1]) - begin


def packed(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS,
           remembered: tuple[int, int] = REMEMBERED) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    A document's tokens are its text's ids and END_OF_TEXT; a null or empty text has that one
    alone. Each token lies in one piece, pieces fill a sequence without gaps, and ids_crc32 is
    the checksum of a piece's ids as little-endian 32-bit numbers. Each task packs its own
    documents and numbers its sequences from its own range, so nothing is shuffled. ``remembered`` bounds the
    words and word parts whose ids a worker keeps; fewer take less memory and more time. A null id
    or a repeated row is packed as it is, other columns are ignored, and no rows give none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = word_ids(tokenizer_file, remembered)
        packer = Packer(size, TaskContext.get().partitionId() << 33)

        def flush(last: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.pieces(last), strict=True)) or [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                for doc_id, (ids, cuts) in zip(part.column(0).to_pylist(), words.encode_batch(part.column(1).to_pylist()), strict=True):
                    packer.add(doc_id, np.append(ids, np.uint32(END_OF_TEXT)), cuts)
                    if packer.tokens >= PLANNED_TOKENS:
                        yield flush(last=False)
        yield flush(last=True)

    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, " + ", ".join(f"{n} long" for n in names[1:]))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences; the tokenizer is word_bpe_49k.json in TOKENIZER_DIR unless another file is given."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(spark.read.parquet(f"{folder}/documents.parquet"), path)
