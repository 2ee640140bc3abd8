"""Byte-pair encoding of whole texts along a trie of their distinct words, and decoding.

The first letters of a word have one encoding, whatever follows, and its last token alone
decides which token may come next. So the distinct words of a batch of texts go into a trie, and
one walk from its root gives each node the last token of the letters down to it; words that begin
alike share that work. A word's own tokens are read back from its end.

The vocabulary is a `tokenizers` file with byte-level letters and a mark at word ends. Its
normalizer and pre-tokenizer split text into words; white space only separates them.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Distinct words, and parts of words, whose ids a worker remembers, pairs of tokens it knows to stay apart or not, and bytes of text encoded at a time.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 400_000, 400_000
CHUNK_BYTES = 4 << 20

END = "\n"  # the end of a word as a letter of its own; no byte-level letter is white space
NEVER = 1 << 62
#: The greatest UTF-8 byte of texts whose characters are all below 256.
LATIN = 0xC3
#: The letters that stand for bytes without a visible character of their own.
BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate([*range(33), *range(127, 161), 173])}


def insert(trie: dict, word: str) -> None:
    """Add a word that is no prefix of another. A trie maps the first letter of each branch to [its letters, the trie below]."""
    while branch := trie.get(word[0]):
        letters = branch[0]
        if not word.startswith(letters):
            shared = 1
            while letters[shared] == word[shared]:
                shared += 1
            branch[:] = letters[:shared], {letters[shared]: [letters[shared:], branch[1]]}
        trie, word = branch[1], word[len(branch[0]):]
        if not word:
            return
    trie[word[0]] = [word, {}]


class Merges:
    """The tokens of a vocabulary and the order in which pairs of them merge."""

    def __init__(self, vocabulary: dict[str, int], merges: list, word_end: str):
        self.ids = {(token.removesuffix(word_end) + END if token.endswith(word_end) else token): i for token, i in vocabulary.items()}
        self.letters = {i: len(token) for token, i in self.ids.items()}
        lengths: dict[str, set[int]] = {}
        for token in self.ids:
            lengths.setdefault(token[-3:], set()).add(len(token))
        self.lengths = {ending: sorted(found) for ending, found in lengths.items()}  # of the tokens with these last letters
        self.apart: dict[int, bool] = {}
        self.rank: dict[tuple[int, int], int] = {}
        # What stands at a token's left and right edge while it is built, each with the merge that uses it up.
        self.left = {i: ((i, NEVER),) for i in self.letters}
        self.right = dict(self.left)
        for rank, pair in enumerate(merges):
            one, two = pair if isinstance(pair, list) else pair.split(" ")
            whole, one, two = vocabulary[one + two], vocabulary[one], vocabulary[two]
            self.rank[one, two] = rank
            self.left[whole] = ((whole, NEVER), (one, rank), *self.left[one][1:])
            self.right[whole] = ((whole, NEVER), (two, rank), *self.right[two][1:])

    def stay_apart(self, one: int, two: int) -> bool:
        """Whether no merge joins the two tokens, or parts at their common edge, before both are complete."""
        pair = one << 32 | two
        known = self.apart.get(pair)
        if known is None:
            known = self.apart[pair] = self.edges_stay_apart(one, two)
        return known

    def edges_stay_apart(self, one: int, two: int) -> bool:
        for x, x_used in self.right[one]:
            for y, y_used in self.left[two]:
                rank = self.rank.get((x, y), NEVER)
                if rank < x_used and rank <= y_used:  # of equal pairs, the left one merges first
                    return False
        return True

    def last_token(self, path: str, end: int, last: list[int]) -> int:
        """The last token of the first ``end`` letters, given that of every shorter beginning."""
        ids, apart = self.ids, self.apart
        for letters in range(1, min(3, end) + 1):  # most often, the new token is short
            for length in self.lengths.get(path[end - letters:end], ()):
                begin = end - length
                if begin >= 0 and (token := ids.get(path[begin:end])) is not None:
                    if begin == 0 or (known := apart.get(last[begin] << 32 | token)) or (known is None and self.stay_apart(last[begin], token)):
                        return token
        raise ValueError(f"no token for the letter {path[end - 1]!r}")

    def encode(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Each distinct word's token ids."""
        if len(self.apart) > REMEMBERED_PAIRS:
            self.apart.clear()
        trie: dict = {}
        for word in words:
            insert(trie, word + END)
        found, last, path = {}, [0], ""
        ids_of, apart, lengths = self.ids.get, self.apart.get, self.letters
        branches = [(0, letters, below) for letters, below in trie.values()]
        while branches:
            depth, letters, below = branches.pop()
            path = path[:depth] + letters
            del last[depth + 1:]
            begin = depth - lengths[last[depth]] if depth else 0
            for end in range(depth + 1, len(path) + 1):
                # Most often, the letter lengthens the token before it.
                token = ids_of(path[begin:end])
                if token is None or (begin and not apart(last[begin] << 32 | token) and not self.stay_apart(last[begin], token)):
                    token = self.last_token(path, end, last)
                    begin = end - lengths[token]
                last.append(token)
            branches.extend((len(path), *branch) for branch in below.values())
            if not below:
                ids, end = [], len(path)
                while end:
                    ids.append(last[end])
                    end -= lengths[last[end]]
                found[path[:-1]] = tuple(reversed(ids))
        return found


class WordTable(dict):
    """Word as UTF-8 bytes -> number of its entry in a store of token ids."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        tokenizer = Tokenizer.from_file(path)
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        special = tokenizer.get_added_tokens_decoder()
        self.special = {token.content: i for i, token in special.items()}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if special else re.compile(r"(?!)")
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.begin = array("I"), array("q", [0])
        # Ids of what words are made of, as many differ in case or punctuation alone. No other part spells a special token, as those are split off first.
        self.parts: dict[str, tuple[int, ...]] = {token: (i,) for token, i in self.special.items()}

    def pieces(self, words: list[str]) -> list[list[str]]:
        """What the pre-tokenizer makes of each word, all words at once; none may hold white space."""
        text = self.normalizer.normalize_str(" ".join(words))
        starts = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" "))
        found = self.splitter.pre_tokenize_str(text)
        owners = np.searchsorted(starts, np.fromiter((begin for _, (begin, _) in found), np.int64, len(found)))
        out: list[list[str]] = [[] for _ in words]
        for (piece, _), owner in zip(found, owners.tolist(), strict=True):
            out[owner].append(piece)
        return out

    def add(self, words: list[bytes]) -> None:
        """Encode words that aren't known yet."""
        parts: list[Iterable[str]] = []
        plain: dict[int, str] = {}
        for word in words:
            text = word.decode()
            bare = text.rstrip(punctuation)
            if bare.isalpha() and (text.isascii() or max(word) <= LATIN):  # most words need no pattern: letters, then perhaps marks
                letters = bare.lower()
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
                parts.append((letters, text[len(bare):]) if len(bare) < len(text) else (letters,))
            elif text.split() == [text] and not self.special_text.search(text):
                plain[len(parts)] = text
                parts.append(())
            else:  # has a special token or white space other than ASCII
                parts.append([piece for part in self.special_text.split(text) for piece in (
                    [part] if part in self.special else [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))])])
        for i, own in zip(plain, self.pieces([*plain.values()]), strict=True):
            parts[i] = own
        known = self.parts
        known.update(self.merges.encode(set(chain.from_iterable(parts)).difference(known)))
        for word, own in zip(words, parts, strict=True):
            for part in own:
                self.ids.extend(known[part])
            self[word] = len(self)
            self.begin.append(len(self.ids))

    def encode_texts(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and how many each has."""
        words = [text.split() if text else [] for text in texts]  # bytes split at ASCII white space alone
        if max(len(self), len(self.parts)) > REMEMBERED_WORDS:
            self.clear()
        self.add(sorted(set().union(*words).difference(self)))
        entries = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64)
        begin = np.array(self.begin)
        first, lengths = begin[entries], begin[entries + 1] - begin[entries]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        ids = np.array(self.ids, dtype="<u4")[np.repeat(first - upto[:-1], lengths) + np.arange(upto[-1])]
        return ids, np.diff(upto[np.concatenate(([0], np.cumsum([len(own) for own in words])))])


@lru_cache(maxsize=1)
def word_table(path: str) -> WordTable:
    """One table per worker process and vocabulary file."""
    return WordTable(path)


@lru_cache(maxsize=1)
def token_texts(path: str) -> dict[int, bytes]:
    from tokenizers import Tokenizer

    return {i: token.encode() for token, i in Tokenizer.from_file(path).get_vocab(with_added_tokens=True).items()}


def chunks(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of stretches of a text or binary column of about CHUNK_BYTES each; a longer value is taken whole."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = np.flatnonzero(np.diff(upto // CHUNK_BYTES, append=-1)) + 1
    yield from zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)


def token_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """Batches of (id, text) as batches of (id, n_tokens, ids)."""
    table = word_table(tokenizer_file)
    for batch in batches:
        for begin, end in chunks(batch.column(1)):
            part = batch.slice(begin, end - begin)
            gc.disable()  # a trie is many small objects without cycles, which the collector would visit again and again
            try:
                ids, counts = table.encode_texts(part.column(1).cast(pa.large_binary()).to_pylist())
            finally:
                gc.enable()
            bounds = np.concatenate(([0], np.cumsum(counts))) * 4
            own = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), own.cast(pa.binary())], names=[batch.schema.names[0], "n_tokens", "ids"])


def text_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str, ids_col: str, into: str) -> Iterator[pa.RecordBatch]:
    """The same batches with the text of ``ids_col`` as a further column."""
    text = token_texts(tokenizer_file)
    for batch in batches:
        ids = batch.column(batch.schema.get_field_index(ids_col))
        for begin, end in chunks(ids):
            part = ids.slice(begin, end - begin).to_pylist()
            joined = [b" ".join(map(text.__getitem__, np.frombuffer(own or b"", "<u4").tolist())) for own in part]
            yield pa.RecordBatch.from_arrays([*batch.slice(begin, end - begin).columns, pa.array(joined, pa.binary()).cast(pa.string())], names=[*batch.schema.names, into])


def encoded(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids) for each row: the text's token ids as little-endian 32-bit numbers.

    Text that spells a special token becomes that token; none is added. A null, empty or blank
    text has no tokens. A null id or a repeated row is encoded as it is, other columns are
    ignored, and no rows give none.
    """
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids binary"
    return docs.select(id_col, text_col).mapInArrow(lambda batches: token_batches(batches, tokenizer_file), schema)


def decoded(tokens: DataFrame, tokenizer_file: str, *, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with a further column: the text of each row's ids, special tokens included.

    The vocabulary has no rule for joining tokens, so each stands as in the vocabulary, with
    its end mark, and one space lies between two. Null or empty ids give an empty text.
    """
    schema = StructType([*tokens.schema, StructField(into, StringType())])
    return tokens.mapInArrow(lambda batches: text_batches(batches, tokenizer_file, ids_col, into), schema)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of all documents, and checksums of their ids and of the text decoded from them.

    Both steps run in one worker, which halves the memory of their tables. The vocabulary is
    word_bpe_49k.json in TOKENIZER_DIR unless another file is given.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    both = docs.mapInArrow(lambda batches: text_batches(token_batches(batches, path), path, "ids", "decoded"), "doc_id long, n_tokens long, ids binary, decoded string")
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
