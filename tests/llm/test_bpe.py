"""Encoding along a trie against the tokenizers library itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from framewise.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_words(rng: random.Random, vocabulary: list[str], n: int) -> list[str]:
    kinds = [
        lambda: "".join(rng.choice("aabbcdeost") for _ in range(rng.randrange(1, 30))),
        lambda: "".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 4))),
        lambda: rng.choice("aeo0-!.=é") * rng.randrange(1, 60),
        lambda: "".join(chr(rng.choice([rng.randrange(33, 0x250), rng.randrange(0x300, 0x400), rng.randrange(0x4E00, 0x4F00), rng.randrange(0x1F600, 0x1F640),
                                        0x85, 0xA0, 0x1C, 0x1F, 0x2003, 0x200B])) for _ in range(rng.randrange(1, 9))),
        lambda: "x<|endoftext|>'s<|STARTOFTEXT|>" + rng.choice(vocabulary),
    ]
    return [rng.choice(kinds)() for _ in range(n)]


def test_words_get_the_tokenizers_ids(path):
    tokenizer, table = Tokenizer.from_file(path), bpe.WordTable(path)
    words = made_up_words(random.Random(3), [t.removesuffix("</w>") for t in tokenizer.get_vocab() if t.isascii()], 12_000)
    ids, counts = table.encode_texts([w.encode() for w in words])
    for word, own in zip(words, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert own.tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_words_share_their_beginnings(path):
    table = bpe.WordTable(path)
    trie: dict = {}
    for word in ("token", "tokens", "tokenizer", "to", "token"):
        bpe.insert(trie, word + bpe.END)
    assert trie == {"t": ["to", {"k": ["ken", {bpe.END: [bpe.END, {}], "s": ["s" + bpe.END, {}], "i": ["izer" + bpe.END, {}]}], bpe.END: [bpe.END, {}]}]}
    assert table.merges.encode([]) == {}


def test_words_that_differ_in_case_or_marks_are_encoded_once(path, monkeypatch):
    table, asked = bpe.WordTable(path), []
    encode = table.merges.encode
    monkeypatch.setattr(table.merges, "encode", lambda words: asked.append(set(words)) or encode(asked[-1]))
    texts = [b"zonal gr\xc3\xbcnlich, <|endoftext|>", "Zonal, GRÜNLICH*** ZONAL".encode()]
    for text in texts:
        ids, _ = table.encode_texts([text])
        assert ids.tolist() == Tokenizer.from_file(path).encode(text.decode(), add_special_tokens=False).ids
    assert len(asked[0]) == 3 and asked[1] == {"***"}


def test_texts_are_encoded_and_decoded_whole(spark, path, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 1000)
    texts = [None, "", " \t\n", "It's a DOG's life; naïve café… 世界", "a\x1cb ", "ﬁn Ångström <|endoftext|>!", "word " * 9000, "z" * 30_000, "a", "a"]
    rows = [*enumerate(texts), (None, "no id"), (3, "repeated id")]
    docs = spark.createDataFrame([(t, i, 0, "other") for i, t in rows], "text string, doc_id long, ids int, decoded string")
    got = bpe.decoded(bpe.encoded(docs, path), path).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted(map(str, ((r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in got))) == sorted(map(str, expected))
    assert bpe.decoded(bpe.encoded(docs.limit(0), path), path).count() == 0
