"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts and credentials are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from framewise.llm import decontamination, embeddings, jaccard_join, language, licenses, packing, quotations, secrets, toxicity, wrappers
from framewise.llm.components import connected_components
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, set int"  # the extra column has a name that the operators use inside


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_components_of_a_chain_a_star_and_no_links(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words,percent,block", [(3, 90, 8192), (5, 80, 8192), (3, 80, 16)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block)
    rng = random.Random(words)
    texts = [None, "", " \t", "one", "One", "one two", "x " * 5000]
    for _ in range(12):
        text = sentence(rng, 60).split()
        for _ in range(6):
            texts.append(" ".join(text))
            text[rng.randrange(len(text))] = f"w{rng.randrange(400)}"
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, "one", 0)]
    sets = []
    for _, t, _ in rows:
        w = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = [r[0] for r in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, DOCS), words=words, percent=percent).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, label, strict=True))


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base + rng.normal(size=base.shape) * 0.2, base[:5] * 2])
    cosine = (x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1)) >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None])]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(len(x))] == (cosine.sum(axis=1) - 1).tolist()
    assert all(got[i].component_id == got[j].component_id for i, j in np.argwhere(cosine).tolist())
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 904))


def test_chains_of_embeddings_stay_in_one_group(spark):
    rng = np.random.default_rng(9)
    rows = []
    for chain in range(400):
        a, b = np.linalg.qr(rng.normal(size=(12, 2)))[0].T
        order = rng.permutation(5)  # the ends and the middle come in any order of ids
        for step in range(5):
            angle = np.radians(15 * step)  # cosine 0.966 to the next, 0.866 to the one after
            rows.append((chain * 5 + int(order[step]), (a * np.cos(angle) + b * np.sin(angle)).tolist()))
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = {r.vec_id // 5 for r in got} - {r.vec_id // 5 for r in got if r.component_id != r.vec_id // 5 * 5}
    assert sum(r.n_links for r in got) >= 0.99 * 400 * 8
    linked = {}
    for r in got:
        linked[r.vec_id // 5] = linked.get(r.vec_id // 5, 0) + r.n_links
    assert {chain for chain, n in linked.items() if n == 8} <= whole


def test_secret_forms_random_strings_and_masking(spark):
    key = "q7Zp0Lx2VbN9tRk4WmY8sHc3JfD6gAe1"
    rows = [(1, f"é token = 'abc12345' {'0a' * 16} AKIA{'B7' * 8}", 0), (2, f"see {key} and some-long-words-with-2-numbers-in-them", 0),
            (3, None, 0), (4, "token: secret : abcdefghij", 0), (5, "abcdefghijklmnopqrstuvwxyz0123456789", 0)]
    found = spark.createDataFrame(rows, DOCS).select("doc_id", "text", secrets.secret_spans(F.col("text")).alias("s"))
    got = {r.doc_id: r for r in found.select("doc_id", secrets.listed(F.col("s")).alias("spans"), secrets.redacted(F.col("text"), F.col("s")).alias("text")).collect()}
    assert got[1].spans == "assign:2:19,hex:21:53,access:54:74"
    assert got[1].text == "é [SECRET]' [SECRET] [SECRET]"
    assert got[2].spans == f"random:4:{4 + len(key)}"
    assert [got[i].spans for i in (3, 4, 5)] == ["", "", ""] and got[3].text is None


def test_benchmark_items_are_found_inside_documents(spark):
    rng = random.Random(2)
    items = [sentence(rng, n, 5000) for n in (3, 9, 15, 27, 60, 200)]
    docs = [(i, f"{sentence(rng, 50, 5000)} {t}!! {sentence(rng, 50, 5000)}", 0) for i, t in enumerate(items) if i] + [(10, sentence(rng, 300, 5000), 0), (11, None, 0), (12, items[0], 0)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} >= {(i, i) for i in range(2, 6)} | {(12, 0)}
    assert not {r.doc_id for r in got} & {10, 11}


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's a DOG's life; naïve café… 世界 ok then\x1cnow <|endoftext|> x", "word " * 5000, "A b c. " * 900, "ﬁn Ångström I'm 12.5%", "a\x1cb ", " \x1d\n", "\tx\x1e \x1f."]
    rows = packing.packed(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS).coalesce(1), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048


def test_best_cuts_cost_no_more_than_any_other_choice():
    rng = random.Random(4)
    for _ in range(30):
        cuts = np.cumsum([0, *(rng.randrange(1, 6) for _ in range(9))])
        penalties = np.array([0.0, *(rng.choice([0.0, 1.5]) for _ in range(9))])
        cost = lambda chosen: sum(12 - (b - a) for a, b in zip([0, *chosen], chosen, strict=False)) + sum(penalties[cuts.tolist().index(c)] for c in chosen)
        every = [[int(cuts[i]) for i in range(1, 10) if mask >> i & 1] for mask in range(1 << 9, 1 << 10, 2)]
        fits = [c for c in every if all(b - a <= 12 for a, b in zip([0, *c], c, strict=False))]
        assert cost(packing.best_cuts(cuts, penalties, 12)) == min(map(cost, fits))


def test_quoted_messages_become_one_conversation(spark):
    first, second = "Shall we meet?", "Yes, at noon."
    rows = [(1, first), (2, f"{second}\n\nKim wrote:\n> Shall  we MEET?"), (3, f"Fine.\n> {second}\n>> {first}"), (4, "Other matter"), (5, None), (6, "Late\n> never said")]
    got = {r.message_id: r for r in quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [(got[i].conversation_id, got[i].position, got[i].text) for i in range(1, 7)] == [
        (1, 0, first), (1, 1, second), (1, 2, "Fine."), (4, 0, "Other matter"), (5, 0, ""), (6, 0, "Late")]


def test_replies_to_replies_and_partial_quotations_are_linked(spark):
    rows = [(1, "Shall we meet?\n\nThe room is free.\n\nBring the plans."), (2, "Yes, at noon.\n\nOn Monday Kim <kim@a.example> wrote:\n> Shall we meet?\n>\n> The room is free.\n>\n> Bring the plans."),
            (3, "Good.\n\nLee wrote:\n> Yes, at noon.\n>\n> On Monday Kim <kim@a.example> wrote:\n> > Shall we meet?\n> >\n> > The room is free.\n> >\n> > Bring the plans."),
            (4, "> The room is free.\nWhich one?"), (5, "Bring the plans."), (6, "Shall we meet?"), (7, "> Shall we meet?\nNo.\n> Bring the plans.\nI have none."),
            (8, "Yes, at noon."), (9, "Fine\n> Yes, at noon.\n>> The room is free."), (10, "Both.\nKim wrote:\n> Which one?\nLee wrote:\n> I have none.\n> never said"), (11, "So?\n> Bring the plans.")]
    got = {r.message_id: r for r in quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [got[i].reply_to for i in range(1, 12)] == [None, 1, 2, 1, None, None, 1, None, 2, 4, 5]
    assert (got[3].conversation_id, got[3].position, got[3].text, got[7].text) == (1, 2, "Good.", "No.\nI have none.")


def test_licences_by_line_paragraph_and_whole_text(spark):
    mit = next(t for name, t in licenses.TEMPLATES if len(t) > 200 and name == "MIT")
    rows = [(1, "Some words here.\nLicensed under CC BY-NC 4.0!", 0), (2, "intro\n\n" + mit.replace(" and ", "\nand ") + "\n\nmore words", 0), (3, "no licence at all", 0), (4, None, 0)]
    assert {(r.doc_id, r.license) for r in licenses.licensed(spark.createDataFrame(rows, DOCS)).collect()} == {(1, "CC-BY-NC-4.0"), (2, "MIT")}


def test_main_text_without_menus_notices_and_comments(spark):
    page = ("<html><head><title>t</title><script>if (a</b) x='<p>'</script></head><body><div class='menu'>Home</div><div class=wrap><div class='cookie-notice'>We use</div>"
            "<div class='story'><h1>Title {0}</h1><p>Caf&eacute; <b>no</b>ir &amp; {0}<p>second{0}<br>line {0} {0} {0}</div><div id='comments'><p>first!</p></div></div><footer>f</footer>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(50, None, None), (51, "http://b.example/", "")]
    got = {r.page_id: r for r in wrappers.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i].text == f"Title {i} Café noir & {i} second{i} line {i} {i} {i}" for i in range(8))
    assert (got[50].text, got[51].text, got[3].n_chars) == ("", "", len(got[3].text))


def test_held_out_languages(spark, sf_small):
    got = language.document_languages(spark, sf_small).where("held_out").join(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None, "en"), (2, "123 !", "en"), (3, "", None)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in language.identified(odd, language.fit(odd, F.lit(True))).collect()} == {("und", 0.0)}


def test_toxicity_learns_terms_and_handles_empty_texts(spark):
    rng = random.Random(8)
    docs = [(i, sentence(rng, 40) + (" you zork" if i % 4 == 0 else ""), 0) for i in range(400)]
    df = spark.createDataFrame([*docs, (900, None, 0), (901, "", 0)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.scored(df, toxicity.fit_on_labels(df, labels)).collect()}
    assert sum((got[i] >= 0.7) == (i % 4 == 0) for i in range(200, 400)) > 195
    assert got[900] == got[901] < 0.7
    nothing = toxicity.fit_on_labels(df, labels.limit(0))
    assert max(r.score for r in toxicity.scored(df, nothing).collect()) < 0.01
