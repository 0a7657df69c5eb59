"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docfold.llm import (
    chat_format, exact_dedup, fingerprints, html_extract, lattice_lm, near_dedup, packing, piece_codec, toxicity, url_filter)

DOCS = "doc_id bigint, text string, kept string, text_sha256 int, root string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up odd texts: empty, white space, marks, rare characters, a long word and a long text.
ODD = [None, "", "  ", "a", " A  b\n\tc ", "İ Σας é́", "漢字かな🙂\x00", "x" * 3000, "lorem ipsum, dolor. " * 400, "▁a ▁", "same text", "Same Text"]


def frame(spark, texts, ids=None):
    """Documents with extra columns whose names clash with those of results."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in zip(ids, texts)], DOCS)


def model_bytes():
    with open(MODEL, "rb") as file:
        return file.read()


def tokenizer_json():
    with open(WORDS, encoding="utf-8") as file:
        return file.read()


def near_copies():
    """Groups of made-up texts that differ in a few words, from far apart to nearly equal."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = []
    for size in (1, 2, 5, 30):
        base = draw.choices(words, k=80)
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(80)] = draw.choice(words)
            texts.append(" ".join(copy))
    return texts + texts[:3] + ["two words", "Two  words", "", None]


def test_near_duplicates_equal_brute_force(spark):
    texts = near_copies()
    sets = [near_dedup.shingles((t or "").encode(), 3) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    rows = near_dedup.near_duplicates(frame(spark, texts), shingle_words=3, threshold=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_near_duplicates_equal_brute_force_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    test_near_duplicates_equal_brute_force(spark)


@pytest.mark.parametrize("block", [20_000, near_dedup.BLOCK_SHINGLES])
def test_every_edited_copy_is_linked_with_its_original(spark, monkeypatch, block):
    # Made-up copies, each with four other words changed: 81 % like the original, and less like each other.
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(5000)]
    original = draw.choices(words, k=200)
    texts = [" ".join(original)]
    for _ in range(1000):
        copy = list(original)
        for at in draw.sample(range(200), 4):
            copy[at] = draw.choice(words)
        texts.append(" ".join(copy))
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rows = near_dedup.near_duplicates(frame(spark, texts)).collect()
    assert len(rows) == 1001 and {r.component_id for r in rows} == {0}


def test_near_duplicates_with_null_and_repeated_ids(spark):
    docs = frame(spark, ["a b c d e f", "a b c d e f", "x y z", "x y z", None], [None, 4, None, None, 7])
    rows = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_dedup.near_duplicates(docs).collect())
    assert rows == [(0, 0, True), (0, 0, True), (0, 4, False), (4, 4, True), (7, 7, True)]
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    clashing = docs.withColumns({"kept_id": F.lit(0), "kept": F.lit(False)})
    assert near_dedup.drop_near_duplicates(clashing).count() == near_dedup.drop_near_duplicates(docs).count()


def test_a_crowded_region_of_unlinked_sets():
    """Made-up sets that share more than half their members, but not enough to be similar, and one similar pair."""
    draw = np.random.default_rng(4)
    common = draw.integers(0, 2**60, 130).astype(np.uint64)
    sets = [np.unique(np.concatenate([common, draw.integers(0, 2**60, 70).astype(np.uint64)])) for _ in range(10_000)]
    sets[9_000] = np.unique(np.concatenate([sets[77][5:], common[:3]]))
    links = list(near_dedup.joining_links(sets, list(range(len(sets))), Fraction("0.8")))
    assert [sorted(map(int, link)) for link in links] == [[77, 9_000]]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_equal_brute_force(spark, keep):
    docs = frame(spark, ODD + ["same text", None], [*range(len(ODD)), 10, None])
    groups = {}
    for r in docs.collect():
        groups.setdefault(exact_dedup_key(r.text), []).append(r.doc_id)
    want = []
    for ids in groups.values():
        best = (min if keep == "smallest" else max)(i for i in ids if i is not None)
        want += [(i is None, i or 0, best, len(ids), i == best) for i in ids]
    rows = exact_dedup.mark_copies(docs, keep=keep).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in rows) == sorted(want)
    left = exact_dedup.drop_copies(docs, keep=keep)
    assert left.columns == docs.columns and left.count() == len(groups)


def exact_dedup_key(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_packing_keeps_every_id_once(spark):
    from tokenizers import Tokenizer

    texts = ODD + near_copies()
    rows = packing.pack(frame(spark, texts).coalesce(1), tokenizer_json(), window=64).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json())
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(bytes(r.ids), "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and sum(filled.values()) > 0.9 * 64 * len(filled)


def test_best_fit_takes_the_tightest_window():
    lengths = np.array(random.Random(1).choices(range(1, 101), k=500))
    window, offset = packing.best_fit_decreasing(lengths, 100)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        before = 100 - offset[i]
        assert before == (min(fits) if fits else 100)
        if fits:
            room.remove(before)
        room.append(before - lengths[i])
    assert np.bincount(window, lengths).max() <= 100


def test_subword_codec_equals_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = piece_codec.encode_documents(frame(spark, ODD), model_bytes(), decoded=True).collect()
    for r in rows:
        want = library.encode(ODD[r.doc_id] or "")
        assert (r.ids, r.decoded) == (want, library.decode(want))


def test_conversations_round_trip(spark):
    # Made-up turns that quote the template's own marks.
    said = ["\\### Assistant: </turn> ok", "####", "</more></", "\\", "", None, "a\nb"]
    turns = [(1, i, ["user", "user", "assistant", "a: b", None][i % 5], t) for i, t in enumerate(said)] + [(None, 0, "assistant", "x")]
    rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).select(
        "conv_id", chat_format.formatted(F.col("segments")).alias("text"), chat_format.learned(F.col("segments")).alias("learned"))
    found = {r.conv_id: r for r in rows.withColumn("turns", chat_format.read_turns(F.col("text"))).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(role or "", text or "") for _, _, role, text in turns[:-1]]
    assert found[1].learned == "".join(text or "" for _, _, role, text in turns[:-1] if role == "assistant")
    assert found[1].text.count("### ") == 5 and found[None].learned == "x"


def test_url_rules_reach_aliases(spark):
    rules = [("net", "", "block"), ("ok.net", "en/", "allow"), ("c.org", "2", "allow")]
    pages = [
        (1, "http://a.org/x", "<link rel=canonical href='http://b.net/q/'>"), (2, "https://B.net/q?z=1", ""),
        (3, "http://c.org/1", "<META http-equiv='refresh' content='0; url=/2'>"), (4, "http://www.ok.net/en/1#f", None),
        (5, None, None), (6, "nope", ""), (7, "http://a.org/x?again", None), (7, "http://a.org/x?again", None)]
    rows = url_filter.judge_pages(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in rows) == [
        (1, "", "block"), (2, "net/", "block"), (3, "", "allow"), (4, "ok.net/en/", "allow"), (5, "", "allow"), (6, "", "allow"),
        (7, "", "block"), (7, "", "block")]


def test_url_rules_judge_link_targets_that_are_no_pages(spark):
    rules = [("bad.net", "", "block"), ("a.org", "x/bad", "block"), ("good.net", "", "allow")]
    canonical, refresh = "<link rel=canonical href='{}'>".format, "<meta http-equiv=refresh content='0; url={}'>".format
    pages = [
        ("http://a.org/1", refresh("http://bad.net/q"), "block"), ("http://a.org/2", canonical("//bad.net"), "block"),
        ("http://a.org/x/3", canonical("bad?u=http://good.net/"), "block"), ("http://a.org/y/z/4", refresh("../../x/./bad"), "block"),
        ("http://a.org/5", canonical("http://c.org/5") + refresh("http://bad.net/5"), "block"),
        ("http://a.org/6", canonical("http://good.net/6") + refresh("http://bad.net/6"), "allow"),
        ("http://a.org/7", canonical("mailto:x@bad.net"), "allow"), (None, canonical("http://bad.net/8"), "allow")]
    table = spark.createDataFrame([(i, url, html) for i, (url, html, _) in enumerate(pages)], "page_id int, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_pages(table, rules).collect()}
    assert found == {i: verdict for i, (_, _, verdict) in enumerate(pages)}


def test_fingerprints_estimate_weighted_jaccard(spark):
    texts = ["a a b c d e f g", "a b b c d e f h", "a a b c d e f g", "", None]
    rows = fingerprints.fingerprints(frame(spark, texts), ["doc_id"], ["text"], samples=600)
    found = {r.doc_id: r.text for r in rows.collect()}
    assert found[0] == found[2] and found[3] == found[4]
    pair = spark.createDataFrame([(found[0], found[1])], "one string, two string")
    assert pair.select(fingerprints.likeness(F.col("one"), F.col("two"))).first()[0] == pytest.approx(6 / 10, abs=0.08)


def test_page_text_on_layouts_not_trained_on():
    weights = html_extract.fit(html_extract.labelled_pages())
    right = total = 0
    for source in html_extract.labelled_pages(60, seed=123):
        page = html_extract.Page(source)
        odds = html_extract.marginals(page.parent, [sum(weights.get(f, 0.0) for f in node) for node in page.features])
        right += sum((odds[node] > 0) == page.label[node] for node, _ in page.runs)
        total += len(page.runs)
    assert right > 0.98 * total


def test_marginals_equal_enumeration():
    parent, own = [-1, 0, 0, 1, 1], [0.3, -2.0, 1.0, 4.0, -0.5]
    weight = {}
    for state in itertools.product((0, 1), repeat=5):
        agree = sum(state[i] == state[parent[i]] for i in range(1, 5))
        weight[state] = math.exp(sum(o * s for o, s in zip(own, state)) + html_extract.AGREEMENT * agree)
    for i, odds in enumerate(html_extract.marginals(parent, own)):
        share = sum(w for s, w in weight.items() if s[i]) / sum(weight.values())
        assert 1 / (1 + math.exp(-odds)) == pytest.approx(share, abs=1e-6)


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<article><p>a &amp; b<br>c<p> d\n e</article><footer>f</footer>"), (4, "<div <p")]
    rows = html_extract.extract_text(spark.createDataFrame(pages, "page_id int, html string"), keep=["page_id"]).collect()
    assert {r.page_id: r.text for r in rows if r.page_id < 4} == {1: "", 2: "", 3: "a & b c\n\nd e"}


def test_toxicity_recognises_unseen_spellings(spark):
    # Made-up words stand for insults; the held-out texts hold them with endings not seen in training.
    draw = random.Random(2)
    clean = lambda: " ".join("".join(draw.choices("aeioustrln", k=6)) for _ in range(15))
    texts = [clean() + (" grumblewort" + draw.choice(["", "s", "y"]) if i % 2 else "") for i in range(1200)]
    docs, labels = frame(spark, texts), spark.createDataFrame([(i, i % 2) for i in range(1200)] + [(None, 1)], "doc_id int, toxic int")
    model = toxicity.train(docs, labels)
    test = [clean() + (" grumbleworted" if i % 2 else "") for i in range(100)]
    score = model.score(pa.array(test))
    assert ((score >= 0.5) == np.arange(100) % 2).mean() > 0.9
    odd = toxicity.score_toxicity(frame(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_lattice_sums_over_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba"]
    weights = np.log(np.array([1, 2, 3, 4, 5, 6, 7]) / 28)

    def spelled(rest):
        return 1.0 if not rest else sum(math.exp(w) * spelled(rest[len(p):]) for p, w in zip(pieces, weights) if rest.startswith(p))

    words = ["ab", "abab", "a", "baab"]
    total, expected = lattice_lm.Lattice(pieces, weights).score(words, np.ones(4))
    assert np.exp(total) == pytest.approx([spelled("▁" + w) for w in words])
    assert (expected * np.array([*map(len, pieces), 1])).sum() == pytest.approx(sum(len(w) + 1 for w in words))


def test_document_scores(spark):
    docs = frame(spark, ODD + near_copies())
    rows = lattice_lm.score_documents(docs, model_bytes(), F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == docs.count() and all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id < 3} == {1}


def test_empty_tables(spark):
    docs = frame(spark, [])
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    results = [
        near_dedup.near_duplicates(docs), exact_dedup.drop_copies(docs), packing.pack(docs, tokenizer_json()),
        piece_codec.encode_documents(docs, model_bytes()), fingerprints.fingerprints(docs, ["doc_id"], ["text"]),
        lattice_lm.score_documents(docs, model_bytes(), F.lit(True)), url_filter.judge_pages(pages, []), html_extract.extract_text(pages),
        toxicity.score_toxicity(docs, toxicity.train(docs, docs.select("doc_id", F.lit(1).alias("toxic"))))]
    assert [r.count() for r in results] == [0] * len(results)
