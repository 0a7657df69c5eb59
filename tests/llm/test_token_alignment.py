"""Token alignment against a plain search for common ends, on small made-up texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from docfold.llm import cross_align

#: Made-up odd texts: empty, white space, special tokens' strings, rare characters, a sign that one side can't give back.
ODD = [None, "", " ", "a", "Hello there, wörld!  Zwei\n\nZeilen", "<|endoftext|></s><s>", "漢字かな🙂\x00 é́", "▁a ▁", "x" * 3000,
       "don't  stop 12345,678 ", "lorem ipsum dolor sit amet " * 300, "don't  stop 12345,678 "]


def file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as content:
        return content.read()


@pytest.fixture(scope="module")
def files():
    return file("byte_bpe_50k.json"), file("piece_bpe_32k.model")


def plain_groups(files, text):
    """Ids of both sides cut wherever both have an end, with the library each file is made for."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(files[0].decode())
    tokenizer.encode_special_tokens = True
    sides = [cross_align.ByteLevel(files[0]).bytes, cross_align.PieceLevel(files[1]).bytes]
    ids = [tokenizer.encode(" " + text, add_special_tokens=False).ids, SentencePieceProcessor(model_proto=files[1]).encode(text)]
    if not text or any(b"".join(side[i] for i in one) != (" " + text).encode() for side, one in zip(sides, ids)):
        return [], [], []
    ends = [np.cumsum([len(side[i]) for i in one]).tolist() for side, one in zip(sides, ids)]
    groups, start = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = [one.index(end) + 1 for one in ends]
        groups.append([one[a:b] for one, a, b in zip(ids, start, stop)])
        start = stop
    return *ids, groups


def test_groups_and_ratings_equal_a_plain_search(spark, files):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(ODD)], "doc_id bigint, text string, n_a int, groups string")
    aligned = cross_align.align_documents(docs, *files)
    want = [plain_groups(files, text or "") for text in ODD]
    rows = {r.doc_id: r for r in aligned.collect()}
    assert len(rows) == len(ODD)
    for i, (a, b, groups) in enumerate(want):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (rows[i].n_a, rows[i].n_b, rows[i].groups) == (len(a), len(b), written), ODD[i]
    size_b = len(cross_align.PieceLevel(files[1]).bytes)
    pairs = [[(a[-1], b[-1]) for a, b in groups] for _, _, groups in want]
    assert all(list(zip(*map(list, cross_align.link_ids(np.array(rows[i].links, np.int64), size_b)))) == p for i, p in enumerate(pairs))
    count = Counter(pair for links in pairs for pair in links)
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    rated = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in cross_align.rate_links(aligned.drop("groups"), size_b).collect()}
    assert rated == {i: (len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links)) for i, links in enumerate(pairs)}
    assert len(count) <= cross_align.possible_links(*files)


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert cross_align.rate_links(cross_align.align_documents(docs, *files), 32_000).count() == 0


def test_common_ends_of_random_cuts():
    draw = np.random.default_rng(5)
    for size in (1, 2, 10, 3000):
        for share in (0.01, 0.5, 0.99):
            a, b = (np.append(np.flatnonzero(draw.random(size) < share) + 1, size + 1) for _ in range(2))
            at_a, at_b = cross_align.common_ends(a, b)
            assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    assert [list(x) for x in cross_align.common_ends(np.empty(0, np.int64), np.empty(0, np.int64))] == [[], []]
