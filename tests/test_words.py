"""Word-stream counts, running counts and milestones against a sequential scan."""

from __future__ import annotations

from collections import Counter

import pytest

from docfold.plans import words
from tests import brute


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_weighted_counts_and_total(spark, tables):
    want = Counter()
    for _, w in brute.word_tuples(tables):
        want[w] += brute.weight(w)
    got = {r.word: r["count"] for r in words.weighted_word_count(spark, tables).collect()}
    assert got == dict(want)
    assert words.weighted_total(spark, tables).first().total == sum(want.values())


def test_running_counts(spark, tables):
    got = {r.seq: (r.word, r["count"]) for r in words.running_word_count(spark, tables).collect()}
    assert got == brute.running_counts(tables)


def test_total_milestones(spark, tables):
    got = {r.seq: r.total for r in words.total_milestones(spark, tables).collect()}
    assert got == brute.milestones(tables)


def test_cycle_words(spark, tables):
    seqs = sorted({r["seq"] for r in brute.table(tables, "word_stream")})
    want = {s: words.CYCLE[i % 4] for i, s in enumerate(seqs)}
    assert {r.seq: r.word for r in words.cycle_words(spark, tables).collect()} == want


def test_heavy_hitters_bounds(spark, tables):
    counts = Counter()
    for _, w in brute.word_tuples(tables):
        counts[w] += brute.weight(w)
    total = sum(counts.values())
    got = {r.word: r.approx_count for r in words.approx_word_frequencies(spark, tables).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got
        if c < (0.001 - 0.0002) * total:
            assert w not in got
    for w, a in got.items():
        assert counts[w] <= a <= counts[w] + 0.0002 * total


def test_seeded_draw_is_stable_and_in_range(spark, tables):
    a = {r.seq: r.value for r in words.seeded_draw(spark, tables).collect()}
    b = {r.seq: r.value for r in words.seeded_draw(spark, tables).repartition(3).collect()}
    assert a == b
    assert all(18 <= v <= 100 for v in a.values())
    other = {r.seq: r.value for r in words.seeded_draw(spark, tables, field="DOB").collect()}
    assert sum(a[k] == other[k] for k in a) < len(a) / 10


def test_seeded_draw_uniform_over_many_ids(spark):
    from pyspark.sql import functions as F

    from docfold.functions.draws import seeded_draw

    ids = spark.range(200_000).select(seeded_draw(F.col("id"), 7, "Age", 18, 100).alias("v"))
    shares = {r.v: r["count"] for r in ids.groupBy("v").count().collect()}
    assert set(shares) == set(range(18, 101))
    expected = 200_000 / 83
    assert all(abs(c - expected) <= 0.1 * expected for c in shares.values())
