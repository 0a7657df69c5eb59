"""Operators on small rows built here: filters, ranking, running sums, file writes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import pytest

from docfold.operators.counting import running_sum
from docfold.operators.filters import keep_where
from docfold.operators.ranking import rank_unique
from docfold.sinks.files import write_keyed_files
from docfold.workspace import local_path, run_dir


def test_keep_where_keeps_columns_and_rows(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 3.0), (3, "c", 1.5)], "i int, s string, d double")
    out = keep_where(df.withColumn("big", F.col("i") > 1), F.col("big"))
    assert out.columns == ["i", "s", "d", "big"]
    assert sorted((r.i, r.s, r.d) for r in out.collect()) == [(2, None, 3.0), (3, "c", 1.5)]


def test_rank_unique_is_dense_and_ordered(spark):
    keys = [f"{i:05x}" for i in range(0, 3000, 7)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string").repartition(5)
    got = {r.k: r.position for r in rank_unique(df, "k").collect()}
    assert got == {k: i for i, k in enumerate(keys)}


def test_running_sum_independent_of_partitions_and_buckets(spark):
    rows = [(s, "hot" if s % 3 else f"w{s % 7}", 1 + s % 4) for s in range(0, 5000, 3)]
    df = spark.createDataFrame(rows, "seq long, word string, weight long")
    want, totals = {}, {}
    for s, w, x in rows:
        totals[w] = totals.get(w, 0) + x
        want[s] = totals[w]
    for parts, per_bucket in [(1, 10), (7, 100), (3, 1_000_000)]:
        out = running_sum(df.repartition(parts), "seq", "weight", ["word"], rows_per_bucket=per_bucket)
        assert {r.seq: r.running for r in out.collect()} == want


def test_file_writer_replace_and_create_only(spark):
    root = run_dir(spark, "writer-test")
    first = spark.createDataFrame([("/a/1.json", "one"), ("/b/2.json", "two")], "path string, content string")
    st = {r.path: r.status for r in write_keyed_files(first, root).collect()}
    assert st == {"/a/1.json": "written", "/b/2.json": "written"}
    second = spark.createDataFrame([("/a/1.json", "uno"), ("/c/3.json", "tres")], "path string, content string")
    st = {r.path: r.status for r in write_keyed_files(second, root, create_only=True).collect()}
    assert st == {"/a/1.json": "exists", "/c/3.json": "written"}
    # A retried create-only write of the same bytes is not a conflict.
    st = {r.path: r.status for r in write_keyed_files(second, root, create_only=True).collect()}
    assert st == {"/a/1.json": "exists", "/c/3.json": "written"}
    base = local_path(root)
    assert open(os.path.join(base, "a/1.json")).read() == "one"
    write_keyed_files(second, root)
    assert open(os.path.join(base, "a/1.json")).read() == "uno"
    # Escaping and over-long paths, made up for the test.
    bad = spark.createDataFrame([("../x.json", "x"), ("/a/../../x.json", "x"), ("/" + "n" * 300 + "/x.json", "x"),
                                 ("/a/z\0.json", "x")],
                                "path string, content string")
    aside = run_dir(spark, "writer-test-aside")
    st = {r.path: r.status for r in write_keyed_files(bad, root, unwritable=aside).collect()}
    assert st["../x.json"] == "refused" and st["/a/../../x.json"] == "refused"
    assert st["/" + "n" * 300 + "/x.json"] == "refused: name too long" and st["/a/z\0.json"] == "refused: zero character"
    assert {(r.content, r.reason) for r in spark.read.parquet(aside).collect()} == {("x", "name too long"), ("x", "zero character")}
    assert not os.path.exists(os.path.join(os.path.dirname(base), "x.json"))


def test_file_writer_fails_when_a_file_cannot_be_written_now(spark):
    root = run_dir(spark, "writer-test")
    # A file stands where a folder is needed, as after a failed mount.
    write_keyed_files(spark.createDataFrame([("/a", "x")], "path string, content string"), root)
    later = spark.createDataFrame([("/a/1.json", "x")], "path string, content string")
    with pytest.raises(Exception, match="1.json|File exists|Not a directory"):
        write_keyed_files(later, root)


def test_running_sum_with_clustered_order_values(spark):
    # Most tuples crowd into a narrow seq range; the rest are spread thinly.
    seqs = list(range(0, 3000)) + list(range(10**9, 10**12, 10**9))
    rows = [(s, "dog" if i % 2 else "cat", 10 if i % 2 else 1) for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "seq long, word string, weight long")
    totals, want = {}, {}
    for s, w, x in rows:
        totals[w] = totals.get(w, 0) + x
        want[s] = totals[w]
    for materialize in (True, False):
        out = running_sum(df, "seq", "weight", ["word"], rows_per_bucket=100, materialize=materialize)
        assert {r.seq: r.running for r in out.collect()} == want
