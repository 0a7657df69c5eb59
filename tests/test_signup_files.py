"""Sign-up folder and sign-up table jobs against the brute-force model."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from docfold.plans import signup_files
from tests import brute

COLS = brute.FIELDS + ["input_file_name"]


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def rows_of(df, cols=COLS):
    return Counter(tuple(brute.canon_text(r[c]) for c in cols) for r in df.collect())


def test_listing_and_reads(spark, tables):
    listing = brute.json_listing(tables, "signup_files")
    assert {r.path for r in signup_files.list_json_files(spark, tables).collect()} == {r["path"] for r in listing}
    docs = {r.path: r.text for r in signup_files.read_json_documents(spark, tables).collect()}
    firsts = {r.path: r.first_line for r in signup_files.read_json_first_lines(spark, tables).collect()}
    for r in listing:
        text = brute.decode(r["content"])
        assert docs[r["path"]] == text
        want_first = None if text is None else text.replace("\r", "\n").split("\n")[0]
        assert firsts[r["path"]] == want_first


def test_tagged_lines(spark, tables):
    got = {(r.input_file_name, r.line_number): r.line for r in signup_files.tag_source_file(spark, tables).collect()}
    want = {}
    for r in brute.json_listing(tables, "signup_files"):
        text = brute.decode(r["content"])
        if text is not None:
            for i, line in enumerate(brute.lines_of(text), start=1):
                want[(r["path"], i)] = line
    assert got == want


def test_project_signup_columns(spark, tables):
    want = Counter()
    for r in brute.json_listing(tables, "signup_files"):
        ok, doc = brute.strict(brute.decode(r["content"]))
        if ok and isinstance(doc, dict):
            want[tuple(brute.canonical(doc.get(f)) for f in brute.FIELDS) + (r["path"],)] += 1
    assert rows_of(signup_files.project_signup_columns(spark, tables)) == want


def test_read_multiline(spark, tables):
    want = Counter()
    for r in brute.json_listing(tables, "signup_files"):
        ok, doc = brute.strict(brute.decode(r["content"]))
        if not ok:
            continue
        elems = [doc] if isinstance(doc, dict) else [e for e in doc if isinstance(e, dict)] if isinstance(doc, list) else []
        for e in elems:
            vals = tuple(None if isinstance(e.get(f), (dict, list)) else brute.as_text(e.get(f)) for f in brute.FIELDS)
            want[vals + (r["path"],)] += 1
    assert rows_of(signup_files.read_multiline_signups(spark, tables)) == want


def test_ledger_and_new_files(spark, tables):
    loaded = brute.loaded_paths(tables)
    assert {r.input_file_name for r in signup_files.loaded_files(spark, tables).collect()} == loaded
    want = {r["path"] for r in brute.json_listing(tables, "signup_files") if r["path"] not in loaded}
    assert {r.path for r in signup_files.new_files_only(spark, tables).collect()} == want


def test_load_and_rejects_cover_new_files(spark, tables):
    loaded = brute.loaded_paths(tables)
    want_rows, want_rejects = Counter(), {}
    for r in brute.json_listing(tables, "signup_files"):
        if r["path"] in loaded:
            continue
        reason, values = brute.file_outcome(r["content"])
        if reason:
            want_rejects[r["path"]] = reason
        else:
            want_rows[values + (r["path"],)] += 1
    assert rows_of(signup_files.load_signup_files(spark, tables)) == want_rows
    got_rejects = {r.path: r.reason for r in signup_files.signup_file_rejects(spark, tables).collect()}
    assert got_rejects == want_rejects


def test_second_load_adds_nothing(spark, tables):
    target = signup_files.signup_table_copy(spark, tables)
    listing = signup_files.signup_listing(spark, tables)
    first, _ = signup_files.load_signup_files_into(spark, listing, target)
    n_first = first.count()
    second, rejects = signup_files.load_signup_files_into(spark, listing, target)
    assert second.count() == 0
    assert spark.table(target).count() == len(brute.table(tables, "usernew")) + n_first


def test_append_by_name_never_by_position(spark, tables):
    rows = signup_files.append_by_column_name(spark, tables).collect()
    before = len(brute.table(tables, "usernew"))
    loads = signup_files.load_signup_files(spark, tables).count()
    assert len(rows) == before + loads
    assert all(r.Name is None or not r.Name.startswith("/landing/") for r in rows)
    assert rows_of(signup_files.append_by_column_name(spark, tables)) == (
        Counter(tuple(r[c] for c in COLS) for r in brute.table(tables, "usernew"))
        + rows_of(signup_files.load_signup_files(spark, tables))
    )


def test_usernew_views(spark, tables):
    base = brute.table(tables, "usernew")
    all_rows = Counter(tuple(r[c] for c in COLS) for r in base)
    assert rows_of(signup_files.scan_target_table(spark, tables)) == all_rows
    assert rows_of(signup_files.drop_incomplete_rows(spark, tables)) == Counter(
        {k: v for k, v in all_rows.items() if None not in k}
    )
    dups = {tuple(r[c] for c in COLS): r.copies for r in signup_files.duplicate_usernew_rows(spark, tables).collect()}
    assert dups == {k: v for k, v in all_rows.items() if v >= 2}


def test_table_preview_order(spark, tables):
    base = brute.table(tables, "usernew")
    order = ["input_file_name"] + brute.FIELDS

    def key(r):
        return tuple((r[c] is not None, (r[c] or "").encode("utf-16-be") if False else [ord(ch) for ch in (r[c] or "")]) for c in order)

    want = sorted(base, key=key)[:100]
    got = signup_files.table_preview(spark, tables).collect()
    assert [r.row_number for r in got] == list(range(1, len(want) + 1))
    assert [tuple(r[c] for c in order) for r in got] == [tuple(r[c] for c in order) for r in want]


def test_publish_round_trip(spark, tables):
    got = Counter(tuple(json.loads(r.value)[c] for c in COLS) for r in signup_files.publish_documents_to_topic(spark, tables).collect())
    for r in signup_files.publish_documents_to_topic(spark, tables).collect():
        assert set(json.loads(r.value)) == set(COLS)
    assert got == Counter(tuple(r[c] for c in COLS) for r in brute.table(tables, "usernew"))


def test_keep_incomplete_loads_rows_with_nulls(spark, tables):
    loaded = brute.loaded_paths(tables)
    want = Counter()
    for r in brute.json_listing(tables, "signup_files"):
        if r["path"] in loaded:
            continue
        reason, _ = brute.file_outcome(r["content"])
        if reason in (None, "incomplete"):
            ok, doc = brute.strict(brute.decode(r["content"]))
            want[tuple(brute.as_text(doc.get(f)) for f in brute.FIELDS) + (r["path"],)] += 1
    target = signup_files.signup_table_copy(spark, tables)
    rows, rejects = signup_files.load_signup_files_into(
        spark, signup_files.signup_listing(spark, tables), target, keep_incomplete=True
    )
    assert rows_of(rows) == want
    assert "incomplete" not in {r.reason for r in rejects.collect()}


def test_one_trailing_carriage_return_is_removed(spark):
    from docfold.sources.files import split_lines

    df = spark.createDataFrame([("a\r\r\nb\r\nc\n",)], "text string")
    assert [r.line for r in df.select(split_lines(df.text).alias("l")).first().l] == ["a\r", "b", "c"]
