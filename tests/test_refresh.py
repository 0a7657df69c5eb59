"""Refreshing the sign-up table, and numbers that stay as their files write them."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest

from docfold.operators import loads
from docfold.plans import signup_files
from docfold.streaming.loads import backfill_rows
from tests import brute

LISTING = "path string, modificationTime timestamp, length long, content binary"


def current_rows(content: bytes) -> list[tuple]:
    """A file's sign-ups, with plain values in all six fields."""
    text = brute.decode(content)
    whole, value = brute.strict(text)
    if whole:
        objects = value if isinstance(value, list) else [value]
    else:
        objects = [value for ok, value in map(brute.strict, brute.lines_of(text or "")) if ok]
    rows = [[o.get(f) for f in brute.FIELDS] for o in objects if isinstance(o, dict)]
    return [tuple(map(brute.as_text, row)) for row in rows if not any(v is None or isinstance(v, (dict, list)) for v in row)]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_refresh_equals_a_plain_rebuild_and_a_second_one_changes_nothing(spark, request, folder):
    tables = request.getfixturevalue(folder)
    files = {r["path"]: current_rows(r["content"]) for r in brute.json_listing(tables, "signup_files")}
    want = Counter((*row, path) for path, rows in files.items() for row in rows)
    for r in brute.table(tables, "usernew"):
        if not files.get(r["input_file_name"]):
            want[(*(r[f] for f in brute.FIELDS), r["input_file_name"])] += 1
    target, listing = signup_files.signup_table(spark, tables), signup_files.signup_listing(spark, tables)
    assert signup_files.refresh_table(spark, listing, target) > 0
    assert Counter(map(tuple, spark.table(target).collect())) == want
    place = spark.table(target).inputFiles()
    assert signup_files.refresh_table(spark, listing, target) == 0
    assert spark.table(target).inputFiles() == place


def test_numbers_keep_their_digits(spark):
    digits = "12345678901234567890123456789012345678901234567890"
    one = '{"Name": "Made Up", "Age": 3.0, "DOB": %s, "Email": true, "Phone": -7, "signup_at": "x"}' % digits
    files = {"/a.json": one, "/b.json": f"[1, {one}, [2], {one}]", "/c.json": f"{one}\n{one}\r\nbroken"}
    listing = spark.createDataFrame([(p, datetime(2026, 1, 1), len(t), t.encode()) for p, t in files.items()], LISTING)
    want = ("Made Up", "3.0", digits, "true", "-7", "x")
    assert json.loads(one)["DOB"] == int(digits)
    assert sorted(map(tuple, backfill_rows(listing).collect())) == [(*want, p) for p in ("/a.json", "/b.json", "/b.json")]
    assert sorted(map(tuple, loads.current_rows(listing).collect())) == [(*want, f"/{p}.json") for p in "abbcc"]
