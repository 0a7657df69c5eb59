"""Ledgers, which grow with every load, are not collected and sent to all tasks."""

from __future__ import annotations

import pytest

from docfold.operators.loads import new_files_only
from docfold.plans import people
from docfold.schemas import SIGNUP_TABLE_SCHEMA
from docfold.sinks.tables import ensure_table
from docfold.streaming import loads
from docfold.workspace import run_dir


@pytest.fixture
def plan_of(capsys):
    def explained(rows) -> str:
        capsys.readouterr()
        rows.explain()
        return capsys.readouterr().out

    return explained


def test_new_files_are_found_by_a_merge_join(spark, plan_of):
    listing = spark.createDataFrame([("/a/1.json", b"{}"), ("/a/2.json", b"{}")], "path string, content binary")
    new = new_files_only(listing, spark.createDataFrame([("/a/1.json",), (None,)], "input_file_name string"))
    assert [r.path for r in new.collect()] == ["/a/2.json"]
    assert any("SortMergeJoin" in line and "LeftAnti" in line for line in plan_of(new).splitlines())


def test_appended_rows_are_checked_by_a_merge_join(spark, plan_of, monkeypatch):
    target, seen = f"held_{run_dir(spark, 'held')[-12:]}", []
    ensure_table(spark, target, SIGNUP_TABLE_SCHEMA, location=run_dir(spark, "held-table"))
    monkeypatch.setattr(loads, "append_by_name", lambda rows, name: seen.append(rows))
    loads.append_missing(spark.table(target), target)
    assert "Broadcast" not in plan_of(seen[0])


def test_a_daily_run_sends_no_texts_to_all_tasks(spark, plan_of, monkeypatch):
    schema = "input_file_name string, key_pos int, list_key string, pos int, path string, content string"
    rows = [(f"/b/{n}.json", 0, "team", 0, f"/texts/{n % 2}.txt", "{}") for n in range(4)]
    spark.createDataFrame(rows, schema).write.parquet(entries := run_dir(spark, "day-entries"))
    stored, store = [], people.store_once
    monkeypatch.setattr(people, "store_once", lambda rows, path: stored.append(plan_of(rows)) or store(rows, path))
    ledger = run_dir(spark, "day-ledger")
    people.export_run(spark.read.parquet(entries), run_dir(spark, "day-texts"), ledger, "2026-10-01")
    assert "Broadcast" not in stored[-1]
    found = spark.read.parquet(f"{ledger}/written_on=2026-10-01").collect()
    assert {(r.path, r.input_file_name, r.refused) for r in found} == {("/texts/0.txt", "/b/0.json", 1), ("/texts/1.txt", "/b/1.json", 1)}
