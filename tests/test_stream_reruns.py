"""A micro-batch that runs again, and a first load that was stopped, lose and repeat nothing."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from docfold.plans import resumes, streams
from docfold.schemas import SIGNUP_TABLE_SCHEMA
from docfold.sinks.once import store_once
from docfold.sinks.tables import append_by_name, ensure_table
from docfold.sources.tables import read_table
from docfold.streaming import loads
from docfold.workspace import run_dir


def new_table(spark):
    name = f"usernew_{uuid.uuid4().hex[:12]}"
    ensure_table(spark, name, SIGNUP_TABLE_SCHEMA, location=run_dir(spark, name))
    return name


def test_rerun_batch_keeps_its_rows(spark, sf_tiny):
    listing, target, out = read_table(spark, sf_tiny, "signup_files"), new_table(spark), run_dir(spark, "rerun")
    write = loads.signup_lines_writer(target, out)
    write(listing, 0)
    first = sorted(spark.read.parquet(out).drop("batch_id").collect(), key=str)
    write(listing, 0)
    spark.catalog.refreshTable(target)
    assert first and sorted(spark.read.parquet(out).drop("batch_id").collect(), key=str) == first
    assert spark.table(target).count() == len(first)


def test_first_load_is_taken_up_after_a_stop(spark, sf_tiny):
    listing, target = read_table(spark, sf_tiny, "signup_files"), new_table(spark)  # stopped after creating the table
    watched = run_dir(spark, "watched")
    listing.limit(0).write.parquet(watched)
    stream = spark.readStream.schema(listing.schema).parquet(watched)
    work = run_dir(spark, "first-load")
    for _ in range(2):
        rows = streams.backfill_then_stream(spark, listing, stream, target, run_dir(spark, "unused"), work)
        assert rows.count() == loads.backfill_rows(listing).count() > 0


def test_stopped_fanout_reports_what_an_uninterrupted_one_does(spark, sf_tiny, monkeypatch):
    listing = read_table(spark, sf_tiny, "resume_files")
    names = ["personal", "location", "skills"]

    def outcomes(targets, **options):
        return Counter(map(tuple, resumes.fanout_into(spark, listing, targets, **options).collect()))

    whole = resumes.create_resume_tables(spark, names)
    want = outcomes(whole)
    targets, work, appends = resumes.create_resume_tables(spark, names), run_dir(spark, "stopped-fanout"), []

    def stop_at_third(rows, name):
        appends.append(name)
        if len(appends) == 3:
            raise RuntimeError("stopped for the test")
        append_by_name(rows, name)

    monkeypatch.setattr(resumes, "append_by_name", stop_at_third)
    with pytest.raises(RuntimeError):
        outcomes(targets, work=work)
    assert outcomes(targets, work=work) == want
    assert outcomes(targets, work=work) == want
    for name in names:
        spark.catalog.refreshTable(targets[name])
        assert sorted(spark.table(targets[name]).collect(), key=str) == sorted(spark.table(whole[name]).collect(), key=str)


def test_half_moved_table_is_written_again(spark):
    path = f"{run_dir(spark, 'half')}/batch_id=0"
    spark.range(3).write.parquet(path)  # as a job leaves it that stops while files are moved into place
    assert sorted(r.id for r in store_once(spark.range(5), path).collect()) == [0, 1, 2, 3, 4]
    assert store_once(spark.range(9), path).count() == 5
    assert spark.read.parquet(path.rsplit("/", 1)[0]).count() == 5
