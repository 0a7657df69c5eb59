"""Catalog table sinks on small rows built here."""

from __future__ import annotations

import uuid

from docfold.schemas import SIGNUP_TABLE_SCHEMA
from docfold.sinks.tables import append_by_name, ensure_table
from docfold.workspace import run_dir


def test_ensure_table_once_and_append_by_name(spark):
    name = f"signups_{uuid.uuid4().hex[:8]}"
    location = run_dir(spark, "sink-test")
    assert ensure_table(spark, name, SIGNUP_TABLE_SCHEMA, location=location) is True
    assert ensure_table(spark, name, SIGNUP_TABLE_SCHEMA, location=location) is False
    rows = spark.createDataFrame(
        [("/f/a.json", "t0", "p", None, "1990", "30", "Ann", "extra")],
        "INPUT_FILE_NAME string, signup_at string, phone string, email string, dob string, age string, NAME string, x string",
    )
    append_by_name(rows, name)
    partial = spark.createDataFrame([("Bo", "/f/b.json")], "name string, input_file_name string")
    append_by_name(partial, name)
    got = sorted(tuple(r) for r in spark.table(name).collect())
    assert got == [
        ("Ann", "30", "1990", None, "p", "t0", "/f/a.json"),
        ("Bo", None, None, None, None, None, "/f/b.json"),
    ]
    assert spark.table(name).columns == [f.name for f in SIGNUP_TABLE_SCHEMA.fields]
