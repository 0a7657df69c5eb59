"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from docfold.functions import (
    decode_utf8,
    first_line,
    folder_key,
    is_json_file_name,
    is_strict_json,
    json_kind,
    key_problem,
    record_path,
    root_kind,
    scalar_text,
    variant_at,
)
from docfold.sources.files import split_lines

# Malformed and corner-case JSON texts, made up for this test.
JSON_CASES = [
    "null", "true", "1", '"x"', "[1,2]", '{"a":1}', ' {"a":1} \n', '{"a":1} x', '{"a":1},0]', "{'a':1}",
    '{"a":NaN}', "NaN", "Infinity", '{"a":"\t"}', '﻿{"a":1}', "", "  ", '{"a":1}{"b":2}', "[1,]",
    '{"a":01}', '{"a":1.}', '{"a":-0}', '{"a":1e400}', '"\\x"', '{"a":1}\n{"b":2}', '{"a":[1,{"b":null}]}',
    "123456789012345678901234567890", "\x0c{}", '{"a":"\\u00e9"}',
]


def python_strict(text):
    def refuse(_):
        raise ValueError

    try:
        json.loads(text, parse_constant=refuse)
        return True
    except ValueError:
        return False


def test_strict_json_agrees_with_python(spark):
    df = spark.createDataFrame([(t,) for t in JSON_CASES] + [(None,)], "t string")
    got = {r.t: r.ok for r in df.select("t", is_strict_json(F.col("t")).alias("ok")).collect()}
    assert got.pop(None) is False
    assert got == {t: python_strict(t) for t in JSON_CASES}


def test_root_and_value_kinds(spark):
    doc = '{"s":"x","n":2.5,"i":3,"b":false,"z":null,"o":{"k":1},"a":[1]}'
    df = spark.createDataFrame([(doc,)], "t string").withColumn("v", F.try_parse_json("t"))
    row = df.select(
        root_kind(F.col("t")).alias("root"),
        *[json_kind(variant_at(F.col("v"), k)).alias(k) for k in ["s", "n", "i", "b", "z", "o", "a", "missing"]],
        *[scalar_text(variant_at(F.col("v"), k)).alias("t_" + k) for k in ["s", "n", "i", "b", "z"]],
    ).first()
    assert row.root == "object"
    assert (row.s, row.n, row.i, row.b, row.z, row.o, row.a, row.missing) == (
        "string", "number", "number", "boolean", "null", "object", "array", None)
    assert (row.t_s, row.t_n, row.t_i, row.t_b, row.t_z) == ("x", "2.5", "3", "false", None)


def test_decode_utf8(spark):
    rows = [(b"abc",), (b"",), (b"\xff\xfe",), (None,), ("﻿é".encode(),)]
    got = [r.t for r in spark.createDataFrame(rows, "b binary").select(decode_utf8(F.col("b")).alias("t")).collect()]
    assert got == ["abc", "", None, None, "﻿é"]


@pytest.mark.parametrize(
    "name,key,problem",
    [
        ("Ann Lee", "AnnLee", None),
        ("  a  b ", "ab", None),
        ("a\tb", "a\tb", None),
        ("a b", "a b", None),
        ("   ", "", "empty"),
        ("../x", "../x", "slash"),
        ("a/b", "a/b", "slash"),
        (".hidden", ".hidden", "hidden"),
        ("_x", "_x", "hidden"),
    ],
)
def test_folder_keys(spark, name, key, problem):
    row = spark.createDataFrame([(name,)], "n string").select(
        folder_key(F.col("n")).alias("k"), key_problem(folder_key(F.col("n"))).alias("p")
    ).first()
    assert (row.k, row.p) == (key, problem)


def test_record_path_suffix(spark):
    df = spark.createDataFrame([("ÇelikWen", 123456), ("Ab", 7)], "k string, o long")
    got = [r.p for r in df.select(record_path("/user_data", F.col("k"), F.col("o")).alias("p")).collect()]
    assert got == ["/user_data/ÇelikWen/3456çelikwen.json", "/user_data/Ab/7ab.json"]
    two = df.select(record_path("/user_data/", F.col("k"), F.col("o"), 2).alias("p")).first().p
    assert two == "/user_data/ÇelikWen/56çelikwen.json"


def test_json_file_names(spark):
    paths = ["/a/b.json", "/a/.h.json", "/a/_x.json", "/a/b.JSON", "/a/b.json.tmp", "/a/b.json.crc", "/a/json", "/x.json/b.txt"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = {r.p: r.ok for r in df.select("p", is_json_file_name(F.col("p")).alias("ok")).collect()}
    assert got == {p: p.rsplit("/", 1)[-1].endswith(".json") for p in paths}


def test_lines_and_first_line(spark):
    texts = ["a\nb\n", "a\r\nb", "", "\n", "x\n\ny", "only", "\r\n\r\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", first_line(F.col("t")).alias("f"), split_lines(F.col("t")).alias("ls")).collect()
    for r in rows:
        pieces = r.t.split("\n")
        if pieces[-1] == "":
            pieces = pieces[:-1]
        assert [l.line for l in r.ls] == [p[:-1] if p.endswith("\r") else p for p in pieces]
        assert [l.line_number for l in r.ls] == list(range(1, len(pieces) + 1))
        assert r.f == r.t.replace("\r", "\n").split("\n")[0]
