"""The JVM strict-JSON check agrees with Python's parser on generated texts."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docfold.functions import is_strict_json

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**20, 10**20),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8),
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)),
    max_leaves=10,
)

# Edits that turn valid JSON into the kinds of broken text seen in feeds (made up for the test).
EDITS = [
    lambda s: s,
    lambda s: s[: len(s) // 2],
    lambda s: s + " x",
    lambda s: s + ",0]",
    lambda s: "﻿" + s,
    lambda s: s.replace('"', "'"),
    lambda s: " \n" + s + "\t\r\n",
    lambda s: s + s,
    lambda s: s.replace("null", "NaN"),
    lambda s: s.replace(":", ": \t"),
]


def python_strict(text: str) -> bool:
    def refuse(_):
        raise ValueError

    try:
        json.loads(text, parse_constant=refuse)
        return True
    except ValueError:
        return False


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, st.integers(0, len(EDITS) - 1)), min_size=1, max_size=40))
def test_strict_json_matches_python(spark, docs):
    texts = []
    for value, edit in docs:
        text = EDITS[edit](json.dumps(value, ensure_ascii=bool(edit % 2)))
        texts.append(text)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ok for r in df.select("i", is_strict_json(F.col("t")).alias("ok")).collect()}
    assert got == {i: python_strict(t) for i, t in enumerate(texts)}
