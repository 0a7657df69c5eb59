"""Printed dicts read back exactly, and bursts that no order of arrival changes."""

from __future__ import annotations

import ast
import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from docfold.operators.printed import printed_dict_reader
from docfold.plans import signup_topic, streams
from docfold.workspace import run_dir
from tests import brute

#: Made-up values that are awkward to print and to read back.
AWKWARD = ["it's", 'say "hi"', "it's \"both\"", "True None {'a': 1}", "back\\slash\\n", "tab\tline\r\n\x00\x7f\xa0", "é漢🙂 ", "", "id", "ObjectId('x')"]


def printed(value) -> bool:
    """Whether ``value`` is built of what a printed document may hold."""
    if isinstance(value, dict):
        return all(isinstance(key, str) and printed(inner) for key, inner in value.items())
    return all(map(printed, value)) if isinstance(value, list) else value is None or isinstance(value, (str, bool, int, float))


def test_awkward_values_come_back_exactly():
    read = printed_dict_reader()
    document = {"id": AWKWARD, **{text: {"n": [1, -2.5, 1e30, True, None, {}, []]} for text in AWKWARD}}
    assert json.loads(read(repr(document))) == document
    assert json.loads(read("{'_id': ObjectId('5f0c'), 'id': {'id': 'x'}}")) == {"_id": "5f0c", "id": {"id": "x"}}
    whole = "{'a': 'b', 'c': [1, None]}"
    for text in ("", "{", whole[:-1], whole + " ", " " + whole, whole + whole, "{'a': (1, 2)}", "{'a': {1, 2}}", "{1: 2}", "{'a': nan}", "{'a': inf}",
                 "{'a':1}", '{"a": 1}', "{'a': 1, 'a': 2}", "{'a': open('x')}", "{ObjectId('1'): 2}", "{'\\x41': 1}", "['a']", "{'a': 'b'", "{True: 1}"):
        assert read(text) is None, text


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_messages_that_are_not_json(spark, request, folder):
    tables, want = request.getfixturevalue(folder), {}
    for r in brute.messages(tables):
        text = brute.decode(r["value"])
        if text is None or brute.strict(text)[0]:
            continue
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            value = None
        found = isinstance(value, dict) and printed(value) and repr(value) == text
        want[r["topic"], r["partition"], r["offset"]] = (found, value if found else None)
    rows = signup_topic.recover_printed_messages(spark, tables).collect()
    assert len(rows) == len(want) and any(found for found, _ in want.values())
    assert {(r.topic, r.partition, r.offset): (r.recovered, json.loads(r.document) if r.document else None) for r in rows} == want


def plain_bursts(messages: list[tuple]) -> set[tuple]:
    """Bursts of (name, time, value) messages, one name after the other in order of time."""
    by_name, found = defaultdict(list), set()
    for name, at, value in messages:
        by_name[name].append((at, value))
    for name, sent in by_name.items():
        sent.sort()
        burst = sent[:1]
        for one in [*sent[1:], (datetime.max, b"")]:
            if one[0] - burst[-1][0] > timedelta(hours=1):
                if len(burst) > 1:
                    found.add((name, burst[0][0], burst[-1][0], len(burst), len({value for _, value in burst})))
                burst = []
            burst.append(one)
    return found


def test_bursts_of_shuffled_batches(spark, sf_small):
    messages = brute.messages(sf_small)
    kept = [(key, r["timestamp"].replace(tzinfo=None), r["value"]) for r in messages for reason, _, key, _, _ in [brute.classify(r)] if not reason]
    topic = spark.read.parquet(f"{sf_small}/signup_topic.parquet")
    watched, work = run_dir(spark, "burst-topic"), run_dir(spark, "bursts")
    for part in topic.randomSplit([1.0, 1.0, 1.0], seed=3):
        part.coalesce(1).write.mode("append").parquet(watched)
        rows = streams.signup_bursts(spark, spark.readStream.schema(topic.schema).parquet(watched), work).collect()
    assert len(rows) > 10 and len(rows) == len(plain_bursts(kept)) and set(map(tuple, rows)) == plain_bursts(kept)


def test_a_late_message_joins_two_bursts(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    watched, work = run_dir(spark, "late-topic"), run_dir(spark, "late-bursts")
    start, draw = datetime(2026, 10, 1, 23), random.Random(2)
    # Made-up sign-ups, in minutes after the start; those an hour apart still belong together.
    for minutes in ([0, 10, 130, 140], [70], [200, 261]):
        rows = [(None, json.dumps({"personal_info": {"Name": "Made Up", "n": m % 3}}).encode(), "base", 0, m, start + timedelta(minutes=m), 0)
                for m in draw.sample(minutes, len(minutes))]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(watched)
        found = streams.signup_bursts(spark, spark.readStream.schema(schema).parquet(watched), work).collect()
        times = sorted(((r.started_at - start).seconds // 60, (r.ended_at - start).seconds // 60, r.messages, r.payloads) for r in found)
        assert times == {4: [(0, 10, 2, 2), (130, 140, 2, 2)], 1: [(0, 140, 5, 3)], 2: [(0, 200, 6, 3)]}[len(minutes)]
