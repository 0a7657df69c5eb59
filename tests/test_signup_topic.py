"""Sign-up topic jobs against the brute-force model, on the shared and odd tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from docfold.plans import signup_topic
from tests import brute


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_reasons_match_model(spark, tables):
    got = {(r.partition, r.offset): r.reason for r in signup_topic.route_signups_rejects(spark, tables).collect()}
    want = {}
    for m in brute.messages(tables):
        reason = brute.classify(m)[0]
        if reason:
            want[(m["partition"], m["offset"])] = reason
    assert got == want


def test_reason_counts_cover_every_message(spark, tables):
    counts = {r.outcome: r.messages for r in signup_topic.reject_reason_counts(spark, tables).collect()}
    want = Counter((brute.classify(m)[0] or "accepted") for m in brute.messages(tables))
    assert counts == dict(want)


def test_route_winners_match_model(spark, tables):
    got = {r.path: (json.loads(r.document), r.partition, r.offset) for r in signup_topic.route_signups(spark, tables).collect()}
    want = {p: (v["document"], v["partition"], v["offset"]) for p, v in brute.route(tables).items()}
    assert got == want


def test_two_digit_suffix(spark, tables):
    got = {r.path: r.offset for r in signup_topic.write_keyed_documents(spark, tables).collect()}
    want = {p: v["offset"] for p, v in brute.route(tables, suffix=2).items()}
    assert got == want


def test_parse_signup_documents(spark, tables):
    got = {(r.partition, r.offset): tuple(r[f] for f in brute.FIELDS) for r in signup_topic.parse_signup_documents(spark, tables).collect()}
    want = {}
    for m in brute.messages(tables):
        ok, doc = brute.strict(brute.decode(m["value"]))
        if ok and isinstance(doc, dict):
            pi = doc.get("personal_info")
            pi = pi if isinstance(pi, dict) else {}
            want[(m["partition"], m["offset"])] = tuple(brute.as_text(pi.get(f)) for f in brute.FIELDS)
    assert got == want


def test_extract_personal_info(spark, tables):
    got = {(r.partition, r.offset): json.loads(r.personal_info) for r in signup_topic.extract_personal_info(spark, tables).collect()}
    want = {}
    for m in brute.messages(tables):
        ok, doc = brute.strict(brute.decode(m["value"]))
        if ok and isinstance(doc, dict) and isinstance(doc.get("personal_info"), dict):
            want[(m["partition"], m["offset"])] = doc["personal_info"]
    assert got == want


def test_decode_and_json_flags(spark, tables):
    dec = {(r.partition, r.offset): (r.text, r.valid) for r in signup_topic.decode_payload(spark, tables).collect()}
    flags = {(r.partition, r.offset): r.is_json for r in signup_topic.split_malformed_json(spark, tables).collect()}
    for m in brute.messages(tables):
        key = (m["partition"], m["offset"])
        text = brute.decode(m["value"])
        assert dec[key] == (text, text is not None)
        assert flags[key] == brute.strict(text)[0]
        if text is not None:
            assert text.encode("utf-8") == bytes(m["value"])


def test_folder_counts_law(spark, tables):
    rows = signup_topic.folder_document_counts(spark, tables).collect()
    assert all(r.files <= r.messages for r in rows)
    assert sum(r.files for r in rows) == len(brute.route(tables))


def test_path_collisions(spark, tables):
    got = {r.path: (r.messages, r.distinct_names) for r in signup_topic.record_path_collisions(spark, tables).collect()}
    groups = {}
    for m in brute.messages(tables):
        reason, name, _, path, _ = brute.classify(m)
        if not reason:
            groups.setdefault(path, []).append(name)
    want = {p: (len(v), len(set(v))) for p, v in groups.items() if len(v) >= 2}
    assert got == want


def test_approx_distinct_keys_within_bound(spark, tables):
    import datetime as dt

    exact = {}
    for m in brute.messages(tables):
        reason, _, key, _, _ = brute.classify(m)
        if not reason:
            day = m["timestamp"].astimezone(dt.timezone.utc).date()
            exact.setdefault(day, set()).add(key)
    got = {r.day: r.approx_keys for r in signup_topic.approx_distinct_folder_keys(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, keys in exact.items():
        n = len(keys)
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_idle_heartbeats_match_scan(spark, tables):
    import datetime as dt

    times = sorted({int(m["timestamp"].timestamp() * 1_000_000) for m in brute.messages(tables)})
    step, idle = 11_000_000, 1_000_000
    import bisect

    want = set()
    g = (times[0] // step + 1) * step
    while g <= times[-1]:
        i = bisect.bisect_left(times, g - idle)
        if i == len(times) or times[i] >= g:
            want.add(g)
        g += step
    got = {int(r.tick_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) for r in signup_topic.idle_heartbeats(spark, tables).collect()}
    assert got == want


def test_router_quarantines_every_reject(spark, tables):
    from docfold.sources.tables import stream_table
    from docfold.sources.topic import TOPIC_SCHEMA
    from docfold.streaming import routing
    from docfold.workspace import run_dir

    work = run_dir(spark, "router-test")
    routing.run_routing(stream_table(spark, tables, "signup_topic", TOPIC_SCHEMA), run_dir(spark, "router-out"), work)
    got = {(r.partition, r.offset): r.reason for r in routing.quarantined(spark, work).distinct().collect()}
    want = {}
    for m in brute.messages(tables):
        reason = brute.classify(m)[0]
        if reason:
            want[(m["partition"], m["offset"])] = reason
    assert got == want


def test_format_dates_do_not_depend_on_session_time_zone(spark, sf_tiny):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(tuple(r) for r in signup_topic.format_dates(spark, sf_tiny).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = sorted(tuple(r) for r in signup_topic.format_dates(spark, sf_tiny).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
