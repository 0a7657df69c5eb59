"""Document collection and people-bundle jobs against the brute-force model."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timezone

import pytest

from docfold.plans import collection, people
from tests import brute

PI = ["Name", "Age", "DOB", "Email", "Phone", "signup_at", "Gender"]


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_collection_views(spark, tables):
    docs = {r["_id"]: r for r in brute.table(tables, "profile_docs")}
    scan = {r._id: r for r in collection.scan_profile_collection(spark, tables).collect()}
    assert set(scan) == set(docs)
    ser = {r._id: r.json for r in collection.serialize_documents(spark, tables).collect()}
    sel = {r._id: (r.Name, r.Age, r.Gender, r.address) for r in collection.select_nested_fields(spark, tables).collect()}
    mail = {r._id: r.email for r in collection.synthetic_email(spark, tables).collect()}
    for _id, d in docs.items():
        pi = d["personal_info"]
        if pi is None:
            assert ser[_id] is None and mail[_id] is None
            assert sel[_id] == (None, None, None, d["address"])
        else:
            assert json.loads(ser[_id]) == {k: pi[k] for k in PI}
            assert sel[_id] == (pi["Name"], pi["Age"], pi["Gender"], d["address"])
            assert mail[_id] == (None if pi["Name"] is None else pi["Name"] + "@example.com")


def test_relay_publishes_every_document_once(spark, tables):
    docs = {r["_id"]: r for r in brute.table(tables, "profile_docs")}
    got = collection.relay_collection_to_topic(spark, tables).collect()
    assert Counter(r._id for r in got) == Counter(docs.keys())
    for r in got:
        v = json.loads(r.value)
        d = docs[r._id]
        assert set(v) == {"_id", "personal_info", "address"}
        assert v["address"] == d["address"]
        assert v["personal_info"] == (None if d["personal_info"] is None else {k: d["personal_info"][k] for k in PI})


def test_collection_to_signup_table(spark, tables):
    docs = sorted(brute.table(tables, "profile_docs"), key=lambda r: r["_id"])
    msgs = []
    for offset, d in enumerate(docs):
        pi = None if d["personal_info"] is None else {k: d["personal_info"][k] for k in PI}
        value = json.dumps({"_id": d["_id"], "personal_info": pi, "address": d["address"]}).encode()
        msgs.append({"value": value, "offset": offset, "partition": 0, "timestamp": 0})
    best = {}
    for m in msgs:
        reason, _, _, path, pi = brute.classify(m)
        if not reason and (path not in best or m["offset"] > best[path][0]):
            best[path] = (m["offset"], pi)
    want = Counter()
    for path, (_, pi) in best.items():
        vals = tuple(brute.as_text(pi.get(f)) for f in brute.FIELDS)
        if None not in vals:
            want[vals + (path,)] += 1
    got = Counter(tuple(r) for r in collection.collection_to_signup_table(spark, tables).collect())
    assert got == want


def model_entries(tables):
    out = []
    for r in sorted(brute.table(tables, "people_bundles"), key=lambda r: r["path"].encode()):
        ok, doc = brute.strict(brute.decode(r["content"]))
        if not ok or not isinstance(doc, dict):
            continue
        for key, items in doc.items():
            if isinstance(items, list):
                for pos, e in enumerate(items):
                    out.append((r["path"], key, pos, e))
    return out


def test_explode_people(spark, tables):
    want = {}
    for path, key, pos, e in model_entries(tables):
        pi = e.get("Personal_info") if isinstance(e, dict) else None
        name = pi.get("name") if isinstance(pi, dict) else None
        want[(path, key, pos)] = (name if isinstance(name, str) else None, e)
    got = {(r.input_file_name, r.list_key, r.pos): (r.name, json.loads(r.person)) for r in people.explode_people(spark, tables).collect()}
    assert got == want


def test_export_first_wins_and_conflicts(spark, tables):
    first, later = {}, set()
    for path, key, pos, e in model_entries(tables):
        pi = e.get("Personal_info") if isinstance(e, dict) else None
        name = pi.get("name") if isinstance(pi, dict) else None
        if not isinstance(name, str):
            continue
        k = name.replace(" ", "")
        if not k or "/" in k or k.startswith(".") or k.startswith("_"):
            continue
        target = f"/user_context_text/{k}/{k}.txt"
        if target in first:
            later.add((target, path, key, pos))
        else:
            first[target] = (pi, path)
    got = {r.path: (json.loads(r.content), r.input_file_name) for r in people.export_people_texts(spark, tables).collect()}
    assert got == first
    conflicts = {(r.path, r.input_file_name, r.list_key, r.pos) for r in people.people_text_conflicts(spark, tables).collect()}
    assert conflicts == later


def test_daily_export_counts_refusals_over_all_runs(spark, tables):
    days = {r["path"]: r["modificationTime"].astimezone(timezone.utc).date() for r in brute.table(tables, "people_bundles")}
    want = {}
    for path, _, _, e in sorted(model_entries(tables), key=lambda entry: days[entry[0]]):
        pi = e.get("Personal_info") if isinstance(e, dict) else None
        name = pi.get("name") if isinstance(pi, dict) else None
        k = name.replace(" ", "") if isinstance(name, str) else ""
        if not k or "/" in k or k.startswith((".", "_")):
            continue
        row = want.setdefault(f"/user_context_text/{k}/{k}.txt", [pi, path, days[path], -1])
        row[3] += 1
    got = {r.path: [json.loads(r.content), r.input_file_name, r.written_on, r.refused] for r in people.daily_people_export(spark, tables).collect()}
    assert got == want


def test_later_runs_change_no_file(spark, tmp_path):
    """Made-up entries: the second day repeats a name, and the first day is run again."""
    def entries(*rows):
        return spark.createDataFrame([(f"/{i}.json", 0, "people", 0, p, c) for i, (p, c) in enumerate(rows)],
                                     "input_file_name string, key_pos int, list_key string, pos int, path string, content string")

    folder, ledger = str(tmp_path / "texts"), str(tmp_path / "ledger")
    first, second = entries(("/a.txt", "1"), ("/a.txt", "2")), entries(("/a.txt", "1"), ("/b.txt", "4"))
    for rows, day in ((first, "2026-10-01"), (second, "2026-10-02"), (first, "2026-10-01")):
        people.export_run(rows, folder, ledger, day)
    assert [(tmp_path / "texts" / name).read_text() for name in ("a.txt", "b.txt")] == ["1", "4"]
    rows = spark.read.schema(people.LEDGER).parquet(ledger).collect()
    assert sorted((r.path, r.written_on.day, r.content, r.refused) for r in rows if r.path == "/b.txt") == [("/b.txt", 2, "4", 0)]
    assert sorted((r.written_on.day, r.content or "", r.refused) for r in rows if r.path == "/a.txt") == [(1, "1", 1), (2, "", 1)]
