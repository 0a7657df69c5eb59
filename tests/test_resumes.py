"""Résumé projections, load status and the seven-table fan-out."""

from __future__ import annotations

import pytest

from docfold.plans import resumes
from tests import brute


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def listed(tables):
    return [(r["path"], brute.decode(r["content"])) for r in brute.json_listing(tables, "resume_files")]


def as_value(table, r):
    if table == "skills":
        return ([tuple(s) for s in r.Softskills], [tuple(t) for t in r.Techskills])
    if table == "certificates":
        return [tuple(c) for c in r.Certificates]
    if table == "projects":
        return [tuple(p) for p in r.Projects]
    return tuple(r)[:-1]


@pytest.mark.parametrize("table", brute.RESUME_TABLES)
def test_projection_matches_model(spark, tables, table):
    job = getattr(resumes, "project_" + table)
    got = {r.input_file_name: as_value(table, r) for r in job(spark, tables).collect()}
    want = {}
    for path, text in listed(tables):
        reason, value = brute.resume_section(text, table)
        if reason is None:
            want[path] = value
    assert got == want


def test_first_tech_skill_entries(spark, tables):
    got = {(r.input_file_name, r.pos): (r.Skill, r.Rating) for r in resumes.first_tech_skill_entries(spark, tables).collect()}
    want = {}
    for path, text in listed(tables):
        ok, doc = brute.strict(text)
        if not ok or not isinstance(doc, dict):
            continue
        skills = doc.get("skills")
        tech = skills.get("Techskills") if isinstance(skills, dict) else None
        if not isinstance(tech, list):
            continue
        for i, e in enumerate(tech):
            if isinstance(e, dict) and e:
                k, v = next(iter(e.items()))
                want[(path, i)] = (k, brute.as_text(v))
            else:
                want[(path, i)] = (None, None)
    assert {k: (s, brute.canon_text(r)) for k, (s, r) in got.items()} == {
        k: (s, brute.canon_text(r)) for k, (s, r) in want.items()
    }


def lineage_pairs(tables):
    return {(r["input_file_name"], r["table_name"]) for r in brute.table(tables, "fanout_lineage") if r["input_file_name"] is not None}


def test_load_status(spark, tables):
    held = lineage_pairs(tables)
    got = {(r.input_file_name, r.table_name): r.loaded for r in resumes.load_status(spark, tables).collect()}
    want = {(p, t): (p, t) in held for p, _ in listed(tables) for t in brute.RESUME_TABLES}
    assert got == want


def test_fanout_outcomes_and_reasons(spark, tables):
    held = lineage_pairs(tables)
    targets = resumes.create_resume_tables(spark)
    listing = resumes.resume_listing(spark, tables)
    out = resumes.fanout_into(spark, listing, targets, prior_ledger=resumes.lineage(spark, tables)).collect()
    got = {(r.input_file_name, r.table_name): (r.outcome, r.reason) for r in out}
    want = {}
    for path, text in listed(tables):
        for t in brute.RESUME_TABLES:
            if (path, t) in held:
                want[(path, t)] = ("already", None)
            else:
                reason, _ = brute.resume_section(text, t)
                want[(path, t)] = ("rejected", reason) if reason else ("loaded", None)
    assert got == want
    for t, name in targets.items():
        loaded = {p for (p, tt), (o, _) in want.items() if tt == t and o == "loaded"}
        assert {r.input_file_name for r in spark.table(name).collect()} == loaded
        assert spark.table(name).count() == len(loaded)
    again = resumes.fanout_into(spark, listing, targets, prior_ledger=resumes.lineage(spark, tables))
    assert again.where("outcome = 'loaded'").count() == 0
    for t, name in targets.items():
        assert spark.table(name).count() == sum(1 for (p, tt), (o, _) in want.items() if tt == t and o == "loaded")


def test_restart_after_partial_load_fills_only_missing(spark, tables):
    targets = resumes.create_resume_tables(spark)
    listing = resumes.resume_listing(spark, tables)
    first = {"personal": targets["personal"], "location": targets["location"]}
    resumes.fanout_into(spark, listing, first)
    counts = {t: spark.table(n).count() for t, n in first.items()}
    out = resumes.fanout_into(spark, listing, targets)
    assert {t: spark.table(n).count() for t, n in first.items()} == counts
    by_table = {}
    for r in out.collect():
        by_table.setdefault(r.table_name, set()).add(r.outcome)
    assert "loaded" not in by_table["personal"] and "loaded" not in by_table["location"]


def test_load_resume_locations_skips_held_files(spark, tables):
    held = {p for p, t in lineage_pairs(tables) if t == "location"}
    want = {}
    for path, text in listed(tables):
        reason, value = brute.resume_section(text, "location")
        if reason is None and path not in held:
            want[path] = value
    got = {r.input_file_name: tuple(r)[:-1] for r in resumes.load_resume_locations(spark, tables).collect()}
    assert got == want


def test_quarantine_summary_counts(spark, tables):
    rows = {(r.table_name, r.reason): r.inputs for r in resumes.quarantine_summary(spark, tables).collect()}
    held = lineage_pairs(tables)
    want = {}
    for path, text in listed(tables):
        for t in brute.RESUME_TABLES:
            if (path, t) not in held:
                reason, _ = brute.resume_section(text, t)
                if reason:
                    want[(t, reason)] = want.get((t, reason), 0) + 1
    loaded = brute.loaded_paths(tables)
    for r in brute.json_listing(tables, "signup_files"):
        if r["path"] not in loaded:
            reason, _ = brute.file_outcome(r["content"])
            if reason:
                want[("usernew", reason)] = want.get(("usernew", reason), 0) + 1
    assert rows == want


def test_created_tables_keep_exact_schemas(spark):
    from docfold.schemas import RESUME_TABLE_SCHEMAS

    targets = resumes.create_resume_tables(spark)
    for table, name in targets.items():
        assert spark.table(name).schema.simpleString() == RESUME_TABLE_SCHEMAS[table].simpleString()
