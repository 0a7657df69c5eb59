"""Candidate records, ranks and user overviews against plain models of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from docfold.plans import candidates
from tests import brute


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def sections(tables: str) -> dict[str, dict]:
    """Per file, the value of every section that loads."""
    found = {}
    for r in brute.json_listing(tables, "resume_files"):
        text = brute.decode(r["content"])
        values = {t: value for t in brute.RESUME_TABLES for reason, value in [brute.resume_section(text, t)] if not reason}
        if values:
            found[r["path"]] = values
    return found


def test_candidates_hold_what_any_table_has(spark, tables):
    want = sections(tables)
    rows = {r.input_file_name: r for r in candidates.assemble_candidates(spark, tables).collect()}
    assert set(rows) == set(want) and {len(v) for v in want.values()} > {7}
    for path, values in want.items():
        r, get = rows[path], lambda table, *places: tuple(values[table][i] if table in values else None for i in places)
        assert r.sections == len(values)
        assert (r.Name, r.Email, r.Phone) == get("personal", 0, 3, 4)
        assert (r.city, r.CountryCode) == get("location", 2, 3)
        assert (r.area, r.studyType, r.institution) == get("education", 0, 1, 2)
        assert (r.Company_Name, r.Possition) == get("works", 0, 1)
        lists = [None if one is None else [tuple(x) for x in one] for one in (r.Softskills, r.Techskills, r.Certificates, r.Projects)]
        assert lists == [*get("skills", 0, 1), values.get("certificates"), values.get("projects")]


def test_assembly_has_one_exchange(spark, sf_tiny):
    plan = candidates.assemble_candidates(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_ranks(spark, tables):
    scores = {}
    for path, values in sections(tables).items():
        best = {}
        for skill, rating in values.get("skills", ([], []))[1]:
            name = skill.strip(" ").lower()
            if name in candidates.WANTED_SKILLS:
                best[name] = max(best.get(name, 0), int(rating) if rating in list("12345") else 0)
        if best:
            scores[path] = (len(best), sum(best.values()))
    want = {(path, *score, 1 + sum(other > score for other in scores.values())) for path, score in scores.items()}
    rows = candidates.rank_candidates(spark, tables).collect()
    assert len(rows) == len(want) > len({r.rank for r in rows}) and set(map(tuple, rows)) == want


def test_user_overview(spark, tables):
    counts, latest = defaultdict(Counter), {}

    def count(source: str, name) -> str | None:
        key = name.replace(" ", "") if isinstance(name, str) else ""
        counts[key][source] += 1
        return key

    for r in brute.messages(tables):
        reason, name, _, _, info = brute.classify(r)
        if not reason:
            key, order = count("signups", name), (r["timestamp"], r["partition"], r["offset"])
            if key not in latest or order > latest[key][0]:
                latest[key] = order, [info.get(f) if isinstance(info.get(f), str) else None for f in ("Email", "Phone")]
    for r in brute.table(tables, "profile_docs"):
        count("documents", (r["personal_info"] or {}).get("Name"))
    for values in sections(tables).values():
        if "personal" in values:
            count("resumes", values["personal"][0])
    for r in brute.table(tables, "people_bundles"):
        ok, root = brute.strict(brute.decode(r["content"]))
        for people in root.values() if ok and isinstance(root, dict) else []:
            for person in people if isinstance(people, list) else []:
                info = person.get("Personal_info") if isinstance(person, dict) else None
                count("people", info.get("name") if isinstance(info, dict) else None)
    counts.pop("", None)
    want = {(key, *(found[s] for s in ("signups", "documents", "resumes", "people")), *latest.get(key, (0, [None, None]))[1])
            for key, found in counts.items()}
    rows = candidates.user_overview(spark, tables).collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
