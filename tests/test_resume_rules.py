"""Résumé section rules on small documents built here, one odd case each."""

from __future__ import annotations

import json

import pytest

from docfold.operators import resumes

GOOD = {
    "Personal_info": {"name": "Test Person", "Age": "31", "DOB": "02-03-1993", "email": "t@example.com", "phone": "555"},
    "location": {"address": "1 Road", "postalCode": "00001", "city": "Town", "countryCode": "ZZ"},
    "education": {"area": "Maths", "studyType": "BSc", "institution": "College", "startDate": "01-09-2010",
                  "endDate": "30-06-2013", "score": "3.5"},
    "skills": {"Softskills": [{"Englishspeaking": "4", "Englishwriting": "5", "Leadership": "3"}],
               "Techskills": [{"sql": "5", "awk": "1"}, {"spark": "4"}]},
    "work": {"name": "Firm", "position": "Analyst", "startDate": "01-08-2013", "endDate": "31-12-2020"},
    "certificates": [{"name": "Basics", "date": "15-05-2018", "issuer": "Board"}],
    "projects": [{"name": "Atlas", "description": "Reporting", "role": "Lead"}],
}


def variant(**changes):
    doc = json.loads(json.dumps(GOOD))
    for key, value in changes.items():
        if value is ...:
            doc.pop(key)
        else:
            doc[key] = value
    return json.dumps(doc)


# Each case: document text (made up for the test), table, expected reason (None = loads).
CASES = [
    (variant(), "skills", None),
    ('{"a": 1', "personal", "unreadable"),
    ("[1, 2]", "location", "unreadable"),
    (variant(Personal_info=...), "personal", "section_missing"),
    (json.dumps({**GOOD, "personal_info": GOOD["Personal_info"]}).replace('"Personal_info"', '"PERSONAL_INFO"'), "personal", "section_missing"),
    (variant(work=None), "works", "section_missing"),
    (variant(work=...), "personal", None),
    (variant(location="Town"), "location", "bad_shape"),
    (variant(location={**GOOD["location"], "city": {"name": "Town"}}), "location", "bad_shape"),
    (variant(education={**GOOD["education"], "score": None}), "education", "null_value"),
    (variant(education={**GOOD["education"], "score": 3.5}), "education", None),
    (variant(skills={"Softskills": ["talking"], "Techskills": ["sql"]}), "skills", "bad_shape"),
    (variant(skills={**GOOD["skills"], "Techskills": [{}]}), "skills", "bad_shape"),
    (variant(skills={**GOOD["skills"], "Techskills": []}), "skills", "null_value"),
    (variant(skills={**GOOD["skills"], "Softskills": [{"Englishspeaking": "4", "Englishwriting": "5"}]}), "skills", "null_value"),
    (variant(skills={**GOOD["skills"], "Techskills": [{"sql": None}]}), "skills", "null_value"),
    (variant(certificates=[]), "certificates", "null_value"),
    (variant(certificates=["Basics"]), "certificates", "bad_shape"),
    (variant(certificates=[{"name": "A", "date": "1"}, {"name": "B", "date": "2"}]), "certificates", "null_value"),
    (variant(certificates=[{"name": "A", "date": "1", "issuer": None}, {"name": "B", "date": "2", "issuer": "X"}]), "certificates", None),
    (variant(projects={"name": "Atlas"}), "projects", "bad_shape"),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(f"/r/{i}.json", text.encode("utf-8")) for i, (text, _, _) in enumerate(CASES)]
    listing = spark.createDataFrame(rows, "path string, content binary")
    parsed = resumes.parse_resumes(listing)
    return {(r.path, r.table_name): r.reason for r in resumes.section_reasons(parsed).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(judged, i):
    _, table, reason = CASES[i]
    assert judged[(f"/r/{i}.json", table)] == reason


def test_tech_skills_keep_first_key_in_document_order(spark):
    listing = spark.createDataFrame([("/r/good.json", variant().encode())], "path string, content binary")
    row = resumes.section_rows(resumes.parse_resumes(listing, ["skills"]), "skills").first()
    assert [tuple(t) for t in row.Techskills] == [("sql", "5"), ("spark", "4")]
    assert [tuple(s) for s in row.Softskills] == [("4", "5", "3")]


def test_numbers_keep_their_digits(spark):
    from docfold.operators import loads, resumes
    from pyspark.sql import functions as F

    # A made-up document with numbers whose text a parsed value would change.
    digits = "12345678901234567890123456789012345678901234567890"
    text = '{"education": {"area": "a", "studyType": "b", "institution": "c", "startDate": "d", "endDate": %s, "score": 3.0}, "Age": 3.0}' % digits
    doc = spark.createDataFrame([(text,)], "text string").withColumn("doc", F.parse_json("text"))
    keys = [k for k, _ in resumes.OBJECT_SECTIONS["education"][1]]
    section = F.try_variant_get("doc", "$.education", "variant")
    written = resumes._written(resumes._section_texts(F.col("text"), ["education"])["education"], keys)
    info = doc.select(resumes._fields_info(section, keys, written).alias("f")).first().f
    assert (info.t4, info.t5) == (digits, "3.0")
    assert doc.select(*loads.flat_fields(F.col("doc"), F.col("text"))).first().Age == "3.0"
