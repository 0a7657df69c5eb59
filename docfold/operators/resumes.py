"""Résumé documents split into seven tables.

A résumé file holds one nested JSON object.  Each table takes one section:

    table          section        shape
    personal       Personal_info  object -> Name, Age, DOB, Email, Phone
    location       location       object -> address, postalcode, city, CountryCode
    education      education      object -> area, studyType, institution, startDate, endDate, score
    works          work           object -> Company_Name, Possition, Start_date, EndDate
    skills         skills         Softskills[{Englishspeaking, Englishwriting, Leadership}],
                                  Techskills[{skill: rating}] -> (Skill, Rating) of the first entry
    certificates   certificates   [{name, date, issuer}] kept whole as one array
    projects       projects       [{name, description, role}] -> (Project_name, discription, role)

Sections are checked independently, so one bad section never blocks the
others.  A section that cannot be loaded gets the first reason that applies:

    unreadable       not valid UTF-8, not strict JSON, or the root is not an object
    section_missing  the section key (exact case) is absent or null
    bad_shape        wrong JSON type, an array element that is not an object,
                     an empty tech-skill object, or an object/array where a
                     scalar is required
    null_value       a required field absent or null, an empty array, or a
                     struct field absent or null in every element

The document is parsed once to VARIANT, which types every value.  VARIANT
sorts object keys, so the tech skills, whose first key in document order
matters, are additionally read with ``from_json``, which keeps key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import json_kind, scalar_text, variant_at
from docfold.operators.filters import keep_where
from docfold.operators.loads import parse_documents
from docfold.schemas import RESUME_TABLE_SCHEMAS

TABLE_NAMES = ["personal", "location", "education", "skills", "works", "certificates", "projects"]

# Object sections: table -> (section key, [(document key, column name), ...]).
OBJECT_SECTIONS = {
    "personal": ("Personal_info", [("name", "Name"), ("Age", "Age"), ("DOB", "DOB"), ("email", "Email"), ("phone", "Phone")]),
    "location": ("location", [("address", "address"), ("postalCode", "postalcode"), ("city", "city"), ("countryCode", "CountryCode")]),
    "education": (
        "education",
        [("area", "area"), ("studyType", "studyType"), ("institution", "institution"),
         ("startDate", "startDate"), ("endDate", "endDate"), ("score", "score")],
    ),
    "works": ("work", [("name", "Company_Name"), ("position", "Possition"), ("startDate", "Start_date"), ("endDate", "EndDate")]),
}

# Array sections: table -> (section key, column name, [(document key, field name), ...]).
ARRAY_SECTIONS = {
    "certificates": ("certificates", "Certificates", [("name", "name"), ("date", "date"), ("issuer", "issuer")]),
    "projects": ("projects", "Projects", [("name", "Project_name"), ("description", "discription"), ("role", "role")]),
}

SOFT_SKILL_FIELDS = ["Englishspeaking", "Englishwriting", "Leadership"]

_NESTED = ("object", "array")


def _any(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _nested(kind: Column) -> Column:
    return F.coalesce(kind.isin(*_NESTED), F.lit(False))


def _reason(readable: Column, kind: Column, steps: list[tuple[str, Column]]) -> Column:
    out = F.when(~readable, F.lit("unreadable")).when(
        kind.isNull() | (kind == "null"), F.lit("section_missing")
    )
    for name, cond in steps:
        out = out.when(F.coalesce(cond, F.lit(False)), F.lit(name))
    return out


def _array_of(sec: Column) -> Column:
    return F.try_variant_get(sec, "$", "array<variant>")


def _section_texts(text: Column, sections: list[str]) -> Column:
    """The sections of a document as it has them, so that the whole text is read once for all of them."""
    return F.from_json(text, ", ".join(f"{s} STRING" for s in dict.fromkeys(sections)))


def _written(section: Column, keys: list[str], *, array: bool = False) -> Column:
    """The fields in a section's text as written there, which keeps the digits of numbers."""
    fields = ", ".join(f"{k}: STRING" for k in keys)
    return F.from_json(section, f"ARRAY<STRUCT<{fields}>>" if array else f"STRUCT<{fields}>")


def _fields_info(container: Column, keys: list[str], written: Column) -> Column:
    """struct(t0, k0, t1, k1, ...): text and JSON kind of each key of an object."""
    parts = []
    for i, key in enumerate(keys):
        value = variant_at(container, key)
        parts += [scalar_text(value, written[key]).alias(f"t{i}"), json_kind(value).alias(f"k{i}")]
    return F.struct(*parts)


def _elements_info(arr: Column, keys: list[str], written: Column) -> Column:
    """Per array element: struct(kind, f=struct(t0, k0, ...))."""
    return F.transform(
        arr, lambda x, i: F.struct(json_kind(x).alias("kind"), _fields_info(x, keys, F.get(written, i)).alias("f"))
    )


def tech_skill_entries(text: Column, techskills: Column) -> Column:
    """Array of (kind, Skill, Rating, rating_kind) per Techskills element, in order.

    ``techskills`` is the parsed skills.Techskills value and ``text`` the text
    of the skills section.  ``kind`` is the element's JSON type; Skill and
    Rating are its first key and value in document order (null for an empty
    object or a non-object).
    """
    tech = _array_of(techskills)
    raw = F.from_json(text, "Techskills ARRAY<STRING>")["Techskills"]

    def entry(x, i):
        one = F.element_at(raw, i + 1)
        first = F.try_element_at(F.map_entries(F.from_json(one, "map<string,variant>")), F.lit(1))
        written = F.try_element_at(F.map_entries(F.from_json(one, "map<string,string>")), F.lit(1))
        return F.struct(json_kind(x).alias("kind"), first.alias("first"), written["value"].alias("written"))

    def finish(e):
        is_obj = e["kind"] == "object"
        return F.struct(
            e["kind"].alias("kind"),
            F.when(is_obj, e["first"]["key"]).alias("Skill"),
            F.when(is_obj, scalar_text(e["first"]["value"], e["written"])).alias("Rating"),
            F.when(is_obj, json_kind(e["first"]["value"])).alias("rating_kind"),
        )

    return F.transform(F.transform(tech, entry), finish)


def _stage_sections(df: DataFrame, tables: list[str], carry: list[str]) -> DataFrame:
    """Section values, their kinds and per-field / per-element details as columns."""
    doc = F.col("doc")
    sections = {t: OBJECT_SECTIONS[t][0] if t in OBJECT_SECTIONS else ARRAY_SECTIONS[t][0] if t in ARRAY_SECTIONS else "skills" for t in tables}
    texts = _section_texts(F.col("text"), list(sections.values())).alias("texts")
    df = df.select("path", *carry, texts, "is_object", *[variant_at(doc, sections[t]).alias(f"s_{t}") for t in tables])
    cols = [F.col("path"), *[F.col(c) for c in carry], F.col("is_object")]
    for t in tables:
        sec, text = F.col(f"s_{t}"), F.col("texts")[sections[t]]
        cols.append(json_kind(sec).alias(f"k_{t}"))
        if t in OBJECT_SECTIONS:
            keys = [k for k, _ in OBJECT_SECTIONS[t][1]]
            cols.append(_fields_info(sec, keys, _written(text, keys)).alias(f"f_{t}"))
        elif t in ARRAY_SECTIONS:
            keys = [k for k, _ in ARRAY_SECTIONS[t][2]]
            written = _written(text, keys, array=True)
            cols.append(_elements_info(_array_of(sec), keys, written).alias(f"e_{t}"))
        else:
            soft_v, tech_v = variant_at(sec, "Softskills"), variant_at(sec, "Techskills")
            soft_fields = ", ".join(f"{k}: STRING" for k in SOFT_SKILL_FIELDS)
            soft = F.from_json(text, f"Softskills ARRAY<STRUCT<{soft_fields}>>")["Softskills"]
            cols += [
                json_kind(soft_v).alias("k_soft"),
                json_kind(tech_v).alias("k_tech"),
                _elements_info(_array_of(soft_v), SOFT_SKILL_FIELDS, soft).alias("e_soft"),
                F.when(F.col("is_object"), tech_skill_entries(text, tech_v)).alias("e_tech"),
            ]
    return df.select(*cols)


def _object_outcome(t: str, readable: Column) -> Column:
    _, fields = OBJECT_SECTIONS[t]
    info, n = F.col(f"f_{t}"), len(fields)
    reason = _reason(
        readable,
        F.col(f"k_{t}"),
        [
            ("bad_shape", F.col(f"k_{t}") != "object"),
            ("bad_shape", _any([_nested(info[f"k{i}"]) for i in range(n)])),
            ("null_value", _any([info[f"t{i}"].isNull() for i in range(n)])),
        ],
    )
    return F.struct(reason.alias("reason"), *[info[f"t{i}"].alias(name) for i, (_, name) in enumerate(fields)])


def _array_outcome(t: str, readable: Column) -> Column:
    _, column, fields = ARRAY_SECTIONS[t]
    elems, n = F.col(f"e_{t}"), len(fields)
    reason = _reason(
        readable,
        F.col(f"k_{t}"),
        [
            ("bad_shape", F.col(f"k_{t}") != "array"),
            ("bad_shape", F.exists(elems, lambda e: F.coalesce(e["kind"] != "object", F.lit(True)))),
            ("bad_shape", F.exists(elems, lambda e: _any([_nested(e["f"][f"k{i}"]) for i in range(n)]))),
            ("null_value", F.size(elems) == 0),
            ("null_value", _any([~F.exists(elems, _has_text(i)) for i in range(n)])),
        ],
    )
    value = F.transform(elems, lambda e: F.struct(*[e["f"][f"t{i}"].alias(name) for i, (_, name) in enumerate(fields)]))
    return F.struct(reason.alias("reason"), value.alias(column))


def _has_text(i: int):
    """Predicate over element details: field ``i`` is present and not null."""
    return lambda e: e["f"][f"t{i}"].isNotNull()


def _skills_outcome(readable: Column) -> Column:
    soft, tech = F.col("e_soft"), F.col("e_tech")
    k_soft, k_tech = F.col("k_soft"), F.col("k_tech")
    n = len(SOFT_SKILL_FIELDS)
    reason = _reason(
        readable,
        F.col("k_skills"),
        [
            ("bad_shape", F.col("k_skills") != "object"),
            ("bad_shape", k_soft.isNotNull() & ~k_soft.isin("array", "null")),
            ("bad_shape", k_tech.isNotNull() & ~k_tech.isin("array", "null")),
            ("bad_shape", F.exists(soft, lambda e: F.coalesce(e["kind"] != "object", F.lit(True)))),
            ("bad_shape", F.exists(tech, lambda e: F.coalesce(e["kind"] != "object", F.lit(True)))),
            ("bad_shape", F.exists(tech, lambda e: e["Skill"].isNull())),
            ("bad_shape", F.exists(soft, lambda e: _any([_nested(e["f"][f"k{i}"]) for i in range(n)]))),
            ("bad_shape", F.exists(tech, lambda e: _nested(e["rating_kind"]))),
            ("null_value", F.coalesce(F.size(soft) == 0, F.lit(True)) | F.coalesce(F.size(tech) == 0, F.lit(True))),
            ("null_value", _any([~F.exists(soft, _has_text(i)) for i in range(n)])),
            ("null_value", ~F.exists(tech, lambda e: e["Rating"].isNotNull())),
        ],
    )
    soft_out = F.transform(soft, lambda e: F.struct(*[e["f"][f"t{i}"].alias(k) for i, k in enumerate(SOFT_SKILL_FIELDS)]))
    tech_out = F.transform(tech, lambda e: F.struct(e["Skill"].alias("Skill"), e["Rating"].alias("Rating")))
    return F.struct(reason.alias("reason"), soft_out.alias("Softskills"), tech_out.alias("Techskills"))


def parse_resumes(files: DataFrame, tables: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """One row per file: ``path``, then per table a struct ``<table>`` holding
    ``reason`` (null when the section loads) and the table's columns.

    Each file's content is decoded and parsed once for all tables.  The work
    runs in stages (section values, then their kinds and element details,
    then reasons) so that every value is typed once and each generated
    expression stays small.  Columns named in ``carry`` are passed through.
    """
    tables = tables or TABLE_NAMES
    carry = carry or []
    staged = _stage_sections(parse_documents(files), tables, carry)
    readable = F.col("is_object")
    outs = []
    for t in tables:
        if t in OBJECT_SECTIONS:
            outs.append(_object_outcome(t, readable).alias(t))
        elif t in ARRAY_SECTIONS:
            outs.append(_array_outcome(t, readable).alias(t))
        else:
            outs.append(_skills_outcome(readable).alias(t))
    return staged.select("path", *carry, *outs)


def section_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Loadable rows of one table from ``parse_resumes`` output, in table column order."""
    names = [f.name for f in RESUME_TABLE_SCHEMAS[table].fields if f.name != "input_file_name"]
    # Only this table's columns are read when ``parsed`` is stored.
    ok = keep_where(parsed.select("path", table), F.col(f"{table}.reason").isNull())
    return ok.select(*[F.col(f"{table}.{n}").alias(n) for n in names], F.col("path").alias("input_file_name"))


def section_reasons(parsed: DataFrame, tables: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """(path, table_name, reason) for every file and table; reason null when loadable."""
    tables = tables or TABLE_NAMES
    pairs = F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(f"{t}.reason").alias("reason")) for t in tables])
    return parsed.select("path", *(carry or []), F.inline(pairs))


def first_tech_skill_entries(files: DataFrame) -> DataFrame:
    """(input_file_name, pos, Skill, Rating) for every Techskills element of readable files."""
    df = keep_where(parse_documents(files), F.col("is_object"))
    tech = variant_at(variant_at(F.col("doc"), "skills"), "Techskills")
    text = _section_texts(F.col("text"), ["skills"])["skills"]
    df = df.select("path", F.posexplode(tech_skill_entries(text, tech)).alias("pos", "e"))
    return df.select(
        F.col("path").alias("input_file_name"), F.col("pos").cast("int").alias("pos"),
        F.col("e.Skill").alias("Skill"), F.col("e.Rating").alias("Rating"),
    )
