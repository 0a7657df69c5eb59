"""Brute-force models of the jobs, in plain Python over whole tables.

They read the Parquet tables with pyarrow and apply each rule row by row with
the standard ``json`` module, so they share no code with the Spark jobs.
Tests compare the Spark results with these models.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

FIELDS = ["Name", "Age", "DOB", "Email", "Phone", "signup_at"]


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def decode(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


_MISSING = object()


def strict(text):
    """(True, value) when ``text`` is exactly one strict JSON value."""
    if text is None:
        return False, None

    def refuse(_):
        raise ValueError("non-finite number")

    try:
        return True, json.loads(text, parse_constant=refuse)
    except (ValueError, RecursionError):
        return False, None


def as_text(v):
    """Strings unchanged, JSON null as None, any other value as JSON text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def messages(tables_dir: str) -> list[dict]:
    seen = {}
    for r in table(tables_dir, "signup_topic"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def classify(r: dict, suffix: int = 4, root: str = "/user_data"):
    """(reason or None, name, key, path, personal_info) of one message."""
    text = decode(r["value"])
    if text is None:
        return "bad_utf8", None, None, None, None
    ok, doc = strict(text)
    if not ok:
        return "malformed_json", None, None, None, None
    if not isinstance(doc, dict):
        return "not_object", None, None, None, None
    pi = doc.get("personal_info")
    if not isinstance(pi, dict):
        return "no_personal_info", None, None, None, None
    name = pi.get("Name")
    if not isinstance(name, str):
        return "no_name", None, None, None, pi
    key = name.replace(" ", "")
    if key == "" or "/" in key or key.startswith(".") or key.startswith("_"):
        return "bad_key", name, key, None, pi
    path = f"{root}/{key}/{str(r['offset'])[-suffix:]}{key.lower()}.json"
    return None, name, key, path, pi


def route(tables_dir: str, suffix: int = 4) -> dict[str, dict]:
    best: dict[str, tuple] = {}
    for r in messages(tables_dir):
        reason, name, key, path, pi = classify(r, suffix)
        if reason:
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        if path not in best or order > best[path][0]:
            best[path] = (order, pi, r)
    return {p: {"document": v[1], "partition": v[2]["partition"], "offset": v[2]["offset"]} for p, v in best.items()}


def is_json_name(path: str) -> bool:
    return path.rsplit("/", 1)[-1].endswith(".json")


def word_tuples(tables_dir: str) -> list[tuple[int, str]]:
    seen = {}
    for r in table(tables_dir, "word_stream"):
        seen.setdefault(r["seq"], r["word"])
    return sorted((s, w) for s, w in seen.items() if w is not None)


def weight(word: str) -> int:
    return 10 if word == "dog" else 1


def running_counts(tables_dir: str) -> dict[int, tuple[str, int]]:
    totals: dict[str, int] = defaultdict(int)
    out = {}
    for seq, word in word_tuples(tables_dir):
        totals[word] += weight(word)
        out[seq] = (word, totals[word])
    return out


def canonical(v):
    """A value as text for comparison: nested values as sorted compact JSON."""
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), sort_keys=True, ensure_ascii=False)
    return as_text(v)


def canon_text(s):
    """Normalise a text column that may hold nested JSON for comparison."""
    if isinstance(s, str) and s[:1] in "{[":
        try:
            return canonical(json.loads(s))
        except ValueError:
            return s
    return s


def json_listing(tables_dir: str, name: str) -> list[dict]:
    return [r for r in table(tables_dir, name) if is_json_name(r["path"])]


def lines_of(text: str) -> list[str]:
    pieces = text.split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def file_outcome(content):
    """(reason or None, six field values) for one sign-up file of a batch load."""
    ok, doc = strict(decode(content))
    if not ok:
        return "unreadable", None
    if not isinstance(doc, dict):
        return "not_object", None
    if any(isinstance(doc.get(f), (dict, list)) for f in FIELDS):
        return "nested_value", None
    values = tuple(as_text(doc.get(f)) for f in FIELDS)
    if any(v is None for v in values):
        return "incomplete", None
    return None, values


def loaded_paths(tables_dir: str) -> set[str]:
    return {r["input_file_name"] for r in table(tables_dir, "usernew") if r["input_file_name"] is not None}


RESUME_TABLES = ["personal", "location", "education", "skills", "works", "certificates", "projects"]
RESUME_OBJECTS = {
    "personal": ("Personal_info", ["name", "Age", "DOB", "email", "phone"]),
    "location": ("location", ["address", "postalCode", "city", "countryCode"]),
    "education": ("education", ["area", "studyType", "institution", "startDate", "endDate", "score"]),
    "works": ("work", ["name", "position", "startDate", "endDate"]),
}
RESUME_ARRAYS = {
    "certificates": ("certificates", ["name", "date", "issuer"]),
    "projects": ("projects", ["name", "description", "role"]),
}
SOFT = ["Englishspeaking", "Englishwriting", "Leadership"]


def _nested(v):
    return isinstance(v, (dict, list))


def _elements(arr, keys):
    """(reason or None, rows) for an array of objects with ``keys``."""
    if any(not isinstance(e, dict) for e in arr):
        return "bad_shape", None
    if any(_nested(e.get(k)) for e in arr for k in keys):
        return "bad_shape", None
    if not arr:
        return "null_value", None
    if any(all(e.get(k) is None for e in arr) for k in keys):
        return "null_value", None
    return None, [tuple(as_text(e.get(k)) for k in keys) for e in arr]


def resume_section(text, table):
    """(reason or None, value) of one résumé table for one file's text."""
    ok, doc = strict(text)
    if not ok or not isinstance(doc, dict):
        return "unreadable", None
    if table in RESUME_OBJECTS:
        key, keys = RESUME_OBJECTS[table]
    elif table in RESUME_ARRAYS:
        key, keys = RESUME_ARRAYS[table]
    else:
        key = "skills"
    sec = doc.get(key)
    if sec is None:
        return "section_missing", None
    if table in RESUME_OBJECTS:
        if not isinstance(sec, dict) or any(_nested(sec.get(k)) for k in keys):
            return "bad_shape", None
        vals = tuple(as_text(sec.get(k)) for k in keys)
        return ("null_value", None) if None in vals else (None, vals)
    if table in RESUME_ARRAYS:
        if not isinstance(sec, list):
            return "bad_shape", None
        return _elements(sec, keys)
    if not isinstance(sec, dict):
        return "bad_shape", None
    soft, tech = sec.get("Softskills"), sec.get("Techskills")
    if soft is not None and not isinstance(soft, list) or tech is not None and not isinstance(tech, list):
        return "bad_shape", None
    soft, tech = soft or [], tech or []
    if any(not isinstance(e, dict) for e in soft) or any(not isinstance(e, dict) for e in tech):
        return "bad_shape", None
    if any(len(e) == 0 for e in tech):
        return "bad_shape", None
    if any(_nested(e.get(k)) for e in soft for k in SOFT):
        return "bad_shape", None
    firsts = [next(iter(e.items())) for e in tech]
    if any(_nested(v) for _, v in firsts):
        return "bad_shape", None
    if not soft or not tech:
        return "null_value", None
    if any(all(e.get(k) is None for e in soft) for k in SOFT) or all(v is None for _, v in firsts):
        return "null_value", None
    return None, ([tuple(as_text(e.get(k)) for k in SOFT) for e in soft], [(k, as_text(v)) for k, v in firsts])


def milestones(tables_dir: str, every: int = 1000) -> dict[int, int]:
    total, out = 0, {}
    for seq, word in word_tuples(tables_dir):
        total += weight(word)
        if total > 0 and total % every == 0:
            out[seq] = total
    return out
