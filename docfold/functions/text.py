"""String helpers for file listings, folder keys and record paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_file_name(path: Column) -> Column:
    """True when the last path segment ends with '.json' (case-sensitive).

    Hidden names (leading '.' or '_') and empty files are kept; '.JSON',
    '.json.tmp' and '.json.crc' are not JSON files.
    """
    last_segment = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.coalesce(last_segment.endswith(".json"), F.lit(False))


def first_line(text: Column) -> Column:
    """Text up to, not including, the first CR or LF (all of it when none)."""
    return F.regexp_extract(text, r"^[^\r\n]*", 0)


def folder_key(name: Column) -> Column:
    """Folder key of a user: the name with every U+0020 space removed.

    Tabs, no-break spaces, punctuation, case and Unicode form are kept.
    """
    return F.replace(name, F.lit(" "), F.lit(""))


def key_problem(key: Column) -> Column:
    """Null for a usable folder key, else a short description of the problem.

    A key must be non-empty, contain no '/' and start with neither '.' nor '_'
    so that it names exactly one folder below the output root.
    """
    return (
        F.when(key == "", F.lit("empty"))
        .when(F.instr(key, "/") > 0, F.lit("slash"))
        .when(key.startswith(".") | key.startswith("_"), F.lit("hidden"))
    )


def record_path(root: str, key: Column, record_id: Column, suffix_length: int = 4) -> Column:
    """'<root>/<key>/<last n chars of the id><lower(key)>.json'.

    The id is written in plain decimal; ids shorter than ``suffix_length``
    are used whole.  Lower-casing follows Unicode rules.
    """
    digits = record_id.cast("string")
    return F.concat(
        F.lit(root.rstrip("/") + "/"),
        key,
        F.lit("/"),
        F.right(digits, F.lit(suffix_length)),
        F.lower(key),
        F.lit(".json"),
    )
