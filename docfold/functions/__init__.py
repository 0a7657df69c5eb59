"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside the JVM and whole-stage code generation.
"""

from docfold.functions.json import (
    decode_utf8,
    is_strict_json,
    json_kind,
    json_path,
    parse_strict_json,
    root_kind,
    scalar_text,
    variant_at,
)
from docfold.functions.text import (
    first_line,
    folder_key,
    is_json_file_name,
    key_problem,
    record_path,
)
from docfold.functions.time import format_dates, utc_day, utc_micros
from docfold.functions.draws import seeded_draw, synthetic_email

__all__ = [
    "decode_utf8",
    "is_strict_json",
    "json_kind",
    "json_path",
    "parse_strict_json",
    "root_kind",
    "scalar_text",
    "variant_at",
    "first_line",
    "folder_key",
    "is_json_file_name",
    "key_problem",
    "record_path",
    "format_dates",
    "utc_day",
    "utc_micros",
    "seeded_draw",
    "synthetic_email",
]
