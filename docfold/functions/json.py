"""Strict JSON handling with built-in Spark expressions.

Spark's JSON readers are lenient: ``from_json`` accepts single quotes by
default and, like ``try_parse_json``, ignores text after the first value.
The sign-up and résumé jobs need the strict reading instead (exactly one JSON
value, only JSON white space around it, no byte-order mark, no NaN, no single
quotes), so that malformed input is rejected rather than half-read.

``is_strict_json`` combines three JVM-side checks:

* ``try_parse_json`` parses the first value with Jackson's default (strict)
  feature set, so single quotes, NaN/Infinity, leading zeros and raw control
  characters fail;
* wrapping the text as ``[text,0]`` and ``[text]`` and asking for the array
  length proves that nothing but white space follows the first value (a
  trailing value, a comma or stray text changes one of the two lengths or
  breaks the parse);
* an explicit test rejects a leading U+FEFF, which byte-level parsers skip.

Parsed documents are kept as VARIANT so that each field can be typed
(string, number, object, ...) without parsing the text again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: JSON types by the name of the type that holds them in a VARIANT.
_KINDS = {"STRING": "string", "OBJECT": "object", "ARRAY": "array", "VOID": "null", "BOOLEAN": "boolean"} | dict.fromkeys(
    ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT"), "number")
_BOM = "﻿"


def decode_utf8(value: Column) -> Column:
    """Bytes -> text when the bytes are valid UTF-8, else null.

    Empty bytes give the empty string; nothing is trimmed or normalised and a
    byte-order mark is kept.
    """
    return F.try_validate_utf8(value.cast("string"))


def is_strict_json(text: Column, parsed: Column | None = None) -> Column:
    """True when ``text`` is exactly one strict JSON value; never null.

    ``parsed`` may pass an already computed ``try_parse_json(text)`` so the
    text is parsed only once.
    """
    if parsed is None:
        parsed = F.try_parse_json(text)
    wrapped_pair = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    wrapped_one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    ok = (
        text.isNotNull()
        & ~text.startswith(_BOM)
        & parsed.isNotNull()
        & (wrapped_pair == 2)
        & (wrapped_one == 1)
    )
    return F.coalesce(ok, F.lit(False))


def parse_strict_json(text: Column) -> Column:
    """VARIANT of ``text`` when it is strict JSON, else null."""
    parsed = F.try_parse_json(text)
    return F.when(is_strict_json(text, parsed), parsed)


def root_kind(text: Column) -> Column:
    """Kind of the root of a strict JSON text, read from its first character.

    Returns 'object', 'array', 'string', 'literal' (true/false/null) or
    'number'.  Only meaningful when ``is_strict_json(text)`` holds; it is much
    cheaper than inspecting the parsed value of a large document.
    """
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f", "n"), F.lit("literal"))
        .otherwise(F.lit("number"))
    )


def json_path(*keys: str) -> str:
    """A VARIANT path selecting nested object keys exactly (case-sensitive)."""
    parts = []
    for key in keys:
        escaped = key.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"['{escaped}']")
    return "$" + "".join(parts)


def variant_at(doc: Column, *keys: str) -> Column:
    """The VARIANT value under ``keys``; SQL null when a key is absent."""
    return F.try_variant_get(doc, json_path(*keys), "variant")


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT value.

    'object', 'array', 'string', 'number', 'boolean' or 'null' (JSON null);
    SQL null when the value itself is SQL null (an absent key).  The type is
    read from one ``schema_of_variant`` call, so the expression stays small
    when it is used many times in one projection, and looked up in a fixed map,
    which takes far less time than matching patterns on every value.
    """
    code = F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair]), code)


def scalar_text(value: Column, written: Column | None = None) -> Column:
    """Text of a VARIANT value: strings as they are, other values as JSON text.

    JSON null and absent values give SQL null.  Objects and arrays come back as
    compact JSON text; callers that must reject them check ``json_kind``.
    VARIANT holds the value of a number, not its digits (3.0 reads as 3), so
    ``written`` may give the same field as ``from_json`` reads it into a string.
    """
    text = F.try_variant_get(value, "$", "string")
    return text if written is None else F.when(json_kind(value) == "number", F.coalesce(written, text)).otherwise(text)
