"""Loading flat sign-up documents from files into the sign-up table.

A sign-up file holds one flat JSON object with the keys Name, Age, DOB,
Email, Phone and signup_at (JSON-lines files hold one object per line).  The
loaders are incremental: a file whose path is already recorded in the target
table's ``input_file_name`` column is skipped whole, so a second run over the
same folder adds nothing, an edited file is not reloaded and a copy at a new
path loads again.

Files of a batch load that give no row get the first reason that applies:

    unreadable    not valid UTF-8, or not exactly one strict JSON value
    not_object    the root is not an object
    nested_value  one of the six fields holds an object or array
    incomplete    one of the six fields is absent or null
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import decode_utf8, is_strict_json, json_kind, root_kind, scalar_text, variant_at
from docfold.operators.filters import keep_where
from docfold.operators.signups import SIGNUP_FIELDS
from docfold.sources.files import json_files, json_lines

SIGNUP_TABLE_COLUMNS = SIGNUP_FIELDS + ["input_file_name"]
FILE_REJECT_REASONS = ["unreadable", "not_object", "nested_value", "incomplete"]


def loaded_files(target: DataFrame) -> DataFrame:
    """Distinct non-null ``input_file_name`` values of a table: its load ledger."""
    col = F.col("input_file_name")
    return target.select(col).where(col.isNotNull()).distinct()


def new_files_only(listing: DataFrame, target: DataFrame) -> DataFrame:
    """Listed JSON files whose path is not yet in the target's ledger.

    Exact path strings are compared; null ledger entries never match.  The
    anti-join runs on paths alone (file contents are not read for it) and merges
    them, so the ledger, which only grows, never passes through the driver, and
    the listing is then narrowed to the new paths with a semi-join.  In the
    usual incremental case (a large ledger, few new files) adaptive execution
    broadcasts that small set of new paths after measuring it, so file
    contents are scanned but never shuffled.
    """
    files = json_files(listing)
    ledger = loaded_files(target).withColumnRenamed("input_file_name", "path")
    new_paths = files.select("path").join(ledger.hint("merge"), "path", "left_anti")
    return files.join(new_paths, "path", "left_semi")


def parse_documents(listing: DataFrame) -> DataFrame:
    """Add ``text``, ``is_json``, ``is_object`` and the parsed ``doc`` to each file."""
    df = listing.withColumn("text", decode_utf8(F.col("content"))).withColumn("parsed", F.try_parse_json("text"))
    df = df.withColumn("is_json", is_strict_json(F.col("text"), F.col("parsed")))
    df = df.withColumn("is_object", F.col("is_json") & (root_kind(F.col("text")) == "object"))
    return df.withColumn("doc", F.when(F.col("is_json"), F.col("parsed"))).drop("parsed")


def flat_fields(doc: Column, text: Column | None = None, *, nested_as: str = "text") -> list[Column]:
    """The six sign-up fields of a flat object, by exact key.

    Strings are kept exactly and numbers or booleans become their JSON text;
    ``text``, the document ``doc`` was parsed from, keeps numbers as written.
    ``nested_as`` decides what an object or array value becomes: 'text'
    (its JSON text) or 'null'.
    """
    cols = []
    written = None if text is None else F.from_json(text, ", ".join(f"{f} STRING" for f in SIGNUP_FIELDS))
    for field in SIGNUP_FIELDS:
        value = variant_at(doc, field)
        found = scalar_text(value, None if written is None else written[field])
        if nested_as == "null":
            found = F.when(~json_kind(value).isin("object", "array"), found)
        cols.append(found.alias(field))
    return cols


def has_nested_field(doc: Column) -> Column:
    """True when any of the six fields holds an object or array."""
    checks = [F.coalesce(json_kind(variant_at(doc, f)).isin("object", "array"), F.lit(False)) for f in SIGNUP_FIELDS]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def load_outcomes(files: DataFrame, *, keep_incomplete: bool = False) -> DataFrame:
    """Per file: the six fields and ``reason`` (null when the file loads).

    By default a file with an absent or null field is rejected as
    ``incomplete``; ``keep_incomplete=True`` loads it with nulls instead.
    """
    df = parse_documents(files)
    df = df.select("path", "is_json", "is_object", "doc", *flat_fields(F.col("doc"), F.col("text")),
                   has_nested_field(F.col("doc")).alias("nested"))
    incomplete = F.lit(False)
    if not keep_incomplete:
        for f in SIGNUP_FIELDS:
            incomplete = incomplete | F.col(f).isNull()
    reason = (
        F.when(~F.col("is_json"), F.lit("unreadable"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("nested"), F.lit("nested_value"))
        .when(incomplete, F.lit("incomplete"))
    )
    return df.withColumn("reason", reason).drop("is_json", "is_object", "doc", "nested")


def signup_rows(outcomes: DataFrame) -> DataFrame:
    """Rows of loadable files in the sign-up table's column order."""
    ok = keep_where(outcomes, F.col("reason").isNull())
    return ok.select(*SIGNUP_FIELDS, F.col("path").alias("input_file_name"))


def signup_rejects(outcomes: DataFrame) -> DataFrame:
    """(path, reason) of files that give no row."""
    return keep_where(outcomes, F.col("reason").isNotNull()).select("path", "reason")


def element_documents(files: DataFrame) -> DataFrame:
    """(path, pos, doc, text): the root object, or each object element of a root array.

    ``text`` is the element as the file has it, which keeps the digits of its
    numbers.  Pretty-printed files read whole this way; files that are not
    strict JSON give nothing.
    """
    return document_elements(parse_documents(files))


def document_elements(parsed: DataFrame) -> DataFrame:
    """The elements of files that ``parse_documents`` has read."""
    df = parsed.select("path", "text", "is_object", "doc")
    whole = F.col("is_object")
    elements = F.when(whole, F.array(F.col("doc"))).otherwise(F.try_variant_get(F.col("doc"), "$", "array<variant>"))
    written = F.when(whole, F.array(F.col("text"))).otherwise(F.from_json(F.col("text"), "array<string>"))
    df = df.select("path", written.alias("written"), F.posexplode(elements).alias("pos", "doc"))
    df = df.select("path", "pos", "doc", F.get("written", F.col("pos")).alias("text"), json_kind(F.col("doc")).alias("kind"))
    return keep_where(df, F.coalesce(F.col("kind") == "object", F.lit(False))).drop("kind")


def line_documents(lines: DataFrame) -> DataFrame:
    """JSON-lines rows (input_file_name, line_number, doc) to the six fields, nested as null."""
    return lines.select(*flat_fields(F.col("doc"), F.col("line"), nested_as="null"), "input_file_name")


def complete_line_rows(lines: DataFrame) -> DataFrame:
    """JSON-lines rows to sign-up rows, dropping lines with a nested or missing field."""
    return complete_rows(lines.select("input_file_name", "doc", F.col("line").alias("text")))


def complete_rows(objects: DataFrame) -> DataFrame:
    """Sign-up rows of the objects (input_file_name, doc, text) that have a plain value in all six fields."""
    df = objects.select(*flat_fields(F.col("doc"), F.col("text"), nested_as="null"), "input_file_name")
    keep = F.lit(True)
    for f in SIGNUP_FIELDS:
        keep = keep & F.col(f).isNotNull()
    return keep_where(df, keep).select(*SIGNUP_TABLE_COLUMNS)


def current_rows(listing: DataFrame) -> DataFrame:
    """The sign-up rows that the JSON files of a listing hold now.

    A file that is one strict JSON value gives a row per object, its root or the
    elements of a root array; any other file gives one per line that is an
    object.
    """
    parsed = parse_documents(json_files(listing))
    whole = document_elements(parsed).select(F.col("path").alias("input_file_name"), "doc", "text")
    lines = json_lines(keep_where(parsed, ~F.col("is_json")).select("path", "content"))
    return complete_rows(whole).union(complete_line_rows(lines))
