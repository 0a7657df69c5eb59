"""People bundles: files whose top-level keys each hold a list of people.

A bundle looks like ``{"person": [{...}, ...], "team": [...]}``.  Every
element of every top-level list is one *entry*, identified by (file,
list_key, pos).  Entries are ordered by file path (byte order), then by the
position of the list key in the document, then by pos; that order decides
which entry wins when several export to the same per-person file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import json_kind, scalar_text, variant_at
from docfold.functions.text import folder_key, key_problem
from docfold.operators.filters import keep_where
from docfold.operators.loads import parse_documents

EXPORT_ROOT = "/user_context_text"


def people_entries(bundles: DataFrame) -> DataFrame:
    """(input_file_name, key_pos, list_key, pos, person) per element of each top-level list.

    Only readable bundles count: valid UTF-8, strict JSON, object root.  The
    top-level keys are read with ``from_json`` into a map, which keeps their
    document order (``key_pos``); ``person`` is the element as VARIANT.
    """
    docs = keep_where(parse_documents(bundles), F.col("is_object"))
    top = F.from_json(F.col("text"), "map<string,variant>")
    lists = docs.select("path", F.posexplode(top).alias("key_pos", "list_key", "value"))
    lists = lists.select(
        "path", "key_pos", "list_key", F.try_variant_get(F.col("value"), "$", "array<variant>").alias("items")
    )
    entries = lists.select(
        F.col("path").alias("input_file_name"), "key_pos", "list_key", F.posexplode("items").alias("pos", "person")
    )
    return entries.withColumn("pos", F.col("pos").cast("int"))


def with_person_name(entries: DataFrame) -> DataFrame:
    """Add ``pinfo`` (Personal_info when it is an object) and ``name`` (a JSON string or null)."""
    pinfo = variant_at(F.col("person"), "Personal_info")
    df = entries.withColumn("pinfo", F.when(json_kind(pinfo) == "object", pinfo))
    name = variant_at(F.col("pinfo"), "name")
    return df.withColumn("name", F.when(json_kind(name) == "string", scalar_text(name)))


def exportable(entries: DataFrame, root: str = EXPORT_ROOT) -> DataFrame:
    """Entries whose name gives a usable key, with their export ``path`` and ``content``."""
    df = with_person_name(entries).withColumn("key", folder_key(F.col("name")))
    df = df.withColumn("ok", F.col("name").isNotNull() & key_problem(F.col("key")).isNull())
    df = keep_where(df, F.col("ok"))
    path = F.concat(F.lit(root.rstrip("/") + "/"), F.col("key"), F.lit("/"), F.col("key"), F.lit(".txt"))
    return df.select("input_file_name", "key_pos", "list_key", "pos", path.alias("path"), F.to_json("pinfo").alias("content"))


def first_per_path(candidates: DataFrame) -> DataFrame:
    """The first entry of every path in entry order; ``min_by`` pre-aggregates hot names map-side."""
    order = F.struct("input_file_name", "key_pos", "pos")
    entry = F.struct("content", "input_file_name", "list_key", "pos")
    won = candidates.groupBy("path").agg(F.min_by(entry, order).alias("e"))
    return won.select("path", "e.content", "e.input_file_name", "e.list_key", "e.pos")


def later_entries(candidates: DataFrame, winners: DataFrame) -> DataFrame:
    """Entries that are not the first for their path.

    An anti-join on the unique entry id (file, list_key, pos), so a name
    shared by a third of all entries does not skew the join.
    """
    ids = winners.select("input_file_name", "list_key", "pos")
    return candidates.join(ids, ["input_file_name", "list_key", "pos"], "left_anti")
