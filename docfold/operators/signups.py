"""Sign-up messages: validate, extract the person, key it and route it.

A sign-up message is a topic row whose value should be the UTF-8 JSON object
``{"personal_info": {"Name": ..., "Age": ..., ...}}``.  Routing files the
``personal_info`` object of every valid message under a per-user folder:

    <root>/<folder key>/<last digits of the offset><lower-cased key>.json

where the folder key is the Name with its U+0020 spaces removed.  Messages
that cannot be routed are kept, with the first reason they fail, so nothing
vanishes silently.  The checks run in this order:

    bad_utf8          value null or not valid UTF-8
    malformed_json    not exactly one strict JSON value
    not_object        the root is not an object
    no_personal_info  "personal_info" absent, null or not an object
    no_name           its "Name" absent, null or not a JSON string
    bad_key           the folder key is empty, holds '/' or starts with '.' or '_'
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import decode_utf8, is_strict_json, json_kind, root_kind, scalar_text, variant_at
from docfold.functions.text import folder_key, key_problem, record_path
from docfold.operators.filters import keep_where

SIGNUP_FIELDS = ["Name", "Age", "DOB", "Email", "Phone", "signup_at"]
REJECT_REASONS = ["bad_utf8", "malformed_json", "not_object", "no_personal_info", "no_name", "bad_key"]
DEFAULT_ROOT = "/user_data"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``text`` (UTF-8 or null), ``is_json``, ``is_object`` and ``doc`` (VARIANT).

    Each payload is parsed once; ``doc`` is null unless the text is strict JSON.
    """
    df = messages.withColumn("text", decode_utf8(F.col("value"))).withColumn(
        "parsed", F.try_parse_json("text")
    )
    df = df.withColumn("is_json", is_strict_json(F.col("text"), F.col("parsed")))
    is_object = F.col("is_json") & (root_kind(F.col("text")) == "object")
    return (
        df.withColumn("is_object", is_object)
        .withColumn("doc", F.when(F.col("is_json"), F.col("parsed")))
        .drop("parsed")
    )


def classify_signups(messages: DataFrame, *, root: str = DEFAULT_ROOT, suffix_length: int = 4) -> DataFrame:
    """Decode and check every message; add its key, path and reject reason.

    Added columns: text, is_json, is_object, doc, personal_info (VARIANT),
    name, folder_key, path and reason (null for an accepted message).
    """
    df = decode_messages(messages)
    pinfo = variant_at(F.col("doc"), "personal_info")
    df = df.withColumn("personal_info", F.when(F.col("is_object"), pinfo))
    pinfo_kind = json_kind(F.col("personal_info"))
    name_value = variant_at(F.col("personal_info"), "Name")
    df = df.withColumn("pinfo_kind", pinfo_kind).withColumn(
        "name",
        F.when((F.col("pinfo_kind") == "object") & (json_kind(name_value) == "string"), scalar_text(name_value)),
    )
    df = df.withColumn("folder_key", folder_key(F.col("name")))
    reason = (
        F.when(F.col("text").isNull(), F.lit("bad_utf8"))
        .when(~F.col("is_json"), F.lit("malformed_json"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(F.coalesce(F.col("pinfo_kind") != "object", F.lit(True)), F.lit("no_personal_info"))
        .when(F.col("name").isNull(), F.lit("no_name"))
        .when(key_problem(F.col("folder_key")).isNotNull(), F.lit("bad_key"))
    )
    df = df.withColumn("reason", reason)
    path = record_path(root, F.col("folder_key"), F.col("offset"), suffix_length)
    return df.withColumn("path", F.when(F.col("reason").isNull(), path)).drop("pinfo_kind")


def accepted(classified: DataFrame) -> DataFrame:
    """Messages that can be routed."""
    return keep_where(classified, F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    """Messages that cannot be routed, with the first failing reason."""
    return keep_where(classified, F.col("reason").isNotNull())


def route_winners(classified: DataFrame) -> DataFrame:
    """One row per path: the accepted message greatest in (timestamp, partition, offset).

    ``max_by`` is a partial aggregate, so a busy path is reduced on the map side
    before the shuffle.  Output: path, document (personal_info as JSON),
    partition, offset, timestamp.
    """
    msgs = accepted(classified).select(
        "path",
        F.struct(
            F.to_json(F.col("personal_info")).alias("document"),
            F.col("partition"),
            F.col("offset"),
            F.col("timestamp"),
        ).alias("m"),
        F.struct("timestamp", "partition", "offset").alias("order"),
    )
    won = msgs.groupBy("path").agg(F.max_by("m", "order").alias("m"))
    return won.select("path", "m.document", "m.partition", "m.offset", "m.timestamp")


def extract_personal_info(messages: DataFrame) -> DataFrame:
    """Messages whose personal_info is a JSON object, with that object as JSON text."""
    df = decode_messages(messages)
    df = df.withColumn("pi", F.when(F.col("is_object"), variant_at(F.col("doc"), "personal_info")))
    df = df.withColumn("pi_kind", json_kind(F.col("pi")))
    df = keep_where(df, F.coalesce(F.col("pi_kind") == "object", F.lit(False)))
    return df.withColumn("personal_info", F.to_json(F.col("pi")))


def signup_columns(container: Column, text: Column) -> list[Column]:
    """The six sign-up columns of the personal_info object ``container`` of the document ``text``, by exact key.

    Absent keys and JSON null give null; strings are kept exactly; numbers and
    booleans become their JSON text; objects and arrays become JSON text.
    """
    fields = ", ".join(f"{f}: STRING" for f in SIGNUP_FIELDS)
    written = F.from_json(text, f"personal_info STRUCT<{fields}>")["personal_info"]
    return [scalar_text(variant_at(container, f), written[f]).alias(f) for f in SIGNUP_FIELDS]


def parse_signup_documents(messages: DataFrame) -> DataFrame:
    """Typed sign-up columns of every strict-JSON-object message.

    The six fields come from ``personal_info`` (all null when it is absent or
    not an object).
    """
    df = keep_where(decode_messages(messages), F.col("is_object"))
    pinfo = variant_at(F.col("doc"), "personal_info")
    df = df.withColumn("pi", F.when(json_kind(pinfo) == "object", pinfo))
    return df.select("topic", "partition", "offset", "timestamp", *signup_columns(F.col("pi"), F.col("text")))
