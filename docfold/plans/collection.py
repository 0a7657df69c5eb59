"""Jobs over the stored document collection (``profile_docs``).

Documents have an ``_id``, a ``personal_info`` struct (Name, Age, DOB, Email,
Phone, signup_at, Gender) and a top-level ``address``.  Offline the
collection is a Parquet folder; with a connector format the same jobs read
the live collection.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.draws import synthetic_email as email_of
from docfold.operators import signups
from docfold.operators.ranking import rank_unique
from docfold.plans.signup_files import load_signup_files_into
from docfold.schemas import SIGNUP_TABLE_SCHEMA
from docfold.sinks.files import write_keyed_files
from docfold.sinks.tables import ensure_table
from docfold.sinks.topic import json_value, publish
from docfold.sources.collection import scan_collection
from docfold.workspace import run_dir

PROFILE_FIELDS = ["Name", "Age", "DOB", "Email", "Phone", "signup_at", "Gender"]
RELAY_TOPIC = "base"


def profile_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_collection(spark, f"{tables_dir.rstrip('/')}/profile_docs.parquet")


def scan_profile_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with all its fields, no filter or projection."""
    return profile_docs(spark, tables_dir)


def serialize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """personal_info as JSON text with null fields written; null when the struct is null."""
    df = profile_docs(spark, tables_dir)
    pinfo = F.col("personal_info")
    return df.select("_id", F.when(pinfo.isNotNull(), json_value(pinfo)).alias("json"))


def select_nested_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id, Name, Age and Gender of personal_info, and the top-level address."""
    df = profile_docs(spark, tables_dir)
    return df.select(
        "_id",
        F.col("personal_info.Name").alias("Name"),
        F.col("personal_info.Age").alias("Age"),
        F.col("personal_info.Gender").alias("Gender"),
        "address",
    )


def synthetic_email(spark: SparkSession, tables_dir: str, domain: str = "example.com") -> DataFrame:
    """'<Name>@<domain>' for every document, the name kept exactly."""
    df = profile_docs(spark, tables_dir)
    return df.select("_id", email_of(F.col("personal_info.Name"), domain).alias("email"))


def document_json(df: DataFrame) -> F.Column:
    """A whole stored document as a JSON object, null fields written as null."""
    return json_value(F.struct(*[F.col(c) for c in df.columns]))


def relay_to(spark: SparkSession, docs: DataFrame, topic_dir: str) -> None:
    """Publish every document as unkeyed JSON to the topic folder ``topic_dir``."""
    publish(docs.select(document_json(docs).alias("value")), RELAY_TOPIC, path=topic_dir)


def relay_collection_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored document to the topic as JSON; return what was published."""
    topic_dir = run_dir(spark, "relay-topic")
    relay_to(spark, profile_docs(spark, tables_dir), topic_dir)
    published = spark.read.parquet(topic_dir).select(F.col("value").cast("string").alias("value"))
    return published.select(F.get_json_object("value", "$._id").alias("_id"), "value")


def collection_to_signup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection -> topic -> per-user files -> sign-up table, end to end.

    The relay writes an empty single-partition topic in ascending ``_id``
    order, offsets from 0.  Routing files each valid sign-up under its user
    folder (the greatest offset wins a path) and the loader then appends every
    routed file that has all six sign-up fields to a new sign-up table, whose
    rows are returned.
    """
    docs = profile_docs(spark, tables_dir)
    ordered = rank_unique(docs, "_id", "offset")
    topic_dir = run_dir(spark, "relay-topic")
    relay_time = F.current_timestamp()
    publish(
        ordered.select(document_json(docs).alias("value"), "offset"),
        RELAY_TOPIC,
        path=topic_dir,
        extra=[F.lit(0).alias("partition"), F.col("offset"), relay_time.alias("timestamp"), F.lit(0).alias("timestampType")],
    )
    topic = spark.read.parquet(topic_dir)
    classified = signups.classify_signups(topic)
    winners_dir = run_dir(spark, "route-winners")
    signups.route_winners(classified).write.parquet(winners_dir)
    winners = spark.read.parquet(winners_dir)
    files_root = run_dir(spark, "user-data")
    write_keyed_files(winners, files_root, content_col="document")
    listing = winners.select(
        "path",
        F.col("timestamp").alias("modificationTime"),
        F.length(F.encode("document", "UTF-8")).cast("long").alias("length"),
        F.encode("document", "UTF-8").alias("content"),
    )
    table = f"usernew_{uuid.uuid4().hex[:12]}"
    ensure_table(spark, table, SIGNUP_TABLE_SCHEMA, location=run_dir(spark, "usernew"))
    load_signup_files_into(spark, listing, table)
    return spark.table(table)


# Reference SQL (DuckDB dialect) stating the same results over the stored table.
SELECT_NESTED_FIELDS_SQL = """
SELECT _id, personal_info.Name AS Name, personal_info.Age AS Age, personal_info.Gender AS Gender, address
FROM profile_docs
"""

SYNTHETIC_EMAIL_SQL = """
SELECT _id, personal_info.Name || '@example.com' AS email FROM profile_docs
"""
