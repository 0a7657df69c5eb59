"""Jobs over the sign-up topic: decode, validate, key, route and report.

The topic is read from its earliest offset; a message is identified by
(topic, partition, offset) and redelivered copies count once.

Redelivered copies are whole-row copies, so every job first derives its
per-message result row by row (no shuffle) and then removes copies with a
``distinct()`` over its own small output columns.  The shuffle therefore
carries keys and results instead of every payload, and it is a hash
aggregate rather than a sort.  Jobs whose result copies cannot change (the
routing winner of a path, distinct-key counts, idle ticks) skip the step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.time import format_dates as format_dates_of
from docfold.functions.time import utc_day
from docfold.operators import signups
from docfold.operators.filters import keep_where
from docfold.operators.parallel import spread
from docfold.operators.printed import recover_printed
from docfold.sinks.collection import insert_documents, new_object_id
from docfold.sinks.files import write_keyed_files
from docfold.sinks.topic import publish
from docfold.sources.tables import stream_table
from docfold.sources.topic import TOPIC_SCHEMA, distinct_messages, read_topic
from docfold.streaming import routing
from docfold.streaming.heartbeats import idle_ticks
from docfold.workspace import run_dir

SIGNUP_TOPIC = "base"


def signup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the sign-up topic stored under ``tables_dir``, copies included."""
    return spread(read_topic(spark, SIGNUP_TOPIC, path=f"{tables_dir.rstrip('/')}/signup_topic.parquet"))


def read_signup_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message from the earliest offset with the standard message columns."""
    return distinct_messages(signup_messages(spark, tables_dir))


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload bytes decoded as UTF-8; invalid payloads marked instead of failing."""
    df = signups.decode_messages(signup_messages(spark, tables_dir))
    return df.select("partition", "offset", "text", F.col("text").isNotNull().alias("valid")).distinct()


def split_malformed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each message as strict JSON or not, so malformed ones can be quarantined."""
    df = signups.decode_messages(signup_messages(spark, tables_dir))
    return df.select("partition", "offset", F.col("is_json")).distinct()


def extract_personal_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole personal_info object of each well-formed message, unknown keys kept."""
    df = signups.extract_personal_info(signup_messages(spark, tables_dir))
    return df.select("partition", "offset", "personal_info").distinct()


def parse_signup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sign-up columns of every well-formed message."""
    df = signups.parse_signup_documents(signup_messages(spark, tables_dir))
    return df.select("partition", "offset", *signups.SIGNUP_FIELDS).distinct()


def _named(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = signups.classify_signups(signup_messages(spark, tables_dir))
    return keep_where(df, F.col("name").isNotNull())


def require_signup_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose personal_info carries a Name that is a JSON string."""
    return _named(spark, tables_dir).select("partition", "offset", F.col("name").alias("Name")).distinct()


def folder_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder key of every named sign-up: the Name without U+0020 spaces."""
    return _named(spark, tables_dir).select("partition", "offset", "folder_key").distinct()


def record_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file path each routable message is written to."""
    df = signups.accepted(signups.classify_signups(signup_messages(spark, tables_dir)))
    return df.select("partition", "offset", "path").distinct()


def route_signups_to(spark: SparkSession, tables_dir: str, out_root: str, *, suffix_length: int = 4) -> DataFrame:
    """Route every valid message of the stored topic to its per-user file below ``out_root``.

    Runs the continuous router (``streaming.routing``) over the stored topic
    from its earliest offset: rejected messages are quarantined with their
    reason, each path's winner is kept in keyed state and recorded in a
    ledger before its file is written (replacing an older one), and progress
    is committed to the checkpoints so a restart neither loses nor repeats
    messages.  Returns
    path, document, partition, offset of the document filed at every path.
    """
    work = run_dir(spark, "route")
    topic = stream_table(spark, tables_dir, "signup_topic", TOPIC_SCHEMA).where(F.col("topic") == SIGNUP_TOPIC)
    routing.run_routing(topic, out_root, work, suffix_length=suffix_length)
    return routing.routed_documents(spark, work)


def route_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route valid sign-ups to per-user JSON files; the latest message wins a path."""
    return route_signups_to(spark, tables_dir, run_dir(spark, "routed"))


def write_keyed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing with a two-character id suffix, so several messages share a file."""
    return route_signups_to(spark, tables_dir, run_dir(spark, "keyed-documents"), suffix_length=2)


def route_signups_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that cannot be routed, with the first reason it fails."""
    df = signups.rejected(signups.classify_signups(signup_messages(spark, tables_dir)))
    return df.select("partition", "offset", "reason").distinct()


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of messages per routing outcome: accepted or the reject reason."""
    df = signups.classify_signups(signup_messages(spark, tables_dir))
    outcome = F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")
    once = df.select("topic", "partition", "offset", outcome).distinct()
    return once.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))


def record_path_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths claimed by two or more accepted messages, with their distinct names."""
    df = signups.accepted(signups.classify_signups(signup_messages(spark, tables_dir)))
    df = df.select("topic", "partition", "offset", "path", "name").distinct()
    agg = df.groupBy("path").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("name").alias("distinct_names")
    )
    return agg.where(F.col("messages") >= 2)


def folder_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user folder: accepted messages and the distinct files they produce."""
    df = signups.accepted(signups.classify_signups(signup_messages(spark, tables_dir)))
    df = df.select("topic", "partition", "offset", "folder_key", "path").distinct()
    return df.groupBy("folder_key").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("path").alias("files")
    )


def approx_distinct_folder_keys(spark: SparkSession, tables_dir: str, *, lg_nominal_entries: int = 14) -> DataFrame:
    """Approximate distinct folder keys per UTC day of accepted messages.

    A theta sketch keeps every hash until it holds 2^lg entries, so the count
    is exact below that size (16,384 by default) and has a relative standard
    error of about 1/sqrt(2^lg) (0.8%) above it.  Sketches are partial
    aggregates: each task sends one sketch per day, whatever the volume.
    """
    df = signups.accepted(signups.classify_signups(signup_messages(spark, tables_dir)))
    sketch = F.theta_sketch_agg(F.col("folder_key"), lg_nominal_entries)
    return df.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.theta_sketch_estimate(sketch).cast("long").alias("approx_keys")
    )


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's time as year text, US-style date and plain timestamp text (UTC)."""
    df = signup_messages(spark, tables_dir)
    parts = format_dates_of(F.col("timestamp"))
    return df.select("partition", "offset", *(c.alias(n) for n, c in parts.items())).distinct()


def idle_heartbeats(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = 11, idle_seconds: int = 1
) -> DataFrame:
    """Event-time heartbeat ticks at the points where the topic had been idle."""
    times = signup_messages(spark, tables_dir).select("timestamp")
    return idle_ticks(times, "timestamp", interval_seconds=interval_seconds, idle_seconds=idle_seconds)


def archive_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive each raw payload as '/archive/<partition>-<offset>.txt', create-only.

    Existing archive files are never rewritten, so a re-run changes nothing.
    Returns the archive as stored: path and content of every archived message.
    """
    root, stored = run_dir(spark, "archive"), run_dir(spark, "archived-messages")
    df = signup_messages(spark, tables_dir).select(
        F.concat(F.lit("/archive/"), F.col("partition").cast("string"), F.lit("-"), F.col("offset").cast("string")
                 , F.lit(".txt")).alias("path"),
        F.coalesce(F.col("value"), F.lit(b"")).alias("content"),
    ).distinct()
    df.write.parquet(stored)  # the payloads are shuffled once, not for every use
    df = spark.read.schema(df.schema).parquet(stored)
    write_keyed_files(df, root, create_only=True)
    return df


def insert_into_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert every well-formed object message into a collection, never upserting.

    The stored document is the message's root object without any ``_id`` it
    carried; each insert gets a fresh ``_id``.  Returns the stored documents
    with the partition and offset of their source message.
    """
    df = keep_where(signups.decode_messages(signup_messages(spark, tables_dir)), F.col("is_object"))
    fields = F.try_variant_get(F.col("doc"), "$", "map<string,variant>")
    document = F.to_json(F.map_filter(fields, lambda k, v: k != "_id"))
    once = df.select("partition", "offset", document.alias("document")).distinct()
    docs = once.withColumn("_id", new_object_id()).select("partition", "offset", "_id", "document")
    target = run_dir(spark, "collection")
    insert_documents(docs, target)
    return spark.read.parquet(target)


def recover_printed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the sign-ups that were sent as printed dicts again, as JSON; returns every message that was not JSON."""
    work = run_dir(spark, "printed-messages")
    recover_printed(signup_messages(spark, tables_dir)).write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")
    publish(found.where("recovered").select(F.col("document").alias("value")), SIGNUP_TOPIC, path=f"{work}/topic")
    return found


# Reference SQL (DuckDB dialect) stating the same results over the stored table.
IDLE_HEARTBEATS_SQL = """
WITH t AS (
  SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") AS us FROM signup_topic
), bounds AS (
  SELECT MIN(us) AS lo, MAX(us) AS hi FROM t
), grid AS (
  SELECT g * 11000000 AS g
  FROM bounds, range(lo // 11000000 + 1, hi // 11000000 + 1) AS r(g)
)
SELECT make_timestamp(g) AS tick_at FROM grid
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.us >= grid.g - 1000000 AND t.us < grid.g)
"""

FORMAT_DATES_SQL = """
SELECT DISTINCT "partition", "offset",
       strftime(make_timestamp(epoch_us("timestamp")), '%Y') AS year,
       strftime(make_timestamp(epoch_us("timestamp")), '%m/%d/%Y') AS us_date,
       strftime(make_timestamp(epoch_us("timestamp")), '%Y-%m-%d %H:%M:%S') AS ts_text
FROM signup_topic
"""
