"""Streaming jobs: run a stream to completion over what has arrived and return its result.

Every job takes a streaming source DataFrame (a topic, a watched folder
listing or a tuple stream) and a work folder holding the checkpoint and the
output.  With ``availableNow`` the query processes everything that has
arrived, in as many micro-batches as the source's rate limit makes, then
stops; calling the job again with the same work folder resumes from the
committed progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators.loads import SIGNUP_TABLE_COLUMNS
from docfold.plans.resumes import fanout_into
from docfold.schemas import RESUME_TABLE_SCHEMAS, SIGNUP_TABLE_SCHEMA
from docfold.sinks.once import is_stored, store_once
from docfold.sinks.tables import ensure_table
from docfold.streaming import bursts, ingest, loads as stream_loads, routing, word_count

SIGNUP_DDL = ", ".join(f"{c} string" for c in SIGNUP_TABLE_COLUMNS)


def stream_word_count(spark: SparkSession, words: DataFrame, work: str) -> DataFrame:
    """Per-tuple running weighted counts over a tuple stream; returns all updates so far."""
    word_count.start_word_totals(words, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return word_count.read_word_counts(spark, f"{work}/out")


def stream_total_milestones(spark: SparkSession, words: DataFrame, work: str, every: int = 1000) -> DataFrame:
    """Milestones of the running weighted total over a tuple stream."""
    word_count.start_word_totals(words, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return word_count.read_milestones(spark, f"{work}/out", every)


def stream_json_lines(spark: SparkSession, listing: DataFrame, work: str) -> DataFrame:
    """Rows of every JSON-object line of the JSON files that arrived in a watched folder."""
    stream_loads.start_json_lines(listing, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return stream_loads.read_folder(spark, f"{work}/out", SIGNUP_DDL).select(*SIGNUP_TABLE_COLUMNS)


def stream_signup_lines(spark: SparkSession, listing: DataFrame, target: str, work: str) -> DataFrame:
    """Append complete JSON-lines sign-ups of new files to ``target``; return the appended rows."""
    stream_loads.start_signup_lines(listing, target, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return stream_loads.read_folder(spark, f"{work}/out", SIGNUP_DDL).select(*SIGNUP_TABLE_COLUMNS)


def backfill_then_stream(
    spark: SparkSession, existing: DataFrame, arrivals: DataFrame, target: str, location: str, work: str
) -> DataFrame:
    """Create ``target``; load ``existing`` whole documents unless that is done; then stream.

    The folder ``work`` records when the first load is complete, so a run that
    was stopped before is taken up again.

    The backfill reads every existing file as one document (an object, or an
    array of objects).  The stream then reads files as JSON lines and skips
    every file the table already holds, so no file contributes rows twice.
    Returns the table's rows.
    """
    ensure_table(spark, target, SIGNUP_TABLE_SCHEMA, location=location)
    done = f"{work}/backfill-done"
    if not is_stored(spark, done):
        stream_loads.append_once(stream_loads.backfill_rows(existing), target, f"{work}/backfill")
        store_once(spark.range(1), done)
    stream_loads.start_signup_lines(arrivals, target, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    spark.catalog.refreshTable(target)
    return spark.table(target)


def stream_fanout(
    spark: SparkSession,
    listing: DataFrame,
    targets: dict[str, str],
    work: str,
    *,
    prior_ledger: DataFrame | None = None,
) -> DataFrame:
    """Stream résumé files into the given section tables with one query.

    ``targets`` maps section table names (personal, location, ...) to catalog
    tables.  Each micro-batch runs the batch fan-out, which checks every
    table's own ledger (plus ``prior_ledger``), so a file reaches each table
    at most once however many batches see it.  Returns (input_file_name,
    table_name, outcome, reason) for every file and table a batch loaded or
    rejected; pairs a batch found already loaded are left out.
    """
    out = f"{work}/out"

    def each(batch: DataFrame, batch_id: int) -> None:
        report = f"{out}/batch_id={batch_id}"
        if is_stored(batch.sparkSession, report):  # written last: an earlier attempt has done all
            return
        for table in targets.values():
            batch.sparkSession.catalog.refreshTable(table)
        fanout_into(batch.sparkSession, batch, targets, prior_ledger=prior_ledger, report_dir=report,
                    work=f"{work}/batches/{batch_id}")

    query = listing.writeStream.foreachBatch(each).option("checkpointLocation", f"{work}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    schema = "input_file_name string, table_name string, outcome string, reason string"
    rows = stream_loads.read_folder(spark, out, schema).where(F.col("outcome") != "already")
    return rows.select("input_file_name", "table_name", "outcome", "reason")


# Two-table variant of the résumé fan-out: table name -> section rule.
TWO_TABLES = {"per": "personal", "loc": "location"}


def fanout_personal_location(spark: SparkSession, listing: DataFrame, targets: dict[str, str], work: str) -> DataFrame:
    """Stream résumé files into the personal (per) and location (loc) tables.

    ``targets`` maps 'per' and 'loc' to catalog tables.  One query handles both
    tables, and each micro-batch checks each table's own ledger.  Returns
    (input_file_name, table_name, outcome) for every file and table.
    """
    by_rule = {TWO_TABLES[name]: table for name, table in targets.items()}
    rows = stream_fanout(spark, listing, by_rule, work)
    rename = F.when(F.col("table_name") == "personal", "per").when(F.col("table_name") == "location", "loc")
    return rows.select("input_file_name", rename.alias("table_name"), "outcome")


def create_two_tables(spark: SparkSession, run: str, locations: dict[str, str]) -> dict[str, str]:
    """Empty 'per' and 'loc' catalog tables at the given locations."""
    out = {}
    for name, rule in TWO_TABLES.items():
        table = f"{name}_{run}"
        ensure_table(spark, table, RESUME_TABLE_SCHEMAS[rule], location=locations[name])
        out[name] = table
    return out


def resume_topic_ingest(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """Ingest a topic stream up to what has arrived; returns everything ingested so far."""
    ingest.start_ingest(messages, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return ingest.read_ingested(spark, f"{work}/out")


def stream_route_signups(spark: SparkSession, messages: DataFrame, out_root: str, work: str) -> DataFrame:
    """Route a topic stream to per-user files; returns the document filed at every path."""
    routing.run_routing(messages, out_root, work)
    return routing.routed_documents(spark, work)


def signup_bursts(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """Follow a topic stream up to what has arrived; returns all bursts of sign-ups under one name so far."""
    bursts.start_bursts(messages, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return bursts.read_bursts(spark, f"{work}/out")
