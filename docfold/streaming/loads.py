"""Continuous loads from a watched folder.

The folder arrives as a *streaming listing*: rows with the columns of
Spark's ``binaryFile`` source (path, modificationTime, length, content),
e.g. ``sources.binary_listing(spark, root, stream=True)``.  Each micro-batch
is handled with the batch operators, so stream and batch results agree, and
every write is idempotent per batch: a re-run batch keeps the rows that its
first attempt stored and appends those of files the target table does not hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from docfold.operators import loads
from docfold.operators.parallel import spread
from docfold.sinks.once import store_once
from docfold.sinks.tables import append_by_name
from docfold.sources.files import json_files, json_lines


def _finish(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def json_line_rows(listing: DataFrame) -> DataFrame:
    """Sign-up columns of every JSON-object line of the JSON files (nested values as null)."""
    return loads.line_documents(json_lines(json_files(listing)))


def start_json_lines(listing: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Read new JSON-lines files with the fixed sign-up columns into Parquet at ``out_dir``."""
    writer = json_line_rows(listing).writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return _finish(writer, checkpoint, available_now)


def signup_lines_writer(target: str, out_dir: str):
    """``foreachBatch`` function appending complete JSON-lines rows of new files to ``target``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.catalog.refreshTable(target)
        new = loads.new_files_only(spread(batch), spark.table(target))
        append_once(loads.complete_line_rows(json_lines(new)), target, f"{out_dir}/batch_id={batch_id}")

    return each


def append_once(rows: DataFrame, target: str, staged: str) -> None:
    """Store ``rows`` at ``staged`` and append them to ``target``, however often this is tried.

    What the first attempt has stored stays as it is, and only rows of files
    that the table does not hold yet are appended.
    """
    append_missing(store_once(rows, staged), target)


def append_missing(rows: DataFrame, target: str) -> None:
    """Append the rows of files that catalog table ``target`` does not hold yet."""
    spark = rows.sparkSession
    spark.catalog.refreshTable(target)
    held = loads.loaded_files(spark.table(target)).hint("merge")  # too long a list to send to every task
    append_by_name(rows.join(held, "input_file_name", "left_anti"), target)


def start_signup_lines(
    listing: DataFrame, target: str, out_dir: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Continuously append JSON-lines sign-ups of new files to catalog table ``target``.

    Files whose path is already in the target are skipped whole; the rows
    each batch appended are also kept under ``out_dir``.
    """
    writer = listing.writeStream.foreachBatch(signup_lines_writer(target, out_dir))
    return _finish(writer, checkpoint, available_now)


def backfill_rows(listing: DataFrame) -> DataFrame:
    """Whole-document sign-ups: the root object or each object element, complete rows only."""
    docs = loads.element_documents(json_files(listing))
    return loads.complete_rows(docs.select(F.col("path").alias("input_file_name"), "doc", "text"))


def read_folder(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
