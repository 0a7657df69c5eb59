"""Jobs over a live landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.sources.folder import stream_folder
from docfold.streaming.loads import read_folder

RECORDED = "path string, bytes long, digest string"


def record_landed_files(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Record every JSON file that has landed below ``root``; returns the manifest of all runs.

    Calling it again with the same ``work`` folder records what has landed
    since.  Each file has its size and ``same_as``, the least path among the
    recorded files with the same content, itself included.
    """
    files = stream_folder(spark, root, f"{work}/listings", suffix=".json")
    rows = files.select("path", F.col("length").alias("bytes"), F.sha2("content", 256).alias("digest"))
    query = rows.writeStream.format("parquet").option("path", f"{work}/files").option("checkpointLocation", f"{work}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return manifest(read_folder(spark, f"{work}/files", RECORDED))


def manifest(recorded: DataFrame) -> DataFrame:
    """(path, bytes, same_as) of recorded files."""
    least = recorded.groupBy("digest").agg(F.min("path").alias("same_as"))
    # Keys wrapped in a struct make both sides shuffle, so the copies of one content can be split between tasks.
    files = recorded.select(F.struct("digest").alias("key"), "path", "bytes")
    return files.join(least.select(F.struct("digest").alias("key"), "same_as"), "key").select("path", "bytes", "same_as")
