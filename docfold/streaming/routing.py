"""Continuous sign-up routing from a topic stream.

Two streaming queries share the topic, each with its own checkpoint:

* routing: accepted messages are aggregated per path in the state store
  (``groupBy(path).agg(max_by(...))`` in update mode), which keeps the best
  (timestamp, partition, offset) seen so far, so a late message arriving in
  a later micro-batch never displaces a newer one.  The aggregation is a
  JVM-side partial aggregate and each micro-batch touches only the paths it
  carries.  The updated winners are recorded in a ledger table and their
  files are written (replacing older ones) in ``foreachBatch``.
  Documents whose path can never be a file are stored in a table instead.
* quarantine: rejected messages with their reason, appended to a Parquet
  folder by the exactly-once file sink.

Checking a message takes far longer than moving it, so both spread each
micro-batch over all cores first, however few files or topic partitions it has.

Progress of both is committed to their checkpoints, so a restart neither
loses nor repeats messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from docfold.operators import signups
from docfold.operators.parallel import spread_stream
from docfold.sinks.files import write_keyed_files


def winner_updates(classified: DataFrame) -> DataFrame:
    """Per path, the best accepted message so far: (path, document, partition, offset, ts_us)."""
    msgs = signups.accepted(classified).select(
        "path",
        F.struct(
            F.to_json(F.col("personal_info")).alias("document"),
            F.col("partition"),
            F.col("offset"),
            F.unix_micros("timestamp").alias("ts_us"),
        ).alias("m"),
        F.struct(F.unix_micros("timestamp").alias("ts_us"), "partition", "offset").alias("order"),
    )
    best = msgs.groupBy("path").agg(F.max_by("m", "order").alias("m"))
    return best.select("path", "m.document", "m.partition", "m.offset", "m.ts_us")


def winner_writer(out_root: str, ledger: str, unwritable: str):
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{ledger}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        write_keyed_files(
            spark.read.parquet(staged), out_root, content_col="document", unwritable=f"{unwritable}/batch_id={batch_id}"
        )

    return each


def start_routing(
    messages: DataFrame, out_root: str, work: str, *, suffix_length: int = 4, available_now: bool = True
) -> list[StreamingQuery]:
    """Start (or resume, with the same ``work`` folder) routing and quarantine of a topic stream."""
    classified = signups.classify_signups(spread_stream(messages), suffix_length=suffix_length)
    route = winner_updates(classified).writeStream.outputMode("update")
    route = route.foreachBatch(winner_writer(out_root, f"{work}/winners", f"{work}/unwritable"))
    route = route.option("checkpointLocation", f"{work}/checkpoint-route")
    rejects = (
        signups.rejected(classified)
        .select("topic", "partition", "offset", "reason")
        .writeStream.format("parquet")
        .option("path", f"{work}/rejects")
        .option("checkpointLocation", f"{work}/checkpoint-rejects")
    )
    if available_now:
        route, rejects = route.trigger(availableNow=True), rejects.trigger(availableNow=True)
    return [route.start(), rejects.start()]


def run_routing(messages: DataFrame, out_root: str, work: str, *, suffix_length: int = 4) -> None:
    """Route everything that has arrived, then stop."""
    for query in start_routing(messages, out_root, work, suffix_length=suffix_length):
        query.awaitTermination()


def routed_documents(spark, work: str) -> DataFrame:
    """The document currently filed at every path: the newest ledger entry per path."""
    try:
        ledger = spark.read.parquet(f"{work}/winners")
    except AnalysisException:
        return spark.createDataFrame([], "path string, document string, partition int, offset long")
    entry = F.struct("document", "partition", "offset")
    best = ledger.groupBy("path").agg(F.max_by(entry, F.struct("ts_us", "partition", "offset")).alias("e"))
    return best.select("path", "e.document", "e.partition", "e.offset")


def quarantined(spark, work: str) -> DataFrame:
    """Rejected messages with their reason, as quarantined so far."""
    try:
        return spark.read.parquet(f"{work}/rejects")
    except AnalysisException:
        return spark.createDataFrame([], "topic string, partition int, offset long, reason string")
