"""Bursts of repeated sign-ups under one user name, kept up to date over a topic stream.

Messages of one name belong to a burst as long as each comes at most ``gap``
after the one before.  Time is cut into cells as wide as the gap: what falls
into one cell always belongs together, so a cell needs only its first and last
time and a count.  Each batch adds its new messages to the cells, however late
they are, and bursts are chains of cells.  A late message can thus start a burst
or join two, and a name with a tenth of all messages has no more cells than any
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docfold.operators.signups import accepted, classify_signups
from docfold.streaming.log import append_new, read_log

MESSAGES = "folder_key string, at timestamp, payload string, topic string, partition int, offset long, bucket long"
CELLS = "folder_key string, cell long, started_at timestamp, ended_at timestamp, messages long"
HOUR = 3600
#: Offsets per bucket of the message log.
WIDTH = 250_000


def _period(at: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(at) / (seconds * 1_000_000))


def start_bursts(messages: DataFrame, out_dir: str, checkpoint: str, *, gap: int = HOUR, available_now: bool = True) -> StreamingQuery:
    """Start keeping the cells of a topic stream in ``out_dir``; ``gap`` is in seconds.

    Only messages that can be routed count, copies once.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", F.floor(F.col("offset") / WIDTH))
        rows = accepted(classify_signups(batch)).select(
            "folder_key", F.col("timestamp").alias("at"), F.sha2("value", 256).alias("payload"), "topic", "partition", "offset", "bucket")
        new = append_new(rows, f"{out_dir}/messages", batch_id, MESSAGES, "bucket", ["topic", "partition", "offset"], arrived=batch)
        cells = new.groupBy("folder_key", _period("at", gap).alias("cell")).agg(
            F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("messages"))
        cells.write.mode("overwrite").parquet(f"{out_dir}/cells/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_bursts(spark: SparkSession, out_dir: str, *, gap: int = HOUR) -> DataFrame:
    """(folder_key, started_at, ended_at, messages, payloads) of every burst of two or more messages so far.

    ``payloads`` counts the different values among them; ``gap`` is the one the
    stream was started with.
    """
    cells = read_log(spark, f"{out_dir}/cells", CELLS).groupBy("folder_key", "cell").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("messages").alias("messages"))
    order = Window.partitionBy("folder_key").orderBy("cell")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    first = F.when(F.coalesce(pause > gap * 1_000_000, F.lit(True)), F.col("started_at"))
    cells = cells.withColumn("first", first).withColumn("burst", F.last("first", ignorenulls=True).over(order))
    bursts = cells.groupBy("folder_key", "burst").agg(F.max("ended_at").alias("ended_at"), F.sum("messages").alias("messages"))
    sent = read_log(spark, f"{out_dir}/messages", MESSAGES).select(
        F.struct("folder_key", _period("at", gap).alias("cell")).alias("key"), "payload")
    # Keys wrapped in a struct make both sides shuffle, so the messages of a busy name can be split between tasks.
    places = cells.select(F.struct("folder_key", "cell").alias("key"), "folder_key", "burst")
    payloads = sent.join(places, "key").groupBy("folder_key", "burst").agg(F.countDistinct("payload").alias("payloads"))
    return bursts.where("messages > 1").join(payloads, ["folder_key", "burst"]).select(
        "folder_key", F.col("burst").alias("started_at"), "ended_at", "messages", "payloads")
