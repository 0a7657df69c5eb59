"""Streaming weighted word counts and total milestones.

Both jobs read a stream of (seq, word) tuples, in any order and cut into any
micro-batches, with replayed copies among them.  A tuple that arrives late
changes the counts of all later ones.  The stream is therefore cut into buckets
of ``seq``, and the total of every word in every bucket is carried from batch to
batch: a batch adds to the totals of the buckets that its tuples fall into and
reads no others.

A tuple's count is the sum of the totals of all earlier buckets and of the
tuples before it in its own, so reading counts never adds up the history again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docfold.operators.counting import add_offsets, milestones, word_weight
from docfold.streaming.log import append_new, read_log

TUPLES = "seq long, word string, weight long, bucket long"
TOTALS = "word string, bucket long, total long"
#: Stream positions per bucket.
WIDTH = 250_000


def start_word_totals(words: DataFrame, out_dir: str, checkpoint: str, *, width: int = WIDTH,
                      available_now: bool = True) -> StreamingQuery:
    """Start carrying the totals of the stream's words in ``out_dir``; null words (ticks) are left out."""

    def each(batch: DataFrame, batch_id: int) -> None:
        words = batch.where(F.col("word").isNotNull())
        tuples = words.select("seq", "word", word_weight(F.col("word")).alias("weight"), F.floor(F.col("seq") / width).alias("bucket"))
        new = append_new(tuples, f"{out_dir}/tuples", batch_id, TUPLES, "bucket", ["seq"])
        totals = new.groupBy("word", "bucket").agg(F.sum("weight").alias("total"))
        totals.write.mode("overwrite").parquet(f"{out_dir}/totals/batch_id={batch_id}")

    writer = words.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_totals(spark: SparkSession, out_dir: str, by: list[str]) -> DataFrame:
    """The carried totals, added up over batches by ``word``, ``bucket`` or both."""
    return read_log(spark, f"{out_dir}/totals", TOTALS).groupBy(*by).agg(F.sum("total").alias("total"))


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(seq, word, count): each word's weighted count after every tuple that has arrived."""
    tuples = read_log(spark, f"{out_dir}/tuples", TUPLES)
    counts = add_offsets(tuples, read_totals(spark, out_dir, ["word", "bucket"]), "seq", "weight", ["word"], "count")
    return counts.select("seq", "word", "count")


def read_milestones(spark: SparkSession, out_dir: str, every: int = 1000) -> DataFrame:
    """(seq, total) where the running total of what has arrived is a positive multiple of ``every``."""
    tuples = read_log(spark, f"{out_dir}/tuples", TUPLES)
    return milestones(add_offsets(tuples, read_totals(spark, out_dir, ["bucket"]), "seq", "weight", [], "total"), every)
