"""Restartable topic ingest.

Progress (the offsets consumed) is committed to the checkpoint folder at the
end of every micro-batch, so a stopped query resumes after the last committed
offsets.  Each batch writes its own output folder (overwritten if the batch
is re-run) after removing redelivered copies: whole-row copies inside the
batch, and keys already written by earlier batches.  Offsets grow, so that
check reads only output at or above the batch's lowest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

INGEST_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]
KEY = ["topic", "partition", "offset"]


def ingest_writer(out_dir: str):
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*INGEST_COLUMNS).distinct().cache()
        low = rows.agg(F.min("offset")).first()[0]
        if low is not None:
            try:
                seen = (
                    spark.read.parquet(out_dir)
                    .where((F.col("offset") >= F.lit(low)) & (F.col("batch_id") != F.lit(batch_id)))
                    .select(*KEY)
                )
                rows = rows.join(seen.hint("merge"), KEY, "left_anti")  # not by way of the driver
            except AnalysisException:
                pass
        rows.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        rows.unpersist()

    return each


def start_ingest(messages: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start (or resume, with the same checkpoint) ingesting a topic stream into ``out_dir``."""
    writer = messages.writeStream.foreachBatch(ingest_writer(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark, out_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(out_dir).select(*INGEST_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], "topic string, partition int, offset long, timestamp timestamp, value binary")
