"""Message topic sources.

With ``servers`` the topic is read through Spark's Kafka connector; without,
``path`` names a Parquet folder holding the same columns (key, value, topic,
partition, offset, timestamp, timestampType), which is how topic dumps are
kept offline.  Both start from the earliest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
MESSAGE_KEY = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    servers: str | None = None,
    path: str | None = None,
    stream: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages of ``topic`` from the earliest offset, batch or streaming."""
    reader = spark.readStream if stream else spark.read
    if servers:
        df = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .options(**(options or {}))
            .load()
        )
        return df.select(*TOPIC_COLUMNS)
    if path is None:
        raise ValueError("read_topic needs either servers or path")
    df = reader.schema(TOPIC_SCHEMA).options(**(options or {})).parquet(path)
    return df.select(*TOPIC_COLUMNS).where(F.col("topic") == F.lit(topic))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies count once.

    A redelivered message repeats the whole row, so a ``distinct()`` over all
    columns is exact; it runs as a hash aggregate, whereas keeping one row per
    key with ``dropDuplicates`` needs a sort because the payload is binary.
    """
    return messages.distinct()
