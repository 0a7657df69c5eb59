"""Publish rows to a message topic as unkeyed UTF-8 JSON.

With ``servers`` the rows go through Spark's Kafka sink, which waits for the
broker's acknowledgements before the write job succeeds.  Without, ``path``
names a Parquet folder standing in for the topic; the write commits
atomically per task and offsets are left to the reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_value(row_struct: Column) -> Column:
    """A struct serialised as a JSON object, null fields written as JSON null."""
    return F.to_json(row_struct, {"ignoreNullFields": "false"})


def publish(
    values: DataFrame,
    topic: str,
    *,
    servers: str | None = None,
    path: str | None = None,
    value_col: str = "value",
    extra: list[str] | None = None,
) -> None:
    """Publish ``value_col`` (text) of every row to ``topic`` with no key."""
    cols = [F.lit(None).cast("binary").alias("key"), F.encode(F.col(value_col), "UTF-8").alias("value")]
    if servers:
        out = values.select(*cols, F.lit(topic).alias("topic"))
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        return
    if path is None:
        raise ValueError("publish needs either servers or path")
    out = values.select(*cols, F.lit(topic).alias("topic"), *(extra or []))
    out.write.mode("append").parquet(path)
