"""Idle detection on event time.

A heartbeat tick is due at every instant ``g`` that is a whole multiple of
``interval`` since the epoch, strictly after the first message and at or
before the last, unless some message arrived in ``[g - idle, g)``.

Instead of comparing every candidate with every message, each message names
the one tick slot it blocks: the multiple of ``interval`` in ``(t, t + idle]``
if there is one (``idle <= interval``).  The ticks are then the candidate
grid minus the blocked slots, a ``left_anti`` join on an integer slot number.
The grid grows with the time span, not with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MICROS = 1_000_000


def idle_ticks(times: DataFrame, ts_col: str, *, interval_seconds: int = 11, idle_seconds: int = 1) -> DataFrame:
    """(tick_at TIMESTAMP) for every idle tick over the message times in ``ts_col``."""
    if not 0 < idle_seconds <= interval_seconds:
        raise ValueError("idle must be positive and not longer than interval")
    spark = times.sparkSession
    interval = interval_seconds * _MICROS
    idle = idle_seconds * _MICROS
    micros = times.select(F.unix_micros(F.col(ts_col)).alias("t")).where(F.col("t").isNotNull())
    bounds = micros.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "tick_at timestamp")
    first_slot = bounds["lo"] // interval + 1
    last_slot = bounds["hi"] // interval
    if last_slot < first_slot:
        return spark.createDataFrame([], "tick_at timestamp")
    slot = F.floor((F.col("t") + F.lit(idle)) / F.lit(interval))
    blocked = micros.select(slot.alias("id"), "t").where(F.col("id") * F.lit(interval) > F.col("t")).select("id")
    n = last_slot - first_slot + 1
    partitions = max(1, min(4096, n // 1_000_000 + 1))
    grid = spark.range(first_slot, last_slot + 1, numPartitions=partitions)
    ticks = grid.join(blocked.distinct(), "id", "left_anti")
    return ticks.select(F.timestamp_micros(F.col("id") * F.lit(interval)).alias("tick_at"))
