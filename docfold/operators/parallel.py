"""Partition-count helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input over the cluster's cores before CPU-heavy per-row work.

    A small table can arrive as a single Parquet row group, which Spark reads
    in one task; parsing every document would then run on one core.  When the
    input has fewer than half as many partitions as the cluster has cores, it
    is repartitioned round-robin; larger inputs are left as the scan split
    them, so no shuffle is added at scale.
    """
    if df.isStreaming:
        return df
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's partitioning.
        return df
    if current * 2 <= target:
        return df.repartition(target)
    return df


def spread_stream(df: DataFrame) -> DataFrame:
    """Spread every micro-batch over the cluster's cores before CPU-heavy per-row work.

    A micro-batch has as many tasks as it has files or topic partitions, however
    many rows these hold, so a few large ones would keep most cores idle.
    """
    try:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    except Exception:
        # Sessions without a Spark context (Spark Connect) keep the source's partitioning.
        return df
