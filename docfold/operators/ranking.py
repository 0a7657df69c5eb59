"""Distributed ranking of a unique sort key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfold.workspace import run_dir

_ROW_BITS = 33


def rank_unique(df: DataFrame, order_col: str, out_col: str = "position") -> DataFrame:
    """Add ``out_col``: the 0-based rank of ``order_col`` (unique, any sortable type).

    The rows are range-partitioned and sorted within partitions, and each row
    gets its partition's starting offset plus its index inside the partition,
    the scheme of ``RDD.zipWithIndex`` in DataFrame form.  The tagged rows
    are written once to the run folder, so the per-partition counts and the
    rows they number come from the same, fixed partitioning, even if a task
    has to be recomputed.  Only one count per partition is broadcast.
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    tagged = (
        df.repartitionByRange(parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    where = run_dir(spark, "rank")
    tagged.write.parquet(where)
    tagged = spark.read.parquet(where)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    joined = tagged.join(F.broadcast(offsets), "_pid")
    local = F.col("_row") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return joined.withColumn(out_col, (F.col("_off") + local).cast("long")).drop("_pid", "_row", "_off")
