"""A log of stream rows in buckets that holds every row once, however often it arrives.

Each micro-batch appends the rows that the log does not hold yet to a folder of
its own, one sub-folder per bucket.  The rows of a bucket are brought together
before they are written, so a batch leaves about one file per bucket and not one
per bucket and task.  To find the new rows, only the buckets that the batch
touches are read.  A batch that runs again overwrites its folder and looks
at earlier batches alone, so it comes to the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Buckets named in a filter; a batch that touches more of them reads the whole log.
MOST_NAMED = 5_000


def read_log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of the log, with the columns of ``schema`` and ``batch_id``; none if nothing was written yet."""
    schema = f"{schema}, batch_id long"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def touched(rows: DataFrame, bucket: str) -> Column:
    """A condition that holds for the buckets of ``rows``, and names them so that other folders are not read."""
    values = [row[0] for row in rows.select(bucket).distinct().limit(MOST_NAMED + 1).collect()]
    return F.col(bucket).isin(values) if len(values) <= MOST_NAMED else F.lit(True)


def append_new(rows: DataFrame, folder: str, batch_id: int, schema: str, bucket: str, ids: list[str], *,
               arrived: DataFrame | None = None) -> DataFrame:
    """Append the rows of a batch whose ``ids`` are new in their bucket; returns them as stored.

    ``schema`` lists the columns to keep, ``bucket`` among them.  Equal ids must
    always fall into the same bucket.  The buckets are looked up first; where
    ``rows`` take long to compute, ``arrived`` may give those buckets, and
    others, at less cost.
    """
    spark = rows.sparkSession
    new = f"{folder}/batch_id={batch_id}"
    # The ids alone decide where a row goes, so copies are dropped and earlier rows found in one shuffle.
    missing = rows.dropDuplicates(ids)
    if batch_id > 0:
        earlier = read_log(spark, folder, schema).where(F.col("batch_id") < batch_id)
        earlier = earlier.where(touched(rows if arrived is None else arrived, bucket))
        missing = missing.join(earlier.select(*ids), ids, "left_anti")
    # Unlike repartition(), this splits a bucket that is too large for one task.
    missing.hint("rebalance", bucket).write.mode("overwrite").partitionBy(bucket).parquet(new)
    return spark.read.schema(schema).parquet(new)
