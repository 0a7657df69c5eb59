"""Tables that are stored once, however often the step that writes them is tried.

A folder of Parquet files may be half written when a job stops while Spark moves
the files into place.  A marker, one file written after the table, tells whole
tables from such remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _marker(path: str) -> str:
    # Spark leaves out names that start with '_' when it reads the folder above.
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/_whole/{name}"


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether ``store_once`` has written all of the table at ``path``."""
    try:
        spark.read.parquet(_marker(path))
    except AnalysisException:
        return False
    return True


def store_once(rows: DataFrame, path: str) -> DataFrame:
    """The table at ``path``: what an earlier attempt stored whole, else ``rows``, stored now."""
    spark = rows.sparkSession
    if not is_stored(spark, path):
        rows.write.mode("overwrite").parquet(path)
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(_marker(path))
    return spark.read.schema(rows.schema).parquet(path)
