"""Document collection source.

With a ``format`` such as ``mongodb`` the collection is read through that
connector; offline a collection is a Parquet or JSON folder of documents.
The scan applies no filter and no projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_collection(
    spark: SparkSession, path: str | None = None, *, format: str = "parquet", **options: str
) -> DataFrame:
    """Every document of the collection with all its fields."""
    reader = spark.read.format(format).options(**options)
    return reader.load(path) if path is not None else reader.load()
