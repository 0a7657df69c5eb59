"""Table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a catalog table, read by name."""
    return spark.table(name)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, **options: str) -> DataFrame:
    """Read a stored table ``<tables_dir>/<name>.parquet`` as a stream from its beginning.

    Spark's file stream source watches a folder or a glob; a one-file glob
    (``name.parque[t]``) lets it read a single stored file, and the query's
    checkpoint then records that the file was consumed.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(schema).options(**options).parquet(path)
