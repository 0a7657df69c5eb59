"""Intermediate tables of one run, stored where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold.workspace import run_dir


class Scratch:
    """A new folder below ``spark.checkpoint.dir`` for the tables of one run.

    A stored table cuts lineage: after the loss of an executor, later steps
    read it again instead of computing it again.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder, self.tables = spark, run_dir(spark, purpose), 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
