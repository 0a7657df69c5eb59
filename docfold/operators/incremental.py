"""Load ledgers: which files each table already holds.

Every target table carries ``input_file_name``, the path its row came from.
That column is the load ledger: a file is skipped for a table once the table
holds a row from it.  Identity is the exact path string, so an edited file is
not reloaded and the same bytes at a new path load again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_ledger(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, input_file_name) of every row of the given catalog tables.

    ``tables`` maps a logical table name to the catalog table holding it.
    """
    parts = [
        spark.table(name).select(F.lit(logical).alias("table_name"), F.col("input_file_name"))
        for logical, name in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_status(paths: DataFrame, ledger: DataFrame, table_names: list[str]) -> DataFrame:
    """(input_file_name, table_name, loaded) for every path and every table name.

    Each path is paired with the fixed list of table names (a bounded fan-out,
    not a cross join of data) and left-joined with the distinct ledger, so
    repeated ledger rows count once and ledger rows of unlisted paths are
    ignored.
    """
    names = F.array(*[F.lit(t) for t in table_names])
    pairs = paths.select(F.col("path").alias("input_file_name"), F.explode(names).alias("table_name"))
    held = (
        ledger.where(F.col("input_file_name").isNotNull() & F.col("table_name").isin(*table_names))
        .select("input_file_name", "table_name")
        .distinct()
        .withColumn("loaded", F.lit(True))
    )
    joined = pairs.join(held, ["input_file_name", "table_name"], "left")
    return joined.select("input_file_name", "table_name", F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded"))
