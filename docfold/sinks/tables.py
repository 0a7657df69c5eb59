"""Catalog table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE; nested field names keep their case."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    *,
    location: str | None = None,
    provider: str = "parquet",
) -> bool:
    """Create table ``name`` unless it exists; True when it was created now.

    The provider is always named: a bare CREATE TABLE picks a provider from
    the session settings, and an append in another format would then fail.
    """
    if spark.catalog.tableExists(name):
        return False
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING {provider}{where}")
    return True


def append_by_name(rows: DataFrame, name: str) -> None:
    """Append ``rows`` to table ``name``, matching columns by name, ignoring case.

    Columns are reordered to the table's order first, so a value never lands
    in a column by position.  Missing columns are written as null.
    """
    spark = rows.sparkSession
    target = spark.table(name).schema
    by_lower = {c.lower(): c for c in rows.columns}
    cols = []
    for field in target.fields:
        source = by_lower.get(field.name.lower())
        value = F.col(f"`{source}`") if source is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    rows.select(*cols).write.mode("append").saveAsTable(name)
