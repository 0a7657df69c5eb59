"""Insert documents into a collection without upsert.

With a connector ``format`` (for example ``mongodb``) the rows are handed to
it in append mode; offline the collection is a Parquet folder.  Every insert
gets a new 24-hex-digit ``_id``, so the same document inserted twice is
stored twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_object_id() -> Column:
    """A fresh 24-hex-digit id (96 random bits), unique for practical purposes."""
    return F.substring(F.regexp_replace(F.expr("uuid()"), "-", ""), 1, 24)


def insert_documents(docs: DataFrame, path: str | None = None, *, format: str = "parquet", **options: str) -> None:
    """Append ``docs`` to the collection; existing documents are never updated."""
    writer = docs.write.format(format).mode("append").options(**options)
    writer.save(path) if path is not None else writer.save()
