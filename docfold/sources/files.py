"""File-folder sources.

A folder is read as a *listing*: one row per file with the columns of Spark's
``binaryFile`` source (path, modificationTime, length, content).  All file
jobs start from a listing, so they work the same on a live folder, on a
streaming listing and on a stored listing table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.functions.json import decode_utf8, is_strict_json, root_kind
from docfold.functions.text import first_line, is_json_file_name
from docfold.operators.filters import keep_where

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def binary_listing(spark: SparkSession, root: str, *, stream: bool = False, **options: str) -> DataFrame:
    """Every file below ``root`` at any depth, as a listing.

    Spark's file sources skip names that start with '.' or '_'; jobs that must
    see such files should be given a listing that includes them.
    """
    reader = spark.readStream if stream else spark.read
    if stream:
        reader = reader.schema(LISTING_SCHEMA)
    return reader.format("binaryFile").option("recursiveFileLookup", "true").options(**options).load(root)


def json_files(listing: DataFrame) -> DataFrame:
    """Files whose last path segment ends with '.json' (exact case), any depth."""
    return listing.where(is_json_file_name(F.col("path")))


def read_json_documents(listing: DataFrame) -> DataFrame:
    """(path, text): each JSON file whole, decoded as UTF-8 (null when invalid)."""
    return json_files(listing).select("path", decode_utf8(F.col("content")).alias("text"))


def read_json_first_lines(listing: DataFrame) -> DataFrame:
    """(path, first_line): the decoded text up to the first CR or LF."""
    docs = read_json_documents(listing)
    return docs.select("path", first_line(F.col("text")).alias("first_line"))


def split_lines(text: Column) -> Column:
    """Array of (pos, line) structs: lines split at LF, a trailing CR removed.

    An empty final piece after a closing LF is not a line; empty lines
    elsewhere are kept.
    """
    pieces = F.split(text, "\n", -1)
    n = F.size(pieces)
    keep = F.filter(
        F.transform(pieces, lambda p, i: F.struct(i.alias("pos"), p.alias("piece"))),
        lambda s: ~((s["pos"] == n - 1) & (s["piece"] == "")),
    )
    return F.transform(
        keep,
        lambda s: F.struct(
            (s["pos"] + 1).alias("line_number"),
            F.regexp_replace(s["piece"], "\r\\z", "").alias("line"),
        ),
    )


def tagged_lines(listing: DataFrame) -> DataFrame:
    """(input_file_name, line_number, line) for every line of every JSON file."""
    docs = read_json_documents(listing).where(F.col("text").isNotNull())
    return docs.select(
        F.col("path").alias("input_file_name"), F.explode(split_lines(F.col("text"))).alias("l")
    ).select("input_file_name", F.col("l.line_number").cast("int").alias("line_number"), F.col("l.line").alias("line"))


def json_lines(listing: DataFrame) -> DataFrame:
    """(input_file_name, line_number, line, doc) for lines holding a JSON object.

    Each line of a JSON-lines file that is strict JSON with an object root
    gives one row with the parsed document as VARIANT; other lines give none.
    """
    lines = tagged_lines(listing).withColumn("parsed", F.try_parse_json("line"))
    ok = is_strict_json(F.col("line"), F.col("parsed")) & (root_kind(F.col("line")) == "object")
    lines = lines.withColumn("ok", ok)
    return keep_where(lines, F.col("ok")).select("input_file_name", "line_number", "line", F.col("parsed").alias("doc"))
