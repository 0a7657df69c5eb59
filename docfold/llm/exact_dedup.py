"""Exact de-duplication: of rows with equal texts, one stays.

Texts are grouped by a 128-bit hash of their content.  Within a hash group the
bytes decide: texts are equal only if every byte is, so a hash collision never
joins two texts.  Equal texts are combined already in the task that reads them,
so a text copied a billion times sends one row from each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii_case(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Say for every row of ``docs`` which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  ``keep`` names the id that stays, ``smallest`` or ``largest``.
    Returns one row per input row: the id column, ``keep_id``, ``group_size``
    (rows in the group), ``kept`` and ``text_sha256`` (hex digest of the folded
    text in UTF-8).

    Rows with a null id are dropped in favour of any other row of their group;
    a group of only null ids has a null ``keep_id`` and keeps its rows.  Rows
    that repeat an id and a text are judged alike (``drop_copies`` leaves one).
    Other columns are ignored.  An empty table gives an empty result.
    """
    best = F.max if keep == "largest" else F.min
    text = fold_ascii_case(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", F.md5("text").alias("hash"), F.sha2("text", 256).alias("sha"))
    # Grouping by hash and text compares the bytes of texts whose hashes agree.
    groups = rows.groupBy("hash", "text").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select("hash", F.sha2("text", 256).alias("sha"), "keep_id", "group_size")
    return rows.select("id", "hash", "sha").join(groups, ["hash", "sha"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts, with all their columns.

    The rules are those of ``mark_copies``; of rows that repeat both an id and
    a text, one stays.
    """
    kept = mark_copies(docs, id_col, text_col, keep).where("kept").select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col("text_sha256").alias("sha"))
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
        F.sha2(fold_ascii_case(F.col(text_col)), 256).alias("sha"))
    # Both steps cluster rows by (id, sha), so the second needs no shuffle of its own.
    return rows.join(kept, ["id", "sha"], "left_semi").dropDuplicates(["id", "sha"]).select("row.*")
