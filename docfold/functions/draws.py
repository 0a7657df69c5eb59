"""Repeatable synthetic values for bulk record generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_draw(row_id: Column, seed: int, field: str, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi] that depends only on (seed, field, id).

    ``rand(seed)`` changes with the partition count; a 64-bit hash of the
    arguments does not, so regenerating data gives the same values whatever
    the partitioning or row order.
    """
    if hi < lo:
        raise ValueError("hi must not be below lo")
    span = hi - lo + 1
    h = F.xxhash64(F.lit(int(seed)), F.lit(field), row_id.cast("long"))
    return (F.lit(lo) + F.pmod(h, F.lit(span))).cast("int")


def synthetic_email(name: Column, domain: str) -> Column:
    """'<name>@<domain>' with the name kept as it is (spaces and case)."""
    return F.concat(name, F.lit("@" + domain))
