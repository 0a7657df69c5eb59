"""Filtering on expensive computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` for which ``condition`` holds, tested after ``df`` is computed.

    Catalyst pushes an ordinary filter below the projections that compute the
    columns it tests and inlines their expressions into it.  When those
    expressions parse JSON, every document is then parsed once for the filter
    and again for the projection.  Emitting each kept row through a generator
    (``inline`` of a zero- or one-element array) keeps the test where it is
    written, so each value is computed once.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    return df.select(F.inline(packed))
