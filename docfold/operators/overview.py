"""What several sources hold on each user name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import json_kind, scalar_text, variant_at
from docfold.functions.text import folder_key

CONTACT = ["Email", "Phone"]
_LATEST = "struct<timestamp: timestamp, partition: int, offset: bigint>"


def contact_records(accepted: DataFrame) -> DataFrame:
    """(name, contact, sent) of accepted sign-ups, each once: contact data that are strings, and the message's place in time."""

    def text(field: str) -> Column:
        value = variant_at(F.col("personal_info"), field)
        return F.when(json_kind(value) == "string", scalar_text(value)).alias(field)

    rows = accepted.select("name", "topic", F.struct(*map(text, CONTACT)).alias("contact"), F.struct("timestamp", "partition", "offset").alias("sent"))
    return rows.distinct().drop("topic")


def user_overview(sources: dict[str, DataFrame], latest: str) -> DataFrame:
    """One row per user name found in any of the ``sources``, with the number of its records in each.

    Every source has a column ``name``; names are equal when they are so without
    spaces, and records without a name are left out.  The source ``latest`` also
    has ``contact`` and ``sent``, and gives the newest contact data.  Counts are
    added up before the shuffle, so a name with a tenth of all records sends one
    row from each task.
    """
    def part(name: str, rows: DataFrame) -> DataFrame:
        more = ["contact", "sent"] if name == latest else [
            F.lit(None).cast("struct<Email: string, Phone: string>").alias("contact"), F.lit(None).cast(_LATEST).alias("sent")]
        counts = (F.lit(int(name == other)).cast("long").alias(other) for other in sources)
        return rows.select(folder_key(F.col("name")).alias("folder_key"), *counts, *more)

    stacked = reduce(DataFrame.union, (part(name, rows) for name, rows in sources.items())).where("folder_key <> ''")
    found = stacked.groupBy("folder_key").agg(*(F.sum(name).alias(name) for name in sources), F.max_by("contact", "sent").alias("contact"))
    return found.select("folder_key", *sources, *(f"contact.{c}" for c in CONTACT))
