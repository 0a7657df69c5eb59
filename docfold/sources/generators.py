"""Repeatable synthetic sign-ups and profiles, generated in bulk.

Each generator turns a DataFrame of ids into one document per id.  Every
value is a hashed draw of (seed, field, id), so the same ids, seed and
``as_of`` date give the same records whatever the partitioning; nothing reads
the clock.  Give it ``spark.range(n)`` for n records, or the ids of an
existing table to pair each row with a record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.draws import seeded_draw, synthetic_email
from docfold.functions.time import format_dates

# Syllables that invented first and last names are built from.
NAME_SYLLABLES = ["ka", "lo", "mi", "ren", "tor", "vel", "sa", "dru", "fen", "gal", "hol", "is", "jul", "mar", "ny", "or"]


def _name(ids: Column, seed: int, field: str) -> Column:
    syl = F.array(*[F.lit(s) for s in NAME_SYLLABLES])
    n = len(NAME_SYLLABLES)

    def part(tag: str) -> Column:
        a = F.element_at(syl, seeded_draw(ids, seed, f"{field}.{tag}.a", 1, n))
        b = F.element_at(syl, seeded_draw(ids, seed, f"{field}.{tag}.b", 1, n))
        word = F.concat(a, b)
        return F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 100))

    return F.concat(part("first"), F.lit(" "), part("last"))


def generate_signups(
    ids: DataFrame, seed: int, as_of: dt.date, *, id_col: str = "id", domain: str = "example.com",
    phones: tuple[str, str] = ("8000000000", "9999999999"),
) -> DataFrame:
    """One sign-up message document per id: ``personal_info`` with six string fields.

    Age is 18-100, the birth year an unrelated draw in 1950-2019, the sign-up
    time a second of ``as_of``'s month, the e-mail a second name draw at
    ``domain`` (its spaces kept) and the phone one of ``phones``.
    """
    i = F.col(id_col)
    month_start = dt.datetime(as_of.year, as_of.month, 1)
    next_month = dt.datetime(as_of.year + (as_of.month == 12), as_of.month % 12 + 1, 1)
    seconds = int((next_month - month_start).total_seconds())
    signup = F.timestamp_seconds(F.lit(int(month_start.replace(tzinfo=dt.timezone.utc).timestamp())) + seeded_draw(i, seed, "signup_at", 0, seconds - 1))
    phone = F.element_at(F.array(*[F.lit(p) for p in phones]), seeded_draw(i, seed, "Phone", 1, len(phones)))
    info = F.struct(
        _name(i, seed, "Name").alias("Name"),
        seeded_draw(i, seed, "Age", 18, 100).cast("string").alias("Age"),
        seeded_draw(i, seed, "DOB", 1950, 2019).cast("string").alias("DOB"),
        synthetic_email(_name(i, seed, "Email"), domain).alias("Email"),
        phone.alias("Phone"),
        format_dates(signup)["ts_text"].alias("signup_at"),
    )
    return ids.select(i.alias("id"), info.alias("personal_info"))


def generate_profiles(
    ids: DataFrame, seed: int, as_of: dt.date, *, id_col: str = "id", domain: str = "example.com",
    phone_range: tuple[int, int] = (6000000000, 9999999999),
) -> DataFrame:
    """One profile document per id: a full birth date ('MM/dd/yyyy', age 18-100), no sign-up time."""
    i = F.col(id_col)
    age_days = seeded_draw(i, seed, "DOB", 18 * 365 + 5, 100 * 365)
    dob = F.date_sub(F.lit(as_of), age_days)
    info = F.struct(
        _name(i, seed, "Name").alias("Name"),
        F.floor(F.datediff(F.lit(as_of), dob) / 365.25).cast("int").cast("string").alias("Age"),
        F.date_format(dob, "MM/dd/yyyy").alias("DOB"),
        synthetic_email(_name(i, seed, "Email"), domain).alias("Email"),
        (F.lit(phone_range[0]) + F.pmod(F.xxhash64(F.lit(seed), F.lit("Phone"), i.cast("long")), F.lit(phone_range[1] - phone_range[0] + 1))).cast("string").alias("Phone"),
    )
    return ids.select(i.alias("id"), info.alias("personal_info"))
