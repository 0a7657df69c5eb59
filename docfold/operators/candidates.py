"""Candidates put together from the résumé tables, and ranked for a role."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.schemas import RESUME_TABLE_SCHEMAS

#: What a candidate record takes from each table.
CANDIDATE_COLUMNS = {
    "personal": ["Name", "Email", "Phone"],
    "location": ["city", "CountryCode"],
    "education": ["area", "studyType", "institution"],
    "skills": ["Softskills", "Techskills"],
    "works": ["Company_Name", "Possition"],
    "certificates": ["Certificates"],
    "projects": ["Projects"],
}


def assemble_candidates(tables: dict[str, DataFrame]) -> DataFrame:
    """One record per résumé file found in any of the ``tables``, with null for what a table lacks.

    Each table has at most one row per file.  The rows of all tables are stacked
    and brought together by file in a single shuffle, so no table has to be the
    complete one.  ``sections`` counts the tables that hold the file.
    """
    parts = [
        tables[table].select(
            "input_file_name",
            *(F.struct(*columns).alias(name) if name == table else
              F.lit(None).cast(_struct(name, others)).alias(name) for name, others in CANDIDATE_COLUMNS.items()))
        for table, columns in CANDIDATE_COLUMNS.items()]
    stacked = reduce(DataFrame.union, parts)
    found = stacked.groupBy("input_file_name").agg(
        F.count("*").cast("int").alias("sections"), *(F.first(table, ignorenulls=True).alias(table) for table in CANDIDATE_COLUMNS))
    return found.select("input_file_name", "sections", *(f"{table}.{c}" for table, columns in CANDIDATE_COLUMNS.items() for c in columns))


def _struct(table: str, columns: list[str]) -> str:
    fields = {field.name: field.dataType.simpleString() for field in RESUME_TABLE_SCHEMAS[table].fields}
    return f"struct<{', '.join(f'{c}: {fields[c]}' for c in columns)}>"


def best_rating(skills: Column, wanted: str) -> Column:
    """The best rating (1 to 5, or 0 for any other text) given for a skill; null where it is not listed."""
    same = F.filter(skills, lambda s: F.lower(F.trim(s["Skill"])) == wanted)
    return F.array_max(F.transform(same, lambda s: F.when(s["Rating"].rlike(r"\A[1-5]\z"), s["Rating"].cast("int")).otherwise(0)))


def rank_candidates(skills: DataFrame, wanted: list[str]) -> DataFrame:
    """Rank the rows of the skills table by how many ``wanted`` skills they list, then by the sum of their ratings.

    Skill names match whatever their case and the spaces around them.  Equal
    scores share a rank: one more than the number of better candidates.  Few
    different scores exist, so ranks are worked out on the counts per score and
    joined back, and no task sorts all candidates.
    """
    ratings = [best_rating(F.col("Techskills"), skill.lower()) for skill in wanted]
    scored = skills.select("input_file_name", F.array(*ratings).alias("found")).select(
        "input_file_name", F.size(F.array_compact("found")).alias("matched"),
        F.aggregate(F.array_compact("found"), F.lit(0), lambda total, one: total + one).alias("rating")).where("matched > 0")
    counts = scored.groupBy("matched", "rating").count()
    better = Window.orderBy(F.desc("matched"), F.desc("rating")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("matched", "rating", (F.coalesce(F.sum("count").over(better), F.lit(0)) + 1).alias("rank"))
    # At most one row for each number of skills and sum of ratings.
    return scored.join(F.broadcast(ranks), ["matched", "rating"]).select("input_file_name", "matched", "rating", "rank")
