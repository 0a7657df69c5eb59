"""Jobs over the résumé folder: section projections, load status and the fan-out.

The folder is given as a file listing (``resume_files``); the state of the
seven target tables before a load is given by their lineage
(``fanout_lineage``: table_name, input_file_name).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators import incremental, resumes
from docfold.operators.parallel import spread
from docfold.plans.signup_files import signup_file_rejects
from docfold.schemas import RESUME_TABLE_SCHEMAS
from docfold.sinks.once import is_stored, store_once
from docfold.sinks.tables import append_by_name, ensure_table
from docfold.sources.files import json_files
from docfold.sources.tables import read_table
from docfold.streaming.loads import append_missing
from docfold.workspace import run_dir


def resume_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(json_files(read_table(spark, tables_dir, "resume_files")))


def lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fanout_lineage")


def _project(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    parsed = resumes.parse_resumes(resume_listing(spark, tables_dir), [table])
    return resumes.section_rows(parsed, table)


def project_personal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal_info of every readable résumé as personal-table rows."""
    return _project(spark, tables_dir, "personal")


def project_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location section as location-table rows."""
    return _project(spark, tables_dir, "location")


def project_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single education object as education-table rows."""
    return _project(spark, tables_dir, "education")


def project_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft and tech skills as one skills-table row holding two arrays."""
    return _project(spark, tables_dir, "skills")


def project_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single work object as works-table rows."""
    return _project(spark, tables_dir, "works")


def project_certificates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The certificates list as one certificates-table row."""
    return _project(spark, tables_dir, "certificates")


def project_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The projects list as one projects-table row with renamed fields."""
    return _project(spark, tables_dir, "projects")


def first_tech_skill_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First key and value, in document order, of every tech-skill object."""
    return resumes.first_tech_skill_entries(resume_listing(spark, tables_dir))


def load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed résumé and each of the seven tables: is the file already loaded?"""
    paths = resume_listing(spark, tables_dir).select("path")
    return incremental.load_status(paths, lineage(spark, tables_dir), resumes.TABLE_NAMES)


def create_resume_tables(spark: SparkSession, table_names: list[str] | None = None, prefix: str = "resume") -> dict[str, str]:
    """Create empty catalog tables for the given résumé tables; logical -> catalog name."""
    run = uuid.uuid4().hex[:12]
    out = {}
    for t in table_names or resumes.TABLE_NAMES:
        name = f"{prefix}_{t}_{run}"
        ensure_table(spark, name, RESUME_TABLE_SCHEMAS[t], location=run_dir(spark, f"table-{t}"))
        out[t] = name
    return out


def fanout_into(
    spark: SparkSession,
    listing: DataFrame,
    targets: dict[str, str],
    *,
    prior_ledger: DataFrame | None = None,
    report_dir: str | None = None,
    work: str | None = None,
) -> DataFrame:
    """Split new résumé files into the target tables; report every (file, table).

    ``targets`` maps table names (``resumes.TABLE_NAMES``) to catalog tables.
    The ledger is read from the targets themselves, plus ``prior_ledger`` when
    given.  Each table skips the files it already holds, so a restart after a
    partial load fills only the missing tables and a second run loads nothing.
    Files are parsed once for all tables, carrying the list of tables each
    still needs; the parsed sections and the outcome report, which is also
    the quarantine of rejected sections with their reasons, are stored in
    the run folder.  Returns (input_file_name, table_name, outcome, reason)
    with outcome 'already', 'loaded' or 'rejected'.  The report goes to
    ``report_dir`` when given, else to the run folder.

    A run that was stopped is taken up again when it gets the same ``work``
    folder: which tables each file needs was stored before the first append, so
    the outcomes are those of an uninterrupted run, and each table gets the rows
    it lacks.
    """
    tables = list(targets)
    ledger = incremental.table_ledger(spark, targets)
    if prior_ledger is not None:
        ledger = ledger.unionByName(prior_ledger.select("table_name", "input_file_name"))
    files = spread(json_files(listing))
    status = incremental.load_status(files.select("path"), ledger, tables)
    work = work or run_dir(spark, "fanout")
    resumed = is_stored(spark, f"{work}/status")
    status = store_once(status, f"{work}/status")
    # The tables each file still needs (at most seven) travel with the file.
    needed = (
        status.where(~F.col("loaded"))
        .groupBy(F.col("input_file_name").alias("path"))
        .agg(F.collect_set("table_name").alias("needed"))
    )
    todo = files.join(needed, "path")
    parsed = store_once(resumes.parse_resumes(todo, tables, carry=["needed"]), f"{work}/parsed")

    for table, name in targets.items():
        wanted = parsed.where(F.array_contains("needed", F.lit(table)))
        (append_missing if resumed else append_by_name)(resumes.section_rows(wanted, table), name)

    checked = resumes.section_reasons(parsed, tables, carry=["needed"]).where(
        F.array_contains("needed", F.col("table_name"))
    )
    done = status.where(F.col("loaded")).select(
        "input_file_name", "table_name", F.lit("already").alias("outcome"), F.lit(None).cast("string").alias("reason")
    )
    fresh = checked.select(
        F.col("path").alias("input_file_name"),
        "table_name",
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason",
    )
    return store_once(done.unionByName(fresh), report_dir or f"{work}/outcomes")


def fanout_resume_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan new résumé files out to the seven tables; outcome per (file, table)."""
    targets = create_resume_tables(spark)
    out = fanout_into(spark, resume_listing(spark, tables_dir), targets,
                      prior_ledger=lineage(spark, tables_dir))
    return out.select("input_file_name", "table_name", "outcome")


def resume_section_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output of the fan-out: each rejected (file, table) with its first reason."""
    targets = create_resume_tables(spark)
    out = fanout_into(spark, resume_listing(spark, tables_dir), targets,
                      prior_ledger=lineage(spark, tables_dir))
    return out.where(F.col("outcome") == "rejected").select("input_file_name", "table_name", "reason")


# Reference SQL (DuckDB dialect) stating the same result over the stored tables.
LOAD_STATUS_SQL = """
WITH pairs AS (
  SELECT path AS input_file_name,
         UNNEST(['personal', 'location', 'education', 'skills', 'works', 'certificates', 'projects']) AS table_name
  FROM resume_files
  WHERE suffix(regexp_extract(path, '[^/]*$'), '.json')
)
SELECT p.input_file_name, p.table_name,
       EXISTS (SELECT 1 FROM fanout_lineage AS l
               WHERE l.table_name = p.table_name AND l.input_file_name = p.input_file_name) AS loaded
FROM pairs AS p
"""


def load_resume_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-runnable batch load of résumé location sections into a location table.

    The location form of the incremental loader: files the location table
    already holds (its lineage) are skipped, valid location sections are
    appended and the rest are quarantined.  Returns the rows appended.
    """
    targets = create_resume_tables(spark, ["location"], prefix="locations")
    prior = lineage(spark, tables_dir).where(F.col("table_name") == "location")
    fanout_into(spark, resume_listing(spark, tables_dir), targets, prior_ledger=prior)
    return spark.table(targets["location"])


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many new inputs each load quarantines, per target table and reason.

    Covers the seven résumé tables (sections rejected by the fan-out) and the
    sign-up table (new files the batch load could not load).
    """
    sections = resume_section_rejects(spark, tables_dir).select("table_name", "reason")
    signup = signup_file_rejects(spark, tables_dir).select(F.lit("usernew").alias("table_name"), "reason")
    both = sections.unionByName(signup)
    return both.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("inputs"))
