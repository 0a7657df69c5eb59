"""Jobs over people bundles: visit every person, export one text file per person, at once or in daily runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators import people
from docfold.operators.parallel import spread
from docfold.sinks.files import write_keyed_files
from docfold.sinks.once import is_stored, store_once
from docfold.sources.tables import read_table
from docfold.workspace import run_dir


def bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "people_bundles"))


def explode_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person of each list in each readable bundle file."""
    entries = people.with_person_name(people.people_entries(bundles(spark, tables_dir)))
    return entries.select("input_file_name", "list_key", "pos", "name", F.to_json("person").alias("person"))


def _export(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    work = run_dir(spark, "people-export")
    people.exportable(people.people_entries(bundles(spark, tables_dir))).write.parquet(f"{work}/entries")
    candidates = spark.read.parquet(f"{work}/entries")
    winners = people.first_per_path(candidates)
    winners.write.parquet(f"{work}/winners")
    winners = spark.read.parquet(f"{work}/winners")
    written = write_keyed_files(winners, run_dir(spark, "user-context-text"), create_only=True)
    # Conflicts: later entries for a path, plus winners whose file already existed.
    later = people.later_entries(candidates, winners)
    existed = winners.join(written.where(F.col("status") == "exists").select("path"), "path", "left_semi")
    report = later.select("path", "input_file_name", "list_key", "pos").unionByName(
        existed.select("path", "input_file_name", "list_key", "pos")
    )
    report.write.parquet(f"{work}/conflicts")
    return winners, spark.read.parquet(f"{work}/conflicts")


def export_people_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each person's Personal_info as JSON to a per-person file; the first entry wins."""
    winners, _ = _export(spark, tables_dir)
    return winners.select("path", "content", "input_file_name")


def people_text_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries refused because the file for their name had already been written."""
    _, conflicts = _export(spark, tables_dir)
    return conflicts.select("path", "input_file_name", "list_key", "pos")


LEDGER = "path string, content string, input_file_name string, refused long, written_on date"


def export_run(entries: DataFrame, folder: str, ledger: str, day: str) -> None:
    """Export one day's ``entries`` (from ``people.exportable``) into ``folder``, which earlier runs have filled.

    Only paths that no earlier run of ``ledger`` wrote get a file.  The ledger
    keeps what this run wrote and how many entries it refused for each path.
    A run that was stopped can be started again; one that ended does nothing.
    """
    spark, done = entries.sparkSession, f"{ledger}/written_on={day}"
    if is_stored(spark, done):
        return
    # The joins are merge joins: otherwise every run sends paths and texts through the driver to all tasks.
    # A row has content where its run wrote the file.  What a stopped attempt left of this day doesn't count.
    store_once(entries.limit(0).select("path", "content", "input_file_name", F.lit(0).cast("long").alias("refused")),
               f"{ledger}/written_on=0001-01-01")
    earlier = spark.read.schema(LEDGER).parquet(ledger).where(
        F.col("content").isNotNull() & (F.col("written_on") != F.lit(day).cast("date")))
    counts = entries.groupBy("path").agg(F.count("*").alias("entries"))
    firsts = people.first_per_path(entries).join(earlier.select("path").hint("merge"), "path", "left_anti")
    status = write_keyed_files(firsts, folder, create_only=True).where("status != 'exists'").select("path")
    wrote = firsts.join(status.hint("merge"), "path", "left_semi").select("path", "content", "input_file_name")
    rows = counts.join(wrote.hint("merge"), "path", "left").select(
        "path", "content", "input_file_name", (F.col("entries") - F.col("content").isNotNull().cast("long")).alias("refused"))
    store_once(rows, done)


def daily_people_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export people's texts in one run for each UTC date of the bundles, all into one folder.

    The first entry for a path writes its file, which no later run touches.
    Returns, for each path, what was written when, and how many entries of all
    runs were refused.
    """
    work, folder = run_dir(spark, "daily-people-export"), run_dir(spark, "daily-user-context-text")
    listing = bundles(spark, tables_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("modificationTime") / 86400).cast("int"))
    dates = listing.select(F.col("path").alias("input_file_name"), day.alias("day"))
    entries = people.exportable(people.people_entries(listing)).join(dates.hint("merge"), "input_file_name")
    entries.write.partitionBy("day").parquet(f"{work}/entries")
    stored = spark.read.parquet(f"{work}/entries")
    for row in stored.select(F.col("day").cast("string")).distinct().orderBy("day").collect():
        export_run(stored.where(F.col("day") == F.lit(row.day).cast("date")), folder, f"{work}/ledger", row.day)
    written = F.when(F.col("content").isNotNull(), F.struct("content", "input_file_name", "written_on"))
    found = spark.read.schema(LEDGER).parquet(f"{work}/ledger").groupBy("path").agg(
        F.max(written).alias("w"), F.sum("refused").alias("refused"))
    return found.select("path", "w.content", "w.input_file_name", "w.written_on", "refused")
