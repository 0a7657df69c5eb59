"""Jobs over the sign-up landing folder and the sign-up table (``usernew``).

The folder is given as a file listing (``signup_files``: path,
modificationTime, length, content), the shape Spark's ``binaryFile`` source
produces, so hidden files and exact path strings are preserved.

Jobs that write take a fresh copy of the given ``usernew`` table as their
target: the table as it stands before the load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.operators import loads
from docfold.operators.filters import keep_where
from docfold.operators.loads import SIGNUP_TABLE_COLUMNS
from docfold.operators.parallel import spread
from docfold.schemas import SIGNUP_TABLE_SCHEMA
from docfold.sinks.tables import append_by_name, ensure_table
from docfold.sinks.topic import json_value, publish
from docfold.sources import files
from docfold.sources.tables import read_table
from docfold.workspace import run_dir


def signup_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "signup_files"))


def usernew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "usernew")


def signup_table(spark: SparkSession, tables_dir: str) -> str:
    """A new catalog table over the given sign-up table where it lies, for reading; its name."""
    name = f"usernew_{uuid.uuid4().hex[:12]}"
    ensure_table(spark, name, SIGNUP_TABLE_SCHEMA, location=f"{tables_dir}/usernew.parquet")
    return name


def signup_table_copy(spark: SparkSession, tables_dir: str) -> str:
    """A new catalog table holding the rows of the given sign-up table; its name."""
    name = f"usernew_{uuid.uuid4().hex[:12]}"
    location = run_dir(spark, "usernew")
    usernew(spark, tables_dir).select(*SIGNUP_TABLE_COLUMNS).write.parquet(location)
    ensure_table(spark, name, SIGNUP_TABLE_SCHEMA, location=location)
    return name


# --- reading the folder -------------------------------------------------------


def list_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON file of the folder at any depth, hidden names included."""
    return files.json_files(signup_listing(spark, tables_dir)).select("path")


def read_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON file read whole as one UTF-8 text (null when not valid UTF-8)."""
    return files.read_json_documents(signup_listing(spark, tables_dir))


def read_json_first_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the first line of each JSON file."""
    return files.read_json_first_lines(signup_listing(spark, tables_dir))


def tag_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every JSON file, tagged with the exact listing path and line number."""
    return files.tagged_lines(signup_listing(spark, tables_dir))


def project_signup_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable file's flat object projected onto the six sign-up columns, nulls kept."""
    docs = keep_where(loads.parse_documents(files.json_files(signup_listing(spark, tables_dir))), F.col("is_object"))
    return docs.select(*loads.flat_fields(F.col("doc"), F.col("text")), F.col("path").alias("input_file_name"))


def read_multiline_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pretty-printed files read whole: one row per root object or per object element."""
    docs = loads.element_documents(files.json_files(signup_listing(spark, tables_dir)))
    return docs.select(*loads.flat_fields(F.col("doc"), F.col("text"), nested_as="null"), F.col("path").alias("input_file_name"))


# --- incremental load ----------------------------------------------------------


def loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source files already loaded into the sign-up table."""
    return loads.loaded_files(usernew(spark, tables_dir))


def new_files_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed JSON files whose path is not yet in the sign-up table."""
    return loads.new_files_only(signup_listing(spark, tables_dir), usernew(spark, tables_dir)).select("path")


def load_signup_files_into(
    spark: SparkSession, listing: DataFrame, target: str, *, keep_incomplete: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load new sign-up files of ``listing`` into catalog table ``target``.

    Creates nothing but the rows: call ``ensure_table`` first.  The outcome of
    every new file is stored once in the run folder (this also quarantines the
    rejected files with their reason); the loadable rows are then appended by
    column name.  Returns (appended rows, rejected files).  Running it again
    over the same folder appends nothing.  ``keep_incomplete`` loads files
    with absent or null fields instead of rejecting them.
    """
    new = loads.new_files_only(listing, spark.table(target))
    outcome_dir = run_dir(spark, "signup-load")
    loads.load_outcomes(new, keep_incomplete=keep_incomplete).write.parquet(outcome_dir)
    outcomes = spark.read.parquet(outcome_dir)
    rows = loads.signup_rows(outcomes)
    append_by_name(rows, target)
    return rows, loads.signup_rejects(outcomes)


def load_signup_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-runnable batch load of new sign-up files; returns the rows it appended."""
    target = signup_table_copy(spark, tables_dir)
    rows, _ = load_signup_files_into(spark, signup_listing(spark, tables_dir), target)
    return rows


def signup_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New files the batch load could not load, with the first reason."""
    target = signup_table_copy(spark, tables_dir)
    _, rejects = load_signup_files_into(spark, signup_listing(spark, tables_dir), target)
    return rejects


def append_by_column_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append loadable rows given with lower-case names in reverse order, matched by name.

    Returns every row of the table after the append.
    """
    target = signup_table_copy(spark, tables_dir)
    listing = signup_listing(spark, tables_dir)
    new = loads.new_files_only(listing, spark.table(target))
    staged = run_dir(spark, "append-rows")
    loads.signup_rows(loads.load_outcomes(new)).write.parquet(staged)
    rows = spark.read.parquet(staged)
    renamed = rows.select(*[F.col(c).alias(c.lower()) for c in reversed(rows.columns)])
    append_by_name(renamed, target)
    return spark.table(target)


# --- refresh ---------------------------------------------------------------------


def file_signatures(rows: DataFrame, name: str) -> DataFrame:
    """Per file, a signature ``name`` of its rows that depends on how often each occurs but not on their order."""
    row = F.to_json(F.struct(*SIGNUP_TABLE_COLUMNS), {"ignoreNullFields": "false"})
    sums = [F.sum(F.xxhash64(F.lit(seed), row).cast("decimal(38,0)")) for seed in (1, 2)]
    return rows.groupBy("input_file_name").agg(F.struct(F.count("*"), *sums).alias(name))


def refresh_table(spark: SparkSession, listing: DataFrame, target: str) -> int:
    """Bring catalog table ``target`` in line with the files of ``listing``; returns how many files differed.

    A file that holds sign-ups now has exactly those rows afterwards, as often
    as the file has them.  Rows of other files, or of none, stay.  If nothing
    differs nothing is written, so a second run changes nothing.  Otherwise the
    new content is written beside the old and the table then points to it: a
    reader sees all of the old or all of the new, and a run that is stopped
    leaves the old.
    """
    work, table = run_dir(spark, "refresh"), spark.table(target)
    loads.current_rows(listing).write.parquet(f"{work}/current")
    current = spark.read.parquet(f"{work}/current")
    both = file_signatures(current, "now").join(file_signatures(table, "before"), "input_file_name", "left")
    both.where(~F.col("now").eqNullSafe(F.col("before"))).select("input_file_name").write.parquet(f"{work}/changed")
    changed = spark.read.parquet(f"{work}/changed")
    files = changed.count()
    if files:
        fresh = current.join(changed, "input_file_name", "left_semi").select(*SIGNUP_TABLE_COLUMNS)
        kept = table.join(changed, "input_file_name", "left_anti").select(*SIGNUP_TABLE_COLUMNS)
        kept.union(fresh).write.parquet(f"{work}/table")
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{work}/table'")
        spark.catalog.refreshTable(target)
    return files


def refresh_signup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sign-up table after edited files were replaced, new ones added and double loads removed."""
    target = signup_table(spark, tables_dir)
    refresh_table(spark, signup_listing(spark, tables_dir), target)
    return spark.table(target)


# --- the sign-up table ----------------------------------------------------------


def scan_target_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the sign-up table, read through the catalog by name."""
    return spark.table(signup_table(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no null in any of the seven columns, as loaders keep them."""
    return usernew(spark, tables_dir).select(*SIGNUP_TABLE_COLUMNS).na.drop(how="any")


def duplicate_usernew_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows present at least twice, with their number of copies (nulls compare equal)."""
    df = usernew(spark, tables_dir).groupBy(*SIGNUP_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return df.where(F.col("copies") >= 2)


def table_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered from 1.

    Sorted by input_file_name then the six fields, nulls first; strings
    compare by code point.  Spark runs the sort-and-limit as a per-task top-n
    followed by a merge of those small lists.
    """
    order = [F.col(c).asc_nulls_first() for c in ["input_file_name"] + SIGNUP_TABLE_COLUMNS[:-1]]
    top = usernew(spark, tables_dir).select(*SIGNUP_TABLE_COLUMNS).orderBy(*order).limit(n)
    numbered = top.withColumn("row_number", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row_number", *SIGNUP_TABLE_COLUMNS)


def publish_documents_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every sign-up table row as an unkeyed JSON message; return the published values."""
    rows = usernew(spark, tables_dir).select(*SIGNUP_TABLE_COLUMNS)
    values = rows.select(json_value(F.struct(*SIGNUP_TABLE_COLUMNS)).alias("value"))
    topic_dir = run_dir(spark, "topic")
    publish(values, "usernew", path=topic_dir)
    return spark.read.parquet(topic_dir).select(F.col("value").cast("string").alias("value"))


# Reference SQL (DuckDB dialect) stating the same results over the stored tables.
LIST_JSON_FILES_SQL = """
SELECT path FROM signup_files WHERE suffix(regexp_extract(path, '[^/]*$'), '.json')
"""

LOADED_FILES_SQL = """
SELECT DISTINCT input_file_name FROM usernew WHERE input_file_name IS NOT NULL
"""

NEW_FILES_ONLY_SQL = """
SELECT f.path FROM signup_files AS f
WHERE suffix(regexp_extract(f.path, '[^/]*$'), '.json')
  AND NOT EXISTS (SELECT 1 FROM usernew AS u WHERE u.input_file_name = f.path)
"""

SCAN_TARGET_TABLE_SQL = """
SELECT Name, Age, DOB, Email, Phone, signup_at, input_file_name FROM usernew
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT Name, Age, DOB, Email, Phone, signup_at, input_file_name FROM usernew
WHERE Name IS NOT NULL AND Age IS NOT NULL AND DOB IS NOT NULL AND Email IS NOT NULL
  AND Phone IS NOT NULL AND signup_at IS NOT NULL AND input_file_name IS NOT NULL
"""

DUPLICATE_USERNEW_ROWS_SQL = """
SELECT Name, Age, DOB, Email, Phone, signup_at, input_file_name, CAST(COUNT(*) AS BIGINT) AS copies
FROM usernew
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

TABLE_PREVIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY input_file_name NULLS FIRST, Name NULLS FIRST, Age NULLS FIRST,
                                DOB NULLS FIRST, Email NULLS FIRST, Phone NULLS FIRST, signup_at NULLS FIRST) AS INTEGER)
         AS row_number,
       Name, Age, DOB, Email, Phone, signup_at, input_file_name
FROM usernew
ORDER BY row_number
LIMIT 100
"""
