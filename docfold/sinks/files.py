"""Write one file per row at an exact, data-derived path.

Spark's file writers choose their own file names (``part-...``), so exact
names such as ``/user_data/Ann/0042ann.json`` are written by the executors
themselves: the rows are spread over tasks and each task writes its files
through ``mapInArrow``.  Every path must be unique in the input (reduce to one
row per path first), so no two tasks ever touch the same file.

Two modes:

* replace (default): write to a temporary name in a hidden folder, then rename over the
  target, so readers never see a half-written file and a retried task simply
  writes the same bytes again;
* create-only: an existing file is never touched.  Its row is reported as
  ``exists`` unless the file already holds exactly the bytes to be written,
  which is what a retried task finds after its first attempt was lost; that
  counts as ``written``, so retries never invent conflicts.  On a local or
  mounted file system the file is filled under a temporary name and then
  linked into place, so it appears whole or not at all.

An error of the file system fails the task, so Spark tries again and a
streaming batch is not committed without its files.  Only paths that can never
be files are set aside: their rows are stored in a table with the reason.

The per-file outcome is stored as a small Parquet table under the run folder
and returned, so callers can inspect it without writing anything twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.workspace import local_path, run_dir

STATUS_SCHEMA = "path string, status string"


def _local_writer(base: str, create_only: bool):
    # Everything the executors run is defined inside this closure so that it is
    # shipped by value and the package need not be installed on the workers.
    def write(batches):
        import os
        import posixpath
        import shutil
        import tempfile

        import pyarrow as pa

        def _safe_relative(rel):
            return bool(rel) and rel.startswith("/") and posixpath.normpath(rel) == rel

        made: set[str] = set()
        os.makedirs(base, exist_ok=True)
        # Files are filled in a folder of this task's own. Tasks that write to one folder wait for each
        # other at every change to it, so that folder sees one change per file and not three.
        own = tempfile.mkdtemp(prefix=".", suffix=".tmp", dir=base)
        tmp, folder = os.path.join(own, "file"), os.path.join(own, "folder")

        def _in_new_folder(target, data):
            """Write a file whose folder is missing: the folder is filled here, then moved into place."""
            parent, name = os.path.split(target)
            above = os.path.dirname(parent)
            if above not in made:
                os.makedirs(above, exist_ok=True)
                made.add(above)
            os.mkdir(folder)
            with open(os.path.join(folder, name), "wb") as out:
                out.write(data)
            try:
                os.replace(folder, parent)
                return True
            except OSError:  # another task has made the folder in the meantime
                shutil.rmtree(folder)
                return False

        try:
            for batch in batches:
                paths = batch.column(0).to_pylist()
                contents = batch.column(1).to_pylist()
                status = []
                for rel, content in zip(paths, contents):
                    if not _safe_relative(rel):
                        status.append("refused")
                        continue
                    data = content.encode("utf-8") if isinstance(content, str) else (content or b"")
                    target = base + rel
                    parent = os.path.dirname(target)
                    if parent not in made:
                        # Making a folder in a shared one holds up the other tasks for longer than moving it there.
                        if not os.path.exists(parent) and _in_new_folder(target, data):
                            made.add(parent)
                            status.append("written")
                            continue
                        os.makedirs(parent, exist_ok=True)
                        made.add(parent)
                    with open(tmp, "wb") as out:
                        out.write(data)
                    if not create_only:
                        os.replace(tmp, target)
                        status.append("written")
                        continue
                    try:
                        os.link(tmp, target)  # the whole file appears at once, or not at all
                        status.append("written")
                    except FileExistsError:
                        # Same bytes: this task's own earlier attempt wrote it.
                        with open(target, "rb") as existing:
                            status.append("written" if existing.read() == data else "exists")
                    finally:
                        os.remove(tmp)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths, pa.string()), pa.array(status, pa.string())], names=["path", "status"]
                )
        finally:
            shutil.rmtree(own)

    return write


def _remote_writer(root_uri: str, create_only: bool):
    def write(batches):
        import posixpath
        import uuid

        import pyarrow as pa
        import pyarrow.fs as pafs

        def _safe_relative(rel):
            return bool(rel) and rel.startswith("/") and posixpath.normpath(rel) == rel

        fs, base = pafs.FileSystem.from_uri(root_uri)
        base = base.rstrip("/")
        made: set[str] = set()
        for batch in batches:
            paths = batch.column(0).to_pylist()
            contents = batch.column(1).to_pylist()
            status = []
            for rel, content in zip(paths, contents):
                if not _safe_relative(rel):
                    status.append("refused")
                    continue
                data = content.encode("utf-8") if isinstance(content, str) else (content or b"")
                target = base + rel
                parent = posixpath.dirname(target)
                if parent not in made:
                    fs.create_dir(parent, recursive=True)
                    made.add(parent)
                if create_only and fs.get_file_info(target).type != pafs.FileType.NotFound:
                    with fs.open_input_stream(target) as existing:
                        same = existing.read() == data
                    status.append("written" if same else "exists")
                    continue
                tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(tmp) as out:
                    out.write(data)
                fs.move(tmp, target)
                status.append("written")
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(status, pa.string())], names=["path", "status"]
            )

    return write


def unwritable_reason(path: Column) -> Column:
    """Why ``path`` can never be a file (null if it can): a part of over 255 bytes, or a zero character."""
    return F.when(F.contains(path, F.lit("\0")), F.lit("zero character")).when(
        F.exists(F.split(path, "/"), lambda part: F.octet_length(part) > 255), F.lit("name too long")
    )


def write_keyed_files(
    rows: DataFrame,
    root: str,
    *,
    path_col: str = "path",
    content_col: str = "content",
    create_only: bool = False,
    unwritable: str | None = None,
) -> DataFrame:
    """Write ``content`` to ``root + path`` for every row; return (path, status).

    ``path`` is relative to ``root`` and starts with '/'.  Rows whose path can
    never be a file go to the Parquet table ``unwritable`` (path, content,
    reason), by default in a folder of this run, and have the status
    ``refused: <reason>``.  Runs eagerly.
    """
    spark = rows.sparkSession
    local = local_path(root)
    writer = _local_writer(local.rstrip("/"), create_only) if local else _remote_writer(root, create_only)
    pairs = rows.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))
    pairs = pairs.withColumn("reason", unwritable_reason(F.col("path")))
    aside = unwritable or run_dir(spark, "unwritable-files")
    pairs.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(aside)
    statuses = pairs.where(F.col("reason").isNull()).select("path", "content").mapInArrow(writer, STATUS_SCHEMA)
    refused = spark.read.parquet(aside).select("path", F.concat(F.lit("refused: "), "reason").alias("status"))
    out = run_dir(spark, "file-writes")
    statuses.union(refused).write.parquet(out)
    return spark.read.parquet(out)
