"""Where jobs put the files they write for themselves.

Jobs that write files, tables or streaming checkpoints place them under the
folder the cluster names in ``spark.checkpoint.dir``, a shared location every
executor can reach.  Each run takes its own sub-folder, so concurrent or
repeated runs never clash and nothing has to be cleaned up in place.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a local master with no folder configured, a private temporary folder
    is configured; on a cluster the setting is required because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="docfold-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/docfold/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """The plain local path of a ``file:`` URI or bare path, else None."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" not in uri and not uri.startswith("hdfs:"):
        return os.path.abspath(uri)
    return None
