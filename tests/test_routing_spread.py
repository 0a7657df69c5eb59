"""Sign-ups that arrive in one file are checked by several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from docfold.sources.topic import TOPIC_SCHEMA
from docfold.streaming import routing
from docfold.workspace import run_dir


def test_one_large_file_is_checked_by_several_tasks(spark):
    topic, work = run_dir(spark, "one-file"), run_dir(spark, "one-file-routing")
    made = {"value": F.lit(b"no json"), "topic": F.lit("base"), "partition": F.lit(0), "offset": F.col("id"),
            "timestamp": F.current_timestamp()}  # messages made up for the test
    spark.range(400).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA]).coalesce(
        1
    ).write.parquet(topic)
    routing.run_routing(spark.readStream.schema(TOPIC_SCHEMA).parquet(topic), run_dir(spark, "one-file-out"), work)
    rejects = routing.quarantined(spark, work)
    assert sorted((r.offset, r.reason) for r in rejects.collect()) == [(n, "malformed_json") for n in range(400)]
    per_task = [r["count"] for r in rejects.groupBy(F.input_file_name()).count().collect()]  # each task writes one file
    assert len(per_task) == spark.sparkContext.defaultParallelism and max(per_task) < 200
