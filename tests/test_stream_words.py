"""Streaming word counts do not depend on the order in which tuples arrive, and carry their totals."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from docfold.plans import streams
from docfold.streaming import word_count
from docfold.streaming.log import append_new, read_log
from docfold.workspace import run_dir
from tests import brute


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_of_shuffled_batches_equal_batch_counts(spark, sf_tiny, seed):
    rows = [(r["seq"], r["word"]) for r in brute.table(sf_tiny, "word_stream")]
    random.Random(seed).shuffle(rows)
    watched, work = run_dir(spark, "late-tuples"), run_dir(spark, "late-tuples-work")
    for start in range(3):
        part = spark.createDataFrame(rows[start::3], "seq long, word string").coalesce(1)
        part.write.mode("append").parquet(watched)
        # Each run resumes from the checkpoint of the one before.
        stream = spark.readStream.schema(part.schema).option("maxFilesPerTrigger", 1).parquet(watched)
        counts = streams.stream_word_count(spark, stream, work)
    assert {r.seq: (r.word, r["count"]) for r in counts.collect()} == brute.running_counts(sf_tiny)
    stream = spark.readStream.schema("seq long, word string").parquet(watched)
    totals = streams.stream_total_milestones(spark, stream, run_dir(spark, "late-milestones"))
    assert {r.seq: r.total for r in totals.collect()} == brute.milestones(sf_tiny)


def test_a_batch_reads_only_the_buckets_it_changes(spark):
    watched, work = run_dir(spark, "bucket-tuples"), run_dir(spark, "bucket-totals")

    def arrive(rows):
        spark.createDataFrame(rows, "seq long, word string").coalesce(1).write.mode("append").parquet(watched)
        stream = spark.readStream.schema("seq long, word string").parquet(watched)
        word_count.start_word_totals(stream, f"{work}/out", f"{work}/checkpoint", width=10).awaitTermination()
        totals = word_count.read_totals(spark, f"{work}/out", ["word"]).collect()
        return {r.word: r.total for r in totals}

    assert arrive([(1, "dog"), (2, "cat"), (15, "dog"), (25, "cat"), (25, "cat"), (26, None)]) == {"dog": 20, "cat": 2}
    # The other buckets are spoiled on purpose: reading them would fail.
    for bucket in (0, 2):
        spark.range(1).selectExpr("'x' AS seq").write.mode("overwrite").parquet(f"{work}/out/tuples/batch_id=0/bucket={bucket}")
    assert arrive([(15, "dog"), (12, "dog"), (11, ""), (31, "cat")]) == {"dog": 30, "cat": 3, "": 1}


def test_a_batch_that_runs_again_changes_nothing(spark):
    folder, schema = run_dir(spark, "log"), "seq long, bucket long"
    rows = [[(1, 0), (1, 0), (11, 1)], [(1, 0), (2, 0), (12, 1)]]
    for batch_id in (0, 1, 1):
        append_new(spark.createDataFrame(rows[batch_id], schema), folder, batch_id, schema, "bucket", ["seq"])
    assert sorted(r.seq for r in read_log(spark, folder, schema).collect()) == [1, 2, 11, 12]


def test_a_batch_leaves_one_file_per_bucket(spark):
    rows, folder = spark.range(8000).withColumn("bucket", F.col("id") % 40), run_dir(spark, "log")
    for batch_id in (0, 1):
        append_new(rows.where(F.col("id") < 4000 * (batch_id + 1)), folder, batch_id, "id long, bucket long", "bucket", ["id"])
    log = read_log(spark, folder, "id long, bucket long")
    assert sorted(r.id for r in log.collect()) == list(range(8000))
    assert len(log.inputFiles()) == 2 * 40
