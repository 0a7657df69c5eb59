"""Weighted word counts and running totals over an ordered stream of tuples.

A tuple is (seq, word): ``seq`` orders the stream and identifies a tuple, so
replayed copies (same seq) count once.  Tuples with a null word are ticks and
carry no weight.  The word ``dog`` weighs ten and every other word one;
words are compared exactly (no trimming or case folding).

Running sums use a two-level prefix sum so that no window ever holds a whole
word (or the whole stream) in one task: the rows are cut into buckets by their
place in the stream, each (word, bucket) is summed locally with a window, the
per-bucket totals (a small table) get their own prefix sum, and the offsets are
joined back.  Buckets hold equally many rows however the places are spread, so
a word with a third of all tuples is shared by as many tasks as there are
buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.workspace import run_dir

HEAVY_WORD = "dog"
HEAVY_WEIGHT = 10


def word_weight(word: Column, heavy_word: str = HEAVY_WORD, heavy_weight: int = HEAVY_WEIGHT) -> Column:
    """10 for exactly 'dog', 1 for any other word, null for a tick (null word)."""
    return F.when(word.isNull(), F.lit(None)).when(word == heavy_word, F.lit(heavy_weight)).otherwise(F.lit(1)).cast("long")


def distinct_tuples(words: DataFrame) -> DataFrame:
    """(seq, word) once per seq; replayed copies of a tuple are whole-row copies."""
    return words.select("seq", "word").distinct()


def weighted_tuples(words: DataFrame) -> DataFrame:
    """(seq, word, weight) for every distinct non-tick tuple."""
    df = distinct_tuples(words).where(F.col("word").isNotNull())
    return df.withColumn("weight", word_weight(F.col("word")))


def weighted_counts(tuples: DataFrame) -> DataFrame:
    """(word, count): total weight per word; partial sums run before the shuffle."""
    return tuples.groupBy("word").agg(F.sum("weight").cast("long").alias("count"))


def add_offsets(rows: DataFrame, totals: DataFrame, order_col: str, value_col: str, by: list[str], out_col: str) -> DataFrame:
    """Running sums of rows whose ``bucket`` rises with ``order_col``.

    ``totals`` holds the sum (``total``) of each ``by`` and ``bucket``; a row's
    result is the total of all buckets before its own plus the sum within it.
    """
    within = Window.partitionBy(*by, "bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset_before"))
    local = rows.withColumn("sum_within", F.sum(value_col).over(within)).join(offsets, [*by, "bucket"])
    return local.withColumn(out_col, (F.col("sum_within") + F.col("offset_before")).cast("long")).drop("bucket", "sum_within", "offset_before")


def running_sum(df: DataFrame, order_col: str, value_col: str, by: list[str] | None = None, *,
                out_col: str = "running", rows_per_bucket: int = 1_000_000, materialize: bool = True) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows with the same ``by``
    values and ``order_col`` not greater than this row's (``order_col`` unique).

    The input is stored before it is cut into ranges of equally many rows, so
    that it is computed once; pass ``materialize=False`` when it is cheap to
    compute.  The ranges are stored too, so that they stay the same when a task
    runs again.
    """
    spark, by = df.sparkSession, by or []
    work = run_dir(spark, "running-sum")
    if materialize:
        df.write.parquet(f"{work}/input")
        df = spark.read.parquet(f"{work}/input")
    buckets = max(spark.sparkContext.defaultParallelism, -(-df.count() // rows_per_bucket))
    ranges = df.repartitionByRange(buckets, order_col).withColumn("bucket", F.spark_partition_id())
    ranges.write.parquet(f"{work}/ranges")
    ranges = spark.read.parquet(f"{work}/ranges")
    totals = ranges.groupBy(*by, "bucket").agg(F.sum(value_col).alias("total"))
    return add_offsets(ranges, totals, order_col, value_col, by, out_col)


def running_word_counts(tuples: DataFrame) -> DataFrame:
    """(seq, word, count): the word's weighted count up to and including seq."""
    out = running_sum(tuples, "seq", "weight", ["word"], out_col="count")
    return out.select("seq", "word", "count")


def total_milestones(tuples: DataFrame, every: int = 1000) -> DataFrame:
    """(seq, total) where the running total of all weights is a positive multiple of ``every``."""
    return milestones(running_sum(tuples, "seq", "weight", out_col="total"), every)


def milestones(totals: DataFrame, every: int) -> DataFrame:
    """(seq, total) of the rows whose ``total`` is a positive multiple of ``every``."""
    hit = (F.col("total") > 0) & (F.pmod(F.col("total"), F.lit(every)) == 0)
    return totals.where(hit).select("seq", "total")


def dense_positions(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``position``: the 0-based rank of ``order_col`` (unique) in ascending order."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    return running_sum(ones, order_col, "_one", out_col="position").withColumn(
        "position", F.col("position") - 1
    ).drop("_one")


def cycle_words(positions: DataFrame, words: list[str]) -> Column:
    """The word for each position of a fixed repeating cycle."""
    cycle = F.array(*[F.lit(w) for w in words])
    return F.element_at(cycle, (F.pmod(F.col("position"), F.lit(len(words))) + 1).cast("int"))


def heavy_hitters(counts: DataFrame, phi: float) -> DataFrame:
    """Words whose count is at least ``phi`` times the total of all counts.

    The counts are exact (a distributed group-by with map-side partial sums),
    so the reported counts have zero error.  Only the total, one number, comes
    back to the driver to form the threshold.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(phi * total)).select("word", F.col("count").alias("approx_count"))
