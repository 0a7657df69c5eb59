"""Jobs over the word stream: weighted counts, running counts and milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.draws import seeded_draw as seeded_draw_of
from docfold.operators import counting
from docfold.sources.tables import read_table

# The repeating word cycle of the demo word source.
CYCLE = ["dog", "cat", "zebra", "elephant"]


def word_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_stream")


def weighted_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total weight per word over the whole stream (dog weighs ten)."""
    return counting.weighted_counts(counting.weighted_tuples(word_stream(spark, tables_dir)))


def weighted_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all word weights."""
    tuples = counting.weighted_tuples(word_stream(spark, tables_dir))
    return tuples.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("total"))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tuple, that word's weighted count so far in seq order."""
    return counting.running_word_counts(counting.weighted_tuples(word_stream(spark, tables_dir)))


def total_milestones(spark: SparkSession, tables_dir: str, every: int = 1000) -> DataFrame:
    """Tuples at which the running total of all weights is a multiple of ``every``."""
    return counting.total_milestones(counting.weighted_tuples(word_stream(spark, tables_dir)), every)


def cycle_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dog, cat, zebra, elephant cycle laid over the stream's positions."""
    seqs = word_stream(spark, tables_dir).select("seq").distinct()
    pos = counting.dense_positions(seqs, "seq")
    return pos.select("seq", counting.cycle_words(pos, CYCLE).alias("word"))


def approx_word_frequencies(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """Words carrying at least ``phi`` of the total weight, with their counts."""
    counts = counting.weighted_counts(counting.weighted_tuples(word_stream(spark, tables_dir)))
    return counting.heavy_hitters(counts, phi)


def seeded_draw(
    spark: SparkSession, tables_dir: str, *, seed: int = 42, field: str = "Age", lo: int = 18, hi: int = 100
) -> DataFrame:
    """A repeatable uniform integer in [lo, hi] for every tuple id."""
    seqs = word_stream(spark, tables_dir).select("seq").distinct()
    return seqs.select("seq", seeded_draw_of(F.col("seq"), seed, field, lo, hi).alias("value"))


# Reference SQL (DuckDB dialect) stating the same results over the stored table.
WEIGHTED_WORD_COUNT_SQL = """
SELECT word, CAST(SUM(CASE WHEN word = 'dog' THEN 10 ELSE 1 END) AS BIGINT) AS count
FROM (SELECT DISTINCT seq, word FROM word_stream) AS t
WHERE word IS NOT NULL
GROUP BY word
"""

WEIGHTED_TOTAL_SQL = """
SELECT CAST(COALESCE(SUM(CASE WHEN word = 'dog' THEN 10 ELSE 1 END), 0) AS BIGINT) AS total
FROM (SELECT DISTINCT seq, word FROM word_stream) AS t
WHERE word IS NOT NULL
"""

RUNNING_WORD_COUNT_SQL = """
SELECT seq, word,
       CAST(SUM(CASE WHEN word = 'dog' THEN 10 ELSE 1 END)
            OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM (SELECT DISTINCT seq, word FROM word_stream) AS t
WHERE word IS NOT NULL
"""

TOTAL_MILESTONES_SQL = """
SELECT seq, total FROM (
  SELECT seq,
         CAST(SUM(CASE WHEN word = 'dog' THEN 10 ELSE 1 END)
              OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
  FROM (SELECT DISTINCT seq, word FROM word_stream) AS t
  WHERE word IS NOT NULL
) AS r
WHERE total > 0 AND total % 1000 = 0
"""

CYCLE_WORDS_SQL = """
SELECT seq, (['dog', 'cat', 'zebra', 'elephant'])[CAST((ROW_NUMBER() OVER (ORDER BY seq) - 1) % 4 AS INTEGER) + 1] AS word
FROM (SELECT DISTINCT seq FROM word_stream) AS t
"""

HEAVY_HITTERS_SQL = """
WITH c AS (
  SELECT word, CAST(SUM(CASE WHEN word = 'dog' THEN 10 ELSE 1 END) AS BIGINT) AS count
  FROM (SELECT DISTINCT seq, word FROM word_stream) AS t
  WHERE word IS NOT NULL
  GROUP BY word
)
SELECT word, count AS approx_count FROM c WHERE count >= 0.001 * (SELECT SUM(count) FROM c)
"""
