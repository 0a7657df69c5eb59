"""From raw documents to packed training windows, in four stages.

Each stage takes (spark, documents, folder of tables) and returns the documents
it keeps, with all their columns; the last returns the packed pieces.  ``run``
stores what each stage returns and reads it again for the next one, so a lost
executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold.llm import exact_dedup, jobs, near_dedup, packing, toxicity
from docfold.llm.scratch import Scratch


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: runs of five words, 80 % alike."""
    return near_dedup.drop_near_duplicates(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into windows of 2048 ids."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents of ``folder``."""
    docs, scratch = jobs.table(spark, folder, "documents"), Scratch(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, folder))
    return docs
