"""The package's operators applied to a folder of tables, one function per job.

Each takes (spark, folder) and returns a DataFrame with one row per document,
page or piece; texts are reported by digests so that results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    chat_format, cross_align, exact_dedup, fertility, html_extract, lattice_lm, near_dedup, packing, piece_codec, toxicity, url_filter)

#: Host, start of the path and verdict; the longest fitting rule decides.
URL_RULES = [
    ("net", "", "block"),
    ("example.net", "en/", "allow"),
    ("example.com", "de/", "block"),
    ("org", "fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A file of the tokenizer folder that ``TOKENIZER_DIR`` names; its content travels with the job."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of three-word runs are at least 85 % alike."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=3, threshold=0.85)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the formatted texts."""
    rows = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.formatted(F.col("segments")).alias("text"), chat_format.learned(F.col("segments")).alias("learned"))
    said = chat_format.read_turns(F.col("text"))
    whole = F.array_join(F.transform("said", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return rows.withColumn("said", said).select(
        "conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by ``URL_RULES`` and its aliases."""
    return url_filter.judge_pages(table(spark, folder, "pages"), URL_RULES)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, the one with the largest id."""
    return exact_dedup.mark_copies(table(spark, folder, "documents"), keep="largest")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training windows of 2048 ids."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode(), window=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's subword ids and of the text they decode to."""
    rows = piece_codec.encode_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), decoded=True)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = html_extract.extract_text(table(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """A model of the tables' labels that has not seen a third of them."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id"), 3, 1))
    return toxicity.train(table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model that has not seen a third of the labels."""
    scored = toxicity.score_toxicity(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id"), 3, 1), F.lit(False)).alias("held_out"), "score", "predicted")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is, by a model that has not seen a seventh of them."""
    held = held_out(F.col("doc_id"), 7, 2)
    scored = lattice_lm.score_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), ~held)
    return scored.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), *scored.columns[1:])


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how well the tokens they end together translate each other."""
    pieces = tokenizer_file("piece_bpe_32k.model")
    aligned = cross_align.align_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), "links", digest.alias("groups_sha256"))
    return cross_align.rate_links(rows, len(cross_align.PieceLevel(pieces).bytes))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are sound prose by word counts and by how a tokenizer takes them."""
    measured = fertility.measure_texts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return fertility.judge_texts(measured)
