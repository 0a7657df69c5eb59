"""Reject junk texts by how a tokenizer's vocabulary takes them.

A public vocabulary cuts ordinary prose of a language into tokens of a steady
length and variety.  Shouting, mark-up remains and tables fall into shorter
tokens, unknown scripts into single bytes, and repeated phrases use few tokens
over and over.  Texts are compared with the other texts of their language, so
the bands follow the corpus and no language needs numbers of its own.

Plain word counts reject the clearest cases before: texts of under ``WORDS``
words and those that mostly repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .scratch import Scratch

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Fewest words of a text, and most of them (in percent) in repeated runs of three.
WORDS, REPEATED = 50, 50
#: How far characters per token and the share of byte tokens may lie from the language's median,
#: in median deviations, and the least deviation that counts.  Both are means over tokens,
#: so deviations shrink with the square root of their number.
LENGTH_BAND, LEAST_LENGTH = 6.0, 0.8
BYTE_BAND, LEAST_BYTE = 8.0, 0.05
#: How many bits token entropy may lie below or above that of texts of the same language and like length.
ENTROPY_BAND = -0.5, 1.5
#: Most bands that are sent to every task; more of them are joined by shuffling.
SENT = 100_000
#: Characters of text measured together.
TOGETHER = 1_000_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
MEASURES = ["chars_per_token", "byte_share", "entropy"]


def repeated_words(words: np.ndarray) -> int:
    """How many of a text's words (as numbers) lie in a run of three that the text has more than once."""
    if len(words) < 4:
        return 0
    size = int(words.max()) + 1
    pairs = np.unique(words[:-2] * size + words[1:-1], return_inverse=True)[1]
    _, run, times = np.unique(pairs * size + words[2:], return_inverse=True, return_counts=True)
    again, covered = times[run] > 1, np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def token_measures(ids: np.ndarray, is_byte: np.ndarray) -> tuple[float, float]:
    """The share of single-byte tokens, and the entropy of the tokens in bits."""
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return float(is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


def measure_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Measure every text of ``docs`` with the SentencePiece ``model`` (the content of its file).

    Returns one row per input row: the id column, ``lang``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one), ``n_repeat_words`` (words in repeated runs of three), ``n_tokens``,
    ``chars_per_token``, ``byte_share`` and ``entropy``.

    A null or empty text counts 0 and has null measures.  Null and repeated ids
    stay as they are; a null language counts as an empty one.  Other columns
    are ignored.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("lang", T.StringType()),
        *(T.StructField(name, T.LongType()) for name in COUNTS), *(T.StructField(name, T.DoubleType()) for name in MEASURES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        tokenizer = SentencePieceProcessor(model_proto=shared.value)
        is_byte = np.array([tokenizer.IsByte(i) for i in range(tokenizer.GetPieceSize())])

        def measure(column: pa.Array) -> Iterator[tuple]:
            texts, words = column.to_pylist(), pc.ascii_split_whitespace(column)
            flat = words.flatten()
            length = pc.utf8_length(flat).to_numpy()
            code = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
            end = np.cumsum(words.value_lengths().to_numpy())
            for text, ids, start, stop in zip(texts, tokenizer.encode(texts, num_threads=1), [0, *end.tolist()], end.tolist()):
                is_word = length[start:stop] > 0  # white space at either end leaves an empty word there
                measures = (len(text) / len(ids), *token_measures(np.array(ids), is_byte)) if ids else (None, None, None)
                yield (int(is_word.sum()), int(length[start:stop].sum()), sum(map(text.count, SYMBOLS)), repeated_lines(text),
                       repeated_words(code[start:stop][is_word]), len(ids), *measures)

        for batch in batches:
            texts = batch.column(2).fill_null("")
            part = np.cumsum(pc.utf8_length(texts).to_numpy().astype(np.int64)) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    measured = zip(*measure(texts.slice(start, end - start)))
                    columns = [pa.array(c, t) for c, t in zip(measured, [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES))]
                    yield pa.RecordBatch.from_arrays([*(c.slice(start, end - start) for c in batch.columns[:2]), *columns], schema.names)

    return docs.select(F.col(id_col), F.coalesce(lang_col, F.lit("")).alias("lang"), F.col(text_col)).mapInArrow(run, schema)


def with_bands(rows: DataFrame, bands: DataFrame, keys: list[str], scratch: Scratch) -> DataFrame:
    """Join the few ``bands`` to all rows of their language, which may hold most texts of a table."""
    bands = scratch.store(bands)
    return rows.join(F.broadcast(bands) if bands.count() <= SENT else bands, keys)


def judge_texts(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to each row of ``measured``, a result of ``measure_texts``.

    A text fails the base rules if it has too few words or mostly repeats
    itself.  It is kept if it passes them and each of its three measures lies
    in the band of its language.  The bands come from medians over all texts,
    so they hold as long as most texts of a language are sound; a language's
    only text sets its own.  Repeated rows are judged alike.
    """
    scratch = Scratch(measured.sparkSession, "text-measures")
    stored = scratch.store(measured)
    size = F.floor(F.log2("n_tokens"))
    rows = stored.withColumn("size", F.coalesce(size, F.lit(-1)))

    def median(column: Column | str) -> Column:
        return F.percentile_approx(column, 0.5, 1000)

    middle = rows.groupBy("lang").agg(median("chars_per_token").alias("length"), median("byte_share").alias("byte"))
    far_length = F.abs(F.col("chars_per_token") - F.col("length")) * F.sqrt("n_tokens")
    far_byte = (F.col("byte_share") - F.col("byte")) * F.sqrt("n_tokens")
    far = with_bands(rows, middle, ["lang"], scratch).groupBy("lang").agg(
        F.first("length").alias("length"), F.first("byte").alias("byte"),
        F.greatest(median(far_length), F.lit(LEAST_LENGTH)).alias("length_unit"),
        F.greatest(median(F.abs(far_byte)), F.lit(LEAST_BYTE)).alias("byte_unit"))
    variety = rows.groupBy("lang", "size").agg(median("entropy").alias("usual"))
    failed = (F.col("n_words") < WORDS) | (100 * F.col("n_repeat_words") > REPEATED * F.col("n_words"))
    usual = (far_length <= LENGTH_BAND * F.col("length_unit")) & (far_byte <= BYTE_BAND * F.col("byte_unit")) & (
        F.col("entropy") - F.col("usual")).between(*ENTROPY_BAND)
    judged = with_bands(with_bands(rows, far, ["lang"], scratch), variety, ["lang", "size"], scratch)
    return judged.select(
        *(F.col(name) for name in measured.columns), failed.alias("base_failed"), F.coalesce(~failed & usual, F.lit(False)).alias("kept"))
