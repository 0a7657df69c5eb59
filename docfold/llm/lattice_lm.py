"""Probability of documents under a subword lattice.

A word can be written with the pieces of an existing subword vocabulary in many
ways.  Its probability is the sum over all of them of the product of the piece
probabilities, which a forward recursion in log space adds up character by
character.  The vocabulary's own scores are where the piece probabilities
start; a few rounds of expectation maximisation over the word counts of the
training documents fit them to the corpus.

Words seen in training are pieces of their own: what absolute discounting takes
from their counts is what the lattice has to spend.  A document's probability
is the product over its words and one end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

SPACE = "▁"
#: Taken from each word's count for words and spellings not seen.
DISCOUNT = 0.7
#: Probability that the lattice gives to each character outside the vocabulary.
UNKNOWN = 1e-7
#: The commonest words are looked up where documents are read; all others are joined.
COMMON = 200_000
ROUNDS = 3
#: Positions (words times length) worked on at once.
CELLS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of ``texts`` with A-Z lower-cased, split at ASCII white space, and the text each belongs to."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat, owner = words.flatten(), pc.list_parent_indices(words)
    full = pc.not_equal(flat, "")
    return flat.filter(full), owner.filter(full).to_numpy()


class Lattice:
    """Pieces by the hash of their characters, with their log probabilities."""

    def __init__(self, pieces: list[str], weights: np.ndarray):
        keys = np.array([self.hash_of(np.array([list(map(ord, p))], np.uint64))[0] for p in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys, self.longest = keys[self.order], max(map(len, pieces))
        self.weights = np.append(weights, np.log(UNKNOWN))

    @staticmethod
    def hash_of(windows: np.ndarray) -> np.ndarray:
        mixed = np.full(len(windows), windows.shape[1], np.uint64)
        for column in windows.T:
            mixed = (mixed ^ column) * MIX
            mixed ^= mixed >> np.uint64(31)
        return mixed

    def find(self, windows: np.ndarray) -> np.ndarray:
        """The number of the piece that each window spells, -1 where none does; one unknown character is a piece."""
        keys = self.hash_of(windows)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], len(self.order) if windows.shape[1] == 1 else -1)

    def score(self, words: list[str], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word over all its spellings and, given ``counts``, how often each piece is expected."""
        total, expected = np.zeros(len(words)), np.zeros(len(self.weights))
        length = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(length, kind="stable")
        cuts = [0]
        while cuts[-1] < len(order):  # words of similar length, as many as fit
            least = cuts[-1] + max(1, int(CELLS // (4 * length[order[cuts[-1]]] + 1)))
            within = np.searchsorted(length[order], length[order[cuts[-1]]] * 1.3 + 1, "right")
            cuts.append(int(min(len(order), least, within)))
        for a, b in zip(cuts, cuts[1:]):
            part = order[a:b]
            size, width = length[part], int(length[part[-1]])
            text = "".join(SPACE + words[i] + "\0" * (width - size[k]) for k, i in enumerate(part.tolist()))
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(part), width).astype(np.uint64)
            arcs = []  # (end, length of piece, words that have it, piece)
            forward = np.full((width + 1, len(part)), -np.inf)
            forward[0] = 0
            for end in range(1, width + 1):
                live = int(np.searchsorted(size, end))  # shorter words are over
                for long in range(1, min(self.longest, end) + 1):
                    piece = self.find(points[live:, end - long:end])
                    has = np.flatnonzero(piece >= 0)
                    if len(has):
                        piece, has = piece[has], has + live
                        forward[end, has] = np.logaddexp(forward[end, has], forward[end - long, has] + self.weights[piece])
                        arcs.append((end, long, has, piece))
            total[part] = found = forward[size, np.arange(len(part))]
            if counts is None:
                continue
            backward = np.full((width + 1, len(part)), -np.inf)
            backward[size, np.arange(len(part))] = 0
            for end, long, has, piece in reversed(arcs):
                rest = backward[end, has] + self.weights[piece]
                share = np.exp(forward[end - long, has] + rest - found[has]) * counts[part][has]
                expected += np.bincount(piece, share, len(expected))
                backward[end - long, has] = np.logaddexp(backward[end - long, has], rest)
        return total, expected


def vocabulary(model: bytes) -> tuple[list[str], np.ndarray]:
    """The pieces of a SentencePiece model that can spell a word, and the log probabilities that its scores suggest.

    Byte-pair scores are ranks; the probability falls with the rank.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb2

    proto = pb2.ModelProto.FromString(model)
    kept = [p for p in proto.pieces if p.type == pb2.ModelProto.SentencePiece.NORMAL and SPACE not in p.piece[1:]]
    rank = np.argsort(np.argsort([-p.score for p in kept], kind="stable"), kind="stable")
    weights = -np.log(rank + 10.0)
    return [p.piece for p in kept], weights - np.log(np.exp(weights).sum())


def score_documents(docs: DataFrame, model: bytes, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` by a model that learns from the rows where ``trains`` holds.

    ``model`` is the content of a SentencePiece model file.  Returns one row
    per input row: the id column, ``n_tokens`` (words and one end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10
    probability by add-one word counts) and ``score`` (log10 probability over
    all segmentations).

    A null or empty text is only an end.  A null ``trains`` counts as false.
    Rows with null or repeated ids are scored on their own.  Other columns are
    ignored.  An empty table gives an empty result; without training rows all
    words are spelled with the vocabulary's own scores.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lattice-lm")
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, owner = split_words(batch.column(1))
            for side in (True, False):
                some = words.filter(pa.array(batch.column(0).to_numpy(zero_copy_only=False)[owner] == side))
                found = pc.value_counts(some)
                counts = found.field(1) if side else pa.array(np.zeros(len(found), np.int64))
                yield pa.RecordBatch.from_arrays([found.field(0), counts], ["word", "times"])

    words = scratch.store(docs.select("trains", "text").mapInArrow(count, "word string, times bigint").groupBy("word").agg(F.sum("times").alias("times")))
    ends = docs.where("trains").count()
    seen, distinct = words.where("times > 0").agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    tokens, distinct = seen + ends, distinct + (ends > 0)
    pieces, weights = vocabulary(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = Lattice(*shared.value), 0
        for batch in batches:
            total = total + lattice.score(batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(float))[1]
        if np.ndim(total):
            used = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "times"])

    for _ in range(ROUNDS if seen else 0):
        shared = spark.sparkContext.broadcast((pieces, weights))
        # Rare words tell more about spelling than common ones, so each distinct word counts with its root.
        rows = words.where("times > 0").select("word", F.sqrt("times").alias("times")).mapInArrow(expect, "piece bigint, times double")
        times = np.full(len(pieces), 0.01)
        for row in rows.groupBy("piece").agg(F.sum("times").alias("times")).collect():  # at most one row for each piece
            times[row["piece"]] += row["times"]
        weights = np.log(times / times.sum())
    shared = spark.sparkContext.broadcast((pieces, weights))
    spare = DISCOUNT * distinct / tokens if tokens else 1.0

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            times = batch.column(1).to_numpy()
            spelled = lattice.score(batch.column(0).to_pylist())[0] + np.log(spare)
            known = np.log(np.maximum(times - DISCOUNT, 1e-300) / max(1, tokens))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.logaddexp(known, spelled) / np.log(10))], ["word", "times", "score"])

    words = scratch.store(words.mapInArrow(value, "word string, times bigint, score double"))
    common = words.orderBy(F.desc("times"), "word").limit(COMMON).toArrow().combine_chunks()
    lookup = spark.sparkContext.broadcast([common[name].to_numpy(zero_copy_only=False) if name != "word" else common[name].to_pylist() for name in common.column_names])
    end = np.log10(max(ends - DISCOUNT, DISCOUNT) / max(1, tokens))
    end_known, end_base = int(ends > 0), float(np.log10(ends + 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        listed, times, scores = lookup.value
        listed, row = pa.array(listed, pa.string()), TaskContext.get().partitionId() << 33
        for batch in batches:
            found, owner = split_words(batch.column(1))
            rows = batch.num_rows
            coded = found.dictionary_encode()
            place = pc.index_in(coded.dictionary, value_set=listed).fill_null(-1).to_numpy()
            code = coded.indices.to_numpy()
            at = place[code]
            hit = at >= 0
            # Other words once for each text, with how often they occur.
            pair, often = np.unique(owner[~hit].astype(np.int64) * max(1, len(place)) + code[~hit], return_counts=True)
            of, which = np.divmod(pair, max(1, len(place)))
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(of, minlength=rows))).astype(np.int32))
            sums = [np.bincount(owner[hit], x[at[hit]], rows) for x in (times > 0, np.log10(times + 1.0), scores)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + rows)), batch.column(0), pa.array(np.bincount(owner, minlength=rows) + 1),
                pa.array(sums[0].astype(np.int64) + end_known), pa.array(sums[1] + end_base), pa.array(sums[2] + end),
                pa.ListArray.from_arrays(offsets, coded.dictionary.take(pa.array(which))),
                pa.ListArray.from_arrays(offsets, pa.array(often))], ["row", "id", "n_tokens", "n_known", "base", "score", "rare", "often"])
            row += rows

    id_type = docs.schema["id"].dataType.simpleString()
    parts = scratch.store(docs.select("id", "text").mapInArrow(
        read, f"row bigint, id {id_type}, n_tokens bigint, n_known bigint, base double, score double, rare array<string>, often array<bigint>"))
    rare = parts.select("row", F.inline(F.arrays_zip("rare", "often"))).join(words.withColumnRenamed("word", "rare"), "rare").select(
        "row", F.when(F.col("times") > 0, F.col("often")).otherwise(0).alias("n_known"),
        (F.col("often") * F.log10(F.col("times") + 1)).alias("base"), (F.col("often") * F.col("score")).alias("score"))
    rare = rare.groupBy("row").agg(*(F.sum(name).alias(f"rare_{name}") for name in ("n_known", "base", "score")))
    scored = parts.drop("rare", "often").join(rare, "row", "left")

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    return scored.select(
        F.col("id").alias(id_col), "n_tokens", both("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))).alias("base_score"), both("score").alias("score"))
