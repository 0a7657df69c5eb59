"""Toxicity of documents from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams and itself, each hashed to a row of
an embedding table.  A document's vector is the average over its words, and a
linear softmax on top gives the probability.  Embeddings and softmax are
trained jointly in numpy, so a misspelt or inflected word that was never seen
shares the vectors of the n-grams it has in common with known ones.

The model is linear in the words, so a fitted model boils down to one number
for each n-gram row, and scoring a document is one pass over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZES = (3, 4, 5)
BUCKETS = 1 << 17
WIDTH = 4
#: The average over a document's words is scaled by this and by the root of their number, so that a few
#: words stand out equally well in short and long texts.
GAIN = 4.0
TOGETHER = 2000


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all ``words`` and, for each, the number of its word; every word has one or more."""
    texts = [f"<{word}>" for word in words.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), length)
    grams, owners = [], []
    for size in SIZES:
        if len(points) < size:
            continue
        mixed = np.full(len(points) - size + 1, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ points[i:len(points) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
        inside = owner[:len(mixed)] == owner[size - 1:]
        grams.append((mixed[inside] % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(owner[:len(mixed)][inside])
    return np.concatenate(grams or [np.empty(0, np.int32)]), np.concatenate(owners or [np.empty(0, np.int64)])


def split_documents(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, each word's place among them in text order, and the words of each text."""
    # Marks around and between letters hide no word.
    bare = pc.replace_substring_regex(pc.ascii_lower(texts.fill_null("")), r"[!-/:-@\[-`{-~]+", " ")
    words = pc.ascii_split_whitespace(bare)
    sizes = np.diff(np.append(0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))))
    flat = words.flatten()
    full = pc.not_equal(flat, "")
    owner = np.repeat(np.arange(len(texts)), sizes)[full.to_numpy(zero_copy_only=False)]
    coded = flat.filter(full).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.bincount(owner, minlength=len(texts))


@dataclass
class Model:
    """One number for each n-gram row, and the intercept."""

    rows: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic; a text without words has the probability that the intercept gives."""
        words, code, sizes = split_documents(texts)
        grams, owner = word_grams(words)
        word = np.bincount(owner, self.rows[grams], len(words)) / np.maximum(1, np.bincount(owner, minlength=len(words)))
        total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), word[code], len(sizes))
        odds = GAIN * total / np.sqrt(np.maximum(1, sizes)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def gathered(index: np.ndarray, values: np.ndarray, scale: np.ndarray, count: int) -> np.ndarray:
    """Sum of the scaled rows of ``values`` for each number of ``index``."""
    return np.column_stack([np.bincount(index, values[:, k] * scale, count) for k in range(values.shape[1])])


def fit(texts: pa.Array, toxic: np.ndarray, epochs: int = 8, steps: int = 400, batch: int = 50, rate: float = 0.03, decay: float = 0.002) -> Model:
    """Train embeddings and softmax together on ``texts``, with equal weight on both labels.

    Where one label is missing, every text gets its (smoothed) share.
    """
    words, code, sizes = split_documents(texts)
    grams, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for at in range(0, len(words), 20_000):  # in parts, as hashing takes many times the memory of its result
        some, owner = word_grams(words.slice(at, 20_000))
        grams.append(some[np.argsort(owner, kind="stable")])
        counts.append(np.bincount(owner, minlength=len(words.slice(at, 20_000))))
    grams, counts = np.concatenate(grams), np.concatenate(counts)
    if not len(grams) or toxic.all() or not toxic.any():
        return Model(np.zeros(BUCKETS), float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))))
    first_gram, first_word = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    draw = np.random.default_rng(3)
    table, softmax, bias = draw.normal(0, 0.1, (BUCKETS, WIDTH)), draw.normal(0, 1, (WIDTH, 2)), np.zeros(2)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (table, softmax, bias)]
    target = np.eye(2)[toxic.astype(int)]
    weight = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))[:, None] / batch

    def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
        return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)

    # A small sample is gone through more often.
    step, epochs = 0, max(epochs, -(-steps * batch // len(sizes)))
    for epoch in range(epochs):
        shuffled = draw.permutation(len(sizes))
        for docs in np.split(shuffled, range(batch, len(shuffled), batch)):
            step += 1
            size = sizes[docs]
            document = np.repeat(np.arange(len(docs)), size)
            used, word = np.unique(code[spread(first_word[docs], size)], return_inverse=True)
            gram = grams[spread(first_gram[used], counts[used])]
            of_word, part = np.repeat(np.arange(len(used)), counts[used]), np.repeat(1 / np.maximum(1, counts[used]), counts[used])
            portion = (GAIN / np.sqrt(np.maximum(1, size)))[document]
            vectors = gathered(document, gathered(of_word, table[gram], part, len(used))[word], portion, len(docs))
            odds = vectors @ softmax + bias
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            missed = (chance / chance.sum(axis=1, keepdims=True) - target[docs]) * weight[docs]
            back = gathered(word, (missed @ softmax.T)[document], portion, len(used))
            table *= 1 - decay
            slopes = gathered(gram, back[of_word], part, BUCKETS), vectors.T @ missed, missed.sum(axis=0)
            for values, slope, (mean, square) in zip((table, softmax, bias), slopes, state):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                values -= rate * (1 - epoch / epochs) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return Model(table @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample: int = 4000) -> Model:
    """Fit a model on at most ``sample`` documents of each label, chosen by a hash of their id.

    Rows with a null id or label are ignored; a null text counts as empty.
    """
    labels = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
    chosen = [labels.where(F.col("toxic") == side).orderBy(F.xxhash64("id"), "id").limit(sample) for side in (True, False)]
    # At most two samples of ids, so they are sent to the documents.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "id")
    found = rows.select("id", "text", "toxic").toArrow().sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
    return fit(pa.array(found["text"].to_pylist(), pa.string()), np.array(found["toxic"].to_pylist(), bool))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Score every row of ``docs``: the id column, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    A null or empty text gets the score of a text without words.  Null and
    repeated ids stay as they are.  Other columns are ignored.  An empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.rows, model.intercept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Model(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fitted.score(part.column(1)))], [id_col, "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"`{id_col}` {id_type}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``; nothing is shuffled."""
    shared, column = docs.sparkSession.sparkContext.broadcast((model.rows, model.intercept)), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Model(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                yield part.filter(pa.array(fitted.score(part.column(column)) < threshold))

    return docs.mapInArrow(run, docs.schema)
