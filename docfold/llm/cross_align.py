"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes.  Wherever a token of each ends at the same
byte, a group closes; the tokens that close it are linked.  How often the same
two ids are linked in all documents says how well they translate each other.

Most groups are one token against one, so their ends stay equal at a fixed
shift between the two lists.  Such a stretch is skipped by comparing ever longer
runs; only where the tokenizers disagree does the search walk token by token
until both ends meet, which gives the next shift.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .scratch import Scratch

#: How byte-level BPE cuts a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text aligned together.
TOGETHER = 1_000_000
#: Bytes of the first run of ends that is compared, 8 for each.
PROBE = 128


class ByteLevel:
    """A byte-level BPE tokenizer from the content of its ``tokenizers`` file; strings of special tokens are plain text."""

    def __init__(self, file: bytes):
        import tiktoken

        content = json.loads(file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(shown))
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {token["content"] for token in content["added_tokens"]}
        vocabulary = content["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
        if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("only byte-level tokenizers whose ids follow the order of their merges are supported")
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if token not in special:
                self.bytes[i] = bytes(map(byte.__getitem__, token))
        ranks = {token: i for i, token in enumerate(self.bytes) if token}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.encoding.encode_ordinary(" " + text), np.int32) for text in texts]


class PieceLevel:
    """A SentencePiece tokenizer from the content of its model file."""

    def __init__(self, file: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.bytes = [
            bytes([int(piece[1:-1], 16)]) if self.model.IsByte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.IdToPiece, range(self.model.GetPieceSize())))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two rising arrays of token ends where both hold the same end; their last ends are equal."""
    ends_a, ends_b = a.tolist(), b.tolist()
    # Different last entries stop every comparison there.
    run_a, run_b = np.append(a, -1).astype("<i8").tobytes(), np.append(b, -2).astype("<i8").tobytes()
    i = j = 0
    runs = []
    while i < len(ends_a):
        at, shift, step = 8 * i, 8 * (j - i), PROBE
        while (one := run_a[at:at + step]) == (other := run_b[at + shift:at + shift + step]):
            at += step
            step *= 2
        # The lowest bit in which the last runs differ lies in the first end that does.
        differ = int.from_bytes(one, "little") ^ int.from_bytes(other, "little")
        length = at // 8 - i + ((differ & -differ).bit_length() - 1) // 64
        runs.append((i, j, length))
        i, j = i + length, j + length
        if i < len(ends_a):
            end_a, end_b = ends_a[i], ends_b[j]
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = ends_a[i]
                else:
                    j += 1
                    end_b = ends_b[j]
    first_a, first_b, length = np.array(runs, np.int64).reshape(-1, 3).T
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(first_a, length) + within, np.repeat(first_b, length) + within


class Spelling:
    """The bytes of a vocabulary's tokens, joined."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.fromiter(map(len, tokens), np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> bytes:
        length = self.length[ids]
        return self.bytes[np.repeat(self.start[ids] - np.cumsum(length) + length, length) + np.arange(length.sum())].tobytes()


class Aligner:
    """Groups and links of texts under two tokenizers."""

    def __init__(self, a: ByteLevel | PieceLevel, b: ByteLevel | PieceLevel):
        self.sides = [(side, Spelling(side.bytes)) for side in (a, b)]
        self.length_a, self.length_b = (spelling.length for _, spelling in self.sides)
        # How each token is written: with the sign after it inside a group, then with the one that closes its half.
        self.written = [f"{i}{sign}" for side, signs in ((a, ",|"), (b, ",;")) for sign in signs for i in range(len(side.bytes))]

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Tokens of each side, written groups and number of links per text, and all links."""
        whole, ids = np.array([text != "" for text in texts], bool), []
        for side, spelling in self.sides:
            ids.append(side.encode(texts))
            for i, one in enumerate(ids[-1]):
                whole[i] = whole[i] and spelling.spell(one) == b" " + texts[i].encode()
        n_a, n_b = (np.where(whole, list(map(len, side)), 0) for side in ids)
        a, b = (np.concatenate([np.empty(0, np.int64), *(one for one, fits in zip(side, whole) if fits)]) for side in ids)
        # Texts are aligned as one: each ends at the same byte on both sides.
        last_a, last_b = common_ends(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a] = closes_b[last_b] = 1
        # In writing, a token comes after the other side's tokens of all groups before it; b also after its own group's a.
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.append(0, last_b + 1)[np.cumsum(closes_a) - closes_a]] = a + closes_a * len(self.length_a)
        written[np.arange(len(b)) + (last_a + 1)[np.cumsum(closes_b) - closes_b]] = b + closes_b * len(self.length_b) + 2 * len(self.length_a)
        signs, ends = list(map(self.written.__getitem__, written.tolist())), np.cumsum(n_a + n_b).tolist()
        groups = ["".join(signs[start:end])[:-1] for start, end in zip([0, *ends], ends)]
        n_links = np.diff(np.searchsorted(last_a, np.append(0, np.cumsum(n_a))))
        return n_a, n_b, groups, n_links, a[last_a] * len(self.length_b) + b[last_b]


def align_documents(docs: DataFrame, byte_level: bytes, piece_level: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens that two tokenizers (the content of their files) make of every text of ``docs``.

    A space is put before each text.  Returns one row per input row: the id
    column, ``n_a`` and ``n_b`` (tokens), ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``: in order, ``;`` between groups, ``|`` between the
    sides) and ``links`` (one number per group for the two ids that close it,
    see ``link_ids``).

    A null or empty text has no tokens, and neither has one that a tokenizer
    doesn't give back byte for byte.  Null and repeated ids stay as they are.
    Other columns are ignored.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, piece_level))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevel(shared.value[0]), PieceLevel(shared.value[1]))
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            part = np.cumsum([len(text) for text in texts]) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                n_a, n_b, groups, n_links, links = aligner.align(texts[start:end])
                offsets = pa.array(np.append(0, np.cumsum(n_links)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(offsets, pa.array(links))], names)

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
        T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))])
    names = schema.names
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def possible_links(byte_level: bytes, piece_level: bytes) -> int:
    """How many pairs of ids can be linked at all: tokens that end together are one the end of the other."""
    a, b = ByteLevel(byte_level).bytes, PieceLevel(piece_level).bytes
    same = defaultdict(lambda: [0, 0])
    for side, tokens in enumerate((a, b)):
        for token in filter(None, tokens):
            same[token][side] += 1
    pairs = 0
    for token, (in_a, in_b) in list(same.items()):
        pairs += in_a * in_b
        for start in range(1, len(token)):
            other = same.get(token[start:], (0, 0))
            pairs += in_a * other[1] + in_b * other[0]
    return pairs


def link_ids(link: np.ndarray, size_b: int) -> tuple[np.ndarray, np.ndarray]:
    """The two ids that a number of ``links`` stands for; ``size_b`` is the size of the second vocabulary."""
    return link // size_b, link % size_b


def rate_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """Rate the links of each document by how often the same two ids are linked in all documents.

    ``aligned`` is a result of ``align_documents`` or columns of it with
    ``links`` among them; ``size_b`` is the size of the second vocabulary.
    ``links`` gives way to ``n_links``, ``n_best`` (links to the id that the
    second side's id is linked with most often, ties included) and
    ``count_sum`` (the sum of the links' counts).

    The counts of all pairs are sent to every task.  Their number is bounded by
    the vocabularies (``possible_links``), not by the documents.
    """
    spark = aligned.sparkSession
    stored = Scratch(spark, "token-links").store(aligned)
    counts = stored.select(F.explode("links").alias("link")).groupBy("link").count().toPandas().sort_values("link")
    link, count = counts["link"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)
    partner = link_ids(link, size_b)[1]
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, partner, count)
    shared = spark.sparkContext.broadcast((link, count, (count == most[partner]).astype(np.int64)))
    kept = [name for name in aligned.columns if name != "links"]
    rated = ["n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = shared.value
        for batch in batches:
            links = batch.column(len(kept))
            at = np.searchsorted(link, links.flatten().to_numpy())
            ends = np.cumsum(links.value_lengths().to_numpy())
            sums = [np.diff(np.append(0, values[at].cumsum())[np.append(0, ends)]) for values in (best, count)]
            columns = [*batch.columns[:len(kept)], links.value_lengths().cast(pa.int64()), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, kept + rated)

    schema = T.StructType([*(stored.schema[name] for name in kept), *(T.StructField(name, T.LongType()) for name in rated)])
    return stored.select(*kept, "links").mapInArrow(run, schema)
