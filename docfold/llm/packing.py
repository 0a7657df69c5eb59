"""Pack tokenised documents into fixed training windows with little padding.

Every document becomes its token ids plus one end id.  A document longer than
a window is first cut into full windows; what is left of it, and every shorter
document, is a piece that must lie whole in one window.  Pieces are placed by
best-fit decreasing: longest first, each into the fullest open window that
still has room.  A segment tree over the remaining capacities finds that window
in ``log2(window)`` steps.

Each task packs the documents it reads, so no row is shuffled.  It places the
pieces it holds whenever they reach a fixed size, which bounds its memory
whatever it reads; each time, at most a few windows stay part-filled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Token ids are stored as unsigned little-endian 32-bit numbers.
ID_TYPE = np.dtype("<u4")
#: Characters of text tokenised together.
TOGETHER = 4_000_000
#: Words whose ids are remembered between texts of one task.
REMEMBERED = 500_000
#: Bytes of token ids held before they are placed in windows, some 4000 windows of 2048.
HELD = 32_000_000


class OpenWindows:
    """Windows by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, room: int) -> None:
        """Register an open window with ``room`` free places."""
        self.at[room].append(window)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (window, room) with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.used[node]:
            while node > 1 and not (node & 1 == 0 and self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.at[room].pop()
        if not self.at[room]:
            self.used[node] = 0
            while node > 1 and not self.used[node ^ 1]:
                node >>= 1
                self.used[node] = 0
        return window, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each piece; no piece is longer than ``capacity``."""
    window = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    free, opened = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = free.take(length)
        if found is None:
            found = opened, capacity
            opened += 1
        window[i], room = found
        offset[i] = capacity - room
        if room > length:
            free.add(found[0], room - length)
    return window, offset


class WordTokens:
    """Token ids of whole texts; words are remembered, so that each is encoded once.

    The tokenizer lower-cases, drops white space and never joins text across
    it, so a text's ids are those of its words in order.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.first, self.length = np.empty(0, ID_TYPE), np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode the words that are not known yet."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new = [word for word in words if word not in self.known]
        if new:
            ids, first, length = self.encode_words(pa.array(new, pa.string()))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.first = np.concatenate([self.first, first + len(self.ids)])
            self.ids, self.length = np.concatenate([self.ids, ids]), np.concatenate([self.length, length])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of ``words`` in one array, and where each word's ids start in it and how many there are."""
        first, length = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        parts, texts, total = [np.empty(0, ID_TYPE)], words.to_pylist(), 0

        def ids_of(texts: list[str]) -> list[np.ndarray]:
            return [np.array(code.ids, ID_TYPE) for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        def put(index: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
            nonlocal total
            length[index], first[index] = sizes, total + np.cumsum(sizes) - sizes
            parts.append(ids)
            total += len(ids)

        # A word of letters alone ends with its only word-final token, so many can be encoded as one text.
        letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        plain = np.flatnonzero(letters)
        for at in range(0, len(plain), 10_000):
            index = plain[at:at + 10_000]
            some = [texts[i] for i in index.tolist()]
            ids = np.concatenate(ids_of([" ".join(some[k:k + 200]) for k in range(0, len(some), 200)]))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(index):
                put(index, ids, np.diff(ends, prepend=0))
            else:  # lower-casing made a letter into several characters
                letters[index] = False
        other = np.flatnonzero(~letters)
        for at in range(0, len(other), 5000):
            index = other[at:at + 5000]
            each = ids_of([texts[i] for i in index.tolist()])
            put(index, np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each)))
        return np.concatenate(parts), first, length

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each of ``texts``."""
        # A full stop or comma between a letter and a space is a token of its own.
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])(\s)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(apart)
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)).tolist()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        del apart, words
        self.learn(distinct)
        codes = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        for a, b in zip([0, *ends], ends):
            code = codes[a:b]
            size = self.length[code]
            yield self.ids[np.arange(size.sum()) + np.repeat(self.first[code] - np.cumsum(size) + size, size)]


def pack(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document of ``docs``; returns one row per piece.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose pipeline
    lower-cases and drops white space.  Columns returned: the id column,
    ``start`` (ids of the document before the piece), ``length``, ``ids``
    (binary, unsigned little-endian 32-bit), ``doc_tokens`` (ids of the whole
    document with its end id), ``sequence_id`` (the window) and ``offset`` (the
    piece's place in it; a window is filled from 0 without gaps).

    A null or empty text is a document of only the end id.  Rows with a null
    or repeated id are packed as documents of their own.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], ID_TYPE).tobytes()
    width = ID_TYPE.itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        # The task's own core is enough; every further thread would keep memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

        encoder = WordTokens(Tokenizer.from_str(shared.value))
        windows = TaskContext.get().partitionId() << 33
        keys, rest, rest_ids, held = [], [], [], 0
        names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def table(key, start, length, ids, tokens, sequence, offset) -> pa.RecordBatch:
            columns = [key, *(pa.array(x, pa.int64()) for x in (start, length)), pa.array(ids, pa.binary()),
                       *(pa.array(x, pa.int64()) for x in (tokens, sequence, offset))]
            return pa.RecordBatch.from_arrays(columns, names)

        def place() -> Iterator[pa.RecordBatch]:
            """Hand out all pieces held, each in its window."""
            nonlocal windows, held
            start, length, tokens = np.array(rest, np.int64).reshape(-1, 3).T
            sequence, offset = best_fit_decreasing(length, window)
            key = pa.chunked_array(keys, key_type)
            for at in range(0, len(rest), 1000):
                part = slice(at, at + 1000)
                yield table(key.slice(at, 1000).combine_chunks(), start[part], length[part], rest_ids[part],
                            tokens[part], sequence[part] + windows, offset[part])
            windows += int(sequence.max(initial=-1)) + 1
            held = 0
            for one in (keys, rest, rest_ids):
                one.clear()

        key_type = None
        for batch in batches:
            key, texts = batch.column(0), batch.column(1)
            key_type = key.type
            part = np.cumsum(pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for first, last in zip(cuts, cuts[1:]):
                cut, left = [], []
                for i, ids in enumerate(encoder.encode(texts.slice(first, last - first).fill_null("")), first):
                    ids = ids.tobytes() + end
                    tokens = len(ids) // width
                    start = 0
                    while tokens - start >= window:
                        cut.append((i, start, ids[start * width:(start + window) * width], tokens, windows))
                        start += window
                        windows += 1
                    if start < tokens:
                        left.append(i)
                        rest.append((start, tokens - start, tokens))
                        rest_ids.append(ids[start * width:])
                        held += len(rest_ids[-1])
                keys.append(key.take(pa.array(left, pa.int64())))
                pa.default_memory_pool().release_unused()
                for at in range(0, len(cut), 1000):
                    rows, start, ids, tokens, sequence = zip(*cut[at:at + 1000])
                    yield table(key.take(pa.array(rows)), start, [window] * len(rows), ids, tokens, sequence, [0] * len(rows))
                if held >= HELD:
                    yield from place()
        if rest:
            yield from place()

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        *(T.StructField(name, T.LongType()) for name in ("start", "length")),
        T.StructField("ids", T.BinaryType()),
        *(T.StructField(name, T.LongType()) for name in ("doc_tokens", "sequence_id", "offset")),
    ])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
