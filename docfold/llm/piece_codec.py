"""Encode and decode text with a SentencePiece byte-pair model, in numpy.

Byte-pair encoding starts from single characters and merges the best-ranked
neighbouring pair until no pair forms a piece.  Here all distinct words of a
batch lie in one flat array of symbols.  Each round finds the minimum pair rank
of every word, merges the leftmost pair of that rank in all words at once and
closes the gaps; words without a pair left drop out.

A word is a run of spaces and what follows up to the next space or line break.
No piece reaches across such a border, so words are encoded on their own and
repeated words once per task.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
#: Words whose ids are remembered between documents of one task.
REMEMBERED = 150_000
NO_PAIR = np.int32(2**31 - 1)


class Pieces:
    """The merge table of a SentencePiece BPE model with identity normalisation and byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb2

        # A byte piece that is part of no valid character decodes to one replacement character.
        codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))
        proto = pb2.ModelProto.FromString(model)
        kinds = pb2.ModelProto.SentencePiece
        if proto.normalizer_spec.name != "identity" or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        if any(len(WORD.findall(p)) > 1 for p in normal):
            raise ValueError("a piece reaches across a word border")
        self.chars = {p: i for p, i in normal.items() if len(p) == 1}
        self.bytes = [0] * 256
        #: What each id stands for, in bytes.
        self.text = [b""] * len(proto.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                self.text[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == kinds.NORMAL:
                self.text[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == kinds.UNKNOWN:
                self.text[i] = proto.trainer_spec.unk_surface.encode()
        self.size = len(proto.pieces)
        ranks = {s: r for r, s in enumerate(sorted({-proto.pieces[i].score for i in normal.values()}))}
        pairs = [
            (normal[p[:k]] * self.size + normal[p[k:]], ranks[-proto.pieces[i].score], i)
            for p, i in normal.items() for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal
        ]
        keys, rank, merged = np.array(sorted(pairs), np.int64).T
        self.slots = 1 << (4 * len(keys)).bit_length()
        self.key = np.full(self.slots, -1, np.int64)
        self.rank = np.full(self.slots, NO_PAIR, np.int32)
        self.merged = np.zeros(self.slots, np.int32)
        self.probes = 0
        left = np.arange(len(keys))
        while len(left):  # open addressing: what finds its slot taken tries the next
            slot = self.slot(keys[left], self.probes)
            free = self.key[slot] == -1
            self.key[slot[free]] = keys[left[free]]
            placed = self.key[slot] == keys[left]
            self.rank[slot[placed]], self.merged[slot[placed]] = rank[left[placed]], merged[left[placed]]
            left, self.probes = left[~placed], self.probes + 1

    def slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
        return ((mixed + np.uint64(probe)) & np.uint64(self.slots - 1)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair of ids; ``NO_PAIR`` where they form no piece."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.size + right)
        slot = self.slot(keys, 0)
        rank, merged = self.rank[slot], self.merged[slot]
        other = np.flatnonzero(self.key[slot] != keys)
        rank[other] = NO_PAIR
        for probe in range(1, self.probes):
            other = other[(keys[other] >= 0) & (self.key[slot[other]] != -1)]
            if not len(other):
                break
            slot[other] = self.slot(keys[other], probe)
            hit = other[self.key[slot[other]] == keys[other]]
            rank[hit], merged[hit] = self.rank[slot[hit]], self.merged[slot[hit]]
            other = other[self.key[slot[other]] != keys[other]]
        return rank, merged

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word, all words merged together round by round."""
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds, inverse = np.unique(points, return_inverse=True)
        symbol = np.array([self.chars.get(chr(p), -1 - int(p)) for p in kinds], np.int64)[inverse]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done_symbols, done_words = [], []
        joined = np.append(word[1:] == word[:-1], False)
        rank = np.full(len(symbol), NO_PAIR, np.int32)
        merged = np.zeros(len(symbol), np.int32)
        at = np.flatnonzero(joined)
        rank[at], merged[at] = self.find(symbol[at], symbol[at + 1])
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            live = np.repeat(best != NO_PAIR, sizes)
            if not live.all():
                done_symbols.append(symbol[~live])
                done_words.append(word[~live])
                symbol, word, rank, merged = symbol[live], word[live], rank[live], merged[live]
                if not len(symbol):
                    break
                sizes, best = sizes[best != NO_PAIR], best[best != NO_PAIR]
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])]  # the leftmost of each word
            symbol[hits] = merged[hits]
            keep = np.ones(len(symbol), bool)
            keep[hits + 1] = False
            symbol, word, rank, merged = symbol[keep], word[keep], rank[keep], merged[keep]
            hits -= np.arange(len(hits))  # their places after the gaps are closed
            for at in (hits, hits[hits > 0] - 1):  # the pairs that a new symbol starts and ends
                after = np.minimum(at + 1, len(symbol) - 1)
                rank[at], merged[at] = self.find(symbol[at], symbol[after])
                rank[at[(after == at) | (word[after] != word[at])]] = NO_PAIR
        if not done_words:
            return []
        symbol, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        symbol, word = symbol[order], word[order]
        unknown = np.flatnonzero(symbol < 0)
        if len(unknown):  # a character without a piece is spelled in bytes
            spelled = [[self.bytes[b] for b in chr(-1 - p).encode()] for p in symbol[unknown].tolist()]
            times = np.ones(len(symbol), np.int64)
            times[unknown] = list(map(len, spelled))
            symbol, word, was = np.repeat(symbol, times), np.repeat(word, times), np.repeat(symbol < 0, times)
            symbol[was] = np.concatenate(spelled)
        return np.split(symbol.astype("<i4"), np.flatnonzero(word[1:] != word[:-1]) + 1)

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the space that encoding put before it."""
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace_each_byte")
        return text[1:] if text[:1] == " " else text


class WordIds(dict):
    """Ids of words as bytes, each distinct word encoded once."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self) > REMEMBERED:
            self.clear()
        new = list(set().union(*split).difference(self))
        for word, ids in zip(new, self.pieces.encode_words(new)):
            self[word] = ids.tobytes()
        return [b"".join(map(self.__getitem__, words)) for words in split]


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     decoded: bool = False) -> DataFrame:
    """Encode every text of ``docs`` with the SentencePiece BPE ``model`` (the content of its file).

    Returns one row per input row: the id column, ``ids`` (array of int, as the
    library's own ``encode`` gives without begin and end ids) and, if asked
    for, ``decoded`` (the text that the ids stand for).

    A null or empty text has no ids and decodes to an empty text.  Null and
    repeated ids stay as they are.  Other columns are ignored.  An empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        words = WordIds(pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = words.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                flat = np.frombuffer(b"".join(ids), "<i4")
                columns = [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]
                if decoded:
                    each = flat.tolist()
                    columns.append(pa.array([pieces.decode(each[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField("decoded", T.StringType())] * decoded
    names = [f.name for f in fields]
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, T.StructType(fields))
