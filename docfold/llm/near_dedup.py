"""Near-duplicate documents by MinHash signatures in an LSH forest.

A document is the set of its runs of ``shingle_words`` words.  Documents with
the same set are one class, so masses of copies cost no more than one text.
Every class gets a label of minimum hashes in each of several trees.  Sets that
share the first hashes of a label form a region of that tree, and a similar pair
almost surely shares a region of some tree.

Sorting a tree by its labels puts the most similar sets side by side.  These
neighbours are compared first, and the links found join classes into components.
Then every region is searched to the end for similar sets that still lie in
different components, whatever the size of the region.  So a text with many
separately edited copies, which resemble it more than each other, is linked with
all of them.  A region too large for one task is first searched at greater depth,
where more hashes of the label are shared and each part fits a task.  What
is left of it is split into blocks that meet in pairs, after its most linked set
was compared with all others.

Links are decided on the full sets.  Inside a task only sets that share one of
their rarest members are compared, which every similar pair does.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .components import connected_components
from .scratch import Scratch

TREES, DEPTH = 16, 8
#: Hashes that the sets of a region share; 0.8 ** 3 of the trees show a pair at similarity 0.8.
LEAST_DEPTH = 3
#: How far apart in a tree's order two sets may lie to be compared before the regions are searched.
REACH = 2
#: Members of all sets that one block of a region holds, about.
BLOCK_SHINGLES = 500_000
#: Labels in one sorted partition, at least.
PARTITION_LABELS = 50_000
REMEMBERED = 300_000


def shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``size`` words; a shorter text is one run, a text without words has none."""
    words = text.lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(size))))


class WordHashes(dict):
    """64-bit hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def hashed_set(text: bytes | None, size: int, known: WordHashes) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted 64-bit hashes."""
    words = (text or b"").lower().split()
    value = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if len(known) > REMEMBERED:
        known.clear()
    run_length = min(size, len(value))
    mixed = np.full(max(0, len(value) - run_length + 1) if run_length else 0, run_length, np.uint64)
    for i in range(run_length):
        mixed = (mixed ^ value[i:len(value) - run_length + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xC2B2AE3D27D4EB4F))


def signature(hashes: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> bytes:
    """The tree labels of a set of 64-bit hashes: one 16-bit value for each minimum hash."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (factors * short[at:at + 1024] + offsets).min(axis=1), out=least)
    return least.astype(np.uint16).astype(">u2").tobytes()


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Of each row of ``docs`` (id, text): the set's size, a 128-bit hash of the whole set, and its tree labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(20)
        factors = draw.integers(0, 2**31, (TREES * DEPTH, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        offsets = draw.integers(0, 2**32, (TREES * DEPTH, 1), np.uint32)
        known = WordHashes()
        for batch in batches:
            counts, keys, labels = [], [], []
            for text in batch.column(1).to_pylist():
                mixed = hashed_set(text, size, known)
                counts.append(len(mixed))
                keys.append(hashlib.blake2b(mixed.tobytes(), digest_size=16).digest())
                labels.append(signature(mixed, factors, offsets) if len(mixed) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(labels, pa.binary())],
                ["id", "n_shingles", "set_key", "labels"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.col("text").cast("binary")).mapInArrow(
        run, f"id {id_type}, n_shingles bigint, set_key binary, labels binary")


def neighbours(classes: DataFrame) -> DataFrame:
    """Pairs of ``classes`` (id, labels) that lie close in some tree.

    Returns ``a``, ``b`` and ``shared``, the hashes they share summed over the trees.
    """
    spark = classes.sparkSession
    labels = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.substring("labels", t * 2 * DEPTH + 1, F.lit(2 * DEPTH)).alias("label")))
    rows = classes.select("id", F.inline(labels)).withColumn("tie", F.xxhash64("id", "tree"))
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(most, classes.count() * TREES // PARTITION_LABELS))
    rows = rows.repartitionByRange(parts, "tree", "label").sortWithinPartitions("tree", "label", "tie")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        ids = table["id"].combine_chunks()
        label = np.frombuffer(b"".join(table["label"].to_pylist()), np.uint16).reshape(-1, DEPTH)
        label = np.column_stack([table["tree"].to_numpy().astype(np.uint16), label])
        for step in range(1, min(REACH, len(ids) - 1) + 1):
            x = np.flatnonzero((label[step:, :LEAST_DEPTH + 1] == label[:-step, :LEAST_DEPTH + 1]).all(axis=1))
            if len(x):
                same = np.logical_and.accumulate(label[x] == label[x + step], axis=1).sum(axis=1) - 1
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(x)), ids.take(pa.array(x + step)), pa.array(same, pa.int64())], ["x", "y", "same"])

    id_type = classes.schema["id"].dataType.simpleString()
    found = rows.select("tree", "label", "id").mapInArrow(run, f"x {id_type}, y {id_type}, same bigint")
    return found.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.sum("same").alias("shared"))


def confirm(pairs: DataFrame, texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one, two = shingles(one, size), shingles(two, size)
                both = len(one & two)
                keep.append(both * threshold.denominator >= threshold.numerator * (len(one) + len(two) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    rows = pairs.select("a", "b").join(texts.select(F.col("id").alias("a"), F.col("text").alias("one")), "a")
    rows = rows.join(texts.select(F.col("id").alias("b"), F.col("text").alias("two")), "b")
    return rows.select("a", "b", "one", "two").mapInArrow(run, pairs.select("a", "b").schema)


def joining_links(sets: list[np.ndarray], roots: list, threshold: Fraction) -> Iterator[tuple[int, int]]:
    """Positions of similar pairs of ``sets`` that join all components that any similar pair joins.

    ``roots`` names the component of each set.  Pairs within one component are not compared.
    """
    _, component, members = np.unique(roots, return_inverse=True, return_counts=True)
    # The largest component comes last: its sets are compared with those of others only.
    order = np.lexsort((component, members[component]))
    component, sets = component[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    starts = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(sets)), size)
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    codes = np.argsort(np.argsort(times, kind="stable"))[codes]
    codes = codes[np.lexsort((codes, owner))]  # the rarest members of each set come first
    # A similar set misses at most this many members, so the two share one of the rarest members, up to one more.
    missing = size - -(-size * threshold.numerator // threshold.denominator)
    rare = np.flatnonzero(np.arange(len(codes)) - starts[owner] <= missing[owner])
    rare = rare[np.argsort(codes[rare], kind="stable")]
    holder, ends = owner[rare], np.searchsorted(codes[rare], codes[rare], side="right")
    shared = np.flatnonzero(ends > np.arange(len(rare)) + 1)
    shared = shared[np.argsort(holder[shared], kind="stable")]
    first = np.searchsorted(holder[shared], np.arange(len(sets) + 1))
    present = np.zeros(len(times), np.int32)
    for x in np.flatnonzero(np.diff(first)):
        near = np.unique(np.concatenate([holder[i + 1:ends[i]] for i in shared[first[x]:first[x + 1]]]))
        near = near[component[near] != component[x]]
        if not len(near):
            continue
        own, held = codes[starts[x]:starts[x] + size[x]], size[near]
        at = np.cumsum(held) - held
        present[own] = 1
        both = np.add.reduceat(present[codes[np.arange(held.sum()) + np.repeat(starts[near] - at, held)]], at)
        present[own] = 0
        near = near[both * threshold.denominator >= threshold.numerator * (size[x] + held - both)]
        found, at = np.unique(component[near], return_index=True)
        for y in near[at]:
            yield order[x], order[y]
        if len(found):
            component[np.isin(component, found)] = component[x]


def region(tree: Column, depth: Column) -> Column:
    """The region of a tree that a set with these ``labels`` lies in, at ``depth`` shared hashes."""
    return F.xxhash64(tree, F.substring("labels", tree * 2 * DEPTH + 1, 2 * depth))


def deeper_places(crowded: DataFrame, classes: DataFrame) -> DataFrame:
    """The sets of ``crowded`` regions (id, region) in the largest deeper region that fits one task, where one does."""
    spots = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.transform(
        F.sequence(F.lit(LEAST_DEPTH + 1), F.lit(DEPTH)),
        lambda d: F.struct(region(t, F.lit(LEAST_DEPTH)).alias("region"), d.alias("depth"), region(t, d).alias("deep")))))
    rows = classes.select("id", "n_shingles", F.inline(spots)).join(crowded.select("id", "region"), ["id", "region"], "left_semi")
    fitting = rows.groupBy("deep").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("sets")).where(
        F.col("total") <= BLOCK_SHINGLES).select("deep", "sets")
    chosen = rows.join(fitting, "deep").groupBy("id", "region").agg(
        F.first("n_shingles").alias("n_shingles"), F.min(F.struct("depth", "deep", "sets")).alias("at"))
    return chosen.where("at.sets > 1").select("id", "n_shingles", F.col("at.deep").alias("region"))


def open_regions(places: DataFrame, members: DataFrame) -> DataFrame:
    """Those of ``places`` (id, n_shingles, region) in regions of several components, with their ``root``.

    ``main`` is the root of the region's largest component; ``outer`` and
    ``inner`` are the numbers of blocks for the sets outside and inside it.
    """
    places = places.join(members, "id")
    parts = places.groupBy("region", "root").agg(F.sum("n_shingles").alias("held"))
    regions = parts.groupBy("region").agg(
        F.count("*").alias("components"), F.sum("held").alias("total"), F.max(F.struct("held", "root")).alias("most")).where("components > 1")
    whole, blocks = F.col("total") <= BLOCK_SHINGLES, lambda held: F.ceil(held / BLOCK_SHINGLES).cast("int")
    regions = regions.select(
        "region", F.col("most.root").alias("main"),
        F.when(whole, 1).otherwise(blocks(F.col("total") - F.col("most.held"))).alias("outer"),
        F.when(whole, 0).otherwise(blocks(F.col("most.held"))).alias("inner"))
    return places.join(regions, "region")


def search_regions(places: DataFrame, texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Links (a, b) that join all components of ``places``, from ``open_regions``, that have similar sets in one region."""
    # Every two blocks meet, except two of the main component; a region of one block is compared as it is.
    own = F.when((F.col("inner") == 0) | (F.col("root") != F.col("main")), F.pmod(F.xxhash64("id"), F.col("outer"))).otherwise(
        F.col("outer") + F.pmod(F.xxhash64("id"), F.greatest("inner", F.lit(1)))).cast("int")
    rows = places.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("outer") + F.col("inner") - 1)))
    rows = rows.where("(outer + inner = 1 or own != other) and least(own, other) < outer")
    rows = rows.select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "id", "root")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sets = [hashed_set(text, size, known).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, group in itertools.groupby(found, itemgetter(0)):
            _, ids, roots, sets = zip(*group)
            links = [(ids[x], ids[y]) for x, y in joining_links([np.frombuffer(s, np.uint64) for s in sets], roots, threshold)]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(end, id_arrow) for end in zip(*links)], ["a", "b"])

    id_type, id_arrow = places.schema["id"].dataType.simpleString(), to_arrow_type(places.schema["id"].dataType)
    sets = texts.select("id", "text").mapInArrow(hashed, f"id {id_type}, hashes binary")
    rows = rows.join(sets, "id").select("meeting", "id", "root", "hashes")
    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, f"a {id_type}, b {id_type}")


def join_components(members: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``members`` (id, root) after ``links`` (a, b) have joined their components."""
    edges = links.join(members.select(F.col("id").alias("a"), F.col("root").alias("x")), "a").join(
        members.select(F.col("id").alias("b"), F.col("root").alias("y")), "b").select("x", "y")
    moved = connected_components(edges, scratch).select(F.col("node").alias("root"), F.col("root").alias("to"))
    return scratch.store(members.join(moved, "root", "left").select("id", F.coalesce("to", "root").alias("root")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group the rows of ``docs`` whose word shingles have a Jaccard similarity of ``threshold`` or more.

    A-Z count as a-z, and words end at ASCII white space.  Returns one row per
    input row: the id column, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, its own included) and ``kept`` (true for that
    smallest id).

    Null texts and texts without words have no shingles and are linked with
    nothing; a text with fewer words than a shingle is one shingle.  Rows that
    repeat an id are one document that has all their links.  A row with a null
    id joins documents with an equal set; without any it is kept with a null
    ``component_id``.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    exact = Fraction(str(threshold))
    scratch = Scratch(docs.sparkSession, "near-dedup")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = scratch.store(sketch(docs, shingle_words))
    classes = scratch.store(
        sets.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(
            F.min("id").alias("id"), F.max("labels").alias("labels"), F.max("n_shingles").alias("n_shingles")))
    regions = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: region(t, F.lit(LEAST_DEPTH)))
    places = classes.select("id", "n_shingles", F.explode(regions).alias("region"))
    shared = places.groupBy("region").count().where("count > 1").select("region")
    places = scratch.store(places.join(shared, "region", "left_semi"))
    # Only sets that share a region are looked at again.
    involved = scratch.store(places.select("id").distinct())
    texts = scratch.store(docs.join(involved, "id", "left_semi").select("id", F.col("text").cast("binary")))
    members = involved.select("id", F.col("id").alias("root"))
    # The likeliest neighbour of each set.
    pairs = scratch.store(neighbours(classes))
    ends = pairs.select("a", "b", "shared", F.explode(F.array("a", "b")).alias("end"))
    likeliest = ends.groupBy("end").agg(F.max(F.struct("shared", "a", "b")).alias("best")).select("best.a", "best.b").distinct()
    links = scratch.store(confirm(likeliest, texts, shingle_words, exact))
    members = join_components(members, links, scratch)
    left = scratch.store(open_regions(places, members))
    large = left.where("outer + inner > 1")
    if not large.isEmpty():
        deeper = scratch.store(open_regions(deeper_places(large, classes), members))
        members = join_components(members, scratch.store(search_regions(deeper, texts, shingle_words, exact)), scratch)
        # In regions of several blocks, the most linked set and all others.
        large = scratch.store(open_regions(places, members)).where("outer + inner > 1")
        degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").count()
        hubs = large.join(degrees, "id").groupBy("region").agg(F.max(F.struct("count", "id", "root")).alias("hub"))
        pairs = large.join(hubs, "region").where("root != hub.root").select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()
        members = join_components(members, scratch.store(confirm(pairs, texts, shingle_words, exact)), scratch)
        left = scratch.store(open_regions(places, members))
    members = join_components(members, scratch.store(search_regions(left, texts, shingle_words, exact)), scratch)
    of_set = classes.select("set_key", "id").join(members, "id", "left").groupBy("set_key").agg(
        F.min(F.coalesce("root", "id")).alias("root"))
    # Keys wrapped in a struct make both sides shuffle, so the rows of one set can be split between tasks.
    rows = sets.select(F.struct("set_key").alias("key"), "id", "n_shingles")
    rows = rows.join(of_set.select(F.struct("set_key").alias("key"), "root"), "key", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "id")).otherwise(F.col("id"))
    return rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                       component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay: those with the smallest id of their component.

    The rules are those of ``near_duplicates``; rows that repeat an id stay or go together.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, threshold)
    name = "kept_" + "_".join(docs.columns)  # longer than every column name, so it differs from all
    kept = found.where("kept").select(F.col(id_col).alias(name)).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col(name)), "left_semi")
