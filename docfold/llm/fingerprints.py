"""Document fingerprints by consistent weighted sampling, with Spark expressions only.

A document is a bag of words, each weighted by how often it occurs.  For every
position of the fingerprint one (word, weight level) pair is sampled with
gamma-distributed draws that depend on the word alone (Ioffe, 2010).  Two
documents have the same sample with a probability equal to their generalised
Jaccard similarity: the sum of the smaller weights over the sum of the larger.
So the share of equal positions estimates it without bias.

A word's draws come from its hash, so no state is shared between tasks and
equal texts always have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits that a fingerprint has for each sample.
DIGITS = 6


def weighted_words(text: Column) -> Column:
    """The distinct words of a text, hashed, with their counts: an array of (word, weight) structs."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    hashes = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))
    # Equal words are neighbours now: a word's count is the distance between the last places of two runs.
    return F.transform(F.array(hashes), lambda s: F.transform(F.array(F.filter(
        F.when(F.size(s) > 0, F.sequence(F.lit(1), F.size(s))).otherwise(F.array().cast("array<int>")),
        lambda i: F.get(s, i).isNull() | (F.get(s, i) != F.get(s, i - 1)))),
        lambda ends: F.transform(ends, lambda end, k: F.struct(
            F.get(s, end - 1).alias("word"), (end - F.coalesce(F.get(ends, k - 1), F.lit(0))).alias("weight")))))[0][0]


def drawn(word: Column, weight: Column, sample: Column) -> Column:
    """The sample's value for a word, to be minimised: its order in the upper bits, its identity in the lower 24."""
    one, two = F.xxhash64(word, sample), F.xxhash64(sample, word)

    def uniform(bits: Column, place: int) -> Column:
        return (F.shiftrightunsigned(bits, 21 * place).bitwiseAND(F.lit(2**21 - 1)) + 0.5) / 2**21

    step = -F.log(uniform(one, 0) * uniform(one, 1))
    level = F.floor(F.log(weight.cast("double")) / step + uniform(one, 2))
    order = F.log(-F.log(uniform(two, 0) * uniform(two, 1))) - step * (level - uniform(one, 2) + 1)
    identity = F.xxhash64(word, level).bitwiseAND(F.lit(2**24 - 1))
    return F.shiftleft(((order + 256) * 2**29).cast("bigint"), 24) + identity


def fingerprints(rows: DataFrame, keys: Sequence[str], texts: Sequence[str], samples: int = 16) -> DataFrame:
    """Fingerprint the columns ``texts`` of ``rows``; returns ``keys`` and one fingerprint column for each text, under its name.

    ``keys`` tell rows apart; rows that repeat them are fingerprinted as one,
    with the words of all.  If ``rows`` are already partitioned by some of the
    keys, nothing is shuffled.  Null texts and texts without words have the
    fingerprint of zeros.  Keys may be null.  Other columns are ignored.  An
    empty table gives an empty result.
    """
    def bag(number: int, text: str) -> Column:
        words = weighted_words(F.coalesce(text, F.lit("")))
        return F.transform(words, lambda t: F.struct(F.lit(number).alias("of"), t.word.alias("word"), t.weight.alias("weight")))

    bags = [bag(i, text) for i, text in enumerate(texts)]
    words = rows.select(*keys, F.explode_outer(F.concat(*bags)).alias("term")).select(*keys, "term.of", "term.word", "term.weight")
    values = words.select("*", F.explode(F.sequence(F.lit(1), F.lit(samples))).alias("sample")).select(
        *keys, "of", "sample", drawn(F.col("word"), F.col("weight"), F.col("sample")).alias("value"))
    least = values.groupBy(*keys, "sample").agg(*(F.min(F.when(F.col("of") == i, F.col("value"))).alias(f"least{i}") for i in range(len(texts))))

    def printed(i: int) -> Column:
        identity = F.coalesce(F.col(f"least{i}").bitwiseAND(F.lit(2**24 - 1)), F.lit(0))
        return F.struct("sample", F.lpad(F.lower(F.hex(identity)), DIGITS, "0").alias("digits"))

    return least.groupBy(*keys).agg(*(
        F.array_join(F.transform(F.sort_array(F.collect_list(printed(i))), lambda s: s.digits), "").alias(text)
        for i, text in enumerate(texts)))


def likeness(one: Column, two: Column) -> Column:
    """The share of equal samples in two fingerprints of one length."""
    places = F.sequence(F.lit(1), F.length(one), F.lit(DIGITS))
    same = F.filter(places, lambda at: F.substr(one, at, F.lit(DIGITS)) == F.substr(two, at, F.lit(DIGITS)))
    return F.size(same) * DIGITS / F.length(one)
