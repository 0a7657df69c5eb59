"""Text quality against plain word counts and against the tables' quality labels."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from docfold.llm import fertility

#: Made-up odd texts: empty, white space, rare characters, repeated runs and lines, symbols, a long text.
ODD = [None, "", " \x0b\n ", "a", " a b c a b c a ", "a b c\n a b c\na b c\n\n\na b c", "x\x1cy\x85z　 w", "# * $ % & | < > a#b",
       "漢字🙂 é́ \x00", "a a a a", "one two three four " * 2000, "y" * 5000, "a b c d e a b"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = {run: runs.count(run) for run in set(runs)}
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts_equal_a_plain_search(spark, model):
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(ODD)], "doc_id bigint, text string, lang string, n_words int")
    rows = {r.doc_id: r for r in fertility.judge_texts(fertility.measure_texts(docs, model)).collect()}
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD):
        words, *_, repeated = counts = plain_counts(text or "")
        assert tuple(rows[i][name] for name in fertility.COUNTS[:5]) == counts, text
        assert rows[i].base_failed == (words < 50 or repeated * 100 > 50 * words)
        assert not (rows[i].base_failed and rows[i].kept)


def test_no_texts(spark, model):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert fertility.judge_texts(fertility.measure_texts(docs, model)).count() == 0


def test_verdicts_agree_with_quality_labels(spark, model, sf_small):
    """No label was used for the bands, so all are held out."""
    judged = fertility.judge_texts(fertility.measure_texts(spark.read.parquet(f"{sf_small}/documents.parquet"), model))
    rows = judged.join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id").where("not base_failed")
    kept = {r.quality: r.share for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.25
