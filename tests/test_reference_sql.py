"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from docfold.plans import collection, resumes, signup_files, signup_topic, words

CASES = [
    (words.weighted_word_count, words.WEIGHTED_WORD_COUNT_SQL),
    (words.weighted_total, words.WEIGHTED_TOTAL_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.total_milestones, words.TOTAL_MILESTONES_SQL),
    (words.cycle_words, words.CYCLE_WORDS_SQL),
    (words.approx_word_frequencies, words.HEAVY_HITTERS_SQL),
    (signup_files.list_json_files, signup_files.LIST_JSON_FILES_SQL),
    (signup_files.loaded_files, signup_files.LOADED_FILES_SQL),
    (signup_files.new_files_only, signup_files.NEW_FILES_ONLY_SQL),
    (signup_files.scan_target_table, signup_files.SCAN_TARGET_TABLE_SQL),
    (signup_files.drop_incomplete_rows, signup_files.DROP_INCOMPLETE_ROWS_SQL),
    (signup_files.duplicate_usernew_rows, signup_files.DUPLICATE_USERNEW_ROWS_SQL),
    (signup_files.table_preview, signup_files.TABLE_PREVIEW_SQL),
    (resumes.load_status, resumes.LOAD_STATUS_SQL),
    (collection.select_nested_fields, collection.SELECT_NESTED_FIELDS_SQL),
    (collection.synthetic_email, collection.SYNTHETIC_EMAIL_SQL),
    (signup_topic.idle_heartbeats, signup_topic.IDLE_HEARTBEATS_SQL),
    (signup_topic.format_dates, signup_topic.FORMAT_DATES_SQL),
]

TABLES = ["word_stream", "signup_files", "usernew", "resume_files", "fanout_lineage", "profile_docs", "signup_topic"]


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def duck(request):
    tables = request.getfixturevalue(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return tables, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, job, sql):
    tables, con = duck
    got = Counter(tuple(norm(v) for v in r) for r in job(spark, tables).collect())
    want = Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())
    assert got == want
