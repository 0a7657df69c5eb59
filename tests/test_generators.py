"""Record generators: repeatable, in range, independent of partitioning."""

from __future__ import annotations

import datetime as dt

from docfold.sources.generators import generate_profiles, generate_signups


def test_signups_repeatable_and_in_range(spark):
    ids = spark.range(5000)
    a = {r.id: r.personal_info for r in generate_signups(ids, 7, dt.date(2026, 10, 15)).collect()}
    b = {r.id: r.personal_info for r in generate_signups(ids.repartition(5), 7, dt.date(2026, 10, 15)).collect()}
    assert a == b
    for p in a.values():
        assert 18 <= int(p.Age) <= 100 and 1950 <= int(p.DOB) <= 2019
        assert p.signup_at.startswith("2026-10-")
        assert p.Phone in ("8000000000", "9999999999")
        assert p.Email.endswith("@example.com") and " " in p.Email
    other = {r.id: r.personal_info for r in generate_signups(ids, 8, dt.date(2026, 10, 15)).collect()}
    assert sum(a[k].Age == other[k].Age for k in a) < 500


def test_profiles_have_full_birth_dates(spark):
    rows = generate_profiles(spark.range(2000), 3, dt.date(2026, 12, 1)).collect()
    for r in rows:
        p = r.personal_info
        month, day, year = p.DOB.split("/")
        born = dt.date(int(year), int(month), int(day))
        assert 18 <= int(p.Age) <= 100
        assert 6000000000 <= int(p.Phone) <= 9999999999
        assert born < dt.date(2026, 12, 1)


def test_signup_times_do_not_depend_on_session_time_zone(spark):
    ids = spark.range(50)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [r.personal_info.signup_at for r in generate_signups(ids, 1, dt.date(2026, 10, 1)).orderBy("id").collect()]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = [r.personal_info.signup_at for r in generate_signups(ids, 1, dt.date(2026, 10, 1)).orderBy("id").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
    assert all(t.startswith("2026-10-") for t in utc)
