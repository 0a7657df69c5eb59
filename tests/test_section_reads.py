"""Rows of one résumé table are taken from stored sections without reading the other sections."""

from __future__ import annotations

from docfold.operators import resumes


def test_one_table_reads_only_its_section(spark, tmp_path, capsys):
    content = b'{"location": {"address": "1 Lane", "postalCode": "7", "city": "Ulm", "countryCode": "DE"}}'
    files = spark.createDataFrame([("/a.json", content)], "path string, content binary")
    resumes.parse_resumes(files, ["location", "projects"]).write.parquet(f"{tmp_path}/parsed")
    rows = resumes.section_rows(spark.read.parquet(f"{tmp_path}/parsed"), "location")
    assert [tuple(row) for row in rows.collect()] == [("1 Lane", "7", "Ulm", "DE", "/a.json")]
    rows.explain("formatted")
    (read,) = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert "location:struct" in read and "projects" not in read
