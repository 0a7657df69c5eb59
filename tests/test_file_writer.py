"""Keyed files appear in a shared folder with one change to it each."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from docfold.sinks.files import _local_writer


@pytest.mark.parametrize("create_only", [True, False])
def test_files_are_filled_outside_the_shared_folder(tmp_path, monkeypatch, create_only):
    moved, names = [], [f"/shared/{n}.txt" for n in range(5)]
    for call in ("link", "replace"):
        monkeypatch.setattr(os, call, lambda old, new, do=getattr(os, call): moved.append((old, new)) or do(old, new))
    batch = pa.RecordBatch.from_arrays([pa.array(names), pa.array(names)], names=["path", "content"])
    for _ in range(2):  # the second time, the same files are there
        (done,) = _local_writer(str(tmp_path), create_only)([batch])
        assert done.column("status").to_pylist() == ["written"] * 5
    assert len(moved) == 10 and not any(os.path.dirname(old) == os.path.dirname(new) for old, new in moved)
    assert [p.name for p in tmp_path.iterdir()] == ["shared"]
    assert {f"/shared/{p.name}": p.read_text() for p in (tmp_path / "shared").iterdir()} == {n: n for n in names}


@pytest.mark.parametrize("create_only", [True, False])
def test_new_folders_arrive_filled(tmp_path, monkeypatch, create_only):
    made, names = [], [f"/people/{n}/{k}.txt" for k in "ab" for n in range(5)]
    monkeypatch.setattr(os, "mkdir", lambda path, *args, do=os.mkdir: made.append(str(path)) or do(path, *args))
    batch = pa.RecordBatch.from_arrays([pa.array(names), pa.array(names)], names=["path", "content"])
    (done,) = _local_writer(str(tmp_path), create_only)([batch])
    assert done.column("status").to_pylist() == ["written"] * 10
    assert not [path for path in made if os.path.dirname(path) == str(tmp_path / "people")]
    assert {f"/people/{p.parent.name}/{p.name}": p.read_text() for p in tmp_path.glob("people/*/*")} == {n: n for n in names}
    assert [p.name for p in tmp_path.iterdir()] == ["people"]
