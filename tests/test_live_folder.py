"""Jobs over a real folder tree read through Spark's file sources."""

from __future__ import annotations

import json
import os

from docfold.plans import streams
from docfold.sources.files import binary_listing
from docfold.workspace import local_path, run_dir


def write(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def test_streamed_folder_reads_every_depth(spark):
    root = local_path(run_dir(spark, "live-folder"))
    one = {"Name": "Ann Lee", "Age": "30", "DOB": "1996", "Email": "a@example.com", "Phone": "1", "signup_at": "t"}
    two = dict(one, Name="Bo")
    write(root, "a.json", json.dumps(one) + "\n" + json.dumps(two) + "\n")
    write(root, "x/y/z/deep.json", json.dumps(two))
    write(root, "x/pretty.json", json.dumps(one, indent=2))
    write(root, "x/notes.txt", json.dumps(one))
    listing = binary_listing(spark, root, stream=True)
    rows = streams.stream_json_lines(spark, listing, run_dir(spark, "live-folder-out")).collect()
    got = sorted((r.Name, r.input_file_name.rsplit("/", 1)[-1]) for r in rows)
    assert got == [("Ann Lee", "a.json"), ("Bo", "a.json"), ("Bo", "deep.json")]
    assert all(r.input_file_name.startswith("file:") for r in rows)


def test_batch_listing_of_a_live_folder(spark):
    from docfold.sources.files import json_files, read_json_documents

    root = local_path(run_dir(spark, "live-batch"))
    write(root, "a.json", "{}")
    write(root, "d/e/b.json", "[1]")
    write(root, "d/c.JSON", "{}")
    write(root, "d/_hidden.json", "{}")
    listing = binary_listing(spark, root)
    names = sorted(r.path.rsplit("/", 1)[-1] for r in json_files(listing).collect())
    # Spark's file sources leave out names starting with '_' or '.'.
    assert names == ["a.json", "b.json"]
    texts = sorted(r.text for r in read_json_documents(listing).collect())
    assert texts == ["[1]", "{}"]
