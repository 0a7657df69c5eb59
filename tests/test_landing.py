"""A live folder read as a stream: all names, and nothing lost or repeated by a restart."""

from __future__ import annotations

import os
from collections import defaultdict

from docfold.plans.landing import record_landed_files
from docfold.workspace import local_path, run_dir


def test_every_json_file_is_recorded_once(spark):
    root, work = local_path(run_dir(spark, "landing")), run_dir(spark, "landing-work")
    assert record_landed_files(spark, root, work).count() == 0
    landed = {}

    def land(path: str, content: bytes, age: int = 0) -> None:
        os.makedirs(os.path.dirname(root + path), exist_ok=True)
        with open(root + path, "wb") as file:
            file.write(content)
        os.utime(root + path, (10**9 - age, 10**9 - age))
        landed[path] = content

    def check():
        same = defaultdict(list)
        for path, content in landed.items():
            same[content].append(path)
        want = {path: (len(content), min(same[content])) for path, content in landed.items() if path.endswith(".json")}
        rows = record_landed_files(spark, root, work).collect()
        assert len(rows) == len(want) and {r.path: (r.bytes, r.same_as) for r in rows} == want

    land("/a.json", b"{}")
    land("/x/_hidden.json", b"[1]")
    land("/x/y/.dot.json", b"{}")
    land("/x/y/empty é %20.json", b"")
    check()
    check()
    # A name that sorts first, with an older time than all that were read.
    land("/A.json", b"{}", age=10**6)
    land("/z/" + "deep/" * 20 + "b.json", b"\xff")
    check()
    for path in ("/n.JSON", "/n.json.crc", "/_tmp/n.txt"):
        land(path, b"no")
    check()
