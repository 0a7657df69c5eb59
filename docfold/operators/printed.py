"""Messages that hold a printed Python dict in place of JSON.

A producer that sends ``str(document)`` leaves single quotes, ``True``, ``None``
and ``ObjectId('...')`` in the topic, which no JSON reader takes.  Each text is
rewritten token by token as JSON and never evaluated.  It counts as recovered
only if the value that this gives prints as exactly the same text, so nothing is
guessed: a truncated, edited or foreign text stays unrecovered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import decode_utf8, is_strict_json

RECOVERED = "topic string, partition int, offset long, recovered boolean, document string"


def printed_dict_reader():
    """A function from printed text to JSON text, or None; defined in here so that tasks get it with its code."""
    import json
    import re

    token = re.compile(r"""ObjectId\(('[^'\\]*')\)|('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|\b(True|False|None)\b""", re.S)
    escape = re.compile(r"\\(?:x([0-9a-f]{2})|u([0-9a-f]{4})|U([0-9a-f]{8})|(.))", re.S)
    words = {"True": "true", "False": "false", "None": "null"}
    signs = {"n": "\n", "r": "\r", "t": "\t"}

    class ObjectId(str):
        def __repr__(self) -> str:
            return f"ObjectId({str.__repr__(self)})"

    def unescaped(found: re.Match) -> str:
        code = found[1] or found[2] or found[3]
        return chr(int(code, 16)) if code else signs.get(found[4], found[4])

    def refuse(name: str):
        raise ValueError(name)

    def read(text: str) -> str | None:
        if text[:1] != "{" or text[-1:] != "}":
            return None
        mark = "id"  # must not be a key of the text itself
        while mark in text:
            mark += "_"

        def as_json(found: re.Match) -> str:
            if found[1]:
                return json.dumps({mark: found[1][1:-1]})
            return words[found[3]] if found[3] else json.dumps(escape.sub(unescaped, found[2][1:-1]))

        def value(pairs: list) -> dict | ObjectId:
            return ObjectId(pairs[0][1]) if pairs and pairs[0][0] == mark else dict(pairs)

        try:
            document = json.loads(token.sub(as_json, text), object_pairs_hook=value, parse_constant=refuse)
            return json.dumps(document) if repr(document) == text else None
        except (ValueError, RecursionError):
            return None

    return read


def recover_printed(messages: DataFrame) -> DataFrame:
    """One row per message that is text but not JSON: whether it is a printed dict, and that dict as JSON.

    Copies of a message (equal topic, partition and offset) count once.
    """
    text = decode_utf8(F.col("value"))
    rows = messages.select("topic", "partition", "offset", text.alias("text"))
    rows = rows.where(F.col("text").isNotNull() & ~is_strict_json(F.col("text"))).dropDuplicates(["topic", "partition", "offset"])

    read = printed_dict_reader()

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            found = [read(text) for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([one is not None for one in found]), pa.array(found, pa.string())],
                ["topic", "partition", "offset", "recovered", "document"])

    return rows.mapInArrow(run, RECOVERED)
