"""Readers for the inputs the jobs consume: topics, file folders, collections and tables."""

from docfold.sources.tables import read_table, scan_table
from docfold.sources.topic import distinct_messages, read_topic
from docfold.sources.files import (
    binary_listing,
    json_files,
    json_lines,
    read_json_documents,
    read_json_first_lines,
    split_lines,
)
from docfold.sources.collection import scan_collection

__all__ = [
    "read_table",
    "scan_table",
    "distinct_messages",
    "read_topic",
    "binary_listing",
    "json_files",
    "json_lines",
    "read_json_documents",
    "read_json_first_lines",
    "split_lines",
    "scan_collection",
]
