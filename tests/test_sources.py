"""Tests for reading all inbound JSON formats, and published CSV across arbitrary split boundaries."""

import gzip
import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from claimhouse.quality.inbound import audit_fields
from claimhouse.sources.inbound import InboundFolder
from tests.support import row_multiset, frame, write_inbound_files, make_line_rows

# Synthetic values with delimiters, escapes and multibyte characters that would break naive splitting.
TRICKY_TEXTS = [
    '"},{"',
    "\\",
    '\\"',
    "\\\\\\\\\\",
    "],[",
    "{{{",
    ",",
    '""',
    "é\U0001f3e0",
    "\n",
    "\ufeffx",
]


def test_audit_counts_field_with_duplicate_nested_keys_as_present(spark):
    lines_df = frame(
        spark,
        make_line_rows(['{"city":{"a":1,"a":2},"date":"","age":null}']),
        "policy_lines",
    )
    counts = {row[0]: row[1:] for row in audit_fields(lines_df).collect()}
    assert [counts[path].index(1) for path in ("day", "age", "city", "date")] == [
        0,
        1,
        2,
        3,
    ]


def test_inbound_folder_lists_all_files_and_reads_only_selected(spark, tmp_path):
    inbound_dir = write_inbound_files(
        tmp_path / "in [box]",
        {"a b+%20.json": "{}", "it's *é.json": "[]", "nothing.json": ""},
    )
    inbound = InboundFolder(spark, inbound_dir)
    assert sorted(row.file_name for row in inbound.files.collect()) == [
        "a b+%20.json",
        "it's *é.json",
        "nothing.json",
    ]
    for documents_df in (inbound.documents(), inbound.documents(inbound.files)):
        assert row_multiset(documents_df, "file_name") == {
            ("a b+%20.json",): 1,
            ("it's *é.json",): 1,
        }
    Path(inbound_dir, "a b+%20.json").unlink()
    selected_files_df = inbound.files.filter("file_name LIKE 'it%'")
    assert row_multiset(
        inbound.documents(selected_files_df), "file_name", "content"
    ) == {("it's *é.json", "[]"): 1}
