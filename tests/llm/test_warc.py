"""Tests that WARC archives round-trip losslessly, are valid Zstandard files and support random access to records."""

import io
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from claimhouse.llm.seekable import BundleReader, pack_bundles
from claimhouse.llm.warc import (
    BUNDLE_ENDING,
    fetch_records,
    read_archive,
    read_index,
    resolve_payloads,
    write_archive,
)
from claimhouse.llm.warc_records import decode, encode
from tests.llm.support import EDGE_CASE_TEXTS, random_words, sha256, table
from tests.support import row_multiset

# Synthetic pages, including a payload and a URL that mimic WARC header lines.
FORGED_WARC_RECORD = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
EDGE_CASE_HTML = [
    *EDGE_CASE_TEXTS,
    FORGED_WARC_RECORD,
    BUNDLE_ENDING.decode() * 999_999,
]
PAGES = [
    *[
        (page_id, f"http://example.org/{page_id}", text)
        for page_id, text in enumerate(EDGE_CASE_HTML)
    ],
    *[
        (page_id, None, " ".join(random_words(page_id, 300)))
        for page_id in range(10, 40)
    ],
    *[
        (page_id, "http://example.org/a b\r\nWARC-Type: x", "é" * 50)
        for page_id in (52, 50, 51, None)
    ],
    *[(page_id, None, "é" * 49 + "e") for page_id in (60, 61)],
    *[(70, None, "twice " * 30)] * 2,
]
REVISITS = {51: 50, 52: 50, None: 50}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    schema = "page_id long, url string, html string, digest string, payload string"
    pages = table(spark, [(*page, "d", "p") for page in PAGES], schema)
    write_archive(
        pages,
        str(archive_dir),
        datetime(2024, 5, 6, tzinfo=UTC),
        frame_bytes=4000,
        bundle_bytes=4000,
    )
    return archive_dir


def test_round_trip_with_revisits(spark, archive):
    records = read_archive(spark, str(archive))
    payloads = [
        (page_id, b"" if page_id in REVISITS else (html or "").encode())
        for page_id, _, html in PAGES
    ]
    assert row_multiset(records, "page_id", "payload") == Counter(payloads)
    assert row_multiset(resolve_payloads(records)) == Counter(
        (
            page_id,
            len((html or "").encode()),
            sha256(html or ""),
            record_type,
            REVISITS.get(page_id),
        )
        for page_id, _, html in PAGES
        for record_type in ["revisit" if page_id in REVISITS else "response"]
    )


def test_bundles_are_valid_zstandard_with_trailing_seek_table(archive):
    files = [path.read_bytes() for path in (archive / "bundles").glob("part-*")]
    assert len(files) > 3
    for content in files:
        num_frames, descriptor, magic = struct.unpack("<IBI", content[-9:])
        table_offset = len(content) - 17 - 8 * num_frames
        (table_magic, table_size), *entries = struct.iter_unpack(
            "<II", content[table_offset:-9]
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .readall()
        )
        assert (magic, descriptor, table_magic, table_size) == (
            0x8F92EAB1,
            0,
            0x184D2A5E,
            8 * num_frames + 9,
        )
        assert tuple(map(sum, zip(*entries))) == (table_offset, len(decompressed))
        assert (
            decompressed.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T00:00:00Z\r\n" in decompressed
        )


def test_records_are_fetched_by_id(spark, archive):
    expected = (
        read_archive(spark, str(archive)).filter("page_id IN (4, 33, 51)").collect()
    )
    fetched = fetch_records(
        spark, str(archive), [*(row.record_id for row in expected), "urn:uuid:unknown"]
    )
    assert sorted(fetched.collect()) == sorted(expected)
    assert read_index(spark, str(archive)).count() == len(PAGES)
    assert fetch_records(spark, str(archive), []).collect() == []


def test_corruption_is_detected_and_other_frames_remain_readable():
    (content,) = pack_bundles([(str(i), b"record %d" % i) for i in range(9)], 20, 10**6)
    # Deliberately corrupt one byte of the first frame.
    reader = BundleReader(io.BytesIO(content[:12] + b"?" + content[13:]))
    index = reader.index()
    assert index[4] == ("4", 1, 8, 8) and list(reader.read([index[4]])) == [b"record 4"]
    with pytest.raises(zstandard.ZstdError):
        list(reader.read(index[:1]))
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(content[:-1]))
    with pytest.raises(ValueError, match="damaged"):
        decode(encode(1, None, "", 2, b"ab", "")[:-1])


def test_empty_input(spark, tmp_path):
    write_archive(table(spark, [], "pages"), str(tmp_path))
    assert resolve_payloads(read_archive(spark, str(tmp_path))).collect() == []
