"""Record bundles in the Zstandard seekable format, which allows random access to individual records.

A bundle consists of independent frames of a few records each, followed by a skippable frame containing the record
index and then the standard seek table. Any Zstandard decoder can decompress it to the concatenated records.
"""

import io
import json
import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers of the seekable format, plus one from the skippable frame range that identifies the index.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
INDEX_MAGIC = 0x184D2A50
PAIR, PAIR_BYTES = "<II", 8
FOOTER, FOOTER_BYTES = "<IBI", 9


class RecordLocation(NamedTuple):
    """A record's frame number within its bundle and its byte range within the decompressed frame."""

    record_id: str
    frame: int
    offset: int
    length: int


def pack_bundles(
    records: Iterable[tuple[str, bytes]], frame_bytes: int, bundle_bytes: int
) -> Iterator[bytes]:
    """Pack (id, record) pairs, flushing frames at ``frame_bytes`` (raw) and bundles at ``bundle_bytes`` (compressed)."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    body, sizes, index = bytearray(), [], []
    for batch in _batch_by_size(records, frame_bytes):
        offsets = list(accumulate((len(record) for _, record in batch), initial=0))
        index += [
            RecordLocation(record_id, len(sizes), offset, len(record))
            for (record_id, record), offset in zip(batch, offsets)
        ]
        frame = compressor.compress(b"".join(record for _, record in batch))
        body += frame
        sizes.append((len(frame), offsets[-1]))
        if len(body) >= bundle_bytes:
            yield _finalize_bundle(body, sizes, index)
            body, sizes, index = bytearray(), [], []
    if index:
        yield _finalize_bundle(body, sizes, index)


class BundleReader:
    """Random-access reader for an open bundle file. Reads only the footer, the seek table and the requested frames."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-FOOTER_BYTES, io.SEEK_END)
        n_frames, _, magic = struct.unpack(FOOTER, file.read(FOOTER_BYTES))
        if magic != FOOTER_MAGIC:
            raise ValueError("The file does not end in a Zstandard seek table.")
        file.seek(-FOOTER_BYTES - n_frames * PAIR_BYTES, io.SEEK_END)
        compressed_sizes = (
            size
            for size, _ in struct.iter_unpack(PAIR, file.read(n_frames * PAIR_BYTES))
        )
        self._starts = list(accumulate(compressed_sizes, initial=0))

    def index(self) -> list[RecordLocation]:
        """Return the location of every record, in write order."""
        index_json = zstandard.decompress(
            self._frame(len(self._starts) - 2)[PAIR_BYTES:]
        )
        return [RecordLocation(*entry) for entry in json.loads(index_json)]

    def read(self, locations: Iterable[RecordLocation]) -> Iterator[bytes]:
        """Yield the records at the given locations. Consecutive locations in the same frame decompress it only once."""
        for frame, frame_locations in groupby(
            locations, lambda location: location.frame
        ):
            content = zstandard.decompress(self._frame(frame))
            yield from (
                content[location.offset : location.offset + location.length]
                for location in frame_locations
            )

    def _frame(self, frame_idx: int) -> bytes:
        self._file.seek(self._starts[frame_idx])
        return self._file.read(self._starts[frame_idx + 1] - self._starts[frame_idx])


def _batch_by_size(
    records: Iterable[tuple[str, bytes]], target_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    batch, batch_bytes = [], 0
    for record_id, record in records:
        batch.append((record_id, record))
        batch_bytes += len(record)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _finalize_bundle(
    body: bytearray, sizes: list[tuple[int, int]], index: list[RecordLocation]
) -> bytes:
    index_frame = _build_skippable_frame(
        INDEX_MAGIC, zstandard.compress(json.dumps(index).encode())
    )
    entries = [struct.pack(PAIR, *pair) for pair in (*sizes, (len(index_frame), 0))]
    seek_table = _build_skippable_frame(
        SEEK_TABLE_MAGIC,
        b"".join([*entries, struct.pack(FOOTER, len(entries), 0, FOOTER_MAGIC)]),
    )
    return b"".join([body, index_frame, seek_table])


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(PAIR, magic, len(content)) + content
