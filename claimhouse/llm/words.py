"""Word tokenization for Spark columns and for arrays inside tasks. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    translate,
)

from claimhouse.llm.arrays import mix64, split_by_weight, ragged_indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Intermediate arrays are many times larger than the text, so tasks process this many bytes of text at a time.
CHUNK_BYTES = 1 << 20
ROW_BYTES = 16


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Split a text into an array of words. A null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the words in a text. A null text gives 0."""
    return size(split_words(text, pattern)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        for row_slice in split_by_weight(row_sizes, target_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column from a function that returns one value per text in a chunk."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in rebatch_by_bytes([pa.record_batch({"text": texts})])
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)


class WordBatch:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` has ``counts[t]`` words, beginning with word ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        self.offsets = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
        self.data = np.frombuffer(padded.buffers()[2], np.uint8, self.offsets[-1])
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        bounds = np.searchsorted(self.starts, self.offsets)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix64(
                blocks[start]
                << (8 * np.maximum(8 - (end - start), 0)).astype(np.uint64)
            )

        lengths = self.ends - self.starts
        state = hash_block(self.starts, self.ends) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        parent_idx, block_idx = ragged_indices((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[parent_idx]
        np.add.at(
            state,
            word_idx,
            mix64(
                hash_block(
                    self.starts[word_idx] + 8 * (block_idx + 1), self.ends[word_idx]
                )
                ^ mix64(block_idx)
            ),
        )
        return mix64(state)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``window_size`` words within a text."""
        text_idx, word_offsets = ragged_indices(
            np.maximum(self.counts - window_size + 1, 0)
        )
        return text_idx, self.firsts[text_idx] + word_offsets

    def passage(self, text_idx: int, start: int, end: int) -> bytes:
        """Return words ``start`` to ``end`` (exclusive) of one text, including the whitespace between them."""
        first_word = self.firsts[text_idx]
        return self.data[
            self.starts[first_word + start] : self.ends[first_word + end - 1]
        ].tobytes()

    def without(self, text_idx: int, spans: Iterable[tuple[int, int]]) -> bytes:
        """Return one text with the given word spans and their trailing whitespace removed. Spans must be ascending."""
        first_word, segments = self.firsts[text_idx], []
        cursor = self.offsets[text_idx]
        text_end = self.offsets[text_idx + 1] - 1
        for start, end in spans:
            segments.append(self.data[cursor : self.starts[first_word + start]])
            cursor = (
                self.starts[first_word + end]
                if end < self.counts[text_idx]
                else text_end
            )
        result = b"".join([*segments, self.data[cursor:text_end]])
        return result.rstrip() if cursor == text_end else result
