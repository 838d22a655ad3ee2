"""Hashed character n-gram features for the language and toxicity models."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
_SEPARATOR_BYTES = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
_TO_SPACES = bytes.maketrans(_SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES))


class CharacterBatch:
    """A batch of lowercased texts stored as one flat array of code points, with a space on each side of each text.

    Non-alphanumeric ASCII characters are replaced with spaces. Null texts are treated as empty.
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        padded = [
            f" {(text or b'').translate(_TO_SPACES).decode(errors='replace').lower()} "
            for text in encoded
        ]
        self.lengths = np.array([len(text) for text in padded], np.int64)
        self.points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")

    def gram_slots(
        self, ngram_sizes: Sequence[int], hash_bits: int
    ) -> Iterator[np.ndarray]:
        """For each n-gram size (2 or more), yield the hash bucket of the n-gram starting at each character.

        An n-gram stays within one word and its two surrounding spaces. Positions with no valid n-gram get the
        sentinel bucket ``2**hash_bits``.
        """
        n_chars = len(self.points)
        code_points = np.concatenate(
            [self.points, np.full(max(ngram_sizes), SPACE, np.uint32)]
        )
        is_space = code_points == SPACE
        state = code_points[:n_chars].copy()
        is_invalid = np.zeros(n_chars, bool)
        for offset in range(1, max(ngram_sizes)):
            # Both multipliers are xxHash32 primes.
            state *= np.uint32(0x9E3779B1)
            state += code_points[offset : offset + n_chars]
            is_invalid |= (
                is_space[offset - 1 : offset - 1 + n_chars]
                if offset > 1
                else is_space[:n_chars] & is_space[1 : n_chars + 1]
            )
            if offset + 1 in ngram_sizes:
                yield np.maximum(
                    state * np.uint32(0x85EBCA77) >> (32 - hash_bits),
                    is_invalid.astype(np.uint32) << hash_bits,
                )
