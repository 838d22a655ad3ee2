"""NumPy helpers for hashing and for ragged arrays (many short sequences concatenated into one flat array)."""

import numpy as np

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed uint64 values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` hashes. The result is indexed by start position."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    state = hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        state ^= state >> 29
        state *= GOLDEN_GAMMA
        state += hashes[offset : offset + n_ngrams]
    return mix64(state)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's sequence index and position in that sequence, given the sequence lengths."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - (np.cumsum(lengths) - lengths)[sequence_ids],
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all keys are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into contiguous slices, each exceeding ``limit`` by at most its last element's weight."""
    starts, lengths = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return [
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return whether each value occurs in ``sorted_values``, which must be in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def build_structured_array(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with the length of the first field passed. Omitted fields default to 0."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
