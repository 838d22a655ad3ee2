"""A language-agnostic classifier that separates prose from low-quality text using surface features.

The model is a logistic regression on character class fractions, word lengths and word repetition.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit

from claimhouse.llm.arrays import lengths_to_offsets, ngram_hashes, find_runs
from claimhouse.llm.words import WordBatch, make_text_udf

# Unlisted bytes, such as lowercase letters and non-ASCII bytes, fall into an implicit default class.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "|",
    "#*$%&^~",
    "<>{}[]=/\\_@",
)
NUM_FEATURES = len(BYTE_CLASSES) + 6
NEWTON_STEPS = 25


class ProseModel(NamedTuple):
    """Each feature's coefficient and training range, and the prior log-odds of good documents in the training data."""

    coefficients: list[float]
    ranges: list[tuple[float, float]]
    intercept: float
    prior_log_odds: float

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds that a document with these :func:`shape_features` is good.

        Features are clipped to their training range so that an outlier, such as extreme length, cannot dominate.
        """
        bounds = enumerate(self.ranges)
        clipped = [
            least(greatest(features[index], lit(low)), lit(high))
            for index, (low, high) in bounds
        ]
        return sum(
            (value * weight for value, weight in zip(clipped, self.coefficients)),
            lit(self.intercept),
        )


def shape_features(text: Column) -> Column:
    """Extract an array of ``NUM_FEATURES`` features from the full text. Null text is treated as empty."""
    return make_text_udf(_extract_features, "array<float>")(text)


def fit_prose_model(sample: pa.Table, l2_penalty: float = 1.0) -> ProseModel:
    """Fit a boolean ``label`` on ``features`` by Newton's method. An empty sample gives every text log-odds of 0."""
    if not len(sample):
        return ProseModel([], [], 0.0, 0.0)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .astype(float)
    )
    labels = sample["label"].to_numpy().astype(float)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    weights = np.zeros(NUM_FEATURES + 1)
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + l2_penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + l2_penalty * weights
        )
    coefficients = weights[:-1] / scale
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    ranges = list(zip(features.min(axis=0).tolist(), features.max(axis=0).tolist()))
    return ProseModel(
        coefficients.tolist(),
        ranges,
        float(weights[-1] - coefficients @ mean),
        float(prior),
    )


def _extract_features(texts: pa.Array) -> pa.ListArray:
    words = WordBatch(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_indices, _ = words.windows(1)

    def average_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    fractions = [
        *_byte_class_fractions(words),
        average_by_text(lengths <= 3),
        average_by_text(
            np.concatenate(
                [
                    [False],
                    (hashes[1:] == hashes[:-1])
                    & (text_indices[1:] == text_indices[:-1]),
                ]
            )[: len(text_indices)]
        ),
        _repeated_ngram_fraction(words, hashes, 1),
        _repeated_ngram_fraction(words, hashes, 3),
    ]
    features = np.column_stack(
        [
            *np.sqrt(fractions),
            np.log1p(average_by_text(lengths)),
            np.log1p(words.counts),
        ]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.full(len(texts), NUM_FEATURES)),
        features.astype(np.float32).ravel(),
    )


def _byte_class_fractions(words: WordBatch) -> np.ndarray:
    """Return the fraction of bytes in each of the ``BYTE_CLASSES``, with one row per class and one column per text."""
    num_classes = len(BYTE_CLASSES) + 1
    class_lookup = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES):
        class_lookup[list(chars.encode())] = class_id
    sizes = np.diff(words.offsets)
    bin_indices = np.repeat(np.arange(len(sizes)) * num_classes, sizes)
    bin_indices += class_lookup.take(words.data)
    return (
        np.bincount(bin_indices, minlength=len(sizes) * num_classes)
        .reshape(-1, num_classes)
        .T[:-1]
        / sizes
    )


def _repeated_ngram_fraction(
    words: WordBatch, hashes: np.ndarray, ngram_length: int
) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier n-gram in the same text."""
    text_indices, starts = words.windows(ngram_length)
    keys = np.sort(
        text_indices << 44
        | (ngram_hashes(hashes, ngram_length)[starts] >> 20).astype(np.int64)
    )
    total, distinct = (
        np.bincount(indices, minlength=len(words.counts))
        for indices in (text_indices, text_indices[find_runs(keys)[0]])
    )
    return (total - distinct) / np.maximum(total, 1)
