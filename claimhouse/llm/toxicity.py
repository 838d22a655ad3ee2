"""Toxicity scoring with a bag-of-subwords classifier, based on Joulin et al., "Bag of Tricks for Efficient Text
Classification" (2016).

A text is represented by the mean embedding of its words' character n-grams and classified by a linear softmax layer.
The embeddings and the classifier are trained jointly. An unseen misspelling of an insult still shares most of its
n-grams with the correct spelling, so it gets a similar embedding.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, zeroifnull

from claimhouse.llm.arrays import lengths_to_offsets, find_runs
from claimhouse.llm.characters import CharacterBatch
from claimhouse.llm.rows import unwrap_rows, wrap_rows
from claimhouse.llm.sampling import bounded_sample, uniform_hash, resolve_labels
from claimhouse.llm.words import rebatch_by_bytes, make_text_udf
from claimhouse.storage import materialise, drop_scratch_tables

NGRAM_LENGTHS = (3, 4, 5)
HASH_BITS = 20
EMBEDDING_DIM = 8
# The change in a typical toxic text's log-odds from one gradient step on that text alone.
BASE_LEARNING_RATE = 200.0
# N-grams whose mean relative frequency is below this value are treated as equally rare.
RARE_SHARE = 5e-4


class TrainingConfig(NamedTuple):
    """Training hyperparameters, including per-class caps on the number of documents and bytes of text sampled."""

    documents_per_class: int = 4000
    bytes_per_class: int = 8 << 20
    steps: int = 250
    batch_size: int = 64
    learning_rate: float = 1.0
    seed: int = 0


class NgramBag(NamedTuple):
    """A training text's distinct n-grams, as row indices into the embedding matrix, and their relative frequencies."""

    grams: np.ndarray
    shares: np.ndarray


class SubwordModel(NamedTuple):
    """The n-gram hash slots seen in training, their embeddings (zero for unseen slots) and a two-class softmax layer.

    There are at most 2^20 slots, so the broadcast size never exceeds 40 MiB.
    """

    slots: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        # Mean pooling and the output weights are both linear, so each embedding can be projected to a scalar first.
        slot_logits = np.zeros((1 << HASH_BITS) + 1, np.float32)
        slot_logits[self.slots] = self.vectors @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        characters = CharacterBatch(texts)
        offsets = lengths_to_offsets(characters.lengths)[:-1]
        logit_sums = np.zeros(len(texts))
        ngram_counts = np.zeros(len(texts))
        for slots in characters.gram_slots(NGRAM_LENGTHS, HASH_BITS):
            logit_sums += np.add.reduceat(slot_logits.take(slots), offsets)
            ngram_counts += characters.lengths - np.add.reduceat(
                slots >> HASH_BITS, offsets, dtype=np.uint32
            )
        return (
            1
            + np.tanh(
                (logit_sums / np.maximum(ngram_counts, 1) + self.bias[1] - self.bias[0])
                / 2
            )
        ) / 2


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train on a bounded sample of whole documents whose ``doc_id`` has a non-null ``toxic`` in ``labels``.

    Both classes are sampled with the same limits, so rare toxic documents are well represented. If one class has no
    examples, every text scores close to the other class; with no examples at all, every text scores close to 0.
    """
    doc_sizes = docs.groupBy("doc_id").agg(
        F.sum(zeroifnull(octet_length("text")) + 8).alias("bytes")
    )
    labelled = materialise(doc_sizes.join(resolve_labels(labels, "toxic"), "doc_id"))
    eligible = labelled.filter(col("bytes") <= config.bytes_per_class)
    non_toxic, toxic = (
        bounded_sample(
            eligible.filter(col("label") == label), config.documents_per_class, "doc_id"
        )
        for label in (False, True)
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy(uniform_hash("doc_id"))
    )
    selected = (
        non_toxic.union(toxic)
        .withColumn("through", cumulative_bytes)
        .filter(col("through") <= config.bytes_per_class)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(selected.select("doc_id", "label")), "doc_id")
        .toArrow()
    )
    drop_scratch_tables(labelled)
    return train(
        sample.sort_by([("doc_id", "ascending"), ("text", "ascending")]), config
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

    The score depends only on the full text, so duplicate rows get the same score. A null or empty text is scored by
    the bias alone. Existing output columns are replaced and others pass through. Empty input gives an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))
    score_udf = make_text_udf(
        lambda texts: pa.array(SubwordModel(*model_bc.value).scores(texts)), "double"
    )
    rows = wrap_rows(docs, score=score_udf("text"))
    return unwrap_rows(
        rows, score=col("score"), predicted=(col("score") >= threshold).cast("int")
    )


def train(sample: pa.Table, config: TrainingConfig = TrainingConfig()) -> SubwordModel:
    """Minimise the cross-entropy of ``label`` given ``text``, using class-balanced mini-batches."""
    labels = sample["label"].to_numpy().astype(int)
    idx_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    rng = np.random.default_rng(config.seed)
    weights = rng.normal(0, 1, (EMBEDDING_DIM, 2))
    if not all(map(len, idx_by_class)):
        bias = np.log([len(idx_by_class[0]) + 1, len(idx_by_class[1]) + 0.01])
        return SubwordModel(
            np.zeros(0, int), np.zeros((0, EMBEDDING_DIM)), weights, bias
        )

    slots, bags = _build_ngram_bags(sample)
    embeddings = np.zeros((len(slots), EMBEDDING_DIM), np.float32)
    bias = np.zeros(2)
    step_sizes, damping = _step_sizes(bags, idx_by_class, len(slots))
    for step in range(config.steps):
        batch = np.concatenate(
            [
                rng.choice(class_idx, config.batch_size // 2)
                for class_idx in idx_by_class
            ]
        )
        text_idx = np.repeat(np.arange(len(batch)), [len(bags[i].grams) for i in batch])
        ngram_idx, freqs = (
            np.concatenate(parts) for parts in zip(*[bags[i] for i in batch])
        )
        weight_diff = (weights[:, 1] - weights[:, 0]).astype(np.float32)
        logits = (
            np.bincount(
                text_idx, freqs * (embeddings @ weight_diff)[ngram_idx], len(batch)
            )
            + bias[1]
            - bias[0]
        )
        # With two classes the softmax errors are equal and opposite, so one value per text represents both.
        error = ((1 + np.tanh(logits / 2)) / 2 - labels[batch]) / len(batch)
        ngram_grad = np.bincount(
            ngram_idx, freqs * (error * damping[batch])[text_idx], len(slots)
        ).astype(np.float32)
        learning_rate = config.learning_rate * (1 - step / config.steps)
        weights -= learning_rate * np.outer(ngram_grad @ embeddings, [-1, 1])
        embeddings -= np.outer(
            learning_rate * step_sizes * ngram_grad,
            weight_diff / (weight_diff @ weight_diff),
        )
        bias -= learning_rate * error.sum() * np.array([-1, 1])
    return SubwordModel(slots, embeddings, weights, bias)


def _build_ngram_bags(sample: pa.Table) -> tuple[np.ndarray, list[NgramBag]]:
    """Return the hash slots that occur in the sample and the bag of n-grams for each text."""
    bags, seen = [], np.zeros(1 << HASH_BITS, bool)
    for chunk in rebatch_by_bytes(sample.to_batches()):
        characters = CharacterBatch(chunk["text"])
        chunk_slots = np.stack(
            list(characters.gram_slots(NGRAM_LENGTHS, HASH_BITS)), axis=1
        )
        for text_slots in np.split(
            chunk_slots, lengths_to_offsets(characters.lengths)[1:-1]
        ):
            sorted_slots = np.sort(text_slots[text_slots < len(seen)])
            run_starts, counts = find_runs(sorted_slots)
            seen[sorted_slots[run_starts]] = True
            bags.append(
                (
                    sorted_slots[run_starts],
                    (counts / max(len(sorted_slots), 1)).astype(np.float32),
                )
            )
    slot_to_idx = (np.cumsum(seen) - 1).astype(np.int32)
    return np.flatnonzero(seen), [
        NgramBag(slot_to_idx[slots], freqs) for slots, freqs in bags
    ]


def _step_sizes(
    bags: Sequence[NgramBag], idx_by_class: Sequence[np.ndarray], grams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a step size for each embedding and a damping factor of at most 1 for each text.

    A few insults barely change the mean embedding of a long text, so plain gradient descent would learn them very
    slowly. The step size therefore grows with an n-gram's rarity and with how unevenly it is distributed across the
    classes. Texts whose updates would then overshoot, such as very short ones, are damped.
    """
    doc_counts = np.zeros((2, grams))
    term_freqs = np.zeros(grams)
    for label, class_idx in enumerate(idx_by_class):
        for bag in (bags[i] for i in class_idx):
            doc_counts[label, bag.grams] += 1
            term_freqs[bag.grams] += bag.shares / len(class_idx)
    expected_counts = np.outer(
        [len(class_idx) / len(bags) for class_idx in idx_by_class],
        doc_counts.sum(axis=0),
    )
    log_likelihood_ratio = (
        doc_counts * np.log(np.maximum(doc_counts, 1) / expected_counts)
    ).sum(axis=0)
    step_sizes = np.maximum(log_likelihood_ratio, 0) / (term_freqs + RARE_SHARE)
    logit_deltas = np.array([bag.shares**2 @ step_sizes[bag.grams] for bag in bags])
    median_delta = max(np.median(logit_deltas[idx_by_class[1]]), 1e-9)
    return (step_sizes * BASE_LEARNING_RATE / median_delta).astype(
        np.float32
    ), median_delta / np.maximum(logit_deltas, median_delta)
