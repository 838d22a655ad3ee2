"""Identify the languages in a document and estimate the proportion of each.

A document is modeled as a mixture: each short segment is drawn from one language's character n-gram model.
Expectation-maximization estimates the proportions for increasingly large sets of languages. The set with the highest
likelihood after a per-language penalty is selected, so that an isolated name does not count as a second language.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when, zeroifnull

from claimhouse.llm.arrays import lengths_to_offsets, ragged_indices
from claimhouse.llm.characters import CharacterBatch
from claimhouse.llm.exchange import Batches
from claimhouse.llm.rows import unwrap_rows, wrap_rows
from claimhouse.llm.words import rebatch_by_bytes, make_text_udf

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 4)
HASH_BITS = 17
# Caps the size of the broadcast model at 128 MiB.
MAX_LANGUAGES = 256
# Interpolation weight of the all-language average, so that an unseen n-gram never has zero probability.
SMOOTHING = 0.01
SEGMENT_CHARACTERS = 48
EM_STEPS = 6


class LanguageModel(NamedTuple):
    """Per-language log-probabilities of each n-gram hash slot, with a final column of zeros for 'no n-gram'."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on every ``text`` with a ``lang``. Only per-language totals are collected to the driver."""
    labeled_docs = docs.select(col("lang").cast("string"), "text").dropna()
    if labeled_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages.")
    partial_counts = labeled_docs.mapInArrow(
        _count_ngrams, "lang string, slot long, grams long"
    )
    totals = (
        partial_counts.groupBy("lang", "slot")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((len(languages), 1 << HASH_BITS), np.float32)
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["slot"].to_numpy()] = totals["grams"].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = (probs.sum(axis=0) + 1 / (1 << HASH_BITS)) / (len(languages) + 1)
    return LanguageModel(
        languages,
        np.pad(
            np.log((1 - SMOOTHING) * probs + SMOOTHING * background_probs),
            [(0, 0), (0, 1)],
        ),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    max_mixture_size: int = 3,
    penalty: float = 20.0,
) -> DataFrame:
    """Add ``languages`` (``lang`` and ``share``, largest first), the primary language ``lang_pred`` and its ``score``.

    The score is the primary language's share before unlikely languages are pruned. Each additional language, up to
    ``max_mixture_size``, must improve the log-likelihood by ``penalty`` times the log of the number of segments.
    Predictions use the full text and no other column. Texts that are null or have no letters get 'und' with score 0,
    as do all texts if the model has no languages. Ties are broken by language name, ascending. Existing columns with
    output names are overwritten and others pass through. Empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    schema = (
        "struct<score: double, languages: array<struct<lang: string, share: double>>>"
    )
    predict_udf = make_text_udf(
        lambda texts: _predict_mixtures(
            texts, LanguageModel(*broadcast_model.value), max_mixture_size, penalty
        ),
        schema,
    )
    mixture = predict_udf(col("text")) if model.languages else lit(None).cast(schema)
    predictions = wrap_rows(docs, mixture=when(col("text").rlike(r"\p{L}"), mixture))
    return unwrap_rows(
        predictions,
        lang_pred=coalesce(col("mixture.languages")[0].lang, lit(UNDETERMINED)),
        score=zeroifnull("mixture.score"),
        languages=coalesce("mixture.languages", array()),
    )


def estimate_shares(
    likelihood: np.ndarray, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each document's language shares and log-likelihood with vectorized expectation-maximization.

    ``likelihood`` has one row per language and one column per segment; document ``d`` spans the next
    ``segment_counts[d]`` columns.
    """
    doc_offsets = lengths_to_offsets(segment_counts)[:-1]
    joint = likelihood / len(likelihood)
    for _ in range(EM_STEPS if len(likelihood) > 1 else 1):
        shares = (
            np.add.reduceat(joint / joint.sum(axis=0), doc_offsets, axis=1)
            / segment_counts
        )
        joint = likelihood * np.repeat(shares, segment_counts, axis=1)
    return shares, np.add.reduceat(np.log(joint.sum(axis=0)), doc_offsets)


def _count_ngrams(batches: Batches) -> Batches:
    totals: dict[str, np.ndarray] = {}
    for batch in rebatch_by_bytes(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            characters = CharacterBatch(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for slots in characters.gram_slots(NGRAM_LENGTHS, HASH_BITS):
                totals[language] = (
                    totals.get(language, 0)
                    + np.bincount(slots, minlength=(1 << HASH_BITS) + 1)[:-1]
                )
    for language, counts in totals.items():
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(slots)),
                "slot": slots,
                "grams": counts[slots],
            }
        )


def _segment_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's per-language likelihoods, relative to its maximum, and the segment count of each text."""
    characters = CharacterBatch(texts)
    segment_counts = np.maximum(characters.lengths // SEGMENT_CHARACTERS, 1)
    text_indices, segment_indices = ragged_indices(segment_counts)
    starts = (
        lengths_to_offsets(characters.lengths)[text_indices]
        + segment_indices * SEGMENT_CHARACTERS
    )
    log_likelihood = np.zeros((len(model.languages), len(starts)))
    for slots in characters.gram_slots(NGRAM_LENGTHS, HASH_BITS):
        slot_indices = slots.astype(np.intp)
        log_likelihood += [
            np.add.reduceat(log_probs.take(slot_indices), starts)
            for log_probs in model.log_probabilities
        ]
    # Average over n-gram lengths, since they all cover the same characters. The lower bound avoids log(0).
    return (
        np.exp(
            np.maximum(
                (log_likelihood - log_likelihood.max(axis=0)) / len(NGRAM_LENGTHS), -100
            )
        ),
        segment_counts,
    )


def _predict_mixtures(
    texts: pa.Array, model: LanguageModel, max_mixture_size: int, penalty: float
) -> pa.StructArray:
    likelihood, segment_counts = _segment_likelihoods(texts, model)
    unpruned_shares, _ = estimate_shares(likelihood, segment_counts)
    ranking = np.argsort(-unpruned_shares, axis=0, kind="stable")[:max_mixture_size]
    ranked_likelihood = np.take_along_axis(
        likelihood, np.repeat(ranking, segment_counts, axis=1), axis=0
    )

    best_objective, shares = np.full(len(texts), -np.inf), np.zeros(ranking.shape)
    for mixture_size in range(1, len(ranking) + 1):
        candidate_shares, objective = estimate_shares(
            ranked_likelihood[:mixture_size], segment_counts
        )
        objective -= penalty * mixture_size * np.log1p(segment_counts)
        improved = objective > best_objective
        best_objective[improved], shares[:mixture_size, improved] = (
            objective[improved],
            candidate_shares[:, improved],
        )

    order = np.argsort(-shares, axis=0, kind="stable")
    ranking, shares = (
        np.take_along_axis(values, order, axis=0).T for values in (ranking, shares)
    )
    names = pa.array(model.languages).take(ranking[shares > 0])
    entries = pa.StructArray.from_arrays([names, shares[shares > 0]], ["lang", "share"])
    score = np.minimum(unpruned_shares[ranking[:, 0], np.arange(len(texts))], 1)
    languages = pa.ListArray.from_arrays(
        lengths_to_offsets((shares > 0).sum(axis=1)), entries
    )
    return pa.StructArray.from_arrays([score, languages], ["score", "languages"])
