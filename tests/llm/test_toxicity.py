"""Tests that the subword toxicity model generalises to unseen documents and spellings. The insults are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimhouse.llm import queries, toxicity
from claimhouse.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity, train
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_stored_rows,
    table,
)
from tests.support import row_multiset


def remark(seed, insult=None, length=60):
    words = random_words(seed, length, vocabulary=300)
    for pos in random.Random(seed).sample(range(length), length // 20 if insult else 0):
        words[pos] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    insults = [
        ["blockheaded", "nincompoop", None, None, None][seed % 5] for seed in range(300)
    ]
    return train(
        pa.table(
            {
                "text": list(map(remark, range(300), insults)),
                "label": list(map(bool, insults)),
            }
        )
    )


def test_held_out_precision_and_recall(spark, large_dir):
    labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_detects_unseen_misspellings(model):
    texts = [
        remark(1000, word)
        for word in ("bl0ckheaded", "NINCOMPOOOP!", "blockheadded", None, "wonderful")
    ]
    assert (model.scores(pa.array(texts)) >= 0.5).tolist() == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_training_updates_embeddings_and_softmax_deterministically():
    sample = pa.table(
        {
            "text": ["you blockhead", "good day", "", None],
            "label": [True, False, False, True],
        }
    )
    untrained, trained, retrained = (
        train(sample, TrainingConfig(steps=steps)) for steps in (0, 20, 20)
    )
    assert not any(map(np.array_equal, untrained[1:], trained[1:]))
    assert all(map(np.array_equal, trained, retrained))


def test_edge_case_and_very_long_texts_duplicate_rows_and_column_name_collisions(
    spark, model
):
    text_with_toxic_suffix = remark(1, length=200_000) + " nincompoop" * 10_000
    rows = [
        (None, text, "s")
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, text_with_toxic_suffix]
    ]
    result = score_toxicity(
        table(spark, rows, "doc_id long, text string, score string"), model
    ).collect()
    assert [row.text for row in result if row.predicted] == [text_with_toxic_suffix]
    assert (
        len({(row.text, round(row.score, 9)) for row in result})
        == len(EDGE_CASE_TEXTS) + 1
    )


def test_training_sample_respects_class_limits_and_skips_null_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "train", lambda sample, config: sample)
    docs = documents(spark, ["x" * 92] * 30 + ["y"] * 30 + [None] * 5)
    labels = table(
        spark,
        [(n, None, int(n < 30) if n < 60 else None) for n in [*range(65), 0]],
        "labels",
    )
    sample = fit_toxicity(
        docs, labels, TrainingConfig(documents_per_class=10, bytes_per_class=450)
    )
    assert Counter(sample["label"].to_pylist()) == {True: 4, False: 10}


def test_no_labels_and_no_documents(spark):
    docs = documents(spark, ["some text"])
    untrained = fit_toxicity(docs, table(spark, [], "labels"))
    assert row_multiset(score_toxicity(docs, untrained), "predicted") == {(0,): 1}
    assert score_toxicity(docs.limit(0), untrained).collect() == []
