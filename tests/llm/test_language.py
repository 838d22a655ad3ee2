"""Tests for language identification accuracy on held-out documents and for estimated mixture proportions."""

import random
from collections import Counter

import numpy as np
import pytest

from claimhouse.llm import queries
from claimhouse.llm.language import (
    estimate_shares,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import documents, read_stored_rows, table
from tests.support import row_multiset

# Three synthetic languages.
SYLLABLES = {"aa": "ka ti mo ru sen", "bb": "sch ei ung ver ka", "cc": "ви да ло ну рь"}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(language, generate_text(language, 2000, seed=1)) for language in SYLLABLES]
    return fit_language_model(
        table(
            spark,
            [*rows, (None, "zzz"), ("dd", None), ("ee", "?!")],
            "lang string, text string",
        )
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.language_mixtures(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_estimates_mixture_shares_and_ignores_single_foreign_word(spark, model):
    texts = [
        generate_text("aa", 900)[:6000] + " " + generate_text("bb", 900)[:2000],
        " ".join(
            generate_text(language, 900)[:length]
            for language, length in (("aa", 1000), ("bb", 1500), ("cc", 2500))
        ),
        generate_text("bb", 400) + " mosenru " + generate_text("bb", 400),
        generate_text("aa", 100) + " " + generate_text("cc", 200_000),
    ]
    actual = [
        dict(row.languages)
        for row in sorted(identify_languages(documents(spark, texts), model).collect())
    ]
    expected = [
        {"aa": 0.75, "bb": 0.25},
        {"cc": 0.5, "bb": 0.3, "aa": 0.2},
        {"bb": 1},
        {"cc": 1, "aa": 0},
    ]
    assert actual == [pytest.approx(shares, abs=0.02) for shares in expected]
    assert list(map(list, actual)) == list(map(list, expected))


def test_expectation_maximisation_splits_ambiguous_observations_proportionally():
    likelihood = np.array([[1, 1, 1, 0, 1, 0], [0, 0, 0, 1, 1, 1]], float)
    shares, _ = estimate_shares(likelihood, np.array([5, 1]))
    assert shares == pytest.approx(np.array([[0.75, 0], [0.25, 1]]), abs=0.001)


def test_texts_without_letters_duplicate_rows_and_column_name_collisions(spark, model):
    rows = [(None, text, "s", "m") for text in (None, "", "12 + 3 🙂", "ДА", "ДА")]
    result = identify_languages(
        table(spark, rows, "doc_id long, text string, score string, mixture string"),
        model,
    )
    assert model.languages == list(SYLLABLES)
    assert Counter(
        (row.lang_pred, round(row.score), row.mixture) for row in result.collect()
    ) == {
        ("und", 0, "m"): 3,
        ("cc", 1, "m"): 2,
    }


def test_ties_and_empty_input(spark, model):
    tied_docs = table(
        spark, [("b", "same text"), ("a", "same text")], "lang string, text string"
    )
    assert row_multiset(
        identify_languages(tied_docs, fit_language_model(tied_docs)),
        "lang_pred",
        "score",
    ) == {("a", 0.5): 2}
    assert row_multiset(
        identify_languages(tied_docs, fit_language_model(tied_docs.limit(0))),
        "lang_pred",
        "score",
    ) == {("und", 0): 2}
    assert identify_languages(tied_docs.limit(0), model).collect() == []
