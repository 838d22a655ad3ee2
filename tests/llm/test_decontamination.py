"""Test that winnowing flags exactly the same words as a brute-force comparison of all windows."""

import random
import re
from collections import Counter

import pytest

from claimhouse.llm.decontamination import measure_contamination, drop_contaminated
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_words,
    table,
)
from tests.support import row_multiset

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(texts, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = re.findall(WORD_PATTERN, lower_ascii(text))
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in enumerate(texts):
        words = re.findall(WORD_PATTERN, lower_ascii(text))
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_ids - {None})
        )


def assert_matches_brute_force(spark, texts, items, window=10, gram=5):
    result = measure_contamination(
        documents(spark, texts), table(spark, items, "benchmark"), window, gram
    )
    assert row_multiset(result) == Counter(brute_force(texts, items, window))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("window", "gram"), [(10, 5), (7, 1)])
def test_handles_frequent_hash_ties_in_two_word_vocabulary(spark, window, gram):
    rng = random.Random(window)
    texts = [
        " ".join(random_words(seed, rng.randrange(30), vocabulary=2))
        for seed in range(60)
    ]
    items = [
        (seed, " ".join(random_words(-seed, length, vocabulary=2)))
        for seed, length in enumerate([6, 9, 10, 11, 25], 1)
    ]
    assert_matches_brute_force(
        spark, [*texts, "w0 " * 40], [*items, (9, "w0 " * 12)], window, gram
    )


def test_handles_edge_case_texts_long_documents_and_short_items(spark):
    words = random_words(1, 200_000)
    items = [
        (1, " ".join(words[-10:])),
        (2, " ".join(words[50:59] + ["other"])),
        (None, " ".join(words[70:85])),
    ]
    items += [
        (3, "What IS... the é_x?"),
        (3, "What IS... the é_x?"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    assert_matches_brute_force(
        spark,
        [
            " ".join(words),
            "so, what is\nTHE é x",
            "what is the É x",
            "what is the",
            *EDGE_CASE_TEXTS,
        ],
        items,
    )


def test_shared_boilerplate_is_not_flagged(spark):
    phrase = "which of the following is the best answer to"
    items = [(i, f"{phrase} question{i}") for i in range(20_000)]
    assert_matches_brute_force(
        spark, [*(f"{phrase} riddle{i}" for i in range(20_000)), items[7][1]], items
    )


def test_drops_rows_by_text_regardless_of_id_and_extra_columns(spark):
    rows = [
        (1, "a secret answer"),
        (1, "a secret answer"),
        (1, "fine"),
        (None, "Secret answer!"),
        (None, None),
    ]
    schema = "doc_id long, text string, version string, words string"
    docs = table(spark, [(*row, "v", "w") for row in rows], schema)
    items = [(1, "secret answer")]
    clean_docs = drop_contaminated(docs, table(spark, items, "benchmark"))
    assert row_multiset(clean_docs) == Counter(
        [(1, "fine", "v", "w"), (None, None, "v", "w")]
    )


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, ["some words"], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])
