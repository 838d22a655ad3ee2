"""Tests that substring deduplication matches a brute-force sliding window, regardless of suffix partitioning."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimhouse.llm import queries, suffix_trees
from claimhouse.llm.arrays import ngram_hashes
from claimhouse.llm.substrings import remove_repeats, find_repeated_spans
from claimhouse.llm.words import WordBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    sha256,
    split,
    read_stored_rows,
    table,
)
from tests.support import row_multiset


def brute_force(rows, window):
    """Yield each document's ID, original word count and the words remaining after deduplication."""
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def assert_matches_brute_force(spark, texts, window, **options):
    result = remove_repeats(documents(spark, texts), window, **options).collect()
    expected = [
        (doc_id, count - len(remaining), remaining)
        for doc_id, count, remaining in brute_force(enumerate(texts), window)
    ]
    assert (
        sorted((row.doc_id, row.n_removed, split(row.text)) for row in result)
        == expected
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = brute_force(read_stored_rows(sample_dir, "documents", "doc_id", "text"), 20)
    expected = Counter(
        (doc_id, count, count - len(remaining), sha256(" ".join(remaining)))
        for doc_id, count, remaining in rows
    )
    assert row_multiset(queries.substring_dedup(spark, sample_dir)) == expected


@pytest.mark.parametrize("window", [1, 9])
def test_two_word_vocabulary_with_small_group_size(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(random_words(seed, rng.randrange(40), vocabulary=2))
        for seed in range(25)
    ]
    assert_matches_brute_force(spark, [*texts, *EDGE_CASE_TEXTS], window, group_size=40)


def test_edge_case_periodic_and_very_long_texts(spark):
    long_words = random_words(1, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 20,
        "b " * 21,
        "c d e " * 30,
        " ".join(long_words + long_words[5:24] + ["|"] + long_words[50:70]),
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            " ".join(long_words[1000:1019]),
            "\n".join(long_words[1000:1020]),
            *EDGE_CASE_TEXTS,
        ],
        20,
    )


def test_spans_are_maximal_and_other_whitespace_is_preserved(spark):
    docs = documents(
        spark, ["a b c d", " x\ty  a b\nc d\nz\n", "p\n\na b c ", "b c d", " q  r "]
    )
    assert row_multiset(remove_repeats(docs, 3), "text") == Counter(
        [("a b c d",), (" x\ty  z\n",), ("p",), ("",), (" q  r ",)]
    )
    spans = {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in find_repeated_spans(docs, 3).collect()
    }
    assert spans == {1: [(2, 6)], 2: [(1, 4)], 3: [(0, 3)]}


def test_duplicate_and_null_ids_and_column_name_collisions(spark):
    rows = [
        (-5, "a b c"),
        (-5, "a b c"),
        (2, "a b c d"),
        (2, "a b c d"),
        (2, "x y z w"),
        (None, "a b c"),
    ]
    schema = "doc_id long, text string, spans string, version string, row string, `a.b` string, n_removed string"
    result = remove_repeats(table(spark, [(*row, *"svrdn") for row in rows], schema), 3)
    expected = [
        (-5, "a b c", 0),
        (-5, "a b c", 0),
        (2, "d", 3),
        (2, "d", 3),
        (2, "x y z w", 0),
        (None, "a b c", 0),
    ]
    assert row_multiset(result) == Counter(
        (doc_id, text, *"svrd", num_removed) for doc_id, text, num_removed in expected
    )


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_hot_prefixes_are_extended_until_groups_fit_size_limit(spark):
    text = " ".join(f"the cat {word} the {word}" for word in random_words(0, 400))
    passages = table(
        spark,
        [(0, 0, 0, 2000, text)],
        "doc_id long, version int, start int, end int, text string",
    )
    depths = suffix_trees.path_depths(20)
    hot_prefixes = suffix_trees.find_hot_prefixes(
        passages, depths, total=1981, limit=50
    )
    prefixes = [
        ngram_hashes(WordBatch(pa.array([text])).hashes(), depth)[:1981]
        for depth in depths
    ]
    assert [len(level) for level in hot_prefixes] == [2, 1]
    assert (
        np.unique(
            suffix_trees.select_group_prefix(prefixes, hot_prefixes), return_counts=True
        )[1].max()
        <= 50
    )


def test_only_identical_paths_form_full_depth_nodes():
    paths = np.array(
        [[1, 2, 3], [1, 2, 4], [1, 2, 3], [9, 2, 3], [9, 2, 3], [9, 2, 3], [7, 2, 4]],
        np.uint32,
    )
    path_indices, node_ids = suffix_trees.find_full_depth_nodes(paths)
    assert [
        sorted(path_indices[node_ids == node_id]) for node_id in np.unique(node_ids)
    ] == [[0, 2], [3, 4, 5]]
