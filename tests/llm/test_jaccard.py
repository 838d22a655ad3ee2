"""Tests that the similarity join finds the same connected components as a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from claimhouse.llm import jaccard, queries
from claimhouse.llm.arrays import mix64
from claimhouse.llm.jaccard import drop_near_duplicates, similarity_join
from claimhouse.llm.signatures import PrefixScheme
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_words,
    split,
    read_stored_rows,
    table,
)
from tests.support import row_multiset


def is_similar(left, right, threshold_pct):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def shingles_of(text, shingle_size):
    words = split(lower_ascii(text))
    return {
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force(rows, shingle_size=5, threshold_pct=75):
    sets = {doc_id: shingles_of(text, shingle_size) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    for left, right in combinations(
        sorted(sets, key=lambda doc_id: len(sets[doc_id])), 2
    ):
        if 100 * len(sets[left]) >= threshold_pct * len(sets[right]) and is_similar(
            sets[left], sets[right], threshold_pct
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in sets.items()
    )


def brute_force_link_counts(rows, shingle_size=5, threshold_pct=75):
    sets = [(doc_id, shingles_of(text, shingle_size)) for doc_id, text in rows]
    return Counter(
        (
            doc_id,
            sum(
                is_similar(left, right, threshold_pct)
                for _, right in sets
                if right is not left
            ),
        )
        for doc_id, left in sets
    )


def generate_near_duplicates(seed, num_texts, num_words):
    """Generate texts by making small edits to earlier ones, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [random_words(seed, num_words)]
    while len(texts) < num_texts:
        words = list(rng.choice(texts[:6]))
        for _ in range(rng.randrange(num_words // 8 + 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = random_words(
                rng.random(), rng.randrange(3), vocabulary=9
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    assert row_multiset(queries.jaccard_components(spark, sample_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_near_threshold_components_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "DOCUMENTS_PER_BLOCK", 8)
    texts = [
        text
        for seed, length in enumerate([6, 17, 40, 66, 130])
        for text in generate_near_duplicates(seed, 80, length)
    ]
    random.Random(0).shuffle(texts)
    components, links = similarity_join(
        documents(spark, texts), 2, PrefixScheme(80, (3, 20))
    )
    assert row_multiset(components) == brute_force(enumerate(texts), 2, 80)
    assert all(
        is_similar(*[shingles_of(texts[doc_id], 2) for doc_id in link], 80)
        for link in links.collect()
    )


def test_large_near_duplicate_cluster_needs_about_one_link_per_document(spark):
    words = random_words(0, 150)
    texts = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 + 1 :]])
        for i in range(3000)
    ]
    components, links = similarity_join(documents(spark, texts))
    assert (
        row_multiset(components, "component_id") == {(0,): 3000}
        and links.count() < 3100
    )


def test_edge_case_texts_and_threshold_boundary(spark):
    long_words = random_words(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "a b c",
        "É",
        "é",
        " ".join(long_words),
        " ".join(long_words[9:]),
    ]
    texts += [" ".join(random_words(2, 8)[:count]) for count in (7, 8)] + [
        " ".join(random_words(3, 104)[:n]) for n in (78, 104)
    ]
    assert row_multiset(
        similarity_join(documents(spark, texts)).components
    ) == brute_force(enumerate(texts))


def test_duplicate_and_null_ids_and_column_name_collisions(spark):
    rows = [
        (-1, "a b"),
        (-1, "a b"),
        (2, "a b"),
        (2, "c d"),
        (3, "c d"),
        (None, "a b"),
        (4, ""),
        (5, ""),
    ]
    schema = "doc_id long, text string, component_id string, size string"
    docs = table(spark, [(*row, "c", "n") for row in rows], schema)
    expected = [(-1, "a b"), (-1, "a b"), (None, "a b"), (4, ""), (5, "")]
    assert row_multiset(drop_near_duplicates(docs)) == Counter(
        (*row, "c", "n") for row in expected
    )


def test_counts_links_across_blocks_duplicates_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "DOCUMENTS_PER_BLOCK", 8)
    texts = [
        text
        for seed, length in enumerate([6, 40, 130])
        for text in generate_near_duplicates(seed, 70, length)
    ]
    # Each group of three texts differs only in words unique to each text: two such words allow a link, four do not.
    for num_unique in (2, 4):
        texts += [
            " ".join(
                random_words(num_unique + 10, 20)
                + [f"{name}{num_unique}-{n}" for n in range(num_unique)]
            )
            for name in "abc"
        ]
    rows = [
        *enumerate(texts + texts[::3] + EDGE_CASE_TEXTS * 2),
        (0, texts[0]),
        (1, texts[100]),
    ]
    docs = table(
        spark,
        [(*row, "n") for row in (*rows, (None, texts[0]))],
        "doc_id long, text string, n_links string",
    )
    components = similarity_join(
        docs, 2, PrefixScheme(80, (3, 20)), count_links=True
    ).components
    assert row_multiset(components, "doc_id", "n_links") == brute_force_link_counts(
        rows, 2, 80
    ) + Counter([(None, None)])


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input(spark, count_links):
    assert (
        similarity_join(
            documents(spark, []), count_links=count_links
        ).components.collect()
        == []
    )


@pytest.mark.parametrize("percent", [49, 75, 90, 100])
@pytest.mark.parametrize("class_limits", [(), (0,), (0, 0), (5, 30)])
def test_similar_sets_share_a_signature_within_size_bounds(percent, class_limits):
    texts = [
        text
        for seed, size in enumerate([3, 9, 16, 33, 64])
        for text in generate_near_duplicates(seed, 35, size)
    ]
    sets = [{int(word[1:]) for word in text.split()} for text in texts if text]
    frequency = Counter(token for tokens in sets for token in tokens)
    shared = [
        sorted((frequency[token], token) for token in tokens if frequency[token] > 1)
        for tokens in sets
    ]
    counts, tokens = np.array([entry for entries in shared for entry in entries]).T
    shared_sizes, sizes = (
        np.array([len(items) for items in collections])
        for collections in (shared, sets)
    )
    scheme = PrefixScheme(percent, class_limits)
    size_bounds = [{} for _ in sets]
    for set_index, signature, max_size in zip(
        *scheme.signatures(mix64(tokens), counts, shared_sizes, sizes)
    ):
        size_bounds[set_index][signature] = max_size
    for left, right in combinations(range(len(sets)), 2):
        if is_similar(sets[left], sets[right], percent):
            common = size_bounds[left].keys() & size_bounds[right].keys()
            assert any(
                size_bounds[left][key] >= sizes[right]
                and size_bounds[right][key] >= sizes[left]
                for key in common
            )
