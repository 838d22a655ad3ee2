"""Tests for quality classifier accuracy on held-out documents and for site priors based on between-site variance."""

from collections import Counter
from math import log

import pytest
from pyspark.sql.functions import col

from claimhouse.llm.site_quality import (
    MAX_PRIOR_DOCUMENTS,
    Site,
    drop_low_quality,
    estimate_prior_strength,
    score_quality,
    apply_site_priors,
)
from claimhouse.llm.tables import read_corpus
from tests.llm.support import EDGE_CASE_TEXTS, random_words, read_stored_rows, table
from tests.support import row_multiset


def test_held_out_accuracy(spark, sample_dir):
    train_labels = read_corpus(spark, sample_dir, "labels").filter("doc_id % 3 > 0")
    scores = score_quality(
        read_corpus(spark, sample_dir), train_labels, Site.of_source(), max_examples=200
    )
    predictions = {row.doc_id: row.score >= 0.5 for row in scores.collect()}
    held_out = [
        row
        for row in read_stored_rows(sample_dir, "labels", "doc_id", "quality")
        if row[0] % 3 == 0
    ]
    assert sum(
        predictions[doc_id] == quality for doc_id, quality in held_out
    ) >= 0.98 * len(held_out)


def test_ambiguous_document_follows_site_prior_unless_site_is_sparse(spark):
    sites = [
        ("good", "a", 200, 5.0),
        ("good", "spam", 50, -5.0),
        ("bad", "a", 200, -5.0),
        ("sparse", "a", 1, -5.0),
    ]
    rows = [
        (host, path, False, log_odds)
        for host, path, count, log_odds in sites
        for _ in range(count)
    ]
    rows += [
        (*site[:2], True, 0.0)
        for site in [*sites, ("good", "new"), ("bad", None), (None, "a")]
    ]
    scored_docs = table(
        spark, rows, "host string, path string, doubtful boolean, log_odds double"
    )
    scores = {
        (row.host, row.path): row.score
        for row in apply_site_priors(scored_docs, 0.0).filter("doubtful").collect()
    }
    corpus_prior = scores[None, "a"]
    assert corpus_prior == pytest.approx(0.445, abs=0.002)
    assert (
        scores["bad", "a"] < scores["bad", None] < scores["sparse", "a"] < corpus_prior
    )
    assert (
        scores["good", "spam"]
        < 0.1
        < corpus_prior
        < scores["good", "new"]
        < scores["good", "a"]
    )


def test_training_prior_is_subtracted_from_log_odds(spark):
    scored_docs = table(
        spark,
        [(None, None, log(9)), (None, None, -log(9))],
        "host string, path string, log_odds double",
    )
    assert sorted(
        row.score for row in apply_site_priors(scored_docs, log(9)).collect()
    ) == pytest.approx([1 / 82, 0.5])


def test_estimates_prior_strength_by_method_of_moments(spark):
    def estimate_strength(*good_counts):
        rows = [
            (100, float(count), 200, float(sum(good_counts))) for count in good_counts
        ]
        return estimate_prior_strength(
            table(spark, rows, "n long, good double, parent_n long, parent_good double")
        )

    # An observed dispersion of 8, against 1 expected by chance, gives an intraclass correlation of 7 / 99.
    assert (
        estimate_strength(60, 40),
        estimate_strength(50, 50),
        estimate_strength(100, 0),
    ) == (13, MAX_PRIOR_DOCUMENTS, 1)


def test_parses_site_from_url(spark):
    urls = [
        ("https://WWW.Example.org/en/a/b.html?x=1",),
        ("http://example.org/top",),
        ("not a url",),
        (None,),
    ]
    sites = table(spark, urls, "url string").select(*Site.of_url(col("url")))
    assert row_multiset(sites) == Counter(
        [("example.org", "en"), ("example.org", ""), (None, None), (None, None)]
    )


def test_edge_case_texts_duplicate_and_null_ids_and_column_name_collisions(spark):
    good_texts = [" ".join(random_words(seed, 80)) for seed in range(20)]
    bad_texts = ["### ".join(random_words(seed, 80)) for seed in range(20)]
    labels = [(doc_id, int(doc_id < 20), None) for doc_id in range(40)] + [
        (0, None, None),
        (None, 0, 0),
        (1, 0, 0),
    ]
    good_rows = [
        *enumerate(good_texts),
        (0, good_texts[0]),
        (None, good_texts[1]),
        (50, " ".join(random_words(0, 200_000))),
    ]
    rows = [
        *good_rows,
        *enumerate(bad_texts, 20),
        (None, bad_texts[0]),
        (50, bad_texts[1]),
    ]
    schema = "doc_id long, text string, lang string, source string, score string, version string"
    docs = table(spark, [(*row, None, None, "s", "v") for row in rows], schema)
    result = drop_low_quality(docs, table(spark, labels, "labels"), Site.of_source())
    assert row_multiset(result) == Counter(
        (*row, None, None, "s", "v") for row in good_rows
    )


def test_no_labels_and_no_documents(spark):
    labels = table(spark, [], "labels")
    docs = table(
        spark, [(1, text, "a", "b", 0) for text in EDGE_CASE_TEXTS], "documents"
    )
    assert row_multiset(
        score_quality(docs, labels, Site.of_source()), "score"
    ) == Counter({(0.5,): len(EDGE_CASE_TEXTS)})
    assert score_quality(docs.limit(0), labels, Site.of_source()).collect() == []
