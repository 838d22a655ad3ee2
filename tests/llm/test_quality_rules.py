"""Tests for quality metrics against a Python reference, rule ordering by rejections per cost, and short-circuiting."""

from collections import Counter

from pyspark.sql.functions import length, raise_error, repeat, sha2

from claimhouse.llm import queries
from claimhouse.llm.quality_rules import (
    STANDARD_RULES,
    Rule,
    apply_rules,
    order_rules,
    plan_cascade,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    split,
    read_stored_rows,
    table,
)
from tests.support import row_multiset


def measures(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_corpus_matches_reference_metrics_and_labels(spark, sample_dir):
    rows = {
        row.doc_id: row for row in queries.quality_cascade(spark, sample_dir).collect()
    }
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == {
        doc_id: measures(text) for doc_id, text in texts
    }
    for doc_id, quality in read_stored_rows(sample_dir, "labels", "doc_id", "quality"):
        assert rows[doc_id].kept == (quality == 1 and not rows[doc_id].base_failed)


def test_metrics_for_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c\na b c\n\n \n \na b c\r\n<#>",
        " ".join(random_words(0, 200_000, 70)),
    ]
    result = apply_rules(
        documents(spark, texts), STANDARD_RULES, queries.REPORTED_MEASURES
    )
    assert row_multiset(result, *queries.REPORTED_MEASURES) == Counter(
        map(measures, texts)
    )


def test_each_standard_rule_rejects_violating_text(spark):
    words = random_words(0, 60)
    text_by_rule = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:30] * 2),
        "repeated_lines": "\n".join([" ".join(words), *["menu"] * 9]),
        "symbols": "## ".join(words),
        "shouting": "X ".join(words).replace("w", "WW"),
        "few_letters": " ".join(words).replace("w", "1"),
        "odd_word_length": " ".join(word * 5 for word in words),
    }
    result = apply_rules(documents(spark, text_by_rule.values()), STANDARD_RULES)
    assert row_multiset(result, "rejected_by", "text", "kept") == Counter(
        (*case, not case[0]) for case in text_by_rule.items()
    )


def test_rule_made_redundant_by_cheaper_rule_runs_last():
    rules = [Rule(name, None) for name in ("slow", "copy", "cheap")]
    rejections = (
        [(False, True, True)] * 6
        + [(True, False, False)] * 2
        + [(False, False, False)] * 2
    )
    steps = order_rules(rules, [10.0, 2.0, 1.0], rejections)
    assert [(step.rule.name, step.rejected_share) for step in steps] == [
        ("cheap", 0.6),
        ("slow", 0.5),
        ("copy", 0),
    ]


def test_cheaper_rule_runs_first_when_rejection_rates_are_equal(spark):
    slow_rule = Rule(
        "slow",
        lambda columns: length(sha2(repeat(columns["text"], 2_000_000), 512)) > 0,
    )
    steps = plan_cascade(
        documents(spark, ["some text"] * 20),
        [slow_rule, Rule("fast", lambda columns: columns["n_words"] > 0)],
    )
    assert [step.rule.name for step in steps] == ["fast", "slow"]


def test_later_rules_are_not_evaluated_for_rejected_documents(spark):
    failing_rule = Rule(
        "failing", lambda columns: raise_error(columns["text"]).isNull()
    )
    result = apply_rules(
        documents(spark, ["short", None]), [STANDARD_RULES[0], failing_rule]
    )
    assert row_multiset(result, "rejected_by", "kept") == Counter(
        {("too_short", False): 2}
    )


def test_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs = table(
        spark,
        [(None, "a", "w", "k")] * 2,
        "doc_id long, text string, words string, kept string",
    )
    assert row_multiset(apply_rules(docs)) == Counter(
        {(None, "a", "w", False, "too_short"): 2}
    )
    assert apply_rules(documents(spark, [])).collect() == []
