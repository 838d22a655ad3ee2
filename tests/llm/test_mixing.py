"""Tests for weighted token budgets, shortfall redistribution to the nearest nodes, and per-leaf prefix sampling."""

from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from claimhouse.llm import queries
from claimhouse.llm.mixing import Level, Recipe, allocate_leaf_budgets, mix_corpus
from claimhouse.llm.recipes import TRAINING_MIX
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import row_multiset

LEAVES = [
    ("a", "x", 10, 1),
    ("a", "y", 500, 1),
    ("a", None, 500, 1),
    ("b", "x", 900, 1),
    ("off", "x", 900, 1),
]


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        pytest.param(20, [5, 3, 2, 10], id="no shortage"),
        pytest.param(400, [10, 114, 76, 200], id="siblings make up for it"),
        pytest.param(3000, [10, 500, 500, 900], id="nothing can"),
    ],
)
def test_leaf_budgets_match_hand_computed_values(spark, budget, expected):
    recipe = Recipe(
        [Level("domain", {"off": 0}), Level("source", {"x": 5, "y": 3}, 2)],
        budget,
        max_epochs=1,
    )
    leaves = table(
        spark, LEAVES, "node_0 string, node_1 string, stock long, documents long"
    )
    budgets = {
        row[:2]: row.budget for row in allocate_leaf_budgets(leaves, recipe).collect()
    }
    assert budgets == {
        leaf[:2]: leaf_budget for leaf, leaf_budget in zip(LEAVES, expected)
    }


def test_subtree_shortfall_is_fully_redistributed_to_sibling_subtrees(spark):
    rows = [
        ("a", "x", 3, 1),
        ("a", "y", 4, 1),
        ("b", "x", 900, 1),
        ("c", "x", 900, 1),
        ("c", "y", 900, 1),
    ]
    leaves = table(
        spark, rows, "node_0 string, node_1 string, stock long, documents long"
    )
    budgets = allocate_leaf_budgets(
        leaves, Recipe([Level("domain"), Level("source")], 115, max_epochs=2)
    )
    assert [row.budget for row in sorted(budgets.collect())] == [6, 8, 51, 25, 25]


@pytest.mark.usefixtures("as_if_large")
def test_each_leaf_selects_longest_prefix_within_budget_regardless_of_partitioning(
    spark,
):
    rows = [
        (doc_id, "", "hot" if doc_id % 4 else "cold", doc_id % 17 + 1)
        for doc_id in range(400)
    ]
    schema = "doc_id long, text string, source string, size int"
    recipe = Recipe([Level("source")], 3000, 3, seed=7)
    all_rows = mix_corpus(
        table(spark, rows, schema, 1), replace(recipe, token_budget=10**9), col("size")
    ).collect()
    sampled_rows = mix_corpus(
        table(spark, rows, schema, 5), recipe, col("size")
    ).collect()
    assert len(all_rows) == 1200
    for source in ("hot", "cold"):
        ordered = sorted(
            (row for row in all_rows if row.source == source), key=lambda row: row[-2:]
        )
        prefix = [
            row
            for row, total in zip(ordered, accumulate(row.size for row in ordered))
            if total <= 1500
        ]
        assert sorted(row for row in sampled_rows if row.source == source) == sorted(
            prefix
        )
        assert [row.doc_id for row in ordered if row.epoch == 0] != [
            row.doc_id for row in ordered if row.epoch == 1
        ]


def test_edge_case_texts_duplicate_rows_column_name_collisions_and_empty_input(spark):
    rows = [
        (None, text, None, "e", "b")
        for text in [*EDGE_CASE_TEXTS[:4], "one", "long " * 200_000]
    ]
    schema = "doc_id long, text string, source string, epoch string, budget string"
    recipe = Recipe([Level("source")])
    result = mix_corpus(table(spark, rows, schema), recipe)
    assert row_multiset(result, "n_tokens", "epoch", "budget") == Counter(
        {(1, 0, "b"): 2, (200_000, 0, "b"): 1}
    )
    assert mix_corpus(table(spark, [], schema), recipe).collect() == []


def test_domain_token_shares_match_recipe_weights(spark, large_dir):
    token_counts = dict(
        queries.training_mixture(spark, large_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(TRAINING_MIX.levels[0].weights, abs=0.01)
