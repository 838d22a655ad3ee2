"""Tests comparing the generic operators with reference results computed in plain Python."""

import math
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from claimhouse.operators import components
from claimhouse.operators.components import connected_components
from claimhouse.operators.history import build_change_history
from claimhouse.operators.ordering import exact_percentiles, number_rows
from claimhouse.operators.records import DELIVERY_ORDER, get_latest_records
from claimhouse.operators.skew import count_hot_keys, join_lookup, split_hot_keys
from claimhouse.quality.records import canonicalise_spellings
from tests.awkward import CITIES, INT_MAX
from tests.support import (
    row_multiset,
    configured,
    make_delivery,
    frame,
    make_record,
    shuffled_columns,
)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = 40 * [1] + 30 * [None] + 20 * [2, 3, 4] + [5, 6]
    labels = {1: "a", None: "b", 2: "c", 4: "d", 5: "e", 7: "f"}
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    joined_df = join_lookup(
        df, spark.createDataFrame(labels.items(), "key int, label string"), ["key"], how
    )
    expected = {
        "inner": [(key, labels[key]) for key in keys if key in labels],
        "left": [(key, labels.get(key)) for key in keys],
        "semi": [(key,) for key in keys if key in labels],
        "anti": [(key,) for key in keys if key not in labels],
    }
    assert row_multiset(joined_df) == Counter(expected[how])


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_identical_rows_across_partitions(spark):
    df = spark.range(0, 6400, 1, 64).select((col("id") * 0).alias("key"))
    lookup_df = spark.range(3).select(col("id").alias("key"), lit("x").alias("label"))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            join_lookup(df, lookup_df, ["key"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == 6400
    assert max(row["count"] for row in partition_counts) < 6400 / 3


@pytest.mark.usefixtures("as_if_large")
def test_count_hot_keys_supports_multiple_key_sets(spark):
    df = spark.createDataFrame(
        6 * [(1, 1)] + [(2, value) for value in range(7)], "one int, other int"
    )
    counts_df = count_hot_keys(df, [["one"], ["other"], ["one", "other"]])
    assert row_multiset(counts_df) == Counter(
        [(1, None, 6), (2, None, 7), (None, 1, 7), (1, 1, 6)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_split_hot_keys_isolates_most_frequent_keys_and_partitions_remaining_rows_by_key(
    spark,
):
    key_counts = {1: 40, None: 30, 2: 20, 3: 10, 4: 2, 5: 1}
    df = spark.createDataFrame(
        [(key,) for key in Counter(key_counts).elements()], "key int"
    )
    hot_df, remaining_df = split_hot_keys(df, "key", 4)
    assert row_multiset(hot_df) == {(1,): 40, (None,): 30, (2,): 20}
    assert row_multiset(remaining_df) == {(3,): 10, (4,): 2, (5,): 1}
    assert len(row_multiset(remaining_df, "key", spark_partition_id())) == 3


@pytest.mark.usefixtures("as_if_large")
def test_split_hot_keys_accounts_for_row_weights(spark):
    df = spark.createDataFrame([(1, 50)] + 4 * [(2, 1)], "key int, size int")
    hot_df, remaining_df = split_hot_keys(df, "key", 4, weight=col("size"))
    assert (row_multiset(hot_df), row_multiset(remaining_df)) == (
        {(1, 50): 1},
        {(2, 1): 4},
    )


def test_get_latest_records_returns_entire_latest_row_including_nulls(spark):
    feed = [
        make_delivery(9, changed=None, city="Undated"),
        make_delivery(1, changed="2024-01-05", city="Tied"),
        make_delivery(2, changed="2024-01-05", city=None),
        make_delivery(3, changed="2024-01-04", city="Older"),
    ]
    versions_df = frame(spark, feed, "policy_feed").select(
        "customer_code", *DELIVERY_ORDER, "city"
    )
    assert row_multiset(
        get_latest_records(versions_df, ["customer_code"], DELIVERY_ORDER),
        "delivery_id",
        "city",
    ) == {(2, None): 1}


def test_exact_percentiles_match_nearest_rank_method(spark):
    rng = Random(1)
    amounts = [rng.randint(-INT_MAX, INT_MAX) >> rng.randrange(32) for _ in range(301)]
    groups = {size: amounts[:size] for size in (1, 4, 301)}
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key int, value int"
    )
    percentiles = {"low": 1, "quartile": 25, "top": 100}
    expected = [
        (
            size,
            size,
            *[
                sorted(values)[math.ceil(size * percentile / 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for size, values in groups.items()
    ]
    assert row_multiset(exact_percentiles(df, "key", "value", percentiles)) == Counter(
        expected
    )


def test_number_rows_is_consecutive_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_rows(spark.range(500), "place", desc("id"))
    assert row_multiset(numbered_df, "id", "place") == Counter(
        (value, 500 - value) for value in range(500)
    )


@pytest.mark.parametrize(
    "values", [[], [None, None, *3 * list(range(40))]], ids=["empty", "nulls_and_ties"]
)
def test_number_rows_does_not_reshuffle_range_partitions(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value int")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_rows(df, "place", "value")
    sorted_values = sorted(values, key=lambda value: (value is not None, value))
    assert row_multiset(numbered_df, "place", "value") == Counter(
        enumerate(sorted_values, 1)
    )
    assert not any("value" in columns for columns in shuffled_columns(numbered_df))


def test_connected_components_merges_chains_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_MERGE", 1)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    rng = Random(2)
    node_ids = rng.sample(range(-(2**61), 2**61), 400)
    chain = node_ids[:40]
    sorted_chain = sorted(node_ids[40:80])
    star = node_ids[80:120]
    random_graph_nodes = node_ids[120:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        *[(max(star), leaf) for leaf in star],
    ]
    edges += [rng.choices(random_graph_nodes, k=2) for _ in range(170)] + [
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    reachable = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged_component = reachable[src] | reachable[dst]
        reachable |= dict.fromkeys(merged_component, merged_component)

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        components_df = connected_components(
            spark.createDataFrame(edges, "one long, other long")
        )
    assert row_multiset(components_df) == Counter(
        (node, min(component))
        for node, component in reachable.items()
        if node != min(component)
    )


def test_change_history_merges_periods_across_hours_and_opens_new_version_on_revert(
    spark,
):
    city_updates = [
        ("09:00", "A"),
        ("09:30", "A"),
        ("10:10", "A"),
        ("10:20", None),
        ("11:00", None),
        ("13:00", "A"),
    ]
    feed = [
        make_delivery(delivery_id, changed=f"2024-01-01T{time}", city=city)
        for delivery_id, (time, city) in enumerate(city_updates)
    ]
    v1_start, v2_start, v3_start = (
        datetime.fromisoformat(f"2024-01-01T{time}")
        for time in ("09:00", "10:20", "13:00")
    )
    history_df = build_change_history(
        frame(spark, feed, "policy_feed"), "customer_code", ["city"]
    )
    assert row_multiset(history_df) == Counter(
        [
            (1, 1, "A", v1_start, v2_start),
            (1, 2, None, v2_start, v3_start),
            (1, 3, "A", v3_start, None),
        ]
    )


def test_canonicalise_spellings_matches_python_reference(spark):
    cities = [
        *CITIES,
        "ﬁeld",
        "Field",
        "field",
        "İzmir",
        "ΟΔΟΣ",
        "Sector ④",
        "sector 4",
        "नई दिल्ली",
        "!!!",
        "Ⅳ",
        "iv",
    ]
    counts = Counter(city for city in cities if city is not None)
    spellings = defaultdict(list)
    for city in counts:
        normalised = unicodedata.normalize("NFKC", city).lower()
        cleaned_chars = (
            char if unicodedata.category(char).startswith(("L", "M", "Nd")) else " "
            for char in normalised
        )
        spellings[" ".join("".join(cleaned_chars).split())].append(city)
    expected = [
        (
            city,
            counts[city],
            key,
            min(variants, key=lambda spelling: (-counts[spelling], spelling)),
        )
        for key, variants in spellings.items()
        for city in variants
    ]
    assert row_multiset(
        canonicalise_spellings(
            frame(spark, [make_record(city=city) for city in cities]), "city"
        )
    ) == Counter(expected)
