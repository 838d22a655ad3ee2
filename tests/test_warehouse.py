"""Tests for the star schema, compaction and atomic loads, including failure recovery and idempotency."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, xxhash64

from claimhouse.operators.bronze import build_bronze
from claimhouse.plans import queries, sql
from claimhouse.plans.star import StarSchema
from claimhouse.sinks import compaction
from claimhouse.sinks.compaction import ArrivalBronze
from claimhouse.sinks.database import Database
from claimhouse.storage import materialise
from tests.support import (
    assert_matches_sql,
    row_multiset,
    make_delivery,
    frame,
    physical_plan,
    make_record,
    shuffled_columns,
    stopped_at,
    stored_text,
)


def arrivals(spark, *arrival_dates):
    return build_bronze(
        frame(
            spark,
            [make_delivery(0, received=day, claims=[1, 1]) for day in arrival_dates],
            "policy_feed",
        )
    )


def test_surrogate_keys_are_stable_across_loads_and_retries(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    star.load(
        1,
        frame(
            spark, [make_record(city="Cork"), make_record(city=None, claims=[5, None])]
        ),
    )
    second_load_df = frame(
        spark, [make_record(city="", claims=[]), make_record(city=None, claims=None)]
    )
    with stopped_at(star.sales, "append"):
        star.load(2, second_load_df)
    for _ in range(2):
        star.load(2, second_load_df)
    assert row_multiset(
        star.sales_report(),
        "load_no",
        "customer_key",
        "city",
        "policy_key",
        "claim_count",
        "claim_total",
    ) == {
        (1, 1, None, 1, 2, 5): 1,
        (1, 2, "Cork", 1, 1, 10): 1,
        (2, 1, None, 1, 0, 0): 1,
        (2, 3, "", 1, 0, 0): 1,
    }
    assert "TAX-ONE" not in stored_text(tmp_path)


@pytest.mark.usefixtures("as_if_large")
def test_large_star_schema_uses_zstd_and_one_join_per_table(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    star.load(1, frame(spark, [make_record(city=None)] * 12 + [make_record(city="")]))
    report_df = star.sales_report()
    assert physical_plan(report_df).count("SortMergeJoin") == 4
    assert {path.suffixes[-2] for path in tmp_path.rglob("*.parquet")} == {".zstd"}
    assert row_multiset(report_df, "customer_key", "city", "claim_total") == {
        (1, None, 10): 12,
        (2, "", 10): 1,
    }


def test_dimension_over_row_limit_is_not_broadcast_despite_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimhouse.plans.star.MAX_BROADCAST_ROWS", 2)
    customer_dim, policy_dim, _ = StarSchema(spark, str(tmp_path)).dimensions
    facts_df = frame(spark, [make_record(customer_code=code) for code in range(3)])
    for dimension, expected_join in (
        (customer_dim, "SortMergeJoin"),
        (policy_dim, "BroadcastHashJoin"),
    ):
        keyed_df = dimension.attach(
            facts_df, dimension.values, dimension.extend(1, facts_df)
        )
        assert re.findall(r"\w+Join", physical_plan(keyed_df))[0] == expected_join


@pytest.mark.usefixtures("as_if_large")
def test_fact_shuffles_exclude_dimension_attributes(spark, tmp_path, monkeypatch):
    shuffles = []

    def materialise_spy(df, compression):
        shuffles.extend(shuffled_columns(df))
        return materialise(df, compression)

    monkeypatch.setattr("claimhouse.plans.star.materialise", materialise_spy)
    swapped_null_records = [
        make_record(city=None, acquisition_channel="Avon"),
        make_record(city="Avon", acquisition_channel=None),
    ]
    StarSchema(spark, str(tmp_path)).load(1, frame(spark, swapped_null_records))
    fact_shuffles = [columns for columns in shuffles if "sale_id" in columns]
    assert len(fact_shuffles) == 3
    assert not any(
        columns & {"city", "policy_id", "sale_day"} for columns in fact_shuffles
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hashes_collide", [False, True])
def test_duplicate_and_edge_case_facts_get_correct_surrogate_keys(
    spark, tmp_path, hashes_collide
):
    star = StarSchema(spark, str(tmp_path))
    if hashes_collide:
        star.dimensions[0].hash_of_values = xxhash64("age_group")
    star.load(1, frame(spark, 7 * [make_record(city=None)] + [{}]))
    second_load_df = frame(
        spark,
        [
            make_record(city="", policy_id=None, sale=None, claims=[]),
            make_record(city=None, claims=[None]),
        ],
    )
    star.load(
        2, second_load_df.withColumn("customer_code", col("customer_code").cast("int"))
    )
    assert row_multiset(
        star.sales_report(),
        "load_no",
        "customer_key",
        "city",
        "policy_key",
        "day_key",
        "claim_count",
    ) == {
        (1, 1, None, 1, 1, 0): 1,
        (1, 2, None, 2, 2, 1): 7,
        (2, 2, None, 2, 2, 1): 1,
        (2, 3, "", 3, 1, 0): 1,
    }


def test_compaction_preserves_rows_and_deletes_superseded_files(spark, tmp_path):
    table = ArrivalBronze(spark, str(tmp_path))
    table.append(
        1, arrivals(spark, "2024-01-01", "2024-01-02", "2024-01-31", "2024-02-01")
    )
    expected_rows = row_multiset(table.read())
    with stopped_at(compaction, "mark_complete"):
        table.compact()
    assert row_multiset(table.read()) == expected_rows

    assert table.compact() == []
    files = sorted(tmp_path.rglob("*.parquet"))
    table.compact()
    assert len(files) == 2 and sorted(tmp_path.rglob("*.parquet")) == files
    table.compact(rows_per_file=4)
    assert row_multiset(table.read()) == expected_rows
    assert row_multiset(table.summary()) == Counter(
        [("2024-01", 6, 6, 3, 2, 3), ("2024-02", 2, 2, 1, 1, 2)]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_feed_compaction_preserves_row_counts_and_limits_files_per_month(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    summary_df = queries.bronze_compaction(spark, data_dir)
    assert_matches_sql(
        summary_df.drop("files_before", "files_after"),
        sql.ROWS_PER_ARRIVAL_MONTH,
        data_dir,
    )
    assert summary_df.filter(
        "files_before < arrival_days OR files_after NOT BETWEEN 1 AND 2"
    ).isEmpty()


def test_compaction_reports_superseded_paths_from_other_runs_without_deleting(
    spark, tmp_path
):
    ArrivalBronze(spark, str(tmp_path)).append(
        1, arrivals(spark, "2024-01-01", "2024-01-02", "2024-01-03")
    )
    table = ArrivalBronze(spark, str(tmp_path))
    assert table.compact() == [f"{tmp_path}/append-1/arrival_month=2024-01"]
    for batch_id in (2, 2, 1):
        table.append(batch_id, arrivals(spark, "2024-01-03"))
    assert table.read().count() == 8


@pytest.mark.parametrize("renames_first_load", [True, False])
def test_multi_table_load_is_atomic(spark, renames_first_load):
    database = replace(Database.embedded(spark), renames_first_load=renames_first_load)
    database.append(spark.range(1).toDF("other"), "Mismatched")
    with pytest.raises(Exception, match="is not a column"):
        database.append_together(
            {"Ones": spark.range(3), "Mismatched": spark.range(4)}, "run"
        )
    assert database.count_and_sum("Ones", "id") == (0, 0)

    tables = {"Ones": spark.range(3), "Twos": spark.range(4)}
    assert [database.append_together(tables, "run") for _ in range(2)] == [True, False]
    assert [database.read(name).count() for name in tables] == [3, 4]
