"""Tests for CSV, database and table sinks, including failure recovery and idempotency."""

import bz2
import csv
import os
from collections import Counter

import pytest
from pyspark.sql.functions import col, raise_error, when

from claimhouse.operators.bronze import build_bronze
from claimhouse.schema import ID, TEXT, struct_of
from claimhouse.sinks import batches
from claimhouse.sinks.batches import BatchTable, KeyedTable, RunningTotals
from claimhouse.sinks.database import Database
from claimhouse.sinks.partitioned import MonthlyBronze
from tests.awkward import CITIES
from tests.support import row_multiset, configured, frame, make_record, rows_scanned

VERSION_SCHEMA = struct_of(key=TEXT, version=ID)


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def make_failing_df(spark):
    """Return a DataFrame of 100 IDs that raises an error when the last row is evaluated."""
    failing_id_col = when(col("id") < 99, col("id")).otherwise(raise_error("stop"))
    return spark.range(0, 100, 1, 4).withColumn("id", failing_id_col)


def table_names(database):
    tables_df = database.read(
        "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T') names"
    )
    return sorted(name for (name,) in tables_df.collect())


def test_database_appends_accumulate_and_values_round_trip(spark, database):
    rows = [
        (None, "no id"),
        *[(2**62 - index, city) for index, city in enumerate(CITIES)],
        (-(2**63), "least id"),
    ]
    for _ in range(2):
        assert database.append(
            spark.createDataFrame(rows, "id long, city string"), "Cities"
        )
    assert row_multiset(database.read("Cities", split_on="id")) == Counter(2 * rows)


def test_interrupted_load_commits_exactly_once(spark, database):
    database.append(spark.range(3), "Numbers", "first")
    with pytest.raises(Exception, match="stop"):
        database.append(make_failing_df(spark), "Numbers", "second")
    database.stage(spark.range(40), "Numbers", "second")
    assert database.read("Numbers").count() == 3

    assert [
        database.append(spark.range(100), "Numbers", "second") for _ in range(2)
    ] == [True, False]
    assert database.read("Numbers").count() == 103
    assert table_names(database) == ["CLAIMHOUSE_LOADS", "NUMBERS"]


def test_initial_load_is_idempotent_without_transactional_ddl(
    spark, database, monkeypatch
):
    monkeypatch.setattr(Database, "_has_transactional_ddl", False)
    monkeypatch.delattr(Database, "_identifier")
    assert [database.append(spark.range(7), "Numbers", "first") for _ in range(2)] == [
        True,
        False,
    ]
    assert row_multiset(database.read("Numbers")) == row_multiset(spark.range(7))
    assert table_names(database) == ["CLAIMHOUSE_LOADS", "NUMBERS"]


def test_duplicates_from_task_retry_are_not_committed(spark, database, monkeypatch):
    original_write = Database._write
    tables_with_duplicates = []

    def write_with_duplicates_once(self, df, table, mode):
        original_write(self, df, table, mode)
        if not tables_with_duplicates:
            tables_with_duplicates.append(table)
            original_write(self, df.filter("id < 4"), table, "append")

    monkeypatch.setattr(Database, "_write", write_with_duplicates_once)
    database.append(spark.range(10), "Numbers")
    assert row_multiset(database.read("Numbers")) == row_multiset(spark.range(10))


def test_batch_table_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), struct_of(id=ID))
    assert table.read().count() == 0
    table.append(1, spark.range(2))
    spark.range(50).write.parquet(str(tmp_path / "batch-2"))
    assert table.read().count() == 2

    table.append(2, spark.range(3))
    table.append(1, spark.range(50))
    assert table.read().count() == 5
    with pytest.raises(ValueError, match="must rise"):
        table.append(0, spark.range(1))


@pytest.mark.parametrize("batches_per_snapshot", [1, batches.BATCHES_PER_SNAPSHOT])
def test_keyed_table_returns_highest_version_and_changelog(
    spark, tmp_path, monkeypatch, batches_per_snapshot
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", batches_per_snapshot)
    table = KeyedTable(spark, str(tmp_path), VERSION_SCHEMA, ["key"], ["version"])
    for batch_id, rows in enumerate(
        [[("a", 5), (None, 1)], [("b", 1), ("b", 2)], [("a", 4), (None, 2), ("c", 1)]]
    ):
        table.upsert(batch_id, spark.createDataFrame(rows, VERSION_SCHEMA))
    assert row_multiset(table.current()) == Counter(
        [("a", 5), ("b", 2), ("c", 1), (None, 2)]
    )
    assert row_multiset(table.changes(2)) == Counter(
        [(None, 1, -1, False), (None, 2, 1, False), ("c", 1, 1, True)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_small_batch_avoids_full_table_scan(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), struct_of(key=ID, version=ID), ["key"], ["version"]
    )
    with configured(spark, {"parquet.page.row.count.limit": "500"}):
        table.upsert(
            0,
            spark.range(100_000).selectExpr(
                "id * 7919 % 100000 AS key", "0L AS version"
            ),
        )
    table.upsert(1, spark.createDataFrame([(17, 1), (90_000, 1)], table.schema))
    assert row_multiset(table.changes(1), "key", "sign") == Counter(
        [(17, -1), (17, 1), (90_000, -1), (90_000, 1)]
    )
    assert rows_scanned(table.changes(1)) < 10_000


def test_keyed_table_cleans_up_only_its_own_superseded_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
    previous_run_table, table = (
        KeyedTable(spark, str(tmp_path), VERSION_SCHEMA, ["key"], ["version"])
        for _ in range(2)
    )
    previous_run_table.append(0, spark.sql("SELECT 'first' AS key, 0L AS version"))
    for batch_id in [*range(1, 10), 3]:
        table.append(
            batch_id,
            spark.sql(f"SELECT '{batch_id % 2}' AS key, {batch_id}L AS version"),
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["first", "from-8"]
    assert len(table.read().inputFiles()) == 2
    assert row_multiset(table.current()) == Counter([("first", 0), ("0", 8), ("1", 9)])


def test_running_totals_rewrite_only_keys_in_batch(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path), struct_of(key=TEXT), ["amount"])
    for batch_id, rows in [
        (0, [("a", 5), ("b", 1), (None, 2)]),
        (1, [("a", -2), (None, 1), (None, 1)]),
        (1, [("a", 9)]),
    ]:
        totals.add(batch_id, spark.createDataFrame(rows, "key string, amount long"))
    assert row_multiset(totals.current()) == Counter([("a", 3), ("b", 1), (None, 4)])
    assert row_multiset(totals.table.read([1]), "key") == Counter([("a",), (None,)])


def test_rebuild_month_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_bronze_df(*sale_dates):
        return build_bronze(
            frame(spark, [make_record(sale_date=sale_date) for sale_date in sale_dates])
        )

    def get_other_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*.parquet")
            if "2023-03" not in str(path)
        }

    layer = MonthlyBronze(spark, str(tmp_path / "layer"))
    layer.store(make_bronze_df("2023-02-01", "2023-03-01", None), run=1)
    mtimes_before = get_other_partition_mtimes()
    other_summaries = [("2023-02", 1, 10, 1), ("unknown", 1, 10, 1)]
    for _ in range(2):
        layer.rebuild_month(
            make_bronze_df("2023-03-01", "2023-3-9", "2023-04-01"), "2023-03", run=2
        )
    assert row_multiset(layer.summary()) == Counter(
        [*other_summaries, ("2023-03", 2, 20, 2)]
    )

    layer.rebuild_month(make_bronze_df("2023-04-01"), "2023-03", run=3)
    assert row_multiset(layer.summary()) == Counter(other_summaries)
    assert get_other_partition_mtimes() == mtimes_before
