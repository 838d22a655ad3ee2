"""Tests for the CLI commands, run in the shared test Spark session."""

import json
from collections import Counter
from datetime import datetime

import pytest

from claimhouse.cli import main, discover_queries
from claimhouse.plans.upsert import IncrementalClaimKpis, RecordStore
from claimhouse.settings import PREFIX
from claimhouse.sinks.database import Database
from claimhouse.sinks.partitioned import MonthlyBronze
from tests.support import (
    append_table_file,
    arrow_table,
    row_multiset,
    make_delivery,
    write_inbound_files,
    make_record,
    write_tables,
)


@pytest.fixture
def claimhouse(spark, tmp_path):
    """Yield a CLI runner with a temporary root directory, and unset its session settings on teardown."""
    yield lambda *args: main([*map(str, args), "--root", str(tmp_path / "root")])
    for key in spark.conf.getAll:
        if key.startswith(PREFIX):
            spark.conf.unset(key)


def test_run_resumes_after_bronze(claimhouse, tmp_path, capsys):
    write_inbound_files(
        tmp_path / "root" / "inbound",
        {
            "a.json": json.dumps(
                [make_record(claims=[4321]), make_record(sale_date="2023-02-01")]
            )
        },
    )
    claimhouse("bronze")
    claimhouse("run", "--resume", "--check", "--conf", f"{PREFIX}singleFile=true")
    stdout = capsys.readouterr().out
    assert "100.0" in stdout and "4331" in stdout
    assert (tmp_path / "root" / "outbound" / "silver" / "Silver.csv").exists()


def test_ingest(claimhouse, tmp_path, capsys):
    write_inbound_files(
        tmp_path / "root" / "inbound", {"a.json": json.dumps(make_record())}
    )
    claimhouse("ingest")
    assert "loaded" in capsys.readouterr().out


def test_backfill_does_not_restore_erased_customers(spark, claimhouse, tmp_path):
    records = [
        make_record(),
        make_record(customer_code=2, pan_number="TAX-TWO", aadhaar_number=None),
    ]
    data_dir = write_tables(
        tmp_path, policy_records=records, policy_feed=[make_delivery(1)]
    )
    claimhouse("backfill", "--data-dir", data_dir)

    request = {
        "request_id": 8,
        "requested_at": datetime(2024, 1, 1),
        "pan_number": "TAX-ONE",
    }
    write_tables(
        tmp_path,
        policy_records=records,
        policy_feed=[make_delivery(1)],
        erasure_requests=[request],
    )
    claimhouse("erase", "--data-dir", data_dir)
    receipts = spark.read.parquet(
        str(tmp_path / "root" / "reports" / "erasure_receipts")
    )
    assert row_multiset(receipts, "request_id", "matched_rows", "rows_left") == {
        (8, 2, 1): 1
    }

    claimhouse(
        "backfill", "--data-dir", data_dir, "--month", "2023-3", "--run-number", "2"
    )
    bronze = MonthlyBronze(spark, str(tmp_path / "root" / "bronze_by_month"))
    assert row_multiset(bronze.read(), "customer_code", "written_by_run") == {(2, 2): 1}


def test_load_defers_current_month(spark, claimhouse, tmp_path):
    data_dir = write_tables(
        tmp_path,
        policy_feed=[
            make_delivery(1, "2024-01-31T23:59"),
            make_delivery(2, "2024-02-01"),
        ],
    )
    database = Database.embedded(spark)
    options = [
        f"--conf={PREFIX}jdbc.{key}={value}" for key, value in database.options.items()
    ]
    for run_date, expected_months in [
        ("2024-02-15", ["2024-01"]),
        ("2024-03-01", ["2024-01", "2024-02"]),
    ]:
        claimhouse(
            "load",
            "--data-dir",
            data_dir,
            *options,
            f"--conf={PREFIX}runDate={run_date}",
        )
        assert row_multiset(database.read("FeedTransactions"), "load_id") == Counter(
            zip(expected_months)
        )


def test_merge_defers_current_month(spark, claimhouse, tmp_path):
    feed = [
        make_delivery(1, "2024-01-31", claims=[20]),
        make_delivery(2, "2024-02-01", claims=[30]),
    ]
    data_dir = write_tables(tmp_path, policy_records=[make_record()], policy_feed=feed)
    claimhouse("merge", "--data-dir", data_dir, f"--conf={PREFIX}runDate=2024-02-15")
    assert row_multiset(
        RecordStore(spark, str(tmp_path / "root" / "records")).current(), "delivery_id"
    ) == {(1,): 1}
    assert row_multiset(
        IncrementalClaimKpis(spark, str(tmp_path / "root" / "claim_kpis")).current()
    ) == {("P1", 1, 20, 20.0): 1}


def test_stream_resumes_from_checkpoint(spark, claimhouse, tmp_path):
    for claims in ([1], [1, 2]):
        append_table_file(
            tmp_path,
            "policy_feed",
            arrow_table("policy_feed", [make_delivery(len(claims), claims=claims)]),
        )
        claimhouse("stream", "silver", "--data-dir", tmp_path)
    silver = spark.read.parquet(str(tmp_path / "root" / "streams" / "silver" / "table"))
    assert row_multiset(silver, "claim_amount") == Counter([(1,), (2,)])


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__.splitlines()[0] in stdout
        for name, query in discover_queries().items()
    )
