"""Tests that streaming jobs restart without data loss or duplicates and quarantine malformed records."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimhouse.sources.streams import read_table_stream
from claimhouse.sources.tables import read_records, table_path
from claimhouse.streaming import sql
from claimhouse.streaming.alerts import ClaimAlertStream
from claimhouse.streaming.figures import (
    ClaimKpiStream,
    CustomerDistributionStream,
    DailyRevenueStream,
)
from claimhouse.streaming.layers import BronzeStream, SilverStream
from tests.support import (
    append_table_file,
    arrow_table,
    assert_matches_sql,
    row_multiset,
    make_delivery,
    frame,
    make_line_rows,
    make_record,
    stored_text,
)


def delete_checkpoint_commit(job_dir, batch_id):
    """Delete a checkpoint commit to simulate a crash between writing a batch and committing it."""
    for file in Path(job_dir, "checkpoint", "commits").glob(f"*{batch_id}*"):
        file.unlink()


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        pytest.param(BronzeStream, "policy_lines", sql.BRONZE_FROM_LINES, id="bronze"),
        pytest.param(SilverStream, "policy_feed", sql.SILVER_FROM_FEED, id="silver"),
        pytest.param(
            ClaimKpiStream, "policy_feed", sql.FEED_CLAIM_KPIS, id="claim_kpis"
        ),
        pytest.param(
            DailyRevenueStream,
            "policy_feed",
            sql.ON_TIME_AND_LATE_REVENUE,
            id="daily_revenue",
        ),
        pytest.param(
            ClaimAlertStream, "policy_feed", sql.CLAIM_ALERTS, id="claim_alerts"
        ),
        pytest.param(
            CustomerDistributionStream,
            "policy_feed",
            sql.CURRENT_CUSTOMER_COUNTS,
            id="distributions",
        ),
    ],
)
def test_job_resumes_after_crash_and_replays_last_batch(
    spark, awkward_dir, tmp_path, job, table, statement
):
    job_dir = str(tmp_path / "job")
    records_df = read_records(spark, awkward_dir)
    options = {
        SilverStream: {"run_date": date(2024, 5, 2)},
        ClaimAlertStream: {"records": records_df},
    }

    def run_job():
        return job(
            read_table_stream(spark, str(tmp_path), table),
            folder=job_dir,
            **options.get(job, {}),
        ).catch_up()

    rows = pq.read_table(table_path(awkward_dir, table))
    append_table_file(tmp_path, table, rows[len(rows) // 2 :])
    run_job()
    delete_checkpoint_commit(job_dir, 0)
    append_table_file(tmp_path, table, rows[: len(rows) // 2])
    assert_matches_sql(run_job(), statement, awkward_dir)


def test_bronze_quarantines_lines_that_are_not_json_objects(spark, tmp_path):
    payloads = [
        json.dumps(make_record()),
        json.dumps(make_record(claims=[])),
        "made-up log text",
    ]
    append_table_file(
        tmp_path, "policy_lines", arrow_table("policy_lines", make_line_rows(payloads))
    )
    job = BronzeStream(
        read_table_stream(spark, str(tmp_path), "policy_lines"), str(tmp_path / "job")
    )
    assert row_multiset(job.catch_up(), "line_id", "claim_amount") == {(0, 10): 1}
    assert row_multiset(job.quarantine()) == {(2, "made-up log text"): 1}
    assert "TAX-ONE" not in stored_text(tmp_path / "job")


def test_late_revenue_is_reclassified_as_on_time_when_earlier_delivery_arrives(
    spark, tmp_path
):
    for received_at, expected in [
        ("2023-03-09", (0, 0, 1, 110)),
        ("2023-03-08T23:59", (1, 110, 0, 0)),
    ]:
        append_table_file(
            tmp_path,
            "policy_feed",
            arrow_table("policy_feed", 2 * [make_delivery(1, received_at)]),
        )
        job = DailyRevenueStream(
            read_table_stream(spark, str(tmp_path), "policy_feed"),
            str(tmp_path / "job"),
        )
        assert row_multiset(job.catch_up()) == {(date(2023, 3, 5), *expected): 1}


def test_claim_at_exactly_five_times_mean_does_not_alert(spark, tmp_path):
    append_table_file(
        tmp_path,
        "policy_feed",
        arrow_table("policy_feed", [make_delivery(1, claims=[7, 8, None])]),
    )
    history_df = frame(spark, [make_record(claims=[1, 1, 1, 2, 2, None])])
    job = ClaimAlertStream(
        read_table_stream(spark, str(tmp_path), "policy_feed"),
        history_df,
        str(tmp_path / "job"),
    )
    assert row_multiset(
        job.catch_up(), "claim_no", "claim_amount", "avg_claim_amount"
    ) == {(2, 8, 1.4): 1}
