"""Tests for the scan and shuffle cost of each erasure plan. All identifiers are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from claimhouse.operators.bronze import build_bronze
from claimhouse.plans.erasure import erase
from claimhouse.sinks.partitioned import MonthlyBronze
from tests.support import (
    row_multiset,
    configured,
    frame,
    physical_plan,
    make_record,
    shuffled_columns,
)

RECORDS = [
    *2 * [make_record(claims=[1, None])],
    make_record(customer_code=None, pan_number=None),
    make_record(customer_code=2, pan_number="BROKER", aadhaar_number=None),
    make_record(customer_code=2, pan_number="TAX-TWO", aadhaar_number="RESIDENT-TWO"),
    make_record(
        customer_code=3,
        pan_number="BROKER",
        aadhaar_number="RESIDENT-THREE",
        claims=7 * [1],
    ),
    make_record(customer_code=4, pan_number="NA", aadhaar_number=""),
    make_record(customer_code=5, pii_fields=None, claims=8 * [1]),
    make_record(customer_code=6, pii_fields=None, sale=None),
]
ERASURE_REQUESTS = [
    *2 * [(1, "TAX-ONE", "RESIDENT-ONE")],
    (2, "BROKER", "RESIDENT-TWO"),
    (2, "NA", ""),
    (3, None, None),
]
EXPECTED_RECEIPTS = {
    (1, 5, 1, 10): 2,
    (2, 9, 2, 10): 1,
    (2, 0, 0, 10): 1,
    (3, 0, 0, 10): 1,
}


@pytest.fixture
def layer(spark, tmp_path):
    layer = MonthlyBronze(spark, str(tmp_path / "layer"))
    layer.store(build_bronze(frame(spark, RECORDS)), run=1)
    return layer


@pytest.fixture
def requests(spark):
    rows = [
        {
            "request_id": request_id,
            "requested_at": datetime(2024, 1, 1),
            "pan_number": pan,
            "aadhaar_number": aadhaar,
        }
        for request_id, pan, aadhaar in ERASURE_REQUESTS
    ]
    return frame(spark, rows, "erasure_requests")


@pytest.fixture
def written(layer, monkeypatch):
    """Capture the DataFrames written to Parquet after the initial bronze load."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("threshold", "scans", "rows_are_shuffled"),
    [("10m", 2, False), ("600", 2, False), ("-1", 3, True)],
    ids=["all_fits", "only_requests_fit", "nothing_fits"],
)
def test_hot_keys_add_at_most_one_scan(
    spark, layer, requests, written, threshold, scans, rows_are_shuffled
):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with configured(spark, spark_conf):
        assert row_multiset(erase(layer, requests)) == EXPECTED_RECEIPTS
        assert sum(physical_plan(df).count(layer.folder) for df in written) == scans
        (retained_df,) = [df for df in written if "sale_id" in df.columns]
        assert (
            any("sale_id" in columns for columns in shuffled_columns(retained_df))
            == rows_are_shuffled
        )
        (scan,) = [
            line
            for line in physical_plan(retained_df).splitlines()
            if layer.folder in line
        ]
        assert "2023-03" in scan
    assert row_multiset(layer.read(), "customer_code") == {(4,): 1, (5,): 8, (6,): 1}


def test_many_requests_with_few_matches_do_not_shuffle_full_rows(
    spark, layer, requests, written
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        erase(layer, requests.crossJoin(spark.range(1000)))
        assert not any(
            "sale_id" in columns for df in written for columns in shuffled_columns(df)
        )
    assert layer.read().count() == 10


@pytest.mark.usefixtures("as_if_large")
def test_receipts_scan_customer_codes_once(spark, layer, requests):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        receipts_df = erase(layer, requests)
        assert (
            len(
                re.findall(
                    r"FileScan parquet \[[^]]*customer_code", physical_plan(receipts_df)
                )
            )
            == 1
        )
        assert row_multiset(receipts_df) == EXPECTED_RECEIPTS
