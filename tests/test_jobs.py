"""Tests for the files and tables written by batch jobs, including reruns after an interruption."""

import hashlib
import json
import logging
import os
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from claimhouse.operators.bronze import build_bronze
from claimhouse.plans.erasure import erase
from claimhouse.plans.file_ledger import IncrementalBronze
from claimhouse.plans.upsert import IncrementalClaimKpis, RecordStore
from claimhouse.quality.inbound import ingest_lines
from claimhouse.quality.records import validate
from claimhouse.settings import Settings
from claimhouse.sinks.partitioned import MonthlyBronze
from claimhouse.sources.inbound import InboundFolder
from tests.support import (
    row_multiset,
    make_delivery,
    frame,
    write_inbound_files,
    make_line_rows,
    make_record,
    stop,
    stopped_at,
    stored_text,
)

RECORDS = [
    make_record(sale_date="2023-02-01", claims=[10, 10]),
    make_record(sale_id=2, customer_code=2, city="Bath,\nEast", claims=[40, None, 60]),
    make_record(sale_id=3, customer_code=3, claims=[]),
]


@pytest.fixture
def settings(tmp_path):
    payload = json.dumps(RECORDS, indent=2)
    # Synthetic input files; two are intentionally corrupt.
    write_inbound_files(
        tmp_path / "inbound",
        {"good.json": payload, "cut.json": payload[:-9], "empty.json": ""},
    )
    return Settings(str(tmp_path), run_date=date(2024, 5, 2))


def published_files(settings):
    outbound_dir = Path(settings.root, "outbound")
    return sorted(
        str(path.relative_to(outbound_dir))
        for path in outbound_dir.rglob("*")
        if path.is_file()
    )


def test_incremental_bronze_ingests_content_exactly_once_across_failures_and_reruns(
    spark, tmp_path
):
    first_payload = json.dumps(RECORDS)
    second_payload = json.dumps(make_record(claims=[7]))
    inbound_dir = write_inbound_files(
        tmp_path / "inbound",
        {"b.json": first_payload, "a.json": first_payload, "empty.json": ""},
    )
    os.utime(f"{inbound_dir}/b.json", (1, 1))
    store = IncrementalBronze(spark, str(tmp_path / "store"))
    with stopped_at(store.entries, "append"):
        store.ingest(InboundFolder(spark, inbound_dir))
    assert store.rows().count() == 0
    store.ingest(InboundFolder(spark, inbound_dir))

    write_inbound_files(
        inbound_dir,
        {
            "b.json": "changed after it was loaded",
            "c.json": first_payload,
            "d.json": second_payload,
            "_e.json": "{}",
        },
    )
    for _ in range(2):
        store.ingest(InboundFolder(spark, inbound_dir))
    assert store.entries.batches() == [0, 1]
    assert row_multiset(store.rows(), "file_name") == {("b.json",): 5, ("d.json",): 1}
    assert sorted(row_multiset(store.ledger()).elements()) == [
        ("_e.json", "skipped", 0, 0),
        ("a.json", "copy", 0, 0),
        ("b.json", "loaded", 5, 120),
        ("c.json", "copy", 0, 0),
        ("d.json", "loaded", 1, 7),
        ("empty.json", "unreadable", 0, 0),
    ]


def test_record_store_preserves_last_committed_state(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    store.open_with(
        frame(
            spark,
            [
                make_record(),
                make_record(),
                make_record(sale_id=2),
                make_record(sale_id=None),
            ],
        )
    )
    first_batch_df = frame(
        spark,
        [
            make_delivery(1, changed="2024-01-09", city=None),
            make_delivery(2, sale_id=None),
        ],
        "policy_feed",
    )
    second_batch_df = frame(
        spark,
        [
            make_delivery(3, changed="2024-01-02", city="Stale"),
            make_delivery(4, sale_id=5),
        ],
        "policy_feed",
    )
    expected_after_first_batch = [(1, 1, None), (2, None, "Avon"), (None, None, "Avon")]

    store.merge(1, first_batch_df)
    with stopped_at(store.deliveries, "append"):
        store.merge(2, second_batch_df)
    assert row_multiset(store.current(), "sale_id", "delivery_id", "city") == Counter(
        expected_after_first_batch
    )

    for batch_id, batch_df in [
        (2, second_batch_df),
        (1, first_batch_df),
        (2, second_batch_df),
    ]:
        store.merge(batch_id, batch_df)
    assert row_multiset(store.current(), "sale_id", "delivery_id", "city") == Counter(
        [*expected_after_first_batch, (5, 4, "Avon")]
    )
    assert row_multiset(store.set_aside.read(), "delivery_id") == {(2,): 1}
    assert "TAX-ONE" not in stored_text(tmp_path)


def test_correction_moves_claims_between_policies_exactly_once(spark, tmp_path):
    kpis = IncrementalClaimKpis(spark, str(tmp_path))
    kpis.open_with(
        frame(
            spark,
            [
                make_record(),
                make_record(),
                make_record(sale_id=2, policy_id="Untouched"),
            ],
        )
    )
    correction_df = frame(
        spark, [make_delivery(1, policy_id="P2", claims=[4, None])], "policy_feed"
    )
    with stopped_at(kpis.totals, "add"):
        kpis.merge(1, correction_df)
    for _ in range(2):
        kpis.merge(1, correction_df)
    assert row_multiset(kpis.current()) == Counter(
        [("P2", 2, 4, 4.0), ("Untouched", 1, 10, 10.0)]
    )
    assert row_multiset(kpis.totals.table.read([1]), "policy_id") == Counter(
        [("P1",), ("P2",)]
    )


def test_erasure_purges_data_subjects_from_files_and_is_idempotent(spark, tmp_path):
    salt = "made-up-salt"
    records = [
        make_record(sale_date="2023-01-01", claims=[1, 2]),
        make_record(customer_code=2, pan_number="OTHER"),
        make_record(customer_code=3, pan_number="NA", aadhaar_number=""),
        make_record(customer_code=4, pan_number="RESIDENT-ONE", aadhaar_number=None),
    ]
    data_subjects = [("TAX-ONE", "RESIDENT-ONE"), ("NA", ""), (None, None)]
    requests_df = spark.createDataFrame(
        [
            (request_id, *identifiers)
            for request_id, identifiers in enumerate(data_subjects)
        ],
        "request_id long, pan_number string, aadhaar_number string",
    )
    layer = MonthlyBronze(spark, str(tmp_path / "layer"))
    layer.store(build_bronze(frame(spark, records), salt=salt), run=1)

    assert row_multiset(erase(layer, requests_df, salt)) == Counter(
        [(0, 3, 2, 2), (1, 0, 0, 2), (2, 0, 0, 2)]
    )
    assert hashlib.sha256(f"{salt}TAX-ONE".encode()).hexdigest() not in stored_text(
        tmp_path
    )
    assert row_multiset(
        erase(layer, requests_df, salt), "matched_rows", "rows_left"
    ) == {(0, 2): 3}


def test_validation_splits_records_into_passed_and_quarantined(spark, tmp_path):
    records = [
        make_record(),
        make_record(),
        make_record(age=None, claims=None),
        make_record(sale=None, age=121, day=6),
    ]
    quarantined_df = validate(frame(spark, records), str(tmp_path / "checked"))
    assert row_multiset(quarantined_df, "reasons") == {
        ("no_sale,bad_sale_date,bad_age,calendar_mismatch",): 1
    }
    assert spark.read.parquet(str(tmp_path / "checked" / "outcome=passed")).count() == 3
    assert "TAX-ONE" not in stored_text(tmp_path)


def test_ingest_lines_hashes_identifiers_and_quarantines_unparseable_lines(
    spark, tmp_path
):
    bodies = [
        json.dumps(make_record()),
        json.dumps(make_record(age="x")),
        "made-up log text",
    ]
    ingest_lines(
        frame(spark, make_line_rows(bodies), "policy_lines"), str(tmp_path / "lines")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "lines" / "status=rejected"))
    assert row_multiset(quarantined_df, "line_id", "body") == {
        (2, "made-up log text"): 1
    }
    assert "TAX-ONE" not in stored_text(tmp_path)
