"""Tests for reports and data quality checks using examples that can be verified by hand."""

import hashlib
from collections import Counter
from datetime import date

from claimhouse.quality.feed import compute_delivery_health, compute_restatements
from claimhouse.quality.privacy import anonymise_claims
from claimhouse.reports.claims import sample_claims_for_audit, find_exhausted_coverage
from claimhouse.reports.revenue import compute_earned_premiums
from tests.support import row_multiset, make_delivery, frame, make_record


def test_earned_premium_is_prorated_daily(spark):
    sale = make_record(sale_date="2024-01-22", final_premium_amt=400)
    expected = [
        ("2024-01", 400, 100.0, 300.0),
        ("2024-02", 0, 290.0, 10.0),
        ("2024-03", 0, 10.0, 0.0),
    ]
    assert row_multiset(
        compute_earned_premiums(frame(spark, [sale, sale]), term_days=40)
    ) == Counter(expected)


def test_coverage_stays_exhausted_after_a_reversal(spark):
    claims_by_day = {
        "2023-01-01": [1000],
        "2023-02-01": [500, -499],
        "2023-03-01": [-900],
        "2024-01-01": [1000],
    }
    records_df = frame(
        spark,
        [
            make_record(sale_date=day, claims=amounts)
            for day, amounts in claims_by_day.items()
        ],
    )
    assert row_multiset(find_exhausted_coverage(records_df)) == {
        (1, "P1", 2023, 1000, date(2023, 2, 1), 1001, 101): 1
    }


def test_audit_sample_selects_lowest_hashes_regardless_of_duplicates(spark):
    sale_ids_by_channel = {"Web": range(200), None: range(2)}
    records = [
        make_record(acquisition_channel=channel, sale_id=sale_id)
        for channel in sale_ids_by_channel
        for sale_id in sale_ids_by_channel[channel]
    ]
    expected = [
        (channel, sale_id)
        for channel, sale_ids in sale_ids_by_channel.items()
        for sale_id in sorted(
            sale_ids,
            key=lambda sale_id: hashlib.sha256(f"9:{sale_id}:1:10".encode()).digest(),
        )[:3]
    ]
    sample_df = sample_claims_for_audit(frame(spark, 4 * records), size=3, seed=9)
    assert row_multiset(sample_df, "acquisition_channel", "sale_id") == Counter(
        expected
    )


def test_anonymise_claims_generalises_quasi_identifiers_only_as_needed(spark):
    customers = [
        (30, "Avon"),
        (30, "Avon"),
        (31, "Avon"),
        (39, "Avon"),
        (44, "Bath"),
        (45, "Cork"),
        (70, "Avon"),
    ]
    records = [
        make_record(customer_code=code, age=age, city=city)
        for code, (age, city) in enumerate(customers)
    ]
    anonymised_df = anonymise_claims(
        frame(spark, records + 2 * records[-1:]), min_customers=2
    )
    assert row_multiset(
        anonymised_df, "age", "city", "acquisition_channel", "coarsening"
    ) == {
        (30, "Avon", "Web", 0): 2,
        (30, "Avon", "Web", 1): 2,
        (40, None, "Web", 2): 2,
        (None, None, None, 3): 3,
    }


def test_delivery_health_counts_stale_versions_as_late_but_not_resends(spark):
    feed = [
        make_delivery(1, received="2024-01-10", changed="2024-01-09"),
        make_delivery(2, received="2024-01-20", changed="2024-01-09"),
        make_delivery(3, received="2024-01-20", changed="2024-01-05", claims=[]),
    ]
    expected = [(date(2024, 1, 10), 1, 0, 0, 0, 1), (date(2024, 1, 20), 2, 1, 1, 1, 15)]
    assert row_multiset(
        compute_delivery_health(frame(spark, feed, "policy_feed"))
    ) == Counter(expected)


def test_later_versions_do_not_change_delivery_health_of_earlier_days(spark):
    feed = [
        make_delivery(1, received="2024-01-10", changed="2024-01-09T12:00"),
        make_delivery(2, received="2024-01-11", changed="2024-01-09T08:00"),
        make_delivery(3, received="2024-01-11", changed="2024-01-08"),
        make_delivery(4, received="2024-01-12", changed="2024-01-12"),
    ]
    health_df = compute_delivery_health(frame(spark, feed, "policy_feed"))
    assert {
        row.received_day.day: row.overtaken_versions for row in health_df.collect()
    } == {10: 0, 11: 2, 12: 0}


def test_sale_date_correction_restates_both_months(spark):
    records_df = frame(
        spark,
        [make_record(), make_record(), make_record(sale_id=2, sale_date="2023-01-01")],
    )
    feed = [
        make_delivery(1, sale_date="2023-04-01", claims=[10, 5]),
        make_delivery(2, sale_id=3, sale_date="2024-01-01"),
    ]
    expected = [
        ("2023-03", 2, 0, 0, -220, -20),
        ("2023-04", 0, 1, 0, 110, 15),
        ("2024-01", 0, 0, 1, 110, 10),
    ]
    assert row_multiset(
        compute_restatements(records_df, frame(spark, feed, "policy_feed"))
    ) == Counter(expected)
