"""Tests for reports on a small book of business, with hand-calculated expected values."""

from collections import Counter
from datetime import date
from math import log

import pytest

from claimhouse.quality.drift import compute_monthly_psi
from claimhouse.quality.layers import reconcile_layers
from claimhouse.quality.privacy import profile_k_anonymity
from claimhouse.quality.records import profile_columns, find_duplicate_sales
from claimhouse.reports import claims, customers, revenue
from claimhouse.reports.cover import compute_book_in_force
from tests.support import row_multiset, make_delivery, frame, make_record


def make_sale(
    sale_id, customer_code, sale_date, revenue_date, premium, claim_amounts, **overrides
):
    fields = {
        "sale_date": sale_date,
        "revenue_date": revenue_date,
        "final_premium_amt": premium,
        "revenue_amt": premium,
    }
    return make_record(
        sale_id=sale_id,
        revenue_id=sale_id,
        customer_code=customer_code,
        claims=claim_amounts,
        **fields,
        **overrides,
    )


FIRST_SALE = make_sale(1, 1, "2023-01-29", "2023-01-30", 100, [10, 10])
SALES = [
    FIRST_SALE,
    FIRST_SALE,
    make_sale(2, 2, "2023-01-29", "2023-02-01", 300, [], sales_mode="Phone"),
    make_sale(3, 1, "2023-02-01", "2023-02-06", 200, [60, None], policy_id="P2"),
    make_sale(4, 3, "2023-02-02", None, 50, [5], policy_id="P2", city="Bath"),
]


@pytest.fixture(scope="module")
def book(spark):
    return frame(spark, SALES)


def assert_rows(df, *expected):
    assert row_multiset(df) == Counter(expected)


def test_customer_summary(book):
    assert_rows(
        customers.summarise_customers(book),
        (1, 2, 2, 300, 4, 80, date(2023, 1, 29), date(2023, 2, 1), "Avon"),
        (2, 1, 1, 300, 0, 0, date(2023, 1, 29), date(2023, 1, 29), "Avon"),
        (3, 1, 1, 50, 1, 5, date(2023, 2, 2), date(2023, 2, 2), "Bath"),
    )


def test_distinct_customer_counts_by_city(book):
    city_counts_df = customers.count_customers_by_dimension(book).filter(
        "dimension = 'city'"
    )
    assert_rows(city_counts_df, ("city", "Avon", 2, 1), ("city", "Bath", 1, 1))


def test_segment_cube_subtotals(book):
    assert_rows(
        customers.build_segment_cube(book).filter(
            "grouped_by IN ('total', 'age_group,city')"
        ),
        ("total", None, None, None, 4, 3, 650, 5, 85),
        ("age_group,city", "25-34", None, "Avon", 3, 2, 600, 4, 80),
        ("age_group,city", "25-34", None, "Bath", 1, 1, 50, 1, 5),
    )


def test_monthly_and_cohort_retention(book):
    assert_rows(
        customers.compute_monthly_retention(book),
        ("2023-01", 2, 0, 0, None, None),
        ("2023-02", 2, 2, 1, 50.0, 100.0),
    )
    assert_rows(
        customers.compute_cohort_retention(book),
        ("2023-01", 0, 2, 2, 1),
        ("2023-01", 1, 1, 2, 0.5),
        ("2023-02", 0, 1, 1, 1),
    )


def test_bookings_and_sales_modes(book):
    assert_rows(
        revenue.compute_monthly_bookings(book),
        (2023, 1, 2, 400, 2),
        (2023, 2, 2, 250, 2),
    )
    assert_rows(
        revenue.compute_sales_mode_mix(book),
        ("2023-01", "online", 1, 100, 0.5, None),
        ("2023-01", "phone", 1, 300, 0.5, None),
        ("2023-02", "online", 2, 250, 1.0, 0.5),
    )


def test_daily_trend(book):
    assert_rows(
        revenue.compute_daily_trend(book),
        (date(2023, 1, 30), 100, 100, 100, None),
        (date(2023, 1, 31), 0, 100, 100, None),
        (date(2023, 2, 1), 300, 400, 300, None),
        *[(date(2023, 2, day), 0, 400, 300, None) for day in range(2, 6)],
        (date(2023, 2, 6), 200, 500, 500, 5.0),
    )


def test_booking_lag(book):
    assert_rows(
        revenue.compute_booking_lag(book),
        ("2023-01", 2, 2, 2.0, 1, 3, 0),
        ("2023-02", 2, 1, 5.0, 5, 5, 50),
    )


def test_loss_ratios_and_top_policies(book):
    assert_rows(
        claims.compute_loss_ratios(book),
        ("P1", 2, 400, 2, 20, 1.0, 0.05),
        ("P2", 2, 250, 3, 65, 1.5, 0.26),
    )
    assert_rows(
        claims.rank_top_policies(book, places=1),
        ("Avon", 1, "P2", 1, 60, 0.75),
        ("Bath", 1, "P2", 1, 5, 1.0),
    )


def test_claim_at_iqr_threshold_is_not_an_outlier(spark):
    outliers_df = claims.find_claim_outliers(
        frame(spark, [make_record(claims=[0, -5, None, 1, 2, 3, 4, 5, 6, 18, 19])])
    )
    assert row_multiset(outliers_df, "claim_amount", "q1", "q3", "fence") == {
        (19, 2, 6, 18): 1
    }


def test_column_profile(book):
    assert_rows(
        profile_columns(book).filter(
            "field_path IN ('revenue.revenue_date', 'sale.final_premium_amt')"
        ),
        ("revenue.revenue_date", 1, 0, 3, None, None, 10),
        ("sale.final_premium_amt", 0, 0, 4, 50, 300, None),
    )


def test_finds_exact_and_conflicting_duplicate_sales(spark):
    records_df = frame(spark, [*SALES, SALES[2] | {"age": None, "claims": [1]}])
    assert_rows(
        find_duplicate_sales(records_df), (1, 2, 1, ""), (2, 2, 2, "age,claims")
    )


def test_layer_reconciliation_and_k_anonymity(book):
    assert_rows(
        reconcile_layers(book),
        ("2023-01", 3, 1, 4, 1, 40, 10),
        ("2023-02", 2, 0, 3, 3, 65, 65),
    )
    assert_rows(profile_k_anonymity(book), (1, 2, 2, 1.0))


def test_contiguous_cover_retains_customer_and_gap_counts_as_churn(spark):
    records = [
        make_record(sale_id=sale_id, sale_date=f"2023-01-0{day}")
        for sale_id, day in [(1, 1), (2, 3), (None, 6)]
    ]
    cover_ends = [
        (1, date(2023, 1, 2)),
        (1, date(2023, 12, 31)),
        (2, date(2013, 1, 3)),
        (None, date(2023, 1, 6)),
        (2, None),
    ]
    covers_df = spark.createDataFrame(cover_ends, "sale_id long, cover_end date")
    expected_daily_counts = [
        (1, 1, 0),
        (1, 0, 0),
        (1, 0, 0),
        (1, 0, 0),
        (0, 0, 1),
        (1, 1, 0),
        (1, 0, 0),
        (0, 0, 1),
    ]
    assert_rows(
        compute_book_in_force(frame(spark, 2 * records), covers_df, default_days=2),
        *[
            (date(2023, 1, day), in_force, 1000 * in_force, in_force, *customer_changes)
            for day, (in_force, *customer_changes) in enumerate(
                expected_daily_counts, 1
            )
        ],
    )


def test_psi_is_nonzero_only_for_drifted_fields(spark):
    baseline_df = frame(
        spark, [make_record(), make_record(city=None, final_premium_amt=200)]
    )
    feed_df = frame(
        spark,
        [
            make_delivery(1, claims=[]),
            make_delivery(2, final_premium_amt=150, claims=None),
        ],
        "policy_feed",
    )
    psi_by_field = {
        row.field: row.stability_index
        for row in compute_monthly_psi(baseline_df, feed_df).collect()
    }
    expected_city_psi = 0.5 * log(2) + (0.0001 - 0.5) * log(0.0001 / 0.5)
    assert psi_by_field == {
        "age_group": 0,
        "acquisition_channel": 0,
        "final_premium_amt": 0,
        "city": pytest.approx(expected_city_psi),
    }
