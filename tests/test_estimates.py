"""Tests comparing approximate aggregations with exact results computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from claimhouse import sql
from claimhouse.reports import queries
from tests.support import run_sql


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(data_dir):
    columns = f"customer_code, policy_id, age_group, acquisition_channel, claims, {sql.SALE_DAY} AS sale_day"
    return run_sql(f"SELECT {columns} FROM policy_records", data_dir).to_pylist()


def close_to(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_customers_per_policy_and_overall(spark, data_dir, records):
    customer_codes = defaultdict(list, {("all", None): []})
    for row in records:
        if row["customer_code"] is not None:
            customer_codes["all", None].append(row["customer_code"])
            customer_codes["policy", row["policy_id"]].append(row["customer_code"])
    actual = queries.approx_customers(spark, data_dir).collect()
    assert len(actual) == len(customer_codes)
    for scope, policy_id, record_count, estimate in actual:
        assert (record_count, estimate) == (
            len(customer_codes[scope, policy_id]),
            close_to(len(set(customer_codes[scope, policy_id]))),
        )


def test_approx_customers_per_month_and_trailing_year(spark, data_dir, records):
    customer_codes = defaultdict(set)
    for row in records:
        if row["customer_code"] is not None and (day := row["sale_day"]):
            customer_codes[row["acquisition_channel"], day.year * 12 + day.month].add(
                row["customer_code"]
            )
    actual = queries.approx_customers_trailing_year(spark, data_dir).collect()
    assert len(actual) == len(customer_codes)
    for channel, year_month, month_estimate, year_estimate in actual:
        month_index = int(year_month[:4]) * 12 + int(year_month[5:])
        trailing_year_codes = set().union(
            *[customer_codes[channel, month_index - lag] for lag in range(12)]
        )
        assert (month_estimate, year_estimate) == (
            close_to(len(customer_codes[channel, month_index])),
            close_to(len(trailing_year_codes)),
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, records
):
    amounts_by_group = defaultdict(list)
    for row in records:
        for amount in row["claims"] or ():
            if amount is not None:
                amounts_by_group[row["age_group"], row["acquisition_channel"]].append(
                    amount
                )
    actual = queries.approx_claim_quantiles(spark, data_dir).collect()
    assert len(actual) == len(amounts_by_group)
    for row in actual:
        amounts = sorted(amounts_by_group[row.age_group, row.acquisition_channel])
        claim_count = len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        assert (row.claim_count, row.max_amount) == (claim_count, amounts[-1])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * claim_count <= max_rank + tolerance
            )


def test_approx_heavy_policies_include_all_heavy_hitters_and_exclude_infrequent_policies(
    spark, data_dir, records
):
    claim_counts = Counter(
        row["policy_id"]
        for row in records
        if row["policy_id"] is not None
        for _ in row["claims"] or ()
    )
    total_claims = claim_counts.total()
    actual = queries.approx_heavy_policies(spark, data_dir).collect()
    assert {row.policy_id for row in actual} >= {
        policy_id
        for policy_id in claim_counts
        if claim_counts[policy_id] >= 0.01 * total_claims
    }
    for policy_id, estimate, reported_total in actual:
        assert claim_counts[policy_id] >= 0.005 * total_claims
        assert (estimate, reported_total) == (
            pytest.approx(claim_counts[policy_id], abs=max(0.002 * total_claims, 1)),
            total_claims,
        )
