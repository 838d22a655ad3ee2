"""Model tests: holdout accuracy, target leakage, and valid output for edge-case rows."""

import math
from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from claimhouse.functions.dates import sale_day
from claimhouse.models import queries, sql
from claimhouse.models.anomalies import rank_customers
from claimhouse.models.forecast import forecast_month
from claimhouse.models.rating import FACTORS, fit_rate_factors
from claimhouse.models.returning import score_return
from claimhouse.models.sales import (
    impute_premiums,
    score_claim_propensity,
    score_claim_severity,
)
from claimhouse.models.segments import FEATURE_COLUMNS, segment_customers
from claimhouse.sources.tables import read_records
from tests.support import assert_matches_sql, row_multiset, frame, make_record, run_sql

# Reference SQL for each model's output columns that do not depend on the fitted parameters.
SCORED_ROWS = {
    queries.claim_rate_factors: sql.RATED_CELLS,
    queries.claim_propensity_model: sql.HOLDOUT_SALES,
    queries.claim_severity_model: sql.HOLDOUT_CLAIMS,
    queries.premium_imputation: sql.MISSING_AND_HELD_OUT_PREMIUMS,
    queries.customer_return_model: sql.CUSTOMERS_AT_CUTOFF,
    queries.customer_segments: sql.CUSTOMER_METRICS,
    queries.revenue_forecast: sql.DECEMBER_REVENUE,
    queries.claim_anomaly_ranking: sql.CUSTOMER_CODES,
}


def area_under_roc(scored, label_column):
    positives = scored[label_column].sum()
    negatives = (~scored[label_column]).sum()
    rank_sum = scored["probability"].rank()[scored[label_column]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / negatives


def assert_balanced(cells):
    assert np.allclose(
        cells["fitted_claims"],
        cells["record_count"] * cells[list(FACTORS.values())].prod(axis=1),
    )
    for dimension, factor in FACTORS.items():
        grouped = cells.groupby(dimension)
        actual = grouped["claim_count"].sum()
        fitted = grouped["fitted_claims"].sum()
        assert (grouped[factor].nunique() == 1).all()
        assert ((fitted - actual).abs() <= np.maximum(0.001 * actual, 0.05)).all()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SCORED_ROWS, ids=lambda query: query.__name__)
def test_every_row_gets_a_finite_score(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    scored = query(spark, data_dir).checkpoint()
    reference_sql = SCORED_ROWS[query]
    assert_matches_sql(
        scored.select(run_sql(reference_sql, data_dir).column_names),
        reference_sql,
        data_dir,
    )
    double_rows = scored.select(
        [name for name, dtype in scored.dtypes if dtype == "double"]
    ).collect()
    assert all(
        math.isfinite(value) and value >= 0 for row in double_rows for value in row
    )


def test_rate_factors_balance(spark, sample_dir):
    assert_balanced(queries.claim_rate_factors(spark, sample_dir).toPandas())


@pytest.mark.usefixtures("as_if_large")
def test_rate_factors_balance_without_broadcasts_and_with_zero_claim_city(spark):
    rng = Random(3)
    cells = [
        (age, channel, city) for age in "ab" for channel in "cd" for city in "efg"
    ] + [("a", "c", "claimless")]
    records = [
        make_record(
            sale_id=sale_id,
            age_group=age,
            acquisition_channel=channel,
            city=city,
            claims=claim_count * [1],
        )
        for age, channel, city in cells
        for sale_id in range(rng.randint(8, 10))
        for claim_count in [0 if city == "claimless" else rng.randrange(4)]
    ]
    assert_balanced(fit_rate_factors(frame(spark, records)).toPandas())


def test_claim_propensity_meets_holdout_auc_threshold_and_is_calibrated(
    spark, large_dir
):
    scored = queries.claim_propensity_model(spark, large_dir).toPandas()
    assert area_under_roc(scored, "has_claim") >= 0.61
    assert scored["probability"].mean() == pytest.approx(
        scored["has_claim"].mean(), abs=0.05
    )


def test_claim_severity_beats_median_baseline(spark, large_dir):
    scored = queries.claim_severity_model(spark, large_dir).toPandas()
    median = run_sql(sql.MEDIAN_TRAINING_CLAIM, large_dir)[0][0].as_py()
    errors = [
        np.log(pred / scored["claim_amount"]).abs().mean()
        for pred in (scored["predicted_amount"], median)
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_imputed_premiums_beat_base_premium_baseline(spark, large_dir):
    held_out = (
        queries.premium_imputation(spark, large_dir)
        .where("row_kind = 'held_out'")
        .toPandas()
    )
    errors = (
        held_out[["predicted_premium", "base_premium_amt"]]
        .sub(held_out["final_premium_amt"], axis=0)
        .abs()
        .mean()
    )
    assert errors["predicted_premium"] <= 0.5 * errors["base_premium_amt"]


def test_customer_return_model_meets_auc_threshold(spark, large_dir):
    assert (
        area_under_roc(
            queries.customer_return_model(spark, large_dir).toPandas(), "bought_again"
        )
        >= 0.58
    )


def test_forecast_beats_trailing_four_week_mean(spark, large_dir):
    forecast = queries.revenue_forecast(spark, large_dir).toPandas()
    daily = forecast.merge(
        run_sql(sql.MEAN_REVENUE_OF_LAST_WEEKS, large_dir).to_pandas(), how="left"
    ).fillna(0)
    errors = (
        daily[["forecast_revenue", "level"]]
        .sub(daily["actual_revenue"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast_revenue"] <= 0.85 * errors["level"]


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, tables):
    customers = queries.customer_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    log_features = np.log1p(customers[list(FEATURE_COLUMNS)].to_numpy(float))
    labels = customers["segment"].to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.42 * (points**2).sum()


def test_single_outlier_does_not_reduce_segment_count(spark):
    premiums = [0, *range(10_000, 10_150)]
    records = [
        make_record(customer_code=code, final_premium_amt=premium)
        for code, premium in enumerate(premiums)
    ]
    segments = [
        row.segment
        for row in sorted(segment_customers(frame(spark, records)).collect())
    ]
    assert (
        segments == sorted(segments)
        and set(segments) == {0, 1, 2, 3, 4}
        and segments.count(0) == 1
    )


def test_identical_customers_share_a_segment_with_fewer_distinct_points_than_clusters(
    spark,
):
    records = [
        make_record(customer_code=code, claims=(code % 2) * [1]) for code in range(10)
    ]
    assert row_multiset(
        segment_customers(frame(spark, records)), "claim_count", "segment"
    ) == {(0, 0): 5, (1, 1): 5}


def test_models_handle_zero_variance_training_data(spark):
    holdout_record = make_record(sale_id=5, sale_date="2023-08-01", city="New")
    records = frame(
        spark, [make_record(sale_id=1), make_record(sale_id=2), holdout_record]
    )
    cutoff = date(2023, 7, 1)
    assert score_claim_propensity(records, cutoff).first().probability == pytest.approx(
        1
    )
    assert score_claim_severity(
        records, cutoff
    ).first().predicted_amount == pytest.approx(10)
    assert impute_premiums(records).first().predicted_premium == pytest.approx(110)


@pytest.mark.parametrize(
    ("score", "column"),
    [
        (score_claim_propensity, "probability"),
        (score_claim_severity, "predicted_amount"),
    ],
)
def test_holdout_claims_do_not_leak_into_scores(spark, score, column):
    rng = Random(4)
    train = [
        make_record(sale_id=i, age=rng.randint(20, 70), claims=i % 3 * [i])
        for i in range(60)
    ]
    holdout = [
        make_record(sale_id=i, sale_date="2023-08-01", claims=i * [10**i])
        for i in range(4)
    ]
    scores = [
        score(frame(spark, train + rows), date(2023, 7, 1)).toArrow()[column]
        for rows in (holdout, holdout[1:2])
    ]
    assert scores[0].to_pylist() == pytest.approx(
        len(scores[0]) * scores[1].to_pylist()
    )


@pytest.mark.parametrize(
    ("predict", "column"),
    [(score_return, "probability"), (forecast_month, "forecast_revenue")],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, sample_dir, predict, column
):
    df = read_records(spark, sample_dir)
    cutoff = date(2023, 10, 1)
    pre_cutoff_preds, full_preds = (
        predict(rows, cutoff).toArrow()[column]
        for rows in (df.where(sale_day() < cutoff), df)
    )
    assert sorted(pre_cutoff_preds.to_pylist()) == pytest.approx(
        sorted(full_preds.to_pylist())
    )


def test_forecast_captures_weekly_seasonality(spark):
    days = [date(2023, 9, 1) + timedelta(offset) for offset in range(122)]
    sales_per_day = {day: 60 if day.weekday() < 5 else 20 for day in days}
    records = [
        make_record(sale_id=sale_id, sale_date=str(day))
        for day in days
        for sale_id in range(sales_per_day[day])
    ]
    forecast = forecast_month(frame(spark, records), date(2023, 12, 1)).toPandas()
    assert np.allclose(
        forecast["forecast_revenue"], forecast["actual_revenue"], rtol=0.05
    )


def test_anomaly_ranking_prioritizes_injected_fraud_over_premium_entry_error(spark):
    rng = Random(5)

    def sale(code, **overrides):
        defaults = {
            "pan_number": f"TAX{code}",
            "claims": [rng.randint(20, 200) for _ in range(rng.randrange(3))],
        }
        return make_record(
            customer_code=code, aadhaar_number="NA", **(defaults | overrides)
        )

    legitimate_sales = [sale(code) for code in range(299)] + [
        sale(299, final_premium_amt=0, claims=[50])
    ]
    fraud_ring = [
        sale(code, pan_number="SHARED", claims=[190, 195]) for code in range(1000, 1004)
    ]
    fraudulent_sales = [
        *fraud_ring,
        sale(2000, claims=[90_000]),
        sale(3000, claims=12 * [150]),
    ]
    ranking = (
        rank_customers(frame(spark, legitimate_sales + fraudulent_sales))
        .orderBy("review_rank")
        .collect()
    )
    assert [row.review_rank for row in ranking] == list(range(1, 307))
    assert {row.customer_code for row in ranking[:6]} == {
        record["customer_code"] for record in fraudulent_sales
    }
    assert Counter(row.main_signal for row in ranking[:6])["linked_codes"] == 4
