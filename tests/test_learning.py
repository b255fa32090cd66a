"""Evaluate the models against simple baselines on held-out sales."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_fact_row,
    with_file_lineage,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    run_sql,
    to_tuples,
    write_tables,
)
from tillhouse.cleansing.sql import select_typed
from tillhouse.functions.sql import IS_NET_REVENUE, collapse_whitespace
from tillhouse.learning.forecast import forecast_daily_revenue
from tillhouse.learning.households import (
    customer_identity_groups,
    build_identity_groups,
)
from tillhouse.learning.returns import predict_returns
from tillhouse.learning.segments import cluster_customers
from tillhouse.mart.sql import DAYS, TRADING_DAYS
from tillhouse.schema import DIM_PRODUCT, FACT_SALES, HOLIDAYS


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request, test_data) -> str:
    return str(test_data / request.param)


def write_mart(folder, sales: list[dict]) -> str:
    return write_tables(folder, {FACT_SALES: sales, DIM_PRODUCT: [], HOLIDAYS: []})


def date_key_from_offset(day_offset: int) -> int:
    return int(f"{date(2025, 1, 6) + timedelta(day_offset):%Y%m%d}")


def fetch_sql_rows(location: str, query: str) -> list[tuple]:
    return to_tuples(run_sql(location, query))


def log_loss(labels_and_probabilities) -> float:
    return np.mean(
        [
            -math.log(probability if label else 1 - probability)
            for label, probability in labels_and_probabilities
        ]
    )


def test_forecast_beats_weekday_mean_baseline(spark, sample):
    revenue_sql = f"SELECT store_key, full_date, sum(total_amount) FROM fact_sales JOIN ({DAYS}) USING (date_key)"
    revenue = {
        row[:2]: row[2] or 0
        for row in fetch_sql_rows(
            sample,
            f"{revenue_sql} WHERE {IS_NET_REVENUE} AND store_key <> -1 GROUP BY ALL",
        )
    }
    trading_days = {
        day
        for [day] in fetch_sql_rows(sample, f"SELECT full_date FROM ({TRADING_DAYS})")
    }
    train_start = min(day for _, day in revenue)
    holdout_start = max(day for _, day in revenue) - timedelta(27)

    def weekday_mean(store: int, day: date) -> float:
        same_weekdays = [
            d
            for d in trading_days
            if train_start <= d < holdout_start and d.weekday() == day.weekday()
        ]
        return (
            max(np.mean([float(revenue.get((store, d), 0)) for d in same_weekdays]), 0)
            if day in trading_days
            else 0
        )

    predictions = collect_sorted_rows(forecast_daily_revenue(spark, sample))
    stores = sorted({store for store, day in revenue if day < holdout_start})
    store_days = [
        (store, holdout_start + timedelta(offset))
        for store in stores
        for offset in range(28)
    ]
    assert [row[:4] for row in predictions] == [
        (*key, key[1] in trading_days, revenue.get(key, 0)) for key in store_days
    ]
    actual, forecast = np.array([row[3:] for row in predictions], float).T
    baseline = np.array([weekday_mean(*key) for key in store_days])
    assert forecast.min() >= 0 and not any(row[4] for row in predictions if not row[2])
    assert np.linalg.norm(forecast - actual) <= np.linalg.norm(baseline - actual)
    assert forecast.sum() == pytest.approx(baseline.sum(), rel=0.2)


def test_forecast_has_no_holdout_leakage(spark, tmp_path):
    train_sales = [
        make_fact_row(day, date_key=date_key_from_offset(day)) for day in range(140)
    ]
    holdout_spike = [
        make_fact_row(
            200 + n, date_key=date_key_from_offset(140 + n % 28), store_key=1 + n % 2
        )
        for n in range(300)
    ]
    predictions = collect_sorted_rows(
        forecast_daily_revenue(
            spark, write_mart(tmp_path, train_sales + holdout_spike)
        ),
        "is_trading_day",
        "forecast",
    )
    assert predictions == [(False, 0)] * 4 + [(True, pytest.approx(10))] * 24


def test_return_model_beats_category_rate_baseline(spark, sample):
    sales = fetch_sql_rows(
        sample,
        f"""SELECT sale_key, transaction_status = 'Returned', category, full_date > max(full_date) OVER () - 90
        FROM fact_sales JOIN ({DAYS}) USING (date_key) LEFT JOIN dim_product USING (product_key)
        WHERE transaction_status IN ('Completed', 'Returned') ORDER BY sale_key""",
    )
    train_counts = Counter(
        (category, returned)
        for _, returned, category, is_holdout in sales
        if not is_holdout
    )
    holdout_sales = [sale for sale in sales if sale[3]]
    baseline = [
        (
            returned,
            (train_counts[category, True] + 1)
            / (train_counts[category, True] + train_counts[category, False] + 2),
        )
        for _, returned, category, _ in holdout_sales
    ]
    predictions = collect_sorted_rows(predict_returns(spark, sample))
    assert [row[:2] for row in predictions] == [sale[:2] for sale in holdout_sales]
    assert log_loss(row[1:] for row in predictions) <= log_loss(baseline)


def test_return_model_learns_synthetic_signal_without_label_leakage(spark, tmp_path):
    def score_holdout(folder: str, holdout_status: str) -> list[tuple]:
        rng = random.Random(7)
        return_rates = {"Gutschein": 0.5, None: 0.02}
        train_sales = [
            make_fact_row(n, date_key=date_key_from_offset(0), payment_method=method)
            | ({"transaction_status": "Returned"} if rng.random() < rate else {})
            for n, (method, rate) in enumerate(list(return_rates.items()) * 500)
        ]
        holdout_sales = [
            make_fact_row(
                5000 + n,
                date_key=date_key_from_offset(90),
                payment_method=method,
                store_key=9,
            )
            | {"transaction_status": holdout_status}
            for n, method in enumerate(return_rates)
        ]
        predictions_df = predict_returns(
            spark, write_mart(tmp_path / folder, train_sales + holdout_sales)
        )
        return collect_sorted_rows(predictions_df, "sale_key", "return_probability")

    (_, high_risk_score), (_, low_risk_score) = score_holdout("kept", "Completed")
    assert high_risk_score > 0.4 > 0.1 > low_risk_score > 0
    assert [
        score for _, score in score_holdout("returned", "Returned")
    ] == pytest.approx([high_risk_score, low_risk_score])


def test_segments_have_lower_inertia_than_revenue_quintiles(spark, sample):
    rows = collect_sorted_rows(
        cluster_customers(spark, sample),
        "net_revenue",
        "lines",
        "recency_days",
        "segment",
    )
    customers = np.array(rows, float)
    features = np.log1p(customers[:, :3].clip(0))
    features, segments = (features - features.mean(0)) / features.std(0), customers[
        :, 3
    ]

    def compute_inertia(clusters: list[np.ndarray]) -> float:
        return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)

    assert set(segments) == {0, 1, 2, 3, 4}
    clusters = [features[segments == segment] for segment in range(5)]
    nearest_centroid = np.argmin(
        [((features - cluster.mean(0)) ** 2).sum(1) for cluster in clusters], axis=0
    )
    assert (nearest_centroid == segments).mean() >= 0.98
    assert compute_inertia(clusters) < compute_inertia(np.array_split(features, 5))


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    sales = [
        make_fact_row(
            n, customer_key=n, date_key=date_key_from_offset(0), total_amount=None
        )
        for n in (1, 2)
    ]
    sales += [
        make_fact_row(
            3,
            customer_key=3,
            date_key=date_key_from_offset(9),
            total_amount=Decimal(-4),
        ),
        make_fact_row(4, customer_key=-1),
    ]
    rows = collect_sorted_rows(cluster_customers(spark, write_mart(tmp_path, sales)))
    assert [row[:4] for row in rows] == [(1, 9, 1, 0), (2, 9, 1, 0), (3, 0, 1, -4)]
    assert rows[0][4] == rows[1][4] != rows[2][4]


@pytest.mark.parametrize(
    "model", [forecast_daily_revenue, predict_returns, cluster_customers]
)
def test_models_handle_empty_single_row_and_edge_case_inputs(spark, tmp_path, model):
    assert collect_sorted_rows(model(spark, write_mart(tmp_path / "none", []))) == []
    assert len(
        collect_sorted_rows(
            model(spark, write_mart(tmp_path / "one", [make_fact_row(1)]))
        )
    ) == (model is not forecast_daily_revenue)
    rows = collect_sorted_rows(
        model(spark, write_tables(tmp_path / "awkward", generate_edge_case_tables()))
    )
    assert rows and all(None not in row and math.isfinite(row[-1]) for row in rows)


def test_only_valid_emails_link_customers(spark):
    # The email addresses are synthetic test data.
    linked_emails = [("3", "a@x"), ("2.0", " A@X"), ("2", "b@x"), ("9", "b@x")]
    customer_emails = [
        *linked_emails,
        ("4", "@x"),
        ("5", "@x"),
        ("6", None),
        ("?", "a@x"),
    ]
    records = with_file_lineage(
        "a.csv",
        *(
            make_record(1, customer_id=customer, customer_email=email)
            for customer, email in customer_emails
        ),
    )
    groups = collect_sorted_rows(build_identity_groups(make_raw_df(spark, records)))
    assert groups == [(2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (9, 2, 3)]


def test_identity_groups_match_set_union_reference(spark, sample):
    customer_emails = fetch_sql_rows(
        sample,
        f"""SELECT DISTINCT parsed.customer_id, regexp_extract(lower({collapse_whitespace("customer_email")}), '^[^@]+@[^@]+$')
        FROM sales_raw JOIN ({select_typed()}) parsed USING (source_file, source_line_no)
        WHERE parsed.customer_id IS NOT NULL""",
    )
    groups = {customer: {customer} for customer, _ in customer_emails}
    first_customer_by_email = {}
    for customer, email in customer_emails:
        if email:
            merged = (
                groups[customer]
                | groups[first_customer_by_email.setdefault(email, customer)]
            )
            groups.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (customer, min(group), len(group)) for customer, group in groups.items()
    )
    assert collect_sorted_rows(customer_identity_groups(spark, sample)) == expected
