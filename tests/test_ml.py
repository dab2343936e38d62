"""Tests for model holdout accuracy, edge-case handling and data leakage."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    roc_auc,
    assert_same_rows,
    expected_rows,
    make_df,
    make_order,
    collect_sorted_rows,
    write_inputs,
)
from tiffin.ml import queries, review
from tiffin.plans.silver import clean_orders
from tiffin.schemas import ORDERS
from tiffin.settings import HISTORY_RULES
from tiffin.sources.inputs import read_input

CUTOFF = datetime(2024, 10, 1)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def orders(data_dir):
    return pd.DataFrame(expected_rows("silver_orders", data_dir))


def test_failure_risk_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    scored = queries.delivery_failure_model(spark, data_dir).toPandas()
    assert roc_auc(scored.not_delivered, scored.risk) >= 0.62
    assert scored.risk.mean() == pytest.approx(scored.not_delivered.mean(), abs=0.03)


def test_churn_risk_meets_auc_threshold_and_is_calibrated(spark, data_dir, orders):
    scored = (
        queries.customer_churn_model(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    history = (
        orders[orders.order_datetime < CUTOFF].groupby("customer_id").order_datetime
    )
    retained_ids = orders[
        orders.order_datetime.between(CUTOFF, "2025-01-01", "left")
    ].customer_id
    assert scored.past_orders.to_dict() == history.size().to_dict()
    assert (
        scored.recency_days.to_dict()
        == (CUTOFF - history.max().dt.normalize()).dt.days.to_dict()
    )
    assert (scored.churned != scored.index.isin(retained_ids)).all()
    assert roc_auc(scored.churned, scored.churn_risk) >= 0.78
    assert scored.churn_risk.mean() == pytest.approx(scored.churned.mean(), abs=0.1)


def test_predicted_ratings_beat_mean_baseline(spark, data_dir, orders):
    scored = queries.rating_prediction(spark, data_dir).toPandas()
    assert len(scored) == (orders.order_datetime >= CUTOFF).sum()
    actual = scored.customer_rating.astype(float)
    mean = orders[orders.order_datetime < CUTOFF].customer_rating.mean()
    assert ((actual - scored.predicted_rating) ** 2).mean() <= 0.8**2 * (
        (actual - mean) ** 2
    ).mean()


def test_imputed_totals_beat_median_baseline(spark, data_dir, orders):
    scored = queries.order_total_imputation(spark, data_dir).toPandas()
    training = orders[(orders.order_datetime < CUTOFF) & (orders.order_total > 0)]
    assert len(scored) + len(training) == len(orders)
    holdout = scored[scored.row_kind == "holdout"]
    actual = holdout.order_total.astype(float)
    median = training.order_total.astype(float).median()
    assert (actual - holdout.estimated_total).abs().mean() <= 0.5 * (
        actual - median
    ).abs().mean()


def make_orders_from_sequences(spark, sequences: dict[str, list[str]]):
    """Build one order per day from each customer's sequence of restaurant IDs."""
    rows = [
        make_order(
            f"{customer_id}-{day}",
            datetime(2024, 1, day),
            customer_id=customer_id,
            restaurant_id=restaurant_id,
        )
        for customer_id, sequence in sequences.items()
        for day, restaurant_id in enumerate(sequence, 1)
    ]
    return make_df(spark, ORDERS, rows)


def test_clusters_explain_feature_variance(spark, data_dir):
    clusters = queries.customer_clusters(spark, data_dir).toPandas()
    features = pd.concat(
        [
            np.log(clusters.total_orders),
            np.log1p(clusters.mean_value),
            clusters.iloc[:, 3:6],
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std()
    within_cluster_sse = (
        ((features - features.groupby(clusters.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(clusters.cluster) == set(range(5))
    assert within_cluster_sse <= 0.6 * (features**2).to_numpy().sum()


def test_forecast_beats_flat_baseline(spark, data_dir, orders):
    forecast = queries.city_demand_forecast(spark, data_dir).toPandas()
    assert len(forecast) == 28 * orders.city.str.upper().nunique()
    assert (
        forecast.actual_orders.sum()
        == orders.order_datetime.between("2024-12-04", "2025-01-01", "left").sum()
    )
    in_baseline_window = orders.order_datetime.between(
        "2024-11-06", "2024-12-04", "left"
    )
    assert forecast.baseline_orders.sum() == pytest.approx(in_baseline_window.sum())
    errors = (
        forecast[["forecast_orders", "baseline_orders"]]
        .sub(forecast.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_orders <= 0.8 * errors.baseline_orders


def test_flags_fake_cash_order_burst_with_few_false_positives(
    spark, warehouse, data_root
):
    # Synthetic fraud: one account cancels a burst of cash orders, all with the same rider.
    fake_orders = [
        make_order(
            f"fake-{minute}",
            f"2024-06-01 03:{minute:02d}",
            order_total=2000,
            delivery_status="Cancelled",
        )
        for minute in range(12)
    ]
    raw_orders, customers = (
        read_input(spark, data_root / "sf0.01", name)
        for name in ("raw_orders", "raw_customers")
    )
    signals = review.compute_order_signals(
        clean_orders(
            raw_orders.union(make_df(spark, ORDERS, fake_orders)), HISTORY_RULES
        ),
        customers,
    )
    review.fit_anomaly_model(warehouse, signals)
    scored = review.compute_review_scores(warehouse, signals).toPandas()
    assert set(scored[scored.needs_review].nlargest(12, "score").order_id) == {
        row["order_id"] for row in fake_orders
    }
    assert scored.needs_review.mean() < 0.005


@pytest.mark.parametrize(
    ("query", "key", "prediction", "bounds", "since", "hidden"),
    [
        (
            queries.delivery_failure_model,
            ["order_id"],
            "risk",
            (0, 1),
            CUTOFF,
            {"delivery_status": "Cancelled"},
        ),
        (
            queries.rating_prediction,
            ["order_id"],
            "predicted_rating",
            (1, 5),
            CUTOFF,
            {"customer_rating": 1},
        ),
        (
            queries.order_total_imputation,
            ["order_id"],
            "estimated_total",
            (1e-9, 1e9),
            CUTOFF,
            {"order_total": 9},
        ),
        (
            queries.customer_churn_model,
            ["customer_id"],
            "churn_risk",
            (0, 1),
            CUTOFF,
            {"customer_id": "C2"},
        ),
        (
            queries.city_demand_forecast,
            *(
                ["city", "order_date"],
                "forecast_orders",
                (0, 1e9),
                datetime(2024, 12, 4),
                {"city": "Iloilo"},
            ),
        ),
    ],
)
def test_predictions_handle_edge_cases_without_data_leakage(
    spark, tmp_path, query, key, prediction, bounds, since, hidden
):
    dated_orders = [
        row
        for row in generate_edge_case_tables()["raw_orders"]
        if row.get("order_datetime")
    ]
    training = [row for row in dated_orders if row["order_datetime"] < since]
    cold_start_orders = [
        make_order(
            "new",
            since,
            customer_id="?",
            rider_id="?",
            restaurant_id="?",
            payment_method="?",
        )
    ]
    holdout = [
        {**row, "order_id": f"later-{index}", "delivery_status": "Delivered"}
        for index, row in enumerate(dated_orders + cold_start_orders)
        if row["order_datetime"] >= since
    ]
    baseline, perturbed = (
        collect_sorted_rows(
            query(spark, write_inputs(tmp_path / name, raw_orders=training + rows)),
            *key,
            prediction,
        )
        for name, rows in (
            ("one", holdout),
            ("other", [{**row, **hidden} for row in holdout]),
        )
    )
    assert baseline and all(bounds[0] <= row[-1] <= bounds[1] for row in baseline)
    assert_same_rows(baseline, perturbed)


def test_models_predict_without_any_history(spark, tmp_path):
    data_dir = write_inputs(tmp_path, raw_orders=[make_order("O1", "2024-11-01")])
    assert queries.delivery_failure_model(
        spark, data_dir
    ).first().risk == pytest.approx(0.5)
    assert queries.rating_prediction(
        spark, data_dir
    ).first().predicted_rating == pytest.approx(4)
