"""Tests for suspicious order signals and scores. All fraud cases are synthetic."""

import pandas as pd

from tests.support import roc_auc, make_df, make_order, collect_sorted_rows
from tiffin.ml import review
from tiffin.ml.queries import suspicious_order_scores
from tiffin.plans.silver import clean_orders, read_clean_orders
from tiffin.schemas import CUSTOMERS, ORDERS
from tiffin.settings import HISTORY_RULES, RETURNED
from tiffin.sources.inputs import read_input


def get_triggered_signals(
    spark, orders: list[dict], signups: dict | None = None
) -> dict[str, dict[str, int]]:
    """Return the non-zero signals by order ID, omitting orders that have none."""
    customers = [
        {"customer_id": customer_id, "signup_date": day}
        for customer_id, day in (signups or {}).items()
    ]
    cleaned_df = clean_orders(make_df(spark, ORDERS, orders), HISTORY_RULES)
    signals = review.compute_order_signals(
        cleaned_df, make_df(spark, CUSTOMERS, customers)
    )
    signals_by_order = {
        row.order_id: {name: row[name] for name in signals.columns[3:] if row[name]}
        for row in signals.collect()
    }
    return {
        order_id: triggered
        for order_id, triggered in signals_by_order.items()
        if triggered
    }


def test_unusual_price_signal_triggers_in_isolation_and_is_uncapped(spark):
    rows = [
        make_order(f"O{n}", customer_id=f"C{n}", order_total=100 if n else 10**7)
        for n in range(100)
    ]
    assert get_triggered_signals(spark, rows) == {"O0": {"unusual_price": 68}}


def test_order_burst_signal_triggers_in_isolation(spark):
    rows = [
        make_order(time, f"2024-05-06 {time}", rider_id=time)
        for time in ("12:00", "12:59", "13:00")
    ]
    assert get_triggered_signals(spark, rows) == dict.fromkeys(
        ("12:00", "12:59"), {"order_burst": 3}
    )


def test_same_rider_signal_triggers_in_isolation(spark):
    rows = [
        make_order("O1", "2024-05-01"),
        make_order("O2", "2024-05-02"),
        make_order("O3", "2024-05-03", rider_id="R2"),
    ]
    assert get_triggered_signals(spark, rows) == dict.fromkeys(
        ("O1", "O2"), {"same_rider": 3}
    )


def test_unpaid_cash_signal_triggers_in_isolation(spark):
    rows = [
        make_order(
            method, customer_id=method, payment_method=method, delivery_status=RETURNED
        )
        for method in ("Cash", "Card")
    ]
    assert get_triggered_signals(spark, rows) == {"Cash": {"unpaid_cash_orders": 5}}


def test_new_account_signal_triggers_only_within_week_after_signup(spark):
    signups = {
        "today": "2024-05-06",
        "week": "2024-04-29",
        "older": "2024-04-28",
        "later": "2024-05-07",
        "none": None,
    }
    rows = [
        make_order(customer_id, customer_id=customer_id, order_total=1100)
        for customer_id in (*signups, "unknown")
    ]
    assert get_triggered_signals(spark, rows, signups) == dict.fromkeys(
        ("today", "week"), {"large_order_on_new_account": 6}
    )


def test_scores_increase_for_signal_levels_beyond_training_range(spark, warehouse):
    cleaned_df = clean_orders(make_df(spark, ORDERS, [make_order("O1")]), HISTORY_RULES)
    training_signals = review.compute_order_signals(
        cleaned_df, make_df(spark, CUSTOMERS, [])
    )
    review.fit_anomaly_model(warehouse, training_signals)
    extreme_signals = training_signals.drop("order_burst").selectExpr(
        "*", "explode(array(0, 1, 40, 41)) AS order_burst"
    )
    assert collect_sorted_rows(
        review.compute_review_scores(warehouse, extreme_signals).selectExpr(
            "int(score)"
        )
    ) == [(0,), (1,), (40,), (41,)]


def test_named_query_scores_all_orders_and_does_not_treat_unknown_accounts_as_new(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    scored = suspicious_order_scores(spark, data_dir).toPandas()
    ids_with_signup_date = (
        pd.read_parquet(f"{data_dir}/raw_customers.parquet")
        .dropna(subset="signup_date")
        .customer_id
    )
    new_account_orders = scored[scored.main_reason == "large_order_on_new_account"]
    assert (
        len(scored) == read_clean_orders(spark, data_dir).count()
        and 0 < scored.needs_review.mean() < 0.005
    )
    assert (
        len(new_account_orders)
        and new_account_orders.customer_id.isin(ids_with_signup_date).all()
    )


def test_orders_labelled_as_fraud_score_higher(spark, warehouse, data_root):
    data_dir = str(data_root / "sf0.1")
    web_orders = clean_orders(
        spark.read.parquet(f"{data_dir}/web_orders.parquet"), HISTORY_RULES
    )
    signals = review.compute_order_signals(
        web_orders, read_input(spark, data_dir, "raw_customers")
    )
    review.fit_anomaly_model(warehouse, signals)
    fraud_reviews = pd.read_parquet(f"{data_dir}/fraud_reviews.parquet")
    labelled_scores = (
        review.compute_review_scores(warehouse, signals)
        .toPandas()
        .merge(fraud_reviews, on="order_id")
    )
    assert roc_auc(labelled_scores.verdict != "genuine", labelled_scores.score) >= 0.8
