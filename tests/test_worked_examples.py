"""Boundary-case tests for reports and data quality checks, with hand-calculated expected results.

By default, each row is a delivered order with a total of 100 and a fee of 29, placed at noon on a Monday in Cebu.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    make_feed_records,
    make_order,
    collect_sorted_rows,
    write_inputs,
)
from tiffin.named_queries import get_named_queries

MAY, JUNE, JULY = (date(2024, month, 1) for month in (5, 6, 7))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, columns: str = "", **tables) -> list[tuple]:
        return collect_sorted_rows(
            get_named_queries()[name](spark, write_inputs(tmp_path / name, **tables)),
            *columns.split(),
        )

    return run_query


def orders(*changes: dict) -> list[dict]:
    return [
        make_order(f"O{index}", **overrides) for index, overrides in enumerate(changes)
    ]


def worth(amount, **changes) -> dict:
    return {"order_total": amount, "delivery_fee": 0, **changes}


def update(
    update_id: int, changed_at: str, customer_id: str, city: str | None = None
) -> dict:
    return dict(
        update_id=update_id,
        changed_at=changed_at,
        customer_id=customer_id,
        city=city,
        is_deleted=city is None,
    )


def test_peak_hours(run):
    rows = orders(
        worth(500, when="2024-05-06 13:59:59.999999", customer_rating=5),
        worth("500.01", when="2024-05-06 11:00", delivery_status=None),
        worth(
            1,
            when="2024-05-05 14:00",
            delivery_status="Returned to Rider",
            customer_rating=None,
        ),
    )
    columns = "time_of_day_segment is_weekend orders avg_order_value high_value_orders success_rate_pct avg_rating"
    assert run("peak_hour_analysis", columns, raw_orders=rows) == [
        ("Lunch Rush", False, 2, Decimal("500.01"), 1, 50, Decimal("4.5")),
        ("Off-Peak", True, 1, 1, 0, 0, None),
    ]


def test_daily_trend_fills_missing_days_and_resets_month_to_date(run):
    rows = orders(
        worth(10, when="2024-05-25"),
        worth(20, when="2024-05-31"),
        worth(40, when="2024-06-01", city="CEBU"),
    )
    actual = run("daily_city_trend", raw_orders=rows)
    assert len(actual) == 8 and actual[-2:] == [
        ("CEBU", date(2024, 5, 31), 1, 20, 30, 30, None, None),
        ("CEBU", JUNE, 1, 40, 60, 40, 10, 4.0),
    ]


def test_cube_distinguishes_null_cuisine_from_subtotal_and_counts_distinct_customers(
    run,
):
    rows = orders(
        {"cuisine_type": None}, {"delivery_status": "delivered"}, {"customer_id": " "}
    )
    actual = run(
        "revenue_cube",
        "rollup_level cuisine_type orders delivered_revenue unique_customers",
        raw_orders=rows,
    )
    assert actual[-3:] == [
        (6, None, 1, 129, 1),
        (6, "NOODLES", 2, 129, 1),
        (7, None, 3, 258, 1),
    ]


def test_percentiles_are_not_interpolated(run):
    rows = orders(*map(worth, (-5, 20, 500, 501)))
    assert run("order_value_percentiles", raw_orders=rows) == [
        ("CEBU", "NOODLES", 4, 0, 20, 500, 501, 501, 0.25)
    ]


def test_revenue_rank_breaks_ties_by_order_count_then_id(run):
    rows = orders(
        *(worth(10, restaurant_id=key) for key in "abcdefghijk"),
        *[worth(5, restaurant_id="z")] * 2,
    )
    actual = run(
        "top_restaurants_by_city", "revenue_rank restaurant_id", raw_orders=rows
    )
    assert actual == list(enumerate("zabcdefghi", 1))


def test_revenue_classes_change_at_exactly_80_and_95_percent(run):
    rows = orders(
        *(
            worth(amount, restaurant_id=key)
            for key, amount in zip("abcde", (70, 10, 10, 5, 5))
        )
    )
    assert run(
        "restaurant_revenue_concentration",
        "cumulative_revenue revenue_class",
        raw_orders=rows,
    ) == list(zip((70, 80, 90, 95, 100), "AABBC"))


def test_order_is_counted_once_under_alphabetically_first_rider_vehicle(run):
    riders = [
        {"rider_id": "R1", "vehicle": vehicle}
        for vehicle in ("Van", " bike ", "", "Van")
    ]
    rows = orders({}, {"rider_id": ""})
    actual = run(
        "vehicle_performance",
        "vehicle orders riders",
        raw_orders=rows,
        raw_riders=riders,
    )
    assert actual == [("BIKE", 1, 1), ("UNKNOWN", 1, 0)]


def test_earnings_week_ends_on_sunday_and_includes_cancelled_order_fees(run):
    cancelled = {"when": "2025-01-01", "delivery_status": "Cancelled"}
    rows = orders({"when": "2024-12-29 23:59"}, {"when": "2024-12-30"}, cancelled)
    assert run("rider_weekly_earnings", raw_orders=rows) == [
        ("R1", date(2024, 12, 23), 1, 1, 29, 29, 29),
        ("R1", date(2024, 12, 30), 2, 2, 58, 29, 87),
    ]


def test_rider_is_promoted_at_tier_threshold_and_demoted_below_it(run):
    rows = orders(
        *[{"customer_rating": "3.5"}] * 20, {"when": "2024-07-01", "customer_rating": 3}
    )
    assert run("rider_tier_history", raw_orders=rows) == [
        ("R1", MAY, 20, Decimal("3.50"), "Experienced", "Inactive", "up"),
        ("R1", JULY, 21, Decimal("3.48"), "Active", "Experienced", "down"),
    ]


def test_per_rider_load_excludes_unassigned_orders(run):
    rows = orders(
        {}, {"when": "2024-05-06 12:59:59"}, {"rider_id": "R2"}, {"rider_id": " "}
    )
    assert run("hourly_rider_load", raw_orders=rows) == [
        ("CEBU", datetime(2024, 5, 6, 12), 4, 1, 0, 2, 1.5, 2)
    ]


def test_duplicate_master_rows_do_not_inflate_payment_mix(run):
    rows = orders(
        worth(2999), worth(1, payment_method=None), worth(5, customer_id="C2")
    )
    columns = "customer_segment payment_method orders order_share"
    assert run(
        "segment_payment_mix",
        columns,
        raw_orders=rows,
        raw_customers=[{"customer_id": "C1"}] * 2,
    ) == [
        ("Regular", None, 1, 0.5),
        ("Regular", "CASH", 1, 0.5),
        ("Unmatched", "CASH", 1, 1.0),
    ]


def test_segment_migration_includes_inactive_months_and_can_skip_segments(run):
    assert run(
        "segment_migration",
        raw_orders=orders(worth(2999), worth(7001, when="2024-07-31")),
    ) == [
        (MAY, "Inactive", "New", 1, 2999),
        (JUNE, "New", "New", 1, 0),
        (JULY, "New", "VIP", 1, 7001),
    ]


def test_tied_values_get_equal_rfm_scores(run):
    rows = orders(
        *(
            worth(amount, customer_id=key)
            for key, amount in zip("abcde", (1, 2, 2, 2, 9))
        )
    )
    actual = run(
        "customer_rfm", "frequency_score monetary_score recency_days", raw_orders=rows
    )
    assert actual == [(1, score, 240) for score in (1, 2, 2, 2, 5)]


def test_cohort_retention_includes_months_without_orders(run):
    rows = orders(
        {}, {"customer_id": "C2"}, {"when": "2024-07-01"}, {"when": "2024-07-02"}
    )
    assert run("cohort_retention", raw_orders=rows) == [
        (MAY, 0, 2, 2, 1.0, 258, 258),
        (MAY, 1, 2, 0, 0.0, 0, 258),
        (MAY, 2, 2, 1, 0.5, 258, 516),
    ]


def test_active_customer_windows_span_exactly_7_and_30_days(run):
    rows = orders({"when": "2024-05-01"}, {"when": "2024-06-01"})
    actual = [row[2:] for row in run("rolling_active_customers", raw_orders=rows)]
    assert actual == [
        (1, 1, 1, 1),
        *[(0, 0, 1, 1)] * 6,
        *[(0, 0, 0, 1)] * 23,
        (0, 0, 0, 0),
        (0, 1, 1, 1),
    ]


def test_reorder_window_is_1_to_30_days(run):
    order_times = {
        "a": "2024-05-01 09:00",
        "b": "2024-05-01 20:00",
        "c": "2024-05-31",
        "d": "2024-07-01",
        "e": "2024-12-02",
    }
    rows = [
        make_order(
            key,
            order_times[key],
            delivery_status=key,
            restaurant_id=key.replace("c", "a"),
        )
        for key in order_times
    ]
    assert run(
        "reorder_after_outcome",
        "delivery_status reordered same_restaurant median_days",
        raw_orders=rows,
    ) == [
        ("A", 1, 1, 30),
        ("B", 1, 0, 30),
        ("C", 0, 0, None),
        ("D", 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("baskets", "rules"),
    [(50, [("A", "B", 0.02, 0.5), ("B", "A", 0.02, 1.0)]), (51, [])],
)
def test_association_rules_require_at_least_2_percent_support(run, baskets, rules):
    customer_cuisines = [
        (0, "a"),
        (0, "b"),
        (1, "A"),
        *((number, "other") for number in range(2, baskets)),
    ]
    rows = orders(
        *(
            {"customer_id": f"C{number}", "cuisine_type": cuisine}
            for number, cuisine in customer_cuisines
        )
    )
    assert (
        run(
            "cuisine_association_rules",
            "antecedent consequent support confidence",
            raw_orders=rows,
        )
        == rules
    )


DIRTY_ORDERS = [
    make_order("O1", order_total=-40),
    make_order("O1", "2024-05-05", customer_rating="5.04"),
    make_order("O2", "2025-01-01 00:00:00.000001", rider_id=None),
    make_order("O3", "2025-01-01", customer_id=" ", city=None),
]


def test_row_can_violate_multiple_rules(run):
    violated_rules = {
        rule
        for rule, count in run(
            "order_rule_report", "rule violations", raw_orders=DIRTY_ORDERS
        )
        if count == 1
    }
    expected = "bad_order_total bad_rating duplicate_order future_datetime null_rider blank_key invalid_city"
    assert violated_rules == set(expected.split())


def test_rejected_row_reports_first_matching_reason(run):
    assert run(
        "rejected_orders", "order_id order_total reason", raw_orders=DIRTY_ORDERS
    ) == [
        ("O1", 100, "superseded"),
        ("O2", 100, "null_rider"),
    ]


def test_layers_reconcile(run):
    assert run(
        "layer_reconciliation",
        raw_orders=DIRTY_ORDERS,
        raw_customers=[{"customer_id": "C1"}] * 3,
    ) == [
        ("customer_recounted", 2, 58),
        ("customer_unmatched", 1, 129),
        ("dim_customer", 3, 87),
        ("dim_restaurant", 0, 0),
        ("fact", 2, 158),
        ("invalid", 1, 129),
        ("raw", 4, 376),
        ("repaired", 1, 40),
        ("restaurant_recounted", 0, 0),
        ("restaurant_unmatched", 2, 158),
        ("superseded", 1, 129),
    ]


def test_distinguishes_exact_duplicates_from_conflicting_rows(run):
    riders = [
        {},
        {},
        {"rider_id": "R1", "city": "Cebu"},
        {"rider_id": "R1", "vehicle": ""},
        {"rider_id": "R1 "},
    ]
    assert run("repeated_keys", raw_riders=riders) == [
        ("raw_riders", None, 2, 1, ""),
        ("raw_riders", "R1", 2, 2, "city,vehicle"),
    ]


def test_orphan_keys_flag_near_matches(run):
    master_tables = {
        "raw_customers": [{"customer_id": " c1"}],
        "raw_riders": [{"rider_id": "R1"}],
    }
    actual = run(
        "orphan_keys", "id has_near_match", raw_orders=orders({}), **master_tables
    )
    assert actual == [("C1", True), ("T1", False)]


def test_column_profile_distinguishes_blank_from_padded_values(run):
    riders = [
        {"city": city} for city in (None, "", "  ", " a", "a\t", "🍜🍜🍜", "🍜🍜🍜")
    ]
    (city_profile,) = (
        row
        for row in run("raw_column_profile", raw_riders=riders)
        if row[:2] == ("raw_riders", "city")
    )
    assert city_profile[2:] == (7, 1, 5, 2, 1, 3, None, None, None, None)


def test_no_mismatch_when_order_matches_any_master_row(run):
    customers = [
        {"customer_id": "C1", "city": city, "signup_date": "2024-05-06"}
        for city in (" cebu", "Bacolod")
    ]
    rows = orders(
        {}, {"city": "Davao"}, {"city": "Atlantis", "when": "2024-05-05 23:59"}
    )
    assert run("order_master_mismatches", raw_orders=rows, raw_customers=customers) == [
        ("O1", "city", "DAVAO", "BACOLOD"),
        ("O2", "before_signup", "2024-05-05", "2024-05-06"),
    ]


def test_double_submission_window_is_120_seconds_inclusive(run):
    start = datetime(2024, 5, 6, 23, 59)
    rows = orders(
        *(
            {"when": start + timedelta(seconds=offset)}
            for offset in (0, 0, 120, 240.000001)
        ),
        *[worth(0)] * 2,
    )
    assert run(
        "double_submitted_orders", "order_id previous_order_id", raw_orders=rows
    ) == [("O1", "O0"), ("O2", "O1")]


def test_near_duplicates_require_same_city_and_edit_distance_at_most_two(run):
    rows = [
        ("a", "Café Luna", "Cebu"),
        ("b", " cafe lunas", "CEBU"),
        ("c", "kafe lunas", "Cebu"),
    ]
    rows += [("d", "Café Luna", "Davao")]
    restaurants = [
        dict(zip(("restaurant_id", "restaurant_name", "city"), row)) for row in rows
    ]
    assert run("near_duplicate_restaurants", raw_restaurants=restaurants) == [
        ("a", "b", 2),
        ("b", "c", 1),
    ]


def test_any_volume_change_is_anomalous_when_baseline_stddev_is_zero(run):
    last_day_counts = {"Cebu": 1, "Davao": 2, "Manila": 0}
    baseline = [
        {"city": city, "when": datetime(2024, 5, day)}
        for city in last_day_counts
        for day in range(1, 29)
    ]
    last_day = [
        {"city": city, "when": "2024-05-29"}
        for city, count in last_day_counts.items()
        for _ in range(count)
    ]
    assert run(
        "daily_volume_anomalies",
        "city baseline_sd verdict",
        raw_orders=orders(*baseline, *last_day),
    ) == [
        ("CEBU", 0.0, "normal"),
        ("DAVAO", 0.0, "high"),
        ("MANILA", 0.0, "low"),
    ]


def test_feed_delays_are_rounded_down(run):
    arrival = datetime(2025, 1, 10, 12)
    overrides = [
        {"when": arrival - timedelta(seconds=delay)}
        for delay in (-0.5, 0, 3600.9, 3601, 86401)
    ]
    records = make_feed_records(orders(*overrides, {"when": None}))
    actual = run("feed_lateness", order_feed=records + records[:2])
    assert actual == [(arrival.date(), 6, 2, 1, 1, 2, 1, 3600, 86401, 86401)]


CITY_CHANGE_TABLES = {
    "raw_customers": [{"customer_id": "C1", "city": "Cebu"}],
    "customer_updates": [
        update(1, "2024-04-01", "C1", "Cebu"),
        update(2, "2024-05-01", "C1"),
        update(3, "2024-05-01", "C1", "Davao"),
        update(4, "2024-06-01", "C1"),
        update(0, "2024-07-01", "C1", "Davao"),
    ],
}


def test_customer_history_ignores_no_op_updates(run):
    may, june, july = (datetime(2024, month, 1) for month in (5, 6, 7))
    assert run(
        "customer_history", "version_no city valid_from valid_to", **CITY_CHANGE_TABLES
    ) == [
        (1, "Cebu", None, may),
        (2, "Davao", may, june),
        (3, "Davao", july, None),
    ]


def test_point_in_time_join_uses_new_version_at_change_timestamp(run):
    order_times = (
        "2024-04-30 23:59:59.999999",
        "2024-05-01",
        "2024-06-01",
        "2024-07-01",
    )
    rows = orders(*({"when": order_time} for order_time in order_times))
    actual = run(
        "orders_with_customer_version",
        "order_id version_no home_city",
        raw_orders=rows,
        **CITY_CHANGE_TABLES,
    )
    assert actual == [
        ("O0", 1, "Cebu"),
        ("O1", 2, "Davao"),
        ("O2", None, None),
        ("O3", 3, "Davao"),
    ]
