"""Tests for the cleaning rules, fact table and dimensions against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_df, make_order, collect_sorted_rows
from tiffin.functions import labels
from tiffin.functions.measures import mean_rating
from tiffin.plans.dimensions import CUSTOMER, RESTAURANT, RIDER
from tiffin.plans.fact import build_delivery_fact
from tiffin.plans.silver import clean_orders
from tiffin.schemas import CUSTOMERS, ORDERS, RESTAURANTS, RIDERS
from tiffin.settings import CleaningRules

RULES = CleaningRules(datetime(2024, 6, 1))
RECORDS = [
    (
        "O01",
        "2024-05-04 13:59:59",
        "C1",
        "R1",
        "T1",
        "Cebu",
        "Thai",
        2,
        500,
        49,
        "Maya",
        "Delivered",
        "4.45",
    ),
    (
        "O02",
        "2024-05-06 17:00",
        " C1 ",
        "R1",
        "T1",
        " davao ",
        " Thai ",
        0,
        500.01,
        49,
        " Card ",
        " Cancelled ",
        5.04,
    ),
    (
        "O03",
        "2024-05-07 21:00",
        "C2",
        "R1",
        "T2",
        "XYZ",
        "Korean",
        None,
        -80,
        -29,
        "Card",
        "Failed Delivery",
        "0.96",
    ),
    (
        "O04",
        "2024-05-08 12:00",
        None,
        "R1",
        "T1",
        "Cebu",
        "Thai",
        1,
        100,
        29,
        "Maya",
        "Delivered",
        3,
    ),
    (
        "O05",
        "2024-05-08 12:00",
        "C1",
        None,
        "T1",
        "Cebu",
        "Thai",
        1,
        100,
        29,
        "Maya",
        "Delivered",
        3,
    ),
    (
        "O06",
        "2024-05-08 12:00",
        "C1",
        "R1",
        None,
        "Cebu",
        "Thai",
        1,
        100,
        29,
        "Maya",
        "Delivered",
        3,
    ),
    (
        "O07",
        "2024-06-01 00:00:01",
        "C2",
        "R2",
        "T2",
        "Manila",
        "Korean",
        1,
        900,
        39,
        "Maya",
        "Delivered",
        5,
    ),
    (
        "O07",
        "2024-06-01 00:00",
        "C2",
        "R2",
        "T2",
        "Manila",
        "Korean",
        1,
        100,
        39,
        "Maya",
        "Delivered",
        3,
    ),
    (
        "O08",
        "2024-05-09 10:00",
        "C2",
        "R2",
        "T2",
        "Manila",
        "Korean",
        1,
        999,
        29,
        "Maya",
        "Delivered",
        2,
    ),
    (
        "O08",
        "2024-05-10 11:00",
        "C2",
        "R2",
        "T2",
        "Manila",
        "Korean",
        1,
        200,
        29,
        "Maya",
        "Delivered",
        2,
    ),
    (
        "O08",
        "2024-05-10 11:00",
        "C2",
        "R2",
        "T2",
        "Manila",
        "Korean",
        1,
        300,
        29,
        "Maya",
        "Returned to Rider",
        1,
    ),
    (
        "O09",
        "2024-05-12 20:59:59",
        "  ",
        "R2",
        "T1",
        None,
        "Thai",
        3,
        None,
        None,
        "Card",
        None,
        None,
    ),
    (
        "O10",
        "2024-05-13 14:00",
        "C9",
        "  ",
        "T1",
        "Cebu",
        "Thai",
        1,
        100,
        29,
        "Card",
        "delivered",
        5,
    ),
    ("O11", None, "C1", "R1", "T1", "Cebu", "Thai", 1, 100, 29, "Maya", "Delivered", 3),
]


@pytest.fixture(scope="module")
def orders(spark):
    return clean_orders(make_df(spark, ORDERS, RECORDS), RULES)


def format_rows(df, columns: str) -> list[str]:
    return [
        "|".join(map(str, row)) for row in collect_sorted_rows(df, *columns.split())
    ]


def master(spark, schema, prefix):
    return make_df(spark, schema, [(f"{prefix}{number}",) for number in (1, 2, 3)])


def test_fact_rows(orders):
    value_columns = (
        "order_id customer_id rider_id city item_count grand_total customer_rating"
    )
    flag_columns = "is_delivered time_of_day_segment is_weekend is_high_value_order"
    assert format_rows(
        build_delivery_fact(orders), f"{value_columns} {flag_columns}"
    ) == [
        "O01|C1|R1|Cebu|2|549.00|4.5|True|Lunch Rush|True|False",
        "O02|C1|R1|davao|1|549.01|None|False|Dinner Rush|False|True",
        "O03|C2|R1|Unknown|1|0.00|None|False|Off-Peak|False|False",
        "O07|C2|R2|Manila|1|139.00|3.0|True|Off-Peak|True|False",
        "O08|C2|R2|Manila|1|329.00|1.0|False|Lunch Rush|False|False",
        "O09|None|R2|Unknown|3|0.00|None|None|Dinner Rush|True|False",
        "O10|C9|None|Cebu|1|129.00|5.0|False|Off-Peak|False|False",
    ]


def test_customer_dimension(spark, orders):
    dim_df = CUSTOMER.build(orders, master(spark, CUSTOMERS, "C"))
    assert format_rows(dim_df, " ".join(["customer_id", *dim_df.columns[5:]])) == [
        "C1|2|1098.01|549.01|4.50|2024-05-04|2024-05-06|1|1|Card|Cebu|New",
        "C2|3|468.00|156.00|2.00|2024-05-07|2024-06-01|1|0|Maya|Manila|New",
        "C3|0|0.00|0.00|None|None|None|0|0|None|None|Inactive",
    ]


def test_rider_dimension(spark, orders):
    dim_df = RIDER.build(orders, master(spark, RIDERS, "R"))
    assert format_rows(dim_df, " ".join(["rider_id", *dim_df.columns[4:]])) == [
        "R1|3|1|1|1|33.33|4.50|98.00|2|Cebu|2024-05-04|2024-05-07|Active",
        "R2|3|1|0|0|33.33|2.00|68.00|1|Manila|2024-05-10|2024-06-01|Active",
        "R3|0|0|0|0|0.00|None|0.00|0|None|None|None|Inactive",
    ]


def test_restaurant_dimension(spark, orders):
    dim_df = RESTAURANT.build(orders, master(spark, RESTAURANTS, "T"))
    assert format_rows(dim_df, " ".join(["restaurant_id", *dim_df.columns[4:]])) == [
        "T1|4|1|1227.01|306.75|4.75|2|Cebu|2024-05-04|2024-05-13|Active",
        "T2|3|1|468.00|156.00|2.00|1|Manila|2024-05-07|2024-06-01|Active",
        "T3|0|0|0.00|0.00|None|0|None|None|None|New / Inactive",
    ]


def test_deduplicates_null_order_ids_but_keeps_padded_ids_distinct(spark):
    records = [
        make_order(None),
        make_order(None, order_total=200),
        make_order("O1"),
        make_order(" O1"),
    ]
    cleaned_df = clean_orders(make_df(spark, ORDERS, records), RULES)
    assert collect_sorted_rows(cleaned_df, "order_id", "order_total") == [
        (None, 200),
        (" O1", 100),
        ("O1", 100),
    ]


def test_deduplication_breaks_ties_by_cleaned_total_then_other_columns(spark):
    records = [
        make_order("O1", order_total=-1, rider_id="R3"),
        make_order("O1", order_total=-900, rider_id="R2"),
        make_order("O1", order_total=None, rider_id=" "),
    ]
    assert collect_sorted_rows(
        clean_orders(make_df(spark, ORDERS, records), RULES), "rider_id"
    ) == [("R2",)]


def test_date_parts_use_wall_clock_time_in_dst_gap(spark):
    cleaned_df = clean_orders(
        make_df(spark, ORDERS, [make_order("O1", "2024-03-10 02:30")]), RULES
    )
    assert collect_sorted_rows(cleaned_df, *cleaned_df.columns[1:7]) == [
        (
            datetime(2024, 3, 10, 2, 30),
            date(2024, 3, 10),
            date(2024, 3, 1),
            2,
            "Sun",
            "March    ",
        )
    ]


def test_cutoff_defaults_to_now(spark):
    records = [
        make_order("past", datetime.now() - timedelta(hours=1)),
        make_order("future", datetime.now() + timedelta(hours=1)),
    ]
    assert collect_sorted_rows(
        clean_orders(make_df(spark, ORDERS, records), CleaningRules()), "order_id"
    ) == [("past",)]


def test_string_input_is_cast_strictly(spark):
    string_df = make_df(spark, ORDERS, [make_order("O1")]).select(
        *(F.col(name).cast("string") for name in ORDERS.names)
    )
    fractional_df = clean_orders(
        string_df.withColumn("item_count", F.lit("2.5")), RULES
    )
    assert collect_sorted_rows(fractional_df, "item_count", "grand_total") == [(3, 129)]
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        clean_orders(
            string_df.withColumn("order_total", F.lit("free")), RULES
        ).collect()


@pytest.mark.parametrize(
    ("lower", "higher", "mean"), [(51, 968, "4.49"), (3, 57, "4.50")]
)
def test_means_are_rounded_only_once(spark, lower, higher, mean):
    ratings = make_df(
        spark,
        "customer_rating decimal(2,1)",
        [("4.4",)] * lower + [("4.5",)] * higher + [(None,)],
    )
    assert ratings.agg(mean_rating()).first()[0] == Decimal(mean)


@pytest.mark.parametrize(
    ("ladder", "cases"),
    [
        (
            labels.customer_segment,
            {
                "VIP": [(1, 10000)],
                "Regular": [(1, 3000), (1, 9999.99)],
                "New": [(1, 0), (9, 2999.99)],
                "Inactive": [(0, 0)],
            },
        ),
        (
            labels.rider_tier,
            {
                "Elite": [(50, 4.5)],
                "Experienced": [(49, 5), (50, 4.49), (20, 3.5)],
                "Active": [(19, 5), (20, 3.49), (50, None)],
                "Inactive": [(0, None)],
            },
        ),
        (
            labels.restaurant_tier,
            {
                "Top Rated": [(30, 4.5)],
                "Popular": [(29, 5), (30, 4.49), (15, None)],
                "Active": [(14, 5)],
                "New / Inactive": [(0, None)],
            },
        ),
    ],
)
def test_tier_boundaries(spark, ladder, cases):
    rows = [
        (count, measure, label)
        for label, inputs in cases.items()
        for count, measure in inputs
    ]
    cases_df = make_df(
        spark, "orders long, measure decimal(10,2), expected string", rows
    )
    assert (
        cases_df.filter(
            ladder(cases_df.orders, cases_df.measure) != cases_df.expected
        ).collect()
        == []
    )


def test_rush_hours(spark):
    hours = (
        spark.range(24)
        .groupBy(labels.time_of_day_segment(F.col("id")))
        .agg(F.sort_array(F.collect_list("id")))
    )
    segments = dict(hours.collect())
    assert (segments["Lunch Rush"], segments["Dinner Rush"]) == (
        [11, 12, 13],
        [17, 18, 19, 20],
    )


def test_sub_cent_amounts_are_rounded_half_up(spark):
    amounts = {
        "order_total": F.lit(Decimal("10.125")),
        "delivery_fee": F.lit(Decimal("0.0049")),
    }
    fact = build_delivery_fact(
        clean_orders(
            make_df(spark, ORDERS, [make_order("O1")]).withColumns(amounts), RULES
        )
    )
    assert collect_sorted_rows(fact, *amounts, "grand_total") == [
        (Decimal("10.13"), 0, Decimal("10.13"))
    ]
