"""Tests for the physical plan properties that determine how the core models scale on a large cluster."""

import re

import pytest

from tiffin.analytics.riders import weekly_earnings
from tiffin.plans.dimensions import DIMENSIONS
from tiffin.plans.fact import build_delivery_fact
from tiffin.plans.silver import read_clean_orders
from tiffin.sources.inputs import read_input
from tiffin.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("nothing_is_small")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def stored_orders(spark, data_dir):
    return materialize(read_clean_orders(spark, data_dir))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    """Return the plan's operator names, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_pushes_down_filters_and_window_limit_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(read_clean_orders(spark, data_dir))
    assert steps(plan).count("Exchange") == 1
    assert steps(plan).index("WindowGroupLimit") < steps(plan).index("Exchange")
    assert re.search(
        r"PushedFilters: .*IsNotNull\(customer_id\).*LessThanOrEqual\(order_datetime",
        plan,
    )


def test_fact_plan_has_no_shuffle(stored_orders, plan_of):
    assert "Exchange" not in steps(plan_of(build_delivery_fact(stored_orders)))


@pytest.mark.parametrize("dimension", DIMENSIONS.values(), ids=list(DIMENSIONS))
def test_dimension_scans_orders_once_and_uses_partial_aggregation(
    spark, data_dir, stored_orders, plan_of, dimension
):
    plan = plan_of(
        dimension.build(
            stored_orders, read_input(spark, data_dir, dimension.master_table)
        )
    )
    assert steps(plan).count("Scan") == 2
    assert not re.search(
        r"ReadSchema: .*(order_id|cuisine_type:string,item_count)", plan
    )
    assert "partial_count" in plan
    assert not re.search("Python|ObjectHashAggregate|Broadcast|Cartesian", plan)


def test_report_prunes_unused_columns(stored_orders, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(weekly_earnings(stored_orders))
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "order_date",
        "rider_id",
        "delivery_fee",
        "delivery_status",
    ]


def test_read_lists_only_requested_partitions(warehouse, stored_orders):
    table = warehouse.table("silver", "silver_orders")
    table.replace(stored_orders, warehouse.by_time("order_datetime", stored_orders))
    assert {
        path.split("/")[-2] for path in table.read(["2024-03", "1999-01"]).inputFiles()
    } == {"period=2024-03"}
