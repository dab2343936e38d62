"""Sketch estimates match the exact results within their stated error bounds."""

import pandas as pd
import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import expected_rows, write_inputs
from tiffin.analytics import queries


@pytest.fixture(scope="module", params=["made up", "supplied"])
def data_dir(request, tmp_path_factory, data_root):
    if request.param == "supplied":
        return str(data_root / "sf0.1")
    return write_inputs(
        tmp_path_factory.mktemp("sketches"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def fact(data_dir):
    return pd.DataFrame(expected_rows("fct_delivery", data_dir))


def assert_close_counts(
    estimates: pd.DataFrame, orders: pd.DataFrame, keys: list[str]
) -> None:
    exact_counts = (
        orders.groupby(keys).customer_id.agg(["size", "nunique"]).reset_index()
    )
    joined = estimates.merge(exact_counts, on=keys, how="outer")
    assert (joined.orders == joined["size"]).all()
    error = (joined.unique_customers - joined["nunique"]).abs()
    assert (error <= (0.05 * joined["nunique"]).clip(lower=2)).all()


def test_unique_customers(spark, data_dir, fact):
    orders = pd.concat(
        fact.assign(role=role, id=fact[f"{role}_id"])
        for role in ("rider", "restaurant")
    )
    assert_close_counts(
        queries.approx_unique_customers(spark, data_dir).toPandas(),
        orders,
        ["role", "id"],
    )


def test_reach_rolled_up_from_daily_sketches(spark, data_dir, fact):
    customer_orders = fact.dropna(subset="customer_id")[
        ["customer_id", "order_datetime", "city"]
    ]
    orders = pd.concat(
        customer_orders.assign(
            grain=grain,
            period_start=customer_orders.order_datetime.dt.to_period(
                freq
            ).dt.start_time.dt.date,
            city=city,
        )
        for grain, freq in {"day": "D", "week": "W", "month": "M", "year": "Y"}.items()
        for city in (customer_orders.city.str.upper(), "ALL")
    )
    estimates = queries.approx_reach_rollup(spark, data_dir).toPandas()
    assert_close_counts(estimates, orders, ["grain", "period_start", "city"])


def test_quantiles(spark, data_dir, fact):
    groups = dict(
        iter(fact.groupby(["order_month", "time_of_day_segment"]).grand_total)
    )
    estimates = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.orders for row in estimates} == {
        key: len(totals) for key, totals in groups.items()
    }
    for row in estimates:
        totals = groups[row[:2]]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (totals < estimate).sum() <= (quantile + 0.005) * len(totals) + 1
            assert (totals <= estimate).sum() >= (quantile - 0.005) * len(totals) - 1
