"""Tests for report and model jobs against a persisted warehouse."""

from datetime import date

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import collect_sorted_rows, write_inputs
from tiffin.cli import main
from tiffin.jobs import predictions
from tiffin.jobs.reports import REPORTS, publish_reports
from tiffin.plans.refresh import refresh
from tiffin.settings import HISTORY_RULES
from tiffin.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("input"), **generate_edge_case_tables(seed=5)
    )


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory, data_dir):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh(warehouse, HISTORY_RULES, data_dir)
    return warehouse


def run(warehouse: Warehouse, *cli_args: str) -> None:
    assert (
        main(
            [
                *cli_args,
                "--warehouse",
                warehouse.location,
                "--as-of",
                HISTORY_RULES.as_of.isoformat(),
            ]
        )
        == 0
    )


def test_failing_report_does_not_block_other_reports(refreshed, monkeypatch):
    monkeypatch.setitem(REPORTS, "broken", lambda tables: 1 / 0)
    monkeypatch.setitem(REPORTS, "sound", lambda tables: tables.master("rider"))
    with pytest.raises(ZeroDivisionError):
        publish_reports(refreshed, HISTORY_RULES, ["broken", "sound"])
    assert (
        refreshed.table("reports", "sound").exists()
        and not refreshed.table("reports", "broken").exists()
    )


@pytest.mark.parametrize("name", predictions.PREDICTIONS)
def test_models_are_trained_and_applied_in_separate_runs(refreshed, name):
    since = date(2024, 12, 1)
    if name in predictions.TRAINERS:
        run(refreshed, "train", name)
    run(refreshed, "predict", name, "--since", since.isoformat())
    predictions_df = refreshed.published("predictions", name)
    assert (
        0
        < predictions_df.count()
        == predictions_df.dropna(subset=predictions_df.columns[-1]).count()
    )
    if name in predictions.ORDER_PREDICTIONS:
        orders = refreshed.published("silver", "silver_orders")
        assert collect_sorted_rows(predictions_df, "order_id") == collect_sorted_rows(
            orders.filter(orders.order_date >= since), "order_id"
        )


def test_predict_raises_for_untrained_model(warehouse, data_dir):
    refresh(warehouse, HISTORY_RULES, data_dir)
    with pytest.raises(LookupError, match="No model has been fitted"):
        predictions.predict(warehouse, HISTORY_RULES, "ratings")
