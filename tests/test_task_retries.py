"""Tests that job results are unchanged when every task fails mid-partition and is retried."""

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_meets_specification, inject_task_failure, write_inputs
from tiffin.plans.loading import load_csv
from tiffin.plans.silver import read_clean_orders
from tiffin.quality.duplicates import find_double_submissions


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("input"), **generate_edge_case_tables())


def test_hot_key_splitting_is_retry_safe(spark, nothing_is_small, data_dir):
    result_df = find_double_submissions(
        inject_task_failure(read_clean_orders(spark, data_dir))
    )
    assert_meets_specification(result_df, "double_submitted_orders", data_dir)
