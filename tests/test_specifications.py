"""Every query with a SQL specification returns exactly the same result as that SQL."""

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_meets_specification, write_inputs
from tiffin.named_queries import get_named_queries
from tiffin.specs import list_specifications

QUERIES = get_named_queries()
QUERIES_WITH_SPECIFICATIONS = [
    name for name in QUERIES if name in set(list_specifications())
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES_WITH_SPECIFICATIONS)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_query_matches_specification_on_supplied_tables(spark, data_root, scale, name):
    if not (data_root / scale).exists():
        pytest.skip(f"no {scale} tables")
    assert_meets_specification(
        QUERIES[name](spark, str(data_root / scale)), name, data_root / scale
    )
