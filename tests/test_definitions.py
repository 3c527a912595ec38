"""Check that every query with an exact result matches its reference SQL definition."""

import pytest

from bridgelens.catalog import QUERIES
from bridgelens.definitions import has_sql_definition
from tests.support import assert_matches_sql_definition, run_ahead


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(name: str, data: str) -> None:
        assert_matches_sql_definition(
            QUERIES[name](spark, data_dirs[data]), name, data_dirs[data]
        )

    with run_ahead(request, compare, "name", "data") as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
