"""Check that each query with a reference SQL statement returns the same columns, types and rows as the reference."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans.catalog import named_queries
from tests.awkward import write_edge_case_tables
from tests.support import (
    LARGE_CLUSTER_SETTINGS,
    assert_same_rows,
    run_sql,
    session_settings,
    write_tables,
)

QUERIES = named_queries()


def statement_of(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark, data_root, tmp_path_factory):
    """Run the selected queries concurrently to save time and return the dataset name, directory and futures.

    The edge-case ("awkward") dataset uses the query plans for large data and an unusual session time zone.
    """
    settings = {}
    if request.param == "sample":
        data_dir = str(data_root / "sf0.01")
    elif request.param == "awkward":
        data_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
        settings = {
            **LARGE_CLUSTER_SETTINGS,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    else:
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in sorted(selected_queries, reverse=True)
        }
    return request.param, data_dir, futures


@pytest.mark.parametrize("name", list(filter(statement_of, QUERIES)))
def test_query_matches_reference_sql(results, name):
    dataset_name, data_dir, futures = results
    actual = futures[name].result()
    expected = run_sql(statement_of(name), data_dir)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(actual, expected)
    assert len(actual) > 0 or dataset_name == "empty"
