"""Test catalog queries against their equivalent SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spotwatt.queries import catalog, get_equivalent_sql
from tests.builders import write_archive
from tests.comparing import assert_same_rows, rows, run_sql

QUERIES = catalog()
WITH_SQL = [name for name, query in QUERIES.items() if get_equivalent_sql(query)]


@pytest.fixture(scope="module")
def archives(spark, data_dir, odd_archive, tmp_path_factory):
    return {
        "small": data_dir / "sf0.001",
        "medium": data_dir / "sf0.01",
        "odd": odd_archive,
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, archives):
    """Run the selected tests' queries concurrently, since no single query saturates the machine."""

    def run_query(name, archive):
        return QUERIES[name](spark, str(archives[archive])).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, name, archive):
    return runs[name, archive].result()


@pytest.fixture
def expected(archives, name, archive):
    return run_sql(get_equivalent_sql(QUERIES[name]), archives[archive])


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("archive", ["small", "odd"])
def test_query_matches_equivalent_sql(result, expected):
    assert expected.num_rows > 0
    assert_same_rows(rows(result, *expected.column_names), rows(expected))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("archive", ["empty"])
def test_query_returns_no_rows_for_empty_tables(result):
    assert result.num_rows == 0


@pytest.mark.parametrize(
    "name",
    ["daily_price_production", "production_by_area", "area_series", "market_report"],
)
@pytest.mark.parametrize("archive", ["medium"])
def test_report_tables_are_sorted(result, expected):
    first_column = expected.column_names[0]
    assert rows(result, first_column) == rows(expected, first_column)
