"""Test approximate aggregations against exact results."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted_rows, run_sql, write_tables
from tillhouse.functions.sql import strict_number
from tillhouse.profiling.queries import (
    approx_profile_cardinality,
    approx_profile_quantiles,
)
from tillhouse.profiling.sql import PROFILE_COLUMNS
from tillhouse.reports.customers import approx_distinct_customers
from tillhouse.reports.sql import EXACT_DISTINCT_CUSTOMERS
from tillhouse.schema import FACT_SALES, SALES_RAW


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def location(request, test_data, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(test_data / "sf0.1")
    tables = (
        generate_edge_case_tables()
        if request.param == "awkward"
        else {SALES_RAW: [], FACT_SALES: []}
    )
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_cardinality_is_within_tolerance(spark, location):
    exact = run_sql(location, PROFILE_COLUMNS).sort_by("column_name").to_pylist()
    expected = [
        (
            row["column_name"],
            row["total_rows"] - row["null_rows"],
            approx_count(row["distinct_values"]),
        )
        for row in exact
    ]
    assert collect_sorted_rows(approx_profile_cardinality(spark, location)) == expected


def test_approx_distinct_customers_is_within_tolerance(spark, location):
    exact = run_sql(location, EXACT_DISTINCT_CUSTOMERS).to_pylist()
    expected = {
        (row["store_key"], row["month"]): (row["lines"], approx_count(row["customers"]))
        for row in exact
    }
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_distinct_customers(spark, location))
    } == expected


def test_approx_quantiles_are_within_rank_error_bound(spark, location):
    estimates = collect_sorted_rows(approx_profile_quantiles(spark, location))
    assert len(estimates) == 30
    for field, percentile, count, estimate in estimates:
        values = (
            run_sql(location, f"SELECT {strict_number(field)} FROM sales_raw")[0]
            .drop_null()
            .to_pylist()
        )
        assert count == len(values)
        assert estimate in (values or [None])
        rank = percentile / 100 * count
        tolerance = count / 1000 + 1
        assert sum(value < estimate for value in values) <= rank + tolerance
        assert sum(value <= estimate for value in values) >= rank - tolerance
