"""Compare every query that has a SQL equivalent with its reference SQL, on sample and edge-case warehouses."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, get_query_plan, write_tables
from tillhouse.cleansing import queries as cleansing
from tillhouse.cleansing import sql as cleansing_sql
from tillhouse.mart import queries as mart
from tillhouse.mart import sql as mart_sql
from tillhouse.plans import queries as plans
from tillhouse.plans import sql as plans_sql
from tillhouse.profiling import queries as profiling
from tillhouse.profiling import sql as profiling_sql
from tillhouse.quality import queries as quality
from tillhouse.quality import sql as quality_sql
from tillhouse.reports import customers, payments, products, stores
from tillhouse.reports import sql as reports_sql
from tillhouse.sources import queries as sources
from tillhouse.sources import sql as sources_sql
from tillhouse.streaming import queries as streaming
from tillhouse.streaming import sql as streaming_sql

SQL_BY_MODULE = {
    sources: sources_sql,
    cleansing: cleansing_sql,
    plans: plans_sql,
    mart: mart_sql,
    quality: quality_sql,
    profiling: profiling_sql,
    streaming: streaming_sql,
    **dict.fromkeys((stores, products, customers, payments), reports_sql),
}

# Maps each query to its reference SQL and the columns that the SQL cannot reproduce.
CASES: dict[Callable, tuple[str, list[str]]] = {
    **{
        query: (getattr(sql, name.upper()), [])
        for module, sql in SQL_BY_MODULE.items()
        for name, query in vars(module).items()
        if callable(query) and hasattr(sql, name.upper())
    },
    plans.extract_batch_ledger: (plans_sql.EXTRACTED_FILES, ["batch_id"]),
    plans.warehouse_refused_delivery: (plans_sql.REPEATED_RUNS, ["batch_id"]),
    plans.quarantine_records: (plans_sql.QUARANTINED, ["reason_detail", "payload"]),
    plans.upsert_dim_supplier: (plans_sql.MERGED_SUPPLIERS, ["supplier_key"]),
    plans.upsert_dim_product: (
        plans_sql.MERGED_PRODUCTS,
        ["product_key", "supplier_key"],
    ),
    plans.upsert_dim_store: (plans_sql.MERGED_STORES, ["store_key"]),
    plans.upsert_dim_customer: (plans_sql.MERGED_CUSTOMERS, ["customer_key"]),
    plans.upsert_fact_sales: (
        plans_sql.MERGED_FACT,
        ["sale_key", "store_key", "product_key", "customer_key"],
    ),
    quality.validate_warehouse: (quality_sql.VALIDATION_COUNTS, ["severity", "detail"]),
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def location(request, test_data, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(test_data / "sf0.01")
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


def compare(spark: SparkSession, location: str, query: Callable) -> None:
    result_df = query(spark, location)
    assert_matches_sql(result_df, location, *CASES[query])
    plan = get_query_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark, location) -> Iterator[dict[Callable, Future]]:
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    selected_queries = {
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        query: pool.submit(compare, spark, location, query)
        for query in CASES
        if query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
