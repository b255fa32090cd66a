"""Test reports, audits and profiles against hand-calculated results for one week of sales loaded by the real jobs.

sale  day      store    customer    product            units  total   notes
1     Mon 2nd  Harbour  30, Gold    Teapot, Kitchen    2      18.00   delivered twice
2     Mon 2nd  Harbour  walk-in     Teapot             1       9.00
3     Thu 5th  Harbour  30          Spade, Garden      3      60.00   promotion, no discount, different cashier
4     Thu 5th  Harbour  30          Teapot            -1      -9.00   returned
5     Mon 2nd  Hill     31, Bronze  Spade             20.5   410.00   outlier, although stored as 20 units
6     Mon 2nd  Hill     31          Teapot             2      18.00   source total is 19.00
7     Mon 2nd  Hill     31          Spade              1      20.00   corrected to 2 units, 40.00, in the next file
8     never                                                           quarantined
"""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import to_csv_text
from tests.support import (
    NOON,
    make_fact_row,
    with_file_lineage,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    make_sale_id,
    write_tables,
)
from tillhouse import Warehouse
from tillhouse.mart import queries as mart
from tillhouse.plans.run import load_folder
from tillhouse.plans.transform import run_transform
from tillhouse.profiling import queries as profiling
from tillhouse.quality import queries as quality
from tillhouse.reports import customers, payments, products, stores
from tillhouse.schema import DQ_RESULT, FACT_SALES, HOLIDAYS, SALES_RAW
from tillhouse.sources.raw import land

# Like the defaults, the second store, product and customer are synthetic test data.
HILL_STORE = {"store_id": "2", "store_name": "Hill Store", "store_size_sqm": "100"}
CUSTOMER_BO = {
    "customer_id": "31",
    "customer_email": "bo@Post.example",
    "customer_loyalty_status": "Bronze",
}
SPADE_PRODUCT = {
    **{
        "product_id": "41",
        "product_name": "Spade",
        "product_category": "Garden",
        "product_subcategory": "Tools",
    },
    **{"supplier_id": "51", "supplier_name": "Iron Works"},
    **{
        "unit_price": "20.00",
        "base_price": "20.00",
        "discount_rate": "0",
        "discount_applied": "no",
    },
}
PROMOTION_FIELDS = {
    "promotion_id": "1",
    "promotion_name": "Spring",
    "sales_staff_id": "8",
    "sales_staff_name": "Kim Testclerk",
}
FILES = {
    "a.csv": [
        make_record(1),
        make_record(1),
        make_record(
            2,
            customer_id=None,
            quantity="1",
            total_amount="N/A",
            invoice_number="inv-2",
        ),
        make_record(
            3,
            **SPADE_PRODUCT,
            **PROMOTION_FIELDS,
            transaction_date="05/03/2026",
            quantity="3",
            total_amount="60,00"
        ),
        make_record(
            4,
            transaction_date="2026-03-05",
            transaction_status="returned",
            quantity="-1",
            total_amount="-9.00",
        ),
        make_record(
            5,
            **HILL_STORE,
            **CUSTOMER_BO,
            **SPADE_PRODUCT,
            quantity="20.5",
            total_amount="410.00"
        ),
        make_record(
            6,
            **HILL_STORE,
            **CUSTOMER_BO,
            total_amount="19.00",
            transaction_status="COMPLETED"
        ),
        make_record(
            7,
            **HILL_STORE,
            **CUSTOMER_BO,
            **SPADE_PRODUCT,
            quantity="1",
            total_amount="20.00"
        ),
        make_record(
            8, transaction_date="never", store_name="HS", customer_email="nobody"
        ),
    ],
    "b.csv": [
        make_record(
            7, **HILL_STORE, **CUSTOMER_BO, **SPADE_PRODUCT, total_amount="40.00"
        )
    ],
}
MARCH = "2026-03"

# Maps each query to a "columns | optional filter" spec and the expected rows.
EXPECTED = {
    stores.revenue_by_store: (
        "store_name transactions net_revenue",
        [("Harbour Store", 3, 87), ("Hill Store", 1, 40)],
    ),
    stores.monthly_store_trend: (
        "",
        [
            (1, MARCH, 87, 4, True, 21.75, 0.174, None),
            (2, MARCH, 40, 4, True, 10, 0.4, None),
        ],
    ),
    stores.hourly_sales_pattern: (
        "day_of_week hour_of_day net_revenue line_share",
        [(1, 10, 67, 0.75), (4, 10, 60, 0.25)],
    ),
    stores.cashier_audit: (
        "lines reversed_amount reversal_rate peer_rate store_rank",
        [(1, 0, 0, 1 / 3, 2), (3, -9, 1 / 3, 0, 1), (3, 0, 0, None, 1)],
    ),
    products.return_rate_by_category: (
        "",
        [("Garden", 3, 0, 0), ("Kitchen", 3, 1, 25)],
    ),
    products.product_hierarchy_rollup: (
        "level category lines units net_revenue tax | level IN (0, 2)",
        [
            (0, None, 4, 8, 127, Decimal("24.13")),
            (2, "Garden", 2, 5, 100, 19),
            (2, "Kitchen", 2, 3, 27, Decimal("5.13")),
        ],
    ),
    products.supplier_scorecard: (
        "supplier_id products_sold lines return_rate_pct net_revenue",
        [(-1, 0, 0, None, 0), (50, 1, 4, 25, 27), (51, 1, 3, 0, 100)],
    ),
    products.top_products_per_store: (
        "store_id position product_name units net_revenue",
        [(1, 1, "Spade", 3, 60), (1, 2, "Teapot", 3, 27), (2, 1, "Spade", 2, 40)],
    ),
    customers.loyalty_vs_walk_in: (
        "",
        [("Bronze", 1, 40, 40), ("Gold", 2, 78, 39), ("Walk-in / Guest", 1, 9, 9)],
    ),
    customers.customer_segment_revenue: (
        "email_domain buyers repeat_buyers lines revenue_per_buyer",
        [("mail.example", 1, 1, 2, 78), ("post.example", 1, 0, 1, 40)],
    ),
    payments.refunds_by_payment_method: (
        "month lines refund_amount median_refund return_rate_pct",
        [(MARCH, 7, -9, -9, Decimal("14.29"))],
    ),
    payments.promotion_discount_matrix: (
        "",
        [
            (None, False, 1, 1 / 3, 2, 40, 0),
            (None, True, 2, 2 / 3, 3, 27, 3),
            ("Spring", False, 1, 1, 3, 60, 0),
        ],
    ),
    mart.dq_summary: (
        "| rows_flagged > 0",
        [
            (name, 1, Decimal("14.29"))
            for name in ("missing_customer", "quantity_outlier", "repaired_from_na")
        ]
        + [("total_mismatch", 1, Decimal("14.29"))],
    ),
    quality.exclusion_cost: (
        "step lines amount amount_before",
        [
            (1, 1, -9, 546),
            (2, 1, 18, 555),
            (3, 1, 410, 537),
            (4, 0, 0, 127),
            (5, 0, 0, 127),
            (6, 4, 127, 127),
        ],
    ),
    quality.outlier_threshold_sensitivity: (
        "| threshold BETWEEN 10 AND 50",
        [(10, 1, 410, 4, 127), (20, 1, 410, 4, 127), (50, 0, 0, 5, 537)],
    ),
    quality.flagged_sales: (
        "dq_flags total_amount counts_as_revenue",
        [(1, 18, False), (2, 410, False), (96, 9, True)],
    ),
    quality.staging_flag_summary: ("rows_flagged pct_of_staging", [(1, 100 / 7)] * 4),
    quality.reconcile_batches: ("", [(1, "succeeded", 7, 1, 7, 1, True, None)]),
    quality.reconcile_delivered_totals: (
        "lines mismatched_lines delivered_total recomputed_total net_difference",
        [(3, 1, 469, 468, 1), (4, 0, 78, 78, 0)],
    ),
    quality.unknown_member_usage: ("| unknown_rows > 0", [("customer_key", 1, 7)]),
    quality.unknown_member_spikes: (
        "| unknown_rows > 0",
        [(1, "customer_key", 7, 1, 1 / 7, 1 / 7, False)],
    ),
    quality.trading_day_gaps: (
        "gap_start gap_end missing_days",
        [(date(2026, 3, 3), date(2026, 3, 4), 2)],
    ),
    quality.trace_transactions: (
        "transaction_id records versions first_line_no last_file in_staging | records > 1 OR sale_key IS NULL",
        [
            (make_sale_id(1), 2, 1, 2, "a.csv", True),
            (make_sale_id(7), 2, 2, 9, "b.csv", True),
            (make_sale_id(8), 1, 1, 10, "a.csv", False),
        ],
    ),
    quality.check_load_parity: (
        "",
        [("a.csv", 9, 1, 1, 1, 6, 0, 1, True), ("b.csv", 1, 0, 0, 0, 1, 0, 0, True)],
    ),
    quality.check_source_constraints: (
        "| NOT passed",
        [
            ("transaction_date_not_null", 9, 1, False),
            ("transaction_id_unique", 9, 1, False),
        ],
    ),
    **dict.fromkeys(
        (
            quality.check_orphan_keys,
            quality.correction_impact,
            quality.late_arriving_members,
        ),
        ("", []),
    ),
    quality.dimension_change_preview: ("| changed > 0", []),
    profiling.profile_columns: (
        "| column_name = 'customer_id'",
        [("customer_id", 10, 1, 0.1, 2)],
    ),
    profiling.profile_candidate_keys: ("", [(10, 1, 8, 2, 2)]),
    profiling.profile_invoice_conflicts: (
        "| conflicting_invoices = 0",
        [("payment_method", 1, 0, 0)],
    ),
    profiling.profile_key_formats: (
        "",
        [("invoice_number", 9, 1, ["inv-2"]), ("transaction_id", 10, 0, [])],
    ),
    profiling.profile_dependencies: (
        "| status != 'clean'",
        [("store_id", "store_name", 2, 1, 1, "alias")],
    ),
    profiling.profile_alias_variants: (
        "key_value variant row_count",
        [("1", "HS", 1), ("1", "Harbour Store", 5)],
    ),
    profiling.discover_dependencies: (
        "| key_column = 'store_id' AND attribute = 'store_name'",
        [("store_id", "store_name", 10, 2, 1, 0.9)],
    ),
    profiling.profile_date_formats: (
        "row_count examples",
        [(1, ["05/03/2026"]), (1, ["never"]), (8, ["2026-03-02"] * 3)],
    ),
    profiling.profile_date_order: (
        "",
        [(file, "slash", 1, 5, 3, "AMBIGUOUS") for file in (None, "a.csv")],
    ),
    profiling.profile_time_span: (
        "",
        [(None, 1, None, None), (MARCH, 9, date(2026, 3, 2), date(2026, 3, 5))],
    ),
    profiling.profile_categorical_drift: (
        "| has_drift",
        [("transaction_status", 3, 2, True)],
    ),
    profiling.profile_value_counts: (
        "value row_count",
        [
            ("Bargeld", 10),
            ("COMPLETED", 1),
            ("Completed", 8),
            ("Outlet", 10),
            ("returned", 1),
        ],
    ),
    profiling.profile_numeric_text: (
        "| other_rows > 0",
        [("total_amount", 8, 2, ["60,00", "N/A"])],
    ),
    profiling.profile_na_overlap: ("", [(1, 0, 1, True)]),
    profiling.profile_ranges: (
        "| column_name = 'total_amount'",
        [("total_amount", -9, 18.5, 410, 2)],
    ),
    profiling.profile_outliers: (
        "status row_count negative_quantity large_quantity",
        [(None, 10, 1, 1), ("Completed", 9, 0, 1), ("Returned", 1, 1, 0)],
    ),
    profiling.profile_identities: (
        "identity testable holds | is_total",
        [("price", 10, 10), ("tax", 8, 3), ("total", 8, 7)],
    ),
    profiling.profile_customers: ("", [(9, 30, 31, 2, 1, 3, 1, 1, 2, 1, 0, 1, 0)]),
    profiling.profile_email_domains: (
        "",
        [(None, False, 1), ("mail.example", True, 5), ("post.example", True, 4)],
    ),
    profiling.profile_missing_together: (
        "",
        [
            ("", 1),
            ("customer_id,total_amount,promotion_id,promotion_name", 1),
            ("promotion_id,promotion_name", 8),
        ],
    ),
    profiling.profile_field_conflicts: (
        "conflict tested_rows conflicting_rows | conflicting_rows > 0",
        [
            ("discount_without_promotion", 6, 6),
            ("name_without_customer_id", 10, 1),
            ("promotion_without_discount", 1, 1),
            ("tier_without_customer_id", 10, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("week")
    for name, records in FILES.items():
        (folder / name).write_text(to_csv_text(records))
    load_folder(spark, folder, folder / "warehouse")
    # Landing deduplicated sale 1. Restore the duplicate so that profiling covers the full delivery.
    warehouse = Warehouse(spark, folder / "warehouse")
    original_df = warehouse.read(SALES_RAW).filter(
        F.col("transaction_id") == make_sale_id(1)
    )
    warehouse.append(
        SALES_RAW,
        original_df.withColumns({"source_line_no": F.lit(3), "row_hash": F.lit(None)}),
    )
    return str(folder / "warehouse")


@pytest.fixture(scope="module")
def answers(spark, location) -> dict[object, Future]:
    def run_query(query) -> list[tuple]:
        columns, _, condition = EXPECTED[query][0].partition("|")
        return collect_sorted_rows(
            query(spark, location).filter(condition or "true"), *columns.split()
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {query: pool.submit(run_query, query) for query in EXPECTED}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_result(answers, query):
    assert answers[query].result() == EXPECTED[query][1]


def test_correction_impact_includes_pending_corrections(spark, location):
    warehouse = Warehouse(spark, location).branch()
    correction = make_record(
        1, transaction_date="2026-04-01", quantity="3", total_amount="27.00"
    )
    land(warehouse, make_raw_df(spark, with_file_lineage("c.csv", correction)))
    run_transform(warehouse)
    impact_df = quality.correction_impact(spark, warehouse.location)
    assert collect_sorted_rows(impact_df) == [
        (MARCH, 1, 0, 18, 0, -18),
        ("2026-04", 0, 1, 0, 27, 27),
    ]


def test_failure_streaks_use_latest_result_per_batch(spark, tmp_path):
    outcomes = [(1, False), (2, False), (3, False), (3, True), (4, False)]
    results = [
        {
            "dq_result_id": result_id,
            "batch_id": batch_id,
            "check_name": "parity",
            "passed": passed,
            "checked_at": NOON,
        }
        for result_id, (batch_id, passed) in enumerate(outcomes)
    ]
    trend_df = quality.check_history_trend(
        spark, write_tables(tmp_path, {DQ_RESULT: results})
    )
    assert collect_sorted_rows(
        trend_df, "runs", "failures", "longest_failure_streak", "current_failure_streak"
    ) == [(4, 3, 2, 1)]


def test_detects_sales_spike_against_same_weekday(spark, tmp_path):
    date_keys = [20250303] + [20250310] * 2 + [20250317] * 8
    fact_rows = [
        make_fact_row(i, date_key=date_key) for i, date_key in enumerate(date_keys)
    ]
    anomalies_df = quality.daily_sales_anomalies(
        spark, write_tables(tmp_path, {FACT_SALES: fact_rows, HOLIDAYS: []})
    )
    assert collect_sorted_rows(anomalies_df) == [
        (1, date(2025, 3, 17), 8, 2, 1, "high")
    ]
