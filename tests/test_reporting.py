"""Tests for what row comparisons do not cover: sort order, query plans and the written profile report."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    with_file_lineage,
    get_query_plan,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.mart.queries import (
    dq_summary,
    inspect_catalog,
    net_revenue_lines,
    sales_enriched,
)
from tillhouse.plans.queries import recent_batches
from tillhouse.profiling import report as reports
from tillhouse.profiling.queries import (
    approx_profile_cardinality,
    approx_profile_quantiles,
    profile_report,
    profile_time_span,
)
from tillhouse.profiling.report import (
    INLINE_ROWS,
    REPORT_FILE,
    SECTIONS,
    Scans,
    write_report,
)
from tillhouse.quality.queries import staging_flag_summary, unknown_member_usage
from tillhouse.reports.customers import loyalty_vs_walk_in
from tillhouse.reports.products import return_rate_by_category
from tillhouse.reports.stores import revenue_by_store
from tillhouse.sources.raw import read_raw_records
from tillhouse.sources.scratch import materialize


@pytest.fixture
def sample(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (revenue_by_store, "net_revenue"),
        (loyalty_vs_walk_in, "total_revenue"),
        (return_rate_by_category, "return_rate_pct"),
        (dq_summary, "rows_flagged"),
        (staging_flag_summary, "rows_flagged"),
        (unknown_member_usage, "unknown_rows"),
        (recent_batches, "batch_id"),
    ],
)
def test_results_are_sorted_descending(spark, sample, query, column):
    values = [row[column] for row in query(spark, sample).collect()]
    assert values == sorted(
        values, key=lambda value: (value is None, value), reverse=True
    )


def test_months_are_sorted_with_unparseable_dates_last(spark, sample):
    *months, last = (row.month for row in profile_time_span(spark, sample).collect())
    assert months == sorted(months) and last is None


def test_revenue_view_pushes_down_filter_and_avoids_fact_shuffle(spark, sample):
    plan = get_query_plan(net_revenue_lines(spark, sample).select("total_amount"))
    assert "EqualTo(transaction_status,Completed)" in plan
    assert "SortMergeJoin" not in plan and "invoice_number" not in plan


@pytest.mark.parametrize(
    "query", [net_revenue_lines, revenue_by_store, return_rate_by_category]
)
def test_results_are_unchanged_with_broadcast_disabled(spark, sample, configure, query):
    expected = collect_sorted_rows(query(spark, sample))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert collect_sorted_rows(query(spark, sample)) == expected


@pytest.mark.parametrize(
    ("query", "key"),
    [(loyalty_vs_walk_in, "customer_key"), (return_rate_by_category, "product_key")],
)
def test_sales_are_aggregated_before_joining_large_dimension(
    spark, sample, configure, query, key
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    plan = get_query_plan(query(spark, sample))
    assert re.search(
        rf"Keys \[1\]: \[{key}#\d+L\]\nFunctions \[3\]: \[partial_count", plan
    )
    assert "_salt" not in plan


def test_enriched_view_scans_fact_once_with_broadcast_disabled(
    spark, sample, no_broadcasts
):
    assert (
        get_query_plan(sales_enriched(spark, sample)).count("fact_sales.parquet") == 1
    )


@pytest.mark.parametrize(
    "query", [approx_profile_cardinality, approx_profile_quantiles]
)
def test_approximate_profiles_preserve_scan_parallelism(spark, sample, query):
    assert "Coalesce" not in get_query_plan(query(spark, sample))


def test_all_catalog_entries_are_queryable_by_name(spark, sample):
    for _, name, kind, expected_count in inspect_catalog(spark, sample).collect():
        actual_count = spark.table(name).count()
        assert actual_count == expected_count if kind == "table" else actual_count > 0


def test_profile_report_is_complete_and_contains_no_pii(spark, sample, tmp_path: Path):
    summary_metrics = collect_sorted_rows(profile_report(spark, sample, str(tmp_path)))
    report = (tmp_path / REPORT_FILE).read_text()
    assert all(f"| {metric} | {value} |" in report for metric, value in summary_metrics)
    assert all(section.heading in report for section in SECTIONS.values())

    output_text = (
        report + str([pq.read_table(tmp_path / name).to_pylist() for name in SECTIONS])
    ).lower()
    pii_values = run_sql(
        sample,
        "SELECT DISTINCT lower(trim(unnest([customer_name, customer_email]))) FROM sales_raw",
    )[0]
    assert [
        value
        for value in pii_values.drop_null().to_pylist()
        if len(value) > 4 and value in output_text
    ] == []
    with pytest.raises(FileExistsError):
        profile_report(spark, sample, str(tmp_path))


def test_profile_report_scans_raw_table_six_times(spark, sample, monkeypatch):
    plans = []
    monkeypatch.setattr(
        reports,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    scans = Scans.of(read_raw_records(spark, sample))
    plans += [get_query_plan(section.profile(scans)) for section in SECTIONS.values()]
    assert "".join(plans).count("sales_raw.parquet") == 6


def test_long_sections_and_values_are_not_truncated(spark, tmp_path: Path):
    def make_sale(number: int) -> dict:
        return make_record(
            number,
            transaction_date="13/03/2026",
            payment_method=f"{number % 70} " + "x" * 300,
        )

    files = [
        with_file_lineage(f"{number:05}.csv", make_sale(number))
        for number in range(INLINE_ROWS)
    ]
    write_report(make_raw_df(spark, *files), tmp_path)
    report = (tmp_path / REPORT_FILE).read_text()
    assert (
        all(f"| {number} {'x' * 300} |" in report for number in range(70))
        and "`date_order.md/`" in report
    )
    lines = "".join(
        part.read_text() for part in sorted((tmp_path / "date_order.md").glob("part-*"))
    ).splitlines()
    assert (
        len(lines) == INLINE_ROWS + 1
        and lines[-1] == "| 00999.csv | slash | 1 | 13 | 3 | day-first |"
    )
