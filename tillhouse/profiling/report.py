"""Profiling job that writes each profile of a delivery as a Parquet table, plus a combined Markdown report."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from os import PathLike
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.text import strip
from tillhouse.operators.reshape import (
    fill_missing_labels,
    explode_measures,
    union_by_name,
)
from tillhouse.profiling import customers, dates, dependencies, keys, numbers, values
from tillhouse.profiling.customers import CUSTOMER_PAIRS
from tillhouse.profiling.dependencies import EXPECTED_PAIRS, Pair
from tillhouse.schema import DELIVERED_FIELDS
from tillhouse.session import run_concurrently
from tillhouse.sources.files import FileSystem
from tillhouse.sources.raw import repartition_by_lineage
from tillhouse.sources.scratch import materialize, scratch_scope

REPORT_FILE = "findings.md"
# Sections over this row limit are written by the executors to separate Markdown files that the report references.
INLINE_ROWS = 1000

# Staff names are also PII, so their conflicting variants are counted but not listed.
_IMPERSONAL_PAIRS = [pair for pair in EXPECTED_PAIRS if "sales_staff_name" not in pair]
_COUNTED_PAIRS = list(dict.fromkeys([*EXPECTED_PAIRS, *CUSTOMER_PAIRS]))


class Scans(NamedTuple):
    """Raw records and three materialized aggregates. All but three report sections use only the aggregates."""

    records: DataFrame
    values: DataFrame
    pairs: DataFrame
    outcomes: DataFrame

    @classmethod
    def of(cls, records: DataFrame) -> "Scans":
        repartitioned_df = repartition_by_lineage(records)

        def materialize_outcomes() -> DataFrame:
            checks = (
                numbers.missing_amount_check(),
                numbers.plausibility_checks(),
                *numbers.arithmetic_checks(),
            )
            return materialize(numbers.count_check_outcomes(repartitioned_df, *checks))

        aggregates = run_concurrently(
            records.sparkSession,
            lambda: materialize(
                values.count_value_frequencies(
                    keys.with_content_hash(repartitioned_df),
                    ["content", *DELIVERED_FIELDS],
                )
            ),
            lambda: materialize(
                dependencies.pair_frequencies(repartitioned_df, _COUNTED_PAIRS)
            ),
            materialize_outcomes,
        )
        return cls(records, *aggregates)

    def variants(self, pairs: Sequence[Pair]) -> DataFrame:
        return dependencies.filter_pair_frequencies(self.pairs, _COUNTED_PAIRS, pairs)


@dataclass(frozen=True)
class ReportSection:
    """A section's heading, profiling function and SQL sort expressions for display."""

    heading: str
    profile: Callable[[Scans], DataFrame]
    order: Sequence[str] = ()


SECTIONS = {
    "columns": ReportSection(
        "Shape, completeness and cardinality",
        lambda scans: values.profile_completeness(scans.values),
        ["-null_rows", "column_name"],
    ),
    "candidate_keys": ReportSection(
        "Candidate keys", lambda scans: keys.profile_key_uniqueness(scans.values)
    ),
    "invoice_conflicts": ReportSection(
        "Keys: is an invoice a basket?",
        lambda scans: keys.invoice_conflicts(scans.records),
        ["attribute"],
    ),
    "key_formats": ReportSection(
        "Key formats",
        lambda scans: keys.check_key_formats(scans.values),
        ["column_name"],
    ),
    "dependencies": ReportSection(
        "Dependencies",
        lambda scans: dependencies.check_dependencies(scans.variants(EXPECTED_PAIRS)),
        ["key_column", "attribute"],
    ),
    "alias_variants": ReportSection(
        "Dependencies: competing values",
        lambda scans: dependencies.find_alias_variants(
            scans.variants(_IMPERSONAL_PAIRS), _IMPERSONAL_PAIRS
        ),
        ["-row_count", "attribute", "key_value", "variant"],
    ),
    "date_formats": ReportSection(
        "Dates: formats",
        lambda scans: dates.date_shapes(scans.records, scans.values),
        ["-row_count"],
    ),
    "date_order": ReportSection(
        "Dates: day or month first",
        lambda scans: dates.infer_day_month_order(scans.records),
        ["source_file", "separator"],
    ),
    "time_span": ReportSection(
        "Time span", lambda scans: dates.monthly_date_coverage(scans.values), ["month"]
    ),
    "categorical_drift": ReportSection(
        "Categories: case drift",
        lambda scans: values.detect_case_variants(scans.values),
        ["column_name"],
    ),
    "value_counts": ReportSection(
        "Categories: spellings",
        lambda scans: values.list_value_variants(scans.values),
        ["-row_count", "column_name", "value"],
    ),
    "numeric_text": ReportSection(
        "Numbers: notation",
        lambda scans: numbers.profile_numeric_notation(scans.values),
        ["column_name"],
    ),
    "na_overlap": ReportSection(
        "Numbers: gaps", lambda scans: numbers.summarize_missing_amounts(scans.outcomes)
    ),
    "ranges": ReportSection(
        "Numbers: ranges",
        lambda scans: numbers.compute_numeric_ranges(scans.values),
        ["column_name"],
    ),
    "outliers": ReportSection(
        "Numbers: implausible values",
        lambda scans: numbers.summarize_plausibility_checks(scans.outcomes),
        ["-row_count", "status"],
    ),
    "identities": ReportSection(
        "Arithmetic",
        lambda scans: numbers.summarize_arithmetic_checks(scans.outcomes),
        ["NOT is_total", "-testable", "identity"],
    ),
    "customers": ReportSection(
        "Customers",
        lambda scans: customers.customer_summary(
            scans.values, scans.variants(CUSTOMER_PAIRS)
        ),
    ),
    "email_domains": ReportSection(
        "Customers: e-mail domains",
        lambda scans: customers.email_domains(scans.values),
        ["-row_count", "domain"],
    ),
}

# Each summary metric sums an expression over one persisted section, so it is always consistent with the report.
HEADLINES = {
    "columns": {"columns_with_nulls": "null_rows > 0"},
    "candidate_keys": {
        name: name
        for name in ("total_rows", "duplicate_rows", "duplicate_transaction_ids")
    },
    "invoice_conflicts": {
        "repeated_invoices": "IF(attribute = 'store_id', repeated_invoices, 0)"
    },
    "key_formats": {
        "non_uuid_ids": "IF(column_name = 'transaction_id', not_matching, 0)"
    },
    "dependencies": {"alias_pairs": "status = 'alias'"},
    "date_formats": {
        "unmatched_dates": f"IF(pattern = '{dates.OTHER_FORMAT}', row_count, 0)"
    },
    "time_span": {
        "unparseable_dates": "IF(month IS NULL, row_count, 0)",
        "months": "month IS NOT NULL",
    },
    "categorical_drift": {"drifting_columns": "has_drift"},
    "na_overlap": {"rows_with_na": "rows_with_na"},
    "identities": {
        "total_mismatches": "IF(identity = 'total' AND is_total, mismatches, 0)"
    },
    "customers": {name: name for name in ("distinct_ids", "malformed_emails")},
}


@scratch_scope()
def write_report(records: DataFrame, folder: str | PathLike) -> DataFrame:
    """Profile raw records, write the report to a new or empty folder, and return the summary metrics.

    The 18 sections take six scans of the records. Each section is written in full as both Markdown and Parquet.
    The output contains no customer names or email addresses.
    """
    spark, folder = records.sparkSession, str(folder)
    fs = FileSystem(spark, folder)
    if fs.entries(folder):
        raise FileExistsError(f"{folder} is not empty")
    scans = Scans.of(records)

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def build_section(name: str, section: ReportSection) -> tuple[DataFrame, str]:
        section_df = write_and_reload(name, section.profile(scans))
        return section_df, _render_section(
            folder, name, section.heading, section_df, section.order
        )

    section_dfs, rendered_sections = zip(
        *run_concurrently(
            spark, *(partial(build_section, *entry) for entry in SECTIONS.items())
        )
    )
    metrics_df = write_and_reload(
        "headlines", _summary_metrics(dict(zip(SECTIONS, section_dfs)))
    )
    summary = _render_section(
        folder, "headlines", "Headline figures", metrics_df, ["metric"]
    )
    fs.write_text(
        f"{folder}/{REPORT_FILE}",
        "\n\n".join(["# Profile of the delivery", summary, *rendered_sections]) + "\n",
    )
    return metrics_df


def _summary_metrics(section_dfs: Mapping[str, DataFrame]) -> DataFrame:
    metric_dfs = (
        section_dfs[section].select(
            explode_measures(
                "metric",
                {
                    metric: {"value": F.expr(expr).cast("bigint")}
                    for metric, expr in metrics.items()
                },
            )
        )
        for section, metrics in HEADLINES.items()
    )
    totals_df = (
        union_by_name(metric_dfs)
        .groupBy("metric")
        .agg(sum_or_zero("value").alias("value"))
    )
    return fill_missing_labels(
        totals_df,
        "metric",
        [metric for metrics in HEADLINES.values() for metric in metrics],
    )


def _render_section(
    folder: str, name: str, heading: str, df: DataFrame, order: Sequence[str]
) -> str:
    """Render a section as Markdown, writing its rows to separate files if there are more than `INLINE_ROWS`."""
    header = "\n".join(
        f"| {' | '.join(cells)} |" for cells in (df.columns, ["---"] * len(df.columns))
    )
    line_expr = F.format_string(
        "| %s |", F.concat_ws(" | ", *(_format_cell(*column) for column in df.dtypes))
    )
    lines_df = (df.orderBy(*map(F.expr, order)) if order else df).select(line_expr)
    first_lines = [text for [text] in lines_df.take(INLINE_ROWS + 1)]
    if len(first_lines) <= INLINE_ROWS:
        return "\n".join([f"## {heading}\n", header, *first_lines])
    lines_df.write.text(f"{folder}/{name}.md")
    return f"## {heading}\n\n{header}\n\nAll {df.count():,} rows are in `{name}.md/`, in the order of its files."


def _format_cell(name: str, kind: str) -> Column:
    """Format a column as a Markdown table cell.

    Strings with surrounding whitespace or non-printing characters are quoted, as these are often the reported issue.
    """
    text = F.concat_ws(
        "", (F.round(name, 6) if kind == "double" else F.col(name)).cast("string")
    )
    if "string" not in kind:
        return text
    quoted = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    is_plain = (text == strip(text)) & ~text.rlike(r"\p{C}")
    return F.replace(F.when(is_plain, text).otherwise(quoted), F.lit("|"), F.lit(r"\|"))
