"""The results of this package's queries in DuckDB SQL, which the tests compare them with."""

from collections.abc import Iterable

from tillhouse.cleansing.sql import select_typed
from tillhouse.functions.sql import (
    FIELDS,
    UUID_PATTERN,
    clean,
    count_if,
    day,
    normalize_case,
    half_even_cents,
    strict_number,
    title,
    sum_or_zero,
)
from tillhouse.profiling.dependencies import CANDIDATE_KEYS, EXPECTED_PAIRS
from tillhouse.profiling.keys import BASKET_FIELDS
from tillhouse.profiling.numbers import AMOUNT_FIELDS, DERIVABLE_FIELDS
from tillhouse.profiling.values import CATEGORICAL_FIELDS, LABEL_FIELDS
from tillhouse.schema import DELIVERED_FIELDS
from tillhouse.sources.sql import CSV_READ_RECORDS

_DELIVERED = "(SELECT source_file, source_line_no, {} FROM sales_raw)".format(
    ", ".join(f"nullif({name}, '') AS {name}" for name in DELIVERED_FIELDS)
)


def _aggregate_per_field(fields: Iterable[str], measures: str, tail: str = "") -> str:
    """The measures over each field in turn, which they call `value`."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {measures} FROM (SELECT nullif({name}, '') AS value FROM sales_raw) {tail}"
        for name in fields
    )


def _pattern_match_query(
    fields: Iterable[str], pattern: str, fitting: str, others: str, examples: int
) -> str:
    fits = f"regexp_full_match(value, '{pattern}')"
    misfits = f"coalesce(list_sort(list(DISTINCT value) FILTER (WHERE NOT {fits}))[:{examples}], []) AS examples"
    return _aggregate_per_field(
        fields,
        f"{count_if(fits)} AS {fitting}, count(*) - {fitting} AS {others}, {misfits}",
    )


PROFILE_COLUMNS = _aggregate_per_field(
    DELIVERED_FIELDS,
    """count(*) AS total_rows, count(*) - count(value) AS null_rows, null_rows / nullif(total_rows, 0) AS null_share,
    count(DISTINCT value) AS distinct_values""",
)

PROFILE_MISSING_TOGETHER = f"""
SELECT concat_ws(',', {", ".join(f"if({clean(name)} IS NULL, '{name}', NULL)" for name in DELIVERED_FIELDS)})
    AS missing_fields, count(*) AS row_count
FROM sales_raw GROUP BY ALL
"""

_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS conflict, count(*) AS tested_rows, {count_if(conflict)} AS conflicting_rows,
        conflicting_rows / nullif(tested_rows, 0) AS conflict_share
    FROM sales WHERE {tested}"""
    for name, tested, conflict in (
        (
            "name_without_customer_id",
            "customer_name IS NOT NULL",
            "customer_id IS NULL",
        ),
        (
            "tier_without_customer_id",
            "loyalty_status IS NOT NULL",
            "customer_id IS NULL",
        ),
        (
            "customer_id_without_tier",
            "customer_id IS NOT NULL",
            "loyalty_status IS NULL",
        ),
        (
            "promotion_without_discount",
            "promotion IS NOT NULL",
            "rate IS NULL OR rate <= 0",
        ),
        ("discount_without_promotion", "rate > 0", "promotion IS NULL"),
        ("switch_on_without_discount", "discount_applied", "rate IS NULL OR rate <= 0"),
        ("switch_off_despite_discount", "NOT discount_applied", "rate > 0"),
    )
)

PROFILE_FIELD_CONFLICTS = f"""
WITH sales AS MATERIALIZED (
    SELECT parsed.*, {clean("promotion_id")} AS promotion
    FROM ({select_typed()}) parsed JOIN sales_raw USING (source_file, source_line_no)
)
{_CONFLICTS}
"""

PROFILE_CANDIDATE_KEYS = f"""
SELECT count(*) AS total_rows, count(*) - count(DISTINCT [{FIELDS}]) AS duplicate_rows,
    count(DISTINCT transaction_id) AS distinct_transaction_ids,
    count(*) - count(DISTINCT [transaction_id]) AS duplicate_transaction_ids,
    count(DISTINCT invoice_number) AS distinct_invoice_numbers
FROM {_DELIVERED}
"""

PROFILE_INVOICE_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS attribute, count(*) AS repeated_invoices, {count_if("variants > 1")} AS conflicting_invoices,
        conflicting_invoices / nullif(repeated_invoices, 0) AS conflict_share
    FROM (SELECT count(DISTINCT nullif({name}, '')) AS variants FROM sales_raw WHERE invoice_number <> ''
        GROUP BY invoice_number HAVING count(*) > 1)"""
    for name in BASKET_FIELDS
)

PROFILE_KEY_FORMATS = f"""
{_pattern_match_query(["transaction_id"], UUID_PATTERN, "matching", "not_matching", 3)}
UNION ALL {_pattern_match_query(["invoice_number"], "INV-[0-9]+", "matching", "not_matching", 3)}
"""

PROFILE_DEPENDENCIES = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_column, '{name}' AS attribute, coalesce(max(variants), 0) AS max_variants,
        {count_if("variants > 1")} AS keys_affected, {count_if("folded > 1")} AS alias_keys,
        CASE WHEN keys_affected = 0 THEN 'clean' WHEN alias_keys = 0 THEN 'casing only' ELSE 'alias' END AS status
    FROM (SELECT count(DISTINCT {name}) AS variants, count(DISTINCT {normalize_case(name)}) AS folded FROM sales_raw
        WHERE {key} <> '' AND {name} <> '' GROUP BY {key})"""
    for key, name in EXPECTED_PAIRS
)

PROFILE_ALIAS_VARIANTS = " UNION ALL ".join(
    f"""(SELECT '{key}' AS key_column, '{name}' AS attribute, {key} AS key_value, {name} AS variant,
        count(*) AS row_count
    FROM sales_raw WHERE {key} <> '' AND {name} <> '' GROUP BY {key}, {name}
    QUALIFY count(DISTINCT {normalize_case(name)}) OVER (PARTITION BY {key}) > 1)"""
    for key, name in EXPECTED_PAIRS
)

DISCOVER_DEPENDENCIES = f"""
WITH cells AS MATERIALIZED (
    SELECT source_file, source_line_no, name, {normalize_case("text")} AS value
    FROM (UNPIVOT sales_raw ON {FIELDS} INTO NAME name VALUE text) WHERE value <> ''
), combinations AS (
    SELECT k.name AS key_column, a.name AS attribute, k.value AS key_value, count(*) AS records
    FROM cells k JOIN cells a USING (source_file, source_line_no) WHERE k.name IN {CANDIDATE_KEYS}
    GROUP BY k.name, a.name, k.value, a.value
), keys AS (
    SELECT key_column, attribute, key_value, sum(records) AS tested, max(records) AS kept FROM combinations GROUP BY ALL
)
SELECT key_column, attribute, {sum_or_zero("tested")} AS tested_rows, count(key_value) AS distinct_keys,
    {sum_or_zero("tested - kept")} AS violating_rows, 1 - violating_rows / nullif(tested_rows, 0) AS confidence
FROM (SELECT key_column, unnest({list(DELIVERED_FIELDS)}) AS attribute
    FROM (SELECT unnest({list(CANDIDATE_KEYS)}) AS key_column))
LEFT JOIN keys USING (key_column, attribute) WHERE key_column <> attribute GROUP BY key_column, attribute
"""

PROFILE_DATE_FORMATS = f"""
WITH dates AS (
    SELECT *, CASE regexp_replace(transaction_date, '[0-9]', '0', 'g') WHEN '0000-00-00' THEN 'YYYY-MM-DD'
        WHEN '00-00-0000' THEN 'DD-MM-YYYY or MM-DD-YYYY' WHEN '00/00/0000' THEN 'DD/MM/YYYY or MM/DD/YYYY'
        WHEN '00.00.0000' THEN 'DD.MM.YYYY' ELSE 'other' END AS pattern
    FROM {_DELIVERED} UNION ALL BY NAME SELECT 'other' AS pattern
)
SELECT pattern, count(source_file) AS row_count, coalesce((list(transaction_date ORDER BY source_file, source_line_no)
    FILTER (WHERE transaction_date IS NOT NULL))[:3], []) AS examples
FROM dates GROUP BY ALL
"""

PROFILE_DATE_ORDER = """
SELECT source_file, separator, count(*) AS row_count, max(transaction_date[1:2])::INT AS first_max,
    max(transaction_date[4:5])::INT AS second_max,
    CASE WHEN first_max > 12 THEN 'day-first' WHEN second_max > 12 THEN 'month-first' ELSE 'AMBIGUOUS' END AS verdict
FROM (
    SELECT *, CASE regexp_replace(transaction_date, '[0-9]', '0', 'g')
        WHEN '00-00-0000' THEN 'dash' WHEN '00/00/0000' THEN 'slash' END AS separator
    FROM sales_raw
)
WHERE separator IS NOT NULL GROUP BY separator, ROLLUP (source_file)
"""

PROFILE_TIME_SPAN = f"""
SELECT left(sold_on::VARCHAR, 7) AS month, count(*) AS row_count, min(sold_on) AS earliest, max(sold_on) AS latest
FROM (SELECT {day("transaction_date", "-/")} AS sold_on FROM sales_raw) GROUP BY ALL
"""

PROFILE_CATEGORICAL_DRIFT = _aggregate_per_field(
    CATEGORICAL_FIELDS,
    f"""count(DISTINCT value) AS distinct_raw, count(DISTINCT {normalize_case("value")}) AS distinct_folded,
    distinct_raw <> distinct_folded AS has_drift""",
)

PROFILE_VALUE_COUNTS = _aggregate_per_field(
    LABEL_FIELDS, "value, count(*) AS row_count", "GROUP BY value"
)

PROFILE_NUMERIC_TEXT = _pattern_match_query(
    DERIVABLE_FIELDS, r"-?[0-9]+(\.[0-9]+)?", "plain_rows", "other_rows", 5
)

PROFILE_NA_OVERLAP = f"""
SELECT {count_if("gaps > 0")} AS rows_with_na, {count_if("gaps > 1")} AS rows_with_several,
    coalesce(max(gaps), 0)::INT AS max_na_per_row, max_na_per_row < 2 AS all_derivable
FROM (SELECT len(list_filter([quantity, unit_price, total_amount], lambda text: text = 'N/A')) AS gaps FROM sales_raw)
"""

PROFILE_RANGES = _aggregate_per_field(
    AMOUNT_FIELDS,
    "min({0}) AS min_value, median({0}) AS median_value, max({0}) AS max_value, "
    "count(*) - count({0}) AS unparseable".format(strict_number("value")),
)


def _numeric_fields_subquery(kind: str) -> str:
    numbers = ", ".join(
        f"{strict_number(name, kind)} AS {name}" for name in AMOUNT_FIELDS
    )
    return (
        f"(SELECT {title('transaction_status')} AS status, {numbers} FROM {_DELIVERED})"
    )


PROFILE_OUTLIERS = f"""
SELECT grouping(status) = 1 AS is_total, status, count(*) AS row_count,
    {count_if("quantity < 0")} AS negative_quantity, {count_if("quantity > 20")} AS large_quantity,
    {count_if("discount_rate < 0 OR discount_rate > 1")} AS discount_out_of_range,
    {count_if("unit_price <= 0")} AS unit_price_not_positive, {count_if("base_price <= 0")} AS base_price_not_positive
FROM {_numeric_fields_subquery("DOUBLE")} GROUP BY ROLLUP (status)
"""

PROFILE_IDENTITIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS identity, grouping(status) = 1 AS is_total, status, count(agrees) AS testable,
        {count_if("agrees")} AS holds, testable - holds AS mismatches, holds / nullif(testable, 0) AS share
    FROM (SELECT status, {test} AS agrees FROM {_numeric_fields_subquery("DECIMAL(19,7)")}) GROUP BY ROLLUP (status)"""
    for name, test in {
        "price": f"abs(unit_price - {half_even_cents('(base_price * (1 - discount_rate))')}) <= 0.011",
        "total": f"abs(total_amount - {half_even_cents('(quantity * unit_price)')}) <= 0.011",
        "tax": "abs(tax_amount - total_amount * 0.19) <= 0.02",
    }.items()
)

PROFILE_CUSTOMERS = f"""
SELECT * FROM (
    SELECT count(id) AS rows_with_id, min(id) AS min_id, max(id) AS max_id, count(DISTINCT id) AS distinct_ids,
        count(DISTINCT customer_name) AS distinct_names, count(DISTINCT customer_email) AS distinct_emails,
        {count_if("len(string_split(customer_email, '@')) <> 2")} AS malformed_emails
    FROM (SELECT *, {strict_number("customer_id")} AS id FROM {_DELIVERED})
) POSITIONAL JOIN (
    SELECT coalesce(max(names), 0) AS max_name_variants, coalesce(max(emails), 0) AS max_email_variants,
        coalesce(max(tiers), 0) AS max_loyalty_variants, {count_if("names > 1")} AS name_conflicts,
        {count_if("emails > 1")} AS email_conflicts, {count_if("tiers > 1")} AS loyalty_conflicts
    FROM (
        SELECT count(DISTINCT customer_name) AS names, count(DISTINCT customer_email) AS emails,
            count(DISTINCT customer_loyalty_status) AS tiers
        FROM {_DELIVERED} WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
)
"""

PROFILE_EMAIL_DOMAINS = """
SELECT if(len(parts) = 2, lower(parts[2]), NULL) AS domain, len(parts) = 2 AS well_formed, count(*) AS row_count
FROM (SELECT string_split(customer_email, '@') AS parts FROM sales_raw WHERE customer_email <> '') GROUP BY ALL
"""

PROFILE_REPORT = f"""
WITH keys AS ({PROFILE_CANDIDATE_KEYS}), span AS ({PROFILE_TIME_SPAN}), customers AS ({PROFILE_CUSTOMERS})
SELECT 'total_rows' AS metric, total_rows AS value FROM keys
UNION ALL SELECT 'columns_with_nulls', count(*) FROM ({PROFILE_COLUMNS}) WHERE null_rows > 0
UNION ALL SELECT 'duplicate_rows', duplicate_rows FROM keys
UNION ALL SELECT 'duplicate_transaction_ids', duplicate_transaction_ids FROM keys
UNION ALL SELECT 'repeated_invoices', max(repeated_invoices) FROM ({PROFILE_INVOICE_CONFLICTS})
UNION ALL SELECT 'non_uuid_ids', not_matching FROM ({PROFILE_KEY_FORMATS}) WHERE column_name = 'transaction_id'
UNION ALL SELECT 'alias_pairs', count(*) FROM ({PROFILE_DEPENDENCIES}) WHERE status = 'alias'
UNION ALL SELECT 'unmatched_dates', row_count FROM ({PROFILE_DATE_FORMATS}) WHERE pattern = 'other'
UNION ALL SELECT 'unparseable_dates', {sum_or_zero("row_count")} FROM span WHERE month IS NULL
UNION ALL SELECT 'months', count(month) FROM span
UNION ALL SELECT 'drifting_columns', count(*) FROM ({PROFILE_CATEGORICAL_DRIFT}) WHERE has_drift
UNION ALL SELECT 'rows_with_na', rows_with_na FROM ({PROFILE_NA_OVERLAP})
UNION ALL SELECT 'total_mismatches', mismatches FROM ({PROFILE_IDENTITIES}) WHERE identity = 'total' AND is_total
UNION ALL SELECT 'distinct_ids', distinct_ids FROM customers
UNION ALL SELECT 'malformed_emails', malformed_emails FROM customers
"""


def _total_variation_distance(trait: str) -> str:
    """Half the summed differences of the shares; what only the baseline has is the rest of its shares."""
    return f"""
    SELECT source_file, own.column_name,
        (sum(abs(own.part - coalesce(usual.part, 0))) + 1 - coalesce(sum(usual.part), 0)) / 2 AS distance,
        {sum_or_zero("if(usual.part IS NULL AND own.trait IS NOT NULL, own.n, 0)")} AS unseen
    FROM (
        SELECT source_file, column_name, {trait} AS trait, count(*) AS n,
            n / sum(n) OVER (PARTITION BY source_file, column_name) AS part
        FROM arrived GROUP BY 1, 2, 3
    ) own LEFT JOIN (
        SELECT column_name, {trait} AS trait, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS part
        FROM baseline GROUP BY 1, 2
    ) usual ON own.column_name = usual.column_name AND own.trait IS NOT DISTINCT FROM usual.trait GROUP BY ALL
    """


def _cells(records: str) -> str:
    names = list(DELIVERED_FIELDS)
    return f"SELECT source_file, unnest({names}) AS column_name, unnest([{FIELDS}]) AS v FROM {records}"


COMPARE_DELIVERY_TO_HISTORY = f"""
WITH arrived AS MATERIALIZED ({_cells(f"({CSV_READ_RECORDS})")}), baseline AS MATERIALIZED ({_cells(_DELIVERED)}),
    by_value AS ({_total_variation_distance("v")}),
    by_layout AS ({_total_variation_distance(r"regexp_replace(regexp_replace(v, '[0-9]', '9', 'g'), '\pL+', 'a', 'g')")})
SELECT source_file, column_name, records, null_share, baseline_null_share, by_value.unseen AS unseen_rows,
    if(baseline_null_share IS NULL, NULL, by_value.distance) AS value_distance,
    if(baseline_null_share IS NULL, NULL, by_layout.distance) AS layout_distance
FROM (
    SELECT source_file, column_name, count(*) AS records, avg((v IS NULL)::INT) AS null_share FROM arrived GROUP BY ALL
) LEFT JOIN (
    SELECT column_name, avg((v IS NULL)::INT) AS baseline_null_share FROM baseline GROUP BY ALL
) USING (column_name)
JOIN by_value USING (source_file, column_name) JOIN by_layout USING (source_file, column_name)
"""
