"""The results of this package's queries in DuckDB SQL, which the tests compare them with."""

from tillhouse.cleansing.sql import build_transform_ctes, select_typed
from tillhouse.functions.sql import (
    IS_NET_REVENUE,
    ROW_HASH,
    UUID_PATTERN,
    clean,
    count_if,
    sum_money,
)
from tillhouse.mart.sql import (
    CALENDAR,
    DAYS,
    NET_REVENUE_LINES,
    TRADING_DAYS,
    flag_counts,
    flag_names,
)
from tillhouse.plans.sql import (
    DATE_KEY,
    MERGED_CUSTOMERS,
    MERGED_PRODUCTS,
    MERGED_STORES,
    MERGED_SUPPLIERS,
)
from tillhouse.sources.sql import deduplicate_records_query


def _rows(table: str, condition: str = "true") -> str:
    return f"(SELECT count(*) FROM {table} WHERE {condition})"


def _key_missing_from(target: str, key: str) -> str:
    return f"{key} NOT IN (SELECT {key} FROM {target})"


VALIDATION_COUNTS = f"""
WITH calendar AS ({CALENDAR})
SELECT *, observed = expected AS passed FROM (VALUES
    ('orphan_stores', {_rows("fact_sales", _key_missing_from("dim_store", "store_key"))}, 0),
    ('orphan_products', {_rows("fact_sales", _key_missing_from("dim_product", "product_key"))}, 0),
    ('orphan_customers', {_rows("fact_sales", _key_missing_from("dim_customer", "customer_key"))}, 0),
    ('orphan_dates', {_rows("fact_sales", _key_missing_from("calendar", "date_key"))}, 0),
    ('orphan_suppliers', {_rows("dim_product", _key_missing_from("dim_supplier", "supplier_key"))}, 0),
    ('duplicate_transactions', (SELECT count(*) - count(DISTINCT transaction_id) FROM fact_sales), 0),
    ('revenue_identity', {_rows("fact_sales", "total_amount <> quantity * unit_price")}, 0),
    ('negative_base_price', {_rows("dim_product", "base_price < 0")}, 0),
    ('store_size', {_rows("dim_store", "store_size_sqm <= 0")}, 0),
    ('non_uuid_ids', {_rows("fact_sales", "dq_flags & 512 <> 0")},
        {_rows("fact_sales", f"NOT regexp_full_match(transaction_id, '{UUID_PATTERN}')")}),
    ('walk_ins', {_rows("fact_sales", "customer_key = -1")}, {_rows("fact_sales", "dq_flags & 64 <> 0")}),
    ('calendar_rows', {_rows("calendar")}, 1097),
    ('new_year_holiday', {_rows("calendar", "date_key = 20240101 AND is_holiday")}, 1),
    ('net_view', {_rows(f"({NET_REVENUE_LINES})")}, {_rows("fact_sales", IS_NET_REVENUE)})
) checks(check_name, observed, expected)
"""

CHECK_SOURCE_CONSTRAINTS = f"""
WITH counts AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(transaction_id) AS transaction_id_not_null,
        count(*) - count(transaction_date) AS transaction_date_not_null,
        count(*) - count(transaction_status) AS transaction_status_not_null,
        count(*) - count(store_id) AS store_id_not_null,
        count(*) - count(product_id) AS product_id_not_null,
        count(transaction_id) - count(DISTINCT transaction_id) AS transaction_id_unique,
        {count_if("b < 0")} AS base_price_not_negative,
        {count_if("store_size_sqm <= 0")} AS store_size_positive
    FROM ({select_typed(f"({deduplicate_records_query()})")})
)
SELECT check_name, rows_checked, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE rows_checked) INTO NAME check_name VALUE violations)
"""

CHECK_LOAD_PARITY = f"""
WITH {build_transform_ctes()}
SELECT source_file, count(*) AS records, count(*) - count(judged.dq_flags) AS repeats,
    count(reason_code) AS quarantined,
    count(judged.dq_flags) - count(reason_code) - count(staged.dq_flags) AS superseded,
    count(staged.dq_flags) AS fact_rows, {count_if("staged.dq_flags & 512 <> 0")} AS non_uuid_rows,
    {count_if("staged.dq_flags & 64 <> 0 OR staged.customer_id = -1")} AS walk_in_rows, true AS passed
FROM sales_raw LEFT JOIN judged USING (source_file, source_line_no) LEFT JOIN staged USING (source_file, source_line_no)
GROUP BY source_file
"""


def _fact_orphans_query(key: str, target: str) -> str:
    return f"""SELECT 'fact_sales.{key}', {key}, count(*), {sum_money()} FROM fact_sales
    WHERE {key} IS NOT NULL AND {_key_missing_from(target, key)} GROUP BY {key}"""


CHECK_ORPHAN_KEYS = f"""
SELECT 'dim_product.supplier_key' AS reference, supplier_key AS missing_key, count(*) AS orphan_rows,
    NULL::DECIMAL(24,2) AS total_amount
FROM dim_product WHERE {_key_missing_from("dim_supplier", "supplier_key")} GROUP BY supplier_key
UNION ALL {_fact_orphans_query("store_key", "dim_store")} UNION ALL {_fact_orphans_query("product_key", "dim_product")}
UNION ALL {_fact_orphans_query("customer_key", "dim_customer")} UNION ALL {_fact_orphans_query("batch_id", "load_batch")}
UNION ALL {_fact_orphans_query("date_key", f"({CALENDAR})")}
"""

TRACE_TRANSACTIONS = f"""
WITH sales AS (
    SELECT id AS transaction_id, count(*) AS records, count(DISTINCT content) AS versions,
        min(source_file) AS first_file, first(source_line_no ORDER BY source_file, source_line_no) AS first_line_no,
        max(source_file) AS last_file, last(source_line_no ORDER BY source_file, source_line_no) AS last_line_no
    FROM (SELECT *, {clean("transaction_id")} AS id, {ROW_HASH} AS content FROM sales_raw)
    WHERE id IS NOT NULL GROUP BY id
)
SELECT sales.*, transaction_id IN (SELECT transaction_id FROM sales_clean) AS in_staging, sale_key,
    load_batch.source_file AS loaded_from
FROM sales LEFT JOIN fact_sales USING (transaction_id) LEFT JOIN load_batch USING (batch_id)
"""

RECONCILE_BATCHES = """
WITH carried AS (
    SELECT batch_id, transaction_id FROM fact_sales UNION SELECT batch_id, transaction_id FROM sales_clean
), audited AS (
    SELECT *,
        (SELECT count(*) FROM carried WHERE batch_id = b.batch_id) AS staged_found,
        (SELECT count(*) FROM raw_rejects WHERE batch_id = b.batch_id) AS rejects_found,
        (SELECT min(batch_id) FROM load_batch WHERE batch_id > b.batch_id AND source_file = b.source_file
            AND status = 'succeeded' AND b.status <> 'succeeded') AS retried_by
    FROM load_batch b
)
SELECT batch_id,
    CASE WHEN status IN ('succeeded', 'running') THEN status WHEN status LIKE 'failed%' THEN 'failed'
        ELSE 'other' END AS state,
    rows_staged, rows_rejected, staged_found, rejects_found,
    staged_found = coalesce(rows_staged, 0) AND rejects_found = coalesce(rows_rejected, 0) AS balanced, retried_by
FROM audited
"""

RECONCILE_DELIVERED_TOTALS = f"""
SELECT store_key, coalesce(year_month, 'unknown') AS month, count(*) AS lines, count(gap) AS comparable_lines,
    {count_if("abs(gap) > 0.01")} AS mismatched_lines,
    {sum_money("total_amount_raw", "gap IS NOT NULL")} AS delivered_total,
    {sum_money("total_amount", "gap IS NOT NULL")} AS recomputed_total,
    {sum_money("gap")} AS net_difference, {sum_money("abs(gap)")} AS absolute_difference
FROM (SELECT *, total_amount_raw - total_amount AS gap FROM fact_sales) LEFT JOIN ({DAYS}) USING (date_key)
GROUP BY ALL
"""

EXCLUSION_COST = f"""
WITH sales AS (
    SELECT sale_key, total_amount, CASE WHEN transaction_status <> 'Completed' THEN 1 WHEN dq_flags & 1 <> 0 THEN 2
        WHEN dq_flags & 2 <> 0 THEN 3 WHEN dq_flags & 4 <> 0 THEN 4 WHEN dq_flags & 16 <> 0 THEN 5 ELSE 6 END AS step
    FROM fact_sales
), steps AS (
    SELECT bucket, step, count(sale_key) AS lines, {sum_money()} AS amount
    FROM (VALUES ('not_completed', 1), ('total_mismatch', 2), ('quantity_outlier', 3), ('discount_out_of_range', 4),
        ('placeholder_store', 5), ('net_revenue', 6)) buckets(bucket, step)
    LEFT JOIN sales USING (step) GROUP BY ALL
)
SELECT *, (sum(lines) OVER (ORDER BY step DESC))::BIGINT AS lines_before,
    (sum(amount) OVER (ORDER BY step DESC))::DECIMAL(24,2) AS amount_before
FROM steps
"""

CHECK_HISTORY_TREND = f"""
WITH counted AS (
    SELECT * FROM dq_result QUALIFY batch_id IS NULL
        OR row_number() OVER (PARTITION BY check_name, batch_id ORDER BY checked_at DESC, dq_result_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY check_name ORDER BY checked_at, dq_result_id) AS run FROM counted
), streaks AS (
    SELECT *, run - max(if(passed, run, 0)) OVER (PARTITION BY check_name ORDER BY run) AS streak FROM numbered
)
SELECT check_name, count(*) AS runs, {count_if("NOT passed")} AS failures, max(checked_at) AS last_checked_at,
    last(passed ORDER BY run) AS last_passed, last(observed ORDER BY run) AS last_observed,
    max(streak) AS longest_failure_streak, last(streak ORDER BY run) AS current_failure_streak
FROM streaks GROUP BY ALL
"""

STAGING_FLAG_SUMMARY = f"""
SELECT flag_name, rows_flagged, 100 * rows_flagged / all_rows AS pct_of_staging
FROM ({flag_counts("sales_clean", "negative_qty_completed")}) WHERE rows_flagged > 0
"""

FLAGGED_SALES = f"""
SELECT transaction_id, transaction_date, store_id, total_amount, dq_flags,
    coalesce((SELECT string_agg(flag_name, ',' ORDER BY place) FROM ({flag_names("negative_qty_completed")})
        WHERE dq_flags & (1 << place) <> 0), '') AS flag_names,
    {IS_NET_REVENUE} AS counts_as_revenue
FROM sales_clean WHERE dq_flags <> 0
"""

OUTLIER_THRESHOLD_SENSITIVITY = f"""
SELECT threshold, {count_if("is_outlier")} AS outlier_lines,
    {sum_money(condition="is_outlier")} AS outlier_amount, count(*) - outlier_lines AS net_lines,
    ({sum_money()} - outlier_amount)::DECIMAL(24,2) AS net_revenue
FROM (
    SELECT *, if(dq_flags & 2 = 0, threshold < 20 AND quantity > threshold,
        threshold <= 20 OR quantity IS NULL OR quantity > threshold) AS is_outlier
    FROM fact_sales, unnest([5, 10, 20, 50, 100, 1000]) thresholds(threshold)
)
WHERE transaction_status = 'Completed' AND dq_flags & 21 = 0 GROUP BY threshold
"""

UNKNOWN_MEMBER_USAGE = " UNION ALL ".join(
    f"SELECT '{key}' AS dimension, {count_if(f'{key} = -1')} AS unknown_rows, count(*) AS total_rows FROM fact_sales"
    for key in ("customer_key", "store_key", "product_key", "date_key")
)

UNKNOWN_MEMBER_SPIKES = f"""
WITH batches AS (
    SELECT batch_id, dimension, count(*) AS batch_rows, {count_if("member = -1")} AS unknown_rows
    FROM (UNPIVOT fact_sales ON customer_key, store_key, product_key, date_key INTO NAME dimension VALUE member)
    GROUP BY ALL
)
SELECT b.*, b.unknown_rows / batch_rows AS unknown_share, overall.unknown_rows / total_rows AS overall_share,
    b.unknown_rows >= 5 AND b.unknown_rows * total_rows > 2 * overall.unknown_rows * batch_rows AS is_spike
FROM batches b JOIN ({UNKNOWN_MEMBER_USAGE}) overall USING (dimension)
"""

_STORE_SERIES = f"""
trading AS ({TRADING_DAYS}), daily AS (
    SELECT store_key, full_date, count(*) AS sold FROM fact_sales JOIN trading USING (date_key)
    WHERE store_key <> -1 GROUP BY ALL
), series AS (
    SELECT store_key, full_date, day_of_week, coalesce(sold, 0) AS lines
    FROM (SELECT store_key, min(full_date) AS first_day, max(full_date) AS last_day FROM daily GROUP BY ALL)
    JOIN trading ON full_date BETWEEN first_day AND last_day LEFT JOIN daily USING (store_key, full_date)
)"""

TRADING_DAY_GAPS = f"""
WITH {_STORE_SERIES}
SELECT store_key, min(full_date) AS gap_start, max(full_date) AS gap_end, count(*)::INT AS missing_days
FROM (SELECT *, sum(lines) OVER (PARTITION BY store_key ORDER BY full_date) AS sold_so_far FROM series)
WHERE lines = 0 GROUP BY store_key, sold_so_far
"""

DAILY_SALES_ANOMALIES = f"""
WITH {_STORE_SERIES}
SELECT store_key, full_date, lines, usual_lines,
    median(abs(lines - usual_lines)) OVER (PARTITION BY store_key, day_of_week) AS spread,
    if(lines > usual_lines, 'high', 'low') AS direction
FROM (SELECT *, median(lines::DOUBLE) OVER (PARTITION BY store_key, day_of_week) AS usual_lines FROM series)
QUALIFY abs(lines - usual_lines) > 5 * greatest(spread, 1)
"""

_LINE_VALUES = """transaction_id, invoice_number, transaction_time, transaction_status, payment_method,
    sales_staff_name, promotion_name, quantity, unit_price, base_price, discount_rate, tax_rate, tax_amount,
    total_amount, total_amount_raw, dq_flags"""

CORRECTION_IMPACT = f"""
WITH waiting AS (
    SELECT {_LINE_VALUES}, {DATE_KEY} FROM sales_clean SEMI JOIN fact_sales USING (transaction_id)
    EXCEPT SELECT {_LINE_VALUES}, date_key FROM fact_sales
), versions AS (
    SELECT false AS is_new, date_key, {IS_NET_REVENUE} AS is_net, total_amount
    FROM fact_sales SEMI JOIN waiting USING (transaction_id)
    UNION ALL SELECT true, {DATE_KEY}, {IS_NET_REVENUE}, total_amount
    FROM sales_clean SEMI JOIN waiting USING (transaction_id)
)
SELECT coalesce(year_month, 'unknown') AS month, {count_if("NOT is_new")} AS lines_withdrawn,
    {count_if("is_new")} AS lines_restated, {sum_money(condition="is_net AND NOT is_new")} AS revenue_withdrawn,
    {sum_money(condition="is_net AND is_new")} AS revenue_restated,
    (revenue_restated - revenue_withdrawn)::DECIMAL(24,2) AS net_change
FROM versions LEFT JOIN ({DAYS}) USING (date_key) GROUP BY year_month
"""

LATE_ARRIVING_MEMBERS = " UNION ALL ".join(
    f"""SELECT 'dim_{member}' AS dimension, {member}_id AS member_id, count(*) AS lines, {sum_money()} AS total_amount,
        min(transaction_date) AS first_sale
    FROM sales_clean WHERE {member}_id IS NOT NULL AND {_key_missing_from(f"dim_{member}", f"{member}_id")} GROUP BY {member}_id"""
    for member in ("supplier", "store", "product", "customer")
)

DIMENSION_CHANGE_PREVIEW = " UNION ALL ".join(
    f"""SELECT 'dim_{member}' AS dimension, '{name}' AS attribute, count(*) AS members_staged,
        {count_if(f"stored.{name} IS DISTINCT FROM merged.{name}")} AS changed,
        {count_if(f"stored.{name} IS NOT NULL AND merged.{name} IS NULL")} AS erased
    FROM dim_{member} stored JOIN ({merged}) merged USING ({member}_id) SEMI JOIN sales_clean USING ({member}_id)"""
    for member, merged, names in (
        ("supplier", MERGED_SUPPLIERS, "supplier_name"),
        (
            "store",
            MERGED_STORES,
            "store_name store_type store_location district_name postal_code store_size_sqm",
        ),
        ("store", MERGED_STORES, "is_placeholder"),
        (
            "product",
            MERGED_PRODUCTS,
            "product_name category subcategory brand department base_price",
        ),
        ("customer", MERGED_CUSTOMERS, "customer_name email_domain loyalty_status"),
    )
    for name in names.split()
)
