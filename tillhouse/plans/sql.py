"""DuckDB reference queries that compute the expected result of each job for the tests.

New surrogate keys may have gaps and cannot be predicted, so the queries omit them.
"""

from tillhouse.cleansing.sql import DEFECT, MASKED_NAME, build_transform_ctes
from tillhouse.functions.sql import (
    FIELDS,
    IS_NET_REVENUE,
    ROW_HASH,
    clean,
    count_if,
    day,
    parse_integer,
    sum_money,
    strip,
)
from tillhouse.mart.sql import CALENDAR, DAYS, SALES_ENRICHED
from tillhouse.sources.sql import (
    CSV_HEADER_CHECK,
    CSV_READ_RECORDS,
    deduplicate_records_query,
)

DATE_KEY = "if(year(transaction_date) BETWEEN 2024 AND 2026, strftime(transaction_date, '%Y%m%d')::INT, -1)"


def _suppliers_sql(staging_table: str) -> str:
    return f"""SELECT supplier_id, coalesce(min(supplier_name), 'Unknown') AS supplier_name
    FROM {staging_table} WHERE supplier_id <> -1 GROUP BY ALL"""


def _products_sql(staging_table: str) -> str:
    return f"""SELECT DISTINCT ON (product_id) product_id, coalesce(s.product_name, 'Unknown') AS product_name,
        category, subcategory, brand, coalesce(department, 'Unassigned') AS department, base_price,
        coalesce(supplier_id, -1) AS supplier_id
    FROM {staging_table} s ORDER BY product_id, s.product_name NULLS LAST, transaction_id"""


def _stores_sql(staging_table: str) -> str:
    return f"""SELECT DISTINCT ON (store_id) store_id, coalesce(s.store_name, 'Unknown') AS store_name, store_type,
        store_location, district_name, postal_code, if(store_size_sqm > 0, store_size_sqm, NULL) AS store_size_sqm,
        bool_or(dq_flags & 16 <> 0) OVER (PARTITION BY store_id) AS is_placeholder
    FROM {staging_table} s WHERE store_id <> -1 ORDER BY store_id, s.store_name NULLS LAST, transaction_id"""


def _customers_sql(staging_table: str) -> str:
    return f"""SELECT DISTINCT ON (customer_id) customer_id, coalesce(customer_name, 'Unnamed') AS customer_name,
        email_domain, coalesce(s.loyalty_status, 'Unknown') AS loyalty_status
    FROM {staging_table} s WHERE customer_id <> -1
    ORDER BY customer_id, s.loyalty_status NULLS LAST, email_domain NULLS LAST, transaction_id"""


def _upsert_sql(stored: str, incoming: str, key: str) -> str:
    """Build a query returning the incoming rows and the unmatched stored rows, each with its `merge_action`."""
    return f"""
    WITH stored AS MATERIALIZED ({stored}), incoming AS MATERIALIZED ({incoming})
    SELECT *, if({key} IN (SELECT {key} FROM stored), 'updated', 'inserted') AS merge_action FROM incoming
    UNION ALL BY NAME SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN incoming USING ({key})
    """


def _merge_members_sql(stored: str, incoming: str, key: str) -> str:
    return f"SELECT * EXCLUDE merge_action, merge_action = 'inserted' AS is_new FROM ({_upsert_sql(stored, incoming, key)})"


def _merge_fact_sql(staging_table: str) -> str:
    columns = """transaction_id, invoice_number, transaction_time, transaction_status, payment_method, sales_staff_name,
        promotion_name, quantity, unit_price, sale.base_price, discount_rate, tax_rate, tax_amount, total_amount,
        total_amount_raw, dq_flags, batch_id, store_id, product_id"""
    stored = f"""SELECT {columns}, date_key, customer_id FROM fact_sales sale LEFT JOIN dim_store USING (store_key)
        LEFT JOIN dim_product USING (product_key) LEFT JOIN dim_customer USING (customer_key)"""
    incoming = f"SELECT {columns}, {DATE_KEY} AS date_key, coalesce(customer_id, -1) AS customer_id FROM {staging_table} sale"
    return _upsert_sql(stored, incoming, "transaction_id")


_STAGED = "SELECT * EXCLUDE (source_file, source_line_no) FROM staged"

BUILD_DIM_DATE = CALENDAR

EXTRACT_TO_RAW = f"""
SELECT * FROM ({deduplicate_records_query(f"({CSV_READ_RECORDS})")}) WHERE row_hash NOT IN (SELECT {ROW_HASH} FROM sales_raw)
"""

EXTRACTED_FILES = f"""
SELECT source_file, if(accepted, 'succeeded', 'failed') AS status, nullif(verdict, 'OK') AS failure, rows_read,
    if(accepted, coalesce(landed, 0), NULL) AS rows_landed, rows_read - rows_landed AS rows_already_present,
    rows_landed = 0 AS is_noop
FROM ({CSV_HEADER_CHECK})
LEFT JOIN (SELECT source_file, count(*) AS rows_read FROM ({CSV_READ_RECORDS}) GROUP BY ALL) USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS landed FROM ({EXTRACT_TO_RAW}) GROUP BY ALL) USING (source_file)
"""

TRANSFORM_TO_STAGING = f"WITH {build_transform_ctes()} {_STAGED}"

_NEWEST_FILE = "(SELECT max(source_file) FROM sales_raw)"
_VOTED_NAMES = "[store_name, store_type, supplier_name, product_name]"

TRANSFORM_NEW_FILES_ONLY = f"""
WITH earlier AS (
    WITH {build_transform_ctes(f"(FROM sales_raw WHERE source_file < {_NEWEST_FILE})")}
    SELECT transaction_id, {_VOTED_NAMES} AS former_names FROM staged
), {build_transform_ctes()}, compared AS (
    SELECT * EXCLUDE (source_file, source_line_no, former_names),
        CASE WHEN former_names IS NULL THEN 'inserted' WHEN source_file = {_NEWEST_FILE} THEN 'corrected'
            WHEN former_names IS DISTINCT FROM {_VOTED_NAMES} THEN 'renamed' ELSE 'kept' END AS merge_action
    FROM staged LEFT JOIN earlier USING (transaction_id)
)
SELECT *, if(merge_action = 'kept', 1, 2)::BIGINT AS batch_id FROM compared
"""

TRANSFORM_PSEUDONYMIZED = f"""
WITH {build_transform_ctes()}, masked AS (SELECT * REPLACE ({MASKED_NAME} AS customer_name) FROM staged)
SELECT 'staging' AS table_name, transaction_id AS row_id, customer_id, customer_name, email_domain, loyalty_status,
    total_amount, dq_flags, NULL AS reason_code
FROM masked
UNION ALL SELECT 'dim_customer', customer_id::VARCHAR, *, NULL, NULL, NULL FROM ({_customers_sql("masked")})
UNION ALL SELECT 'dim_customer', '-1', -1, 'Walk-in', NULL, 'Unknown', NULL, NULL, NULL
UNION ALL SELECT 'quarantine', row_hash, judged.customer_id, {MASKED_NAME}, email_domain, loyalty_status, NULL, NULL,
    reason_code
FROM judged NATURAL JOIN (SELECT source_file, source_line_no, row_hash FROM distinct_records)
WHERE reason_code IS NOT NULL
"""

UPSERT_STAGING = _upsert_sql(
    "SELECT * EXCLUDE batch_id FROM sales_clean", TRANSFORM_TO_STAGING, "transaction_id"
)

QUARANTINED = f"""
WITH {build_transform_ctes()}
SELECT source_file, source_line_no, row_hash, judged.transaction_id, reason_code
FROM judged JOIN distinct_records USING (source_file, source_line_no) WHERE reason_code IS NOT NULL
"""

REPLAY_REJECTS = f"""
WITH latest AS (
    SELECT reject_id, count(*) OVER same_record AS entries,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM raw_rejects WINDOW same_record AS (PARTITION BY row_hash, if(row_hash IS NULL, reject_id, 0))
    QUALIFY reject_id = max(reject_id) OVER same_record
), typed AS (
    SELECT *, {clean("(object ->> 'transaction_id')")} AS transaction_id,
        {day(strip("(object ->> 'transaction_date')"))} AS transaction_date,
        {clean("(object ->> 'transaction_status')")} AS transaction_status,
        {parse_integer("(object ->> 'store_id')")} AS store_id, {parse_integer("(object ->> 'product_id')")} AS product_id
    FROM latest
)
SELECT reject_id, entries, transaction_id, transaction_date, product_id,
    if(object IS NULL, 'UNREADABLE_PAYLOAD', coalesce({DEFECT}, 'RECOVERED')) AS outcome
FROM typed
"""

MERGED_SUPPLIERS = _merge_members_sql(
    "SELECT * EXCLUDE supplier_key FROM dim_supplier",
    _suppliers_sql("sales_clean"),
    "supplier_id",
)

MERGED_PRODUCTS = _merge_members_sql(
    """SELECT * EXCLUDE (product_key, supplier_key, supplier_name)
    FROM dim_product LEFT JOIN dim_supplier USING (supplier_key)""",
    _products_sql("sales_clean"),
    "product_id",
)

MERGED_STORES = _merge_members_sql(
    "SELECT * EXCLUDE store_key FROM dim_store", _stores_sql("sales_clean"), "store_id"
)

MERGED_CUSTOMERS = _merge_members_sql(
    "SELECT * EXCLUDE customer_key FROM dim_customer",
    f"""SELECT best.*, coalesce(valid_from, DATE '1900-01-01') AS valid_from,
        coalesce(valid_to, DATE '9999-12-31') AS valid_to, coalesce(is_current, true) AS is_current
    FROM ({_customers_sql("sales_clean")}) best LEFT JOIN dim_customer USING (customer_id)""",
    "customer_id",
)

MERGED_FACT = _merge_fact_sql("sales_clean")


def _load_counts_sql(table: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
        {count_if("NOT is_stored")} AS rows_inserted, {count_if("is_stored")} AS rows_updated
    FROM (SELECT DISTINCT {key}, {key} IN (SELECT {key} FROM {table}) AS is_stored FROM sales_clean)
    WHERE {key} IS NOT NULL
    """


LOAD_MART = f"""
SELECT *, rows_before + rows_inserted AS rows_after FROM (
    {_load_counts_sql("dim_supplier", "supplier_id")} UNION ALL {_load_counts_sql("dim_product", "product_id")}
    UNION ALL {_load_counts_sql("dim_store", "store_id")} UNION ALL {_load_counts_sql("dim_customer", "customer_id")}
    UNION ALL {_load_counts_sql("fact_sales", "transaction_id")} UNION ALL SELECT 'dim_date', 1097, 0, 0
)
"""

WAREHOUSE_RUN = f"""
WITH {build_transform_ctes(f"({CSV_READ_RECORDS})")}
SELECT transaction_id, {DATE_KEY} AS date_key, store_id, coalesce(store.store_name, 'Unknown') AS store_name,
    product_id, product.product_name,
    coalesce(supplier.supplier_name, 'Unknown') AS supplier_name, coalesce(staged.customer_id, -1) AS customer_id,
    coalesce(customer.customer_name, 'Walk-in') AS customer_name,
    coalesce(customer.loyalty_status, 'Unknown') AS loyalty_status,
    transaction_status, payment_method, quantity, unit_price, tax_amount, total_amount, dq_flags
FROM staged JOIN ({_products_sql("staged")}) product USING (product_id)
LEFT JOIN ({_stores_sql("staged")}) store USING (store_id)
LEFT JOIN ({_suppliers_sql("staged")}) supplier ON supplier.supplier_id = product.supplier_id
LEFT JOIN ({_customers_sql("staged")}) customer ON customer.customer_id = coalesce(staged.customer_id, -1)
"""

REPEATED_RUNS = f"""
WITH {build_transform_ctes(f"({CSV_READ_RECORDS})")}, runs AS (
    SELECT run_no, {count_if("NOT accepted")} AS files_refused, bool_or(accepted) AS is_usable
    FROM (SELECT accepted, unnest([1, if(accepted, 3, 2)]) AS run_no FROM ({CSV_HEADER_CHECK})) GROUP BY run_no
)
SELECT run_no, if(is_usable, 'succeeded', 'failed') AS status, files_refused,
    CASE WHEN is_usable THEN (SELECT count(*) FROM ({CSV_READ_RECORDS})) END AS rows_extracted,
    (SELECT count(*) FROM judged) AS raw_rows, (SELECT count(reason_code) FROM judged) AS quarantine_rows,
    (SELECT count(*) FROM staged) AS fact_rows,
    (SELECT count(*) FROM staged WHERE coalesce(customer_id, -1) = -1) AS walk_in_rows
FROM runs
"""

_WHOLE_RAW_LAYER = f"""(
    SELECT source_file, source_line_no, {FIELDS} FROM sales_raw
    UNION ALL SELECT * EXCLUDE row_hash FROM ({EXTRACT_TO_RAW})
)"""

WAREHOUSE_INCREMENTAL_RUN = f"""
WITH {build_transform_ctes(_WHOLE_RAW_LAYER)}, staging AS ({_upsert_sql("FROM sales_clean", _STAGED, "transaction_id")})
SELECT date_key, store_id, count(*) AS fact_rows, {count_if("merge_action = 'inserted'")} AS new_rows,
    {count_if("dq_flags <> 0")} AS flagged_rows, {count_if(IS_NET_REVENUE)} AS net_lines,
    {sum_money(condition=IS_NET_REVENUE)} AS net_revenue
FROM ({_merge_fact_sql("staging")}) GROUP BY ALL
"""


def _member_count_sql(key: str) -> str:
    return f"(SELECT count(DISTINCT nullif({key}, -1)) + 1 FROM staged)"


WAREHOUSE_RESTART = f"""
WITH {build_transform_ctes()}
SELECT table_name, if(table_name = 'fact_sales', 0, n) AS rows_at_stop, n AS rows_after_restart,
    n AS rows_after_rerun, 0::BIGINT AS keys_changed
FROM (VALUES
    ('raw', (SELECT count(*) FROM judged)), ('rejects', (SELECT count(reason_code) FROM judged)),
    ('staging', (SELECT count(*) FROM staged)), ('fact_sales', (SELECT count(*) FROM staged)), ('dim_date', 1097),
    ('dim_store', {_member_count_sql("store_id")}), ('dim_product', {_member_count_sql("product_id")}),
    ('dim_supplier', {_member_count_sql("supplier_id")}), ('dim_customer', {_member_count_sql("customer_id")})
) counts(table_name, n)
"""

CUSTOMER_HISTORY_SCD2 = """
WITH observed AS (
    SELECT DISTINCT ON (customer_id, transaction_date) customer_id, transaction_date AS valid_from, loyalty_status
    FROM sales_clean
    WHERE customer_id IS NOT NULL AND loyalty_status IS NOT NULL AND transaction_date > DATE '1900-01-01'
    ORDER BY customer_id, transaction_date, transaction_time DESC NULLS LAST, transaction_id DESC
), timeline AS (
    SELECT * FROM observed
    UNION ALL SELECT customer_id, DATE '1900-01-01', loyalty_status FROM dim_customer
    UNION ALL SELECT customer_id, DATE '1900-01-01', coalesce(arg_min(loyalty_status, valid_from), 'Unknown')
    FROM (SELECT customer_id FROM sales_clean EXCEPT SELECT customer_id FROM dim_customer)
    LEFT JOIN observed USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
), changes AS (
    SELECT * FROM timeline
    QUALIFY loyalty_status IS DISTINCT FROM lag(loyalty_status) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version, loyalty_status, valid_from,
    coalesce(lead(valid_from) OVER in_time - 1, DATE '9999-12-31') AS valid_to,
    lead(valid_from) OVER in_time IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
"""

LINK_SALES_TO_CUSTOMER_HISTORY = f"""
WITH versions AS ({CUSTOMER_HISTORY_SCD2}), sales AS (
    SELECT transaction_id, transaction_date AS sale_date, coalesce(customer_id, -1) AS customer_id,
        if({IS_NET_REVENUE}, total_amount, NULL) AS net_amount
    FROM sales_clean
    UNION ALL SELECT transaction_id, full_date, customer_id, if({IS_NET_REVENUE}, total_amount, NULL)
    FROM fact_sales ANTI JOIN sales_clean USING (transaction_id)
    LEFT JOIN dim_customer USING (customer_key) LEFT JOIN ({DAYS}) USING (date_key)
)
SELECT sales.*, held.version, held.loyalty_status AS tier_at_sale, latest.loyalty_status AS current_tier
FROM sales
LEFT JOIN versions held ON held.customer_id = sales.customer_id AND sale_date BETWEEN held.valid_from AND held.valid_to
LEFT JOIN versions latest ON latest.customer_id = sales.customer_id AND latest.is_current
"""

_KEY_TARGETS = {
    "date_key": f"({DAYS})",
    **{
        f"{dimension}_key": f"dim_{dimension}"
        for dimension in ("store", "product", "customer")
    },
}


def _key_or_unknown_sql(key: str, target: str) -> str:
    return f"if({key} IN (SELECT {key} FROM {target}), {key}, -1)"


REPAIR_ORPHAN_KEYS = f"""
WITH mended AS (
    SELECT sale_key, {", ".join(f"{_key_or_unknown_sql(key, target)} AS {key}" for key, target in _KEY_TARGETS.items())}
    FROM fact_sales
)
SELECT mended.*, transaction_id, {_key_or_unknown_sql("supplier_key", "dim_supplier")} AS supplier_key, total_amount,
    dq_flags, batch_id, sale_key NOT IN (SELECT sale_key FROM ({SALES_ENRICHED})) AS was_hidden,
    concat_ws(',', {", ".join(f"if(mended.{key} = given.{key}, NULL, '{key}')" for key in _KEY_TARGETS)})
        AS repaired_keys
FROM mended JOIN fact_sales given USING (sale_key) LEFT JOIN dim_product ON dim_product.product_key = mended.product_key
"""

RECENT_BATCHES = """
SELECT batch_id, (row_number() OVER (ORDER BY batch_id DESC))::INT AS position, source_file, started_at,
    rows_extracted, status
FROM load_batch ORDER BY batch_id DESC LIMIT 10
"""
