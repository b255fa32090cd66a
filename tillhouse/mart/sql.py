"""DuckDB SQL equivalents of this package's queries, used as reference results in the tests."""

from tillhouse.functions.sql import IS_NET_REVENUE, extract_hour, percent

DAYS = """
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, strftime(full_date, '%Y-%m') AS year_month
FROM (SELECT DATE '2024-01-01' + range::INT AS full_date FROM range(1096))
"""

CALENDAR = f"""
SELECT date_key, full_date, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
    month(full_date)::INT AS month, monthname(full_date) AS month_name, day(full_date)::INT AS day_of_month,
    isodow(full_date)::INT AS day_of_week, dayname(full_date) AS day_name, week(full_date)::INT AS iso_week,
    day_of_week > 5 AS is_weekend, holiday_date IS NOT NULL AS is_holiday, holiday_name
FROM ({DAYS}) LEFT JOIN holidays ON holiday_date = full_date
UNION ALL SELECT -1, DATE '1900-01-01', 1900, 1, 1, 'Unknown', 1, 1, 'Unknown', 1, false, false, NULL
"""

TRADING_DAYS = f"SELECT * FROM ({CALENDAR}) WHERE date_key <> -1 AND day_of_week <> 7 AND NOT is_holiday"

SALES_ENRICHED = f"""
SELECT sale_key, transaction_id, invoice_number, full_date, year, quarter, month, month_name, iso_week, day_name,
    is_weekend, is_holiday, transaction_time, {extract_hour("transaction_time")} AS hour_of_day, transaction_status,
    transaction_status = 'Completed' AS is_revenue_recognized, store_name, store_type, store_location, district_name,
    postal_code, store_size_sqm, is_placeholder AS store_is_placeholder, product_name, category, subcategory, brand,
    department, dim_product.base_price AS product_base_price, supplier_name, customer_name, email_domain,
    loyalty_status, customer_key = -1 AS is_walk_in, payment_method, sales_staff_name, promotion_name, quantity,
    unit_price, discount_rate, tax_amount, total_amount, total_amount_raw, dq_flags, dq_flags = 0 AS is_clean
FROM fact_sales JOIN ({CALENDAR}) USING (date_key) JOIN dim_store USING (store_key)
    JOIN dim_product USING (product_key) JOIN dim_supplier USING (supplier_key) JOIN dim_customer USING (customer_key)
"""

NET_REVENUE_LINES = f"{SALES_ENRICHED} WHERE {IS_NET_REVENUE}"

RETURNS_AND_CANCELLATIONS = f"{SALES_ENRICHED} WHERE transaction_status <> 'Completed'"


def flag_names(negative_qty_flag: str) -> str:
    return f"""
    SELECT unnest(range(11)) AS place, unnest(['total_mismatch', 'quantity_outlier', 'discount_out_of_range',
        '{negative_qty_flag}', 'placeholder_store', 'repaired_from_na', 'missing_customer', 'discount_flag_conflict',
        'unparsed_date', 'non_uuid_transaction_id', 'unparseable_email_domain']) AS flag_name
    """


def flag_counts(table: str, negative_qty_flag: str) -> str:
    return f"""
    SELECT flag_name, (SELECT count(*) FROM {table} WHERE dq_flags & (1 << place) <> 0) AS rows_flagged,
        (SELECT count(*) FROM {table}) AS all_rows
    FROM ({flag_names(negative_qty_flag)})
    """


DQ_SUMMARY = f"""
SELECT flag_name, rows_flagged, {percent("rows_flagged", "all_rows")} AS pct_of_fact
FROM ({flag_counts("fact_sales", "negative_qty_on_completed")})
"""

INSPECT_CATALOG = """
SELECT 'raw' AS layer, 'sales_raw' AS object_name, 'table' AS object_type, count(*) AS row_count FROM sales_raw
UNION ALL SELECT 'raw', 'raw_rejects', 'table', count(*) FROM raw_rejects
UNION ALL SELECT 'staging', 'sales_clean', 'table', count(*) FROM sales_clean
UNION ALL SELECT 'meta', 'load_batch', 'table', count(*) FROM load_batch
UNION ALL SELECT 'meta', 'dq_result', 'table', count(*) FROM dq_result
UNION ALL SELECT 'mart', 'fact_sales', 'table', count(*) FROM fact_sales
UNION ALL SELECT 'mart', 'dim_store', 'table', count(*) FROM dim_store
UNION ALL SELECT 'mart', 'dim_product', 'table', count(*) FROM dim_product
UNION ALL SELECT 'mart', 'dim_supplier', 'table', count(*) FROM dim_supplier
UNION ALL SELECT 'mart', 'dim_customer', 'table', count(*) FROM dim_customer
UNION ALL SELECT 'mart', 'dim_date', 'table', 1097
UNION ALL SELECT 'mart',
    unnest(['vw_sales_enriched', 'vw_net_revenue', 'vw_returns_and_cancellations', 'vw_dq_summary']), 'view', NULL
"""
