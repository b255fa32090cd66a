"""DuckDB reference queries for the streaming jobs' final tables, used as expected results in tests."""

from tillhouse.cleansing.sql import build_transform_ctes, select_typed
from tillhouse.functions.sql import IS_NET_REVENUE, IS_RETURNED, count_if, sum_money
from tillhouse.plans.sql import DATE_KEY
from tillhouse.schema import DELIVERED_FIELDS
from tillhouse.sources.sql import deduplicate_records_query

_WITHOUT_EMPTY_TEXT = ", ".join(
    f"nullif({name}, '') AS {name}" for name in DELIVERED_FIELDS
)

STREAM_LAND_RAW = f"SELECT row_hash, source_file, source_line_no, {_WITHOUT_EMPTY_TEXT} FROM ({deduplicate_records_query()})"

STREAM_STAGING_UPSERT = f"""
WITH {build_transform_ctes()}
SELECT transaction_id, source_file, source_line_no, transaction_date, transaction_status, store_id, product_id,
    customer_id, quantity, unit_price, tax_amount, total_amount, dq_flags
FROM staged
"""

STREAM_FACT_LOAD = f"""
SELECT transaction_id, {DATE_KEY} AS date_key, coalesce(s.store_key, -1) AS store_key,
    coalesce(p.product_key, -1) AS product_key, coalesce(c.customer_key, -1) AS customer_key,
    s.store_key IS NULL OR p.product_key IS NULL OR (customer_id IS NOT NULL AND c.customer_key IS NULL)
        AS awaits_member,
    transaction_status, quantity, total_amount, dq_flags
FROM sales_clean LEFT JOIN dim_store s USING (store_id) LEFT JOIN dim_product p USING (product_id)
    LEFT JOIN dim_customer c USING (customer_id)
"""

STREAM_DAILY_REVENUE = f"""
SELECT transaction_date, store_id, count(*) AS lines, {count_if(IS_RETURNED)} AS returned_lines,
    {count_if(IS_NET_REVENUE)} AS net_lines, {sum_money(condition=IS_NET_REVENUE)} AS net_revenue
FROM sales_clean GROUP BY ALL
"""

STREAM_DELIVERY_QUALITY = f"""
WITH arrivals AS (
    SELECT source_file, source_line_no, make_timestamp(epoch_us(ingested_at))::DATE AS ingestion_date FROM sales_raw
)
SELECT ingestion_date, count(*) AS records, {count_if("transaction_date IS NULL")} AS bad_dates,
    {count_if("transaction_id IS NULL OR product_id IS NULL OR store_id IS NULL")} AS missing_keys,
    {count_if("customer_id IS NULL")} AS walk_ins, {count_if("transaction_date < ingestion_date - 7")} AS late_records,
    {count_if("transaction_date > ingestion_date")} AS future_records
FROM arrivals JOIN ({select_typed()}) USING (source_file, source_line_no) GROUP BY ingestion_date
"""
