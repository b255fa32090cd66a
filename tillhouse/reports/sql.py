"""DuckDB reference queries that the tests use to verify this package's reports."""

from tillhouse.functions.sql import (
    IS_CANCELED,
    IS_NET_REVENUE,
    IS_RETURNED,
    count_if,
    extract_hour,
    sum_money,
    percent,
    divide_rounded,
    sum_or_zero,
)
from tillhouse.mart.sql import (
    CALENDAR,
    DAYS,
    NET_REVENUE_LINES,
    SALES_ENRICHED,
    TRADING_DAYS,
)

REVENUE_BY_STORE = f"""
SELECT district_name, store_name, store_type, count(DISTINCT transaction_id) AS transactions,
    sum(total_amount)::DECIMAL(24,2) AS net_revenue
FROM ({NET_REVENUE_LINES}) GROUP BY ALL
"""

MONTHLY_STORE_TREND = f"""
WITH days AS ({DAYS}), sales AS (
    SELECT * FROM fact_sales JOIN days USING (date_key) JOIN dim_store USING (store_key) WHERE {IS_NET_REVENUE}
), span AS (
    SELECT *, full_date BETWEEN (SELECT min(full_date) FROM sales) AND (SELECT max(full_date) FROM sales) AS inside,
        date_key IN (SELECT date_key FROM ({TRADING_DAYS})) AS is_open
    FROM days
), months AS (
    SELECT year_month, {count_if("inside AND is_open")}::INT AS trading_days, NOT bool_and(inside) AS is_partial
    FROM span GROUP BY year_month HAVING bool_or(inside)
), store_months AS (
    SELECT store_id, store_size_sqm, unnest((SELECT list(year_month) FROM months)) AS year_month
    FROM (SELECT DISTINCT store_id, store_size_sqm FROM sales)
), trend AS (
    SELECT store_id, year_month AS month, coalesce(revenue, 0)::DECIMAL(24,2) AS net_revenue, trading_days, is_partial,
        net_revenue / nullif(trading_days, 0) AS revenue_per_day,
        if(store_size_sqm > 0, net_revenue / store_size_sqm, NULL) AS revenue_per_sqm
    FROM store_months JOIN months USING (year_month)
    LEFT JOIN (SELECT store_id, year_month, {sum_money()} AS revenue FROM sales GROUP BY ALL) USING (store_id, year_month)
)
SELECT *, if(lag(revenue_per_day) OVER in_time > 0, revenue_per_day / lag(revenue_per_day) OVER in_time, NULL)
    AS ratio_to_previous
FROM trend WINDOW in_time AS (PARTITION BY store_id ORDER BY month)
"""

HOURLY_SALES_PATTERN = f"""
SELECT store_type, day_of_week, is_holiday, {extract_hour("transaction_time")} AS hour_of_day, count(*) AS lines,
    {sum_money()} AS net_revenue, count(*) / sum(count(*)) OVER (PARTITION BY store_type) AS line_share
FROM fact_sales JOIN ({CALENDAR}) USING (date_key) LEFT JOIN dim_store USING (store_key)
WHERE {IS_NET_REVENUE} AND date_key <> -1 GROUP BY store_type, day_of_week, is_holiday, hour_of_day
"""

CASHIER_AUDIT = f"""
WITH staff AS (
    SELECT store_key, sales_staff_name, count(*) AS lines, {count_if(IS_RETURNED)} AS returned_lines,
        {count_if(IS_CANCELED)} AS canceled_lines,
        {sum_money(condition=f"{IS_RETURNED} OR {IS_CANCELED}")} AS reversed_amount,
        (returned_lines + canceled_lines) / lines AS reversal_rate
    FROM fact_sales WHERE sales_staff_name IS NOT NULL GROUP BY store_key, sales_staff_name
)
SELECT *,
    (SELECT sum(returned_lines + canceled_lines) / sum(lines) FROM staff
        WHERE store_key = me.store_key AND sales_staff_name <> me.sales_staff_name) AS peer_rate,
    (SELECT count(*) + 1 FROM staff WHERE store_key = me.store_key AND reversal_rate > me.reversal_rate)::INT
        AS store_rank
FROM staff me
"""

RETURN_RATE_BY_CATEGORY = f"""
SELECT category, {count_if("is_revenue_recognized")} AS completed_lines, {count_if(IS_RETURNED)} AS returned_lines,
    {percent("returned_lines", "count(*)")} AS return_rate_pct
FROM ({SALES_ENRICHED}) GROUP BY category
"""

PRODUCT_HIERARCHY_ROLLUP = f"""
SELECT (3 - grouping(department) - grouping(category) - grouping(subcategory))::INT AS level,
    department, category, subcategory, count(*) AS lines, {sum_or_zero("quantity")} AS units, {sum_money()} AS net_revenue,
    {sum_money("tax_amount")} AS tax
FROM (
    SELECT fact_sales.*, coalesce(department, 'Unassigned') AS department, category, subcategory
    FROM fact_sales LEFT JOIN dim_product USING (product_key) WHERE {IS_NET_REVENUE}
)
GROUP BY ROLLUP (department, category, subcategory) HAVING count(*) > 0
"""

SUPPLIER_SCORECARD = f"""
SELECT supplier_id, supplier_name, count(DISTINCT product.product_key) AS products,
    count(DISTINCT sale.product_key) AS products_sold, count(sale_key) AS lines,
    {count_if(IS_RETURNED)} AS returned_lines, {percent("returned_lines", "lines")} AS return_rate_pct,
    {sum_money(condition=IS_NET_REVENUE)} AS net_revenue
FROM dim_supplier LEFT JOIN dim_product product USING (supplier_key) LEFT JOIN fact_sales sale USING (product_key)
GROUP BY supplier_key, supplier_id, supplier_name
"""

TOP_PRODUCTS_PER_STORE = f"""
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY {sum_money()} DESC, product_id))::INT AS position,
    product_id, product_name, {sum_or_zero("quantity")} AS units, {sum_money()} AS net_revenue
FROM fact_sales JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
WHERE {IS_NET_REVENUE} AND -1 NOT IN (store_key, product_key) GROUP BY store_id, product_id, product_name
QUALIFY position <= 10
"""

LOYALTY_VS_WALK_IN = f"""
SELECT if(is_walk_in, 'Walk-in / Guest', loyalty_status) AS customer_segment, count(*) AS line_items,
    sum(total_amount)::DECIMAL(24,2) AS total_revenue,
    {divide_rounded("total_revenue", "count(total_amount)", "DECIMAL(14,2)")} AS avg_line_item_spend
FROM ({NET_REVENUE_LINES}) GROUP BY customer_segment
"""

CUSTOMER_SEGMENT_REVENUE = f"""
WITH bought AS (
    SELECT customer_key, count(*) AS net_lines, count(DISTINCT nullif(date_key, -1)) AS days, {sum_money()} AS spent
    FROM fact_sales WHERE {IS_NET_REVENUE} GROUP BY ALL
)
SELECT loyalty_status, email_domain, count(*) AS customers, count(net_lines) AS buyers,
    {count_if("days > 1")} AS repeat_buyers, {sum_or_zero("net_lines")} AS lines, {sum_money("spent")} AS net_revenue,
    {divide_rounded("net_revenue", "buyers", "DECIMAL(24,2)")} AS revenue_per_buyer
FROM dim_customer LEFT JOIN bought USING (customer_key) WHERE customer_key <> -1 GROUP BY loyalty_status, email_domain
"""

EXACT_DISTINCT_CUSTOMERS = f"""
SELECT store_key, year_month AS month, count(*) AS lines, count(DISTINCT customer_key) AS customers
FROM fact_sales JOIN ({DAYS}) USING (date_key) WHERE {IS_NET_REVENUE} AND customer_key <> -1
GROUP BY CUBE (store_key, year_month) HAVING count(*) > 0
"""

REFUNDS_BY_PAYMENT_METHOD = f"""
SELECT payment_method, coalesce(year_month, 'unknown') AS month, count(*) AS lines,
    {count_if(IS_RETURNED)} AS returned_lines, {count_if(IS_CANCELED)} AS canceled_lines,
    {sum_money(condition=IS_RETURNED)} AS refund_amount,
    (median(total_amount::DECIMAL(18,3)) FILTER (WHERE {IS_RETURNED}))::DOUBLE AS median_refund,
    {percent("returned_lines", "lines")} AS return_rate_pct
FROM fact_sales LEFT JOIN ({DAYS}) USING (date_key) GROUP BY payment_method, year_month
"""

PROMOTION_DISCOUNT_MATRIX = f"""
SELECT promotion_name, coalesce(discount_rate, 0) > 0 AS has_discount, count(*) AS lines,
    count(*) / sum(count(*)) OVER (PARTITION BY promotion_name) AS line_share, {sum_or_zero("quantity")} AS units,
    {sum_money()} AS net_revenue, {sum_money("quantity * (base_price - unit_price)")}::DECIMAL(34,2) AS discount_amount
FROM fact_sales WHERE {IS_NET_REVENUE} GROUP BY promotion_name, has_discount
"""
