"""DuckDB reference queries for the expected streaming results after all input is processed."""

from tillmart.plans.sql import FACT, FACT_COLUMNS, LOAD_MART_SALES_DAILY
from tillmart.reports.sql import spend_tier
from tillmart.sources.sql import OFFLINE_RECORDS, ONLINE_RECORDS, PRODUCTS, SALES

STREAM_ONLINE_INGEST = f"""
WITH {ONLINE_RECORDS}
SELECT order_id, customer_id, product_id, quantity, price, order_date, received_at AS created_at,
    file_id
FROM online_records ANTI JOIN online_sales USING (order_id)
WHERE file_id NOT IN (SELECT file_id FROM online_records WHERE NOT well_formed)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id, record_no) = 1"""

STREAM_OFFLINE_INGEST = f"""
WITH {OFFLINE_RECORDS}
SELECT transaction_id, store_id, customer_id, product_id, quantity, price, transaction_date,
    received_at AS created_at, line_id
FROM offline_records ANTI JOIN offline_sales USING (transaction_id) WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id) = 1"""

STREAM_PRODUCT_CATALOG = f"""
WITH {PRODUCTS},
edits AS (
    SELECT product_id, product_name, category, price, changed_at AS effective_at, change_id
    FROM product_changes c
    WHERE COLUMNS(*) IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM products p WHERE p.product_id = c.product_id AND valid_from >= changed_at)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM edits
UNION ALL
SELECT product_id, product_name, category, price, valid_from, NULL
FROM products ANTI JOIN edits USING (product_id)"""

STREAM_FACT_SALES = f"""
WITH {FACT}
SELECT {FACT_COLUMNS} FROM fact WHERE customer_name IS NOT NULL AND product_name IS NOT NULL"""

STREAM_MART_DAILY = LOAD_MART_SALES_DAILY

STREAM_DAILY_CLOSE = f"""
WITH {SALES}
SELECT transaction_type, store_id, order_date,
    count(*) FILTER (on_time) AS closed_sales,
    sum(if(on_time, price, 0))::decimal(28, 2) AS closed_revenue,
    count(*) FILTER (on_time IS NOT TRUE) AS late_sales,
    sum(if(on_time, 0, price))::decimal(28, 2) AS late_revenue
FROM (SELECT *, timezone('Asia/Jakarta', created_at)::date <= order_date + 3 AS on_time FROM dated)
GROUP BY ALL"""

STREAM_SLIDING_REVENUE = """
SELECT to_timestamp(quarter * 900) AS window_start, to_timestamp((quarter + 4) * 900) AS window_end,
    count(*) AS order_count, sum(quantity)::bigint AS units, sum(price)::decimal(28, 2) AS revenue
FROM (
    SELECT *, floor(epoch(order_date) / 900) - unnest([0, 1, 2, 3]) AS quarter
    FROM online_sales WHERE order_date IS NOT NULL)
GROUP BY quarter"""

STREAM_ORDER_SESSIONS = """
WITH orders AS (
    SELECT *, epoch_us(order_date) - lag(epoch_us(order_date)) OVER (
        PARTITION BY customer_id ORDER BY order_date) AS pause
    FROM online_sales WHERE order_date IS NOT NULL
)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end,
    count(*) AS order_count, sum(price)::decimal(28, 2) AS revenue
FROM (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (
        PARTITION BY customer_id ORDER BY order_date) AS session_no
    FROM orders)
GROUP BY customer_id, session_no"""

STREAM_SPEND_TIERS = f"""
WITH {SALES}
SELECT customer_id, min(order_date) AS first_date, count(*) AS sale_count,
    sum(price)::decimal(28, 2) AS total_purchase, {spend_tier("sum(price)")} AS purchase_category
FROM sales GROUP BY customer_id"""

STREAM_CROSS_CHANNEL_RETURNS = """
SELECT transaction_id, order_id, store_id, r.customer_id, r.product_id, transaction_date,
    (transaction_date - ordered_on)::int AS days_between
FROM offline_sales r LEFT JOIN (
    SELECT *, timezone('Asia/Jakarta', order_date)::date AS ordered_on
    FROM online_sales WHERE quantity > 0
) o ON o.customer_id = r.customer_id AND o.product_id = r.product_id
    AND ordered_on BETWEEN transaction_date - 30 AND transaction_date
WHERE r.quantity < 0 AND transaction_date IS NOT NULL"""
