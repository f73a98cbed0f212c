"""DuckDB reference queries that define the expected output of the load plans."""

from tillmart.sources.sql import (
    CUSTOMERS,
    EXPORT_RECORDS,
    NEWEST_FIRST,
    OFFLINE_RECORDS,
    ONLINE_RECORDS,
    PRODUCTS,
    SALES,
)

_RUN_AT = "timestamptz '2025-04-02 01:00:00+07'"

FACT_COLUMNS = """order_id, customer_id, customer_name, product_id, product_name, quantity, price,
    transaction_type, store_id, order_date"""

_NAMED_SALES = """
fact AS (
    SELECT sales.*, name AS customer_name, product_name
    FROM sales LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
)"""

FACT = f"{SALES}, {CUSTOMERS}, {PRODUCTS}, {_NAMED_SALES}"

MART = """
mart AS (
    SELECT order_date, product_id, product_name, customer_name, transaction_type, store_id,
        sum(quantity)::bigint AS total_quantity, sum(price)::decimal(28, 2) AS total_price_paid,
        count(DISTINCT order_id) AS total_order
    FROM fact GROUP BY ALL
)"""

LOAD_ONLINE_SALES = f"""
WITH {ONLINE_RECORDS},
in_window AS (
    SELECT * FROM online_records
    WHERE order_date BETWEEN '2024-12-15 00:00:00+07' AND '2025-03-25 00:00:00+07'
),
rejected AS (
    SELECT file_id FROM in_window WHERE NOT well_formed
    UNION
    SELECT file_id FROM online_records
    WHERE order_date IS NULL AND json_type(e, 'order_date') <> 'NULL'
)
SELECT * FROM main.online_sales
UNION ALL
SELECT order_id, customer_id, product_id, quantity, price, order_date, {_RUN_AT}
FROM in_window ANTI JOIN rejected USING (file_id) ANTI JOIN main.online_sales USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id, record_no) = 1"""

LOAD_OFFLINE_SALES = f"""
WITH {OFFLINE_RECORDS},
in_window AS (
    SELECT * FROM offline_records WHERE transaction_date BETWEEN '2024-12-15' AND '2025-03-25'
),
rejected AS (
    SELECT file_id FROM in_window WHERE NOT well_formed
    UNION
    SELECT file_id FROM offline_records
    WHERE NOT readable
        OR transaction_date IS NULL AND cells[list_position(names, 'transaction_date')] <> ''
)
SELECT * FROM main.offline_sales
UNION ALL
SELECT transaction_id, store_id, customer_id, product_id, quantity, price, transaction_date,
    {_RUN_AT}
FROM in_window
    ANTI JOIN rejected USING (file_id) ANTI JOIN main.offline_sales USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id) = 1"""

DEFAULT_WINDOW_SALES = f"""
WITH {SALES}
SELECT transaction_type, order_id, store_id, customer_id, product_id, quantity, price, order_date,
    timestamptz '2024-12-22 05:30:00+07' AS run_at
FROM sales
WHERE CASE transaction_type
    WHEN 'ONLINE' THEN sold_at BETWEEN '2024-12-21 05:30:00+07' AND '2024-12-22 05:30:00+07'
    ELSE order_date IN ('2024-12-21', '2024-12-22') END"""

LOAD_SALES_WITH_QUARANTINE = f"""
WITH {ONLINE_RECORDS}, {OFFLINE_RECORDS},
records AS (
    SELECT 'online' AS feed, file_id, record_no::bigint AS record_no, file_id AS sent,
        CASE WHEN well_formed THEN order_id END AS sale_id,
        order_id IN (SELECT order_id FROM online_sales) AS is_stored
    FROM online_records
    UNION ALL
    SELECT 'online', file_id, 0, file_id, NULL, false FROM arrays WHERE elements IS NULL
    UNION ALL
    SELECT 'offline', file_id, line_id, 0, CASE WHEN well_formed THEN transaction_id END,
        transaction_id IN (SELECT transaction_id FROM offline_sales)
    FROM offline_records
)
SELECT feed, file_id, record_no, sale_id,
    CASE WHEN sale_id IS NULL THEN 'quarantined'
        WHEN is_stored THEN 'stored'
        WHEN row_number() OVER (PARTITION BY feed, sale_id ORDER BY sent, record_no) > 1
            THEN 'repeat'
        ELSE 'loaded' END AS status
FROM records"""

UPSERT_OFFLINE_CORRECTIONS = f"""
WITH {OFFLINE_RECORDS},
changes AS (
    SELECT transaction_id, store_id, customer_id, product_id, quantity, price, transaction_date
    FROM offline_records WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id DESC) = 1
    EXCEPT
    SELECT * EXCLUDE (created_at) FROM offline_sales
)
SELECT *, 'kept' AS action FROM offline_sales ANTI JOIN changes USING (transaction_id)
UNION ALL
SELECT changes.*, created_at, 'updated' FROM changes JOIN offline_sales USING (transaction_id)
UNION ALL
SELECT *, {_RUN_AT}, 'inserted' FROM changes ANTI JOIN offline_sales USING (transaction_id)"""

LOAD_CUSTOMERS = f"""
WITH {CUSTOMERS} SELECT customer_id, name, email, registration_date FROM customers"""

LOAD_PRODUCTS = f"""
WITH {PRODUCTS} SELECT product_id, product_name, category, price FROM products"""

REFRESH_CUSTOMER_DIMENSION = f"""
WITH {EXPORT_RECORDS},
accepted AS (SELECT * FROM latest_export QUALIFY bool_and(well_formed) OVER ()),
still_open AS (
    SELECT * FROM customer_history h
    WHERE valid_to IS NULL AND NOT EXISTS (
        SELECT 1 FROM accepted a
        WHERE a.customer_id = h.customer_id AND (a.name <> h.name OR a.email <> h.email))
)
SELECT customer_id, name, email, registration_date FROM still_open
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_FIRST}) = 1
UNION ALL
SELECT customer_id, name, email, registered_at
FROM accepted ANTI JOIN still_open USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1"""

LOAD_FACT_SALES = f"WITH {FACT} SELECT {FACT_COLUMNS} FROM fact"

LOAD_MART_SALES_DAILY = f"WITH {FACT}, {MART} SELECT * FROM mart"

REFRESH_MART_END_TO_END = f"""
WITH online_sales AS ({LOAD_ONLINE_SALES}), offline_sales AS ({LOAD_OFFLINE_SALES}),
    customers AS ({REFRESH_CUSTOMER_DIMENSION}), {PRODUCTS}, {SALES}, {_NAMED_SALES}, {MART}
SELECT * FROM mart"""

EXPORT_CHANNEL_FILES = """
SELECT 'ONLINE' AS transaction_type, order_id, NULL AS store_id, customer_id, product_id,
    quantity, price, order_date, NULL AS transaction_date
FROM online_sales
UNION ALL
SELECT 'OFFLINE', transaction_id, store_id, customer_id, product_id, quantity, price, NULL,
    transaction_date
FROM offline_sales"""

PUBLISH_TO_DATABASE = f"""
WITH {FACT}, {MART}
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'fact_sales', count(*) FROM fact
UNION ALL SELECT 'mart_sales_daily', count(*) FROM mart"""
