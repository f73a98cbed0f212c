"""DuckDB reference queries that define the expected results of the data-quality checks."""

from tillmart.sources.sql import (
    CUSTOMERS,
    EXPORT_RECORDS,
    NEWEST_FIRST,
    OFFLINE_NAMES,
    OFFLINE_RECORDS,
    ONLINE_NAMES,
    ONLINE_RECORDS,
    SALES,
)

_A_TO_Z = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

CHECK_FEED_COLUMNS = f"""
WITH {ONLINE_RECORDS}, {OFFLINE_RECORDS},
layouts AS (
    SELECT 'online' AS feed, file_id, names, {ONLINE_NAMES} AS wanted FROM online_records
    UNION
    SELECT 'offline', file_id, names, {OFFLINE_NAMES} FROM lines
),
found AS (SELECT feed, file_id, unnest(names) AS column_name FROM layouts),
expected AS (SELECT feed, file_id, unnest(wanted) AS column_name FROM layouts)
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM found)
UNION ALL
SELECT *, 'unknown' FROM (FROM found EXCEPT FROM expected)"""

VALIDATE_OFFLINE_LINES = f"""
WITH {OFFLINE_RECORDS},
checked AS (
    SELECT *, cells[list_position(names, field)] AS cell,
        CASE WHEN NOT list_contains(names, field) THEN 'missing'
            WHEN NOT list_contains({OFFLINE_NAMES}, field) THEN 'unknown'
            WHEN cell = '' THEN 'null'
            WHEN field = 'quantity' AND quantity IS NULL OR field = 'price' AND price IS NULL
                OR field = 'transaction_date' AND transaction_date IS NULL THEN 'malformed'
        END AS rule
    FROM (
        SELECT *, unnest(list_distinct(names || {OFFLINE_NAMES})) AS field
        FROM offline_records WHERE readable)
)
SELECT line_id, file_id, field, rule, CASE rule WHEN 'malformed' THEN cell END AS bad_value
FROM checked WHERE rule IS NOT NULL
UNION ALL
SELECT line_id, file_id, NULL, 'unreadable', NULL FROM offline_records WHERE NOT readable"""

PREVIEW_SALES_LOAD = f"""
WITH {ONLINE_RECORDS}, {OFFLINE_RECORDS},
records AS (
    SELECT 'online' AS feed, file_id, price, well_formed,
        (order_date BETWEEN '2024-12-15 00:00:00+07' AND '2025-03-25 00:00:00+07') IS TRUE
            AS inside,
        order_date IS NULL AND json_type(e, 'order_date') <> 'NULL' AS undatable
    FROM online_records
    UNION ALL
    SELECT 'online', file_id, NULL, false, NULL, true FROM arrays WHERE elements IS NULL
    UNION ALL
    SELECT 'offline', file_id, price, well_formed,
        (transaction_date BETWEEN '2024-12-15' AND '2025-03-25') IS TRUE,
        NOT readable
            OR transaction_date IS NULL AND cells[list_position(names, 'transaction_date')] <> ''
    FROM offline_records
)
SELECT feed, file_id,
    CASE WHEN bool_or(offends) THEN 'rejected' WHEN bool_or(inside) THEN 'accepted'
        ELSE 'out_of_window' END AS verdict,
    count(*) FILTER (offends) AS offences, count(*) FILTER (inside) AS records_inside,
    count(*) FILTER (NOT inside) AS records_outside,
    coalesce(sum(price) FILTER (inside), 0)::decimal(28, 2) AS revenue_inside,
    coalesce(sum(price) FILTER (NOT inside), 0)::decimal(28, 2) AS revenue_outside
FROM (SELECT *, undatable OR inside AND NOT well_formed AS offends FROM records)
GROUP BY feed, file_id"""

VALIDATE_CUSTOMER_SNAPSHOTS = f"""
WITH {EXPORT_RECORDS}
SELECT row_id, snapshot_at, field, 'null' AS rule, bad_value
FROM customer_snapshots
    UNPIVOT INCLUDE NULLS (bad_value FOR field IN (customer_id, name, email, registration_date))
WHERE bad_value IS NULL
UNION ALL
SELECT row_id, snapshot_at, 'registration_date', 'malformed', registration_date
FROM export_records WHERE registration_date IS NOT NULL AND registered_at IS NULL
UNION ALL
SELECT row_id, snapshot_at, 'customer_id', 'duplicate', customer_id
FROM customer_snapshots WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_at, customer_id ORDER BY row_id) > 1"""

RECONCILE_FEED_WITH_STORED = f"""
WITH {ONLINE_RECORDS},
sent AS (
    SELECT * FROM online_records WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC, record_no DESC) = 1
)
SELECT order_id,
    CASE WHEN s.order_id IS NULL THEN 'feed_only'
        WHEN f.order_id IS NULL THEN 'stored_only'
        WHEN f.customer_id = s.customer_id AND f.product_id = s.product_id
            AND f.quantity = s.quantity AND f.price = s.price AND f.order_date = s.order_date
            THEN 'equal'
        ELSE 'different' END AS status,
    f.price AS feed_price, s.price AS stored_price
FROM sent f FULL JOIN online_sales s USING (order_id)
WHERE '2024-12' IN (
    strftime(timezone('Asia/Jakarta', f.order_date), '%Y-%m'),
    strftime(timezone('Asia/Jakarta', s.order_date), '%Y-%m'))"""

CUSTOMER_SNAPSHOT_CHANGES = f"""
WITH {EXPORT_RECORDS},
listed AS (SELECT * FROM latest_export WHERE customer_id || name || email IS NOT NULL),
sides AS (
    SELECT customer_id, true AS exported, false AS closes FROM listed
    UNION ALL
    SELECT customer_id, false, EXISTS (
        SELECT 1 FROM listed l
        WHERE l.customer_id = h.customer_id AND (l.name <> h.name OR l.email <> h.email))
    FROM customer_history h WHERE valid_to IS NULL
)
SELECT customer_id,
    CASE WHEN bool_and(exported) THEN 'new' WHEN NOT bool_or(exported) THEN 'absent'
        WHEN bool_or(closes) THEN 'changed' ELSE 'unchanged' END AS status,
    count(*) FILTER (exported) AS export_rows, count(*) FILTER (NOT exported) AS open_rows,
    count(*) FILTER (closes) AS rows_to_close
FROM sides GROUP BY customer_id"""

CHECK_HISTORY_INTERVALS = """
WITH versions AS (
    SELECT 'customer' AS dimension, customer_id AS key_value, record_id,
        epoch_us(valid_from) AS valid_from, epoch_us(valid_to) AS valid_to
    FROM customer_history
    UNION ALL
    SELECT 'product', product_id, record_id, epoch_us(valid_from), epoch_us(valid_to)
    FROM product_history
),
spans AS (
    SELECT *, coalesce(valid_to, 9e18::bigint) AS ends,
        lead(coalesce(valid_from, -9e18::bigint)) OVER (
            PARTITION BY dimension, key_value ORDER BY valid_from NULLS FIRST, record_id
        ) AS next_begins
    FROM versions
)
SELECT * FROM (
    SELECT dimension, key_value, record_id, unnest([
        CASE WHEN valid_from IS NULL THEN 'no_start' END,
        CASE WHEN valid_to <= valid_from THEN 'inverted' END,
        CASE WHEN ends > next_begins THEN 'overlap' WHEN ends < next_begins THEN 'gap' END
    ]) AS problem
    FROM spans)
WHERE problem IS NOT NULL"""

CHECK_PRIMARY_KEYS = f"""
WITH {SALES}
SELECT *, count(*) AS row_count FROM (
    SELECT 'customers' AS target, customer_id AS key_value
    FROM customer_history WHERE valid_to IS NULL
    UNION ALL SELECT 'products', product_id FROM product_history WHERE valid_to IS NULL
    UNION ALL SELECT 'fact_sales', order_id FROM sales)
GROUP BY ALL HAVING count(*) > 1"""

CHECK_MART_KEY = f"""
WITH {SALES}, {CUSTOMERS}
SELECT order_date, product_id, count(*) AS mart_rows,
    if(order_date IS NULL, 'null_date', 'duplicate') AS problem
FROM (
    SELECT DISTINCT order_date, product_id, name, transaction_type, store_id
    FROM sales LEFT JOIN customers USING (customer_id))
GROUP BY order_date, product_id HAVING order_date IS NULL OR count(*) > 1"""

CHECK_ORPHAN_KEYS = f"""
WITH {SALES}
SELECT 'customer' AS dimension, customer_id AS key_value,
    if(customer_id IN (SELECT customer_id FROM customer_history), 'closed', 'unknown') AS reason,
    count(*) AS sale_count, sum(price)::decimal(28, 2) AS revenue
FROM sales
WHERE customer_id NOT IN (SELECT customer_id FROM customer_history WHERE valid_to IS NULL)
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id,
    if(product_id IN (SELECT product_id FROM product_history), 'closed', 'unknown'),
    count(*), sum(price)::decimal(28, 2)
FROM sales WHERE product_id NOT IN (SELECT product_id FROM product_history WHERE valid_to IS NULL)
GROUP BY product_id"""

MATCH_ORPHAN_KEYS = f"""
WITH orphans AS ({CHECK_ORPHAN_KEYS}),
known AS (
    SELECT 'customer' AS dimension, customer_id AS id FROM customer_history WHERE valid_to IS NULL
    UNION
    SELECT 'product', product_id FROM product_history WHERE valid_to IS NULL
)
SELECT dimension, key_value, min(id) AS suggested_id, sale_count, revenue
FROM orphans JOIN known USING (dimension)
WHERE translate(trim(key_value, ' '), {_A_TO_Z}) = translate(trim(id, ' '), {_A_TO_Z})
GROUP BY ALL HAVING count(*) = 1"""

CHECK_PRICES_AGAINST_CATALOG = f"""
WITH {SALES}
SELECT transaction_type, order_id, product_id, quantity, s.price, h.price AS list_price,
    (s.price - quantity * h.price::decimal(28, 2))::decimal(30, 2) AS difference
FROM dated s JOIN product_history h USING (product_id)
WHERE coalesce(valid_from <= sold_local, true) AND coalesce(sold_local < valid_to, true)
QUALIFY row_number() OVER (PARTITION BY transaction_type, order_id ORDER BY {NEWEST_FIRST}) = 1
    AND difference <> 0"""

PROFILE_SALES_COLUMNS = """
WITH cells AS (
    SELECT 'online_sales' AS table_name, * FROM (SELECT COLUMNS(*)::varchar FROM online_sales)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'offline_sales', * FROM (SELECT COLUMNS(*)::varchar FROM offline_sales)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'online_sales' AS table_name, column_name FROM (DESCRIBE online_sales)
    UNION ALL
    SELECT 'offline_sales', column_name FROM (DESCRIBE offline_sales)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::bigint AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::bigint AS null_count,
    count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM declared
    LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY ALL"""

LATE_ARRIVAL_PROFILE = f"""
WITH {SALES},
lags AS (
    SELECT transaction_type,
        (timezone('Asia/Jakarta', created_at)::date - order_date)::int AS lag_days,
        count(*) AS sale_count, sum(price)::decimal(28, 2) AS revenue
    FROM sales GROUP BY ALL
)
SELECT l.*,
    sum(o.sale_count) FILTER (o.lag_days <= l.lag_days)
        / sum(o.sale_count) FILTER (o.lag_days IS NOT NULL) AS share_loaded
FROM lags l JOIN lags o USING (transaction_type) GROUP BY ALL"""

DOUBLE_BOOKED_ORDERS = """
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, product_id, price,
    order_date
FROM online_sales WHERE order_date IS NOT NULL
WINDOW alike AS (
    PARTITION BY customer_id, product_id, quantity, price ORDER BY order_date, order_id)
QUALIFY epoch_us(order_date) - lag(epoch_us(order_date)) OVER alike <= 60000000"""

STORE_REPORTING_GAPS = """
SELECT store_id, transaction_date + 1 AS gap_start,
    lead(transaction_date) OVER (PARTITION BY store_id ORDER BY transaction_date) - 1 AS gap_end,
    (gap_end - transaction_date)::int AS missing_days
FROM (SELECT DISTINCT store_id, transaction_date FROM offline_sales)
QUALIFY missing_days >= 3"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {SALES},
addresses AS (
    SELECT DISTINCT customer_id, nullif(translate(trim(email, ' '), {_A_TO_Z}), '') AS address
    FROM customer_history
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM addresses a JOIN addresses b USING (address)
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM addresses
    UNION
    SELECT customer_id, other FROM reach JOIN links ON reached = one
)
SELECT reach.customer_id, min(reached) AS cluster_id, count(*) AS cluster_size,
    coalesce(sum(spend), 0)::decimal(28, 2) AS cluster_spend
FROM reach LEFT JOIN (
    SELECT customer_id AS reached, sum(price) AS spend FROM sales GROUP BY ALL) USING (reached)
GROUP BY ALL"""

# DuckDB's edit distance is byte-based, so check for a single code point edit explicitly.
DUPLICATE_SIGNUPS = f"""
WITH {CUSTOMERS},
signups AS (
    SELECT customer_id, translate(trim(name, ' '), {_A_TO_Z}) AS n,
        timezone('Asia/Jakarta', registration_date)::date AS registered_on
    FROM customers
),
shortened AS (
    SELECT *, [n[1:i] || n[i + 2:] FOR i IN range(length(n))] AS cuts FROM signups
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, registered_on,
    (a.n <> b.n)::int AS distance
FROM shortened a JOIN shortened b USING (registered_on)
WHERE a.customer_id < b.customer_id AND (
    a.n = b.n OR list_contains(a.cuts, b.n) OR list_contains(b.cuts, a.n)
    OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.cuts, b.cuts)]))"""
