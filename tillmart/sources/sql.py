"""DuckDB SQL for the inputs: shared CTEs and the expected output of the feed readers.

The `sql` modules are reference implementations that favour simplicity over scalability. Tests
compare the results of the Spark jobs against them.
"""

SALES = """
sales AS (
    SELECT 'ONLINE' AS transaction_type, order_id, 'ONLINE STORE' AS store_id, customer_id,
        product_id, quantity, price, created_at, o.order_date AS sold_at,
        timezone('Asia/Jakarta', o.order_date) AS sold_local, sold_local::date AS order_date
    FROM online_sales o
    UNION ALL
    SELECT 'OFFLINE', transaction_id, store_id, customer_id, product_id, quantity, price,
        created_at, timezone('Asia/Jakarta', transaction_date::timestamp),
        transaction_date::timestamp, transaction_date
    FROM offline_sales
),
dated AS (
    SELECT *, date_trunc('month', order_date)::date AS month_start
    FROM sales WHERE order_date IS NOT NULL
)"""

NEWEST_FIRST = "valid_from DESC NULLS LAST, record_id DESC"

CUSTOMERS = f"""
customers AS (
    SELECT * FROM customer_history WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_FIRST}) = 1
)"""

PRODUCTS = f"""
products AS (
    SELECT * FROM product_history WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) = 1
)"""

_TIME = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_AMOUNT = r"-?\d+(\.\d\d?0*)?"

ONLINE_NAMES = (
    "['order_id', 'customer_id', 'product_id', 'quantity', 'price', 'order_date']"
)

ONLINE_RECORDS = rf"""
arrays AS (
    SELECT file_id, received_at,
        CASE WHEN try(json_type(body)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
    FROM online_files
),
elements AS (
    SELECT file_id, received_at, generate_subscripts(elements, 1)::int AS record_no,
        unnest(elements) AS e
    FROM arrays
),
online_records AS (
    SELECT *, coalesce(json_keys(e), []) AS names,
        CASE json_type(e, 'order_id') WHEN 'VARCHAR' THEN e ->> 'order_id' END AS order_id,
        CASE json_type(e, 'customer_id') WHEN 'VARCHAR' THEN e ->> 'customer_id' END AS customer_id,
        CASE json_type(e, 'product_id') WHEN 'VARCHAR' THEN e ->> 'product_id' END AS product_id,
        CASE WHEN regexp_full_match(json_extract(e, 'quantity'), '-?\d+')
            THEN try_cast(e ->> 'quantity' AS int) END AS quantity,
        CASE WHEN regexp_full_match(json_extract(e, 'price'), '{_AMOUNT}')
            THEN try_cast(e ->> 'price' AS decimal(18, 2)) END AS price,
        CASE WHEN regexp_full_match(e ->> 'order_date', '{_TIME} [+-]\d\d\d\d')
            THEN try_strptime(e ->> 'order_date', '%Y-%m-%d %H:%M:%S %z') END AS order_date,
        len(names) = 6 AND order_id IS NOT NULL AND customer_id IS NOT NULL
            AND product_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
            AND order_date IS NOT NULL AS well_formed
    FROM elements
)"""

OFFLINE_NAMES = """['store_id', 'transaction_id', 'customer_id', 'product_id', 'quantity',
    'price', 'transaction_date']"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def _csv_fields(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_FIELD}(,{_FIELD})*') THEN [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({text} || ',', '{_FIELD},', 1)] END"""


def _cell(name: str) -> str:
    return f"nullif(cells[list_position(names, '{name}')], '')"


OFFLINE_RECORDS = rf"""
lines AS (
    SELECT DISTINCT line_id, file_id, received_at,
        regexp_replace(header_text, '\r$', '') AS head,
        regexp_replace(line_text, '\r$', '') AS line,
        {_csv_fields("head")} AS names, {_csv_fields("line")} AS fields,
        CASE WHEN len(names) = len(fields) THEN fields END AS cells
    FROM offline_lines
),
offline_records AS (
    SELECT *, cells IS NOT NULL AS readable,
        {_cell("store_id")} AS store_id, {_cell("transaction_id")} AS transaction_id,
        {_cell("customer_id")} AS customer_id, {_cell("product_id")} AS product_id,
        CASE WHEN regexp_full_match({_cell("quantity")}, ' *-?\d+ *')
            THEN try_cast({_cell("quantity")} AS int) END AS quantity,
        CASE WHEN regexp_full_match({_cell("price")}, ' *{_AMOUNT} *')
            THEN try_cast({_cell("price")} AS decimal(18, 2)) END AS price,
        CASE WHEN regexp_full_match({_cell("transaction_date")}, ' *\d\d\d\d-\d\d-\d\d *')
            THEN try_cast({_cell("transaction_date")} AS date) END AS transaction_date,
        coalesce(len(names) = 7, false) AND store_id IS NOT NULL AND transaction_id IS NOT NULL
            AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
            AND price IS NOT NULL AND transaction_date IS NOT NULL AS well_formed
    FROM lines WHERE line <> ''
)"""

EXPORT_RECORDS = f"""
export_records AS (
    SELECT *,
        CASE WHEN regexp_full_match(registration_date, '{_TIME}')
            THEN timezone('Asia/Jakarta', try_cast(registration_date AS timestamp))
        END AS registered_at,
        customer_id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL
            AND registered_at IS NOT NULL AS well_formed
    FROM customer_snapshots
),
latest_export AS (
    SELECT * FROM export_records
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM customer_snapshots)
)"""

READ_ONLINE_JSON = f"""
WITH {ONLINE_RECORDS}
SELECT file_id, record_no, order_id, customer_id, product_id, quantity, price, order_date,
    well_formed
FROM online_records"""

READ_OFFLINE_CSV = f"""
WITH {OFFLINE_RECORDS}
SELECT line_id, file_id, readable, store_id, transaction_id, customer_id, product_id, quantity,
    price, transaction_date
FROM offline_records"""
