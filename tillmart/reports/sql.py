"""DuckDB reference queries that define the expected output of each report."""

from tillmart.sources.sql import NEWEST_FIRST, PRODUCTS, SALES

_REVENUE = "sum(price)::decimal(28, 2)"

_MONTHS = """
months AS (
    SELECT month_start, row_number() OVER (ORDER BY month_start DESC NULLS FIRST)::int AS rn_
    FROM (SELECT DISTINCT date_trunc('month', order_date)::date AS month_start FROM sales)
)"""

_STORE_DAYS = f"""
store_days AS (
    SELECT transaction_type, store_id, order_date, {_REVENUE} AS revenue FROM dated GROUP BY ALL
)"""

_CONTENTS = """
contents AS (
    SELECT DISTINCT
        dense_rank() OVER (ORDER BY store_id, customer_id, transaction_date) AS basket, product_id
    FROM offline_sales WHERE quantity > 0 AND transaction_date IS NOT NULL
)"""

_LISTED_SALES = f"""
listed AS (
    SELECT s.*, record_id AS product_record_id, product_name, category, h.price AS list_price
    FROM sales s LEFT JOIN product_history h ON s.product_id = h.product_id
        AND sold_local >= coalesce(valid_from, '-infinity')
        AND sold_local < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY transaction_type, order_id ORDER BY {NEWEST_FIRST}) = 1
)"""


def spend_tier(spend: str) -> str:
    return f"""CASE WHEN {spend} <= 500 THEN 'Low' WHEN {spend} <= 2000 THEN 'Medium'
        WHEN {spend} > 2000 THEN 'High' ELSE 'None' END"""


MONTHLY_REVENUE = f"""
WITH {SALES}
SELECT year(order_date)::int AS year_, month(order_date)::int AS month_, transaction_type,
    store_id, {_REVENUE} AS total_revenue
FROM sales GROUP BY ALL ORDER BY year_ NULLS LAST, month_"""

ACTIVE_MONTHS = f"""
WITH {SALES}, {_MONTHS}
SELECT year(month_start)::int AS year_, month(month_start)::int AS month_, rn_ FROM months"""

TOP_CATEGORIES_RECENT = f"""
WITH {SALES}, {PRODUCTS}, {_MONTHS}
SELECT category, count(DISTINCT order_id) AS total_order,
    row_number() OVER (ORDER BY total_order DESC, category NULLS LAST)::int AS rank_total_order
FROM dated JOIN months USING (month_start) LEFT JOIN products USING (product_id)
WHERE rn_ <= 3 GROUP BY category ORDER BY rank_total_order LIMIT 5"""

NEW_CUSTOMER_SPEND_TIERS = f"""
WITH {SALES}, {_MONTHS}
SELECT customer_id, {_REVENUE} AS total_purchase, {spend_tier("sum(price)")} AS purchase_category
FROM sales GROUP BY customer_id
HAVING date_trunc('month', min(order_date)) IN (SELECT month_start FROM months WHERE rn_ <= 6)"""

FIRST_SALE_PER_CUSTOMER = f"""
WITH {SALES}
SELECT customer_id, order_date, transaction_type, order_id, store_id, product_id, price FROM sales
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY order_date NULLS LAST, transaction_type, order_id) = 1"""

REVENUE_ROLLUP = f"""
WITH {SALES}
SELECT (4 - bit_count(grouping(year_, month_, transaction_type, store_id)))::int AS depth,
    year_, month_, transaction_type, store_id, count(*) AS sale_count,
    count(DISTINCT customer_id) AS customer_count, {_REVENUE} AS total_revenue
FROM (SELECT *, year(order_date)::int AS year_, month(order_date)::int AS month_ FROM sales)
GROUP BY ROLLUP (year_, month_, transaction_type, store_id) HAVING count(*) > 0"""

STORE_REVENUE_GROWTH = f"""
WITH {SALES},
monthly AS (
    SELECT transaction_type, store_id, month_start, {_REVENUE} AS revenue FROM dated GROUP BY ALL
)
SELECT this.*, m.revenue AS previous_month, y.revenue AS previous_year,
    CASE WHEN m.revenue > 0 THEN (this.revenue - m.revenue) / m.revenue END AS month_growth,
    CASE WHEN y.revenue > 0 THEN (this.revenue - y.revenue) / y.revenue END AS year_growth
FROM monthly this
LEFT JOIN monthly m ON m.transaction_type = this.transaction_type AND m.store_id = this.store_id
    AND m.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.transaction_type = this.transaction_type AND y.store_id = this.store_id
    AND y.month_start = this.month_start - INTERVAL 1 YEAR"""

ROLLING_STORE_REVENUE = f"""
WITH {SALES}, {_STORE_DAYS},
calendar AS (
    SELECT transaction_type, store_id,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::date AS today
    FROM store_days GROUP BY transaction_type, store_id
)
SELECT transaction_type, store_id, today AS order_date,
    sum(if(d.order_date = today, d.revenue, 0))::decimal(28, 2) AS revenue,
    sum(if(d.order_date > today - 7, d.revenue, 0))::decimal(28, 2) AS revenue_7d,
    sum(if(d.order_date > today - 28, d.revenue, 0))::decimal(28, 2) AS revenue_28d,
    sum(if(d.order_date >= date_trunc('month', today), d.revenue, 0))::decimal(28, 2) AS revenue_mtd
FROM calendar JOIN store_days d USING (transaction_type, store_id)
WHERE d.order_date <= today GROUP BY ALL"""

UNUSUAL_STORE_DAYS = f"""
WITH {SALES}, {_STORE_DAYS},
grouped AS (
    SELECT *, [transaction_type, store_id, strftime(order_date, '%Y %A')] AS peers FROM store_days
),
levels AS (SELECT *, quantile_disc(revenue, 0.5) OVER (PARTITION BY peers) AS usual FROM grouped)
SELECT * EXCLUDE (peers),
    quantile_disc(abs(revenue - usual), 0.5) OVER (PARTITION BY peers)::decimal(28, 2) AS spread
FROM levels
QUALIFY count(*) OVER (PARTITION BY peers) >= 8 AND spread > 0
    AND abs(revenue - usual) > 5 * spread"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {SALES}, {PRODUCTS}
SELECT month_start, category,
    row_number() OVER (
        PARTITION BY month_start, category ORDER BY revenue DESC, product_id)::int AS product_rank,
    product_id, revenue, units
FROM (
    SELECT month_start, product_id, {_REVENUE} AS revenue, sum(quantity)::bigint AS units
    FROM dated GROUP BY ALL
) LEFT JOIN products USING (product_id)
QUALIFY product_rank <= 3"""

PRODUCT_ABC_CLASSES = f"""
WITH {SALES}
SELECT *, row_number() OVER ranking AS product_rank,
    (sum(revenue) OVER ranking)::decimal(28, 2) AS cumulative_revenue,
    CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
        WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM (SELECT product_id, {_REVENUE} AS revenue FROM sales GROUP BY ALL HAVING revenue > 0)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)"""

UNSOLD_PRODUCTS = f"""
WITH {SALES}, {PRODUCTS}
SELECT p.product_id, product_name, category, max(order_date) AS last_sold,
    (DATE '2024-12-31' - max(order_date))::int AS idle_days
FROM products p
    LEFT JOIN dated s ON s.product_id = p.product_id AND quantity > 0 AND order_date <= '2024-12-31'
GROUP BY ALL HAVING last_sold IS NULL OR last_sold < '2024-10-03'"""

BASKET_PRODUCT_PAIRS = f"""
WITH {_CONTENTS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    count(*) / min(a.support) AS confidence,
    confidence / (min(b.support) / (SELECT max(basket) FROM contents)) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b HAVING count(*) >= 3"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_CONTENTS},
held AS (
    SELECT DISTINCT basket, []::varchar[] AS products FROM contents
    UNION ALL
    SELECT basket, list_append(products, product_id) FROM held JOIN contents USING (basket)
    WHERE len(products) = 0 OR product_id > products[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY products, product_id)
        >= greatest(5000, (SELECT max(basket) FROM contents))
)
SELECT products, len(products)::int AS set_size, count(*) AS baskets
FROM held WHERE len(products) > 0 GROUP BY products"""

COHORT_RETENTION = f"""
WITH {SALES},
members AS (
    SELECT customer_id, min(month_start) AS cohort_month,
        count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM dated GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::int AS month_offset,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, {_REVENUE} AS revenue
FROM dated JOIN members USING (customer_id) GROUP BY cohort_month, month_offset, cohort_size"""

BUYING_HABITS = f"""
habits AS (
    SELECT customer_id,
        ((SELECT max(order_date) FROM dated) - max(order_date))::int AS recency_days,
        count(DISTINCT order_date) AS purchase_days, {_REVENUE} AS spend
    FROM dated GROUP BY customer_id
)"""

CUSTOMER_RFM_SCORES = f"""
WITH {SALES}, {BUYING_HABITS}
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::int AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::int AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::int AS m_score
FROM habits"""

CHANNEL_OVERLAP = f"""
WITH {SALES}
SELECT month_start, channel_use, count(DISTINCT customer_id) AS customer_count,
    sum(if(transaction_type = 'ONLINE', price, 0))::decimal(28, 2) AS online_revenue,
    sum(if(transaction_type = 'OFFLINE', price, 0))::decimal(28, 2) AS offline_revenue
FROM (
    SELECT *, if(count(DISTINCT transaction_type) OVER (PARTITION BY month_start, customer_id) = 2,
        'both', lower(transaction_type) || '_only') AS channel_use
    FROM dated)
GROUP BY ALL"""

SPEND_TIER_MIGRATION = f"""
WITH {SALES},
spends AS (
    SELECT customer_id, date_trunc('quarter', order_date)::date AS quarter_start,
        sum(price) AS spend
    FROM dated GROUP BY ALL
),
earlier AS (
    SELECT customer_id, (quarter_start + INTERVAL 3 MONTH)::date AS quarter_start,
        spend AS spend_before
    FROM spends
)
SELECT quarter_start, {spend_tier("spend_before")} AS from_tier, {spend_tier("spend")} AS to_tier,
    count(*) AS customer_count,
    sum(coalesce(spend, 0) - coalesce(spend_before, 0))::decimal(30, 2) AS spend_change
FROM spends FULL JOIN earlier USING (customer_id, quarter_start)
WHERE quarter_start > (SELECT min(quarter_start) FROM spends)
    AND quarter_start <= (SELECT max(quarter_start) FROM spends)
GROUP BY ALL"""

FACT_SALES_AS_OF = f"""
WITH {SALES}, {_LISTED_SALES}
SELECT transaction_type, order_id, sold_at, price, record_id AS customer_record_id,
    name AS customer_name, product_record_id, product_name, category, list_price
FROM listed s LEFT JOIN customer_history h ON s.customer_id = h.customer_id
    AND sold_at >= coalesce(valid_from, '-infinity') AND sold_at < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY transaction_type, order_id ORDER BY {NEWEST_FIRST}) = 1"""

CATALOG_AT_MONTH_STARTS = f"""
SELECT moment::date AS month_start, product_id, record_id, product_name, category, price
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) m(moment)
JOIN product_history
    ON moment >= coalesce(valid_from, '-infinity') AND moment < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY moment, product_id ORDER BY {NEWEST_FIRST}) = 1"""

CUSTOMER_CHANGE_LOG = """
SELECT customer_id, record_id, valid_from AS changed_at, field,
    lag(new_value) OVER (
        PARTITION BY customer_id, field ORDER BY valid_from NULLS FIRST, record_id) AS old_value,
    new_value
FROM customer_history UNPIVOT (new_value FOR field IN (name, email))
QUALIFY old_value <> new_value"""

CATEGORY_RESTATEMENT = f"""
WITH {SALES}, {PRODUCTS}, {_LISTED_SALES}
SELECT year(order_date)::int AS year_, s.category AS category_then, p.category AS category_now,
    count(*) AS sale_count, sum(s.price)::decimal(28, 2) AS revenue
FROM listed s LEFT JOIN products p USING (product_id) WHERE order_date IS NOT NULL GROUP BY ALL"""

APPROX_FREQUENT_KEYS = f"""
WITH {SALES}
SELECT column_name, key_value, count(*) AS approx_sales
FROM sales UNPIVOT (key_value FOR column_name IN (customer_id, product_id, store_id))
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM sales)"""
