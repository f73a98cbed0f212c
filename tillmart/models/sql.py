"""DuckDB reference query for price elasticity, the only model with a closed-form solution."""

from tillmart.sources.sql import PRODUCTS, SALES

PRICE_ELASTICITY = f"""
WITH {SALES}, {PRODUCTS},
centred AS (
    SELECT product_id,
        ln(price / quantity) - avg(ln(price / quantity)) OVER (PARTITION BY product_id) AS x,
        ln(quantity) - avg(ln(quantity)) OVER (PARTITION BY product_id) AS y
    FROM sales WHERE quantity > 0 AND price > 0
)
SELECT category, count(*) AS sale_count, count(DISTINCT product_id) AS product_count,
    CASE WHEN sum(x * x) >= 0.000001 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred LEFT JOIN products USING (product_id) GROUP BY category"""
