"""DuckDB queries that compute the ground truth for evaluating the customer models."""

PURCHASES_BY_CATEGORY = """
SELECT customer_id, category, count(*) AS purchases
FROM wh_sales JOIN wh_customers USING (customer_key) JOIN wh_products USING (product_key)
GROUP BY customer_id, category"""

LAPSED_CUSTOMERS = """
WITH purchases AS (
    SELECT customer_id, (SELECT max(full_date) FROM wh_dates) - full_date AS age
    FROM wh_sales JOIN wh_dates USING (date_key) JOIN wh_customers USING (customer_key)
)
SELECT customer_id, min(age) >= 56 AS lapsed FROM purchases GROUP BY customer_id HAVING max(age) >= 56"""
