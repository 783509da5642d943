"""DuckDB SQL for the exact results that the approximate reports estimate."""

HEAVY_SELLERS = """
SELECT product_id, product_name, count(*) AS transactions
FROM wh_sales JOIN wh_products USING (product_key)
GROUP BY product_id, product_name QUALIFY count(*) >= 0.005 * sum(count(*)) OVER ()"""

_DATED_PURCHASES = (
    "wh_sales JOIN wh_dates USING (date_key) JOIN wh_customers USING (customer_key)"
)

EXACT_SEGMENT_BUYERS = f"""
SELECT coalesce(period, 'all') AS period, segment, loyalty_tier, count(DISTINCT customer_id) AS customers
FROM (SELECT *, strftime(full_date, '%Y-%m') AS period FROM {_DATED_PURCHASES})
GROUP BY segment, loyalty_tier, ROLLUP (period)"""

EXACT_ROLLING_BUYERS = f"""
WITH purchases AS (
    SELECT full_date AS sold, region, customer_id FROM {_DATED_PURCHASES} JOIN wh_stores USING (store_key)
)
SELECT full_date, region, count(DISTINCT customer_id) AS active_customers
FROM wh_dates JOIN purchases ON sold BETWEEN full_date - 27 AND full_date GROUP BY full_date, region"""

SALE_VALUES_BY_TIER = """
SELECT loyalty_tier, list(net_sales) FROM wh_sales JOIN wh_customers USING (customer_key) GROUP BY loyalty_tier"""
