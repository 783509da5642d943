"""DuckDB SQL implementations of the demand models that have exact results."""

_SCALINGS = ", ".join(f"""
    fit_{step + 1} AS (
        SELECT * REPLACE (expected * factor AS expected) FROM (
            SELECT * EXCLUDE (factor), sum(transactions) OVER same / sum(expected) OVER same AS factor
            FROM fit_{step} WINDOW same AS (PARTITION BY {partition_key})
        )
    )""" for step, partition_key in enumerate(["store_id", "full_date"] * 10))

STORE_DAY_BASELINE = f"""
WITH fit_0 AS (
    SELECT store_id, full_date, count(*) AS transactions, 1::DOUBLE AS expected, 1::DOUBLE AS factor
    FROM wh_sales JOIN wh_dates USING (date_key) JOIN wh_stores USING (store_key) GROUP BY store_id, full_date
), {_SCALINGS}
SELECT * EXCLUDE (factor), transactions / expected AS lift FROM fit_20"""

PRICE_ELASTICITY = """
SELECT category, observations, if(can_fit, slope, NULL) AS elasticity, if(can_fit, height, NULL) AS intercept
FROM (
    SELECT category, count(*) AS observations, regr_slope(y, x) AS slope, regr_intercept(y, x) AS height,
           count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS can_fit
    FROM (
        SELECT category, ln((unit_price * 100)::DOUBLE / (current_price * 100)::DOUBLE) AS x, ln(quantity) AS y
        FROM wh_sales JOIN wh_products USING (product_key)
        WHERE quantity > 0 AND unit_price > 0 AND current_price > 0
    ) GROUP BY category
)"""

BOUGHT_TOGETHER = """
WITH RECURSIVE purchases AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_key, date_key) AS visit, product_id
    FROM wh_sales JOIN wh_customers USING (customer_key) JOIN wh_products USING (product_key)
    WHERE quantity > 0 AND customer_id <> 'CU000000000'
),
occurrences (product_ids, visit) AS (
    SELECT [product_id], visit FROM purchases
    UNION ALL
    SELECT list_append(product_ids, product_id), visit
    FROM occurrences JOIN purchases USING (visit) WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id)
        >= (SELECT greatest(3, max(visit) * 0.0001) FROM purchases)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS visits,
       count(*) / (SELECT max(visit) FROM purchases) AS support
FROM occurrences WHERE len(product_ids) > 1 GROUP BY product_ids"""

DAILY_UNITS = """
SELECT region, category, full_date, sum(quantity)::BIGINT AS units
FROM wh_sales JOIN wh_dates USING (date_key) JOIN wh_stores USING (store_key) JOIN wh_products USING (product_key)
GROUP BY region, category, full_date"""
