"""DuckDB reference queries for the expected results of individual load steps."""

from tillhouse.plans.load_sql import WITH_DAILY_LOAD, WITH_FIRST_LOAD

STORE_UPSERT = f"""{WITH_DAILY_LOAD}
SELECT store_id, o.store_key AS stored_key, n.* EXCLUDE (store_id),
       CASE WHEN o.store_key IS NULL THEN 'inserted'
            WHEN (n.store_name, n.city, n.state, n.region, n.opened_date)
               = (o.store_name, o.city, o.state, o.region, o.opened_date) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM stores n LEFT JOIN old_stores o USING (store_id)"""

PRODUCT_UPSERT = f"""{WITH_DAILY_LOAD}
SELECT product_id, o.product_key AS stored_key, n.* EXCLUDE (product_id),
       CASE WHEN o.product_key IS NULL THEN 'inserted'
            WHEN (n.product_name, n.category, n.brand, n.unit_cost, n.current_price)
               = (o.product_name, o.category, o.brand, o.unit_cost, o.current_price) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM products n LEFT JOIN old_products o USING (product_id)"""

HISTORY_BUILD = f"{WITH_FIRST_LOAD} SELECT * EXCLUDE (stored_key) FROM history"

HISTORY_MERGE = f"{WITH_DAILY_LOAD} SELECT * FROM history"

FACT_BUILD = f"{WITH_FIRST_LOAD} SELECT * EXCLUDE (file_name, line_no) FROM facts"

FACT_APPEND = f"{WITH_DAILY_LOAD} SELECT * EXCLUDE (file_name, line_no) FROM facts"

REJECTIONS_APPEND = f"""{WITH_DAILY_LOAD}
SELECT file_name, line_no, nullif(transaction_id, '') AS transaction_id, reason
FROM judged WHERE reason IS NOT NULL"""

DATES_EXTEND = f"""{WITH_DAILY_LOAD}
SELECT date_key, full_date, day(full_date)::INTEGER AS day, month(full_date)::INTEGER AS month,
       monthname(full_date) AS month_name, quarter(full_date)::INTEGER AS quarter,
       year(full_date)::INTEGER AS year, dayname(full_date) AS day_of_week
FROM new_dates"""
