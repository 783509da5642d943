"""DuckDB SQL for the reports on how dimension changes affect existing facts."""

from tillhouse.plans.load_sql import WITH_DAILY_LOAD
from tillhouse.reports.star_sql import total

FACTS_ON_OUTDATED_VERSION = f"""{WITH_DAILY_LOAD}
SELECT sales_key, own.customer_id, own.effective_start_date AS old_start, h.effective_start_date AS new_start,
       own.segment AS old_segment, h.segment AS new_segment, net_sales
FROM wh_sales JOIN wh_dates USING (date_key) JOIN wh_customers own USING (customer_key)
JOIN history h ON h.customer_id = own.customer_id AND full_date BETWEEN h.effective_start_date AND h.effective_end_date
QUALIFY new_start = max(h.effective_start_date) OVER (PARTITION BY sales_key)
    AND h.stored_key IS DISTINCT FROM customer_key"""

MARGIN_AT_NEW_COST = f"""{WITH_DAILY_LOAD}
SELECT product_id, unit_cost AS old_cost, cost AS new_cost, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       {total("gross_margin")} AS booked_margin, {total("net_sales - quantity * cost")} AS restated_margin
FROM wh_products JOIN new_products USING (product_id) LEFT JOIN wh_sales USING (product_key)
WHERE cost <> unit_cost GROUP BY product_id, unit_cost, cost"""
