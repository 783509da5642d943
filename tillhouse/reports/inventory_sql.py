"""DuckDB SQL for the product and category reports."""

from tillhouse.reports.star_sql import SALES_TOTALS, share, total

_FACTS = "wh_sales JOIN wh_products USING (product_key)"

PRODUCT_PERFORMANCE = f"""
SELECT category, product_name, {SALES_TOTALS}
FROM {_FACTS} GROUP BY category, product_name ORDER BY units_sold DESC, category, product_name"""

SLICER_TOTALS = f"""
SELECT region, category, {SALES_TOTALS}
FROM {_FACTS} JOIN wh_stores USING (store_key) GROUP BY CUBE (region, category) HAVING count(*) > 0"""

TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, product_name))::INTEGER AS position, product_name,
       sum(quantity)::BIGINT AS units_sold, {total("net_sales")} AS net_sales
FROM {_FACTS} GROUP BY product_name QUALIFY position <= 20"""

TOP_PRODUCTS_BY_CATEGORY = f"""
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY units_sold DESC, product_name))::INTEGER AS position,
       product_name, units_sold, {share("units_sold", "sum(units_sold) OVER (PARTITION BY category)")} AS unit_share
FROM ({PRODUCT_PERFORMANCE}) QUALIFY position <= 10"""

LOW_MARGIN_SELLERS = f"""
SELECT *, {share("gross_margin", "net_sales")} AS margin_rate
FROM ({PRODUCT_PERFORMANCE})
QUALIFY units_sold > avg(units_sold) OVER () AND net_sales > 0 AND sum(net_sales) OVER () > 0
    AND gross_margin * sum(net_sales) OVER () < net_sales * sum(gross_margin) OVER ()"""

CATEGORY_PRICING = f"""
SELECT category, count(DISTINCT product_key) AS products, {SALES_TOTALS},
       {share("sum(gross_margin)", "sum(net_sales)")} AS margin_rate,
       {share("sum(discount_amount)", "sum(gross_sales)")} AS discount_rate,
       count(*) FILTER (gross_margin < 0) AS loss_sales
FROM {_FACTS} GROUP BY category"""

STALLED_PRODUCTS = """
SELECT * FROM (
    SELECT product_id, category, max(full_date) AS last_sold,
           ((SELECT max(full_date) FROM wh_dates) - max(full_date))::INTEGER AS idle_days,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM wh_products
    LEFT JOIN (SELECT * FROM wh_sales JOIN wh_dates USING (date_key) WHERE quantity > 0) USING (product_key)
    GROUP BY product_id, category
) WHERE last_sold IS NULL OR idle_days >= 28"""
