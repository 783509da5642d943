"""DuckDB SQL for the sales trend reports by date and region."""

from tillhouse.reports.star_sql import SALES_TOTALS, share, total

_FACTS = "wh_sales JOIN wh_dates USING (date_key) JOIN wh_stores USING (store_key)"

SALES_TRENDS = f"SELECT full_date, region, {SALES_TOTALS} FROM {_FACTS} GROUP BY ALL ORDER BY full_date, region"

DAILY_NET_AND_MARGIN = f"""
SELECT full_date, {total("net_sales")} AS net_sales, {total("gross_margin")} AS gross_margin,
       {share("sum(gross_margin)", "sum(net_sales)")} AS margin_rate
FROM {_FACTS} GROUP BY full_date"""

REGION_UNITS = f"""
SELECT region, count(DISTINCT store_key) AS stores, sum(quantity)::BIGINT AS units_sold,
       {share("sum(quantity)", "sum(sum(quantity)) OVER ()")} AS unit_share
FROM {_FACTS} GROUP BY region"""

TOTAL_CARDS = f"""
SELECT count(*) AS transactions, {total("net_sales")} AS net_sales, {total("gross_margin")} AS gross_margin
FROM {_FACTS}"""

REGION_CONTRIBUTIONS = f"""
SELECT full_date, region, net_sales,
       {share("net_sales", "sum(net_sales) OVER (PARTITION BY full_date)")} AS day_share,
       (rank() OVER (PARTITION BY full_date ORDER BY net_sales DESC))::INTEGER AS day_rank
FROM ({SALES_TRENDS})"""

_BOTH_HAVE_VARIANCE = (
    "count(DISTINCT net_sales) > 1 AND count(DISTINCT gross_margin) > 1"
)

MARGIN_AGAINST_REVENUE = f"""
SELECT region, count(*) AS days,
       CASE WHEN {_BOTH_HAVE_VARIANCE} THEN corr(gross_margin, net_sales) END AS correlation,
       CASE WHEN {_BOTH_HAVE_VARIANCE} THEN regr_slope(gross_margin, net_sales) END AS margin_per_net
FROM ({SALES_TRENDS}) GROUP BY region"""

REGION_REVIEW = f"""
WITH aged AS (SELECT *, (SELECT max(full_date) FROM wh_dates) - full_date AS age FROM {_FACTS})
SELECT region, {total("if(age < 28, net_sales, 0)")} AS net_recent,
       {total("if(age < 28, 0, net_sales)")} AS net_earlier,
       CASE WHEN net_earlier > 0 THEN {share("net_recent - net_earlier", "net_earlier")} END AS growth,
       {share("sum(if(age < 28, gross_margin, 0))", "net_recent")} AS margin_rate_recent,
       net_recent < net_earlier AS needs_review
FROM aged WHERE age < 56 GROUP BY region"""

CALENDAR_DRILLDOWN = f"""
SELECT year, quarter, month, count(DISTINCT full_date) AS trading_days, {SALES_TOTALS}
FROM wh_sales JOIN wh_dates USING (date_key) GROUP BY year, ROLLUP (quarter, month)"""
