"""DuckDB SQL for the customer segment and loyalty tier reports."""

from tillhouse.reports.customers_sql import CURRENT_CUSTOMERS
from tillhouse.reports.star_sql import MEAN_SALE, share, total

_FACTS = "wh_sales JOIN wh_customers USING (customer_key)"

CUSTOMER_SEGMENTS = f"""
SELECT segment, loyalty_tier, count(DISTINCT customer_id) AS customers, {total("net_sales")} AS net_sales,
       avg(net_sales)::DOUBLE AS avg_transaction_value
FROM {_FACTS} GROUP BY segment, loyalty_tier ORDER BY net_sales DESC, segment, loyalty_tier"""

SEGMENT_RANKING = f"""
SELECT segment, net_sales, {share("net_sales", "sum(net_sales) OVER ()")} AS net_share,
       (rank() OVER (ORDER BY net_sales DESC))::INTEGER AS net_rank
FROM (SELECT segment, {total("net_sales")} AS net_sales FROM {_FACTS} GROUP BY segment)"""

TIER_CUSTOMERS = f"""
SELECT loyalty_tier, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
       ({MEAN_SALE})::DECIMAL(12, 2) AS avg_transaction_value
FROM {_FACTS} GROUP BY loyalty_tier"""

SEGMENT_ATTRIBUTION = f"""
WITH facts AS (
    SELECT wh_customers.segment AS sold, coalesce(latest.segment, wh_customers.segment) AS now, net_sales
    FROM {_FACTS} LEFT JOIN ({CURRENT_CUSTOMERS}) latest USING (customer_id)
)
SELECT segment,
       (SELECT {total("net_sales")} FROM facts WHERE sold = segment) AS net_as_sold,
       (SELECT {total("net_sales")} FROM facts WHERE now = segment) AS net_as_current,
       (SELECT {total("net_sales")} FROM facts WHERE now = segment AND sold <> now) AS net_moved_in,
       (SELECT {total("net_sales")} FROM facts WHERE sold = segment AND sold <> now) AS net_moved_out
FROM (SELECT sold AS segment FROM facts UNION SELECT now FROM facts)"""
