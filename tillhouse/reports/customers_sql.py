"""DuckDB reference queries for the customer reports."""

from string import ascii_lowercase, ascii_uppercase

from tillhouse.plans.load_sql import ATTRIBUTES, WITH_FIRST_LOAD
from tillhouse.reports.star_sql import total

_FACTS = (
    "wh_sales JOIN wh_dates USING (date_key) JOIN wh_customers USING (customer_key)"
)

CHANGE_LOG = f"""{WITH_FIRST_LOAD}
SELECT customer_id, effective_start_date AS change_date, attribute,
       lag(new_value) OVER (PARTITION BY customer_id, attribute ORDER BY effective_start_date) AS old_value, new_value
FROM history UNPIVOT (new_value FOR attribute IN ({ATTRIBUTES}))
QUALIFY old_value <> new_value"""

CURRENT_CUSTOMERS = f"""
SELECT customer_id, customer_key, {ATTRIBUTES}, effective_start_date,
       count(*) OVER (PARTITION BY customer_id) AS versions,
       min(effective_start_date) OVER (PARTITION BY customer_id) AS first_seen
FROM wh_customers
QUALIFY is_current
    AND row_number() OVER (PARTITION BY customer_id, is_current ORDER BY effective_start_date DESC) = 1"""

TIER_MIGRATION = """
SELECT month_start, from_tier, to_tier, count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM (
    SELECT customer_id, date_trunc('month', effective_start_date)::DATE AS month_start, loyalty_tier AS to_tier,
           lag(loyalty_tier) OVER (PARTITION BY customer_id ORDER BY effective_start_date) AS from_tier
    FROM wh_customers
) WHERE from_tier <> to_tier GROUP BY ALL"""

BASE_BY_MONTH = """
SELECT as_of, segment, loyalty_tier, count(*) AS customers
FROM (
    SELECT * FROM (SELECT max(full_date) AS as_of FROM wh_dates GROUP BY date_trunc('month', full_date))
    JOIN wh_customers ON as_of BETWEEN effective_start_date AND effective_end_date
    QUALIFY row_number() OVER (PARTITION BY as_of, customer_id ORDER BY effective_start_date DESC) = 1
) GROUP BY ALL"""


def _quintile_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


VALUE_SCORES = f"""
SELECT *, {_quintile_score_sql("recency_days DESC")} AS recency_score, {_quintile_score_sql("buying_days")} AS frequency_score,
       {_quintile_score_sql("net_sales")} AS spend_score
FROM (
    SELECT customer_id, ((SELECT max(full_date) FROM wh_dates) - max(full_date))::INTEGER AS recency_days,
           count(DISTINCT full_date) AS buying_days, {total("net_sales")} AS net_sales
    FROM {_FACTS} GROUP BY customer_id
)"""

COHORT_RETENTION = f"""
WITH facts AS (
    SELECT customer_id, full_date, net_sales,
           date_trunc('month', min(full_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {_FACTS}
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM facts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customers, {total("net_sales")} AS net_sales, customers / size AS retention
FROM facts JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, size"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE people AS (
    SELECT DISTINCT customer_id, translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS address
    FROM (SELECT customer_id, email FROM wh_customers UNION ALL SELECT customer_id, email FROM raw_customers)
    WHERE customer_id <> ''
),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM people a JOIN people b USING (address)
    WHERE address <> '' AND address NOT LIKE '%.invalid'
),
reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM people
    UNION SELECT customer_id, b FROM reachable JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reachable GROUP BY ALL"""
