"""DuckDB reference queries for each stream's output after all input is processed, regardless of batching."""

from tillhouse.plans.load_sql import WITH_FIRST_LOAD
from tillhouse.rehearsals import steps_sql
from tillhouse.reports.star_sql import SALES_TOTALS

SALES_INGEST = steps_sql.FACT_APPEND

SALES_WITH_LIVE_CUSTOMERS = steps_sql.FACT_BUILD

CUSTOMER_HISTORY = steps_sql.HISTORY_BUILD

PRODUCT_UPSERT = f"SELECT * EXCLUDE (outcome) FROM ({steps_sql.PRODUCT_UPSERT})"

SALES_TRENDS = f"""{WITH_FIRST_LOAD}
SELECT full_date, region, {SALES_TOTALS}
FROM facts JOIN dates USING (date_key) JOIN stores USING (store_id) GROUP BY full_date, region"""

REJECT_MONITOR = f"""{WITH_FIRST_LOAD},
top_reasons AS (
    SELECT file_name, reason AS top_reason FROM judged WHERE reason IS NOT NULL GROUP BY file_name, reason
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, reason) = 1
)
SELECT file_name, count(*) AS rows_read, count(reason) AS rows_rejected,
       count(reason) / count(*) AS reject_rate, top_reason
FROM judged LEFT JOIN top_reasons USING (file_name) GROUP BY file_name, top_reason"""
