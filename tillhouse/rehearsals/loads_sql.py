"""DuckDB reference queries for the expected results of end-to-end loads."""

from tillhouse.plans.load_sql import (
    ATTRIBUTES,
    LOAD,
    INVALID_ROWS,
    WITH_DAILY_LOAD,
    WITH_FIRST_LOAD,
    stored_tables,
)
from tillhouse.reports.star_sql import MEAN_SALE, SALES_TOTALS, total
from tillhouse.reports.trends_sql import SALES_TRENDS

FIRST_LOAD = (
    f"{WITH_FIRST_LOAD} SELECT file_name, rows_loaded, rows_rejected FROM summary"
)

FIRST_LOAD_COUNTS = (
    f"{WITH_FIRST_LOAD} SELECT table_name, rows_after AS row_count FROM sizes"
)

DAILY_LOAD = f"{WITH_DAILY_LOAD} SELECT * FROM summary"

RERUN = f"""{WITH_DAILY_LOAD}
SELECT table_name, rows_after AS rows_after_first, rows_after AS rows_after_second, 0::BIGINT AS rows_changed
FROM sizes"""

RESTART_AFTER_STOP = f"""{WITH_DAILY_LOAD},
all_facts AS (SELECT net_sales FROM old_sales UNION ALL SELECT net_sales FROM facts)
SELECT table_name, rows_before AS rows_after_stop, rows_after AS rows_after_restart,
       CASE WHEN table_name = 'FactSales' THEN (SELECT {total("net_sales")} FROM all_facts) END AS net_after_restart
FROM sizes"""

_LATER_FILES = """
SELECT file_name FROM (SELECT file_name FROM raw_customers UNION SELECT file_name FROM drop_listing
                       WHERE file_name GLOB 'customers_*') WHERE file_name >= 'customers_2024_03_11'
UNION
SELECT file_name FROM (SELECT file_name FROM raw_sales UNION SELECT file_name FROM drop_listing
                       WHERE file_name GLOB 'sales_*') WHERE file_name >= 'sales_2024_03_11'"""

_WITH_FIRST_RUN = f"WITH {stored_tables(False, ledger=_LATER_FILES)}, {LOAD}"

_AFTER_FIRST_RUN = stored_tables(
    False,
    customers="FROM first_history",
    sales="FROM first_facts",
    ledger="FROM first_files",
)

BACKFILL_IN_TWO_RUNS = f"""WITH
first_history AS ({_WITH_FIRST_RUN} SELECT row_number() OVER () AS customer_key, * EXCLUDE (stored_key) FROM history),
first_facts AS ({_WITH_FIRST_RUN} FROM facts),
first_files AS ({_WITH_FIRST_RUN} FROM summary WHERE NOT skipped),
second_files AS (WITH {_AFTER_FIRST_RUN}, {LOAD} FROM summary WHERE NOT skipped)
SELECT file_name, 1 AS run_no, rows_loaded, rows_rejected FROM first_files
UNION ALL SELECT file_name, 2, rows_loaded, rows_rejected FROM second_files"""

STRICT_VALIDATION = f"""{WITH_DAILY_LOAD}, {INVALID_ROWS},
statements AS (
    SELECT customer_id, effective_start_date, [{ATTRIBUTES}] AS stated, file_name, line_no FROM snapshots
    UNION ALL SELECT customer_id, effective_start_date, [{ATTRIBUTES}], NULL, NULL FROM old_customers
)
SELECT * FROM unusable
UNION ALL
SELECT DISTINCT a.file_name, a.line_no, 'conflicting version'
FROM statements a JOIN statements b USING (customer_id, effective_start_date)
WHERE a.stated <> b.stated AND a.file_name IS NOT NULL"""

_TRENDS_AFTER_LOAD = f"""
SELECT full_date, region, {SALES_TOTALS}
FROM (
    SELECT date_key, store_id, quantity, net_sales, gross_margin FROM old_sales JOIN old_stores USING (store_key)
    UNION ALL SELECT date_key, store_id, quantity, net_sales, gross_margin FROM facts
) JOIN dates USING (date_key) JOIN stores USING (store_id)
GROUP BY full_date, region"""

EXPORTED_SALES_TRENDS = f"{WITH_DAILY_LOAD} {_TRENDS_AFTER_LOAD}"

EXPORTED_CUSTOMER_SEGMENTS = f"""{WITH_DAILY_LOAD}
SELECT segment, loyalty_tier, count(DISTINCT customer_id) AS customers, {total("net_sales")} AS net_sales,
       ({MEAN_SALE})::DECIMAL(24, 2) AS avg_transaction_value
FROM (
    SELECT customer_id, segment, loyalty_tier, net_sales FROM old_sales JOIN old_customers USING (customer_key)
    UNION ALL
    SELECT customer_id, segment, loyalty_tier, net_sales
    FROM facts JOIN history USING (customer_id) WHERE effective_start_date = customer_start
)
GROUP BY segment, loyalty_tier"""

EXPORTED_INVENTORY_ANALYSIS = f"""{WITH_DAILY_LOAD}
SELECT category, product_name, {SALES_TOTALS}
FROM (
    SELECT product_id, quantity, net_sales, gross_margin FROM old_sales JOIN old_products USING (product_key)
    UNION ALL SELECT product_id, quantity, net_sales, gross_margin FROM facts
) JOIN products USING (product_id)
GROUP BY category, product_name"""

TRENDS_RESTATEMENT = f"""{WITH_DAILY_LOAD}
SELECT full_date, region,
       CASE WHEN b.units_sold IS NULL THEN 'insert' WHEN a.units_sold IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       a.units_sold, a.net_sales, a.gross_margin, coalesce(a.net_sales, 0) - coalesce(b.net_sales, 0) AS net_change
FROM ({SALES_TRENDS}) b FULL JOIN ({_TRENDS_AFTER_LOAD}) a USING (full_date, region)
WHERE a.units_sold IS DISTINCT FROM b.units_sold OR a.net_sales <> b.net_sales OR a.gross_margin <> b.gross_margin"""
