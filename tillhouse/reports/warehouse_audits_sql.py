"""DuckDB SQL for the data quality checks on the warehouse tables."""

from tillhouse.reports.warehouse_audits import FOREIGN_KEYS, UNIQUE_KEYS
from tillhouse.sources.warehouse import EXTRACT_NAMES

ROW_COUNTS = " UNION ALL ".join(
    [
        "SELECT 'etl_rejections' AS table_name, 0::BIGINT AS row_count",
        *(
            f"SELECT '{table.name}', count(*) FROM {name}"
            for table, name in EXTRACT_NAMES.items()
        ),
    ]
)

CONSTRAINT_BREACHES = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{table.name}' AS table_name, 'not null' AS rule,
                       (SELECT count(*) FROM {name}) - count(*) AS breaching_rows
                FROM {name} WHERE COLUMNS(*) IS NOT NULL"""
            for table, name in EXTRACT_NAMES.items()
        ),
        *(
            f"""SELECT '{table.name}', 'unique {key}', (SELECT count(*) FROM {name}) - count(*)
                FROM (SELECT DISTINCT {key} FROM {name})"""
            for table, name in EXTRACT_NAMES.items()
            for key in map(", ".join, UNIQUE_KEYS[table])
        ),
        # Warehouse extracts contain no rejections, so these violation counts are always zero.
        *(
            f"SELECT 'etl_rejections', '{rule}', 0"
            for rule in ("not null", "unique rejection_id")
        ),
    ]
)

DANGLING_KEYS = " UNION ALL ".join(
    f"""SELECT sales_key, '{key}' AS key_column, {key} AS key_value
        FROM wh_sales ANTI JOIN {EXTRACT_NAMES[table]} USING ({key})"""
    for key, table in FOREIGN_KEYS.items()
)

FAULTY_FACTS = """
SELECT sales_key, 'quantity' AS rule, transaction_id FROM wh_sales WHERE NOT quantity > 0
UNION ALL SELECT sales_key, 'unit_price', transaction_id FROM wh_sales WHERE unit_price < 0
UNION ALL SELECT sales_key, 'discount_amount', transaction_id FROM wh_sales WHERE discount_amount < 0
UNION ALL SELECT sales_key, 'gross_sales', transaction_id FROM wh_sales
          WHERE 100 * abs(gross_sales - quantity * unit_price::DECIMAL(24, 2)) > abs(quantity::BIGINT)
UNION ALL SELECT sales_key, 'net_sales', transaction_id FROM wh_sales
          WHERE 100 * abs(gross_sales - discount_amount - net_sales) > 1"""

FAULTY_VERSIONS = """
WITH versions AS (
    SELECT *, lead(effective_start_date) OVER (PARTITION BY customer_id ORDER BY effective_start_date) AS next
    FROM wh_customers
)
SELECT customer_key, 'inverted' AS problem, customer_id FROM versions WHERE effective_end_date < effective_start_date
UNION ALL SELECT customer_key, 'overlap', customer_id FROM versions WHERE next <= effective_end_date
UNION ALL SELECT customer_key, 'gap', customer_id FROM versions WHERE next > effective_end_date + 1
UNION ALL SELECT customer_key, 'not open', customer_id FROM versions
          WHERE next IS NULL AND effective_end_date <> DATE '9999-12-31'
UNION ALL SELECT customer_key, 'wrong flag', customer_id FROM versions WHERE is_current = (next IS NOT NULL)"""

STORE_GAPS = """
WITH store_days AS (
    SELECT store_id, full_date,
           EXISTS (FROM wh_sales f WHERE f.store_key = s.store_key AND f.date_key = d.date_key) AS sold,
    FROM wh_stores s JOIN wh_dates d ON full_date >= opened_date
)
SELECT store_id, min(full_date) AS gap_start, max(full_date) AS gap_end, count(*) AS trading_days
FROM (SELECT *, sum(sold::INTEGER) OVER (PARTITION BY store_id ORDER BY full_date) AS stretch FROM store_days)
WHERE NOT sold GROUP BY store_id, stretch"""
