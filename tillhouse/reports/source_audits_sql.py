"""DuckDB SQL for the data quality checks on a drop."""

from tillhouse.plans.load_sql import parse_date_sql
from tillhouse.reports.source_audits import COLUMN_WIDTHS
from tillhouse.schema import SOURCE_FIELDS

DUPLICATE_KEYS = f"""
SELECT rule, key_value, count(*) AS copies
FROM (
    SELECT 'store_id' AS rule, store_id AS key_value FROM raw_stores
    UNION ALL SELECT 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'transaction_id', transaction_id FROM raw_sales
    UNION ALL SELECT 'transaction_id', transaction_id FROM wh_sales
    UNION ALL SELECT 'customer_date', nullif(customer_id, '') || '|' || ({parse_date_sql("effective_date")})::VARCHAR
              FROM raw_customers
) WHERE key_value <> '' GROUP BY ALL HAVING copies > 1"""

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT 'raw_{kind}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
           count(*) FILTER ({name} IS NULL) AS null_rows, count(*) FILTER ({name} = '') AS empty_rows,
           count(*) FILTER (regexp_full_match({name}, ' +')) AS blank_rows
    FROM raw_{kind}""" for kind, fields in SOURCE_FIELDS.items() for name in fields)

_FILE_NAMES = {
    "stores": "'stores.csv'",
    "products": "'products.csv'",
    "customers": "file_name",
    "sales": "file_name",
}

OVERLONG_VALUES = " UNION ALL ".join(
    f"""
    SELECT 'raw_{kind}' AS table_name, {_FILE_NAMES[kind]} AS file_name, line_no, '{name}' AS column_name,
           length({name})::INTEGER AS text_length, {COLUMN_WIDTHS[name]} AS max_length
    FROM raw_{kind} WHERE text_length > max_length"""
    for kind, fields in SOURCE_FIELDS.items()
    for name in fields
    if name in COLUMN_WIDTHS
)
