"""DuckDB reference queries for the expected results of staging and store upload ingestion."""

from tillhouse.plans.load_sql import VALIDATED_SALES, STAGED_SALES, stored_tables
from tillhouse.reports.star_sql import total
from tillhouse.sources.uploads_sql import PARSED_UPLOADS_CTES

STAGING_REFRESH = (
    f"WITH {STAGED_SALES} SELECT * EXCLUDE (file_name, line_no) FROM staged"
)

STAGING_OVERWRITE = f"""WITH {STAGED_SALES}, archived AS (SELECT file_name FROM wh_ledger)
SELECT 'DimProduct_stage' AS table_name, count(*) AS rows_after_first, count(*) AS rows_after_second
FROM raw_products
UNION ALL SELECT 'DimStore_stage', count(*), count(*) FROM raw_stores
UNION ALL SELECT 'DimCustomer_snapshot_stage', count(*), count(*) FILTER (file_name NOT IN (FROM archived))
          FROM raw_customers
UNION ALL SELECT 'FactSales_stage', count(*), count(*) FILTER (file_name NOT IN (FROM archived)) FROM staged"""

UPLOAD_INGEST = f"""WITH {stored_tables(True)}, {PARSED_UPLOADS_CTES},
chosen AS (
    SELECT string_split(file_path, '/')[-1] AS file_name, min(file_path) AS file_path
    FROM store_uploads
    WHERE file_name GLOB 'sales_*.csv' AND file_name NOT IN (SELECT l.file_name FROM wh_ledger l)
    GROUP BY file_name
),
sales AS (SELECT * RENAME (record_no AS line_no) FROM uploaded JOIN chosen USING (file_path)),
stores AS (FROM wh_stores), products AS (FROM wh_products), history AS (FROM wh_customers),
{VALIDATED_SALES}
SELECT chosen.file_name, chosen.file_path, count(net_sales) AS rows_loaded, count(reason) AS rows_rejected,
       count(judged.line_no) - count(net_sales) - count(reason) AS rows_ignored, {total("net_sales")} AS net_sales
FROM chosen LEFT JOIN judged USING (file_name) LEFT JOIN facts USING (file_name, line_no)
GROUP BY chosen.file_name, chosen.file_path"""

PENDING_TRANSACTIONS = """
SELECT transaction_id, count(*) AS pending_rows, transaction_id IN (SELECT transaction_id FROM wh_sales) AS is_stored
FROM raw_sales ANTI JOIN wh_ledger USING (file_name) WHERE transaction_id <> '' GROUP BY transaction_id"""
