"""DuckDB SQL for the ingestion reports on a drop's contents."""

from tillhouse.plans.load_sql import (
    STAGED_SALES,
    INVALID_ROWS,
    WITH_DAILY_LOAD,
    WITH_FIRST_LOAD,
    typed_sales,
)
from tillhouse.reports.star_sql import total
from tillhouse.schema import SALES_FIELDS
from tillhouse.sources.uploads_sql import PARSED_UPLOADS_CTES

PENDING_FILES = """
SELECT file_name, split_part(file_name, '_', 1) AS kind, row_number() OVER (ORDER BY kind, file_name) AS load_position,
       if(kind = 'sales', (SELECT count(*) FROM raw_sales r WHERE r.file_name = d.file_name),
                          (SELECT count(*) FROM raw_customers r WHERE r.file_name = d.file_name)) AS data_rows
FROM drop_listing d ANTI JOIN wh_ledger USING (file_name)
WHERE file_name GLOB 'customers_*.csv' OR file_name GLOB 'sales_*.csv'"""

SALES_VERDICTS = f"""{WITH_FIRST_LOAD}
SELECT file_name, line_no, nullif(transaction_id, '') AS transaction_id, reason FROM judged"""

ROWS_SET_ASIDE = f"{WITH_FIRST_LOAD}, {INVALID_ROWS} SELECT * FROM unusable"

STORED_KEYS = f"""
SELECT file_name, line_no, store_key, product_key, unit_cost, customer_key
FROM ({typed_sales("raw_sales")}) s
LEFT JOIN wh_stores USING (store_id)
LEFT JOIN wh_products USING (product_id)
LEFT JOIN wh_customers c ON c.customer_id = s.customer_id AND sold BETWEEN effective_start_date AND effective_end_date
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY effective_start_date DESC) = 1"""

IGNORED_DUPLICATES = f"""{WITH_DAILY_LOAD}
SELECT j.file_name, j.line_no, j.transaction_id,
       CASE WHEN k.file_name IS NULL THEN 'stored' WHEN k.file_name = j.file_name THEN 'same file'
            ELSE 'earlier file' END AS cause,
       k.file_name AS kept_file, k.line_no AS kept_line,
       {" OR ".join(f"j.{name} <> k.{name}" for name in SALES_FIELDS)} AS differs
FROM (SELECT * FROM judged ANTI JOIN kept USING (file_name, line_no) WHERE reason IS NULL) j
LEFT JOIN kept k ON k.transaction_id = j.transaction_id"""

REJECTIONS_BY_STORE = f"""{WITH_FIRST_LOAD}
SELECT store AS store_id, reason, count(*) AS rejected_rows, count(DISTINCT file_name) AS files,
       count(*) / store_rows AS store_share
FROM (SELECT *, coalesce(store_id, '') AS store, count(*) OVER (PARTITION BY store) AS store_rows FROM judged)
WHERE reason IS NOT NULL GROUP BY store, reason, store_rows"""

RECOVERABLE_REJECTS = f"""{WITH_FIRST_LOAD}
SELECT j.file_name, j.line_no, transaction_id, customer_id, sold AS sale_date, min(s.file_name[11:20]) AS known_from
FROM judged j JOIN snapshots s USING (customer_id)
WHERE reason IS NULL AND s.effective_start_date <= sold
GROUP BY j.file_name, j.line_no, transaction_id, customer_id, sold HAVING known_from > j.file_name[7:16]"""

LATE_SALES_PROFILE = f"""
WITH delays AS (
    SELECT store_id, (make_timestamp(epoch_us(arrived_at))::DATE - sold)::INTEGER AS delay
    FROM ({typed_sales("raw_sales")}) JOIN drop_listing USING (file_name)
    WHERE store_id <> '' AND sold IS NOT NULL
)
SELECT store_id, count(*) AS sale_rows, count(*) FILTER (delay > 1) AS late_rows,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM delays GROUP BY store_id"""

STAGING_AGAINST_WAREHOUSE = f"""{WITH_FIRST_LOAD}, {STAGED_SALES}
SELECT coalesce(reason, if(facts.net_sales IS NULL, 'repeat', 'loaded')) AS outcome, count(*) AS source_rows,
       coalesce(sum(copies), 0)::BIGINT AS staged_rows, {total("net")} AS staged_net,
       {total("facts.net_sales")} AS warehouse_net
FROM judged
LEFT JOIN facts USING (file_name, line_no)
LEFT JOIN (SELECT file_name, line_no, count(*) AS copies, sum(net_sales) AS net FROM staged GROUP BY ALL)
    USING (file_name, line_no)
GROUP BY outcome"""

UPLOADED_SALES = f"WITH {PARSED_UPLOADS_CTES} SELECT * FROM uploaded"

UPLOAD_LAYOUTS = f"""WITH {PARSED_UPLOADS_CTES}
SELECT file_path, header = {list(SALES_FIELDS)} AS standard_header,
       coalesce(array_to_string([name FOR name IN {list(SALES_FIELDS)} IF NOT list_contains(header, name)], ','), '')
           AS absent_columns,
       len([name FOR name IN header IF name NOT IN {SALES_FIELDS}])::INTEGER AS extra_columns,
       count(*) FILTER (record_no > 0) AS data_records,
       count(*) FILTER (len(fields) < len(header)) AS short_records,
       count(*) FILTER (len(fields) > len(header)) AS long_records
FROM headers LEFT JOIN records USING (file_path) GROUP BY file_path, header"""
