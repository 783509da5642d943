"""The rules of a load as DuckDB common table expressions, over an archived drop and an extract.

Modules named ``*_sql`` state in plain SQL what the module beside them computes, with no regard for
speed. The tests compare the two.
"""

from tillhouse.schema import SALES_FIELDS, TRACKED_ATTRIBUTES

ATTRIBUTES = ", ".join(TRACKED_ATTRIBUTES)


def parse_date_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')
                     AND {column} NOT LIKE '0000%' THEN try_cast({column} AS DATE) END"""


def parse_integer_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN try_cast({column} AS INTEGER) END"


def parse_amount_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN try_cast({column} AS DECIMAL(18, 6))::DECIMAL(28, 6) END"""


def cents(amount: str) -> str:
    return f"round({amount}, 2)::DECIMAL(24, 2)"


def typed_sales(rows: str) -> str:
    return f"""SELECT *, {parse_date_sql("sale_date")} AS sold, {parse_integer_sql("quantity")} AS units,
                      {parse_amount_sql("unit_price")} AS price, {parse_amount_sql("discount_amount")} AS discount
               FROM {rows}"""


def stored_tables(keep: bool, **replaced: str) -> str:
    """The warehouse before the load: the extract or empty tables, but for those ``replaced`` by a query."""
    names = ("stores", "products", "customers", "dates", "sales", "ledger")
    queries = {
        name: f"SELECT * FROM wh_{name} WHERE {keep}" for name in names
    } | replaced
    return ", ".join(f"old_{name} AS ({query})" for name, query in queries.items())


_DIMENSIONS = f"""
new_stores AS (
    SELECT store_id, coalesce(store_name, '') AS store_name, coalesce(city, '') AS city,
           coalesce(state, '') AS state, coalesce(region, '') AS region, {parse_date_sql("opened_date")} AS opened
    FROM raw_stores WHERE store_id <> '' AND opened IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY line_no DESC) = 1
),
stores AS (
    SELECT * EXCLUDE (store_key) FROM old_stores ANTI JOIN new_stores USING (store_id)
    UNION ALL SELECT * FROM new_stores
),
new_products AS (
    SELECT product_id, coalesce(product_name, '') AS product_name, coalesce(category, '') AS category,
           coalesce(brand, '') AS brand, {cents(parse_amount_sql("unit_cost"))} AS cost,
           {cents(parse_amount_sql("current_price"))} AS price
    FROM raw_products WHERE product_id <> '' AND cost IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1
),
products AS (
    SELECT * EXCLUDE (product_key) FROM old_products ANTI JOIN new_products USING (product_id)
    UNION ALL SELECT * FROM new_products
),
snapshots AS (
    SELECT customer_id, {", ".join(f"coalesce({name}, '') AS {name}" for name in TRACKED_ATTRIBUTES)},
           {parse_date_sql("effective_date")} AS effective_start_date, file_name, line_no
    FROM raw_customers ANTI JOIN old_ledger USING (file_name)
    WHERE customer_id <> '' AND effective_start_date IS NOT NULL
),
entries AS (
    SELECT * RENAME (customer_key AS stored_key) FROM old_customers
    UNION ALL BY NAME
    SELECT * FROM snapshots ANTI JOIN old_customers USING (customer_id, effective_start_date)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, effective_start_date ORDER BY file_name DESC, line_no DESC) = 1
),
versions AS (
    SELECT * FROM entries
    QUALIFY stored_key IS NOT NULL OR [{ATTRIBUTES}] IS DISTINCT FROM
        lag([{ATTRIBUTES}]) OVER (PARTITION BY customer_id ORDER BY effective_start_date)
),
history AS (
    SELECT customer_id, stored_key, {ATTRIBUTES}, effective_start_date,
           if(gained, coalesce(next_start - 1, DATE '9999-12-31'), effective_end_date) AS effective_end_date,
           if(gained, next_start IS NULL, is_current) AS is_current
    FROM (
        SELECT *, customer_id IN (SELECT customer_id FROM versions WHERE stored_key IS NULL) AS gained,
               lead(effective_start_date) OVER by_start AS next_start
        FROM versions WINDOW by_start AS (PARTITION BY customer_id ORDER BY effective_start_date)
    )
),
sales AS (SELECT * FROM raw_sales ANTI JOIN old_ledger USING (file_name))"""

_MISSING_FIELDS = " ".join(
    f"WHEN coalesce(s.{name}, '') = '' THEN 'Missing required field: {name}'"
    for name in SALES_FIELDS
)

# Needs sales, stores, products, history and old_sales.
VALIDATED_SALES = f"""
judged AS (
    SELECT s.*, stores.region, products.unit_cost, h.effective_start_date AS customer_start,
           CASE {_MISSING_FIELDS}
                WHEN sold IS NULL OR units IS NULL OR price IS NULL OR discount IS NULL
                    THEN 'Invalid numeric or date format'
                WHEN units <= 0 THEN 'Quantity must be greater than zero'
                WHEN price < 0 THEN 'Unit price cannot be negative'
                WHEN discount < 0 THEN 'Discount cannot be negative'
                WHEN discount > units * price THEN 'Discount cannot exceed gross sales'
                WHEN stores.store_id IS NULL THEN 'Unknown store_id'
                WHEN products.product_id IS NULL THEN 'Unknown product_id'
                WHEN h.customer_id IS NULL THEN 'Unknown customer_id for sale date'
           END AS reason
    FROM ({typed_sales("sales")}) s
    LEFT JOIN stores ON stores.store_id = s.store_id
    LEFT JOIN products ON products.product_id = s.product_id
    LEFT JOIN history h
        ON h.customer_id = s.customer_id AND sold BETWEEN h.effective_start_date AND h.effective_end_date
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY h.effective_start_date DESC) = 1
),
kept AS (
    SELECT * FROM judged ANTI JOIN old_sales USING (transaction_id) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1
),
facts AS (
    SELECT transaction_id, strftime(sold, '%Y%m%d')::BIGINT AS date_key, store_id, product_id, customer_id,
           customer_start, units AS quantity, {cents("price")} AS unit_price,
           {cents("discount")} AS discount_amount, {cents("units * price")} AS gross_sales,
           {cents("units * price - discount")} AS net_sales,
           {cents("units * (price - unit_cost) - discount")} AS gross_margin,
           payment_method, file_name, line_no
    FROM kept
)"""

_OUTCOME = f"""
new_dates AS (
    SELECT DISTINCT strftime(sold, '%Y%m%d')::BIGINT AS date_key, sold AS full_date
    FROM judged WHERE reason IS NULL AND sold NOT IN (SELECT full_date FROM old_dates)
),
dates AS (SELECT date_key, full_date FROM old_dates UNION ALL SELECT * FROM new_dates),
source_files AS (
    SELECT file_name FROM raw_customers UNION SELECT file_name FROM raw_sales
    UNION SELECT file_name FROM drop_listing WHERE file_name GLOB 'customers_*.csv' OR file_name GLOB 'sales_*.csv'
),
loaded AS (
    SELECT min(file_name) AS file_name
    FROM history JOIN snapshots USING (customer_id, effective_start_date, {ATTRIBUTES})
    WHERE stored_key IS NULL GROUP BY customer_id, effective_start_date
    UNION ALL SELECT file_name FROM facts
),
summary AS (
    SELECT file_name, file_name IN (SELECT file_name FROM old_ledger) AS skipped,
           (SELECT count(*) FROM loaded WHERE file_name = f.file_name) AS rows_loaded,
           (SELECT count(reason) FROM judged WHERE file_name = f.file_name) AS rows_rejected
    FROM source_files f
),
sizes (table_name, rows_before, rows_after) AS (
    SELECT 'DimStore', (SELECT count(*) FROM old_stores), count(*) FROM stores
    UNION ALL SELECT 'DimProduct', (SELECT count(*) FROM old_products), count(*) FROM products
    UNION ALL SELECT 'DimCustomer', (SELECT count(*) FROM old_customers), count(*) FROM history
    UNION ALL SELECT 'DimDate', (SELECT count(*) FROM old_dates), count(*) FROM dates
    UNION ALL SELECT 'FactSales', count(*), count(*) + (SELECT count(*) FROM facts) FROM old_sales
    UNION ALL SELECT 'etl_rejections', 0, count(reason) FROM judged
    UNION ALL SELECT 'etl_loaded_files', count(*), count(*) + (SELECT count(*) FROM summary WHERE NOT skipped)
              FROM old_ledger
)"""

# Needs the tables of stored_tables.
LOAD = f"{_DIMENSIONS}, {VALIDATED_SALES}, {_OUTCOME}"

WITH_FIRST_LOAD = f"WITH {stored_tables(False)}, {LOAD}"
WITH_DAILY_LOAD = f"WITH {stored_tables(True)}, {LOAD}"

INVALID_ROWS = f"""
unusable AS (
    SELECT file_name, line_no, if(coalesce(id, '') = '', 'missing id', 'unreadable value') AS problem
    FROM (
        SELECT 'stores.csv' AS file_name, line_no, store_id AS id, {parse_date_sql("opened_date")} IS NULL AS unreadable
        FROM raw_stores
        UNION ALL
        SELECT 'products.csv', line_no, product_id,
               {parse_amount_sql("unit_cost")} IS NULL OR {parse_amount_sql("current_price")} IS NULL
        FROM raw_products
        UNION ALL
        SELECT file_name, line_no, customer_id, {parse_date_sql("effective_date")} IS NULL
        FROM raw_customers ANTI JOIN old_ledger USING (file_name)
    )
    WHERE coalesce(id, '') = '' OR unreadable
)"""

STAGED_SALES = f"""
staged AS (
    SELECT product_id, nullif(transaction_id, '') AS transaction_id, sold AS sale_date,
           nullif(store_id, '') AS store_id, nullif(customer_id, '') AS customer_id, units AS quantity,
           price::DECIMAL(18, 6) AS unit_price, discount::DECIMAL(18, 6) AS discount_amount,
           nullif(payment_method, '') AS payment_method, nullif(p.unit_cost, '') AS unit_cost,
           strftime(sold, '%Y%m%d')::INTEGER AS date_key, {cents("units * price")} AS gross_sales,
           {cents("gross_sales - discount")} AS net_sales,
           {cents("net_sales - units * " + parse_amount_sql("p.unit_cost"))} AS gross_margin, file_name, s.line_no
    FROM ({typed_sales("raw_sales")}) s JOIN raw_products p USING (product_id)
    WHERE product_id <> '' AND units > 0 AND price >= 0 AND discount >= 0
)"""
