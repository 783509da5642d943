"""DuckDB SQL for the reports on data that a load skips or overwrites."""

from string import ascii_lowercase, ascii_uppercase

from tillhouse.plans.load_sql import WITH_DAILY_LOAD
from tillhouse.schema import PRODUCT_FIELDS, STORE_FIELDS

SKIPPED_TRANSACTIONS = f"""{WITH_DAILY_LOAD}
SELECT file_name, line_no, transaction_id
FROM raw_sales SEMI JOIN wh_ledger USING (file_name)
ANTI JOIN wh_sales USING (transaction_id) ANTI JOIN sales USING (transaction_id)
WHERE transaction_id <> ''
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1"""


def _normalize_id_sql(column: str) -> str:
    return f"translate(trim({column}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


MISSPELLED_IDS = WITH_DAILY_LOAD + " UNION ALL ".join(
    f"""
    SELECT '{key_col}' AS field, s.{key_col} AS written_id, min(k.{key_col}) AS known_id, count(*) AS sale_rows
    FROM sales s JOIN (SELECT DISTINCT {key_col} FROM {dimension}) k ON {_normalize_id_sql("s." + key_col)} = {_normalize_id_sql("k." + key_col)}
    WHERE s.{key_col} <> '' AND s.{key_col} NOT IN (SELECT {key_col} FROM {dimension})
    GROUP BY s.{key_col} HAVING count(DISTINCT k.{key_col}) = 1"""
    for key_col, dimension in {
        "store_id": "stores",
        "product_id": "products",
        "customer_id": "history",
    }.items()
)

OVERWRITTEN_VALUES = WITH_DAILY_LOAD + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {fields[0]} AS id, '{name}' AS attribute,
           o.{name}::VARCHAR AS old_value, n.{name}::VARCHAR AS new_value
    FROM old_{kind} o JOIN {kind} n USING ({fields[0]}) WHERE o.{name} <> n.{name}"""
    for table, kind, fields in [
        ("DimStore", "stores", STORE_FIELDS),
        ("DimProduct", "products", PRODUCT_FIELDS),
    ]
    for name in fields[1:]
)
