"""DuckDB SQL that parses well-formed store uploads, used in tests."""

from tillhouse.schema import SALES_FIELDS

_FIELDS_BY_NAME = ", ".join(
    f"nullif(fields[len(header) + 1 - list_position(list_reverse(header), '{name}')], '') AS {name}"
    for name in SALES_FIELDS
)

PARSED_UPLOADS_CTES = rf"""
texts AS (
    SELECT file_path, regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+') AS records FROM store_uploads
),
records AS (
    SELECT file_path, number - 1 AS record_no,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM (SELECT file_path, unnest(records) AS record, generate_subscripts(records, 1) AS number FROM texts)
),
headers AS (
    SELECT u.file_path, coalesce(fields, []) AS header
    FROM store_uploads u LEFT JOIN records r ON r.file_path = u.file_path AND record_no = 0
),
uploaded AS (
    SELECT file_path, record_no, {_FIELDS_BY_NAME} FROM records JOIN headers USING (file_path) WHERE record_no > 0
)"""
