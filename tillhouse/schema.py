"""Source file fields and warehouse table schemas."""

from __future__ import annotations

from dataclasses import dataclass

AMOUNT = "decimal(18,6)"
# Wide enough for any 32-bit quantity times any amount, so a parseable sale can never overflow.
MONEY = "decimal(24,2)"
MONEY_TOTAL = "decimal(38,2)"

# Sentinel end date for the current version of a customer.
OPEN_END_DATE = "DATE '9999-12-31'"

# Rows are loaded in file name order, then by line number. Every source DataFrame has both columns.
LOAD_ORDER = ("file_name", "line_no")

# The CSV fields of the four kinds of source file, in their usual order.
SALES_FIELDS = (
    "transaction_id",
    "sale_date",
    "store_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "payment_method",
)
TRACKED_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "city",
    "state",
    "segment",
    "loyalty_tier",
)
CUSTOMER_FIELDS = ("customer_id", *TRACKED_ATTRIBUTES, "effective_date")
PRODUCT_FIELDS = (
    "product_id",
    "product_name",
    "category",
    "brand",
    "unit_cost",
    "current_price",
)
STORE_FIELDS = ("store_id", "store_name", "city", "state", "region", "opened_date")

SOURCE_FIELDS = {
    "stores": STORE_FIELDS,
    "products": PRODUCT_FIELDS,
    "customers": CUSTOMER_FIELDS,
    "sales": SALES_FIELDS,
}
# stores.csv and products.csv are applied on every load.
STATIC_KINDS = ("stores", "products")
# customers_*.csv and sales_*.csv are loaded once each, in this order, and recorded in the ledger.
DAILY_KINDS = ("customers", "sales")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types and optional surrogate key."""

    name: str
    columns: dict[str, str]
    key: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


def columns_of_type(data_type: str, *columns: str) -> dict[str, str]:
    """Map each column name to the given data type."""
    return dict.fromkeys(columns, data_type)


DIM_STORE = Table(
    "DimStore",
    {
        "store_key": "bigint",
        **columns_of_type("string", *STORE_FIELDS),
        "opened_date": "date",
    },
    key="store_key",
)
DIM_PRODUCT = Table(
    "DimProduct",
    {
        "product_key": "bigint",
        **columns_of_type("string", *PRODUCT_FIELDS),
        **columns_of_type(MONEY, "unit_cost", "current_price"),
    },
    key="product_key",
)
DIM_CUSTOMER = Table(
    "DimCustomer",
    {
        "customer_key": "bigint",
        **columns_of_type("string", "customer_id", *TRACKED_ATTRIBUTES),
        **columns_of_type("date", "effective_start_date", "effective_end_date"),
        "is_current": "boolean",
    },
    key="customer_key",
)
DIM_DATE = Table(
    "DimDate",
    {
        "date_key": "bigint",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "day_of_week": "string",
    },
)
FACT_SALES = Table(
    "FactSales",
    {
        "sales_key": "bigint",
        "transaction_id": "string",
        **columns_of_type(
            "bigint", "date_key", "customer_key", "product_key", "store_key"
        ),
        "quantity": "int",
        **columns_of_type(
            MONEY,
            "unit_price",
            "discount_amount",
            "gross_sales",
            "net_sales",
            "gross_margin",
        ),
        "payment_method": "string",
        "loaded_at": "timestamp",
    },
    key="sales_key",
)
LEDGER = Table(
    "etl_loaded_files",
    {
        "file_name": "string",
        "loaded_at": "timestamp",
        **columns_of_type("bigint", "rows_loaded", "rows_rejected"),
    },
)
REJECTIONS = Table(
    "etl_rejections",
    {
        "rejection_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        **columns_of_type("string", "transaction_id", "reason"),
        "rejected_at": "timestamp",
    },
    key="rejection_id",
)
QUARANTINE = Table(
    "etl_set_aside",
    {
        "file_name": "string",
        "line_no": "bigint",
        **columns_of_type("string", "problem", "record"),
        "set_aside_at": "timestamp",
    },
)

WAREHOUSE_TABLES = (
    DIM_STORE,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_SALES,
    LEDGER,
    REJECTIONS,
)
