"""DuckDB SQL fragments shared by the report queries."""


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 2)"


def share(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


SALES_TOTALS = f"""sum(quantity)::BIGINT AS units_sold, {total("net_sales")} AS net_sales,
                   {total("gross_margin")} AS gross_margin"""

# Mean of net_sales, rounded to the nearest cent (half away from zero) using integer arithmetic.
MEAN_SALE = """(sign(sum(net_sales)) * ((abs(sum(net_sales) * 200)::HUGEINT + count(*)) // (2 * count(*))))
               ::DECIMAL(30, 0) * 0.01"""
