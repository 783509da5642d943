"""Two days of synthetic retail data, small enough to compute expected results by hand."""

from __future__ import annotations

import csv
from pathlib import Path

_SALES_HEADER = "transaction_id,sale_date,store_id,customer_id,product_id,quantity,unit_price,discount_amount,payment_method"
_CUSTOMERS_HEADER = "customer_id,first_name,last_name,email,city,state,segment,loyalty_tier,effective_date"

DAY_ONE_FILES = {
    "stores.csv": """store_id,store_name,city,state,region,opened_date
S1,Mill Lane,Ashby,OH,North,2020-05-01
S2,Quayside,Brook,TX,South,2021-09-15
""",
    "products.csv": """product_id,product_name,category,brand,unit_cost,current_price
P1,"Oats, rolled",Pantry,Fieldfare,1.00,2.50
P2,Goat Cheese,Dairy,Hilltop,3.10,6.00
""",
    "customers_03_01.csv": f"""{_CUSTOMERS_HEADER}
C1,Robin,Vale,robin@example.org,Ashby,OH,Value,Bronze,2024-03-01
C2,Kit,Marsh,kit@example.org,Brook,TX,Family,Gold,2024-03-01
""",
    "sales_03_01.csv": f"""{_SALES_HEADER}
T1,2024-03-01,S1,C1,P1,4,2.50,0.50,Cash
T2,2024-03-01,S2,C2,P2,1,6.00,0.00,Card
T3,2024-03-01,S2,C3,P2,1,6.00,0.00,Card
""",
}

# P1's unit cost rises, P2 is absent, C1 changes segment, and C3 arrives too late for T3.
DAY_TWO_FILES = {
    "products.csv": """product_id,product_name,category,brand,unit_cost,current_price
P1,"Oats, rolled",Pantry,Fieldfare,1.20,2.50
""",
    "customers_03_02.csv": f"""{_CUSTOMERS_HEADER}
C1,Robin,Vale,robin@example.org,Ashby,OH,Family,Gold,2024-03-02
C2,Kit,Marsh,kit@example.org,Brook,TX,Family,Gold,2024-03-02
C3,Lou,Finch,lou@example.org,Brook,TX,Value,Bronze,2024-03-01
C4,Sam,Reed,sam@example.org,Brook,TX,Value,Bronze,yesterday
""",
    "sales_03_02.csv": f"""{_SALES_HEADER}
T4,2024-03-02,S1,C1,P1,2,2.50,0.01,Cash
T5,2024-03-01,S1,C1,P2,2,6.00,1.00,Card
T1,2024-03-03,S1,C1,P1,9,2.50,0.00,Cash
T6,2024-03-02,S2,C2,P1,0,2.50,0.00,Cash
""",
    "sales_03_02_late.csv": f"{_SALES_HEADER}\n",
}


def deliver(landing_dir: Path, *batches: dict[str, str]) -> str:
    landing_dir.mkdir(parents=True, exist_ok=True)
    for batch in batches:
        for name, text in batch.items():
            (landing_dir / name).write_text(text)
    return str(landing_dir)


def read_exported_mart(mart_dir: Path) -> list[list[str]]:
    """Return an exported mart's header followed by its records, in part file order."""
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(mart_dir.glob("part-*.csv"))
    ]
    return [parts[0][0], *(record for part in parts for record in part[1:])]
