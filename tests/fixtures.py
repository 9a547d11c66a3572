"""Small hand-built inputs with the awkward cases the real tables may lack.

All names, codes and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from shopledger.sources.tables import LINE_COLUMNS, LINE_SCHEMA_DDL

# Order lines as (row_id, order_id, order_date, customer_id, customer_name, city, state,
# region, product_id, product_name, category, sales, quantity, discount, profit).
TINY_SALES = [
    (1, "O1", "11/8/2016", "C1", "Ann Lee", "Seattle", "Washington", "West", "P1", "Desk",
     "Furniture", 600.0, 2, 0.2, -50.0),
    (2, "O1", "11/8/2016", "C1", "Ann Lee", "Seattle", "Washington", "West", "P2", "Phone",
     "Technology", 600.0, 1, 0.0, 310.0),
    (3, "O2", "2/1/2016", "C1", "Ann Lee", "Tyler", "Texas", "Central", "P3", "Paper",
     "Office Supplies", 800.0, 4, 0.0, 100.0),
    (4, "O3", "6/1/2017", "C2", "Bo Ray", "Fresno", "California", "West", "P2", "Phone",
     "Technology", 1600.0, 2, 0.0, 400.0),
    (5, "O3", "6/1/2017", "C2", "Bo Ray", "Fresno", "California", "West", "P1", "Desk XL",
     "Furniture", 400.0, 1, 0.0, 20.0),
    (6, "O4", "9/9/2014", "C3", "Cy Fox", "Austin", "Texas", "Central", "P3", "Paper",
     "Office Supplies", 500.0, 5, 0.1, 0.0),
    (7, "O5", "6/2/2017", "C4", "Cy Fox", "Reno", "Nevada", "west", "P3", "Paper",
     "Office Supplies", 500.0, 3, 0.0, 300.0),
    (8, "O6", "1/1/2016", "C5", None, "Albany", "New York", "East", "P4", None, "Furniture",
     0.0, 1, 0.8, -5.0),
    (9, "O7", "1/2/2017", "C5", None, "Albany", "New York", "East", "P4", None, "Furniture",
     0.0, 1, 0.8, -5.0),
]
TINY_FIELDS = ("row_id", "order_id", "order_date", "customer_id", "customer_name", "city",
               "state", "region", "product_id", "product_name", "category", "sales", "quantity",
               "discount", "profit")


def full_line(values: dict) -> tuple:
    """A 22-column line from the given fields; the rest get plain defaults."""
    row = {c: None for c in LINE_COLUMNS}
    row.update({"ship_mode": "Standard Class", "sub_category": "Misc",
                "loaded_at": dt.datetime(2018, 1, 1, 12, 0, 0)})
    row.update(values)
    return tuple(row[c] for c in LINE_COLUMNS)


def tiny_lines(extra: list[dict] | None = None) -> list[tuple]:
    rows = [full_line(dict(zip(TINY_FIELDS, r))) for r in TINY_SALES]
    return rows + [full_line(e) for e in (extra or [])]


def write_lines(spark, rows: list[tuple], data_dir: str | None = None) -> str:
    """Write rows as ``retail_lines.parquet`` in a new data folder; returns the folder."""
    data_dir = data_dir or tempfile.mkdtemp(prefix="sl-data-")
    df = spark.createDataFrame(rows, LINE_SCHEMA_DDL)
    df.coalesce(1).write.parquet(os.path.join(data_dir, "retail_lines.parquet"))
    return data_dir


# A product-listing export in CSV with doubled quotes, a line break inside a
# value, missing-value tokens and an exact copy after filling.
CATALOG_TINY_CSV = '''title,initial_price,rating,discount,seller_name,seller_information,variations,what_customers_said,videos
Mug,10,4.6,,,info,red,"Good, ""solid""",v1
Mug,10,4.6,0,Unknown Seller,info,red,"Good, ""solid""",v2
Lamp,25.5,4.5,10,Acme,NA,,"line one
line two",
Rug,,,5,Acme,info,blue,,
'''


def write_text(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="sl-csv-")
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path
