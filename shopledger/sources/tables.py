"""The raw input tables.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``,
a file or a folder of parts).  Readers are lazy: only the columns and rows a
report needs are ever read, because Catalyst prunes columns and pushes
filters into the Parquet scan.

Tables:

* ``retail_lines``    -- flat order lines as delivered (one row per line,
  re-delivered lines repeated; dates as text)
* ``catalog_listings`` -- scraped product listings export (24 columns)
* ``store_geography`` -- postal code -> city, state, region (small, fixed)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RETAIL_LINES = "retail_lines"
CATALOG_LISTINGS = "catalog_listings"
STORE_GEOGRAPHY = "store_geography"

# Columns of the flat order-line table, in stored order.
LINE_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "product_name", "category", "sub_category", "sales", "quantity",
    "discount", "profit", "loaded_at",
)

# Spark DDL of the flat order-line table as stored.
LINE_SCHEMA_DDL = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, "
    "state string, postal_code int, region string, product_id string, product_name string, "
    "category string, sub_category string, sales double, quantity int, discount double, "
    "profit double, loaded_at timestamp_ntz"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name_or_path: str, data_dir: str | None = None) -> DataFrame:
    """Every row and column of a table.

    With ``data_dir`` the table is ``<data_dir>/<name>.parquet``; otherwise
    ``name_or_path`` is a catalog table name or a Parquet path.
    """
    if data_dir is not None:
        return spark.read.parquet(table_path(data_dir, name_or_path))
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, RETAIL_LINES, data_dir)


def catalog_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, CATALOG_LISTINGS, data_dir)


def store_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, STORE_GEOGRAPHY, data_dir)


def register_views(spark: SparkSession, data_dir: str,
                   names=(RETAIL_LINES, CATALOG_LISTINGS, STORE_GEOGRAPHY)) -> list[str]:
    """Register the raw tables as temporary views for ``spark.sql``.

    Also registers ``distinct_lines``: the order lines with re-delivered
    copies removed, which is what most questions about sales should read.
    Returns the view names.
    """
    registered = []
    for name in names:
        read_table(spark, name, data_dir).createOrReplaceTempView(name)
        registered.append(name)
    if RETAIL_LINES in names:
        spark.table(RETAIL_LINES).distinct().createOrReplaceTempView("distinct_lines")
        registered.append("distinct_lines")
    return registered
