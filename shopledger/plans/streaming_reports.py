"""Incremental jobs run once over the whole feed, returning their final tables.

Each report streams the feed table from ``data_dir`` until it is caught up
(``availableNow`` trigger), with its sink and checkpoint in a fresh folder
under the shared checkpoint root, then reads the sink back.  Pointed at a
landing folder and run on a schedule, the same jobs process new files
incrementally and resume after any stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.functions.money import as_double, half_away_round
from shopledger.plans.sql_fragments import DISTINCT_LINES, LINE_COLUMNS_SQL, ORDER_DATE
from shopledger.session import scratch_path
from shopledger.sources.tables import LINE_COLUMNS, retail_lines, table_path
from shopledger.streaming.feed import line_stream
from shopledger.streaming.ingest import (CUSTOMER_SCHEMA, MONTHLY_SCHEMA, customer_totals_job,
                                         ingest_distinct_lines, monthly_sales_job)
from shopledger.streaming.update_sink import latest_rows
from shopledger.streaming.upsert import read_dimension, upsert_customers

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_stream(spark, table_path(data_dir, "retail_lines"))


def streaming_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a Parquet sink, each line exactly once."""
    work = scratch_path(spark, "stream-lines")
    ingest_distinct_lines(_feed(spark, data_dir), f"{work}/sink",
                          f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/sink").select(*LINE_COLUMNS)


STREAMING_LINE_DEDUP_SQL = f"SELECT {LINE_COLUMNS_SQL} FROM {DISTINCT_LINES}"


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales kept up to date as lines stream in, late lines included."""
    work = scratch_path(spark, "stream-monthly")
    monthly_sales_job(_feed(spark, data_dir), f"{work}/sink",
                      f"{work}/checkpoint").awaitTermination()
    latest = latest_rows(spark, f"{work}/sink", ["order_year", "order_month"], MONTHLY_SCHEMA)
    return latest.select("order_year", "order_month",
                         as_double(half_away_round("sales_sum")).alias("monthly_sales"))


STREAMING_MONTHLY_SALES_SQL = f"""
SELECT year(d)::INTEGER AS order_year, month(d)::INTEGER AS order_month,
       round(sum(CAST(sales AS DECIMAL(18,4))), 2)::DOUBLE AS monthly_sales
FROM (SELECT *, {ORDER_DATE} AS d FROM {DISTINCT_LINES}) GROUP BY 1, 2"""


def streaming_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer line counts, sales and latest arrival kept up to date."""
    work = scratch_path(spark, "stream-customers")
    customer_totals_job(_feed(spark, data_dir), f"{work}/sink",
                        f"{work}/checkpoint").awaitTermination()
    latest = latest_rows(spark, f"{work}/sink", ["customer_id"], CUSTOMER_SCHEMA)
    return latest.select("customer_id", "line_count",
                         as_double("sales_sum").alias("total_sales"), "last_loaded_at")


STREAMING_CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS line_count,
       sum(CAST(sales AS DECIMAL(18,4)))::DOUBLE AS total_sales, max(loaded_at) AS last_loaded_at
FROM {DISTINCT_LINES} WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customers_dimension_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the feed day by day into a stored customers table; return the table."""
    table = table or scratch_path(spark, "customers-dim")
    upsert_customers(retail_lines(spark, data_dir), table)
    return read_dimension(spark, table)


CUSTOMERS_DIMENSION_UPSERT_SQL = """
SELECT customer_id, max(customer_name) AS customer_name, max(segment) AS segment,
       max(country) AS country, max(city) AS city, max(state) AS state,
       max(postal_code) AS postal_code, max(region) AS region
FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""


