"""Quality reports over the raw line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators.quality import (address_problems, constraint_audit, quarantined_lines,
                                          repeated_keys)
from shopledger.plans.sql_fragments import DISTINCT_LINES, ORDER_DATE
from shopledger.sources.tables import retail_lines, store_geography

# Star-schema constraints: the fact key, keys that must be present, and the
# declared text lengths (in characters) of the star tables' columns.
FACT_KEY = "row_id"
REQUIRED_KEYS = ("customer_id", "product_id")
TEXT_LIMITS = {
    "order_id": 30, "ship_mode": 50, "customer_id": 20, "customer_name": 100, "segment": 50,
    "country": 50, "city": 50, "state": 50, "region": 50, "product_id": 30, "category": 50,
    "sub_category": 50,
}


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order IDs on more than one distinct line (multi-line orders), with line counts."""
    return repeated_keys(retail_lines(spark, data_dir), "order_id")


REPEATED_ORDER_IDS_SQL = f"""
SELECT order_id, count(*)::BIGINT AS number_of_records FROM {DISTINCT_LINES}
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""


def constraint_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line table (repeats included) audited against the star schema's
    key and text-length constraints; one row per check."""
    return constraint_audit(retail_lines(spark, data_dir), FACT_KEY, list(REQUIRED_KEYS),
                            TEXT_LIMITS)


CONSTRAINT_AUDIT_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'null_{FACT_KEY}' AS check_name, count(*) FILTER (WHERE {FACT_KEY} IS NULL)::BIGINT"
     f" AS violations FROM retail_lines",
     f"SELECT 'duplicate_{FACT_KEY}', (count({FACT_KEY}) - count(DISTINCT {FACT_KEY}))::BIGINT"
     f" FROM retail_lines"]
    + [f"SELECT 'null_{c}', count(*) FILTER (WHERE {c} IS NULL)::BIGINT FROM retail_lines"
       for c in REQUIRED_KEYS]
    + [f"SELECT 'too_long_{c}', count(*) FILTER (WHERE length({c}) > {n})::BIGINT FROM retail_lines"
       for c, n in TEXT_LIMITS.items()])


def sales_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines failing validation, with the codes of every failed check."""
    return quarantined_lines(retail_lines(spark, data_dir))


SALES_LINE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT row_id, order_id, list_filter([
      CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
      CASE WHEN customer_name IS NULL THEN 'null_customer_name' END,
      CASE WHEN product_name IS NULL THEN 'null_product_name' END,
      CASE WHEN sales IS NULL OR sales <= 0 THEN 'invalid_sales' END,
      CASE WHEN {ORDER_DATE} IS NULL THEN 'bad_order_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM {DISTINCT_LINES}) WHERE len(reasons) > 0"""


def address_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose ship-to city, state or region disagree with the postal geography."""
    return address_problems(retail_lines(spark, data_dir), store_geography(spark, data_dir))


ADDRESS_CONFORMANCE_SQL = f"""
SELECT l.row_id, l.postal_code,
  CASE WHEN g.postal_code IS NULL THEN ['unknown_postal_code']
  ELSE list_filter([CASE WHEN l.city IS NULL OR l.city <> g.city THEN 'city' END,
                    CASE WHEN l.state IS NULL OR l.state <> g.state THEN 'state' END,
                    CASE WHEN l.region IS NULL OR l.region <> g.region THEN 'region' END],
                   lambda x: x IS NOT NULL) END AS problems
FROM {DISTINCT_LINES} l LEFT JOIN store_geography g ON l.postal_code = g.postal_code
WHERE l.postal_code IS NOT NULL AND (g.postal_code IS NULL OR l.city IS NULL OR l.city <> g.city
  OR l.state IS NULL OR l.state <> g.state OR l.region IS NULL OR l.region <> g.region)"""
