"""Estimated reports: distinct customers, sales quantiles, frequent products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators.approx import approx_distinct_by, approx_quantiles_by, frequent_values
from shopledger.operators.lines import distinct_lines
from shopledger.sources.tables import retail_lines

SALES_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
FREQUENT_PRODUCT_SHARE = 0.01


def approx_distinct_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per region as stored (1% relative std. error).

    Repeats cannot change a distinct count, so the raw feed is read directly.
    """
    return approx_distinct_by(retail_lines(spark, data_dir), ["region"], "customer_id",
                              "estimated_customers")


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles and 95th percentile of line sales per category
    (rank error at most 1/10000 of the lines)."""
    base = distinct_lines(retail_lines(spark, data_dir), ["category", "sales"])
    return approx_quantiles_by(base, ["category"], "sales", SALES_QUANTILES)


def approx_top_products(spark: SparkSession, data_dir: str,
                        min_share: float = FREQUENT_PRODUCT_SHARE) -> DataFrame:
    """Products on at least 1% of distinct lines, with their line counts."""
    return frequent_values(retail_lines(spark, data_dir), "product_id", min_share,
                           "est_line_count")
