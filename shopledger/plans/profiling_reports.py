"""Profiles of the raw tables: counts, shapes, schemas, missing and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.operators import profiling
from shopledger.operators.quality import count_distinct_where
from shopledger.plans.sql_fragments import DISTINCT_LINES, ORDER_DATE
from shopledger.sources.tables import LINE_COLUMNS, catalog_listings, retail_lines

# Spark simple type names of the raw line table, in column order.
LINE_TYPES = ("bigint", "string", "string", "string", "string", "string", "string", "string",
              "string", "string", "string", "int", "string", "string", "string", "string",
              "string", "double", "int", "double", "double", "timestamp_ntz")

# Columns whose distinct values are listed.
DISTINCT_VALUE_COLUMNS = ("region", "category", "segment")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the raw line table, repeats included."""
    return profiling.row_count(retail_lines(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS total_records FROM retail_lines"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the product listing export."""
    return profiling.shape(catalog_listings(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT count(*)::BIGINT AS row_count,
       (SELECT count(*) FROM (DESCRIBE catalog_listings))::BIGINT AS column_count
FROM catalog_listings"""


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of the raw line table: position, name, type, non-null count."""
    return profiling.schema_profile(retail_lines(spark, data_dir))


SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count({c})::BIGINT AS non_null_count FROM retail_lines"
    for i, (c, t) in enumerate(zip(LINE_COLUMNS, LINE_TYPES)))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the raw line table (empty text is a value)."""
    return profiling.missing_counts(retail_lines(spark, data_dir))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (count(*) - count({c}))::BIGINT AS null_count FROM retail_lines"
    for c in LINE_COLUMNS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions, categories and segments, exactly as stored."""
    return profiling.distinct_values(retail_lines(spark, data_dir), list(DISTINCT_VALUE_COLUMNS))


DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM retail_lines"
    for c in DISTINCT_VALUE_COLUMNS)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valid order date (compared as dates, not text)."""
    return profiling.value_range(retail_lines(spark, data_dir), parse_text_date("order_date"),
                                 "first_order", "last_order")


DATE_RANGE_SQL = f"SELECT min({ORDER_DATE}) AS first_order, max({ORDER_DATE}) AS last_order FROM retail_lines"


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing export projected to title, initial price and rating (values as stored)."""
    return catalog_listings(spark, data_dir).select("title", "initial_price", "rating")


SELECT_COLUMNS_SQL = "SELECT title, initial_price, rating FROM catalog_listings"


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows in the raw listing export."""
    return profiling.duplicate_count(catalog_listings(spark, data_dir))


DUPLICATE_ROW_COUNT_SQL = """
SELECT ((SELECT count(*) FROM catalog_listings)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_listings)))::BIGINT AS duplicate_count"""


def high_rated_count(spark: SparkSession, data_dir: str, above: float = 4.5) -> DataFrame:
    """Listings rated strictly above a threshold; NaN and null ratings never count."""
    rating = F.col("rating")
    return catalog_listings(spark, data_dir).agg(
        F.count_if(~F.isnan(rating) & (rating > above)).cast("bigint").alias("high_rated_count"))


HIGH_RATED_COUNT_SQL = """
SELECT count(*) FILTER (WHERE NOT isnan(rating) AND rating > 4.5)::BIGINT AS high_rated_count
FROM catalog_listings"""


def missing_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with a null customer_name (empty text is not missing)."""
    return count_distinct_where(retail_lines(spark, data_dir), F.col("customer_name").isNull(),
                                "missing_customer_name")


MISSING_CUSTOMER_NAMES_SQL = f"""
SELECT count(*)::BIGINT AS missing_customer_name FROM {DISTINCT_LINES} WHERE customer_name IS NULL"""


def missing_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with a null product_name."""
    return count_distinct_where(retail_lines(spark, data_dir), F.col("product_name").isNull(),
                                "missing_product_name")


MISSING_PRODUCT_NAMES_SQL = f"""
SELECT count(*)::BIGINT AS missing_product_name FROM {DISTINCT_LINES} WHERE product_name IS NULL"""
