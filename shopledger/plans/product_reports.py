"""Products and listings: matching the two, filling in categories and forecasting demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.functions.missing import missing_text_to_null
from shopledger.operators.categories import predict_categories
from shopledger.operators.forecasts import demand_forecast
from shopledger.operators.lines import distinct_lines
from shopledger.operators.matching import similar_texts
from shopledger.sources.tables import catalog_listings, retail_lines


def product_listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold products and the catalog listings whose titles share at least 80% of the words of their names."""
    products = retail_lines(spark, data_dir).groupBy(F.col("product_id").alias("id")).agg(
        F.max("product_name").alias("text"))
    listings = catalog_listings(spark, data_dir).select(F.col("listing_id").alias("id"), F.col("title").alias("text"))
    return similar_texts(products, listings.distinct()).select(
        F.col("left_id").alias("product_id"), F.col("right_id").alias("listing_id"), "similarity")


PRODUCT_LISTING_MATCH_SQL = r"""
WITH p AS (SELECT product_id, list_distinct(regexp_extract_all(lower(max(product_name)), '[\p{L}\p{Nd}]+')) AS a
           FROM retail_lines GROUP BY product_id),
     l AS (SELECT DISTINCT listing_id, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS b
           FROM catalog_listings),
     s AS (SELECT product_id, listing_id, len(list_intersect(a, b)) AS shared, len(a) + len(b) AS words
           FROM p JOIN l ON len(a) > 0 AND len(b) > 0)
SELECT product_id, listing_id, max(shared / (words - shared)) AS similarity
FROM s WHERE 5 * shared >= 4 * (words - shared) GROUP BY product_id, listing_id"""


def listing_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's category path, or the one that its title suggests where it has none."""
    listings = catalog_listings(spark, data_dir).select(
        "listing_id", "title", missing_text_to_null("categories").alias("categories"))
    return predict_categories(listings).withColumn(
        "filled_categories", F.coalesce("categories", "predicted_categories"))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every product for the next three months, and for the last three as a test of the forecast."""
    lines = distinct_lines(retail_lines(spark, data_dir), ["product_id", "order_date", "quantity"])
    return demand_forecast(lines.withColumn("order_date", parse_text_date("order_date")))
