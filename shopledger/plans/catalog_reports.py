"""Cleaning and exporting the product listing export."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.missing import missing_text_to_null, nan_to_null
from shopledger.functions.money import as_double, exact_sum, rounded_mean
from shopledger.operators import cleaning
from shopledger.operators.cleaning import CleaningReport, clean_catalog, clean_with_report
from shopledger.plans.sql_fragments import rounded_mean as sql_mean
from shopledger.session import scratch_path
from shopledger.sources import files
from shopledger.sources.csv import read_csv, write_csv
from shopledger.sources.tables import catalog_listings

# Column types of the cleaned export, used to read it back exactly.
CLEANED_CATALOG_SCHEMA = (
    "listing_id string, title string, brand string, description string, initial_price double, "
    "final_price double, currency string, discount double, rating double, reviews_count bigint, "
    "availability string, categories string, seller_name string, seller_information string, "
    "variations string, what_customers_said string, images_count bigint, "
    "date_first_available string, item_weight string, model_number string, manufacturer string, "
    "bought_past_month bigint, is_available boolean, quantity int, total_amount double"
)


def export_clean_catalog(raw: DataFrame, path: str, mode: str = "errorifexists",
                         report_path: str | None = None) -> CleaningReport:
    """Clean the export and write it as a headed CSV folder, in one pass over ``raw``.

    Returns the missing values per column before and after, and the duplicate rows removed.
    With ``report_path`` the report is also written there as JSON (one entry per column, so it
    stays small whatever the row count).
    """
    _, report = clean_with_report(raw, lambda cleaned: write_csv(cleaned, path, mode=mode))
    if report_path:
        files.write_text(report_path, json.dumps(asdict(report), sort_keys=True))
    return report


def catalog_cleaning(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clean the listing export, write the CSV and its cleaning report (missing
    values per column before and after, duplicate rows removed, as JSON next
    to the export), and return the rows read back from the CSV.

    Reading the written CSV back (missing tokens -> null, declared types)
    returns exactly the cleaned rows, which also checks the export.
    """
    target = path or scratch_path(spark, "catalog-clean-csv")
    export_clean_catalog(catalog_listings(spark, data_dir), target,
                         report_path=f"{target.rstrip('/')}_report.json")
    return read_csv(spark, target, schema=CLEANED_CATALOG_SCHEMA)


CATALOG_CLEANING_SQL = """
WITH n AS (
  SELECT listing_id, title, brand, description,
         CASE WHEN isnan(initial_price) THEN NULL ELSE initial_price END AS initial_price,
         CASE WHEN isnan(final_price) THEN NULL ELSE final_price END AS final_price,
         currency, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         reviews_count, availability, categories, seller_name, seller_information, variations,
         what_customers_said, images_count, date_first_available, item_weight, model_number,
         manufacturer, bought_past_month, is_available
  FROM catalog_listings),
t AS (
  SELECT * REPLACE (
    {nulls}
  ) FROM n)
SELECT DISTINCT listing_id, title, brand, description, initial_price, final_price, currency,
       coalesce(discount, 0) AS discount, rating, reviews_count, availability, categories,
       coalesce(seller_name, 'Unknown Seller') AS seller_name,
       coalesce(seller_information, 'No Seller Info Available') AS seller_information,
       coalesce(variations, 'No variations') AS variations,
       coalesce(what_customers_said, 'No customer feedback available') AS what_customers_said,
       images_count, date_first_available, item_weight, model_number, manufacturer,
       bought_past_month, is_available, 2::INTEGER AS quantity, initial_price * 2 AS total_amount
FROM t""".replace("{nulls}", ",\n    ".join(
    f"CASE WHEN {c} IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
    f"'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') "
    f"THEN NULL ELSE {c} END AS {c}"
    for c in ("listing_id", "title", "brand", "description", "currency", "availability",
              "categories", "seller_name", "seller_information", "variations",
              "what_customers_said", "date_first_available", "item_weight", "model_number",
              "manufacturer")))


# The cleaning steps one at a time, each over the raw export, for checking or
# reusing a single step.

def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export without ``videos`` (an export lacking it is rejected)."""
    return cleaning.drop_columns(catalog_listings(spark, data_dir), cleaning.DROPPED_COLUMNS)


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (videos) FROM catalog_listings"


def fill_numeric_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with a missing (null or NaN) ``discount`` set to 0, when the column exists."""
    raw = catalog_listings(spark, data_dir)
    present = [c for c in cleaning.OPTIONAL_NUMERIC_DEFAULTS if c in raw.columns]
    unnan = raw.withColumns({c: nan_to_null(c) for c in present})
    return cleaning.fill_missing(unnan, cleaning.OPTIONAL_NUMERIC_DEFAULTS, optional=True)


FILL_NUMERIC_IF_PRESENT_SQL = """
SELECT * REPLACE (coalesce(CASE WHEN isnan(discount) THEN NULL ELSE discount END, 0) AS discount)
FROM catalog_listings"""


def fill_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with the four seller/feedback texts defaulted where missing
    (null or a missing-value token); other columns unchanged."""
    raw = catalog_listings(spark, data_dir)
    tokens_nulled = raw.withColumns({c: missing_text_to_null(c) for c in cleaning.TEXT_DEFAULTS})
    return cleaning.fill_missing(tokens_nulled, cleaning.TEXT_DEFAULTS)


FILL_TEXT_DEFAULTS_SQL = "SELECT * REPLACE (\n" + ",\n".join(
    f"  coalesce(CASE WHEN {c} IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', "
    f"'-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', "
    f"'null') THEN NULL ELSE {c} END, '{v}') AS {c}"
    for c, v in cleaning.TEXT_DEFAULTS.items()) + "\n) FROM catalog_listings"


def constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with ``quantity`` set to 2 on every row."""
    return catalog_listings(spark, data_dir).withColumn(
        "quantity", F.lit(cleaning.DEFAULT_QUANTITY).cast("int"))


CONSTANT_COLUMN_SQL = "SELECT *, 2::INTEGER AS quantity FROM catalog_listings"


def derived_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with quantity 2 and total_amount = initial_price * quantity."""
    return cleaning.with_amount(catalog_listings(spark, data_dir))


DERIVED_AMOUNT_SQL = """
SELECT *, 2::INTEGER AS quantity, initial_price * 2 AS total_amount FROM catalog_listings"""


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each raw listing row (null equals null, NaN equals NaN)."""
    return catalog_listings(spark, data_dir).distinct()


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM catalog_listings"


def clean_catalog_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning as one lazy plan, without writing the export."""
    return clean_catalog(catalog_listings(spark, data_dir))


CLEAN_CATALOG_PLAN_SQL = CATALOG_CLEANING_SQL


def csv_scan(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The raw export written as CSV and read back with missing tokens nulled and
    column types inferred in one pass (all-missing columns stay text)."""
    target = path or scratch_path(spark, "listings-csv")
    write_csv(catalog_listings(spark, data_dir), target)
    return read_csv(spark, target)


def catalog_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level category of the cleaned listings: how many, and their mean prices and discount."""
    cleaned = clean_catalog(catalog_listings(spark, data_dir))
    means = {"initial_price": "average_initial_price", "final_price": "average_final_price",
             "discount": "average_discount"}
    parts = [column for name in means for column in (exact_sum(name).alias(f"sum_{name}"), F.count(name).alias(f"n_{name}"))]
    grouped = cleaned.groupBy(F.substring_index("categories", " > ", 1).alias("top_category")).agg(
        F.count("*").alias("listing_count"), *parts)
    return grouped.select("top_category", "listing_count", *(
        as_double(rounded_mean(f"sum_{name}", f"n_{name}")).alias(mean) for name, mean in means.items()))


CATALOG_PRICE_SUMMARY_SQL = f"""
SELECT split_part(categories, ' > ', 1) AS top_category, count(*) AS listing_count,
       {sql_mean('initial_price')} AS average_initial_price, {sql_mean('final_price')} AS average_final_price,
       {sql_mean('discount')} AS average_discount
FROM ({CLEAN_CATALOG_PLAN_SQL}) GROUP BY 1"""
