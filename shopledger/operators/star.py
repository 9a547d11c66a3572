"""Splitting the flat order lines into a star schema.

* customers   -- one row per non-null customer_id, each attribute the
  maximum over the customer's lines taken independently (so a row may pair
  a city and a state no single line has)
* products    -- one row per product_id, likewise
* order_lines -- the fact table: one row per distinct line, typed dates

Maxima ignore repeated lines, so the dimensions aggregate the raw feed
directly (partial aggregate per task, no de-duplication shuffle); only the
fact table needs the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.operators.lines import distinct_lines

CUSTOMER_ATTRIBUTES = ("customer_name", "segment", "country", "city", "state", "postal_code",
                       "region")
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")
FACT_COLUMNS = ("row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                "product_id", "sales", "quantity", "discount", "profit")
DATE_COLUMNS = ("order_date", "ship_date")

# Declared text lengths (characters) of each star table, checked before publishing.
CUSTOMER_TEXT_LIMITS = {"customer_id": 20, "customer_name": 100, "segment": 50, "country": 50,
                        "city": 50, "state": 50, "region": 50}
PRODUCT_TEXT_LIMITS = {"product_id": 30, "category": 50, "sub_category": 50}
FACT_TEXT_LIMITS = {"order_id": 30, "ship_mode": 50, "customer_id": 30, "product_id": 30}


def build_dimension(lines: DataFrame, key: str, attributes) -> DataFrame:
    """One row per non-null key with the independent maximum of each attribute."""
    return (lines.where(F.col(key).isNotNull()).groupBy(key)
            .agg(*[F.max(a).alias(a) for a in attributes]))


def customers_dimension(lines: DataFrame) -> DataFrame:
    return build_dimension(lines, "customer_id", CUSTOMER_ATTRIBUTES)


def products_dimension(lines: DataFrame) -> DataFrame:
    return build_dimension(lines, "product_id", PRODUCT_ATTRIBUTES)


def typed_dates(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Replace text date columns by parsed dates (null when not a valid date)."""
    return df.withColumns({c: parse_text_date(c) for c in columns if c in df.columns})


def order_lines_fact(lines: DataFrame) -> DataFrame:
    """The fact table: distinct lines, eleven columns, typed dates."""
    return typed_dates(distinct_lines(lines, FACT_COLUMNS)).select(*FACT_COLUMNS)


def build_star(lines: DataFrame) -> dict[str, DataFrame]:
    return {"customers": customers_dimension(lines), "products": products_dimension(lines),
            "order_lines": order_lines_fact(lines)}


STAR_KEYS = {"customers": "customer_id", "products": "product_id", "order_lines": "row_id"}
STAR_TEXT_LIMITS = {"customers": CUSTOMER_TEXT_LIMITS, "products": PRODUCT_TEXT_LIMITS,
                    "order_lines": FACT_TEXT_LIMITS}


def key_and_length_audit(df: DataFrame, key: str, limits: dict[str, int]) -> dict[str, int]:
    """Row count, null keys, duplicate keys and over-long text of one table, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(key).isNull()).alias(f"null_{key}"),
            (F.count(key) - F.count_distinct(key)).alias(f"duplicate_{key}")]
    aggs += [F.count_if(F.length(c) > n).alias(f"too_long_{c}") for c, n in limits.items()
             if c in df.columns]
    return {k: int(v) for k, v in df.agg(*aggs).first().asDict().items()}
