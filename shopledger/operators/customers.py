"""Per-customer totals and the customer lookups that go with them.

The reports show a customer's name from the customers dimension: the
maximum ``customer_name`` (binary order, nulls ignored) over the customer's
lines.  Maximum ignores repeats, so the name is computed in the same
aggregation as the sales total instead of in a separate dimension table
joined back on ``customer_id``: one aggregation, no join.  ``with_names``
does the join form for callers holding a stored dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import exact_sum
from shopledger.operators.lines import distinct_lines


def customer_totals(lines: DataFrame, names: bool = False, include_null_id: bool = True,
                    total: str = "total_sales") -> DataFrame:
    """One row per customer_id: exact decimal sum of sales over distinct lines.

    ``names`` adds ``customer_name`` (max over the customer's lines).  A null
    customer_id forms a group of its own unless ``include_null_id`` is False.
    The hot account is handled by the partial aggregate in each map task.
    """
    cols = ["customer_id", "sales"] + (["customer_name"] if names else [])
    where = None if include_null_id else F.col("customer_id").isNotNull()
    aggs = [exact_sum("sales").alias(total)]
    if names:
        aggs.append(F.max("customer_name").alias("customer_name"))
    out = distinct_lines(lines, cols, where=where).groupBy("customer_id").agg(*aggs)
    return out.select("customer_id", *(["customer_name"] if names else []), total)


def customer_names(lines: DataFrame) -> DataFrame:
    """customer_id -> customer_name (max over lines), non-null ids only."""
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max("customer_name").alias("customer_name")))


def with_names(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach ``customer_name`` from a customers dimension (unique customer_id)."""
    return df.join(customers.select("customer_id", "customer_name"), "customer_id", "inner")
