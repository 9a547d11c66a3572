"""Cleaning the product listing export.

The steps run in a fixed order, because the order changes the result:
filling missing values first can turn near copies into exact copies, which
the de-duplication then removes.

1. missing-value tokens in text and NaN in numbers become null
2. a missing ``discount`` becomes 0 (only when the column exists)
3. four seller/feedback text columns get descriptive defaults
4. ``videos`` is dropped (an export without it is rejected)
5. rows equal in every remaining column are kept once (null equals null)
6. ``quantity`` is set to 2 and ``total_amount`` = initial_price * quantity

Other columns pass through unchanged and keep their order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopledger.functions.missing import normalize_missing

# Defaults for missing text values, per column.
TEXT_DEFAULTS = {
    "seller_name": "Unknown Seller",
    "seller_information": "No Seller Info Available",
    "variations": "No variations",
    "what_customers_said": "No customer feedback available",
}
# Numeric columns filled with 0 when missing, if the export has them.
OPTIONAL_NUMERIC_DEFAULTS = {"discount": 0}
DROPPED_COLUMNS = ("videos",)
DEFAULT_QUANTITY = 2


class MissingColumnError(ValueError):
    """Raised when a column the cleaning must drop or fill is absent."""


def fill_missing(df: DataFrame, defaults: dict, optional: bool = False) -> DataFrame:
    """Fill nulls per column; absent columns are an error unless ``optional``."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    missing = set(defaults) - set(present)
    if missing and not optional:
        raise MissingColumnError(f"columns not found: {sorted(missing)}")
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in present.items()}) if present else df


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop columns; an absent column is an error (Spark's drop would ignore it)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"columns not found: {missing}")
    return df.drop(*columns)


def with_amount(df: DataFrame, quantity: int = DEFAULT_QUANTITY, price: str = "initial_price",
                name: str = "total_amount") -> DataFrame:
    """Set ``quantity`` to a constant and add price * quantity (null price stays null)."""
    out = df.withColumn("quantity", F.lit(quantity).cast("int"))
    return out.withColumn(name, F.col(price) * F.col("quantity"))


def _fill_and_drop(normalized: DataFrame) -> DataFrame:
    """Steps 2-4."""
    filled = fill_missing(normalized, OPTIONAL_NUMERIC_DEFAULTS, optional=True)
    filled = fill_missing(filled, TEXT_DEFAULTS)
    return drop_columns(filled, DROPPED_COLUMNS)


def clean_catalog(df: DataFrame, quantity: int = DEFAULT_QUANTITY) -> DataFrame:
    """The whole cleaning as one lazy plan (one shuffle, for the de-duplication)."""
    return with_amount(_fill_and_drop(normalize_missing(df)).distinct(), quantity)


@dataclass
class CleaningReport:
    missing_before: dict[str, int]
    missing_after: dict[str, int]
    duplicates_removed: int
    rows_out: int


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df``, and its number of rows and missing values once it has been written."""
    seen = Observation()
    missing = [F.count_if(F.col(f"`{name}`").isNull()).alias(f"missing_{name}") for name in df.columns]
    return df.observe(seen, F.count("*").alias("rows"), *missing), seen


def clean_with_report(df: DataFrame, write: Callable[[DataFrame], None],
                      quantity: int = DEFAULT_QUANTITY) -> tuple[DataFrame, CleaningReport]:
    """Clean ``df``, hand the result to ``write``, and report what that one pass has seen.

    The report has the missing values per column before and after, and the duplicates removed.
    """
    normalized, before = _observed(normalize_missing(df))
    cleaned, after = _observed(with_amount(_fill_and_drop(normalized).distinct(), quantity))
    write(cleaned)
    missing = [{name.removeprefix("missing_"): n for name, n in seen.get.items() if name != "rows"}
               for seen in (before, after)]
    rows_out = after.get["rows"]
    return cleaned, CleaningReport(*missing, before.get["rows"] - rows_out, rows_out)
