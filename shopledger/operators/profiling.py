"""Profiles of a table: shape, schema, missing values, distinct values.

Each profile is one aggregation pass over the table (one partial aggregate
per task, a tiny final merge), reshaped into one row per column afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.missing import is_missing


def _q(name: str) -> str:
    return f"`{name}`"


def row_count(df: DataFrame, alias: str = "total_records") -> DataFrame:
    """One row: the number of stored rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def shape(df: DataFrame) -> DataFrame:
    """One row: row_count and column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(df.columns)).cast("bigint").alias("column_count"))


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), column_name, data_type (Spark's
    simple type name) and non_null_count."""
    counts = df.agg(*[F.count(F.col(_q(c))).alias(f"_{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(i + 1).cast("int").alias("position"),
                     F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_{i}").cast("bigint").alias("non_null_count"))
            for i, f in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*rows)))


def missing_counts(df: DataFrame, columns: list[str] | None = None,
                   nan_is_missing: bool = False, alias: str = "null_count") -> DataFrame:
    """One row per column: column_name and the number of missing values.

    Missing means null; with ``nan_is_missing`` a float NaN counts too.
    Empty text is a value.
    """
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(is_missing(df, c) if nan_is_missing else F.col(_q(c)).isNull())
                      .alias(f"_{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias(alias))
            for i, c in enumerate(cols)]
    return counts.select(F.inline(F.array(*rows)))


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column, distinct value); null is a value of its own.

    The columns are stacked into (column_name, value) pairs and
    de-duplicated together: one scan, one small shuffle.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("string").alias("value"))
             for c in columns]
    return df.select(F.inline(F.array(*pairs))).distinct()


def value_range(df: DataFrame, column, first: str = "first", last: str = "last") -> DataFrame:
    """One row: minimum and maximum of a column or expression (nulls ignored)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.agg(F.min(c).alias(first), F.max(c).alias(last))


def duplicate_count(df: DataFrame, alias: str = "duplicate_count") -> DataFrame:
    """One row: rows minus distinct rows over all columns (null equals null,
    NaN equals NaN).  One shuffle of the grouped rows."""
    groups = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias(alias))
