"""Grouped summaries over distinct order lines.

All sums are exact decimal sums (see ``functions.money``); "rounded" means
half away from zero to 2 places *after* aggregating.  Every summary is one
Spark aggregation: a partial aggregate inside each map task, a shuffle of
one row per group per task, and a final merge -- so a hot group (a customer
with a tenth of all lines) costs no more than a cold one.

Group keys are compared exactly as stored (``'west'`` and ``'West'`` are
different groups) and a null key is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.functions.money import as_double, exact_sum, half_away_round, rounded_mean
from shopledger.operators.lines import distinct_lines


def rounded_total(col: str, alias: str, places: int = 2) -> Column:
    """Aggregate: exact sum of a measure, rounded, as a double."""
    return as_double(half_away_round(exact_sum(col), places)).alias(alias)


def exact_total(col: str, alias: str) -> Column:
    """Aggregate: exact, unrounded sum of a measure, as a double."""
    return as_double(exact_sum(col)).alias(alias)


def mean_parts(col: str, prefix: str) -> list[Column]:
    """Aggregates feeding ``rounded_mean``: exact sum and count of non-null values."""
    return [exact_sum(col).alias(f"{prefix}_sum"), F.count(col).alias(f"{prefix}_n")]


def finish_mean(prefix: str, alias: str, places: int = 2) -> Column:
    return as_double(rounded_mean(F.col(f"{prefix}_sum"), F.col(f"{prefix}_n"), places)).alias(alias)


def total_by(lines: DataFrame, by: list[str], measure: str, alias: str,
             rounded: bool = True) -> DataFrame:
    """One row per group: the (rounded) exact sum of ``measure``."""
    agg = rounded_total(measure, alias) if rounded else exact_total(measure, alias)
    return distinct_lines(lines, by + [measure]).groupBy(*by).agg(agg)


def mean_by(lines: DataFrame, by: list[str], measure: str, alias: str) -> DataFrame:
    """One row per group: exact mean of non-null ``measure`` values, rounded."""
    return (distinct_lines(lines, by + [measure]).groupBy(*by)
            .agg(*mean_parts(measure, "_m"))
            .select(*by, finish_mean("_m", alias)))


def integer_total_by(lines: DataFrame, by: list[str], measure: str, alias: str) -> DataFrame:
    """One row per group: integer sum of ``measure`` (nulls ignored)."""
    return (distinct_lines(lines, by + [measure]).groupBy(*by)
            .agg(F.sum(F.col(measure).cast("bigint")).alias(alias)))


def count_by(lines: DataFrame, by: list[str], alias: str) -> DataFrame:
    """One row per group: number of distinct lines."""
    return distinct_lines(lines, by).groupBy(*by).agg(F.count(F.lit(1)).alias(alias))


def sum_above(lines: DataFrame, by: list[str], measure: str, threshold, alias: str) -> DataFrame:
    """Groups whose *unrounded* exact sum is strictly above ``threshold``;
    the rounded sum is reported."""
    totals = distinct_lines(lines, by + [measure]).groupBy(*by).agg(exact_sum(measure).alias("_s"))
    return (totals.where(F.col("_s") > F.lit(threshold).cast("decimal(38,4)"))
            .select(*by, as_double(half_away_round("_s")).alias(alias)))


def count_above(lines: DataFrame, by: list[str], threshold: int, alias: str) -> DataFrame:
    """Groups with strictly more than ``threshold`` distinct lines."""
    return count_by(lines, by, alias).where(F.col(alias) > threshold)


def order_month_columns(date_text: str = "order_date") -> dict[str, Column]:
    """``order_year`` and ``order_month`` (ints) of a text date; null when unparseable."""
    d = parse_text_date(date_text)
    return {"order_year": F.year(d).cast("int"), "order_month": F.month(d).cast("int")}


def monthly_totals(lines: DataFrame, measure: str = "sales", alias: str = "monthly_sales",
                   extra_by: list[str] | None = None) -> DataFrame:
    """Rounded exact sum per (year, month) of order date [, extra keys].

    Months with no lines are absent; lines whose date does not parse form one
    group with null year and month.  The date is parsed after the
    de-duplication shuffle and before the partial aggregate, in one stage.
    """
    extra = list(extra_by or [])
    base = distinct_lines(lines, ["order_date", measure] + extra)
    return (base.withColumns(order_month_columns())
            .groupBy("order_year", "order_month", *extra)
            .agg(rounded_total(measure, alias)))


def top_groups(lines: DataFrame, by: str, measure: str, n: int,
               alias: str = "total_sales") -> DataFrame:
    """The n groups with the highest rounded total, ties by key (nulls
    first), null totals last; ``orderBy`` + ``limit`` plans as a
    ``TakeOrderedAndProject``, so no global sort is done."""
    totals = total_by(lines, [by], measure, alias)
    return totals.orderBy(F.desc_nulls_last(alias), F.asc_nulls_first(by)).limit(n)


def above_average(totals: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` (exact decimal) is strictly above the mean of the
    non-null values of the whole frame.

    Compared as ``value * count > sum`` so no rounded mean is involved.  The
    (sum, count) pair is a scalar subquery evaluated once; the frame's
    shuffle output is reused for it rather than recomputed.
    """
    stats = totals.agg(F.sum(value).alias("_s"), F.count(value).alias("_n"))
    s = stats.select("_s").scalar()
    n = stats.select("_n").scalar()
    return totals.where(F.col(value) * n.cast("decimal(20,0)") > s)
