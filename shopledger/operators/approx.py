"""Estimates that trade a bounded error for a single cheap pass.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), merged
  across tasks like any partial aggregate; memory per group is fixed by the
  target relative error
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``):
  each returned value is an actual input value whose rank is within
  n / accuracy of the requested rank
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.lines import distinct_lines


def approx_distinct_by(df: DataFrame, by: list[str], column: str, alias: str,
                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``column`` values per group (relative std. error ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))


def approx_quantiles_by(df: DataFrame, by: list[str], column: str, quantiles: dict[str, float],
                        accuracy: int = 10000) -> DataFrame:
    """Estimated quantiles of ``column`` per group; rank error at most n / accuracy."""
    q = F.percentile_approx(column, list(quantiles.values()), accuracy)
    return (df.where(F.col(column).isNotNull()).groupBy(*by).agg(q.alias("_q"))
            .select(*by, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]))


def frequent_values(lines: DataFrame, column: str, min_share: float, alias: str) -> DataFrame:
    """Values carried by at least ``min_share`` of the distinct lines, with line counts.

    Counts per value are partial aggregates (one row per value per task);
    the total line count is a scalar subquery over the same de-duplicated
    lines.  The counts are exact, so the result has no false positives.
    """
    base = distinct_lines(lines, [column])
    counts = base.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    total = base.agg(F.count(F.lit(1)).alias("_n")).select("_n").scalar()
    return (counts.where(F.col("_c") >= total * F.lit(min_share))
            .select(column, F.col("_c").cast("double").alias(alias)))
