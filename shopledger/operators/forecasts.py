"""Forecasts of monthly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole years that the seasons are learned from, at most.
SEASON_YEARS = 3


def demand_forecast(lines: DataFrame, months: int = 3) -> DataFrame:
    """Units of every product in the last ``months`` known months and as many to come, with forecasts.

    ``lines`` has ``product_id``, ``order_date`` (a date) and ``quantity``, one row per order line;
    lines without a date do not count.  Returns ``product_id, forecast_month, actual_units,
    forecast_units``; actual units are null for months to come.

    A forecast is the product's mean monthly units over the last year, times the part that the
    calendar month has in the year's units of all products.  Known months are forecast from the
    lines before all of them, so that they test the method.
    """
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    monthly = lines.where("order_date is not null").groupBy("product_id", number.alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    # One row.
    last = F.broadcast(monthly.agg(F.max("month").alias("last")))
    aged = monthly.join(last).select("product_id", "last", "units", (F.col("last") - F.col("month")).alias("age"))

    # A target is a month by its age; ``known`` is the age of the newest month that its forecast may use.
    targets = F.explode(F.transform(F.sequence(F.lit(-months), F.lit(months - 1)), lambda age: F.struct(
        age.alias("target"), F.when(age >= 0, months).otherwise(0).alias("known"))))
    totals = aged.groupBy("age").agg(F.sum("units").alias("units"))
    oldest = F.broadcast(totals.agg(F.max("age").alias("oldest")))
    years = F.least(F.lit(SEASON_YEARS), F.floor((F.col("oldest") - F.col("known") + 1) / 12))
    in_years = F.col("age").between(F.col("known"), F.col("known") + 12 * years - 1)
    same_month = F.pmod(F.col("age") - F.col("target"), F.lit(12)) == 0
    # One row for each target.
    seasons = totals.join(oldest).select("*", targets.alias("t")).select("age", "units", "oldest", "t.*").groupBy(
        "target").agg((12 * F.sum(F.when(in_years & same_month, F.col("units")))
                       / F.nullif(F.sum(F.when(in_years, F.col("units"))), F.lit(0))).alias("season"))

    def mean_units(known: int):
        return F.sum(F.when(F.col("age").between(known, known + 11), F.col("units")).otherwise(0)) / 12

    products = aged.groupBy("product_id", "last").agg(
        mean_units(0).alias("recent"), mean_units(months).alias("before"),
        *(F.sum(F.when(F.col("age") == age, F.col("units")).otherwise(0)).alias(f"units_{age}")
          for age in range(months)))
    actual = F.array(*(f"units_{age}" for age in range(months)))
    month = F.col("last") - F.col("target")
    level = F.when(F.col("target") >= 0, F.col("before")).otherwise(F.col("recent"))
    return products.select("*", targets.alias("t")).select("*", "t.*").join(F.broadcast(seasons), "target").select(
        "product_id", F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1)).alias(
            "forecast_month"),
        F.when(F.col("target") >= 0, F.get(actual, F.col("target"))).alias("actual_units"),
        F.greatest(level * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).alias("forecast_units"))
