"""Day-by-day maintenance of the customers dimension.

The feed is taken in batches by calendar date of ``loaded_at``.  Each day's lines become one
row per customer in a partition of their own, and a customer's attributes are the maxima over
all days (nulls ignored).  Since a maximum of maxima is the maximum, the table always equals
the dimension built from all merged days at once, and merging a day again changes nothing.
A day costs what its lines cost, whatever the table holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.star import CUSTOMER_ATTRIBUTES, build_dimension

DAY = "loaded_date"


def last_merged_day(spark: SparkSession, table: str) -> dt.date | None:
    """The last day that is merged completely, or None before the first."""
    try:
        return spark.read.parquet(f"{table}/merged").agg(F.max(DAY)).first()[0]
    except AnalysisException:  # nothing merged yet
        return None


def read_dimension(spark: SparkSession, table: str) -> DataFrame:
    """One row per customer with the maximum of each attribute over all merged days."""
    return build_dimension(spark.read.parquet(f"{table}/days"), "customer_id", CUSTOMER_ATTRIBUTES)


def upsert_customers(lines: DataFrame, table: str, until: dt.date | None = None) -> None:
    """Merge every day of ``lines`` that is not merged yet, up to ``until`` if given.

    The last merged day is merged again, because more of its lines may have arrived.  All
    pending days are written by one job, each to a partition of its own; the last of them is
    recorded after that, so a stop in between only means that they are merged again.
    """
    spark = lines.sparkSession
    last = last_merged_day(spark, table)
    pending = lines
    if last:
        pending = pending.where(F.col("loaded_at") >= F.lit(str(last)).cast("timestamp_ntz"))
    if until:
        pending = pending.where(F.col("loaded_at") < F.lit(str(until + dt.timedelta(days=1))).cast("timestamp_ntz"))
    pending = pending.withColumn(DAY, F.to_date("loaded_at"))
    newest = pending.agg(F.max(DAY)).first()[0]
    if newest is None:
        return
    merged = pending.where("customer_id is not null").groupBy(DAY, "customer_id").agg(
        *(F.max(name).alias(name) for name in CUSTOMER_ATTRIBUTES))
    merged.repartition(DAY).write.mode("append").partitionBy(DAY).parquet(f"{table}/days")
    spark.createDataFrame([(newest,)], f"{DAY} date").write.mode("append").parquet(f"{table}/merged")
