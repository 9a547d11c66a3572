"""A table of running totals, fed by a stream in update mode.

Every micro-batch brings the groups whose totals changed, and the newest batch of a group has
its current totals.  A replay after a restart adds the same rows to the same batch, which
changes no result, so nothing ever needs to be deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that stores each batch under ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Per key, the values of the newest batch.  ``schema`` is the DDL of the rows written."""
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*")
