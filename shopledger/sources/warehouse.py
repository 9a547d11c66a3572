"""Stored tables in the session catalog.

Spark's own writers store the rows; this module only names places.  Nothing is deleted or
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableExistsError(RuntimeError):
    """Raised when a table is to be created that exists."""


def create_namespace(spark: SparkSession, namespace: str, root: str) -> str:
    """Create ``namespace`` unless it exists, with its tables under ``root``; returns their folder."""
    folder = f"{root.rstrip('/')}/{namespace}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{folder}'")
    return folder


def open_table(rows: DataFrame, table: str, path: str) -> None:
    """Create ``table`` with the columns of ``rows`` over the Parquet folder ``path``, unless it exists.

    Files that an earlier session left in the folder are kept, so a session whose catalog has
    forgotten the table finds its rows again.
    """
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    rows.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{path}'")
