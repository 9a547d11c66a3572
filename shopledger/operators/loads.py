"""Typed sales tables that grow by deliveries.

A delivery is appended, never merged by rewriting.  Which of its lines are new follows from
the row ids that the table holds, so a delivery can be repeated, or started again after a
stop that left part of it behind: only what is missing is added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.lines import distinct_lines, tasks_for
from shopledger.operators.star import typed_dates
from shopledger.sources.tables import LINE_COLUMNS
from shopledger.sources.warehouse import open_table


@dataclass
class Delivery:
    received_rows: int
    appended_lines: int
    table_lines: int


def typed_sales(lines: DataFrame) -> DataFrame:
    """Distinct lines with all 22 columns, order and ship dates as real dates."""
    return typed_dates(distinct_lines(lines, LINE_COLUMNS, tasks=tasks_for(lines))).select(*LINE_COLUMNS)


def append_delivery(lines: DataFrame, table: str, path: str) -> Delivery:
    """Add the lines of a delivery that ``table`` does not hold yet; create it if it is not there.

    Copies of a line agree in ``loaded_at``, so only row ids from the delivery's own time are
    read back; Parquet skips the files of other deliveries by their statistics.
    """
    spark = lines.sparkSession
    delivery = typed_sales(lines)
    open_table(delivery, table, path)
    held = spark.table(table).count()
    begin, end, received = lines.agg(F.min("loaded_at"), F.max("loaded_at"), F.count("*")).first()
    if received:
        known = spark.table(table).where(F.col("loaded_at").between(F.lit(begin), F.lit(end))).select("row_id")
        delivery.join(known, "row_id", "left_anti").select(*LINE_COLUMNS).write.insertInto(table)
    spark.catalog.refreshTable(table)
    total = spark.table(table).count()
    return Delivery(received, total - held, total)
