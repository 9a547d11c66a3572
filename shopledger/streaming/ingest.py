"""Streaming jobs over the order-line feed.

All three jobs remove re-delivered lines with streaming de-duplication on
``row_id``.  Copies can arrive at any later time, so the set of seen ids is
kept in the state store without expiry (use the RocksDB provider, set by
``session.build_session``, for large state; it lives on executor disks and
is checkpointed incrementally).  Checkpoints make every job resumable: a
restart continues from the last committed offsets with the same state, so
no line is lost or counted twice.

* ``ingest_distinct_lines`` appends each new line once to a Parquet sink;
  Spark's file sink commits every batch atomically (exactly once).
* ``monthly_sales_job`` and ``customer_totals_job`` keep running totals in
  state and write each batch's changed groups to ``update_sink``.

Bounded state (``late_horizon_days``): instead of remembering every row_id
forever, a watermark on each line's event time -- its order date, or its
arrival time when that is earlier or the date is missing -- lets Spark drop
both the ids and any copy arriving after the horizon
(``dropDuplicatesWithinWatermark``).  Copies share their event time, so a
copy that outlives the stored id is late and dropped as such; repeats are
never counted twice.  The price: an *original* line whose event time is
already behind the watermark when it arrives is dropped too, so the horizon
must cover the longest lateness plus any disorder in arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopledger.functions.dates import parse_text_date
from shopledger.functions.money import MEASURE_TYPE
from shopledger.operators.aggregates import order_month_columns
from shopledger.streaming.update_sink import batch_writer

MONTHLY_SCHEMA = "order_year int, order_month int, sales_sum decimal(28,4)"
CUSTOMER_SCHEMA = ("customer_id string, line_count bigint, sales_sum decimal(28,4), "
                   "last_loaded_at timestamp_ntz")


def _start(writer, once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def distinct_stream(lines: DataFrame) -> DataFrame:
    """Each line once, however late its copies arrive; the seen ids are kept as state."""
    return lines.dropDuplicates(["row_id"])


def ingest_distinct_lines(lines: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every new distinct line to the Parquet folder ``sink``."""
    writer = (distinct_stream(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _start(writer, once)


def monthly_sales_job(lines: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running exact sales per (year, month) of order date.  A
    line updates its month however late it arrives."""
    monthly = (distinct_stream(lines).withColumns(order_month_columns())
               .groupBy("order_year", "order_month")
               .agg(F.sum(F.col("sales").cast(MEASURE_TYPE)).alias("sales_sum")))
    writer = (monthly.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
              .option("checkpointLocation", checkpoint))
    return _start(writer, once)


def customer_totals_job(lines: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running line count, exact sales and latest arrival per customer_id."""
    totals = (distinct_stream(lines).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("line_count"),
                   F.sum(F.col("sales").cast(MEASURE_TYPE)).alias("sales_sum"),
                   F.max("loaded_at").alias("last_loaded_at")))
    writer = (totals.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
              .option("checkpointLocation", checkpoint))
    return _start(writer, once)
