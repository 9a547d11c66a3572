"""Streaming ingestion and incremental maintenance survive restarts and repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import full_line, tiny_lines
from shopledger.operators.star import customers_dimension
from shopledger.sources.tables import LINE_SCHEMA_DDL
from shopledger.streaming.feed import line_stream
from shopledger.streaming.ingest import (CUSTOMER_SCHEMA, MONTHLY_SCHEMA, customer_totals_job,
                                         ingest_distinct_lines, monthly_sales_job)
from shopledger.streaming.update_sink import batch_writer, latest_rows
from shopledger.streaming.upsert import last_merged_day, read_dimension, upsert_customers


def _rows():
    # Made-up order lines for the test (see fixtures).
    rows = tiny_lines()
    late = full_line({"row_id": 10, "order_id": "O10", "order_date": "11/20/2016",
                      "customer_id": "C1", "customer_name": "Ann Lee", "sales": 55.5,
                      "loaded_at": dt.datetime(2018, 6, 1)})
    # Three deliveries: the second repeats row 2; the third repeats rows 1 and 9
    # and brings a line ordered long before it arrived.
    return [rows[:5], rows[5:] + [rows[1]], [rows[0], rows[8], late]]


def _deliver(spark, feed: str, rows):
    spark.createDataFrame(rows, LINE_SCHEMA_DDL).coalesce(1).write.mode("append").parquet(feed)


def _distinct(spark):
    return spark.createDataFrame([r for part in _rows() for r in part], LINE_SCHEMA_DDL).distinct()


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="sl-stream-")


def test_line_ingest_exactly_once_across_restart(spark, work):
    feed, sink, ckpt = (os.path.join(work, p) for p in ("feed", "sink", "ckpt"))
    deliveries = _rows()
    _deliver(spark, feed, deliveries[0])
    _deliver(spark, feed, deliveries[1])
    ingest_distinct_lines(line_stream(spark, feed), sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == 9
    _deliver(spark, feed, deliveries[2])  # arrives after the stop
    ingest_distinct_lines(line_stream(spark, feed), sink, ckpt).awaitTermination()
    out = spark.read.parquet(sink)
    assert out.count() == 10
    assert out.exceptAll(_distinct(spark)).count() == 0


def test_backlog_is_taken_in_several_batches(spark, work):
    feed, sink = os.path.join(work, "feed"), os.path.join(work, "sink")
    for rows in _rows():
        _deliver(spark, feed, rows)
    query = ingest_distinct_lines(line_stream(spark, feed, max_bytes_per_trigger=1), sink, os.path.join(work, "ckpt"))
    query.awaitTermination()
    assert len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == 3
    assert spark.read.parquet(sink).count() == 10


def test_monthly_and_customer_totals_across_restart(spark, work):
    feed = os.path.join(work, "feed")
    deliveries = _rows()
    _deliver(spark, feed, deliveries[0])
    monthly, totals = (os.path.join(work, name) for name in ("monthly", "totals"))
    for step in range(2):
        if step == 1:
            _deliver(spark, feed, deliveries[1])
            _deliver(spark, feed, deliveries[2])
        monthly_sales_job(line_stream(spark, feed, max_files_per_trigger=1), monthly,
                          os.path.join(work, "ck-m")).awaitTermination()
        customer_totals_job(line_stream(spark, feed, max_files_per_trigger=1), totals,
                            os.path.join(work, "ck-c")).awaitTermination()
    months = {(r.order_year, r.order_month): float(r.sales_sum) for r in
              latest_rows(spark, monthly, ["order_year", "order_month"], MONTHLY_SCHEMA).collect()}
    assert months[(2016, 11)] == 1255.5 and months[(2017, 6)] == 2500.0
    assert sum(months.values()) == 5055.5
    got = {r.customer_id: (r.line_count, float(r.sales_sum)) for r in
           latest_rows(spark, totals, ["customer_id"], CUSTOMER_SCHEMA).collect()}
    assert got == {"C1": (4, 2055.5), "C2": (2, 2000.0), "C3": (1, 500.0), "C4": (1, 500.0),
                   "C5": (2, 0.0)}


def test_a_replayed_batch_changes_nothing(spark, work):
    write, schema = batch_writer(work), "k string, v int"
    batch = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    write(batch.where("k = 'a'"), 0)  # as a stop in the middle of a write may leave it
    write(batch, 0)
    write(spark.createDataFrame([("a", 5)], schema), 1)
    write(batch, 0)  # replayed after a restart
    assert {r.k: r.v for r in latest_rows(spark, work, ["k"], schema).collect()} == {"a": 5, "b": 2}


def test_upsert_resumes_and_matches_one_shot(spark, work):
    rows = [r for part in _rows() for r in part]
    # Spread arrivals over several days so there are several batches.
    lines = spark.createDataFrame(rows, LINE_SCHEMA_DDL).withColumn(
        "loaded_at", F.col("loaded_at") + F.make_dt_interval(F.col("row_id") % 4))
    days = sorted(r.d for r in lines.select(F.to_date("loaded_at").alias("d")).distinct().collect())
    table = os.path.join(work, "customers")
    upsert_customers(lines, table, until=days[1])
    assert last_merged_day(spark, table) == days[1]
    partitions = {r[0] for r in spark.read.parquet(f"{table}/days").select("loaded_date").distinct().collect()}
    assert partitions == set(days[:2])  # one for each merged day
    upsert_customers(lines, table)
    upsert_customers(lines, table)  # merges the last day again, which changes nothing
    assert last_merged_day(spark, table) == days[-1]
    want, got = customers_dimension(lines), read_dimension(spark, table)
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()


def test_a_stopped_merge_is_taken_up_again(spark, work):
    lines = spark.createDataFrame([r for part in _rows() for r in part], LINE_SCHEMA_DDL)
    table = os.path.join(work, "customers")
    # As a stop before the record leaves it: some rows of a later day, and no day recorded.
    customers_dimension(lines.where("customer_id = 'C2'")).withColumn("loaded_date", F.lit(dt.date(2018, 6, 1))).write.partitionBy(
        "loaded_date").parquet(f"{table}/days")
    upsert_customers(lines, table)
    assert read_dimension(spark, table).exceptAll(customers_dimension(lines)).count() == 0
    assert read_dimension(spark, table).count() == customers_dimension(lines).count()


def test_lines_arriving_later_on_a_merged_day_are_merged(spark, work):
    lines = spark.createDataFrame(tiny_lines(), LINE_SCHEMA_DDL)  # all of one day
    table = os.path.join(work, "dimension")
    upsert_customers(lines.where("customer_id = 'C1'"), table)
    upsert_customers(lines, table)
    upsert_customers(lines.limit(0), table)
    assert {r.customer_id for r in read_dimension(spark, table).collect()} == {"C1", "C2", "C3", "C4", "C5"}
