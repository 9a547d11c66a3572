"""Stored tables: loads, deliveries, restarts, audits and reports that read them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck
from fixtures import full_line, tiny_lines
from shopledger.operators.lines import distinct_lines
from shopledger.operators.loads import append_delivery, typed_sales
from shopledger.operators.quality import AuditError, validate_lines
from shopledger.plans import star_reports
from shopledger.plans.sql_fragments import DISTINCT_LINES, ORDER_DATE, SHIP_DATE
from shopledger.sources.tables import LINE_COLUMNS, LINE_SCHEMA_DDL, retail_lines
from shopledger.sources.warehouse import TableExistsError, create_namespace


def test_sales_load_modes_and_unparsed_dates(spark, odd_dir, tmp_path):
    lines = retail_lines(spark, odd_dir)
    unparsed = star_reports.load_sales_table(lines, "load_test", str(tmp_path))
    distinct = lines.select("row_id").distinct().count()
    assert spark.table("load_test.sales").count() == distinct
    with pytest.raises(TableExistsError):
        star_reports.load_sales_table(lines, "load_test", str(tmp_path))
    star_reports.load_sales_table(lines, "load_test", str(tmp_path), mode="append")
    assert spark.table("load_test.sales").count() == distinct
    con = duck(odd_dir)
    for col, expr in (("order_date", ORDER_DATE), ("ship_date", SHIP_DATE)):
        assert unparsed[col] == con.sql(f"SELECT count(*) FROM {DISTINCT_LINES} "
                                        f"WHERE {col} IS NOT NULL AND {expr} IS NULL").fetchall()[0][0]


def test_deliveries_add_only_what_is_missing(spark, odd_dir, tmp_path):
    lines = retail_lines(spark, odd_dir)
    path = create_namespace(spark, "append_test", str(tmp_path)) + "/sales"
    early, late = lines.where("loaded_at < '2017-01-01'"), lines.where("loaded_at >= '2017-01-01'")
    first = append_delivery(early, "append_test.sales", path)
    assert first.appended_lines == first.table_lines == early.select("row_id").distinct().count()
    files = set(spark.table("append_test.sales").inputFiles())
    # As a stop between writing and publishing leaves it: only some files of the delivery are there.
    typed_sales(late).where("row_id % 3 = 0").write.mode("append").parquet(path)
    spark.catalog.refreshTable("append_test.sales")
    append_delivery(late, "append_test.sales", path)
    stored = spark.table("append_test.sales")
    assert stored.count() == stored.select("row_id").distinct().count() == lines.select("row_id").distinct().count()
    assert stored.exceptAll(typed_sales(lines)).count() == 0
    assert files < set(stored.inputFiles())  # nothing was rewritten
    assert append_delivery(late, "append_test.sales", path).appended_lines == 0
    assert append_delivery(late.limit(0), "append_test.sales", path).received_rows == 0
    # A session whose catalog has forgotten the table finds its lines again.
    spark.sql("DROP TABLE append_test.sales")
    assert append_delivery(early, "append_test.sales", path).appended_lines == 0


def test_star_is_audited_before_it_is_stored(spark, odd_dir, tmp_path):
    lines = retail_lines(spark, odd_dir)
    first = star_reports.store_star(lines, "star_test", str(tmp_path), buckets=4)
    again = star_reports.store_star(lines, "star_test", str(tmp_path), buckets=4)
    assert star_reports.current_star(spark, "star_test") == again != first
    counts = dict(star_reports.table_counts(spark, again).collect())
    assert counts == dict(star_reports.table_counts(spark, first).collect())
    assert counts["order_lines"] == lines.select("row_id").distinct().count()
    # A name made up for the test that is longer than its column allows.
    too_long = spark.createDataFrame(
        [full_line({"row_id": 1, "order_id": "O1", "customer_id": "C1", "customer_name": "x" * 101})], LINE_SCHEMA_DDL)
    with pytest.raises(AuditError, match="too_long_customer_name"):
        star_reports.store_star(too_long, "star_test", str(tmp_path))
    assert star_reports.current_star(spark, "star_test") == again


def test_insights_read_the_stored_tables_without_a_shuffle_by_customer(spark, sf_small, tmp_path):
    build = star_reports.store_star(retail_lines(spark, sf_small), "insight_test", str(tmp_path), buckets=4)
    lines, customers = (spark.table(f"{build}.{name}") for name in ("order_lines", "customers"))
    plan = lines.groupBy("customer_id").agg(F.sum("sales"), F.count_distinct("order_id")).join(
        customers.hint("merge"), "customer_id")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "retail_lines" not in plan
    # The feed is gone for the second report, and the stored tables answer it.
    report = star_reports.customer_sales_insights(spark, str(tmp_path / "no feed"), "insight_test")
    want = duck(sf_small).sql(star_reports.CUSTOMER_SALES_INSIGHTS_SQL).fetchall()
    assert sorted(map(tuple, report.collect()), key=repr) == sorted(want, key=repr)


def test_validation_counts_add_up(spark, odd_dir, tmp_path):
    lines = retail_lines(spark, odd_dir)
    result = star_reports.write_validation(lines, str(tmp_path))
    distinct = distinct_lines(lines, []).count()
    assert result.clean_lines + result.quarantined_lines == distinct
    assert result.repeats_dropped == lines.count() - distinct
    assert spark.read.parquet(result.quarantine_table).where("size(reasons) = 0").count() == 0


def test_tiny_feed_in_one_delivery(spark, tmp_path):
    path = create_namespace(spark, "tiny_test", str(tmp_path)) + "/sales"
    rows = tiny_lines()
    found = append_delivery(spark.createDataFrame(rows + rows[:3], LINE_SCHEMA_DDL), "tiny_test.sales", path)
    assert (found.received_rows, found.appended_lines, found.table_lines) == (12, 9, 9)


def test_tasks_do_not_look_for_copies_in_their_share_of_the_input(spark, odd_dir):
    """They would hold all of it in memory, as few lines are repeated."""
    lines = retail_lines(spark, odd_dir)
    for distinct in (typed_sales(lines), *validate_lines(lines, LINE_COLUMNS)):
        plan = distinct._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan
        assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_whole_lines_are_dealt_to_more_tasks_as_the_feed_grows(spark, monkeypatch):
    """A task would hold ever more of them otherwise."""
    rows = tiny_lines()
    lines = spark.createDataFrame(rows * 20, LINE_SCHEMA_DDL)
    monkeypatch.setattr("shopledger.operators.lines.LINES_PER_TASK", 1)
    for distinct in (typed_sales(lines), *validate_lines(lines, LINE_COLUMNS)):
        assert distinct.rdd.getNumPartitions() == 20 * len(rows)
