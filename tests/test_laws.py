"""Laws the reports must obey, checked on the table copy with nulls and repeats."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.operators import profiling
from shopledger.operators.aggregates import monthly_totals, order_month_columns
from shopledger.operators.lines import distinct_lines
from shopledger.operators.quality import validate_lines
from shopledger.operators.loads import typed_sales
from shopledger.plans import customer_reports, sales_reports, star_reports
from shopledger.sources.tables import LINE_COLUMNS, catalog_listings, retail_lines


def _exact_total(df, col):
    return df.agg(F.sum(F.col(col).cast("decimal(18,4)"))).first()[0] or Decimal(0)


def test_customer_totals_add_up(spark, odd_dir):
    lines = distinct_lines(retail_lines(spark, odd_dir), ["sales"])
    totals = customer_reports.customer_totals_report(spark, odd_dir)
    assert _exact_total(totals, "total_sales") == _exact_total(lines, "sales")


def test_category_months_add_up_to_months(spark, odd_dir):
    lines = retail_lines(spark, odd_dir)
    base = distinct_lines(lines, ["order_date", "category", "sales"])
    dated = base.withColumns(order_month_columns())
    per_cat = dated.groupBy("order_year", "order_month", "category").agg(
        F.sum(F.col("sales").cast("decimal(18,4)")).alias("s"))
    rolled = per_cat.groupBy("order_year", "order_month").agg(F.sum("s").alias("s"))
    per_month = dated.groupBy("order_year", "order_month").agg(
        F.sum(F.col("sales").cast("decimal(18,4)")).alias("s"))
    assert rolled.exceptAll(per_month).count() == 0 and per_month.exceptAll(rolled).count() == 0
    assert monthly_totals(lines).count() == per_month.count()


def test_typed_load_keeps_lines_and_sums(spark, odd_dir):
    lines = retail_lines(spark, odd_dir)
    typed = typed_sales(lines)
    assert typed.count() == lines.select("row_id").distinct().count()
    for c in ("sales", "profit"):
        assert _exact_total(typed, c) == _exact_total(distinct_lines(lines, [c]), c)
    assert typed.agg(F.sum("quantity")).first()[0] == \
        distinct_lines(lines, ["quantity"]).agg(F.sum("quantity")).first()[0]


def test_validation_partitions_the_distinct_lines(spark, odd_dir):
    lines = retail_lines(spark, odd_dir)
    clean, bad = validate_lines(lines, LINE_COLUMNS)
    distinct = lines.select("row_id").distinct()
    ids = clean.select("row_id").unionByName(bad.select("row_id"))
    assert ids.count() == distinct.count()
    assert ids.exceptAll(distinct).count() == 0


def test_duplicates_plus_distinct_rows_are_all_rows(spark, odd_dir):
    listings = catalog_listings(spark, odd_dir)
    dupes = profiling.duplicate_count(listings).first()[0]
    assert dupes + listings.distinct().count() == listings.count()


def test_deduplication_is_idempotent(spark, odd_dir):
    once = distinct_lines(retail_lines(spark, odd_dir), LINE_COLUMNS)
    twice = distinct_lines(once, LINE_COLUMNS)
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0


@pytest.mark.parametrize("report", [customer_reports.customer_leaderboard,
                                    customer_reports.order_sequence,
                                    sales_reports.customer_scorecard])
def test_repartitioned_input_gives_the_same_result(spark, odd_dir, report):
    folder = tempfile.mkdtemp(prefix="sl-parts-")
    (retail_lines(spark, odd_dir).repartition(7)
     .write.parquet(os.path.join(folder, "retail_lines.parquet")))
    a = report(spark, odd_dir)
    b = report(spark, folder)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_star_keys_are_unique(spark, odd_dir):
    star = star_reports.build_star(retail_lines(spark, odd_dir))
    for name, key in (("customers", "customer_id"), ("products", "product_id"),
                      ("order_lines", "row_id")):
        t = star[name]
        assert t.where(F.col(key).isNull()).count() == 0
        assert t.count() == t.select(key).distinct().count()


def test_totals_survive_the_star_split(spark, odd_dir):
    lines = retail_lines(spark, odd_dir)
    star = star_reports.build_star(lines)
    fact, customers = star["order_lines"], star["customers"]
    distinct = distinct_lines(lines, ["sales", "profit", "customer_id"])
    for c in ("sales", "profit"):
        assert _exact_total(fact, c) == _exact_total(distinct, c)
    with_customer = fact.where(F.col("customer_id").isNotNull())
    joined = with_customer.join(customers, "customer_id", "inner")
    assert joined.count() == with_customer.count()
    assert _exact_total(joined, "sales") == _exact_total(with_customer, "sales")
