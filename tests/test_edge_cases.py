"""Reports on a tiny hand-built feed whose answers are known by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import tiny_lines, write_lines
from shopledger.plans import (customer_reports, line_queries, profiling_reports, quality_reports,
                              sales_reports, star_reports)


@pytest.fixture(scope="module")
def tiny_dir(spark):
    # Row 9 is delivered twice: a re-delivery must not change any result.
    rows = tiny_lines()
    return write_lines(spark, rows + [rows[-1]])


def ids(df, col="row_id"):
    return sorted(r[col] for r in df.collect())


def test_rank_ties_leave_gaps(spark, tiny_dir):
    got = [(r.customer_id, r.total_sales, r.sales_rank)
           for r in customer_reports.customer_rank(spark, tiny_dir).collect()]
    assert sorted(got) == [("C1", 2000.0, 1), ("C2", 2000.0, 1), ("C3", 500.0, 3),
                           ("C4", 500.0, 3), ("C5", 0.0, 5)]


def test_top_three_keeps_ties(spark, tiny_dir):
    got = customer_reports.top_ranked_customers(spark, tiny_dir)
    assert ids(got, "customer_id") == ["C1", "C2", "C3", "C4"]


def test_namesakes_merge_and_null_name_is_a_group(spark, tiny_dir):
    got = {r.customer_name: r.total_sales
           for r in sales_reports.top_customers_by_name(spark, tiny_dir).collect()}
    assert got == {"Ann Lee": 2000.0, "Bo Ray": 2000.0, "Cy Fox": 1000.0, None: 0.0}


def test_lines_above_mean_line(spark, tiny_dir):
    assert ids(line_queries.lines_above_average(spark, tiny_dir)) == [1, 2, 3, 4]


def test_customers_above_mean_total(spark, tiny_dir):
    got = customer_reports.named_customers_above_average(spark, tiny_dir)
    assert ids(got, "customer_id") == ["C1", "C2"]


def test_max_lines_keep_ties(spark, tiny_dir):
    assert ids(customer_reports.customer_max_lines(spark, tiny_dir)) == [3, 4, 6, 7, 8, 9]


def test_highest_sale_is_a_line_not_an_order(spark, tiny_dir):
    got = {r.customer_id: r.highest_order_value
           for r in customer_reports.customer_highest_sale(spark, tiny_dir).collect()}
    assert got["C1"] == 800.0


def test_single_order_customers(spark, tiny_dir):
    got = customer_reports.single_order_customers(spark, tiny_dir)
    assert ids(got, "customer_id") == ["C2", "C3", "C4"]


def test_sequence_follows_dates_not_text(spark, tiny_dir):
    got = customer_reports.order_sequence(spark, tiny_dir).where("customer_id = 'C1'")
    assert [r.row_id for r in got.orderBy("order_number").collect()] == [3, 1, 2]


def test_dimension_takes_independent_maxima(spark, tiny_dir):
    row = star_reports.customers_dimension_report(spark, tiny_dir).where(
        "customer_id = 'C1'").first()
    assert (row.city, row.state, row.region) == ("Tyler", "Washington", "West")


def test_date_range_by_date(spark, tiny_dir):
    row = profiling_reports.date_range(spark, tiny_dir).first()
    assert (row.first_order, row.last_order) == (dt.date(2014, 9, 9), dt.date(2017, 6, 2))


def test_date_filter_inclusive(spark, tiny_dir):
    assert ids(line_queries.filter_date_between(spark, tiny_dir)) == [1, 2, 3, 4, 5, 8, 9]


def test_region_compares_exactly(spark, tiny_dir):
    assert ids(line_queries.filter_region(spark, tiny_dir)) == [1, 2, 4, 5]


def test_sales_threshold_is_strict(spark, tiny_dir):
    assert ids(line_queries.filter_high_sales(spark, tiny_dir)) == [1, 2, 3, 4]


def test_sum_and_mean_by_category(spark, tiny_dir):
    totals = {r.category: r.total_sales
              for r in sales_reports.sales_by_category(spark, tiny_dir).collect()}
    means = {r.category: r.average_sales
             for r in sales_reports.avg_sales_by_category(spark, tiny_dir).collect()}
    assert totals == {"Technology": 2200.0, "Office Supplies": 1800.0, "Furniture": 1000.0}
    assert means == {"Technology": 1100.0, "Office Supplies": 600.0, "Furniture": 250.0}


def test_monthly_trend_skips_empty_months(spark, tiny_dir):
    got = [(r.order_year, r.order_month, r.monthly_sales)
           for r in sales_reports.monthly_sales_trend(spark, tiny_dir).collect()]
    assert got == [(2014, 9, 500.0), (2016, 1, 0.0), (2016, 2, 800.0), (2016, 11, 1200.0),
                   (2017, 1, 0.0), (2017, 6, 2500.0)]


def test_multi_line_orders(spark, tiny_dir):
    got = {(r.order_id, r.number_of_records)
           for r in quality_reports.repeated_order_ids(spark, tiny_dir).collect()}
    assert got == {("O1", 2), ("O3", 2)}


def test_missing_names(spark, tiny_dir):
    assert profiling_reports.missing_customer_names(spark, tiny_dir).first()[0] == 2
    assert profiling_reports.missing_product_names(spark, tiny_dir).first()[0] == 2


def test_loss_and_invalid_sales(spark, tiny_dir):
    assert ids(line_queries.loss_making_lines(spark, tiny_dir)) == [1, 8, 9]
    assert ids(line_queries.invalid_sales_lines(spark, tiny_dir)) == [8, 9]


def test_repeat_counted_once_in_raw_count(spark, tiny_dir):
    assert profiling_reports.row_count(spark, tiny_dir).first()[0] == 10
    assert star_reports.orders_fact(spark, tiny_dir).count() == 9


def test_null_customer_and_null_sales(spark):
    # Made-up lines: one without a customer id, one without sales.
    rows = tiny_lines([{"row_id": 10, "order_id": "O8", "order_date": "2016-03-01",
                        "customer_id": None, "customer_name": "Dee Null", "sales": 900.0},
                       {"row_id": 11, "order_id": "O9", "order_date": "2016-03-02",
                        "customer_id": "C6", "customer_name": "Eve Void", "sales": None}])
    d = write_lines(spark, rows)
    totals = {r.customer_id: r.total_sales
              for r in customer_reports.customer_totals_report(spark, d).collect()}
    assert totals[None] == 900.0 and totals["C6"] is None
    ranks = {r.customer_id: r.sales_rank
             for r in customer_reports.customer_leaderboard(spark, d).collect()}
    assert None not in ranks and ranks["C6"] == 6
    # The null-id group counts towards the mean (5900 / 6) but is never shown by name.
    named = customer_reports.named_customers_above_average(spark, d)
    assert ids(named, "customer_id") == ["C1", "C2"]
    bottom = customer_reports.bottom_customers(spark, d).first()
    assert bottom.customer_id == "C6"


def test_empty_feed(spark):
    d = write_lines(spark, [])
    assert customer_reports.customer_leaderboard(spark, d).count() == 0
    assert customer_reports.customer_rank(spark, d).count() == 0
    assert customer_reports.order_sequence(spark, d).count() == 0
    assert sales_reports.monthly_sales_trend(spark, d).count() == 0
    assert profiling_reports.date_range(spark, d).first() == (None, None)


def test_case_insensitive_collation_is_opt_in(spark, tiny_dir):
    from shopledger.operators.filters import predicate
    from shopledger.operators.lines import distinct_lines
    from shopledger.sources.tables import retail_lines

    lines = retail_lines(spark, tiny_dir)
    folded = distinct_lines(lines, ["region"], where=predicate(equals={"region": "West"},
                                                               collation="UTF8_LCASE"))
    assert ids(folded) == [1, 2, 4, 5, 7]


def test_names_from_a_stored_dimension_equal_the_fused_names(spark, tiny_dir):
    from shopledger.operators.customers import customer_names, customer_totals, with_names
    from shopledger.sources.tables import retail_lines

    lines = retail_lines(spark, tiny_dir)
    fused = customer_totals(lines, names=True, include_null_id=False)
    joined = with_names(customer_totals(lines, include_null_id=False), customer_names(lines))
    assert fused.exceptAll(joined.select(*fused.columns)).count() == 0
    assert fused.count() == joined.count() == 5


def test_views_for_spark_sql(spark, tiny_dir):
    from shopledger.sources.tables import register_views

    assert "distinct_lines" in register_views(spark, tiny_dir, names=("retail_lines",))
    by_sql = {r.category: float(r.total_sales) for r in spark.sql(
        "SELECT category, round(sum(CAST(sales AS DECIMAL(18,4))), 2) AS total_sales "
        "FROM distinct_lines GROUP BY category").collect()}
    by_report = {r.category: r.total_sales
                 for r in sales_reports.sales_by_category(spark, tiny_dir).collect()}
    assert by_sql == by_report
