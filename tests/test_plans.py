"""The physical plans have the shape that keeps the reports scalable."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopledger.plans import (customer_reports, line_queries, quality_reports, sales_reports)


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("fn", [
    sales_reports.sales_by_category, sales_reports.monthly_sales_trend,
    sales_reports.customer_scorecard, customer_reports.customer_totals_report,
    customer_reports.order_sequence, customer_reports.customer_max_lines,
    line_queries.filter_date_between, quality_reports.sales_line_quarantine,
    quality_reports.address_conformance])
def test_no_python_in_plans(spark, sf_small, fn):
    text = plan(fn(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_filter_is_pushed_into_the_scan(spark, sf_small):
    text = plan(line_queries.filter_region(spark, sf_small))
    assert "EqualTo(region,West)" in text


def test_only_needed_columns_are_read(spark, sf_small):
    text = plan(sales_reports.sales_by_category(spark, sf_small))
    assert "ReadSchema: struct<row_id:bigint,category:string,sales:double>" in text


@pytest.mark.parametrize("fn", [sales_reports.top_products, sales_reports.top_states,
                                customer_reports.top_customers])
def test_top_k_without_global_sort(spark, sf_small, fn):
    assert "TakeOrderedAndProject" in plan(fn(spark, sf_small))


@pytest.mark.parametrize("fn", [customer_reports.customer_max_lines,
                                customer_reports.top_ranked_customers,
                                customer_reports.product_rank_in_category,
                                line_queries.top_sales_lines])
def test_rank_filters_limit_before_the_shuffle(spark, sf_small, fn):
    text = plan(fn(spark, sf_small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scorecard_aggregates_partially(spark, sf_small):
    text = plan(sales_reports.customer_scorecard(spark, sf_small))
    # De-duplication, per (name, order) and per name: each exchange is fed by a
    # partial aggregate, so no key -- however hot -- is gathered into one task.
    assert text.count("hashpartitioning(") == 3
    assert text.count("partial_sum") >= 2 and "SinglePartition" not in text


def test_small_lookup_is_broadcast(spark, sf_small):
    assert "BroadcastHashJoin" in plan(quality_reports.address_conformance(spark, sf_small))


@pytest.mark.parametrize("fn, columns", [
    (line_queries.top_sales_lines, "row_id:bigint,sales:double"),
    (line_queries.preview_head, "row_id:bigint"), (line_queries.preview_tail, "row_id:bigint")])
def test_top_lines_are_chosen_by_key_before_they_are_read(spark, sf_small, fn, columns):
    assert f"ReadSchema: struct<{columns}>" in plan(fn(spark, sf_small))
