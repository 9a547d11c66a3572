"""Every report with equivalent SQL returns exactly what the SQL returns.

Each plans module pairs a report function ``name`` with ``NAME_SQL``.  The
report runs on Spark, the SQL on DuckDB over the same Parquet files; the
results must be equal as multisets of rows, and where the report defines a
row order, the ordering columns must come out in the same sequence.
"""

from __future__ import annotations

import importlib

import pytest

from conftest import duck, rows_of, sql_rows

MODULES = ("sales_reports", "line_queries", "customer_reports", "profiling_reports",
           "quality_reports", "loyalty_reports", "account_reports", "product_reports", "star_reports",
           "catalog_reports", "streaming_reports")

# Reports whose output order is defined, with the columns fixing that order
# (ties in other columns may come in any order).
ORDERED = {
    "sales_by_category": ["total_sales"], "profit_by_category": ["total_profit"],
    "sales_by_region": ["total_sales"], "quantity_by_category": ["total_quantity"],
    "monthly_sales_trend": ["order_year", "order_month"],
    "monthly_category_sales": ["order_year", "order_month", "category"],
    "late_line_report": ["order_year", "order_month"],
    "top_customers_by_name": None, "top_products": None, "top_states": None,
    "top_categories": None, "customer_scorecard": None,
    "customer_totals_report": ["total_sales"], "customer_rank": ["sales_rank"],
    "customer_leaderboard": None, "top_ranked_customers": ["sales_rank"],
    "top_customers": None, "bottom_customers": None,
    "customers_above_average": ["total_sales"], "named_customers_above_average": ["total_sales"],
    "customer_highest_sale": ["highest_order_value"],
    "product_rank_in_category": ["category", "category_rank"],
    "sort_sales_desc": ["sales"], "sort_profit_desc": ["profit"], "sort_profit_asc": ["profit"],
    "top_sales_lines": None, "preview_head": None, "preview_tail": None,
    "schema_profile": None,
}


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"shopledger.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


def _check(spark, data_dir, fn, sql):
    df = fn(spark, data_dir)
    got = rows_of(df)
    expected = sql_rows(duck(data_dir), sql)
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    name = fn.__name__
    if name in ORDERED:
        cols = ORDERED[name]
        if cols is None:
            assert got == expected
        else:
            idx = [df.columns.index(c) for c in cols]
            assert [tuple(r[i] for i in idx) for r in got] == \
                   [tuple(r[i] for i in idx) for r in expected]


def test_every_report_has_a_function():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("fn, sql", PAIRS)
def test_report_matches_sql_small(spark, sf_small, fn, sql):
    _check(spark, sf_small, fn, sql)


@pytest.mark.parametrize("fn, sql", PAIRS)
def test_report_matches_sql_odd_rows(spark, odd_dir, fn, sql):
    _check(spark, odd_dir, fn, sql)
