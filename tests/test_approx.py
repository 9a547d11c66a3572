"""Estimates stay within their stated error bounds (checked against exact answers)."""

from __future__ import annotations

import math
import os

import pytest

from conftest import data_root, duck
from shopledger.plans import approx_reports
from shopledger.plans.sql_fragments import DISTINCT_LINES


@pytest.fixture(params=["sf0.01", "odd"])
def sf_mid(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def test_distinct_customers_within_five_percent(spark, sf_mid):
    got = {r.region: r.estimated_customers for r in
           approx_reports.approx_distinct_customers_by_region(spark, sf_mid).collect()}
    exact = dict(duck(sf_mid).sql(
        "SELECT region, count(DISTINCT customer_id) FROM retail_lines GROUP BY region").fetchall())
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, sf_mid):
    con = duck(sf_mid)
    got = approx_reports.approx_sales_quantiles(spark, sf_mid).collect()
    for row in got:
        values = [v for (v,) in con.sql(
            f"SELECT sales FROM {DISTINCT_LINES} WHERE category = ? AND sales IS NOT NULL "
            "ORDER BY sales", params=[row.category]).fetchall()]
        n = len(values)
        slack = math.ceil(0.01 * n)
        for name, q in approx_reports.SALES_QUANTILES.items():
            want = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert positions and min(abs(p - want) for p in positions) <= slack


def test_frequent_products(spark, sf_mid):
    con = duck(sf_mid)
    counts = dict(con.sql(f"SELECT product_id, count(*) FROM {DISTINCT_LINES} GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.product_id: r.est_line_count
           for r in approx_reports.approx_top_products(spark, sf_mid).collect()}
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in got
        if c < 0.005 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total
