"""Products bought together, cohorts and scores, on small made-up orders."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from fixtures import full_line, write_lines
from shopledger.operators import baskets
from shopledger.plans import loyalty_reports


@pytest.mark.parametrize("together", [7, 500])
def test_pairs_equal_counting_all_of_them(spark, monkeypatch, together):
    monkeypatch.setattr(baskets, "PAIRED_TOGETHER", together)
    orders = {f"O{i}": {f"P{p}" for p in range(60) if (p * i) % 7 < 3} for i in range(12)}
    orders["large"] = {f"P{p}" for p in range(100)}
    rows = [(order, product) for order, products in orders.items() for product in products] * 2
    found = baskets.product_pairs(spark.createDataFrame(rows + [("single", "P1")], "order_id string, product_id string"))
    single = Counter(product for products in [*orders.values(), {"P1"}] for product in products)
    pairs = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    want = {(a, b, n, single[a], single[b], n * 14 / (single[a] * single[b])) for (a, b), n in pairs.items() if n >= 5}
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(want) > 100
    assert {row[:5] for row in got} == {row[:5] for row in want}
    assert sum(row[5] for row in got) == pytest.approx(sum(row[5] for row in want))


def test_every_cohort_starts_complete(spark, sf_small):
    rows = loyalty_reports.customer_cohort_retention(spark, sf_small).collect()
    first = [row for row in rows if row.months_since_first == 0]
    assert len(first) == len({row.cohort_month for row in rows})
    assert all(row.active_customers == row.cohort_size for row in first)


def test_equal_customers_share_their_scores(spark, tmp_path):
    lines = [full_line({"row_id": i, "order_id": f"O{i}", "order_date": date, "customer_id": customer, "sales": sales})
             for i, (customer, date, sales) in enumerate([
                 ("A", "2016-01-01", 5.0), ("B", "2016-01-01", 5.0), ("C", "2016-03-01", None), ("D", "3/1/2016", 9.0),
                 ("D", "no date", 1.0), ("E", "no date", 7.0), (None, "2017-01-01", 7.0)])]
    found = {row.customer_id: tuple(row)[1:] for row in loyalty_reports.customer_rfm_scores(
        spark, write_lines(spark, lines)).collect()}
    assert found == {"A": (60, 1, 5.0, 1, 1, 2), "B": (60, 1, 5.0, 1, 1, 2), "C": (0, 1, None, 3, 1, 1),
                     "D": (0, 2, 10.0, 3, 4, 4)}
