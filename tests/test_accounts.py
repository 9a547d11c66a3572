"""Account groups, address periods and recommendations, on small made-up orders."""

from __future__ import annotations

from datetime import date

from shopledger.operators.accounts import account_groups, address_periods
from shopledger.operators.baskets import partners_in_reach, recommendations


def test_links_between_customers_chain(spark):
    rows = [("C", " Ann Lee", 1), ("B", "ann lee ", 1), ("B", "A. Lee", 2), ("A", "a. lee", 2), ("D", "Ann Lee", 3),
            ("E", None, 1), ("F", " ", 1), ("G", " ", 1), ("H", "Ann Lee", None), (None, "Ann Lee", 3)]
    lines = spark.createDataFrame(rows * 2, "customer_id string, customer_name string, postal_code int")
    found = {row.customer_id: (row.account_id, row.account_size) for row in account_groups(lines).collect()}
    assert found == dict.fromkeys("ABC", ("A", 3)) | {own: (own, 1) for own in "DEFGH"}
    assert account_groups(lines.limit(0)).count() == 0


def test_a_return_to_an_address_is_a_new_period(spark):
    day = [date(2016, 1, n) for n in range(1, 10)]
    rows = [(1, "A", day[0], 10), (2, "A", day[0], 20), (3, "A", day[3], 20), (4, "A", day[5], 10), (5, "A", day[8], 20),
            (6, "A", day[7], None), (7, "A", None, 30), (8, None, day[1], 30), (9, "B", day[4], 10)]
    lines = spark.createDataFrame(rows * 2, "row_id long, customer_id string, order_date date, postal_code int")
    assert sorted(tuple(row) for row in address_periods(lines).where("customer_id = 'A'").collect()) == [
        ("A", day[0], day[4], 20), ("A", day[5], day[7], 10), ("A", day[8], None, 20)]
    assert [tuple(row) for row in address_periods(lines).where("customer_id = 'B'").collect()] == [
        ("B", day[4], None, 10)]


def test_recommended_products_are_new_to_the_customer(spark):
    orders = [(f"C{n}", f"O{n}", product) for n in range(5) for product in ("P1", "P2", "P3")]
    rows = [*orders, ("new", "O5", "P1"), ("other", "O6", "P9"), (None, "O7", "P3")]
    lines = spark.createDataFrame(rows * 2, "customer_id string, order_id string, product_id string")
    # Eight orders; P1 and P2 meet in five of six and five, as do P1 and P3 in six and six.
    assert [tuple(row) for row in recommendations(lines).orderBy("recommendation_rank").collect()] == [
        ("new", "P2", 5 * 8 / 30, 1), ("new", "P3", 5 * 8 / 36, 2)]
    assert [row.product_id for row in recommendations(lines, best=1).collect()] == ["P2"]


def test_customers_meet_only_partners_that_can_be_among_the_best(spark):
    # 300 partners of one popular product; the first customer has the 20 best ones too, the others have nothing else.
    related = spark.range(1, 301).selectExpr(
        "'top' AS owned", "format_string('P%03d', id) AS other", "cast(1000 - id as decimal(38, 0)) AS exact", "1D AS lift")
    back = related.selectExpr("other AS owned", "owned AS other", "exact", "lift")
    rows = [(f"C{n:03}", "top") for n in range(100)] + [("C000", f"P{n:03}") for n in range(1, 21)]
    bought = spark.createDataFrame(rows, "customer_id string, product_id string")
    met = [(row.customer_id, row.other) for row in partners_in_reach(bought, related.union(back), best=10).collect()]
    assert {f"P{n:03}" for n in range(21, 31)} <= {other for own, other in met if own == "C000"}
    assert sorted(other for own, other in met if own == "C001") == [f"P{n:03}" for n in range(1, 11)]
    assert len(met) == 99 * 10 + 30 + 20
