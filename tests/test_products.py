"""Matching of texts, demand forecasts and categories, on small made-up products and listings."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.operators.categories import predict_categories
from shopledger.operators.forecasts import demand_forecast
from shopledger.operators.matching import sets_to_compare, similar_texts
from shopledger.plans.product_reports import listing_category_fill, product_demand_forecast
from shopledger.sources.tables import retail_lines


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_similar_texts_are_those_of_a_full_comparison(spark, least):
    choice = random.Random(7)
    # Few different words, so that many texts are alike; long texts differ in several of them.
    made = [[choice.choice("abcdefghij") for _ in range(choice.randint(1, 9))] for _ in range(120)]
    long = [f"w{n}" for n in range(40)]
    made += [[word for word in long if choice.random() < 0.93] for _ in range(20)]
    texts = [(str(n % 130), "-".join(choice.sample(words, len(words)))) for n, words in enumerate(made)]
    texts += [("odd", None), ("odd", ""), ("odd", " !? "), ("É", "ÉTÉ, 12"), ("é", "12 été")]
    expected = {}
    sets = [(own, set((text or "").lower().replace(",", "").replace(" ", "-").split("-")) - {"", "!?"}) for own, text in texts]
    for a, left in sets:
        for b, right in sets:
            if left and right and len(left & right) / len(left | right) >= least:
                expected[a, b] = max(expected.get((a, b), 0), len(left & right) / len(left | right))
    df = spark.createDataFrame(texts * 2, "id string, text string")
    assert {(row.left_id, row.right_id): row.similarity for row in similar_texts(df, df, least).collect()} == expected
    assert similar_texts(df, df.limit(0), least).count() == 0


def test_sets_that_only_share_common_words_are_not_compared(spark):
    # Five common words, and five that differ from set to set.
    rows = [(str(n), sorted([*"abcde", *(f"{n}-{m}" for m in range(5))])) for n in range(60)]
    sets = spark.createDataFrame(rows, "words_id string, words array<string>")
    met = {(row.words_left, row.words_right) for row in sets_to_compare(sets, sets, 0.8).collect()}
    assert {(own, own) for own, _ in rows} <= met
    assert len(met) < 2 * 60


def test_forecast_follows_level_and_season(spark):
    # Two years of A: 10 units a month, 40 in December; B is sold in the last month for the first time.
    rows = [("A", date(year, month, 5), 40 if month == 12 else 10) for year in (2015, 2016) for month in range(1, 13)]
    rows += [("A", date(2017, month, 9), 10) for month in (1, 2, 3)] + [("B", date(2017, 3, 1), None), ("C", None, 5)]
    lines = spark.createDataFrame(rows, "product_id string, order_date date, quantity int")
    found = {(row.product_id, row.forecast_month): (row.actual_units, row.forecast_units)
             for row in demand_forecast(lines).collect()}
    months = [date(2017, month, 1) for month in range(1, 7)]
    assert set(found) == {(product, month) for product in "AB" for month in months}
    assert [found["A", month][0] for month in months] == [10, 10, 10, None, None, None]
    assert [found["A", month][1] for month in months] == pytest.approx([10] * 6)
    assert [found["B", month] for month in months] == [(0, 0)] * 3 + [(None, 0)] * 3
    assert demand_forecast(lines.limit(0)).count() == 0


def test_forecast_beats_the_same_month_a_year_earlier(spark, sf_small):
    forecast = product_demand_forecast(spark, sf_small).where("actual_units is not null")
    lines = retail_lines(spark, sf_small).select("row_id", "product_id", "order_date", "quantity").distinct()
    later = F.add_months(F.trunc(parse_text_date("order_date"), "month"), 12).alias("forecast_month")
    repeated = lines.groupBy("product_id", later).agg(F.sum("quantity").alias("repeated"))
    errors = forecast.join(repeated, ["product_id", "forecast_month"], "left").agg(
        F.expr("sum(pow(forecast_units - actual_units, 2))").alias("own"),
        F.expr("sum(pow(coalesce(repeated, 0) - actual_units, 2))").alias("plain")).first()
    assert errors.own <= 0.9 * errors.plain


def test_categories_come_from_other_listings(spark, sf_small):
    kind = "listing_id string, title string, categories string"
    rows = [(f"L{n}", f"Brand{n} steel {word}", path) for n in range(12)
            for word, path in [[("Stapler", "Office"), ("Kettle", "Kitchen")][n % 2]]]
    rows += [("new", "KETTLE, red", None), ("new", "?", None)]
    found = {(row.listing_id, row.title): row.predicted_categories
             for row in predict_categories(spark.createDataFrame(rows * 2, kind)).collect()}
    assert len(found) == len(rows)
    assert found["new", "KETTLE, red"] == "Kitchen" and found["new", "?"] in ("Kitchen", "Office")
    assert all(found[own, title] == path for own, title, path in rows[:12])

    # A listing alone cannot tell its own category; two tell each other's.
    one = [("A", "Mug", "Kitchen"), ("A", "Mug", None), ("B", "Mug", None)]
    found = {(row.listing_id, row.categories): row.predicted_categories
             for row in predict_categories(spark.createDataFrame(one, kind)).collect()}
    assert found == {("A", "Kitchen"): None, ("A", None): None, ("B", None): "Kitchen"}
    for own in "CDEFGH":
        two = spark.createDataFrame([("A", "Mug", "Kitchen"), (own, "Mug", "Office")], kind)
        assert {row.listing_id: row.predicted_categories for row in predict_categories(two).collect()} == {
            "A": "Office", own: "Kitchen"}
    assert predict_categories(spark.createDataFrame([], kind)).count() == 0

    known = listing_category_fill(spark, sf_small).where("categories is not null")
    assert known.where("categories = predicted_categories").count() >= 0.85 * known.count()
