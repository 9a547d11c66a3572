"""CSV import/export and catalog cleaning on a tiny export with awkward values."""

from __future__ import annotations

import os
import tempfile

import pytest

from fixtures import CATALOG_TINY_CSV, write_text
from shopledger.operators import cleaning, profiling
from shopledger.operators.cleaning import MissingColumnError, clean_catalog
from shopledger.plans.catalog_reports import export_clean_catalog
from shopledger.plans import profiling_reports
from shopledger.sources.csv import read_csv


@pytest.fixture(scope="module")
def tiny(spark):
    return read_csv(spark, write_text(CATALOG_TINY_CSV, "listings.csv"))


def test_csv_keeps_quotes_and_line_breaks(tiny):
    assert tiny.count() == 4 and len(tiny.columns) == 9
    said = {r.title: r.what_customers_said for r in tiny.collect()}
    assert said["Mug"] == 'Good, "solid"'
    assert said["Lamp"] == "line one\nline two"
    assert dict(tiny.dtypes)["initial_price"] == "double"


def test_missing_tokens_are_null(tiny):
    got = {r.column_name: r.null_count for r in profiling.missing_counts(tiny).collect()}
    assert got["title"] == 0 and got["videos"] == 2
    assert all(v == 1 for k, v in got.items() if k not in ("title", "videos"))


def test_high_rated_excludes_boundary_and_missing(spark, tiny, tmp_path):
    tiny.write.parquet(str(tmp_path / "catalog_listings.parquet"))
    assert profiling_reports.high_rated_count(spark, str(tmp_path)).first()[0] == 2


def test_duplicates_appear_only_after_filling(spark, tiny):
    assert profiling.duplicate_count(tiny).first()[0] == 0
    assert clean_catalog(tiny).count() == tiny.count() - 1


def test_clean_catalog(tiny):
    out = clean_catalog(tiny)
    assert out.count() == 3 and len(out.columns) == 10
    amounts = sorted((r.total_amount for r in out.collect()), key=lambda v: (v is None, v))
    assert amounts == [20.0, 51.0, None]
    row = out.where("title = 'Lamp'").first()
    assert row.seller_information == "No Seller Info Available"
    assert row.variations == "No variations" and row.quantity == 2


def test_optional_discount_required_videos(spark, tiny):
    assert "discount" not in clean_catalog(tiny.drop("discount")).columns
    with pytest.raises(MissingColumnError):
        clean_catalog(tiny.drop("videos"))
    extra = clean_catalog(tiny.withColumnRenamed("rating", "stars"))
    assert "stars" in extra.columns


def test_export_round_trip(spark, tiny):
    import json
    target = os.path.join(tempfile.mkdtemp(prefix="sl-out-"), "clean")
    report = export_clean_catalog(tiny, target, report_path=target + "_report.json")
    with open(target + "_report.json") as fh:
        saved = json.load(fh)
    assert saved["duplicates_removed"] == 1 and saved["missing_before"]["videos"] == 2
    back = read_csv(spark, target)
    assert sorted(map(tuple, back.collect()), key=repr) == \
           sorted(map(tuple, clean_catalog(tiny).collect()), key=repr)
    assert report.duplicates_removed == 1 and report.rows_out == 3
    assert report.missing_after["seller_name"] == 0 and report.missing_after["discount"] == 0


def test_csv_scan_round_trips_the_export(spark, sf_small):
    from pyspark.sql import functions as F

    from shopledger.functions.missing import normalize_missing
    from shopledger.plans.catalog_reports import csv_scan
    from shopledger.sources.tables import catalog_listings

    back = csv_scan(spark, sf_small)
    raw = normalize_missing(catalog_listings(spark, sf_small))
    assert back.columns == raw.columns
    types = dict(back.dtypes)
    assert types["initial_price"] == "double" and types["is_available"] == "boolean"
    expected = raw.select(*[F.col(c).cast(types[c]).alias(c) for c in raw.columns])
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0


def test_declared_schema_nulls_misfits(spark):
    # Made-up rows: one price is not a number.
    path = write_text("sku,price\nA,1.5\nB,abc\nC,\n", "prices.csv")
    got = {r.sku: r.price for r in read_csv(spark, path, schema="sku string, price double").collect()}
    assert got == {"A": 1.5, "B": None, "C": None}
