"""The command line runs a named report and writes its result."""

from __future__ import annotations

import os
import tempfile

from shopledger.__main__ import main
from shopledger.plans.registry import REPORTS


def test_registry_names_callables():
    assert len(REPORTS) >= 80 and all(callable(f) for f in REPORTS.values())


def test_cli_writes_a_report(spark, sf_small, capsys):
    assert main(["list"]) == 0
    assert "customer_leaderboard" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="sl-cli-"), "leaderboard")
    assert main(["customer_leaderboard", sf_small, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["customer_id", "customer_name", "total_sales", "sales_rank"]
    assert written.count() == REPORTS["customer_leaderboard"](spark, sf_small).count()


def test_cli_writes_csv(spark, sf_small):
    from shopledger.sources.csv import read_csv

    out = os.path.join(tempfile.mkdtemp(prefix="sl-cli-"), "monthly")
    assert main(["monthly_sales_trend", sf_small, "--out", out, "--format", "csv"]) == 0
    back = read_csv(spark, out)
    assert back.columns == ["order_year", "order_month", "monthly_sales"]
    assert back.count() == REPORTS["monthly_sales_trend"](spark, sf_small).count()
