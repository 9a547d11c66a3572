"""Exact money arithmetic and text-date parsing."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.functions.missing import MISSING_TOKENS, normalize_missing
from shopledger.functions.money import exact, half_away_round, rounded_mean


def test_parse_text_date_layouts(spark):
    cases = {"2016-01-31": dt.date(2016, 1, 31), "11/8/2016": dt.date(2016, 11, 8),
             "07/04/2015": dt.date(2015, 7, 4), "2016-02-30": None, "31/12/2016": None,
             "2015/07/04": None, "TBD": None, "N/A": None, "": None, " 2016-01-01": None,
             "2016-2-3": None, "20160-01-01": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_text_date("t").alias("d")).collect()}
    assert got == cases


def test_exact_decimal_of_stored_doubles(spark):
    df = spark.createDataFrame([(0.1235,), (123.4567,), (-3289.104,), (29826.08,)], "x double")
    got = [r.e for r in df.select(exact("x").alias("e")).collect()]
    assert got == [Decimal("0.1235"), Decimal("123.4567"), Decimal("-3289.1040"),
                   Decimal("29826.0800")]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([("1.005",), ("-0.005",), ("2.345",), ("-2.345",)], "x string")
    got = [r.r for r in df.select(half_away_round(F.col("x").cast("decimal(18,4)")).alias("r"))
           .collect()]
    assert got == [Decimal("1.01"), Decimal("-0.01"), Decimal("2.35"), Decimal("-2.35")]


def test_rounded_mean_is_exact(spark):
    rng = random.Random(11)
    groups = []
    for g in range(60):
        n = rng.randint(1, 40)
        groups += [(g, Decimal(rng.randint(-10**7, 10**7)) / Decimal(10**4)) for _ in range(n)]
    # Sums that land exactly on a half cent, where a rounded mean is easy to get wrong.
    groups += [(1000, Decimal("0.0050")), (1000, Decimal("0.0000")),
               (1001, Decimal("-0.0150")), (1001, Decimal("0.0000"))]
    df = spark.createDataFrame(groups, "g int, x decimal(18,4)")
    got = {r.g: r.m for r in df.groupBy("g").agg(
        rounded_mean(F.sum("x"), F.count("x")).alias("m")).collect()}
    want = {}
    for g, x in groups:
        s, n = want.get(g, (Decimal(0), 0))
        want[g] = (s + x, n + 1)
    for g, (s, n) in want.items():
        assert got[g] == (s / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), g


def test_missing_tokens(spark):
    rows = [(t, float("nan")) for t in MISSING_TOKENS] + [("ok", 1.0), (" NA", 2.0)]
    df = normalize_missing(spark.createDataFrame(rows, "t string, x double"))
    kept = [(r.t, r.x) for r in df.where("t is not null or x is not null").collect()]
    assert sorted(kept) == [(" NA", 2.0), ("ok", 1.0)]


def test_shuffle_partitions_grow_with_input():
    from shopledger.session import shuffle_partitions_for
    assert shuffle_partitions_for(10 * 1024 * 1024) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 100 * 4 * 1024
    assert shuffle_partitions_for(1024 ** 4) == 4096


def _expected_date(text):
    """The accepted layouts, decided in plain Python: yyyy-MM-dd or M/d/yyyy, real days only."""
    import re
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", text)
    if m:
        y, mo, d = (int(g) for g in m.groups())
    else:
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text)
        if not m:
            return None
        mo, d, y = (int(g) for g in m.groups())
    try:
        return dt.date(y, mo, d) if y >= 1 else None
    except ValueError:
        return None


def test_parse_text_date_matches_a_brute_force_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=400, database=None, derandomize=True)
    @given(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
           st.sampled_from(["iso", "us", "us0", "swap", "slash_iso", "junk"]))
    def collect(y, mo, d, layout):
        text = {"iso": f"{y:04d}-{mo:02d}-{d:02d}", "us": f"{mo}/{d}/{y:04d}",
                "us0": f"{mo:02d}/{d:02d}/{y:04d}", "swap": f"{d}/{mo}/{y:04d}",
                "slash_iso": f"{y:04d}/{mo:02d}/{d:02d}", "junk": f"{y}-{mo}-{d}x"}[layout]
        samples.append(text)

    collect()
    df = spark.createDataFrame([(t,) for t in samples], "t string")
    got = {r.t: r.d for r in df.select("t", parse_text_date("t").alias("d")).collect()}
    mismatches = [(t, got[t], _expected_date(t)) for t in samples if got[t] != _expected_date(t)]
    assert not mismatches, mismatches[:5]
