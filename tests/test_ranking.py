"""The distributed rank and numbering agree with plain single-partition windows."""

from __future__ import annotations

import contextlib
import io
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopledger.operators.ranking import (global_rank, id_block_size, rank_filter, sequence_number,
                                          top_rows)


def _values(seed: int, n: int):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        r = rng.random()
        if r < 0.05:
            v = None
        elif r < 0.25:
            v = 7.5  # a hot value shared by many rows
        else:
            v = round(rng.uniform(-50, 500), rng.choice([0, 2, 4]))
        out.append((i, v))
    return out


@pytest.mark.parametrize("seed, buckets, descending", [(1, 4, True), (2, 16, True),
                                                       (3, 4, False), (4, 1, True)])
def test_global_rank_matches_window_rank(spark, seed, buckets, descending):
    df = spark.createDataFrame(_values(seed, 400), "id long, v double").withColumn(
        "v", F.col("v").cast("decimal(18,4)"))
    order = F.desc_nulls_last("v") if descending else F.asc_nulls_last("v")
    expected = df.withColumn("want", F.rank().over(Window.orderBy(order)))
    got = global_rank(expected, "v", "got", descending=descending, buckets=buckets)
    assert got.count() == 400
    assert got.where("got != want").count() == 0


def test_global_rank_empty_and_all_null(spark):
    empty = spark.createDataFrame([], "id long, v decimal(18,4)")
    assert global_rank(empty, "v").count() == 0
    nulls = spark.createDataFrame([(1, None), (2, None)], "id long, v decimal(18,4)")
    assert {r["rank"] for r in global_rank(nulls, "v").collect()} == {1}


def test_sequence_number_matches_row_number(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = None if rng.random() < 0.05 else rng.choice(["hot"] * 6 + ["a", "b", "c"])
        day = None if rng.random() < 0.1 else rng.randint(1, 5)
        rows.append((i * 3 + rng.randint(0, 2), key, day))
    df = spark.createDataFrame(rows, "id long, k string, d int").dropDuplicates(["id"])
    w = Window.partitionBy("k").orderBy(F.asc_nulls_first("d"), "id")
    expected = df.withColumn("want", F.row_number().over(w))
    got = sequence_number(expected, "k", "d", "id", "got", block=16)
    assert got.count() == expected.count()
    assert got.where("got != want").count() == 0


def test_rank_filter_keeps_ties_and_plans_a_group_limit(spark):
    df = spark.createDataFrame([("x", 5), ("x", 5), ("x", 3), ("y", 1), ("y", 0)], "k string, v int")
    out = rank_filter(df, 1, [F.desc("v")], partition_by=["k"])
    assert sorted((r.k, r.v) for r in out.collect()) == [("x", 5), ("x", 5), ("y", 1)]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    assert "WindowGroupLimit" in buf.getvalue()


def test_top_rows_removes_copies(spark):
    rows = [(1, 10.0), (1, 10.0), (2, 9.0), (3, 9.0), (3, 9.0), (4, 1.0)]
    df = spark.createDataFrame(rows, "row_id long, s double")
    got = [(r.row_id, r.s) for r in top_rows(df, 3, [F.desc("s")]).collect()]
    assert got == [(1, 10.0), (2, 9.0), (3, 9.0)]


def test_block_size_follows_id_density(spark):
    dense = spark.range(0, 4096).withColumnRenamed("id", "row_id")
    sparse = spark.range(0, 4096).selectExpr("id * 1000003 AS row_id")
    assert id_block_size(dense, "row_id", rows_per_block=64) == 64
    assert id_block_size(sparse, "row_id", rows_per_block=64) == -(-(4095 * 1000003 + 1) * 64 // 4096)
    assert id_block_size(spark.range(0).withColumnRenamed("id", "row_id"), "row_id") == 1


def test_sequence_number_with_sparse_ids(spark):
    rows = [(i * 7919 + (i % 5), "hot" if i % 3 else "cold", i % 4) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k string, d int")
    w = Window.partitionBy("k").orderBy(F.asc_nulls_first("d"), "id")
    expected = df.withColumn("want", F.row_number().over(w))
    got = sequence_number(expected, "k", "d", "id", "got")
    assert got.where("got != want").count() == 0
