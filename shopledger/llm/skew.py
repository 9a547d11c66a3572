"""Joins on keys of which a few hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is frequent if it has at least this part of all rows, so at most this many are.
FREQUENT_PART = 1_000


def frequent_keys(counts: DataFrame, key: str, times: str, n_rows: int) -> DataFrame:
    """``key, parts``: the keys with at least a thousandth of ``n_rows``, and the parts to deal them into."""
    share = F.col(times) * FREQUENT_PART / max(1, n_rows)
    return counts.where(share >= 1).select(key, F.ceil(share).cast("int").alias("parts"))


def join_dealt(rows: DataFrame, found: DataFrame, key: str, spread_by: str, frequent: DataFrame, how: str,
               condition: Column | None = None) -> DataFrame:
    """``rows`` joined with ``found`` on ``key``, with the rows of frequent keys dealt into parts.

    A row's part follows from ``spread_by``; the matching rows of ``found`` go to every part.
    There are at most a thousand ``frequent`` keys, so those are broadcast.  Keys are not null.
    """
    parts = F.broadcast(frequent)
    dealt = rows.join(parts, key, "left").withColumn(
        "part", F.pmod(F.xxhash64(spread_by), F.coalesce("parts", F.lit(1)))).drop("parts")
    everywhere = found.join(parts, key, "left").withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts").withColumnRenamed(
        key, "other_key")
    same = (F.col(key) == F.col("other_key")) & (F.col("part") == F.col("other_part"))
    joined = dealt.join(everywhere, same if condition is None else same & condition, how)
    return joined.drop("part", "other_part", "other_key")
