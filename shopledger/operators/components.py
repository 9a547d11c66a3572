"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per node that has a link to another node.

    ``component`` is the smallest node reachable.  Links may repeat, point
    either way or join a node to itself; links with a null end are ignored.

    Alternates the large-star and small-star steps: every node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour it
    knows.  The number of links never grows and the graph becomes a set of
    stars in a logarithmic number of passes.  Minima are partial aggregates and
    the joins are plain equi-joins, so a node with very many links is split by
    adaptive execution.  Each pass is checkpointed to the shared folder.
    """
    a, b = F.col(left), F.col(right)
    stars = materialize(links.where(a != b).select(F.greatest(a, b).alias("node"),
                                                   F.least(a, b).alias("low")).distinct())
    seen = _signature(stars)
    while True:
        stars = materialize(_small_star(_large_star(stars)))
        now = _signature(stars)
        if now == seen:
            return stars.select("node", F.col("low").alias("component"))
        seen = now


def _signature(stars: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    parts = F.xxhash64("node", "low")
    return tuple(stars.agg(F.count("*"), F.bit_xor(parts),
                           F.sum(F.shiftright(parts, 20))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.select("node", F.col("low").alias("other")).union(
        stars.select(F.col("low").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("node"), "low").distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("low").alias("least"))
    moved = stars.join(least, "node").where("low > least").select(
        F.col("low").alias("node"), F.col("least").alias("low"))
    return least.select("node", F.col("least").alias("low")).union(moved).distinct()
