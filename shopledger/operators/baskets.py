"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.session import materialize

# Products of an order that one row pairs with the others.
PAIRED_TOGETHER = 500


def product_pairs(lines: DataFrame, least_orders: int = 5) -> DataFrame:
    """Pairs of products that at least ``least_orders`` orders contain, with their lift.

    ``lines`` has ``order_id`` and ``product_id``; repeats do not matter.  Returns
    ``product_a, product_b`` (in binary order), ``pair_orders, orders_a, orders_b, lift``.

    A pair cannot be in more orders than either product, so rare products go before any are
    paired.  A very large order is cut into blocks of products, and every two blocks are
    paired by a row of their own, so no task holds all pairs of an order.
    """
    contents = lines.select("order_id", "product_id").distinct()
    common = contents.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= least_orders)
    kept = contents.join(common.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count("*").alias("products")).where("products > 1").select(
        "order_id", F.ceil(F.col("products") / PAIRED_TOGETHER).cast("int").alias("blocks"))
    dealt = kept.join(sizes, "order_id").withColumn("own", F.pmod(F.hash("product_id"), F.col("blocks")))
    # Every block meets every block, itself included; the lower number comes first.
    met = dealt.select("order_id", "product_id", "own",
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.struct("own", "product_id").alias("product"))
    blocks = met.groupBy("order_id", "low", "high").agg(F.collect_list("product").alias("products"))
    pairs = (blocks.select("low", "high", F.explode("products").alias("a"), "products")
             .select("low", "high", "a", F.explode("products").alias("b"))
             .where("a.own = low and b.own = high and (low < high or a.product_id < b.product_id)")
             .select(F.least("a.product_id", "b.product_id").alias("product_a"),
                     F.greatest("a.product_id", "b.product_id").alias("product_b")))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("pair_orders")).where(
        F.col("pair_orders") >= least_orders)
    orders = {side: common.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
              for side in ("a", "b")}
    # One row.
    total = F.broadcast(lines.agg(F.count_distinct("order_id").alias("n")))
    lift = F.col("pair_orders") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.join(orders["a"], "product_a").join(orders["b"], "product_b").join(total).select(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift"))


def _section(place: str) -> Column:
    """The section of a list that holds ``place``: the first has 15 places, and each further one doubles the list."""
    return F.greatest(F.length(F.bin(place)) - 4, F.lit(0))


def partners_in_reach(bought: DataFrame, related: DataFrame, best: int) -> DataFrame:
    """``customer_id, other, exact, lift``: the partners that can be among the ``best`` for a customer.

    ``bought`` has distinct ``customer_id, product_id``, and ``related`` has ``owned, other, exact, lift``.

    A popular product has very many partners and very many buyers, so a customer meets only the
    beginning of its list.  Whatever stands before one of the customer's ``best`` products, in the
    list that gives its score, is at least as good or already bought.  So that product is among
    the first ``best`` partners and as many more as the customer has other products.
    """
    by_strength = Window.partitionBy("owned").orderBy(F.desc("exact"), "other")
    partners = materialize(related.withColumn("place", F.row_number().over(by_strength))
                           .withColumnRenamed("owned", "product_id"))
    lists = partners.groupBy("product_id").agg(F.max("place").alias("partners"))
    paired = bought.join(lists, "product_id")
    reach = paired.groupBy("customer_id").agg((F.count("*") + best - 1).alias("reach"))
    # Lists are read in sections that double in length, so few rows beyond the reach are met.
    met = paired.join(reach, "customer_id").withColumn("reach", F.least("reach", "partners")).withColumn(
        "section", F.explode(F.sequence(F.lit(0), _section("reach"))))
    return met.join(partners.withColumn("section", _section("place")), ["product_id", "section"]).where(
        "place <= reach").select("customer_id", "other", "exact", "lift")


def recommendations(lines: DataFrame, best: int = 10, least_orders: int = 5) -> DataFrame:
    """The ``best`` products for each customer among those that go with one it has bought.

    ``lines`` has ``customer_id``, ``order_id`` and ``product_id``; repeats do not matter.
    Returns ``customer_id, product_id, score, recommendation_rank``.  The score is the greatest
    lift over the customer's products (see ``product_pairs``), and equal scores go by product.
    """
    bought = lines.where("customer_id is not null").select("customer_id", "product_id").distinct()
    # Rounded lifts may tie where exact ones do not, so 33 decimals of pair_orders / (orders_a * orders_b) decide.
    pairs = product_pairs(lines, least_orders).withColumn(
        "chance", F.expr("cast(orders_a as decimal(19, 0)) * cast(orders_b as decimal(19, 0))")).withColumn(
        "scaled", F.expr(f"cast(pair_orders as decimal(19, 0)) * {10 ** 18}BD"))
    exact = F.expr(f"cast(cast(scaled div chance as decimal(19, 0)) * {10 ** 15}BD"
                   f" + (scaled % chance) * {10 ** 15}BD div chance as decimal(38, 0))")
    related = pairs.select(exact.alias("exact"), "lift", F.explode(F.array(
        F.struct(F.col("product_a").alias("owned"), F.col("product_b").alias("other")),
        F.struct(F.col("product_b").alias("owned"), F.col("product_a").alias("other")))).alias("pair")).select(
        "exact", "lift", "pair.*")
    candidates = (partners_in_reach(bought, related, best)
                  .groupBy("customer_id", F.col("other").alias("product_id"))
                  .agg(F.max("exact").alias("exact"), F.max("lift").alias("score"))
                  .join(bought, ["customer_id", "product_id"], "left_anti"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("exact"), "product_id")
    return candidates.withColumn("recommendation_rank", F.row_number().over(order)).where(
        F.col("recommendation_rank") <= best).select("customer_id", "product_id", "score", "recommendation_rank")
