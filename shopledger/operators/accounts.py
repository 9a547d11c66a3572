"""Customers over time: which IDs belong to one account, and where an account was shipped to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.components import connected_components


def account_groups(lines: DataFrame) -> DataFrame:
    """``customer_id, account_id, account_size`` of every customer ID in ``lines``.

    IDs that share a name (apart from letter case and outer spaces) and a postal code are
    linked, and links chain.  Each ID is linked to the smallest one with its name and code, not
    to all of them, so a name that very many IDs share costs one link for each.
    """
    name = F.lower(F.trim("customer_name"))
    named = lines.where(F.col("customer_id").isNotNull() & F.col("postal_code").isNotNull() & (name != "")).select(
        "customer_id", name.alias("name"), "postal_code").distinct()
    least = named.groupBy("name", "postal_code").agg(F.min("customer_id").alias("first_id"))
    links = named.join(least, ["name", "postal_code"]).select("customer_id", "first_id")
    accounts = connected_components(links, "customer_id", "first_id").withColumnRenamed("node", "customer_id")
    customers = lines.where("customer_id is not null").select("customer_id").distinct().join(
        accounts, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("account_id"))
    sizes = customers.groupBy("account_id").agg(F.count("*").alias("account_size"))
    return customers.join(sizes, "account_id").select("customer_id", "account_id", "account_size")


def address_periods(lines: DataFrame) -> DataFrame:
    """``customer_id, valid_from, valid_to, postal_code``: where each customer was shipped to, and when.

    ``lines`` has ``row_id, customer_id, order_date`` (a date) and ``postal_code``; lines that
    lack one are ignored.  The last line of a day decides.  A period lasts until the day before
    the next one, the last period has no end, and a return to an earlier address is a new one.
    """
    # A customer has at most one row a day from here on, however many lines it has.
    days = lines.dropna(subset=["customer_id", "order_date", "postal_code"]).groupBy("customer_id", "order_date").agg(
        F.max_by("postal_code", "row_id").alias("postal_code"))
    in_time = Window.partitionBy("customer_id").orderBy("order_date")
    moves = days.withColumn("before", F.lag("postal_code").over(in_time)).where(
        "before is null or before <> postal_code")
    return moves.select("customer_id", F.col("order_date").alias("valid_from"),
                        F.date_sub(F.lead("order_date").over(in_time), 1).alias("valid_to"), "postal_code")
