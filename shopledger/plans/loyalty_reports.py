"""How customers come back: cohorts, loyalty scores and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.functions.money import as_double, exact_sum
from shopledger.operators.baskets import product_pairs
from shopledger.operators.lines import distinct_lines
from shopledger.operators.ranking import global_rank
from shopledger.plans.sql_fragments import DISTINCT_LINES, ORDER_DATE
from shopledger.plans.sql_fragments import exact_sum as sql_sum
from shopledger.session import materialize
from shopledger.sources.tables import retail_lines


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same order at least five times, and how much more often than chance."""
    return product_pairs(retail_lines(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT order_id, product_id FROM retail_lines),
     n AS (SELECT product_id, count(*) AS orders FROM c GROUP BY product_id),
     p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
           FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_id < b.product_id
           GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders * (SELECT count(DISTINCT order_id) FROM c) / (a.orders::DOUBLE * b.orders) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first order: how many of its customers order in each later month, and for how much.

    Lines are summed per customer and month first, so that a hot account is one row a month.
    """
    dated = distinct_lines(retail_lines(spark, data_dir), ["customer_id", "order_date", "sales"],
                           where=F.col("customer_id").isNotNull())
    monthly = materialize(
        dated.withColumn("month", F.trunc(parse_text_date("order_date"), "month")).where("month is not null")
        .groupBy("customer_id", "month").agg(exact_sum("sales").alias("sales")))
    cohorts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = monthly.join(cohorts, "customer_id").groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("sales").alias("cohort_sales"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_first"),
        "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"),
        as_double("cohort_sales").alias("cohort_sales"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT customer_id, sales, date_trunc('month', d)::DATE AS m
           FROM (SELECT *, {ORDER_DATE} AS d FROM {DISTINCT_LINES}) WHERE customer_id IS NOT NULL AND d IS NOT NULL),
     c AS (SELECT customer_id, min(m) AS cohort_month FROM l GROUP BY customer_id),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, m)::INTEGER AS months_since_first, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size::DOUBLE AS retention_rate, {sql_sum('sales')}::DOUBLE AS cohort_sales
FROM l JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, m, cohort_size"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on how recently, how often and for how much they buy.

    A score follows from the share of strictly worse customers.  Distinct values are ranked
    with their frequencies in parallel value ranges, so no task sorts all customers.
    """
    dated = distinct_lines(retail_lines(spark, data_dir), ["customer_id", "order_id", "order_date", "sales"],
                           where=F.col("customer_id").isNotNull())
    # By order first, so that a hot account's orders are counted in parallel.
    orders = dated.withColumn("day", parse_text_date("order_date")).groupBy("customer_id", "order_id").agg(
        F.max("day").alias("day"), exact_sum("sales").alias("sales"))
    customers = materialize(orders.groupBy("customer_id").agg(
        F.max("day").alias("last_day"), F.count("*").alias("order_count"), F.sum("sales").alias("total"))
        .where("last_day is not null"))
    newest, n, without_total = customers.agg(F.max("last_day"), F.count("*"), F.count_if(F.isnull("total"))).first()
    scored = customers.withColumn("recency_days", F.datediff(F.lit(newest), "last_day"))
    for value, score, more_is_worse in (("recency_days", "recency_score", True),
                                        ("order_count", "frequency_score", False), ("total", "monetary_score", False)):
        # The rank puts nulls last, but a customer without a total is worse than all others.
        worse = F.when(F.isnull(value), 0).otherwise(
            F.col("place") - 1 + (without_total if value == "total" else 0))
        scored = global_rank(scored, value, "place", descending=more_is_worse).withColumn(
            score, (1 + F.floor(5 * worse / n)).cast("int")).drop("place")
    return scored.select("customer_id", "recency_days", "order_count", as_double("total").alias("total_sales"),
                         "recency_score", "frequency_score", "monetary_score")


CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT customer_id, max(d) AS day, count(DISTINCT order_id) AS order_count, {sql_sum('sales')} AS s
           FROM (SELECT *, {ORDER_DATE} AS d FROM {DISTINCT_LINES})
           WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(d) IS NOT NULL),
     w AS (SELECT *, rank() OVER (ORDER BY day) - 1 AS r, rank() OVER (ORDER BY order_count) - 1 AS f,
                  rank() OVER (ORDER BY s NULLS FIRST) - 1 AS m, count(*) OVER () AS n FROM c)
SELECT customer_id, datediff('day', day, (SELECT max(day) FROM c))::INTEGER AS recency_days, order_count,
       s::DOUBLE AS total_sales, (1 + 5 * r // n)::INTEGER AS recency_score, (1 + 5 * f // n)::INTEGER AS frequency_score,
       (1 + 5 * m // n)::INTEGER AS monetary_score FROM w"""
