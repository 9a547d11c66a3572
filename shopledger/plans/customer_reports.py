"""Customer and product reports: totals, rankings, extremes, sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.functions.money import as_double, exact_sum, half_away_round
from shopledger.operators.aggregates import above_average
from shopledger.operators.customers import customer_totals
from shopledger.operators.lines import distinct_lines
from shopledger.operators.ranking import (global_rank, id_block_size,
                                          rank_filter, sequence_number)
from shopledger.plans.sql_fragments import DISTINCT_LINES, ORDER_DATE, exact_sum as sql_sum
from shopledger.session import materialize
from shopledger.sources.tables import retail_lines

_TOTALS_SQL = f"""
WITH t AS (SELECT customer_id, {sql_sum('sales')} AS s FROM {DISTINCT_LINES} GROUP BY customer_id)"""
_NAMED_TOTALS_SQL = f"""
WITH t AS (SELECT customer_id, max(customer_name) AS customer_name, {sql_sum('sales')} AS s
           FROM {DISTINCT_LINES} WHERE customer_id IS NOT NULL GROUP BY customer_id)"""


def customer_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded total sales per customer_id (null id is a group), largest first."""
    totals = customer_totals(retail_lines(spark, data_dir))
    return (totals.select("customer_id", as_double("total_sales").alias("total_sales"))
            .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("customer_id")))


CUSTOMER_TOTALS_REPORT_SQL = _TOTALS_SQL + """
SELECT customer_id, s::DOUBLE AS total_sales FROM t ORDER BY total_sales DESC NULLS LAST"""


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer_id group ranked by total sales (ties share, gaps follow).

    Totals are materialized once, then ranked with ``global_rank``: in one
    task only when a bounded count shows at most a million groups, otherwise
    by value buckets, since customers grow with the data.
    """
    totals = materialize(customer_totals(retail_lines(spark, data_dir)))
    ranked = global_rank(totals, "total_sales", "sales_rank")
    return (ranked.select("customer_id", as_double("total_sales").alias("total_sales"),
                          "sales_rank")
            .orderBy("sales_rank", F.asc_nulls_first("customer_id")))


CUSTOMER_RANK_SQL = _TOTALS_SQL + """
SELECT customer_id, s::DOUBLE AS total_sales, rank() OVER (ORDER BY s DESC NULLS LAST) AS sales_rank
FROM t ORDER BY sales_rank, customer_id NULLS FIRST"""


def customer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by total sales, with names: the combined headline report.

    One row per non-null customer_id with its name, rounded total and rank
    (1 + customers with a strictly greater unrounded total).  Namesakes stay
    separate.  Ordered by rank, then customer_id.
    """
    totals = materialize(customer_totals(retail_lines(spark, data_dir), names=True,
                                         include_null_id=False))
    ranked = global_rank(totals, "total_sales", "sales_rank")
    return (ranked.select("customer_id", "customer_name",
                          as_double(half_away_round("total_sales")).alias("total_sales"),
                          "sales_rank")
            .orderBy("sales_rank", "customer_id"))


CUSTOMER_LEADERBOARD_SQL = _NAMED_TOTALS_SQL + """
SELECT customer_id, customer_name, round(s, 2)::DOUBLE AS total_sales,
       rank() OVER (ORDER BY s DESC NULLS LAST) AS sales_rank
FROM t ORDER BY sales_rank, customer_id"""


def top_ranked_customers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Customer_id groups ranked k or better; ties can give more than k rows.

    A rank filter: each map task forwards only its own top-k-ranked rows.
    """
    totals = customer_totals(retail_lines(spark, data_dir))
    best = rank_filter(totals, k, [F.desc_nulls_last("total_sales")], rank_col="sales_rank")
    return (best.select("customer_id", as_double("total_sales").alias("total_sales"),
                        F.col("sales_rank").cast("bigint").alias("sales_rank"))
            .orderBy("sales_rank", F.asc_nulls_first("customer_id")))


TOP_RANKED_CUSTOMERS_SQL = _TOTALS_SQL + """
SELECT * FROM (SELECT customer_id, s::DOUBLE AS total_sales,
                      rank() OVER (ORDER BY s DESC NULLS LAST) AS sales_rank FROM t)
WHERE sales_rank <= 3 ORDER BY sales_rank, customer_id NULLS FIRST"""


def top_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n customers with the greatest total sales, ties by customer_id."""
    totals = customer_totals(retail_lines(spark, data_dir), names=True, include_null_id=False)
    return (totals.where(F.col("total_sales").isNotNull())
            .orderBy(F.desc("total_sales"), F.asc("customer_id")).limit(n)
            .select("customer_id", "customer_name",
                    as_double("total_sales").alias("total_sales")))


TOP_CUSTOMERS_SQL = _NAMED_TOTALS_SQL + """
SELECT customer_id, customer_name, s::DOUBLE AS total_sales FROM t WHERE s IS NOT NULL
ORDER BY s DESC, customer_id LIMIT 5"""


def bottom_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n customers with the lowest total sales (null totals first), ties by id."""
    totals = customer_totals(retail_lines(spark, data_dir), names=True, include_null_id=False)
    return (totals.orderBy(F.asc_nulls_first("total_sales"), F.asc("customer_id")).limit(n)
            .select("customer_id", "customer_name",
                    as_double("total_sales").alias("total_sales")))


BOTTOM_CUSTOMERS_SQL = _NAMED_TOTALS_SQL + """
SELECT customer_id, customer_name, s::DOUBLE AS total_sales FROM t
ORDER BY s ASC NULLS FIRST, customer_id LIMIT 5"""


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose lines carry exactly one distinct order_id.

    Distinct counts and maxima ignore repeats, so no de-duplication pass is
    needed; the distinct count is planned as (customer, order) pairs, which
    spreads the hot account over many tasks.
    """
    lines = retail_lines(spark, data_dir).where(F.col("customer_id").isNotNull())
    per_customer = lines.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.count_distinct("order_id").alias("total_orders"))
    return per_customer.where(F.col("total_orders") == 1)


SINGLE_ORDER_CUSTOMERS_SQL = """
SELECT customer_id, max(customer_name) AS customer_name,
       count(DISTINCT order_id)::BIGINT AS total_orders
FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT order_id) = 1"""


def customers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer_id groups (null id included) whose total exceeds the mean group total.

    The totals feed both the mean and the filter, so they are materialized
    once instead of being recomputed by the scalar subquery.
    """
    totals = materialize(customer_totals(retail_lines(spark, data_dir)))
    return (above_average(totals, "total_sales")
            .select("customer_id", as_double("total_sales").alias("total_sales"))
            .orderBy(F.desc("total_sales"), F.asc_nulls_first("customer_id")))


CUSTOMERS_ABOVE_AVERAGE_SQL = _TOTALS_SQL + """
SELECT customer_id, s::DOUBLE AS total_sales FROM t
WHERE s * (SELECT count(s) FROM t) > (SELECT sum(s) FROM t) ORDER BY s DESC"""


def named_customers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named customers whose total exceeds the mean group total.

    The mean is taken over all customer_id groups, the null-id group
    included, before restricting the output to real customers.  The totals
    are materialized once, since both the mean and the filter read them.
    """
    totals = materialize(customer_totals(retail_lines(spark, data_dir), names=True))
    return (above_average(totals, "total_sales").where(F.col("customer_id").isNotNull())
            .select("customer_id", "customer_name",
                    as_double("total_sales").alias("total_sales"))
            .orderBy(F.desc("total_sales"), F.asc("customer_id")))


NAMED_CUSTOMERS_ABOVE_AVERAGE_SQL = f"""
WITH t AS (SELECT customer_id, max(customer_name) AS customer_name, {sql_sum('sales')} AS s
           FROM {DISTINCT_LINES} GROUP BY customer_id)
SELECT customer_id, customer_name, s::DOUBLE AS total_sales FROM t
WHERE customer_id IS NOT NULL AND s * (SELECT count(s) FROM t) > (SELECT sum(s) FROM t)
ORDER BY s DESC"""


def customer_highest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's largest single line by sales, with the name.

    Maxima ignore repeats: one aggregation over the raw lines, no
    de-duplication shuffle.
    """
    lines = retail_lines(spark, data_dir).where(F.col("customer_id").isNotNull())
    return (lines.groupBy("customer_id")
            .agg(F.max("customer_name").alias("customer_name"),
                 F.max("sales").alias("highest_order_value"))
            .orderBy(F.desc_nulls_last("highest_order_value"), F.asc("customer_id")))


CUSTOMER_HIGHEST_SALE_SQL = """
SELECT customer_id, max(customer_name) AS customer_name, max(sales) AS highest_order_value
FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY highest_order_value DESC NULLS LAST"""


def customer_max_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's highest-sales lines, every tied line kept.

    A per-customer rank filter (rank 1): each map task forwards only the
    best lines of each customer it holds, so the hot account costs a few
    rows in the shuffle.  Copies of a line tie with each other and are
    removed from the small result.
    """
    lines = retail_lines(spark, data_dir).where(
        F.col("customer_id").isNotNull() & F.col("sales").isNotNull())
    best = rank_filter(lines.select("row_id", "order_id", "customer_id", "sales"), 1,
                       [F.desc("sales")], partition_by=["customer_id"], rank_col="_r")
    return best.drop("_r").distinct()


CUSTOMER_MAX_LINES_SQL = f"""
SELECT row_id, order_id, customer_id, sales FROM {DISTINCT_LINES} l
WHERE customer_id IS NOT NULL AND sales IS NOT NULL
  AND sales = (SELECT max(sales) FROM {DISTINCT_LINES} m WHERE m.customer_id = l.customer_id)"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: distinct orders, lines, rounded sales and profit, first and
    last valid order date.

    Distinct lines are aggregated per (customer, order) and then per
    customer; the distinct-order count falls out of the first step, and each
    step aggregates partially inside the map tasks, so the hot account and
    any oversized order are spread over all tasks.
    """
    base = distinct_lines(retail_lines(spark, data_dir),
                          ["order_id", "customer_id", "order_date", "sales", "profit"],
                          where=F.col("customer_id").isNotNull())
    per_order = (base.withColumn("_d", parse_text_date("order_date"))
                 .groupBy("customer_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"),
                      exact_sum("sales").alias("_s"), exact_sum("profit").alias("_p"),
                      F.min("_d").alias("_first"), F.max("_d").alias("_last")))
    return (per_order.groupBy("customer_id")
            .agg(F.count("order_id").alias("order_count"),
                 F.sum("_lines").cast("bigint").alias("line_count"),
                 as_double(half_away_round(F.sum("_s"))).alias("total_sales"),
                 as_double(half_away_round(F.sum("_p"))).alias("total_profit"),
                 F.min("_first").alias("first_order_date"),
                 F.max("_last").alias("last_order_date")))


CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customer_id, count(DISTINCT order_id)::BIGINT AS order_count, count(*)::BIGINT AS line_count,
       round({sql_sum('sales')}, 2)::DOUBLE AS total_sales,
       round({sql_sum('profit')}, 2)::DOUBLE AS total_profit,
       min(d) AS first_order_date, max(d) AS last_order_date
FROM (SELECT *, {ORDER_DATE} AS d FROM {DISTINCT_LINES}) WHERE customer_id IS NOT NULL
GROUP BY customer_id"""


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's lines 1..n by order date (nulls first), then row_id.

    Every customer is numbered in (date, row-id block) pieces that are then shifted
    into place, so a hot account is spread over tasks.  The block width comes from one
    pass over the raw row_id column.
    """
    lines = retail_lines(spark, data_dir)
    block = id_block_size(lines, "row_id")
    base = distinct_lines(lines, ["customer_id", "order_id", "order_date", "sales"])
    dated = base.withColumn("order_date", parse_text_date("order_date"))
    numbered = sequence_number(dated, "customer_id", "order_date", "row_id", "order_number",
                               block=block)
    return numbered.select("row_id", "customer_id", "order_id", "order_date", "sales",
                           "order_number")


ORDER_SEQUENCE_SQL = f"""
SELECT row_id, customer_id, order_id, d AS order_date, sales,
       row_number() OVER (PARTITION BY customer_id ORDER BY d ASC NULLS FIRST, row_id) AS order_number
FROM (SELECT *, {ORDER_DATE} AS d FROM {DISTINCT_LINES})"""


def product_rank_in_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Products ranked k or better by total sales within their category.

    Totals per (category, product); then a per-category rank filter, which
    keeps only each map task's top-k-ranked products per category before the
    shuffle -- three categories never funnel all products into three tasks.
    """
    base = distinct_lines(retail_lines(spark, data_dir), ["category", "product_id", "sales"])
    totals = base.groupBy("category", "product_id").agg(exact_sum("sales").alias("_t"))
    best = rank_filter(totals, k, [F.desc_nulls_last("_t")], partition_by=["category"],
                       rank_col="category_rank")
    return (best.select("category", "product_id", as_double("_t").alias("total_sales"),
                        F.col("category_rank").cast("bigint").alias("category_rank"))
            .orderBy(F.asc_nulls_first("category"), "category_rank", "product_id"))


PRODUCT_RANK_IN_CATEGORY_SQL = f"""
SELECT * FROM (
  SELECT category, product_id, s::DOUBLE AS total_sales,
         rank() OVER (PARTITION BY category ORDER BY s DESC NULLS LAST) AS category_rank
  FROM (SELECT category, product_id, {sql_sum('sales')} AS s FROM {DISTINCT_LINES}
        GROUP BY category, product_id))
WHERE category_rank <= 10 ORDER BY category NULLS FIRST, category_rank, product_id"""


