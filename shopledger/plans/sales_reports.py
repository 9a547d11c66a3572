"""Grouped sales reports over the order-line feed.

Every report counts each delivered line once (re-deliveries removed), sums
exactly, and rounds half away from zero after aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.functions.money import as_double, half_away_round
from shopledger.functions.money import rounded_mean as exact_mean
from shopledger.operators.aggregates import (count_above, finish_mean, integer_total_by,
                                             mean_by, mean_parts, monthly_totals,
                                             rounded_total, sum_above, top_groups, total_by)
from shopledger.operators.lines import distinct_lines
from shopledger.plans.sql_fragments import (DISTINCT_LINES, ORDER_DATE, SHIP_DATE, exact_sum,
                                            rounded_mean, rounded_sum)
from shopledger.sources.tables import retail_lines

# Thresholds of the filtered summaries.
CATEGORY_SALES_THRESHOLD = 650000
REGION_LINE_THRESHOLD = 1100
LATE_AFTER_DAYS = 30
SHIPPED_LATE_AFTER_DAYS = 5


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per product category, largest first."""
    return (total_by(retail_lines(spark, data_dir), ["category"], "sales", "total_sales")
            .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("category")))


SALES_BY_CATEGORY_SQL = f"""
SELECT category, {rounded_sum('sales')} AS total_sales
FROM {DISTINCT_LINES} GROUP BY category ORDER BY total_sales DESC NULLS LAST"""


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total profit per product category, largest first."""
    return (total_by(retail_lines(spark, data_dir), ["category"], "profit", "total_profit")
            .orderBy(F.desc_nulls_last("total_profit"), F.asc_nulls_first("category")))


PROFIT_BY_CATEGORY_SQL = f"""
SELECT category, {rounded_sum('profit')} AS total_profit
FROM {DISTINCT_LINES} GROUP BY category ORDER BY total_profit DESC NULLS LAST"""


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per region as stored (case and spaces count), largest first."""
    return (total_by(retail_lines(spark, data_dir), ["region"], "sales", "total_sales")
            .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("region")))


SALES_BY_REGION_SQL = f"""
SELECT region, {rounded_sum('sales')} AS total_sales
FROM {DISTINCT_LINES} GROUP BY region ORDER BY total_sales DESC NULLS LAST"""


def avg_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean line sales per category, rounded."""
    return mean_by(retail_lines(spark, data_dir), ["category"], "sales", "average_sales")


AVG_SALES_BY_CATEGORY_SQL = f"""
SELECT category, {rounded_mean('sales')} AS average_sales
FROM {DISTINCT_LINES} GROUP BY category"""


def avg_profit_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean line profit per region, rounded."""
    return mean_by(retail_lines(spark, data_dir), ["region"], "profit", "average_profit")


AVG_PROFIT_BY_REGION_SQL = f"""
SELECT region, {rounded_mean('profit')} AS average_profit
FROM {DISTINCT_LINES} GROUP BY region"""


def quantity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units per category, largest first."""
    return (integer_total_by(retail_lines(spark, data_dir), ["category"], "quantity",
                             "total_quantity")
            .orderBy(F.desc_nulls_last("total_quantity"), F.asc_nulls_first("category")))


QUANTITY_BY_CATEGORY_SQL = f"""
SELECT category, sum(quantity)::BIGINT AS total_quantity
FROM {DISTINCT_LINES} GROUP BY category ORDER BY total_quantity DESC NULLS LAST"""


def avg_discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean discount per category, rounded."""
    return mean_by(retail_lines(spark, data_dir), ["category"], "discount", "average_discount")


AVG_DISCOUNT_BY_CATEGORY_SQL = f"""
SELECT category, {rounded_mean('discount')} AS average_discount
FROM {DISTINCT_LINES} GROUP BY category"""


def categories_over_sales(spark: SparkSession, data_dir: str,
                          threshold=CATEGORY_SALES_THRESHOLD) -> DataFrame:
    """Categories whose unrounded total sales exceed the threshold."""
    return sum_above(retail_lines(spark, data_dir), ["category"], "sales", threshold,
                     "total_sales")


CATEGORIES_OVER_SALES_SQL = f"""
SELECT category, round(s, 2)::DOUBLE AS total_sales FROM (
  SELECT category, {exact_sum('sales')} AS s FROM {DISTINCT_LINES} GROUP BY category)
WHERE s > {CATEGORY_SALES_THRESHOLD}"""


def regions_over_count(spark: SparkSession, data_dir: str,
                       threshold: int = REGION_LINE_THRESHOLD) -> DataFrame:
    """Regions with strictly more lines than the threshold."""
    return count_above(retail_lines(spark, data_dir), ["region"], threshold, "orders_count")


REGIONS_OVER_COUNT_SQL = f"""
SELECT region, count(*)::BIGINT AS orders_count FROM {DISTINCT_LINES}
GROUP BY region HAVING count(*) > {REGION_LINE_THRESHOLD}"""


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded sales per calendar month of order date, in time order."""
    return (monthly_totals(retail_lines(spark, data_dir))
            .orderBy(F.asc_nulls_first("order_year"), F.asc_nulls_first("order_month")))


MONTHLY_SALES_TREND_SQL = f"""
SELECT year(d)::INTEGER AS order_year, month(d)::INTEGER AS order_month,
       {rounded_sum('sales')} AS monthly_sales
FROM (SELECT *, {ORDER_DATE} AS d FROM {DISTINCT_LINES})
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded sales per (year, month, category), in time order then category."""
    return (monthly_totals(retail_lines(spark, data_dir), extra_by=["category"])
            .select("order_year", "order_month", "category", "monthly_sales")
            .orderBy(F.asc_nulls_first("order_year"), F.asc_nulls_first("order_month"),
                     F.asc_nulls_first("category")))


MONTHLY_CATEGORY_SALES_SQL = f"""
SELECT year(d)::INTEGER AS order_year, month(d)::INTEGER AS order_month, category,
       {rounded_sum('sales')} AS monthly_sales
FROM (SELECT *, {ORDER_DATE} AS d FROM {DISTINCT_LINES})
GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST"""


def region_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales, profit, units and mean discount per (region, category)."""
    base = distinct_lines(retail_lines(spark, data_dir),
                          ["region", "category", "sales", "profit", "quantity", "discount"])
    return (base.groupBy("region", "category")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 rounded_total("sales", "total_sales"),
                 rounded_total("profit", "total_profit"),
                 F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
                 *mean_parts("discount", "_d"))
            .select("region", "category", "line_count", "total_sales", "total_profit",
                    "total_quantity", finish_mean("_d", "average_discount")))


REGION_CATEGORY_SUMMARY_SQL = f"""
SELECT region, category, count(*)::BIGINT AS line_count, {rounded_sum('sales')} AS total_sales,
       {rounded_sum('profit')} AS total_profit, sum(quantity)::BIGINT AS total_quantity,
       {rounded_mean('discount')} AS average_discount
FROM {DISTINCT_LINES} GROUP BY region, category"""


def top_customers_by_name(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top customer names by rounded total sales; namesakes merge."""
    return top_groups(retail_lines(spark, data_dir), "customer_name", "sales", n)


def _top_sql(key: str, n: int) -> str:
    return f"""
SELECT {key}, {rounded_sum('sales')} AS total_sales FROM {DISTINCT_LINES}
GROUP BY {key} ORDER BY total_sales DESC NULLS LAST, {key} ASC NULLS FIRST LIMIT {n}"""


TOP_CUSTOMERS_BY_NAME_SQL = _top_sql("customer_name", 10)


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top product names by rounded total sales; same-named products merge."""
    return top_groups(retail_lines(spark, data_dir), "product_name", "sales", n)


TOP_PRODUCTS_SQL = _top_sql("product_name", 10)


def top_states(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top states as stored by rounded total sales."""
    return top_groups(retail_lines(spark, data_dir), "state", "sales", n)


TOP_STATES_SQL = _top_sql("state", 10)


def top_categories(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top categories by rounded total sales."""
    return top_groups(retail_lines(spark, data_dir), "category", "sales", n)


TOP_CATEGORIES_SQL = _top_sql("category", 5)


def customer_scorecard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top customer names by sales with distinct orders, sales and profit.

    Distinct lines are first summed per (name, order) and then per name, so
    the distinct-order count never needs a separate distinct aggregate and
    every stage is a partial-then-final aggregation: neither a hot name nor
    a huge order can pile up in one task.
    """
    base = distinct_lines(retail_lines(spark, data_dir),
                          ["order_id", "customer_name", "sales", "profit"])
    per_order = (base.groupBy("customer_name", "order_id")
                 .agg(F.sum(F.col("sales").cast("decimal(18,4)")).alias("_s"),
                      F.sum(F.col("profit").cast("decimal(18,4)")).alias("_p")))
    per_name = (per_order.groupBy("customer_name")
                .agg(F.count("order_id").alias("total_orders"),
                     as_double(half_away_round(F.sum("_s"))).alias("total_sales"),
                     as_double(half_away_round(F.sum("_p"))).alias("total_profit")))
    return per_name.orderBy(F.desc_nulls_last("total_sales"),
                            F.asc_nulls_first("customer_name")).limit(n)


CUSTOMER_SCORECARD_SQL = f"""
SELECT customer_name, count(DISTINCT order_id)::BIGINT AS total_orders,
       {rounded_sum('sales')} AS total_sales, {rounded_sum('profit')} AS total_profit
FROM {DISTINCT_LINES} GROUP BY customer_name
ORDER BY total_sales DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 10"""


def late_line_report(spark: SparkSession, data_dir: str,
                     late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order month: lines, lines that arrived more than N days late, longest delay.

    A line's delay is the number of calendar days from its order date to the
    calendar date of ``loaded_at``.  Lines without a valid order date are
    left out.
    """
    base = distinct_lines(retail_lines(spark, data_dir), ["order_date", "loaded_at"])
    d = parse_text_date("order_date")
    dated = (base.withColumn("_d", d).where(F.col("_d").isNotNull())
             .withColumn("_delay", F.datediff(F.to_date("loaded_at"), F.col("_d"))))
    return (dated.groupBy(F.year("_d").cast("int").alias("order_year"),
                          F.month("_d").cast("int").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(F.col("_delay") > late_after_days).alias("late_line_count"),
                 F.max("_delay").cast("int").alias("max_delay_days"))
            .orderBy("order_year", "order_month"))


LATE_LINE_REPORT_SQL = f"""
SELECT year(d)::INTEGER AS order_year, month(d)::INTEGER AS order_month,
       count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE datediff('day', d, CAST(loaded_at AS DATE)) > {LATE_AFTER_DAYS})::BIGINT
         AS late_line_count,
       max(datediff('day', d, CAST(loaded_at AS DATE)))::INTEGER AS max_delay_days
FROM (SELECT *, {ORDER_DATE} AS d FROM {DISTINCT_LINES}) WHERE d IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""


def ship_delay_by_mode(spark: SparkSession, data_dir: str, late_after_days: int = SHIPPED_LATE_AFTER_DAYS) -> DataFrame:
    """Per ship mode and order month: the days from order to shipping, and the lines shipped late.

    Lines without a valid order or ship date are left out.
    """
    base = distinct_lines(retail_lines(spark, data_dir), ["ship_mode", "order_date", "ship_date"])
    ordered = parse_text_date("order_date")
    delays = base.select("ship_mode", ordered.alias("ordered"),
                         F.datediff(parse_text_date("ship_date"), ordered).alias("delay")).where("delay is not null")
    grouped = delays.groupBy("ship_mode", F.year("ordered").alias("order_year"), F.month("ordered").alias("order_month"))
    found = grouped.agg(F.count("*").alias("line_count"), F.sum("delay").cast("decimal(28,4)").alias("days"),
                        F.max("delay").alias("max_delay_days"),
                        F.count_if(F.col("delay") > late_after_days).alias("late_line_count"))
    return found.select("ship_mode", "order_year", "order_month", "line_count",
                        as_double(exact_mean("days", "line_count")).alias("average_delay_days"),
                        "max_delay_days", "late_line_count")


SHIP_DELAY_BY_MODE_SQL = f"""
SELECT ship_mode, year(d)::INTEGER AS order_year, month(d)::INTEGER AS order_month, count(*) AS line_count,
       {rounded_mean("datediff('day', d, s)")} AS average_delay_days, max(datediff('day', d, s))::INTEGER AS max_delay_days,
       count(*) FILTER (WHERE datediff('day', d, s) > {SHIPPED_LATE_AFTER_DAYS}) AS late_line_count
FROM (SELECT *, {ORDER_DATE} AS d, {SHIP_DATE} AS s FROM {DISTINCT_LINES})
WHERE d IS NOT NULL AND s IS NOT NULL GROUP BY 1, 2, 3"""
