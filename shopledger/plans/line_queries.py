"""Line-level queries: filters, full sorts, previews and extremes.

Each returns whole order lines (all 22 columns as stored), each delivered
line once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.functions.money import exact
from shopledger.operators.filters import predicate
from shopledger.operators.lines import distinct_lines, tasks_for
from shopledger.operators.ranking import top_rows
from shopledger.plans.sql_fragments import (DISTINCT_LINES, LINE_COLUMNS_SQL, ORDER_DATE,
                                            SHIP_DATE)
from shopledger.sources.tables import LINE_COLUMNS, retail_lines


def _filtered(spark: SparkSession, data_dir: str, **conditions) -> DataFrame:
    """Distinct lines passing a predicate; the predicate runs before the
    de-duplication shuffle (and inside the Parquet scan where it can)."""
    lines = retail_lines(spark, data_dir)
    return distinct_lines(lines, LINE_COLUMNS, where=predicate(**conditions), tasks=tasks_for(lines))


def _where_sql(cond: str) -> str:
    return f"SELECT {LINE_COLUMNS_SQL} FROM {DISTINCT_LINES} WHERE {cond}"


def filter_region(spark: SparkSession, data_dir: str, region: str = "West") -> DataFrame:
    """Lines whose region is exactly the given value (``'west'`` does not match ``'West'``)."""
    return _filtered(spark, data_dir, equals={"region": region})


FILTER_REGION_SQL = _where_sql("region = 'West'")


def filter_category(spark: SparkSession, data_dir: str, category: str = "Technology") -> DataFrame:
    """Lines of one product category."""
    return _filtered(spark, data_dir, equals={"category": category})


FILTER_CATEGORY_SQL = _where_sql("category = 'Technology'")


def filter_state(spark: SparkSession, data_dir: str, state: str = "Texas") -> DataFrame:
    """Lines shipped to one state, compared exactly (a trailing space differs)."""
    return _filtered(spark, data_dir, equals={"state": state})


FILTER_STATE_SQL = _where_sql("state = 'Texas'")


def filter_high_sales(spark: SparkSession, data_dir: str, above: float = 500) -> DataFrame:
    """Lines with sales strictly above a threshold."""
    return _filtered(spark, data_dir, above={"sales": above})


FILTER_HIGH_SALES_SQL = _where_sql("sales > 500")


def filter_high_profit(spark: SparkSession, data_dir: str, above: float = 300) -> DataFrame:
    """Lines with profit strictly above a threshold."""
    return _filtered(spark, data_dir, above={"profit": above})


FILTER_HIGH_PROFIT_SQL = _where_sql("profit > 300")


def filter_discounted_category(spark: SparkSession, data_dir: str,
                               category: str = "Furniture") -> DataFrame:
    """Discounted lines (discount above 0) of one category."""
    return _filtered(spark, data_dir, equals={"category": category}, above={"discount": 0})


FILTER_DISCOUNTED_CATEGORY_SQL = _where_sql("category = 'Furniture' AND discount > 0")


def filter_date_between(spark: SparkSession, data_dir: str,
                        first: dt.date = dt.date(2016, 1, 1),
                        last: dt.date = dt.date(2017, 6, 1)) -> DataFrame:
    """Lines whose parsed order date lies in [first, last]; compared as dates."""
    return _filtered(spark, data_dir, date_between={"order_date": (first, last)})


FILTER_DATE_BETWEEN_SQL = _where_sql(
    f"{ORDER_DATE} BETWEEN DATE '2016-01-01' AND DATE '2017-06-01'")


def filter_compound(spark: SparkSession, data_dir: str, region: str = "West",
                    sales_above: float = 1500, profit_above: float = 250) -> DataFrame:
    """Lines of one region with sales and profit above thresholds."""
    return _filtered(spark, data_dir, equals={"region": region},
                     above={"sales": sales_above, "profit": profit_above})


FILTER_COMPOUND_SQL = _where_sql("region = 'West' AND sales > 1500 AND profit > 250")


def loss_making_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with negative profit (zero is no loss; null is left out)."""
    return _filtered(spark, data_dir, below={"profit": 0})


LOSS_MAKING_LINES_SQL = _where_sql("profit < 0")


def invalid_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with sales of zero or less (null is left out)."""
    return _filtered(spark, data_dir, at_most={"sales": 0})


INVALID_SALES_LINES_SQL = _where_sql("sales <= 0")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row and column of the raw line table, repeats included."""
    return retail_lines(spark, data_dir)


TABLE_SCAN_SQL = f"SELECT {LINE_COLUMNS_SQL} FROM retail_lines"


def _sorted(spark: SparkSession, data_dir: str, order) -> DataFrame:
    """All distinct lines, globally sorted, with a single shuffle.

    row_id is appended as the last sort key, so the key is unique per line:
    lines tied on the measure may come in any order, and the range
    partitioner can split even a value shared by very many lines (zero
    sales, say) across tasks.  Copies of a line share its sort key, so they
    land in the same range partition; de-duplicating and sorting inside
    each partition then needs no second exchange.
    """
    keys = [*order, F.asc("row_id")]
    lines = retail_lines(spark, data_dir).select(*LINE_COLUMNS)
    return lines.repartitionByRange(*keys).distinct().sortWithinPartitions(*keys)


def sort_sales_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines by sales, highest first, nulls last."""
    return _sorted(spark, data_dir, [F.desc_nulls_last("sales")])


SORT_SALES_DESC_SQL = f"SELECT {LINE_COLUMNS_SQL} FROM {DISTINCT_LINES} ORDER BY sales DESC NULLS LAST"


def sort_profit_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines by profit, highest first, nulls last."""
    return _sorted(spark, data_dir, [F.desc_nulls_last("profit")])


SORT_PROFIT_DESC_SQL = (f"SELECT {LINE_COLUMNS_SQL} FROM {DISTINCT_LINES} "
                        "ORDER BY profit DESC NULLS LAST")


def sort_profit_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines by profit, lowest first, nulls first."""
    return _sorted(spark, data_dir, [F.asc_nulls_first("profit")])


SORT_PROFIT_ASC_SQL = (f"SELECT {LINE_COLUMNS_SQL} FROM {DISTINCT_LINES} "
                       "ORDER BY profit ASC NULLS FIRST")


def top_sales_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n lines with the highest sales, ties by row_id; null sales never chosen.

    Planned as a dense-rank limit: each map task forwards only its own best
    n lines (with any copies), so no full de-duplication or sort is needed.
    """
    lines = retail_lines(spark, data_dir).where(F.col("sales").isNotNull())
    return top_rows(lines, n, [F.desc("sales")]).select(*LINE_COLUMNS)


TOP_SALES_LINES_SQL = (f"SELECT {LINE_COLUMNS_SQL} FROM {DISTINCT_LINES} WHERE sales IS NOT NULL "
                       "ORDER BY sales DESC, row_id LIMIT 10")


def preview_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n lines by row_id, ascending."""
    return top_rows(retail_lines(spark, data_dir), n, []).select(*LINE_COLUMNS)


PREVIEW_HEAD_SQL = f"SELECT {LINE_COLUMNS_SQL} FROM {DISTINCT_LINES} ORDER BY row_id LIMIT 10"


def preview_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last n lines by row_id, shown in ascending row_id order."""
    last = top_rows(retail_lines(spark, data_dir), n, [F.desc("row_id")])
    return last.orderBy("row_id").select(*LINE_COLUMNS)


PREVIEW_TAIL_SQL = (f"SELECT * FROM (SELECT {LINE_COLUMNS_SQL} FROM {DISTINCT_LINES} "
                    "ORDER BY row_id DESC LIMIT 5) ORDER BY row_id")


def lines_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose sales exceed the exact mean sales of all lines.

    The mean is a scalar subquery over the same de-duplicated lines.  Those
    are as large as the result itself, so recomputing them for the subquery
    costs about what writing them out once would; they are not materialized.
    The comparison ``sales * n > sum`` is exact.
    """
    base = distinct_lines(retail_lines(spark, data_dir), ["order_id", "customer_id", "sales"])
    stats = base.agg(F.sum(exact("sales")).alias("_s"), F.count("sales").alias("_n"))
    s = stats.select("_s").scalar()
    n = stats.select("_n").scalar()
    return (base.where(exact("sales") * n.cast("decimal(20,0)") > s)
            .select("row_id", "order_id", "customer_id", "sales"))


LINES_ABOVE_AVERAGE_SQL = f"""
SELECT row_id, order_id, customer_id, sales FROM {DISTINCT_LINES}
WHERE CAST(sales AS DECIMAL(18,4)) * (SELECT count(sales) FROM {DISTINCT_LINES})
      > (SELECT sum(CAST(sales AS DECIMAL(18,4))) FROM {DISTINCT_LINES})"""


def parse_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line's order and ship dates as delivered text and as parsed dates."""
    base = distinct_lines(retail_lines(spark, data_dir), ["order_date", "ship_date"])
    return base.select("row_id", F.col("order_date").alias("order_date_text"),
                       parse_text_date("order_date").alias("order_date"),
                       F.col("ship_date").alias("ship_date_text"),
                       parse_text_date("ship_date").alias("ship_date"))


PARSE_TEXT_DATES_SQL = f"""
SELECT row_id, order_date AS order_date_text, {ORDER_DATE} AS order_date,
       ship_date AS ship_date_text, {SHIP_DATE} AS ship_date
FROM {DISTINCT_LINES}"""
