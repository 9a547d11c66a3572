"""Building and loading the star schema and the typed sales table."""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.functions.money import as_double, exact_sum
from shopledger.operators.lines import distinct_lines
from shopledger.operators.loads import append_delivery
from shopledger.operators.quality import AuditError, validate_lines
from shopledger.operators.ranking import global_rank
from shopledger.operators.star import (STAR_KEYS, STAR_TEXT_LIMITS, build_star,
                                       customers_dimension, key_and_length_audit,
                                       order_lines_fact, products_dimension)
from shopledger.plans.sql_fragments import DISTINCT_LINES, ORDER_DATE, SHIP_DATE
from shopledger.plans.sql_fragments import exact_sum as sql_sum
from shopledger.session import materialize, scratch_path
from shopledger.sources.tables import LINE_COLUMNS, retail_lines
from shopledger.sources.warehouse import TableExistsError, create_namespace

logger = logging.getLogger(__name__)

SALES_TABLE = "sales"

# The property of a namespace that names its last complete star build.
CURRENT_BUILD = "current_build"

# Tasks that write the lines of one bucket.
WRITERS_PER_BUCKET = 8


def _own_name(purpose: str) -> str:
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def customers_dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers dimension built from the flat lines."""
    return customers_dimension(retail_lines(spark, data_dir))


CUSTOMERS_DIMENSION_REPORT_SQL = """
SELECT customer_id, max(customer_name) AS customer_name, max(segment) AS segment,
       max(country) AS country, max(city) AS city, max(state) AS state,
       max(postal_code) AS postal_code, max(region) AS region
FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def products_dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products dimension built from the flat lines."""
    return products_dimension(retail_lines(spark, data_dir))


PRODUCTS_DIMENSION_REPORT_SQL = """
SELECT product_id, max(product_name) AS product_name, max(category) AS category,
       max(sub_category) AS sub_category
FROM retail_lines WHERE product_id IS NOT NULL GROUP BY product_id"""


def orders_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line fact table: eleven typed columns, one row per distinct line."""
    return order_lines_fact(retail_lines(spark, data_dir))


ORDERS_FACT_SQL = f"""
SELECT row_id, order_id, {ORDER_DATE} AS order_date, {SHIP_DATE} AS ship_date, ship_mode,
       customer_id, product_id, sales, quantity, discount, profit
FROM {DISTINCT_LINES}"""


def store_star(lines: DataFrame, namespace: str, root: str, buckets: int | None = None) -> str:
    """Store customers, products and order_lines for ``namespace`` under ``root``; returns the build's own namespace.

    All three are audited before any is written: null or repeated keys and over-long text stop
    the build.  Each build has a namespace of its own, and one statement then makes it the
    current one, so readers see all tables of a build or none, and a build that was stopped or
    repeated leaves no row twice.

    Customers and order lines are bucketed by customer_id, so that joining them and grouping by
    customer needs no shuffle.  The lines of one customer are written by several tasks.
    """
    spark = lines.sparkSession
    tables = {name: materialize(table) for name, table in build_star(lines).items()}
    for name, table in tables.items():
        found = key_and_length_audit(table, STAR_KEYS[name], STAR_TEXT_LIMITS[name])
        if problems := {check: n for check, n in found.items() if check != "rows" and n}:
            raise AuditError(f"{name} is not fit to be stored: {problems}")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    build = _own_name(namespace)
    create_namespace(spark, build, root)
    tables["products"].write.saveAsTable(f"{build}.products")
    for name in ("customers", "order_lines"):
        dealt = tables[name].repartition(F.pmod(F.hash("customer_id"), F.lit(buckets)),
                                         F.pmod(F.hash(STAR_KEYS[name]), F.lit(WRITERS_PER_BUCKET)))
        dealt.write.bucketBy(buckets, "customer_id").saveAsTable(f"{build}.{name}")
    create_namespace(spark, namespace, root)
    spark.sql(f"ALTER DATABASE `{namespace}` SET DBPROPERTIES ('{CURRENT_BUILD}' = '{build}')")
    return build


def current_star(spark: SparkSession, namespace: str) -> str | None:
    """The namespace that holds the tables of the last complete build, or None."""
    if not spark.catalog.databaseExists(namespace):
        return None
    described = spark.sql(f"DESCRIBE DATABASE EXTENDED `{namespace}`").where("info_name = 'Properties'").first()
    found = re.search(rf"\({CURRENT_BUILD},(\w+)\)", described["info_value"]) if described else None
    return found and found[1]


def table_counts(spark: SparkSession, build: str) -> DataFrame:
    """One row per stored table of a build: table_name and row_count."""
    return reduce(DataFrame.union, [
        spark.table(f"{build}.{name}").agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name in STAR_KEYS])


def star_schema_build(spark: SparkSession, data_dir: str, namespace: str = "star",
                      root: str | None = None) -> DataFrame:
    """Split the flat lines into the star schema, store it, report row counts."""
    return table_counts(spark, store_star(retail_lines(spark, data_dir), namespace, root or scratch_path(spark, "star")))


STAR_SCHEMA_BUILD_SQL = f"""
SELECT 'customers' AS table_name, count(DISTINCT customer_id)::BIGINT AS row_count FROM retail_lines
UNION ALL SELECT 'products', count(DISTINCT product_id)::BIGINT FROM retail_lines
UNION ALL SELECT 'order_lines', count(*)::BIGINT FROM {DISTINCT_LINES}"""


def customer_insights(spark: SparkSession, build: str) -> DataFrame:
    """Each customer's name, total, rank, orders and largest sale, from the stored tables of ``build`` alone.

    The tables are bucketed by customer_id, so the lines are neither shuffled to be grouped nor
    to be joined.  One task reads a customer's lines, and sums them up as it reads.  If a single
    customer has too many for that, set ``spark.sql.sources.bucketing.enabled`` to false: the same
    report then sums parts of the buckets and exchanges the sums.
    """
    lines, customers = spark.table(f"{build}.order_lines"), spark.table(f"{build}.customers")
    totals = lines.groupBy("customer_id").agg(
        exact_sum("sales").alias("total"), F.count_distinct("order_id").alias("total_orders"),
        F.max("sales").alias("highest_order_value"))
    named = materialize(totals.join(customers.select("customer_id", "customer_name"), "customer_id", "left"))
    # Lines without a customer form one more total in the mean.
    total, n = named.agg(F.sum("total"), F.count("total")).first()
    above = F.coalesce(F.col("total") * n > F.lit(total), F.lit(False))
    ranked = global_rank(named.where("customer_id is not null"), "total", "sales_rank")
    return ranked.select("customer_id", "customer_name", as_double("total").alias("total_sales"), "sales_rank",
                         "total_orders", "highest_order_value", above.alias("above_average"))


def customer_sales_insights(spark: SparkSession, data_dir: str, namespace: str | None = None,
                            root: str | None = None) -> DataFrame:
    """Answer the customer questions from the stored star schema, which is built if ``namespace`` has none."""
    namespace = namespace or _own_name("star")
    build = current_star(spark, namespace) or store_star(
        retail_lines(spark, data_dir), namespace, root or scratch_path(spark, "star"))
    return customer_insights(spark, build)


CUSTOMER_SALES_INSIGHTS_SQL = f"""
WITH t AS (SELECT customer_id, max(customer_name) AS customer_name, {sql_sum('sales')} AS s,
                  count(DISTINCT order_id) AS total_orders, max(sales) AS highest_order_value
           FROM {DISTINCT_LINES} GROUP BY customer_id)
SELECT customer_id, customer_name, s::DOUBLE AS total_sales, rank() OVER (ORDER BY s DESC NULLS LAST) AS sales_rank,
       total_orders, highest_order_value,
       coalesce(s * (SELECT count(s) FROM t) > (SELECT sum(s) FROM t), false) AS above_average
FROM t WHERE customer_id IS NOT NULL"""


def unparsed_date_counts(lines: DataFrame) -> dict[str, int]:
    """Per date column: distinct lines whose non-null text is not a valid date."""
    cols = ("order_date", "ship_date")
    bad = {c: F.col(c).isNotNull() & parse_text_date(c).isNull() for c in cols}
    # Only lines with at least one bad date are de-duplicated and counted.
    failing = distinct_lines(lines, list(cols), where=bad["order_date"] | bad["ship_date"])
    row = failing.agg(*[F.count_if(bad[c]).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def load_sales_table(lines: DataFrame, namespace: str, root: str, mode: str = "error") -> dict[str, int]:
    """Load the raw feed as the typed table ``namespace.sales``; returns the number of dates that are none.

    An existing table is an error, unless ``mode`` is ``append``: then the lines that it does not
    hold yet are added, so a load that was stopped can be completed.
    """
    if mode not in ("error", "append"):
        raise ValueError("mode must be 'error' or 'append'")
    folder = create_namespace(lines.sparkSession, namespace, root)
    table = f"{namespace}.{SALES_TABLE}"
    if mode == "error" and lines.sparkSession.catalog.tableExists(table):
        raise TableExistsError(f"{table} exists; mode='append' adds the lines that it lacks")
    append_delivery(lines, table, f"{folder}/{SALES_TABLE}")
    return unparsed_date_counts(lines)


def sales_table_load(spark: SparkSession, data_dir: str, namespace: str | None = None, root: str | None = None,
                     mode: str = "error") -> DataFrame:
    """Load the feed into a typed table, log the dates that could not be parsed, and return the stored table."""
    namespace = namespace or _own_name("retail")
    unparsed = load_sales_table(retail_lines(spark, data_dir), namespace, root or scratch_path(spark, "sales"), mode)
    logger.info("%s: dates that could not be parsed: %s", namespace, unparsed)
    return spark.table(f"{namespace}.{SALES_TABLE}")


SALES_TABLE_LOAD_SQL = f"""
SELECT row_id, order_id, {ORDER_DATE} AS order_date, {SHIP_DATE} AS ship_date, ship_mode,
       customer_id, customer_name, segment, country, city, state, postal_code, region,
       product_id, product_name, category, sub_category, sales, quantity, discount, profit,
       loaded_at
FROM {DISTINCT_LINES}"""


def sales_table_append(spark: SparkSession, data_dir: str, namespace: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Add the feed to the stored table ``namespace.sales``, one year of arrivals at a time.

    Returns what each delivery brought and added.
    """
    lines = retail_lines(spark, data_dir)
    namespace = namespace or _own_name("retail")
    folder = create_namespace(spark, namespace, root or scratch_path(spark, "sales"))
    years = [row[0] for row in lines.select(F.year("loaded_at").alias("year")).distinct().orderBy("year").collect()]
    added = []
    for year in years:
        begin, end = (F.lit(f"{y:04}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
        delivery = lines.where((F.col("loaded_at") >= begin) & (F.col("loaded_at") < end))
        found = append_delivery(delivery, f"{namespace}.{SALES_TABLE}", f"{folder}/{SALES_TABLE}")
        added.append((year, found.received_rows, found.appended_lines, found.table_lines))
    return spark.createDataFrame(added, "load_year int, received_rows long, appended_lines long, table_lines long")


SALES_TABLE_APPEND_SQL = f"""
SELECT year(loaded_at)::INTEGER AS load_year, count(*) AS received_rows, count(DISTINCT row_id) AS appended_lines,
       (sum(count(DISTINCT row_id)) OVER (ORDER BY year(loaded_at)))::BIGINT AS table_lines
FROM retail_lines GROUP BY year(loaded_at)"""


@dataclass
class ValidationResult:
    clean_table: str
    quarantine_table: str
    repeats_dropped: int
    clean_lines: int
    quarantined_lines: int


def write_validation(lines: DataFrame, root: str) -> ValidationResult:
    """Validate the feed; write clean lines and quarantined lines (with reasons) under ``root``.

    The delivered rows are counted when they are first read.
    """
    spark = lines.sparkSession
    clean_table, quarantine_table = (f"{root.rstrip('/')}/{name}" for name in ("clean_lines", "quarantined_lines"))
    delivered = Observation()
    clean, quarantined = validate_lines(lines.observe(delivered, F.count("*").alias("rows")), LINE_COLUMNS)
    clean.write.parquet(clean_table)
    quarantined.select("row_id", "order_id", "reasons", *LINE_COLUMNS[2:]).write.parquet(quarantine_table)
    n_clean, n_bad = (spark.read.parquet(table).count() for table in (clean_table, quarantine_table))
    return ValidationResult(clean_table, quarantine_table, delivered.get["rows"] - n_clean - n_bad, n_clean, n_bad)


def sales_line_validation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate and quarantine the feed; returns the quarantined lines' reasons."""
    result = write_validation(retail_lines(spark, data_dir), root or scratch_path(spark, "validation"))
    logger.info("validation: %s", result)
    return spark.read.parquet(result.quarantine_table).select("row_id", "order_id", "reasons")


SALES_LINE_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT row_id, order_id, list_filter([
      CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
      CASE WHEN customer_name IS NULL THEN 'null_customer_name' END,
      CASE WHEN product_name IS NULL THEN 'null_product_name' END,
      CASE WHEN sales IS NULL OR sales <= 0 THEN 'invalid_sales' END,
      CASE WHEN {ORDER_DATE} IS NULL THEN 'bad_order_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM {DISTINCT_LINES}) WHERE len(reasons) > 0"""


