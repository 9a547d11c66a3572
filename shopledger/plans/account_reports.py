"""Customer accounts: IDs that belong together, address histories and recommendations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopledger.functions.dates import parse_text_date
from shopledger.operators.accounts import account_groups, address_periods
from shopledger.operators.baskets import recommendations
from shopledger.plans.sql_fragments import DISTINCT_LINES, ORDER_DATE
from shopledger.session import scratch_path
from shopledger.sources.tables import retail_lines, store_geography
from shopledger.sources.warehouse import create_namespace

ADDRESS_TABLE = "customer_addresses"


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer IDs that probably belong to one customer, by shared names and postal codes."""
    return account_groups(retail_lines(spark, data_dir))


CUSTOMER_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT customer_id AS c, lower(trim(customer_name)) AS name, postal_code AS p
                     FROM retail_lines WHERE customer_id IS NOT NULL),
     e AS (SELECT DISTINCT a.c AS a, b.c AS b FROM n a JOIN n b ON a.name = b.name AND a.p = b.p AND a.name <> ''),
     r AS (SELECT c AS a, c AS b FROM n UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a)
SELECT a AS customer_id, min(b) AS account_id, count(*) AS account_size FROM r GROUP BY a"""


def customer_address_history(spark: SparkSession, data_dir: str, namespace: str | None = None,
                             root: str | None = None) -> DataFrame:
    """Store every customer's ship-to addresses with the time that each was in use, and return the stored table.

    The table is ``namespace.customer_addresses`` under ``root``; an existing one is an error.
    """
    lines = retail_lines(spark, data_dir).select("row_id", "customer_id", "order_date", "postal_code")
    periods = address_periods(lines.withColumn("order_date", parse_text_date("order_date")))
    places = store_geography(spark, data_dir).select("postal_code", "city", "state", "region")
    history = periods.join(places, "postal_code", "left").select(
        "customer_id", "valid_from", "valid_to", "postal_code", "city", "state", "region")
    namespace = namespace or f"retail_{uuid.uuid4().hex[:12]}"
    folder = create_namespace(spark, namespace, root or scratch_path(spark, "addresses"))
    table = f"{namespace}.{ADDRESS_TABLE}"
    history.write.format("parquet").option("path", f"{folder}/{ADDRESS_TABLE}").saveAsTable(table)
    return spark.table(table)


CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH d AS (SELECT customer_id, {ORDER_DATE} AS day, arg_max(postal_code, row_id) AS postal_code FROM {DISTINCT_LINES}
           WHERE customer_id IS NOT NULL AND postal_code IS NOT NULL AND {ORDER_DATE} IS NOT NULL GROUP BY 1, 2),
     m AS (SELECT * FROM d QUALIFY postal_code IS DISTINCT FROM lag(postal_code) OVER (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, day AS valid_from, (lead(day) OVER (PARTITION BY customer_id ORDER BY day) - 1)::DATE AS valid_to,
       postal_code, g.city, g.state, g.region
FROM m LEFT JOIN store_geography g USING (postal_code)"""


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products for each customer that go best with one it has and that it has not bought."""
    return recommendations(retail_lines(spark, data_dir))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH c AS (SELECT DISTINCT order_id, product_id FROM retail_lines),
     n AS (SELECT product_id, count(*) AS orders FROM c GROUP BY product_id),
     p AS (SELECT a.product_id AS q, b.product_id AS p, count(*) AS both_orders
           FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_id <> b.product_id
           GROUP BY 1, 2 HAVING count(*) >= 5),
     l AS (SELECT q, p, both_orders::HUGEINT * 1000000000000000000000000000000 // (a.orders * b.orders) AS exact,
                  both_orders * (SELECT count(DISTINCT order_id) FROM c) / (a.orders::DOUBLE * b.orders) AS lift
           FROM p JOIN n a ON a.product_id = q JOIN n b ON b.product_id = p),
     h AS (SELECT DISTINCT customer_id, product_id FROM retail_lines WHERE customer_id IS NOT NULL),
     s AS (SELECT customer_id, p AS product_id, max(exact) AS exact, max(lift) AS score
           FROM h JOIN l ON h.product_id = l.q GROUP BY 1, 2)
SELECT customer_id, product_id, score,
       (row_number() OVER (PARTITION BY customer_id ORDER BY exact DESC, product_id))::INTEGER AS recommendation_rank
FROM s ANTI JOIN h USING (customer_id, product_id) QUALIFY recommendation_rank <= 10"""
