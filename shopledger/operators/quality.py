"""Data-quality checks: repeated keys, constraint audits, validation,
address conformance.

Checks report; they never delete.  Each check that looks only at one line's
own values runs before de-duplication, so only failing lines are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date
from shopledger.operators.lines import distinct_lines, tasks_for


class AuditError(RuntimeError):
    """Raised when a table breaks its constraints; it is not stored."""


def repeated_keys(lines: DataFrame, key: str = "order_id",
                  alias: str = "number_of_records") -> DataFrame:
    """Keys carried by more than one distinct line, with their line counts.

    Repeats are removed by hashing whole (key, row_id) pairs, so even one
    enormous key spreads over all tasks; the count per key is then a
    partial-then-final aggregation.
    """
    base = distinct_lines(lines, [key], where=F.col(key).isNotNull())
    return (base.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
            .where(F.col(alias) > 1))


def count_distinct_where(lines: DataFrame, condition: Column, alias: str) -> DataFrame:
    """One row: the number of distinct lines satisfying ``condition``."""
    return distinct_lines(lines, [], where=condition).agg(F.count(F.lit(1)).alias(alias))


def constraint_audit(df: DataFrame, key: str, not_null: list[str],
                     max_lengths: dict[str, int]) -> DataFrame:
    """One row per check with its number of violations, in a single pass.

    Checks: ``null_<key>``, ``duplicate_<key>`` (non-null keys minus distinct
    keys), ``null_<c>`` for each column that must be present, and
    ``too_long_<c>`` for text longer than its limit in characters.
    """
    checks: list[tuple[str, Column]] = [
        (f"null_{key}", F.count_if(F.col(key).isNull())),
        (f"duplicate_{key}", F.count(key) - F.count_distinct(key)),
    ]
    checks += [(f"null_{c}", F.count_if(F.col(c).isNull())) for c in not_null]
    checks += [(f"too_long_{c}", F.count_if(F.length(c) > n)) for c, n in max_lengths.items()]
    counts = df.agg(*[expr.cast("bigint").alias(f"_{i}") for i, (_, expr) in enumerate(checks)])
    rows = [F.struct(F.lit(name).alias("check_name"), F.col(f"_{i}").alias("violations"))
            for i, (name, _) in enumerate(checks)]
    return counts.select(F.inline(F.array(*rows)))


def reasons_column(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of the checks that fail, in the given order."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))


# Validation rules for delivered lines: (reason code, failing condition).
def line_checks() -> list[tuple[str, Column]]:
    return [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_customer_name", F.col("customer_name").isNull()),
        ("null_product_name", F.col("product_name").isNull()),
        ("invalid_sales", F.col("sales").isNull() | (F.col("sales") <= 0)),
        ("bad_order_date", parse_text_date("order_date").isNull()),
    ]


def validate_lines(lines: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split distinct lines into (clean, quarantined).

    Quarantined lines carry ``reasons``, the codes of every failed check.  Copies of
    a line pass or fail alike, so each output checks the delivered rows first and
    de-duplicates only its own.
    """
    tasks = tasks_for(lines)
    checked = lines.withColumn("reasons", reasons_column(line_checks()))
    clean = distinct_lines(checked, columns, where=F.size("reasons") == 0, tasks=tasks)
    quarantined = distinct_lines(checked, [*columns, "reasons"], where=F.size("reasons") > 0, tasks=tasks)
    return clean, quarantined


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """row_id, order_id and reasons of every distinct line failing a check.

    The checks run on every delivered row before de-duplication, so only
    failing lines are shuffled.
    """
    failing = (lines.withColumn("reasons", reasons_column(line_checks()))
               .where(F.size("reasons") > 0)
               .select("row_id", "order_id", "reasons"))
    return failing.distinct()


def address_problems(lines: DataFrame, geography: DataFrame) -> DataFrame:
    """Lines whose city, state or region disagree with their postal code.

    ``problems`` lists ``unknown_postal_code`` when the code is not in the
    geography (alone), otherwise ``city``, ``state``, ``region`` for each
    column that is null on the line or differs exactly from the geography.
    Spark broadcasts a small geography by its size in bytes; only problem lines
    reach the final de-duplication.
    """
    geo = geography.select(F.col("postal_code").alias("_g_postal"), F.col("city").alias("_g_city"),
                           F.col("state").alias("_g_state"), F.col("region").alias("_g_region"))
    base = lines.where(F.col("postal_code").isNotNull()).select(
        "row_id", "postal_code", "city", "state", "region")
    joined = base.join(geo, base["postal_code"] == geo["_g_postal"], "left")

    def differs(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) != F.col(f"_g_{c}"))

    problems = F.when(F.col("_g_postal").isNull(), F.array(F.lit("unknown_postal_code"))) \
        .otherwise(reasons_column([(c, differs(c)) for c in ("city", "state", "region")]))
    return (joined.withColumn("problems", problems).where(F.size("problems") > 0)
            .select("row_id", "postal_code", "problems").distinct())
