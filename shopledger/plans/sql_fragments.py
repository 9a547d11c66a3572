"""Pieces shared by the equivalent SQL of the reports (DuckDB dialect).

The equivalent SQL states what a report returns in the plainest terms:
distinct lines are ``SELECT DISTINCT *`` (copies of a line are identical),
measures are exact ``DECIMAL(18,4)`` values, and text dates are parsed by
the same two layouts as ``functions.dates``.
"""

# Distinct order lines: re-delivered copies are identical rows.
DISTINCT_LINES = "(SELECT DISTINCT * FROM retail_lines)"

# A text date column parsed as yyyy-MM-dd or M/d/yyyy; anything else is null.
DATE_TEMPLATE = (
    r"(CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') "
    r"THEN try_strptime({c}, '%Y-%m-%d')::DATE "
    r"WHEN regexp_full_match({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') "
    r"THEN try_strptime({c}, '%m/%d/%Y')::DATE END)"
)
ORDER_DATE = DATE_TEMPLATE.format(c="order_date")
SHIP_DATE = DATE_TEMPLATE.format(c="ship_date")


def exact_sum(col: str) -> str:
    return f"sum(CAST({col} AS DECIMAL(18,4)))"


def rounded_sum(col: str) -> str:
    return f"round({exact_sum(col)}, 2)::DOUBLE"


def rounded_mean(col: str) -> str:
    """Exact mean of a 4-decimal measure, rounded half away from zero to 2 places."""
    s = exact_sum(col)
    n = f"count({col})"
    return (f"(CASE WHEN {n} > 0 THEN (CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs(({s} * 10000)::HUGEINT) + 100 * {n}) // (200 * {n}))::DOUBLE / 100 END)")


LINE_COLUMNS_SQL = (
    "row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, "
    "country, city, state, postal_code, region, product_id, product_name, category, "
    "sub_category, sales, quantity, discount, profit, loaded_at"
)
