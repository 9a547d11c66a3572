"""Row predicates over order lines.

A line whose predicate is unknown (a null in a compared column) is left
out, as in SQL ``WHERE``.  Text compares exactly: no trimming, no case
folding.  Predicates only look at a line's own values, so they give the
same answer on every re-delivered copy and can run before de-duplication,
where Spark pushes the plain comparisons into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.functions.dates import parse_text_date


def predicate(equals: dict | None = None, above: dict | None = None, below: dict | None = None,
              at_most: dict | None = None, date_between: dict | None = None,
              collation: str | None = None) -> Column:
    """AND of simple comparisons, each given as {column: value}.

    ``date_between`` maps a text-date column to an inclusive (first, last)
    pair of ``datetime.date``; the text is parsed first, so the comparison
    is by date, never by text.

    Text equality is exact by default.  ``collation`` (a Spark collation
    name such as ``UNICODE_CI_AI`` or ``UTF8_LCASE``) makes the ``equals``
    comparisons ignore case (and accents) instead, as many SQL servers do
    by default.  Collated comparisons are not pushed into the Parquet scan.
    """
    parts: list[Column] = []
    for c, v in (equals or {}).items():
        if collation and isinstance(v, str):
            parts.append(F.collate(F.col(c), collation) == F.lit(v))
        else:
            parts.append(F.col(c) == F.lit(v))
    for c, v in (above or {}).items():
        parts.append(F.col(c) > F.lit(v))
    for c, v in (below or {}).items():
        parts.append(F.col(c) < F.lit(v))
    for c, v in (at_most or {}).items():
        parts.append(F.col(c) <= F.lit(v))
    for c, (lo, hi) in (date_between or {}).items():
        parts.append(parse_text_date(c).between(F.lit(_as_date(lo)), F.lit(_as_date(hi))))
    if not parts:
        return F.lit(True)
    return reduce(lambda a, b: a & b, parts)


def _as_date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))
