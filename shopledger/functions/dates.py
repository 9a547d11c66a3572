"""Parsing dates that arrive as text.

Order and ship dates are delivered as text in two layouts: ISO
``yyyy-MM-dd`` and US ``M/d/yyyy``.  Text order is not date order for the
second layout, so every date comparison, range or month split must go
through a real ``DateType`` value.  Anything that is not one of the two
layouts, or names an impossible day such as ``2016-02-30``, becomes null.
Text is neither trimmed nor re-cased: ``" 2016-01-01"`` is not a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts: (shape of the text, Spark datetime pattern).
ISO_LAYOUT = (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd")
US_LAYOUT = (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy")
DATE_LAYOUTS = (ISO_LAYOUT, US_LAYOUT)


def parse_text_date(col: str | Column, layouts=DATE_LAYOUTS) -> Column:
    """Text -> date, trying each layout in turn; null when none fits.

    The shape check comes first so that lenient parsing can never accept
    text of another shape; ``try_to_date`` then rejects impossible days.
    Runs entirely in the JVM (no Python UDF).
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = [F.when(c.rlike(shape), F.try_to_date(c, pattern))
              for shape, pattern in layouts]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]
