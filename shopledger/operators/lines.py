"""Turning the delivered feed into distinct order lines.

The feed re-delivers some lines; a re-delivered line repeats its ``row_id``
and is identical in every column.  Reports count each line once.

Because copies are identical, de-duplicating on *all projected columns* is
the same as de-duplicating on ``row_id``, and it lets Spark use a plain hash
aggregate on just the columns a report needs, instead of carrying every
column through a ``first()`` aggregate.  Lines are dealt by ``row_id`` first:
few are repeated, so a task that looked for copies in its share of the input
would hold nearly all of that share in memory and remove next to nothing.
Filters that look only at a line's own values give
the same answer on every copy, so callers apply them *before*
de-duplicating: the filter is pushed into the Parquet scan and only the
surviving lines are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

KEY = "row_id"

# Whole lines that a task looks through for copies at once; they take some 150 MB.
LINES_PER_TASK = 200_000


def tasks_for(lines: DataFrame) -> int:
    """Tasks that remove copies from whole ``lines``, so many that the memory of one does not grow with the feed.

    Counting the lines of a Parquet table only reads its metadata.
    """
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))


def distinct_lines(lines: DataFrame, columns: list[str] | tuple[str, ...] | None = None,
                   where: Column | None = None, tasks: int | None = None) -> DataFrame:
    """One row per distinct line, restricted to ``columns`` (row_id always kept).

    ``where`` is applied to every delivered row first (valid for any
    predicate on the line's own values), so the de-duplication shuffle only
    carries lines that pass it.  ``tasks`` is given where all columns are kept
    (see ``tasks_for``); otherwise Spark's number of shuffle partitions holds.
    """
    if where is not None:
        lines = lines.where(where)
    if columns is not None:
        cols = [KEY] + [c for c in columns if c != KEY]
        lines = lines.select(*cols)
    return (lines.repartition(tasks, KEY) if tasks else lines.repartition(KEY)).distinct()
