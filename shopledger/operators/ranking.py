"""Ranking, top-k and numbering that stay distributed.

Three shapes recur in the reports:

* ``global_rank`` -- "1 + the number of groups with a strictly greater
  value" over a table whose size grows with the data (one row per customer).
  A window with no partition key runs in a single task, so the rank is built
  from value-range buckets instead (see the function).
* ``rank_filter`` / ``top_rows`` -- "rank <= k" (per partition or global).
  Written as a rank window plus a filter, Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so each map task forwards only
  its own top rows and the final window sees a tiny input however large
  or skewed the partition is.
* ``sequence_number`` -- 1..n within a partition key in a given order,
  where one key may hold a large share of all rows (one corporate account
  holds a tenth of all lines).  The key is split into (order value,
  id-block) sub-groups that are numbered independently and then shifted
  by the size of all earlier sub-groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per value bucket in global_rank.  Every bucket is ranked in one task.
RANK_BUCKET_ROWS = 500_000


def global_rank(df: DataFrame, value: str, rank_col: str = "rank", descending: bool = True,
                buckets: int | None = None, relative_error: float | None = None) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly better ``value``.

    Equal values share a rank and leave a gap (SQL ``RANK``); null values
    rank after every non-null value.  Exact for any numeric or decimal type.

    The rows are never gathered in one task; ``buckets`` defaults to one for
    every ``RANK_BUCKET_ROWS`` rows:

    1. Collapse rows to distinct values with their multiplicity, so a value
       shared by very many rows is one row from here on.
    2. Cut the distinct values into ``buckets`` value ranges with
       ``approxQuantile`` (a list of at most ``buckets`` numbers reaches the
       driver).  Bucket membership depends only on the value, so equal values
       always share a bucket, and buckets are ordered like their values.
    3. Within a bucket, a running sum over strictly better values gives the
       in-bucket position; across buckets, the row counts of all better
       buckets (one small row per bucket, broadcast) give the offset.
    4. Join the ranked distinct values back to the rows on the value
       (null-safe).  A hot value is one row on the small side; adaptive
       execution splits the skewed partition on the large side.

    ``approxQuantile`` runs a job over ``df``; materialize ``df`` first
    (``checkpoint``) when it is expensive to compute.
    """
    if buckets is None:
        buckets = 1 + df.count() // RANK_BUCKET_ROWS
    from pyspark.ml.feature import Bucketizer

    order = F.desc(value) if descending else F.asc(value)
    distinct_values = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    non_null = distinct_values.where(F.col(value).isNotNull()).select(
        F.col(value).cast("double").alias("_v"))
    probabilities = [i / buckets for i in range(1, buckets)]
    err = relative_error if relative_error is not None else 1.0 / (4 * buckets)
    cuts = sorted(set(non_null.approxQuantile("_v", probabilities, err))) if buckets > 1 else []
    splits = [float("-inf")] + cuts + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b",
                          handleInvalid="keep").transform(
        distinct_values.withColumn("_v", F.col(value).cast("double")))
    # Null values go to their own bucket, placed so it comes after every real
    # value in ranking order (lowest bucket when ranking from the top).
    worst = -1.0 if descending else float(len(splits))
    bucketed = bucketed.withColumn(
        "_b", F.when(F.col(value).isNull(), F.lit(worst)).otherwise(F.col("_b")))
    sizes = bucketed.groupBy("_b").agg(F.sum("_n").alias("_size"))
    bucket_order = F.desc("_b") if descending else F.asc("_b")
    # Offsets over at most buckets + 2 rows: a single-partition window is fine here.
    offsets = sizes.select(
        "_b",
        F.coalesce(F.sum("_size").over(Window.orderBy(bucket_order).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked_values = (bucketed
                     .withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
                     .join(F.broadcast(offsets), "_b")
                     .select(F.col(value).alias("_value"),
                             (F.lit(1) + F.col("_offset") + F.col("_before"))
                             .cast("bigint").alias(rank_col)))
    joined = df.join(ranked_values, df[value].eqNullSafe(ranked_values["_value"]), "inner")
    return joined.drop("_value")


def rank_filter(df: DataFrame, k: int, order_by: list[Column], partition_by: list[str] | None = None,
                rank_col: str = "rank", function: str = "rank") -> DataFrame:
    """Rows whose rank (``rank``, ``dense_rank`` or ``row_number``) is at most k.

    Spark pushes a partial ``WindowGroupLimit`` below the shuffle for this
    shape, so only a few rows per map task and partition are exchanged.
    """
    window = Window.orderBy(*order_by)
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[function]
    return df.withColumn(rank_col, fn().over(window)).where(F.col(rank_col) <= k)


def top_rows(df: DataFrame, k: int, order_by: list[Column], key: str = "row_id") -> DataFrame:
    """The first k distinct rows by ``order_by`` then ``key``, in that order.

    ``df`` may contain identical copies of a row (same ``key``).  The k best keys are
    found from the key and the ordering columns alone, with a limit before the shuffle;
    only their rows are then read in full, and copies removed from that small result.
    """
    order = list(order_by) + [F.asc(key)]
    best = rank_filter(df, k, order, rank_col="_dense", function="dense_rank").select(
        F.col(key).alias("_key")).distinct()
    # At most k keys.
    rows = df.join(F.broadcast(best), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    return rows.distinct().orderBy(*order).limit(k)


def _filled(df: DataFrame, c: str) -> Column:
    """``c`` with nulls replaced by a placeholder of its type (paired with a null flag)."""
    dtype = df.schema[c].dataType.simpleString()
    placeholder = {"string": F.lit(""), "date": F.lit("1970-01-01").cast("date"),
                   "timestamp": F.lit("1970-01-01 00:00:00").cast("timestamp"),
                   "timestamp_ntz": F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                   "boolean": F.lit(False)}.get(dtype, F.lit(0).cast(dtype))
    return F.coalesce(F.col(c), placeholder)


# Average number of rows per id block in sequence_number.
BLOCK_ROWS = 1 << 20


def id_block_size(df: DataFrame, id_col: str, rows_per_block: int = BLOCK_ROWS) -> int:
    """Width of an id range holding about ``rows_per_block`` rows on average.

    One aggregate over the id column (min, max, count), so dense export row
    numbers and sparse or random ids both give blocks of a bounded size.
    """
    lo, hi, n = df.agg(F.min(id_col), F.max(id_col), F.count(id_col)).first()
    if not n:
        return 1
    span = int(hi) - int(lo) + 1
    return max(1, -(-span * rows_per_block // int(n)))


def sequence_number(df: DataFrame, partition_by: str, order_by: str, id_col: str,
                    out: str = "sequence", block: int | None = None) -> DataFrame:
    """Number rows 1..n within ``partition_by``, ordered by ``order_by`` (nulls
    first) then ``id_col``, without putting a whole partition in one task.

    ``id_col`` must be a unique, non-null integer.  Rows are split into
    sub-groups (partition value, order value, id // block); ``block``
    defaults to ``id_block_size(df, id_col)`` (pass a value computed from a
    cheaper source, such as the raw table's id column, to save that pass).  Each sub-group
    is numbered with an ordinary window; the sizes of all sub-groups (one
    row each) give, per partition value, the count of rows in earlier
    sub-groups, which shifts the local numbers.  A hot partition value is
    thereby spread over as many tasks as it has order values and id blocks.

    Nulls are carried as (flag, filled value) key pairs, so every key column
    is non-null and the final join is a plain equi-join on the very columns
    the numbering window is partitioned by: the large side is not shuffled
    again, only the one-row-per-sub-group offsets are.
    """
    p, o = partition_by, order_by
    if block is None:
        block = id_block_size(df, id_col)
    keyed = df.withColumns({
        "_p_null": F.col(p).isNull(), "_p_key": _filled(df, p),
        "_o_null": F.col(o).isNull(), "_o_key": _filled(df, o),
        "_blk": F.expr(f"`{id_col}` div {int(block)}"),
    })
    sub = ["_p_null", "_p_key", "_o_null", "_o_key", "_blk"]
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*sub).orderBy(F.asc(id_col))))
    # Sub-group sizes come from the numbered rows themselves (largest local
    # number), so both branches share one shuffle and this aggregate, already
    # partitioned by the sub-group key, needs none of its own.
    sizes = local.groupBy(*sub).agg(F.max("_local").cast("bigint").alias("_size"))
    earlier = Window.partitionBy("_p_null", "_p_key").orderBy(
        F.desc("_o_null"), F.asc("_o_key"), F.asc("_blk")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*sub, F.coalesce(F.sum("_size").over(earlier), F.lit(0))
                           .alias("_offset"))
    joined = local.join(offsets, sub, "inner")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop(*sub, "_local", "_offset"))
