"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopledger.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder as Parquet and read back.

    Cuts the lineage of a result that several jobs read: a lost executor costs
    a re-read, not a recomputation, and later readers fetch only their columns.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
