"""Bounded samples of labelled texts, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a split that any engine can repeat."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of ``rows`` labelled documents, picked by a hash of their id.

    Rows without an id or a label are never picked.  The picked ids are
    broadcast; there are at most ``rows`` of them.
    """
    picked = (labels.select("doc_id", F.col(label).alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
