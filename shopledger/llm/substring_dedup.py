"""Removal of passages that an earlier document has, by hashes of runs of words.

The corpus is its own reference, spread over the cluster by hash.  Whole runs of windows
between anchors are looked up first; where runs of the same anchor differ, single windows
are.  Windows that an earlier document has are the duplicate spans.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.repeats import document_runs, remaining, single_windows
from shopledger.llm.storage import stored


def _words(text: str) -> list[bytes]:
    return text.encode().split()


def _word_hashes(text: str) -> np.ndarray:
    words = _words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def factors(docs: DataFrame, window: int = 50, gram: int = 8) -> DataFrame:
    """``doc_id, start, windows``: runs of ``window``-word windows that an earlier document has."""
    runs = stored(document_runs(docs, _word_hashes, gram, window), "word-runs")
    # The reference: the first document with each run, in the block of the run's anchor.
    reference = stored(runs.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("first")), "reference")
    looked_up = runs.join(reference, ["anchor", "content"])
    whole = looked_up.where("doc_id > first").select("doc_id", "start", "windows")
    mixed = reference.groupBy("anchor").agg(F.count("*").alias("runs")).where("runs > 1")
    ends = looked_up.where("doc_id = first").join(mixed, "anchor", "left_semi").select(
        "doc_id", "start", "windows", F.lit(1).alias("times"))
    windows = stored(single_windows(docs, ends, _word_hashes, window), "word-windows")
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").select("hash", "first")
    partly = windows.join(earliest, "hash").where("doc_id > first").select(
        "doc_id", "start", F.lit(1).alias("windows"))
    return whole.union(partly)


def remove_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the words of passages that an earlier document has.

    Words end at ASCII white space and are compared as they are.  A word goes if a window
    of ``window`` words around it also starts in a document with a smaller ``doc_id``; the
    input decides, not what is left of it.  Returns ``doc_id, n_units`` (words),
    ``n_removed, n_spans, kept`` (the other words joined by single spaces, as UTF-8) for
    every row.  Null texts have no words; rows without ``doc_id`` lose nothing.
    """
    known = docs.where("doc_id is not null")
    return remaining(docs, factors(known, window), window, _words, b" ".join)
