"""Exact duplicate documents, found by counting quotient filters.

Every task counts the fingerprints of its texts in quotient filters: the leading bits of a
fingerprint are its place, only the rest is stored.  The filters lose nothing, so those of
all tasks merge into exact counts by their sorted remainders.  Texts whose fingerprint
counts more than once are compared byte by byte; all others are unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.skew import frequent_keys, join_dealt
from shopledger.llm.storage import stored

# Fingerprints that one merge of filters aims at, and the most that a task counts at once.
MERGED_TOGETHER = 1_000_000
COUNTED_TOGETHER = 4_000_000

FILTER = "block long, quotient_bits int, occupied binary, run_ends binary, remainders binary, counts array<long>"


def quotient_filter(prints: np.ndarray, counts: np.ndarray, block_bits: int) -> tuple:
    """The filter of sorted distinct fingerprints that agree in their first ``block_bits``.

    The next bits are the quotient.  ``occupied`` has a bit for every quotient,
    ``run_ends`` one for every remainder that is the last of its quotient.
    """
    quotient_bits = max(1, min(len(prints).bit_length(), 56 - block_bits))
    inside = prints << np.uint64(block_bits)
    quotients = (inside >> np.uint64(64 - quotient_bits)).astype(np.int64)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    run_ends = np.append(quotients[1:] != quotients[:-1], True)
    width = -(-(64 - block_bits - quotient_bits) // 8)
    remainders = (inside << np.uint64(quotient_bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return quotient_bits, np.packbits(occupied).tobytes(), np.packbits(run_ends).tobytes(), remainders.tobytes(), counts


def filter_fingerprints(block: int, block_bits: int, quotient_bits: int, occupied: bytes, run_ends: bytes,
                        remainders: bytes, n: int) -> np.ndarray:
    """The ``n`` sorted fingerprints that a filter was made of."""
    ends = np.unpackbits(np.frombuffer(run_ends, np.uint8), count=n)
    run = np.cumsum(ends) - ends
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8)))[run].astype(np.uint64)
    padded = np.zeros((n, 8), np.uint8)
    padded[:, :len(remainders) // n] = np.frombuffer(remainders, np.uint8).reshape(n, -1)
    rest = padded.view(">u8")[:, 0].astype(np.uint64)
    inside = quotients << np.uint64(64 - quotient_bits) | rest >> np.uint64(quotient_bits)
    return inside >> np.uint64(block_bits) | np.uint64(block) << np.uint64(64 - block_bits)


def fingerprint_filters(rows: DataFrame, block_bits: int) -> DataFrame:
    """One counting quotient filter for every task and block of fingerprints."""
    def made(parts: list[np.ndarray]) -> pa.RecordBatch:
        prints, counts = np.unique(np.concatenate(parts).view(np.uint64), return_counts=True)
        blocks = (prints >> np.uint64(64 - block_bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        filters = [(int(blocks[a]), *quotient_filter(prints[a:b], counts[a:b], block_bits))
                   for a, b in zip(starts, [*starts[1:], len(prints)])]
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*filters), types)],
                                          [field.split()[0] for field in FILTER.split(", ")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            parts.append(batch["fingerprint"].to_numpy())
            size += len(parts[-1])
            if size >= COUNTED_TOGETHER:
                yield made(parts)
                parts, size = [], 0
        if size:
            yield made(parts)

    return rows.select("fingerprint").mapInArrow(count, FILTER)


def repeated_fingerprints(rows: DataFrame, n_rows: int) -> DataFrame:
    """``fingerprint, times`` of every fingerprint that ``rows`` have more than once."""
    block_bits = (n_rows // MERGED_TOGETHER).bit_length()

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        parts = [filter_fingerprints(f.block, block_bits, f.quotient_bits, f.occupied, f.run_ends, f.remainders,
                                     len(f.counts)) for f in filters.itertuples()]
        prints, counts = np.concatenate(parts), np.concatenate(filters["counts"].to_list())
        order = np.argsort(prints, kind="stable")  # merges the sorted runs
        starts = np.flatnonzero(np.diff(prints[order], prepend=~prints[order[0]]))
        times = np.add.reduceat(counts[order], starts)
        again = times > 1
        return pd.DataFrame({"fingerprint": prints[order][starts][again].view(np.int64), "times": times[again]})

    return fingerprint_filters(rows, block_bits).groupBy("block").applyInPandas(merge, "fingerprint long, times long")


def _read_texts(docs: DataFrame, with_text: bool) -> DataFrame:
    """``doc_id, fingerprint`` and the normalised text, or its SHA-256, of every row."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch["text"], "")).cast(pa.binary())
            raw = texts.to_pylist()
            prints = np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))
            last = texts if with_text else pa.array([hashlib.sha256(text).digest() for text in raw], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64)), last],
                                             ["doc_id", "fingerprint", "content"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        read, f"doc_id {kind}, fingerprint long, content binary")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Each row's group of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are the same bytes after A-Z are lower-cased; null counts as
    empty.  ``keep_id`` is the largest ``doc_id`` of the group.  Every row is returned, a
    repeated one as often as it occurs and with the same verdict.  A null id is kept only
    in a group without any other.  Other columns play no part; an empty table gives an
    empty result.
    """
    rows = stored(_read_texts(docs, with_text=False), "text-digests")
    n_rows = rows.count()
    repeated = stored(repeated_fingerprints(rows, n_rows), "repeated-fingerprints")
    frequent = frequent_keys(repeated, "fingerprint", "times", n_rows)
    suspects = join_dealt(_read_texts(docs, with_text=True), repeated.select("fingerprint"), "fingerprint", "doc_id",
                          frequent, "left_semi")
    # Equal bytes meet here, partly summed up by every task, so each text moves once a task.
    groups = suspects.groupBy("fingerprint", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).select(
        "fingerprint", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    digests = rows.select("doc_id", "fingerprint", F.lower(F.hex("content")).alias("text_sha256"))
    found = join_dealt(digests, groups.withColumnRenamed("text_sha256", "group_sha256"), "fingerprint", "doc_id",
                       frequent, "left", F.col("text_sha256") == F.col("group_sha256"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
