"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are compared bit-sliced: one machine word holds the same bit of 64
fingerprints, so a handful of bitwise operations advances 64 distances at once.
Which fingerprints meet follows from the pigeonhole rule, so no pair within the
radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.components import connected_components
from shopledger.llm.storage import stored

BITS = 64

# Fingerprints that one comparison block aims at, and the most it is given.
BLOCK_ROWS = 1_000
BLOCK_LIMIT = 4_000

# Shingle hashes whose bits are counted at once.
COUNTED_TOGETHER = 100_000

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    ASCII capitals are lowered and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(_hash, map(b" ".join, shingles)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), COUNTED_TOGETHER):
        part = hashes[at:at + COUNTED_TOGETHER].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row's whole text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                              np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        read, f"doc_id {kind}, fingerprint long")


def close_rows(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix of pairs within ``radius``: row i, bit j is set if left[i] is close to right[j].

    Bit planes of ``right`` are compared with each bit of ``left``; differing bits
    go into carry-save counters.  Once the counters of 64 columns all exceed the
    radius, that block of columns is abandoned.
    """
    words = -(-len(right) // BITS)
    padded = np.zeros(words * BITS, np.uint64)
    padded[:len(right)] = right
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(words, BITS, BITS)
    planes = np.packbits(np.ascontiguousarray(bits.transpose(2, 0, 1)), axis=2,
                         bitorder="little").view(np.uint64)[..., 0]
    full = np.full(words, ~np.uint64(0))
    if len(right) % BITS:
        full[-1] = np.uint64((1 << len(right) % BITS) - 1)

    close = np.zeros((len(left), words), np.uint64)
    row, column = (x.ravel() for x in np.indices((len(left), words)))
    # Counter digits, lowest first, and whether the count has gone past them.
    digits = [np.zeros(len(row), np.uint64) for _ in range((radius + 1).bit_length())]
    past = ~full[column]
    for at in range(BITS):
        carry = planes[at][column] ^ -((left[row] >> np.uint64(at)) & np.uint64(1))
        for digit in digits:
            digit ^= carry
            carry &= ~digit
        past |= carry
        if at % 8 == 7:
            past |= _above(digits, radius)
            alive = np.flatnonzero(past != ~np.uint64(0))
            if len(alive) < len(row) * 3 // 4 or at == BITS - 1:
                row, column, past = row[alive], column[alive], past[alive]
                digits = [digit[alive] for digit in digits]
    close[row, column] = ~past
    return close


def _above(digits: list[np.ndarray], limit: int) -> np.ndarray:
    """Bits whose counter, spread over ``digits``, exceeds ``limit``."""
    above, equal = np.zeros_like(digits[0]), ~np.zeros_like(digits[0])
    for at in reversed(range(len(digits))):
        if limit >> at & 1:
            equal &= digits[at]
        else:
            above |= equal & digits[at]
            equal &= ~digits[at]
    return above


def spanning_links(close: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Links that connect what ``close`` connects, at most one for each fingerprint."""
    a, b = [], []
    open_right = np.full(close.shape[1], ~np.uint64(0))
    open_left = np.ones(len(left), bool)
    columns = np.ascontiguousarray(close)

    def ones(mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(mask.view(np.uint8), bitorder="little"))

    for root in np.flatnonzero(close.any(1)):
        rows = np.array([root])
        if not open_left[root]:
            continue
        open_left[root] = False
        while len(rows):
            reached = ones(np.bitwise_or.reduce(columns[rows], axis=0) & open_right)
            if not len(reached):
                break
            mask = np.zeros(close.shape[1] * BITS, np.uint8)
            mask[reached] = 1
            mask = np.packbits(mask, bitorder="little").view(np.uint64)
            open_right &= ~mask
            a += [left[root]] * len(reached)
            b += right[reached].tolist()
            rows = np.flatnonzero(open_left & (columns & mask).any(1))
            open_left[rows] = False
            a += [left[root]] * len(rows)
            b += left[rows].tolist()
    links = pd.DataFrame({"a": np.array(a, np.uint64).view(np.int64),
                          "b": np.array(b, np.uint64).view(np.int64)})
    return links[links["a"] != links["b"]]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    The 64 bits are cut into strips.  Two fingerprints within the radius agree on
    all strips but ``radius`` at most, so they meet in the block of at least one
    choice of strips.  More fingerprints get more strips, and so longer keys and
    equally small blocks.  A block above the limit is dealt into tiles that
    compare every two of its parts.
    """
    n = prints.count()
    needed = max(0, (n // BLOCK_ROWS).bit_length())
    strips = next(s for s in range(radius + 1, BITS) if BITS * (s - radius) // s >= min(needed, 40))
    edges = [BITS * i // strips for i in range(strips + 1)]
    masks = []
    for chosen in combinations(range(strips), strips - radius):
        bits = [bit for strip in chosen for bit in range(edges[strip], edges[strip + 1])]
        mask = sum(1 << bit for bit in bits[:needed])
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks)))).select(
        "fingerprint", F.xxhash64("pos", F.col("fingerprint").bitwiseAND(F.col("col"))).alias("block"))
    crowded = keyed.groupBy("block").count().where(F.col("count") > BLOCK_LIMIT).select(
        "block", F.ceil(F.col("count") * 2 / BLOCK_LIMIT).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), parts).cast("int")
    tiles = keyed.join(crowded, "block", "left").select(
        "fingerprint", "block", own.alias("own"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")).select(
        "fingerprint", "block", F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("second"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        values = tile["fingerprint"].to_numpy(np.int64).view(np.uint64)
        second = tile["second"].to_numpy(bool)
        left, right = (values[~second], values[second]) if second.any() else (values, values)
        return spanning_links(close_rows(left, right, radius), left, right)

    return tiles.groupBy("block", "low", "high").applyInPandas(compare, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Near-duplicate groups: ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is the signed 64-bit SimHash; fingerprints that differ in at
    most ``radius`` bits are linked, and ``component_id`` is the smallest ``doc_id``
    reachable over links.  Texts without words share fingerprint 0 and are linked
    like any other.  Repeated rows are kept; null ids are never a component's id
    unless it has no other; an empty table gives an empty result.
    """
    prints = stored(simhash_fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(distinct, radius), "a", "b")
    # A fingerprint without links is a group of its own.
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    labels = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(labels, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
