"""Removal of byte strings that occur more than once, by a distributed sort of text suffixes.

All windows of a text are cut into runs by their anchor, and equal windows have equal anchors.
A run is sorted as the suffix that begins at its anchor, followed by what stands before the
anchor.  Each task sorts its suffixes and front-codes them: an entry holds the length of the
prefix it shares with the entry before, and the rest.  Front-coded runs are exchanged and
combined by loser trees, which compare two suffixes only beyond the prefix that both are known
to share with the last one out.  The merge thereby knows the common prefix of all neighbours,
which tells how far behind an anchor suffixes agree; where they also agree far enough before
it, a window is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.repeats import FACTOR, document_runs, remaining, window_hashes
from shopledger.llm.storage import stored

# Bytes of suffixes that a task sorts at once.
SORTED_TOGETHER = 32 << 20

# Suffixes that one task merges.  Of anchors with more, single windows are merged by their hash.
MERGED_TOGETHER = 50_000


def _bytes(text: str) -> bytes:
    return text.encode()


def _values(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the longest common prefix, given that the first ``known`` bytes agree."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_coded(ordered: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Each string's common prefix with the one before, and what follows it."""
    shared = [0, *map(common_prefix, ordered, ordered[1:])][:len(ordered)]
    return shared, [text[n:] for text, n in zip(ordered, shared)]


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int, bool]]:
    """Merge front-coded sorted runs into one order.

    Yields ``run, entry, string, shared, equal``: the length of the prefix that the string
    shares with the one before, and whether they are equal.

    The inner nodes of the loser tree keep the loser of their last match.  Every string
    still in the tree has a known common prefix with the last one out.  The longer one
    wins without a comparison; only at equal lengths are the bytes behind it compared.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    at, current, known = [0] * len(runs), [b""] * len(runs), [0] * size
    ended = [run >= len(runs) or not runs[run][1] for run in range(size)]
    for run, (_, tails) in enumerate(runs):
        current[run] = tails[0] if tails else b""

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's known prefix becomes the one it shares with the winner."""
        if ended[a] or ended[b]:
            return (b, a) if ended[a] else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        shared = common_prefix(current[a], current[b], known[a])
        winner, loser = (a, b) if current[a][shared:shared + 1] <= current[b][shared:shared + 1] else (b, a)
        known[loser] = shared
        return winner, loser

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    winner, last = winners[1], None
    while not ended[winner]:
        equal = last is not None and known[winner] == len(current[winner]) == last
        yield winner, at[winner], current[winner], known[winner], equal
        last = len(current[winner])
        at[winner] += 1
        shared, tails = runs[winner]
        if at[winner] < len(tails):
            known[winner] = shared[at[winner]]
            current[winner] = current[winner][:known[winner]] + tails[at[winner]]
        else:
            ended[winner] = True
        node = (winner + size) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def repeated_parts(strings: list[bytes], shared: np.ndarray, before: np.ndarray, windows: np.ndarray,
                   window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that several of the sorted, different ``strings`` have, as ``string, first, count``.

    A string holds the text from its anchor on, the ``before`` bytes that precede the anchor and
    that number as one byte.  ``shared`` is its common prefix with the string before it.
    Windows are counted from the string's first.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    ends = np.cumsum([len(string) for string in strings]) - 1
    hashes = np.zeros(len(strings), np.uint64)
    repeated = np.zeros((len(strings), before.max(initial=0) + 3), bool)
    behind = np.append(shared[1:], 0)
    for reach in range(before.max(initial=-1) + 1):
        # Windows that begin ``reach`` bytes before the anchor; the hash covers those bytes.
        if reach:
            hashes = (hashes ^ data[ends - np.minimum(reach, ends)]) * np.uint64(FACTOR)
            hashes ^= hashes >> np.uint64(32)
        rest = window - reach
        own = np.flatnonzero((before >= reach) & (before - windows < reach) & (np.maximum(shared, behind) >= rest))
        # Neighbours with a long enough common prefix form a block.
        blocks = np.cumsum(shared < rest)[own].astype(np.uint64)
        _, key, times = np.unique(hashes[own] ^ blocks * np.uint64(0x9E3779B97F4A7C15),
                                  return_inverse=True, return_counts=True)
        own = own[times[key] > 1]
        repeated[own, before[own] - reach + 1] = True
    edges = np.diff(repeated.astype(np.int8), axis=1)
    string, first = np.nonzero(edges == 1)
    return string, first, np.nonzero(edges == -1)[1] - first


def sorted_suffixes(docs: DataFrame, runs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Front-coded sorted suffixes of ``runs``, one row for each task and bucket.

    Equal suffixes of a task are one entry with the first one's place and their number, so a
    string that very many documents have reaches the merge once a task.  The other places are
    known to be repeated and follow in rows without suffixes.  Runs without a bucket are of
    crowded anchors; each of their windows is an entry, in the bucket of its hash.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "windows", "before", "bucket"))).alias("runs"))
    names = ["bucket", "shared", "tails", "doc_id", "start", "windows", "before", "times"]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes: dict[tuple[int, bytes], list[tuple]] = {}
        size = 0

        def entries(id_type: pa.DataType) -> pa.RecordBatch:
            known = [(*place, len(found)) for found in suffixes.values() for place in found[1:]]
            single: dict[tuple[int, bytes], list] = {}
            for (bucket, text), found in suffixes.items():
                if bucket < 0:
                    doc_id, start, _, before = found[0]
                    # The windows in the order of the text.
                    data = text[-1 - before:-1] + text[:-1 - before]
                    for at, value in enumerate(window_hashes(np.frombuffer(data, np.uint8), window).tolist()):
                        key = value % buckets, value.to_bytes(8)
                        if key in single:
                            single[key][4] += len(found)
                            known.append((doc_id, start + at, 1, -1, 2))
                        else:
                            single[key] = [doc_id, start + at, 1, -1, len(found)]
            ordered = sorted([*((key, (*found[0], len(found))) for key, found in suffixes.items() if key[0] >= 0),
                              *single.items()], key=itemgetter(0))
            rows = [(bucket, *front_coded([key[1] for key, _ in own]), *map(list, zip(*(place for _, place in own))))
                    for bucket, own in ((bucket, list(own)) for bucket, own
                                        in groupby(ordered, key=lambda entry: entry[0][0]))]
            if known:
                rows.append((hash(known[0][:2]) % buckets, [], [], *map(list, zip(*known))))
            types = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(id_type), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(column, type_) for column, type_ in zip(zip(*rows), types)],
                                              names)

        for batch in batches:
            id_type = batch["doc_id"].type
            for doc_id, text, runs in zip(*(column.to_pylist() for column in batch.columns)):
                data = (text or "").encode()
                for run in runs or ():
                    start, windows, before, bucket = run.values()
                    anchor = start + before
                    suffix = data[anchor:start + windows + window - 1] + data[start:anchor] + bytes([before])
                    suffixes.setdefault((bucket, suffix), []).append((doc_id, start, windows, before))
                    size += len(suffix)
                if size >= SORTED_TOGETHER:
                    yield entries(id_type)
                    suffixes.clear()
                    size = 0
        if suffixes:
            yield entries(id_type)

    # The same rows and columns as in ``remaining``, so that Spark shuffles the texts once for both.
    return docs.select("doc_id", F.col("text").cast("string")).join(wanted, "doc_id", "left").mapInArrow(
        sort, f"bucket int, shared array<int>, tails array<binary>, doc_id array<{kind}>, start array<int>, "
              "windows array<int>, before array<int>, times array<long>")


def repeated_windows(docs: DataFrame, window: int = 200, gram: int = 32) -> DataFrame:
    """``doc_id, start, windows``: runs of ``window``-byte strings that occur anywhere else."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = stored(document_runs(docs.where("doc_id is not null"), _values, gram, window), "byte-runs")
    buckets = 1 + runs.count() // MERGED_TOGETHER
    shared = runs.groupBy("anchor").agg(
        F.count("*").alias("runs"), (F.min("content") < F.max("content")).alias("differ")).where("runs > 1")
    crowded = F.col("differ") & (F.col("runs") > MERGED_TOGETHER)
    candidates = runs.join(shared, "anchor").select(
        "doc_id", "start", "windows", "before",
        F.when(crowded, -1).otherwise(F.pmod("anchor", F.lit(buckets))).cast("int").alias("bucket"))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        places = [list(zip(*(row[name] for name in ("doc_id", "start", "windows", "before", "times"))))
                  for row in group.to_dict("records")]
        whole = [place[:3] for own, tails in zip(places, group["tails"]) if not len(tails) for place in own]
        strings: list[bytes] = []
        prefixes: list[int] = []
        found: list[list[tuple]] = []
        for run, entry, string, prefix, equal in merged([(list(shared), list(tails)) for shared, tails
                                                         in zip(group["shared"], group["tails"])]):
            if equal:
                found[-1].append(places[run][entry])
            else:
                strings.append(string)
                prefixes.append(prefix)
                found.append([places[run][entry]])
        once = np.array([len(own) == 1 and own[0][4] == 1 for own in found], bool)
        whole += [place[:3] for own, single in zip(found, once) if not single for place in own]
        string, first, count = repeated_parts(
            strings, np.array(prefixes, np.int64), np.array([own[0][3] for own in found], np.int64),
            np.array([own[0][2] for own in found], np.int64), window)
        whole += [(found[at][0][0], found[at][0][1] + skipped, n) for at, skipped, n
                  in zip(string.tolist(), first.tolist(), count.tolist()) if once[at]]
        return pd.DataFrame(whole, columns=["doc_id", "start", "windows"])

    return sorted_suffixes(docs, candidates, window, buckets).groupBy("bucket").applyInPandas(
        merge, f"doc_id {kind}, start int, windows int")


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Every document without the bytes of strings that occur more than once.

    Texts are taken as UTF-8.  A byte goes if a string of ``window`` bytes around it also
    starts anywhere else, in the same document or another; all occurrences go, and the input
    decides, not what is left of it.  Returns ``doc_id, n_units`` (bytes), ``n_removed,
    n_spans, kept`` (the other bytes) for every row.  Null texts are empty; rows without
    ``doc_id`` lose nothing and repeat nothing.
    """
    return remaining(docs, repeated_windows(docs, window), window, _bytes, bytes)
