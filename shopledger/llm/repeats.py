"""Search for long repeats between documents without comparing every pair of places.

A text is a sequence of numbers (bytes, or hashes of words).  All windows of a given
size are cut into runs by their anchor, the leftmost least hash among the short grams inside.
Equal windows have equal anchors wherever they stand, so only runs that share an anchor
can share a window.  Runs that are equal as a whole are settled by one hash; the few
others, at the ends of repeats, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTOR = 0x5851F42D4C957F2D

# Numbers of a text that are hashed at once; memory, not the result, depends on it.
HASHED_TOGETHER = 1 << 18

Values = Callable[[str], np.ndarray]


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the factor modulo 2**64, and of its inverse."""
    up, down = np.full(n, FACTOR, np.uint64), np.full(n, pow(FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A well-mixed 64-bit hash of each span ``values[start:end]``, the same wherever it stands."""
    up, down = _powers(2 * HASHED_TOGETHER)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * up[:len(values)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * down[:len(sums)][starts]
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def window_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """The hash of every window of that size."""
    return span_hashes(values, slice(0, len(values) - window + 1), slice(window, None))


def anchored_runs(values: np.ndarray, gram: int, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``start, windows, before, anchor, content`` of the runs of windows that share an anchor.

    ``before`` counts the numbers between ``start`` and the anchor; ``content`` is a hash of
    all that the run's windows cover.
    """
    for part in range(0, len(values) - window + 1, HASHED_TOGETHER):
        own = values[part:part + HASHED_TOGETHER + window - 1]
        n, grams = len(own) - window + 1, window_hashes(own, gram)
        # The low bits hold the place, so that the least value is the leftmost least gram.
        low_bits = np.uint64((1 << len(grams).bit_length()) - 1)
        least = grams & ~low_bits | np.arange(len(grams), dtype=np.uint64)
        width, reach = window - gram + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        places = (np.minimum(least[:n], least[width - reach:][:n]) & low_bits).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
        ends = np.concatenate([starts[1:], [n]])
        anchors = places[starts]
        yield part + starts, ends - starts, anchors - starts, grams[anchors], span_hashes(own, starts, ends - 1 + window)


def document_runs(docs: DataFrame, values_of: Values, gram: int, window: int) -> DataFrame:
    """``doc_id, start, windows, before, anchor, content`` for the runs of every whole text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                owners, found = [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    for runs in anchored_runs(values_of(text), gram, window):
                        owners.append(np.full(len(runs[0]), row))
                        found.append(runs)
                if found:
                    start, windows, before, anchor, content = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(np.concatenate(owners))), pa.array(start.astype(np.int32)),
                         pa.array(windows.astype(np.int32)), pa.array(before.astype(np.int32)),
                         pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                        ["doc_id", "start", "windows", "before", "anchor", "content"])

    return docs.select("doc_id", "text").dropna().mapInArrow(
        cut, f"doc_id {kind}, start int, windows int, before int, anchor long, content long")


def single_windows(docs: DataFrame, runs: DataFrame, values_of: Values, window: int) -> DataFrame:
    """``doc_id, start, times, hash`` of every window in ``runs`` (``doc_id, start, windows, times``)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "times")).alias("runs"))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, runs) in enumerate(zip(batch["text"], batch["runs"])):
                values = values_of(text.as_py())
                start, windows, times = (runs.values.field(name).to_numpy()
                                         for name in ("start", "windows", "times"))
                places = np.arange(windows.sum()) + np.repeat(start - windows.cumsum() + windows, windows)
                times = np.repeat(times, windows)
                for part in range(0, len(values) - window + 1, HASHED_TOGETHER):
                    hashes = window_hashes(values[part:part + HASHED_TOGETHER + window - 1], window)
                    inside = (places >= part) & (places < part + HASHED_TOGETHER)
                    own = places[inside]
                    owner = pa.array(np.full(len(own), row, np.int32))
                    pending.append([batch["doc_id"].take(owner), pa.array(own.astype(np.int32)),
                                    pa.array(times[inside].astype(np.int64)),
                                    pa.array(hashes[own - part].view(np.int64))])
                if sum(len(columns[0]) for columns in pending[-500:]) >= HASHED_TOGETHER or len(pending) >= 500:
                    yield rows()
        if pending:
            yield rows()

    pending: list[list[pa.Array]] = []

    def rows() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.concat_arrays(column) for column in zip(*pending)],
                                          ["doc_id", "start", "times", "hash"])
        pending.clear()
        return made

    return docs.select("doc_id", "text").dropna().join(wanted, "doc_id").mapInArrow(
        unfold, f"doc_id {kind}, start int, times long, hash long")


def remaining(docs: DataFrame, spans: DataFrame, window: int, units_of: Callable[[str], list | bytes],
              join: Callable[[list], bytes]) -> DataFrame:
    """What is left of each text without the windows that ``spans`` (``doc_id, start, windows``) name.

    Returns ``doc_id, n_units, n_removed, n_spans, kept`` for every row of ``docs``: how many
    units (words or bytes) it has, how many go, in how many stretches, and the rest as UTF-8.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    listed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for text, spans in zip(part["text"].to_pylist(), part["spans"]):
                    units = units_of(text or "")
                    if not spans.is_valid:
                        rows.append((len(units), 0, 0, join(units)))
                        continue
                    begins = spans.values.field("start").to_numpy()
                    ends = begins + spans.values.field("windows").to_numpy() + window - 1
                    depth = np.zeros(len(units) + 1, np.int64)
                    np.add.at(depth, begins, 1)
                    np.add.at(depth, ends, -1)
                    gone = depth.cumsum() > 0
                    edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
                    kept = [units[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(units)])]
                    rows.append((len(units), int(gone.sum()), len(edges) // 2,
                                 join(type(units)().join(kept) if isinstance(units, bytes)
                                      else [unit for piece in kept for unit in piece])))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, zip(*rows))],
                    ["doc_id", "n_units", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", F.col("text").cast("string")).join(listed, "doc_id", "left").mapInArrow(
        strip, f"doc_id {kind}, n_units long, n_removed long, n_spans long, kept binary")
