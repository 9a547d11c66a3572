"""Benchmark decontamination: documents that contain a benchmark item, or nearly so."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Everything in ASCII but letters and digits ends a word.
WORD_ENDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# Benchmark items that are broadcast at once; more are taken in turn.
ITEMS_TOGETHER = 20_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return (text or "").lower().encode().translate(WORD_ENDS).split()


class BenchmarkIndex:
    """SimHash fingerprints of benchmark items, indexed by strips of their bits.

    With one strip more than ``radius``, two fingerprints within the radius agree on
    at least one strip.  An item with fewer words than a shingle is one shingle as a whole
    and must occur as it is; one without words matches nothing.
    """

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, similarity: float, radius: int):
        self.shingle_words, self.similarity, self.radius = shingle_words, similarity, radius
        split = [(item_id, words_of(text)) for item_id, text in items]
        short = [(item_id, words) for item_id, words in split if 0 < len(words) < shingle_words]
        split = [(item_id, words) for item_id, words in split if len(words) >= shingle_words]
        self.ids = [item_id for item_id, _ in split]
        self.sizes = np.array([len(words) for _, words in split], int)
        vocabulary = dict.fromkeys(word for _, words in [*split, *short] for word in words)
        self.numbers = {word: at for at, word in enumerate(vocabulary, 1)}
        # Short items by their number of words and their hash.
        self.short: dict[int, dict[int, list[int]]] = {}
        for item_id, words in short:
            value = int(self.shingles(self.numbered(words), len(words))[0])
            self.short.setdefault(len(words), {}).setdefault(value, []).append(item_id)
        shingles = [self.shingles(self.numbered(words), shingle_words) for _, words in split]
        self.counts = [Counter(own.tolist()) for own in shingles]
        self.known = np.unique(np.concatenate([*shingles, np.zeros(0, np.uint64)]))
        # Which shingles occur in items of each size.
        self.of_size = {size: np.isin(self.known, np.concatenate(
            [own for own, words in zip(shingles, self.sizes) if words == size]))
            for size in np.unique(self.sizes)}
        self.prints = np.array([simhashes(own, len(own))[0] for own in shingles], np.uint64)
        edges = [64 * strip // (radius + 1) for strip in range(radius + 2)]
        self.strips = [(np.uint64(low), np.uint64((1 << high - low) - 1))
                       for low, high in zip(edges, edges[1:])]
        self.agreeing = [np.arange(int(mask) + 1)[:, None] == (self.prints >> low & mask).astype(int)
                         for low, mask in self.strips]

    def numbered(self, words: list[bytes]) -> np.ndarray:
        """Word numbers; 0 for words that no item has."""
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))

    def shingles(self, numbers: np.ndarray, size: int) -> np.ndarray:
        """A well-mixed 64-bit hash of every run of ``size`` words."""
        n = len(numbers) - size + 1
        mixed = np.zeros(max(n, 0), np.uint64)
        for at in range(size if n > 0 else 0):
            mixed = (mixed ^ numbers[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int, float]]:
        """``(item id, first word, words, similarity)`` of the best window for each item found.

        Windows have the size of the item.  Similarity is the share of a window's
        shingles, counted as often as they occur, that the item has too.  So only
        windows with that share of shingles from items of their size are fingerprinted.
        """
        numbers = self.numbered(words_of(text))
        for size, items in self.short.items():
            values, first = np.unique(self.shingles(numbers, size), return_index=True)
            for at in np.flatnonzero(np.isin(values, np.fromiter(items, np.uint64, len(items)))):
                for item_id in items[int(values[at])]:
                    yield item_id, int(first[at]), size, 1.0
        if not self.ids or np.count_nonzero(numbers) < self.shingle_words:
            return
        shingles = self.shingles(numbers, self.shingle_words)
        place = np.minimum(np.searchsorted(self.known, shingles), max(len(self.known) - 1, 0))
        hits = self.known[place] == shingles
        if not hits.any():
            return
        positions = np.flatnonzero(hits)
        best: dict[int, tuple[float, int]] = {}
        for size, has in self.of_size.items():
            width = size - self.shingle_words + 1
            own = positions[has[place[positions]]]
            if width > len(shingles) or len(own) < self.similarity * width:
                continue
            before = np.concatenate([[0], np.bincount(own, minlength=len(shingles)).cumsum()])
            shared = before[width:] - before[:-width]
            for start in np.flatnonzero(shared >= self.similarity * width):
                own = shingles[start:start + width]
                for item in self.near(simhashes(own, width)[0], size):
                    common = (Counter(own.tolist()) & self.counts[item]).total() / width
                    if common >= self.similarity and common > best.get(item, (0, 0))[0]:
                        best[item] = common, int(start)
        for item, (common, start) in best.items():
            yield self.ids[item], start, int(self.sizes[item]), common

    def near(self, fingerprint: np.uint64, size: int) -> np.ndarray:
        """Items of this size whose fingerprint is within the radius."""
        candidate = np.zeros(len(self.ids), bool)
        for (low, mask), agreeing in zip(self.strips, self.agreeing):
            candidate |= agreeing[int(fingerprint >> low & mask)]
        found = np.flatnonzero(candidate & (self.sizes == size))
        return found[np.bitwise_count(self.prints[found] ^ fingerprint) <= self.radius]


def simhashes(shingles: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every window of ``width`` shingles."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    ones = np.concatenate([np.zeros((1, 64), int), bits.cumsum(0, dtype=int)])
    return np.packbits(2 * (ones[width:] - ones[:-width]) > width, axis=1,
                       bitorder="little").view("<u8")[:, 0]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                      similarity: float = 0.8, radius: int = 20) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity`` for each benchmark item in a document.

    Whole texts are searched.  Documents without a match have no row; null texts match
    nothing, repeated rows match alike, and other columns are ignored.  Items are
    broadcast in parts of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    ids = [table.schema[name].dataType.simpleString()
           for table, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {ids[0]}, item_id {ids[1]}, first_word long, n_words long, similarity double"
    items = benchmark.select("item_id", "text").dropna()
    parts = 1 + items.count() // ITEMS_TOGETHER

    def searched(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(
            BenchmarkIndex([tuple(row) for row in own], shingle_words, similarity, radius))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc_id.as_py(), *match) for doc_id, text in zip(batch["doc_id"], batch["text"])
                         for match in index.value.matches(text.as_py())]
                names = ["doc_id", "item_id", "first_word", "n_words", "similarity"]
                types = [batch["doc_id"].type, None, pa.int64(), pa.int64(), pa.float64()]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, kind) for values, kind in zip(zip(*found), types)], names)

        return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(search, schema)

    matches = searched(0)
    for part in range(1, parts):
        matches = matches.union(searched(part))
    return matches
