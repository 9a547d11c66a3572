"""Best-fit packing of tokenised documents into fixed-length training sequences.

The packing plan depends only on how many pieces there are of each length, a
histogram of at most ``capacity`` numbers whatever the size of the corpus.
Minimum bin slack turns it into a short list of bin patterns, each used many
times, and Spark then deals the pieces of every length into their slots.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from shopledger.llm.storage import stored

# The split pattern of the byte-level BPE vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# A space that does not open a word; such texts are not cut at their spaces.
ODD_SPACE = re.compile(r" (?:\s|$)")

# Chunks whose ids a worker remembers, the first ones it meets; only speed depends on it.
REMEMBERED_CHUNKS = 500_000

# Pieces of one length that are numbered together in one task.
NUMBERED_TOGETHER = 250_000


class TokenIds(dict):
    """Ids of a byte-level BPE vocabulary as little-endian unsigned 32-bit numbers.

    The vocabulary is a ``tokenizers`` JSON file.  A word with its leading space
    is always split from what stands before it, so the ids of a text are those
    of its space-separated chunks, and frequent chunks are looked up.  The file's
    added tokens have their own ids wherever they occur, and the text between them
    is encoded on its own.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken

        super().__init__()
        with open(tokenizer_file, encoding="utf-8") as source:
            contents = json.load(source)
        vocabulary = contents["model"]["vocab"]
        self.added = {token["content"]: np.array([token["id"]], "<u4").tobytes()
                      for token in contents.get("added_tokens", [])}
        # Longer tokens first, as one may begin with another; without any, nothing matches.
        tokens = map(re.escape, sorted(self.added, key=len, reverse=True))
        self.added_token = re.compile(f"({'|'.join(tokens) or '(?!)'})")
        # Printable bytes stand for themselves, the others for code points from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()
                 if all(c in byte_of for c in token) and token not in self.added}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(" " + chunk)
        if len(self) < REMEMBERED_CHUNKS:
            self[chunk] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        # Every other part is an added token.
        return b"".join(self.added[part] if at % 2 else self.between_added(part)
                        for at, part in enumerate(self.added_token.split(text)))

    def between_added(self, text: str) -> bytes:
        if ODD_SPACE.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


_LOADED: dict[str, TokenIds] = {}


def _token_ids(tokenizer_file: str) -> TokenIds:
    """One vocabulary per worker process, kept from task to task."""
    if tokenizer_file not in _LOADED:
        _LOADED[tokenizer_file] = TokenIds(tokenizer_file)
    return _LOADED[tokenizer_file]


def piece_bounds(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; only the first may fall short of ``capacity``."""
    first = n_tokens if n_tokens <= capacity else n_tokens % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, n_tokens, capacity)]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024,
                     end_id: int = 2) -> DataFrame:
    """Every document's token ids, ended by ``end_id``, in pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, token_ids`` (little-endian unsigned
    32-bit ids).  A null text is an empty one: its only token is ``end_id``.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()),
                         StructField("start", LongType()), StructField("length", LongType()),
                         StructField("token_ids", BinaryType())])
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        vocabulary, names = _token_ids(tokenizer_file), to_arrow_schema(schema)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                ids, texts = (column.to_pylist() for column in batch.slice(at, 500).columns)
                for doc_id, text in zip(ids, texts):
                    tokens = vocabulary.of_text(text or "") + end
                    rows += [(doc_id, piece, start, length, tokens[4 * start:4 * (start + length)])
                             for piece, (start, length)
                             in enumerate(piece_bounds(len(tokens) // 4, capacity))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind.type) for values, kind in zip(zip(*rows), names)],
                    schema=names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, schema)


def fullest_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Minimum bin slack: ``(number of bins, {length: pieces per bin})`` until nothing is left.

    Each bin takes the longest remaining piece.  A bitset of reachable sums over
    the remaining lengths, longest first, finds the fullest completion, and the
    combination is repeated for as long as its pieces last.
    """
    left = {length: count for length, count in counts.items() if count}
    within = (1 << (capacity + 1)) - 1
    bins = []
    while left:
        longest = max(left)
        reachable, steps = 1 << longest, []
        for length in sorted(left, reverse=True):
            spare = left[length] - (length == longest)
            steps.append((length, spare, reachable))
            spare, share = min(spare, (capacity - longest) // length), 1
            while spare > 0:
                reachable |= reachable << (min(share, spare) * length) & within
                spare, share = spare - share, share * 2
            if reachable >> capacity:
                break
        total, used = reachable.bit_length() - 1, {longest: 1}
        for length, spare, before in reversed(steps):
            taken = next(n for n in range(spare + 1) if before >> (total - n * length) & 1)
            if taken:
                used[length] = used.get(length, 0) + taken
                total -= taken * length
        times = min(left[length] // n for length, n in used.items())
        bins.append((times, used))
        for length, n in used.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each one is placed.

    Needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; every other
    column is carried along.  Each sequence is filled without gaps from offset 0.

    Only the histogram of lengths reaches the driver.  Pieces are numbered
    within their length in shares of bounded size, so a length that very many
    documents have is spread over tasks.  The broadcast plan has a few rows for
    each length below ``capacity``, whatever the number of pieces.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    taken, slots, sequence = dict.fromkeys(counts, 0), [], 0
    for times, used in fullest_bins(counts, capacity):
        offset = 0
        for length, n in used.items():
            slots.append((length, taken[length], taken[length] + times * n, n, sequence, offset))
            taken[length] += times * n
            offset += n * length
        sequence += times
    plan = spark.createDataFrame(slots, "length long, _from long, _to long, _each long, "
                                        "_sequence long, _offset long")

    shares = 1 + sum(counts.values()) // NUMBERED_TOGETHER
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = shared.groupBy("length", "_share").count().select(
        "length", "_share", (F.sum("count").over(Window.partitionBy("length").orderBy("_share"))
                             - F.col("count")).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece"))
    numbered = (shared.withColumn("_number", number - 1).join(before, ["length", "_share"])
                .withColumn("_number", F.col("_number") + F.col("_before")))
    turn = F.col("_number") - F.col("_from")
    return (numbered.join(F.broadcast(plan), "length").where("_number >= _from and _number < _to")
            .select(*pieces.columns,
                    (F.col("_sequence") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + turn % F.col("_each") * F.col("length")).alias("offset")))
