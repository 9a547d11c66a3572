"""Quality score of a text by a small byte-level convolutional network in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.boosting import sigmoid
from shopledger.llm.samples import labelled_texts

CHUNK = 8    # bytes that a filter sees
STEP = 4     # from one chunk to the next
CELL = 64    # texts are padded to whole cells; echoes are looked for once a cell
ECHO = 24    # bytes that must come back within a cell's length to count as an echo

# Bytes convolved at once, and the length at which a text is cut into overlapping parts.
CONVOLVED_TOGETHER = 1 << 18


@dataclass
class ByteNetwork:
    """Embedded bytes, one layer of filters over overlapping chunks, a maximum, one output.

    Besides its bytes every chunk has an echo input: 1 where the text repeats itself
    within a few words, which no filter over single chunks could see.
    """

    embedding: np.ndarray  # bytes x width
    filters: np.ndarray    # chunk * width + 1 x filters, the last row for echoes
    bias: np.ndarray       # filters
    weights: np.ndarray    # filters
    offset: np.ndarray     # 1

    def responses(self, data: np.ndarray, echo: np.ndarray) -> np.ndarray:
        """Filter outputs of every chunk, never below 0."""
        seen = self.embedding[data].reshape(len(data), -1) @ self.filters[:-1]
        return np.maximum(seen + echo[:, None] * self.filters[-1] + self.bias, 0)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The chance of class 1 for each whole text."""
        overlap = CELL + ECHO
        parts = [(at, text[start:start + CONVOLVED_TOGETHER + overlap])
                 for at, text in enumerate(texts)
                 for start in range(0, max(len(text), 1), CONVOLVED_TOGETHER)]
        most, group, size = np.zeros((len(texts), len(self.bias)), np.float32), [], 0
        for number, part in enumerate(parts):
            group.append(part)
            size += len(part[1])
            if size >= CONVOLVED_TOGETHER or number == len(parts) - 1:
                owners, group_texts = zip(*group)
                data, echo, starts = chunks(list(group_texts))
                pooled = np.maximum.reduceat(self.responses(data, echo), starts, 0)
                np.maximum.at(most, np.array(owners), pooled)
                group, size = [], 0
        return sigmoid((most @ self.weights + self.offset).astype(np.float64))


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes and echo of all chunks of ``texts``, and where each text's chunks start.

    Texts are padded with zeros; chunks that would reach into the next text are left out.
    """
    sizes = np.array([-(-(len(text) + CHUNK) // CELL) * CELL for text in texts])
    starts = np.cumsum(sizes) - sizes
    buffer = b"".join([*(text.ljust(size, b"\0") for text, size in zip(texts, sizes)),
                       bytes(2 * CELL + ECHO)])
    data = np.frombuffer(buffer, np.uint8)
    n = sizes.sum()

    # Eight bytes at every position, compared with those up to one cell later.
    eight = np.ndarray((len(data) - 7,), "<u8", buffer, strides=(1,))
    cells = np.arange(0, n, CELL)
    same = np.ones((len(cells), CELL), bool)
    for part in range(0, ECHO, 8):
        later = np.lib.stride_tricks.sliding_window_view(eight[part + 1:], CELL)[cells]
        same &= later == eight[cells + part][:, None]
    ends = np.repeat(starts + [len(text) for text in texts], sizes // CELL)
    echo = (same.any(1) & (cells + CELL + ECHO <= ends)).astype(np.float32)

    inside = np.ones(n // STEP, bool)
    for back in range(1, CHUNK // STEP):
        inside[(starts + sizes) // STEP - back] = False
    seen = np.lib.stride_tricks.sliding_window_view(data, CHUNK)[:n:STEP][inside]
    first = starts // STEP - np.arange(len(texts)) * (CHUNK // STEP - 1)
    return seen, np.repeat(echo, CELL // STEP)[inside], first


def fit_network(texts: list[bytes], labels: np.ndarray, filters: int = 16, width: int = 6,
                epochs: int = 12, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
    """Fit logistic loss by Adam; only the chunk that wins a filter's maximum is adjusted."""
    random = np.random.default_rng(0)

    def start(*shape: int, scale: float = 1.0) -> np.ndarray:
        return (random.normal(size=shape) * scale).astype(np.float32)

    share = np.clip(labels.mean(), 0.01, 0.99)
    values = {"embedding": start(256, width), "filters": start(CHUNK * width + 1, filters, scale=0.1),
              "bias": start(filters, scale=0), "weights": start(filters, scale=0.1),
              "offset": np.full(1, np.log(share / (1 - share)), np.float32)}
    network = ByteNetwork(**values)
    first = {name: np.zeros_like(value) for name, value in values.items()}
    second = {name: np.zeros_like(value) for name, value in values.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            data, echo, starts = chunks([texts[i] for i in own])
            out = network.responses(data, echo)
            winner = np.stack([a + out[a:b].argmax(0)
                               for a, b in zip(starts, [*starts[1:], len(out)])])
            most = np.take_along_axis(out, winner, 0)
            error = (sigmoid(most @ network.weights + network.offset) - labels[own]) / len(own)
            down = (error[:, None] * network.weights * (most > 0)).astype(np.float32)
            won = data[winner]
            seen = network.embedding[won].reshape(*winner.shape, -1)
            change = {name: np.zeros_like(value) for name, value in values.items()}
            change["filters"][:-1] = np.einsum("bf,bfx->xf", down, seen)
            change["filters"][-1] = (down * echo[winner]).sum(0)
            back = down[..., None] * network.filters[:-1].T
            np.add.at(change["embedding"], won, back.reshape(*won.shape, width))
            change["bias"], change["weights"] = down.sum(0), error @ most
            change["offset"] = error.sum(keepdims=True)
            step += 1
            for name, value in values.items():
                first[name] += 0.1 * (change[name] - first[name])
                second[name] += 0.01 * (change[name] ** 2 - second[name])
                value -= (rate * first[name] / (1 - 0.9 ** step)
                          / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return network


def learn_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 2_500) -> ByteNetwork:
    """A network fitted to ``labels.quality`` on at most ``sample_rows`` whole texts.

    Without any labelled document every text scores one half.
    """
    sample = labelled_texts(docs, labels, "quality", sample_rows).select("text", "label").collect()
    texts = [(row["text"] or "").encode() for row in sample]
    return fit_network(texts, np.array([row["label"] for row in sample] or [0.5], float),
                       epochs=12 if texts else 0)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row's whole text; null is empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [(text or "").encode() for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(network.scores(texts))],
                                                 ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        score, f"doc_id {kind}, score double")
