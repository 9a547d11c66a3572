"""Quality filter: fixed base rules, then boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.boosting import BoostedTrees, fit_trees
from shopledger.llm.samples import labelled_texts

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?.,;:-_=+/\\()[]{}\"'"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals", "n_marks")

# Shares that the trees see, and whether more of it may only lower (-1) the verdict.
FEATURES = {"word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
            "capitals": -1, "marks": -1}


def _count(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text; all 0 for null.

    Words end at ASCII white space.  A line counts as repeated if it has a word and
    equals an earlier line; a word, if it lies in a three-word window that the text
    has more than once.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = np.zeros(len(words), bool)
    starts = np.fromiter((times[window] > 1 for window in windows), bool, len(windows))
    for shift in range(3):
        repeated[shift:shift + len(starts)] |= starts
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - _count(data, WHITE_SPACE), _count(data, SYMBOLS),
            len(lines) - len(set(lines)), int(repeated.sum()), len(lines),
            _count(data, CAPITALS), _count(data, MARKS))


def document_statistics(docs: DataFrame, trees: BoostedTrees | None = None) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row's whole text, with the ``score`` of ``trees`` if given."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = [*COUNTS, "score"] if trees else [*COUNTS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_statistics(text.as_py()) for text in batch["text"]],
                              np.int64).reshape(-1, len(COUNTS))
            columns = [*map(pa.array, counts.T)]
            if trees:
                columns.append(pa.array(trees.predict(features(counts))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *names])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        measure, ", ".join([f"doc_id {kind}", *(f"{name} {'double' if name == 'score' else 'long'}"
                                                for name in names)]))


def features(counts: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each row of ``COUNTS``."""
    (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals,
     n_marks) = counts.T
    letters, words, lines = (np.maximum(x, 1) for x in (word_chars, n_words, n_lines))
    return np.stack([word_chars / words, n_symbols / letters, n_dup_lines / lines,
                     n_repeat_words / words, n_capitals / letters, n_marks / letters], 1)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> BoostedTrees:
    """Trees fitted to ``labels.quality`` on the statistics of at most ``sample_rows`` documents.

    Without any labelled document every text that passes the base rules is kept.
    """
    sample = labelled_texts(docs, labels, "quality", sample_rows).select("text", "label").collect()
    if not sample:
        return BoostedTrees(10.0, np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)))
    counts = np.array([text_statistics(row["text"]) for row in sample])
    return fit_trees(features(counts), np.array([row["label"] for row in sample], float),
                     list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: BoostedTrees, least_words: int = 50,
                  most_repeated: float = 0.5, least_score: float = 0.5) -> DataFrame:
    """Statistics and verdict of every row of ``docs``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` of
    them in repeated windows.  ``kept``: the base rules hold and the trees' ``score`` is
    at least ``least_score``.  A null or empty text has no words and fails.
    """
    failed = (F.col("n_words") < least_words) | (
        F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (document_statistics(docs, trees).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("score") >= least_score)))
