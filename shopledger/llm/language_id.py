"""Language identification by prediction by partial matching (PPM).

Each language gets a tree of byte contexts of up to ``order`` bytes.  A text's
language is the one whose frozen tree would code it in the fewest bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD_CHARACTER = re.compile(r"[^\W\d_]")

# Bytes coded at once; memory, not the result, depends on it.
CODED_TOGETHER = 1 << 20


def has_letter(text: str) -> bool:
    """Whether there is a Unicode letter; numerals such as fractions are none."""
    return any(match[0].isalpha() for match in WORD_CHARACTER.finditer(text))


@dataclass
class ContextTrees:
    """Code lengths of every symbol after every context, one column for each language.

    Rare bytes share a symbol.  The row of a symbol and its context is the number
    that their symbols spell, oldest first.
    """

    languages: list[str]
    order: int
    symbol: np.ndarray  # of each byte
    bits: np.ndarray    # symbols ** (order + 1) x languages

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text, context carried from byte to byte."""
        total = np.zeros((len(texts), len(self.languages)))
        start = b"\n" * self.order
        first, size = 0, 0
        for at, text in enumerate(texts):
            size += len(text)
            if size < CODED_TOGETHER and at < len(texts) - 1:
                continue
            group = texts[first:at + 1]
            if len(group) == 1:  # a long text is coded in parts that overlap by a context
                text = start + text
                for part in range(self.order, len(text), CODED_TOGETHER):
                    rows = self._rows(text[part - self.order:part + CODED_TOGETHER])
                    total[first] += self.bits[rows[self.order:]].sum(0, dtype=np.float64)
            else:
                rows = self._rows(start.join([b"", *group]))
                ends = np.cumsum([len(text) + self.order for text in group])
                coded = self.bits[rows]
                own = np.arange(len(rows))
                begin = ends - [len(text) + self.order for text in group]
                for skipped in range(self.order):
                    coded[own[begin] + skipped] = 0
                total[first:at + 1] = np.add.reduceat(coded, begin, 0)
            first, size = at + 1, 0
        return total

    def _rows(self, text: bytes) -> np.ndarray:
        return _spelled(self.symbol[np.frombuffer(text, np.uint8)], self.order,
                        int(self.symbol.max()) + 1)


def _spelled(symbols: np.ndarray, order: int, base: int) -> np.ndarray:
    """The number spelled by every symbol and the ``order`` symbols before it."""
    rows = symbols.astype(np.int32)
    for back in range(1, order + 1):
        rows[back:] += symbols[:-back].astype(np.int32) * base ** back
    return rows


def fit_context_trees(texts: dict[str, list[bytes]], order: int = 3,
                      symbols: int = 40) -> ContextTrees:
    """Count contexts in each language's ``texts`` and freeze their code lengths.

    A symbol seen ``c`` times in a context with ``total`` symbols, ``kinds`` of them
    different, has probability c / (total + kinds).  Others escape, with probability
    kinds / (total + kinds), to the context one byte shorter, where the symbols
    already ruled out leave their share to the rest.
    """
    languages = sorted(texts)
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    seen = np.zeros(256)
    for language in languages:
        count = np.bincount(np.frombuffer(b"".join(texts[language]).lower(), np.uint8), minlength=256)
        seen += count / max(1, count.sum())
    symbol = np.full(256, symbols - 1, np.uint8)
    common = [byte for byte in np.argsort(-seen, kind="stable")[:symbols - 1] if seen[byte]]
    symbol[common] = np.arange(len(common))
    symbol = symbol[lower]

    columns = []
    for language in languages:
        joined = (b"\n" * order).join([b"", *texts[language]])
        rows = _spelled(symbol[np.frombuffer(joined, np.uint8)], order, symbols)[order:]
        counts = np.bincount(rows, minlength=symbols ** (order + 1)).astype(np.float32)
        chance = np.full((1, symbols), 1 / symbols, np.float32)
        for length in range(order + 1):
            own = counts.reshape(-1, symbols ** length, symbols).sum(0)
            total, kinds = own.sum(1, keepdims=True), (own > 0).sum(1, keepdims=True)
            shorter = np.tile(chance, (own.shape[0] // chance.shape[0], 1))
            ruled_out = np.where(own > 0, shorter, 0).sum(1, keepdims=True)
            escaped = shorter * (kinds / np.maximum(total + kinds, 1)
                                 / np.maximum(1 - ruled_out, 1e-6))
            chance = np.where(total == 0, shorter,
                              np.where(own > 0, own / np.maximum(total + kinds, 1), escaped))
        columns.append(-np.log2(np.maximum(chance, 1e-9)).ravel().astype(np.float32))
    return ContextTrees(languages, order, symbol, np.stack(columns, 1))


def learn_languages(docs: DataFrame, rows_per_language: int = 300) -> ContextTrees:
    """Context trees of every ``lang`` in ``docs``, from at most so many texts of each.

    The texts are picked by a hash of their id.  Rows without text, language or id
    are left out.
    """
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = (docs.select("doc_id", "lang").dropna().withColumn("turn", turn)
              .where(F.col("turn") <= rows_per_language).select("doc_id").distinct())
    texts: dict[str, list[bytes]] = {}
    for row in (docs.select("doc_id", "lang", "text").dropna()
                .join(F.broadcast(picked), "doc_id").select("lang", "text").collect()):
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return fit_context_trees(texts)


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole text.

    ``score`` is the chance of the predicted language if all are equally likely at
    first.  A text that is null or has no letter is ``und`` with score 0, as is
    every text if no language was learned.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            texts = [text if text and has_letter(text) else None
                     for text in batch["text"].to_pylist()]
            languages, scores = ["und"] * len(texts), np.zeros(len(texts))
            known = [at for at, text in enumerate(texts) if text]
            if known and trees.languages:
                bits = trees.code_lengths([texts[at].encode() for at in known])
                best = bits.argmin(1)
                scores[known] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                for at, language in zip(known, best):
                    languages[at] = trees.languages[language]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double")
