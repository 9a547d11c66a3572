"""The corpus reports against plain Python versions, over small documents and odd rows made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import reports

ODD = {9001: None, 9002: "", 9003: " \n\t\n", 9004: "½ ² ① 12 !?", 9005: "a b c a b c\n\na b c\n# x|y <z>\na b c",
       9006: "one two three four " * 700, 9007: "Καλημέρα κόσμε\x1f\xa0x"}


@pytest.fixture(scope="module")
def folder(spark, sf_small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    odd = spark.createDataFrame(list(ODD.items()), "doc_id long, text string").withColumn("score", F.lit("clash"))
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    docs.unionByName(odd, allowMissingColumns=True).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(os.path.join(sf_small, "labels.parquet")).write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_document(df) -> dict:
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_packed_sequences_hold_all_tokens(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces: dict[int, list] = {}
    for row in reports.packed_sequences(spark, folder).collect():
        pieces.setdefault(row.doc_id, []).append(row)
    assert set(pieces) == set(texts)
    for doc_id, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], "<u4")
        start = 0
        for number, row in enumerate(sorted(own, key=lambda row: row.piece)):
            assert (row.piece, row.start) == (number, start) and 0 < row.length <= 1024
            assert row.ids_crc32 == crc32(ids[start:start + row.length].tobytes())
            start += row.length
        assert start == len(ids) and (len(own) == 1 or len(ids) > 1024)


def test_languages_and_who_is_held_out(spark, folder, texts):
    found = by_document(reports.document_languages(spark, folder))
    assert set(found) == set(texts)
    for doc_id, row in found.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 3 == 1) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, texts[doc_id])))


def test_scores_and_who_is_held_out(spark, folder, texts):
    found = by_document(reports.quality_scores(spark, folder))
    assert set(found) == set(texts)
    for doc_id, row in found.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 5 == 0) and 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.3)


def test_statistics_behind_quality_verdicts(spark, folder, texts):
    found = by_document(reports.quality_verdicts(spark, folder))
    assert set(found) == set(texts)
    for doc_id, row in found.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id])
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {at + i for at, window in enumerate(windows) if times[window] > 1 for i in range(3)}
        lines = [line for line in texts[doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[doc_id])),
            len(lines) - len(set(lines)), len(repeated)), doc_id
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
