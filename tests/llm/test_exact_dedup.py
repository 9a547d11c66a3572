"""Exact duplicates against a dictionary of texts, and the filters against plain counts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from shopledger.llm import exact_dedup

SCHEMA = "doc_id long, text string, fingerprint string, content int, part int, kept string"
TEXTS = ["Same text", "same TEXT", "same text ", "É only ASCII", "é only ascii", "", None, "x" * 300_000, "X" * 300_000]


def test_groups_equal_a_dictionary_of_texts(spark):
    rows = [(i, text, "clash", 1, 2, "clash") for i, text in enumerate(TEXTS)]
    rows += [(100 + i, "one text of a third of all rows", None, None, None, None) for i in range(40)]
    rows += [(200 + i, f"unique {i}", None, None, None, None) for i in range(60)] + [(200, "unique 0", *[None] * 4)]
    rows += [(None, "No id", *[None] * 4), (None, "no id 2", *[None] * 4), (300, "NO ID 2", *[None] * 4)]
    capitals = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(capitals)].append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = exact_dedup.exact_groups(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert exact_dedup.exact_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("block_bits", [0, 3])
@pytest.mark.parametrize("n", [1, 2, 1000])
def test_filters_keep_every_fingerprint(n, block_bits):
    block = (1 << block_bits) - 1
    prints = np.unique(np.random.default_rng(n).integers(0, 1 << 64, n, np.uint64))
    prints = np.unique(prints >> np.uint64(block_bits) | np.uint64(block) << np.uint64(64 - block_bits))
    *stored, counts = exact_dedup.quotient_filter(prints, np.ones(len(prints)), block_bits)
    assert (exact_dedup.filter_fingerprints(block, block_bits, *stored, len(counts)) == prints).all()


def test_merged_filters_count_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MERGED_TOGETHER", 100)
    prints = np.random.default_rng(0).integers(-1 << 63, 1 << 63 - 1, 700).tolist()
    rows = prints + prints[:50] * 2 + [-1] * 300 + [0, 0]
    df = spark.createDataFrame([(p,) for p in rows], "fingerprint long").repartition(6)
    found = dict(map(tuple, exact_dedup.repeated_fingerprints(df, len(rows)).collect()))
    assert found == {p: 3 for p in prints[:50]} | {-1: 300, 0: 2}
