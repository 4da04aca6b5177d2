"""Exact, near and passage-wise removal of repeated text, against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlake.llm import exact, passages, simhash
from spendlake.llm.components import components
from spendlake.llm.suffixes import common_prefixes, suffix_array


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_groups(docs, rows):
    found = exact.exact_duplicates(docs, "largest").collect()
    sizes = Counter(lowered(text) for _, text in rows)
    largest = {}
    for i, text in rows:
        largest[lowered(text)] = max(-1 if i is None else i, largest.get(lowered(text), -1))
    texts = dict(rows)
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            assert (row.keep_id, row.group_size) == (largest[lowered(texts[row.doc_id])], sizes[lowered(texts[row.doc_id])])


def test_exact_ignores_the_case_of_ascii_only(spark):
    frame = spark.createDataFrame([(1, "ÄB"), (2, "Äb"), (3, "äb"), (4, "X"), (5, "x")], "doc_id long, text string")
    assert {row.doc_id: row.keep_id for row in exact.exact_duplicates(frame).collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4}


def test_one_row_of_each_text_stays(docs, no_docs, rows):
    kept = exact.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lowered(row.text) for row in kept.collect()) == sorted({lowered(text) for _, text in rows})
    assert exact.without_exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("dense", [512, 1])
def test_near_groups_match_all_pairs(docs, no_docs, rows, dense):
    found = [row for row in simhash.near_duplicates(docs, dense=dense).collect() if row.doc_id is not None]
    prints = np.array([simhash.fingerprint(text or "") for i, text in rows if i is not None], dtype=np.uint64)
    ids = np.array([i for i, _ in rows if i is not None])
    near, label = np.bitwise_count(prints[:, None] ^ prints) <= 4, ids.copy()
    for _ in ids:
        label = np.array([label[own].min() for own in near])
    assert {row.doc_id: row.component_id for row in found} == dict(zip(ids.tolist(), label.tolist(), strict=True))
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("dense", [512, 1])
def test_keys_of_fingerprints_are_joined_by_sorting(spark, dense):
    found = simhash.links(spark.range(100).select((F.col("id") * 3).alias("fingerprint"), F.col("id").alias("doc_id")), dense=dense)
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert not re.search("BroadcastHashJoin .*Inner", plan)


def test_dropping_near_copies_keeps_columns_with_dots(spark):
    frame = spark.createDataFrame([(1, "a b c d e", "x"), (2, "a b c d e", "y"), (3, None, "z")], "doc_id long, text string, `meta.lang` string")
    assert sorted(map(tuple, simhash.without_near_duplicates(frame).collect())) == [(1, "a b c d e", "x"), (3, None, "z")]


def test_close_fingerprints_share_a_block():
    masks, draw = simhash.block_masks(4), np.random.default_rng(1)
    for _ in range(2000):
        flipped = sum(1 << int(bit) for bit in draw.choice(64, 4, replace=False))
        assert any(not flipped & mask for mask in masks)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {row.node: row.root for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_suffix_order_and_prefixes():
    draw = np.random.default_rng(3)
    for n in range(80):
        text = draw.integers(0, 1 + n % 4, n).astype(np.uint8)
        raw, order = text.tobytes(), suffix_array(text)
        assert order.tolist() == sorted(range(n), key=lambda i: raw[i:])
        shared = common_prefixes(text, order)
        for a, b in zip(order, order[1:], strict=False):
            length = shared[b]
            assert raw[a : a + length] == raw[b : b + length]
            assert raw[a + length : a + length + 1] != raw[b + length : b + length + 1]


def without_earlier(rows, length=100):
    seen, out = set(), {}
    for i, raw in sorted({(i, (text or "").encode()) for i, text in rows if i is not None}):
        gone = set()
        for at in range(len(raw) - length + 1):
            window = raw[at : at + length]
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        out[i] = bytes(byte for at, byte in enumerate(raw) if at not in gone)
    return out


@pytest.mark.parametrize("settings", [{}, {"crowd": 1}, {"shard_bytes": 5000}, {"length": 30}, {"length": 400}])
def test_repeated_passages_go(docs, rows, settings):
    found = passages.without_repeats(docs, **settings).collect()
    assert len(found) == len(rows)
    assert {row.doc_id: bytes(row.kept) for row in found if row.doc_id is not None} == without_earlier(rows, settings.get("length", 100))


@pytest.mark.parametrize("block", [150, 700, 1 << 20])
def test_each_window_of_a_long_text_lies_in_one_context(rows, block):
    texts = [(i, (text or "").encode()) for i, text in rows if i is not None]
    batch = pa.record_batch([pa.array([i for i, _ in texts]), pa.array([text.decode() for _, text in texts])], names=["doc_id", "text"])
    groups, found = {}, Counter()
    for raw, ends, ids, before in passages._blocks([batch], 100, block):
        for group, _, doc, start, count in zip(*passages.contexts(raw, ends, 100), strict=True):
            for at in range(start, start + count):
                assert groups.setdefault(raw[at : at + 100].tobytes(), group) == group
                found[int(ids[doc]), int(at - (ends[doc - 1] if doc else 0) + before[doc])] += 1
    assert found == Counter((i, at) for i, text in texts for at in range(len(text) - 99))


def test_cleaned_documents_keep_their_columns(docs, no_docs, rows):
    found = passages.cleaned(docs)
    assert found.columns == docs.columns
    wanted = without_earlier(rows)
    assert all(row.text == wanted[row.doc_id].decode(errors="ignore") for row in found.collect() if row.doc_id is not None)
    assert passages.cleaned(no_docs).count() == 0
