"""Importance resampling against a plain version of it."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from spendlake.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return [crc32(f.encode()) % importance.BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def gumbel(doc_id):
    h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


@pytest.mark.parametrize("block", [1, 7, 1 << 22])
def test_features_do_not_depend_on_blocks(rows, block):
    for _, text in rows:
        found = [int(x) for part in importance.features((text or "").encode(), block) for x in part]
        assert Counter(found) == Counter(plain_features(text))


def test_same_as_plain_version(spark, docs, rows):
    target = [(1, "ab cd Ab cdé"), (2, None), (3, "")]
    found = importance.resampled(docs, spark.createDataFrame(target, "item_id long, text string"), percent=30, least_words=5).collect()
    s = Counter(b for _, text in rows for b in plain_features(text))
    t = Counter(b for _, text in target for b in plain_features(text))
    spread = (s.total() + importance.BUCKETS, t.total() + importance.BUCKETS)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * spread[0] / ((s[b] + 1) * spread[1]))) for b in s}
    wanted = {}
    for doc_id, text in rows:
        own = plain_features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        if doc_id is not None:
            wanted[doc_id] = (len(own), weight, weight + gumbel(doc_id))
    assert len(found) == len(rows)
    assert all((row.n_features, row.weight, row.score) == wanted[row.doc_id] for row in found if row.doc_id is not None)
    assert all(row["rank"] is None for row in found if row.doc_id is None)
    eligible = sorted((-row.score, row.doc_id) for row in found if row.doc_id is not None and row.n_words >= 5)
    drawn = sorted((row["rank"], -row.score, row.doc_id) for row in found if row["rank"])
    assert [(score, doc_id) for _, score, doc_id in drawn][: len(eligible) * 30 // 100] == eligible[: len(eligible) * 30 // 100]
    assert [rank for rank, *_ in drawn] == list(range(1, len(drawn) + 1)) and len(drawn) - len(eligible) * 30 // 100 in (0, 1)


def test_cutoff_is_exact_with_ties(spark):
    draw = random.Random(5)
    keys = [(draw.randint(-3, 3), i) for i in range(500)]
    frame = spark.createDataFrame(keys, "score long, doc_id long").repartition(5)
    order = sorted((-score, i) for score, i in keys)
    for count in (1, 2, 250, 499, 500):
        last = importance.cutoff(frame, count)
        assert (last.negative_score, last.doc_id) == order[count - 1]


def test_nothing_to_draw(spark, no_docs):
    target = spark.createDataFrame([], "item_id long, text string")
    assert importance.resampled(no_docs, target, percent=25).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string").withColumn("score", F.lit("an extra column"))
    assert [tuple(row) for row in importance.resampled(one, target, percent=25).select("n_features", "rank").collect()] == [(3, None)]
