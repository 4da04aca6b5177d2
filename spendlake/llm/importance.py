"""Draws documents whose words are spread like those of a target collection.

Each document gets a weight, the mean logarithm of how much likelier its features are in the target
than in the corpus, and random noise by its id. The documents with the highest sums are drawn. This
equals drawing without replacement with chances in proportion to the exponential of the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.columns import documents, slices, text_or_empty
from spendlake.llm.storage import stored

BUCKETS = 10_000
#: Weights and noise are whole numbers of thousandths.
_UNIT = 1000
#: Digits, letters and all bytes of non-ASCII characters make up words. A-Z count as a-z.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def features(text: bytes, block: int = 1 << 22) -> Iterator[np.ndarray]:
    """The buckets of each word and each two neighbouring words of a UTF-8 text.

    They come for about ``block`` bytes at a time, so memory doesn't grow with the text.
    """
    text = text.translate(_WORDS)
    start, before = 0, None  # ``before``: the checksum of the last word so far and a space
    while start < len(text):
        stop = text.find(b" ", start + block)
        stop = len(text) if stop < 0 else stop
        words = text[start:stop].split()
        start = stop
        if words:
            alone = list(map(crc32, words))
            spaced = list(map(crc32, repeat(b" "), alone))
            pairs = map(crc32, words[1:], spaced) if before is None else map(crc32, words, [before, *spaced])
            yield np.fromiter(chain(alone, pairs), np.int64) % BUCKETS
            before = spaced[-1]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                for found in features(text):
                    total += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = texts.select(text_or_empty().alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one for each bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What each bucket adds to a weight, from its counts in both collections, each raised by one."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(_UNIT * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def noise(seed: int) -> Column:
    """Gumbel noise from the document's id; rows without an id share one value."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-_UNIT * F.log(-F.log(uniform))).cast("long")


def scored(docs: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every whole text."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, weights = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                n = total = 0
                for found in features(text):
                    n, total = n + len(found), total + int(gain[found].sum())
                sizes.append(n)
                weights.append(total // n if n else 0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], names=["doc_id", "n_features", "weight"])

    found = documents(docs).mapInArrow(weigh, "doc_id long, n_features long, weight long")
    n_words = F.floor((F.col("n_features") + 1) / 2).cast("long")
    return found.select("doc_id", n_words.alias("n_words"), "n_features", "weight", (F.col("weight") + noise(seed)).alias("score"))


@dataclass(frozen=True, order=True)
class Key:
    """A document's place in the order of drawing: the highest score first, then the smallest id."""

    negative_score: int
    doc_id: int

    def before(self) -> Column:
        """Whether a row comes before this key."""
        return (-F.col("score") < self.negative_score) | ((-F.col("score") == self.negative_score) & (F.col("doc_id") < self.doc_id))

    def after(self) -> Column:
        return (-F.col("score") > self.negative_score) | ((-F.col("score") == self.negative_score) & (F.col("doc_id") > self.doc_id))


def _medians(keys: DataFrame, pivot: Key | None) -> dict[int, list[tuple[Key, int]]]:
    """Each partition's median and number of rows on both sides of ``pivot`` (-1, 1) and at it (0)."""
    side = F.when(pivot.before(), -1).when(pivot.after(), 1).otherwise(0) if pivot else F.lit(-1)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.stack([np.asarray(column, dtype=np.int64) for column in batch.columns]) for batch in batches]
        sides, scores, ids = np.concatenate([np.empty((3, 0), np.int64), *rows], axis=1)
        order = np.lexsort((ids, scores, sides))
        own, first, n = np.unique(sides[order], return_index=True, return_counts=True)
        middle = order[first + (n - 1) // 2]
        yield pa.record_batch([pa.array(x) for x in (own, scores[middle], ids[middle], n)], names=["side", "negative_score", "doc_id", "n"])

    found: dict[int, list[tuple[Key, int]]] = {-1: [], 0: [], 1: []}
    rows = keys.select(side.cast("long").alias("side"), -F.col("score"), "doc_id").mapInArrow(search, "side long, negative_score long, doc_id long, n long")
    for row in rows.collect():  # three for each partition at most
        found[row["side"]].append((Key(row["negative_score"], row["doc_id"]), row["n"]))
    return found


def cutoff(keys: DataFrame, count: int) -> Key:
    """The key of row number ``count``, from 1 to the number of rows, in the order of drawing.

    The pivot is the median of the partitions' medians, each weighted by its partition's remaining
    rows. At least a quarter of these rows lies on either side of it, so each step discards as many.
    Only medians and counts reach Spark's driver.
    """
    found, side = _medians(keys, None), -1
    after = before = F.lit(True)
    while True:
        medians = sorted(found[side])
        half = sum(n for _, n in medians) / 2
        pivot = next(key for (key, _), sum_so_far in zip(medians, accumulate(n for _, n in medians), strict=True) if sum_so_far >= half)
        found = _medians(keys.where(after & before), pivot)
        n_before, n_equal = (sum(n for _, n in found[i]) for i in (-1, 0))
        if n_before < count <= n_before + n_equal:
            return pivot
        if count <= n_before:
            side, before = -1, pivot.before()
        else:
            side, after, count = 1, pivot.after(), count - n_before - n_equal


def _ranked(drawn: DataFrame) -> DataFrame:
    """``rank`` counts rows from 1 in the order of drawing, over all partitions."""
    ordered = drawn.repartitionByRange(F.desc("score"), F.asc("doc_id")).sortWithinPartitions(F.desc("score"), F.asc("doc_id"))
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())  # one for each partition
    starts = list(zip([row["part"] for row in sizes], accumulate((row["count"] for row in sizes), initial=1), strict=False))
    before = F.broadcast(drawn.sparkSession.createDataFrame(starts, "part long, start long"))
    rank = F.col("start") + F.col("place") - F.shiftleft("part", 33)
    return placed.withColumn("part", part).join(before, "part").withColumn("rank", rank).drop("part", "start", "place")


def resampled(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Every document's ``weight`` and ``score``, and its ``rank`` if it is drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn, rounded
    down. Null texts count as empty; texts without words have the weight 0. Rows without an id are
    weighed but never drawn. Rows that repeat an id and a text are drawn together.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    found = stored(scored(docs, gain, seed))
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    count = found.where(eligible).count() * percent // 100
    if not count:
        return found.withColumn("rank", F.lit(None).cast("long"))
    last = cutoff(found.where(eligible), count)
    drawn = F.coalesce(eligible & ~last.after(), F.lit(False))
    return _ranked(found.where(drawn)).unionByName(found.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
