"""Hard negatives: vectors of another label that are almost as close to an anchor as its positives."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.strassen import product

#: Anchors in a tile. Its scores against all candidates of a part are in memory at once.
TILE = 256
_LOWEST = np.iinfo(np.int64).min
_Found = tuple[np.ndarray, np.ndarray]


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the components times ``scale``, rounded down to integers.

    Rows without an id, label or vector go, and so do vectors with a missing or infinite component.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of integers as rows, filled up with zeros."""
    lengths = np.asarray(pc.list_value_length(lists), dtype=np.int64)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), dtype=np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.asarray(lists.flatten())
    return out


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> _Found:
    """Row and column of the ``k`` highest allowed scores of each row; of equal ones, the first count."""
    masked, n = np.where(allowed, scores, _LOWEST), scores.shape[1]
    least = np.partition(masked, n - k, axis=1)[:, n - k, None] if n > k else _LOWEST
    rows, columns = np.nonzero(allowed & (masked >= least))
    order = np.lexsort((columns, -masked[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], columns[kept]


def _against_all(anchors: DataFrame, vectors: DataFrame, parts: int, search: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """``search`` for each tile of anchors in each part of the vectors.

    Vectors are dealt to parts of limited size, and every part gets a copy of all anchors, which are
    fewer. In a part its vectors come first, by id, and stay in memory while the anchors pass by.
    ``search`` takes a tile of anchors, the vectors' ids and labels, and the scores.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        ids = labels = columns = None
        for batch in batches:
            first = int(np.count_nonzero(~np.asarray(batch.column("is_anchor").cast(pa.int8()), dtype=bool)))
            if first:
                held.append(batch.select(["vec_id", "label", "vector"]).slice(0, first))
            for start in range(first, batch.num_rows if held else 0, TILE):
                if columns is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    ids, labels = np.asarray(table.column("vec_id")), np.asarray(table.column("label"))
                    columns = np.ascontiguousarray(matrix(table.column("vector").combine_chunks()).T)
                tile = batch.slice(start, TILE)
                rows = matrix(tile.column("vector"))
                width = min(rows.shape[1], len(columns))
                yield search(tile, ids, labels, product(rows[:, :width], columns[:width]))

    others = [name for name in anchors.columns if name not in vectors.columns]
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("is_anchor", F.lit(False))
    copied = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("is_anchor", F.lit(True))
    both = dealt.unionByName(copied, allowMissingColumns=bool(others))
    return both.repartitionById(parts, "part").sortWithinPartitions("is_anchor", "vec_id").mapInArrow(run, schema)


def _highest(found: DataFrame, k: int, keys: list[str], score: str, other: str) -> DataFrame:
    """The parts' best rows merged: the ``k`` best of each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _positives(anchors: DataFrame, vectors: DataFrame, parts: int, k: int) -> DataFrame:
    """``vec_id`` and ``positives``: the ``k`` closest other rows of the anchor's label."""

    def search(tile: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        own, label = np.asarray(tile.column("vec_id")), np.asarray(tile.column("label"))
        rows, columns = best(scores, (label[:, None] == labels) & (own[:, None] != ids), k)
        return pa.record_batch([pa.array(own[rows]), pa.array(ids[columns]), pa.array(scores[rows, columns])], names=["vec_id", "positive_id", "positive_score"])

    found = _against_all(anchors, vectors, parts, search, "vec_id long, positive_id long, positive_score long")
    ranked = _highest(found, k, ["vec_id"], "positive_score", "positive_id")
    return ranked.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256, part_rows: int = 8192) -> DataFrame:
    """The closest rows of another label for each anchor and each of its closest ``positives``.

    Vectors are compared by the inner product of their :func:`quantised` components, so scores are
    exact and the same everywhere. A negative's score lies between the two percentages in ``window``
    of the positive's. Equal scores are ordered by id. Shorter vectors count as filled up with zeros.
    An anchor without positives has no rows, and an id that occurs twice is never its own positive.
    """
    rows = quantised(vectors, scale)
    parts, anchors = max(1, ceil(rows.count() / part_rows)), rows.where(is_anchor)
    lowest, highest = window

    def search(tile: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        own, label, lists = np.asarray(tile.column("vec_id")), np.asarray(tile.column("label")), tile.column("positives")
        fields = lists.flatten()
        counts = np.asarray(pc.list_value_length(lists), dtype=np.int64)
        positive = {name: np.asarray(fields.field(name)) for name in ("positive_id", "positive_score")}
        differs, columns = label[:, None] != labels, []
        for i in range(int(counts.max(initial=0))):
            tiles = np.flatnonzero(counts > i)
            at = (np.cumsum(counts) - counts)[tiles] + i
            wanted = positive["positive_score"][at]
            hundredfold = 100 * scores[tiles]
            row, column = best(scores[tiles], differs[tiles] & (lowest * wanted[:, None] <= hundredfold) & (hundredfold <= highest * wanted[:, None]), negatives)
            columns.append((own[tiles[row]], positive["positive_id"][at[row]], wanted[row], ids[column], scores[tiles[row], column]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.record_batch([pa.array(np.concatenate(parts)) for parts in zip(*columns, strict=True)], names=names)

    found = _against_all(anchors.join(_positives(anchors, rows, parts, positives), "vec_id"), rows, parts, search, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = _highest(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
