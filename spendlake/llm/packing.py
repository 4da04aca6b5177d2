"""Packing of tokenised documents into training sequences of equal length."""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spendlake.llm.columns import documents, slices
from spendlake.llm.tokens import token_reader

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _emptiness(window: tuple) -> int:
    return -window[0]


def balanced(sizes: Sequence[int], windows: int) -> list[list[int]]:
    """The indexes of ``sizes`` dealt to ``windows`` of nearly equal sums.

    Multiway differencing: every size starts as a partition of its own. The two partitions whose
    windows differ most are merged, the fullest windows of one with the emptiest of the other,
    until one partition is left.
    """
    # A partition lists its windows that hold something, fullest first; items are nested pairs.
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, order, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        alone = windows - len(right)
        shared = left[alone:]
        new = [(a + b, (x, y)) for (a, x), (b, y) in zip(shared, reversed(right), strict=False)]
        new += right[: len(right) - len(shared)]
        merged = left
        del merged[alone:]
        for window in new:
            insort(merged, window, key=_emptiness)
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
    return [_items(tree) for _, tree in heap[0][2]] if heap else []


def _items(tree: int | tuple) -> list[int]:
    found, rest = [], [tree]
    while rest:
        top = rest.pop()
        rest.extend(top) if isinstance(top, tuple) else found.append(top)
    return sorted(found)


def windows_within(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """As few balanced windows as hold all ``sizes`` with none above ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = balanced(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in dealt):
            return dealt
        windows += 1


def _cuts(n_tokens: int, length: int, piece: int) -> Iterator[tuple[int, int]]:
    """Start and end of a document's pieces: full sequences, then equal parts of what is left."""
    full = n_tokens - n_tokens % length
    yield from ((start, start + length) for start in range(0, full, length))
    rest = n_tokens - full
    parts = -(-rest // piece)
    yield from ((full + rest * i // parts, full + rest * (i + 1) // parts) for i in range(parts))


def packed(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, piece: int = 512, group: int = 256) -> DataFrame:
    """The pieces of all documents with the sequence and the ``offset`` where each one lies.

    A document's ids, with ``end_id`` behind them, are cut into full sequences of ``length``; the
    rest is cut into parts of up to ``piece`` ids and packed with those of other documents, about
    ``group`` sequences at a time. ``ids`` holds little-endian unsigned 32-bit integers. Null and
    empty texts are one ``end_id``. Repeated rows are packed as often as they occur.

    Each task packs what it reads, so no ids are shuffled, and a task that runs again gives the
    same sequences.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, end = token_reader(tokenizer), end_id.to_bytes(4, "little")
        next_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        n_waiting = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, n_waiting
            rows = []
            for window in windows_within([row[2] for row in waiting], length):
                offset = 0
                for i in window:
                    *row, ids = waiting[i]
                    rows.append((*row, next_id, offset, ids))
                    offset += row[2]
                next_id += 1
            waiting.clear()
            n_waiting = 0
            yield from _batch(rows)

        for batch in slices(batches):
            full = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), reader.encode(batch.column("text").to_pylist()), strict=True):
                ids += end
                n_tokens = len(ids) // 4
                for start, stop in _cuts(n_tokens, length, piece):
                    row = (doc_id, start, stop - start, n_tokens)
                    if stop - start == length:
                        full.append((*row, next_id, 0, ids[4 * start : 4 * stop]))
                        next_id += 1
                    else:
                        waiting.append((*row, ids[4 * start : 4 * stop]))
                        n_waiting += stop - start
                if n_waiting >= group * length:
                    yield from flush()
            yield from _batch(full)
        yield from flush()

    return documents(docs).mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
