"""Removal of passages that occur earlier in the corpus, by sorted suffixes.

A document is read in *contexts*: stretches of text whose windows of the wanted length all have the
same smallest hash of 16 bytes. Equal windows have equal smallest hashes, so they meet in the same
group, wherever they stand. Contexts that occur once are done, and of contexts that recur byte for
byte the earliest stands for all. Where different contexts share a group, a passage may begin or end
inside them; there the suffixes of the shard's contexts are sorted, and windows that share a whole
length with their neighbour in that order are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.columns import documents, mixed, slices, text_or_empty
from spendlake.llm.storage import stored
from spendlake.llm.suffixes import common_prefixes, suffix_array

GRAM = 16
#: Stands for a missing id. A column without nulls lets all joins share one shuffle of the texts.
_NO_ID = -(1 << 63)
#: Stands between contexts in a shard; no UTF-8 text has this byte.
_BREAK = np.uint8(255)
_FACTOR = 0x9E3779B97F4A7C15
#: A place and a number of windows are packed into one integer; the number takes this many bits.
_BITS = 16
_COUNTS = 1 << _BITS
#: The most text, in bytes, whose contexts are found at a time, and how many contexts a task remembers.
_BLOCK, _REMEMBERED = 1 << 20, 1 << 19


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position on; the last positions have none."""
    words = np.lib.stride_tricks.sliding_window_view(raw, 8).copy().view("<u8").ravel()
    return mixed(words[:-8] * np.uint64(_FACTOR) + (mixed(words[8:]) >> np.uint64(1)))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def contexts(raw: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The contexts of documents that stand one behind the other in ``raw``.

    Returns each context's group, a hash of its bytes, its document's index, its start in ``raw``
    and the number of windows that start in it.
    """
    if len(raw) < max(length, GRAM + 8):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    hashes = _gram_hashes(raw)
    least = _least(hashes, length - GRAM + 1)
    n = len(least)
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = doc[:n] == doc[length - 1 : length - 1 + n]
    # A new context begins with a document, a new smallest hash, or where its place was left behind.
    begins = np.ones(n, dtype=bool)
    begins[1:] = (least[1:] != least[:-1]) | (hashes[: n - 1] == least[:-1]) | (doc[1:n] != doc[: n - 1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(begins)
    counts = np.diff(starts, append=n)
    used = inside[starts]
    starts, counts = starts[used], counts[used]

    powers = np.cumprod(np.full(len(hashes), _FACTOR, np.uint64))
    inverse = np.cumprod(np.full(len(hashes), pow(_FACTOR, -1, 1 << 64), np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    whole = mixed((sums[starts + counts + length - GRAM] - sums[starts]) * inverse[starts] + counts.astype(np.uint64))
    return least[starts], whole, doc[starts], starts, counts


def _blocks(batches: Iterable[pa.RecordBatch], length: int, block: int = _BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to blocks: the bytes, where each text ends, its document, and what of it lies before.

    A text that is longer than a block is cut. Its parts overlap, so each window lies in one of them.
    """
    for batch in slices(batches, block):
        texts, ids = batch.column("text"), np.asarray(batch.column("doc_id"))
        raw = np.frombuffer(b"".join(text.as_buffer() for text in texts), np.uint8)
        if len(ids) > 1 or len(raw) <= block:
            yield raw, np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64), ids, np.zeros(len(ids), np.int64)
            continue
        for start in range(0, len(raw) - length + 1, block):
            part = raw[start : start + block + length - 1]
            yield part, np.array([len(part)]), ids, np.array([start])


class _Seen:
    """The earliest place at which a task has met each context, as far as it remembers.

    So a passage that many documents share sends one context from each task to its group, not one
    from each document. A context's place in the memory goes to the next one that needs it.
    """

    def __init__(self) -> None:
        self._keys = np.zeros((2, _REMEMBERED), np.uint64)
        self._places = np.zeros((2, _REMEMBERED), np.int64)

    def repeats(self, group: np.ndarray, whole: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which contexts have the same text as one that was met before and stands earlier."""
        order = np.lexsort((at, ids, whole, group))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (group[order][1:] != group[order][:-1]) | (whole[order][1:] != whole[order][:-1])
        first = order[np.flatnonzero(new)]
        keys, places = np.stack([group[first], whole[first]]), np.stack([ids[first], at[first]])
        slots = (keys[1] & np.uint64(_REMEMBERED - 1)).astype(np.int64)
        before_id, before_at = self._places[:, slots]
        later = (before_id < places[0]) | ((before_id == places[0]) & (before_at < places[1]))
        known = (self._keys[:, slots] == keys).all(axis=0) & later
        self._keys[:, slots[~known]], self._places[:, slots[~known]] = keys[:, ~known], places[:, ~known]
        earliest = first[np.cumsum(new) - 1]
        repeats = np.zeros(len(order), dtype=bool)
        repeats[order] = known[np.cumsum(new) - 1] | (ids[order] != ids[earliest]) | (at[order] != at[earliest])
        return repeats


def _contexts(docs: DataFrame, length: int) -> DataFrame:
    """``at`` packs where in its document a context starts and how many windows start there."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for raw, ends, doc_ids, before in _blocks(batches, length):
            group, whole, doc, start, count = contexts(raw, ends, length)
            ids, at = doc_ids[doc], (start - np.append(0, ends)[doc] + before[doc]) * _COUNTS + count
            repeats = seen.repeats(group, whole, ids, at)
            group = np.where(repeats, mixed(ids.astype(np.uint64) ^ at.astype(np.uint64)), group)  # needs no group: spread
            columns = [group.view(np.int64), whole.view(np.int64), ids, at, repeats]
            yield pa.record_batch([pa.array(column) for column in columns], names=["group", "whole", "doc_id", "at", "repeats"])

    return docs.mapInArrow(read, "group long, whole long, doc_id long, at long, repeats boolean")


def repeated_windows(raw: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which starts of ``raw`` have a window that also starts earlier.

    ``raw`` holds contexts in order of age, each followed by a break; ``ends`` are their ends.
    """
    order = suffix_array(raw)
    shared = common_prefixes(raw, order)[order]
    starts_class = np.flatnonzero(shared < length)
    earliest = np.minimum.reduceat(order, starts_class)
    repeated = np.zeros(len(raw), dtype=bool)
    repeated[order] = order != np.repeat(earliest, np.diff(starts_class, append=len(order)))
    return repeated


def _sorted_shards(found: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """The windows of different contexts that also start earlier, from sorted suffixes."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column("bytes").nbytes
            if size >= shard_bytes:
                table = pa.Table.from_batches(held).combine_chunks()
                group = np.asarray(table.column("group"))
                whole = int(np.searchsorted(group, group[-1]))  # the last group may go on
                if whole:
                    yield shard(table.slice(0, whole))
                rest = table.slice(whole)
                held, size = rest.to_batches(), int(rest.num_rows * size / table.num_rows)
        if held:
            yield shard(pa.Table.from_batches(held))

    def shard(table: pa.Table) -> pa.RecordBatch:
        ids, at = np.asarray(table.column("doc_id")), np.asarray(table.column("at"))
        order = np.lexsort((at, ids))
        ids, at = ids[order], at[order]
        once = np.append(True, (ids[1:] != ids[:-1]) | (at[1:] != at[:-1]))  # a repeated row isn't a repeated text
        ids, at = ids[once], at[once]
        texts = table.column("bytes").take(pa.array(order[once])).to_pylist()
        raw = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
        ends = np.cumsum([len(text) + 1 for text in texts])
        hits = np.flatnonzero(repeated_windows(raw, ends, length))
        context = np.searchsorted(ends, hits, side="right")
        offset = hits - np.append(0, ends)[context]
        inside = offset < at[context] % _COUNTS
        context, offset = context[inside], offset[inside]
        new = np.append(True, (context[1:] != context[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(context)]
        first = np.flatnonzero(new)
        runs = (at[context[first]] // _COUNTS + offset[first]) * _COUNTS + np.diff(first, append=len(context))
        return pa.record_batch([pa.array(ids[context[first]]), pa.array(runs)], names=["doc_id", "at"])

    ordered = found.select("group", "doc_id", "at", "bytes").repartition("group").sortWithinPartitions("group")
    return ordered.mapInArrow(search, "doc_id long, at long")


def _merged_windows(found: DataFrame, length: int) -> DataFrame:
    """As :func:`_sorted_shards`, for groups too large for a shard: equal windows meet by their hash."""
    offsets = F.explode(F.sequence(F.lit(0), (F.col("at") % _COUNTS - 1).cast("int"))).alias("offset")
    windows = found.select("doc_id", "at", "bytes", offsets).select(
        "doc_id",
        F.shiftleft(F.shiftright("at", _BITS) + F.col("offset"), _BITS).alias("at"),
        F.unhex(F.md5(F.substring("bytes", F.col("offset") + 1, F.lit(length)))).alias("window"),
    )
    earliest = windows.groupBy("window").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    later = windows.join(earliest, "window").where(F.struct("doc_id", "at") != F.col("first"))
    return later.select("doc_id", (F.col("at") + 1).alias("at"))


def _repeats(docs: DataFrame, length: int, shard_bytes: int, crowd: int) -> DataFrame:
    """``doc_id`` and ``runs`` of windows that also start earlier, for each document that has any."""
    if length - GRAM >= _COUNTS:
        raise ValueError(f"passages can have {_COUNTS + GRAM - 1} bytes at most")
    by_group = Window.partitionBy("group")
    by_text = Window.partitionBy("group", "whole").orderBy("doc_id", "at")
    met = _contexts(docs.where(F.col("doc_id") != _NO_ID), length).repartition("group").withColumn("age", F.rank().over(by_text))
    met = met.withColumn("n_texts", F.sum((F.col("age") == 1).cast("int")).over(by_group))
    again = F.col("repeats") | (F.col("age") > 1)
    unsure = F.when(~again, F.struct("at", "group", (F.col("n_texts") > crowd).alias("crowded")))
    per_doc = met.where(again | (F.col("n_texts") > 1)).groupBy("doc_id")
    # Null values aren't collected.
    found = stored(per_doc.agg(F.collect_list(F.when(again, F.col("at"))).alias("again"), F.collect_list(unsure).alias("unsure")))

    cut = F.substring("raw", (F.shiftright("context.at", _BITS) + 1).cast("int"), (F.col("context.at") % _COUNTS + length - 1).cast("int"))
    joined = docs.join(found.where(F.size("unsure") > 0).select("doc_id", "unsure"), "doc_id")
    texts = joined.select("doc_id", F.encode("text", "utf-8").alias("raw"), F.explode("unsure").alias("context"))
    texts = texts.select("context.*", "doc_id", cut.alias("bytes"))
    runs = found.select("doc_id", F.explode("again").alias("at"))
    runs = runs.union(_sorted_shards(texts.where("not crowded").drop("crowded"), length, shard_bytes))
    if not found.where(F.exists("unsure", lambda context: context["crowded"])).isEmpty():
        runs = runs.union(_merged_windows(texts.where("crowded"), length))
    return runs.groupBy("doc_id").agg(F.collect_list("at").alias("runs"))


def removed_spans(runs: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches that repeated windows cover, from the windows' packed runs."""
    start, count = np.sort(runs) // _COUNTS, np.sort(runs) % _COUNTS
    end = np.maximum.accumulate(start + count + length - 1)
    new = np.append(True, start[1:] > end[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)
    return list(zip(start[new].tolist(), end[last].tolist(), strict=True))


def _key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))


def _kept(raw: memoryview | pa.Buffer, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *[edge for span in spans for edge in span], len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _cuts(batch: pa.RecordBatch, length: int) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
        spans = removed_spans(runs.values.to_numpy(), length) if runs.is_valid else []
        yield _kept(text.as_buffer(), spans), spans


def without_repeats(docs: DataFrame, length: int = 100, shard_bytes: int = 1_000_000, crowd: int = 20_000) -> DataFrame:
    """Every document with the ``kept`` bytes of its UTF-8 text and the ``removed`` spans.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a document of
    smaller id, or further to the left. Strings are judged on the texts as they are given. Null
    texts count as empty. Rows without an id stay whole; rows that repeat an id and text don't
    count as repeats of each other. ``crowd`` is the number of contexts in a group up to which one
    task sorts them.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            kept, removed = zip(*_cuts(batch, length), strict=True)
            spans = [[{"start": a, "end": b} for a, b in own] for own in removed]
            yield pa.record_batch([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(spans, kind)], names=["doc_id", "kept", "removed"])

    texts = documents(docs).withColumn("doc_id", _key())
    found = texts.join(_repeats(texts, length, shard_bytes, crowd), "doc_id", "left")
    cuts = found.mapInArrow(cut, "doc_id long, kept binary, removed array<struct<start: long, end: long>>")
    return cuts.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def cleaned(docs: DataFrame, length: int = 100, shard_bytes: int = 1_000_000, crowd: int = 20_000) -> DataFrame:
    """``docs`` with all columns, and texts without what :func:`without_repeats` removes.

    Characters that lose some of their bytes go as a whole. Null texts become empty.
    """
    names = docs.columns
    others = F.struct(*[F.col(f"`{name}`") for name in names if name != "text"]).alias("others")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = batch.column("others").flatten()
            columns.insert(names.index("text"), pa.array([kept.decode(errors="ignore") for kept, _ in _cuts(batch, length)], pa.string()))
            yield pa.record_batch(columns, names=names)

    texts = documents(docs).withColumn("doc_id", _key())
    rows = docs.select(_key().alias("doc_id"), text_or_empty().alias("text"), others)
    found = rows.join(_repeats(texts, length, shard_bytes, crowd), "doc_id", "left")
    return found.mapInArrow(cut, docs.schema)
