"""Token ids of a corpus in compressed files that are read block by block."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.ans import Coder, Encoded, frequencies
from spendlake.llm.columns import documents, slices
from spendlake.llm.storage import stored
from spendlake.llm.tokens import token_reader

#: A block holds whole documents and is closed once it has so many ids.
BLOCK_IDS = 1 << 20
#: Texts are encoded so many bytes at a time: words are looked up once in each batch.
ENCODED_BYTES = 12_000_000

_STAGED = "part int, block int, doc_ids array<long>, lengths array<long>, ids binary"
_BLOCK = "part int, block int, start long, doc_ids array<long>, lengths array<long>, words binary, states binary, places array<long>, checksum long"


def _arrow(rows: list[tuple], kinds: list[pa.DataType], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _staged(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of ids in ascending order of document, before they are coded."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, end, part = token_reader(tokenizer), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        squeeze = zstandard.ZstdCompressor(level=1)
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        held: list[tuple[int, bytes]] = []
        block = size = 0

        def close() -> pa.RecordBatch:
            doc_ids, ids = zip(*held, strict=True)
            row = (part, block, list(doc_ids), [len(x) // 4 for x in ids], squeeze.compress(b"".join(ids)))
            return _arrow([row], kinds, _STAGED)

        for batch in slices(batches, ENCODED_BYTES):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), reader.encode(batch.column("text").to_pylist()), strict=True):
                held.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield close()
                    held, block, size = [], block + 1, 0
        if held:
            yield close()

    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(read, _STAGED)


def _unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(ids), "<u4")


def _counts(staged: DataFrame) -> np.ndarray:
    """How often each id occurs in all blocks; one number for each id of the vocabulary."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(_unpacked(ids.as_py()))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = staged.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((row["id"] for row in rows), default=0) + 1, dtype=np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return counts


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of all documents, each with ``end_id`` behind it, in ascending ``doc_id`` order.

    ``path`` gets two tables. ``frequencies`` has the one table that codes all blocks, counted over
    the whole corpus. Each row of ``blocks`` holds whole documents, the position ``start`` of its
    first id among all ids, its code with checkpoints, and a checksum of its ids. Null and empty
    texts have the end id alone. Rows without an id come first; rows that repeat an id are kept.
    """
    spark, staged = docs.sparkSession, stored(_staged(docs, tokenizer, end_id))
    frequency = frequencies(_counts(staged))
    sizes = staged.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    rows = sorted(sizes.groupBy("part").agg(F.sum("n").alias("n")).collect())  # one for each partition
    starts = dict(zip([row["part"] for row in rows], accumulate((row["n"] for row in rows), initial=0), strict=False))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = Coder(frequency), None, 0
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64()]
        for batch in batches:
            for row in batch.to_pylist():
                ids = _unpacked(row["ids"])
                if row["part"] != part:
                    part, start = row["part"], starts[row["part"]]
                done = coder.encode(ids)
                yield _arrow([(part, row["block"], start, row["doc_ids"], row["lengths"], done.words, done.states, done.places, zlib.crc32(ids))], kinds, _BLOCK)
                start += len(ids)

    table = [(i, int(n)) for i, n in enumerate(frequency) if n]
    spark.createDataFrame(table, "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    staged.mapInArrow(code, _BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in files of :func:`write_tokens`.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    integers. A block whose ids don't match their checksum fails the read.
    """
    table = spark.read.parquet(f"{path}/frequencies").collect()  # at most one row for each id of the vocabulary
    frequency = np.zeros(max((row["id"] for row in table), default=0) + 1, dtype=np.int64)
    for row in table:
        frequency[row["id"]] = row["frequency"]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequency)
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                ids = coder.decode(Encoded(row["words"], row["states"], row["places"]), int(lengths.sum()))
                if zlib.crc32(ids) != row["checksum"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                ends, raw = np.cumsum(lengths), ids.astype("<u4").tobytes()
                texts = [raw[4 * (end - n) : 4 * end] for end, n in zip(ends.tolist(), row["lengths"], strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(texts, pa.binary())]
                yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
