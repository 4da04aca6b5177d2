"""Near-duplicate detection by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.columns import documents, slices
from spendlake.llm.components import components
from spendlake.llm.storage import stored

SEED = 42


def fingerprint(text: str, words_per_shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z count as a-z and words end at ASCII white space. Repeated shingles count each time, a text
    of fewer words is one shingle, and a text without words has fingerprint zero. A bit is set if
    it is set in more than half of the shingles' hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    last = max(1, len(words) - words_per_shingle + 1)
    view, hashed = memoryview(joined), xxhash.xxh64_intdigest
    starts = [0, *ends[: last - 1]]
    stops = ends[words_per_shingle - 1 :] or ends[-1:]
    hashes = np.array([hashed(view[a : b - 1], SEED) for a, b in zip(starts, stops, strict=True)], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(votes, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of each whole text, as a signed 64-bit integer."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(text, words_per_shingle) for text in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return documents(docs).mapInArrow(read, "doc_id long, fingerprint long")


def block_masks(max_bits: int, spare: int = 3) -> list[int]:
    """Masks of which two fingerprints within ``max_bits`` agree on at least one.

    The word is cut into ``max_bits + spare`` blocks. Differing bits touch ``max_bits`` of them at
    most, so ``spare`` whole blocks agree; each mask holds one choice of that many.
    """
    bounds = [64 * i // (max_bits + spare) for i in range(max_bits + spare + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    return [sum(chosen) for chosen in combinations(blocks, spare)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(classes: DataFrame, max_bits: int = 4, dense: int = 512) -> DataFrame:
    """Pairs ``a``, ``b`` of documents that connect all fingerprints within ``max_bits``.

    ``classes`` has one row for each different ``fingerprint``, with a ``doc_id`` that stands for
    it. Fingerprints meet in buckets of equal blocks and are then compared bit by bit. A bucket of
    more than ``dense`` fingerprints isn't compared pair by pair: its members are linked through
    the words halfway between them, which needs rows in proportion to the bucket.

    Each fingerprint gives many rows, which Spark doesn't see in advance: it would take them for
    few enough to send to every executor. They are therefore always joined by sorting.
    """
    masks = block_masks(max_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)])
    keyed = classes.select("fingerprint", "doc_id", F.explode(keys).alias("key")).select("key.*", "fingerprint", "doc_id")
    crowded = stored(keyed.groupBy("block", "bits").count().where(F.col("count") > dense).select("block", "bits"))
    some_crowded = not crowded.isEmpty()
    sparse = keyed.join(crowded, ["block", "bits"], "left_anti") if some_crowded else keyed
    other = sparse.select("block", "bits", F.col("fingerprint").alias("second"), F.col("doc_id").alias("b"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("second"))) <= max_bits
    same_bucket = (sparse["block"] == other["block"]) & (sparse["bits"] == other["bits"])
    pairs = sparse.join(other.hint("merge"), same_bucket & (F.col("fingerprint") < F.col("second")) & near).select(F.col("doc_id").alias("a"), "b")
    if not some_crowded:
        return pairs
    return pairs.union(_links_through_midpoints(keyed.join(crowded, ["block", "bits"], "left_semi"), max_bits))


def _links_through_midpoints(members: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints to the first of those that can reach the same word.

    Two fingerprints within ``max_bits`` of each other reach a common word by changing half as many
    bits each, and those that reach a common word are that close. An odd limit needs one bit more
    on one side, so the reach of a word then counts from either side.
    """
    low, high = max_bits // 2, max_bits - max_bits // 2
    flips = np.array([sum(1 << i for i in chosen) for n in range(high + 1) for chosen in combinations(range(64), n)], dtype=np.uint64)
    far = np.bitwise_count(flips) > low

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                words = np.asarray(part.column("fingerprint")).view(np.uint64)[:, None] ^ flips
                ids = np.repeat(np.asarray(part.column("doc_id")), len(flips))
                yield pa.record_batch([pa.array(words.ravel().view(np.int64)), pa.array(ids), pa.array(np.tile(far, part.num_rows))], names=["word", "doc_id", "far"])

    reached = members.select("fingerprint", "doc_id").distinct().mapInArrow(spread, "word long, doc_id long, far boolean")
    first = reached.where("not far").groupBy("word").agg(F.min("doc_id").alias("b"))
    return reached.join(first.hint("merge"), "word").where("doc_id != b").select(F.col("doc_id").alias("a"), "b")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, dense: int = 512) -> DataFrame:
    """Every document with its ``fingerprint`` and ``component_id``, the smallest id it links to.

    Documents link if their fingerprints differ in at most ``max_bits`` bits; links chain. Texts
    that are null, empty or only white space have fingerprint zero and link like any other. Equal
    fingerprints are compared once, whatever their number. Rows without an id take part, but don't
    name a component; a component of such rows alone has a null id. Repeated rows each get a row.
    """
    found = stored(fingerprints(docs, words_per_shingle))
    classes = found.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    joined = components(links(classes, max_bits, dense))
    named = classes.join(joined, classes["doc_id"] == joined["node"], "left").select("fingerprint", F.coalesce("root", "doc_id").alias("component_id"))
    return found.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` with all columns, but of linked documents only the one of smallest id.

    Rows without an id stay.
    """
    found = near_duplicates(docs, words_per_shingle, max_bits)
    return docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select([F.col(f"`{name}`") for name in docs.columns])
