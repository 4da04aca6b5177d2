"""Fingerprints of weighted words whose agreement estimates the generalised Jaccard similarity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendlake.llm.columns import documents, mixed, slices

SAMPLES = 128
#: Words with their weights whose values are worked out or looked up at a time, and remembered.
_BLOCK, _REMEMBERED = 1024, 1 << 16
#: Stands for a missing id, which comes first.
_NO_ID = -(1 << 63)


def _spread(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers between 0 and 1, both excluded, from each 64-bit number."""
    bits ^= bits >> np.uint64(32)
    bits *= np.uint64(0x94D049BB133111EB)
    uniform = (bits.view(np.uint32) >> np.uint32(9)).view(np.int32).astype(np.float32)
    uniform += np.float32(0.5)
    uniform *= np.float32(2**-23)
    return uniform[..., ::2], uniform[..., 1::2]


class _Values:
    """What each sample makes of a word and its weight; the smallest value of a text is picked.

    All random numbers come from the word's own 64-bit hash. Rows of values are remembered in the
    place that their key's last bits name, until another key takes it.
    """

    def __init__(self, samples: int) -> None:
        draw = np.random.Generator(np.random.PCG64(20_250_101))
        self._factors = draw.integers(0, 1 << 64, (3, samples), np.uint64) | np.uint64(1)
        self._keys = np.zeros(_REMEMBERED, np.uint64)
        self._keys[0] = 1  # a key that belongs elsewhere, so every place starts out unused
        self._rows = np.empty((_REMEMBERED, samples), np.float32)

    def steps(self, words: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The step that a weight's logarithm reaches, the gamma-distributed r and the uniform beta."""
        first, second = _spread(words * self._factors[0])
        r = -np.log(first * second)
        beta = _spread(words * self._factors[1])[1]
        return np.floor(logs / r + beta), r, beta

    def __call__(self, words: np.ndarray, logs: np.ndarray) -> np.ndarray:
        keys = np.where(logs == 0, words, mixed(words + logs.view(np.uint32)))
        places = (keys & np.uint64(_REMEMBERED - 1)).astype(np.int64)
        values = self._rows[places]
        new = np.flatnonzero(self._keys[places] != keys)
        if len(new):
            own = words[new, None]
            step, r, beta = self.steps(own, logs[new, None])
            first, second = _spread(own * self._factors[2])
            values[new] = np.log(-np.log(first * second)) - r * (step - beta + 1)
            # Of keys with the same place, the last one takes it in both tables.
            self._keys[places[new]], self._rows[places[new]] = keys[new], values[new]
        return values


@lru_cache(maxsize=2)
def _values(samples: int) -> _Values:
    return _Values(samples)


def signature(text: str, samples: int = SAMPLES) -> np.ndarray:
    """One 16-bit number for each sample; a word's weight is how often it occurs.

    A sample picks the word with the smallest value of a function that is random but consistent:
    it depends on the word and steps with its weight. Two texts pick the same word at the same step
    with the probability of their similarity, the sum of the smaller weights over that of the
    larger. Texts without words share a signature of zeros.
    """
    counts = Counter(text.encode("utf-8", "surrogatepass").split())
    if not counts:
        return np.zeros(samples, np.uint16)
    words = np.fromiter(map(xxh64_intdigest, counts), np.uint64, len(counts))
    logs = np.log(np.fromiter(counts.values(), np.float32, len(counts)))
    values, every = _values(samples), np.arange(samples)
    least, picked = np.full(samples, np.inf, np.float32), np.zeros(samples, np.int64)
    for start in range(0, len(words), _BLOCK):
        found = values(words[start : start + _BLOCK], logs[start : start + _BLOCK])
        best = found.argmin(axis=0)
        picked = np.where(found[best, every] < least, start + best, picked)
        least = np.minimum(found[best, every], least)
    steps = values.steps(words[picked], logs[picked])[0].astype(np.int64).astype(np.uint64)
    return (mixed(words[picked] + steps * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated similarity of two texts, from 0 to 1, by their signatures."""
    return float((a == b).mean())


def _bounds(docs: DataFrame, part_bytes: int) -> np.ndarray:
    """Ids of documents, in order, between which lie at most about ``part_bytes`` bytes of text."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, size = None, part_bytes
        for batch in batches:
            found = []
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), batch.column("size").to_pylist(), strict=True):
                if size >= part_bytes and doc_id != last:
                    found.append(doc_id)
                    size = 0
                last, size = doc_id, size + own
            yield pa.record_batch([pa.array(found, pa.int64())], names=["doc_id"])

    sizes = docs.select(_key(), F.octet_length("text").cast("long").alias("size")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = sizes.mapInArrow(cut, "doc_id long").collect()  # ids alone, one for each part
    return np.unique(np.array([row["doc_id"] for row in rows], dtype=np.int64))


def _key() -> Column:
    return F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id")


def in_pairs(docs: DataFrame, part_bytes: int) -> DataFrame:
    """Documents dealt to parts by ascending id, each part ending with a copy of the next one's first.

    So every document meets the one after it in the same part. The last one meets the first. Parts
    begin with ids that occur, so each has a first document. Their number grows with the corpus.
    """
    bounds = _bounds(docs, part_bytes)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = np.asarray(batch.column("doc_id").fill_null(_NO_ID))
            part = np.searchsorted(bounds, ids, side="right") - 1
            first = np.flatnonzero(bounds[part] == ids)
            parts = np.append(part, (part[first] - 1) % len(bounds))
            guard = np.arange(len(parts)) >= len(part)
            rows = batch.take(pa.array(np.append(np.arange(len(part)), first)))
            yield pa.record_batch([*rows.columns, pa.array(parts, pa.int32()), pa.array(guard)], names=["doc_id", "text", "part", "guard"])

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "doc_id long, text string, part int, guard boolean")
    return dealt.repartitionById(max(1, len(bounds)), "part").sortWithinPartitions("guard", "doc_id", "text")


def compared(docs: DataFrame, samples: int = SAMPLES, part_bytes: int = 1 << 25) -> DataFrame:
    """Every document's fingerprint beside that of an edited text and that of the next document.

    The edited text keeps the first half of the text and takes the start of the next document's, in
    order of id, for the rest. Equal texts have equal fingerprints; null texts count as empty. Rows
    without an id come first. Of rows that repeat an id, each is compared with the next. A task works
    on about ``part_bytes`` bytes of text.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches):
            rows = []
            for guard, doc_id, text in zip(*(batch.column(name).to_pylist() for name in ("guard", "doc_id", "text")), strict=True):
                own = signature(text, samples)
                if held and not held[0]:
                    _, before, first, known = held
                    half = len(first) // 2
                    edited = first[: len(first) - half] + text[:half]
                    other = signature(edited, samples)
                    rows.append((before, first, edited, known.astype(">u2").tobytes().hex(), other.astype(">u2").tobytes().hex(), likeness(known, other), likeness(known, own)))
                held = (guard, doc_id, text, own)
            names = ["doc_id", "text", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            kinds = [pa.int64(), *[pa.string()] * 4, pa.float64(), pa.float64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=names)

    schema = "doc_id long, text string, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_pairs(documents(docs), part_bytes).mapInArrow(compare, schema)
