"""Helpers shared by the corpus operators: Arrow columns, hashing of words, keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most text, in characters, that one step of a vectorised operator works on at a time.
BATCH_CHARS = 4_000_000


def documents(docs: DataFrame) -> DataFrame:
    """Only the id and the text of each document; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def slices(batches: Iterable[pa.RecordBatch], limit: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(pc.binary_length(batch.column("text")).fill_null(0))
        ends, first = np.cumsum(lengths, dtype=np.int64), 0
        while first < len(ends):
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread over the whole word, as pseudo-random output."""
    out = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        out ^= out >> np.uint64(shift)
        out *= np.uint64(factor)
    out ^= out >> np.uint64(31)
    return out
