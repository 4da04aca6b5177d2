"""Graded text quality from an ordinal regression with cumulative links."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlake.llm.columns import documents, slices

BUCKETS = 4096
#: Longer runs without white space count as several words, as whole texts in some scripts have none.
LONGEST_WORD = 64
_REPEATED_LETTERS = re.compile(r"([aA0])\1+")


def _words(text: str) -> list[str]:
    words = text.split()
    if len(max(words, key=len, default="")) > LONGEST_WORD:
        return [word[i : i + LONGEST_WORD] for word in words for i in range(0, len(word), LONGEST_WORD)]
    return words


def _word_buckets(word: str) -> tuple[int, ...]:
    """Buckets of the word itself, of its shape (cases, digits and marks), and of its last marks."""
    shape = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    shape = _REPEATED_LETTERS.sub(r"\1", shape)
    keys = (f"w{word.lower()}", f"s{shape}", f"m{shape[-2:]}")
    return tuple(crc32(key.encode("utf-8", "surrogatepass")) % BUCKETS for key in keys)


def _text_buckets(words: Sequence[str]) -> tuple[int, ...]:
    """Buckets of how many words are different, how many follow themselves, and how long the text is."""
    n = len(words)
    different = int(10 * len(set(words)) / n) if n else 0
    follows = int(10 * sum(map(str.__eq__, words, words[1:])) / n) if n else 0
    return tuple(crc32(key.encode()) % BUCKETS for key in (f"d{different}", f"f{follows}", f"n{n.bit_length()}"))


class _Known(dict):
    """A value for each word, worked out once; forgets all words when it holds too many."""

    def __init__(self, value, limit: int = 500_000) -> None:
        self._value, self._limit = value, limit

    def __missing__(self, word: str):
        if len(self) >= self._limit:
            self.clear()
        self[word] = found = self._value(word)
        return found


@dataclass(frozen=True)
class Grader:
    """One weight for each bucket of hashed text, and a threshold below each grade but the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, merit: np.ndarray) -> np.ndarray:
        """For each text, the probability of each grade but the lowest, or a better one."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - merit[:, None], -50, 50)))


def fitted(texts: Sequence[str], grades: Sequence[int], steps: int = 300, rate: float = 0.05, penalty: float = 1e-4) -> Grader:
    """A grader learned from texts with grades 0, 1, 2 and so on.

    All grades share the weights; only the thresholds between them differ, and they stay in order:
    each is the one before it plus the exponential of a free number. Adam's steps follow the
    gradient of the likelihood over all texts.
    """
    known = _Known(_word_buckets)
    rows, buckets, values = [], [], []
    for i, text in enumerate(texts):
        words = _words(text)
        own = [b for word in words for b in known[word]]
        for found, value in ((own, 1 / max(1, len(words))), (_text_buckets(words), 1.0)):
            at, n = np.unique(np.array(found, dtype=np.int64), return_counts=True)
            rows.append(np.full(len(at), i))
            buckets.append(at)
            values.append(n * value)
    row, bucket, value = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (rows, buckets, values))
    y, n = np.asarray(grades, dtype=np.int64), max(1, len(texts))
    top = max(1, int(y.max(initial=0)))
    free = np.zeros(BUCKETS + top)
    mean, square = np.zeros_like(free), np.zeros_like(free)
    at_least = np.arange(1, top + 1) <= y[:, None]
    for step in range(1, steps + 1 if len(texts) else 1):
        gaps = np.exp(free[BUCKETS + 1 :])
        thresholds = free[BUCKETS] + np.append(0, np.cumsum(gaps))
        merit = np.bincount(row, free[bucket] * value, len(texts))
        tail = Grader(free, thresholds).tails(merit)
        # P(grade) is the difference of neighbouring tails; its logarithm's slope in each threshold:
        edges = np.hstack([np.ones((len(y), 1)), tail, np.zeros((len(y), 1))])
        chance = np.maximum(edges[np.arange(len(y)), y] - edges[np.arange(len(y)), y + 1], 1e-12)
        density = tail * (1 - tail) / chance[:, None]
        slope = density * (np.arange(1, top + 1) == y[:, None] + 1) - density * (at_least & (np.arange(1, top + 1) == y[:, None]))
        by_threshold = slope.sum(axis=0)
        gradient = np.zeros_like(free)
        gradient[:BUCKETS] = np.bincount(bucket, -slope.sum(axis=1)[row] * value, BUCKETS) / n - penalty * free[:BUCKETS]
        gradient[BUCKETS] = by_threshold.sum() / n
        gradient[BUCKETS + 1 :] = gaps * np.cumsum(by_threshold[::-1])[::-1][1:] / n
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        free += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Grader(free[:BUCKETS].copy(), free[BUCKETS] + np.append(0, np.cumsum(np.exp(free[BUCKETS + 1 :]))))


def graded(docs: DataFrame, grader: Grader, wanted: int = 1, least: float = 0.5) -> DataFrame:
    """Every document with its ``expected_grade``, the ``tail_probability`` of a grade of at least
    ``wanted``, and whether that suffices to be ``selected``.

    Null and empty texts are graded by their lack of words.
    """

    def grade(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(lambda word: float(grader.weights[list(_word_buckets(word))].sum()))
        for batch in slices(batches):
            merit = []
            for text in batch.column("text").to_pylist():
                words = _words(text)
                merit.append(sum(map(known.__getitem__, words)) / max(1, len(words)) + float(grader.weights[list(_text_buckets(words))].sum()))
            tails = grader.tails(np.array(merit))
            tail = tails[:, wanted - 1]
            columns = [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tail), pa.array(tail >= least)]
            yield pa.record_batch(columns, names=["doc_id", "expected_grade", "tail_probability", "selected"])

    return documents(docs).mapInArrow(grade, "doc_id long, expected_grade double, tail_probability double, selected boolean")
