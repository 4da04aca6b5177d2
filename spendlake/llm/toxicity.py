"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlake.llm.columns import documents, slices

_WORD = re.compile(r"\w+")
#: Stems tell inflected words; a word's features are itself and its beginnings of these lengths.
_STEMS = (3, 4, 5, 6, 7)
#: Words in a stretch of the texts that the field is fitted on.
_STRETCH = 24
#: Without any cue, the marginals of further words are those of the words before, to the last digit.
_SETTLED = 64


def _features(word: str) -> list[str]:
    word = word.lower()
    return [f"={word}", *(word[:n] for n in _STEMS if len(word) >= n)]


def cues(texts: Sequence[str], toxic: Sequence[int]) -> list[str]:
    """Features that documents marked toxic have far more often than chance explains.

    A feature counts if so uneven a split would turn up by chance with a probability of less than
    one in twenty, over all features together (Chernoff's bound).
    """
    seen, marked = Counter(), Counter()
    known: dict[str, list[str]] = {}
    for text, label in zip(texts, toxic, strict=True):
        words = set(_WORD.findall(text))
        known.update((word, _features(word)) for word in words if word not in known)
        found = {feature for word in words for feature in known[word]}
        seen.update(found)
        if label:
            marked.update(found)
    names = list(marked)
    n, k = np.array([[seen[name], marked[name]] for name in names], dtype=float).reshape(-1, 2).T
    rate, share = np.clip(np.mean(toxic) if len(toxic) else 0.5, 1e-6, 1 - 1e-6), k / np.maximum(n, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = k * np.log(share / rate) + np.where(n > k, (n - k) * np.log((1 - share) / (1 - rate)), 0)
    kept = (share > max(0.5, rate)) & (surprise > np.log(20 * max(1, len(seen))))
    return sorted(name for name, keep in zip(names, kept, strict=True) if keep)


@dataclass(frozen=True)
class Tagger:
    """Weights of the field: of cues and of any word for the toxic label, and of label pairs."""

    weights: dict[str, float]
    bias: float
    pairs: tuple[tuple[float, float], tuple[float, float]]
    #: What the parts of a document's summary weigh in its score.
    document: tuple[float, float, float, float] = (1.0, 0.0, 0.0, 0.0)

    def marginals(self, emissions: Sequence[float]) -> np.ndarray:
        """Log odds that each word is toxic, by a forward and a backward pass."""
        (clean_clean, clean_toxic), (toxic_clean, toxic_toxic) = np.exp(self.pairs).tolist()
        base, odds = float(np.exp(self.bias)), np.exp(emissions).tolist()
        forward, backward = [], []
        before = None
        for own in odds:
            reach = 1.0 if before is None else (clean_toxic + before * toxic_toxic) / (clean_clean + before * toxic_clean)
            before = min(own * base * reach, 1e150)
            forward.append(before)
        after = 1.0
        for own in reversed(odds):
            backward.append(after)
            here = min(own * base * after, 1e150)
            after = (toxic_clean + here * toxic_toxic) / (clean_clean + here * clean_toxic)
        return np.log(forward) + np.log(backward[::-1])

    def spans(self, text: str, known: dict[str, float]) -> tuple[float, list[tuple[int, int]]]:
        """The score of ``text`` from 0 to 1, and where its toxic passages start and end."""
        emissions = [known[word] for word in _WORD.findall(text)]
        if not emissions:
            return self._score(np.array([self.bias]), 0), []
        settled = None if any(emissions) else self.marginals(emissions[:_SETTLED])
        odds = self.marginals(emissions) if settled is None or settled.max() > 0 else settled
        spans: list[tuple[int, int]] = []
        if odds.max() > 0:
            last = -2
            for i, match in enumerate(_WORD.finditer(text)):
                if odds[i] > 0:
                    start = spans.pop()[0] if last == i - 1 else match.start()
                    spans.append((start, match.end()))
                    last = i
        return self._score(odds, len(emissions)), spans

    def _score(self, odds: np.ndarray, n_words: int) -> float:
        return float(1 / (1 + np.exp(-odds_summary(odds, n_words) @ np.array(self.document))))


class _Emissions(dict):
    """What each word's cues weigh; forgets all words when it holds too many."""

    def __init__(self, weights: dict[str, float], limit: int = 200_000) -> None:
        self._weights, self._limit = weights, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self._limit:
            self.clear()
        self[word] = value = sum(self._weights.get(feature, 0.0) for feature in _features(word))
        return value


def odds_summary(odds: np.ndarray, n_words: int) -> np.ndarray:
    """The highest log odds within bounds, logarithms of the expected toxic words and of all, and one."""
    inside = np.clip(odds, -12, 12)
    return np.array([inside.max() / 4, np.log1p((1 / (1 + np.exp(-inside[inside > 0]))).sum()), np.log1p(n_words), 1.0])


def _stretches(texts: Sequence[str], toxic: Sequence[int], number: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of all texts in stretches, as numbers of their cues, with their labels and weights.

    0 is no cue. Stretches without a cue are all alike, so one stands for them, weighing as many.
    """
    size, rows, labels, n_plain = 1 + len(_STEMS), [], [], 0
    known: dict[str, list[int]] = {}
    for text, label in zip(texts, toxic, strict=True):
        words = _WORD.findall(text)
        for start in range(0, len(words), _STRETCH):
            stretch = words[start : start + _STRETCH]
            for word in stretch:
                if word not in known:
                    known[word] = [number[feature] for feature in _features(word) if feature in number]
            if any(known[word] for word in stretch):
                row = np.zeros((_STRETCH, size), dtype=np.int64)
                for i, word in enumerate(stretch):
                    row[i, : len(known[word])] = known[word]
                rows.append(row)
                labels.append(row.any(axis=1) & bool(label))
            else:
                n_plain += 1
    found = np.stack([*rows, np.zeros((_STRETCH, size), dtype=np.int64)])
    return found, np.stack([*labels, np.zeros(_STRETCH, dtype=bool)]).astype(np.int64), np.append(np.ones(len(rows)), n_plain)


def _log_sum(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(values[..., 0], values[..., 1])


def fitted(texts: Sequence[str], toxic: Sequence[int], steps: int = 300, rate: float = 0.5, penalty: float = 0.1) -> Tagger:
    """A tagger learned from documents marked 1 (toxic) or 0.

    Words with a cue in a toxic document are the labelled tokens of class toxic, all others those of
    class clean. The field's weights maximise the likelihood of these labels; two more weights then
    turn a document's marginals into the probability of its own label.
    """
    names = cues(texts, toxic)
    found, labels, share_of = _stretches(texts, toxic, {name: i + 1 for i, name in enumerate(names)})
    weights, bias, pairs = np.zeros(len(names) + 1), -2.0, np.zeros((2, 2))
    squares = [np.full_like(weights, 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    observed = np.zeros((2, 2))
    np.add.at(observed, (labels[:, :-1], labels[:, 1:]), share_of[:, None])
    n = max(1.0, share_of.sum() * _STRETCH)
    for _ in range(steps if len(texts) else 0):
        own = np.stack([np.zeros(labels.shape), bias + weights[found].sum(axis=2)], axis=-1)
        forward, backward = own.copy(), np.zeros_like(own)
        for t in range(1, _STRETCH):
            forward[:, t] += _log_sum((forward[:, t - 1, :, None] + pairs).swapaxes(1, 2))
            backward[:, -t - 1] = _log_sum(pairs + (own[:, -t] + backward[:, -t])[:, None, :])
        total = _log_sum(forward[:, -1])
        share = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
        steps_between = forward[:, :-1, :, None] + pairs + (own + backward)[:, 1:, None, :] - total[:, None, None, None]
        error = (labels - share) * share_of[:, None]
        slope = np.bincount(found.ravel(), np.repeat(error.ravel(), found.shape[2]), len(weights))
        slope[0] = 0
        for i, (value, g) in enumerate(((weights, slope / n - penalty * weights / n), (bias, error.sum() / n), (pairs, (observed - np.einsum("i,itab->ab", share_of, np.exp(steps_between))) / n))):
            squares[i] = squares[i] + g * g
            step = rate * g / np.sqrt(squares[i])
            if i == 1:
                bias = value + step
            else:
                value += step
    tagger = Tagger(dict(zip(names, weights[1:].tolist(), strict=True)), float(bias), tuple(map(tuple, pairs.tolist())))
    known = _Emissions(tagger.weights)
    emissions = [[known[word] for word in _WORD.findall(text)] for text in texts]
    summaries = np.array([odds_summary(tagger.marginals(own or [0.0]), len(own)) for own in emissions]).reshape(-1, 4)
    target, document = np.asarray(toxic, dtype=float), np.array([1.0, 0.0, 0.0, 0.0])
    for _ in range(30 if len(texts) else 0):  # Newton's method, held back by a small penalty
        chance = 1 / (1 + np.exp(-summaries @ document))
        curve = (summaries * (chance * (1 - chance))[:, None]).T @ summaries + 0.1 * np.eye(4)
        document = document + np.linalg.solve(curve, summaries.T @ (target - chance) - 0.1 * document)
    return Tagger(tagger.weights, tagger.bias, tagger.pairs, tuple(document.tolist()))


def scored(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id``, ``score`` and toxic ``spans`` of every whole text.

    Spans are offsets in characters. Null and empty texts get the score of a text without any cue.
    """

    def tag(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Emissions(tagger.weights)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            found = [tagger.spans(text, known) for text in batch.column("text").to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in own] for _, own in found], kind)
            yield pa.record_batch([batch.column("doc_id"), pa.array([score for score, _ in found], pa.float64()), spans], names=["doc_id", "score", "spans"])

    return documents(docs).mapInArrow(tag, "doc_id long, score double, spans array<struct<start: long, end: long>>")


def without_toxic(docs: DataFrame, tagger: Tagger, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns.

    Null texts count as empty and stay null. Texts without a cue score alike but for their length.
    """
    names = docs.columns
    numbered = docs.toDF(*map(str, range(len(names))))  # names may have dots

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Emissions(tagger.weights)
        for batch in slices(pa.record_batch(batch.columns, names=names) for batch in batches):
            yield batch.filter(pa.array([tagger.spans(text or "", known)[0] < limit for text in batch.column("text").to_pylist()]))

    return numbered.mapInArrow(keep, docs.schema)
