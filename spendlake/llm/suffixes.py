"""Suffix arrays by induced sorting, and permuted longest common prefixes, in array steps."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text``, an array of bytes, in order."""
    if not len(text):
        return np.empty(0, np.int64)
    return _sorted_suffixes(np.append(text.astype(np.uint16) + np.uint16(1), np.uint16(0)))[1:]


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """As :func:`suffix_array`, for a text that ends in its only zero."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    smaller = _is_smaller(text)
    leftmost = smaller.copy()
    leftmost[0] = False
    leftmost[1:] &= ~smaller[:-1]
    starts = np.flatnonzero(leftmost)
    order = _induced(text, smaller, starts)
    substrings = order[leftmost[order]]
    names = _names(text, substrings, starts)
    if names[-1] + 1 < len(starts):
        reduced = np.empty(n, np.int64)
        reduced[substrings] = names
        reduced = reduced[starts]
        kind = np.uint16 if names[-1] < 1 << 16 else np.int64
        substrings = starts[_sorted_suffixes(reduced.astype(kind))]
    return _induced(text, smaller, substrings)


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix comes before the one that starts behind it."""
    rises, changes = text[:-1] < text[1:], np.flatnonzero(text[:-1] != text[1:])
    lengths = np.diff(changes, prepend=-1)
    return np.append(np.repeat(rises[changes], lengths), True)


def _names(text: np.ndarray, substrings: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Numbers for the sorted substrings between leftmost smaller suffixes, equal ones alike."""
    ends = np.append(starts[1:], starts[-1])
    length = ends[np.searchsorted(starts, substrings)] - substrings
    same = length[1:] == length[:-1]
    left = np.flatnonzero(same)
    step = 0
    while len(left):
        equal = text[substrings[left] + step] == text[substrings[left + 1] + step]
        same[left[~equal]] = False
        left = left[equal & (length[left] > step)]
        step += 1
    return np.cumsum(np.append(0, ~same))


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A stable order by key, each ordered item's place among its equals, and the keys with counts."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(first, append=len(keys))
    return order, np.arange(len(keys)) - np.repeat(first, counts), ordered[first], counts


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from that of the leftmost smaller ones.

    A sweep to the right places the larger suffixes from the seeds, one to the left then places the
    smaller suffixes from the larger. Each step handles all places that are filled in a row.
    """
    size = int(text.max()) + 1
    n_larger = np.bincount(text[~smaller], minlength=size)
    n_seeds = np.bincount(text[seeds], minlength=size)

    bounds = np.cumsum(n_larger + n_seeds)
    places = np.full(len(seeds) + int(n_larger.sum()), -1, np.int64)
    order, rank, keys, counts = _ranks(text[seeds])
    places[np.repeat((bounds - n_seeds)[keys], counts) + rank] = seeds[order]
    _sweep(text, ~smaller, places, bounds - n_larger - n_seeds)
    larger = places[~smaller[places]]

    bounds = np.cumsum(np.bincount(text, minlength=size))
    n_smaller = np.diff(bounds, prepend=0) - n_larger
    backward = np.full(len(text), -1, np.int64)  # from the largest suffix to the smallest
    first_larger = bounds - n_smaller - n_larger
    offset = np.arange(len(larger)) - np.repeat(np.cumsum(n_larger) - n_larger, n_larger)
    backward[len(text) - 1 - (np.repeat(first_larger, n_larger) + offset)] = larger
    backward[-1] = len(text) - 1
    _sweep(text, smaller, backward, len(text) - bounds)
    return backward[::-1]


def _sweep(text: np.ndarray, wanted: np.ndarray, places: np.ndarray, heads: np.ndarray) -> None:
    """Fills ``places``: each suffix puts the one before it, if ``wanted``, at its letter's next head."""
    heads, at, reach = heads.copy(), 0, 1024
    while at < len(places):
        window = places[at : at + reach]
        stop = int(np.argmax(window < 0)) if window.min() < 0 else len(window)
        before = window[:stop] - 1
        before = before[before >= 0]
        before = before[wanted[before]]
        if len(before) == 1:
            letter = text[before[0]]
            places[heads[letter]] = before[0]
            heads[letter] += 1
        elif len(before):
            order, rank, keys, counts = _ranks(text[before])
            places[np.repeat(heads[keys], counts) + rank] = before[order]
            heads[keys] += counts
        at += stop
        reach = max(256, 2 * stop)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each start in ``text``, how many bytes its suffix shares with the one before it in ``order``.

    In order of the text, a value is one less than the last unless the bytes to the left differ. So
    only starts where they differ are compared, eight bytes at a time.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    previous = np.empty(n, np.int64)
    previous[order[0]] = -1
    previous[order[1:]] = order[:-1]
    left = np.append(np.uint8(0), text)
    fresh = (previous <= 0) | (left[:-1] != left[previous])
    fresh[0] = True
    starts = np.flatnonzero(fresh)
    shared = np.zeros(len(starts), np.int64)
    padded = np.append(text, np.zeros(16, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    active = np.flatnonzero(previous[starts] >= 0)
    a, b = starts[active], previous[starts[active]]
    while len(active):
        differ = words[a].view("<u8").ravel() ^ words[b].view("<u8").ravel()
        low = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8).astype(np.int64)
        equal = np.minimum(equal, n - np.maximum(a, b))
        shared[active] += equal
        more = equal == 8
        active, a, b = active[more], a[more] + 8, b[more] + 8
        inside = np.maximum(a, b) < n
        active, a, b = active[inside], a[inside], b[inside]
    lengths = np.diff(starts, append=n)
    return np.maximum(0, np.repeat(shared, lengths) - (np.arange(n) - np.repeat(starts, lengths)))
