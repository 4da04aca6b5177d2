"""Range asymmetric numeral systems over token ids, with one frequency table for all blocks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Frequencies add up to two to this power; every id that occurs has at least one of them.
SCALE_BITS = 20
_SCALE, _WORD, _LEFT = np.uint64(SCALE_BITS), np.uint64(32), np.uint64(64 - SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts of ids scaled to the fixed sum, so that no id that occurs gets nothing."""
    counts = np.asarray(counts, dtype=np.float64)
    if not counts.any():
        return np.zeros(len(counts), dtype=np.int64)
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts / counts.sum() * (1 << SCALE_BITS))), 0).astype(np.int64)
    excess = int(scaled.sum()) - (1 << SCALE_BITS)
    if excess < 0:
        scaled[np.argmax(scaled)] -= excess
    while excess > 0:  # rounding up rare ids took too much: give back from all others alike
        spare = np.maximum(0, scaled - 1)
        taken = np.minimum(spare, -(-spare * excess // spare.sum()))
        taken = np.diff(np.minimum(np.cumsum(taken), excess), prepend=0)
        scaled, excess = scaled - taken, excess - int(taken.sum())
    return scaled


@dataclass(frozen=True)
class Encoded:
    """A block's code: 32-bit words, and the lanes' states with the place in the words at each checkpoint."""

    words: bytes
    states: bytes
    places: list[int]


class Coder:
    """Codes blocks of ids in ``lanes`` that take turns, so that one step handles a row of ids.

    The states before every ``rows`` rows are kept as checkpoints. Decoding can start at any of
    them, so parts of a block can be read alone or side by side.
    """

    def __init__(self, frequency: np.ndarray, lanes: int = 4096, rows: int = 128) -> None:
        self._frequency = np.asarray(frequency).astype(np.uint64)
        self._start = np.cumsum(self._frequency, dtype=np.uint64) - self._frequency
        self._symbol = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency)
        self.lanes, self.rows = lanes, rows

    def encode(self, ids: np.ndarray) -> Encoded:
        states = np.full(self.lanes, 1 << 32, dtype=np.uint64)
        n_rows = -(-len(ids) // self.lanes)
        words, saved = [np.empty(0, np.uint32)] * n_rows, []
        for row in reversed(range(n_rows)):
            part = ids[row * self.lanes : (row + 1) * self.lanes]
            f, x = self._frequency[part], states[: len(part)]
            full = (x >> _LEFT) >= f
            words[row] = x[full].astype(np.uint32)
            x[full] >>= _WORD
            quotient, rest = np.divmod(x, f)
            x[:] = (quotient << _SCALE) + rest + self._start[part]
            if row % self.rows == 0:
                saved.append(states.copy())
        sizes = np.cumsum([0, *map(len, words)])
        joined = np.concatenate(words).astype("<u4") if words else np.empty(0, "<u4")
        return Encoded(joined.tobytes(), np.concatenate([*reversed(saved), np.empty(0, np.uint64)]).astype("<u8").tobytes(), sizes[:n_rows : self.rows].tolist())

    def decode(self, code: Encoded, n_ids: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from ``first`` to before ``last`` of a block of ``n_ids``."""
        last = n_ids if last is None else min(last, n_ids)
        if first >= last:
            return np.empty(0, np.uint32)
        checkpoint = first // self.lanes // self.rows
        x_all = np.frombuffer(code.states, "<u8").reshape(-1, self.lanes)[checkpoint].astype(np.uint64)
        words, at = np.frombuffer(code.words, "<u4"), code.places[checkpoint]
        from_row, to_row = checkpoint * self.rows, -(-last // self.lanes)
        out = np.empty(min(n_ids, to_row * self.lanes) - from_row * self.lanes, dtype=np.uint32)
        for begin in range(0, len(out), self.lanes):
            x = x_all[: min(self.lanes, len(out) - begin)]
            slot = x & _MASK
            symbol = self._symbol[slot]
            out[begin : begin + len(x)] = symbol
            x[:] = self._frequency[symbol] * (x >> _SCALE) + slot - self._start[symbol]
            empty = np.flatnonzero(x < np.uint64(1 << 32))
            x[empty] = (x[empty] << _WORD) | words[at : at + len(empty)]
            at += len(empty)
        return out[first - from_row * self.lanes : last - from_row * self.lanes]
