"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

#: The recursion ends where a side is as short as this; more additions would then cost more than they save.
LEAF = 32


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for arrays of 64-bit integers; exact as long as the result fits in 64 bits.

    Both are cut into quarters, padded with zeros where a side is odd. Seven products of sums of
    quarters then take the place of eight.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _plain(a, b)
    a11, a12, a21, a22 = _quarters(a)
    b11, b12, b21, b22 = _quarters(b)
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _quarters(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    a = np.pad(a, [(0, side % 2) for side in a.shape]) if a.shape[0] % 2 or a.shape[1] % 2 else a
    m, n = a.shape[0] // 2, a.shape[1] // 2
    return a[:m, :n], a[:m, n:], a[m:, :n], a[m:, n:]


def _plain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product without recursion, in doubles where these hold every sum exactly."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    if a.shape[1] * np.abs(x).max(initial=0) * np.abs(y).max(initial=0) < 2**53:
        return (x @ y).astype(np.int64)
    return a @ b
