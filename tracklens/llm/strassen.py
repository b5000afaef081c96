"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

#: Matrices with a side no longer than this are multiplied directly.
LEAF = 32
#: Doubles hold every whole number up to this.
_EXACT = 1 << 53


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product in doubles where all sums are exact in them, else in 64-bit integers."""
    largest = [max(abs(int(x.min())), abs(int(x.max()))) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices with seven products of quarters in place of eight.

    Odd sides are padded with a zero. Sums are those of 64-bit integers, so the result
    is exact as long as the true one fits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) == 0:
        return np.zeros((rows, columns), np.int64)
    if min(rows, inner, columns) <= LEAF:
        return _direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    whole = np.empty((2 * m, 2 * n), np.int64)
    whole[:m, :n] = p1 + p4 - p5 + p7
    whole[:m, n:] = p3 + p5
    whole[m:, :n] = p2 + p4
    whole[m:, n:] = p1 - p2 + p3 + p6
    return whole[:rows, :columns]
