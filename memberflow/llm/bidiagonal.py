"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, the differential quotient-
difference algorithm with shifts (dqds) finds its singular values to high
relative accuracy, and a twisted factorisation gives the vector of each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Diagonal entries are held at this share of the largest entry, far below rounding, so that none divides by zero.
FLOOR = 1e-20


def _reflect(*blocks: np.ndarray) -> None:
    """Apply to all blocks, in place, the reflection that clears the first one's first column below its top."""
    mirror = blocks[0][:, 0].copy()
    mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
    length = mirror @ mirror
    if length > 0:
        for block in blocks:
            block -= np.outer(2 / length * mirror, mirror @ block)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor P, so that ``matrix`` is U B P' with orthogonal U and P."""
    b, right = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(b) - 1):
        _reflect(b[k:, k:])
        if k < len(b) - 2:
            _reflect(b[k:, k + 1 :].T, right[:, k + 1 :].T)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int]:
    """One dqds step; also how many rows it got through before a shift that is too large showed."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, link in enumerate(e):
        if d < 0:
            return new_q, [d], k
        total = d + link
        ratio = q[k + 1] / total if total > 0 else 0.0
        new_q.append(total)
        new_e.append(link * ratio)
        d = d * ratio - shift if total > 0 else q[k + 1] - shift
    if d < 0:
        return new_q, [d], len(e)
    return [*new_q, d], new_e, len(q)


def _smaller_root(q: list[float], e: list[float]) -> float:
    """The smaller eigenvalue of the last two rows, which the smallest of the matrix approaches."""
    a, c, off = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    larger = (a + c + np.hypot(a - c, 2 * np.sqrt(off))) / 2
    return max((a * c - off) / larger, 0.0) if larger > 0 else 0.0


def singular_squares(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, the largest first."""
    blocks, found = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)], []
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            cut = next((k for k in reversed(range(len(e))) if e[k] <= EPS**2 * (moved + q[k + 1])), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            shift = _smaller_root(q, e)
            new_q, new_e, through = _step(q, e, shift)
            while through < len(q):
                # Failing in the last row alone tells how much too large the shift was.
                late = shift + new_e[0] if through == len(e) else 0.0
                shift = late * (1 - 4 * EPS) if 0 < late < shift else shift / 4 if shift > EPS * (moved + q[-1]) else 0.0
                new_q, new_e, through = _step(q, e, shift)
            q, e, moved = new_q, new_e, moved + shift
        found.append(moved + q[0])
    return np.sort(found)[::-1]


def _twisted(d: np.ndarray, l: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of LDL' - value from the top and from the bottom, and how near each twist of the two is to zero."""
    n, tiny = len(d), EPS**2 * value
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.full(n, d[-1] - value)
    for k in range(n - 1):
        down[k] = d[k] * l[k] / (s[k] + d[k] or tiny)
        s[k + 1] = down[k] * l[k] * s[k] - value
    for k in reversed(range(n - 1)):
        ratio = d[k] / (d[k] * l[k] ** 2 + p[k + 1] or tiny)
        up[k], p[k] = l[k] * ratio, p[k + 1] * ratio - value
    return down, up, np.abs(s + p + value)


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of B'B for the given eigenvalues, as columns.

    The twist nearest to zero gives the vector.  Where eigenvalues (nearly)
    coincide, further twists give the other vectors of their space.
    """
    diagonal = np.where(np.abs(diagonal) < FLOOR * np.sqrt(squares[0]), FLOOR * np.sqrt(squares[0]), diagonal)
    d, l, vectors = diagonal**2, upper / diagonal[:-1], np.zeros((len(diagonal), 0))
    for value in squares:
        down, up, twists = _twisted(d, l, value)
        best, most = None, 0.0
        for twist in np.argsort(twists, kind="stable"):
            z = np.zeros(len(d))
            z[twist] = 1.0
            for k in reversed(range(twist)):
                z[k] = -down[k] * z[k + 1]
            for k in range(twist, len(d) - 1):
                z[k + 1] = -up[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= vectors @ (vectors.T @ z)
            if (left := np.linalg.norm(z)) > most:
                best, most = z / left, left
            if most > 0.5:
                break
        best -= vectors @ (vectors.T @ best)
        vectors = np.column_stack([vectors, best / np.linalg.norm(best)])
    return vectors
