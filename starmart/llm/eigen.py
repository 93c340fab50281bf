"""Eigenvectors of a symmetric matrix to more than single precision.

A cheap single-precision solution is corrected by matrix multiplications in extended precision
(Ogita and Aishima's iteration), each of which about doubles the number of right digits. Vectors whose
eigenvalues are still too close to tell apart are separated by small problems of their own.
"""

from __future__ import annotations

import numpy as np

_STEPS, _RIGHT = 10, 1e-9  # a correction this small leaves an error of about its square


def _correct(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Corrected vectors, their eigenvalues, the gap below which two of these are one cluster,
    and the size of the correction."""
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ (a @ x)
    values = np.diag(s) / (1 - np.diag(r))
    size = lambda m: np.sqrt((m * m).sum())
    close = 2 * size(s - np.diag(values)) + size(a) * max(2 * size(r), np.finfo(a.dtype).eps ** 0.5)
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > close
    e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
    e = (e - e.T + r) / 2  # the same but for rounding, and keeps the vectors orthogonal
    return x + x @ e, values, close, np.abs(e).max()


def _separate(a: np.ndarray, x: np.ndarray, values: np.ndarray, close: float) -> np.ndarray:
    """Turn the vectors of each cluster of eigenvalues within their own space."""
    for cluster in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) < -close) + 1):
        if len(cluster) > 1:
            own = x[:, cluster]
            small = own.T @ (a @ own - own * values[cluster].mean())
            scale = np.abs(small).max()
            if scale > 0:
                x[:, cluster] = own @ np.linalg.eigh((small / scale).astype(np.float64))[1][:, ::-1]
    return x


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns, both in double
    precision."""
    scale = np.abs(matrix).max(initial=0)
    if not scale > 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(a.dtype)
    for _ in range(_STEPS):
        x, values, close, moved = _correct(a, x)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        if moved < _RIGHT:
            break
        x = _separate(a, x, values, close)
    x /= np.sqrt((x * x).sum(axis=0))
    values = np.einsum("ij,ij->j", x, a @ x)
    return (values * scale).astype(np.float64), x.astype(np.float64)
