"""Least squares over the probability simplex, for donor weights.

minimise  f(w) = yy - 2 c.w + w'Qw   subject to  w >= 0, sum(w) = 1,

with Q = X'X and c = X'y from the pre-period. A primal active-set method
solves the equality-constrained problem on the free set, steps back to
feasibility when a weight would turn negative, and frees the coordinate
with the most negative multiplier until the KKT conditions hold. A
projected-gradient polish handles the rank-deficient case. Convergence is
certified by the duality gap g.w - min(g), which bounds f(w) - f*.
"""

from __future__ import annotations

import numpy as np


def _project(v: np.ndarray) -> np.ndarray:
    """Euclidean projection onto the probability simplex."""
    u = np.sort(v)[::-1]
    css = np.cumsum(u) - 1.0
    idx = np.arange(1, len(v) + 1)
    rho = np.nonzero(u - css / idx > 0)[0][-1]
    return np.maximum(v - css[rho] / (rho + 1), 0.0)


def loss(q, c, yy, w) -> float:
    return float(yy - 2 * c @ w + w @ q @ w)


def gap(q, c, w) -> float:
    g = 2 * (q @ w - c)
    return float(g @ w - g.min())


def simplex_least_squares(q: np.ndarray, c: np.ndarray, yy: float,
                          rel_tol: float = 1e-6, max_iter: int = 500):
    """Returns (weights, loss, converged)."""
    q = np.asarray(q, dtype=float)
    c = np.asarray(c, dtype=float)
    d = len(c)
    if d == 0:
        return np.zeros(0), float(yy), False
    w = np.full(d, 1.0 / d)
    free = np.ones(d, dtype=bool)
    for _ in range(max_iter):
        idx = np.nonzero(free)[0]
        k = len(idx)
        kkt = np.zeros((k + 1, k + 1))
        kkt[:k, :k] = 2 * q[np.ix_(idx, idx)]
        kkt[:k, k] = 1.0
        kkt[k, :k] = 1.0
        rhs = np.r_[2 * c[idx], 1.0]
        sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
        cand = np.zeros(d)
        cand[idx] = sol[:k]
        if np.all(cand[idx] >= -1e-14):
            w = np.maximum(cand, 0.0)
            w /= w.sum()
            g = 2 * (q @ w - c)
            nu = float(np.mean(g[idx]))
            mult = g - nu
            mult[idx] = 0.0
            j = int(np.argmin(mult))
            if mult[j] >= -1e-12 * max(1.0, abs(nu)):
                break
            free[j] = True
        else:
            step = cand - w
            neg = idx[cand[idx] < 0]
            alpha = np.min(w[neg] / (w[neg] - cand[neg]))
            w = np.maximum(w + alpha * step, 0.0)
            w /= w.sum()
            free &= w > 1e-15
            if not free.any():
                free[int(np.argmax(w))] = True
    f = loss(q, c, yy, w)
    tol = rel_tol * max(abs(f), 1.0)
    if gap(q, c, w) > tol:
        lip = 2 * float(np.linalg.eigvalsh(q)[-1]) or 1.0
        z, prev, t = w.copy(), w.copy(), 1.0
        for _ in range(20000):
            nxt = _project(z - (2 * (q @ z - c)) / lip)
            t1 = (1 + np.sqrt(1 + 4 * t * t)) / 2
            z = nxt + ((t - 1) / t1) * (nxt - prev)
            prev, t = nxt, t1
            if gap(q, c, prev) <= tol:
                break
        if loss(q, c, yy, prev) <= f:
            w = prev
        f = loss(q, c, yy, w)
    return w, f, bool(gap(q, c, w) <= tol)
