"""Cross-validated lasso from per-fold Gram sums.

Spark computes, per fold, the sums ``X'X``, ``X'y`` and ``y'y`` (with a
constant column for the intercept) in one pass (``gram_matrices``). A fold's
training Gram is the total minus its own; its validation error for any
coefficient vector is a quadratic form in its own sums. Coordinate descent
on a p x p matrix therefore runs the whole regularisation path for every
fold on the driver without touching rows again.

Objective (per fold): ``1/(2n) * ||y - b - Xw||^2 + alpha * ||w||_1``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LassoResult:
    alpha: float
    coef: np.ndarray
    intercept: float
    cv_mse: float
    alphas: np.ndarray
    mse_path: np.ndarray


def _unpack(m: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Split ``A'A`` of ``A = [1, X, y]`` into X'X (with intercept), X'y and y'y."""
    return m[:-1, :-1], m[:-1, -1], float(m[-1, -1])


def _centred(g: np.ndarray, b: np.ndarray):
    n = g[0, 0]
    mx = g[0, 1:] / n
    my = b[0] / n
    cxx = g[1:, 1:] - n * np.outer(mx, mx)
    cxy = b[1:] - n * mx * my
    return n, mx, my, cxx, cxy


def _descend_batch(cxx: np.ndarray, cxy: np.ndarray, n: np.ndarray, alphas: np.ndarray,
                   rel_tol: float = 1e-8, max_sweeps: int = 20000) -> np.ndarray:
    """Coordinate descent for every (fit, penalty) pair at once.

    cxx: (F, p, p) centred Gram per fit; cxy: (F, p); n: (F,) rows per fit.
    Returns W with shape (F, A, p).
    """
    fits, p = cxy.shape
    w = np.zeros((fits, len(alphas), p))
    diag = np.einsum("fjj->fj", cxx)
    safe = np.where(diag > 0, diag, 1.0)
    thresh = n[:, None] * alphas[None, :]
    spread = np.sqrt(safe / n[:, None])  # changes count in units of the target, whatever a column's unit
    scale = float(np.max(np.abs(cxy) / (n[:, None] * spread), initial=0.0)) or 1.0
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            rho = (cxy[:, None, j] - np.einsum("fk,fak->fa", cxx[:, j, :], w)
                   + diag[:, None, j] * w[:, :, j])
            new = np.sign(rho) * np.maximum(np.abs(rho) - thresh, 0.0) / safe[:, None, j]
            new = np.where(diag[:, None, j] > 0, new, 0.0)
            biggest = max(biggest, float(np.max(np.abs(new - w[:, :, j]) * spread[:, None, j])))
            w[:, :, j] = new
        if biggest < rel_tol * scale:
            break
    return w


def lasso_cv_from_gram(fold_mats, p: int, n_alphas: int = 100, eps: float = 1e-3) -> LassoResult:
    """``fold_mats``: one ``A'A`` matrix per fold (see ``gram_matrices``)."""
    folds = [_unpack(m) for m in fold_mats]
    g_all = sum(f[0] for f in folds)
    b_all = sum(f[1] for f in folds)
    n, mx, my, cxx, cxy = _centred(g_all, b_all)
    alpha_max = np.max(np.abs(cxy)) / n if p else 0.0
    alphas = np.logspace(np.log10(alpha_max), np.log10(alpha_max * eps), n_alphas) \
        if alpha_max > 0 else np.array([0.0])
    # Fit 0 is the full data; fits 1.. leave one fold out.
    train = [(g_all, b_all)] + [(g_all - g_k, b_all - b_k) for g_k, b_k, _ in folds]
    cent = [_centred(g, b) for g, b in train]
    w = _descend_batch(np.stack([c[3] for c in cent]), np.stack([c[4] for c in cent]),
                       np.array([c[0] for c in cent]), alphas)
    mse = np.zeros((len(alphas), len(folds)))
    for f, (g_k, b_k, yy_k) in enumerate(folds):
        n_t, mx_t, my_t = cent[f + 1][:3]
        for a in range(len(alphas)):
            wa = w[f + 1, a]
            beta = np.concatenate([[my_t - mx_t @ wa], wa])
            sse = yy_k - 2 * beta @ b_k + beta @ g_k @ beta
            mse[a, f] = sse / g_k[0, 0] if g_k[0, 0] > 0 else np.nan
    mean_mse = np.nanmean(mse, axis=1)
    best = int(np.nanargmin(mean_mse))
    coef = w[0, best]
    return LassoResult(float(alphas[best]), coef, float(my - mx @ coef), float(mean_mse[best]),
                       alphas, mse)
