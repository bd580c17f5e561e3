"""Seasonal ARIMA for one short daily series, in numpy.

Model ``(p, d, q)(P, D, Q)`` of season s, with backshift B and no constant:

    phi(B) Phi(B^s) (1 - B)^d (1 - B^s)^D y_t = theta(B) Theta(B^s) e_t

Coefficients maximise the exact Gaussian likelihood of the differenced series
given its first p + P s values, which is what remains of the full likelihood
where nothing is assumed about the time before. It exists for all coefficients,
stationary and invertible or not. What the autoregressive part leaves over is a
moving average, whose one-step errors and their variances a Kalman filter finds.

With the errors' scale maximised out, the likelihood depends on the squared sum
of the standardised errors times their mean variance (Ansley, Biometrika 66,
1979), so that damped Gauss-Newton (Levenberg-Marquardt) steps maximise it.
Forecasts continue the filter; the h-step variance is sigma^2 times the sum of
the first h squared psi weights.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

Z95 = 1.959963984540054
COEFFICIENTS = ("phi", "theta", "seasonal_phi", "seasonal_theta")


class Orders(NamedTuple):
    """Orders of the model; the last is the length of the season."""
    p: int = 1
    d: int = 1
    q: int = 1
    seasonal_p: int = 1
    seasonal_d: int = 1
    seasonal_q: int = 1
    season: int = 7

    @property
    def sizes(self) -> tuple[int, int, int, int]:
        """How many coefficients of each kind there are."""
        return self.p, self.q, self.seasonal_p, self.seasonal_q


def _differencing(orders: Orders) -> np.ndarray:
    out = np.ones(1)
    for _ in range(orders.d):
        out = np.convolve(out, [1.0, -1.0])
    for _ in range(orders.seasonal_d):
        out = np.convolve(out, np.r_[1.0, np.zeros(orders.season - 1), -1.0])
    return out


def _applied(poly: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``poly(B) y``, without the values that need earlier ones."""
    return np.convolve(y, poly)[len(poly) - 1:len(y)]


def _polys(coef: dict, orders: Orders) -> tuple[np.ndarray, np.ndarray]:
    """The autoregressive and the moving-average polynomial, seasons multiplied in."""
    phi, theta, sphi, stheta = (np.atleast_1d(np.asarray(coef[c], float)) for c in COEFFICIENTS)

    def seasonal(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(values) * orders.season)
        out[orders.season - 1::orders.season] = values
        return np.r_[1.0, out]

    return np.convolve(np.r_[1.0, -phi], seasonal(-sphi)), np.convolve(np.r_[1.0, theta], seasonal(stheta))


def _split(params: np.ndarray, orders: Orders) -> dict:
    return dict(zip(COEFFICIENTS, np.split(params, np.cumsum(orders.sizes)[:-1])))


def _filter(u: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kalman filter of moving averages, one per row of ``u`` and ``ma``.

    Returns the one-step errors, their variances in units of sigma^2, and what is
    known of the next values after the last one.
    """
    rows, m = ma.shape
    noise = ma[:, :, None] * ma[:, None, :]
    cov = noise.copy()
    for j in range(1, m):
        cov[:, :m - j, :m - j] += noise[:, j:, j:]
    state = np.zeros((rows, m))
    errors, variances = np.empty_like(u), np.empty_like(u)
    for t in range(u.shape[1]):
        errors[:, t] = error = u[:, t] - state[:, 0]
        variances[:, t] = variance = cov[:, 0, 0]
        gain = cov[:, :, 0] / variance[:, None]
        after = state + gain * error[:, None]
        spread = cov - gain[:, :, None] * cov[:, None, 0]
        state, cov = np.zeros_like(state), noise.copy()
        state[:, :-1] = after[:, 1:]
        cov[:, :-1, :-1] += spread[:, 1:, 1:]
    return errors, variances, state


def _innovations(w: np.ndarray, params: np.ndarray, orders: Orders) -> tuple[np.ndarray, np.ndarray]:
    """Errors and variances for each row of ``params``."""
    polys = [_polys(_split(row, orders), orders) for row in params]
    return _filter(np.stack([_applied(ar, w) for ar, _ in polys]), np.stack([ma for _, ma in polys]))[:2]


def log_likelihood(y: np.ndarray, coef: dict, orders: Orders = Orders()) -> float:
    """The log-likelihood that :func:`fit` maximises, at ``coef`` (with ``sigma2``)."""
    params = np.concatenate([np.atleast_1d(np.asarray(coef[c], float)) for c in COEFFICIENTS])
    errors, variances = _innovations(_applied(_differencing(orders), np.asarray(y, float)), params[None], orders)
    variances = variances * coef["sigma2"]
    return float(-0.5 * np.sum(np.log(2 * np.pi * variances) + errors ** 2 / variances))


def fit(y: np.ndarray, orders: Orders = Orders(), max_iter: int = 100, rel_tol: float = 1e-8) -> dict:
    """Fit the model to ``y`` (regular, gap-free).

    Returns lists of coefficients by kind, sigma2, the number of errors the
    likelihood rests on, and a status. A series must cover three seasons.
    """
    y = np.asarray(y, dtype=float)
    out = {c: None for c in COEFFICIENTS} | {"sigma2": None, "n_used": 0, "status": "ok"}
    used = len(y) - orders.d - orders.p - (orders.seasonal_d + orders.seasonal_p) * orders.season
    if len(y) < 3 * orders.season + 2 or used < sum(orders.sizes) + 1:
        return out | {"status": "too_short"}
    if not np.all(np.isfinite(y)):
        return out | {"status": "non_finite"}
    w = _applied(_differencing(orders), y)
    out["n_used"] = used
    scale = float(np.std(w))
    if scale == 0.0:
        return out | {c: [0.0] * n for c, n in zip(COEFFICIENTS, orders.sizes)} | {"sigma2": 0.0, "status": "constant"}
    w = w / scale

    def misfit(params: np.ndarray) -> np.ndarray:
        """Rows whose squared sums are least where the likelihood is greatest."""
        errors, variances = _innovations(w, np.atleast_2d(params), orders)
        return errors / np.sqrt(variances) * np.exp(0.5 * np.log(variances).mean(axis=1, keepdims=True))

    start = [np.r_[first, np.zeros(n)][:n] for first, n in zip((0.1, -0.3, 0.1, -0.5), orders.sizes)]
    params = np.concatenate(start)
    with np.errstate(all="ignore"):
        params, converged = _least_squares(misfit, params, max_iter, rel_tol)
        errors, variances = _innovations(w, params[None], orders)
    sigma2 = float(np.mean(errors ** 2 / variances)) * scale ** 2
    if not math.isfinite(sigma2):
        return out | {"status": "failed"}
    return out | {c: v.tolist() for c, v in _split(params, orders).items()} | {
        "sigma2": sigma2, "status": "ok" if converged else "not_converged"}


def _least_squares(misfit, params: np.ndarray, max_iter: int, rel_tol: float) -> tuple[np.ndarray, bool]:
    """Damped Gauss-Newton steps from ``params``; whether they came to rest."""
    here = misfit(params)[0]
    cost, damping, h = here @ here, 1e-2, 1e-6
    if not len(params):
        return params, True
    for _ in range(max_iter):
        slope = (misfit(params + h * np.eye(len(params))) - here).T / h
        if not np.all(np.isfinite(slope)):
            return params, False
        square, gradient = slope.T @ slope, slope.T @ here
        for _ in range(12):
            step = np.linalg.lstsq(square + damping * np.diag(np.diag(square) + 1e-12), -gradient, rcond=None)[0]
            there = misfit(params + step)[0]
            if there @ there < cost:
                break
            damping *= 10
        else:
            return params, True
        gained = (cost - there @ there) / cost
        params, here, cost, damping = params + step, there, there @ there, max(damping / 10, 1e-12)
        if gained < rel_tol or np.max(np.abs(step)) < 1e-8:
            return params, True
    return params, False


def forecast(y: np.ndarray, coef: dict, horizon: int = 30, orders: Orders = Orders(),
             z: float = Z95) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, lower and upper bounds for the next ``horizon`` values (unclipped)."""
    y = np.asarray(y, dtype=float)
    ar, ma = _polys(coef, orders)
    full = np.convolve(ar, _differencing(orders))
    ahead = _filter(_applied(full, y)[None], ma[None])[2][0]
    u = np.r_[ahead, np.zeros(horizon)][:horizon]
    past = np.r_[y, np.zeros(horizon)]
    for t in range(len(y), len(past)):
        past[t] = u[t - len(y)] - full[1:] @ past[t - 1:t - len(full):-1]
    psi = np.r_[ma, np.zeros(horizon)][:horizon]
    for j in range(1, horizon):
        k = min(j, len(full) - 1)
        psi[j] -= full[1:k + 1] @ psi[j - k:j][::-1]
    sd = np.sqrt(max(coef["sigma2"], 0.0) * np.cumsum(psi ** 2))
    mean = past[len(y):]
    return mean, mean - z * sd, mean + z * sd


def is_finite_coef(coef: dict) -> bool:
    values = [coef.get(c) for c in (*COEFFICIENTS, "sigma2")]
    return all(v is not None and np.all(np.isfinite(np.asarray(v, float))) for v in values)
