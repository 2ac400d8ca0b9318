"""The forecasters of ``groupcast.operators.forecasters`` for many series of one length at a time.

Series are the rows of a matrix, and a NumPy call serves all of them, which
takes a fraction of the time of one call per series.  The formulas and choices
are the same.  A row of NaN stands for a series that needs the forecaster itself:
one that cannot be fitted, or whose ARIMA regressions are so close to singular
or to a perfect fit that rounding would choose the order.
"""

from __future__ import annotations

import numpy as np

from groupcast.operators import forecasters as single

#: Series of which Theta's grid is computed at a time, so that it fits a core's cache.
THETA_ROWS = 16
#: Condition number of the normal equations up to which one refinement gives the least-squares solution.
CONDITION = 1e10
#: Mean squared residual, as a share of the mean square, below which a fit is perfect but for rounding.
PERFECT = 1e-18


def theta(ys: np.ndarray, h: int) -> np.ndarray:
    n = ys.shape[1]
    t = np.arange(1, n + 1, dtype=float)
    centred = t - (n + 1) / 2
    thetas = np.repeat(single.THETA_GRID, len(single.ALPHA_GRID))
    alphas = np.tile(single.ALPHA_GRID, len(single.THETA_GRID))
    weight, kept = 1.0 - 1.0 / thetas, 1.0 - alphas
    out = np.empty((len(ys), h))
    for at in range(0, len(ys), THETA_ROWS):
        some = ys[at : at + THETA_ROWS]
        b = np.array([centred @ y for y in some]) / (centred @ centred)
        a = some.mean(axis=1) - b * (n + 1) / 2
        # Months, series, pairs of theta and smoothing weight.
        y, trend = some.T[:, :, None], (a + b * t[:, None])[:, :, None]
        z = thetas * y + (1.0 - thetas) * trend
        level = alphas * z
        level[0] = z[0]
        for before, now in zip(level, level[1:]):
            now += kept * before
        sse = ((y[1:] - (weight * trend[1:] + level[:-1] / thetas)) ** 2).sum(axis=0)
        best = sse.argmin(axis=1)
        future = a[:, None] + b[:, None] * (n + np.arange(1, h + 1))
        last = level[-1, np.arange(len(some)), best] / thetas[best]
        out[at : at + THETA_ROWS] = weight[best][:, None] * future + last[:, None]
    return out


def additive(ys: np.ndarray, h: int) -> np.ndarray:
    scale = np.abs(ys).max(axis=1, keepdims=True)
    return np.matmul(single._additive_weights(ys.shape[1], h), (ys / scale)[:, :, None])[:, :, 0] * scale


def _dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def _kpss(ys: np.ndarray) -> np.ndarray:
    n = ys.shape[1]
    e = ys - ys.mean(axis=1, keepdims=True)
    s = np.cumsum(e, axis=1)
    lags = int(np.floor(3 * np.sqrt(n) / 13))
    var = _dots(e, e) / n
    for lag in range(1, lags + 1):
        var += 2 * (1 - lag / (lags + 1)) * _dots(e[:, lag:], e[:, :-lag]) / n
    return np.where(var <= 1e-12 * _dots(ys, ys) / n, 0.0, _dots(s, s) / (n * n * var))


def _regression(w: np.ndarray, start: int, constant: bool, *lagged: tuple[np.ndarray, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients and residuals of ``w`` from ``start`` on, regressed on the columns of ``forecasters._regressors``, and whether they are reliable."""
    n = w.shape[1]
    X = np.ones((len(w), int(constant) + sum(lags for _, lags in lagged), n - start))
    at = int(constant)
    for x, lags in lagged:
        for i in range(1, lags + 1):
            X[:, at] = x[:, start - i : n - i]
            at += 1
    y, columns = w[:, start:, None], X.transpose(0, 2, 1)
    squares = np.matmul(X, columns)
    sound = np.isfinite(squares).all(axis=(1, 2)) & (np.abs(np.linalg.det(squares)) > 0)
    squares[~sound] = np.eye(at)
    inverse = np.linalg.inv(squares)
    sound &= np.abs(squares).sum(axis=1).max(axis=1) * np.abs(inverse).sum(axis=1).max(axis=1) < CONDITION
    beta = np.matmul(inverse, np.matmul(X, y))
    beta += np.matmul(inverse, np.matmul(X, y - np.matmul(columns, beta)))
    return beta[:, :, 0], (y - np.matmul(columns, beta))[:, :, 0], sound


def _stable(coefs: np.ndarray) -> np.ndarray:
    """``forecasters._stable`` for rows of two coefficients."""
    c1, c2 = coefs.T
    return (c1 + c2 < 0.999) & (c2 - c1 < 0.999) & (np.abs(c2) < 0.999)


def _arma_forecasts(w: np.ndarray, d: int, h: int) -> np.ndarray:
    """Forecasts of the best ARMA order of each row of ``w``, which has been differenced ``d`` times."""
    rows, n = w.shape
    n_eff = n - single.MAX_P
    square = _dots(w, w) / n
    sound = np.ones(rows, dtype=bool)
    score = np.full(rows, np.inf)
    # Constant, two AR and two MA coefficients, and the last two residuals, latest first.
    chosen = np.full((rows, 7), np.nan)
    shocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    constants = [True] if d == 0 else ([True, False] if d == 1 else [False])
    for p, q, constant in ((p, q, c) for p in range(single.MAX_P + 1) for q in range(single.MAX_Q + 1) for c in constants):
        eps, start = w, p
        k = min(max(p, q) + 3, n // 3)
        if q:
            if k < 1 or n - k < k + 2:
                continue
            start = k + q
        n_params = p + q + int(constant)
        if n - start <= n_params + 1 or n_eff - n_params - 2 <= 0:
            continue
        if q:
            if k not in shocks:
                eps = np.zeros_like(w)
                _, eps[:, k:], reliable = _regression(w, k, True, (w, k))
                shocks[k] = eps, reliable
            eps, reliable = shocks[k]
            sound &= reliable
        model = np.zeros((rows, 7))
        if n_params:
            beta, _, reliable = _regression(w, start, constant, (w, p), (eps, q))
            sound &= reliable
            at = int(constant)
            model[:, :at] = beta[:, :at]
            model[:, 1 : 1 + p] = beta[:, at : at + p]
            model[:, 3 : 3 + q] = beta[:, at + p :]
        c, phi1, phi2, theta1, theta2 = model[:, :5].T
        # One row per month from here on.
        months = w.T
        resid = np.zeros((n, rows))
        resid[p:] = months[p:] - c
        for i, phi in enumerate((phi1, phi2)[:p], 1):
            resid[p:] -= phi * months[p - i : n - i]
        if q:
            # An unstable recursion may overflow; its order is skipped below.
            resid[1] -= theta1 * resid[0]
            for t in range(2, n):
                resid[t] -= theta1 * resid[t - 1]
                if q > 1:
                    resid[t] -= theta2 * resid[t - 2]
        model[:, 5], model[:, 6] = resid[-1], resid[-2]
        sigma2 = (resid[single.MAX_P :] ** 2).sum(axis=0) / n_eff
        sound &= ~(sigma2 <= PERFECT * square)
        k_total = n_params + 1
        loglik = -0.5 * n_eff * (np.log(2 * np.pi * np.maximum(sigma2, 1e-300)) + 1)
        aicc = -2 * loglik + 2 * k_total + 2 * k_total * (k_total + 1) / (n_eff - k_total - 1)
        better = _stable(model[:, 1:3]) & _stable(-model[:, 3:5]) & np.isfinite(aicc) & (aicc < score - 1e-8)
        score = np.where(better, aicc, score)
        chosen[better] = model[better]
    c, phi1, phi2, theta1, theta2, e1, e2 = chosen.T
    w1, w2 = w[:, -1], w[:, -2]
    out = np.empty((rows, h))
    for step in range(h):
        out[:, step] = c + (phi1 * w1 + phi2 * w2) + (theta1 * e1 + theta2 * e2)
        w1, w2, e1, e2 = out[:, step], w1, np.zeros(rows), e1
    out[~sound] = np.nan
    return out


def arima(ys: np.ndarray, h: int) -> np.ndarray:
    out = np.empty((len(ys), h))
    rows, levels = np.arange(len(ys)), [ys]
    for d in range(single.MAX_D + 1):
        w = levels[-1]
        more = (_kpss(w) > single.KPSS_CRITICAL) if d < single.MAX_D and w.shape[1] > 4 else np.zeros(len(w), dtype=bool)
        if not more.all():
            forecast = _arma_forecasts(w[~more], d, h)
            for level in reversed(levels[:-1]):
                forecast = level[~more, -1:] + np.cumsum(forecast, axis=1)
            out[rows[~more]] = forecast
        if not more.any():
            break
        rows, levels = rows[more], [level[more] for level in levels]
        levels.append(np.diff(levels[-1], axis=1))
    return out


FORECASTERS = {"ARIMA": arima, "Prophet": additive, "Theta": theta}
#: Points that each forecaster needs.
SHORTEST = {"ARIMA": 4, "Prophet": 3, "Theta": 3}


def holdout_and_forecast(model: str, ys: np.ndarray, valid: int, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the RMSE on its last ``valid`` points and its forecast from all points; NaN where ``forecasters`` has to do it."""
    if valid < 1 or ys.shape[1] - valid < SHORTEST[model]:
        return np.full(len(ys), np.nan), np.full((len(ys), horizon), np.nan)

    def forecast(window: np.ndarray, h: int) -> np.ndarray:
        out = np.repeat(window[:, :1], h, axis=1)
        varied = (window != window[:, :1]).any(axis=1)
        if varied.any():
            out[varied] = FORECASTERS[model](window[varied], h)
        return out

    err = forecast(ys[:, :-valid], valid) - ys[:, -valid:]
    return np.sqrt(np.mean(err * err, axis=1)), forecast(ys, horizon)
