"""Per-series forecasters in NumPy, called inside Spark tasks.

Each forecaster takes one short, gap-filled monthly series and returns
forecasts for steps 1..h.  They are written from the published methods:

* ``arima``: automatic ARIMA in the spirit of Hyndman and Khandakar (2008):
  differencing chosen by repeated KPSS tests, then a bounded (p, q) search
  scored by AICc on the same residuals, each candidate fitted by Hannan-Rissanen regression and
  conditional least squares; non-stationary or non-invertible candidates are
  skipped, as are orders the series is too short for.
* ``additive``: a trend-plus-seasonality regression in the spirit of Taylor
  and Letham (2018): piecewise-linear trend with shrunken changepoint slopes
  and yearly Fourier terms once 24 points are available, fitted by penalised
  least squares.
* ``theta``: optimised Theta (Assimakopoulos and Nikolopoulos 2000;
  Fiorucci et al. 2016): the linear trend combined with simple exponential
  smoothing of the theta line, with theta and the smoothing weight chosen on
  a grid by in-sample one-step error.

A constant window forecasts its constant exactly.  Any numerical failure
raises ``FitFailed`` so the caller can mark that series and model alone.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np


class FitFailed(Exception):
    """A forecaster could not produce a finite forecast for one series."""


def _constant(y: np.ndarray) -> bool:
    return bool(np.all(y == y[0]))


def _checked(fc: np.ndarray) -> np.ndarray:
    if not np.all(np.isfinite(fc)):
        raise FitFailed("non-finite forecast")
    return fc


# -- Theta ----------------------------------------------------------------
THETA_GRID = np.array([1.0, 1.5, 2.0, 2.5, 3.0])
ALPHA_GRID = np.linspace(0.05, 1.0, 20)


def theta(y: np.ndarray, h: int) -> np.ndarray:
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 3:
        raise FitFailed("theta needs 3 points")
    if _constant(y):
        return np.full(h, y[0])
    t = np.arange(1, n + 1, dtype=float)
    centred = t - (n + 1) / 2
    b = float(centred @ y / (centred @ centred))
    a = float(y.mean()) - b * (n + 1) / 2
    trend = a + b * t
    thetas = np.repeat(THETA_GRID, len(ALPHA_GRID))
    alphas = np.tile(ALPHA_GRID, len(THETA_GRID))
    z = thetas * y[:, None] + (1.0 - thetas) * trend[:, None]
    weight = 1.0 - 1.0 / thetas
    # The level after each month, one column per pair of theta and smoothing weight.
    level, kept = alphas * z, 1.0 - alphas
    level[0] = z[0]
    for before, now in zip(level, level[1:]):
        now += kept * before
    sse = ((y[1:, None] - (weight * trend[1:, None] + level[:-1] / thetas)) ** 2).sum(axis=0)
    best = int(np.argmin(sse))
    future = a + b * (n + np.arange(1, h + 1))
    fc = weight[best] * future + level[-1, best] / thetas[best]
    return _checked(fc)


# -- additive trend and seasonality ---------------------------------------
SEASON_MIN_POINTS = 24
FOURIER_ORDER = 3
CHANGEPOINTS = 5
CHANGEPOINT_PENALTY = 1.0
SEASON_PENALTY = 0.1


def _additive_design(t: np.ndarray, m: int, cps: np.ndarray, seasonal: bool) -> np.ndarray:
    s = t / m
    cols = [np.ones_like(s), s]
    cols += [np.maximum(s - c, 0.0) for c in cps]
    if seasonal:
        for k in range(1, FOURIER_ORDER + 1):
            cols += [np.sin(2 * np.pi * k * t / 12.0), np.cos(2 * np.pi * k * t / 12.0)]
    return np.column_stack(cols)


def additive(y: np.ndarray, h: int) -> np.ndarray:
    y = np.asarray(y, dtype=float)
    m = len(y)
    if m < 3:
        raise FitFailed("additive model needs 3 points")
    if _constant(y):
        return np.full(h, y[0])
    scale = float(np.max(np.abs(y)))
    return _checked(_additive_weights(m, h) @ (y / scale) * scale)


@lru_cache(maxsize=1024)
def _additive_weights(m: int, h: int) -> np.ndarray:
    """The additive forecasts as sums of ``m`` observed values: one row of weights per step, the same for all series of that length."""
    t = np.arange(m, dtype=float)
    n_cp = min(CHANGEPOINTS, max(0, int(0.8 * m) - 2))
    cps = np.linspace(0, 0.8, n_cp + 2)[1:-1] if n_cp else np.array([])
    seasonal = m >= SEASON_MIN_POINTS
    X = _additive_design(t, m, cps, seasonal)
    penalty = np.zeros(X.shape[1])
    penalty[2 : 2 + len(cps)] = CHANGEPOINT_PENALTY
    penalty[2 + len(cps) :] = SEASON_PENALTY
    A = np.vstack([X, np.diag(np.sqrt(penalty))])
    tf = np.arange(m, m + h, dtype=float)
    # The penalty's own right-hand side is zero, so only the weights of the observed values remain.
    return _additive_design(tf, m, cps, seasonal) @ np.linalg.pinv(A, rcond=np.finfo(float).eps * max(A.shape))[:, :m]


# -- ARIMA ----------------------------------------------------------------
KPSS_CRITICAL = 0.463  # 5% critical value of the level-stationarity KPSS test
MAX_P = 2
MAX_Q = 2
MAX_D = 2


def kpss_statistic(y: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Bartlett long-run variance."""
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(np.floor(3 * np.sqrt(n) / 13))
    var = e @ e / n
    for lag in range(1, lags + 1):
        var += 2 * (1 - lag / (lags + 1)) * (e[lag:] @ e[:-lag]) / n
    if var <= 1e-12 * (y @ y) / n:
        return 0.0
    return float(s @ s / (n * n * var))


def _stable(coefs: np.ndarray) -> bool:
    """True when the polynomial 1 - c1 z - ... - ck z^k has all roots outside the unit circle."""
    if len(coefs) == 0 or not np.any(coefs):
        return True
    margin = 0.999
    if len(coefs) == 1:
        return bool(abs(coefs[0]) < margin)
    if len(coefs) == 2:
        # The stationarity triangle of an order-2 polynomial.
        c1, c2 = float(coefs[0]), float(coefs[1])
        return bool(c1 + c2 < margin and c2 - c1 < margin and abs(c2) < margin)
    companion = np.zeros((len(coefs), len(coefs)))
    companion[0, :] = coefs
    companion[1:, :-1] = np.eye(len(coefs) - 1)
    return bool(np.max(np.abs(np.linalg.eigvals(companion))) < 0.999)


def _regressors(start: int, constant: bool, *lagged: tuple[np.ndarray, int]) -> np.ndarray:
    """Columns for the points from ``start`` on: ones if ``constant``, then lags 1..k of each (series, k)."""
    n = len(lagged[0][0])
    X = np.ones((n - start, int(constant) + sum(lags for _, lags in lagged)))
    at = int(constant)
    for x, lags in lagged:
        for i in range(1, lags + 1):
            X[:, at] = x[start - i : n - i]
            at += 1
    return X


def _shocks(w: np.ndarray, k: int) -> np.ndarray:
    """Residuals of a long autoregression of order ``k``; the first ``k`` are 0."""
    X = _regressors(k, True, (w, k))
    coef, *_ = np.linalg.lstsq(X, w[k:], rcond=None)
    eps = np.zeros(len(w))
    eps[k:] = w[k:] - X @ coef
    return eps


class _Arma:
    """One ARMA order fitted to ``w``; ``shocks`` keeps the long autoregressions' residuals for the other orders."""

    def __init__(self, w: np.ndarray, p: int, q: int, constant: bool, shocks: dict[int, np.ndarray]):
        self.p, self.q, self.constant = p, q, constant
        n = len(w)
        if q:
            k = min(max(p, q) + 3, n // 3)
            if k < 1 or n - k < k + 2:
                raise FitFailed("too short for long AR")
            if k not in shocks:
                shocks[k] = _shocks(w, k)
            eps = shocks[k]
            start = k + q
        else:
            eps = w
            start = p
        rows = n - start
        n_params = p + q + int(constant)
        if rows <= n_params + 1:
            raise FitFailed("too short for order")
        if n_params:
            beta, *_ = np.linalg.lstsq(_regressors(start, constant, (w, p), (eps, q)), w[start:], rcond=None)
        else:
            beta = np.empty(0)
        i = 0
        self.c = beta[0] if constant else 0.0
        i += int(constant)
        self.phi = beta[i : i + p]
        self.theta = beta[i + p : i + p + q]
        if not _stable(self.phi) or not _stable(-self.theta):
            raise FitFailed("non-stationary or non-invertible")
        # Conditional least-squares residuals: the AR part is vectorised, the
        # MA part is a short recursion over earlier residuals.
        ar_part = np.zeros(n)
        ar_part[p:] = w[p:] - self.c
        for i in range(1, p + 1):
            ar_part[p:] -= self.phi[i - 1] * w[p - i : n - i]
        if q:
            # At most two earlier residuals count: MAX_Q.
            theta1, theta2 = (*self.theta.tolist(), 0.0)[:2]
            last = before = 0.0
            out = []
            for value in ar_part.tolist():
                last, before = value - theta1 * last - theta2 * before, last
                out.append(last)
            resid = np.array(out)
        else:
            resid = ar_part
        self.resid = resid
        self.w = w
        # All orders are scored on the same last residuals, so that their scores can be compared.
        used = resid[MAX_P:]
        self.n_eff = len(used)
        sigma2 = used @ used / self.n_eff
        k_total = n_params + 1
        if self.n_eff - k_total - 1 <= 0:
            raise FitFailed("too few points for AICc")
        loglik = -0.5 * self.n_eff * (np.log(2 * np.pi * max(sigma2, 1e-300)) + 1)
        self.aicc = -2 * loglik + 2 * k_total + 2 * k_total * (k_total + 1) / (self.n_eff - k_total - 1)

    def forecast(self, h: int) -> np.ndarray:
        w = list(self.w)
        e = list(self.resid)
        out = []
        for _ in range(h):
            pred = self.c + sum(self.phi[j] * w[-1 - j] for j in range(self.p)) + sum(
                self.theta[j] * e[-1 - j] for j in range(self.q)
            )
            out.append(pred)
            w.append(pred)
            e.append(0.0)
        return np.array(out)


def _integrate(y: np.ndarray, d: int, wf: np.ndarray) -> np.ndarray:
    """Undo ``d`` differences of forecasts ``wf`` given the original series ``y``."""
    if d == 0:
        return wf
    levels = [y]
    for _ in range(d - 1):
        levels.append(np.diff(levels[-1]))
    out = wf
    for level in reversed(levels):
        out = level[-1] + np.cumsum(out)
    return out


def arima_order(y: np.ndarray) -> tuple[int, int, int, bool]:
    """Chosen (p, d, q, constant) for a series; raises FitFailed if nothing fits."""
    return _select_arima(np.asarray(y, dtype=float))[0]


def _select_arima(y: np.ndarray):
    d, w = 0, y
    while d < MAX_D and len(w) > 4 and kpss_statistic(w) > KPSS_CRITICAL:
        w = np.diff(w)
        d += 1
    best, shocks = None, {}
    constants = [True] if d == 0 else ([True, False] if d == 1 else [False])
    for p in range(MAX_P + 1):
        for q in range(MAX_Q + 1):
            for constant in constants:
                try:
                    model = _Arma(w, p, q, constant, shocks)
                except (FitFailed, np.linalg.LinAlgError):
                    continue
                if not np.isfinite(model.aicc):
                    continue
                if best is None or model.aicc < best[1].aicc - 1e-8:
                    best = ((p, d, q, constant), model)
    if best is None:
        raise FitFailed("no ARIMA order fits")
    return best


def arima(y: np.ndarray, h: int) -> np.ndarray:
    y = np.asarray(y, dtype=float)
    if len(y) < 4:
        raise FitFailed("ARIMA needs 4 points")
    if _constant(y):
        return np.full(h, y[0])
    (p, d, q, constant), model = _select_arima(y)
    return _checked(_integrate(y, d, model.forecast(h)))


FORECASTERS = {"ARIMA": arima, "Prophet": additive, "Theta": theta}


def holdout_and_forecast(fn, y: np.ndarray, valid: int, horizon: int) -> tuple[float, np.ndarray]:
    """RMSE of ``fn`` on the last ``valid`` points, then a ``horizon``-step forecast from all points."""
    y = np.asarray(y, dtype=float)
    if valid < 1 or len(y) - valid < 1:
        raise FitFailed("holdout leaves no fitting window")
    pred = fn(y[:-valid], valid)
    err = pred - y[-valid:]
    score = float(np.sqrt(np.mean(err * err)))
    if not np.isfinite(score):
        raise FitFailed("non-finite holdout error")
    return score, fn(y, horizon)
