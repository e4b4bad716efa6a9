"""ARIMA(p, d, q) for every series: exact Gaussian maximum likelihood, forecasts and intervals.

Spark groups the daily panel by series and hands many series at a time to a
pandas function; a series is at most one row per day, so it is small while the
number of series carries the scale. The fit produces one model row per
series — coefficients, noise variance, log-likelihood, information criteria
and the last values needed to forecast — and the forecasts are then computed
from model rows alone.

Estimation (no constant, as for d >= 1): difference ``d`` times, then
maximize the exact likelihood of the stationary AR(p) part. It is a function of
a few sums of lagged products, so the values are read once, and the search,
BFGS in the space of partial autocorrelations, which keeps every candidate
stationary, runs for all series of a batch together. The noise variance is
profiled out. With moving-average terms the series is filtered by its AR part,
which leaves a banded covariance, and the one-step errors follow from its
triangular factors. Standard errors come from the inverse Hessian of the
negative log-likelihood in (coefficients, variance).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS
from panelcast.models.series import as_dates, fit_many_series
from panelcast.operators.fill import fill_target

MIN_ROWS = 10

MODEL_COLUMNS = (
    "status STRING, error STRING, p INT, d INT, q INT, ar ARRAY<DOUBLE>, ma ARRAY<DOUBLE>, ar_se ARRAY<DOUBLE>, "
    "ma_se ARRAY<DOUBLE>, sigma2 DOUBLE, sigma2_se DOUBLE, loglik DOUBLE, aic DOUBLE, bic DOUBLE, converged BOOLEAN, "
    "n_obs BIGINT, last_ds DATE, tail ARRAY<DOUBLE>, carry ARRAY<DOUBLE>"
)


# ---------------------------------------------------------------- numerics

def ar_autocovariance(phi: np.ndarray, lags: int) -> np.ndarray:
    """Autocovariances 0..lags-1 of a stationary AR process with unit noise variance."""
    p = len(phi)
    m = max(p, lags - 1)
    a = np.eye(m + 1)
    for k in range(m + 1):
        for i in range(1, p + 1):
            a[k, abs(k - i)] -= phi[i - 1]
    rhs = np.zeros(m + 1)
    rhs[0] = 1.0
    return np.linalg.solve(a, rhs)[:lags]


def _sse_logdet(x: np.ndarray, phi: np.ndarray):
    """Quadratic form and log-determinant of the exact AR(p) likelihood (unit variance scale)."""
    p = len(phi)
    if p == 0:
        return float(x @ x), 0.0
    g = ar_autocovariance(phi, p)
    v = np.array([[g[abs(i - j)] for j in range(p)] for i in range(p)])
    chol = np.linalg.cholesky(v)
    z = np.linalg.solve(chol, x[:p])
    e = x[p:].copy()
    for i in range(p):
        e -= phi[i] * x[p - 1 - i: len(x) - 1 - i]
    return float(z @ z + e @ e), float(2.0 * np.log(np.diag(chol)).sum())


def pacf_to_ar(r: np.ndarray) -> np.ndarray:
    """AR coefficients from partial autocorrelations in (-1, 1), along the last axis (Durbin-Levinson)."""
    phi = np.zeros(np.shape(r))
    for k in range(phi.shape[-1]):
        prev = phi[..., :k].copy()
        phi[..., k] = r[..., k]
        phi[..., :k] = prev - r[..., k, None] * prev[..., ::-1]
    return phi


def ar_to_pacf(phi: np.ndarray) -> np.ndarray:
    """Partial autocorrelations of AR coefficients, along the last axis; NaN if not stationary (inverse Durbin-Levinson)."""
    phi = np.array(phi, dtype=float)
    r = np.zeros(phi.shape)
    for k in range(phi.shape[-1] - 1, -1, -1):
        r[..., k] = np.where(np.abs(phi[..., k]) < 1.0, phi[..., k], np.nan)
        a, own = phi[..., :k].copy(), r[..., k, None]
        phi[..., :k] = (a + own * a[..., ::-1]) / (1.0 - own ** 2)
    return np.where(np.isnan(r).any(axis=-1, keepdims=True), np.nan, r)


def _to_r(u):
    return u / np.sqrt(1.0 + u * u)


def _to_u(r):
    return r / np.sqrt(1.0 - r * r)


def _gradient(f, x, h=1e-6):
    g = np.zeros_like(x)
    for i in range(len(x)):
        e = np.zeros_like(x)
        e[i] = h * max(1.0, abs(x[i]))
        g[i] = (f(x + e) - f(x - e)) / (2 * e[i])
    return g


def bfgs(f, x0, max_iter=200, gtol=1e-7):
    """Minimize ``f`` from ``x0`` by BFGS: the point, its value, and whether the search settled within ``max_iter``."""
    x = np.array(x0, dtype=float)
    fx = f(x)
    g = _gradient(f, x)
    n = len(x)
    h = np.eye(n)
    for _ in range(max_iter):
        if np.max(np.abs(g)) < gtol:
            return x, fx, True
        d = -h @ g
        slope = g @ d
        if slope >= 0:
            h = np.eye(n)
            d = -g
            slope = g @ d
        step = 1.0
        while True:
            xn = x + step * d
            fn = f(xn)
            if np.isfinite(fn) and fn <= fx + 1e-4 * step * slope:
                break
            step *= 0.5
            if step < 1e-10:
                return x, fx, True
        gn = _gradient(f, xn)
        s, yv = xn - x, gn - g
        sy = s @ yv
        if sy > 1e-12:
            rho = 1.0 / sy
            i = np.eye(n)
            h = (i - rho * np.outer(s, yv)) @ h @ (i - rho * np.outer(yv, s)) + rho * np.outer(s, s)
        converged = abs(fx - fn) <= 1e-12 * (1.0 + abs(fx))
        x, fx, g = xn, fn, gn
        if converged and np.max(np.abs(g)) < 1e-4:
            return x, fx, True
    return x, fx, False


def bfgs_many(f, x0, max_iter=200, gtol=1e-7):
    """As :func:`bfgs` for many independent problems at once, one per row of ``x0``.

    ``f`` takes points and the numbers of their problems, and returns values and gradients.
    """
    x = np.array(x0, dtype=float)
    count, n = x.shape
    fx, g = f(x, np.arange(count))
    # The first step is at most 1 long; the curvature met there sets the scale of the next.
    h = np.eye(n) / np.maximum(1.0, np.abs(g).max(axis=1))[:, None, None]
    fresh, settled = np.ones(count, bool), np.abs(g).max(axis=1) < gtol
    active = np.flatnonzero(~settled)
    for _ in range(max_iter):
        if not len(active):
            break
        ga = g[active]
        d = -np.einsum("bij,bj->bi", h[active], ga)
        slope = (ga * d).sum(axis=1)
        uphill = slope >= 0
        h[active[uphill]] = np.eye(n)
        d[uphill], slope[uphill] = -ga[uphill], -(ga[uphill] ** 2).sum(axis=1)
        step, xn, fn, gn = np.ones(len(active)), x[active], fx[active], ga.copy()
        open_, moved = np.arange(len(active)), np.zeros(len(active), bool)
        while len(open_):
            rows = active[open_]
            at = x[rows] + step[open_, None] * d[open_]
            value, gradient = f(at, rows)
            good = np.isfinite(value) & (value <= fx[rows] + 1e-4 * step[open_] * slope[open_])
            done = open_[good]
            xn[done], fn[done], gn[done], moved[done] = at[good], value[good], gradient[good], True
            open_ = open_[~good]
            step[open_] *= 0.5
            open_ = open_[step[open_] >= 1e-10]
        s, yv = xn - x[active], gn - ga
        sy = (s * yv).sum(axis=1)
        bent = sy > 1e-12
        rows, s, yv, rho = active[bent], s[bent], yv[bent], 1.0 / sy[bent]
        first = fresh[rows]
        h[rows[first]] = np.eye(n) / (rho[first] * (yv[first] ** 2).sum(axis=1))[:, None, None]
        fresh[rows] = False
        left = np.eye(n) - rho[:, None, None] * s[:, :, None] * yv[:, None, :]
        h[rows] = left @ h[rows] @ left.transpose(0, 2, 1) + rho[:, None, None] * s[:, :, None] * s[:, None, :]
        steepest = np.abs(gn).max(axis=1)
        flat = (np.abs(fx[active] - fn) <= 1e-12 * (1.0 + np.abs(fx[active]))) & (steepest < 1e-4)
        x[active], fx[active], g[active] = xn, fn, gn
        settled[active] = ~moved | flat | (steepest < gtol)
        active = active[~settled[active]]
    return x, fx, settled


def lag_products(x: np.ndarray, p: int) -> np.ndarray:
    """The matrix D with which a' D a, a = (1, -phi), is the exact quadratic form of ``x`` under AR(p) (Box and Jenkins)."""
    n, d = len(x), np.empty((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i + 1):
            d[i, j] = d[j, i] = x[i:n - j] @ x[j:n - i] if i + j <= n else -(x[n - j:i] @ x[n - i:j])
    return d


def ar_of_free(u: np.ndarray):
    """Stationary AR coefficients of free numbers, a row per series, and their derivatives by those numbers."""
    p, r = u.shape[1], _to_r(u)
    phi, slope = np.zeros_like(u), np.zeros((len(u), p, p))
    for k in range(p):
        before, slopes, own = phi[:, :k].copy(), slope[:, :k].copy(), r[:, k, None]
        phi[:, :k] = before - own * before[:, ::-1]
        slope[:, :k] = slopes - own[:, :, None] * slopes[:, ::-1]
        slope[:, :k, k] -= before[:, ::-1]
        phi[:, k], slope[:, k, k] = r[:, k], 1.0
    return phi, slope * ((1.0 + u * u) ** -1.5)[:, None, :]


def _ar_profile(u: np.ndarray, d: np.ndarray, n: np.ndarray):
    """Per row, the negative log-likelihood but for a constant at the best noise variance, and its gradient.

    The determinant of the first p values' covariance is the product of (1 - r_k^2)^-k over the partial autocorrelations.
    """
    phi, slope = ar_of_free(u)
    lag, a = np.arange(1, u.shape[1] + 1), np.column_stack([np.ones(len(u)), -phi])
    da = np.einsum("bij,bj->bi", d, a)
    total = (a * da).sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        value = 0.5 * (n * np.log(total / n) + (lag * np.log1p(u * u)).sum(axis=1))
        gradient = (n / total)[:, None] * np.einsum("bij,bi->bj", slope, -da[:, 1:]) + lag * u / (1.0 + u * u)
    return np.where(total > 0, value, np.inf), np.where(total[:, None] > 0, gradient, 0.0)


def least_squares_start(d: np.ndarray) -> np.ndarray:
    """Free numbers of the least-squares AR coefficients from lag products; zeros where those are not stationary."""
    room = 1e-12 * d[:, 0, 0, None, None] * np.eye(d.shape[1] - 1)
    r = ar_to_pacf(np.linalg.solve(d[:, 1:, 1:] + room, d[:, 1:, :1])[:, :, 0])
    return _to_u(np.where((np.abs(r) < 0.99).all(axis=1)[:, None], r, 0.0))


def fit_ar_many(series: list[np.ndarray], p: int):
    """Exact maximum-likelihood AR(p) fits without constant: arrays ``(phi, sigma2, loglik, converged)``, a row per series.

    All that the likelihood needs of a series are ``p + 1`` by ``p + 1`` sums, so a step of the search costs the same for
    any length.
    """
    n, d = np.array([len(x) for x in series], float), np.array([lag_products(x, p) for x in series])
    u, converged = np.zeros((len(series), p)), np.ones(len(series), bool)
    if p:
        u, cost, converged = bfgs_many(lambda at, rows: _ar_profile(at, d[rows], n[rows]), least_squares_start(d))
        # Where the search ended worse than at zero, it starts again from there.
        worse = np.flatnonzero(~(cost <= _ar_profile(np.zeros_like(u), d, n)[0]))
        if len(worse):
            u[worse], _, converged[worse] = bfgs_many(
                lambda at, rows: _ar_profile(at, d[worse[rows]], n[worse[rows]]), np.zeros((len(worse), p)))
    phi = pacf_to_ar(_to_r(u))
    a = np.column_stack([np.ones(len(u)), -phi])
    s2 = np.einsum("bi,bij,bj->b", a, d, a) / n
    with np.errstate(divide="ignore", invalid="ignore"):
        loglik = -0.5 * (n * np.log(2 * math.pi * s2) + (np.arange(1, p + 1) * np.log1p(u * u)).sum(axis=1) + n)
    return phi, s2, loglik, converged


def fit_ar_exact(x: np.ndarray, p: int):
    """Exact maximum-likelihood AR(p) fit of one series: ``(phi, sigma2, loglik, converged)``."""
    phi, s2, loglik, converged = fit_ar_many([x], p)
    return phi[0], float(s2[0]), float(loglik[0]), bool(converged[0])


def ar_standard_errors(series: list[np.ndarray], phi: np.ndarray, s2: np.ndarray) -> np.ndarray:
    """Standard errors of the coefficients and the noise variance of AR fits, a row per series; NaN where the likelihood is flat.

    They come from the inverse Hessian of the negative log-likelihood. Only the determinant's part of it is numerical.
    """
    count, p = phi.shape
    n, d = np.array([len(x) for x in series], float), np.array([lag_products(x, p) for x in series])
    a = np.column_stack([np.ones(count), -phi])
    da = np.einsum("bij,bj->bi", d, a)
    hess = np.empty((count, p + 1, p + 1))
    hess[:, :p, :p] = d[:, 1:, 1:] / s2[:, None, None]
    hess[:, :p, p] = hess[:, p, :p] = da[:, 1:] / s2[:, None] ** 2
    hess[:, p, p] = (a * da).sum(axis=1) / s2 ** 3 - n / (2 * s2 ** 2)

    def half_logdet(at):
        with np.errstate(divide="ignore", invalid="ignore"):
            return -0.5 * (np.arange(1, p + 1) * np.log(1.0 - ar_to_pacf(at) ** 2)).sum(axis=1)

    steps = 1e-5 * np.eye(p)
    for i in range(p):
        for j in range(i + 1):
            bend = (half_logdet(phi + steps[i] + steps[j]) - half_logdet(phi + steps[i] - steps[j]) - half_logdet(
                phi - steps[i] + steps[j]) + half_logdet(phi - steps[i] - steps[j])) / 4e-10
            hess[:, i, j] += bend
            if i != j:
                hess[:, j, i] += bend
    # Scaled to a diagonal of ones, which keeps the inverse exact whatever the unit of the values.
    scale = np.sqrt(np.abs(np.diagonal(hess, axis1=1, axis2=2)))
    scaled = hess / (scale[:, :, None] * scale[:, None, :])
    sound = np.isfinite(scaled).all(axis=(1, 2))
    sound[sound] = np.abs(np.linalg.det(scaled[sound])) > 0
    out = np.full((count, p + 1), np.nan)
    out[sound] = np.sqrt(np.clip(np.diagonal(np.linalg.inv(scaled[sound]), axis1=1, axis2=2), 0, None)) / scale[sound]
    return out


def _arma_covariances(phi: np.ndarray, theta: np.ndarray):
    """Covariances, at unit noise variance, of an ARMA series whose values from m = max(p, q) on are AR-filtered.

    Returns ``m``, the covariance of the first 2m values, and that of two filtered ones by their distance.
    """
    p, q = len(phi), len(theta)
    m = max(p, q)
    ma = np.append(1.0, theta)
    psi = np.zeros(q + 1)
    for j in range(q + 1):
        psi[j] = ma[j] + sum(phi[i - 1] * psi[j - i] for i in range(1, min(j, p) + 1))
    size = 2 * m + 1
    a, rhs = np.eye(size), np.zeros(size)
    for k in range(size):
        for i in range(1, p + 1):
            a[k, abs(k - i)] -= phi[i - 1]
        rhs[k] = ma[k:] @ psi[:q + 1 - k] if k <= q else 0.0
    gamma = np.linalg.solve(a, rhs)
    apart = np.array([ma[:q + 1 - k] @ ma[k:] for k in range(q + 1)] + [0.0] * (2 * m))
    head = np.zeros((2 * m, 2 * m))
    for i in range(2 * m):
        for j in range(i + 1):
            if i < m:
                head[i, j] = gamma[i - j]
            elif j < m:
                head[i, j] = gamma[i - j] - sum(phi[r - 1] * gamma[abs(r - (i - j))] for r in range(1, p + 1))
            else:
                head[i, j] = apart[i - j]
    return m, head, apart


def _first_order_errors(w: np.ndarray, theta: float, first: float):
    """As :func:`arma_errors` where only neighbours are correlated: variances then have a closed form.

    The variances are ratios of u(t) = a + b theta^(2t), and errors times u follow a plain first-order recursion.
    """
    t = np.arange(len(w) + 1)
    if abs(abs(theta) - 1) < 1e-9:
        u = 1 + t * (first - 1)
    else:
        b = (first - 1) / (theta * theta - 1)
        u = 1 - b + b * (theta * theta) ** t
    value, scaled = 0.0, []
    for part in (w * u[:-1]).tolist():
        value = part - theta * value
        scaled.append(value)
    # At the edge of stationarity u overflows; variances that are not finite then have no likelihood.
    with np.errstate(divide="ignore", invalid="ignore"):
        errors, variance = np.array(scaled) / u[:-1], u[1:] / u[:-1]
        return errors, variance, np.array([theta * errors[-1] / variance[-1]])


def arma_errors(x: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """One-step errors and their variances (unit noise), and what past errors add to the next q values."""
    m, head, apart = _arma_covariances(phi, theta)
    w = x.astype(float)
    for i in range(len(phi)):
        w[m:] -= phi[i] * x[m - 1 - i:len(x) - 1 - i]
    if m == 1:
        return _first_order_errors(w, theta[0], head[0, 0])
    w = w.tolist()
    n, size = len(x), 2 * m

    def row(i):
        """Weights of the last m errors in value i."""
        out = [0.0] * m
        for k in range(max(0, i - m), min(i, n)):
            total = head[i, k] if i < size else apart[i - k]
            for j in range(max(0, i - m, k - m), k):
                total -= out[j - i + m] * weights[k][j - k + m] * variance[j]
            out[k - i + m] = total / variance[k]
        return out

    weights, variance, errors = [], [], []
    settled = False
    for i in range(n):
        own = weights[-1] if settled else row(i)
        if settled:
            variance.append(variance[-1])
            error = w[i]
            for k in range(m):
                error -= own[k] * errors[k - m]
            errors.append(error)
            weights.append(own)
            continue
        seen = range(max(0, i - m), i)
        variance.append((head[i, i] if i < size else apart[0]) - sum(own[k - i + m] ** 2 * variance[k] for k in seen))
        errors.append(w[i] - sum(own[k - i + m] * errors[k] for k in seen))
        # Far from the start the weights no longer change.
        settled = i > size and max(abs(a - b) for a, b in zip(own, weights[-1])) < 1e-15
        weights.append(own)
    ahead = [sum(v * errors[i - m + k] for k, v in enumerate(row(i)) if i - m + k < n) for i in range(n, n + len(theta))]
    return np.array(errors), np.array(variance), np.array(ahead)


def _arma_loglik(x, phi, theta, s2=None):
    errors, variance, _ = arma_errors(x, phi, theta)
    if not (variance > 0).all():
        return -np.inf, np.nan
    total = float(np.sum(errors * errors / variance))
    s2 = total / len(x) if s2 is None else s2
    if not s2 > 0:
        return -np.inf, s2
    return -0.5 * (len(x) * math.log(2 * math.pi * s2) + float(np.log(variance).sum()) + total / s2), s2


class _FirstOrder:
    """The exact likelihood of ARMA(1, 1) or MA(1), p = 0, for several series at once; time runs along the first axis.

    Given the first value's part s from before the series, the errors follow by a recursion. They are linear in s, so the best
    s, whose variance is c at unit noise, has a closed form.
    """

    def __init__(self, series: list[np.ndarray], p: int):
        self.p, self.n = p, np.array([len(x) for x in series], float)
        self.x = np.zeros((int(self.n.max()), len(series)))
        for i, x in enumerate(series):
            self.x[:len(x), i] = x

    def cost(self, u: np.ndarray, rows: np.ndarray):
        """Negative log-likelihoods at the best noise variance, but for a constant, and their gradients."""
        rows = rows % self.x.shape[1]
        r, n, x = _to_r(u), self.n[rows], self.x[:, rows]
        phi, theta = r[:, 0] if self.p else np.zeros(len(u)), -r[:, -1]
        part, slope = x.copy(), np.zeros_like(x)
        for t in range(1, len(x)):
            part[t] -= theta * part[t - 1]
            slope[t] = -part[t - 1] - theta * slope[t - 1]
        time = np.arange(len(x))[:, None]
        inside = time < n
        before, slope_before = (np.vstack([np.zeros(len(u)), a[:-1]]) * inside for a in (part, slope))
        errors, by_theta = part * inside - phi * before, slope * inside - phi * slope_before
        fade = (-theta) ** time * inside
        fade_slope = np.vstack([np.zeros(len(u)), -time[1:] * fade[:-1]]) * inside

        def dot(a, b):
            return np.einsum("tb,tb->b", a, b)

        room, both = 1.0 - phi * phi, phi + theta
        c, pull, size = both ** 2 / room, dot(errors, fade), dot(fade, fade)
        wide = 1.0 + c * size
        total = dot(errors, errors) - c * pull ** 2 / wide
        c_theta = 2.0 * both / room
        gradient = []
        for of_errors, of_fade, of_c, number in ((-before, None, c_theta + 2.0 * phi * c / room, 0), (by_theta, fade_slope, c_theta, -1)):
            of_pull = dot(of_errors, fade) + (0.0 if of_fade is None else dot(errors, of_fade))
            of_wide = of_c * size + (0.0 if of_fade is None else 2.0 * c * dot(fade, of_fade))
            of_total = 2.0 * dot(errors, of_errors) - (of_c * pull ** 2 + 2.0 * c * pull * of_pull) / wide + c * pull ** 2 * of_wide / wide ** 2
            inner = (-1.0 if number else 1.0) * (1.0 + u[:, number] ** 2) ** -1.5
            with np.errstate(divide="ignore", invalid="ignore"):
                gradient.append(0.5 * (n * of_total / total + of_wide / wide) * inner)
        gradient = np.column_stack(gradient if self.p else gradient[1:])
        with np.errstate(divide="ignore", invalid="ignore"):
            value = 0.5 * (n * np.log(total / n) + np.log(wide))
        return np.where(total > 0, value, np.inf), np.where(total[:, None] > 0, gradient, 0.0)


# Starting points of the MA part: the likelihood may have several maxima, often one where that part cannot be inverted.
MA_STARTS = (0.1, 1.5, -1.5, 8.0)


def fit_first_order_many(series: list[np.ndarray], p: int) -> list[tuple]:
    """As :func:`fit_arma_exact` for several series, with one MA term and at most one AR term."""
    model, count = _FirstOrder(series, p), len(series)
    starts = np.repeat([[0.0] * p + [u] for u in MA_STARTS], count, axis=0)
    u, cost, converged = bfgs_many(model.cost, starts, gtol=1e-3)
    best = np.argmin(cost.reshape(-1, count), axis=0) * count + np.arange(count)
    out = []
    for x, i in zip(series, best):
        phi, theta = _to_r(u[i, :p]), -_to_r(u[i, p:])
        loglik, s2 = _arma_loglik(x, phi, theta)
        out.append((phi, theta, s2, loglik, bool(converged[i])))
    return out


def fit_arma_exact(x: np.ndarray, p: int, q: int):
    """Exact maximum-likelihood ARMA(p, q) fit without constant: ``(phi, theta, sigma2, loglik, converged)``.

    The likelihood may have several maxima, often one at the edge where the MA part cannot be inverted, so the search
    starts from a weak and from strong MA parts of either sign.
    """
    if max(p, q) == 1:
        return fit_first_order_many([x], p)[0]

    def parts(u):
        return pacf_to_ar(_to_r(u[:p])), -pacf_to_ar(_to_r(u[p:]))

    def cost(u):
        try:
            return -_arma_loglik(x, *parts(u))[0]
        except (np.linalg.LinAlgError, ZeroDivisionError):
            return np.inf

    starts = [np.append(np.zeros(p), [u] + [0.0] * (q - 1)) for u in MA_STARTS]
    u, _, converged = min((bfgs(cost, s, gtol=1e-3) for s in starts if np.isfinite(cost(s))), key=lambda found: found[1])
    phi, theta = parts(u)
    loglik, s2 = _arma_loglik(x, phi, theta)
    return phi, theta, s2, loglik, converged


def negloglik(x, phi, s2, theta=()):
    if len(theta):
        return -_arma_loglik(x, phi, theta, s2)[0]
    s, logdet = _sse_logdet(x, phi)
    return 0.5 * (len(x) * math.log(2 * math.pi * s2) + logdet + s / s2)


def standard_errors(x, phi, s2, theta=()):
    """Square roots of the diagonal of the inverse Hessian of the negative log-likelihood, numerical with MA terms."""
    if not len(theta):
        return ar_standard_errors([x], np.asarray(phi, float)[None], np.array([s2]))[0]
    point, p = np.concatenate([phi, theta, [s2]]), len(phi)
    k = len(point)
    steps = np.array([1e-4 * max(abs(t), 1e-2) for t in point])

    def f(t):
        return negloglik(x, t[:p], t[-1], t[p:-1])

    hess = np.zeros((k, k))
    f0 = f(point)
    for i in range(k):
        for j in range(i, k):
            ei = np.zeros(k)
            ej = np.zeros(k)
            ei[i] = steps[i]
            ej[j] = steps[j]
            if i == j:
                v = (f(point + ei) - 2 * f0 + f(point - ei)) / steps[i] ** 2
            else:
                v = (f(point + ei + ej) - f(point + ei - ej) - f(point - ei + ej) + f(point - ei - ej)) / (
                    4 * steps[i] * steps[j])
            hess[i, j] = hess[j, i] = v
    cov = np.linalg.inv(hess)
    return np.sqrt(np.clip(np.diag(cov), 0, None))


def integrated_ar(phi: np.ndarray, d: int) -> np.ndarray:
    """Coefficients of ``(1 - sum phi_i B^i) (1 - B)^d`` written as an AR polynomial."""
    poly = np.concatenate([[1.0], -np.asarray(phi, dtype=float)])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    return -poly[1:]


def psi_weights(phi: np.ndarray, d: int, h: int, theta=()) -> np.ndarray:
    """MA(infinity) weights psi_0..psi_{h-1} of the integrated process."""
    a = integrated_ar(phi, d)
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        psi[j] = sum(a[i - 1] * psi[j - i] for i in range(1, min(j, len(a)) + 1))
        if j <= len(theta):
            psi[j] += theta[j - 1]
    return psi


def forecast_path(tail: np.ndarray, phi: np.ndarray, d: int, h: int, carry=()) -> np.ndarray:
    """Conditional-mean forecasts of the next ``h`` values from the last ``p + d`` observations.

    ``carry`` is what past errors add to the first values through moving-average terms.
    """
    a = integrated_ar(phi, d)
    hist = list(np.asarray(tail, dtype=float))
    out = []
    for step in range(h):
        v = sum(a[i] * hist[-1 - i] for i in range(len(a))) + (carry[step] if step < len(carry) else 0.0)
        hist.append(v)
        out.append(v)
    return np.array(out)


# ---------------------------------------------------------------- Spark jobs

def fit_arima(panel: DataFrame, p: int = 5, d: int = 1, q: int = 0, keys=SERIES_KEYS,
              with_errors: bool = True) -> DataFrame:
    """One model row per series (its keys and ``MODEL_COLUMNS``); a series that cannot be fitted is ``failed``.

    ``panel`` must be gap-free within each series (see :func:`clean_for_arima`). Standard errors take about a quarter
    of the time and may be left out; they are null where the likelihood is flat.
    """
    def start(days: np.ndarray, y: np.ndarray) -> tuple[dict, np.ndarray]:
        """The row of a series without a fit, with an error if there can be none, and its changes."""
        row = dict(status="failed", p=p, d=d, q=q, n_obs=len(y), last_ds=as_dates(days[-1:])[0])
        if len(y) < MIN_ROWS or np.isnan(y).any():
            return {**row, "error": f"needs {MIN_ROWS} rows without gaps"}, y
        x = np.diff(y, n=d) if d else y
        if len(x) <= (2 * max(p, q) if q else p) + 1:
            return {**row, "error": "series too short for the order"}, x
        return row if np.any(x) else {**row, "error": "zero innovation variance"}, x

    def fit_mixed(x: np.ndarray, fitted: tuple | None = None) -> dict:
        try:
            phi, theta, s2, ll, converged = fitted or fit_arma_exact(x, p, q)
            carry = arma_errors(x, phi, theta)[2]
        except (ValueError, np.linalg.LinAlgError, FloatingPointError) as exc:
            return {"error": str(exc)}
        try:
            se = standard_errors(x, phi, s2, theta) if with_errors else None
        except np.linalg.LinAlgError:
            se = None
        return dict(phi=phi, theta=theta, s2=s2, ll=ll, converged=converged, carry=carry, se=se)

    def fit_pure(series: list[np.ndarray]) -> list[dict]:
        phi, s2, ll, converged = fit_ar_many(series, p)
        errors = ar_standard_errors(series, phi, s2) if with_errors else np.full((len(series), p + 1), np.nan)
        return [dict(phi=phi[i], theta=(), s2=s2[i], ll=ll[i], converged=bool(converged[i]), carry=(),
                     se=None if np.isnan(errors[i]).any() else errors[i]) for i in range(len(series))]

    def finish(row: dict, found: dict, y: np.ndarray, n: int) -> dict:
        if "error" in found or not found["s2"] > 0:
            return {**row, "error": found.get("error", "zero innovation variance")}
        k, ll, se = p + q + 1, float(found["ll"]), found["se"]
        return {**row, "status": "ok", "ar": list(found["phi"]), "ma": list(found["theta"]), "sigma2": float(found["s2"]), "loglik": ll,
                "aic": 2 * k - 2 * ll, "bic": k * math.log(n) - 2 * ll, "converged": found["converged"],
                "tail": list(y[len(y) - p - d:]), "carry": list(found["carry"]), "ar_se": None if se is None else list(se[:p]),
                "ma_se": None if se is None else list(se[p:-1]), "sigma2_se": None if se is None else float(se[-1])}

    def fit(days: list[np.ndarray], values: list[np.ndarray]) -> list[dict]:
        rows, changes = map(list, zip(*map(start, days, values)))
        able = [i for i, row in enumerate(rows) if "error" not in row]
        series = [changes[i] for i in able]
        if not series:
            return rows
        if not q:
            found = fit_pure(series)
        else:
            found = map(fit_mixed, series, fit_first_order_many(series, p) if max(p, q) == 1 else [None] * len(series))
        for i, one in zip(able, found):
            rows[i] = finish(rows[i], one, values[i], len(changes[i]))
        return rows

    return fit_many_series(panel, keys, fit, MODEL_COLUMNS)


def clean_for_arima(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Fill each series forward then backward and drop series without any value."""
    return fill_target(panel, "ffill", keys=keys).where(F.col("y").isNotNull())


def _path_udf():
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("array<struct<yhat:double,se:double>>")
    def path(ar: pd.Series, ma: pd.Series, d: pd.Series, tail: pd.Series, carry: pd.Series,
             sigma2: pd.Series, horizon: pd.Series) -> pd.Series:
        out = []
        for phi, theta, dd, t, c, s2, h in zip(ar, ma, d, tail, carry, sigma2, horizon):
            phi = np.asarray(phi, dtype=float)
            mean = forecast_path(np.asarray(t, dtype=float), phi, int(dd), h, c)
            se = np.sqrt(s2 * np.cumsum(psi_weights(phi, int(dd), h, theta) ** 2))
            out.append([{"yhat": float(m), "se": float(s)} for m, s in zip(mean, se)])
        return pd.Series(out)
    return path


def forecast_arima(models: DataFrame, horizon: int | Column = 7, level: float = 0.95, keys=SERIES_KEYS) -> DataFrame:
    """``(*keys, step, ds, yhat, yhat_lower, yhat_upper)`` from fitted model rows, dated after ``last_ds``.

    Each model row expands to ``horizon`` rows, a number or a column of ``models``; the bounds are
    ``yhat -/+ z * sqrt(sigma2 * sum(psi_j^2, j < step))`` with psi from the AR
    polynomial times the differencing.
    """
    if isinstance(horizon, int):
        if horizon < 1:
            raise ValueError("horizon must be at least 1")
        horizon = F.lit(horizon)
    z = NormalDist().inv_cdf(0.5 + level / 2.0)
    ok = models.where(F.col("status") == "ok")
    paths = ok.select(*keys, "last_ds", _path_udf()("ar", "ma", "d", "tail", "carry", "sigma2", horizon).alias("_path"))
    steps = paths.select(*keys, "last_ds", F.posexplode("_path").alias("_i", "_v"))
    return steps.select(
        *keys, (F.col("_i") + 1).alias("step"), F.date_add("last_ds", F.col("_i") + 1).alias("ds"),
        F.col("_v.yhat").alias("yhat"), (F.col("_v.yhat") - z * F.col("_v.se")).alias("yhat_lower"),
        (F.col("_v.yhat") + z * F.col("_v.se")).alias("yhat_upper"))


def arima_summary(models: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per fitted series and term (``ar.L1``.., ``ma.L1``.. and ``sigma2``) with estimate and standard error."""
    ok = models.where(F.col("status") == "ok")

    def lags(name):
        return F.transform(F.col(name), lambda value, i: F.struct(
            F.concat(F.lit(f"{name}.L"), (i + 1).cast("string")).alias("term"), value.alias("estimate"),
            F.get(F.col(f"{name}_se"), i).alias("std_error")))

    terms = F.concat(
        lags("ar"), lags("ma"),
        F.array(F.struct(F.lit("sigma2").alias("term"), F.col("sigma2").alias("estimate"),
                         F.col("sigma2_se").alias("std_error"))))
    return ok.select(*keys, F.explode(terms).alias("_t"), "n_obs", "loglik", "aic", "bic").select(
        *keys, "_t.term", "_t.estimate", "_t.std_error", "n_obs", "loglik", "aic", "bic")
