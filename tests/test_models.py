"""Model checks against brute force and planted structure, on small series built here."""

import datetime as dt
import math

import numpy as np
import pytest

from panelcast.models import  arima


def _ar_series(phi, n, sigma, seed):
    rng = np.random.RandomState(seed)
    p = len(phi)
    x = np.zeros(n + 200)
    e = rng.normal(0, sigma, n + 200)
    for t in range(p, n + 200):
        x[t] = np.dot(phi, x[t - p:t][::-1]) + e[t]
    return x[200:]


def _brute_loglik(x, phi, s2):
    """Multivariate normal log-density of the whole series with its full covariance matrix."""
    n = len(x)
    g = arima.ar_autocovariance(np.asarray(phi), n) * s2
    cov = np.array([[g[abs(i - j)] for j in range(n)] for i in range(n)])
    sign, logdet = np.linalg.slogdet(cov)
    return -0.5 * (n * math.log(2 * math.pi) + logdet + x @ np.linalg.solve(cov, x))


def test_exact_likelihood_equals_full_covariance_density():
    x = _ar_series([0.5, -0.3], 120, 1.5, 1)
    phi, s2, ll, _ = arima.fit_ar_exact(x, 2)
    assert ll == pytest.approx(_brute_loglik(x, phi, s2), rel=1e-9)


def test_fit_is_a_maximum_and_recovers_planted_coefficients():
    phi_true = [0.5, -0.2, 0.1, 0.05, -0.1]
    x = _ar_series(phi_true, 800, 2.0, 3)
    phi, s2, ll, _ = arima.fit_ar_exact(x, 5)
    assert np.max(np.abs(phi - phi_true)) < 0.1
    assert s2 == pytest.approx(4.0, rel=0.15)
    rng = np.random.RandomState(0)
    for _ in range(20):
        other = phi + rng.normal(0, 0.01, 5)
        assert -arima.negloglik(x, other, s2) <= ll + 1e-9


def test_random_walk_forecast_is_flat_and_widens_with_sqrt_h():
    tail = np.array([10.0])
    path = arima.forecast_path(tail, np.zeros(0), 1, 5)
    assert np.allclose(path, 10.0)
    psi = arima.psi_weights(np.zeros(0), 1, 5)
    width = np.sqrt(np.cumsum(psi ** 2))
    assert np.allclose(width, np.sqrt(np.arange(1, 6)))


def test_psi_weights_include_differencing():
    phi = np.array([0.5])
    psi = arima.psi_weights(phi, 1, 4)
    # (1 - 0.5B)(1 - B) = 1 - 1.5B + 0.5B^2, so psi = 1, 1.5, 1.75, 1.875
    assert np.allclose(psi, [1.0, 1.5, 1.75, 1.875])


def test_series_of_any_length_are_fitted_together_as_if_alone():
    series = [_ar_series(phi, n, s, seed) for seed, (phi, n, s) in enumerate([
        ([0.5, -0.3], 9, 1.0), ([0.9, -0.2], 40, 1e4), ([-0.6, 0.1], 90, 1e-3)])]
    phi, s2, loglik, converged = arima.fit_ar_many(series, 2)
    assert converged.all()
    for i, x in enumerate(series):
        assert loglik[i] == pytest.approx(_brute_loglik(x, phi[i], s2[i]), rel=1e-9)
        alone = arima.fit_ar_exact(x, 2)
        assert phi[i] == pytest.approx(alone[0], abs=1e-6)
        for other in phi[i] + np.random.RandomState(i).normal(0, 0.01, (10, 2)):
            assert _brute_loglik(x, other, s2[i]) <= loglik[i] + 1e-9
