"""Models and jobs on planted series: accuracy, missing history, leakage, saving, and keys other than store and product."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from panelcast.models import  arima
from panelcast.plans import jobs

SMALL_TREES = {"n_estimators": 8, "max_depth": 4}
WHEN = dt.datetime(2025, 1, 1)
START = dt.date(2024, 1, 1)


def sample_year():
    """A year of daily sales with growth, a yearly and a weekly wave, noise, and three gaps filled forward."""
    draw, i = np.random.RandomState(42), np.arange(365)
    y = np.linspace(100, 150, 365) + 20 * np.sin(2 * np.pi * i / 365) + 15 * np.sin(2 * np.pi * i / 7)
    y = np.round(np.maximum(y + draw.normal(0, 8, 365), 10), 2)
    y[[50, 150, 250]] = np.nan
    return pd.Series(y).ffill().to_numpy()


def rows_of(store, product, values, start=START):
    return [(store, product, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]


@pytest.fixture(scope="module")
def panel(spark):
    """Regular series of different sizes, one of 20 rows, and one without any value."""
    draw, i = np.random.default_rng(1), np.arange(240)
    rows = [r for s in range(1, 7) for r in rows_of(
        s, 1, 10.0**(s % 3) * (20 + 5 * np.sin(2 * np.pi * i / 7) + draw.normal(0, 0.5, 240)))]
    rows += rows_of(8, 1, [5.0 + i % 3 for i in range(20)]) + rows_of(9, 1, [None] * 50)
    return spark.createDataFrame(rows, "store_id long, product_id long, ds date, y double").repartition(4).cache()


@pytest.mark.parametrize("phi,theta", [([0.5], [-0.3]), ([0.5, -0.2], [0.4]), ([0.3], [0.4, 0.2, 0.1]), ([], [1.0])])
def test_moving_average_likelihood_equals_the_full_covariance_density(phi, theta):
    x = np.random.default_rng(3).normal(0, 1, 50)
    ma, psi = np.append(1.0, theta), np.zeros(2_000)
    for j in range(len(psi)):
        psi[j] = (ma[j] if j < len(ma) else 0) + sum(f * psi[j - 1 - i] for i, f in enumerate(phi) if j > i)
    gamma = np.array([psi[:len(psi) - k] @ psi[k:] for k in range(50)]) * 1.7
    covariance = gamma[np.abs(np.subtract.outer(np.arange(50), np.arange(50)))]
    density = -0.5 * (50 * math.log(2 * math.pi) + np.linalg.slogdet(covariance)[1] + x @ np.linalg.solve(covariance, x))
    assert -arima.negloglik(x, np.array(phi), 1.7, np.array(theta)) == pytest.approx(density, rel=1e-9)


def test_planted_moving_average_model_by_level(spark):
    draw, n = np.random.default_rng(5), 900
    e, w = draw.normal(0, 2, n), np.zeros(n)
    for t in range(1, n):
        w[t] = 0.6 * w[t - 1] + e[t] - 0.3 * e[t - 1]
    rows = rows_of(1, 7, 500 + np.cumsum(w)) + rows_of(2, 7, [3.0] * n) + rows_of(3, 8, [None] * 5)
    found = jobs.forecast_by_level(spark.createDataFrame(rows, "store_id long, product_id long, ds date, y double")).toPandas()
    assert set(zip(found["level"], found["id"])) == {("total", 0), ("store", 1), ("product", 7)}
    assert (found.groupby(["level", "id"]).size() == 30).all()
    one = found[found["level"] == "store"].iloc[0]
    assert one["ar"] == pytest.approx(0.6, abs=0.15) and one["ma"] == pytest.approx(-0.3, abs=0.15)
    assert (found["yhat_lower"] < found["yhat"]).all() and (found["yhat"] < found["yhat_upper"]).all()


def test_ten_rows_are_enough_for_five_lags(spark):
    values = [3.0, 5.0, 4.0, 7.0, 6.0, 9.0, 5.0, 8.0, 7.0, 6.0]
    rows = rows_of(1, 1, values) + rows_of(2, 1, values[:9]) + rows_of(3, 1, [4.0] * 12)
    fitted = arima.fit_arima(spark.createDataFrame(rows, "store_id long, product_id long, ds date, y double"))
    assert {r["store_id"]: r["status"] for r in fitted.collect()} == {1: "ok", 2: "failed", 3: "failed"}


def test_comparisons_score_all_models_on_the_same_rows(panel):
    board = jobs.holdout_comparison(panel, 10, gbt_params=SMALL_TREES).toPandas()
    assert (board.groupby("store_id")["n_pairs"].nunique() == 1).all()
    assert set(board[board["store_id"] == 1]["model"]) == {"arima", "gbt", "additive"}
    assert 9 not in set(board["store_id"])
    ratio = jobs.ratio_comparison(panel, 0.8, 10, gbt_params=SMALL_TREES).toPandas()
    assert set(ratio["model"]) == {"gbt", "additive"} and (ratio.groupby("store_id")["n_pairs"].nunique() == 1).all()


def test_every_test_row_is_scored(spark):
    values = [20 + 5 * math.sin(2 * math.pi * i / 7) + i % 3 for i in range(200)]
    rows = [r for i, r in enumerate(rows_of(1, 1, values)) if i < 150 or i % 2] + rows_of(2, 1, values)
    panel = spark.createDataFrame(rows, "store_id long, product_id long, ds date, y double")
    found = jobs.ratio_comparison(panel, gbt_params={"n_estimators": 2, "max_depth": 2}).toPandas()
    assert set(zip(found["store_id"], found["n_pairs"])) == {(1, 35), (2, 40)} and len(found) == 4
    held = jobs.holdout_comparison(panel, 20, models=("arima", "additive")).toPandas()
    assert len(held) == 4 and (held["n_pairs"] == 20).all()


def test_champions_are_refitted_and_forecast(spark, panel, tmp_path):
    names = {1: "arima", 2: "gbt", 3: "additive", 8: "sma_7", 9: "arima"}
    champions = spark.createDataFrame([(s, 1, m, 1.0, 2.0) for s, m in names.items()],
                                      "store_id long, product_id long, model string, mae double, rmse double")
    for _ in range(2):
        found = jobs.forecast_champions(panel, champions, str(tmp_path), WHEN, 5).toPandas()
    assert len(found) == 25 and found.groupby("store_id")["model"].first().to_dict() == names
    assert found[found["store_id"] == 9]["yhat"].isna().all() and found[found["store_id"] != 9]["yhat"].notna().all()


def test_mixed_models_of_several_series_are_fitted_together_as_if_alone():
    draw = np.random.default_rng(4)
    series = []
    for n, ar, ma in ((12, 0.3, 0.2), (80, 0.6, -0.4), (150, -0.5, 0.7)):
        e = draw.normal(size=n + 1)
        x = e[1:] + ma * e[:-1]
        for t in range(1, n):
            x[t] += ar * x[t - 1]
        series.append(x)
    for x, (phi, theta, s2, loglik, _) in zip(series, arima.fit_first_order_many(series, 1)):
        assert loglik == pytest.approx(arima.fit_arma_exact(x, 1, 1)[3], abs=1e-6)
        assert -arima.negloglik(x, phi, s2, theta) == pytest.approx(loglik, abs=1e-9)
        for a, b in draw.normal(0, 0.02, (10, 2)):
            if abs(phi[0] + a) < 1:
                assert -arima.negloglik(x, phi + a, s2, np.clip(theta + b, -1, 1)) <= loglik + 1e-4
