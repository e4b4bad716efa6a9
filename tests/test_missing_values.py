"""Models that take missing days and missing features as they are, and growth towards a capacity."""

import datetime as dt
import math

import numpy as np
import pytest

from panelcast.models import arima
from panelcast.operators.tables import as_series, choose_features, require_columns
from panelcast.plans import jobs

PANEL = "store_id long, product_id long, ds date, y double"
START = dt.date(2024, 1, 1)
SMALL_TREES = {"n_estimators": 10, "max_depth": 4, "colsample_bytree": 1.0, "subsample": 1.0}


def rows_of(store, values):
    """Rows of one series; NaN leaves the day out."""
    return [(store, 1, START + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values) if v is None or v == v]


def planted(n, seed=0, phi=(-0.5, -0.3, 0.1, 0.05, -0.1)):
    draw, x = np.random.default_rng(seed), np.zeros(n + 100)
    for t in range(5, len(x)):
        x[t] = np.dot(phi, x[t - 5:t][::-1]) + draw.normal()
    return 100 + np.cumsum(x[100:])


def density_of_known(y, phi, sigma2):
    """Normal log-density of the changes between known values, with their full covariance matrix."""
    known = np.flatnonzero(~np.isnan(y))
    gamma = arima.ar_autocovariance(np.asarray(phi), len(y) - 1) * sigma2
    days = gamma[np.abs(np.subtract.outer(np.arange(len(y) - 1), np.arange(len(y) - 1)))]
    spans = np.array([[a <= day < b for day in range(len(y) - 1)] for a, b in zip(known, known[1:])], float)
    covariance, change = spans @ days @ spans.T, np.diff(y[known])
    return -0.5 * (len(change) * math.log(2 * math.pi) + np.linalg.slogdet(covariance)[1] + change @ np.linalg.solve(covariance, change))


def test_drivers_of_a_table_with_any_columns(spark):
    draw = np.random.default_rng(3)
    rows = [(START + dt.timedelta(days=i), int(v), None if i % 6 == 0 else 1.5, "text", float(3 * v + 50 * (i % 6 == 0)))
            for i, v in enumerate(draw.integers(0, 40, 300))]
    table = spark.createDataFrame(rows, "Day date, Visitors int, Open double, Note string, Revenue double")
    found = jobs.value_drivers(table, "Day", "Revenue", gbt_params=SMALL_TREES).toPandas().set_index("feature")
    assert set(found.index) == {"Visitors", "Open"} and found["importance"].sum() == pytest.approx(1.0)
    assert (found["n_train"] == 240).all() and (found["n_test"] == 60).all() and (found["r2"] > 0.8).all()
    with pytest.raises(KeyError, match="Turnover"):
        jobs.value_drivers(table, "Day", "Turnover")


def test_any_table_as_series(spark):
    rows = [("2024-01-02", float("nan"), "a", 1), ("2024-1-1", 4.0, "b", 1), ("soon", 5.0, "c", 1), ("2024-01-03", 6.0, "d", 2)]
    table = spark.createDataFrame(rows, "When string, Amount double, Note string, Shop int")
    found = sorted(map(tuple, as_series(table, "When", "Amount", ("Shop",)).collect()))
    assert found == [(dt.date(2024, 1, 1), 4.0, "b", 1), (dt.date(2024, 1, 2), 4.0, "a", 1), (dt.date(2024, 1, 3), 6.0, "d", 2)]
    assert as_series(table, "When", "Amount", fill=None).where("y IS NULL").count() == 1
    assert choose_features(table, "Amount", "When") == ["Shop"] and choose_features(table, "Amount", "When", ["Shop"]) == []
    with pytest.raises(KeyError, match="'Date', 'Sales'"):
        require_columns(table, "Date", "Sales", "Note")
