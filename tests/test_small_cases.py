"""Known answers on small hand-made series, including nulls, repeats and a constant series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import evaluate, fill, outliers, profile, scenario, splits, windows

VALUES = [None, 10, 20, None, 40, 30, 50]


def _panel(spark, values, key=1):
    rows = [(key, 1, dt.date(2024, 1, 1) + dt.timedelta(days=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "store_id long, product_id long, ds date, y double")


def _col(df, name):
    return [r[name] for r in df.orderBy("ds").collect()]


def _approx(xs):
    return [None if x is None else pytest.approx(x, abs=1e-4) for x in xs]


def test_fills(spark):
    p = _panel(spark, VALUES)
    assert _col(fill.fill_forward(p), "y") == [None, 10, 20, 20, 40, 30, 50]
    assert _col(fill.fill_backward(p), "y") == [10, 10, 20, 40, 40, 30, 50]
    assert _col(fill.fill_target(p), "y") == [10, 10, 20, 20, 40, 30, 50]


def test_windows(spark):
    p = _panel(spark, VALUES)
    assert _col(p.withColumn("m", windows.sma_column("y", 3)), "m") == [None] * 6 + [pytest.approx(40.0)]
    assert _col(p.withColumns(windows.expanding_columns()), "y_expanding_mean") == _approx(
        [None, 10, 15, 15, 23.3333, 25, 30])
    assert _col(p.withColumn("w", windows.wma_column()), "w") == [None] * 6 + [pytest.approx(42.0)]
    assert _col(windows.with_ema(p, "y", 3.0), "ema") == _approx(
        [None, 10, 16.6667, 16.6667, 33.6364, 31.4815, 41.5254])


def test_ema_after_a_long_gap_keeps_the_last_average(spark):
    values = [5.0, 7.0] + [None] * 400 + [9.0]
    out = _col(windows.with_ema(_panel(spark, values), "y", 7.0), "ema")
    assert out[300] == pytest.approx((7 + 0.75 * 5) / 1.75)
    assert out[-1] == pytest.approx(9.0, abs=1e-9)


def test_iqr_bounds_and_quartiles(spark):
    p = _panel(spark, [1, 2, 3, 4, 100])
    kept = outliers.outliers_iqr(p).orderBy("ds").collect()
    assert [r["y"] for r in kept] == [1, 2, 3, 4]
    assert kept[0]["lower"] == pytest.approx(-1) and kept[0]["upper"] == pytest.approx(7)
    q = outliers.series_quartiles(_panel(spark, [1, 2, 4, 8])).collect()[0]
    assert (q["q1"], q["q3"]) == (pytest.approx(1.75), pytest.approx(5.0))


def test_zscore_keeps_constant_series(spark):
    p = _panel(spark, [3, 3, 3, None])
    assert outliers.outliers_zscore(p).count() == 3


def test_ratio_split_uses_double_product(spark):
    p = _panel(spark, list(range(90)))
    assert splits.split_by_ratio(p, 0.7).where(F.col("split") == "train").count() == 62


def test_metrics_example(spark):
    pairs = spark.createDataFrame([("m", 1, 1, dt.date(2024, 1, i + 1), a, b)
                                   for i, (a, b) in enumerate([(0.0, 1.0), (10.0, 8.0), (20.0, 23.0)])],
                                  "model string, store_id long, product_id long, ds date, y_true double, y_pred double")
    r = evaluate.forecast_metrics(pairs).collect()[0]
    assert (r["mae"], r["rmse"], r["mape"], r["r2"]) == (2.0, 2.1602, "17.50%", 0.93)
    e = evaluate.mape_epsilon(pairs).collect()[0]
    assert e["mape"] == pytest.approx(3.3333e11, rel=1e-4)


def test_what_if_example(spark):
    fc = spark.createDataFrame([("m", 1, 1, dt.date(2024, 1, 1), 100.0, 90.0, 110.0)],
                               "model string, store_id long, product_id long, ds date, forecast double, "
                               "lower_ci double, upper_ci double")
    sc = spark.createDataFrame([(1, "promo", 10.0, -20.0), (2, "too big", 60.0, 0.0)],
                               "scenario_id long, scenario string, uplift_pct double, trend_pct double")
    out = scenario.scenario_forecasts(fc, sc).collect()
    assert len(out) == 1 and out[0]["yhat"] == 88.0
    assert scenario.scenario_impact(scenario.scenario_forecasts(fc, sc)).collect()[0]["impact_pct"] == pytest.approx(-12)


def test_quartiles_of_whole_columns(spark):
    draw = np.random.default_rng(3)
    columns = {"hot": draw.choice([1.0, 1.0, 1.0, 2.5], 999), "wide": draw.normal(size=1000), "one": np.array([4.0]),
               "four": np.array([8.0, 1.0, 4.0, 2.0])}
    rows = [(name, float(v)) for name, values in columns.items() for v in values]
    found = profile.exact_quartiles(spark.createDataFrame(rows, "column string, v double")).collect()
    assert {r["column"]: _approx(r[1:]) for r in found} == {
        name: list(np.percentile(values, [25, 50, 75])) for name, values in columns.items()}


def test_describe_columns_without_values(spark):
    df = spark.createDataFrame([(None, float("nan"), "x")] * 2, "a int, b double, c string")
    assert {tuple(r) for r in profile.describe_table(df).collect()} == {(c, 0, *[None] * 7) for c in "ab"}
