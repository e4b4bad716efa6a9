"""Jobs that keep results between runs: forecasts, champions, summaries by month, schemas, and features from a stream."""

import datetime as dt

import numpy as np
import pytest

from panelcast.models import arima
from panelcast.operators.outliers import approximate_quartiles
from panelcast.plans import jobs, queries
from panelcast.sources import csv_schema
from panelcast.store import quantiles

PANEL = "store_id long, product_id long, ds date, y double"
START = dt.date(2024, 1, 1)
SMALL_TREES = {"n_estimators": 5, "max_depth": 3}


def walk(store, product, n, seed, start=START):
    y = 50 + np.cumsum(np.random.default_rng(seed).normal(size=n))
    return [(store, product, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)]


def test_levels_add_up_with_the_least_weighted_change(spark):
    rows = walk(1, 1, 80, 1) + walk(1, 2, 80, 2) + walk(2, 1, 70, 3) + walk(3, 1, 20, 4) + [(4, 1, START, 1.0)]
    rows += [(5, 1, START + dt.timedelta(days=i), 3.0) for i in range(80)]
    found = jobs.reconciled_forecasts(spark.createDataFrame(rows, PANEL)).toPandas()
    assert set(map(tuple, found[["level", "store_id", "product_id"]].drop_duplicates().to_numpy())) == {
        ("series", 1, 1), ("series", 1, 2), ("series", 2, 1), ("store", 1, 0), ("store", 2, 0), ("total", 0, 0)}
    assert set(found["ds"]) == {START + dt.timedelta(days=80 + i) for i in range(7)}
    sums = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [1, 1, 0], [0, 0, 1], [1, 1, 1]], float)
    for _, day in found.sort_values(["level", "store_id", "product_id"]).groupby("ds"):
        weight = day["sigma2"].to_numpy() ** -0.5
        best = np.linalg.lstsq(sums * weight[:, None], day["base"].to_numpy() * weight, rcond=None)[0]
        assert np.allclose(day["yhat"], sums @ best)


def test_quartiles_from_months_that_are_corrected_one_by_one(spark, tmp_path):
    root, rows = str(tmp_path), [r for s in (1, 2) for p in (1, 2, 3) for r in walk(s, p, 90, 10 * s + p)]
    quantiles.summarize_months(spark.createDataFrame(rows, PANEL), root)
    changed = [r[:3] + (r[3] + 30 if r[2].month == 2 else r[3],) for r in rows]
    quantiles.summarize_months(spark.createDataFrame([r for r in changed if r[2].month == 2], PANEL), root)
    found = quantiles.quartiles_by_level(spark, root).collect()
    assert {(r["level"], r["id"]) for r in found} == {("total", 0), ("store", 1), ("store", 2), ("product", 1), ("product", 2), ("product", 3)}
    place = {"store": 0, "product": 1}
    for r in found:
        values = sorted(row[3] for row in changed if r["level"] == "total" or row[place[r["level"]]] == r["id"])
        assert r["n_values"] == len(values)
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert abs(values.index(q) + 1 - p * len(values)) <= 0.01 * len(values) + 1


def test_approximate_quartiles_of_each_series(spark):
    found = approximate_quartiles(spark.createDataFrame(walk(1, 1, 101, 5) + [(2, 1, START, None)], PANEL)).collect()
    values = sorted(r[3] for r in walk(1, 1, 101, 5))
    assert [tuple(r)[2:] for r in found] == [(101, values[25], values[50], values[75])]


def test_forecast_job_writes_all_its_tables(spark, tmp_path):
    panel = spark.createDataFrame(walk(1, 1, 50, 1) + [(2, 1, START, 1.0), (2, 1, START + dt.timedelta(days=2), None)], PANEL)
    forecasts = jobs.run_forecast_job(panel, str(tmp_path)).toPandas()
    assert len(forecasts) == 7 and forecasts["yhat"].notna().all() and set(forecasts["store_id"]) == {1}
    features = spark.read.parquet(f"{tmp_path}/features")
    assert features.count() == 52 and features.where("y IS NULL").count() == 0 and "week_of_year" in features.columns
    summary = {r["store_id"]: r for r in spark.read.parquet(f"{tmp_path}/summary").collect()}
    assert summary[1]["forecast_total"] == pytest.approx(forecasts["yhat"].sum()) and summary[1]["horizon"] == 7
    assert summary[2]["forecast_total"] is None
    assert {r["store_id"]: r["status"] for r in spark.read.parquet(f"{tmp_path}/models").collect()} == {1: "ok", 2: "failed"}


def test_standard_errors_are_those_of_the_full_density():
    x = np.random.default_rng(8).normal(size=150)
    x[1:] += 0.5 * x[:-1]
    phi, s2, _, _ = arima.fit_ar_exact(x, 1)

    def cost(point):
        gamma = arima.ar_autocovariance(point[:1], len(x)) * point[1]
        covariance = gamma[np.abs(np.subtract.outer(np.arange(len(x)), np.arange(len(x))))]
        return 0.5 * (np.linalg.slogdet(covariance)[1] + x @ np.linalg.solve(covariance, x))

    best, step = np.array([phi[0], s2]), 1e-3 * np.eye(2)
    curve = [[(cost(best + a + b) - cost(best + a - b) - cost(best - a + b) + cost(best - a - b)) / 4e-6 for b in step] for a in step]
    assert arima.standard_errors(x, phi, s2) == pytest.approx(np.sqrt(np.diag(np.linalg.inv(curve))), rel=1e-3)


def test_types_of_many_csv_files(spark, tmp_path):
    # Made-up files with the faults that stores' files have.
    files = {
        "a.csv": b"\xef\xbb\xbfDate,Sales,Store\r\n2024-01-01,1,7\r\n2024-02-30,n/a,9223372036854775807\r\n",
        "b.csv": b'Sales,Note,Date\n2.5,"two\nlines, one field",2024-01-01\nNaN,,2024-01-02\n',
        "c.csv": b"Store,Sales,Sales,Note\n9223372036854775808,closed,3\n 5,4,4,\n\n,,,,beyond\n", "d.csv": b"", "e.csv": b"Note,Sales\n"}
    table = spark.createDataFrame(list(files.items()), "file_name string, content binary")
    types = csv_schema.infer_types(table.repartition(3)).cache()
    assert {tuple(r) for r in types.collect()} == {
        ("a.csv", "Date", 2, "STRING", "STRING", True), ("a.csv", "Sales", 1, "BIGINT", "STRING", False),
        ("a.csv", "Store", 2, "BIGINT", "STRING", False), ("b.csv", "Sales", 1, "DOUBLE", "STRING", False),
        ("b.csv", "Note", 1, "STRING", "STRING", False), ("b.csv", "Date", 2, "DATE", "STRING", False),
        ("c.csv", "Store", 2, "STRING", "STRING", True), ("c.csv", "Sales", 4, "STRING", "STRING", True),
        ("c.csv", "Note", 0, None, "STRING", False), ("e.csv", "Note", 0, None, "STRING", False), ("e.csv", "Sales", 0, None, "STRING", False)}
    numbers = csv_schema.infer_types(table.where("file_name = 'b.csv'"))
    csv_schema.save_schema(numbers, str(tmp_path))
    assert csv_schema.load_schema(spark, str(tmp_path), ["Sales", "Date"]).simpleString() == "struct<Sales:double,Date:date>"
