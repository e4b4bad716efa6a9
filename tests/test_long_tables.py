"""Rolling statistics of long tables: the right values, without a frame that is read again for every row."""

import datetime as dt

import numpy as np
import pandas as pd

from panelcast.operators.windows import full_feature_set


def test_rolling_statistics_read_each_row_once(spark):
    values = [None if i == 40 else float((i * 37) % 101) for i in range(90)]
    start = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(1, 1, start + dt.timedelta(i), y) for i, y in enumerate(values)],
                                 "store_id BIGINT, product_id BIGINT, ds DATE, y DOUBLE")
    table = full_feature_set(rows)
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert not [n for n in (7, 14, 30) if f"RowFrame, -{n - 1}, currentrow" in plan]
    found, y = table.orderBy("ds").toPandas(), pd.Series(values, dtype=float)
    for n in (7, 14, 30):
        for stat in ("mean", "std", "min", "max"):
            expected = getattr(y.rolling(n), stat)()
            np.testing.assert_allclose(found[f"y_rolling_{stat}_{n}"].astype(float), expected, rtol=1e-12)
