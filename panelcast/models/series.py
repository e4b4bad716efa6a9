"""Running a fit for every series, many series at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Series that are fitted together.
SERIES_AT_ONCE = 500


def fit_many_series(panel: DataFrame, keys, fit: Callable[[list[np.ndarray], list[np.ndarray]], list[dict]],
                    columns: str) -> DataFrame:
    """One row per series: its keys and what ``fit`` returns for it.

    ``fit`` gets the day numbers (since 1970) and the values of several series, each in date order with NaN for missing
    values, and returns a row for each. ``columns`` declares the returned values. With no keys, the whole panel is one
    series. A series has at most one row a day, so it stays small; the number of series carries the scale.
    """
    keys = list(keys)
    rows = panel.select(*keys, F.struct(F.unix_date("ds").alias("day"), F.col("y").cast("double").alias("y")).alias("_row"))
    series = rows.groupBy(*keys).agg(F.sort_array(F.collect_list("_row")).alias("_rows")).where(F.size("_rows") > 0).select(
        *keys, F.col("_rows.day").alias("_days"), F.col("_rows.y").alias("_values"))
    schema = StructType([rows.schema[k] for k in keys] + StructType.fromDDL(columns).fields)

    nothing = dict.fromkeys(schema.names[len(keys):])

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for low in range(0, len(part), SERIES_AT_ONCE):
                some = part.iloc[low:low + SERIES_AT_ONCE]
                found = fit([np.asarray(days) for days in some["_days"]], [np.asarray(y, dtype=float) for y in some["_values"]])
                out = pd.DataFrame([nothing | row for row in found], dtype=object)
                yield pd.concat([some[keys].reset_index(drop=True), out], axis=1)

    return series.mapInPandas(run, schema)


def fit_each_series(panel: DataFrame, keys, fit: Callable[[pd.DataFrame], dict], columns: str) -> DataFrame:
    """As :func:`fit_many_series` for a ``fit`` that takes the rows ``(ds, y)`` of one series."""
    def fit_all(days: list[np.ndarray], values: list[np.ndarray]) -> list[dict]:
        return [fit(pd.DataFrame({"ds": as_dates(d), "y": y})) for d, y in zip(days, values)]

    return fit_many_series(panel, keys, fit_all, columns)


def as_dates(days: np.ndarray) -> np.ndarray:
    """Day numbers since 1970 as dates."""
    return np.asarray(days).astype("datetime64[D]").astype(object)
