"""Filling missing values within each series.

Forward and backward fills are running ``last(..., ignorenulls)`` windows;
the backward fill runs the same frame over the reversed order, because an
unbounded-following frame is re-evaluated per row. Mean and median fills
compute one statistic per series over its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS

FILL_METHODS = ("ffill", "bfill", "zero", "mean")


def _ordered(keys, order, descending=False):
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    return Window.partitionBy(*keys).orderBy(*cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_filled(col: str, keys=SERIES_KEYS, order=("ds",)):
    """Expression: the last non-null value of ``col`` up to this row in series order."""
    return F.last(col, ignorenulls=True).over(_ordered(list(keys), list(order)))


def backward_filled(col: str, keys=SERIES_KEYS, order=("ds",)):
    """Expression: the first non-null value of ``col`` from this row on in series order."""
    return F.last(col, ignorenulls=True).over(_ordered(list(keys), list(order), descending=True))


def fill_forward(df: DataFrame, cols=("y",), keys=SERIES_KEYS, order=("ds",)) -> DataFrame:
    """Carry the last earlier value forward; leading nulls stay."""
    return df.withColumns({c: forward_filled(c, keys, order) for c in cols})


def fill_backward(df: DataFrame, cols=("y",), keys=SERIES_KEYS, order=("ds",)) -> DataFrame:
    """Carry the next later value backward; trailing nulls stay."""
    return df.withColumns({c: backward_filled(c, keys, order) for c in cols})


def fill_target(df: DataFrame, method: str = "ffill", col: str = "y", keys=SERIES_KEYS,
                order=("ds",)) -> DataFrame:
    """Fill the target so a series with any value has no gaps.

    ``ffill``: forward, then backward for the leading gap. ``bfill``: backward,
    then forward. ``zero``: nulls become 0. ``mean``: the series mean.
    """
    if method not in FILL_METHODS:
        raise ValueError(f"unknown fill method {method!r}; expected one of {FILL_METHODS}")
    if method == "ffill":
        value = F.coalesce(forward_filled(col, keys, order), backward_filled(col, keys, order))
    elif method == "bfill":
        value = F.coalesce(backward_filled(col, keys, order), forward_filled(col, keys, order))
    elif method == "zero":
        value = F.coalesce(F.col(col), F.lit(0.0))
    else:
        return fill_mean(df, (col,), keys)
    return df.withColumn(col, value)


def fill_mean(df: DataFrame, cols=("y",), keys=SERIES_KEYS) -> DataFrame:
    """Fill nulls with the mean of the series' non-null values (null if it has none)."""
    w = Window.partitionBy(*keys)
    return df.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(w)) for c in cols})


def fill_median(df: DataFrame, cols=("y",), keys=SERIES_KEYS) -> DataFrame:
    """Fill nulls with the exact median of the series' non-null values.

    ``median`` is exact and holds one series' values in memory, which is
    bounded by the series length (one value per day).
    """
    w = Window.partitionBy(*keys)
    return df.withColumns({c: F.coalesce(F.col(c), F.median(c).over(w)) for c in cols})
