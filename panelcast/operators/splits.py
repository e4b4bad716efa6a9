"""Chronological selections within each series: last rows, ratio splits and holdouts.

Row positions come from ``row_number`` and series sizes from ``count`` over
the same partition, so a split is one window pass with no self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS


def last_rows(df: DataFrame, n: int = 30, keys=SERIES_KEYS, order=("ds",)) -> DataFrame:
    """The ``n`` most recent rows of each series; ``position`` 1 is the latest."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def split_by_ratio(df: DataFrame, train_ratio: float = 0.8, keys=SERIES_KEYS, order=("ds",)) -> DataFrame:
    """``split`` is 'train' for the first ``floor(n * ratio)`` rows of each series, else 'test'.

    The product is taken in double precision (90 rows at 0.7 give 62).
    """
    if not 0.0 <= train_ratio <= 1.0:
        raise ValueError("train_ratio must lie between 0 and 1")
    w = Window.partitionBy(*keys).orderBy(*order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n.cast("double") * F.lit(float(train_ratio)))
    return df.withColumn("split", F.when(F.row_number().over(w) <= cut, "train").otherwise("test"))


def split_last_n(df: DataFrame, test_rows: int = 30, keys=SERIES_KEYS, order=("ds",)) -> DataFrame:
    """``split`` is 'test' for the last ``test_rows`` rows of each series, 'train' before them."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("split", F.when(F.row_number().over(w) <= test_rows, "test").otherwise("train"))

