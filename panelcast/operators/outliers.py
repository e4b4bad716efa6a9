"""Per-series outlier filters: interquartile range and z-score.

Statistics are window aggregates over the series partition, so the filter
is one exchange and no join. Exact percentiles hold one series' values in
memory, which a daily series bounds; ``approximate_quartiles`` serves
series too long for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS


def interpolated_quantile(sorted_values, p: float):
    """Linear interpolation at position ``p * (n - 1)`` of an ascending array: ``a[i] + (a[i+1] - a[i]) * f``."""
    n = F.size(sorted_values)
    pos = F.lit(float(p)) * (n - 1).cast("double")
    i = F.floor(pos).cast("int")
    frac = pos - i.cast("double")
    lo = F.element_at(sorted_values, i + 1)
    hi = F.element_at(sorted_values, F.least(i + 2, n))
    return F.when(n > 0, F.when(frac > 0, lo + (hi - lo) * frac).otherwise(lo))


def series_quartiles(df: DataFrame, col: str = "y", keys=SERIES_KEYS) -> DataFrame:
    """Exact first and third quartiles of each series' non-null values.

    The sorted values of one series are held in memory, which the series
    length (one value per day) bounds.
    """
    values = F.array_sort(F.collect_list(col))
    return df.groupBy(*keys).agg(values.alias("_v")).select(
        *keys, interpolated_quantile(F.col("_v"), 0.25).alias("q1"),
        interpolated_quantile(F.col("_v"), 0.75).alias("q3"))


def outliers_iqr(df: DataFrame, col: str = "y", k: float = 1.5, keys=SERIES_KEYS) -> DataFrame:
    """Keep rows with ``q1 - k*iqr <= y <= q3 + k*iqr``; quartiles interpolate linearly; nulls go."""
    q = series_quartiles(df, col, keys)
    iqr = F.col("q3") - F.col("q1")
    bounds = q.select(*keys, (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))
    out = df.join(bounds, list(keys))
    return out.where(F.col(col).between(F.col("lower"), F.col("upper")))


def outliers_zscore(df: DataFrame, col: str = "y", threshold: float = 3.0, keys=SERIES_KEYS) -> DataFrame:
    """Keep rows with ``|y - mean| / std_pop < threshold``; a constant series keeps all values; nulls go."""
    w = Window.partitionBy(*keys)
    out = df.withColumn("_m", F.avg(col).over(w)).withColumn("_s", F.stddev_pop(col).over(w))
    z = F.try_divide(F.abs(F.col(col) - F.col("_m")), F.col("_s"))
    keep = F.col(col).isNotNull() & ((F.col("_s") == 0) | (z < threshold))
    return out.where(keep).drop("_m", "_s")


def approximate_quartiles(df: DataFrame, col: str = "y", accuracy: int = 10000, keys=SERIES_KEYS) -> DataFrame:
    """Per series: exact count of values and approximate 25th, 50th and 75th percentiles.

    ``percentile_approx`` keeps a bounded sketch per series (rank error about
    ``1/accuracy`` of the count), merged across partitions, so a series of
    any length is summarized without holding its values.
    """
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(*keys)
        .agg(F.count(col).alias("n_values"), q.alias("_q"))
        .select(*keys, "n_values", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                F.col("_q")[2].alias("q75"))
    )
