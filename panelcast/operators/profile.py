"""Profiles and summaries of tables, series and forecasts.

Nearly everything here is one aggregate (plus, for filled summaries, one window on
the same partitioning). Column-wise profiles are computed in a single pass
and turned into one row per column with ``stack``; exact quartiles of whole
columns take a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, DoubleType, FloatType

from panelcast import SERIES_KEYS
from panelcast.functions.dates import CALENDAR_COLUMNS, calendar_columns, month_short_name, weekday_name
from panelcast.functions.numeric import nan_to_null
from panelcast.operators.fill import fill_target
from panelcast.session import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)


def _missing(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _stack(names, fields):
    """``stack`` expression turning per-column aggregates ``{field}__{i}`` into rows."""
    parts = []
    for i, name in enumerate(names):
        parts.append(f"'{name}'")
        parts.extend(f"`{f}__{i}`" for f in fields)
    return f"stack({len(names)}, {', '.join(parts)}) as (`column`, {', '.join(f'`{f}`' for f in fields)})"


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type name, row count and null count (NaN counts as null)."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"n_nulls__{i}") for i, c in enumerate(names)]
    counted = df.agg(*aggs)
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position INT, column STRING, type STRING",
    )
    long = counted.selectExpr("n_rows", _stack(names, ["n_nulls"]))
    return meta.join(long, "column").select("position", "column", "type", "n_rows", "n_nulls")


def exact_quartiles(values: DataFrame) -> DataFrame:
    """``column``, ``q25``, ``q50`` and ``q75`` of all ``v`` of each ``column``, interpolated linearly.

    Values are counted and sorted into ranges. Running totals of the ranges tell which of them hold the wanted
    positions, and only those ranges are looked at value by value, so no task sees a whole column.
    """
    counted = cut_lineage(values.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
                          .repartitionByRange("column", "v").withColumn("range", F.spark_partition_id()))
    upto = F.sum("n").over(Window.partitionBy("column").orderBy("range"))
    ranges = counted.groupBy("column", "range").agg(F.sum("n").alias("n")).select(
        "column", "range", (upto - F.col("n")).alias("ahead"), upto.alias("upto"),
        F.sum("n").over(Window.partitionBy("column")).alias("total"))
    at = [F.lit(p) * (F.col("total") - 1) for p in QUARTILES]
    wanted = [end(position).cast("bigint") for position in at for end in (F.floor, F.ceil)]
    held = ranges.withColumn("wanted", F.array_distinct(F.array(*wanted))).where(
        F.exists("wanted", lambda i: (i >= F.col("ahead")) & (i < F.col("upto")))).drop("upto")
    last = F.col("ahead") + F.sum("n").over(Window.partitionBy("column", "range").orderBy("v"))
    found = counted.join(held, ["column", "range"]).select(
        "column", "v", "total", "wanted", last.alias("upto"), (last - F.col("n")).alias("ahead")).select(
        "column", "v", "total", F.explode(F.filter(
            "wanted", lambda i: (i >= F.col("ahead")) & (i < F.col("upto")))).alias("i"))

    def value(position):
        return F.max(F.when(F.col("i") == position, F.col("v")))

    return found.groupBy("column", "total").agg(*[
        F.when(F.floor(p) == F.ceil(p), value(F.floor(p))).otherwise(
            (F.ceil(p) - p) * value(F.floor(p)) + (p - F.floor(p)) * value(F.ceil(p))).alias(name)
        for p, name in zip(at, ("q25", "q50", "q75"))]).drop("total")


def describe_table(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, linear-interpolated quartiles and max of every numeric column.

    NaN counts as null and nulls are ignored; a column without any value has count 0 and nulls.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in names])
    stats = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    wide = clean.agg(*[stat(c).alias(f"{field}__{i}") for i, c in enumerate(names) for field, stat in stats.items()])
    values = clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in names])).alias("f")).select("f.*")
    return wide.selectExpr(_stack(names, list(stats))).join(
        exact_quartiles(values.where("v IS NOT NULL")), "column", "left").select(
        "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def feature_summary(panel: DataFrame) -> DataFrame:
    """Statistics and distinct counts of the ten calendar features over the panel's days.

    The features depend on the day alone, so rows are first counted per day; the rest works on one row a day.
    """
    days = panel.groupBy("ds").agg(F.count(F.lit(1)).alias("n")).withColumns(calendar_columns("ds"))
    rows = days.select("n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("v")) for name in CALENDAR_COLUMNS
    ])).alias("f")).select("f.*", "n").where("v IS NOT NULL")
    mean = F.sum(F.col("v") * F.col("n")) / F.sum("n")
    stats = rows.groupBy("feature").agg(
        F.sum("n").alias("count"), mean.alias("mean"), F.min("v").alias("min"),
        F.percentile("v", F.array(*[F.lit(p) for p in QUARTILES]), F.col("n")).alias("q"), F.max("v").alias("max"),
        F.count_distinct("v").alias("unique_values"))
    # Deviations from the mean itself, as the squares of years would lose digits.
    apart = F.col("v") - F.col("mean")
    spread = rows.join(stats.select("feature", "mean", "count"), "feature").groupBy("feature").agg(
        F.sqrt(F.sum(apart * apart * F.col("n")) / F.nullif(F.first("count") - 1, F.lit(0))).alias("std"))
    return stats.join(spread, "feature").select(
        "feature", "count", "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"), "max", "unique_values")


def data_health(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series: rows, nulls before and after a forward-then-backward fill, first and last day.

    After that fill a series has no null unless it has no value at all, so
    the count after filling follows from one aggregate without a window.
    """
    n = F.count(F.lit(1))
    return panel.groupBy(*keys).agg(
        n.alias("n_rows"),
        F.count_if(F.col("y").isNull()).alias("nulls_before"),
        F.when(F.count("y") == 0, n).otherwise(F.lit(0)).cast("bigint").alias("nulls_after"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )


def weekday_seasonality(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Mean of y by weekday (Monday = 0) for each series, with the English day name."""
    return panel.groupBy(*keys, F.weekday("ds").alias("day_of_week")).agg(
        F.first(weekday_name("ds")).alias("day_name"), F.avg("y").alias("mean_y"))


def month_seasonality(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Mean of y by calendar month, years pooled, for each series, with the short month name."""
    return panel.groupBy(*keys, F.month("ds").alias("month")).agg(
        F.first(month_short_name("ds")).alias("month_name"), F.avg("y").alias("mean_y"))


def history_summary(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series after a forward-then-backward fill: rows, first and last day, min, max, mean, sample std."""
    filled = fill_target(panel, "ffill", keys=keys)
    return filled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
        F.min("y").alias("min"), F.max("y").alias("max"), F.avg("y").alias("mean"),
        F.stddev_samp("y").alias("std"))


def forecast_summary(forecasts: DataFrame, keys=("model", *SERIES_KEYS), value="forecast") -> DataFrame:
    """Per forecast run: horizon, first and last day, and total, mean, min and peak of non-null values."""
    return forecasts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("horizon"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
        F.sum(value).alias("total"), F.avg(value).alias("mean"), F.min(value).alias("min"),
        F.max(value).alias("peak"))
