"""What-if scenarios and a spread heuristic on stored forecasts.

A scenario scales a forecast and its bounds by
``(1 + uplift/100) * (1 + trend/100)``, flat over the horizon. Every forecast
meets every scenario, as asked for; Spark broadcasts the settings when they are
small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS
from panelcast.functions.numeric import round_half_even

# Offered ranges of the what-if settings, in percent.
UPLIFT_RANGE = (-30.0, 50.0)
TREND_RANGE = (-20.0, 20.0)


def valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios inside the offered ranges (a null trend reads as 0), with their factor."""
    trend = F.coalesce(F.col("trend_pct"), F.lit(0.0))
    ok = F.col("uplift_pct").between(*UPLIFT_RANGE) & trend.between(*TREND_RANGE)
    factor = (F.lit(1.0) + F.col("uplift_pct") / 100.0) * (F.lit(1.0) + trend / 100.0)
    return scenarios.where(ok).select("scenario_id", factor.alias("factor"))


def scenario_forecasts(forecasts: DataFrame, scenarios: DataFrame, keys=("model", *SERIES_KEYS)) -> DataFrame:
    """Each non-null forecast under each valid scenario, rounded half to even at 2 places; keeps the base."""
    base = forecasts.where(F.col("forecast").isNotNull()).select(*keys, "ds", "forecast", "lower_ci", "upper_ci")
    out = base.crossJoin(valid_scenarios(scenarios))
    f = F.col("factor")
    return out.select(
        "scenario_id", *keys, "ds",
        round_half_even(F.col("forecast") * f, 2).alias("yhat"),
        round_half_even(F.col("lower_ci") * f, 2).alias("yhat_lower"),
        round_half_even(F.col("upper_ci") * f, 2).alias("yhat_upper"),
        round_half_even("forecast", 2).alias("yhat_base"))


def scenario_impact(adjusted: DataFrame, keys=("model", *SERIES_KEYS)) -> DataFrame:
    """Percent change of the total scenario forecast against the base total, from rounded rows."""
    return adjusted.groupBy("scenario_id", *keys).agg(
        F.sum("yhat").alias("_adj"), F.sum("yhat_base").alias("_base")).select(
        "scenario_id", *keys,
        F.when(F.col("_base") != 0, F.lit(100.0) * (F.col("_adj") - F.col("_base")) / F.col("_base"))
        .alias("impact_pct"))


def spread_band(forecasts: DataFrame, keys=("model", *SERIES_KEYS), z: float = 1.96, scale: float = 0.2) -> DataFrame:
    """A heuristic band of ``z * scale * std_pop(forecast)`` over each run's horizon; not an interval."""
    w = Window.partitionBy(*keys)
    kept = forecasts.where(F.col("forecast").isNotNull())
    band = F.lit(z * scale) * F.stddev_pop("forecast").over(w)
    return kept.withColumn("_band", band).select(
        *keys, "ds", "forecast", (F.col("forecast") - F.col("_band")).alias("lower"),
        (F.col("forecast") + F.col("_band")).alias("upper"))
