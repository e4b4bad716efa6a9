"""Forecast accuracy: pairing forecasts with actuals, metrics, ranking and the best model.

Pairs match on series and day (never by position). All metrics of a
(model, series) group come from one aggregate over the pairs; ranking is a
``row_number`` over the small per-group result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS
from panelcast.functions.numeric import nan_to_null, percent_text, round_half_even

EPSILON = 1e-10


def _r4(c) -> Column:
    return round_half_even(c, 4)


def align_actuals(forecasts: DataFrame, panel: DataFrame, keys=SERIES_KEYS, value="forecast") -> DataFrame:
    """``(model, *keys, ds, y_true, y_pred)`` for forecasts whose day has an actual; null sides dropped."""
    actual = panel.select(*keys, "ds", F.col("y").alias("y_true")).where(F.col("y_true").isNotNull())
    pred = forecasts.select("model", *keys, "ds", F.col(value).alias("y_pred")).where(F.col("y_pred").isNotNull())
    return pred.join(actual, [*keys, "ds"]).select("model", *keys, "ds", "y_true", "y_pred")


def _e() -> Column:
    return F.col("y_true") - F.col("y_pred")


def metric_aggregates() -> dict[str, Column]:
    """Aggregates over pairs; every metric below derives from these."""
    e = _e()
    y = F.col("y_true")
    return {
        "n_pairs": F.count(F.lit(1)),
        "mae": F.avg(F.abs(e)),
        "mse": F.avg(e * e),
        "mape_masked": F.lit(100.0) * F.avg(F.when(y != 0, F.abs(e) / F.abs(y))),
        "mape_epsilon": F.lit(100.0) * F.avg(F.abs(e) / F.abs(F.when(y == 0, F.lit(EPSILON)).otherwise(y))),
        "_var_y": F.var_pop(y),
        "_sse": F.sum(e * e),
    }


def metrics_by_group(pairs: DataFrame, group=("model", *SERIES_KEYS)) -> DataFrame:
    """Unrounded metrics per group: n_pairs, mae, mse, rmse, both MAPEs and both R-squared variants.

    ``r2`` is ``1 - SSres/SStot`` and null when the actuals are constant;
    ``r2_const`` instead gives 1 for a perfect fit and 0 otherwise there.
    """
    aggs = metric_aggregates()
    out = pairs.groupBy(*group).agg(*[v.alias(k) for k, v in aggs.items()])
    r2 = F.when(F.col("_var_y") > 0, F.lit(1.0) - F.col("mse") / F.col("_var_y"))
    r2_const = F.coalesce(r2, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return out.select(
        *group, "n_pairs", "mae", "mse", F.sqrt("mse").alias("rmse"), "mape_masked", "mape_epsilon",
        r2.alias("r2"), r2_const.alias("r2_const"))


def mae_by_model(pairs, group=("model", *SERIES_KEYS)):
    return metrics_by_group(pairs, group).select(*group, "n_pairs", "mae")


def rmse_by_model(pairs, group=("model", *SERIES_KEYS)):
    return metrics_by_group(pairs, group).select(*group, "n_pairs", "mse", "rmse")


def mape_masked(pairs, group=("model", *SERIES_KEYS)):
    return metrics_by_group(pairs, group).select(*group, "n_pairs", F.col("mape_masked").alias("mape"))


def mape_epsilon(pairs, group=("model", *SERIES_KEYS)):
    return metrics_by_group(pairs, group).select(*group, "n_pairs", F.col("mape_epsilon").alias("mape"))


def r2_by_model(pairs, group=("model", *SERIES_KEYS)):
    return metrics_by_group(pairs, group).select(*group, "n_pairs", "r2")


def forecast_metrics(pairs: DataFrame, group=("model", *SERIES_KEYS)) -> DataFrame:
    """mae, rmse, masked MAPE and R-squared rounded half to even at 4 places; MAPE also as text."""
    m = metrics_by_group(pairs, group)
    text = F.when(F.col("mape_masked").isNull(), F.lit("N/A")).otherwise(
        percent_text(round_half_even("mape_masked", 2)))
    return m.select(*group, "n_pairs", _r4("mae").alias("mae"), _r4("rmse").alias("rmse"), text.alias("mape"),
                    _r4("mape_masked").alias("mape_value"), _r4("r2").alias("r2"))


def all_metrics(pairs: DataFrame, group=("model", *SERIES_KEYS), places: int | None = None) -> DataFrame:
    """MAE, MSE, RMSE, epsilon MAPE and R-squared (1 or 0 on constant actuals); rounded if ``places``."""
    m = metrics_by_group(pairs, group)
    r = (lambda c: round_half_even(c, places)) if places is not None else F.col
    return m.select(*group, "n_pairs", r("mae").alias("mae"), r("mse").alias("mse"), r("rmse").alias("rmse"),
                    r("mape_epsilon").alias("mape"), r("r2_const").alias("r2"))


def metrics_matrix(pairs: DataFrame, group=("model", *SERIES_KEYS)) -> DataFrame:
    """One row per model and series, one column per metric, 4 places."""
    return all_metrics(pairs, group, places=4)


def ranked_metrics(pairs: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per model and series: mae, rmse, masked mape and r2 at 4 places, ranked 1..n by rmse then model."""
    m = metrics_by_group(pairs, ("model", *keys))
    rounded = m.select("model", *keys, "n_pairs", _r4("mae").alias("mae"), _r4("rmse").alias("rmse"),
                       _r4("mape_masked").alias("mape"), _r4("r2").alias("r2"))
    w = Window.partitionBy(*keys).orderBy(F.col("rmse").asc_nulls_last(), F.col("model").asc())
    return rounded.withColumn("rank", F.row_number().over(w))


def leaderboard(pairs: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    return ranked_metrics(pairs, keys).select("model", *keys, "rank", "mae", "rmse", "mape", "r2")


def best_model(pairs: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series the model with the lowest rounded RMSE, ties to the smallest model name."""
    m = metrics_by_group(pairs, ("model", *keys)).select(
        "model", *keys, round_half_even("rmse", 4).alias("rmse")).where(F.col("rmse").isNotNull())
    best = F.min(F.struct("rmse", "model"))
    return m.groupBy(*keys).agg(best.alias("_b")).select(*keys, F.col("_b.model").alias("model"),
                                                          F.col("_b.rmse").alias("rmse"))


def winners_by_metric(pairs: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and metric ('mae', 'rmse', 'mape_value', 'r2') the best model and its rounded score.

    The highest r2 wins, and the lowest value of the others; equal scores go to the smallest model name.
    """
    scores = forecast_metrics(pairs, ("model", *keys)).select("model", *keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in ("mae", "rmse", "mape_value", "r2")
    ])).alias("_s")).select("model", *keys, "_s.*").where("score IS NOT NULL")
    cost = F.when(F.col("metric") == "r2", -F.col("score")).otherwise(F.col("score"))
    best = scores.groupBy(*keys, "metric").agg(F.min(F.struct(cost.alias("cost"), "model", "score")).alias("_b"))
    return best.select(*keys, "metric", "_b.model", "_b.score")


def accuracy_by_lead_time(issued: DataFrame, panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per model and days between issue and forecast day: error, bias, and how often the bounds held.

    Every stored forecast with a value and an actual counts, earlier issues of the same day included.
    """
    actual = panel.select(*keys, "ds", "y").where("y IS NOT NULL")
    pairs = issued.where("forecast IS NOT NULL").join(actual, [*keys, "ds"])
    error, bounded = F.col("forecast") - F.col("y"), F.col("lower_ci").isNotNull() & F.col("upper_ci").isNotNull()
    return pairs.groupBy("model", F.datediff("ds", F.to_date("issued_at")).alias("lead_days")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
        F.count_if(bounded).alias("n_bounded"),
        F.avg(F.when(bounded, F.col("y").between(F.col("lower_ci"), F.col("upper_ci")).cast("double"))).alias("coverage"))


def accuracy_at_notice(issued: DataFrame, panel: DataFrame, notices=(1, 7, 30), keys=SERIES_KEYS) -> DataFrame:
    """Accuracy of each model and series with the forecasts known ``notices`` days before the day forecast.

    Known is the forecast issued last by the start of the date so many days earlier, then the one with the greatest id. If
    it has no value there is no pair; no older one takes its place. All notices come from one aggregate per forecast
    day, which combines before the shuffle, so no forecast is joined with a range of others.
    """
    issue = F.struct("issued_at", "forecast_id", nan_to_null("forecast").alias("forecast"))
    known = issued.groupBy("model", *keys, "ds").agg(*[
        F.max(F.when(F.col("issued_at") <= F.date_sub("ds", days).cast("timestamp_ntz"), issue)).alias(f"_{days}") for days in notices])
    pairs = known.select("model", *keys, "ds", F.explode(F.array(*[
        F.struct(F.lit(days).alias("notice_days"), F.col(f"_{days}.forecast").alias("forecast")) for days in notices])).alias("_k"))
    actual = panel.select(*keys, "ds", "y").where("y IS NOT NULL")
    error = F.col("forecast") - F.col("y")
    return pairs.select("model", *keys, "ds", "_k.*").where("forecast IS NOT NULL").join(actual, [*keys, "ds"]).groupBy(
        "model", *keys, "notice_days").agg(F.count("*").alias("n_pairs"), F.avg(F.abs(error)).alias("mae"),
                                           F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"))


def pooled_accuracy(pairs: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per model over all its pairs: distinct series, pairs, mae, rmse, masked mape and r2, unrounded."""
    aggs = metric_aggregates()
    out = pairs.groupBy("model").agg(
        F.count_distinct(*keys).alias("n_series"), *[v.alias(k) for k, v in aggs.items()])
    r2 = F.when(F.col("_var_y") > 0, F.lit(1.0) - F.col("mse") / F.col("_var_y"))
    return out.select("model", "n_series", "n_pairs", "mae", F.sqrt("mse").alias("rmse"),
                      F.col("mape_masked").alias("mape"), r2.alias("r2"))


def champions(pairs: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One champion per series: the rank-1 model by rounded RMSE with its rounded metrics."""
    r = ranked_metrics(pairs, keys).where(F.col("rank") == 1)
    return r.select(*keys, "model", "mae", "rmse", F.col("mape").alias("mape_value"), "r2",
                    F.lit(True).alias("is_champion"))
