"""Answering forecast requests from stored forecasts, as joins of request tables.

A point request names one series and day; a horizon request names a start
day, a number of days and a promotional uplift. Requests are checked with
column rules, expanded with ``sequence`` (at most 365 rows each) and joined
to the stored forecasts, so any number of requests is answered in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS
from panelcast.functions.dates import strict_date, weekday_name
from panelcast.functions.numeric import round_half_even

POINT_BAND = (0.9, 1.1)
HORIZON_BAND = (0.85, 1.15)
HORIZON_DAYS = (1, 365)
UPLIFT_RANGE = (-50.0, 100.0)
SERVING_MODEL = "additive"


def serving_forecasts(latest: DataFrame, model: str = SERVING_MODEL) -> DataFrame:
    """Non-null stored forecasts of the serving model: ``(store_id, product_id, ds, f)``."""
    return latest.where((F.col("model") == model) & F.col("forecast").isNotNull()).select(
        *SERIES_KEYS, "ds", F.col("forecast").alias("f"))


def score_dates(requests: DataFrame, served: DataFrame) -> DataFrame:
    """One answer per point request with a fixed band; errors 'invalid_date' or 'no_forecast'."""
    req = requests.select("request_id", strict_date("req_date").alias("ds"), *SERIES_KEYS)
    j = req.join(served, [*SERIES_KEYS, "ds"], "left")
    error = F.when(F.col("ds").isNull(), F.lit("invalid_date")).when(F.col("f").isNull(), F.lit("no_forecast"))
    ok = error.isNull()
    lo, hi = POINT_BAND
    return j.select(
        "request_id", "ds", *SERIES_KEYS,
        F.when(ok, round_half_even("f", 2)).alias("prediction"),
        F.when(ok, round_half_even(F.col("f") * lo, 2)).alias("lower"),
        F.when(ok, round_half_even(F.col("f") * hi, 2)).alias("upper"),
        error.alias("error"))


def checked_horizon_requests(requests: DataFrame) -> DataFrame:
    """Horizon requests with parsed start, uplift (null as 0) and a validity flag."""
    start = strict_date("start_date")
    u = F.coalesce(F.col("promotional_uplift"), F.lit(0.0))
    valid = (start.isNotNull() & F.col("days").between(*HORIZON_DAYS) & u.between(*UPLIFT_RANGE))
    return requests.select("request_id", *SERIES_KEYS, "days", start.alias("start"), u.alias("u"),
                           F.coalesce(valid, F.lit(False)).alias("valid"))


def horizon_steps(checked: DataFrame, served: DataFrame) -> DataFrame:
    """Valid requests expanded to one row per step, with the uplifted forecast ``adjusted`` or null."""
    steps = checked.where("valid").select(
        "request_id", *SERIES_KEYS, "u", "days", "start",
        F.explode(F.sequence(F.lit(1), F.col("days"))).alias("step"))
    steps = steps.withColumn("ds", F.date_add("start", F.col("step") - 1))
    j = steps.join(served, [*SERIES_KEYS, "ds"], "left")
    return j.withColumn("adjusted", F.col("f") * (F.lit(1.0) + F.col("u") / 100.0))


def score_horizons(requests: DataFrame, served: DataFrame) -> DataFrame:
    """One row per step of each valid request (error 'no_forecast' without a forecast) and one
    row with error 'invalid_request' per invalid request."""
    checked = checked_horizon_requests(requests)
    steps = horizon_steps(checked, served)
    has = F.col("f").isNotNull()
    lo, hi = HORIZON_BAND
    answered = steps.select(
        "request_id", "step", "ds",
        F.when(has, round_half_even("adjusted", 2)).alias("prediction"),
        F.when(has, round_half_even(F.col("adjusted") * lo, 2)).alias("lower"),
        F.when(has, round_half_even(F.col("adjusted") * hi, 2)).alias("upper"),
        F.when(has, weekday_name("ds")).alias("day_name"),
        F.when(~has, F.lit("no_forecast")).alias("error"))
    invalid = checked.where(~F.col("valid")).select(
        "request_id", F.lit(None).cast("int").alias("step"), F.lit(None).cast("date").alias("ds"),
        *[F.lit(None).cast("double").alias(c) for c in ("prediction", "lower", "upper")],
        F.lit(None).cast("string").alias("day_name"), F.lit("invalid_request").alias("error"))
    return answered.unionByName(invalid)


def horizon_totals(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Per valid request: days, steps with a forecast, and the rounded total and mean of uplifted values."""
    steps = horizon_steps(checked_horizon_requests(requests), served)
    return steps.groupBy("request_id").agg(
        F.first("days").alias("n_days"), F.count("f").alias("n_forecast"),
        round_half_even(F.sum("adjusted"), 2).alias("total"),
        round_half_even(F.avg("adjusted"), 2).alias("average"))
