"""End-to-end jobs that chain loading, cleaning, fitting, forecasting and writing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS
from panelcast.functions.numeric import nan_to_null
from panelcast.models import additive, arima, gbt, moving_average
from panelcast.operators import evaluate, profile, splits, windows
from panelcast.operators.fill import fill_target
from panelcast.operators.tables import choose_features
from panelcast.session import cut_lineage
from panelcast.sources.uploads import write_table
from panelcast.store.models import load_models, load_pipeline, save_models, save_pipeline

MODELS = ("arima", "gbt", "additive")


def run_forecast_job(panel: DataFrame, out_dir: str, p: int = 5, d: int = 1, horizon: int = 7,
                     level: float = 0.95) -> DataFrame:
    """Batch forecast of every series, written to ``out_dir``.

    Writes ``features`` (the cleaned panel with calendar columns), ``models``,
    ``forecasts`` and ``summary`` (per series: history statistics next to the
    forecast's horizon, dates, total, mean, min and peak). A series that
    cannot be fitted is recorded in ``models`` with its error and skipped.
    The model table is written once and read back, so the fit runs once and
    later steps do not recompute it after an executor loss.
    """
    spark = panel.sparkSession
    windows.with_calendar(arima.clean_for_arima(panel)).write.mode("overwrite").parquet(f"{out_dir}/features")
    clean = spark.read.parquet(f"{out_dir}/features").select(*SERIES_KEYS, "ds", "y")
    arima.fit_arima(clean, p, d, with_errors=False).write.mode("overwrite").parquet(f"{out_dir}/models")
    models = spark.read.parquet(f"{out_dir}/models")
    fc = arima.forecast_arima(models, horizon, level)
    fc.write.mode("overwrite").parquet(f"{out_dir}/forecasts")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    hist = profile.history_summary(clean)
    fsum = profile.forecast_summary(forecasts, keys=SERIES_KEYS, value="yhat").select(
        *SERIES_KEYS, F.col("horizon"), F.col("first_ds").alias("forecast_first_ds"),
        F.col("last_ds").alias("forecast_last_ds"), F.col("total").alias("forecast_total"),
        F.col("mean").alias("forecast_mean"), F.col("min").alias("forecast_min"),
        F.col("peak").alias("forecast_peak"))
    hist.join(fsum, list(SERIES_KEYS), "left").write.mode("overwrite").parquet(f"{out_dir}/summary")
    return forecasts


def _blind_forecasts(model: str, train: DataFrame, test: DataFrame, ahead: DataFrame,
                     gbt_params: dict | None = None) -> DataFrame:
    """``(model, *keys, ds, y_pred)`` for the days of the test rows, from each series' training rows alone.

    ``ahead`` has each series' last training day, ``last_ds``, and the days to forecast, ``horizon``.
    """
    keys = list(SERIES_KEYS)
    if model == "arima":
        out = arima.forecast_arima(arima.fit_arima(train, with_errors=False).join(ahead.drop("last_ds"), keys), F.col("horizon"))
    elif model == "additive":
        out = additive.components(additive.fit_additive(train), test.join(ahead, keys).where(
            F.col("ds") <= F.date_add("last_ds", F.col("horizon"))).select(*keys, "ds"))
    elif model == "gbt":
        out = gbt.recursive_forecast(gbt.train_forecaster(train, **(gbt_params or {})), train, ahead)
    else:
        raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")
    return out.select(F.lit(model).alias("model"), *keys, "ds", F.col("yhat").alias("y_pred"))


def _shared_pairs(forecasts: DataFrame, test: DataFrame) -> DataFrame:
    """Forecasts paired with test rows by date, on days that every model with forecasts for the series covers."""
    pairs = evaluate.align_actuals(forecasts.withColumnRenamed("y_pred", "forecast"), test)
    by_series = Window.partitionBy(*SERIES_KEYS)
    in_series = F.size(F.collect_set("model").over(by_series))
    on_day = F.count("model").over(Window.partitionBy(*SERIES_KEYS, "ds"))
    return pairs.withColumn("_all", in_series == on_day).where("_all").drop("_all")


def _days_ahead(split: DataFrame) -> DataFrame:
    """Of every series with training and test rows: the last training day and ``horizon``, the days from it to the last test row."""
    ends = split.groupBy(*SERIES_KEYS).agg(*[
        F.max(F.when(F.col("split") == part, F.col("ds"))).alias(part) for part in ("train", "test")])
    return ends.where("train IS NOT NULL AND test IS NOT NULL").select(
        *SERIES_KEYS, F.col("train").alias("last_ds"), F.datediff("test", "train").alias("horizon"))


def _compare(split: DataFrame, models, horizon: int | None, gbt_params: dict | None) -> DataFrame:
    split = cut_lineage(split.select(*SERIES_KEYS, "ds", "y", "split"))
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    ahead = _days_ahead(split)
    if horizon:
        ahead = ahead.withColumn("horizon", F.least("horizon", F.lit(horizon)))
    ahead = cut_lineage(ahead)
    forecasts = [_blind_forecasts(m, train, test, ahead, gbt_params) for m in models]
    return cut_lineage(_shared_pairs(reduce(DataFrame.unionByName, forecasts), test))


def holdout_comparison(panel: DataFrame, test_rows: int = 30, models=MODELS, gbt_params: dict | None = None) -> DataFrame:
    """Score the models on each series' last ``test_rows`` rows and rank them by RMSE (1 is best).

    Series are filled first. All models forecast the same days from the training rows alone and are scored on the same
    rows. A model that fails on a series is left out there and stops nothing.
    """
    pairs = _compare(splits.split_last_n(arima.clean_for_arima(panel), test_rows), models, None, gbt_params)
    return evaluate.ranked_metrics(pairs).select("model", *SERIES_KEYS, "rank", "n_pairs", "mae", "rmse", "mape", "r2",
                                                 (F.col("rank") == 1).alias("is_best"))


def ratio_comparison(panel: DataFrame, train_ratio: float = 0.8, horizon: int | None = None, one_step: bool = False,
                     gbt_params: dict | None = None) -> DataFrame:
    """Boosted trees against the additive model on a chronological split: MAE, RMSE and R-squared, unranked.

    Both forecast all test rows, or those of the first ``horizon`` days, from the training rows alone. With ``one_step`` the trees
    instead see the true values before each test row, which flatters them, and all test rows are scored.
    """
    clean = arima.clean_for_arima(panel)
    split = splits.split_by_ratio(clean, train_ratio)
    if not one_step:
        pairs = _compare(split, ("gbt", "additive"), horizon, gbt_params)
    else:
        split = cut_lineage(split)
        train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
        tree = gbt.one_step_forecasts(gbt.train_forecaster(train, **(gbt_params or {})), clean).select(
            F.lit("gbt").alias("model"), *SERIES_KEYS, "ds", F.col("yhat").alias("y_pred"))
        wave = additive.components(additive.fit_additive(train), test.select(*SERIES_KEYS, "ds")).select(
            F.lit("additive").alias("model"), *SERIES_KEYS, "ds", F.col("yhat").alias("y_pred"))
        pairs = _shared_pairs(tree.join(test, [*SERIES_KEYS, "ds"], "left_semi").unionByName(wave), test)
    return evaluate.metrics_by_group(pairs).select("model", *SERIES_KEYS, "n_pairs", "mae", "rmse", "r2")


def fit_and_save(panel: DataFrame, model: str, store_root: str, saved_at, metrics: dict | None = None,
                 config: dict | None = None, gbt_params: dict | None = None) -> bool:
    """Fit one kind of model to every series of a filled panel and save it, replacing an earlier set.

    False where the panel has no values, so that trees have nothing to learn and nothing is saved.
    """
    given = dict(metrics=metrics, config=config)
    if model == "gbt":
        trees = gbt.train_forecaster(panel, **(gbt_params or {}))
        if trees is None:
            return False
        save_pipeline(trees, panel.select(*SERIES_KEYS).distinct(), store_root, model, model, saved_at, **given)
    else:
        fits = {"arima": lambda: arima.fit_arima(panel, with_errors=False), "additive": lambda: additive.fit_additive(panel),
                "sma_7": lambda: moving_average.sma_level(panel, 7)}
        if model not in fits:
            raise ValueError(f"unknown model {model!r}; expected 'gbt' or one of {sorted(fits)}")
        save_models(fits[model](), store_root, model, model, saved_at, **given)
    return True


def forecast_saved(panel: DataFrame, model: str, store_root: str, horizon: int) -> DataFrame:
    """``(*keys, step, yhat)`` from a saved model; trees also need the panel as their history."""
    spark = panel.sparkSession
    if model == "gbt":
        out = gbt.recursive_forecast(load_pipeline(spark, store_root, model), panel, horizon)
    else:
        saved = load_models(spark, store_root, model)
        if model == "arima":
            out = arima.forecast_arima(saved, horizon)
        elif model == "additive":
            out = additive.forecast_additive(saved, horizon)
        else:
            out = saved.select(*SERIES_KEYS, "yhat", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return out.select(*SERIES_KEYS, "step", "yhat")


def train_and_register(panel: DataFrame, store_root: str, saved_at, model: str = "arima", test_rows: int = 30,
                       gbt_params: dict | None = None) -> DataFrame:
    """Clean the series, hold out the last ``test_rows`` rows, fit ``model`` once to the rest, save it and score it.

    Returns one row per series: training and test rows, horizon and the rounded test metrics, which are null
    where the series could not be fitted. The saved set carries the pooled metrics and the settings.
    """
    split = cut_lineage(splits.split_last_n(arima.clean_for_arima(panel), test_rows).select(*SERIES_KEYS, "ds", "y", "split"))
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    config = {"test_rows": test_rows}
    if not fit_and_save(train, model, store_root, saved_at, config=config, gbt_params=gbt_params):
        raise ValueError("no series has a value to train on")
    last = train.groupBy(*SERIES_KEYS).agg(F.max("ds").alias("last_ds"))
    horizon = _days_ahead(split).agg(F.max("horizon")).first()[0] or 1
    forecasts = forecast_saved(train, model, store_root, horizon).join(last, list(SERIES_KEYS)).select(
        F.lit(model).alias("model"), *SERIES_KEYS, F.date_add("last_ds", F.col("step")).alias("ds"),
        F.col("yhat").alias("forecast"))
    metrics = evaluate.forecast_metrics(evaluate.align_actuals(forecasts, test)).drop("model")
    counts = split.groupBy(*SERIES_KEYS).agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
    registry = counts.join(metrics, list(SERIES_KEYS), "left").withColumns(
        {"model": F.lit(model), "horizon": F.lit(horizon)}).select(
        "model", *SERIES_KEYS, F.when(F.col("n_pairs") > 0, "ok").otherwise("failed").alias("status"), "n_train",
        "n_test", "horizon", "n_pairs", "mae", "rmse", "mape", "mape_value", "r2")
    return write_table(registry, f"{store_root}/{model}/registry")


def forecast_champions(panel: DataFrame, champions: DataFrame, store_root: str, saved_at, horizon: int = 30) -> DataFrame:
    """Refit each series' champion on its whole filled history, save it, and forecast from what is loaded back.

    ``champions`` has a row per series with its ``model`` and metrics. An earlier run's models are replaced. Returns
    ``(*keys, model, step, ds, yhat)`` for every champion and step; yhat is null where the model could not be fitted.
    """
    champions = cut_lineage(champions)
    last = panel.groupBy(*SERIES_KEYS).agg(F.max("ds").alias("last_ds"))
    filled = cut_lineage(fill_target(panel, "ffill").where(F.col("y").isNotNull()).select(*SERIES_KEYS, "ds", "y"))
    pooled = champions.groupBy("model").agg(*[F.avg(m).alias(m) for m in ("mae", "rmse")]).orderBy("model").collect()
    forecasts = []
    for row in pooled:
        own = filled.join(champions.where(F.col("model") == row["model"]).select(*SERIES_KEYS), list(SERIES_KEYS), "left_semi")
        metrics = {m: row[m] for m in ("mae", "rmse") if row[m] is not None}
        if fit_and_save(own, row["model"], store_root, saved_at, metrics):
            forecasts.append(forecast_saved(own, row["model"], store_root, horizon))
    grid = champions.select(*SERIES_KEYS, "model", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).join(
        last, list(SERIES_KEYS)).withColumn("ds", F.date_add("last_ds", F.col("step")))
    if not forecasts:
        return grid.select(*SERIES_KEYS, "model", "step", "ds", F.lit(None).cast("double").alias("yhat"))
    return grid.join(reduce(DataFrame.unionByName, forecasts), [*SERIES_KEYS, "step"], "left").select(
        *SERIES_KEYS, "model", "step", "ds", "yhat")


def forecast_by_level(panel: DataFrame, horizon: int = 30, order=(1, 1, 1), level: float = 0.95) -> DataFrame:
    """Forecast total sales, every store's and every product's with ARIMA of ``order``, with bounds and coefficients.

    One row per ``level`` ('total' with id 0, 'store' or 'product'), ``id`` and step. Series that are constant, too short
    or without values are left out. The daily sums of all three levels come from one pass over the panel.
    """
    sums = panel.groupingSets([["ds"], ["ds", "store_id"], ["ds", "product_id"]], "ds", "store_id", "product_id").agg(
        F.sum("y").alias("y"), F.grouping("store_id").alias("no_store"), F.grouping("product_id").alias("no_product"))
    name = F.when(F.col("no_store") == 0, "store").when(F.col("no_product") == 0, "product").otherwise("total")
    number = F.when(F.col("no_store") == 0, F.col("store_id")).when(F.col("no_product") == 0, F.col("product_id")).otherwise(0)
    series, keys = sums.select(name.alias("level"), number.cast("long").alias("id"), "ds", "y"), ("level", "id")
    models = cut_lineage(arima.fit_arima(arima.clean_for_arima(series, keys), *order, keys=keys, with_errors=False))
    terms = models.select(*keys, F.col("ar")[0].alias("ar"), F.col("ma")[0].alias("ma"), "sigma2", "loglik")
    return arima.forecast_arima(models, horizon, level, keys).join(terms, list(keys))


def reconciled_forecasts(panel: DataFrame, horizon: int = 7, active_days: int = 30, p: int = 5) -> DataFrame:
    """Forecasts of series, stores and the total that add up, closest to each one's own ARIMA(p, 1, 0) forecast.

    Only series with a row in the last ``active_days`` days of the panel and at least 10 values, not all equal, count. All
    are forecast for the ``horizon`` days after the panel's last one. Deviations from the own forecasts (``base``) weigh by the
    inverse noise variance (``sigma2``) of each fit. As the levels form a tree, the best values follow from two
    rounds of sums, up to the total and down again. One row per ``level``, store, product (0 where summed over) and day.
    """
    keys, names = list(SERIES_KEYS), ["level", *SERIES_KEYS]
    end = panel.agg(F.max("ds")).first()[0]
    counted = panel.groupBy(*keys).agg(F.max("ds").alias("_last"), F.count("y").alias("_n"), F.min("y").alias("_low"), F.max("y").alias("_high"))
    counted = counted.where((F.col("_last") > F.date_sub(F.lit(end).cast("date"), active_days)) & (F.col("_n") >= arima.MIN_ROWS) & (
        F.col("_low") < F.col("_high")))
    active = cut_lineage(panel.join(counted.select(*keys), keys, "left_semi").select(*keys, "ds", "y"))
    sums = active.groupingSets([["ds"], ["ds", "store_id"]], "ds", "store_id").agg(
        F.sum("y").alias("y"), F.grouping("store_id").alias("whole"))
    none = F.lit(0).cast("long")
    series = active.select(F.lit("series").alias("level"), *keys, "ds", "y").union(sums.select(
        F.when(F.col("whole") == 1, "total").otherwise("store"), F.coalesce("store_id", none), none, "ds", "y"))
    models = cut_lineage(arima.fit_arima(arima.clean_for_arima(series, names), p, keys=names, with_errors=False))
    days = F.datediff(F.lit(end).cast("date"), "last_ds") + horizon
    base = arima.forecast_arima(models, days, keys=names).where(F.col("ds") > F.lit(end).cast("date")).join(
        models.select(*names, "sigma2"), names).select(*names, "ds", F.col("yhat").alias("base"), "sigma2")
    base = cut_lineage(base)

    def level(name: str, *own: str) -> DataFrame:
        return base.where(F.col("level") == name).select("ds", *own, "base", "sigma2")

    def pooled(value: str, spread: str):
        """The sum below and the own forecast of a node, weighted by their precision; without an own forecast, the sum."""
        precision = 1 / F.col(spread) + F.coalesce(1 / F.col("sigma2"), F.lit(0.0))
        return ((F.col(value) / F.col(spread) + F.coalesce(F.col("base") / F.col("sigma2"), F.lit(0.0))) / precision), 1 / precision

    stores = level("series", *keys).groupBy("store_id", "ds").agg(F.sum("base").alias("below"), F.sum("sigma2").alias("room")).join(
        level("store", "store_id"), ["store_id", "ds"], "left")
    value, spread = pooled("below", "room")
    stores = stores.select("store_id", "ds", "below", "room", value.alias("value"), spread.alias("spread"))
    total = stores.groupBy("ds").agg(F.sum("value").alias("all"), F.sum("spread").alias("all_room")).join(level("total"), "ds", "left")
    best = total.select("ds", "all", "all_room", pooled("all", "all_room")[0].alias("total"))
    stores = stores.join(best, "ds").select("store_id", "ds", "below", "room", "total", (
        F.col("value") + F.col("spread") * (F.col("total") - F.col("all")) / F.col("all_room")).alias("store"))
    yhat = F.when(F.col("level") == "series", F.col("base") + F.col("sigma2") * (F.col("store") - F.col("below")) / F.col("room")).when(
        F.col("level") == "store", F.col("store"))
    placed = base.where("level != 'total'").join(stores, ["store_id", "ds"]).select(*names, "ds", "base", "sigma2", yhat.alias("yhat"))
    return placed.union(base.where("level = 'total'").join(best, "ds").select(*names, "ds", "base", "sigma2", "total"))


def value_drivers(table: DataFrame, date: str, target: str, train_ratio: float = 0.8, exclude=(),
                  gbt_params: dict | None = None) -> DataFrame:
    """What drives ``target`` in a table with any columns: boosted trees' importance of every numeric or boolean column.

    The trees learn from the first ``train_ratio`` of the table's days and predict the rest. Missing features stay missing;
    rows without a date or a target are left out. Returns one row per feature with ``importance``, ``rank``, and, repeated,
    ``n_train`` and ``n_test`` rows and ``r2`` on the rest. A named column that is not there raises a ``KeyError``.
    """
    features = choose_features(table, target, date, exclude)
    rows = cut_lineage(table.select(F.col(date).cast("date").alias("_ds"), nan_to_null(target).alias("_target"), *features).where(
        "_ds IS NOT NULL AND _target IS NOT NULL"))
    # One row for each calendar day is ordered, however many rows the table has.
    days = rows.select("_ds").distinct()
    n_days = days.count()
    place = days.withColumn("_place", F.row_number().over(Window.orderBy("_ds")))
    last = place.where(F.col("_place") <= int(n_days * train_ratio)).agg(F.max("_ds")).first()[0]
    train, test = rows.where(F.col("_ds") <= F.lit(last)), rows.where(F.col("_ds") > F.lit(last))
    model = gbt.train(train, features, label="_target", with_gaps=features, **(gbt_params or {})) if features else None
    if model is None:
        raise ValueError("the table has no features or no rows to learn from")
    scored = gbt.predict(model, test).select(F.col("_target").alias("y_true"), "y_pred", F.lit(target).alias("model"))
    fit = evaluate.metrics_by_group(scored, ("model",)).select(F.col("n_pairs").alias("n_test"), "r2")
    return gbt.importances(table.sparkSession, model, features).join(
        train.agg(F.count("*").alias("n_train"))).join(fit, how="left").select(
        "feature", "importance", "rank", "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"), "r2")
