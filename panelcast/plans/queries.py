"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
(``sales_upload``, ``upload_files``, ``issued_forecasts``, ...) and returns a
DataFrame; nothing is collected. Queries that write tables put them in a new
folder under the shared folder (see :mod:`panelcast.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS
from panelcast.functions.dates import BASIC_CALENDAR_COLUMNS, CALENDAR_COLUMNS
from panelcast.functions.numeric import nan_to_null
from panelcast.operators import evaluate, fill, grid, outliers, profile, scenario, scoring, splits, windows
from panelcast.operators.panel import fill_missing_days as dense_days
from panelcast.operators.panel import load_daily_panel, load_latest_forecasts
from panelcast.session import run_dir
from panelcast.sources import uploads as up
from panelcast.sources.tables import read_table

PANEL = [*SERIES_KEYS, "ds", "y"]


def _uploads(spark, data_dir):
    return read_table(spark, data_dir, "sales_upload"), read_table(spark, data_dir, "upload_files")


# Landing uploads -------------------------------------------------------------

def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per landing file: accepted, or the first rule it breaks."""
    uploads, files = _uploads(spark, data_dir)
    return up.audit_upload_files(files, uploads)


def ingest_sales_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted upload rows and the quarantine as tables; return the accepted table."""
    uploads, files = _uploads(spark, data_dir)
    out = run_dir(spark, "ingest_sales_uploads")
    return up.ingest_uploads(uploads, files, f"{out}/rows")[0]


def quarantine_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected upload rows with their reasons; return that table."""
    uploads, files = _uploads(spark, data_dir)
    return up.write_table(up.quarantined_rows(up.classify_upload_rows(uploads, files)), f"{run_dir(spark, 'quarantine')}/quarantine")


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload rows with exact repeats removed (null equals null, NaN equals NaN)."""
    return up.by_file(read_table(spark, data_dir, "sales_upload")).dropDuplicates()


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload rows with a value in every column; NaN amounts count as missing."""
    u = read_table(spark, data_dir, "sales_upload")
    return u.where(~F.isnan("sales_amount")).na.drop("any")


def clean_upload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows with valid dates; a missing amount takes the last earlier one in its series."""
    from panelcast.functions.dates import strict_date
    u = up.by_file(read_table(spark, data_dir, "sales_upload"))
    rows = u.select("file_name", "line_no", strict_date("sale_date").alias("ds"),
                    nan_to_null("sales_amount").alias("sales_amount"), "store_id", "product_id")
    rows = rows.dropDuplicates(["file_name", "line_no"]).where(F.col("ds").isNotNull())
    return fill.fill_forward(rows, ("sales_amount",), SERIES_KEYS, ("ds", "file_name", "line_no"))


def list_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stores with their product count and row count."""
    u = read_table(spark, data_dir, "sales_upload")
    return u.groupBy("store_id").agg(F.count_distinct("product_id").alias("n_products"),
                                     F.count(F.lit(1)).alias("n_rows"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and null count of every upload column."""
    return profile.table_profile(read_table(spark, data_dir, "sales_upload"))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, quartiles and range of every numeric upload column."""
    return profile.describe_table(read_table(spark, data_dir, "sales_upload"))


# Daily panel: fills and outliers --------------------------------------------

def fill_forward(spark, data_dir):
    """Missing daily sales take the last earlier value of the series."""
    return fill.fill_forward(load_daily_panel(spark, data_dir)).select(*PANEL)


def fill_backward(spark, data_dir):
    """Missing daily sales take the next later value of the series."""
    return fill.fill_backward(load_daily_panel(spark, data_dir)).select(*PANEL)


def fill_target(spark, data_dir):
    """Forward, then backward, so a series with any value has no gaps."""
    return fill.fill_target(load_daily_panel(spark, data_dir), "ffill").select(*PANEL)


def fill_mean(spark, data_dir):
    """Missing daily sales take the series mean."""
    return fill.fill_mean(load_daily_panel(spark, data_dir)).select(*PANEL)


def fill_median(spark, data_dir):
    """Missing daily sales take the exact series median."""
    return fill.fill_median(load_daily_panel(spark, data_dir)).select(*PANEL)


def fill_missing_days(spark, data_dir):
    """Every calendar day of each series' span, with added days marked."""
    return dense_days(load_daily_panel(spark, data_dir))


def outliers_iqr(spark, data_dir):
    """Daily sales within 1.5 interquartile ranges of the series quartiles, with the bounds."""
    return outliers.outliers_iqr(load_daily_panel(spark, data_dir)).select(*PANEL, "lower", "upper")


def outliers_zscore(spark, data_dir):
    """Daily sales less than three population deviations from the series mean."""
    return outliers.outliers_zscore(load_daily_panel(spark, data_dir)).select(*PANEL)


def approx_series_quartiles(spark, data_dir):
    """Approximate quartiles of every series with an exact value count."""
    return outliers.approximate_quartiles(load_daily_panel(spark, data_dir))


# Features -------------------------------------------------------------------

def calendar_features(spark, data_dir):
    """The daily panel with ten calendar columns."""
    return windows.with_calendar(load_daily_panel(spark, data_dir)).select(*PANEL, *CALENDAR_COLUMNS)


def calendar_basic(spark, data_dir):
    """The daily panel with year, month and weekday."""
    return windows.with_calendar(load_daily_panel(spark, data_dir), names=BASIC_CALENDAR_COLUMNS)


def future_date_grid(spark, data_dir):
    """30 future dates per series for daily, weekly (Sunday) and month-end steps."""
    last = load_daily_panel(spark, data_dir).groupBy(*SERIES_KEYS).agg(F.max("ds").alias("last_ds"))
    return grid.future_grid(last, 30, freqs=grid.FREQUENCIES, keys=SERIES_KEYS)


def lag_features(spark, data_dir):
    """Sales of 1, 7 and 30 rows earlier."""
    p = load_daily_panel(spark, data_dir)
    return p.withColumns(windows.lag_columns("y", (1, 7, 30), "sales_lag_")).select(
        *PANEL, "sales_lag_1", "sales_lag_7", "sales_lag_30")


def rolling_mean_std(spark, data_dir):
    """7-row rolling mean and sample deviation, current row included."""
    return windows.with_rolling(load_daily_panel(spark, data_dir), "y", (7,), ("mean", "std"), name="rolling_{stat}_{n}")


def rolling_stats(spark, data_dir):
    """Rolling mean, deviation, min and max over 7, 14 and 30 rows."""
    return windows.with_rolling(load_daily_panel(spark, data_dir), "y", (7, 14, 30))


def expanding_stats(spark, data_dir):
    """Running mean and sample deviation from each series' start."""
    p = load_daily_panel(spark, data_dir)
    cols = windows.expanding_columns("y")
    return p.withColumns(cols).select(*PANEL, *cols)


def simple_moving_average(spark, data_dir):
    """Trailing 7-row simple moving average."""
    return load_daily_panel(spark, data_dir).withColumn("sma_7", windows.sma_column("y", 7)).select(*PANEL, "sma_7")


def weighted_moving_average(spark, data_dir):
    """3-row weighted moving average, weights 0.2, 0.3, 0.5 from oldest to newest."""
    return load_daily_panel(spark, data_dir).withColumn("wma", windows.wma_column("y", (0.2, 0.3, 0.5))).select(
        *PANEL, "wma")


def exponential_moving_average(spark, data_dir):
    """Adjusted exponential moving average with span 7."""
    return windows.with_ema(load_daily_panel(spark, data_dir), "y", 7.0, "ema").select(*PANEL, "ema")


def ml_feature_set(spark, data_dir):
    """The 15-column model feature table, incomplete rows dropped."""
    return windows.ml_feature_set(load_daily_panel(spark, data_dir)).select(*PANEL, *windows.ml_feature_names())


def full_feature_set(spark, data_dir):
    """The 28-column feature table, every row kept."""
    return windows.full_feature_set(load_daily_panel(spark, data_dir))


# Splits and profiles --------------------------------------------------------

def last_n_rows(spark, data_dir):
    """The 30 most recent rows of every series, position 1 the latest."""
    return splits.last_rows(load_daily_panel(spark, data_dir), 30).select(*PANEL, "position")


def split_by_ratio(spark, data_dir):
    """First 80 percent of each series' rows train, the rest test."""
    return splits.split_by_ratio(load_daily_panel(spark, data_dir), 0.8).select(*PANEL, "split")


def split_last_n(spark, data_dir):
    """The last 30 rows of every series are its test set."""
    return splits.split_last_n(load_daily_panel(spark, data_dir), 30).select(*PANEL, "split")


def feature_summary(spark, data_dir):
    """Statistics and distinct counts of the calendar features over the panel."""
    return profile.feature_summary(load_daily_panel(spark, data_dir))


def data_health(spark, data_dir):
    """Missing values before and after filling, rows and date range per series."""
    return profile.data_health(load_daily_panel(spark, data_dir))


def weekday_seasonality(spark, data_dir):
    """Mean daily sales by weekday for every series."""
    return profile.weekday_seasonality(load_daily_panel(spark, data_dir))


def month_seasonality(spark, data_dir):
    """Mean daily sales by calendar month for every series."""
    return profile.month_seasonality(load_daily_panel(spark, data_dir))


def history_summary(spark, data_dir):
    """Rows, date range, min, max, mean and deviation of each filled series."""
    return profile.history_summary(load_daily_panel(spark, data_dir))


# Stored forecasts: accuracy, scenarios, requests ------------------------------

def _pairs(spark, data_dir):
    return evaluate.align_actuals(load_latest_forecasts(spark, data_dir), load_daily_panel(spark, data_dir))


def align_forecasts_actuals(spark, data_dir):
    """Each latest stored forecast paired with the actual of its series and day."""
    return _pairs(spark, data_dir)


def mae_by_model(spark, data_dir):
    return evaluate.mae_by_model(_pairs(spark, data_dir))


def rmse_by_model(spark, data_dir):
    return evaluate.rmse_by_model(_pairs(spark, data_dir))


def mape_masked(spark, data_dir):
    return evaluate.mape_masked(_pairs(spark, data_dir))


def mape_epsilon(spark, data_dir):
    return evaluate.mape_epsilon(_pairs(spark, data_dir))


def r2_by_model(spark, data_dir):
    return evaluate.r2_by_model(_pairs(spark, data_dir))


def forecast_metrics(spark, data_dir):
    return evaluate.forecast_metrics(_pairs(spark, data_dir))


def all_metrics(spark, data_dir):
    return evaluate.all_metrics(_pairs(spark, data_dir))


def metrics_matrix(spark, data_dir):
    return evaluate.metrics_matrix(_pairs(spark, data_dir))


def leaderboard(spark, data_dir):
    return evaluate.leaderboard(_pairs(spark, data_dir))


def best_model(spark, data_dir):
    return evaluate.best_model(_pairs(spark, data_dir))


def accuracy_by_model(spark, data_dir):
    return evaluate.pooled_accuracy(_pairs(spark, data_dir))


def forecast_summary(spark, data_dir):
    """Horizon, dates, total, mean, min and peak of each stored forecast run."""
    return profile.forecast_summary(load_latest_forecasts(spark, data_dir))


def spread_band(spark, data_dir):
    """Stored forecasts with a band of 1.96 * 0.2 * their spread over the horizon."""
    return scenario.spread_band(load_latest_forecasts(spark, data_dir))


def scenario_forecasts(spark, data_dir):
    """Stored forecasts under every valid what-if scenario."""
    return scenario.scenario_forecasts(load_latest_forecasts(spark, data_dir),
                                       read_table(spark, data_dir, "scenarios"))


def scenario_impact(spark, data_dir):
    """Percent change of each scenario's total against the base, per model and series."""
    return scenario.scenario_impact(scenario_forecasts(spark, data_dir))


def score_date_requests(spark, data_dir):
    """Point-forecast requests answered from stored forecasts with a 10 percent band."""
    served = scoring.serving_forecasts(load_latest_forecasts(spark, data_dir))
    return scoring.score_dates(read_table(spark, data_dir, "predict_requests"), served)


def score_horizon_requests(spark, data_dir):
    """Multi-day requests answered with uplift and a 15 percent band."""
    served = scoring.serving_forecasts(load_latest_forecasts(spark, data_dir))
    return scoring.score_horizons(read_table(spark, data_dir, "forecast_requests"), served)


def horizon_request_totals(spark, data_dir):
    """Total and mean predicted sales of every valid multi-day request."""
    served = scoring.serving_forecasts(load_latest_forecasts(spark, data_dir))
    return scoring.horizon_totals(read_table(spark, data_dir, "forecast_requests"), served)


# Moving-average forecasts -----------------------------------------------------


# ARIMA and the unit-root test -------------------------------------------------

def _arima_models(spark, data_dir, p=5, d=1):
    from panelcast.models import arima
    return arima.fit_arima(arima.clean_for_arima(load_daily_panel(spark, data_dir)), p, d)


def arima_fit(spark, data_dir):
    """ARIMA(5,1,0) by exact maximum likelihood for every cleaned series; written as a model table."""
    from panelcast.sources.uploads import write_table
    models = write_table(_arima_models(spark, data_dir), f"{run_dir(spark, 'arima_fit')}/models")
    return models.where(F.col("status") == "ok").select(
        *SERIES_KEYS, "ar", "sigma2", "loglik", "aic", "bic", "n_obs", "last_ds")


def arima_summary(spark, data_dir):
    """Coefficients with standard errors and fit statistics of every series' ARIMA(5,1,0)."""
    from panelcast.models import arima
    return arima.arima_summary(_arima_models(spark, data_dir))


def forecast_run(spark, data_dir):
    """Clean, fit ARIMA(5,1,0) per series, forecast 7 days with 95 percent bounds; write features,
    forecasts and a summary, and return the forecasts."""
    from panelcast.plans.jobs import run_forecast_job
    return run_forecast_job(load_daily_panel(spark, data_dir), run_dir(spark, "forecast_run"))


# Trend plus seasonality ---------------------------------------------------------


# Daily table, champions, exports and model tables ------------------------------


def export_forecast_csv(spark, data_dir):
    """Write the latest stored forecasts as CSV, one folder per model, and read them back."""
    from panelcast.functions.dates import iso_text
    from panelcast.sources.csv_io import read_csv, write_csv
    latest = load_latest_forecasts(spark, data_dir).select(
        "model", *SERIES_KEYS, iso_text("ds").alias("date"), "forecast", "lower_ci", "upper_ci")
    path = f"{run_dir(spark, 'export_forecast_csv')}/forecasts"
    write_csv(latest, path, partition_by=("model",))
    back = read_csv(spark, path, "store_id BIGINT, product_id BIGINT, date STRING, forecast DOUBLE, "
                                 "lower_ci DOUBLE, upper_ci DOUBLE, model STRING")
    return back.select("model", *SERIES_KEYS, "date", "forecast", "lower_ci", "upper_ci")


# Boosted trees ------------------------------------------------------------------

def _filled_split(spark, data_dir):
    from panelcast.models.arima import clean_for_arima
    from panelcast.session import cut_lineage
    return cut_lineage(splits.split_by_ratio(clean_for_arima(load_daily_panel(spark, data_dir)), 0.8))


# Model comparisons -----------------------------------------------------------------

def holdout_comparison(spark, data_dir):
    """ARIMA, boosted trees and the additive model scored on each series' last 30 rows, ranked by RMSE."""
    from panelcast.plans.jobs import holdout_comparison as compare
    return compare(load_daily_panel(spark, data_dir), 30)


def ratio_comparison(spark, data_dir):
    """Boosted trees against the additive model on a chronological 80/20 split."""
    from panelcast.plans.jobs import ratio_comparison as compare
    return compare(load_daily_panel(spark, data_dir), 0.8)


def train_and_register(spark, data_dir):
    """Fit ARIMA(5,1,0) per series on all but the last 30 rows, score and register it."""
    import datetime as dt
    from panelcast.plans.jobs import train_and_register as register
    return register(load_daily_panel(spark, data_dir), f"{run_dir(spark, 'train_and_register')}/models",
                    dt.datetime(2025, 1, 1), "arima", 30)


def winners_by_metric(spark, data_dir):
    """The winning model of every series by MAE, RMSE, MAPE and R-squared, on stored forecasts."""
    return evaluate.winners_by_metric(_pairs(spark, data_dir))


def accuracy_by_lead_time(spark, data_dir):
    """Error, bias and interval coverage of each model by the days between issue and forecast day."""
    return evaluate.accuracy_by_lead_time(read_table(spark, data_dir, "issued_forecasts"),
                                          load_daily_panel(spark, data_dir))


def accuracy_at_notice(spark, data_dir):
    """Accuracy of each model and series with the forecasts known 1, 7 and 30 days before the day forecast."""
    return evaluate.accuracy_at_notice(read_table(spark, data_dir, "issued_forecasts"), load_daily_panel(spark, data_dir))


def quartiles_by_level(spark, data_dir):
    """Approximate quartiles of daily sales in total, by store and by product, from one stored summary per series and month."""
    from panelcast.store import quantiles
    root = f"{run_dir(spark, 'quartiles_by_level')}/summaries"
    quantiles.summarize_months(load_daily_panel(spark, data_dir), root)
    return quantiles.quartiles_by_level(spark, root)


def reconciled_forecasts(spark, data_dir):
    """7-day forecasts of series, stores and the total that add up; written as a table."""
    from panelcast.plans.jobs import reconciled_forecasts as reconcile
    return up.write_table(reconcile(load_daily_panel(spark, data_dir)), f"{run_dir(spark, 'reconciled_forecasts')}/forecasts")


def forecast_by_level(spark, data_dir):
    """Total sales, each store's and each product's, 30 days ahead with ARIMA(1,1,1); written as a table."""
    from panelcast.plans.jobs import forecast_by_level as forecast
    from panelcast.sources.uploads import write_table
    table = write_table(forecast(load_daily_panel(spark, data_dir)), f"{run_dir(spark, 'forecast_by_level')}/forecasts")
    return table.select("level", "id", "step", "ds", "yhat", "yhat_lower", "yhat_upper", "ar", "ma", "sigma2", "loglik")


def infer_csv_schema(spark, data_dir):
    """One schema for all CSV files that stores send, saved for later reads, and the files that conflict with it."""
    from panelcast.sources import csv_schema
    files = read_table(spark, data_dir, "raw_files").where(F.lower("file_name").endswith(".csv"))
    folder = run_dir(spark, "infer_csv_schema")
    types = up.write_table(csv_schema.infer_types(files), f"{folder}/types")
    csv_schema.save_schema(types, f"{folder}/schema")
    return types


def load_raw_files(spark, data_dir):
    """One sales table from a mix of CSV files and workbooks; files that cannot be read are listed with a reason."""
    from panelcast.sources.raw_files import read_lines, sales_lines
    from panelcast.sources.uploads import write_table
    folder = run_dir(spark, "load_raw_files")
    lines = write_table(read_lines(read_table(spark, data_dir, "raw_files")), f"{folder}/lines")
    write_table(lines.where("reason IS NOT NULL").select("file_name", "reason"), f"{folder}/unread")
    return write_table(sales_lines(lines), f"{folder}/sales")


def ingest_excel_workbooks(spark, data_dir):
    """Every sheet of the workbooks that stores send; unreadable ones are listed with their problem."""
    from panelcast.sources.excel import decode_workbooks
    files = read_table(spark, data_dir, "raw_files").where(F.lower("file_name").endswith(".xlsx"))
    return decode_workbooks(files.withColumnRenamed("file_name", "path"), {
        "Date": "STRING", "Sales": "DOUBLE", "Store": "BIGINT", "Product": "BIGINT"})
