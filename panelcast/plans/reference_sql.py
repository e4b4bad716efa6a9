"""Reference SQL (DuckDB dialect) for the closed-form queries of :mod:`panelcast.plans.queries`.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what the query of the same name returns. The tests
run both and compare them. The SQL is written for clarity, not speed.
"""

# The daily panel: valid yyyy-M-d dates; per series and day the row of the
# latest upload (then greatest file name, then line number); NaN as null.
PANEL_CTE = """
panel AS (
  SELECT store_id, product_id, ds, y FROM (
    SELECT u.store_id, u.product_id,
           CAST(try_strptime(u.sale_date, '%Y-%m-%d') AS DATE) AS ds,
           CASE WHEN isnan(u.sales_amount) THEN NULL ELSE u.sales_amount END AS y,
           row_number() OVER (
             PARTITION BY u.store_id, u.product_id, CAST(try_strptime(u.sale_date, '%Y-%m-%d') AS DATE)
             ORDER BY f.uploaded_at DESC NULLS LAST, u.file_name DESC, u.line_no DESC) AS rn
    FROM sales_upload u LEFT JOIN upload_files f ON u.file_name = f.file_name
    WHERE regexp_full_match(u.sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND try_strptime(u.sale_date, '%Y-%m-%d') IS NOT NULL)
  WHERE rn = 1)"""

# The latest stored forecast per model, series and day.
LATEST_CTE = """
latest AS (
  SELECT model, store_id, product_id, ds, forecast, lower_ci, upper_ci FROM (
    SELECT *, row_number() OVER (PARTITION BY model, store_id, product_id, ds
                                 ORDER BY issued_at DESC, forecast_id DESC) AS rn
    FROM issued_forecasts)
  WHERE rn = 1)"""

PAIRS_CTE = PANEL_CTE + "," + LATEST_CTE + """,
pairs AS (
  SELECT l.model, l.store_id, l.product_id, l.ds, p.y AS y_true, l.forecast AS y_pred
  FROM latest l JOIN panel p USING (store_id, product_id, ds)
  WHERE p.y IS NOT NULL AND l.forecast IS NOT NULL)"""

# Per model and series: the sums every accuracy metric derives from.
METRIC_CTE = PAIRS_CTE + """,
m AS (
  SELECT model, store_id, product_id, count(*) AS n_pairs,
         avg(abs(y_true - y_pred)) AS mae,
         avg((y_true - y_pred) * (y_true - y_pred)) AS mse,
         100 * avg(CASE WHEN y_true <> 0 THEN abs((y_true - y_pred) / y_true) END) AS mape_masked,
         100 * avg(abs((y_true - y_pred) / CASE WHEN y_true = 0 THEN 1e-10 ELSE y_true END)) AS mape_epsilon,
         sum((y_true - y_pred) * (y_true - y_pred)) AS sse,
         var_pop(y_true) AS var_y
  FROM pairs GROUP BY ALL)"""

R2 = "CASE WHEN var_y > 0 THEN 1 - mse / var_y END"
R2_CONST = "CASE WHEN var_y > 0 THEN 1 - mse / var_y WHEN sse = 0 THEN 1.0 ELSE 0.0 END"


def r4(x):
    return f"round_even(({x}) * 10000, 0) / 10000"


def r2dp(x):
    return f"round_even(({x}) * 100, 0) / 100"


W_SERIES = "PARTITION BY store_id, product_id ORDER BY ds"

UPLOAD_FILE_AUDIT = """
WITH c AS (SELECT file_name, count(*) AS n FROM sales_upload GROUP BY 1)
SELECT f.file_name,
  CASE WHEN NOT lower(f.file_name) LIKE '%.csv' THEN 'not_csv'
       WHEN f.size_bytes > 104857600 THEN 'too_large'
       WHEN coalesce(c.n, 0) = 0 THEN 'empty'
       WHEN len(string_split(f.header_line, ',')) < 2 THEN 'too_few_columns' END AS reason,
  coalesce(c.n, 0) AS rows
FROM upload_files f LEFT JOIN c USING (file_name)"""

UPLOAD_FILE_AUDIT_SQL = f"SELECT file_name, reason IS NULL AS ok, reason, rows FROM ({UPLOAD_FILE_AUDIT})"

_CLASSIFIED = f"""
WITH audit AS ({UPLOAD_FILE_AUDIT}),
rows AS (SELECT DISTINCT * FROM sales_upload),
classified AS (
  SELECT r.*, CAST(try_strptime(r.sale_date, '%Y-%m-%d') AS DATE) AS ds,
    coalesce(a.reason,
      CASE WHEN r.sale_date IS NULL OR NOT regexp_full_match(r.sale_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                OR try_strptime(r.sale_date, '%Y-%m-%d') IS NULL THEN 'bad_date' END) AS reason
  FROM rows r LEFT JOIN audit a USING (file_name))"""

INGEST_SALES_UPLOADS_SQL = _CLASSIFIED + """
SELECT file_name, line_no, store_id, product_id, ds,
       CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS y
FROM classified WHERE reason IS NULL"""

QUARANTINE_SALES_ROWS_SQL = _CLASSIFIED + """
SELECT file_name, line_no, reason, sale_date AS raw_date, sales_amount, store_id, product_id
FROM classified WHERE reason IS NOT NULL"""

MERGE_DAILY_SALES_SQL = _CLASSIFIED + """,
acc AS (SELECT c.store_id, c.product_id, c.ds, CASE WHEN isnan(c.sales_amount) THEN NULL ELSE c.sales_amount END AS y,
               c.file_name, c.line_no, f.uploaded_at
        FROM classified c JOIN upload_files f USING (file_name) WHERE c.reason IS NULL)
SELECT store_id, product_id, ds, y, file_name, line_no, uploaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id, ds
                               ORDER BY uploaded_at DESC, file_name DESC, line_no DESC) AS k FROM acc) WHERE k = 1"""

EXPORT_FORECAST_CSV_SQL = "WITH " + LATEST_CTE + """
SELECT model, store_id, product_id, strftime(ds, '%Y-%m-%d') AS date, forecast, lower_ci, upper_ci FROM latest"""

DROP_REPEATED_ROWS_SQL = "SELECT DISTINCT * FROM sales_upload"

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM sales_upload
WHERE file_name IS NOT NULL AND line_no IS NOT NULL AND sale_date IS NOT NULL AND sales_amount IS NOT NULL
  AND NOT isnan(sales_amount) AND store_id IS NOT NULL AND product_id IS NOT NULL"""

CLEAN_UPLOAD_TABLE_SQL = """
WITH r AS (
  SELECT DISTINCT file_name, line_no, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS ds,
         CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS sales_amount, store_id, product_id
  FROM sales_upload
  WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL)
SELECT file_name, line_no, ds,
       last_value(sales_amount IGNORE NULLS) OVER (PARTITION BY store_id, product_id ORDER BY ds, file_name, line_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sales_amount, store_id, product_id
FROM r"""

LIST_STORES_SQL = """
SELECT store_id, count(DISTINCT product_id) AS n_products, count(*) AS n_rows FROM sales_upload GROUP BY 1"""

TABLE_PROFILE_SQL = """
SELECT * FROM (VALUES
  (1, 'file_name', 'string', (SELECT count(*) FROM sales_upload), (SELECT count(*) FROM sales_upload WHERE file_name IS NULL)),
  (2, 'line_no', 'int', (SELECT count(*) FROM sales_upload), (SELECT count(*) FROM sales_upload WHERE line_no IS NULL)),
  (3, 'sale_date', 'string', (SELECT count(*) FROM sales_upload), (SELECT count(*) FROM sales_upload WHERE sale_date IS NULL)),
  (4, 'sales_amount', 'double', (SELECT count(*) FROM sales_upload),
      (SELECT count(*) FROM sales_upload WHERE sales_amount IS NULL OR isnan(sales_amount))),
  (5, 'store_id', 'bigint', (SELECT count(*) FROM sales_upload), (SELECT count(*) FROM sales_upload WHERE store_id IS NULL)),
  (6, 'product_id', 'bigint', (SELECT count(*) FROM sales_upload), (SELECT count(*) FROM sales_upload WHERE product_id IS NULL))
) t(position, "column", type, n_rows, n_nulls)"""


def _describe(col, source, name=None, extra=""):
    name = name or col
    v = f"CAST({col} AS DOUBLE)"
    return (f"SELECT '{name}' AS \"column\", count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max{extra} FROM {source}")


DESCRIBE_TABLE_SQL = " UNION ALL ".join([
    _describe("line_no", "sales_upload"),
    _describe("CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END", "sales_upload", "sales_amount"),
    _describe("store_id", "sales_upload"),
    _describe("product_id", "sales_upload"),
])

_P = "WITH " + PANEL_CTE + "\n"

FILL_FORWARD_SQL = _P + f"""
SELECT store_id, product_id, ds,
  last_value(y IGNORE NULLS) OVER ({W_SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y FROM panel"""

FILL_BACKWARD_SQL = _P + f"""
SELECT store_id, product_id, ds,
  first_value(y IGNORE NULLS) OVER ({W_SERIES} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS y FROM panel"""

FILL_TARGET_SQL = _P + f"""
SELECT store_id, product_id, ds, coalesce(
  last_value(y IGNORE NULLS) OVER ({W_SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value(y IGNORE NULLS) OVER ({W_SERIES} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS y FROM panel"""

FILL_MEAN_SQL = _P + """
SELECT store_id, product_id, ds, coalesce(y, avg(y) OVER (PARTITION BY store_id, product_id)) AS y FROM panel"""

FILL_MEDIAN_SQL = _P + """
SELECT store_id, product_id, ds, coalesce(y, quantile_cont(y, 0.5) OVER (PARTITION BY store_id, product_id)) AS y
FROM panel"""

FILL_MISSING_DAYS_SQL = _P + """,
b AS (SELECT store_id, product_id, min(ds) AS lo, max(ds) AS hi FROM panel GROUP BY 1, 2),
g AS (SELECT store_id, product_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM b)
SELECT g.store_id, g.product_id, g.ds, p.y, p.ds IS NULL AS added
FROM g LEFT JOIN panel p USING (store_id, product_id, ds)"""

OUTLIERS_IQR_SQL = _P + """,
q AS (SELECT store_id, product_id, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM panel GROUP BY 1, 2)
SELECT p.store_id, p.product_id, p.ds, p.y, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM panel p JOIN q USING (store_id, product_id)
WHERE p.y >= q1 - 1.5 * (q3 - q1) AND p.y <= q3 + 1.5 * (q3 - q1)"""

OUTLIERS_ZSCORE_SQL = _P + """,
s AS (SELECT store_id, product_id, avg(y) AS m, stddev_pop(y) AS sd FROM panel GROUP BY 1, 2)
SELECT p.store_id, p.product_id, p.ds, p.y FROM panel p JOIN s USING (store_id, product_id)
WHERE p.y IS NOT NULL AND (s.sd = 0 OR abs(p.y - s.m) / s.sd < 3)"""

CALENDAR_FEATURES_SQL = _P + """
SELECT store_id, product_id, ds, y, year(ds) AS year, month(ds) AS month, day(ds) AS day,
  isodow(ds) - 1 AS day_of_week, dayofyear(ds) AS day_of_year, weekofyear(ds) AS week_of_year,
  quarter(ds) AS quarter, CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN day(ds) = 1 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN ds = last_day(ds) THEN 1 ELSE 0 END AS is_month_end
FROM panel"""

FUTURE_DATE_GRID_SQL = _P + """,
s AS (SELECT store_id, product_id, CAST(max(ds) + 1 AS DATE) AS s FROM panel GROUP BY 1, 2),
steps AS (SELECT s.*, unnest(range(1, 31)) AS step FROM s)
SELECT store_id, product_id, 'D' AS freq, step, CAST(s + CAST(step - 1 AS INTEGER) AS DATE) AS ds FROM steps
UNION ALL
SELECT store_id, product_id, 'W', step, CAST(s + CAST((7 - isodow(s)) % 7 + 7 * (step - 1) AS INTEGER) AS DATE) FROM steps
UNION ALL
SELECT store_id, product_id, 'M', step, CAST(last_day(s + to_months(CAST(step - 1 AS INTEGER))) AS DATE) FROM steps"""

LAG_FEATURES_SQL = _P + f"""
SELECT store_id, product_id, ds, y, lag(y, 1) OVER ({W_SERIES}) AS sales_lag_1,
  lag(y, 7) OVER ({W_SERIES}) AS sales_lag_7, lag(y, 30) OVER ({W_SERIES}) AS sales_lag_30 FROM panel"""


def _full(stat, n, alias):
    fr = f"OVER ({W_SERIES} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(y) {fr} = {n} THEN {stat}(y) {fr} END AS {alias}"


ROLLING_MEAN_STD_SQL = _P + f"""
SELECT store_id, product_id, ds, y, {_full('avg', 7, 'rolling_mean_7')}, {_full('stddev_samp', 7, 'rolling_std_7')}
FROM panel"""

_ROLLING = ", ".join(
    _full(fn, n, f"y_rolling_{st}_{n}")
    for n in (7, 14, 30) for st, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max")))

ROLLING_STATS_SQL = _P + f"SELECT store_id, product_id, ds, y, {_ROLLING} FROM panel"

_EXPANDING = (f"avg(y) OVER ({W_SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y_expanding_mean, "
              f"stddev_samp(y) OVER ({W_SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y_expanding_std")

EXPANDING_STATS_SQL = _P + f"SELECT store_id, product_id, ds, y, {_EXPANDING} FROM panel"

SIMPLE_MOVING_AVERAGE_SQL = _P + f"SELECT store_id, product_id, ds, y, {_full('avg', 7, 'sma_7')} FROM panel"

WEIGHTED_MOVING_AVERAGE_SQL = _P + f"""
SELECT store_id, product_id, ds, y,
  0.2 * lag(y, 2) OVER ({W_SERIES}) + 0.3 * lag(y, 1) OVER ({W_SERIES}) + 0.5 * y AS wma FROM panel"""

# The adjusted average by its recurrence: S = b*S + y and W = b*W + 1 on rows with a value.
_EMA_RECURSION = """
base AS (SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY ds) AS pos FROM {src}),
rec(store_id, product_id, pos, s, w) AS (
  SELECT store_id, product_id, pos, CAST(coalesce(y, 0) AS DOUBLE), CAST(CASE WHEN y IS NULL THEN 0 ELSE 1 END AS DOUBLE)
  FROM base WHERE pos = 1
  UNION ALL
  SELECT b.store_id, b.product_id, b.pos, 0.75 * r.s + coalesce(b.y, 0),
         0.75 * r.w + CASE WHEN b.y IS NULL THEN 0 ELSE 1 END
  FROM rec r JOIN base b ON b.store_id = r.store_id AND b.product_id = r.product_id AND b.pos = r.pos + 1),
ema AS (SELECT b.store_id, b.product_id, b.ds, b.y, b.pos, CASE WHEN r.w > 0 THEN r.s / r.w END AS ema
        FROM base b JOIN rec r USING (store_id, product_id, pos))"""

EXPONENTIAL_MOVING_AVERAGE_SQL = "WITH RECURSIVE " + PANEL_CTE + "," + _EMA_RECURSION.format(src="panel") + """
SELECT store_id, product_id, ds, y, ema FROM ema"""

_CAL = """year(ds) AS year, month(ds) AS month, day(ds) AS day, isodow(ds) - 1 AS day_of_week,
  dayofyear(ds) AS day_of_year, weekofyear(ds) AS week_of_year, quarter(ds) AS quarter,
  CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS is_weekend, CASE WHEN day(ds) = 1 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN ds = last_day(ds) THEN 1 ELSE 0 END AS is_month_end"""

ML_FEATURE_SET_SQL = _P + f"""
SELECT * FROM (
  SELECT store_id, product_id, ds, y, {_CAL},
    lag(y, 1) OVER ({W_SERIES}) AS sales_lag_1, lag(y, 7) OVER ({W_SERIES}) AS sales_lag_7,
    lag(y, 30) OVER ({W_SERIES}) AS sales_lag_30,
    {_full('avg', 7, 'rolling_mean_7')}, {_full('stddev_samp', 7, 'rolling_std_7')}
  FROM panel)
WHERE COLUMNS(*) IS NOT NULL"""

FULL_FEATURE_SET_SQL = _P + f"""
SELECT store_id, product_id, ds, y, {_CAL},
  lag(y, 1) OVER ({W_SERIES}) AS y_lag_1, lag(y, 7) OVER ({W_SERIES}) AS y_lag_7,
  lag(y, 14) OVER ({W_SERIES}) AS y_lag_14, lag(y, 30) OVER ({W_SERIES}) AS y_lag_30,
  {_ROLLING}, {_EXPANDING}
FROM panel"""

LAST_N_ROWS_SQL = _P + """
SELECT * FROM (SELECT store_id, product_id, ds, y,
  row_number() OVER (PARTITION BY store_id, product_id ORDER BY ds DESC) AS position FROM panel) WHERE position <= 30"""

SPLIT_BY_RATIO_SQL = _P + f"""
SELECT store_id, product_id, ds, y,
  CASE WHEN row_number() OVER ({W_SERIES}) <= floor(count(*) OVER (PARTITION BY store_id, product_id) * CAST(0.8 AS DOUBLE))
       THEN 'train' ELSE 'test' END AS split FROM panel"""

SPLIT_LAST_N_SQL = _P + """
SELECT store_id, product_id, ds, y,
  CASE WHEN row_number() OVER (PARTITION BY store_id, product_id ORDER BY ds DESC) <= 30 THEN 'test' ELSE 'train' END AS split
FROM panel"""

FEATURE_SUMMARY_SQL = "WITH " + PANEL_CTE + f", cal AS (SELECT {_CAL} FROM panel)\n" + " UNION ALL ".join(
    _describe(c, "cal", extra=f", count(DISTINCT {c}) AS unique_values").replace('"column"', "feature")
    for c in ("year", "month", "day", "day_of_week", "day_of_year", "week_of_year", "quarter", "is_weekend",
              "is_month_start", "is_month_end"))

DATA_HEALTH_SQL = _P + """
SELECT store_id, product_id, count(*) AS n_rows, count(*) - count(y) AS nulls_before,
  CASE WHEN count(y) = 0 THEN count(*) ELSE 0 END AS nulls_after, min(ds) AS first_ds, max(ds) AS last_ds
FROM panel GROUP BY 1, 2"""

WEEKDAY_SEASONALITY_SQL = _P + """
SELECT store_id, product_id, isodow(ds) - 1 AS day_of_week, dayname(ds) AS day_name, avg(y) AS mean_y
FROM panel GROUP BY ALL"""

MONTH_SEASONALITY_SQL = _P + """
SELECT store_id, product_id, month(ds) AS month, strftime(ds, '%b') AS month_name, avg(y) AS mean_y
FROM panel GROUP BY ALL"""

_FILLED = f"""filled AS (SELECT store_id, product_id, ds, coalesce(
  last_value(y IGNORE NULLS) OVER ({W_SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value(y IGNORE NULLS) OVER ({W_SERIES} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS y FROM panel)"""

HISTORY_SUMMARY_SQL = "WITH " + PANEL_CTE + ", " + _FILLED + """
SELECT store_id, product_id, count(*) AS n_rows, min(ds) AS first_ds, max(ds) AS last_ds, min(y) AS min,
  max(y) AS max, avg(y) AS mean, stddev_samp(y) AS std FROM filled GROUP BY 1, 2"""

ALIGN_FORECASTS_ACTUALS_SQL = "WITH " + PAIRS_CTE + " SELECT * FROM pairs"

_M = "WITH " + METRIC_CTE + "\n"

MAE_BY_MODEL_SQL = _M + "SELECT model, store_id, product_id, n_pairs, mae FROM m"
RMSE_BY_MODEL_SQL = _M + "SELECT model, store_id, product_id, n_pairs, mse, sqrt(mse) AS rmse FROM m"
MAPE_MASKED_SQL = _M + "SELECT model, store_id, product_id, n_pairs, mape_masked AS mape FROM m"
MAPE_EPSILON_SQL = _M + "SELECT model, store_id, product_id, n_pairs, mape_epsilon AS mape FROM m"
R2_BY_MODEL_SQL = _M + f"SELECT model, store_id, product_id, n_pairs, {R2} AS r2 FROM m"

FORECAST_METRICS_SQL = _M + f"""
SELECT model, store_id, product_id, n_pairs, {r4('mae')} AS mae, {r4('sqrt(mse)')} AS rmse,
  CASE WHEN mape_masked IS NULL THEN 'N/A' ELSE printf('%.2f%%', mape_masked) END AS mape,
  {r4('mape_masked')} AS mape_value, {r4(R2)} AS r2 FROM m"""

ALL_METRICS_SQL = _M + f"""
SELECT model, store_id, product_id, n_pairs, mae, mse, sqrt(mse) AS rmse, mape_epsilon AS mape, {R2_CONST} AS r2
FROM m"""

METRICS_MATRIX_SQL = _M + f"""
SELECT model, store_id, product_id, n_pairs, {r4('mae')} AS mae, {r4('mse')} AS mse, {r4('sqrt(mse)')} AS rmse,
  {r4('mape_epsilon')} AS mape, {r4(R2_CONST)} AS r2 FROM m"""

_RANKED = _M + f""",
r AS (SELECT model, store_id, product_id, {r4('mae')} AS mae, {r4('sqrt(mse)')} AS rmse,
        {r4('mape_masked')} AS mape, {r4(R2)} AS r2 FROM m)
"""

LEADERBOARD_SQL = _RANKED.replace("WITH ", "WITH ", 1) + """
SELECT model, store_id, product_id,
  CAST(row_number() OVER (PARTITION BY store_id, product_id ORDER BY rmse, model) AS INTEGER) AS rank,
  mae, rmse, mape, r2 FROM r"""

BEST_MODEL_SQL = _RANKED + """
SELECT store_id, product_id, model, rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY rmse, model) AS k FROM r) WHERE k = 1"""

CHAMPION_REGISTRY_SQL = _RANKED + """
SELECT store_id, product_id, model, mae, rmse, mape AS mape_value, r2, true AS is_champion FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY rmse, model) AS k FROM r) WHERE k = 1"""

ACCURACY_BY_MODEL_SQL = "WITH " + PAIRS_CTE + """
SELECT model, count(DISTINCT (store_id, product_id)) AS n_series, count(*) AS n_pairs,
  avg(abs(y_true - y_pred)) AS mae, sqrt(avg((y_true - y_pred) * (y_true - y_pred))) AS rmse,
  100 * avg(CASE WHEN y_true <> 0 THEN abs((y_true - y_pred) / y_true) END) AS mape,
  CASE WHEN var_pop(y_true) > 0 THEN 1 - avg((y_true - y_pred) * (y_true - y_pred)) / var_pop(y_true) END AS r2
FROM pairs GROUP BY 1"""

_L = "WITH " + LATEST_CTE + "\n"

FORECAST_SUMMARY_SQL = _L + """
SELECT model, store_id, product_id, count(*) AS horizon, min(ds) AS first_ds, max(ds) AS last_ds,
  sum(forecast) AS total, avg(forecast) AS mean, min(forecast) AS min, max(forecast) AS peak
FROM latest GROUP BY ALL"""

SPREAD_BAND_SQL = _L + """
SELECT model, store_id, product_id, ds, forecast,
  forecast - 1.96 * 0.2 * stddev_pop(forecast) OVER (PARTITION BY model, store_id, product_id) AS lower,
  forecast + 1.96 * 0.2 * stddev_pop(forecast) OVER (PARTITION BY model, store_id, product_id) AS upper
FROM latest WHERE forecast IS NOT NULL"""

_SCN = _L + """,
s AS (SELECT scenario_id, (1 + uplift_pct / 100) * (1 + coalesce(trend_pct, 0) / 100) AS factor FROM scenarios
      WHERE uplift_pct BETWEEN -30 AND 50 AND coalesce(trend_pct, 0) BETWEEN -20 AND 20),
adj AS (
  SELECT s.scenario_id, l.model, l.store_id, l.product_id, l.ds,
    """ + r2dp("l.forecast * s.factor") + """ AS yhat, """ + r2dp("l.lower_ci * s.factor") + """ AS yhat_lower,
    """ + r2dp("l.upper_ci * s.factor") + """ AS yhat_upper, """ + r2dp("l.forecast") + """ AS yhat_base
  FROM latest l, s WHERE l.forecast IS NOT NULL)
"""

SCENARIO_FORECASTS_SQL = _SCN + "SELECT * FROM adj"

SCENARIO_IMPACT_SQL = _SCN + """
SELECT scenario_id, model, store_id, product_id,
  CASE WHEN sum(yhat_base) <> 0 THEN 100 * (sum(yhat) - sum(yhat_base)) / sum(yhat_base) END AS impact_pct
FROM adj GROUP BY ALL"""

_VALID_DATE = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL"

SCORE_DATE_REQUESTS_SQL = _L + f""",
a AS (SELECT store_id, product_id, ds, forecast AS f FROM latest WHERE model = 'additive' AND forecast IS NOT NULL),
r AS (SELECT request_id, CASE WHEN {_VALID_DATE.format(c='req_date')} THEN CAST(try_strptime(req_date, '%Y-%m-%d') AS DATE) END AS ds,
        store_id, product_id FROM predict_requests)
SELECT r.request_id, r.ds, r.store_id, r.product_id, {r2dp('a.f')} AS prediction, {r2dp('0.9 * a.f')} AS lower,
  {r2dp('1.1 * a.f')} AS upper,
  CASE WHEN r.ds IS NULL THEN 'invalid_date' WHEN a.f IS NULL THEN 'no_forecast' END AS error
FROM r LEFT JOIN a ON a.store_id = r.store_id AND a.product_id = r.product_id AND a.ds = r.ds"""

_HORIZON = _L + f""",
a AS (SELECT store_id, product_id, ds, forecast AS f FROM latest WHERE model = 'additive' AND forecast IS NOT NULL),
q AS (SELECT request_id, store_id, product_id, days, coalesce(promotional_uplift, 0) AS u,
        CASE WHEN {_VALID_DATE.format(c='start_date')} THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start
      FROM forecast_requests),
v AS (SELECT * FROM q WHERE start IS NOT NULL AND days BETWEEN 1 AND 365 AND u BETWEEN -50 AND 100),
st AS (SELECT v.*, unnest(range(1, days + 1)) AS step FROM v),
j AS (SELECT st.request_id, CAST(st.step AS INTEGER) AS step, CAST(st.start + CAST(st.step - 1 AS INTEGER) AS DATE) AS ds, st.days,
        a.f * (1 + st.u / 100) AS adjusted, a.f
      FROM st LEFT JOIN a ON a.store_id = st.store_id AND a.product_id = st.product_id
                         AND a.ds = CAST(st.start + CAST(st.step - 1 AS INTEGER) AS DATE))
"""

SCORE_HORIZON_REQUESTS_SQL = _HORIZON + f"""
SELECT request_id, step, ds, {r2dp('adjusted')} AS prediction, {r2dp('0.85 * adjusted')} AS lower,
  {r2dp('1.15 * adjusted')} AS upper, CASE WHEN f IS NOT NULL THEN dayname(ds) END AS day_name,
  CASE WHEN f IS NULL THEN 'no_forecast' END AS error FROM j
UNION ALL
SELECT request_id, NULL, NULL, NULL, NULL, NULL, NULL, 'invalid_request' FROM q
WHERE NOT (start IS NOT NULL AND coalesce(days BETWEEN 1 AND 365, false) AND u BETWEEN -50 AND 100)"""

HORIZON_REQUEST_TOTALS_SQL = _HORIZON + f"""
SELECT request_id, any_value(days) AS n_days, count(f) AS n_forecast, {r2dp('sum(adjusted)')} AS total,
  {r2dp('avg(adjusted)')} AS average FROM j GROUP BY 1"""

FORECAST_SMA_SQL = _P + """,
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY ds DESC) AS k FROM panel)
      WHERE k <= 7),
lv AS (SELECT store_id, product_id, avg(y) AS yhat, max(ds) AS last_ds FROM t GROUP BY 1, 2)
SELECT store_id, product_id, CAST(step AS INTEGER) AS step, CAST(last_ds + CAST(step AS INTEGER) AS DATE) AS ds, yhat
FROM (SELECT lv.*, unnest(range(1, 31)) AS step FROM lv)"""

FORECAST_EMA_SQL = "WITH RECURSIVE " + PANEL_CTE + "," + _EMA_RECURSION.format(src="panel") + """,
lv AS (SELECT store_id, product_id, arg_max(ema, pos) AS yhat, max(ds) AS last_ds FROM ema GROUP BY 1, 2)
SELECT store_id, product_id, CAST(step AS INTEGER) AS step, CAST(last_ds + CAST(step AS INTEGER) AS DATE) AS ds, yhat
FROM (SELECT lv.*, unnest(range(1, 31)) AS step FROM lv)"""

STORE_SALES_FORECAST_SQL = _P + """,
st AS (SELECT store_id, ds, sum(y) AS y FROM panel GROUP BY 1, 2),
f AS (SELECT store_id, ds, coalesce(
  last_value(y IGNORE NULLS) OVER (PARTITION BY store_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value(y IGNORE NULLS) OVER (PARTITION BY store_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS y
  FROM st),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY ds DESC) AS k FROM f) WHERE k <= 7),
lv AS (SELECT store_id, avg(y) AS yhat, max(ds) AS last_ds FROM t GROUP BY 1)
SELECT store_id, CAST(step AS INTEGER) AS step, CAST(last_ds + CAST(step AS INTEGER) AS DATE) AS ds, yhat
FROM (SELECT lv.*, unnest(range(1, 8)) AS step FROM lv)"""

MOVING_AVERAGE_BACKTEST_SQL = "WITH RECURSIVE " + PANEL_CTE + ", " + _FILLED + """,
k AS (SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY ds DESC) AS back FROM filled
      WHERE y IS NOT NULL),
train AS (SELECT store_id, product_id, ds, y FROM k WHERE back > 30),
test AS (SELECT store_id, product_id, ds, y FROM k WHERE back <= 30),
""" + _EMA_RECURSION.format(src="train") + """,
lv AS (
  SELECT store_id, product_id, 'ema' AS model, arg_max(ema, pos) AS yhat, max(ds) AS last_ds FROM ema GROUP BY 1, 2
  UNION ALL
  SELECT store_id, product_id, 'sma', avg(y), max(ds) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY ds DESC) AS j FROM train) WHERE j <= 7
  GROUP BY 1, 2),
pr AS (SELECT t.store_id, t.product_id, lv.model, t.y - lv.yhat AS e FROM lv JOIN test t
       ON t.store_id = lv.store_id AND t.product_id = lv.product_id
       AND t.ds > lv.last_ds AND t.ds <= lv.last_ds + 30),
mm AS (SELECT store_id, product_id, model, count(*) AS n_pairs, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
       FROM pr GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY store_id, product_id ORDER BY rmse, model) AS INTEGER) AS rank FROM mm"""

# Query name -> reference SQL.
WINNERS_BY_METRIC_SQL = f"""
WITH scores AS (
  SELECT store_id, product_id, model, unnest(['mae', 'rmse', 'mape_value', 'r2']) AS metric,
         unnest([mae, rmse, mape_value, r2]) AS score FROM ({FORECAST_METRICS_SQL})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id, metric
                               ORDER BY CASE WHEN metric = 'r2' THEN -score ELSE score END, model) AS rn
  FROM scores WHERE score IS NOT NULL)
SELECT store_id, product_id, metric, model, score FROM ranked WHERE rn = 1"""

ACCURACY_BY_LEAD_TIME_SQL = f"""
WITH {PANEL_CTE}
SELECT model, date_diff('day', CAST(issued_at AS DATE), ds) AS lead_days, count(*) AS n_pairs,
       avg(abs(forecast - y)) AS mae, avg(forecast - y) AS bias,
       count(*) FILTER (lower_ci IS NOT NULL AND upper_ci IS NOT NULL) AS n_bounded,
       avg(CASE WHEN lower_ci IS NULL OR upper_ci IS NULL THEN NULL
                WHEN lower_ci <= y AND y <= upper_ci THEN 1.0 ELSE 0.0 END) AS coverage
FROM issued_forecasts JOIN panel USING (store_id, product_id, ds)
WHERE forecast IS NOT NULL AND y IS NOT NULL GROUP BY ALL"""

CALENDAR_BASIC_SQL = f"""
WITH {PANEL_CTE}
SELECT store_id, product_id, ds, y, year(ds) AS year, month(ds) AS month, isodow(ds) - 1 AS day_of_week FROM panel"""

# Forecasts as known some days before the day forecast: the latest issue by then, whatever came later.
ACCURACY_AT_NOTICE_SQL = "WITH " + PANEL_CTE + """,
known AS (
  SELECT i.*, n.notice_days, row_number() OVER (PARTITION BY model, store_id, product_id, ds, notice_days
                                                ORDER BY issued_at DESC, forecast_id DESC) AS rn
  FROM issued_forecasts i, (SELECT unnest([1, 7, 30]) AS notice_days) n
  WHERE issued_at <= ds - to_days(n.notice_days::INT))
SELECT k.model, k.store_id, k.product_id, k.notice_days, count(*) AS n_pairs, avg(abs(forecast - y)) AS mae,
       sqrt(avg((forecast - y) * (forecast - y))) AS rmse, avg(forecast - y) AS bias
FROM known k JOIN panel p USING (store_id, product_id, ds)
WHERE rn = 1 AND y IS NOT NULL AND forecast IS NOT NULL AND NOT isnan(forecast) GROUP BY ALL"""

REFERENCE_SQL = {
    "upload_file_audit": UPLOAD_FILE_AUDIT_SQL,
    "ingest_sales_uploads": INGEST_SALES_UPLOADS_SQL,
    "quarantine_sales_rows": QUARANTINE_SALES_ROWS_SQL,
    "drop_repeated_rows": DROP_REPEATED_ROWS_SQL,
    "export_forecast_csv": EXPORT_FORECAST_CSV_SQL,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
    "clean_upload_table": CLEAN_UPLOAD_TABLE_SQL,
    "list_stores": LIST_STORES_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "describe_table": DESCRIBE_TABLE_SQL,
    "fill_forward": FILL_FORWARD_SQL,
    "fill_backward": FILL_BACKWARD_SQL,
    "fill_target": FILL_TARGET_SQL,
    "fill_mean": FILL_MEAN_SQL,
    "fill_median": FILL_MEDIAN_SQL,
    "fill_missing_days": FILL_MISSING_DAYS_SQL,
    "outliers_iqr": OUTLIERS_IQR_SQL,
    "outliers_zscore": OUTLIERS_ZSCORE_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "future_date_grid": FUTURE_DATE_GRID_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "rolling_mean_std": ROLLING_MEAN_STD_SQL,
    "rolling_stats": ROLLING_STATS_SQL,
    "expanding_stats": EXPANDING_STATS_SQL,
    "simple_moving_average": SIMPLE_MOVING_AVERAGE_SQL,
    "weighted_moving_average": WEIGHTED_MOVING_AVERAGE_SQL,
    "exponential_moving_average": EXPONENTIAL_MOVING_AVERAGE_SQL,
    "ml_feature_set": ML_FEATURE_SET_SQL,
    "full_feature_set": FULL_FEATURE_SET_SQL,
    "last_n_rows": LAST_N_ROWS_SQL,
    "split_by_ratio": SPLIT_BY_RATIO_SQL,
    "split_last_n": SPLIT_LAST_N_SQL,
    "feature_summary": FEATURE_SUMMARY_SQL,
    "data_health": DATA_HEALTH_SQL,
    "weekday_seasonality": WEEKDAY_SEASONALITY_SQL,
    "month_seasonality": MONTH_SEASONALITY_SQL,
    "history_summary": HISTORY_SUMMARY_SQL,
    "align_forecasts_actuals": ALIGN_FORECASTS_ACTUALS_SQL,
    "mae_by_model": MAE_BY_MODEL_SQL,
    "rmse_by_model": RMSE_BY_MODEL_SQL,
    "mape_masked": MAPE_MASKED_SQL,
    "mape_epsilon": MAPE_EPSILON_SQL,
    "r2_by_model": R2_BY_MODEL_SQL,
    "forecast_metrics": FORECAST_METRICS_SQL,
    "all_metrics": ALL_METRICS_SQL,
    "metrics_matrix": METRICS_MATRIX_SQL,
    "leaderboard": LEADERBOARD_SQL,
    "best_model": BEST_MODEL_SQL,
    "accuracy_by_model": ACCURACY_BY_MODEL_SQL,
    "forecast_summary": FORECAST_SUMMARY_SQL,
    "spread_band": SPREAD_BAND_SQL,
    "scenario_forecasts": SCENARIO_FORECASTS_SQL,
    "scenario_impact": SCENARIO_IMPACT_SQL,
    "score_date_requests": SCORE_DATE_REQUESTS_SQL,
    "score_horizon_requests": SCORE_HORIZON_REQUESTS_SQL,
    "horizon_request_totals": HORIZON_REQUEST_TOTALS_SQL,
    "winners_by_metric": WINNERS_BY_METRIC_SQL,
    "accuracy_at_notice": ACCURACY_AT_NOTICE_SQL,
    "accuracy_by_lead_time": ACCURACY_BY_LEAD_TIME_SQL,
    "calendar_basic": CALENDAR_BASIC_SQL,
}
