"""The daily sales panel: one row per series and day, the latest upload winning.

A series is a (store, product) pair. Upload rows with a valid ``yyyy-M-d``
date become candidate values for their day; when several files carry the
same series and day, the row of the file uploaded last wins, then the
greatest file name, then the greatest line number. This covers late rows,
restated values in correction files and re-sent files in one rule.

Plan: parse, join the file table for ``uploaded_at`` (broadcast at run time
when small), then shuffle once by series. Picking each day's winner and all
windows and aggregates per series reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS
from panelcast.functions.dates import strict_date
from panelcast.functions.numeric import nan_to_null
from panelcast.sources.tables import read_table


def latest_by(df: DataFrame, keys, order_cols, value_cols) -> DataFrame:
    """Per ``keys``, the values of the row that is greatest in ``order_cols`` (lexicographic).

    One ``max`` over a struct whose leading fields are the ordering: a
    partial aggregate runs before the shuffle, so copies of a hot key are
    merged on the map side.
    """
    keys = list(keys)
    winner = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in value_cols]))
    return (
        df.groupBy(*keys).agg(winner.alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*order_cols, *value_cols]
                         if c not in keys])
    )


def dated_upload_rows(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Upload rows with a valid date, as ``(store_id, product_id, ds, y, file_name, line_no, uploaded_at)``."""
    rows = uploads.select(
        "store_id", "product_id", "file_name", "line_no",
        strict_date("sale_date").alias("ds"),
        nan_to_null("sales_amount").alias("y"),
    ).where(F.col("ds").isNotNull())
    return rows.join(files.select("file_name", "uploaded_at"), "file_name", "left")


def latest_daily_rows(rows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and day, the row of the latest upload: keeps y, file_name, line_no and uploaded_at."""
    return latest_by(rows, [*keys, "ds"], ["uploaded_at", "file_name", "line_no"], ["y"])


def daily_panel(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """The daily panel ``(store_id, product_id, ds, y)`` from upload rows and the file table."""
    rows = dated_upload_rows(uploads, files).repartition(*SERIES_KEYS)
    return latest_daily_rows(rows).select(*SERIES_KEYS, "ds", "y")


def load_daily_panel(spark, data_dir: str) -> DataFrame:
    """Read the upload and file tables of ``data_dir`` and build the daily panel."""
    return daily_panel(read_table(spark, data_dir, "sales_upload"),
                       read_table(spark, data_dir, "upload_files"))


def latest_forecasts(issued: DataFrame) -> DataFrame:
    """Per (model, store, product, day), the forecast issued last, then the greatest forecast id."""
    return latest_by(
        issued, ["model", *SERIES_KEYS, "ds"], ["issued_at", "forecast_id"],
        ["forecast", "lower_ci", "upper_ci"],
    )


def load_latest_forecasts(spark, data_dir: str) -> DataFrame:
    return latest_forecasts(read_table(spark, data_dir, "issued_forecasts"))


def fill_missing_days(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per series and calendar day between its first and last day; ``added`` marks new days.

    Per-series bounds come from one aggregate; the dense grid is generated
    with ``sequence`` and joined back, so no series is collected anywhere.
    """
    keys = list(keys)
    bounds = panel.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("ds"))
    marked = panel.select(*keys, "ds", "y", F.lit(False).alias("_present"))
    return (
        grid.join(marked, [*keys, "ds"], "left")
        .select(*keys, "ds", "y", F.col("_present").isNull().alias("added"))
    )
