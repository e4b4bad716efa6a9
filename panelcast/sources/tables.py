"""Declared schemas of the input tables and a reader that applies them.

Passing the schema skips inference and fixes the types the operators
expect, whatever writer produced the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "sales_upload": (
        "file_name STRING, line_no INT, sale_date STRING, sales_amount DOUBLE, "
        "store_id BIGINT, product_id BIGINT"
    ),
    "upload_files": (
        "file_name STRING, store_id BIGINT, size_bytes BIGINT, uploaded_at TIMESTAMP_NTZ, "
        "header_line STRING"
    ),
    "predict_requests": (
        "request_id BIGINT, req_date STRING, store_id BIGINT, product_id BIGINT, "
        "received_at TIMESTAMP_NTZ"
    ),
    "forecast_requests": (
        "request_id BIGINT, start_date STRING, days INT, store_id BIGINT, product_id BIGINT, "
        "promotional_uplift DOUBLE, received_at TIMESTAMP_NTZ"
    ),
    "issued_forecasts": (
        "forecast_id BIGINT, model STRING, store_id BIGINT, product_id BIGINT, ds DATE, "
        "forecast DOUBLE, lower_ci DOUBLE, upper_ci DOUBLE, issued_at TIMESTAMP_NTZ"
    ),
    "scenarios": "scenario_id BIGINT, scenario STRING, uplift_pct DOUBLE, trend_pct DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema, when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
