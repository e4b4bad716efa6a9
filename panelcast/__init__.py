"""panelcast: sales forecasting over many store and product series at once, on Spark.

The library is a set of functions from DataFrame to DataFrame. A daily sales
panel has one row per series and day: the series keys (by default
``store_id`` and ``product_id``), the day ``ds`` and the value ``y``. Every
operator works per series, so one call handles thousands of series in
parallel, and an empty key list gives the single-series meaning.
"""

SERIES_KEYS = ("store_id", "product_id")

__all__ = ["SERIES_KEYS"]
