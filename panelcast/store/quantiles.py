"""Summaries of daily values, one per series and month, from which quartiles of any level follow.

A summary is a KLL sketch: it keeps at most a few thousand values, and sketches merge without losing accuracy. A
new or corrected month replaces its own summaries; no other month is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS

# At this size the rank of a quantile is off by less than 0.3 % of the values, at every level.
SKETCH_SIZE = 1600


def summarize_months(panel: DataFrame, root: str, keys=SERIES_KEYS) -> None:
    """Write the summaries of all series for the months in ``panel``, which holds these months whole; others stay."""
    values = panel.where("y IS NOT NULL").withColumn("month", F.date_format("ds", "yyyy-MM"))
    values.groupBy(*keys, "month").agg(F.count("y").alias("n_values"), F.kll_sketch_agg_double("y", SKETCH_SIZE).alias("summary")).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(root)


def quartiles_by_level(spark: SparkSession, root: str) -> DataFrame:
    """``(level, id, n_values, q25, q50, q75)`` of the single daily values in total, by store and by product."""
    months = spark.read.schema("store_id BIGINT, product_id BIGINT, n_values BIGINT, summary BINARY, month STRING").parquet(root)
    # Months are merged within each series first, which shrinks what is merged upwards.
    series = months.groupBy(*SERIES_KEYS).agg(F.sum("n_values").alias("n_values"),
                                              F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.col(key).alias("id") if key else F.lit(0).cast("long").alias("id"))
                                 for level, key in (("total", None), ("store", "store_id"), ("product", "product_id"))]))
    merged = series.select(levels.alias("_l"), "n_values", "summary").groupBy("_l.level", "_l.id").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))
    return merged.select("level", "id", "n_values", *[
        F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(f"q{round(100 * p)}") for p in (0.25, 0.5, 0.75)])
