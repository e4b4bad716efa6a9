"""CSV export and import with a header and a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    """Write CSV files with a header; nulls become empty fields; one subfolder per partition value."""
    writer = df.write.mode(mode).option("header", True).option("nullValue", "")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header using ``schema``; empty fields read as null."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
