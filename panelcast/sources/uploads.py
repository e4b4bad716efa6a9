"""Landing-folder ingestion: file audit, accepted rows, quarantine and the daily upsert.

Stores deliver CSV files to a landing folder. Each line of each file is one
row of the upload table, and each file has one row in the file table
(name, size, upload time, header line). The jobs here decide which files
and rows to trust and fold them into one daily table per store, product
and day, where later uploads replace earlier ones.

Scale: the file table is joined to the rows on ``file_name``; adaptive
execution turns that join into a broadcast when the file table is small at
run time. Rows are shuffled once, by file: repeated rows are found and the file
table is joined where they lie, and as neighbours share their file's values they
compress well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import strict_date
from panelcast.functions.numeric import nan_to_null

# File rules, in the order they are checked.
MAX_UPLOAD_BYTES = 104857600  # 100 MiB
AUDIT_REASONS = ("not_csv", "too_large", "empty", "too_few_columns")

UPLOAD_COLUMNS = ("file_name", "line_no", "sale_date", "sales_amount", "store_id", "product_id")


def _file_problem(empty: Column) -> Column:
    """The first rule that a file breaks, or null."""
    n_fields = F.size(F.split(F.coalesce(F.col("header_line"), F.lit("")), ",", -1))
    return (
        F.when(~F.lower(F.col("file_name")).endswith(".csv"), F.lit("not_csv"))
        .when(F.col("size_bytes") > F.lit(MAX_UPLOAD_BYTES), F.lit("too_large"))
        .when(empty, F.lit("empty"))
        .when(n_fields < 2, F.lit("too_few_columns"))
    )


def audit_upload_files(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """One verdict per file: ``(file_name, ok, reason, rows)``; the first broken rule is the reason."""
    counts = uploads.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    reason = _file_problem(rows == 0)
    return (
        files.select("file_name", "size_bytes", "header_line")
        .join(counts, "file_name", "left")
        .select("file_name", reason.isNull().alias("ok"), reason.alias("reason"), rows.alias("rows"))
    )


def by_file(uploads: DataFrame) -> DataFrame:
    """Upload rows with those of a file together; a file is small, as its size is limited."""
    return uploads.repartition("file_name")


def _distinct_rows(uploads: DataFrame) -> DataFrame:
    """Repeated lines count once: a (file_name, line_no) pair always denotes the same row."""
    return by_file(uploads).dropDuplicates(["file_name", "line_no"])


def classify_upload_rows(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Every distinct upload row with its parsed date and its rejection reason (null when accepted)."""
    # A file that has a row here is not empty, so its rows need no counting.
    audit = files.select("file_name", _file_problem(F.lit(False)).alias("file_reason"), F.lit(True).alias("listed"))
    ds = strict_date("sale_date")
    reason = F.coalesce(
        F.col("file_reason"),
        F.when(F.col("listed").isNull(), F.lit("unknown_file")),
        F.when(F.col("ds").isNull(), F.lit("bad_date")),
    )
    return (
        _distinct_rows(uploads.select(*UPLOAD_COLUMNS))
        .join(audit, "file_name", "left")
        .withColumn("ds", ds)
        .withColumn("reason", reason)
        .drop("file_reason", "listed")
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Rows of audited files with a valid date: ``(file_name, line_no, store_id, product_id, ds, y)``."""
    return (
        classified
        .where(F.col("reason").isNull())
        .select("file_name", "line_no", "store_id", "product_id", "ds",
                nan_to_null("sales_amount").alias("y"))
    )


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Rejected rows with the reason: the file's audit reason, else ``bad_date``.

    A row whose file is missing from the file table cannot pass the audit and
    is kept here as ``unknown_file``.
    """
    return (
        classified
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", F.col("sale_date").alias("raw_date"),
                "sales_amount", "store_id", "product_id")
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write Parquet and read it back. Overwrite makes a rerun after a stop give the same table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_uploads(uploads: DataFrame, files: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write all distinct rows to ``path`` in one pass, accepted and rejected ones apart; return both tables."""
    rows = classify_upload_rows(uploads, files).withColumn("accepted", F.col("reason").isNull())
    rows.write.mode("overwrite").partitionBy("accepted").parquet(path)
    table = uploads.sparkSession.read.schema(rows.schema).parquet(path)
    return accepted_rows(table.where("accepted")), quarantined_rows(table.where("NOT accepted"))
