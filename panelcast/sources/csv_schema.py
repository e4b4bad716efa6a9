"""One schema for many CSV files: types that merge, so that files can be read in any order and split in any way.

Each file says, for each of its columns, which types all its fields fit. These answers merge by "and", so the table's types come
from one aggregate, and files whose own type contradicts the others are named.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = ("", "n/a", "NaN")
WHOLE = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
# Types in the order in which they are tried, each with the answer that allows it; text fits STRING always.
TYPES = {"BIGINT": "whole", "DOUBLE": "decimal", "DATE": "date"}


def _is_whole(field: str) -> bool:
    digits = field.lstrip("+-0")
    return bool(WHOLE.fullmatch(field)) and len(digits) < 20 and int(digits or 0) < 2**63 + (field[0] == "-")


def _is_date(field: str) -> bool:
    try:
        return bool(DATE.fullmatch(field) and dt.date.fromisoformat(field))
    except ValueError:
        return False


CHECKS = {"whole": _is_whole, "decimal": lambda field: bool(DECIMAL.fullmatch(field)), "date": _is_date}


def column_answers(content: bytes) -> dict[str, dict]:
    """For every column name of a CSV file: ``n_present`` fields, and whether all are ``whole``, ``decimal`` and ``date``.

    The file is parsed as a stream. Columns that share a name count as one; fields beyond the header have no name.
    """
    lines = csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", errors="replace", newline=""))
    names = next((line for line in lines if line), [])
    columns = {name: {"n_present": 0} | dict.fromkeys(CHECKS, True) for name in names}
    by_place = [columns[name] for name in names]
    for line in lines:
        for column, field in zip(by_place, line):
            if field in MISSING:
                continue
            column["n_present"] += 1
            for answer, check in CHECKS.items():
                if column[answer] and not check(field):
                    column[answer] = False
    return columns


def _first_type(present: Column) -> Column:
    """The first type that all fields fit; null without any field."""
    chosen = F.lit("STRING")
    for name, answer in reversed(TYPES.items()):
        chosen = F.when(F.col(answer), name).otherwise(chosen)
    return F.when(present > 0, chosen)


def infer_types(files: DataFrame) -> DataFrame:
    """Types of all columns of CSV files given as ``file_name`` and ``content``, one row per file and column name.

    ``file_type`` follows from the file's own fields and ``table_type`` from those of all files: BIGINT, DOUBLE, DATE
    (yyyy-MM-dd), else STRING, and null without a field. Empty fields, ``n/a`` and ``NaN`` are missing. ``conflict`` marks a
    file whose column is text where another file has numbers or dates.
    """
    columns = "file_name string, column_name string, n_present long, whole boolean, decimal boolean, date boolean"
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])

    def read(batches):
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                answers = column_answers(content.as_py() or b"")
                yield pa.RecordBatch.from_pylist(
                    [{"file_name": name.as_py(), "column_name": column} | found for column, found in answers.items()], fields)

    own = files.select("file_name", "content").mapInArrow(read, columns).withColumn("file_type", _first_type(F.col("n_present")))
    # One row for each column name.
    table = own.where("n_present > 0").groupBy("column_name").agg(
        F.sum("n_present").alias("n"), F.bool_or(F.col("file_type") != "STRING").alias("typed"),
        *[F.bool_and(answer).alias(answer) for answer in CHECKS]).select(
        F.col("column_name").alias("_name"), _first_type(F.col("n")).alias("table_type"), "typed")
    return own.join(table, F.col("column_name") == F.col("_name"), "left").select(
        "file_name", "column_name", "n_present", "file_type", "table_type",
        F.coalesce((F.col("file_type") == "STRING") & F.col("typed"), F.lit(False)).alias("conflict"))


def save_schema(types: DataFrame, path: str) -> None:
    """Write the table's column names and types; a column without any field is text."""
    types.select("column_name", F.coalesce("table_type", F.lit("STRING")).alias("type")).distinct().write.mode("overwrite").parquet(path)


def load_schema(spark: SparkSession, path: str, names: list[str] | None = None) -> T.StructType:
    """The saved schema for later reads, with its columns in the order of ``names`` or of the alphabet."""
    saved = {r["column_name"]: r["type"] for r in spark.read.parquet(path).collect()}
    return T.StructType([T.StructField(name, T._parse_datatype_string(saved[name])) for name in names or sorted(saved)])
