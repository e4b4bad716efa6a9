"""Whole sales files held as bytes: CSV text and workbooks, read by extension into one table."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import strict_date
from panelcast.sources.excel import UNREADABLE, cell_text, read_workbook

NAMES = ("Date", "Sales", "Store", "Product")
COLUMNS = "file_name STRING, sheet STRING, line_no BIGINT, Date STRING, Sales STRING, Store STRING, Product STRING, reason STRING"
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def sheets_of(name: str, content: bytes) -> Iterator[tuple[str, list[list]]]:
    """Each sheet with its lines; a CSV file is one sheet without a name. Raises for other files."""
    extension = name.lower().rpartition(".")[2]
    if extension == "csv":
        text = content.decode("utf-8-sig")
        yield "", list(csv.reader(io.StringIO(text, newline="")))
    elif extension == "xlsx":
        yield from read_workbook(content)
    else:
        raise ValueError("neither .csv nor .xlsx")


def _lines(name: str, content: bytes) -> list[dict]:
    out = []
    for sheet, rows in sheets_of(name, content):
        rows = [r for r in rows if len(r) > 1 or r and (cell_text(r[0]) or "").strip()]
        place = {(cell_text(h) or "").strip(): i for i, h in reversed(list(enumerate(rows[0] if rows else [])))}
        for number, row in enumerate(rows[1:], 1):
            cells = {c: row[place[c]] if c in place and place[c] < len(row) else None for c in NAMES}
            if isinstance(cells["Date"], dt.datetime):
                cells["Date"] = cells["Date"].date().isoformat()
            out.append({"file_name": name, "sheet": sheet, "line_no": number} | {c: cell_text(v) for c, v in cells.items()})
    return out


def read_lines(files: DataFrame) -> DataFrame:
    """Lines of all ``files`` (``file_name``, ``content``) as text; a file that cannot be read is one row with a ``reason``."""
    fields = pa.schema([(c.split()[0], pa.int64() if "BIGINT" in c else pa.string()) for c in COLUMNS.split(", ")])

    def read(batches):
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                try:
                    lines = _lines(name.as_py(), content.as_py())
                except (*UNREADABLE, csv.Error) as problem:
                    lines = [{"file_name": name.as_py(), "reason": f"{type(problem).__name__}: {problem}"}]
                yield pa.RecordBatch.from_pylist(lines, fields)

    return files.select("file_name", "content").mapInArrow(read, COLUMNS)


def sales_lines(lines: DataFrame) -> DataFrame:
    """The sales table: dates that are real, amounts and ids that are numbers, else null."""
    def number(name):
        return F.when(F.col(name).rlike(NUMBER), F.trim(name).try_cast("double"))

    return lines.where("reason IS NULL").select(
        "file_name", "sheet", "line_no", strict_date("Date").alias("ds"), number("Sales").alias("sales"),
        number("Store").try_cast("bigint").alias("store_id"), number("Product").try_cast("bigint").alias("product_id"))
