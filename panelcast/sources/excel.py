"""Bulk ingestion of spreadsheet workbooks (.xlsx), every sheet, into one table.

Files are listed and read with the ``binaryFile`` source, so Spark spreads
them over executors; each workbook is decoded in its task with the
standard library's zip and XML readers (shared strings, inline strings,
numbers and booleans). The first row of a sheet is its header; rows come out
as ``(path, sheet, row_no, <header columns as text>)`` and are then cast by
Spark to the requested types with ``try_cast``, so a bad cell becomes null
instead of failing the job; a bad workbook becomes a row that names its problem.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# What reading a damaged workbook, or another file under its name, may raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, ValueError, LookupError, AttributeError, EOFError,
              NotImplementedError, OverflowError)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Cell styles that show a number as a date: built-in formats and those whose code names a day, month or year."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    # 14 to 22 are the built-in date formats.
    dates = {str(i) for i in range(14, 23)}
    for custom in root.iterfind("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\\[.*?\\]|\\\\.', "", custom.get("formatCode", ""))
        if re.search("[dy]|mmm", code, re.I):
            dates.add(custom.get("numFmtId"))
    return {i for i, style in enumerate(root.iterfind("m:cellXfs/m:xf", NS)) if style.get("numFmtId") in dates}


def cell_text(value) -> str | None:
    """A cell as text; dates in ISO form, with the time only when there is one."""
    if isinstance(value, dt.datetime):
        return value.date().isoformat() if value.time() == dt.time() else value.isoformat(" ")
    return value


def read_workbook(data: bytes):
    """Yield ``(sheet_name, rows)`` with rows as lists of cells: text, a datetime for date cells, None for empty ones."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    date_styles = _date_styles(zf)
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        for si in root.findall("m:si", NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    settings = book.find("m:workbookPr", NS)
    since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    start = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)
    for sheet in book.find("m:sheets", NS).findall("m:sheet", NS):
        target = targets[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        root = ET.fromstring(zf.read(path))
        rows = []
        for row in root.iter(f"{{{NS['m']}}}row"):
            cells = {}
            for c in row.findall("m:c", NS):
                kind = c.get("t")
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
                else:
                    v = c.find("m:v", NS)
                    value = None if v is None else v.text
                    if kind == "s" and value is not None:
                        value = shared[int(value)]
                    elif kind in (None, "n") and value is not None and int(c.get("s", 0)) in date_styles:
                        value = start + dt.timedelta(seconds=round(float(value) * 86_400))
                cells[_col_index(c.get("r"))] = value
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
        yield sheet.get("name"), rows


def _workbook_rows(path: str, content: bytes, columns: list[str]) -> list[dict]:
    out = []
    for sheet, rows in read_workbook(content):
        header = [(cell_text(h) or "").strip() for h in rows[0]] if rows else []
        pos = {h: i for i, h in enumerate(header)}
        for n, row in enumerate(rows[1:], start=1):
            rec = {"path": path, "sheet": sheet, "row_no": n}
            for c in columns:
                i = pos.get(c)
                rec[c] = cell_text(row[i]) if i is not None and i < len(row) else None
            out.append(rec)
    return out


def decode_workbooks(files: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Every sheet of every workbook in ``files`` (``path``, ``content``): ``(path, sheet, row_no, *columns, problem)``.

    ``columns`` maps header names to Spark types; cells that do not convert become null. A workbook that cannot be read
    is a single row with its path and the ``problem``.
    """
    fields = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("row_no", pa.int32()),
                        *((c, pa.string()) for c in columns), ("problem", pa.string())])

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                try:
                    rows = _workbook_rows(path.as_py(), content.as_py(), list(columns))
                except UNREADABLE as problem:
                    rows = [{"path": path.as_py(), "problem": f"{type(problem).__name__}: {problem}"}]
                yield pa.RecordBatch.from_pylist(rows, fields)

    raw = files.select("path", "content").mapInArrow(decode, from_arrow_schema(fields))
    return raw.select("path", "sheet", "row_no",
                      *[F.expr(f"try_cast(`{c}` AS {t})").alias(c) for c, t in columns.items()], "problem")


def read_workbooks(spark: SparkSession, path: str, columns: dict[str, str], glob: str = "*.xlsx") -> DataFrame:
    """All workbooks under the folder ``path``; see :func:`decode_workbooks`."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return decode_workbooks(files, columns)
