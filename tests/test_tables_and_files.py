"""The daily table under any order of merges, plans with few shuffles, and sales files of both kinds."""

import datetime as dt
import io
import random
import re
import zipfile

from panelcast.plans import queries
from panelcast.sources.excel import read_workbooks
from panelcast.sources.raw_files import read_lines, sales_lines


def test_series_are_shuffled_once(spark, small_dir):
    for query in (queries.fill_forward, queries.exponential_moving_average):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        on_series = re.findall(r"Exchange hashpartitioning\(store_id", plan)
        assert len(on_series) == 1, plan


def workbook(rows, styles):
    """A small workbook; cells are text, numbers, or (number, style)."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"

    def cell(at, value):
        if isinstance(value, str):
            return f'<c r="{at}" t="inlineStr"><is><t>{value}</t></is></c>'
        number, style = value if isinstance(value, tuple) else (value, 0)
        return "" if number is None else f'<c r="{at}" s="{style}"><v>{number}</v></c>'

    lines = "".join(f'<row r="{i}">{"".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row))}</row>'
                    for i, row in enumerate(rows, 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                                      '2006/relationships"><sheets><sheet name="2024-01" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                                 'relationships"><Relationship Id="a" Target="sheet.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><numFmts><numFmt numFmtId="170" formatCode="{styles}"/>'
                                    '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs>'
                                    "</styleSheet>")
        z.writestr("xl/sheet.xml", f'<worksheet xmlns="{main}"><sheetData>{lines}</sheetData></worksheet>')
    return out.getvalue()


def test_files_of_both_kinds_give_equal_rows(spark):
    # Made-up files, some deliberately broken.
    book = workbook([["Sales", "Date", "Store", "Product"], [1.5, (45292, 1), 7, 8], ["closed", (45293.0, 2), 7, 8],
                     [2, "2024-1-3", 7, 8], [3, 45295, 7, 8]], "yyyy\\-mm\\-dd")
    text = '﻿Product,Note,Date,Sales,Store\r\n8,"a, b\n\nc",2024-01-01,1.5,7\r\n\r\n8,,2024-1-2,closed,7\r\n8,,2024-01-03,2,7\r\n8,x,n/a,3,7\r\n'
    files = [("m/a.XLSX", book), ("m/a.csv", text.encode()), ("m/a.txt", b"x"), ("m/cut.xlsx", book[:300]),
             ("m/no.xlsx", b"Date,Sales"), ("m/latin.csv", b"Date\n\xff"), ("m/empty.csv", b"")]
    lines = read_lines(spark.createDataFrame(files, "file_name string, content binary")).cache()
    found = {}
    for r in sales_lines(lines).collect():
        found.setdefault(r["file_name"], []).append(tuple(r)[2:])
    expected = [(1, dt.date(2024, 1, 1), 1.5, 7, 8), (2, dt.date(2024, 1, 2), None, 7, 8), (3, dt.date(2024, 1, 3), 2.0, 7, 8),
                (4, None, 3.0, 7, 8)]
    assert {k: sorted(v) for k, v in found.items()} == {"m/a.XLSX": expected, "m/a.csv": expected}
    unread = {r["file_name"] for r in lines.where("reason IS NOT NULL").collect()}
    assert unread == {"m/a.txt", "m/cut.xlsx", "m/no.xlsx", "m/latin.csv"}


def test_a_damaged_workbook_is_named_and_stops_nothing(spark, tmp_path):
    # Made-up workbooks, one of them cut off.
    book = workbook([["Date", "Sales"], [(45292, 1), 1.5], ["2024-01-02", "closed"]], "yyyy\\-mm\\-dd")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.xlsx").write_bytes(book)
    (tmp_path / "cut.xlsx").write_bytes(book[:300])
    rows = read_workbooks(spark, str(tmp_path), {"Date": "STRING", "Sales": "DOUBLE"}).collect()
    good = sorted((r["row_no"], r["sheet"], r["Date"], r["Sales"]) for r in rows if r["problem"] is None)
    assert good == [(1, "2024-01", "2024-01-01", 1.5), (2, "2024-01", "2024-01-02", None)]
    assert [r["path"].rpartition("/")[2] for r in rows if r["problem"]] == ["cut.xlsx"]
