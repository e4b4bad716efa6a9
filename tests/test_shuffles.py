"""Rows are shuffled as few times as their job allows, whatever the size of the joined tables."""

import datetime as dt
import re

import pytest

from panelcast.functions.dates import strict_date
from panelcast.operators import fill
from panelcast.plans import queries
from panelcast.sources.uploads import classify_upload_rows, quarantined_rows


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(df) -> list[str]:
    """The columns of every shuffle by key."""
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", _plan(df))]


@pytest.fixture(scope="module")
def upload_dir(spark, tmp_path_factory):
    """Rows made up for the test: one is repeated, one has no valid date, and one comes from an unlisted file."""
    root = str(tmp_path_factory.mktemp("uploads"))
    rows = [("a.csv", 1, "2024-01-01", 5.0, 1, 1), ("a.csv", 1, "2024-01-01", 5.0, 1, 1), ("a.csv", 2, "soon", 6.0, 1, 1),
            ("a.csv", 3, "2024-01-02", None, 1, 1), ("b.csv", 1, "2024-01-01", 7.0, 1, 1), (None, 1, "2024-01-03", 8.0, 1, 1)]
    files = [("a.csv", 1, 100, dt.datetime(2024, 2, 1), "Date,Sales")]
    spark.createDataFrame(rows, "file_name string, line_no int, sale_date string, sales_amount double, store_id long, product_id long"
                          ).write.parquet(f"{root}/sales_upload.parquet")
    spark.createDataFrame(files, "file_name string, store_id long, size_bytes long, uploaded_at timestamp_ntz, header_line string"
                          ).write.parquet(f"{root}/upload_files.parquet")
    return root


def test_upload_rows_are_classified_in_one_shuffle(spark, upload_dir, no_broadcast):
    uploads, files = (spark.read.parquet(f"{upload_dir}/{name}.parquet") for name in ("sales_upload", "upload_files"))
    rejected = quarantined_rows(classify_upload_rows(uploads, files))
    assert _shuffles(rejected) == ["file_name", "file_name"]
    assert {(r["file_name"], r["line_no"], r["reason"]) for r in rejected.collect()} == {
        ("a.csv", 2, "bad_date"), ("b.csv", 1, "unknown_file"), (None, 1, "unknown_file")}


def test_repeated_rows_are_found_within_their_file(spark, upload_dir):
    distinct = queries.drop_repeated_rows(spark, upload_dir)
    assert _shuffles(distinct) == ["file_name"]
    assert distinct.count() == 5


def test_upload_table_is_cleaned_within_files_then_series(spark, upload_dir):
    clean = queries.clean_upload_table(spark, upload_dir)
    assert _shuffles(clean) == ["store_id, product_id", "file_name"]
    assert sorted((str(r["file_name"]), r["line_no"], r["sales_amount"]) for r in clean.collect()) == [
        ("None", 1, 8.0), ("a.csv", 1, 5.0), ("a.csv", 3, 7.0), ("b.csv", 1, 7.0)]


def test_median_fill_reads_the_series_once(spark, no_broadcast):
    days = [(1, 1, dt.date(2024, 1, n), y) for n, y in enumerate([None, 1.0, 2.0, 9.0, 10.0], 1)]
    filled = fill.fill_median(spark.createDataFrame([*days, (2, 1, dt.date(2024, 1, 1), None)],
                                                    "store_id long, product_id long, ds date, y double"))
    assert _shuffles(filled) == ["store_id, product_id"]
    assert [r["y"] for r in filled.orderBy("store_id", "ds").collect()] == [5.5, 1.0, 2.0, 9.0, 10.0, None]


def test_dates_are_strict_without_a_formatted_parse(spark):
    texts = {"2024-2-9": dt.date(2024, 2, 9), "2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, "2024-13-01": None,
             "2024-01-05\n": None, " 2024-01-05": None, "0000-01-01": None, "24-01-05": None, "2024-01": None, "": None}
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", strict_date("text").alias("ds"))
    assert "gettimestamp" not in _plan(found)
    assert {r["text"]: r["ds"] for r in found.collect()} == texts
