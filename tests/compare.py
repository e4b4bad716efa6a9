"""Compare a Spark DataFrame with the rows of a DuckDB query, order-free, with a float tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ("sales_upload", "upload_files", "predict_requests", "forecast_requests", "issued_forecasts",
                "scenarios")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[10:].strip(" 0:") == "" else str(v)
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, expected: pd.DataFrame, key, rel=1e-6, abs_=1e-6, max_report=5):
    """Return a list of differences (empty when equal)."""
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    exp = expected.copy()
    missing = [c for c in cols if c not in exp.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    exp = exp[cols]
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    g = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in key): r for r in exp.to_dict("records")}
    if len(g) != len(got):
        problems.append("duplicate keys in result")
    for k in list(e)[:]:
        if k not in g:
            problems.append(f"missing key {k}")
        else:
            for c in cols:
                a, b = _norm(g[k][c]), _norm(e[k][c])
                if not _close(a, b, rel, abs_):
                    problems.append(f"{k} {c}: {a!r} != {b!r}")
                    break
        if len(problems) >= max_report:
            break
    extra = [k for k in g if k not in e]
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {extra[:2]}")
    return problems
