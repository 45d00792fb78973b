"""Shared fixtures: one local Spark session and DuckDB reference runs.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from ridelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="ridelake-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


def duck_run(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{base}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in list(v))
    if v is pd.NaT:
        return None
    if isinstance(v, (int, bool, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    records = [tuple(r[c] for c in columns) for r in df.collect()]
    pdf = pd.DataFrame.from_records(records, columns=columns)
    return rows_of(pdf, columns)


def assert_matches_sql(df, sql: str, base: str, rel_tol: float = 1e-6):
    expected_pdf = duck_run(sql, base)
    columns = df.columns
    assert list(expected_pdf.columns) == columns, (list(expected_pdf.columns), columns)
    got = spark_rows(df, columns)
    exp = rows_of(expected_pdf, columns)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
    return got
