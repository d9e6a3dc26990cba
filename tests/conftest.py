"""Shared fixtures: a local Spark session, a DuckDB connection over the test tables,
and a comparison of a Spark result with a reference SQL result."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["event_msgs", "config_msgs", "metric_msgs", "text_lines", "tuples", "grades", "salaries",
          "pattern_events", "allow_keys"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from eventflow.session import apply_settings
    builder = (SparkSession.builder.master("local[8]").appName("eventflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    s = builder.getOrCreate()
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventflow-ckpt-"))
    apply_settings(s)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck(base: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = f"{base}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    import datetime as dt

    import numpy as np
    import pandas as pd
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or (isinstance(v, np.datetime64) and np.isnat(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, np.ndarray):
            return tuple(sorted((_norm(k), _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).to_datetime64()
    return v


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in records]


def assert_same(df, con, sql: str, key: list[str], rel: float = 1e-9):
    """The Spark DataFrame and the SQL result hold the same rows (doubles within ``rel``)."""
    cols = df.columns
    got = rows_of([r.asDict(recursive=True) for r in df.collect()], cols)
    exp_df = con.execute(sql).fetchdf()
    assert list(exp_df.columns) == cols, (list(exp_df.columns), cols)
    exp = rows_of(exp_df.to_dict("records"), cols)
    idx = [cols.index(k) for k in key]

    def sk(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))
    got.sort(key=sk)
    exp.sort(key=sk)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    keys_got = [tuple(r[i] for i in idx) for r in got]
    assert len(set(keys_got)) == len(keys_got), "duplicate keys in result"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, g, e)
            else:
                assert a == b, (c, g, e)
