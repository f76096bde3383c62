"""Shared fixtures: a local Spark session, the test table folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("demand_obs", "demand_test", "forecasts")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="slotcast-test-ckpt-")
    session = (SparkSession.builder.master("local[4]")
               .appName("slotcast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", ckpt)
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9,
                        abs_tol: float = 1e-9) -> None:
    """Same columns, same keys, and equal values (doubles within a tolerance)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: got {len(got)}, want {len(want)}"
    if key:
        assert not got.duplicated(key).any(), "duplicate keys in result"
        got = got.sort_values(key, na_position="first").reset_index(drop=True)
        want = want.sort_values(key, na_position="first").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), want[col].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                ok = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = a == b
            if not ok:
                bad.append((col, i, a, b))
                if len(bad) > 10:
                    break
    assert not bad, f"mismatches (col, row, got, want): {bad[:10]}"
