"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from steerage.session import build_session

TABLES = ("labelled_passengers", "unlabelled_passengers", "title_map", "manifest_csv_lines",
          "embeddings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="steerage-ckpt-", dir="/tmp")
    s = build_session("local[*]", app="steerage-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ckpt,
                             "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item() if getattr(v, "shape", None) == () else v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def frames_equal(a: pd.DataFrame, b: pd.DataFrame, key: list[str] | None = None) -> None:
    """Same columns and same rows, ignoring row order; floats to six places."""
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    ra = sorted(tuple(_norm(x) for x in r) for r in a.astype(object).itertuples(index=False))
    rb = sorted(tuple(_norm(x) for x in r) for r in b.astype(object).itertuples(index=False))
    ra = sorted(ra, key=repr)
    rb = sorted(rb, key=repr)
    for x, y in zip(ra, rb):
        assert x == y, (x, y)
