"""Shared fixtures: one local session, data folders, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = build_session("local[4]", "tidewater-tests", shuffle_partitions=4, extra={
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.driver.memory": "4g",
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.conf.set("tidewater.output.dir", f"{scratch}/out")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, dict):
        return (1, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return (1, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    return (1, v)


def rows_of(df):
    """Spark DataFrame rows as normalized, sorted tuples."""
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql, root, tables):
    """Run DuckDB SQL over the named Parquet tables of ``root``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    return sorted(tuple(_norm(x) for x in r) for r in out)


def assert_same(df, sql, root, tables):
    got, want = rows_of(df), duck_rows(sql, root, tables)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
