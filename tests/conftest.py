"""Shared fixtures: one local Spark session, the test data folder, and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from tidemark.session import local_session

TABLES = [
    "category_params", "tuning_configs", "experiments", "games", "daily_sales", "runs",
    "artifacts", "trials", "players", "interactions",
]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="tidemark-tests")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-test-ckpt-"))
    session.conf.set("tidemark.work.dir", tempfile.mkdtemp(prefix="tidemark-test-work-"))
    yield session


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(df, root: str, sql: str) -> None:
    """The Spark DataFrame and the DuckDB query return the same multiset of rows."""
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:3]
