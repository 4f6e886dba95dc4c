"""Shared fixtures: one local Spark session, the table folders, DuckDB views over them.

The folder holding the test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd``) comes from the environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

ARCHIVE_TABLES = (
    "collections", "archive_listing", "index_lines", "warc_records",
    "crawl_requests", "fetch_events", "lookup_targets", "source_lists", "recrawl_lines",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from arcspark import build_session

    session = build_session(
        "local[4]",
        app="arcspark-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(folder: str):
    """A DuckDB connection with the archive tables of ``folder`` as views under their names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ARCHIVE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def sql_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same_rows(got: list[tuple], want: list[tuple], columns) -> None:
    if got == want:
        return
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    raise AssertionError(
        f"{len(got)} rows vs {len(want)} expected; columns {list(columns)}\n"
        f"unexpected: {extra}\nmissing: {missing}"
    )
