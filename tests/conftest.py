"""Shared fixtures: one local session, the test-data folders and a DuckDB reader."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from tubehouse.session import local_session

    scratch = tempfile.mkdtemp(prefix="tubehouse-tests-")
    session = local_session(4, app="tubehouse-tests", checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


TABLES = (
    "channel_pages", "upload_pages", "video_pages", "comment_pages", "playlist_pages",
    "legacy_bundles", "harvest_requests",
)


def duck(path: str):
    """A DuckDB connection with the folder's tables registered as views under their names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    """A comparable form of a value from either engine."""
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)
