"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from intersettle.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str = "sf0.01") -> str:
    """A scale folder; ``odd`` is the small copy with nulls and repeats."""
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "intersettle-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="intersettle-test-"))
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')"
            )
    return con


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in row) for row in con.sql(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
